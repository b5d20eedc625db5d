"""Reusable DataFrame transformations.

`decode`, `route`, `reshape` and `encode` process messages and support both batch and streaming DataFrames. The
other modules are general time-series and statistics operators designed for skewed data: no hot key has to fit
into a single task.
"""
