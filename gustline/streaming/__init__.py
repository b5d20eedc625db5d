"""Structured Streaming jobs.

Each `start_*` function takes a stream and a `Lake`, registers its output tables, and returns the running query.
With `every="30 seconds"` it runs indefinitely at that trigger interval. With `every=None` it processes the available
data and stops, which suits scheduled runs. In both modes a restart resumes from the checkpoint without data loss
or duplicates.
"""
