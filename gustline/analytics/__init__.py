"""Batch reports. Each takes DataFrames that conform to `schemas` and returns a DataFrame."""
