"""Text corpus preparation for language model training: filtering, deduplication, redaction and packing.

Operators take and return DataFrames. Those that add columns overwrite input columns with the same names and
pass all other columns through. `queries` applies each operator to a directory of corpus tables.
"""
