"""Named queries: functions that take `(spark, inputs)` and run one report or job over an archive or a lake.

Jobs that write data run to completion in a temporary lake and return their output. Where a query can be expressed
in SQL, `sql/` holds a reference statement in DuckDB's dialect, and the tests compare the two results.
"""
