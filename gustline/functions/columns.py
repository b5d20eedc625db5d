"""Helpers for column references and null checks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))
