"""Column helpers that are safe to use on DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from gustline.functions.columns import as_column


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
