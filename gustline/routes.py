"""Routing of messages to the bronze tables, shared by streaming and replay jobs.

All routes write to the same `turbine_raw` and `weather_raw` tables. Some add lineage columns, which are null in
rows written by the other routes.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from gustline.functions.times import utc_date
from gustline.operators.decode import (
    normalize_envelope,
    explode_batches,
    with_headers,
    with_reading,
)
from gustline.operators.route import (
    DEVICE_SCHEMAS,
    DeviceSchema,
    to_quarantine_rows,
    turbine_rows,
    type_by_schema,
    weather_rows,
)
from gustline.schemas import MESSAGE_KEY, MESSAGE_KEY_DDL, READING_FIELDS, reading_ddl
from gustline.storage import specs
from gustline.storage.definition import TableSpec

_ELEMENT_KEY = (*MESSAGE_KEY, "position")


class Route(NamedTuple):
    """A shared `decode` step and, for each target table, a function that selects its rows from the decoded data."""

    decode: Callable[[DataFrame], DataFrame]
    tables: Mapping[TableSpec, Callable[[DataFrame], DataFrame]]


def _to_raw_rows(messages: DataFrame) -> DataFrame:
    arrival_time = col("logged_at").alias("timestamp")
    value = col("payload").alias("value")
    return messages.select(
        *MESSAGE_KEY,
        arrival_time,
        "sender",
        value,
        "headers",
        utc_date("logged_at").alias("date"),
    )


BY_TEMPERATURE = Route(
    lambda messages: with_reading(messages).select("date", *READING_FIELDS),
    {specs.TURBINE_RAW: turbine_rows, specs.WEATHER_RAW: weather_rows},
)
BATCHED = Route(
    lambda batches: explode_batches(batches).select(
        *_ELEMENT_KEY, "date", *READING_FIELDS
    ),
    {
        specs.BATCHED_TURBINE_RAW: partial(turbine_rows, keep=_ELEMENT_KEY),
        specs.BATCHED_WEATHER_RAW: partial(weather_rows, keep=_ELEMENT_KEY),
    },
)
LANDING = Route(
    lambda messages: normalize_envelope(with_headers(messages)),
    {specs.IOT_RAW: _to_raw_rows},
)
LANDING_AND_SPLIT = Route(
    lambda messages: with_reading(with_headers(messages)),
    LANDING.tables | BY_TEMPERATURE.tables,
)


def _field_types(schemas: Sequence[DeviceSchema]) -> dict[str, str]:
    field_types = {}
    for schema in schemas:
        for field, data_type in schema.field_types.items():
            if field_types.setdefault(field, data_type) != data_type:
                raise ValueError(
                    f"the device schemas give the signal {field} two types"
                )
    return field_types


def build_schema_route(schemas: Sequence[DeviceSchema] = DEVICE_SCHEMAS) -> Route:
    """Build a route that sends each message to the table of its first matching schema.

    Unmatched messages go to `quarantine` with their raw payload.
    """
    field_types = _field_types(schemas)

    def decode(messages: DataFrame) -> DataFrame:
        readings_df = with_reading(
            messages.drop("headers", "properties"), list(field_types), field_types
        )
        classified_df = readings_df.withColumn("deviceType", type_by_schema(schemas))
        # Only quarantined messages need the raw payload, so set it to null for the rest.
        return classified_df.withColumn(
            "payload", when(isnull("deviceType"), col("payload"))
        )

    def filter_by_device_type(
        df: DataFrame, table_schemas: list[DeviceSchema]
    ) -> DataFrame:
        return df.filter(
            col("deviceType").isin([schema.name for schema in table_schemas])
        )

    tables = {}
    for table_name in dict.fromkeys(schema.table for schema in schemas):
        table_schemas = [schema for schema in schemas if schema.table == table_name]
        ddl = f"{MESSAGE_KEY_DDL}, deviceType string, date date, {reading_ddl(_field_types(table_schemas), field_types)}"
        tables[TableSpec("bronze", table_name, ddl)] = partial(
            filter_by_device_type, table_schemas=table_schemas
        )
    tables[specs.QUARANTINE] = lambda df: to_quarantine_rows(
        df.filter(isnull("deviceType")), lit("no_schema")
    )
    return Route(decode, tables)
