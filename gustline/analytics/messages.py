"""Message profiling reports: headers, observed payload fields and data quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from gustline.functions import headers
from gustline.functions.payloads import (
    MAX_MESSAGE_BYTES,
    json_elements,
    json_members,
    json_type,
    payload_digest,
)
from gustline.functions.signals import TURBINE_TYPE, infer_device_type
from gustline.functions.times import (
    millis_between,
    parse_device_time,
    plus_seconds,
    utc_date,
)
from gustline.operators.decode import (
    LOG_ORDER,
    normalize_envelope,
    expand_once,
    with_reading,
)
from gustline.operators.route import type_by_schema, type_by_temperature
from gustline.schemas import (
    MESSAGE_KEY,
    READING_FIELDS,
    READING_TYPES,
    TURBINE_SIGNALS,
    WEATHER_SIGNALS,
)

# Index at which the hub usually puts the enqueued-time header.
DEFAULT_HEADER_INDEX = 3


def _any_present(fields: Sequence[str]) -> Column:
    return greatest(*(col(field).isNotNull() for field in fields))


def header_positions(
    messages: DataFrame, index: int = DEFAULT_HEADER_INDEX
) -> DataFrame:
    """Look up the enqueued-time header both by key and by `index` to show where positional lookup fails."""
    position = headers.header_position(headers.ENQUEUED_TIME)
    return messages.select(
        *MESSAGE_KEY,
        coalesce(array_size("headers"), lit(0)).alias("n_headers"),
        position.alias("position"),
        headers.header_at(position)["value"].alias("value_by_key"),
        headers.header_at(index)["key"].alias(f"key_at_{index}"),
        headers.header_at(index)["value"].alias(f"value_at_{index}"),
        position.eqNullSafe(index).alias("index_is_right"),
    )


def observed_headers(messages: DataFrame) -> DataFrame:
    """Profile headers by key and position: counts, value sizes, and first and last seen times."""
    entries = messages.select(
        "timestamp", posexplode("headers").alias("position", "header")
    )
    n_bytes = octet_length("header.value")
    return entries.groupBy(col("header.key").alias("key"), "position").agg(
        count("*").alias("n"),
        count_if(n_bytes.isNull()).alias("n_null"),
        F.min(n_bytes).alias("min_bytes"),
        F.max(n_bytes).alias("max_bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def enqueued_times(messages: DataFrame) -> DataFrame:
    """Decode each message's enqueued time as a timestamp and a string, using the functions exposed to SQL users."""
    spark = messages.sparkSession
    headers.register_sql_functions(spark)
    return spark.sql(
        """
        SELECT partition_id, msg_offset,
               decode_enqueued_at(encoded) AS enqueued_at,
               decode_enqueuedtime_sql(encoded) AS enqueuedtime
        FROM (SELECT partition_id, msg_offset, header_value(headers, {key}) AS encoded FROM {messages})
        """,
        messages=messages,
        key=headers.ENQUEUED_TIME,
    )


def _explode_payload_fields(messages: DataFrame) -> DataFrame:
    """Explode payloads into one row per top-level `field`, with its value (`member`), `sql_type` and `deviceId`."""
    parsed = expand_once(
        normalize_envelope(messages), struct(json_members("payload").alias("members"))
    )
    with_device_id = parsed.withColumn(
        "deviceId", try_element_at("members", lit("deviceId")).try_cast("string")
    )
    members = with_device_id.select(
        *LOG_ORDER, "deviceId", explode("members").alias("field", "member")
    )
    return members.withColumn(
        "sql_type", substring(schema_of_variant("member"), 1, len("BOOLEAN"))
    )


def observed_fields(messages: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types seen per device type, to detect drift from the declared schema."""
    return (
        _explode_payload_fields(messages)
        .groupBy(
            coalesce(infer_device_type("deviceId"), lit("unknown")).alias("deviceType"),
            "field",
            "sql_type",
        )
        .agg(
            count("*").alias("n"),
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
        )
        .groupBy("deviceType", "field", json_type(col("sql_type")).alias("json_type"))
        .agg(
            F.sum("n").alias("n"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*READING_FIELDS))
    )


def dropped_fields(messages: DataFrame) -> DataFrame:
    """Return values dropped by the declared schema as key-value rows, so that a new sensor's data can be recovered.

    `reason` is `undeclared` for a field missing from the schema and `mistyped` for a value that does not match its
    field's type. `value` is the plain text for strings and JSON for all other types.
    """
    field = col("field")
    text = col("member").cast("string")
    value_type = col("json_type")
    numeric_fields = [
        name for name in READING_FIELDS if READING_TYPES[name] == "double"
    ]
    reason = (
        when(~field.isin(*READING_FIELDS), "undeclared")
        .when(field.isin(numeric_fields) & (value_type != "number"), "mistyped")
        .when((field == "timestamp") & parse_device_time(text).isNull(), "mistyped")
    )
    return (
        expand_once(
            _explode_payload_fields(messages),
            struct(json_type(col("sql_type")).alias("json_type")),
        )
        .withColumns({"key": field, "value": text, "reason": reason})
        .filter(col("reason").isNotNull() & (value_type != "null"))
        .select(*MESSAGE_KEY, "deviceId", "key", "json_type", "value", "reason")
    )


def classification_agreement(messages: DataFrame) -> DataFrame:
    """Compare classification by temperature, schema and name, and count messages that lose signals in routing."""
    loses_signals = when(
        type_by_temperature() == TURBINE_TYPE, _any_present(WEATHER_SIGNALS)
    ).otherwise(_any_present(TURBINE_SIGNALS))
    return (
        with_reading(messages)
        .groupBy(
            type_by_temperature().alias("by_temperature"),
            coalesce(type_by_schema(), lit("none")).alias("by_schema"),
            coalesce(infer_device_type("deviceId"), lit("none")).alias("by_name"),
        )
        .agg(count("*").alias("n"), count_if(loses_signals).alias("n_losing_signals"))
    )


def daily_quality(messages: DataFrame, allowed_delay: int = 60) -> DataFrame:
    """Count unparseable, incomplete, late, early and duplicate messages per gateway and arrival date.

    A message is late or early if its device time is more than `allowed_delay` seconds from its arrival time.
    """
    is_parseable = _any_present(READING_FIELDS)
    count_conditions = {
        "n": lit(True),
        "n_unreadable": ~is_parseable,
        "n_no_device": is_parseable & col("deviceId").isNull(),
        "n_no_time": is_parseable & col("timestamp").isNull(),
        "n_late": col("timestamp") < plus_seconds("logged_at", -allowed_delay),
        "n_early": col("timestamp") > plus_seconds("logged_at", allowed_delay),
    }
    per_payload = (
        with_reading(messages)
        .groupBy(
            "sender",
            utc_date("logged_at").alias("date"),
            payload_digest("payload").alias("digest"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    n_duplicates = when(col("digest").isNotNull(), col("n") - 1).otherwise(0)
    return per_payload.groupBy("sender", "date").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.sum(n_duplicates).alias("n_repeats"),
    )


def batch_profiles(batches: DataFrame) -> DataFrame:
    """Profile each batched message: size relative to the hub's limit, contents, and wait time of its oldest reading.

    The hub's size limit bounds each array, so all metrics are computed per row without a shuffle.
    """
    elements = json_elements("payload", ["timestamp", "deviceId"])
    parsed = expand_once(
        normalize_envelope(batches), struct(elements.alias("elements"))
    )
    with_timestamps = expand_once(
        parsed,
        struct(transform("elements.timestamp", parse_device_time).alias("times")),
    )
    n_bytes = coalesce(octet_length("payload"), lit(0)).cast("bigint")

    def count_elements(array: Column) -> Column:
        return coalesce(array_size(array), lit(0)).cast("bigint")

    return with_timestamps.select(
        *MESSAGE_KEY,
        n_bytes.alias("n_bytes"),
        (n_bytes / MAX_MESSAGE_BYTES).alias("fill"),
        col("elements").isNotNull().alias("readable"),
        count_elements(col("elements")).alias("n_elements"),
        count_elements(array_compact(array_distinct("elements.deviceId"))).alias(
            "n_devices"
        ),
        array_min("times").alias("oldest"),
        array_max("times").alias("newest"),
        millis_between(array_min("times"), "logged_at").alias("wait_ms"),
    )
