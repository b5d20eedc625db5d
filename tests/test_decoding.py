"""Unit tests for payload and header decoding. The malformed inputs are synthetic."""

import datetime
import json
import math
from contextlib import suppress

import pytest
from pyspark.sql.functions import col, encode

from gustline.functions import headers
from gustline.functions.numbers import normalize_double_text, floor_div, parse_number
from gustline.functions.payloads import may_contain, payload_text
from gustline.functions.times import parse_device_time, utc_date, utc_text
from gustline.operators.decode import decode_envelope, explode_batches, with_reading
from gustline.plans.messages import rescued_signals
from gustline.plans.readings import encode_messages
from gustline.schemas import KAFKA_ENVELOPE, MESSAGE_KEY, READING_FIELDS, SIGNALS
from gustline.sources.inputs import read_fleet, read_table
from tests.support import (
    encode_amqp_timestamp,
    assert_same_rows,
    time_at,
    create_df,
    kafka_message,
    payload,
    collect_rows,
)


def evaluate_expression(spark, expression, inputs, input_type):
    """Evaluate the expression for each input, supplied in column `x`."""
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, [(x,) for x in inputs], f"x {input_type}").select(
                expression
            )
        )
    ]


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [kafka_message(offset, 0, value) for offset, value in enumerate(payloads)],
        KAFKA_ENVELOPE,
    )


def test_parse_device_time(spark):
    cases = {
        "2025-07-09 00:00:05": time_at(5),
        "2025-07-09T00:00:05.25Z": time_at(5.25),
        "2025-07-09T02:00:05+02:00": time_at(5),
        "2025-07-08T20:30:05-0330": time_at(5),
        "2025-07-09T10:00Z": time_at(36_000),
        "2025-07-09T10:00+10:00": time_at(0),
        "10:00:00.1234567890": None,
        "2025-03-09 02:30:00": datetime.datetime(2025, 3, 9, 2, 30),
    }
    cases |= dict.fromkeys(
        [
            "2025-02-30 00:00:00",
            "2025-07-09 24:00:00",
            "0000-01-01 00:00:00",
            "2025",
            "12:30",
            "",
        ]
    )
    assert evaluate_expression(spark, parse_device_time("x"), cases, "string") == list(
        cases.values()
    )


def test_utc_date_and_utc_text_round_down_in_utc(spark):
    times = [
        time_at(-0.000001),
        time_at(0),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999),
        datetime.datetime(2025, 11, 2, 4),
    ]
    assert evaluate_expression(spark, utc_date("x"), times, "timestamp") == [
        time.date() for time in times
    ]
    assert evaluate_expression(spark, utc_text("x"), times, "timestamp") == [
        f"{time:%Y-%m-%d %H:%M:%S}" for time in times
    ]


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    numbers = [2**62 + 1, -1, -7, 0, 6]
    assert evaluate_expression(spark, floor_div("x", 7), numbers, "bigint") == [
        number // 7 for number in numbers
    ]


def test_parse_number_accepts_only_json_number_syntax(spark):
    cases = {"-3": -3.0, " 8.25 ": 8.25, "4.0E-4": 0.0004}
    cases |= dict.fromkeys(
        ["8,2", "NaN", "Infinity", "1e999", "1d", "0x10", "+1", "01", "7\n", "", None]
    )
    assert evaluate_expression(spark, parse_number("x"), cases, "string") == list(
        cases.values()
    )


def test_normalize_double_text_uses_shortest_round_trip_representation(spark):
    cases = {
        8.0: "8.0",
        0.0004: "4.0E-4",
        1e7: "1.0E7",
        -8e23: "-8.0E23",
        7.15154e20: "7.15154E20",
        math.nan: "NaN",
    }
    cases |= {
        2.0**-44: "5.684341886080802E-14",
        1.2345678901234568e-5: "1.2345678901234568E-5",
    }
    assert evaluate_expression(
        spark, normalize_double_text(col("x").cast("string")), cases, "double"
    ) == list(cases.values())


def test_payload_text_replaces_invalid_utf8_bytes(spark):
    cases = {b"a\xff\xfeb": "a��b", "Süd".encode(): "Süd", b"": "", None: None}
    assert evaluate_expression(spark, payload_text("x"), cases, "binary") == list(
        cases.values()
    )


def test_may_contain_matches_escaped_field_names(spark):
    cases = {
        b'{"temperature":1}': True,
        b'{"t\\u0065mperature":1}': True,
        b'{"rpm":1}': False,
    }
    assert evaluate_expression(
        spark, may_contain("x", "temperature"), cases, "binary"
    ) == list(cases.values())


def test_mistyped_field_is_null_and_malformed_payload_is_all_null(spark):
    cases = {
        b'{"rpm":"8.5","deviceId":"a","angle":2}': ("a", None, 2.0),
        b'{"rpm":{"angle":1},"deviceId":"a"}': ("a", None, None),
        b'{"Rpm":1,"deviceId":"\\u00e9","angle":NaN}': ("é", None, math.nan),
    }
    cases |= dict.fromkeys(
        [b'{"deviceId":"a","rpm":1', b'[{"deviceId":"a"}]', b"{'deviceId':'a'}", None],
        (None,) * 3,
    )
    readings = with_reading(create_messages_df(spark, cases)).select(
        "msg_offset", "deviceId", "rpm", "angle"
    )
    assert_same_rows(
        readings, [(offset, *fields) for offset, fields in enumerate(cases.values())]
    )


def test_reading_decodes_identically_unbatched_and_in_max_size_batch(spark):
    single_payload = payload("WindTurbine-1", 5, rpm=8.5, angle="bad")
    batch_size = (256 * 1024 - 2) // (len(single_payload) + 1)
    elements = explode_batches(
        create_messages_df(
            spark,
            [single_payload, b"[" + b",".join([single_payload] * batch_size) + b"]"],
        )
    )
    (reading,) = collect_rows(
        with_reading(create_messages_df(spark, [single_payload])).select(
            *READING_FIELDS
        )
    )
    expected = [
        (0, 0, *reading),
        *((1, position, *reading) for position in range(batch_size)),
    ]
    assert_same_rows(
        elements.select("msg_offset", "position", *READING_FIELDS), expected
    )


def test_rescued_signals_match_mistyped_and_undeclared_fields(spark, data_dir):
    readings = with_reading(read_table(spark, data_dir, "kafka_messages"))
    expected = {}
    for partition, offset, value, *fields in collect_rows(
        readings.select(*MESSAGE_KEY, "payload", *READING_FIELDS)
    ):
        reading = dict(zip(READING_FIELDS, fields, strict=True))
        with suppress(ValueError, TypeError, AttributeError):
            for key, field_value in json.loads(value).items():
                if field_value is not None and reading.get(key) is None:
                    reason = "mistyped" if key in reading else "undeclared"
                    expected[partition, offset, key] = (
                        reading["deviceId"],
                        field_value,
                        reason,
                    )
    rescued = collect_rows(rescued_signals(spark, data_dir))
    assert len(rescued) == len(expected)
    for partition, offset, device, key, json_type, text, reason in rescued:
        assert (
            device,
            text if json_type == "string" else json.loads(text),
            reason,
        ) == expected[partition, offset, key]


def test_enqueued_time_decodes_identically_in_python_and_sql(spark):
    encoded = encode_amqp_timestamp(time_at(3.789))
    message = create_df(
        spark,
        [kafka_message(0, 0, b"", **{headers.ENQUEUED_TIME: encoded})],
        KAFKA_ENVELOPE,
    )
    headers.register_sql_functions(spark)
    sql_result = spark.sql(
        f"SELECT decode_enqueuedtime_sql(X'{encoded.hex()}'), decode_enqueued_at(X'{encoded.hex()}')"
    )
    assert collect_rows(decode_envelope(message).select("enqueuedtime")) == [
        ("2025-07-09 00:00:03",)
    ]
    assert collect_rows(sql_result) == [("2025-07-09 00:00:03", time_at(3.789))]


def test_encoded_messages_round_trip_to_stored_readings(spark, data_dir):
    def normalize_value(value):
        if isinstance(value, datetime.datetime):
            return value.replace(microsecond=0)
        return None if isinstance(value, float) and not math.isfinite(value) else value

    turbines, weather, _ = read_fleet(spark, data_dir)
    stored = collect_rows(
        turbines.unionByName(weather, allowMissingColumns=True).select(*READING_FIELDS)
    )
    encoded = encode_messages(spark, data_dir).select(
        encode("value", "utf-8").alias("payload")
    )
    decoded = collect_rows(with_reading(encoded).select(*READING_FIELDS))
    assert sorted(map(repr, decoded)) == sorted(
        repr(tuple(map(normalize_value, row))) for row in stored
    )


def test_encoded_messages_are_strict_json_with_ordered_fields_and_alert_flag(
    spark, awkward_dir
):
    expected_fields = {
        "weather": ["timestamp", "deviceId", *SIGNALS[:4]],
        "turbine": ["timestamp", "deviceId", "rpm", "angle"],
    }
    for kind, device, time, value, alert in collect_rows(
        encode_messages(spark, awkward_dir)
    ):
        message = json.loads(value, parse_constant=pytest.fail)
        assert list(message) == expected_fields[kind]
        assert (message["deviceId"], message["timestamp"]) == (
            device,
            time and str(time),
        )
        assert (alert is None) == (kind == "turbine")
        if message.get("temperature") is not None:
            assert alert == json.dumps(message["temperature"] > 30)
