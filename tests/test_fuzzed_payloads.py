"""Fuzz tests that check decoding against Python's JSON parser, using randomly generated and truncated payloads."""

import datetime
import json
import random
from collections import Counter

import pytest

from gustline.analytics.messages import batch_profiles, observed_fields
from gustline.operators.decode import explode_batches, with_reading
from gustline.operators.route import find_messages_without_device_id
from gustline.schemas import KAFKA_ENVELOPE, READING_FIELDS, READING_TYPES
from tests.support import assert_same_rows, time_at, create_df, kafka_message

TIMES = {
    "2025-07-09 00:00:05": time_at(5),
    "2025-07-09T02:00:05.123456+02:00": time_at(5.123456),
    "2025-13-09 00:00:05": None,
}
TEXTS = ["", " ", "W", "8.5", 'a"b\\', "}],", "風\U0001f32c", "\n\0", None]
NUMBERS = [0, -3, 10**25, 8.25, -0.0, 1e-7, 1.5e300, 0.1 + 0.2, float("nan")]
NESTED = [
    True,
    [],
    {},
    [1, [2, {"rpm": 3}]],
    {"deviceId": "inner", "angle": {"rpm": [4]}},
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def random_object(rng: random.Random) -> dict:
    choices = {
        "timestamp": [*TIMES] * 8 + TEXTS + NUMBERS + NESTED,
        "double": NUMBERS * 3 + TEXTS + NESTED,
    }
    names = rng.sample(
        [*READING_FIELDS, "RPM", "unparsed", "_corrupt_record", "a.b", ""],
        rng.randrange(7),
    )
    return {
        name: rng.choice(choices.get(READING_TYPES.get(name, "double"), TEXTS))
        for name in names
    }


def random_payload(rng: random.Random) -> bytes:
    elements = [
        random_object(rng) if rng.random() < 0.85 else rng.choice(TEXTS + NESTED + [7])
        for _ in range(3)
    ]
    value = rng.choice([elements[0], elements[: rng.randrange(4)]])
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return (text[: rng.randrange(len(text))] if rng.random() < 0.3 else text).encode()


def parsed(payload: bytes) -> object:
    try:
        return json.loads(payload)
    except ValueError:
        return "unreadable"


def expected_reading(value: object) -> tuple:
    def cast_field(
        field_value: object, data_type: str
    ) -> datetime.datetime | float | str | None:
        if data_type == "double":
            return float(field_value) if type(field_value) in (int, float) else None
        return TIMES.get(str(field_value)) if data_type == "timestamp" else field_value

    fields = value if isinstance(value, dict) else {}
    return tuple(
        cast_field(fields.get(name), data_type)
        for name, data_type in READING_TYPES.items()
    )


def parse_json_elements(value: object) -> list | None:
    elements = [value] if isinstance(value, dict) else value
    is_valid_batch = isinstance(elements, list) and all(
        isinstance(element, dict | None) for element in elements
    )
    return elements if is_valid_batch else None


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(13)
    return [random_payload(rng) for _ in range(20_000)]


@pytest.fixture(scope="module")
def values(payloads):
    return list(map(parsed, payloads))


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return create_df(
        spark,
        [kafka_message(offset, 0, value) for offset, value in enumerate(payloads)],
        KAFKA_ENVELOPE,
    )


@pytest.mark.parametrize("fields", [READING_FIELDS, READING_FIELDS[:2]])
def test_readings(messages, values, fields):
    expected = [
        (offset, *expected_reading(value)[: len(fields)])
        for offset, value in enumerate(values)
    ]
    assert_same_rows(
        with_reading(messages, fields).select("msg_offset", *fields), expected
    )


def test_batch_elements(messages, values):
    expected = [
        (offset, position, *expected_reading(element))
        for offset, value in enumerate(values)
        for position, element in enumerate(parse_json_elements(value) or [])
    ]
    assert_same_rows(
        explode_batches(messages).select("msg_offset", "position", *READING_FIELDS),
        expected,
    )


def test_readable_batches(messages, values):
    expected = [
        (offset, parse_json_elements(value) is not None)
        for offset, value in enumerate(values)
    ]
    assert_same_rows(
        batch_profiles(messages).select("msg_offset", "readable"), expected
    )


def test_quarantine_reasons(messages, payloads, values):
    expected = [
        (
            offset,
            (
                "no_device"
                if isinstance(value, dict)
                else "not_object" if payloads[offset] else "empty"
            ),
        )
        for offset, value in enumerate(values)
        if not isinstance(value, dict) or value.get("deviceId") is None
    ]
    assert_same_rows(
        find_messages_without_device_id(messages).select("msg_offset", "reason"),
        expected,
    )


def test_observed_fields(messages, values):
    fields = (
        item for value in values if isinstance(value, dict) for item in value.items()
    )
    counts = Counter(
        (name, JSON_TYPES.get(type(field_value), "number"))
        for name, field_value in fields
    )
    expected = [(*key, n) for key, n in counts.items()]
    assert_same_rows(
        observed_fields(messages).select("field", "json_type", "n"), expected
    )
