"""Small test tables of edge cases that are rare in real data. All data, including malformed payloads, is synthetic."""

import datetime
import random
from functools import cache

from tests.support import DAY, BASE_TIME, encode_amqp_timestamp, time_at, payload

NAN, INF = float("nan"), float("inf")

TURBINES = ["WindTurbine-0"] * 8 + [
    "WindTurbine-1",
    "WindTurbine-2",
    "WindTurbine-3",
    "WindTurbine-4",
    "WindTurbine-9",
]
STATIONS = ["WeatherCapture"] * 8 + [
    "WeatherCapture-1",
    "WeatherCapture-spare",
    "WeatherCapture-9",
]
EDGE_CASE_DEVICE_IDS = [
    None,
    "",
    " WindTurbine-0",
    "windturbine-0",
    "風車-7",
    "Ｗ",
    "\U0001f32c",
    "WindTurbine-1",
    "WeatherCapture",
]
DIRECTIONS = ["NW", "W", "SW", "W", " w ", "nw", "", " ", "Süd", "\tW", None]
NUMERIC_STRINGS = ["8.25", "-3", " 7 ", "4.0E-4"]
NUMERIC_STRINGS += [
    "1e999",
    "08",
    ".5",
    "5.",
    "+1",
    "1d",
    "8,2",
    "7\n",
    "NaN",
    "",
    "W",
    None,
]

# Offsets from BASE_TIME to a midnight, the model cutoffs, the test time zone's spring DST gap and the Unix epoch.
ORIGINS = [
    (timestamp - BASE_TIME).total_seconds()
    for timestamp in (
        BASE_TIME,
        datetime.datetime(2025, 7, 3),
        datetime.datetime(2025, 7, 11),
        datetime.datetime(2025, 3, 9, 2, 30),
        datetime.datetime(1970, 1, 1),
    )
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b'"text"',
    b"boot ok",
    b"~\xff\xfe~",
    '{"deviceId":"風車'.encode()[:-1],
    b'{"deviceId":"WindTurbine-0","rpm":"fast","ang',
    b'[{"deviceId":"WindTurbine-0","rpm":1}]',
    b'{"DeviceId":"WindTurbine-0","rpm":1}',
    b'{"unparsed":"x","gearbox":{"deviceId":"inner","temperature":61}}',
    b'{"timestamp":"2025-02-30 00:00:00","deviceId":"WindTurbine-0","rpm":[1],"angle":true}',
    b'{"timestamp":1751846400,"deviceId":"WindTurbine-0","rpm":"8.5","angle":{"a":1}}',
    b'{"timestamp":"2025-07-09T01:30:00.25+02:00","deviceId":"WindTurbine-\\u0030","rpm":1,"angle":2}',
    b' {\n"t\\u0065mperature": 31, "deviceId": "WeatherCapture", "timestamp": "2025-07-0\\u0039 00:00:01"}\n',
    b'{"timestamp":"2025-07-08T23:00:00-02:00","deviceId":"WeatherCapture","temperature":NaN,"rpm":3,"angle":4}',
    b'{"timestamp":"0001-01-01 00:00:00","deviceId":"WindTurbine-1","rpm":0.0004,"angle":12345678.5}',
    b'{"timestamp":"9999-12-31 23:59:59","deviceId":"WeatherCapture-1","temperature":-0.0}',
]


def _random_times(draw: random.Random, count: int) -> list[float]:
    """Generate time offsets around each origin, with many ties and many gaps exactly at the rule thresholds."""
    times = []
    for origin in ORIGINS:
        current_time = origin - 700
        for _ in range(count // len(ORIGINS)):
            current_time += draw.choice(
                [0, 0, 0.25, 0.5, 1, 1, 2, 3, 3, 3, 5, 10] * 4 + [60, 60, 60.25, 300]
            )
            times.append(current_time)
    return times


def _random_device_id(draw: random.Random, typical_ids: list[str]) -> str | None:
    return draw.choice(EDGE_CASE_DEVICE_IDS if draw.random() < 0.08 else typical_ids)


def _random_signal(draw: random.Random, typical_values: list[float]) -> float | None:
    return draw.choice(
        [None, NAN, INF, -INF, -1.0, 0.0, 360.0, 655.35]
        if draw.random() < 0.12
        else typical_values
    )


def _random_turbine_signals(draw: random.Random, seconds: float) -> dict:
    is_flatlined = seconds // 200 % 3 > 0
    return {
        "rpm": _random_signal(
            draw, [8.0] * 12 + [8.5] if is_flatlined else [round(draw.gauss(8, 1), 3)]
        ),
        "angle": _random_signal(draw, [round(draw.gauss(7, 1), 1)]),
    }


def _random_weather_signals(draw: random.Random) -> dict:
    return {
        "temperature": _random_signal(draw, [29.5, 30.0, 30.5, 31.0, 31.5, 32.0, 33.0]),
        "humidity": _random_signal(draw, [40.0, 55.5, 100.0]),
        "windspeed": _random_signal(draw, [2.0, 3.5, 3.99, 4.0, 7.25]),
        "winddirection": draw.choice(DIRECTIONS),
    }


def _random_payload(draw: random.Random, seconds: float) -> bytes | None:
    if draw.random() < 0.1:
        return draw.choice(MALFORMED_PAYLOADS)
    device_time = seconds + draw.choice(
        [0] * 12 + [-1, 1, -60, -61, 60, 61, 3600, 3601, -2 * 86400]
    )
    if draw.random() < 0.5:
        return payload(
            _random_device_id(draw, TURBINES),
            device_time,
            **_random_turbine_signals(draw, seconds),
        )
    return payload(
        _random_device_id(draw, STATIONS), device_time, **_random_weather_signals(draw)
    )


def _random_headers(draw: random.Random, seconds: float) -> list | None:
    if draw.random() < 0.05:
        return draw.choice([None, [], [None]])
    amqp_time = encode_amqp_timestamp(
        time_at(abs(seconds) if time_at(seconds).year < 1971 else seconds)
    )
    edge_case_times = [
        None,
        b"",
        amqp_time[:5],
        amqp_time + b"\0",
        b"\x83" + b"\xff" * 8,
        b"\0" + amqp_time[1:],
    ]
    edge_case_times += [
        b"\x83" + (253_402_300_799_999 + overflow_ms).to_bytes(8)
        for overflow_ms in (0, 1)
    ]
    headers = [
        ("iothub-enqueuedtime", amqp_time),
        ("iothub-connection-device-id", draw.choice([b"gw", b"g\xffw", None])),
    ]
    for key in ("weatherAlert", "equipmentAlert"):
        headers.append(
            (
                key,
                draw.choice([b"true", b"false"] * 5 + [b"True", b"true ", b"1", None]),
            )
        )
    extras = [
        ("iothub-enqueuedtime", draw.choice(edge_case_times)),
        ("IoTHub-EnqueuedTime", amqp_time),
        (None, b"x"),
    ]
    headers += [
        extra
        for extra in (*extras, ("weatherAlert", None), ("\U0001f32c", b""))
        if draw.random() < 0.15
    ]
    headers = [{"key": key, "value": value} for key, value in headers] + [None] * (
        draw.random() < 0.1
    )
    draw.shuffle(headers)
    return headers


def _random_message_log(
    draw: random.Random, count: int, payload_factory
) -> list[tuple]:
    """Generate message envelopes with offset gaps and duplicate payloads."""
    rows, offset = [], 2**32 - 300
    for seconds in _random_times(draw, count):
        offset += draw.choice([1] * 20 + [2, 70_000])
        sender = draw.choice(["gw-a"] * 8 + ["gw-b", "", None, "WindTurbine-0"])
        sender, value = (
            rows[-1][3:]
            if rows and draw.random() < 0.1
            else (sender, payload_factory(draw, seconds))
        )
        rows.append(
            (draw.choice([0] * 6 + [1]), offset, time_at(seconds), sender, value)
        )
    return rows


def _gateway_chain_rows() -> list[tuple]:
    """Generate messages that link gateways into one long chain whose order differs from their name order."""
    gateways = [f"relay-{i * 7 % 23:02}" for i in range(23)]
    return [
        (
            7,
            2 * edge + endpoint,
            time_at(edge),
            gateways[edge + endpoint],
            payload(f"Meter-{edge}", edge),
            None,
        )
        for edge in range(22)
        for endpoint in (0, 1)
    ]


def _random_date_and_timestamp(draw: random.Random, seconds: float) -> tuple:
    """Generate a partition date and a timestamp that are occasionally null or mismatched."""
    timestamp = None if draw.random() < 0.03 else time_at(seconds)
    return (
        draw.choice([None, datetime.date(2025, 6, 28)])
        if draw.random() < 0.05
        else time_at(seconds).date()
    ), timestamp


@cache
def awkward_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled edge-case rows for every input table, keyed by table name."""
    draw = random.Random(seed)
    turbine_times = _random_times(draw, 1200)
    turbine_rows = [
        (
            *_random_date_and_timestamp(draw, seconds),
            _random_device_id(draw, TURBINES),
            *_random_turbine_signals(draw, seconds).values(),
        )
        for seconds in turbine_times
    ]
    weather_rows = []
    for seconds in _random_times(draw, 1000):
        (date, timestamp), (temperature, *other_signals) = (
            _random_date_and_timestamp(draw, seconds),
            _random_weather_signals(draw).values(),
        )
        weather_rows.append(
            (
                date,
                _random_device_id(draw, STATIONS),
                timestamp,
                NAN if temperature is None else temperature,
                *other_signals,
            )
        )

    def make_batched_payload(draw: random.Random, _: float) -> bytes | None:
        elements = [
            _random_payload(draw, draw.choice(turbine_times)) or b"null"
            for _ in range(draw.randrange(1, 6))
        ]
        if draw.random() < 0.2:
            return draw.choice([*MALFORMED_PAYLOADS, *elements * 5])
        return (
            b"["
            + b",".join(element if element.strip() else b"null" for element in elements)
            + b"]"
        )

    signal_keys = [
        "rpm",
        "angle",
        "temperature",
        "humidity",
        "windspeed",
        "winddirection",
        "RPM",
        "vibration",
    ]
    site_by_device = {
        "WindTurbine-9": None,
        "WeatherCapture-9": None,
        "WindTurbine-4": 1,
        "WeatherCapture-1": 1,
        "idle": 2,
    }
    registered_devices = sorted(
        {*TURBINES, *STATIONS, "", "idle", *(f"Meter-{i}" for i in range(22))}
    )
    tables = {
        "kafka_messages": [
            *(
                (*row, _random_headers(draw, (row[2] - BASE_TIME).total_seconds()))
                for row in _random_message_log(draw, 1200, _random_payload)
            ),
            *_gateway_chain_rows(),
        ],
        "hub_events": _random_message_log(draw, 1000, _random_payload),
        "batched_messages": _random_message_log(draw, 400, make_batched_payload),
        "turbine_history": [*turbine_rows, *turbine_rows[:50], *[(None,) * 5] * 3],
        "weather_history": [*weather_rows, *weather_rows[:50]],
        "signal_history": [
            (
                None,
                _random_device_id(draw, TURBINES),
                _random_date_and_timestamp(draw, seconds)[1],
                draw.choice(signal_keys),
                draw.choice(NUMERIC_STRINGS),
            )
            for seconds in _random_times(draw, 200) * 4
        ],
        "sensor_samples": [
            (
                0,
                draw.randrange(-25, 25),
                time_at(seconds),
                20.0,
                _random_signal(draw, [71.3]),
                draw.choice(DIRECTIONS),
            )
            for seconds in _random_times(draw, 150)
        ],
        "devices": [
            (name, site_by_device.get(name, 0), None if name.endswith("1") else "Q2")
            for name in registered_devices
        ],
    }
    for rows in tables.values():
        draw.shuffle(rows)
    delays = [0] * 8 + [-3600, 3 * DAY]
    arrival_rows = [
        (time_at(seconds + draw.choice(delays)), *row)
        for seconds, row in zip(turbine_times, turbine_rows, strict=True)
    ]
    return {**tables, "turbine_arrivals": arrival_rows}
