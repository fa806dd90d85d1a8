"""Test data builders. All data is synthetic, including the malformed payloads."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import MESSAGE, READING, Schema, to_ddl
from tests.compare import DATASETS

START = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_BOTH_UNICODE_FORMS = ["sonde_\xe9", "sonde_e\u0301"]
_EDGE_CASE_IDS = [
    None,
    "",
    "null",
    "Sensor_1",
    "sensor_1\n",
    'rack "b"\\1',
    *_BOTH_UNICODE_FORMS,
]
_WRONG_CLOCK_TIMES = [datetime(1969, 12, 30), datetime(2036, 2, 7)]
_EDGE_CASE_MEASURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -999.0,
    255.0,
    -0.04,
]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def payload(**json_values: str | None) -> bytes:
    """Build a producer payload, overriding fields with raw JSON values. `None` omits a field."""
    fields = {
        "device_id": '"sensor_1"',
        "timestamp": '"2025-03-09T02:30:00.123456"',
        "temperature": "21.5",
        "humidity": "55.25",
        "record_id": "7",
    } | json_values
    members = (
        f'"{name}": {value}' for name, value in fields.items() if value is not None
    )
    return ("{" + ", ".join(members) + "}").encode()


def encode_reading(
    device_id: str, event_ts: datetime, temperature: float = 21.5, record_id: int = 7
) -> bytes:
    """Serialize a reading as a message payload."""
    return payload(
        device_id=json.dumps(device_id),
        timestamp=json.dumps(event_ts.isoformat()),
        temperature=str(temperature),
        record_id=str(record_id),
    )


def make_arrow_table(rows: Iterable[tuple], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema = READING
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_log_df(
    spark: SparkSession, payloads: Iterable[bytes | None], start_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets, all logged at `START`."""
    return make_df(
        spark,
        [(offset, START, body) for offset, body in enumerate(payloads, start_offset)],
        MESSAGE,
    )


def write_datasets(data_dir: Path, rows_by_dataset: Mapping[str, list[tuple]]) -> str:
    """Write every dataset (empty by default) as Parquet, with small row groups so reads can split."""
    for dataset in DATASETS:
        table = make_arrow_table(rows_by_dataset.get(dataset.name, []), dataset.columns)
        pq.write_table(table, data_dir / f"{dataset.name}.parquet", row_group_size=500)
    return str(data_dir)


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate datasets with many ties, drawing times and measurements from few boundary values."""
    rng = random.Random(seed)
    readings = [_random_reading(rng) for _ in range(2_500)]
    readings += [
        ("stuck", at(minutes=n), 20.0 + n // 6 % 2, 50.0, n) for n in range(300)
    ]
    readings += [("frozen", at(minutes=n), 21.3, 50.0, n) for n in range(500)]
    readings += rng.choices(readings, k=200) + [readings[0]] * 300
    rng.shuffle(readings)

    def generate_message() -> bytes | None:
        reading = rng.choice(readings) if rng.random() < 0.3 else _random_reading(rng)
        return _random_payload(rng, reading)

    def generate_archive() -> str:
        lines = (generate_message() or b"" for _ in range(rng.randrange(20)))
        line_ending = rng.choice(["\n", "\r\n", "\r", "\n\n"])
        return line_ending.join(line.decode(errors="replace") for line in lines)

    corrections = [
        (
            n,
            at(days=rng.randrange(2)),
            rng.choice(["upsert", "upsert", "delete", "DELETE", None]),
        )
        + (target[0], target[1], rng.choice([None, 22.0]), 60.0, target[4])
        for n, target in enumerate(
            rng.choices([*readings[:80], _random_reading(rng)], k=200)
        )
    ]
    measurements = [
        21.125,
        21.375,
        2.675,
        1.005,
        0.995,
        59.999,
        -0.001,
        -3.335,
        60.0,
        *_EDGE_CASE_MEASURES,
    ]
    fault_labels = [True, False, None]
    return {
        "sensor_readings": readings,
        "sensor_messages": [
            (7 * n + 5, _random_timestamp(rng), generate_message())
            for n in range(2_000)
        ],
        "sensor_samples": [
            (n, rng.choice([1, 1, 2, 3]), rng.randrange(4), _random_timestamp(rng))
            + (rng.choice(measurements), rng.choice(measurements))
            for n in range(800)
        ],
        "message_archives": [
            (
                n,
                f"dump-{rng.randrange(15)}",
                START,
                rng.choice([generate_archive(), generate_archive(), "", None]),
            )
            for n in range(30)
        ],
        "reading_corrections": corrections + corrections[:20],
        "fault_reports": [
            (
                n,
                _random_device_id(rng),
                date(2025, 3, rng.randrange(6, 13)),
                rng.choice(fault_labels),
            )
            for n in range(60)
        ],
    }


def _random_device_id(rng: random.Random) -> str | None:
    typical_id = f"sensor_{rng.randrange(2, 6)}"
    return rng.choice(["sensor_1", "sensor_1", typical_id, rng.choice(_EDGE_CASE_IDS)])


def _random_timestamp(rng: random.Random) -> datetime:
    start = rng.choice([START - timedelta(days=3)] * 40 + _WRONG_CLOCK_TIMES)
    jitter_micros = rng.choice(
        [0, 0, 0, 1, -1, 1_000, 30_000_000, rng.randrange(900_000_000)]
    )
    return start + timedelta(
        minutes=15 * rng.randrange(6 * 96), microseconds=jitter_micros
    )


def _random_reading(rng: random.Random) -> tuple:
    def sample_measurement(*typical_values: float) -> float | None:
        return rng.choice(_EDGE_CASE_MEASURES if rng.random() < 0.1 else typical_values)

    return (
        _random_device_id(rng),
        _random_timestamp(rng) if rng.random() < 0.98 else None,
        sample_measurement(
            15.0,
            21.25,
            21.15,
            27.99,
            28.0,
            30.0,
            30.01,
            35.0,
            round(rng.uniform(15, 35), 2),
        ),
        sample_measurement(
            40.0, 44.99999999999999, 45.0, 80.0, round(rng.uniform(40, 80), 2)
        ),
        rng.choice([None, -1, 0, 2**53 + 1, *range(20)]),
    )


def _random_payload(rng: random.Random, reading: tuple) -> bytes | None:
    device_id, event_ts, temperature, humidity, record_id = reading
    iso_timestamp = event_ts and event_ts.isoformat()
    values = {
        "device_id": json.dumps(device_id, ensure_ascii=rng.random() < 0.5),
        "timestamp": json.dumps(iso_timestamp),
        "temperature": json.dumps(temperature),
        "humidity": json.dumps(humidity),
        "record_id": json.dumps(record_id),
    }
    overrides = [
        {"timestamp": f'"{iso_timestamp}+07:00"'},
        {"timestamp": f'"{event_ts}"'},
        {"timestamp": f'"{event_ts}"', "humidity": None},
        {
            "timestamp": rng.choice(
                ["1741487400", "1741487400123", "174148740", '"1741487400"']
            )
        },
        {"temperature": f'" {values["temperature"]} "'},
        {"temperature": rng.choice(["true", "[1]", '"warm"'])},
        {"battery": rng.choice(["90", "90.5", '"90"', "null"])},
        {rng.choice(list(values)): None},
    ]
    encoded = payload(**values | (rng.choice(overrides) if rng.random() < 0.3 else {}))
    malformed_payloads = [
        None,
        b"",
        encoded[:-1],
        encoded + b" crc",
        encoded.replace(b"_1", b"\xe6\xb8"),
        b'{"x": 1, "x": [], ' + encoded[1:],
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.1 else encoded
