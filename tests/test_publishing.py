"""Tests that published messages accurately serialize the measured or stored values."""

import json
import math
import random
from datetime import datetime

from pyspark.sql.functions import col

from sensorlake.functions import formatting
from sensorlake.operators import publishing
from sensorlake.plans import ingest
from sensorlake.schema import ARCHIVE, READING, SAMPLE, WIRE_FIELDS
from sensorlake.sources.datasets import READINGS
from tests.builders import START, at, make_df
from tests.compare import assert_same_rows


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(0)
    midpoints = [n / 1000 for n in range(-20_005, 100_000, 10)]
    values = [
        math.nextafter(mid, target) for mid in midpoints for target in (mid, -1e9, 1e9)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 19) for _ in range(5_000)]
    rounded_col = formatting.round_to_hundredths(col("value"))
    rounded_df = make_df(spark, zip(values), {"value": "double"}).withColumn(
        "rounded", rounded_col
    )
    formatted_df = rounded_df.withColumn(
        "text", formatting.format_hundredths(col("rounded"))
    )
    for value, rounded, text in formatted_df.collect():
        assert rounded == round(value, 2)
        assert text == f"{value:z.2f}".removesuffix("0")


def test_large_values_are_formatted_without_scientific_notation(spark):
    formatted_df = make_df(spark, [(1e19,), (-1.5e300,)], {"value": "double"}).select(
        formatting.format_hundredths(formatting.round_to_hundredths(col("value")))
    )
    assert_same_rows(
        formatted_df, [("1" + "0" * 19 + ".0",), ("-15" + "0" * 299 + ".0",)]
    )


def test_sample_messages_match_json_dumps(spark):
    samples = [
        (4, 1, 2, at(hours=2.5), 21.125, 59.999),
        (3, 1, 1, at(hours=2.5), -0.001, 40.1),
        (2, 1, 1, at(hours=1), math.nan, 50.0),
        (1, 2, 5, at(hours=3, microseconds=1_000), 2.675, 80.0),
    ]
    expected = [
        ("sensor_1", "2025-03-09T02:30:00", 0.0, 40.1, 0),
        ("sensor_2", "2025-03-09T02:30:00", 21.12, 60.0, 1),
        ("sensor_5", "2025-03-09T03:00:00.001000", 2.67, 80.0, 0),
    ]
    assert_same_rows(
        publishing.samples_to_messages(make_df(spark, samples, SAMPLE)),
        [(json.dumps(dict(zip(WIRE_FIELDS, values))),) for values in expected],
    )


def test_republished_table_round_trips(spark, awkward_dir):
    stored_rows = READINGS.read(spark, awkward_dir).collect()
    complete_rows = [row for row in stored_rows if None not in tuple(row)]
    republished_df = ingest.republish_table(spark, awkward_dir)
    actual = republished_df.select(*READING).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, complete_rows))
    messages = republished_df.select("message").collect()
    assert_same_rows(ingest.encode_json(spark, awkward_dir), messages)
    for row in republished_df.collect():
        fields = json.loads(row.message, parse_constant=int)
        assert list(fields) == list(WIRE_FIELDS)
        assert fields["timestamp"] == row.timestamp_text == row.event_ts.isoformat()


def test_debug_lines_use_shortest_timestamp_format_and_round_half_away_from_zero(spark):
    cases = {
        (datetime(2025, 3, 9, 2, 30), 21.25): "TS=2025-03-09T02:30, Temp=21.3",
        (datetime(2025, 3, 9, 2, 0, 10), 21.15): "TS=2025-03-09T02:00:10, Temp=21.2",
        (
            datetime(2025, 3, 9, 2, 0, 0, 500_000),
            -0.04,
        ): "TS=2025-03-09T02:00:00.500, Temp=-0.0",
        (
            datetime(1970, 1, 1, 0, 0, 0, 100),
            1e7,
        ): "TS=1970-01-01T00:00:00.000100, Temp=10000000.0",
        (START, -math.inf): "TS=2025-03-09T00:00, Temp=-Infinity",
    }
    readings_df = make_df(
        spark, [("a%s", event_ts, value, None, 1234) for event_ts, value in cases]
    )
    assert_same_rows(
        readings_df.select(formatting.debug_line()),
        [
            (f"DEBUG POJO: ID=a%s, {fragment}, RecordID=1234",)
            for fragment in cases.values()
        ],
    )


def test_uses_only_latest_upload_of_each_archive(spark):
    archives = [
        (1, "a", START, "superseded"),
        (2, "a", START, "one\r\ntwo\rthree\n\ufeffmarked\none"),
        (3, "b", START, "superseded by a null"),
        (4, "b", START, None),
    ]
    lines_df = publishing.get_latest_archive_lines(make_df(spark, archives, ARCHIVE))
    assert_same_rows(lines_df, [("one",), ("two",), ("three",), ("one",)])
