"""Tests for message validation and type coercion. All payloads are synthetic."""

import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from sensorlake.functions import tokens
from sensorlake.operators import parsing
from sensorlake.schema import READING, WIRE_FIELDS
from tests.builders import make_log_df, payload
from tests.compare import assert_same_rows

BASE_PAYLOAD = payload()
BASE_TIME = datetime(2025, 3, 9, 2, 30, 0, 123456)
BASE_READING = dict(zip(READING, ("sensor_1", BASE_TIME, 21.5, 55.25, 7)))
HALF_PAST_TWO = datetime(2025, 3, 9, 2, 30)
HUGE_INTEGER = "-12345678901234567890123456789012345678901234"

ACCEPTED_VALUES = {
    "device_id": {
        "42": "42",
        HUGE_INTEGER: HUGE_INTEGER,
        "1.0": "1.0",
        "null": "null",
        "true": "true",
        '{"a": 1, "a": 2}': "",
        "[1]": "",
        '"[1]"': "[1]",
        '""': "",
        '" a\\" b\\u0022 c\\\\"': ' a" b" c\\',
        '"\\ud83c\\udf21\\n"': "\U0001f321\n",
    },
    "timestamp": {
        '"2025-03-09T02:30"': HALF_PAST_TWO,
        '"2025-03-09t02:30:00z"': HALF_PAST_TWO,
        '"2025-03-09T02:30:00."': HALF_PAST_TWO,
        '"2025-03-09T02:30-18:00"': HALF_PAST_TWO,
        '"2025-03-09T02:30:00+01:00:30[Europe/Oslo]"': HALF_PAST_TWO,
        '"2025-03-09T02:30:00.123456999"': BASE_TIME,
        '"2024-02-29T00:00:00"': datetime(2024, 2, 29),
        '"1582-10-10T00:00:00"': datetime(1582, 10, 10),
    },
    "temperature": {
        "1e2": 100.0,
        "-999": -999.0,
        "1e999": math.inf,
        '"\\t 21.75 "': 21.75,
        '"+.5E2"': 50.0,
        '"5.f"': 5.0,
        '"NaN"': math.nan,
        '"-Infinity"': -math.inf,
        "true": 1.0,
        **dict.fromkeys(
            ['"inf"', '"nan"', '"22,5"', '"21C"', '""', '"true"', '"\u0662"'], 0.0
        ),
        **dict.fromkeys(["false", "null", "[1]", '{"c": 1}'], 0.0),
    },
    "record_id": {
        "9007199254740993": 2**53 + 1,
        '" +9007199254740993 "': 2**53 + 1,
        "9007199254740993.0": 2**53,
        "-9223372036854775808": -(2**63),
        "-7.9": -7,
        '"1.5e3"': 1500,
        "0.99999999999999999999": 1,
        "true": 1,
        **dict.fromkeys(['"r7"', '"NaN"', '"7\x7f"', '"7L"', "null", "[7]"], 0),
    },
}
BAD_TIMESTAMPS = [
    *("null", "1741487400", "true", '""'),
    *('"2025-03-09"', '"2025-03-09 02:30:00"', '"2025-03-09T02"'),
    *('"2025-02-29T00:00:00"', '"2025-04-31T00:00:00"', '"2025-03-09T24:00:00"'),
    *('"2025-03-09T02:30:60"', '"2025-03-09T02:30:00 "', '"2025-03-09T02:30:00\\n"'),
    *(
        '"2025-03-09T02:30+07"',
        '"2025-03-09T02:30+18:01"',
        '"2025-03-09T02:30[Europe/Oslo]"',
    ),
    *(
        '"2025-03-09T02:30:00.1234567890"',
        '"2025-03-09T02:30.5"',
        '"2025-3-9T02:30:00"',
    ),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'""',
        b"[]",
        b"[" + BASE_PAYLOAD + b"]",
        BASE_PAYLOAD[:-1],
        b"tx> " + BASE_PAYLOAD,
    ),
    *(
        BASE_PAYLOAD.replace(b'"', b"'"),
        BASE_PAYLOAD[:-1] + b",}",
        BASE_PAYLOAD[:-1] + b"/**/}",
        b"\xef\xbb\xbf" + BASE_PAYLOAD,
    ),
    *(
        payload(temperature=text)
        for text in ("NaN", "-Infinity", "021.5", "+1", ".5", "5.")
    ),
    *(payload(device_id='"a\tb"'), payload(note='"\\x"')),
    *(payload(note='"a\t'), payload(note="[1,]")),
]


def parse(spark, payloads):
    parsed_df = parsing.parse_messages(make_log_df(spark, payloads))
    return parsed_df.select("log_offset", *READING, "reject_reason")


def accepted_row(offset, **changes):
    return (offset, *(BASE_READING | changes).values(), None)


def rejected_row(offset, reason):
    return (offset, *[None] * len(READING), reason)


@pytest.mark.parametrize("field", ACCEPTED_VALUES)
def test_values_are_coerced(spark, field):
    column = "event_ts" if field == "timestamp" else field
    cases = ACCEPTED_VALUES[field]
    assert_same_rows(
        parse(spark, [payload(**{field: text}) for text in cases]),
        [accepted_row(n, **{column: value}) for n, value in enumerate(cases.values())],
    )


def test_ignores_formatting_extra_fields_and_trailing_text(spark):
    variants = [
        BASE_PAYLOAD,
        BASE_PAYLOAD.replace(b" ", b""),
        b" \t" + BASE_PAYLOAD.replace(b", ", b",\r\n") + b"\n",
        BASE_PAYLOAD + b' junk "',
        BASE_PAYLOAD + payload(record_id="8"),
        payload(battery="90"),
        payload(Temperature="1", data='{"humidity": 2}', _corrupt_record="3"),
        payload(_misfit="3"),
        b'{"record_id": 99, "timestamp": null, ' + BASE_PAYLOAD[1:],
        b'{"temperature": 99.5, ' + payload(temperature='"21.5"')[1:],
        b'{"humidity": [{"record_id": 8}], ' + BASE_PAYLOAD[1:],
        BASE_PAYLOAD.replace(b"device_id", b"device\\u005fid"),
    ]
    assert_same_rows(parse(spark, variants), map(accepted_row, range(len(variants))))


def test_reject_reason_is_first_validation_failure(spark):
    cases = [
        *((text, "malformed_json") for text in MALFORMED_PAYLOADS),
        *(
            (payload(timestamp=text, humidity=None), "bad_timestamp")
            for text in BAD_TIMESTAMPS
        ),
        *(
            (payload(**dict.fromkeys(list(WIRE_FIELDS)[n:])), f"missing_{name}")
            for n, name in enumerate(WIRE_FIELDS)
        ),
        (BASE_PAYLOAD.replace(b"device_id", b"Device_ID"), "missing_device_id"),
        (b'{"data": ' + BASE_PAYLOAD + b"}", "missing_device_id"),
    ]
    assert_same_rows(
        parse(spark, [text for text, _ in cases]),
        [rejected_row(n, reason) for n, (_, reason) in enumerate(cases)],
    )


def test_optional_numeric_fields_parse_only_json_numbers(spark):
    cases = {
        "90": 90.0,
        "1.5e1": 15.0,
        '"90"': None,
        "true": None,
        "null": None,
        None: None,
    }
    log_df = make_log_df(
        spark, [payload(battery=text) for text in cases] + [payload(signal="-70")]
    )
    parsed_df = parsing.accepted(
        parsing.parse_messages(log_df, optional_numbers=["battery", "signal"])
    )
    assert_same_rows(
        parsed_df.select("log_offset", "battery", "signal"),
        [(n, value, None) for n, value in enumerate(cases.values())]
        + [(len(cases), None, -70.0)],
    )


def test_oversized_payloads_follow_same_validation_rules(spark):
    size = 200_000
    accepted = [
        payload(note='"' + '\\"' * size + '"', record_id='"7"'),
        payload(note="[" * 900 + "]" * 900, record_id='"7"'),
        payload(record_id='"' + " " * size + '7"'),
        payload(temperature='"21.5' + "0" * size + '"'),
        payload(record_id='"7"', **{f"field_{n}": "1" for n in range(size)}),
    ]
    rejected = {
        b"[" * size: "malformed_json",
        b'{"a": ' * size: "malformed_json",
        payload(device_id="[" * size): "malformed_json",
        payload(humidity='{"a": ' * size): "malformed_json",
        b'{"' + b"\\" * size: "malformed_json",
        payload(timestamp='"2025-03-09T02:30Z[' + "x" * size + '"'): "bad_timestamp",
    }
    assert_same_rows(
        parse(spark, [*accepted, *rejected]),
        [*map(accepted_row, range(len(accepted)))]
        + [
            rejected_row(*rejection)
            for rejection in enumerate(rejected.values(), len(accepted))
        ],
    )


def test_limits_nesting_depth_and_number_length_but_not_field_name_length(spark):
    names = ["x" * 60_000, "\U0001f642" * 60_000, '\\u0041\\"' * 30_000]
    valid = [payload(**{name: f'{{"{name}" : "{name}"}}'}) for name in names]
    valid += [payload(deep="[" * 999 + "]" * 999), payload(long="1" * 1_000)]
    invalid = [payload(**{names[0] + "\\x": "1"}), payload(**{names[0] + "\t": "1"})]
    invalid += [payload(deep="[" * 1_000 + "]" * 1_000), payload(long="1" * 1_001)]
    assert_same_rows(parse(spark, valid), map(accepted_row, range(len(valid))))
    assert_same_rows(
        parse(spark, invalid).select("reject_reason"),
        [("malformed_json",)] * len(invalid),
    )


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(0)
    alphabet = b"a\x00\x80\x9f\xbf\xc0\xc3\xe0\xe6\xb8\xf0\xf4\xf5\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5_000)]
    decoded_df = make_log_df(spark, payloads).select(
        "log_offset", tokens.decode_utf8(col("payload"))
    )
    assert_same_rows(
        decoded_df, enumerate(message.decode(errors="replace") for message in payloads)
    )


def test_fuzzed_messages_match_python_reference_parser(spark):
    rng = random.Random(0)
    seeds = [BASE_PAYLOAD] * 30 + [payload(battery="9")] * 10
    for field, cases in ACCEPTED_VALUES.items():
        seeds += [payload(**{field: text}) for text in cases]
    payloads = []
    for _ in range(30_000):
        mutated = bytearray(rng.choice(seeds))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(mutated))
            inserted = rng.choices(
                b'"\\{}[],:.-+eE0139 \t\nTZnf\xe6', k=rng.randrange(2)
            )
            mutated[position : position + rng.randrange(2)] = inserted
        payloads.append(bytes(mutated))
    expected = [(n, *parse_in_python(message)) for n, message in enumerate(payloads)]
    assert 0.1 < sum(row[-1] is None for row in expected) / len(expected) < 0.9
    assert_same_rows(parse(spark, payloads), expected)


def parse_in_python(message):
    def raise_on_constant(constant):
        raise ValueError(constant)

    def reject(reason):
        return (*[None] * len(READING), reason)

    try:
        text = message.decode(errors="replace").lstrip(" \t\r\n")
        fields, _ = json.JSONDecoder(parse_constant=raise_on_constant).raw_decode(text)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return reject("malformed_json")
    values = []
    for name, convert in zip(
        WIRE_FIELDS, (to_text, to_time, to_double, to_double, to_long)
    ):
        if name not in fields:
            return reject(f"missing_{name}")
        values.append(convert(fields[name]))
        if values[-1] is None:
            return reject("bad_timestamp")
    return (*values, None)


class NumericStringMatcher:
    """Matcher that compares equal to any string that parses to the given number."""

    def __init__(self, number):
        self.number = number

    def __eq__(self, text):
        return float(text) == self.number


def to_text(value):
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    if isinstance(value, float):
        return NumericStringMatcher(value)
    return "" if isinstance(value, dict | list) else json.dumps(value)


def to_time(value):
    pattern = (
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{0,9}))?)?"
        r"(?:(?:Z|[+-](\d\d:[0-5]\d(?::[0-5]\d)?))(?:\[[^\]\s]+\])?)?"
    )
    match = isinstance(value, str) and re.fullmatch(
        pattern, value, re.ASCII | re.IGNORECASE
    )
    if not match or (match[8] or "") > "18:00:00":
        return None
    *parts, fraction, _ = match.groups("0")
    try:
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def to_number(value):
    if isinstance(value, str):
        text = value.strip("".join(map(chr, range(33))))
        if re.fullmatch(r"[+-]?\d+", text, re.ASCII):
            return int(text)
        decimal_pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)"
        return (
            float(text.rstrip("dDfF"))
            if re.fullmatch(decimal_pattern, text, re.ASCII)
            else 0
        )
    return value if isinstance(value, int | float) else 0


def to_double(value):
    return float(to_number(value))


def to_long(value):
    number = to_number(value)
    return (
        max(-(2**63), min(int(number), 2**63 - 1)) if abs(float(number)) <= 2**63 else 0
    )
