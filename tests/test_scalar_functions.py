"""Test column functions on synthetic values, including invalid numbers, timestamps and bytes."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyflow.functions import instants, numbers, text, wire
from tests import model
from tests.support import create_dataframe, ms_to_datetime, collect_sorted_rows


def apply_column_function(spark, function, values, data_type):
    df = create_dataframe(spark, enumerate(values), f"id INT, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("id", function(F.col("value"))))
    ]


def test_words_are_split_on_single_spaces(spark):
    expected = {
        "Hello Spark": ["hello", "spark"],
        "hello  spark  ": ["hello", "", "spark"],
        " hello,": ["", "hello,"],
        "": [""],
        "   ": None,
        None: None,
        "a\tb\nc\xa0d \n": ["a\tb\nc\xa0d", "\n"],
        "É E\u0301 ΟΔΟΣ": ["é", "e\u0301", "οδος"],
    }
    assert apply_column_function(spark, text.split_words, expected, "STRING") == list(
        expected.values()
    )


@pytest.mark.parametrize("delimiter", ["|", ".", "\t", " ", "::", "\\"])
def test_delimiters_are_literal(spark, delimiter):
    line = delimiter.join(["Ann", "", "Red", ""])
    fields = apply_column_function(
        spark, lambda value: text.split_fields(value, delimiter), [line], "STRING"
    )
    assert fields == [["ann", "", "red", ""]]


def test_round_to_cents_uses_exact_binary_value(spark):
    rng = random.Random(1)
    known_cases = [0.125, 0.375, 2.665, 2.675, 9.996]
    midpoints = [
        (rng.randrange(10 ** rng.randint(0, 17)) + 0.5) / 100 for _ in range(20_000)
    ]
    neighbors = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (0, math.inf)
    ]
    edge_cases = [
        0.0005,
        0.005,
        0.0051,
        5e-324,
        1.7e308,
        2e23,
        2.0**46 + 0.125,
        math.inf,
        math.nan,
    ]
    values = [
        sign * value
        for sign in (1, -1)
        for value in known_cases + midpoints + neighbors + edge_cases
    ] + [None]
    rounded = apply_column_function(spark, numbers.round_to_cents, values, "DOUBLE")
    assert rounded[:5] == [0.12, 0.38, 2.67, 2.67, 10.0]
    assert [
        (v, r) for v, r in zip(values, rounded) if r != model.round_to_cents(v)
    ] == []


def test_format_double_uses_shortest_representation(spark):
    expected = {
        4.0: "4.0",
        -0.0: "-0.0",
        0.01: "0.01",
        9999999.99: "9999999.99",
        1e7: "1.0E7",
    }
    expected |= {-1.25e7: "-1.25E7", 2e23: "2.0E23", 1e23: "1.0E23", None: None}
    assert apply_column_function(
        spark, numbers.format_double, expected, "DOUBLE"
    ) == list(expected.values())

    rng = random.Random(2)
    values = [
        model.round_to_cents(rng.random() * 10.0 ** rng.randint(0, 40))
        for _ in range(20_000)
    ]
    values += [2.0**power for power in range(200)]
    formatted = apply_column_function(spark, numbers.format_double, values, "DOUBLE")
    assert [
        (v, s) for v, s in zip(values, formatted) if Decimal(s) != Decimal(repr(v))
    ] == []


def test_parse_money_uses_exact_decimal_digits(spark):
    inputs = [
        "0",
        "-0",
        "1.0000005",
        "-1.0000005",
        "1.00000049999999999999999",
        "1.508E-1",
        "5e-7",
    ]
    inputs += [
        "9" * 22,
        "9" * 22 + "." + "9" * 30,
        "9." + "9" * 21 + "e21",
        "1e22",
        "1" + "0" * 22,
    ]
    inputs += [
        "0e99",
        "1e-99999",
        "1e400",
        "12,5",
        "NaN",
        " 1",
        "1\n",
        "+1",
        "01",
        ".5",
        "1d",
        "",
    ]
    parsed = apply_column_function(
        spark, numbers.parse_money, [*inputs, None], "STRING"
    )
    assert parsed == [model.parse_amount(value) for value in [*inputs, None]]


def test_format_money_omits_zero_padding(spark):
    expected = ["0.0", "4.0", "100.0", "-0.125", "0.000001", "1" * 30 + ".5"]
    values = map(Decimal, expected)
    assert (
        apply_column_function(spark, numbers.format_money, values, numbers.MONEY_TOTAL)
        == expected
    )


def test_parse_long_accepts_only_64_bit_integers(spark):
    inputs = [str(2**63 - 1), str(-(2**63)), str(2**63), "1.5", " 1", "true"]
    parsed = apply_column_function(spark, numbers.parse_long, inputs, "STRING")
    assert parsed == [2**63 - 1, -(2**63), None, None, None, None]


def test_parse_instant_accepts_only_valid_utc_timestamps(spark):
    inputs = [
        "2024-02-29T23:59:59.999999999Z",
        "1969-12-31T23:59:59.9995Z",
        "0001-01-01T00:00:00Z",
    ]
    inputs += ["1582-10-10T00:00:00.5Z", "2025-02-30T00:00:00Z", "2025-01-01T24:00:00Z"]
    inputs += [
        "2025-01-01T23:59:60Z",
        "2025-01-01T00:00:00.Z",
        "2025-01-01T00:00:00.0123456789Z",
    ]
    inputs += [
        "2025-01-01",
        "2025-01-01T00:00:00+02:00",
        "2025-01-01T00:00:00Z\n",
        "now",
        "",
        None,
    ]
    parsed = apply_column_function(spark, instants.parse_instant, inputs, "STRING")
    assert parsed == [model.parse_timestamp_ms(value) for value in inputs]


def test_timestamps_are_formatted_and_bucketed_in_utc(spark):
    rng = random.Random(3)
    # Include every half hour of a night when the session time zone skips an hour for DST.
    timestamps = [0, 1500, -1, *range(1_741_478_400_000, 1_741_521_600_000, 1_800_000)]
    timestamps += [rng.randint(-6 * 10**13, 25 * 10**13) for _ in range(2000)]
    formatted = apply_column_function(
        spark, instants.format_instant, timestamps, "BIGINT"
    )
    assert formatted[:2] == ["1970-01-01T00:00:00Z", "1970-01-01T00:00:01.500Z"]
    assert [model.parse_timestamp_ms(value) for value in formatted] == timestamps
    days = apply_column_function(spark, instants.utc_date, timestamps, "BIGINT")
    assert days == [ms_to_datetime(time_ms).date() for time_ms in timestamps]
    for day, monday in zip(
        days, apply_column_function(spark, instants.utc_monday, timestamps, "BIGINT")
    ):
        assert (day - monday).days == day.weekday()


def test_longs_are_encoded_as_eight_big_endian_bytes(spark):
    values = [0, 258, -1, 2**40, 2**63 - 1, -(2**63)]
    encoded = apply_column_function(spark, wire.encode_long, values, "BIGINT")
    assert encoded == [value.to_bytes(8, "big", signed=True) for value in values]
    decoded = apply_column_function(
        spark, wire.decode_long, [*encoded, b"", bytes(4), bytes(12), None], "BINARY"
    )
    assert decoded == values + [None] * 4


def test_only_valid_utf8_is_decoded(spark):
    data = [b"", "é🌱".encode(), b"\xff", b"\xc3", b"\xc0\xaf", b"\xed\xa0\x80", None]
    assert apply_column_function(spark, wire.decode_text, data, "BINARY") == [
        "",
        "é🌱",
        *[None] * 5,
    ]
