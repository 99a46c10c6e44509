"""Test parsing, money arithmetic and CSV splitting, including deliberately malformed input."""

import csv
import datetime as dt
import io
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import transform, when

from tillhouse.functions import money
from tillhouse.functions.csv_fields import field_value, is_valid_record, split_fields
from tillhouse.functions.orders import value_segment
from tillhouse.functions.parsing import (
    finite,
    fold_label,
    parse_date,
    parse_integer,
    parse_number,
)
from tillhouse.operators.literals import literal_rows


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = literal_rows(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_number_accepts_sign_exponent_and_surrounding_spaces(spark):
    cases = {
        "12": 12,
        " 12.50 ": 12.5,
        "+5": 5,
        "-.5": -0.5,
        "5.": 5,
        "12.50e0": 12.5,
        "1E-2": 0.01,
    }
    assert apply_column_function(spark, parse_number, cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_numbers = [
        None,
        "",
        ".",
        "-",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1,250.00",
        "$89",
        "0x10",
        "\t7",
        "7\n",
    ]
    assert set(apply_column_function(spark, parse_number, invalid_numbers)) == {None}


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {
        "0017": 17,
        " -3 ": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "W-17": None,
    }
    assert apply_column_function(spark, parse_integer, cases) == list(cases.values())


def test_parse_date_accepts_only_valid_zero_padded_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-05",
        " 2025-01-05",
        "2025-01-05T00",
        "17/03/2025",
        "2025",
        "unknown",
        None,
    ]
    assert apply_column_function(spark, parse_date, ["2024-02-29", *invalid_dates]) == [
        dt.date(2024, 2, 29)
    ] + [None] * len(invalid_dates)


def test_parse_date_supports_custom_format(spark):
    parsed = apply_column_function(
        spark, lambda col: parse_date(col, "dd/MM/yyyy"), ["17/03/2025", "2025-03-17"]
    )
    assert parsed == [dt.date(2025, 3, 17), None]


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert apply_column_function(
        spark, finite, [math.nan, math.inf, -math.inf, None, -1e308], "double"
    ) == [None] * 4 + [-1e308]


def test_value_segment_lower_bounds_are_exclusive(spark):
    segments = apply_column_function(
        spark, value_segment, [-1.0, 500.0, 500.01, 1000.0, 1000.01], "double"
    )
    assert segments == [
        "Low Value",
        "Low Value",
        "Medium Value",
        "Medium Value",
        "High Value",
    ]


def test_fold_label_lowercases_and_trims_spaces_but_preserves_accents(spark):
    assert apply_column_function(
        spark, fold_label, [" ÎLE ", "Ile", "a  b", "\ta"]
    ) == ["île", "ile", "a  b", "\ta"]


def test_revenue_matches_decimal_arithmetic_rounded_half_up(spark):
    rng = random.Random(1)
    pairs = [
        (1.15, 1.5),
        (1.005, 1.0),
        (-0.125, 1.0),
        (0.0, -2.0),
        (99_999_999_999.99, 3.0),
    ]
    pairs += [
        (rng.randrange(-(10**6), 10**6) / 100, rng.choice([0.5, 1.0, 1.5, 3.0, 250.0]))
        for _ in range(2000)
    ]
    pairs += [
        (0.15, 0.166666),
        (1.5, 0.6699999),
        (1.0049996, 1.0),
        (1e-30, 1.005e30),
        (1e300, 0.0),
    ]
    pairs += [
        (round(rng.uniform(-9, 9), rng.randint(6, 9)), round(rng.random(), 9))
        for _ in range(30_000)
    ]
    result = (
        literal_rows(spark, pairs, "sales double, quantity double")
        .select(money.revenue())
        .collect()
    )
    exact_revenues = [
        Decimal(str(sales)) * Decimal(str(quantity)) for sales, quantity in pairs
    ]
    assert [row[0] for row in result] == [
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in exact_revenues
    ]


def test_revenue_is_null_on_overflow(spark):
    df = literal_rows(
        spark,
        [(1e16, 1.0), (1e15, 1e15), (1e300, 1e300)],
        "sales double, quantity double",
    )
    assert {row[0] for row in df.select(money.revenue()).collect()} == {None}


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_of_whole_cents_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    cents = [rng.randrange(-(10**9), 10**9) for _ in range(5000)]
    df = literal_rows(
        spark, [(amount / 100,) for amount in cents], "sales double"
    ).repartition(partitions)
    assert df.agg(money.total("sales")).first()[0] == sum(cents) / 100


@search_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text(' ",\\aé#😀', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)

    def parse_fields(line):
        return when(is_valid_record(line), transform(split_fields(line), field_value))

    expected = [[field or None for field in record] for record in records]
    assert (
        apply_column_function(spark, parse_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_is_valid_record_rejects_malformed_lines(spark):
    malformed_lines = [
        None,
        "",
        "a,b",
        "a,b,c,d",
        'a,b,"open',
        'a"b,c,d',
        '"a"b,c,d',
        ' "a",b,c',
        '"a\\"",b",c,d"',
    ]
    assert not any(
        apply_column_function(
            spark, lambda line: is_valid_record(line, 3), malformed_lines
        )
    )


def test_million_character_field_is_not_truncated(spark):
    value = 'say "hi", ' * 100_000
    line = 'a,"' + value.replace('"', '""') + '"'
    assert apply_column_function(
        spark,
        lambda col: when(is_valid_record(col, 2), field_value(split_fields(col)[1])),
        [line],
    ) == [value]
