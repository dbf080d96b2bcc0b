"""Test column expressions against hand-computed results. All names are synthetic."""

import hashlib
import random
import string
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import assert_matches_sql, settings
from tillstar.functions.casts import literal, read_date, read_integer
from tillstar.functions.dates import days_between, seconds_between, start_of_hour
from tillstar.functions.numbers import (
    as_price,
    clamp_min,
    exact_mean,
    growth,
    null_out_of_range,
    percent,
    ratio,
    sum_amounts,
    sum_totals,
)
from tillstar.functions.text import lower_case, row_hash, title_case, upper_case
from tillstar.model.calendar import build_date_dimension, date_key
from tillstar.model.dimensions import age_band
from tillstar.operators.frames import literal_frame
from tillstar.sqlspec import build_statement


def apply(spark, build_expr, data_type, *columns):
    """Evaluate the expression from ``build_expr`` over the given columns of values and return the results as a list."""
    column_names = [f"c{i}" for i in range(len(columns))]
    rows = [dict(zip(column_names, values)) for values in zip(*columns)]
    df = literal_frame(
        spark, rows, ", ".join(f"{name} {data_type}" for name in column_names)
    )
    return [row[0] for row in df.selectExpr(build_expr(*column_names)).collect()]


def test_literals_round_trip_through_spark(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "\\'; --",
        "${system:user.name}",
        "{0} %_ \\% \\n\n\t🙂",
    ]
    values = [
        *texts,
        None,
        True,
        -7,
        2**40,
        0.1,
        1e-300,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_title_case(spark):
    cases = {
        " mary-JANE ": "Mary-Jane",
        "o'NEIL": "O'neil",
        "st.john  b/w": "St.John  B/W",
        "a\tb\t": "A\tB\t",
        "a- b": "A- B",
        "3rd_floor": "3rd_Floor",
        "éLAN übER": "Élan Über",
        "привет МИР": "Привет Мир",
        "Fine Already": "Fine Already",
        "Trailing\n": "Trailing\n",
        "  ": "",
        None: None,
    }
    assert apply(spark, title_case, "string", cases) == list(cases.values())


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(string.printable + "éÖжЯウ🙂", max_size=30), min_size=40, max_size=40
    )
)
def test_title_case_matches_reference_implementation(spark, texts):
    delimiters = set(string.whitespace + string.punctuation) - {"'"}
    trimmed = [text.strip(" ") for text in texts]
    expected = [
        "".join(
            char.upper() if prev_char in delimiters else char.lower()
            for prev_char, char in zip(" " + text, text)
        )
        for text in trimmed
    ]
    assert apply(spark, title_case, "string", texts) == expected


def test_title_case_handles_long_strings(spark):
    assert apply(spark, title_case, "string", ["too-big " * 50_000 + "END"]) == [
        "Too-Big " * 50_000 + "End"
    ]


def test_trimming_preserves_tabs(spark):
    assert apply(spark, upper_case, "string", [" é\t ", ""]) == ["É\t", ""]
    assert apply(spark, lower_case, "string", [" A@B.EXAMPLE "]) == ["a@b.example"]


def test_row_hash_treats_null_as_empty_and_preserves_decimal_scale(spark):
    rows = [
        {"name": None, "price": Decimal("12.50")},
        {"name": "", "price": Decimal("12.50")},
    ]
    hashes_df = literal_frame(
        spark, rows, "name string, price decimal(10,2)"
    ).selectExpr(row_hash("name", "price"))
    assert {row[0] for row in hashes_df.collect()} == {
        hashlib.md5(b"|12.50").hexdigest()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_string_parsing_is_strict_regardless_of_ansi_mode(spark, ansi):
    integer_cases = {" +15 ": 15, "007": 7, "-3": -3, "9" * 18: 10**18 - 1}
    integer_cases |= dict.fromkeys(
        ["9" * 19, "7.5", "1e3", "4\t", "4\n", "٣", "", None]
    )
    date_cases = {" 2024-02-29 ": date(2024, 2, 29)}
    date_cases |= dict.fromkeys(
        ["2025-02-30", "2024-7", "2024-07-01 10:00", "0000-01-01", "2024-07-01\t", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, read_integer, "string", integer_cases) == list(
            integer_cases.values()
        )
        assert apply(spark, read_date, "string", date_cases) == list(
            date_cases.values()
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", [1e8, float("inf")])
def test_decimal_overflow_raises_regardless_of_ansi_mode(spark, ansi, amount):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit decimal"
    ):
        apply(spark, as_price, "double", [amount])


def test_prices_round_to_nearest_cent(spark):
    prices = apply(
        spark, as_price, "double", [0.1 + 0.2, 1.005, -99999999.99, float("nan"), None]
    )
    assert prices == [
        Decimal("0.30"),
        Decimal("1.01"),
        Decimal("-99999999.99"),
        None,
        None,
    ]


def test_sums_are_exact_to_the_cent_at_every_magnitude(spark):
    rng = random.Random(1)
    cents = [
        rng.randrange(1 - 10**digits, 10**digits)
        for digits in range(1, 13)
        for _ in range(500)
    ]
    amounts = [Decimal(value).scaleb(-2) for value in [*cents, *[10**12 - 1] * 20_001]]
    assert apply(spark, sum_amounts, "decimal(12,2)", [*amounts, None]) == [
        sum(amounts)
    ]
    assert apply(spark, sum_amounts, "decimal(12,2)", [None]) == [None]
    totals = [Decimal("12345678901234567890.12"), Decimal("0.01")]
    assert apply(spark, sum_totals, "decimal(22,2)", totals) == [sum(totals)]


def test_out_of_range_handling_preserves_nulls(spark):
    assert apply(spark, clamp_min, "bigint", [-3, 0, 4, None]) == [0, 0, 4, None]
    ratings = apply(
        spark,
        lambda column: null_out_of_range(column, 1, 5),
        "bigint",
        [0, 1, 5, 6, None],
    )
    assert ratings == [None, 1, 5, None, None]


def test_ratios(spark):
    assert apply(spark, ratio, "bigint", [1, 1, None], [4, 0, 2]) == [0.25, None, None]
    assert apply(spark, growth, "bigint", [15, None, 5, 5], [10, 10, 0, None]) == [
        0.5,
        -1.0,
        None,
        None,
    ]
    assert apply(spark, percent, "bigint", [1, 0], [8, 0]) == [12.5, 0.0]
    assert apply(
        spark, exact_mean, "decimal(10,2)", [Decimal(1), Decimal(0), Decimal(0), None]
    ) == [1 / 3]


def test_durations_count_boundaries_crossed_in_wall_clock_time(spark):
    intervals = [
        (datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 1)),
        (datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 900000),
            datetime(1970, 1, 1, 0, 0, 0, 100000),
        ),
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30)),
        (datetime(2024, 1, 1), None),
    ]
    assert apply(spark, seconds_between, "timestamp_ntz", *zip(*intervals)) == [
        120,
        1,
        1,
        3600,
        None,
    ]
    assert apply(spark, days_between, "timestamp_ntz", *zip(*intervals)) == [
        1,
        0,
        1,
        0,
        None,
    ]


def test_start_of_hour_ignores_dst_gap(spark):
    hours = apply(
        spark, start_of_hour, "timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 5), None]
    )
    assert hours == [datetime(2024, 3, 10, 2), None]


def test_age_bands(spark):
    bands = apply(spark, age_band, "bigint", [None, 13, 24, 25, 44, 45, 64, 65, 120])
    assert bands == [
        "Unknown",
        "18-24",
        "18-24",
        "25-34",
        "35-44",
        "45-54",
        "55-64",
        "65+",
        "65+",
    ]


def test_date_dimension(spark, messy_dir):
    assert_matches_sql(
        build_date_dimension(spark), build_statement("dim_date"), messy_dir
    )
    expected_first_row = (
        20220101,
        date(2022, 1, 1),
        2022,
        1,
        1,
        "Jan",
        1,
        6,
        "Sat",
        52,
        True,
        False,
        "2022-01",
    )
    assert tuple(build_date_dimension(spark).first()) == expected_first_row
    assert build_date_dimension(spark).count() == 2558


def test_date_key_is_unknown_outside_date_dimension_range(spark):
    timestamps = [
        datetime(2021, 12, 31, 23, 59),
        datetime(2022, 1, 1),
        datetime(2028, 12, 31, 23),
        datetime(2029, 1, 1),
    ]
    assert apply(spark, date_key, "timestamp_ntz", [*timestamps, None]) == [
        -1,
        20220101,
        20281231,
        -1,
        -1,
    ]
