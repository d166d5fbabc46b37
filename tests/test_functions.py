"""Test column expressions on edge cases where Spark's built-in cast and trim give wrong results."""

import datetime
import sys
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, count

from starforge.functions import dates, numbers, results, text
from starforge.session import session_settings
from tests.support import plain
from tests.support.compare import create_local_df
from tests.support.odd_tables import INVALID_DATES, RAW_NUMBER_STRINGS

INPUT_COLUMN = "x"
EXTREME_NUMBERS = [
    *(
        "1e400",
        "-1e400",
        "1e-400",
        "0e400",
        "-0.0e-400",
        ".0",
        "5.",
        ".5e1",
        "1200e-2",
        "1200e-3",
    ),
    *(
        "-9223372036854775808",
        "-9223372036854775809",
        "9.223372036854775807E+18",
        "1e19",
    ),
    *(
        "1." + "0" * 60 + "1",
        "1" + "0" * 60 + "e-60",
        "0" * 60 + "7",
        "0." + "0" * 60 + "7e61",
    ),
    *(
        "",
        " ",
        ".",
        "-",
        "e1",
        "1e",
        "1e1.0",
        "--1",
        "0x10",
        "1_000",
        "Infinity",
        "NaN",
        "2f",
    ),
]
NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([0-9]{1,22}\.?0{0,3}[0-9]?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})? ?",
    fullmatch=True,
)


def evaluate_columns(spark, values, *columns):
    return [
        tuple(row)
        for row in create_local_df(spark, "x string", zip(values))
        .select(*columns)
        .collect()
    ]


def assert_integer_parsing(spark, values):
    def get_expected(value, bits):
        try:
            return str(plain.parse_integer(value, bits))
        except ValueError as error:
            return str(error)

    def build_parse_expr(data_type):
        parsed_col = numbers.whole_number(col(INPUT_COLUMN), data_type).cast("string")
        return coalesce(parsed_col, numbers.integer_rejection_reason(col(INPUT_COLUMN)))

    actual = evaluate_columns(
        spark, values, INPUT_COLUMN, build_parse_expr("bigint"), build_parse_expr("int")
    )
    assert actual == [
        (value, get_expected(value, 64), get_expected(value, 32)) for value in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_is_exact_for_extreme_values(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_integer_parsing(spark, EXTREME_NUMBERS + RAW_NUMBER_STRINGS[1:])


def test_integer_parsing_handles_huge_exponents_without_expanding_them(spark):
    values = [
        "1e99999999999999999999",
        "1e-99999999999999999999",
        "1e2147483647",
        "0e99999999999",
    ]
    parsed_col = numbers.whole_number(col(INPUT_COLUMN)).cast("string")
    actual = evaluate_columns(
        spark,
        values,
        coalesce(parsed_col, numbers.integer_rejection_reason(col(INPUT_COLUMN))),
    )
    assert actual == [("overflow",), ("fraction",), ("overflow",), ("0",)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMERIC_STRINGS, min_size=40, max_size=60))
def test_numeric_strings_parse_and_sort_by_exact_value(spark, values):
    assert_integer_parsing(spark, values)
    values = values + [
        value for value in EXTREME_NUMBERS if plain.NUMBER_PATTERN.fullmatch(value)
    ]
    sorted_df = create_local_df(spark, "x string", zip(values)).orderBy(
        numbers.numeric_sort_key(col(INPUT_COLUMN)), INPUT_COLUMN
    )
    assert [row.x for row in sorted_df.collect()] == sorted(
        values, key=lambda v: (Fraction(v), v)
    )


def test_strip_whitespace_matches_python_strip(spark):
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    names = [
        f"{text.WHITESPACE}Östra  IF{text.WHITESPACE}",
        " \t",
        "\N{ZERO WIDTH SPACE}a",
        "à",
    ]
    actual = evaluate_columns(
        spark, [*names, None], text.strip_whitespace(col(INPUT_COLUMN))
    )
    assert actual == [(name.strip(),) for name in names] + [(None,)]


def test_null_if_missing_requires_exact_token_match(spark):
    non_missing_values = [" NA", "na", "NONE", "0"]
    actual = evaluate_columns(
        spark,
        [*text.MISSING_TOKENS, *non_missing_values],
        text.null_if_missing(col(INPUT_COLUMN)),
    )
    assert [value for (value,) in actual] == [None] * 19 + non_missing_values


def test_date_is_parsed_from_string_prefix(spark):
    date_col = dates.to_day(col(INPUT_COLUMN))
    columns = (
        date_col,
        *dates.date_parts(date_col).values(),
        dates.weekday_name(date_col),
    )
    leap_day = (datetime.date(2024, 2, 29), 2024, 2, 29, "Thursday")
    values = [
        "2024-02-29",
        "2024-02-29 23:30:00",
        "2024-02-29T23:30:00-11:00",
        "2024-02-29 or so",
    ]
    assert evaluate_columns(spark, values, *columns) == [leap_day] * 4


def test_null_date_is_not_flagged_as_invalid(spark):
    actual = evaluate_columns(
        spark, [None, *INVALID_DATES], dates.is_invalid_date(col(INPUT_COLUMN))
    )
    assert actual == [(False,)] + [(True,)] * len(INVALID_DATES)


def test_explicit_date_format_overrides_default(spark):
    actual = evaluate_columns(
        spark,
        ["29/02/2024", "2024-02-29"],
        dates.to_day(col(INPUT_COLUMN), "dd/MM/yyyy"),
    )
    assert actual == [(datetime.date(2024, 2, 29),), (None,)]


def test_match_result_treats_incomplete_score_as_draw(spark):
    scores_df = create_local_df(
        spark, "h int, a int", [(10, 9), (0, 3), (1, 1), (4, None), (None, None)]
    )
    labels = scores_df.select(results.match_result(col("h"), col("a"))).collect()
    assert [label for (label,) in labels] == [
        "Home Win",
        "Away Win",
        "Draw",
        "Draw",
        "Draw",
    ]


@pytest.mark.parametrize(
    ("parse", "fit", "unfit"),
    [(numbers.whole_number, "2.0", "2.5"), (dates.to_day, "2024-02-29", "2023-02-29")],
)
def test_strict_parsing_preserves_nulls_and_raises_on_invalid_input(
    spark, parse, fit, unfit
):
    df = create_local_df(spark, "text string", [(fit,), (None,), (unfit,)])
    parsed_col = parse(col("text"), strict=True)
    assert df.limit(2).agg(count(parsed_col)).first()[0] == 1
    with pytest.raises(PySparkException, match=unfit):
        df.select(parsed_col).collect()
