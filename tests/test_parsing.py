"""Tests that staged strings parse consistently across session settings, using synthetic values."""

import itertools
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from martwright.functions.faults import (
    TOO_LONG,
    UNREADABLE,
    invalid_column_names,
    has_validation_error,
)
from martwright.functions.parsing import all_values_present, value
from martwright.functions.text import normalize_text, tokenize_words
from martwright.model.retail import SOURCE_BY_NAME
from tests.support.settings import session_settings

PARSING_CASES = {
    "customer_age": {
        " 12 ": 12,
        "+3": 3,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "1.5", "1.", "1e2", " ", "\t3", "3\n", "٣", "1 2", "-"]
        ),
    },
    "product_price": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        ".5": Decimal("0.50"),
        " 40. ": Decimal("40.00"),
        "1.2e2": Decimal("120.00"),
        "5E-3": Decimal("0.01"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e999999999", "NaN", "12,50", ".", "1e", "0x1F", "1d"]
        ),
    },
    "product_rating": {"4.25": Decimal("4.3"), "99.94": Decimal("99.9"), "99.95": None},
    "sale_date": {
        "3/7/2024": date(2024, 3, 7),
        "03/07/2024": date(2024, 3, 7),
        "2/29/2024": date(2024, 2, 29),
        "12/30/2011": date(2011, 12, 30),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/29/2023", "13/1/2024", "3/7/24", "2024-03-07", " 3/7/2024"]
        ),
        **dict.fromkeys(["3/7/2024\n", "0/0/0000", "1/1/0000", "003/7/2024"]),
    },
    "store_city": {" ": " ", "NULL": "NULL", "Northby ": "Northby "},
}
LENIENT_SESSION = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.session.timeZone": "Pacific/Apia",
}


@pytest.mark.parametrize("settings", [{}, LENIENT_SESSION], ids=["default", "lenient"])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_parses_valid_values_and_returns_null_for_invalid(spark, column, settings):
    expected = PARSING_CASES[column] | {"": None, None: None}
    source_column = SOURCE_BY_NAME[column]
    with session_settings(spark, settings):
        raw_df = spark.createDataFrame(
            [(text,) for text in expected], f"{column} string"
        )
        rows = raw_df.select(
            column, value(source_column), all_values_present([source_column])
        ).collect()
    assert {text: parsed for text, parsed, _ in rows} == expected
    assert all(has_value == (parsed is not None) for _, parsed, has_value in rows)


def test_decimal_parsing_matches_python_on_short_strings(spark):
    def parse_rating(text):
        try:
            number = Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return number if abs(number) < 100 else None

    raw_values = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("059.e+- ", repeat=length)
    ]
    raw_df = spark.createDataFrame(
        [(text,) for text in raw_values], "product_rating string"
    )
    actual = dict(raw_df.select("*", value(SOURCE_BY_NAME["product_rating"])).collect())
    assert actual == {text: parse_rating(text) for text in raw_values}


def test_length_check_counts_code_points_and_ignores_trailing_spaces(spark):
    expected = {
        "🐾" * 20: False,
        "🐾" * 21: True,
        "x" * 20 + "   ": False,
        "x" * 20 + "\t": True,
        " " + "x" * 20: True,
        None: False,
    }
    postal_codes_df = spark.createDataFrame(
        [(text,) for text in expected], "seller_postal_code string"
    )
    actual_df = postal_codes_df.select(
        "*", has_validation_error([SOURCE_BY_NAME["seller_postal_code"]])
    )
    assert dict(actual_df.collect()) == expected


def test_invalid_column_names_are_listed_in_schema_order(spark):
    columns = ["customer_age", "customer_postal_code", "sale_date", "sale_quantity"]
    source_columns = [SOURCE_BY_NAME[name] for name in columns]
    raw_df = spark.createDataFrame([("old", "9" * 21, "soon", "")], columns)
    actual_df = raw_df.select(
        invalid_column_names(source_columns, UNREADABLE),
        invalid_column_names(source_columns, TOO_LONG),
    )
    assert tuple(actual_df.first()) == (
        "customer_age,sale_date",
        "customer_postal_code",
    )


def test_normalize_text_only_lowercases_ascii_and_trims_spaces(spark):
    df = spark.createDataFrame([("  ÉCOLE Mills-2\t ",)], "text string")
    assert tuple(df.select(normalize_text("text"), tokenize_words("text")).first()) == (
        "École mills-2\t",
        ["école", "mills", "2"],
    )
