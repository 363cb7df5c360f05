"""Test row-level functions against hand-computed results. Invalid values are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from tillroll.common.frames import create_small_df
from tillroll.common.session import configured
from tillroll.functions.dates import parse_date, parse_day_first
from tillroll.functions.features import feature_columns
from tillroll.functions.numbers import (
    parse_formatted_amount,
    parse_fraction,
    parse_number,
)
from tillroll.functions.text import fingerprint, fix_mojibake, normalise_nulls
from tillroll.schema import FEATURES

TEXT_COLUMN = "text"


@pytest.fixture
def assert_maps(spark):
    def check(expression, expected):
        input_df = create_small_df(spark, [(text,) for text in expected], "text string")
        assert dict(input_df.select(TEXT_COLUMN, expression).collect()) == expected

    return check


def test_normalise_nulls_matches_only_exact_null_tokens(assert_maps):
    null_tokens = dict.fromkeys(
        [None, "", "NULL", "null", "N/A", "n/a", "NA", "na", "NaN", "nan"]
    )
    near_matches = {text: text for text in [" NA", "Null", "None", "-", " ", "NAN"]}
    assert_maps(normalise_nulls(TEXT_COLUMN), null_tokens | near_matches)


def test_parse_number(assert_maps):
    valid = {
        " 12.5 ": 12.5,
        "1e3": 1000,
        "1d": 1,
        "5.": 5,
        ".5": 0.5,
        "-INFINITY": -math.inf,
    }
    invalid = dict.fromkeys(
        [None, " ", "NAN", "NaN", "abc", "$1,234", "1,234", "20%", "0x10"]
    )
    assert_maps(parse_number(col(TEXT_COLUMN)), valid | invalid)
    assert_maps(parse_number(col(TEXT_COLUMN)).cast("string"), {"-0": "0.0"})


def test_parses_formatted_amounts_and_percentages(assert_maps):
    amounts = {
        "$1,234.50": 1234.5,
        "-€1 200": -1200,
        "(14.20)": -14.2,
        "($5)": -5,
        "1e3": 1000,
    }
    invalid = [
        None,
        "12,5",
        "0,125",
        "1,2345",
        "(-5)",
        "(5",
        "$",
        "20%",
        "1.2.3",
        "$5\n",
    ]
    assert_maps(
        parse_formatted_amount(col(TEXT_COLUMN)), amounts | dict.fromkeys(invalid)
    )
    fractions = {
        "20%": 0.2,
        "-7.5%": -0.075,
        "0.3": 0.3,
        "%": None,
        "20%%": None,
        "$5": None,
    }
    assert_maps(parse_fraction(col(TEXT_COLUMN)), fractions)


def test_fix_mojibake_repairs_only_utf8_decoded_as_latin1(assert_maps):
    texts = ["Köln", "Brevà Ford", "注文", "plain", "Ã", "Ã© and €"]
    mojibake = {text.encode().decode("latin-1"): text for text in texts}
    assert_maps(
        fix_mojibake(col(TEXT_COLUMN)),
        mojibake | {text: text for text in [None, *texts]},
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_dates_are_month_first_under_any_parser_policy(spark, assert_maps, policy):
    valid = {
        "01-09-2023": date(2023, 1, 9),
        "1/13/2023": date(2023, 1, 13),
        "01/13/2023": date(2023, 1, 13),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        None,
        "1-9-2023",
        "2023-01-09",
        "1/13/23",
        "2/29/2023",
        "02-30-2023",
        "13/1/2023",
        " 1/13/2023",
        "01-09-2023\n",
        "1/5/2023 10:00",
        "1-1/2023",
        "20230109",
        "1/1/0000",
    ]
    with configured(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_maps(parse_date(col(TEXT_COLUMN)), valid | dict.fromkeys(invalid))


def test_parses_optional_iso_and_day_first_formats(assert_maps):
    jan_9 = date(2023, 1, 9)
    assert_maps(
        parse_date(col(TEXT_COLUMN), iso_dates=True),
        {
            "2023-01-09": jan_9,
            "1/9/2023": jan_9,
            "2023-1-9": None,
            "2023-01-09T10": None,
        },
    )
    assert_maps(
        parse_day_first(col(TEXT_COLUMN)),
        {"09-01-2023": jan_9, "01-13-2023": None, "2023-01-09": None},
    )


def test_fingerprint_avoids_concatenation_collisions(spark):
    values = [
        None,
        "",
        "a",
        "b",
        "ab",
        "null",
        "\x00",
        "\xfe",
        "\xff",
        "a\xffb",
        "\ufffd",
    ]
    df = create_small_df(
        spark, [(x, y) for x in values for y in values] * 2, "x string, y string"
    )
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(values) ** 2


def test_feature_columns(spark):
    cases = {
        (99.99, -0.01, 0.0, 3, date(2023, 1, 9), date(2023, 1, 13)): (
            2023,
            1,
            1,
            "Monday",
            4,
            -0.01,
            "Low",
            True,
            "None",
            33.33,
            0.0,
        ),
        (100.0, 33.333, 0.2, 3, date(2023, 3, 31), date(2023, 3, 31)): (
            2023,
            3,
            1,
            "Friday",
            0,
            33.33,
            "Medium",
            False,
            "Low",
            33.33,
            11.11,
        ),
        (499.99, 0.0, 0.21, 0, date(2024, 2, 28), date(2024, 3, 1)): (
            2024,
            2,
            1,
            "Wednesday",
            2,
            0.0,
            "Medium",
            False,
            "High",
            None,
            None,
        ),
        (500.0, -125.0, -0.1, 8, date(2023, 12, 31), date(2024, 1, 2)): (
            2023,
            12,
            4,
            "Sunday",
            2,
            -25.0,
            "High",
            True,
            "Low",
            62.5,
            -15.63,
        ),
        (0.0, 1.005, 0.5, 1, date(2023, 7, 1), date(2023, 7, 8)): (
            2023,
            7,
            3,
            "Saturday",
            7,
            None,
            "Low",
            False,
            "High",
            0.0,
            1.01,
        ),
    }
    schema = (
        "sales double, profit double, discount double, quantity int, "
        "order_date date, ship_date date"
    )
    features_df = create_small_df(spark, list(cases), schema).withColumns(
        feature_columns()
    )
    assert tuple(features_df.columns[6:]) == FEATURES
    assert {row[:6]: row[6:] for row in features_df.collect()} == cases
