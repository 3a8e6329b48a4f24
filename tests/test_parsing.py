"""Tests for parsing dates and numbers. The malformed inputs are synthetic."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import col

from quayside.functions import parsing
from tests.rows import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark, configure):
    """Return a helper that applies a column function to strings, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def apply(column_func, texts, *args) -> dict:
        df = create_df(spark, "text string", [(text,) for text in texts]).repartition(2)
        return dict(df.select("text", column_func(col("text"), *args)).collect())

    return apply


def test_trim_padding_strips_only_leading_and_trailing_padding(read):
    cases = {
        "\t\x1c\x85\xa0 a \xa0b\x0b\r\n": "a \xa0b",
        "\u2003a": "\u2003a",
        " ": "",
        None: None,
    }
    assert read(parsing.trim_padding, cases) == cases


def test_parse_date_handles_valid_and_invalid_input(read):
    cases = {
        "01042025": date(2025, 4, 1),
        "1042025": date(2025, 4, 1),
        "29022024": date(2024, 2, 29),
        "22091677": date(1677, 9, 22),
        "11042262": date(2262, 4, 11),
    }
    invalid = [
        "21091677",
        "12042262",
        "29022025",
        "31042025",
        "00042025",
        "01132025",
        "010420251",
    ]
    invalid += [
        "142025",
        "2025-04-01",
        "+1042025",
        "０1042025",
        "01042025\u2028",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert read(parsing.parse_date, cases) == cases


def test_parse_iso_date_requires_strict_format(read):
    cases = {
        "2025-04-01": date(2025, 4, 1),
        "9999-12-31": date.max,
        "0001-01-01": date.min,
    }
    cases |= dict.fromkeys(
        ["2025-4-1", "2025-04-01 ", "2025-04-01\n", "2025-02-30", "0000-01-01"]
    )
    assert read(parsing.parse_iso_date, cases) == cases


def test_parse_amount_handles_valid_and_invalid_input(read):
    cases = {
        "1234,56": 1234.56,
        ".5": 0.5,
        "5.": 5.0,
        "-2,5E1": -25.0,
        "1e308": 1e308,
        "1e-999": 0,
    }
    cases |= dict.fromkeys(
        ["1d", "1f", "0x1p3", "inf", "NaN", "1e999", "1.000,5", "-", "١", None]
    )
    assert read(parsing.parse_amount, cases, ",") == cases
    assert read(parsing.parse_amount, ["1,5", "1.5"]) == {"1,5": None, "1.5": 1.5}


def test_parse_id_truncates_without_precision_loss(read):
    cases = {
        "105.9": 105,
        "-105.9": -105,
        "4.061155E+09": 4061155000,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.99": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "0." + "9" * 50: 0,
        "9" * 50 + "e-49": 9,
        "0" * 60 + "7": 7,
        "0e999999999999": 0,
        "1e-999999999999": 0,
    }
    cases |= dict.fromkeys(
        [str(2**63), "1e19", "1e999999999999", "1,0", "inf", "", None]
    )
    assert read(parsing.parse_id, cases) == cases


def test_parse_code_rounds_half_to_even(read):
    cases = {"0,5": 0, "1,5": 2, "2.5": 2, "-2,5": -2, "2,51": 3, "1e-999999999": 0}
    cases |= {"9223372036854775807": 2**63 - 1, "9007199254740993,0": 9007199254740993}
    cases |= dict.fromkeys(
        ["9223372036854775807,5", "-9223372036854775809", "1e999999999", "1-7"]
    )
    assert read(parsing.parse_code, cases, ",") == cases


def test_numeric_parsers_match_python_for_all_short_strings(read):
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("025.e-", repeat=n)
    ]
    numeric_texts = [
        text for text in texts if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)(e-?\d+)?", text)
    ]

    def compute_expected_integers(rounding: str) -> dict:
        rounded = {
            text: int(Decimal(text).to_integral_value(rounding))
            for text in numeric_texts
        }
        return dict.fromkeys(texts) | {
            t: n for t, n in rounded.items() if -(2**63) <= n < 2**63
        }

    finite_amounts = {
        text: float(text) for text in numeric_texts if math.isfinite(float(text))
    }
    assert read(parsing.parse_amount, texts) == dict.fromkeys(texts) | finite_amounts
    assert read(parsing.parse_id, texts) == compute_expected_integers(ROUND_DOWN)
    assert read(parsing.parse_code, texts) == compute_expected_integers(ROUND_HALF_EVEN)


def test_very_long_strings_are_parsed_without_truncation(read):
    cases = {"1" * 200_000 + "x": None, "0" * 200_000 + "1": 1}
    for parser in (parsing.parse_id, parsing.parse_code, parsing.parse_amount):
        assert read(parser, cases) == cases


def test_text_shape_masks_digits_and_ascii_letters(read):
    cases = {"2025-04-01": "9999-99-99", "Nº12 abc": "Aº99 A", "AÑO": "AÑA"}
    assert read(parsing.text_shape, cases) == cases
