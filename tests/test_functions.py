from __future__ import annotations

import csv
import itertools
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform

from quayside.functions import calendar, delimited, measures
from tests.rows import create_df


@pytest.mark.parametrize("separator", [";", "|", "\t", "^"])
def test_split_fields_matches_csv_module_for_all_short_lines(spark, separator):
    alphabet = ["a", '"', separator, "\\"]
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    line_col = col("line")
    fields_col = transform(
        delimited.split_fields(line_col, separator), delimited.unquote
    )
    df = create_df(spark, "line string", zip(lines))
    for text, actual_fields, has_unclosed_quote in df.select(
        line_col, fields_col, delimited.has_unclosed_quote(line_col, separator)
    ).collect():
        assert actual_fields == next(csv.reader([text], delimiter=separator)), text
        assert has_unclosed_quote == (
            len(list(csv.reader([text, "x"], delimiter=separator))) == 1
        ), text


def test_weeks_start_on_monday_and_split_at_year_boundary(spark):
    days = [date(1999, 12, 1) + timedelta(n) for n in range(29 * 366)] + [
        date(1677, 9, 22)
    ]
    week_number_col = calendar.week_number("day")
    weeks_df = create_df(spark, "day date", zip(days)).select(
        "day",
        week_number_col,
        calendar.week_label(week_number_col),
        calendar.week_start("day"),
    )
    for day, week_number, label, week_start in weeks_df.collect():
        first_day, last_day = calendar.expand_to_full_weeks(day, day)
        assert (
            label
            == day.strftime("%Y-%W")
            == first_day.strftime("%Y-%W")
            == last_day.strftime("%Y-%W")
        )
        assert (first_day - timedelta(1)).strftime("%Y-%W") < label
        assert (last_day + timedelta(1)).strftime("%Y-%W") > label
        assert (week_number, week_start) == (calendar.week_number_of(day), first_day)


def test_expand_to_full_weeks_handles_min_and_max_dates():
    assert calendar.expand_to_full_weeks("0001-01-03", "9999-12-30") == (
        date.min,
        date.max,
    )


def test_percentage_rounds_half_to_even(spark):
    counts = [
        (part, total)
        for total in (3, 160, 20_000)
        for part in range(min(total, 400) + 1)
    ]
    counts += [(24_999, 25_000), (10**13 + 1, 2 * 10**17), (10**14, 10**14)]
    df = create_df(spark, "part bigint, whole bigint", counts)
    for part, total, actual in df.select(
        "*", measures.percentage("part", "whole")
    ).collect():
        assert actual == float(round(Fraction(100 * part, total), 2)), (part, total)


def test_tariff_chapter_uses_floor_division(spark):
    codes = [0, 999_999, 1_000_000, -1, -1_000_000, 2**63 - 1, -(2**63)]
    df = create_df(spark, "codigoarancel bigint", zip(codes))
    actual = dict(df.select("*", measures.tariff_chapter()).collect())
    assert actual == {code: code // 1_000_000 for code in codes}
