"""Forecast the daily number of declarations per tariff chapter, to detect incomplete loads."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from quayside.functions.calendar import as_date
from quayside.functions.measures import tariff_chapter
from quayside.learning.evaluation import Predictions, evaluate
from quayside.operators.facts import filter_by_acceptance_date
from quayside.sources.scratch import stage

# Half-life of the exponential decay weights used to estimate a chapter's current level.
_HALF_LIFE_DAYS = 14


def forecast_declarations(
    facts: DataFrame, train_from: date | str, train_to: date | str, horizon_days: int
) -> Predictions:
    """Return daily forecasts and actuals after ``train_to`` for each chapter with training data.

    A forecast is the chapter's recent level times a weekday seasonality shared by all chapters.
    Daily totals are evaluated against a baseline of each chapter's mean over the training days.
    """
    train_start = as_date(train_from)
    train_end = as_date(train_to)
    if (train_end - train_start).days < 6 or horizon_days < 1:
        raise ValueError(
            "a forecast needs at least a week to learn from and a day to predict"
        )
    date_col = col("fechaacept")
    count_col = col("declarations")
    daily_counts = stage(
        filter_by_acceptance_date(
            facts, train_start, train_end + timedelta(horizon_days)
        )
        .groupBy(tariff_chapter().alias("chapter"), date_col)
        .agg(count_distinct("numeroident").alias("declarations"))
    ).rows
    train_df = daily_counts.where(date_col <= train_end)

    age_days = np.arange((train_end - train_start).days + 1)
    weekdays = (train_end.weekday() - age_days) % 7
    seasonality = np.zeros(7)
    for weekday, total in (
        train_df.groupBy(F.weekday(date_col)).agg(F.sum(count_col)).collect()
    ):
        seasonality[weekday] = total / np.count_nonzero(weekdays == weekday)
    # Expected total for a chapter at level 1, using the same decay weights as the actual counts.
    expected_total = float(seasonality[weekdays] @ 0.5 ** (age_days / _HALF_LIFE_DAYS))

    decay_weight = F.pow(lit(0.5), datediff(lit(train_end), date_col) / _HALF_LIFE_DAYS)
    chapter_levels = train_df.groupBy("chapter").agg(
        zeroifnull(
            try_divide(F.sum(count_col * decay_weight), lit(expected_total))
        ).alias("level"),
        (F.sum(count_col) / len(age_days)).alias("baseline"),
    )
    forecast_dates = sequence(
        lit(train_end + timedelta(1)), lit(train_end + timedelta(horizon_days))
    )
    forecasts = (
        chapter_levels.withColumn("fechaacept", explode(forecast_dates))
        .join(daily_counts, ["chapter", "fechaacept"], "left")
        .select(
            "chapter",
            date_col.alias("forecast_day"),
            zeroifnull(count_col).alias("actual"),
            (col("level") * lit(seasonality.tolist())[F.weekday(date_col)]).alias(
                "forecast"
            ),
            "baseline",
        )
    )
    eval_columns = ("actual", "forecast", "baseline")
    daily_totals = forecasts.groupBy("forecast_day").agg(
        *(F.sum(name).alias(name) for name in eval_columns)
    )
    evaluation = evaluate("daily declarations", daily_totals, *map(col, eval_columns))
    return Predictions(forecasts.drop("baseline"), evaluation)
