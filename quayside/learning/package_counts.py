"""Predict a declaration's package count from its items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    log,
    percentile_approx,
    regr_avgx,
    regr_slope,
    struct,
    when,
)

from quayside.functions.calendar import as_date
from quayside.learning.evaluation import Predictions, evaluate
from quayside.learning.norms import EXPORTER_CODE_KEYS, safe_exp, fit_norms
from quayside.operators.joins import spread_join
from quayside.operators.weights import package_totals
from quayside.sources.scratch import stage


def build_shipment_features(
    facts_df: DataFrame, packages_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each declaration's weight, package count, and heaviest item's exporter and code.

    ``weight`` and ``actual_packages`` are null unless positive. ``extra_aggs`` are additional
    aggregates over the declaration's items.
    """
    declarations_df = facts_df.groupBy("numeroident").agg(
        expr("sum(if(pesobrutoitem > 0, pesobrutoitem, NULL))").alias("weight"),
        F.max(struct("pesobrutoitem", *EXPORTER_CODE_KEYS)).alias("heaviest"),
        *extra_aggs,
    )
    counts_df = package_totals(packages_df).where("packages > 0")
    counts_df = counts_df.selectExpr("numeroident", "packages AS actual_packages")
    return (
        declarations_df.withColumns(
            {name: col("heaviest")[name] for name in EXPORTER_CODE_KEYS}
        )
        .drop("heaviest")
        .join(counts_df, "numeroident", "left")
    )


def predict_package_counts(
    facts_df: DataFrame, packages_df: DataFrame, test_start: date | str
) -> Predictions:
    """Predict package counts for declarations that lack one or date from ``test_start`` onward.

    The count is modelled as a power law of the weight, with a factor per exporter and product.
    The model is evaluated on the log scale against a baseline that predicts the training median.
    """
    is_training = isnotnull("actual_packages") & (
        col("first_day") < as_date(test_start)
    )
    log_count = when(is_training, log("actual_packages"))
    declarations = stage(
        build_shipment_features(
            facts_df, packages_df, F.min("fechaacept").alias("first_day")
        ),
        power=regr_slope(log_count, log("weight")),
        usual_log_weight=regr_avgx(log_count, log("weight")),
    )
    params = {name: value or 0.0 for name, value in declarations.figures.items()}
    weight_term = (
        coalesce(log("weight"), lit(params["usual_log_weight"])) * params["power"]
    )
    norms_df = fit_norms(declarations.rows, {"log_factor": log_count - weight_term})

    predicted = safe_exp(weight_term + col("log_factor")).alias("predicted_packages")
    inference_df = spread_join(
        declarations.rows.where(~is_training), norms_df, EXPORTER_CODE_KEYS
    )
    predictions_df = stage(
        inference_df.select("numeroident", "actual_packages", predicted)
    ).rows

    median_log_count = declarations.rows.select(
        percentile_approx(log_count, 0.5)
    ).scalar()
    evaluation = evaluate(
        "package counts",
        predictions_df.withColumn("median", median_log_count),
        log("actual_packages"),
        log("predicted_packages"),
        col("median"),
    )
    return Predictions(predictions_df, evaluation)
