"""Impute unit values, as a better estimate than the zero default applied during curation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, log, percentile_approx, when

from quayside.functions.calendar import as_date
from quayside.learning.evaluation import Predictions, evaluate
from quayside.learning.norms import EXPORTER_CODE_KEYS, safe_exp, fit_norms
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage


def impute_unit_values(facts: DataFrame, test_from: date | str) -> Predictions:
    """Predict a unit value and count the zero-valued rows for each exporter and tariff code.

    The model is trained on positive values dated before ``test_from``. It is evaluated on the
    remaining ones, on a log scale, against a baseline that always predicts the training median.
    """
    unit_value = col("fobunitario")
    is_training = col("fechaacept") < as_date(test_from)
    norms = fit_norms(
        facts,
        {"log_fob": when(is_training & (unit_value > 0), log(unit_value))},
        count_if(unit_value == 0).alias("zero_rows"),
    )
    predicted_fob = safe_exp(col("log_fob")).alias("predicted_fob")
    predictions = stage(norms.select(*EXPORTER_CODE_KEYS, "zero_rows", predicted_fob))

    labelled_df = facts.where(unit_value > 0)
    median = (
        labelled_df.where(is_training)
        .select(percentile_approx(unit_value, 0.5))
        .scalar()
    )
    test_df = lookup_join(
        labelled_df.where(~is_training), predictions, EXPORTER_CODE_KEYS
    ).withColumn("median", median)
    evaluation = evaluate(
        "unit values", test_df, log(unit_value), log("predicted_fob"), log("median")
    )
    return Predictions(predictions.rows, evaluation)
