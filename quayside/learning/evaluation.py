"""Compare a model's error on held-out rows with that of a simple baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean absolute errors (MAE) on the test set. Both are None if the test set is empty."""

    test_rows: int
    error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on the test set."""

    rows: DataFrame
    evaluation: Evaluation


def evaluate(
    model_name: str,
    test_df: DataFrame,
    actual: Column,
    predicted: Column,
    baseline: Column,
) -> Evaluation:
    """Compute and log the mean absolute error of the model and the baseline."""
    abs_error = F.abs(predicted - actual)
    metrics_df = test_df.select(
        count(abs_error), avg(abs_error), avg(F.abs(baseline - actual))
    )
    evaluation = Evaluation(*metrics_df.first())
    log.info("%s: %s", model_name, evaluation)
    return evaluation
