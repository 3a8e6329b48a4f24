"""Convert small job reports to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with one row per mapping, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
