"""Maintain the latest version of each declaration, allowing for out-of-order deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from quayside.layouts import EXPORTS
from quayside.operators.curation import parse_valid_rows
from quayside.sources.scratch import Staged
from quayside.streaming.job import StreamJob, deduplicate_stream, needs_batch

_TOTAL_COLUMNS = ("item_rows", "total_fob", "item_weight")


class LatestDeclarations(StreamJob):
    """Aggregate a raw export stream to one row per declaration, with its latest version's totals.

    The table is merge-on-read. A batch upserts a declaration by appending one row per affected
    version, so write cost depends on the batch size rather than the key distribution.
    Compaction merges each version's partial aggregates as the table grows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.declarations = self.open_table(
            "declarations",
            "numeroident bigint, received_at timestamp_ntz, "
            "item_rows bigint, total_fob double, item_weight double",
        )

    def transform(self, raw_exports: DataFrame) -> DataFrame:
        return deduplicate_stream(raw_exports.select(*EXPORTS.columns, "received_at"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return (
            parse_valid_rows(batch_df, EXPORTS)
            .groupBy("numeroident", "received_at")
            .agg(
                count("*").alias("item_rows"),
                F.sum("fobunitario").alias("total_fob"),
                F.sum("pesobrutoitem").alias("item_weight"),
            )
        )

    def apply(self, batch: Staged, batch_id: int) -> None:
        if needs_batch(self.declarations, batch_id):
            self.declarations.append_compacting(
                batch.rows, _aggregate_versions, batch=batch_id
            )

    def result(self) -> DataFrame:
        versions_df = _aggregate_versions(self.declarations.read())
        return versions_df.groupBy("numeroident").agg(
            count("*").alias("versions"),
            F.max("received_at").alias("last_received"),
            *(max_by(name, "received_at").alias(name) for name in _TOTAL_COLUMNS),
        )


def _aggregate_versions(parts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return parts.groupBy("numeroident", "received_at").agg(*sum_exprs)
