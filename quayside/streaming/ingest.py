"""Streaming ingestion of files and rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from quayside.layouts import Layout
from quayside.operators import curation
from quayside.sources.files import entry_name, records_from_text
from quayside.sources.scratch import Staged
from quayside.streaming.job import StreamJob, deduplicate_stream, needs_batch

# By default Spark ignores files last modified over a week before the newest file it has seen.
_INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_row_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files moved into the ``inbox`` folder."""
    return spark.readStream.schema(schema).options(**_INBOX_OPTIONS).parquet(inbox)


def read_record_stream(spark: SparkSession, inbox: str, layout: Layout) -> DataFrame:
    """Stream raw records, with their ``file_name``, from files moved into the ``inbox`` folder.

    Each micro-batch reads all available files, so a folder of part files moved in with a single
    rename is never split across batches.
    """
    text_df = spark.readStream.options(**_INBOX_OPTIONS).text(inbox)
    with_file_name_df = text_df.withColumn("file_name", entry_name(spark, inbox))
    return records_from_text(with_file_name_df, layout, ["file_name"])


class RowCuration(StreamJob):
    """Curate a stream of raw rows, dropping duplicates no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        super().__init__(spark, folder)
        self.layout = layout
        schema = f"{layout.typed_schema}, anio int, mes int"
        self.curated = self.open_table(
            layout.table_name, schema, curation.MONTH_COLUMNS
        )
        self.quarantine = self.open_quarantine()

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return deduplicate_stream(raw_df.select(*self.layout.columns))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return curation.validate(batch_df, self.layout)

    def figures(self) -> Mapping[str, Column]:
        return {"valid": count_if(curation.is_valid(self.layout))}

    def apply(self, batch: Staged, batch_id: int) -> None:
        layout = self.layout
        valid_count = batch.figures["valid"]
        if valid_count and needs_batch(self.curated, batch_id):
            valid_df = curation.valid_rows(batch.rows, layout).select(*layout.columns)
            valid_df = curation.with_month(valid_df, layout.date_column)
            self.curated.append_compacting(valid_df, batch=batch_id)
        if valid_count < batch.count and needs_batch(self.quarantine, batch_id):
            rejected_df = curation.rejected_rows(batch.rows, layout)
            self.quarantine.append_compacting(rejected_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.curated.read()


class FileIngest(RowCuration):
    """Curate each file from ``read_record_stream`` independently and record its row counts in a ledger."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        super().__init__(spark, folder, layout)
        self.ledger = self.open_table(
            "ledger",
            "source_name string, file_name string, rows_read bigint, duplicate_rows bigint, "
            "valid_rows bigint, rejected_rows bigint",
        )

    def transform(self, records_df: DataFrame) -> DataFrame:
        return records_df

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return super().reduce(
            curation.deduplicate_rows(batch_df, self.layout, ["file_name"])
        )

    def apply(self, batch: Staged, batch_id: int) -> None:
        super().apply(batch, batch_id)
        if needs_batch(self.ledger, batch_id):
            is_valid = curation.is_valid(self.layout)
            source_column = lit(self.layout.source_name).alias("source_name")
            file_stats_df = batch.rows.groupBy(source_column, "file_name").agg(
                F.sum("copies").alias("rows_read"),
                F.sum(col("copies") - 1).alias("duplicate_rows"),
                count_if(is_valid).alias("valid_rows"),
                count_if(~is_valid).alias("rejected_rows"),
            )
            self.ledger.append_compacting(file_stats_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
