"""Base class and helpers for streaming jobs: checkpointing and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.session import runs_locally, set_defaults
from quayside.sources.quarantine import Quarantine
from quayside.sources.scratch import Staged, stage
from quayside.sources.tables import Table

# Deduplication state is unbounded, so it must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so jobs sharing a session start one at a time.
_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    Spark retries interrupted micro-batches. Each table commits the last batch ID with its rows,
    so ``apply`` stays idempotent by skipping tables that have already committed the batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Define the job's streaming transformations, including any stateful operators."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data that ``apply`` needs."""
        return batch_df

    def figures(self) -> Mapping[str, Column]:
        """Return the aggregate metrics to compute over the reduced micro-batch for ``apply``."""
        return {}

    @abstractmethod
    def apply(self, batch: Staged, batch_id: int) -> None:
        """Update the job's tables with a reduced micro-batch, which is never empty."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        If ``every`` is a trigger interval, such as ``"1 minute"``, the query runs until stopped.
        Otherwise it processes all available input and terminates.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _default_state_settings(self.spark):
            return writer.start()

    def open_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Open one of the job's tables, creating an empty one if it does not exist."""
        table = Table(self.spark, f"{self.folder}/{name}", partition_by)
        if not table.exists():
            table.clear(StructType.fromDDL(schema))
        return table

    def open_quarantine(self) -> Quarantine:
        """Open the job's quarantine table, creating an empty one if it does not exist."""
        quarantine = Quarantine(self.spark, f"{self.folder}/rejects")
        if not quarantine.exists():
            quarantine.reset()
        return quarantine

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once. The rows are read back in the job's
        # own session, because adaptive query execution is disabled in the stream's session.
        with stage(self.reduce(batch_df), **self.figures()) as staged:
            if staged.count:
                self.apply(staged.in_session(self.spark), batch_id)


class QueryChain:
    """A pipeline of dependent streaming queries. When one terminates, all are stopped."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def needs_batch(table: Table, batch_id: int) -> bool:
    """Return whether the table has yet to commit this batch. Writes must pass ``batch=batch_id``."""
    return table.marks().get("batch", -1) < batch_id


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. ``current_timestamp`` is constant within a batch, even on retry, so a
    row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    flagged_df = (
        stream_df.withColumn("seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    return flagged_df.where("is_new").drop("is_new")


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    settings = dict(_STATE_SETTINGS)
    if runs_locally(spark):
        # Each shuffle partition has its own state store; the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        applied_keys = set_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
