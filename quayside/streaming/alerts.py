"""Streaming data quality alerts for incomplete columns and items without matching packages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from quayside.functions.calendar import MICROS_PER_DAY, timestamp_ntz_to_micros
from quayside.functions.measures import percentage
from quayside.layouts import EXPORTS, PACKAGES, Layout
from quayside.operators.curation import parse_valid_rows, cast_columns
from quayside.operators.joins import spread_join
from quayside.operators.quality import is_incomplete
from quayside.sources.scratch import Staged
from quayside.streaming.job import StreamJob, needs_batch

_MIN_TIMESTAMP = -(2**62)


class CompletenessAlerts(StreamJob):
    """Alert on columns with too few parseable values, per arrival day.

    All rows count, including duplicates and rejected rows. An alert is cleared if later rows
    restore completeness.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        super().__init__(spark, folder)
        self.layout = layout
        self.alerts = self.open_table(
            "alerts",
            "arrival_day date, column_name string, total_rows bigint, usable_rows bigint, "
            "completeness double",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        non_null_counts = [count(name).alias(name) for name in self.layout.columns]
        return (
            cast_columns(raw_df, self.layout)
            .groupBy(col("received_at").cast("date").alias("arrival_day"))
            .agg(count("*").alias("total_rows"), *non_null_counts)
        )

    def apply(self, batch: Staged, batch_id: int) -> None:
        id_columns = ["arrival_day", "total_rows"]
        stats_df = batch.rows.unpivot(
            id_columns, self.layout.columns, "column_name", "usable_rows"
        ).select(
            "arrival_day",
            "column_name",
            "total_rows",
            "usable_rows",
            percentage("usable_rows", "total_rows").alias("completeness"),
        )
        self.alerts.replace(stats_df.where(is_incomplete()), batch=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class MissingPackageAlerts(StreamJob):
    """Alert on item arrivals whose declaration has no package row within 24 hours before or after.

    Both streams must be ordered by ``received_at``, but one may run ahead of the other. Each
    stream's latest timestamp is its watermark (``item_clock``, ``package_clock``). An arrival
    stays pending until the package watermark is a day past it, and packages stay in state until
    the item watermark is a day past them. Only the first and last package timestamps per
    declaration and calendar day are kept, so an arrival is compared with at most three state
    rows regardless of the number of packages.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = self.open_table(
            "alerts", "numeroident bigint, received_at timestamp_ntz"
        )
        self.recent = self.open_table(
            "recent",
            "numeroident bigint, is_item boolean, earliest timestamp_ntz, latest timestamp_ntz, "
            "overdue boolean",
        )

    def transform(self, raw_exports: DataFrame, raw_packages: DataFrame) -> DataFrame:
        times = ["received_at AS earliest", "received_at AS latest"]
        items_df = parse_valid_rows(raw_exports, EXPORTS).selectExpr(
            "numeroident", "true AS is_item", *times
        )
        packages_df = parse_valid_rows(raw_packages, PACKAGES).selectExpr(
            "numeroident", "false", *times
        )
        return items_df.union(packages_df)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return _aggregate_arrival_times(batch_df)

    def figures(self) -> Mapping[str, Column]:
        def watermark(stream_filter: Column) -> Column:
            latest_micros = timestamp_ntz_to_micros(
                F.max(when(stream_filter, col("latest")))
            )
            return coalesce(latest_micros, lit(_MIN_TIMESTAMP))

        return {
            "item_clock": watermark(col("is_item")),
            "package_clock": watermark(~col("is_item")),
        }

    def apply(self, batch: Staged, batch_id: int) -> None:
        if needs_batch(self.recent, batch_id):
            watermarks = self._clocks_after(batch)
            state_df = _aggregate_arrival_times(self._still_open().union(batch.rows))
            self.recent.replace(
                _evaluate_arrivals(state_df, **watermarks), batch=batch_id, **watermarks
            )
        if needs_batch(self.alerts, batch_id):
            alerts_df = _to_alerts(self.recent.read().where("overdue"))
            self.alerts.append_compacting(alerts_df, batch=batch_id)

    def close(self) -> None:
        """Mark both streams as permanently ended and emit an alert for every pending arrival."""
        if not self.alerts.marks().get("closed"):
            self.alerts.append(
                _to_alerts(self._still_open().where("is_item")), closed=True
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _still_open(self) -> DataFrame:
        return self.recent.read().where("NOT overdue").drop("overdue")

    def _clocks_after(self, batch: Staged) -> dict[str, int]:
        previous_marks = self.recent.marks()
        return {
            name: max(micros, previous_marks.get(name, micros))
            for name, micros in batch.figures.items()
        }


def _evaluate_arrivals(
    known: DataFrame, item_clock: int, package_clock: int
) -> DataFrame:
    """Return unmatched arrivals with an ``overdue`` flag, plus the packages that can still match."""
    event_time = timestamp_ntz_to_micros("latest")
    # More rows from the latest delivery may still arrive and must not trigger a duplicate alert.
    is_overdue = event_time < min(package_clock - MICROS_PER_DAY, item_clock)
    packages_df = known.where("NOT is_item")
    unmatched_df = _find_unmatched_arrivals(
        known.where("is_item"), packages_df
    ).withColumn("overdue", is_overdue)
    unexpired_packages_df = packages_df.where(event_time >= item_clock - MICROS_PER_DAY)
    return unmatched_df.union(unexpired_packages_df.withColumn("overdue", lit(False)))


def _aggregate_arrival_times(events_df: DataFrame) -> DataFrame:
    """Aggregate each declaration's items by arrival timestamp and its packages by day."""
    time_bucket = expr(
        "if(is_item, latest, CAST(CAST(latest AS DATE) AS TIMESTAMP_NTZ))"
    )
    return (
        events_df.groupBy("numeroident", "is_item", time_bucket.alias("slot"))
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        .drop("slot")
    )


def _find_unmatched_arrivals(
    arrivals_df: DataFrame, packages_df: DataFrame
) -> DataFrame:
    """Return item arrivals with no matching package within 24 hours.

    A day's packages match that whole day, the start of the next and the end of the previous one.
    """
    match_bounds_df = (
        packages_df.withColumn("shift", expr("explode(array(-1, 0, 1))"))
        .groupBy("numeroident", expr("CAST(latest AS DATE) + shift").alias("day"))
        .agg(
            expr("max(latest + INTERVAL 24 HOURS) FILTER (WHERE shift >= 0)").alias(
                "up_to"
            ),
            expr("min(earliest - INTERVAL 24 HOURS) FILTER (WHERE shift < 0)").alias(
                "since"
            ),
        )
    )
    dated_arrivals_df = arrivals_df.withColumn("day", col("latest").cast("date"))
    return (
        spread_join(dated_arrivals_df, match_bounds_df, ["numeroident", "day"], "left")
        .where("(latest <= up_to OR latest >= since) IS NOT TRUE")
        .select(*arrivals_df.columns)
    )


def _to_alerts(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.selectExpr("numeroident", "latest AS received_at")
