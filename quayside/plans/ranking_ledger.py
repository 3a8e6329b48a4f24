"""Maintain a weekly ranking incrementally, without storing or rewriting item rows.

An append-only ledger records each declaration version's contribution per week and exporter. A
newer version appends its own entries, plus offsetting entries for the version it supersedes.
Totals for the affected weeks are then recomputed from the active entries, so rounding errors do
not accumulate.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, struct, year

from quayside.concurrency import run_concurrently
from quayside.functions.calendar import week_number
from quayside.layouts import EXPORTS
from quayside.operators import rankings
from quayside.operators.joins import lookup_join, prefilter_by_key_range, spread_join
from quayside.plans.loading import curate_source
from quayside.sources.quarantine import Quarantine
from quayside.sources.scratch import Staged, stage
from quayside.sources.tables import Table

_ENTRY_KEYS = ("numeroident", "received_at", "week_no", "nro_exportador")


class RankingLedger:
    """Manages the ledger, ranking and quarantine tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.entries = Table(spark, f"{folder}/entries")
        self.ranking = Table(spark, f"{folder}/ranking", ["week_no"])
        self.quarantine = Quarantine(spark, f"{folder}/rejects")

    def start(self, exports: DataFrame) -> None:
        """Reset the ledger and ranking to a baseline of typed rows that any delivery supersedes."""
        baseline_df = exports.withColumn("received_at", lit(None).cast("timestamp_ntz"))
        entries = _aggregate_contributions(baseline_df).sortWithinPartitions("week_no")
        self.entries.replace(entries, change=0, last_changes={})
        with rankings.stage_totals(_sum_weekly_totals(self.entries.read())) as totals:
            self.ranking.replace(rankings.rank_weeks(totals), change=0)

    def apply_by_month(self, raw_exports: DataFrame) -> None:
        """Apply deliveries in one batch per arrival month, oldest first.

        A declaration's latest version replaces all its earlier rows. Versions no newer than the
        ledger's are ignored, so an interrupted job is safe to rerun. Each batch's weeks are ranked
        while the next batch is appended.
        """
        spark = raw_exports.sparkSession
        with curate_source(raw_exports, EXPORTS, within=["received_at"]) as curated:
            incoming, _ = run_concurrently(
                spark,
                lambda: stage(
                    _aggregate_contributions(
                        curated.valid.where("received_at IS NOT NULL")
                    )
                ),
                lambda: curated.merge_rejects_into(self.quarantine),
            )
        with incoming:
            changes = _monthly_changes(self.entries.read(), incoming.rows)
        with changes:
            affected_weeks = changes.figures["touched"]
            for month in sorted({row.month for row in affected_weeks}):
                weeks = {
                    row.week_no for row in affected_weeks if row.month == month
                } - {None}
                batch_df = changes.rows.where(col("month") == month).drop("month")
                run_concurrently(
                    spark,
                    partial(
                        self._rank_changed_weeks,
                        self.entries.read(),
                        self.entries.marks(),
                    ),
                    partial(self._enter, batch_df, weeks),
                )
        self._rank_changed_weeks(self.entries.read(), self.entries.marks())

    def result(self) -> DataFrame:
        """Return the stored ranking for all weeks."""
        return rankings.format_ranking(self.ranking.read())

    def _enter(self, changes: DataFrame, weeks: Collection[int]) -> None:
        """Append one month's entries and record which weeks need reranking."""
        metadata = self.entries.marks()
        change_id = metadata["change"] + 1
        self.entries.append_compacting(
            changes.sortWithinPartitions("week_no"),
            lambda df: _drop_offsetting_entries(df).sortWithinPartitions("week_no"),
            change=change_id,
            last_changes=metadata["last_changes"]
            | {str(week): change_id for week in weeks},
        )

    def _rank_changed_weeks(
        self, entries: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        """Sync the ranking with a ledger snapshot by reranking all weeks with pending changes."""
        checkpoint = self.ranking.marks()["change"]
        weeks = [
            int(week)
            for week, last in metadata["last_changes"].items()
            if last > checkpoint
        ]
        if weeks:
            entries = entries.where(col("week_no").isin(weeks))
            with rankings.stage_totals(
                _sum_weekly_totals(_drop_offsetting_entries(entries))
            ) as totals:
                ranked_df = rankings.rank_weeks(totals)
                self.ranking.replace_partitions(
                    ranked_df, weeks, change=metadata["change"]
                )


def _aggregate_contributions(rows: DataFrame) -> DataFrame:
    grouped = rows.withColumn("week_no", week_number("fechaacept")).groupBy(
        *_ENTRY_KEYS
    )
    return grouped.agg(F.sum("fobunitario").alias("total_fob"), lit(1).alias("sign"))


def _monthly_changes(entries: DataFrame, incoming_df: DataFrame) -> Staged:
    """Compute the ledger entries to append for every arrival ``month`` at once.

    The ``touched`` metric lists each month's affected weeks. Rows are sorted by month, so reading
    one month can skip the data for the others.
    """
    existing = prefilter_by_key_range(entries, incoming_df, "numeroident")
    incoming_df = incoming_df.withColumn("month", _arrival_month())
    with stage(
        _find_superseding_versions(existing, incoming_df),
        since=F.min("first_held_week"),
    ) as versions:
        # The ledger is sorted by week, so this skips data before the earliest superseded entry.
        existing = existing.where(
            isnull("week_no") | (col("week_no") >= versions.figures["since"])
        )
        superseded_df = lookup_join(
            existing, versions.where("month IS NULL"), ["numeroident"]
        )
        new_df = spread_join(
            incoming_df, versions.rows, ["numeroident", "month"], "left"
        )
        sign_and_month = expr("stack(2, 1, month, -1, replaced_in) AS (sign, month)")
        changes = (
            superseded_df.unionByName(new_df.hint("rebalance", "month"))
            .where("counts IS NULL OR counts AND received_at <=> latest")
            .select(*_ENTRY_KEYS, "total_fob", sign_and_month)
            .where("month IS NOT NULL")
            .sortWithinPartitions("month")
        )
        return stage(changes, touched=collect_set(struct("month", "week_no")))


def _find_superseding_versions(held: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Find the ``latest`` version for each declaration and ``month`` with a superseded version.

    ``counts`` is false if the ledger already has that version or a newer one, and ``replaced_in``
    is the later month that supersedes it, if any. Other deliveries are plain inserts and are
    omitted to keep the joins small. The ledger's latest version has a null month and sorts first.
    The number of months bounds the size of each window partition.
    """
    combined_df = held.unionByName(incoming_df, allowMissingColumns=True)
    month_window = Window.partitionBy("numeroident").orderBy("month")
    following_window = month_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        combined_df.groupBy("numeroident", "month")
        .agg(
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
            F.min(expr("if(month IS NULL, week_no, NULL)")).alias("first_held_week"),
        )
        .withColumn(
            "held", F.max(expr("if(month IS NULL, latest, NULL)")).over(month_window)
        )
        .withColumn("counts", expr("month IS NULL OR held IS NULL OR held < latest"))
        .withColumn(
            "replaced_in", F.min(expr("if(counts, month, NULL)")).over(following_window)
        )
        .where(
            "replaced_in IS NOT NULL OR NOT counts OR month IS NOT NULL AND earliest < latest"
        )
        .drop("held", "earliest")
    )


def _arrival_month() -> Column:
    arrival_date = col("received_at").cast("date")
    return year(arrival_date) * 100 + F.month(arrival_date)


def _drop_offsetting_entries(entries: DataFrame) -> DataFrame:
    """Drop pairs of entries that cancel each other out."""
    aggs = F.max("total_fob").alias("total_fob"), F.sum("sign").cast("int").alias(
        "sign"
    )
    return entries.groupBy(*_ENTRY_KEYS).agg(*aggs).where("sign != 0")


def _sum_weekly_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("week_no", "nro_exportador").agg(
        F.sum("total_fob").alias("total_fob")
    )
