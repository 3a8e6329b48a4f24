"""Incrementally update the three published reports as raw rows arrive.

Late data is always accepted, so there is no watermark. Each report stores additive totals,
and each micro-batch contributes only rows that have not been seen before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    current_timestamp,
    date_from_unix_date,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.parsing import parse_amount, trim_padding
from quayside.layouts import EXPORTS, PACKAGES
from quayside.operators import rankings, trends, weights
from quayside.operators.curation import parse_valid_rows
from quayside.sources.scratch import Staged
from quayside.sources.storage import ManagedFolder, Storage
from quayside.streaming.ingest import read_row_stream
from quayside.streaming.job import (
    QueryChain,
    StreamJob,
    deduplicate_stream,
    needs_batch,
)

# Partial totals per declaration: item totals by day, and package totals under a sentinel day.
_PARTIAL_TOTALS_SCHEMA = "numeroident bigint, day int, row_count bigint, amount double"
_PACKAGES_SENTINEL_DAY = -(2**31)


class DailyTrend(StreamJob):
    """Maintain the daily FOB trend from a stream of raw export rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.trend = self.open_table(
            "trend",
            "fechaacept date, row_count bigint, valued_rows bigint, total_fob double, "
            "period string, average_fob double, change_from_previous double",
        )

    def transform(self, raw_exports: DataFrame) -> DataFrame:
        return deduplicate_stream(raw_exports.select(*EXPORTS.columns))

    def reduce(self, batch: DataFrame) -> DataFrame:
        return trends.daily_totals(parse_valid_rows(batch, EXPORTS))

    def apply(self, batch: Staged, batch_id: int) -> None:
        if needs_batch(self.trend, batch_id):
            totals = _merge_totals(self.trend.read(), batch.rows, ["fechaacept"])
            self.trend.replace(trends.with_trend(totals), batch=batch_id)

    def result(self) -> DataFrame:
        return self.trend.read().select(*trends.TREND_COLUMNS)


class WeeklyRanking(StreamJob):
    """Maintain the weekly exporter ranking from raw export rows, re-ranking only changed weeks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ranking = self.open_table(
            "ranking",
            "week_no int, nro_exportador bigint, total_fob double, rank bigint",
            ["week_no"],
        )

    def transform(self, raw_exports: DataFrame) -> DataFrame:
        return deduplicate_stream(raw_exports.select(*EXPORTS.columns))

    def reduce(self, batch: DataFrame) -> DataFrame:
        return rankings.weekly_totals(parse_valid_rows(batch, EXPORTS))

    def figures(self) -> Mapping[str, Column]:
        return {"weeks": collect_set("week_no")}

    def apply(self, batch: Staged, batch_id: int) -> None:
        if needs_batch(self.ranking, batch_id):
            weeks = batch.figures["weeks"]
            totals = _merge_totals(
                self.ranking.read(weeks), batch.rows, ["week_no", "nro_exportador"]
            )
            with rankings.stage_totals(totals) as staged:
                self.ranking.replace_partitions(
                    rankings.rank_weeks(staged), weeks, batch=batch_id
                )

    def result(self) -> DataFrame:
        return rankings.format_ranking(self.ranking.read())


class WeightPerPackage(StreamJob):
    """Maintain the daily weight per package from the raw export and raw package streams.

    A stream-stream join would keep every row in state and emit every pair. Instead, the first query
    deduplicates each batch and pre-aggregates it by declaration, which avoids hot keys.
    A second query, ``pairing``, consumes these partial totals and keeps them in keyed state,
    so each batch reads state only for the declarations it updates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.pairing = ItemPackageAggregation(spark, f"{self.folder}/pairing")
        self.daily = self.pairing.daily
        self._handover = f"{self.folder}/handover"
        Storage(spark).make_folder(self._handover)

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery | QueryChain:
        """Run both queries concurrently if ``every`` is set; otherwise block on the first one."""
        upstream_query = super().start(*streams, every=every)
        partial_totals = read_row_stream(
            self.spark, self._handover, _PARTIAL_TOTALS_SCHEMA
        )
        if every:
            return QueryChain(
                upstream_query, self.pairing.start(partial_totals, every=every)
            )
        upstream_query.awaitTermination()
        return self.pairing.start(partial_totals)

    def transform(self, raw_exports: DataFrame, raw_packages: DataFrame) -> DataFrame:
        items = raw_exports.select(*EXPORTS.columns, lit(True).alias("is_item"))
        packages = raw_packages.select(*PACKAGES.columns, lit(False).alias("is_item"))
        return deduplicate_stream(items.unionByName(packages, allowMissingColumns=True))

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Sum item weights by declaration and day, and package counts by declaration."""
        # Both sources use the same date and ID formats, so one pass parses both row types.
        package_count = parse_amount(
            trim_padding("cantidadbulto"), PACKAGES.decimal_mark
        )
        is_item = col("is_item")
        amount = when(is_item, col("pesobrutoitem")).otherwise(
            zeroifnull(package_count)
        )
        day = when(is_item, unix_date("fechaacept")).otherwise(_PACKAGES_SENTINEL_DAY)
        return (
            parse_valid_rows(batch, EXPORTS)
            .groupBy("numeroident", day.alias("day"))
            .agg(count("*").alias("row_count"), F.sum(amount).alias("amount"))
        )

    def apply(self, batch: Staged, batch_id: int) -> None:
        storage = Storage(self.spark)
        target_path = f"{self._handover}/{batch_id}"
        if not storage.exists(target_path):
            staging_dir = ManagedFolder(storage, self.folder, "draft")
            batch.rows.write.parquet(staging_dir.path)
            storage.move(staging_dir.path, target_path)

    def result(self) -> DataFrame:
        return self.pairing.result()


class ItemPackageAggregation(StreamJob):
    """Aggregate item-package pairs by day from a stream of per-declaration partial totals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.daily = self.open_table(
            "daily_weight",
            "fecha_aceptacion date, pairs decimal(38), total_weight double, "
            f"total_packages double, {weights.RATIO_COLUMN} double",
        )

    def transform(self, partial_totals: DataFrame) -> DataFrame:
        """Pair a batch's new items with all packages, and existing items with its new packages.

        The state holds each declaration's partial totals. As in ``deduplicate_stream``, an entry
        is new if its timestamp equals the batch timestamp.
        """
        partial_total = struct("day", "row_count", "amount", "seen_at")
        declarations = (
            partial_totals.withColumn("seen_at", current_timestamp())
            .groupBy("numeroident")
            .agg(collect_list(partial_total).alias("parts"))
            .withColumn("now", current_timestamp())
            .withColumn("all_packages", _sum_package_totals("true"))
            .withColumn("new_packages", _sum_package_totals("part.seen_at = now"))
        )
        matched_packages = expr("if(seen_at = now, all_packages, new_packages)")
        return (
            declarations.select("now", "all_packages", "new_packages", inline("parts"))
            .withColumn("partners", matched_packages)
            .where(f"day != {_PACKAGES_SENTINEL_DAY} AND partners.package_rows > 0")
            .selectExpr(
                "day", "row_count AS item_rows", "amount AS item_weight", "partners.*"
            )
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        day = date_from_unix_date("day").alias("fecha_aceptacion")
        return batch.groupBy(day).agg(*weights.fanout_sums())

    def apply(self, batch: Staged, batch_id: int) -> None:
        if needs_batch(self.daily, batch_id):
            totals = _merge_totals(self.daily.read(), batch.rows, ["fecha_aceptacion"])
            self.daily.replace(
                totals.select("*", weights.weight_ratio()), batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.daily.read().select(
            "fecha_aceptacion", col("pairs").cast("long"), weights.RATIO_COLUMN
        )


def _merge_totals(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of ``batch_df`` across both DataFrames, grouped by ``keys``."""
    sums = [F.sum(name).alias(name) for name in batch_df.columns if name not in keys]
    return (
        existing_df.select(*batch_df.columns).union(batch_df).groupBy(*keys).agg(*sums)
    )


def _sum_package_totals(condition: str) -> Column:
    """Sum the matching package entries of ``parts`` into ``package_rows`` and ``packages``."""
    filter_sql = (
        f"filter(parts, part -> part.day = {_PACKAGES_SENTINEL_DAY} AND {condition})"
    )
    format_totals = "named_struct('package_rows', {}, 'packages', {})".format
    merge_sql = format_totals(
        "total.package_rows + part.row_count", "total.packages + part.amount"
    )
    return expr(
        f"aggregate({filter_sql}, {format_totals('0L', '0D')}, (total, part) -> {merge_sql})"
    )
