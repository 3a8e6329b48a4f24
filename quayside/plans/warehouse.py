"""The warehouse: curated tables, quarantined rows and the models that serve date-range queries."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quayside.concurrency import map_concurrently
from quayside.functions.calendar import (
    as_date,
    get_distinct_months,
    week_number_of,
    expand_to_full_weeks,
)
from quayside.layouts import EXPORTS, LAYOUTS, PACKAGES, Layout
from quayside.operators import rankings, trends, weights
from quayside.operators.curation import MONTH_COLUMNS, with_load_columns, with_month
from quayside.operators.facts import fact_rows
from quayside.sources.quarantine import Quarantine
from quayside.sources.scratch import scratch_folder
from quayside.sources.storage import Storage
from quayside.sources.tables import MissingTableError, Table

FACTS = "datos_idty"
DAILY_TREND = "v_tendencias_diarias"
WEEKLY_RANKING = "v_ranking_semanal"
DAILY_WEIGHT = "v_peso_promedio_bulto"

# Session config key that records which warehouse the temp views currently point to.
_REGISTERED_FOLDER_KEY = "quayside.models.folder"


class Warehouse:
    """All tables under one folder. Data is partitioned by month, the exporter ranking by week."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.facts = self._monthly_table(FACTS)
        self.ranking = Table(spark, f"{self.folder}/ranking_semanal", ["week_no"])
        self.quarantine = Quarantine(spark, f"{self.folder}/rejects")
        self._curated = {
            layout.table_name: self._monthly_table(layout.table_name)
            for layout in LAYOUTS
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space that lasts until the application ends."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, layout: Layout) -> Table:
        """Return the curated table for a source."""
        return self._curated[layout.table_name]

    def adopt(self, tables: Mapping[Layout, DataFrame]) -> None:
        """Overwrite the curated tables with already typed data, e.g. from another system."""
        read_at = datetime.now()

        def replace_table(layout: Layout) -> None:
            df = tables[layout].select(*layout.columns)
            self.table(layout).replace(with_load_columns(df, layout, read_at))

        map_concurrently(self.spark, replace_table, tables)
        if not self.quarantine.exists():
            self.quarantine.reset()

    def report(self, name: str) -> Table:
        """Return a report table by name, such as ``quality_profile``."""
        return Table(self.spark, f"{self.folder}/reports/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table and read it back."""
        report = self.report(name)
        report.replace(df)
        return report.read()

    def stored_counts(self, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
        """Count each source's rows in its curated table and in the quarantine."""
        table_counts = [
            self.table(layout)
            .read()
            .select(lit(layout.source_name), count("*"), lit(0))
            for layout in layouts
        ]
        rejects = self.quarantine.read().selectExpr(
            "source_name", "0 AS stored", "1 AS rejected"
        )
        return (
            reduce(DataFrame.union, table_counts, rejects)
            .groupBy("source_name")
            .agg(
                F.sum("stored").alias("table_rows"),
                F.sum("rejected").alias("reject_rows"),
            )
        )

    def build_facts(self) -> None:
        """Rebuild the fact table from the export table, which is already partitioned by month."""
        self.facts.replace(
            with_month(fact_rows(self.table(EXPORTS).read())), rebalance=False
        )

    def build_ranking(self) -> None:
        """Rebuild the stored ranking for all weeks from the fact table."""
        with rankings.stage_totals(
            rankings.weekly_totals(self._built(self.facts))
        ) as totals:
            self.ranking.replace(rankings.rank_weeks(totals))

    def build_models(self) -> None:
        """Rebuild the fact table and the stored ranking, and register the views over them."""
        self.build_facts()
        self.build_ranking()
        self.register_models()

    def change_exports(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the export partitions covering ``days``. ``df`` must hold those months in full.

        The change propagates to the fact and ranking tables, if they exist. The days are saved in
        the export table's metadata, so the next call completes any interrupted propagation.
        """
        self._follow_last_change()
        if days:
            exports = self.table(EXPORTS)
            change_id = exports.marks().get("change", 0) + 1
            iso_dates = sorted(day.isoformat() for day in days)
            exports.replace_partitions(
                df, get_distinct_months(days), change=change_id, changed_days=iso_dates
            )
            self._follow_last_change()
        self.renew_models()

    def register_models(self) -> None:
        """Register the ``models`` as temp views. Loads in this session keep them up to date."""
        for name, df in self.models().items():
            df.createOrReplaceTempView(name)
        self.spark.conf.set(_REGISTERED_FOLDER_KEY, self.folder)

    def renew_models(self) -> None:
        """Refresh the temp views to the latest table versions if they point to this warehouse."""
        if self.spark.conf.get(_REGISTERED_FOLDER_KEY, None) == self.folder:
            self.register_models()

    def tables(self) -> list[Table]:
        """List the curated, quarantine, model and report tables that exist."""
        reports = map(self.report, Storage(self.spark).names(f"{self.folder}/reports"))
        tables = [
            *self._curated.values(),
            self.quarantine,
            self.facts,
            self.ranking,
            *reports,
        ]
        return [table for table in tables if table.exists()]

    def models(self) -> dict[str, DataFrame]:
        """Return the curated tables, the fact table and the views over all dates, keyed by name."""
        facts = self._built(self.facts)
        models = {
            EXPORTS.table_name: self.table(EXPORTS).read(),
            FACTS: facts.drop(*MONTH_COLUMNS),
            DAILY_TREND: trends.daily_trend(facts),
            WEEKLY_RANKING: rankings.format_ranking(self._built(self.ranking)),
        }
        if self.table(PACKAGES).exists():
            packages = models[PACKAGES.table_name] = self.table(PACKAGES).read()
            models[DAILY_WEIGHT] = weights.daily_weight(facts, packages)
        return models

    def daily_trend(self, start: date | str, end: date | str) -> DataFrame:
        """Each day's mean unit FOB value and its percent change."""
        return trends.daily_trend_between(self._built(self.facts), start, end)

    def weekly_ranking(self, start: date | str, end: date | str) -> DataFrame:
        """Return the full exporter ranking for each week that overlaps the date range."""
        in_range = col("week_no").between(
            *(week_number_of(as_date(day)) for day in (start, end))
        )
        return rankings.format_ranking(self._built(self.ranking).where(in_range))

    def average_weight(
        self, start: date | str, end: date | str, fanout: bool = True
    ) -> DataFrame:
        """Return the mean of the daily weights per package over the date range."""
        facts = self._built(self.facts)
        packages = self.table(PACKAGES).read()
        return weights.average_weight_between(facts, packages, start, end, fanout)

    def _follow_last_change(self) -> None:
        exports = self.table(EXPORTS)
        metadata = exports.marks()
        change_id = metadata.get("change", 0)
        days = list(map(as_date, metadata.get("changed_days", [])))

        def is_stale(table: Table) -> bool:
            return table.exists() and table.marks().get("change", 0) < change_id

        if is_stale(self.facts):
            df = with_month(fact_rows(exports.read(get_distinct_months(days))))
            self.facts.replace_partitions(
                df, get_distinct_months(days), rebalance=False, change=change_id
            )
        if is_stale(self.ranking):
            weeks = sorted(set(map(week_number_of, days)))
            months = get_distinct_months(
                bound for day in days for bound in expand_to_full_weeks(day, day)
            )
            totals = rankings.weekly_totals(self.facts.read(months))
            totals = totals.where(col("week_no").isin(weeks))
            with rankings.stage_totals(totals) as staged:
                self.ranking.replace_partitions(
                    rankings.rank_weeks(staged), weeks, change=change_id
                )

    def _built(self, model: Table) -> DataFrame:
        try:
            return model.read()
        except MissingTableError:
            raise MissingTableError(
                f"the models in {self.folder} have not been built yet; run a refresh first"
            ) from None

    def _monthly_table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", MONTH_COLUMNS)
