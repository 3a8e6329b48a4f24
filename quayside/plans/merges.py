"""Update the warehouse incrementally, rewriting only the affected partitions.

Each table update is atomic and idempotent, so an interrupted job is safe to rerun. Rejected rows
accumulate in the quarantine until the next full refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from quayside.functions.calendar import (
    Month,
    date_literal,
    get_days_in_months,
    get_distinct_months,
)
from quayside.layouts import EXPORTS, PACKAGES
from quayside.operators.curation import MONTH_COLUMNS
from quayside.operators.facts import in_months
from quayside.operators.joins import lookup_join, sparse_join
from quayside.plans.loading import curate_source, align_to_table_schema
from quayside.plans.warehouse import Warehouse
from quayside.sources.scratch import Staged, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadReport:
    """Valid input row counts for each reloaded and each skipped month."""

    reloaded: dict[Month, int]
    left_out: dict[Month, int]


def upsert_declarations(warehouse: Warehouse, raw_exports: DataFrame) -> list[Month]:
    """Upsert deliveries into the export table and return the months that changed.

    A declaration's latest version replaces all of its existing rows, regardless of date. Upserted
    rows keep their ``received_at``, so an older delivery can never overwrite a newer one.
    """
    with curate_source(raw_exports, EXPORTS, within=["received_at"]) as curated:
        curated.merge_rejects_into(warehouse.quarantine)
        return _upsert(warehouse, curated.valid)


def upsert_by_month(warehouse: Warehouse, raw_exports: DataFrame) -> None:
    """Like ``upsert_declarations``, but in one batch per arrival month, oldest first."""
    arrival_month = trunc(col("received_at").cast("date"), "month")
    with curate_source(raw_exports, EXPORTS, within=["received_at"]) as curated:
        curated.merge_rejects_into(warehouse.quarantine)
        for (month_start,) in sorted(
            curated.valid.select(arrival_month).distinct().collect()
        ):
            _upsert(
                warehouse,
                curated.valid.where(arrival_month == date_literal(month_start)),
            )


def append_new_packages(warehouse: Warehouse, raw_packages: DataFrame) -> int:
    """Append the distinct parsed package rows not already in the table and return their count."""
    table = warehouse.table(PACKAGES)
    join_keys = PACKAGES.columns
    with curate_source(raw_packages, PACKAGES) as curated:
        curated.merge_rejects_into(warehouse.quarantine)
        valid_df = align_to_table_schema(table, curated.valid)
        incoming = stage(valid_df.distinct(), months=collect_set(array(*MONTH_COLUMNS)))
    with incoming:
        existing_df = table.read(incoming.figures["months"]).select(*join_keys)
        with stage(
            lookup_join(existing_df, incoming, join_keys, "left_semi").distinct()
        ) as matched:
            if num_inserted := incoming.count - matched.count:
                new_df = lookup_join(incoming.rows, matched, join_keys, "left_anti")
                table.append(new_df.withColumn("origin", lit("delivery")))
    warehouse.renew_models()
    log.info("%d of %d distinct package rows were new", num_inserted, incoming.count)
    return num_inserted


def reload_months(
    warehouse: Warehouse, raw_exports: DataFrame, months: Collection[Month]
) -> ReloadReport:
    """Overwrite each requested ``(year, month)`` export partition that has valid input rows."""
    with curate_source(raw_exports, EXPORTS) as curated:
        curated.merge_rejects_into(warehouse.quarantine)
        report = ReloadReport({}, {})
        for year, month, count in (
            curated.valid.groupBy(*MONTH_COLUMNS).count().collect()
        ):
            (report.reloaded if (year, month) in months else report.left_out)[
                year, month
            ] = count
        if report.left_out:
            log.warning(
                "valid rows of other months were not loaded: %s", report.left_out
            )
        reloaded_df = with_provenance(curated.valid.where(in_months(report.reloaded)))
        reloaded_df = align_to_table_schema(warehouse.table(EXPORTS), reloaded_df)
        warehouse.change_exports(reloaded_df, get_days_in_months(report.reloaded))
    return report


def with_provenance(rows: DataFrame) -> DataFrame:
    """Add defaults for ``origin`` and ``received_at``, which are stored only for merged rows."""
    if "received_at" not in rows.columns:
        rows = rows.withColumn("received_at", lit(None).cast("timestamp_ntz"))
    if "origin" not in rows.columns:
        return rows.withColumn("origin", lit("stored"))
    return rows.fillna({"origin": "stored"})


def _upsert(warehouse: Warehouse, incoming_df: DataFrame) -> list[Month]:
    table = warehouse.table(EXPORTS)
    incoming_df = align_to_table_schema(table, incoming_df)
    with _find_version_conflicts(
        with_provenance(table.read()), incoming_df
    ) as conflicts:
        changed_days = conflicts.figures["days"]
        existing_df = with_provenance(table.read(get_distinct_months(changed_days)))
        superseded = conflicts.where("winner IS NOT NULL")
        unchanged_df = sparse_join(existing_df, superseded, "numeroident", "left_anti")
        new_df = sparse_join(incoming_df, conflicts, "numeroident", "left")
        new_df = new_df.where(
            "if(contested, received_at = winner, received_at IS NOT NULL)"
        )
        new_df = new_df.drop("contested", "winner")
        merged_df = unchanged_df.unionByName(
            new_df.withColumn("origin", lit("delivery"))
        )
        warehouse.change_exports(merged_df.select(*existing_df.columns), changed_days)
    return get_distinct_months(changed_days)


def _find_version_conflicts(existing_df: DataFrame, incoming_df: DataFrame) -> Staged:
    """Find incoming declarations that already exist or arrive in multiple versions.

    ``winner`` is the latest version's timestamp, or null if the table is already up to date.
    Other declarations are plain inserts and are omitted to keep the joins small. The ``days``
    metric lists every date that gains or loses rows. Each side is pre-aggregated to one row per
    declaration and day, so the number of dates bounds the size of each window partition.
    """
    group_keys = ["numeroident", "fechaacept"]
    date_window = Window.partitionBy("numeroident").orderBy("fechaacept")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time_aggs = F.max("received_at").alias("offered"), F.min("received_at").alias(
        "oldest"
    )
    with stage(incoming_df.groupBy(*group_keys).agg(*time_aggs)) as staged:
        ids = replace(
            staged, rows=staged.rows.select("numeroident"), size=16 * staged.count
        )
        daily_versions_df = (
            lookup_join(existing_df, ids, ["numeroident"], "left_semi")
            .groupBy(*group_keys)
            .agg(F.max("received_at").alias("held"), lit(True).alias("is_stored"))
            .unionByName(staged.rows, allowMissingColumns=True)
        )
        window_columns = {
            "held": F.max("held").over(full_window),
            "latest": F.max("offered").over(full_window),
            "oldest": F.min("oldest").over(full_window),
            "has_stored_rows": bool_or("is_stored").over(full_window),
            "is_first": row_number().over(date_window) == 1,
        }
        new_version_ts = expr("if(held IS NULL OR held < latest, latest, NULL)")
        is_changed = expr("winner IS NOT NULL AND (is_stored OR offered = winner)")
        metrics = Observation()
        conflicts = stage(
            daily_versions_df.withColumns(window_columns)
            .withColumn("winner", new_version_ts)
            .observe(
                metrics, collect_set(when(is_changed, col("fechaacept"))).alias("days")
            )
            .where("is_first AND (has_stored_rows OR oldest < latest)")
            .select(lit(True).alias("contested"), "numeroident", "winner")
        )
    return replace(conflicts, figures=metrics.get)
