"""DuckDB SQL for the final results of ``quayside.queries.streams``."""

from __future__ import annotations

from quayside.queries import files_sql
from quayside.queries import shared_sql as sql

_COUNT_COPIES_TEMPLATE = "SELECT *, count(*) AS copies FROM ({}) GROUP BY ALL"

FILE_LEDGER = sql.union_all(
    f"""
    SELECT '{source}' AS source_name, file_name, sum(copies)::BIGINT AS rows_read,
        sum(copies - 1)::BIGINT AS duplicate_rows, count(*) FILTER ({sql.IS_VALID}) AS valid_rows,
        count(*) FILTER (NOT ({sql.IS_VALID})) AS rejected_rows
    FROM ({typed_sql}) GROUP BY ALL"""
    for source, typed_sql in [
        (
            "exportaciones",
            sql.typed_items(_COUNT_COPIES_TEMPLATE.format(files_sql.EXPORTS_BY_FILE)),
        ),
        (
            "bultos",
            sql.typed_packages(
                _COUNT_COPIES_TEMPLATE.format(files_sql.PACKAGES_BY_FILE)
            ),
        ),
    ]
)

DAILY_TREND = sql.trend(sql.CURATED_ITEMS)

WEEKLY_RANKING = sql.ranking(sql.CURATED_ITEMS)

DAILY_WEIGHT = sql.daily_weight_with_fanout(sql.CURATED_ITEMS, sql.CURATED_PACKAGES)

COMPLETENESS_ALERTS = sql.union_all(
    f"""
    SELECT received_at::DATE AS arrival_day, '{name}' AS column_name, count(*) AS total_rows,
        count({name}) AS usable_rows, {sql.percentage("usable_rows", "total_rows")} AS completeness
    FROM ({sql.typed_items("FROM raw_exports")}) GROUP BY arrival_day HAVING completeness < 98"""
    for name in sql.ITEM_COLUMNS
)

LATEST_DECLARATIONS = f"""
    SELECT numeroident, count(*) OVER (PARTITION BY numeroident) AS versions,
        received_at AS last_received, count(*) AS item_rows, sum(fobunitario) AS total_fob,
        sum(pesobrutoitem) AS item_weight
    FROM ({sql.DELIVERED_ITEMS}) GROUP BY numeroident, received_at
    QUALIFY received_at = max(received_at) OVER (PARTITION BY numeroident)"""

MISSING_PACKAGES = f"""
    SELECT DISTINCT numeroident, received_at
    FROM ({sql.DELIVERED_ITEMS}) item ANTI JOIN ({sql.DELIVERED_PACKAGES}) pack
    ON pack.numeroident = item.numeroident AND pack.received_at
        BETWEEN item.received_at - INTERVAL 24 HOURS AND item.received_at + INTERVAL 24 HOURS"""
