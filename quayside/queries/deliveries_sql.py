"""DuckDB SQL for the results of ``quayside.queries.deliveries``."""

from __future__ import annotations

from quayside.queries import shared_sql as sql

_MONTH_COLUMNS = "year(fechaacept)::INT AS anio, month(fechaacept)::INT AS mes"


def _rejects(source: str, typed_sql: str) -> str:
    return f"""
        SELECT '{source}' AS source_name,
            CASE WHEN fechaacept IS NULL AND numeroident IS NULL THEN 'bad_date_and_id'
                WHEN fechaacept IS NULL THEN 'bad_date' ELSE 'bad_id' END AS reason, raw.*
        FROM ({typed_sql}) WHERE NOT ({sql.IS_VALID})"""


def _narrowest_type(name: str, typed_sql: str, decimal_separator: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
            count(*) FILTER (value <> floor(value)) AS fractional_rows,
            if(fractional_rows = 0 AND count(TRY_CAST(value AS BIGINT)) = row_count,
                'bigint', 'double') AS stored_type
        FROM (
            SELECT coalesce({sql.as_amount(f"raw.{name}", decimal_separator)}, 0) AS value
            FROM ({typed_sql}) WHERE {sql.IS_VALID})"""


# The curated tables, excluding the two run timestamps because they are nondeterministic.
CURATED_EXPORTS = f"SELECT *, {_MONTH_COLUMNS} FROM ({sql.CURATED_ITEMS})"
CURATED_PACKAGES = f"SELECT *, {_MONTH_COLUMNS} FROM ({sql.CURATED_PACKAGES})"

REJECTS = sql.union_all(
    [_rejects("exportaciones", sql.TYPED_ITEMS), _rejects("bultos", sql.TYPED_PACKAGES)]
)

NARROWEST_TYPES = sql.union_all(
    [_narrowest_type(name, sql.TYPED_ITEMS, ",") for name in sql.ITEM_COLUMNS[2:]]
    + [_narrowest_type("cantidadbulto", sql.TYPED_PACKAGES, ".")]
)

RECOVERED_ROWS = sql.accepted(
    f"""
    SELECT item.* REPLACE (agreed AS fechaacept)
    FROM ({sql.TYPED_ITEMS}) item JOIN (
        SELECT numeroident, min(fechaacept) AS agreed FROM ({sql.CURATED_PACKAGES})
        GROUP BY ALL HAVING count(DISTINCT fechaacept) = 1) USING (numeroident)
    WHERE item.fechaacept IS NULL""",
    sql.ITEM_COLUMNS,
)

MERGED_EXPORTS = f"""
    WITH latest AS ({sql.LATEST_ITEMS})
    SELECT {sql.ITEM_SELECT_LIST}, 'delivery' AS origin FROM latest
    UNION ALL
    SELECT {sql.ITEM_SELECT_LIST}, 'stored' FROM stored_exports ANTI JOIN latest USING (numeroident)"""

EXTENDED_PACKAGES = f"""
    SELECT {sql.PACKAGE_SELECT_LIST}, 'stored' AS origin FROM stored_packages
    UNION ALL
    SELECT *, 'delivery' FROM (({sql.CURATED_PACKAGES}) EXCEPT FROM stored_packages)"""

MERGED_RANKING = sql.ranking(MERGED_EXPORTS)

_VERSION_AGGREGATES = f"""list_sort(list(struct_pack({sql.ITEM_SELECT_LIST}))) AS content,
    count(*) AS item_rows, sum(fobunitario) AS total_fob"""

DELIVERY_CHANGES = f"""
    SELECT numeroident,
        CASE WHEN held.content IS NULL THEN 'new'
            WHEN held.content = sent.content THEN 'unchanged' ELSE 'changed' END AS change_kind,
        coalesce(held.item_rows, 0) AS stored_rows, sent.item_rows AS delivered_rows,
        held.total_fob AS stored_fob, sent.total_fob AS delivered_fob
    FROM (SELECT numeroident, {_VERSION_AGGREGATES} FROM ({sql.LATEST_ITEMS}) GROUP BY ALL) sent
    LEFT JOIN (SELECT numeroident, {_VERSION_AGGREGATES} FROM stored_exports GROUP BY ALL) held
    USING (numeroident)"""

VERSION_HISTORY = f"""
    SELECT numeroident, (row_number() OVER in_order)::INT AS version_no, received_at AS valid_from,
        lead(received_at) OVER in_order AS valid_to, item_rows, total_fob
    FROM (
        FROM (SELECT numeroident, received_at, {_VERSION_AGGREGATES} FROM ({sql.DELIVERED_ITEMS}) GROUP BY ALL)
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY numeroident ORDER BY received_at))
    WINDOW in_order AS (PARTITION BY numeroident ORDER BY received_at)"""
