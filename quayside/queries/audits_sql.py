"""DuckDB SQL for the results of ``quayside.queries.audits``."""

from __future__ import annotations

from quayside.queries import shared_sql as sql

_SOURCES = [
    ("exportaciones", sql.TYPED_ITEMS, sql.ITEM_COLUMNS),
    ("bultos", sql.TYPED_PACKAGES, sql.PACKAGE_COLUMNS),
]

QUALITY_PROFILE = sql.profile(sql.STORED_ITEMS, sql.ITEM_COLUMNS)

# Data quality recommendations, excluding the message text.
QUALITY_FINDINGS = f"""
    WITH measured AS ({QUALITY_PROFILE}),
    findings AS (
        SELECT column_name, 'low_completeness' AS rule, completeness AS percentage
        FROM measured WHERE completeness < 98
        UNION ALL
        SELECT column_name, 'id_not_unique', uniqueness
        FROM measured WHERE column_name = 'numeroident' AND uniqueness < 100)
    FROM findings
    UNION ALL
    SELECT '*', 'all_clear', NULL WHERE EXISTS (FROM measured) AND NOT EXISTS (FROM findings)"""

QUALITY_REPORT_TEXT = f"""
    SELECT * REPLACE (printf('%.2f%%', completeness) AS completeness,
        printf('%.2f%%', uniqueness) AS uniqueness, printf('%.2f%%', validity) AS validity)
    FROM ({sql.with_findings(QUALITY_PROFILE)})"""

PROFILE_BEFORE_FILL = sql.union_all(
    f"""
    SELECT '{source}' AS source_name, *, completeness < 98 AS low_completeness
    FROM ({sql.profile(typed_sql, columns)})"""
    for source, typed_sql, columns in _SOURCES
)

MONTHLY_PROFILE = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, year(fechaacept)::INT AS anio, month(fechaacept)::INT AS mes,
        '{name}' AS column_name, count(*) AS total_rows, count(DISTINCT {name}) AS distinct_values,
        count(*) FILTER ({name} = 0) AS zero_rows,
        {sql.percentage("distinct_values", "total_rows")} AS uniqueness,
        {sql.percentage("zero_rows", "total_rows")} AS zero_percentage
    FROM {table} GROUP BY anio, mes"""
    for table, columns in [
        ("stored_exports", sql.ITEM_COLUMNS),
        ("stored_packages", sql.PACKAGE_COLUMNS),
    ]
    for name in columns
    if name != "fechaacept"
)

DUPLICATE_ROWS = f"""
    SELECT {sql.ITEM_SELECT_LIST}, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM raw_exports GROUP BY ALL HAVING count(*) > 1"""

ZERO_FILLS = sql.union_all(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (written = '') AS missing_rows,
        count(*) FILTER (written <> '' AND {name} IS NULL) AS unreadable_rows,
        count(*) FILTER ({name} = 0) AS zero_rows, count(*) FILTER ({name} < 0) AS negative_rows,
        count(*) FILTER ({name} > 0) AS positive_rows
    FROM (SELECT *, coalesce({sql.trimmed(f"raw.{name}")}, '') AS written FROM ({typed_sql}))
    WHERE {sql.IS_VALID}"""
    for _, typed_sql, columns in _SOURCES
    for name in columns[2:]
)

FAULT_PATTERNS = sql.union_all(
    f"""
    SELECT '{source}' AS source_name, '{name}' AS column_name,
        coalesce(
            regexp_replace(translate(written, '012345678', '999999999'), '[A-Za-z]+', 'A', 'g'),
            '(empty)') AS pattern,
        count(*) AS rejected_rows, min(written) AS example
    FROM (SELECT *, nullif({sql.trimmed(f"raw.{name}")}, '') AS written FROM ({typed_sql}))
    WHERE {name} IS NULL GROUP BY ALL"""
    for source, typed_sql, columns in _SOURCES
    for name in columns[:2]
)

_FIRST_ARRIVAL_DATES = f"SELECT {sql.ITEM_SELECT_LIST}, min(received_at)::DATE AS came FROM raw_exports GROUP BY ALL"

LATE_RESTATEMENT = f"""
    SELECT fechaacept, count(*) AS row_count, count(*) FILTER (came - fechaacept > 2) AS late_rows,
        max(came - fechaacept)::INT AS max_lag_days,
        avg(fobunitario) FILTER (came - fechaacept <= 2) AS early_average_fob,
        avg(fobunitario) AS final_average_fob
    FROM ({sql.accepted(sql.typed_items(_FIRST_ARRIVAL_DATES), sql.ITEM_COLUMNS)}) GROUP BY ALL"""

DECLARATION_SUMMARY = """
    SELECT * REPLACE (coalesce(package_rows, 0) AS package_rows),
        item_weight / nullif(packages, 0) AS weight_per_package
    FROM (
        SELECT numeroident, min(fechaacept) AS fechaacept,
            coalesce(min(nro_exportador) FILTER (nro_exportador <> 0), 0) AS nro_exportador,
            count(*) AS item_rows,
            count(DISTINCT codigoarancel) FILTER (codigoarancel <> 0) AS tariff_codes,
            sum(fobunitario) AS total_fob, sum(pesobrutoitem) AS item_weight
        FROM stored_exports GROUP BY ALL)
    LEFT JOIN (
        SELECT numeroident, count(*) AS package_rows, sum(cantidadbulto) AS packages
        FROM stored_packages GROUP BY ALL) USING (numeroident)"""

RECONCILIATION = """
    SELECT numeroident,
        CASE WHEN package_days IS NULL THEN 'no_packages'
            WHEN item_days IS NULL THEN 'no_exports' ELSE 'dates_differ' END AS problem,
        coalesce(items, 0) AS export_rows, coalesce(packs, 0) AS package_rows, item_weight, packages
    FROM (
        SELECT numeroident, list_sort(list(DISTINCT fechaacept)) AS item_days, count(*) AS items,
            sum(pesobrutoitem) AS item_weight
        FROM stored_exports GROUP BY ALL)
    FULL JOIN (
        SELECT numeroident, list_sort(list(DISTINCT fechaacept)) AS package_days, count(*) AS packs,
            sum(cantidadbulto) AS packages
        FROM stored_packages GROUP BY ALL) USING (numeroident)
    WHERE item_days IS DISTINCT FROM package_days"""

REPEATED_IDS = f"""
    SELECT numeroident, count(*) AS row_count, count(DISTINCT ({sql.ITEM_SELECT_LIST})) AS distinct_rows,
        count(DISTINCT (fechaacept, nro_exportador, pesobrutototal)) AS headers,
        CASE WHEN headers > 1 THEN 'conflict'
            WHEN distinct_rows < row_count THEN 'repeated_rows' ELSE 'several_items' END AS cause
    FROM stored_exports GROUP BY numeroident HAVING count(*) > 1"""

WEIGHT_MISMATCHES = """
    SELECT numeroident, item_rows, declared::DOUBLE AS declared_weight,
        items::DOUBLE AS item_weight, (items - declared)::DOUBLE AS gap
    FROM (
        SELECT numeroident, count(*) AS item_rows,
            round(max(pesobrutototal::DECIMAL(28, 8)), 2) AS declared,
            round(sum(pesobrutoitem::DECIMAL(28, 8)), 2) AS items
        FROM stored_exports GROUP BY ALL)
    WHERE declared > 0 AND abs(items - declared) * 100 > declared"""

OUTLIERS = """
    SELECT fechaacept, numeroident, nro_exportador, codigoarancel, fobunitario, median_fob,
        if(fobunitario > median_fob, 'high', 'low') AS direction
    FROM stored_exports JOIN (
        SELECT codigoarancel, list_sort(list(fobunitario))[(count(*) + 1) // 2] AS median_fob
        FROM stored_exports WHERE fobunitario > 0 AND codigoarancel <> 0
        GROUP BY ALL HAVING count(*) >= 10) USING (codigoarancel)
    WHERE fobunitario > 0 AND fobunitario NOT BETWEEN median_fob / 8 AND median_fob * 8"""
