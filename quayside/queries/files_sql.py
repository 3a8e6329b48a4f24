"""DuckDB SQL for the results of ``quayside.queries.files``."""

from __future__ import annotations

from quayside.functions.delimited import NULL_MARKERS
from quayside.queries import shared_sql as sql

_FIELDS = """regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)"""
_IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"


def _values(table: str, source: str) -> str:
    """Build SQL that parses each non-blank line of the readable files into a list of values."""
    return rf"""
        SELECT file_name, [if(value IN {NULL_MARKERS}, NULL, value) FOR value IN [
            if(field[1] = '"', regexp_replace(field[2:], '"("?)', '\1', 'g'), field)
            FOR field IN {_FIELDS}]] AS fields
        FROM {table} JOIN source_files USING (file_name)
        WHERE readable AND source_name = '{source}' AND NOT {_IS_BLANK}"""


def _select_fields(
    values_sql: str, columns: tuple[str, ...], positions: tuple[int, ...]
) -> str:
    select_list = ", ".join(
        f"fields[{position + 1}] AS {name}"
        for name, position in zip(columns, positions)
    )
    return f"SELECT file_name, {select_list} FROM ({values_sql})"


def _load_counts(table: str, source: str, extracted_sql: str, typed_sql: str) -> str:
    return f"""
        SELECT '{source}' AS source_name, files_read, listed - files_read AS files_skipped,
            rows_read, rows_read - kept AS duplicate_rows,
            valid_rows, kept - valid_rows AS rejected_rows
        FROM (
            SELECT count(*) AS kept, count(*) FILTER ({sql.IS_VALID}) AS valid_rows,
                (SELECT count(*) FROM ({extracted_sql})) AS rows_read,
                (SELECT count(*) FROM source_files WHERE source_name = '{source}') AS listed,
                (SELECT count(DISTINCT file_name) FROM {table} JOIN source_files USING (file_name)
                    WHERE readable AND source_name = '{source}') AS files_read
            FROM ({typed_sql}))"""


def _file_states(table: str, source: str, min_fields: int) -> str:
    return f"""
        WITH counts AS (
            SELECT file_name, count(*) AS line_count, count(*) FILTER ({_IS_BLANK}) AS blank_lines,
                count(*) FILTER (NOT {_IS_BLANK} AND len({_FIELDS}) < {min_fields}) AS short_lines,
                max(if({_IS_BLANK}, 0, len({_FIELDS})))::INT AS max_fields
            FROM {table} GROUP BY ALL),
        states AS (
            SELECT file_name, CASE WHEN readable IS NULL THEN 'unlisted'
                WHEN NOT readable THEN 'unreadable'
                WHEN line_count IS NULL THEN 'missing' ELSE 'read' END AS file_state
            FROM counts FULL JOIN (FROM source_files WHERE source_name = '{source}')
            USING (file_name))
        SELECT '{source}' AS source_name, states.*, counts.* EXCLUDE (file_name)
        FROM states LEFT JOIN counts
        ON states.file_name = counts.file_name AND file_state = 'read'"""


_ITEM_VALUES = _values("export_lines", "exportaciones")

EXPORTS_BY_FILE = _select_fields(
    _ITEM_VALUES, sql.ITEM_COLUMNS, (0, 1, 28, 24, 66, 65, 64)
)
PACKAGES_BY_FILE = _select_fields(
    _values("package_lines", "bultos"), sql.PACKAGE_COLUMNS, (0, 1, 4)
)

EXTRACTED_EXPORTS = f"SELECT {sql.ITEM_SELECT_LIST} FROM ({EXPORTS_BY_FILE})"
EXTRACTED_PACKAGES = f"SELECT {sql.PACKAGE_SELECT_LIST} FROM ({PACKAGES_BY_FILE})"

TYPED_ITEMS = sql.typed_items(f"SELECT DISTINCT * FROM ({EXTRACTED_EXPORTS})")
TYPED_PACKAGES = sql.typed_packages(f"SELECT DISTINCT * FROM ({EXTRACTED_PACKAGES})")
LOADED_ITEMS = sql.accepted(TYPED_ITEMS, sql.ITEM_COLUMNS)
LOADED_PACKAGES = sql.accepted(TYPED_PACKAGES, sql.PACKAGE_COLUMNS)

LOAD_COUNTS = sql.union_all(
    [
        _load_counts("export_lines", "exportaciones", EXTRACTED_EXPORTS, TYPED_ITEMS),
        _load_counts("package_lines", "bultos", EXTRACTED_PACKAGES, TYPED_PACKAGES),
    ]
)

DAILY_TREND = f"FROM ({sql.trend(LOADED_ITEMS)}) WHERE period {sql.IN_APRIL}"

WEEKLY_RANKING = f"FROM ({sql.ranking(LOADED_ITEMS)}) WHERE week {sql.IN_APRIL_WEEKS}"

AVERAGE_WEIGHT = sql.april_weight(LOADED_ITEMS, LOADED_PACKAGES)

QUALITY_REPORT = sql.with_findings(sql.profile(LOADED_ITEMS, sql.ITEM_COLUMNS))

_LEGACY_TEXT = f"""
    SELECT replace(COLUMNS(*), ',', '?') FROM (
        SELECT DISTINCT {sql.ITEM_SELECT_LIST}
        FROM ({_select_fields(_ITEM_VALUES, sql.ITEM_COLUMNS, (0, 1, 24, 28, 64, 65, 66))}))"""

LEGACY_EXPORTS = sql.accepted(sql.typed_items(_LEGACY_TEXT), sql.ITEM_COLUMNS)

MIGRATION_DIFFERENCES = sql.union_all(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (was <> now) AS changed_rows, count(*) FILTER (was = 0) AS old_zero_rows,
        count(*) FILTER (now = 0) AS new_zero_rows,
        count(*) FILTER (was = 0 AND now <> 0) AS zero_to_value_rows,
        count(*) FILTER (was <> 0 AND now = 0) AS value_to_zero_rows
    FROM (
        SELECT coalesce({parse(f"replace(fields[{old_position + 1}], ',', '?')")}, 0) AS was,
            coalesce({parse(f"fields[{new_position + 1}]")}, 0) AS now
        FROM (
            SELECT DISTINCT ON (list_select(fields, [1, 2, 25, 29, 65, 66, 67])) fields
            FROM ({_ITEM_VALUES}))
        WHERE {sql.as_date("fields[1]")} IS NOT NULL AND {sql.as_id("fields[2]")} IS NOT NULL)
    HAVING count(*) > 0"""
    for name, parse, old_position, new_position in [
        ("nro_exportador", sql.as_code, 24, 28),
        ("pesobrutototal", sql.as_amount, 28, 24),
        ("fobunitario", sql.as_amount, 64, 66),
        ("pesobrutoitem", sql.as_amount, 65, 65),
        ("codigoarancel", sql.as_code, 66, 64),
    ]
)

RELOADED_MONTHS = f"""
    WITH fresh AS (FROM ({LOADED_ITEMS}) WHERE fechaacept BETWEEN '2025-03-01' AND '2025-04-30')
    SELECT year(fechaacept)::INT AS anio, month(fechaacept)::INT AS mes, reloaded,
        count(*) AS row_count, count(DISTINCT numeroident) AS declarations,
        sum(fobunitario) AS total_fob
    FROM (
        SELECT *, true AS reloaded FROM fresh
        UNION ALL BY NAME
        SELECT *, false AS reloaded FROM stored_exports
        WHERE last_day(fechaacept) NOT IN (SELECT last_day(fechaacept) FROM fresh))
    GROUP BY ALL"""

_SIZES_BY_STAGE = sql.union_all(
    f"SELECT {stage} AS stage, * FROM ({sql.model_sizes(f'FROM {items}', f'FROM {packages}')})"
    for stage, items, packages in [
        (0, "stored_exports", "stored_packages"),
        (1, "reloaded", "stored_packages"),
        (2, "merged", "stored_packages"),
        (3, "merged", "extended"),
    ]
)

MODEL_SIZES_AFTER_EACH_LOAD = f"""
    WITH fresh AS MATERIALIZED (
        FROM ({LOADED_ITEMS}) WHERE fechaacept BETWEEN '2025-03-01' AND '2025-04-30'),
    reloaded AS MATERIALIZED (
        FROM fresh UNION ALL BY NAME FROM stored_exports
        WHERE last_day(fechaacept) NOT IN (SELECT last_day(fechaacept) FROM fresh)),
    latest AS MATERIALIZED (SELECT {sql.ITEM_SELECT_LIST} FROM ({sql.LATEST_ITEMS})),
    merged AS MATERIALIZED (
        FROM latest UNION ALL BY NAME FROM reloaded ANTI JOIN latest USING (numeroident)),
    extended AS (
        FROM stored_packages UNION ALL (({sql.CURATED_PACKAGES}) EXCEPT FROM stored_packages))
    {_SIZES_BY_STAGE}"""

_NARROWEST_TYPE = """if(bool_and(value = floor(value)) AND count(TRY_CAST(value AS BIGINT)) = count(*),
    'bigint', 'double')"""


def _stored_column_stats(
    table: str,
    name: str,
    value_expr: str,
    typed_cte: str,
    type_expr: str = _NARROWEST_TYPE,
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, {type_expr} AS stored_type,
            count(*) AS row_count, count(*) FILTER (value = 0) AS zero_rows,
            sum(value::DOUBLE) AS amount
        FROM (SELECT coalesce({value_expr}, 0) AS value FROM {typed_cte} WHERE {sql.IS_VALID})
        HAVING count(*) > 0"""


_STORED_COLUMNS = sql.union_all(
    [
        *(
            _stored_column_stats(
                "exportaciones", name, sql.as_amount(f"raw.{name}"), "items"
            )
            for name in sql.ITEM_COLUMNS[2:]
        ),
        _stored_column_stats(
            "bultos_exportaciones", "cantidadbulto", "cantidadbulto", "packages"
        ),
        _stored_column_stats(
            "datos_idty", "nro_exportador", "nro_exportador", "items", "'bigint'"
        ),
        _stored_column_stats(
            "datos_idty", "codigoarancel", "codigoarancel", "items", "'bigint'"
        ),
        _stored_column_stats(
            "datos_idty", "fobunitario", "fobunitario", "items", "'double'"
        ),
        _stored_column_stats(
            "datos_idty", "pesobrutoitem", "pesobrutoitem", "items", "'double'"
        ),
    ]
)

NARROWED_COLUMNS = f"""
    WITH items AS MATERIALIZED ({TYPED_ITEMS}), packages AS MATERIALIZED ({TYPED_PACKAGES})
    {_STORED_COLUMNS}"""

FILE_STATES = sql.union_all(
    [
        _file_states("export_lines", "exportaciones", 67),
        _file_states("package_lines", "bultos", 5),
    ]
)

POSITION_PROFILE = f"""
    SELECT field_position::INT AS field_position, count(*) AS line_count, count(value) AS non_null,
        count(DISTINCT value) AS distinct_values, count({sql.as_date("value")}) AS date_values,
        count({sql.as_amount("value")}) AS number_values, max(length(value))::INT AS max_length
    FROM (
        SELECT unnest(fields) AS value, unnest(range(len(fields))) AS field_position
        FROM ({_ITEM_VALUES}))
    GROUP BY ALL"""
