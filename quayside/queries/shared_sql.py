"""DuckDB SQL fragments shared by the ``_sql`` modules.

This is reference SQL for validating the Spark jobs, so it uses the simplest form of each query:
joins with full fan-out, standard window functions and element-wise list comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable

ITEM_COLUMNS = (
    "fechaacept",
    "numeroident",
    "nro_exportador",
    "pesobrutototal",
    "fobunitario",
    "pesobrutoitem",
    "codigoarancel",
)
PACKAGE_COLUMNS = ("numeroident", "fechaacept", "cantidadbulto")
ITEM_SELECT_LIST = ", ".join(ITEM_COLUMNS)
PACKAGE_SELECT_LIST = ", ".join(PACKAGE_COLUMNS)

IS_VALID = "fechaacept IS NOT NULL AND numeroident IS NOT NULL"
IN_APRIL = "BETWEEN '2025-04-01' AND '2025-04-30'"
IN_APRIL_WEEKS = "BETWEEN '2025-13' AND '2025-17'"

_PADDING_PATTERN = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_PADDING_PATTERN}|{_PADDING_PATTERN}$', '', 'g')"


def as_date(text: str) -> str:
    parsed_date = f"try_strptime(lpad({trimmed(text)}, 8, '0'), '%d%m%Y')::DATE"
    return f"""CASE WHEN regexp_full_match({trimmed(text)}, '[0-9]{{7,8}}')
        AND {parsed_date} BETWEEN '1677-09-22' AND '2262-04-11' THEN {parsed_date} END"""


def as_amount(text: str, mark: str = ",") -> str:
    number = f"replace({trimmed(text)}, '{mark}', '.')"
    value = f"TRY_CAST({number} AS DOUBLE)"
    return f"if(regexp_full_match({number}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def as_code(text: str) -> str:
    return f"TRY_CAST(round_even({as_amount(text)}, 0) AS BIGINT)"


def as_id(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({trimmed(text)}, '{_NUMBER_PATTERN}')
        THEN TRY_CAST(trunc(TRY_CAST({trimmed(text)} AS DECIMAL(38, 18))) AS BIGINT) END"""


def typed_items(raw_sql: str) -> str:
    """Build SQL that casts raw item rows, nulling bad values and keeping the original as ``raw``."""
    return f"""
        SELECT * REPLACE (
            {as_date("fechaacept")} AS fechaacept,
            {as_id("numeroident")} AS numeroident,
            {as_code("nro_exportador")} AS nro_exportador,
            {as_amount("pesobrutototal")} AS pesobrutototal,
            {as_amount("fobunitario")} AS fobunitario,
            {as_amount("pesobrutoitem")} AS pesobrutoitem,
            {as_code("codigoarancel")} AS codigoarancel
        ), original AS raw
        FROM ({raw_sql}) original"""


def typed_packages(raw_sql: str) -> str:
    """Build SQL that casts raw package rows, nulling bad values and keeping the original as ``raw``."""
    return f"""
        SELECT * REPLACE (
            {as_id("numeroident")} AS numeroident,
            {as_date("fechaacept")} AS fechaacept,
            {as_amount("cantidadbulto", ".")} AS cantidadbulto
        ), original AS raw
        FROM ({raw_sql}) original"""


def accepted(typed_sql: str, columns: tuple[str, ...]) -> str:
    """Build SQL that selects valid typed rows and fills nulls in non-key columns with zero."""
    filled = ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns[2:])
    return (
        f"SELECT * EXCLUDE (raw) REPLACE ({filled}) FROM ({typed_sql}) WHERE {IS_VALID}"
    )


def percentage(numerator: str, denominator: str) -> str:
    return f"round_even(10000 * {numerator} / {denominator}, 0) / 100"


def trend(items: str) -> str:
    return f"""
        SELECT period, average_fob,
            if(previous > 0, 100 * (average_fob - previous) / previous, NULL)
                AS change_from_previous
        FROM (
            SELECT strftime(fechaacept, '%Y-%m-%d') AS period, avg(fobunitario) AS average_fob,
                lag(avg(fobunitario)) OVER (ORDER BY fechaacept) AS previous
            FROM ({items}) GROUP BY fechaacept)"""


def ranking(items: str) -> str:
    return f"""
        SELECT week, rank() OVER (PARTITION BY week ORDER BY round(total_fob, 4) DESC) AS rank,
            nro_exportador, total_fob
        FROM (
            SELECT strftime(fechaacept, '%Y-%W') AS week, nro_exportador,
                sum(fobunitario) AS total_fob
            FROM ({items}) GROUP BY ALL)"""


def daily_weight_with_fanout(items: str, packages: str) -> str:
    return f"""
        SELECT item.fechaacept AS fecha_aceptacion, count(*) AS pairs,
            sum(pesobrutoitem) / nullif(sum(cantidadbulto), 0) AS average_weight_per_bulto
        FROM ({items}) item JOIN ({packages}) USING (numeroident)
        GROUP BY ALL"""


def model_sizes(items: str, packages: str) -> str:
    return union_all(
        f"SELECT '{name}' AS model_name, count(*) AS row_count, sum({measure}) AS amount FROM ({query})"
        for name, measure, query in [
            ("datos_idty", "fobunitario", items),
            ("v_tendencias_diarias", "average_fob", trend(items)),
            ("v_ranking_semanal", "total_fob", ranking(items)),
            (
                "v_peso_promedio_bulto",
                "average_weight_per_bulto",
                daily_weight_with_fanout(items, packages),
            ),
        ]
    )


def april_weight(items: str, packages: str) -> str:
    return f"""
        SELECT avg(average_weight_per_bulto) AS average_weight_per_bulto
        FROM ({daily_weight_with_fanout(items, packages)}) WHERE fecha_aceptacion {IN_APRIL}"""


def profile(query: str, columns: tuple[str, ...]) -> str:
    checks = {
        "fechaacept": (
            "'percentage_in_2025'",
            "count(*) FILTER (year(fechaacept) = 2025)",
        ),
        "fobunitario": ("'percentage_positive'", "count(*) FILTER (fobunitario >= 0)"),
    }

    def profile_column(name: str) -> str:
        check_name, valid_count = checks.get(name, ("NULL::VARCHAR", "NULL::BIGINT"))
        return f"""
            SELECT '{name}' AS column_name, count(*) AS total_rows, count({name}) AS non_null,
                count(DISTINCT {name}) AS distinct_values,
                {percentage("non_null", "total_rows")} AS completeness,
                {percentage("distinct_values", "total_rows")} AS uniqueness,
                {check_name} AS validity_check, {percentage(valid_count, "total_rows")} AS validity
            FROM profiled HAVING count(*) > 0"""

    return f"WITH profiled AS MATERIALIZED ({query}) {union_all(map(profile_column, columns))}"


def with_findings(profile_sql: str) -> str:
    return f"""
        SELECT *, CASE WHEN completeness < 98 THEN 'low_completeness'
            WHEN column_name = 'numeroident' AND uniqueness < 100 THEN 'id_not_unique'
            END AS finding
        FROM ({profile_sql})"""


STORED_ITEMS = "FROM stored_exports"
STORED_PACKAGES = "FROM stored_packages"
TYPED_ITEMS = typed_items(f"SELECT DISTINCT {ITEM_SELECT_LIST} FROM raw_exports")
TYPED_PACKAGES = typed_packages(
    f"SELECT DISTINCT {PACKAGE_SELECT_LIST} FROM raw_packages"
)
CURATED_ITEMS = accepted(TYPED_ITEMS, ITEM_COLUMNS)
CURATED_PACKAGES = accepted(TYPED_PACKAGES, PACKAGE_COLUMNS)
DELIVERED_ITEMS = accepted(
    typed_items("SELECT DISTINCT * FROM raw_exports"), ITEM_COLUMNS
)
DELIVERED_PACKAGES = accepted(typed_packages("FROM raw_packages"), PACKAGE_COLUMNS)
LATEST_ITEMS = f"""
    FROM ({DELIVERED_ITEMS})
    QUALIFY received_at = max(received_at) OVER (PARTITION BY numeroident)"""
