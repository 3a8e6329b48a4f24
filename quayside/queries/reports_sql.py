"""DuckDB SQL for the results of ``quayside.queries.reports``."""

from __future__ import annotations

from quayside.queries import shared_sql as sql

FULL_TREND = sql.trend(sql.STORED_ITEMS)
FULL_RANKING = sql.ranking(sql.STORED_ITEMS)

DAILY_TREND = f"FROM ({FULL_TREND}) WHERE period {sql.IN_APRIL}"

WEEKLY_RANKING = f"FROM ({FULL_RANKING}) WHERE week {sql.IN_APRIL_WEEKS}"

AVERAGE_WEIGHT = sql.april_weight(sql.STORED_ITEMS, sql.STORED_PACKAGES)

DAILY_WEIGHT = f"""
    SELECT average_weight_per_bulto, fecha_aceptacion
    FROM ({sql.daily_weight_with_fanout(sql.STORED_ITEMS, sql.STORED_PACKAGES)})"""

DAILY_WEIGHT_NO_FANOUT = """
    SELECT fechaacept AS fecha_aceptacion, total_weight, total_packages,
        total_weight / nullif(total_packages, 0) AS average_weight_per_bulto
    FROM (
        SELECT fechaacept, sum(pesobrutoitem) AS total_weight
        FROM stored_exports SEMI JOIN stored_packages USING (numeroident) GROUP BY ALL)
    JOIN (
        SELECT item.fechaacept, sum(cantidadbulto) AS total_packages
        FROM (SELECT DISTINCT fechaacept, numeroident FROM stored_exports) item
        JOIN stored_packages USING (numeroident) GROUP BY ALL) USING (fechaacept)"""

AVERAGE_WEIGHT_NO_FANOUT = f"""
    SELECT avg(average_weight_per_bulto) AS average_weight_per_bulto
    FROM ({DAILY_WEIGHT_NO_FANOUT}) WHERE fecha_aceptacion {sql.IN_APRIL}"""

MODEL_SIZES = sql.model_sizes(sql.STORED_ITEMS, sql.STORED_PACKAGES)

RANK_MOVEMENT = f"""
    WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY week) AS week_no FROM ({FULL_RANKING}))
    SELECT this.* EXCLUDE (week_no), earlier.rank AS previous_rank,
        earlier.rank - this.rank AS places_gained
    FROM ranked this LEFT JOIN ranked earlier
    ON earlier.nro_exportador = this.nro_exportador AND earlier.week_no = this.week_no - 1"""

EXPORTER_TRENDS = """
    SELECT * EXCLUDE (previous, change), if(abs(change) < 1e-7, 0, change) AS change_from_previous
    FROM (
        SELECT *, if(previous > 0, 100 * (average_fob - previous) / previous, NULL) AS change
        FROM (
            SELECT nro_exportador, strftime(fechaacept, '%Y-%m-%d') AS period,
                count(*) AS row_count, avg(fobunitario) AS average_fob,
                lag(avg(fobunitario)) OVER (PARTITION BY nro_exportador ORDER BY fechaacept)
                    AS previous
            FROM stored_exports GROUP BY nro_exportador, fechaacept))"""

MOVING_AVERAGES = """
    SELECT DISTINCT codigoarancel, fechaacept,
        avg(fobunitario) OVER (PARTITION BY codigoarancel, fechaacept) AS average_fob,
        avg(fobunitario) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS average_7d,
        avg(fobunitario) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS average_28d,
        count(*) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS rows_28d
    FROM stored_exports WINDOW by_day AS (PARTITION BY codigoarancel ORDER BY fechaacept)"""

DAILY_DISTRIBUTION = """
    SELECT fechaacept, count(*) AS row_count, avg(fobunitario) AS average_fob,
        count(positive) AS positive_rows, avg(positive) AS positive_average,
        sum(positive * pesobrutoitem) FILTER (pesobrutoitem > 0)
            / sum(pesobrutoitem) FILTER (pesobrutoitem > 0 AND positive > 0) AS weighted_average,
        quantile_cont(positive, 0.5) AS median_fob, quantile_cont(positive, 0.95) AS p95_fob
    FROM (SELECT *, if(fobunitario > 0, fobunitario, NULL) AS positive FROM stored_exports)
    GROUP BY ALL"""

TARIFF_LEADERS = """
    SELECT anio, mes, codigoarancel, nro_exportador,
        rank() OVER (market ORDER BY round(total_fob, 4) DESC) AS rank, total_fob,
        CASE WHEN round(sum(total_fob) OVER market, 4) > 0
            THEN total_fob / sum(total_fob) OVER market END AS share
    FROM (
        SELECT year(fechaacept)::INT AS anio, month(fechaacept)::INT AS mes, codigoarancel,
            nro_exportador, sum(fobunitario) AS total_fob
        FROM stored_exports GROUP BY ALL)
    WINDOW market AS (PARTITION BY anio, mes, codigoarancel)
    QUALIFY rank <= 3"""

_MONTH = "strftime(fechaacept, '%Y-%m')"

MONTHLY_ROLLUP = sql.union_all(
    f"""
    SELECT '{grain}' AS grain, {period} AS period, {tariff} AS tariff, count(*) AS item_rows,
        count(DISTINCT numeroident) AS declarations, count(DISTINCT nro_exportador) AS exporters,
        sum(fobunitario) AS total_fob, sum(pesobrutoitem) AS total_weight
    FROM stored_exports GROUP BY ALL HAVING count(*) > 0"""
    for grain, period, tariff in [
        ("code", _MONTH, "codigoarancel::VARCHAR"),
        ("chapter", _MONTH, "floor(codigoarancel / 1000000)::BIGINT::VARCHAR"),
        ("month", _MONTH, "'all'"),
        ("year", "strftime(fechaacept, '%Y')", "'all'"),
        ("total", "'all'", "'all'"),
    ]
)

PRICE_TRENDS = """
    SELECT codigoarancel, row_count, if(abs(slope) < 1e-9, 0, slope) AS yearly_slope, central_fob
    FROM (
        SELECT codigoarancel, count(*) AS row_count, geomean(fobunitario) AS central_fob,
            regr_slope(ln(fobunitario), (fechaacept - DATE '2025-01-01') / 365) AS slope
        FROM stored_exports WHERE fobunitario > 0 AND codigoarancel <> 0
        GROUP BY codigoarancel HAVING count(*) >= 10 AND count(DISTINCT fechaacept) >= 2)"""

SCORECARD = f"""
    FROM (
        SELECT nro_exportador, min(fechaacept) AS first_day, max(fechaacept) AS last_day,
            count(DISTINCT numeroident) AS declarations, avg(fobunitario) AS average_fob
        FROM stored_exports GROUP BY ALL)
    JOIN (
        SELECT nro_exportador, count(*) AS active_weeks, min(rank) AS best_rank
        FROM ({FULL_RANKING}) GROUP BY ALL) USING (nro_exportador)
    JOIN (
        SELECT nro_exportador, first(codigoarancel ORDER BY n DESC, codigoarancel) AS main_code
        FROM (SELECT nro_exportador, codigoarancel, count(*) AS n FROM stored_exports GROUP BY ALL)
        GROUP BY ALL) USING (nro_exportador)
    LEFT JOIN (
        SELECT nro_exportador,
            sum(pesobrutoitem) / nullif(sum(cantidadbulto), 0) AS average_weight_per_bulto
        FROM stored_exports JOIN stored_packages USING (numeroident)
        GROUP BY ALL) USING (nro_exportador)"""
