"""DuckDB SQL for the results of ``quayside.queries.batches``."""

from __future__ import annotations

from quayside.queries.reports_sql import DAILY_WEIGHT, FULL_RANKING, FULL_TREND

VALID_REQUESTS = """
    SELECT request_id, endpoint, TRY_CAST(start_date AS DATE) AS first_day,
        TRY_CAST(end_date AS DATE) AS last_day
    FROM range_requests
    WHERE first_day::VARCHAR = start_date AND last_day::VARCHAR = end_date
        AND length(start_date) = 10 AND length(end_date) = 10"""

TREND_ANSWERS = f"""
    SELECT request_id, answer.*
    FROM ({VALID_REQUESTS}) JOIN ({FULL_TREND}) answer
    ON period::DATE BETWEEN first_day AND last_day
    WHERE endpoint = 'daily_trend'"""

RANKING_ANSWERS = f"""
    SELECT request_id, answer.*
    FROM ({VALID_REQUESTS}) JOIN ({FULL_RANKING}) answer
    ON week BETWEEN strftime(first_day, '%Y-%W') AND strftime(last_day, '%Y-%W')
    WHERE endpoint = 'weekly_ranking' AND rank <= 10"""

WEIGHT_ANSWERS = f"""
    SELECT request_id, count(average_weight_per_bulto) AS days_used,
        avg(average_weight_per_bulto) AS average_weight_per_bulto
    FROM ({VALID_REQUESTS}) LEFT JOIN ({DAILY_WEIGHT})
    ON fecha_aceptacion BETWEEN first_day AND last_day
    WHERE endpoint = 'average_weight' GROUP BY ALL"""

INVALID_REQUESTS = """
    SELECT *, concat_ws(',',
        if(endpoint IN ('daily_trend', 'weekly_ranking', 'average_weight'),
            NULL, 'unknown_endpoint'),
        if(TRY_CAST(start_date AS DATE)::VARCHAR = start_date AND length(start_date) = 10,
            NULL, 'bad_start_date'),
        if(TRY_CAST(end_date AS DATE)::VARCHAR = end_date AND length(end_date) = 10,
            NULL, 'bad_end_date')) AS reason
    FROM range_requests WHERE reason <> ''"""
