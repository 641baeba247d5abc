"""DuckDB reference queries over the raw tables, used by tests as the expected final contents of each stream's table."""

from meterlake.plans.expected_sql import (
    BRONZE_TRIPS_SQL,
    ENRICHED_FACT_SQL,
    FX_LINES_SQL,
    SILVER_FX_SQL,
    VALID_TRIPS_SQL,
)

DISTINCT_RECORDS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (file_month) FROM ({BRONZE_TRIPS_SQL})"
)

LIVE_FACT_SQL = f"SELECT * EXCLUDE (taxi_fact_key) FROM ({ENRICHED_FACT_SQL})"

SLIDING_DEMAND_SQL = f"""
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 30])) AS window_start
    FROM ({VALID_TRIPS_SQL})
)
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips,
       sum(passenger_count) AS total_passengers, sum(total_amount) AS total_revenue
FROM windows GROUP BY pulocationid, window_start
"""

HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips, sum(total_amount) AS revenue_usd,
       count(*) - count(exchange_rate_filled) AS trips_without_rate,
       sum(total_amount / exchange_rate_filled) AS revenue_eur
FROM ({VALID_TRIPS_SQL})
LEFT JOIN ({SILVER_FX_SQL})
    ON date = pickup_date AND base_currency = 'USD' AND target_currency = 'EUR' AND exchange_rate_filled > 0
GROUP BY hour_start
"""

RATE_BOARD_SQL = f"""
WITH rates AS (
    FROM ({FX_LINES_SQL}) WHERE date IS NOT NULL AND exchange_rate > 0
    QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, date
                               ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
)
SELECT base_currency, target_currency, date AS rate_date, exchange_rate, lag(date) OVER pair AS previous_date,
       lag(exchange_rate) OVER pair AS previous_rate,
       (exchange_rate - previous_rate) / previous_rate * 100 AS change_pct
FROM rates WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)
QUALIFY lead(date) OVER pair IS NULL
"""
