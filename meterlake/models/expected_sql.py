"""DuckDB reference queries over the raw tables, used to test models that have an exact solution."""

from meterlake.plans.expected_sql import VALID_TRIPS_SQL

# The per-minute rate is the slope of fare on the residuals from regressing duration on distance.
MONTHLY_TARIFFS_SQL = f"""
WITH metered AS (
    SELECT pickup_month, trip_distance AS miles, trip_duration_minutes AS minutes, fare_amount AS fare
    FROM ({VALID_TRIPS_SQL})
    WHERE ratecodeid = 1 AND minutes BETWEEN 1 AND 180 AND miles <= 100 AND fare BETWEEN 1 AND 500
    QUALIFY count(*) OVER (PARTITION BY pickup_month) >= 30
), paces AS (
    SELECT pickup_month, regr_slope(minutes, miles) AS pace FROM metered GROUP BY pickup_month
    HAVING min(miles) < max(miles) AND min(minutes) < max(minutes) AND regr_r2(minutes, miles) < 1 - 1e-12
), time_prices AS (
    SELECT pickup_month, regr_slope(fare, minutes - pace * miles) AS per_minute
    FROM metered JOIN paces USING (pickup_month) GROUP BY pickup_month
), tariffs AS (
    SELECT pickup_month, per_minute, regr_slope(fare - per_minute * minutes, miles) AS per_mile,
           regr_intercept(fare - per_minute * minutes, miles) AS base_fare
    FROM metered JOIN time_prices USING (pickup_month) GROUP BY pickup_month, per_minute
)
SELECT pickup_month, count(*) AS trips, base_fare, per_mile, per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM metered LEFT JOIN tariffs USING (pickup_month) GROUP BY pickup_month, base_fare, per_mile, per_minute
"""
