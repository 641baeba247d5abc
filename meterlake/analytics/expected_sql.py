"""DuckDB reference queries over the raw tables, used by tests to compute the expected result of each report."""

from meterlake.plans.expected_sql import (
    CALENDAR_SQL,
    DAILY_FACT_SQL,
    FX_HISTORY_SQL,
    GEO_TRIP_ZONES_SQL,
    SILVER_FX_SQL,
    SILVER_GDP_SQL,
    UNIFIED_TRIPS_SQL,
    VALID_GEO_TRIPS_SQL,
    VALID_TRIPS_SQL,
)

ROUTED_TRIPS_SQL = f"FROM ({VALID_TRIPS_SQL}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
_POSITIVE_RATES_SQL = f"FROM ({FX_HISTORY_SQL}) WHERE exchange_rate > 0"
_USD_EUR_RATES_SQL = (
    f"{_POSITIVE_RATES_SQL} AND base_currency = 'USD' AND target_currency = 'EUR'"
)

ZONE_DAYS_SQL = f"""
WITH trips AS (
    FROM ({VALID_TRIPS_SQL}) WHERE pulocationid IS NOT NULL AND year(pickup_date) BETWEEN 2019 AND 2026
), spine AS (
    SELECT pulocationid,
           unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM trips GROUP BY pulocationid
)
SELECT pulocationid, pickup_date, count(total_amount) AS trips, coalesce(sum(total_amount), 0) AS total_revenue,
       avg(count(total_amount)) OVER (PARTITION BY pulocationid ORDER BY pickup_date ROWS 6 PRECEDING) AS trips_7d_avg
FROM spine LEFT JOIN trips USING (pulocationid, pickup_date) GROUP BY pulocationid, pickup_date
"""

ZONE_GROWTH_SQL = f"""
WITH months AS (
    SELECT pulocationid, pickup_month, count(*) AS trips, sum(total_amount) AS total_revenue
    FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
)
SELECT this.*, (this.trips - m.trips) / m.trips * 100 AS mom_growth_pct,
       (this.trips - y.trips) / y.trips * 100 AS yoy_growth_pct
FROM months this
LEFT JOIN months m ON m.pulocationid IS NOT DISTINCT FROM this.pulocationid
                  AND m.pickup_month = this.pickup_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.pulocationid IS NOT DISTINCT FROM this.pulocationid
                  AND y.pickup_month = this.pickup_month - INTERVAL 1 YEAR
"""

ZONE_SHARES_SQL = f"""
WITH years AS MATERIALIZED (
    SELECT pulocationid, year(tpep_pickup_datetime)::INTEGER AS pickup_year, count(*) AS trips,
           sum(total_amount) AS total_revenue, 100 * trips / sum(trips) OVER (PARTITION BY pickup_year) AS share_pct
    FROM (({VALID_TRIPS_SQL}) UNION ALL BY NAME ({GEO_TRIP_ZONES_SQL})) GROUP BY pulocationid, pickup_year
)
SELECT this.*, this.share_pct - prior.share_pct AS share_change_points
FROM years this LEFT JOIN years prior
    ON prior.pulocationid IS NOT DISTINCT FROM this.pulocationid AND prior.pickup_year = this.pickup_year - 1
"""

HOURS_OF_WEEK_SQL = f"""
SELECT (slot // 24 + 1)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS pickup_hour, count(pickup_date) AS trips,
       coalesce(sum(total_amount), 0) AS total_revenue, 100 * trips / nullif(sum(trips) OVER (), 0) AS share_pct,
       avg(trip_duration_minutes) AS avg_trip_duration_min
FROM range(168) AS week(slot) LEFT JOIN ({VALID_TRIPS_SQL}) ON slot = dayofweek(pickup_date) * 24 + pickup_hour
GROUP BY slot
"""

DURATION_PROFILE_SQL = f"""
SELECT pickup_month, trip_type, count(*) AS trips,
       100 * trips / sum(trips) OVER (PARTITION BY pickup_month) AS share_pct,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
       quantile_cont(total_amount, 0.5) AS median_total_amount
FROM ({VALID_TRIPS_SQL}) GROUP BY pickup_month, trip_type
"""

DAILY_PEAKS_SQL = f"""
WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM ({VALID_TRIPS_SQL})
), pickups AS (
    SELECT moment, sum(change) OVER (ORDER BY moment) AS under_way FROM events QUALIFY change = 1
)
SELECT moment::DATE AS pickup_date, count(*) AS trips_started, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM pickups GROUP BY ALL
"""

CALENDAR_ROLLUP_SQL = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END
           AS grain,
       year, quarter, month, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       sum(trip_distance) AS total_distance_miles, avg(total_amount) AS avg_revenue_per_trip,
       count(DISTINCT pickup_date) AS active_days
FROM ({VALID_TRIPS_SQL}) LEFT JOIN ({CALENDAR_SQL}) ON pickup_date = calendar_date
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
"""

PAYMENT_MIX_SQL = f"""
SELECT pickup_month, count(*) FILTER (WHERE payment_type = 1) AS credit_card_trips,
       count(*) FILTER (WHERE payment_type = 2) AS cash_trips,
       count(*) FILTER (WHERE payment_type = 3) AS no_charge_trips,
       count(*) FILTER (WHERE payment_type = 4) AS dispute_trips,
       count(*) FILTER (WHERE payment_type = 5) AS unknown_trips,
       count(*) FILTER (WHERE payment_type = 6) AS voided_trips,
       count(*) FILTER (WHERE (payment_type BETWEEN 1 AND 6) IS NOT TRUE) AS other_trips, count(*) AS total_trips,
       100 * sum(tip_amount) FILTER (WHERE payment_type = 1)
           / nullif(sum(fare_amount) FILTER (WHERE payment_type = 1), 0) AS card_tip_pct
FROM ({VALID_TRIPS_SQL}) GROUP BY pickup_month
"""

FARE_PER_MILE_SQL = f"""
WITH seconds AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS pickup_second, count(*) AS trips,
           sum(fare_amount) FILTER (WHERE metered) / sum(trip_distance) FILTER (WHERE metered) AS fare_per_mile
    FROM (SELECT *, ratecodeid = 1 AND fare_amount > 0 AND trip_distance > 0 AS metered FROM ({VALID_TRIPS_SQL}))
    GROUP BY pickup_second
), filled AS (
    SELECT *, last_value(fare_per_mile IGNORE NULLS) OVER (ORDER BY pickup_second) AS fare_per_mile_filled FROM seconds
)
SELECT *, avg(fare_per_mile_filled) OVER (ORDER BY pickup_second ROWS 6 PRECEDING) AS fare_per_mile_avg7 FROM filled
"""

REVENUE_IN_EUROS_SQL = f"""
SELECT pickup_date, payment_type, trip_count, total_revenue, date AS rate_date, exchange_rate,
       total_revenue / exchange_rate AS total_revenue_eur
FROM ({DAILY_FACT_SQL}) ASOF LEFT JOIN ({_USD_EUR_RATES_SQL}) ON pickup_date >= date
"""

REVENUE_BY_CURRENCY_SQL = f"""
WITH per_euro AS (
    SELECT base_currency, date AS pickup_date, exchange_rate_filled AS rate FROM ({SILVER_FX_SQL})
    WHERE target_currency = 'EUR' AND exchange_rate_filled > 0
), days AS (
    SELECT pickup_month, pickup_date, sum(total_amount) AS revenue FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
)
SELECT other.base_currency AS currency_code, pickup_month, count(*) AS days_converted, sum(revenue) AS revenue_usd,
       sum(revenue / dollar.rate * other.rate) AS revenue_local
FROM days JOIN per_euro dollar USING (pickup_date) JOIN per_euro other USING (pickup_date)
WHERE dollar.base_currency = 'USD' GROUP BY ALL
"""

BUSIEST_ROUTES_SQL = f"""
WITH routes AS (
    SELECT pickup_month, pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS total_revenue
    FROM ({ROUTED_TRIPS_SQL}) GROUP BY ALL
)
SELECT routes.*, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone,
       row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, pulocationid, dolocationid)::INTEGER
           AS route_rank
FROM routes LEFT JOIN taxi_zones p ON p.locationid = pulocationid LEFT JOIN taxi_zones d ON d.locationid = dolocationid
QUALIFY route_rank <= 10
"""

BOROUGH_FLOWS_SQL = f"""
WITH flows AS (
    SELECT coalesce(p.borough, 'Unknown') AS pickup_borough, coalesce(d.borough, 'Unknown') AS dropoff_borough,
           count(*) AS trips, sum(passenger_count) AS total_passengers, sum(total_amount) AS total_revenue
    FROM ({VALID_TRIPS_SQL})
    LEFT JOIN taxi_zones p ON p.locationid = pulocationid LEFT JOIN taxi_zones d ON d.locationid = dolocationid
    GROUP BY ALL
)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY pickup_borough) AS origin_share_pct FROM flows
"""

FARE_OUTLIERS_SQL = f"""
WITH trips AS ({ROUTED_TRIPS_SQL}), routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list_sort(list(total_amount))[(count(*) + 1) // 2] AS route_median
    FROM trips GROUP BY pulocationid, dolocationid
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount,
       route_trips, route_median, CASE WHEN total_amount > route_median THEN 'high' ELSE 'low' END AS direction
FROM trips JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND total_amount NOT BETWEEN route_median / 2 AND route_median * 2
"""

ZONE_RANK_SQL = f"""
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) AS trips FROM ({ROUTED_TRIPS_SQL}) GROUP BY ALL
), zones AS MATERIALIZED (
    SELECT locationid, sum(trips_out)::BIGINT AS trips_out, sum(trips_in)::BIGINT AS trips_in, count(*) OVER () AS n
    FROM (SELECT pulocationid AS locationid, trips AS trips_out, 0 AS trips_in FROM flows
          UNION ALL SELECT dolocationid, 0, trips FROM flows)
    GROUP BY locationid
), matrix AS MATERIALIZED (
    SELECT a.locationid AS source, b.locationid AS target, a.n,
           CASE WHEN a.trips_out = 0 THEN 1 / a.n ELSE coalesce(trips, 0) / a.trips_out END AS share
    FROM zones a JOIN zones b USING (n) LEFT JOIN flows ON pulocationid = a.locationid AND dolocationid = b.locationid
), scores AS (
    SELECT 0 AS iteration, locationid, 1 / n AS score FROM zones
    UNION ALL
    SELECT iteration + 1, target, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN matrix ON locationid = source WHERE iteration < 20 GROUP BY iteration, target, n
)
SELECT locationid, trips_out, trips_in, score FROM zones JOIN scores USING (locationid) WHERE iteration = 20
"""

TRAVEL_LINKS_SQL = f"""
SELECT pulocationid AS from_zone, dolocationid AS to_zone,
       list_sort(list(trip_seconds))[(count(*) + 1) // 2] AS direct_seconds
FROM ({VALID_TRIPS_SQL}) WHERE pulocationid <> dolocationid GROUP BY pulocationid, dolocationid HAVING count(*) >= 3
"""

HOTSPOTS_SQL = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT floor(pickup_longitude * 256)::INTEGER AS cell_x, floor(pickup_latitude * 256)::INTEGER AS cell_y,
           count(*) AS trips
    FROM ({VALID_GEO_TRIPS_SQL}) GROUP BY cell_x, cell_y QUALIFY trips >= 2 AND trips * 2000 >= sum(trips) OVER ()
), reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM busy
    UNION
    SELECT busy.cell_x, busy.cell_y, origin FROM reached
    JOIN busy ON abs(busy.cell_x - reached.cell_x) <= 1 AND abs(busy.cell_y - reached.cell_y) <= 1
), labelled AS (
    SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY cell_x, cell_y
)
SELECT cell_x, cell_y, trips, origin[1] AS hotspot_x, origin[2] AS hotspot_y,
       count(*) OVER (PARTITION BY origin) AS hotspot_cells,
       sum(trips) OVER (PARTITION BY origin)::BIGINT AS hotspot_trips
FROM busy JOIN labelled USING (cell_x, cell_y)
"""

LATEST_RATES_SQL = f"""
SELECT *, (max(date) OVER (PARTITION BY base_currency, target_currency) - date + 1)::INTEGER AS recency
FROM ({SILVER_FX_SQL}) QUALIFY recency <= 10
"""

MONTHLY_RATES_SQL = f"""
WITH rates AS (
    SELECT *, lag(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS previous
    FROM ({_POSITIVE_RATES_SQL})
)
SELECT base_currency, target_currency, date_trunc('month', date)::DATE AS rate_month, count(*) AS observations,
       first(exchange_rate ORDER BY date) AS open_rate, last(exchange_rate ORDER BY date) AS close_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate, avg(exchange_rate) AS avg_rate,
       stddev_samp(ln(exchange_rate / previous)) AS volatility
FROM rates GROUP BY ALL
"""

SMOOTHED_RATES_SQL = f"""
WITH smoothed AS (
    SELECT base_currency, target_currency, date, exchange_rate,
           list_reduce(list(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date),
                       lambda so_far, rate: 0.25 * rate + 0.75 * so_far) AS smoothed_rate
    FROM ({_POSITIVE_RATES_SQL})
)
SELECT *, lag(smoothed_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS forecast_rate
FROM smoothed
"""

GDP_YEAR_GRID_SQL = f"""
WITH gdp AS MATERIALIZED ({SILVER_GDP_SQL}), grid AS (
    SELECT country_code, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM gdp GROUP BY country_code
)
SELECT grid.*, own.gdp_usd, known.gdp_usd AS gdp_usd_filled, known.year AS source_year,
       round(((own.gdp_usd - prior.gdp_usd) / nullif(prior.gdp_usd, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS strict_growth_pct
FROM grid
LEFT JOIN gdp own ON own.country_code = grid.country_code AND own.year = grid.year
LEFT JOIN gdp prior ON prior.country_code = grid.country_code AND prior.year = grid.year - 1
ASOF LEFT JOIN (FROM gdp WHERE gdp_usd IS NOT NULL) known
    ON known.country_code = grid.country_code AND grid.year >= known.year
"""

GDP_RANKING_SQL = f"""
SELECT country_code, year, gdp_usd, rank() OVER (PARTITION BY year ORDER BY gdp_usd DESC)::INTEGER AS gdp_rank,
       100 * gdp_usd / sum(gdp_usd) OVER (PARTITION BY year) AS share_pct, avg_rate, gdp_usd / avg_rate AS gdp_eur
FROM ({SILVER_GDP_SQL})
LEFT JOIN (SELECT year(date) AS year, avg(exchange_rate) AS avg_rate FROM ({_USD_EUR_RATES_SQL}) GROUP BY ALL) USING (year)
WHERE gdp_usd > 0
"""

GDP_AT_MIDYEAR_SQL = f"""
WITH known AS (FROM gdp_responses WHERE fetched_at <= TIMESTAMP '2024-07-01')
FROM (WITH gdp_responses AS (FROM known) FROM ({SILVER_GDP_SQL}))
"""

REVENUE_AGAINST_GDP_SQL = f"""
WITH years AS (
    SELECT year(pickup_date)::INTEGER AS year, count(*) AS trips, sum(total_amount) AS total_revenue
    FROM ({UNIFIED_TRIPS_SQL}) GROUP BY ALL
)
SELECT this.*, (this.total_revenue - prior.total_revenue) / prior.total_revenue * 100 AS revenue_growth_pct,
       gdp_usd, yoy_growth_pct AS gdp_growth_pct,
       this.total_revenue / nullif(gdp_usd, 0) * 1e6 AS revenue_per_million_gdp
FROM years this
LEFT JOIN years prior ON prior.year = this.year - 1
LEFT JOIN ({SILVER_GDP_SQL}) gdp ON gdp.year = this.year AND country_code = 'USA'
"""
