"""DuckDB reference queries over the raw tables, used by tests as expected results for the data quality checks."""

from meterlake.plans.expected_sql import (
    BRONZE_TRIPS_SQL,
    CALENDAR_SQL,
    FX_HISTORY_SQL,
    FX_LINES_SQL,
    RAW_GEO_TRIPS_SQL,
    SILVER_FX_SQL,
    SILVER_GDP_SQL,
    VALID_TRIPS_SQL,
)

_TRIP_KEY = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)
_COMMON_RULE_RESULTS = """
    'pickup_present': tpep_pickup_datetime IS NOT NULL, 'dropoff_present': tpep_dropoff_datetime IS NOT NULL,
    'pickup_before_dropoff': tpep_pickup_datetime < tpep_dropoff_datetime,
    'total_positive': total_amount > 0, 'passengers_positive': passenger_count > 0
"""
_FAILED_RULES_EXPR = "[outcome.key FOR outcome IN map_entries(outcomes) IF outcome.value IS NOT TRUE] AS failed"
_TRIP_RULE_RESULTS_SQL = f"""
SELECT *, {_FAILED_RULES_EXPR} FROM (
    SELECT *, MAP {{{_COMMON_RULE_RESULTS}, 'distance_not_negative': trip_distance >= 0}} AS outcomes
    FROM ({BRONZE_TRIPS_SQL})
)
"""
_GEO_TRIP_RULE_RESULTS_SQL = f"""
SELECT *, {_FAILED_RULES_EXPR} FROM (
    SELECT *, MAP {{{_COMMON_RULE_RESULTS},
        'pickup_in_city': pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.58 AND 40.90,
        'dropoff_in_city': dropoff_longitude BETWEEN -74.05 AND -73.75 AND dropoff_latitude BETWEEN 40.58 AND 40.90
    }} AS outcomes
    FROM ({RAW_GEO_TRIPS_SQL})
)
"""
_FAILURE_COUNTS_SQL = """
SELECT file_month, rule_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE list_contains(failed, rule_name)) AS failed_rows,
       count(*) FILTER (WHERE failed = [rule_name]) AS sole_failures, 100 * failed_rows / checked_rows AS failed_pct
FROM (SELECT file_month, failed, unnest(map_keys(outcomes)) AS rule_name FROM tested) GROUP BY file_month, rule_name
"""

RULE_FAILURES_SQL = f"WITH tested AS ({_TRIP_RULE_RESULTS_SQL}) {_FAILURE_COUNTS_SQL}"

GEO_RULE_FAILURES_SQL = (
    f"WITH tested AS ({_GEO_TRIP_RULE_RESULTS_SQL}) {_FAILURE_COUNTS_SQL}"
)

QUARANTINE_SQL = f"""
SELECT * EXCLUDE (outcomes, failed), array_to_string(failed, ',') AS failed_rules
FROM ({_TRIP_RULE_RESULTS_SQL}) WHERE len(failed) > 0
"""

REJECTION_RATE_SQL = f"""
SELECT *, raw_count - valid_count AS removed_count,
       floor(1000 * removed_count / nullif(raw_count, 0) + 0.5) / 10 AS removed_pct
FROM (SELECT (SELECT count(*) FROM taxi_trips) AS raw_count, (SELECT count(*) FROM ({VALID_TRIPS_SQL})) AS valid_count)
"""

DISTINCT_TRIPS_SQL = f"""
SELECT {_TRIP_KEY}, file_month, total_amount, tip_amount, payment_type,
       count(*) OVER (PARTITION BY {_TRIP_KEY}) AS copies
FROM ({VALID_TRIPS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY {_TRIP_KEY}
    ORDER BY file_month DESC, total_amount DESC, tip_amount DESC NULLS LAST, payment_type NULLS LAST
) = 1
"""

COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT file_month, column_name, cell, CASE WHEN NOT isnan(cell) THEN cell END AS number
    FROM taxi_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee))
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(number) AS nan_count, count(*) FILTER (WHERE number < 0) AS negative_count,
       count(DISTINCT number) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value
FROM cells GROUP BY file_month, column_name
"""

LATE_ARRIVALS_SQL = f"""
SELECT file_month, vendorid, date_diff('month', pickup_month, file_month)::INTEGER AS months_late, count(*) AS trips,
       sum(total_amount) AS total_revenue, count(DISTINCT pickup_date) AS pickup_dates,
       count(*) FILTER (WHERE year(pickup_date) NOT BETWEEN 2019 AND 2026) AS outside_calendar
FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
"""

REVERSALS_SQL = f"""
WITH sides AS (
    SELECT {_TRIP_KEY}, abs(total_amount) AS amount, count(*) FILTER (WHERE total_amount < 0) AS reversals,
           count(*) FILTER (WHERE total_amount > 0) AS charges
    FROM ({BRONZE_TRIPS_SQL}) GROUP BY ALL
)
SELECT *, least(reversals, charges) AS matched, least(reversals, charges) * amount AS cancelled_revenue
FROM sides WHERE reversals > 0
"""

NET_REVENUE_SQL = f"""
WITH entries AS (
    SELECT {_TRIP_KEY}, total_amount AS recorded, 0 AS charged, 0 AS refunded FROM ({VALID_TRIPS_SQL})
    UNION ALL SELECT {_TRIP_KEY}, 0, total_amount, 0 FROM ({DISTINCT_TRIPS_SQL})
    UNION ALL SELECT DISTINCT {_TRIP_KEY}, 0, 0, -total_amount FROM taxi_trips WHERE total_amount < 0
), trips AS (
    SELECT {_TRIP_KEY}, sum(recorded) AS gross, sum(charged) AS charge, sum(refunded) AS refund
    FROM entries GROUP BY ALL
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, sum(gross) AS silver_revenue,
       sum(gross - charge) AS repeated_revenue, sum(least(charge, refund)) AS reversed_revenue,
       sum(charge) - reversed_revenue AS net_revenue, sum(refund) - reversed_revenue AS unmatched_refunds,
       count(*) FILTER (WHERE round(charge - refund, 9) > 0) AS net_trips
FROM trips GROUP BY pickup_month
"""

CHARGE_MISMATCHES_SQL = f"""
WITH trips AS (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                       congestion_surcharge, airport_fee]) AS rest
    FROM ({VALID_TRIPS_SQL})
)
SELECT file_month, vendorid, count(*) AS trips, count(*) FILTER (WHERE round(rest, 2) <> 0) AS mismatched_trips,
       coalesce(sum(rest) FILTER (WHERE round(rest, 2) <> 0), 0) AS unexplained_amount
FROM trips GROUP BY file_month, vendorid
"""

FILE_DRIFT_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT date_trunc('month', file_month)::DATE AS file_month, column_name,
           floor(sign(cell) * ln(1 + abs(cell)) * 64) AS bin
    FROM ({VALID_TRIPS_SQL})
    UNPIVOT (cell FOR column_name IN (passenger_count, trip_distance, trip_duration_minutes, fare_amount, tip_amount))
), months AS (
    SELECT file_month, column_name, list(bin) AS bins FROM cells GROUP BY ALL
)
SELECT now.file_month, now.column_name, len(now.bins) AS numbers, coalesce(len(prior.bins), 0) AS numbers_before,
       list_max([abs(len([b FOR b IN now.bins IF b <= edge]) / len(now.bins)
                     - len([b FOR b IN prior.bins IF b <= edge]) / len(prior.bins))
                 FOR edge IN list_distinct(now.bins || prior.bins)]) AS distance,
       distance > 0.05 AND distance > 1.95 * sqrt(1 / numbers + 1 / numbers_before) AS has_shifted
FROM months now
LEFT JOIN months prior ON prior.column_name = now.column_name AND prior.file_month + INTERVAL 1 MONTH = now.file_month
"""

STALE_FACT_RECONCILIATION_SQL = f"""
WITH bronze AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS bronze_rows
    FROM taxi_trips GROUP BY ALL
), silver AS (
    SELECT *, file_month < (SELECT max(file_month) FROM taxi_trips) AS in_fact FROM ({VALID_TRIPS_SQL})
)
SELECT pickup_month, bronze_rows, count(in_fact) AS silver_rows, count(*) FILTER (WHERE in_fact) AS fact_trips,
       coalesce(sum(total_amount), 0) AS silver_revenue,
       coalesce(sum(total_amount) FILTER (WHERE in_fact), 0) AS fact_revenue, silver_rows = fact_trips AS in_step
FROM bronze LEFT JOIN silver USING (pickup_month) GROUP BY pickup_month, bronze_rows
"""

CALENDAR_COVERAGE_SQL = f"""
SELECT days.*, count(pickup_date) AS trips, coalesce(sum(total_amount), 0) AS total_revenue
FROM ({CALENDAR_SQL}) AS days LEFT JOIN ({VALID_TRIPS_SQL}) ON pickup_date = calendar_date GROUP BY ALL
"""

REQUEST_AUDIT_SQL = """
WITH answers AS (
    SELECT request_id, response_id, CASE WHEN json_valid(body) THEN body END::JSON AS answer FROM gdp_responses
), usable AS (
    SELECT request_id, response_id, try_cast(answer ->> '$[0].page' AS BIGINT) AS page,
           try_cast(answer ->> '$[0].pages' AS BIGINT) AS pages, try_cast(answer ->> '$[0].total' AS BIGINT) AS total,
           json_array_length(answer, '$[1]') AS records
    FROM answers
    WHERE json_type(answer, '$[1]') = 'ARRAY' AND json_type(answer, '$[0].page') LIKE '%BIGINT'
      AND json_type(answer, '$[0].pages') LIKE '%BIGINT' AND json_type(answer, '$[0].total') LIKE '%BIGINT'
), marked AS (
    SELECT *, response_id = max(response_id) OVER (PARTITION BY request_id, page) AS is_last FROM usable
)
SELECT request_id, count(*) AS responses, count(page) AS usable_responses, max(pages) AS pages_expected,
       count(DISTINCT page) AS pages_received, max(total) AS records_expected,
       coalesce(sum(records) FILTER (WHERE is_last), 0)::BIGINT AS records_received,
       CASE WHEN usable_responses = 0 THEN 'failed'
            WHEN pages_received = pages_expected AND records_received = records_expected THEN 'complete'
            ELSE 'incomplete' END AS status
FROM gdp_responses LEFT JOIN marked USING (request_id, response_id) GROUP BY request_id
"""

DOWNLOAD_AUDIT_SQL = rf"""
SELECT download_id, count(*) FILTER (WHERE line_no > 0 AND regexp_matches(line, '\S')) AS data_lines,
       CASE WHEN count(line_no) = 0 THEN 'unreadable' WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       data_lines - count(date) AS bad_dates, count(date) FILTER (WHERE exchange_rate IS NULL) AS null_rates,
       count(date) - count(DISTINCT date) AS repeated_dates, min(date) AS first_date, max(date) AS last_date
FROM fx_downloads LEFT JOIN ({FX_LINES_SQL}) USING (download_id) GROUP BY download_id
"""

LATEST_GROWTH_SQL = f"""
SELECT * EXCLUDE (gdp_usd) FROM ({SILVER_GDP_SQL}) WHERE yoy_growth_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY year DESC) <= 3
"""

RATE_GAPS_SQL = f"""
SELECT base_currency, target_currency, max(date) - min(date) + 1 AS total_days,
       total_days - count(exchange_rate) AS missing_original, min(date) AS date_from, max(date) AS date_to
FROM ({SILVER_FX_SQL}) GROUP BY base_currency, target_currency
"""

STALE_RUNS_SQL = f"""
WITH days AS (
    SELECT *, lead(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS tomorrow
    FROM ({SILVER_FX_SQL})
), gaps AS (
    SELECT *, date - row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY date)::INTEGER AS island
    FROM days WHERE exchange_rate IS NULL
)
SELECT base_currency, target_currency, min(date) AS date_from, max(date) AS date_to, count(*)::INTEGER AS gap_days,
       max(exchange_rate_filled) AS carried_rate, max(tomorrow) AS next_rate
FROM gaps GROUP BY base_currency, target_currency, island HAVING count(*) >= 4
"""

RATE_REVISIONS_SQL = f"""
WITH fetches AS (
    FROM ({FX_LINES_SQL}) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, date, fetched_at
                               ORDER BY download_id DESC, line_no DESC) = 1
)
SELECT base_currency, target_currency, date, fetched_at AS revised_at, lag(exchange_rate) OVER day AS previous_rate,
       exchange_rate, (exchange_rate - previous_rate) / nullif(previous_rate, 0) * 100 AS change_pct
FROM fetches WINDOW day AS (PARTITION BY base_currency, target_currency, date ORDER BY fetched_at)
QUALIFY row_number() OVER day > 1 AND exchange_rate IS DISTINCT FROM previous_rate
"""

CROSS_RATES_SQL = f"""
WITH rates AS MATERIALIZED (FROM ({FX_HISTORY_SQL}) WHERE exchange_rate > 0), compared AS (
    SELECT direct.base_currency AS currency_code, date_trunc('month', direct.date)::DATE AS rate_month,
           100 * abs(direct.exchange_rate * dollar.exchange_rate / euro.exchange_rate - 1) AS deviation
    FROM rates direct JOIN rates euro USING (base_currency, date) JOIN rates dollar USING (date)
    WHERE direct.target_currency = 'USD' AND euro.target_currency = 'EUR'
      AND dollar.base_currency = 'USD' AND dollar.target_currency = 'EUR'
)
SELECT currency_code, rate_month, count(*) AS days_compared, count(*) FILTER (WHERE deviation > 1) AS days_off,
       max(deviation) AS worst_deviation_pct
FROM compared GROUP BY currency_code, rate_month
"""
