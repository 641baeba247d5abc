"""Expected results for this package's jobs, implemented independently as DuckDB SQL over the raw tables.

These queries are used only by tests, which compare each job's output with its reference query.
"""

_DECIMAL_PATTERN = r"'[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?'"
_MEASURE_COLUMN_PATTERN = "count|distance|amount|extra|tax|surcharge|fee|itude"
_NAN_TO_NULL_COLUMNS = f"""
    COLUMNS(lambda name: NOT regexp_matches(name, '{_MEASURE_COLUMN_PATTERN}')),
    CASE WHEN NOT isnan(COLUMNS('{_MEASURE_COLUMN_PATTERN}')) THEN COLUMNS('{_MEASURE_COLUMN_PATTERN}') END
"""

BRONZE_TRIPS_SQL = f"SELECT {_NAN_TO_NULL_COLUMNS} FROM taxi_trips"

RAW_GEO_TRIPS_SQL = f"SELECT {_NAN_TO_NULL_COLUMNS} FROM taxi_trips_geo"

GDP_RECORDS_SQL = f"""
WITH answers AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body END::JSON AS answer FROM gdp_responses
), lists AS (
    SELECT *, json_extract(answer, '$[1][*]') AS records FROM answers WHERE json_type(answer, '$[1]') = 'ARRAY'
), records AS (
    SELECT response_id, fetched_at, unnest(records) AS record, unnest(range(len(records))) AS record_no FROM lists
), texts AS (
    SELECT *, record ->> '$.date' AS year_text, trim(record ->> '$.value', ' ') AS value_text
    FROM records WHERE json_type(record) = 'OBJECT'
)
SELECT response_id, fetched_at, record_no,
       record ->> '$.countryiso3code' AS country_code, record ->> '$.country.value' AS country_name,
       CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') THEN year_text::INTEGER END AS year,
       CASE WHEN regexp_full_match(value_text, {_DECIMAL_PATTERN}) AND isfinite(try_cast(value_text AS DOUBLE))
            THEN value_text::DOUBLE END AS gdp_usd
FROM texts
"""

BRONZE_GDP_SQL = f"SELECT response_id, fetched_at, country_code, year, gdp_usd FROM ({GDP_RECORDS_SQL})"

FX_LINES_SQL = f"""
WITH texts AS (
    SELECT * EXCLUDE (body), string_split_regex(regexp_replace(body, '^' || chr(65279), ''), '\\r?\\n') AS lines
    FROM fx_downloads
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM texts
), split AS (
    SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                             lambda field: regexp_replace(field, '^"(.*)"$', '\\1')) AS fields
    FROM lines
), headers AS (
    SELECT download_id, list_position(fields, 'TIME_PERIOD') AS date_at, list_position(fields, 'OBS_VALUE') AS rate_at
    FROM split WHERE line_no = 0
), picked AS (
    SELECT *, trim(fields[date_at], ' ') AS date_text, trim(fields[rate_at], ' ') AS rate_text
    FROM split JOIN headers USING (download_id) WHERE date_at > 0 AND rate_at > 0
)
SELECT currency AS base_currency, currency_denom AS target_currency, download_id, fetched_at, line_no, line,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS date,
       CASE WHEN regexp_full_match(rate_text, {_DECIMAL_PATTERN}) AND isfinite(try_cast(rate_text AS DOUBLE))
            THEN rate_text::DOUBLE END AS exchange_rate
FROM picked
"""

FX_HISTORY_SQL = f"""
SELECT base_currency, target_currency, date, exchange_rate, download_id, fetched_at
FROM ({FX_LINES_SQL}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, date
                           ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
"""

BRONZE_FX_SQL = f"""
SELECT date, exchange_rate, base_currency, target_currency FROM ({FX_HISTORY_SQL}) WHERE date >= DATE '2024-01-01'
"""

_DERIVED_COLUMNS = """
    tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
        AS trip_seconds,
    round(trip_seconds / 60, 2) AS trip_duration_minutes,
    CASE WHEN trip_seconds > 2700 THEN 'long' WHEN trip_seconds >= 900 THEN 'medium' ELSE 'short' END AS trip_type,
    coalesce(MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute'}[payment_type], 'Unknown')
        AS payment_type_desc,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month
"""
_VALID_TRIP_PREDICATE = "tpep_pickup_datetime < tpep_dropoff_datetime AND total_amount > 0 AND passenger_count > 0"

VALID_TRIPS_SQL = f"SELECT *, {_DERIVED_COLUMNS} FROM ({BRONZE_TRIPS_SQL}) WHERE {_VALID_TRIP_PREDICATE} AND trip_distance >= 0"

VALID_GEO_TRIPS_SQL = f"""
SELECT *, {_DERIVED_COLUMNS} FROM ({RAW_GEO_TRIPS_SQL})
WHERE {_VALID_TRIP_PREDICATE}
  AND pickup_longitude BETWEEN -74.05 AND -73.75 AND dropoff_longitude BETWEEN -74.05 AND -73.75
  AND pickup_latitude BETWEEN 40.58 AND 40.90 AND dropoff_latitude BETWEEN 40.58 AND 40.90
"""

SILVER_TRIPS_SQL = f"SELECT * EXCLUDE (file_month, trip_seconds, pickup_month) FROM ({VALID_TRIPS_SQL})"

SILVER_GEO_TRIPS_SQL = f"""
SELECT * EXCLUDE (file_month, trip_seconds, pickup_month, ratecodeid, store_and_fwd_flag, extra, mta_tax,
                  improvement_surcharge)
FROM ({VALID_GEO_TRIPS_SQL})
"""

UNIFIED_TRIPS_SQL = f"""
SELECT 'zone' AS layout, * FROM ({SILVER_TRIPS_SQL})
UNION ALL BY NAME
SELECT 'geo' AS layout, * EXCLUDE (file_month, trip_seconds, pickup_month) FROM ({VALID_GEO_TRIPS_SQL})
"""

GEO_TRIP_ZONES_SQL = f"""
WITH trips AS MATERIALIZED ({VALID_GEO_TRIPS_SQL}), points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM trips
    UNION SELECT dropoff_longitude, dropoff_latitude FROM trips
), edges AS (
    SELECT locationid, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b FROM taxi_zones
    WHERE len(boundary) >= 3 AND len(list_filter(boundary, lambda c: NOT isnan(c.lon + c.lat))) = len(boundary)
), inside AS (
    SELECT x, y, locationid
    FROM points JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE x > a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)
    GROUP BY ALL HAVING count(*) % 2 = 1
), located AS (
    SELECT x, y, min(locationid) AS locationid FROM inside GROUP BY ALL
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
       dropoff_latitude, total_amount, p.locationid AS pulocationid, d.locationid AS dolocationid
FROM trips
LEFT JOIN located p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN located d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
"""

IDENTIFIED_RECORDS_SQL = (
    f"SELECT * FROM ({GDP_RECORDS_SQL}) WHERE year IS NOT NULL AND country_code <> ''"
)

# Cast through VARCHAR so that halfway values round by their decimal representation, matching Spark.
SILVER_GDP_SQL = f"""
WITH figures AS (
    SELECT country_code, year, gdp_usd FROM ({IDENTIFIED_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY country_code, year
                               ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
), paired AS (
    SELECT *, nullif(lag(gdp_usd) OVER (PARTITION BY country_code ORDER BY year), 0) AS previous FROM figures
)
SELECT country_code, year, gdp_usd,
       round((gdp_usd / 1e9)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gdp_usd_billions,
       round(((gdp_usd - previous) / previous * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS yoy_growth_pct
FROM paired
"""

SILVER_FX_SQL = f"""
WITH rates AS MATERIALIZED ({BRONZE_FX_SQL}), spine AS (
    SELECT base_currency, target_currency, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM rates GROUP BY base_currency, target_currency
), filled AS (
    SELECT *, last_value(exchange_rate IGNORE NULLS)
              OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS exchange_rate_filled
    FROM spine LEFT JOIN rates USING (base_currency, target_currency, date)
), weeks AS (
    SELECT *, list(exchange_rate_filled) FILTER (WHERE exchange_rate_filled IS NOT NULL)
              OVER (PARTITION BY base_currency, target_currency ORDER BY date ROWS 6 PRECEDING) AS week
    FROM filled
)
SELECT date, exchange_rate, exchange_rate_filled,
       round((list_sum(week) / len(week))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS exchange_rate_7d_avg,
       base_currency, target_currency
FROM weeks
"""

CALENDAR_SQL = """
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_id, d::DATE AS calendar_date, year(d)::INTEGER AS year,
       month(d)::INTEGER AS month, day(d)::INTEGER AS day, quarter(d)::INTEGER AS quarter,
       dayofweek(d)::INTEGER + 1 AS day_of_week, week(d)::INTEGER AS week_of_year,
       dayofyear(d)::INTEGER AS day_of_year, monthname(d) AS month_name, dayname(d) AS day_name,
       (isodow(d) >= 6)::INTEGER AS is_weekend
FROM generate_series(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(d)
"""

DAILY_FACT_SQL = f"""
SELECT pickup_date, payment_type, count(*) AS trip_count, sum(passenger_count) AS total_passengers,
       sum(trip_distance) AS total_distance_miles, avg(trip_distance) AS avg_trip_distance,
       sum(fare_amount) AS total_fare_amount, sum(tip_amount) AS total_tip_amount,
       sum(tolls_amount) AS total_tolls_amount, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_revenue_per_trip, avg(trip_duration_minutes) AS avg_trip_duration_min,
       min(tpep_pickup_datetime) AS first_trip_time, max(tpep_pickup_datetime) AS last_trip_time,
       (pickup_date - DATE '1970-01-01') * 8589934592 + coalesce(payment_type & 4294967295, 4294967296)
           AS taxi_fact_key,
       date_id
FROM ({VALID_TRIPS_SQL}) LEFT JOIN ({CALENDAR_SQL}) ON pickup_date = calendar_date
GROUP BY pickup_date, payment_type, date_id
"""

ENRICHED_FACT_SQL = f"""
SELECT fact.*, coalesce(name, 'Other') AS payment_type_name,
       coalesce(description, 'Unknown payment type') AS payment_description
FROM ({DAILY_FACT_SQL}) AS fact
LEFT JOIN (VALUES (1, 'Credit Card', 'Standard credit card payment'), (2, 'Cash', 'Cash payment'),
                  (3, 'No Charge', 'No charge for trip'), (4, 'Dispute', 'Payment disputed'),
                  (5, 'Unknown', 'Payment type not recorded'), (6, 'Voided Trip', 'Trip was voided')
          ) AS labels(code, name, description) ON payment_type = code
"""

PAYMENT_SUMMARY_SQL = f"""
SELECT payment_type, payment_type_name, sum(trip_count)::BIGINT AS total_trips, sum(total_revenue) AS total_revenue,
       row_number() OVER (ORDER BY round(sum(total_revenue) * 100) DESC, payment_type NULLS LAST)::INTEGER
           AS revenue_rank
FROM ({ENRICHED_FACT_SQL}) GROUP BY payment_type, payment_type_name
"""

QUARTERLY_CARD_REVENUE_SQL = f"""
SELECT year, quarter, is_weekend, count(DISTINCT pickup_date) AS active_days, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, total_revenue / active_days AS revenue_per_day
FROM ({VALID_TRIPS_SQL}) JOIN ({CALENDAR_SQL}) ON pickup_date = calendar_date
WHERE payment_type = 1 GROUP BY year, quarter, is_weekend
"""

_TRIP_COUNT = "(SELECT count(*) FROM taxi_trips)"
_RECORD_COUNT = f"(SELECT count(*) FROM ({BRONZE_GDP_SQL}))"
_RATE_COUNT = f"(SELECT count(*) FROM ({BRONZE_FX_SQL}))"

BRONZE_WITHOUT_GDP_SQL = f"""
FROM (VALUES ('bronze_trips', 'ok', {_TRIP_COUNT}), ('bronze_gdp', 'missing', NULL), ('bronze_fx', 'ok', {_RATE_COUNT})
     ) AS report(table_name, status, row_count)
"""

BRONZE_REPORT_SQL = f"""
FROM (VALUES ('bronze_trips', {_TRIP_COUNT}, {_TRIP_COUNT}),
             ('bronze_gdp', (SELECT count(*) FROM gdp_responses), {_RECORD_COUNT}),
             ('bronze_fx', (SELECT count(*) FROM fx_downloads), {_RATE_COUNT})
     ) AS report(table_name, source_rows, row_count)
"""

SILVER_REPORT_SQL = f"""
FROM (VALUES ('silver_trips', {_TRIP_COUNT}, (SELECT count(*) FROM ({VALID_TRIPS_SQL}))),
             ('silver_trips_geo', (SELECT count(*) FROM taxi_trips_geo),
              (SELECT count(*) FROM ({VALID_GEO_TRIPS_SQL}))),
             ('silver_gdp', {_RECORD_COUNT}, (SELECT count(*) FROM ({SILVER_GDP_SQL}))),
             ('silver_fx', {_RATE_COUNT}, (SELECT count(*) FROM ({SILVER_FX_SQL})))
     ) AS report(table_name, rows_read, row_count)
"""

GOLD_REPORT_SQL = f"""
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM ({CALENDAR_SQL})
UNION ALL BY NAME
SELECT unnest(['fact_taxi_daily', 'fact_taxi_daily_enriched']) AS table_name, count(*) AS row_count,
       coalesce(sum(trip_count), 0)::BIGINT AS total_trips, coalesce(sum(total_revenue), 0) AS total_revenue,
       count(DISTINCT pickup_date) FILTER (WHERE date_id IS NULL) AS unmatched_dates
FROM ({DAILY_FACT_SQL})
"""

REFRESH_REPORT_SQL = f"""
SELECT 'bronze' AS layer, table_name, row_count FROM ({BRONZE_REPORT_SQL})
UNION ALL SELECT 'silver', table_name, row_count FROM ({SILVER_REPORT_SQL})
UNION ALL SELECT 'gold', table_name, row_count FROM ({GOLD_REPORT_SQL})
"""

CURRENCIES_SQL = f"""
SELECT currency_code, count(DISTINCT (base_currency, target_currency)) AS pair_count,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, unnest([base_currency, target_currency]) AS currency_code FROM ({FX_HISTORY_SQL}))
GROUP BY currency_code
"""

ECONOMIES_SQL = f"""
WITH names AS (
    SELECT country_code, country_name FROM ({IDENTIFIED_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
), spans AS (
    SELECT country_code, min(year) AS first_year, max(year) AS last_year, arg_max(gdp_usd, year) AS latest_gdp_usd
    FROM ({SILVER_GDP_SQL}) WHERE gdp_usd IS NOT NULL GROUP BY country_code
)
FROM names LEFT JOIN spans USING (country_code)
"""

DELIVERY_REPORT_SQL = f"""
SELECT file_month, bronze_rows, coalesce(silver_rows, 0) AS silver_rows, total_revenue
FROM (SELECT file_month, count(*) AS bronze_rows FROM taxi_trips GROUP BY file_month)
LEFT JOIN (SELECT file_month, count(*) AS silver_rows, sum(total_amount) AS total_revenue
           FROM ({VALID_TRIPS_SQL}) GROUP BY file_month) USING (file_month)
"""

MERGED_FACT_SQL = f"""
WITH changes AS (
    SELECT pickup_date, payment_type,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
               AS change_type
    FROM (SELECT *, file_month = (SELECT max(file_month) FROM taxi_trips) AS is_new FROM ({VALID_TRIPS_SQL}))
    GROUP BY pickup_date, payment_type
)
SELECT fact.* EXCLUDE (taxi_fact_key), change_type FROM ({DAILY_FACT_SQL}) AS fact
JOIN changes ON fact.pickup_date = changes.pickup_date AND fact.payment_type IS NOT DISTINCT FROM changes.payment_type
"""

REPAIRED_DAYS_SQL = f"""
WITH known AS (FROM fx_downloads WHERE fetched_at < TIMESTAMP '2024-10-01'),
     earlier AS (WITH fx_downloads AS (FROM known) FROM ({SILVER_FX_SQL})),
     changed AS (FROM ({SILVER_FX_SQL}) EXCEPT FROM earlier)
SELECT changed.*, CASE WHEN earlier.date IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM changed LEFT JOIN earlier USING (base_currency, target_currency, date)
"""

GDP_VERSIONS_SQL = f"""
WITH fetches AS (
    SELECT country_code, year, fetched_at, gdp_usd FROM ({IDENTIFIED_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY country_code, year, fetched_at
                               ORDER BY response_id DESC, record_no DESC) = 1
), changes AS (
    FROM fetches WINDOW figure AS (PARTITION BY country_code, year ORDER BY fetched_at)
    QUALIFY row_number() OVER figure = 1 OR gdp_usd IS DISTINCT FROM lag(gdp_usd) OVER figure
)
SELECT country_code, year, (row_number() OVER versions)::INTEGER AS version_no, gdp_usd, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY country_code, year ORDER BY fetched_at)
"""


def _with_source_filters(query: str, **filters: str) -> str:
    """Wrap the query in CTEs that shadow each named raw table with its filtered rows."""
    ctes = ", ".join(
        f"{table} AS (FROM main.{table} {condition})"
        for table, condition in filters.items()
    )
    return f"WITH {ctes} FROM ({query})"


def _series_as_of_sql(as_of: str, download_filter: str = "") -> str:
    series_sql = SILVER_FX_SQL.replace("DATE '2024-01-01'", f"DATE '{as_of}' - 365")
    return f"SELECT DATE '{as_of}' AS as_of, * FROM ({_with_source_filters(series_sql, fx_downloads=download_filter)})"


ADVANCING_SERIES_SQL = f"""
{_series_as_of_sql("2024-09-30", "WHERE fetched_at < TIMESTAMP '2024-10-01'")}
UNION ALL {_series_as_of_sql("2024-12-31")}
UNION ALL {_series_as_of_sql("2025-09-30")}
"""

_CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, sum({measure}) AS control_total FROM ({query})"
    for table, measure, query in [
        ("bronze_trips", "total_amount", BRONZE_TRIPS_SQL),
        ("bronze_gdp", "gdp_usd", BRONZE_GDP_SQL),
        ("bronze_fx", "exchange_rate", BRONZE_FX_SQL),
        ("silver_trips", "total_amount", SILVER_TRIPS_SQL),
        ("silver_trips_geo", "total_amount", SILVER_GEO_TRIPS_SQL),
        ("silver_gdp", "gdp_usd", SILVER_GDP_SQL),
        ("silver_fx", "exchange_rate_filled", SILVER_FX_SQL),
        ("dim_date", "NULL::DOUBLE", CALENDAR_SQL),
        ("fact_taxi_daily", "total_revenue", DAILY_FACT_SQL),
        ("fact_taxi_daily_enriched", "total_revenue", DAILY_FACT_SQL),
    ]
)
_INITIAL_CONTROL_TOTALS_SQL = _with_source_filters(
    _CONTROL_TOTALS_SQL,
    taxi_trips="QUALIFY file_month < max(file_month) OVER ()",
    taxi_trips_geo="QUALIFY file_month < max(file_month) OVER ()",
    gdp_responses="QUALIFY row_number() OVER (ORDER BY response_id) <= 9 * count(*) OVER () // 10",
    fx_downloads="QUALIFY row_number() OVER (ORDER BY download_id) <= 9 * count(*) OVER () // 10",
)

SCHEDULED_RUNS_SQL = f"""
SELECT 1 AS run_no, * FROM ({_INITIAL_CONTROL_TOTALS_SQL}) UNION ALL SELECT unnest([2, 3]), * FROM ({_CONTROL_TOTALS_SQL})
"""

ECONOMY_REPORT_SQL = f"""
WITH revenue AS (
    SELECT year(pickup_date) AS year, sum(total_amount) AS total_revenue FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
), rates AS (
    SELECT year(date) AS year, avg(exchange_rate) AS avg_rate FROM ({FX_HISTORY_SQL})
    WHERE base_currency = 'USD' AND target_currency = 'EUR' AND exchange_rate > 0 GROUP BY ALL
)
SELECT country_code, country_name, year::INTEGER AS year, gdp_usd, yoy_growth_pct, total_revenue, avg_rate,
       gdp_usd / avg_rate AS gdp_converted, total_revenue / avg_rate AS revenue_converted,
       total_revenue / nullif(gdp_usd, 0) * 1e6 AS revenue_per_million_gdp
FROM (SELECT country_code, country_name, unnest(range(2019, 2025)) AS year FROM ({ECONOMIES_SQL}))
LEFT JOIN ({SILVER_GDP_SQL}) USING (country_code, year) LEFT JOIN revenue USING (year) LEFT JOIN rates USING (year)
"""
