"""Silver layer: validated and enriched trips, deduplicated yearly GDP, and gap-filled daily FX rates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hour, lag, lit

from meterlake.functions.clock import minutes_between
from meterlake.functions.labels import SILVER_PAYMENT_LABELS, duration_band
from meterlake.functions.numbers import growth_pct
from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.frames import (
    nan_to_null,
    count_rows_by_table,
    repartition_by_keys,
)
from meterlake.operators.ranking import get_top_n_per_group
from meterlake.operators.series import (
    series_window,
    forward_fill,
    densify,
    summarize_gaps,
    moving_average,
)
from meterlake.operators.validation import filter_valid, with_rejection_rate
from meterlake.plans import bronze
from meterlake.plans.run import DEFAULT_AS_OF, RunContext, run_steps_concurrently
from meterlake.plans.tables import (
    AUDIT_COLUMNS,
    BRONZE_FX,
    BRONZE_GDP,
    BRONZE_TRIPS,
    CHECK_FX_GAPS,
    CHECK_GDP_GROWTH,
    CLEANED_AT,
    GDP_KEY,
    INGESTED_AT,
    SILVER_FX,
    SILVER_GDP,
    SILVER_TRIPS,
    SILVER_TRIPS_GEO,
)
from meterlake.plans.trip_rules import detect_layout
from meterlake.reporting import report_rows
from meterlake.sources.fx_csv import CURRENCY_PAIR
from meterlake.sources.gdp_json import RECORD_ORDER
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.schemas import (
    CHARGE_COLUMNS,
    COORDINATE_COLUMNS,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
)

# Output columns of the two trip tables and the rate series.
_BASE_TRIP_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
)
_PAYMENT_COLUMNS = ("payment_type", "payment_type_desc")
_TRIP_SUMMARY_COLUMNS = ("total_amount", "trip_duration_minutes", "trip_type")
TRIP_COLUMNS = (
    *_BASE_TRIP_COLUMNS,
    "ratecodeid",
    "store_and_fwd_flag",
    *ROUTE_COLUMNS,
    *_PAYMENT_COLUMNS,
    *CHARGE_COLUMNS,
    *_TRIP_SUMMARY_COLUMNS,
)
GEO_TRIP_COLUMNS = (
    *_BASE_TRIP_COLUMNS,
    *COORDINATE_COLUMNS,
    *_PAYMENT_COLUMNS,
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    *_TRIP_SUMMARY_COLUMNS,
)
RATE_COLUMNS = ("exchange_rate", "exchange_rate_filled", "exchange_rate_7d_avg")
SERIES_COLUMNS = ("date", *RATE_COLUMNS, *CURRENCY_PAIR)

# A gap-filling task buffers its rates in two sorts at once: one before and one after adding the missing days.
RATES_PER_TASK = 250_000


def clean_trips(trips: DataFrame) -> DataFrame:
    """Filter trips by their layout's validation rules, and add pickup date and hour, duration and labels.

    Works on raw, bronze and streaming DataFrames, and requires no shuffle.
    """
    valid_trips = nan_to_null(filter_valid(trips, detect_layout(trips).rules))
    return valid_trips.withColumns(
        {
            "pickup_date": col(PICKUP).cast("date"),
            "pickup_hour": hour(PICKUP),
            "payment_type_desc": SILVER_PAYMENT_LABELS.of("payment_type"),
            "trip_duration_minutes": minutes_between(PICKUP, DROPOFF),
        }
    ).withColumn("trip_type", duration_band("trip_duration_minutes"))


def filter_identified_records(records: DataFrame) -> DataFrame:
    """Return the GDP records that have a year and a non-empty country code."""
    return records.filter("year IS NOT NULL AND country_code != ''")


def get_latest_gdp_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each country and year, even if its value is null."""
    return get_latest_per_key(filter_identified_records(records), GDP_KEY, RECORD_ORDER)


def with_gdp_growth(records: DataFrame) -> DataFrame:
    """Add GDP in billions and growth over the country's previous record, which may be more than a year earlier."""
    gdp_usd = col("gdp_usd")
    return records.withColumns(
        {
            "gdp_usd_billions": F.round(gdp_usd / 1e9, 2),
            "yoy_growth_pct": F.round(
                growth_pct(
                    gdp_usd, lag(gdp_usd).over(series_window(["country_code"], "year"))
                ),
                2,
            ),
        }
    )


def build_daily_rates(rates: DataFrame) -> DataFrame:
    """Densify each pair's date range to one row per day, with the forward-filled rate and its 7-day moving average.

    Extra columns are preserved, and are null on the added days.
    """
    window = series_window(CURRENCY_PAIR, "date")
    lineage_columns = [name for name in rates.columns if name not in SERIES_COLUMNS]
    return (
        densify(rates, CURRENCY_PAIR, "date")
        .withColumn("exchange_rate_filled", forward_fill("exchange_rate", window))
        .withColumn(
            "exchange_rate_7d_avg",
            F.round(moving_average("exchange_rate_filled", window, 7), 4),
        )
        .select(*SERIES_COLUMNS, *lineage_columns)
    )


def get_latest_growth(gdp: DataFrame, years: int = 3) -> DataFrame:
    """Return each country's most recent years with non-null GDP growth."""
    growth = gdp.filter("yoy_growth_pct IS NOT NULL").select(
        *GDP_KEY, "gdp_usd_billions", "yoy_growth_pct"
    )
    return get_top_n_per_group(
        growth, ["country_code"], [desc("year")], years, "recency"
    ).drop("recency")


def summarize_rate_gaps(series: DataFrame) -> DataFrame:
    """Return each currency pair's date range and the number of days without a quoted rate."""
    return summarize_gaps(series, CURRENCY_PAIR, "date", "exchange_rate")


def to_silver_trips(run: RunContext, bronze_trips: DataFrame) -> DataFrame:
    """Transform bronze trips into ``silver_trips`` rows."""
    return run.stamp(clean_trips(bronze_trips), CLEANED_AT).select(
        *TRIP_COLUMNS, INGESTED_AT, CLEANED_AT, "file_month"
    )


def to_silver_geo_trips(run: RunContext, trips: DataFrame) -> DataFrame:
    """Transform raw trips into ``silver_trips_geo`` rows."""
    cleaned = clean_trips(trips).select(*GEO_TRIP_COLUMNS, "file_month")
    return run.stamp(run.stamp(cleaned, INGESTED_AT), CLEANED_AT)


def build_trips(run: RunContext) -> int:
    """Overwrite ``silver_trips`` with the valid trips from the bronze table."""
    return run.publish(SILVER_TRIPS, to_silver_trips(run, run.lake.read(BRONZE_TRIPS)))


def build_trips_from_files(run: RunContext) -> int:
    """Build ``silver_trips`` directly from the raw files, for runs that do not need the bronze table."""
    return run.publish(
        SILVER_TRIPS, to_silver_trips(run, run.stamp(run.inputs.trips, INGESTED_AT))
    )


def build_geo_trips(run: RunContext) -> int:
    """Build ``silver_trips_geo`` from the coordinate-layout files. They are static, so they have no bronze table."""
    trips = run.inputs.geo_trips
    report_rows(
        f"{SILVER_TRIPS_GEO.name}: before cleaning",
        lambda: trips.selectExpr("count(*) AS rows_read"),
    )
    return run.publish(SILVER_TRIPS_GEO, to_silver_geo_trips(run, trips))


def build_gdp(run: RunContext) -> int:
    """Overwrite ``silver_gdp`` with the latest bronze records, sorted by country code and year."""
    latest_records = get_latest_gdp_records(
        run.lake.read(BRONZE_GDP).drop("country_name")
    )
    # Range-partition by country code so the growth window and the output sort share a single shuffle.
    sorted_gdp = with_gdp_growth(
        latest_records.repartitionByRange("country_code")
    ).sortWithinPartitions(*GDP_KEY)
    silver_gdp = sorted_gdp.select(
        *GDP_KEY, "gdp_usd", "gdp_usd_billions", "yoy_growth_pct", INGESTED_AT
    )
    return run.publish(SILVER_GDP, run.stamp(silver_gdp, CLEANED_AT))


def build_fx(run: RunContext) -> int:
    """Overwrite ``silver_fx`` with the daily series built from the bronze rates."""
    rates = repartition_by_keys(run.lake.read(BRONZE_FX), CURRENCY_PAIR, RATES_PER_TASK)
    return run.publish(SILVER_FX, run.stamp(build_daily_rates(rates), CLEANED_AT))


STEPS = {
    SILVER_TRIPS: build_trips,
    SILVER_TRIPS_GEO: build_geo_trips,
    SILVER_GDP: build_gdp,
    SILVER_FX: build_fx,
}


def compute_stored_rejection_rate(
    lake: Lakehouse, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute the rejection rate between the stored bronze and silver trip tables.

    Pass ``row_counts``, keyed by table name, to avoid recounting tables that were just written or counted.
    """
    raw_count, valid_count = (
        (
            lit(row_counts[table.name]).cast("bigint")
            if row_counts
            else lake.read(table).agg(count("*")).scalar()
        )
        for table in (BRONZE_TRIPS, SILVER_TRIPS)
    )
    return with_rejection_rate(
        lake.spark.range(1).select(
            raw_count.alias("raw_count"), valid_count.alias("valid_count")
        )
    )


def report_quality(
    lake: Lakehouse, row_counts: Mapping[str, int] | None = None
) -> None:
    """Log the trip rejection rate, the latest GDP growth, and the currency pairs with the most forward-filled days.

    The last two cover every country and pair, so the full results are written to tables and only previews are logged.
    """
    report_rows(
        "Trips removed by validation",
        lambda: compute_stored_rejection_rate(lake, row_counts),
    )
    lake.replace(CHECK_GDP_GROWTH, get_latest_growth(lake.read(SILVER_GDP)))
    lake.replace(CHECK_FX_GAPS, summarize_rate_gaps(lake.read(SILVER_FX)))
    growth = lake.read(CHECK_GDP_GROWTH).orderBy("country_code", desc("year"))
    gaps = lake.read(CHECK_FX_GAPS).orderBy(desc("missing_original"), *CURRENCY_PAIR)
    report_rows(f"Latest GDP growth, stored in {CHECK_GDP_GROWTH.name}", lambda: growth)
    report_rows(f"Days without a rate, stored in {CHECK_FX_GAPS.name}", lambda: gaps)


def report_previews(lake: Lakehouse) -> None:
    """Log a sample of cleaned trips with their derived columns, and the latest GDP records and rates."""
    trips = lake.read(SILVER_TRIPS).select(*TRIP_COLUMNS).limit(5)
    gdp = (
        lake.read(SILVER_GDP)
        .drop(*AUDIT_COLUMNS)
        .orderBy(desc("year"), "country_code")
        .limit(10)
    )
    rates = (
        lake.read(SILVER_FX)
        .select(*SERIES_COLUMNS)
        .orderBy(desc("date"), *CURRENCY_PAIR)
        .limit(10)
    )
    report_rows(f"{SILVER_TRIPS.name}: up to five trips", lambda: trips)
    report_rows(f"{SILVER_GDP.name}: up to ten of the latest figures", lambda: gdp)
    report_rows(f"{SILVER_FX.name}: up to ten of the latest days", lambda: rates)


def run_silver(run: RunContext) -> DataFrame:
    """Build all four silver tables, run the quality checks, and return input and output row counts.

    The bronze tables must already exist.
    """
    run_steps_concurrently(run, STEPS)
    report_previews(run.lake)
    report_quality(run.lake)
    sources = {
        SILVER_TRIPS.name: run.lake.read(BRONZE_TRIPS),
        SILVER_TRIPS_GEO.name: run.inputs.geo_trips,
        SILVER_GDP.name: run.lake.read(BRONZE_GDP),
        SILVER_FX.name: run.lake.read(BRONZE_FX),
    }
    output_counts = count_rows_by_table(
        {table.name: run.lake.read(table) for table in STEPS}
    )
    return count_rows_by_table(sources, "rows_read").join(output_counts, "table_name")


def silver_trips_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load, validate and enrich the trips, and return the stored silver rows."""
    run = RunContext.open(spark, input_dir)
    bronze.load_trips(run)
    build_trips(run)
    return run.lake.read(SILVER_TRIPS).select(*TRIP_COLUMNS)


def silver_trips_geo_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and enrich the coordinate-layout trips, and return the stored silver rows."""
    run = RunContext.open(spark, input_dir)
    build_geo_trips(run)
    return run.lake.read(SILVER_TRIPS_GEO).select(*GEO_TRIP_COLUMNS)


def silver_gdp_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the GDP records, and return the stored GDP and growth for each country and year."""
    run = RunContext.open(spark, input_dir)
    bronze.load_gdp(run)
    build_gdp(run)
    return run.lake.read(SILVER_GDP).drop(*AUDIT_COLUMNS)


def silver_fx_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the rates, and return the stored gap-filled series for each currency pair."""
    run = RunContext.open(spark, input_dir)
    bronze.load_fx(run)
    build_fx(run)
    return run.lake.read(SILVER_FX).select(*SERIES_COLUMNS)


def silver_layer_run(
    spark: SparkSession,
    input_dir: str,
    namespace: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the bronze and silver layers, and return the silver layer's input and output row counts."""
    run = RunContext.open(spark, input_dir, namespace, as_of=as_of)
    run_steps_concurrently(run, bronze.STEPS)
    return run_silver(run)
