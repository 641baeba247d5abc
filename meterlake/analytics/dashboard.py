"""Small CSV extracts for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from meterlake.analytics.revenue import payment_mix
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.plans import bronze, gold, silver, views
from meterlake.plans.calendar import with_calendar
from meterlake.plans.run import RunContext, run_steps_concurrently
from meterlake.plans.tables import (
    BRONZE_FX,
    BRONZE_GDP,
    DIM_DATE,
    FACT_ENRICHED,
    SILVER_FX,
    SILVER_GDP,
)
from meterlake.reporting import report
from meterlake.session import make_scratch_path
from meterlake.sources.lakehouse import Lakehouse


def build_extracts(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Return the dashboard extracts keyed by name. The first column of each is its sort key for export.

    Each extract has at most one row per day, month, year or payment type, regardless of source table size.
    """
    fact = lakehouse.read(FACT_ENRICHED)
    rates = (
        lakehouse.read(SILVER_FX)
        .filter(views.USD_EUR_FILTER)
        .select(*silver.SERIES_COLUMNS)
    )
    agg_exprs = [
        expr("sum(trip_count) AS trips"),
        expr("sum(total_passengers) AS passengers"),
        expr("round(sum(total_distance_miles), 2) AS miles"),
        expr("round(sum(total_revenue), 2) AS revenue_usd"),
    ]
    daily_totals = (
        fact.filter("date_id IS NOT NULL").groupBy("pickup_date").agg(*agg_exprs)
    )
    daily_revenue = (
        with_calendar(daily_totals, lakehouse.read(DIM_DATE), "day_name", "is_weekend")
        .join(
            rates.selectExpr("date AS pickup_date", "exchange_rate_filled AS rate"),
            "pickup_date",
            "left",
        )
        .withColumn(
            "revenue_eur", expr("IF(rate > 0, round(revenue_usd / rate, 2), NULL)")
        )
    )
    usa_gdp = lakehouse.read(SILVER_GDP).filter(views.USA_FILTER)
    return {
        "headline": fact.agg(
            *agg_exprs,
            expr("sum(IF(date_id IS NULL, trip_count, 0)) AS trips_outside_calendar"),
        ),
        "daily_revenue": daily_revenue,
        "payment_types": gold.aggregate_revenue_by_payment(fact),
        "payment_mix": payment_mix(fact),
        "dollars_per_euro": rates,
        "home_gdp": usa_gdp.select("year", "gdp_usd_billions", "yoy_growth_pct"),
    }


def export_dashboard(lakehouse: Lakehouse, folder: str) -> DataFrame:
    """Write each extract as a single CSV file in ``<folder>/<name>`` and return a manifest of the export.

    Existing exports are never overwritten, so a dashboard cannot read a partially replaced export.
    """
    manifest = []
    for name, df in build_extracts(lakehouse).items():
        observation = Observation()
        sorted_df = df.repartition(1).sortWithinPartitions(df.columns[0])
        sorted_df.observe(observation, count("*").alias("rows")).write.csv(
            f"{folder}/{name}", header=True, escape='"'
        )
        manifest.append((name, ",".join(df.columns), observation.get["rows"]))
    report(f"Dashboard files written to {folder}")
    return create_arrow_dataframe(
        lakehouse.spark,
        manifest,
        "extract_name string, column_names string, row_count bigint",
    )


def dashboard_extracts(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the dashboard's source tables, export the extracts and return the manifest."""
    run = RunContext.open(spark, input_dir)
    run_steps_concurrently(
        run,
        {
            BRONZE_GDP: bronze.load_gdp,
            BRONZE_FX: bronze.load_fx,
            FACT_ENRICHED: gold.build_from_files,
        },
    )
    run_steps_concurrently(
        run, {SILVER_GDP: silver.build_gdp, SILVER_FX: silver.build_fx}
    )
    return export_dashboard(run.lake, folder or make_scratch_path(spark, "dashboard"))
