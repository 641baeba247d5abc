"""Non-materialized views of the cleaned data over the raw inputs, for reports that run without a lakehouse.

Each view has the data columns of its stored table, so a report can use either. Column pruning ensures that Spark
reads and computes only the columns the report uses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import bronze, gold, silver
from meterlake.plans.run import DEFAULT_AS_OF
from meterlake.sources.fx_csv import DOWNLOAD_ORDER, parse_fx_quotes
from meterlake.sources.gdp_json import RECORD_ORDER, parse_gdp_records
from meterlake.sources.raw import RawInputs

# Filters for the country where the trips take place, and for the pair that quotes the euro in its currency.
USA_FILTER = "country_code = 'USA'"
USD_EUR_FILTER = "base_currency = 'USD' AND target_currency = 'EUR'"


def trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ``silver_trips`` rows from the raw inputs."""
    return silver.clean_trips(RawInputs(spark, input_dir).trips)


def geo_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ``silver_trips_geo`` rows from the raw inputs."""
    return silver.clean_trips(RawInputs(spark, input_dir).geo_trips)


def daily_totals_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ``fact_taxi_daily`` counts and sums from the raw inputs."""
    return gold.compute_subtotals(trips(spark, input_dir))


def gdp_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ``silver_gdp`` rows from the raw inputs."""
    records = parse_gdp_records(RawInputs(spark, input_dir).gdp_responses).drop(
        "country_name"
    )
    return silver.with_gdp_growth(
        silver.get_latest_gdp_records(records).drop(*RECORD_ORDER)
    )


def daily_rates_view(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the ``silver_fx`` rows from the raw inputs."""
    rates = bronze.get_recent_rates(RawInputs(spark, input_dir).fx_downloads, as_of)
    return silver.build_daily_rates(rates.drop(*DOWNLOAD_ORDER))


def rate_history_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ``fx_history`` rows from the raw inputs."""
    return bronze.get_latest_quotes(
        parse_fx_quotes(RawInputs(spark, input_dir).fx_downloads)
    )
