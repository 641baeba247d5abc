"""The zone, currency and economy dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    max_by,
    when,
)

from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.surrogate_keys import with_surrogate_key
from meterlake.plans.run import RunContext
from meterlake.plans.silver import get_latest_gdp_records
from meterlake.plans.tables import DIM_CURRENCY, DIM_GDP_COUNTRY, DIM_ZONE
from meterlake.sources.fx_csv import CURRENCY_PAIR, parse_fx_quotes
from meterlake.sources.gdp_json import RECORD_ORDER, parse_gdp_records


def currencies(quotes: DataFrame) -> DataFrame:
    """Return one row per currency on either side of a quoted pair, with its pair count and quote date range."""
    pairs = quotes.groupBy(*CURRENCY_PAIR).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    currency_stats = (
        pairs.withColumn(
            "currency_code", explode(array_distinct(array(*CURRENCY_PAIR)))
        )
        .groupBy("currency_code")
        .agg(
            count("*").alias("pair_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return with_surrogate_key(currency_stats, "currency_code", "currency_key")


def economies(gdp_records: DataFrame) -> DataFrame:
    """Return one row per economy with its latest name, the range of years with non-null GDP, and its latest GDP."""
    year_with_gdp = when(col("gdp_usd").isNotNull(), col("year"))
    measures = {
        "first_year": F.min(year_with_gdp),
        "last_year": F.max(year_with_gdp),
        "latest_gdp_usd": max_by("gdp_usd", year_with_gdp),
    }
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    latest = get_latest_per_key(
        get_latest_gdp_records(gdp_records), ["country_code"], RECORD_ORDER, *agg_exprs
    )
    return with_surrogate_key(
        latest.select("country_code", "country_name", *measures),
        "country_code",
        "country_key",
    )


def build_dim_zone(run: RunContext) -> int:
    """Rebuild the zone dimension, which provides zone names and boroughs for reports."""
    return run.publish(DIM_ZONE, run.inputs.zones)


def build_dim_currency(run: RunContext) -> int:
    """Rebuild the currency dimension from all FX downloads, not just the trailing year."""
    return run.publish(
        DIM_CURRENCY, currencies(parse_fx_quotes(run.inputs.fx_downloads))
    )


def build_dim_gdp_country(run: RunContext) -> int:
    """Rebuild the economy dimension."""
    return run.publish(
        DIM_GDP_COUNTRY, economies(parse_gdp_records(run.inputs.gdp_responses))
    )


def dim_currency_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and return the currency dimension from all FX downloads."""
    run = RunContext.open(spark, input_dir)
    build_dim_currency(run)
    return run.lake.read(DIM_CURRENCY)


def dim_gdp_country_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and return the economy dimension from all GDP records."""
    run = RunContext.open(spark, input_dir)
    build_dim_gdp_country(run)
    return run.lake.read(DIM_GDP_COUNTRY)
