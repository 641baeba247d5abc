"""Gold fact tables for GDP and exchange rates, and a report comparing them with taxi revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, lit, sequence

from meterlake.operators.frames import union_all
from meterlake.plans import bronze, dimensions, gold, history, silver, tables
from meterlake.plans.calendar import build_dim_date
from meterlake.plans.run import RunContext, run_steps_concurrently
from meterlake.reporting import report_rows
from meterlake.sources.fx_csv import DOWNLOAD_ORDER, CURRENCY_PAIR

DEFAULT_ECONOMIES = ("USA",)
DEFAULT_YEAR_RANGE = (2019, 2024)
USD_EUR_PAIR = ("USD", "EUR")


def build_gdp_fact(run: RunContext) -> int:
    """Rebuild ``fact_gdp_yearly`` from the silver GDP table, adding each economy's surrogate key."""
    country_keys = run.lake.read(tables.DIM_GDP_COUNTRY).select(
        "country_code", "country_key"
    )
    gdp_fact = (
        run.lake.read(tables.SILVER_GDP)
        .drop(*tables.AUDIT_COLUMNS)
        .join(country_keys, "country_code")
    )
    return run.publish(tables.FACT_GDP, run.stamp(gdp_fact, tables.AGGREGATED_AT))


def build_rate_fact(run: RunContext) -> int:
    """Rebuild ``fact_fx_daily`` from the FX history table, adding both currency keys and a nullable date key."""
    rates = run.lake.read(tables.FX_HISTORY).select(
        *tables.RATE_KEY, "exchange_rate", *DOWNLOAD_ORDER
    )
    currency_keys = run.lake.read(tables.DIM_CURRENCY).select(
        "currency_code", "currency_key"
    )
    # Nearly all rates share one target currency, so look up keys per pair rather than per rate to avoid join skew.
    pairs = rates.select(*CURRENCY_PAIR).distinct()
    for currency_col in CURRENCY_PAIR:
        pairs = pairs.join(
            currency_keys.toDF(currency_col, f"{currency_col}_key"), currency_col
        )
    date_keys = run.lake.read(tables.DIM_DATE).selectExpr(
        "calendar_date AS date", "date_id"
    )
    rate_fact = rates.join(pairs, list(CURRENCY_PAIR)).join(date_keys, "date", "left")
    return run.publish(tables.FACT_FX, run.stamp(rate_fact, tables.AGGREGATED_AT))


def build_economy_report(
    dim_gdp_country: DataFrame,
    dim_currency: DataFrame,
    gdp_fact: DataFrame,
    rate_fact: DataFrame,
    trip_fact: DataFrame,
    economies: Sequence[str] | None = DEFAULT_ECONOMIES,
    years: tuple[int, int] = DEFAULT_YEAR_RANGE,
    pair: tuple[str, str] = USD_EUR_PAIR,
) -> DataFrame:
    """Return GDP and taxi revenue by economy (all if None) and year, plus both divided by the pair's average rate."""
    for currency_col, code in zip(CURRENCY_PAIR, pair, strict=True):
        currency = dim_currency.filter(col("currency_code") == code).selectExpr(
            f"currency_key AS {currency_col}_key"
        )
        rate_fact = rate_fact.join(currency, f"{currency_col}_key", "left_semi")
    rates = rate_fact.filter("exchange_rate > 0").selectExpr(
        "year(date) AS year", "exchange_rate"
    )
    revenue = trip_fact.selectExpr("year(pickup_date) AS year", "total_revenue")
    yearly_metrics = (
        union_all([rates, revenue])
        .groupBy("year")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            avg("exchange_rate").alias("avg_rate"),
        )
    )
    return (
        _filter_economies(dim_gdp_country, economies)
        .withColumn("year", explode(sequence(*map(lit, years), lit(1))))
        .join(
            gdp_fact.select("country_key", "year", "gdp_usd", "yoy_growth_pct"),
            ["country_key", "year"],
            "left",
        )
        .join(yearly_metrics, "year", "left")
        .selectExpr(
            *(
                "country_code",
                "country_name",
                "year",
                "gdp_usd",
                "yoy_growth_pct",
                "total_revenue",
                "avg_rate",
            ),
            "try_divide(gdp_usd, avg_rate) AS gdp_converted",
            "try_divide(total_revenue, avg_rate) AS revenue_converted",
            "try_divide(total_revenue, gdp_usd) * 1e6 AS revenue_per_million_gdp",
        )
    )


REPORT_TABLES = (
    tables.DIM_GDP_COUNTRY,
    tables.DIM_CURRENCY,
    tables.FACT_GDP,
    tables.FACT_FX,
    tables.FACT_DAILY,
)
# Each stage depends only on the raw inputs and on tables built in earlier stages.
_STAGES = (
    {
        tables.SILVER_TRIPS: silver.build_trips_from_files,
        tables.BRONZE_GDP: bronze.load_gdp,
        tables.FX_HISTORY: history.build_fx_history,
        tables.DIM_DATE: build_dim_date,
    },
    {
        tables.SILVER_GDP: silver.build_gdp,
        tables.DIM_GDP_COUNTRY: dimensions.build_dim_gdp_country,
        tables.DIM_CURRENCY: dimensions.build_dim_currency,
        tables.FACT_DAILY: gold.build_fact,
    },
    {tables.FACT_GDP: build_gdp_fact, tables.FACT_FX: build_rate_fact},
)


def run_economy_mart(
    run: RunContext,
    economies: Sequence[str] | None = DEFAULT_ECONOMIES,
    years: tuple[int, int] = DEFAULT_YEAR_RANGE,
    pair: tuple[str, str] = USD_EUR_PAIR,
) -> DataFrame:
    """Rebuild the three fact tables and their dimensions, and return the result of :func:`build_economy_report`."""
    for stage in _STAGES:
        run_steps_concurrently(run, stage)
    selected_gdp = _filter_economies(run.lake.read(tables.FACT_GDP), economies).drop(
        tables.AGGREGATED_AT
    )
    report_rows(
        "GDP of the chosen economies",
        lambda: selected_gdp.orderBy("country_code", desc("year")),
    )
    return build_economy_report(
        *map(run.lake.read, REPORT_TABLES), economies, years, pair
    )


def economy_mart_run(
    spark: SparkSession,
    input_dir: str,
    economies: Sequence[str] | None = None,
    years: tuple[int, int] = DEFAULT_YEAR_RANGE,
    pair: tuple[str, str] = USD_EUR_PAIR,
) -> DataFrame:
    """Build the GDP and FX fact tables, and compare taxi revenue with GDP for the given economies (all by default)."""
    return run_economy_mart(RunContext.open(spark, input_dir), economies, years, pair)


def _filter_economies(rows: DataFrame, economies: Sequence[str] | None) -> DataFrame:
    return (
        rows
        if economies is None
        else rows.filter(col("country_code").isin(list(economies)))
    )
