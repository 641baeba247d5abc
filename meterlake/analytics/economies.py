"""GDP reports and comparisons of taxi revenue with GDP."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, try_divide, when, year

from meterlake.analytics.measures import total_revenue, trip_count
from meterlake.functions.numbers import growth_pct, percent
from meterlake.operators.frames import materialize
from meterlake.operators.ranking import rank_descending
from meterlake.operators.series import series_window, forward_fill, densify, lag_by_time
from meterlake.plans import views
from meterlake.plans.history import gdp_as_known_at, gdp_revision_history
from meterlake.plans.layouts import unify_layouts
from meterlake.plans.silver import with_gdp_growth
from meterlake.plans.tables import GDP_KEY
from meterlake.sources.raw import RawInputs

DEFAULT_AS_OF = datetime(2024, 7, 1)


def forward_fill_gdp(gdp: DataFrame) -> DataFrame:
    """Add missing years within each country's year range and forward-fill GDP.

    Growth is computed only between consecutive years that both have an observed value.
    """
    year_window = series_window(["country_code"], "year")
    gdp_usd = col("gdp_usd")
    return densify(
        gdp.select(*GDP_KEY, "gdp_usd"), ["country_code"], "year"
    ).withColumns(
        {
            "gdp_usd_filled": forward_fill(gdp_usd, year_window),
            "source_year": forward_fill(
                when(gdp_usd.isNotNull(), col("year")), year_window
            ),
            "strict_growth_pct": F.round(
                growth_pct(gdp_usd, lag(gdp_usd).over(year_window)), 2
            ),
        }
    )


def rank_economies(gdp: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Rank economies by GDP per year, with their share of the total and GDP in EUR at that year's average rate."""
    positive_gdp = materialize(gdp.filter("gdp_usd > 0").select(*GDP_KEY, "gdp_usd"))
    yearly_totals = positive_gdp.groupBy("year").agg(
        F.sum("gdp_usd").alias("year_total")
    )
    yearly_rates = (
        rate_history.filter(f"{views.USD_EUR_FILTER} AND exchange_rate > 0")
        .groupBy(year("date").alias("year"))
        .agg(avg("exchange_rate").alias("avg_rate"))
    )
    return (
        rank_descending(positive_gdp, ["year"], "gdp_usd", "gdp_rank")
        .join(yearly_totals.join(yearly_rates, "year", "left"), "year")
        .select(
            *positive_gdp.columns,
            col("gdp_rank").cast("int"),
            percent(col("gdp_usd"), col("year_total")).alias("share_pct"),
            "avg_rate",
            expr("gdp_usd / avg_rate AS gdp_eur"),
        )
    )


def get_gdp_as_of(versions: DataFrame, moment: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reconstruct the silver GDP table from its version history as of the wall-clock time ``moment``."""
    return with_gdp_growth(gdp_as_known_at(versions, moment))


def compare_revenue_to_gdp(
    trips: DataFrame, gdp: DataFrame, economy: str = "USA"
) -> DataFrame:
    """Compare yearly taxi revenue and its growth over the prior calendar year with an economy's GDP and GDP growth."""
    yearly_totals = trips.groupBy(year("pickup_date").alias("year")).agg(
        trip_count(), total_revenue()
    )
    prior_year_revenue = lag_by_time("total_revenue", series_window([], "year"), 1)
    country_gdp = gdp.filter(col("country_code") == economy)
    gdp_metrics = country_gdp.selectExpr(
        "year", "gdp_usd", "yoy_growth_pct AS gdp_growth_pct"
    )
    return (
        yearly_totals.withColumn(
            "revenue_growth_pct", growth_pct(col("total_revenue"), prior_year_revenue)
        )
        .join(gdp_metrics, "year", "left")
        .withColumn(
            "revenue_per_million_gdp", try_divide("total_revenue", "gdp_usd") * 1e6
        )
    )


def gdp_year_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a gap-free, forward-filled yearly GDP series per economy, with the source year of each value."""
    return forward_fill_gdp(views.gdp_view(spark, input_dir))


def gdp_eur_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly ranking of economies, with GDP in USD and EUR."""
    return rank_economies(
        views.gdp_view(spark, input_dir), views.rate_history_view(spark, input_dir)
    )


def gdp_point_in_time(
    spark: SparkSession, input_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a snapshot of the silver GDP table as of ``moment``, excluding later revisions."""
    return get_gdp_as_of(gdp_revision_history(spark, input_dir), moment)


def annual_revenue_vs_gdp(
    spark: SparkSession, input_dir: str, economy: str = "USA"
) -> DataFrame:
    """Compare yearly revenue across both trip schemas with the given economy's GDP."""
    inputs = RawInputs(spark, input_dir)
    return compare_revenue_to_gdp(
        unify_layouts(inputs.trips, inputs.geo_trips),
        views.gdp_view(spark, input_dir),
        economy,
    )
