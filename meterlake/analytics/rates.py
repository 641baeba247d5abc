"""Exchange rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    ln,
    max_by,
    min_by,
    stddev_samp,
)

from meterlake.functions.clock import month_start
from meterlake.operators.ranking import get_top_n_per_group
from meterlake.operators.series import series_window, smooth_exponentially
from meterlake.plans import views
from meterlake.plans.silver import SERIES_COLUMNS
from meterlake.plans.tables import RATE_KEY
from meterlake.sources.fx_csv import CURRENCY_PAIR


def get_latest_days(series: DataFrame, days: int = 10) -> DataFrame:
    """Return the latest ``days`` daily rates per currency pair, with ``recency`` 1 for the most recent."""
    return get_top_n_per_group(
        series.select(*SERIES_COLUMNS), CURRENCY_PAIR, [desc("date")], days, "recency"
    )


def compute_monthly_rate_stats(history: DataFrame) -> DataFrame:
    """Compute the open, close, low, high and mean rate and the volatility per currency pair and month.

    Volatility is the sample standard deviation of log returns between consecutive observations.
    """
    rate = col("exchange_rate")
    log_returns = _filter_positive_rates(history).withColumn(
        "log_return", ln(rate / lag(rate).over(series_window(CURRENCY_PAIR, "date")))
    )
    return log_returns.groupBy(
        *CURRENCY_PAIR, month_start("date").alias("rate_month")
    ).agg(
        count("*").alias("observations"),
        min_by(rate, "date").alias("open_rate"),
        max_by(rate, "date").alias("close_rate"),
        F.min(rate).alias("low_rate"),
        F.max(rate).alias("high_rate"),
        avg(rate).alias("avg_rate"),
        stddev_samp("log_return").alias("volatility"),
    )


def compute_smoothed_rates(history: DataFrame, weight: float = 0.25) -> DataFrame:
    """Apply exponential smoothing per currency pair, using the previous smoothed rate as a one-step-ahead forecast."""
    smoothed = smooth_exponentially(
        _filter_positive_rates(history),
        CURRENCY_PAIR,
        "date",
        "exchange_rate",
        weight,
        "smoothed_rate",
    )
    return smoothed.withColumn(
        "forecast_rate", lag("smoothed_rate").over(series_window(CURRENCY_PAIR, "date"))
    )


def fx_latest_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest ten days of each currency pair's forward-filled and smoothed series."""
    return get_latest_days(views.daily_rates_view(spark, input_dir))


def fx_monthly_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly statistics over each currency pair's full rate history."""
    return compute_monthly_rate_stats(views.rate_history_view(spark, input_dir))


def fx_exponential_smoothing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each currency pair's full rate history with exponential smoothing applied."""
    return compute_smoothed_rates(views.rate_history_view(spark, input_dir))


def _filter_positive_rates(history: DataFrame) -> DataFrame:
    return history.filter("exchange_rate > 0").select(*RATE_KEY, "exchange_rate")
