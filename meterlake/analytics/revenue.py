"""Trip revenue reports: calendar rollups, payment mix, fare per mile and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from meterlake.analytics.measures import pickup_month, trip_count
from meterlake.functions.clock import floor_time
from meterlake.functions.labels import CARD_PAYMENT, METERED_TARIFF
from meterlake.functions.numbers import percent
from meterlake.operators.joins import join_as_of
from meterlake.operators.long_series import forward_fill_with_moving_average
from meterlake.plans import views
from meterlake.plans.calendar import generate_calendar, with_calendar
from meterlake.plans.run import DEFAULT_CALENDAR
from meterlake.plans.tables import FACT_GRAIN
from meterlake.sources.fx_csv import CURRENCY_PAIR
from meterlake.sources.schemas import PICKUP

_PAYMENT_COLUMNS = {
    1: "credit_card_trips",
    2: "cash_trips",
    3: "no_charge_trips",
    4: "dispute_trips",
    5: "unknown_trips",
    6: "voided_trips",
}


def roll_up_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up daily facts to month, quarter, year and grand total. Dates outside the calendar get null periods."""
    period_cols = ("year", "quarter", "month")
    daily_totals = fact.groupBy("pickup_date").agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("trip_count", "total_revenue", "total_distance_miles")
        )
    )
    rollup = (
        with_calendar(daily_totals, dim_date, *period_cols)
        .rollup(*period_cols)
        .agg(
            expr(
                "array('month', 'quarter', 'year', 'total')[bit_count(grouping_id())] AS grain"
            ),
            F.sum("trip_count").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_distance_miles").alias("total_distance_miles"),
            expr("sum(total_revenue) / sum(trip_count) AS avg_revenue_per_trip"),
            count("*").alias("active_days"),
        )
    )
    return rollup.select("grain", *(name for name in rollup.columns if name != "grain"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Pivot monthly trip counts by payment type and compute card tips as a percentage of card fares."""
    payment_type = col("payment_type")
    conditions = {name: payment_type == code for code, name in _PAYMENT_COLUMNS.items()}
    conditions["other_trips"] = payment_type.isNull() | ~payment_type.isin(
        list(_PAYMENT_COLUMNS)
    )
    card_tips, card_fares = (
        F.sum(when(payment_type == CARD_PAYMENT, col(name)))
        for name in ("total_tip_amount", "total_fare_amount")
    )
    return fact.groupBy(pickup_month()).agg(
        *(
            F.sum(when(condition, col("trip_count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum("trip_count").alias("total_trips"),
        percent(card_tips, card_fares).alias("card_tip_pct"),
    )


def compute_fare_per_mile_by_second(trips: DataFrame) -> DataFrame:
    """Compute the citywide metered fare per mile for each second with a pickup, with forward fill and a moving average.

    The series has no partition key, so it is processed in daily blocks of at most 86,400 rows.
    """
    metered_filter = f"FILTER (WHERE ratecodeid = {METERED_TARIFF} AND fare_amount > 0 AND trip_distance > 0)"
    fares_by_second = trips.groupBy(floor_time(PICKUP).alias("pickup_second")).agg(
        trip_count(),
        expr(
            f"sum(fare_amount) {metered_filter} / sum(trip_distance) {metered_filter} AS fare_per_mile"
        ),
    )
    return forward_fill_with_moving_average(
        fares_by_second,
        time="pickup_second",
        value="fare_per_mile",
        block=col("pickup_second").cast("date"),
        length=7,
        filled="fare_per_mile_filled",
        average="fare_per_mile_avg7",
    )


def convert_to_euros(fact: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Convert daily revenue to EUR at the latest rate as of each date. Dates before the first rate get null."""
    rates = rate_history.filter(
        f"{views.USD_EUR_FILTER} AND exchange_rate > 0"
    ).selectExpr(*CURRENCY_PAIR, "date AS rate_date", "exchange_rate")
    daily_totals = fact.select(*FACT_GRAIN, "trip_count", "total_revenue")
    totals_with_rates = join_as_of(
        daily_totals, "pickup_date", rates, CURRENCY_PAIR, "rate_date"
    )
    return totals_with_rates.withColumn(
        "total_revenue_eur", expr("total_revenue / exchange_rate")
    )


def convert_to_all_currencies(fact: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Compute monthly revenue in each currency quoted against EUR, using days with both its rate and a USD rate."""
    eur_rates = daily_rates.filter(
        "target_currency = 'EUR' AND exchange_rate_filled > 0"
    ).selectExpr(
        "base_currency AS currency_code",
        "date AS pickup_date",
        "exchange_rate_filled AS per_euro",
    )
    usd_eur_rates = eur_rates.filter("currency_code = 'USD'").selectExpr(
        "pickup_date", "per_euro AS dollars_per_euro"
    )
    daily_revenue = (
        fact.groupBy("pickup_date")
        .agg(F.sum("total_revenue").alias("revenue"))
        .join(usd_eur_rates, "pickup_date")
    )
    return (
        eur_rates.join(daily_revenue, "pickup_date")
        .groupBy("currency_code", pickup_month())
        .agg(
            count("*").alias("days_converted"),
            F.sum("revenue").alias("revenue_usd"),
            expr("sum(revenue * (per_euro / dollars_per_euro)) AS revenue_local"),
        )
    )


def revenue_calendar_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return trips and revenue by month, quarter and year, with a grand total."""
    return roll_up_calendar(
        views.daily_totals_view(spark, input_dir),
        generate_calendar(spark, *DEFAULT_CALENDAR),
    )


def payment_mix_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly trip counts by payment type and the card tip percentage."""
    return payment_mix(views.daily_totals_view(spark, input_dir))


def fare_long_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the citywide metered fare per mile at one-second granularity."""
    return compute_fare_per_mile_by_second(views.trips(spark, input_dir))


def daily_revenue_eur(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily revenue per payment type in EUR, at the exchange rate in effect on each date."""
    return convert_to_euros(
        views.daily_totals_view(spark, input_dir),
        views.rate_history_view(spark, input_dir),
    )


def monthly_revenue_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly revenue in each currency, converted at daily cross rates via EUR."""
    return convert_to_all_currencies(
        views.daily_totals_view(spark, input_dir),
        views.daily_rates_view(spark, input_dir),
    )
