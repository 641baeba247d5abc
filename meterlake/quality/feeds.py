"""Data quality checks for the FX and GDP feeds: failed fetches, malformed lines and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from meterlake.functions.clock import month_start
from meterlake.functions.numbers import growth_pct
from meterlake.operators.dedup import get_latest_per_key, build_scd2_versions
from meterlake.operators.series import series_window, find_null_runs
from meterlake.plans import views
from meterlake.plans.silver import get_latest_growth, summarize_rate_gaps
from meterlake.plans.tables import RATE_KEY
from meterlake.sources.fx_csv import (
    LINE_ORDER,
    CURRENCY_PAIR,
    parse_fx_quotes,
    parse_line_date,
    parse_line_rate,
    with_lines,
)
from meterlake.sources.gdp_json import parse_gdp_pages
from meterlake.sources.raw import RawInputs

LONG_WEEKEND_DAYS = 3


def audit_requests(responses: DataFrame) -> DataFrame:
    """Compare expected and received page and record counts for each GDP request.

    A response is usable if it has pagination metadata and a record array. Duplicate pages are resolved
    by keeping the response with the highest ID.
    """
    is_usable = "page IS NOT NULL AND pages IS NOT NULL AND total IS NOT NULL AND records IS NOT NULL"
    # Each request's unusable responses are grouped under a null page key.
    page_stats = (
        parse_gdp_pages(responses)
        .selectExpr(
            "request_id",
            "response_id",
            f"IF({is_usable}, struct(page, pages, total, records), NULL) AS answer",
        )
        .groupBy("request_id", "answer.page")
        .agg(
            count("*").alias("responses"),
            F.max("answer.pages").alias("pages"),
            F.max("answer.total").alias("total"),
            max_by("answer.records", "response_id").alias("records"),
        )
    )
    request_stats = page_stats.groupBy("request_id").agg(
        F.sum("responses").alias("responses"),
        expr("sum(IF(page IS NULL, 0, responses))").alias("usable_responses"),
        F.max("pages").alias("pages_expected"),
        count("page").alias("pages_received"),
        F.max("total").alias("records_expected"),
        zeroifnull(F.sum("records")).alias("records_received"),
    )
    is_complete = expr(
        "pages_received = pages_expected AND records_received = records_expected"
    )
    status = (
        when(col("usable_responses") == 0, "failed")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    return request_stats.withColumn("status", status)


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Return each FX download's parse status and counts of invalid dates, null rates and duplicate dates.

    Each download is a single row holding all its lines, so array functions count them without an explode and groupBy.
    """
    parsed_lines = transform(
        "lines",
        lambda line: struct(
            parse_line_date(line).alias("date"), parse_line_rate(line).alias("rate")
        ),
    )
    valid_date_lines = coalesce(
        F.filter(parsed_lines, lambda line: line["date"].isNotNull()), array()
    )
    return (
        with_lines(downloads)
        .select(
            "download_id",
            array_size("lines").alias("lines"),
            valid_date_lines.alias("dated"),
        )
        .selectExpr(
            "download_id",
            "CASE WHEN lines IS NULL THEN 'unreadable' WHEN lines = 0 THEN 'empty' ELSE 'ok' END AS status",
            "bigint(zeroifnull(lines)) AS data_lines",
            "bigint(zeroifnull(lines) - size(dated)) AS bad_dates",
            "bigint(size(dated) - size(array_compact(dated.rate))) AS null_rates",
            "bigint(size(dated) - size(array_distinct(dated.date))) AS repeated_dates",
            "array_min(dated.date) AS first_date",
            "array_max(dated.date) AS last_date",
        )
    )


def find_stale_periods(
    series: DataFrame, tolerated_days: int = LONG_WEEKEND_DAYS
) -> DataFrame:
    """Find rate gaps longer than ``tolerated_days`` per currency pair, with the rates before and after each gap."""
    gaps = find_null_runs(series, CURRENCY_PAIR, "date", "exchange_rate").filter(
        col("gap_days") > tolerated_days
    )
    return gaps.withColumnsRenamed(
        {"value_before": "carried_rate", "value_after": "next_rate"}
    )


def find_rate_revisions(quotes: DataFrame) -> DataFrame:
    """Find fetches that changed, withdrew or backfilled the rate for a previously fetched date."""
    fetched_at_col, *tiebreaker_cols = LINE_ORDER
    latest_per_fetch = get_latest_per_key(
        quotes, [*RATE_KEY, fetched_at_col], tiebreaker_cols
    )
    rate = col("exchange_rate")
    return (
        build_scd2_versions(latest_per_fetch, RATE_KEY, fetched_at_col, "exchange_rate")
        .withColumn(
            "previous_rate", lag(rate).over(series_window(RATE_KEY, "valid_from"))
        )
        .filter("version_no > 1")
        .selectExpr(
            *RATE_KEY, "valid_from AS revised_at", "previous_rate", "exchange_rate"
        )
        .withColumn("change_pct", growth_pct(rate, col("previous_rate")))
    )


def compute_cross_rate_deviations(
    history: DataFrame, tolerated_pct: float = 1.0
) -> DataFrame:
    """Summarize deviations of direct USD rates from EUR-implied cross rates, per currency and month."""
    rates = history.filter("exchange_rate > 0 AND target_currency IN ('EUR', 'USD')")
    usd_eur_rates = rates.filter(views.USD_EUR_FILTER).selectExpr(
        "date", "exchange_rate AS dollars_per_euro"
    )
    pivoted_rates = rates.groupBy(
        col("base_currency").alias("currency_code"), "date"
    ).agg(
        expr("max(exchange_rate) FILTER (WHERE target_currency = 'EUR') AS per_euro"),
        expr("max(exchange_rate) FILTER (WHERE target_currency = 'USD') AS per_dollar"),
    )
    deviation_pct = F.abs(
        growth_pct(col("per_dollar"), expr("per_euro / dollars_per_euro"))
    )
    return (
        pivoted_rates.dropna()
        .join(usd_eur_rates, "date")
        .groupBy("currency_code", month_start("date").alias("rate_month"))
        .agg(
            count("*").alias("days_compared"),
            count_if(deviation_pct > tolerated_pct).alias("days_off"),
            F.max(deviation_pct).alias("worst_deviation_pct"),
        )
    )


def gdp_response_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit GDP requests to identify failed or incomplete ones that need a retry."""
    return audit_requests(RawInputs(spark, input_dir).gdp_responses)


def gdp_latest_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each economy's latest three growth rates as a sanity check on silver GDP."""
    return get_latest_growth(views.gdp_view(spark, input_dir))


def fx_download_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the parse status and dropped line counts for each FX download."""
    return audit_downloads(RawInputs(spark, input_dir).fx_downloads)


def fx_gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the date range and number of forward-filled days for each currency pair."""
    return summarize_rate_gaps(views.daily_rates_view(spark, input_dir))


def fx_stale_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find periods where a rate was forward-filled for longer than a long weekend."""
    return find_stale_periods(views.daily_rates_view(spark, input_dir))


def fx_rate_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List revisions to published rates, which explain changes in converted revenue."""
    return find_rate_revisions(
        parse_fx_quotes(RawInputs(spark, input_dir).fx_downloads)
    )


def fx_cross_rate_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check EUR-implied cross rates against direct USD rates, where available."""
    return compute_cross_rate_deviations(views.rate_history_view(spark, input_dir))
