"""Incremental updates to the FX rate tables. Only partitions with changed or expired rows are rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from meterlake.functions.clock import timestamp_ntz_literal
from meterlake.operators.dedup import get_latest_per_key
from meterlake.operators.frames import (
    Workspace,
    create_arrow_dataframe,
    materialize,
    union_all,
)
from meterlake.plans.bronze import (
    TRAILING_YEAR,
    get_recent_quotes,
    get_recent_rates,
    get_latest_quotes,
)
from meterlake.plans.run import RunContext
from meterlake.plans.silver import RATE_COLUMNS, SERIES_COLUMNS, build_daily_rates
from meterlake.plans.tables import (
    BRONZE_FX,
    CLEANED_AT,
    FX_HISTORY,
    INGESTED_AT,
    RATE_KEY,
    SILVER_FX,
)
from meterlake.reporting import report_rows
from meterlake.sources.fx_csv import (
    DOWNLOAD_ORDER,
    LINE_ORDER,
    CURRENCY_PAIR,
    parse_fx_quotes,
)
from meterlake.sources.lakehouse import Lakehouse, Table, upsert_rows


def upsert_rates(lake: Lakehouse, quotes: DataFrame) -> None:
    """Upsert quotes into ``fx_history``.

    Each stored rate records its source line and is overwritten only by a newer one, so batches may overlap,
    arrive out of order or be replayed.
    """
    latest_quotes = get_latest_quotes(quotes)
    with Workspace() as workspace:
        _upsert_newer(
            lake,
            FX_HISTORY,
            (
                workspace.store(latest_quotes)
                if lake.exists(FX_HISTORY)
                else latest_quotes
            ),
        )


def compute_restated_days(
    stored: DataFrame, quotes: DataFrame, first_day: date
) -> DataFrame:
    """Return the days of a daily series that new quotes insert, update or confirm, plus the days that expire.

    The series restarts at its first quote on or after ``first_day``. ``change_type`` is ``inserted``, ``updated``,
    ``expired``, or null when a newer download leaves the rates unchanged. One revised or expired rate can affect
    many later forward-filled rates and moving averages, so the series is recomputed. Each stored row carries its
    previous values in a struct, which avoids a join between the old and new series.

    All steps reuse a single shuffle by currency pair. With one quote per pair and date, the rows per pair are
    bounded by the number of days.
    """
    stored_values = struct(*RATE_COLUMNS, *DOWNLOAD_ORDER).alias("stored")
    existing_rates = stored.select(
        *RATE_KEY, "exchange_rate", *DOWNLOAD_ORDER, INGESTED_AT, stored_values
    )
    rates_by_pair = union_all([existing_rates, quotes]).repartition(*CURRENCY_PAIR)
    latest_rates = get_latest_per_key(
        rates_by_pair, RATE_KEY, LINE_ORDER, F.max("stored").alias("before")
    )
    before = col("before")
    is_recent = col("date") >= first_day
    series_start = F.min(when(is_recent & isnotnull("download_id"), col("date"))).over(
        Window.partitionBy(*CURRENCY_PAIR)
    )
    change_type = (
        when(series_start.isNull() | (col("date") < series_start), "expired")
        .when(before.isNull(), "inserted")
        .when(_differs(RATE_COLUMNS, before), "updated")
    )
    masked_rates = latest_rates.drop("stored", "line_no").withColumn(
        "exchange_rate", when(is_recent, col("exchange_rate"))
    )
    return (
        build_daily_rates(masked_rates)
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull() | _differs(DOWNLOAD_ORDER, before))
        .drop("before")
    )


def repair_series(
    run: RunContext, downloads: DataFrame, latest_quotes: DataFrame | None = None
) -> DataFrame:
    """Merge downloads into ``silver_fx``, delete rows older than the trailing year, and return the changed days.

    Pairs with no downloads and no expired days are untouched. Downloads may arrive out of order or be replayed.
    Pass their deduplicated recent quotes as ``latest_quotes`` to avoid parsing them again.
    """
    lake = run.lake
    first_day = run.as_of - TRAILING_YEAR
    if not lake.exists(SILVER_FX):
        rates = (
            get_recent_rates(downloads, run.as_of)
            if latest_quotes is None
            else latest_quotes.drop("line_no")
        )
        run.publish(
            SILVER_FX,
            run.stamp(build_daily_rates(run.stamp(rates, INGESTED_AT)), CLEANED_AT),
        )
        return lake.read(SILVER_FX).select(
            *SERIES_COLUMNS, lit("inserted").alias("change_type")
        )

    series = lake.read(SILVER_FX)
    # Rows with a null currency never match the join key below, so they are neither recomputed nor deleted.
    is_expired = (
        (col("date") < first_day)
        & isnotnull("base_currency")
        & isnotnull("target_currency")
    )
    downloaded_pairs = downloads.selectExpr(
        "currency AS base_currency", "currency_denom AS target_currency"
    )
    expired_rates = series.filter(is_expired)
    if downloaded_pairs.union(expired_rates.select(*CURRENCY_PAIR)).isEmpty():
        return series.select(
            *SERIES_COLUMNS, lit(None).cast("string").alias("change_type")
        ).limit(0)

    # Expired rates are not used in the recomputation and a series has no gaps, so only their date range is needed.
    # Only the last expired day is restated, because the days between it and the pair's next quote expire too.
    expired_ranges = materialize(
        expired_rates.groupBy(*CURRENCY_PAIR).agg(
            F.min("date").alias("first"), F.max("date").alias("last")
        )
    )
    expired_days = expired_ranges.withColumns(
        {"date": explode(sequence("first", "last")), "change_type": lit("expired")}
    )
    affected_pairs = downloaded_pairs.union(
        expired_ranges.select(*CURRENCY_PAIR)
    ).distinct()
    recent_rates = series.filter(col("date") >= first_day).join(
        affected_pairs, list(CURRENCY_PAIR), "left_semi"
    )
    stored = union_all(
        [recent_rates, expired_ranges.selectExpr(*CURRENCY_PAIR, "last AS date")]
    )
    latest_quotes = (
        get_latest_quotes(get_recent_quotes(downloads, run.as_of))
        if latest_quotes is None
        else latest_quotes
    )
    restated = materialize(
        compute_restated_days(stored, run.stamp(latest_quotes, INGESTED_AT), first_day)
    )
    lake.upsert(
        SILVER_FX,
        run.stamp(restated, CLEANED_AT),
        _apply_restatements,
        removed=expired_days,
        remaining=~is_expired,
    )
    changes = union_all(
        [restated.filter("change_type IS NOT NULL"), expired_days.filter("date < last")]
    )
    return changes.select(*SERIES_COLUMNS, "change_type")


def merge_downloads(run: RunContext, downloads: DataFrame) -> DataFrame:
    """Update ``bronze_fx`` and ``silver_fx`` to match a full rebuild for ``as_of`` from all downloads so far.

    Also updates ``fx_history`` if it exists. Returns the changed days of the daily series. Expired days are
    permanently deleted, so moving ``as_of`` back requires a rebuild.
    """
    lake = run.lake
    is_recent = col("date") >= run.as_of - TRAILING_YEAR
    with Workspace() as workspace:
        latest_quotes = workspace.store(
            get_latest_quotes(get_recent_quotes(downloads, run.as_of))
        )
        _upsert_newer(
            lake,
            BRONZE_FX,
            run.stamp(latest_quotes.drop("line_no"), INGESTED_AT),
            is_recent,
        )
        if lake.exists(FX_HISTORY):
            upsert_rates(lake, parse_fx_quotes(downloads))
        changes = repair_series(run, downloads, latest_quotes)
    series = lake.read(SILVER_FX).select(*SERIES_COLUMNS)
    report_rows(
        f"{SILVER_FX.name}: latest days", lambda: _get_latest_days(series, run.as_of)
    )
    return changes


def update_rates(run: RunContext, since: datetime | None = None) -> DataFrame:
    """Run the daily :func:`merge_downloads` job on all downloads, or on those fetched ``since`` a wall-clock time."""
    downloads = run.inputs.fx_downloads
    return merge_downloads(
        run,
        (
            downloads.filter(col("fetched_at") >= timestamp_ntz_literal(since))
            if since
            else downloads
        ),
    )


def fx_history_upsert(
    spark: SparkSession, input_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all downloads into the rate history in batches, in arrival order, and return the stored history."""
    run = RunContext.open(spark, input_dir)
    downloads = run.inputs.fx_downloads
    min_id, max_id = downloads.selectExpr(
        "coalesce(min(download_id), 0)", "coalesce(max(download_id), 0)"
    ).first()
    ids_per_batch = (max_id - min_id) // batches + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        batch = downloads.filter(
            col("download_id").between(
                start_id, min(start_id + ids_per_batch - 1, max_id)
            )
        )
        upsert_rates(run.lake, parse_fx_quotes(batch))
    return run.lake.read(FX_HISTORY).select(
        *RATE_KEY, "exchange_rate", "download_id", "fetched_at"
    )


def fx_series_repair(
    spark: SparkSession, input_dir: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Build the rate series from downloads fetched before ``cutoff``, merge the rest, and return the changed days."""
    run = RunContext.open(spark, input_dir)
    downloads = run.inputs.fx_downloads
    is_before_cutoff = col("fetched_at") < timestamp_ntz_literal(cutoff)
    repair_series(run, downloads.filter(is_before_cutoff))
    return repair_series(run, downloads.filter(~is_before_cutoff))


def fx_trailing_year_advance(
    spark: SparkSession,
    input_dir: str,
    days: tuple[date, date, date] = (
        date(2024, 9, 30),
        date(2024, 12, 31),
        date(2025, 9, 30),
    ),
) -> DataFrame:
    """Run the rate job for three as-of dates, and return a snapshot of the stored series after each run.

    The first run processes the downloads fetched by the end of its day, the second the rest, and the third none.
    """
    run = RunContext.open(spark, input_dir)
    is_before_cutoff = col("fetched_at") < timestamp_ntz_literal(
        datetime.combine(days[0] + timedelta(days=1), time())
    )
    snapshots = []
    for as_of, download_filter in zip(
        days, (is_before_cutoff, ~is_before_cutoff, lit(False)), strict=True
    ):
        merge_downloads(
            replace(run, as_of=as_of), run.inputs.fx_downloads.filter(download_filter)
        )
        snapshots.append(
            materialize(
                run.lake.read(SILVER_FX).select(
                    lit(as_of).alias("as_of"), *SERIES_COLUMNS
                )
            )
        )
    return union_all(snapshots)


def _upsert_newer(
    lake: Lakehouse,
    table: Table,
    rates: DataFrame,
    retention_filter: Column | None = None,
) -> None:
    """Upsert the rates that are new or come from a later download than the stored ones.

    ``rates`` must be unique per pair and date. If ``retention_filter`` is given, all incoming rates must satisfy
    it, and stored rates that fail it are deleted. ``rates`` is read twice unless the table is new.
    """
    if not lake.exists(table):
        lake.upsert(table, rates)
        return
    version = struct(*(name for name in LINE_ORDER if name in rates.columns))
    stored = lake.read(table, lake.partitions_of(table, rates))
    expired = None
    if retention_filter is not None:
        stored = stored.filter(retention_filter)
        expired = lake.read(table).filter(~retention_filter)
    # File size is a poor estimate of the stored row count, so force a sort-merge join to prevent a broadcast.
    joined = rates.join(
        stored.select(*RATE_KEY, version.alias("stored")).hint("merge"),
        list(RATE_KEY),
        "left",
    )
    newer_rates = joined.filter(isnull("stored") | (version > col("stored")))
    lake.upsert(
        table, newer_rates.drop("stored"), removed=expired, remaining=retention_filter
    )


def _apply_restatements(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_restated_days` to a series. One join handles both updates and deletes."""
    merged = upsert_rows(
        stored.withColumn("change_type", lit(None).cast("string")), restated, RATE_KEY
    )
    return merged.filter(~col("change_type").eqNullSafe("expired")).drop("change_type")


def _get_latest_days(series: DataFrame, as_of: date, count: int = 10) -> DataFrame:
    """Return the latest rows of a stored series. Older files are scanned only if too few rows are near ``as_of``."""
    newest_first = series.orderBy(desc("date"), *CURRENCY_PAIR)
    recent_rows = newest_first.filter(col("date") > as_of - timedelta(days=count)).take(
        count
    )
    if len(recent_rows) < count:
        return newest_first.limit(count)
    return create_arrow_dataframe(
        series.sparkSession, recent_rows, series.schema.toDDL()
    )


def _differs(names: Sequence[str], before: Column) -> Column:
    """Return a null-safe check for whether any named column differs from the matching field of ``before``."""
    return ~struct(*names).eqNullSafe(
        struct(*(before[name].alias(name) for name in names))
    )
