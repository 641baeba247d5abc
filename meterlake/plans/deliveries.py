"""Incremental trip loading by delivery. A delivery is all rows with the same ``file_month``.

Every step is idempotent: it overwrites the previous version of a delivery without affecting other deliveries,
so it is safe to rerun after a failure or a correction.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    raise_error,
    regexp_substr,
)

from meterlake.operators.frames import materialize, nan_to_null, union_all
from meterlake.operators.joins import join_null_safe
from meterlake.plans import gold, silver
from meterlake.plans.calendar import build_dim_date
from meterlake.plans.run import RunContext
from meterlake.plans.tables import (
    AGGREGATED_AT,
    BRONZE_TRIPS,
    DIM_DATE,
    FACT_DAILY,
    FACT_ENRICHED,
    FACT_GRAIN,
    FACT_SUBTOTALS,
    INGESTED_AT,
    SILVER_TRIPS,
)
from meterlake.reporting import report_rows
from meterlake.sources import schemas
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.parquet import read_with_schema, read_with_schema_drift

_MONTH_IN_FILE_NAME = r"(?<!\d)\d{4}-\d{2}(?!\p{Alnum})"
# Caps the size of the IN list when a delivery has a mistyped year.
_MAX_IN_LIST_SPAN = timedelta(days=3653)


def list_delivery_months(trips: DataFrame) -> list[date]:
    """Return the distinct delivery months in ascending order."""
    return trips.agg(array_sort(collect_set("file_month"))).first()[0]


def filter_deliveries(trips: DataFrame, months: Sequence[date] | None) -> DataFrame:
    """Filter trips to the given delivery months, or return all trips if ``months`` is None."""
    return (
        trips if months is None else trips.filter(col("file_month").isin(list(months)))
    )


def exclude_deliveries(trips: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter out the given delivery months, skipping row groups that contain only those months.

    Parquet predicate pushdown skips row groups for an IN list, but not for a long NOT IN list, so the dates between
    the excluded values are also listed in an IN filter. Rows outside the listed range are read and then filtered.
    """
    remaining_trips = trips.filter(~col("file_month").isin(list(months)))
    if not months:
        return remaining_trips
    max_month = max(months)
    span = min(max_month - min(months), _MAX_IN_LIST_SPAN)
    pushdown_filter = (col("file_month") < max_month - span) | (
        col("file_month") > max_month
    )
    if included_dates := {
        max_month - timedelta(days=offset) for offset in range(span.days + 1)
    }.difference(months):
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(included_dates))
        pushdown_filter |= expr(f"file_month IN ({date_literals})")
    return remaining_trips.filter(pushdown_filter)


def read_trip_files(
    spark: SparkSession, folder: str, required: Collection[str] = ()
) -> DataFrame:
    """Read monthly files with schema drift into the declared schema, failing if any lacks a ``required`` column.

    A missing ``file_month`` is derived from a ``yyyy-MM`` in the file name. If neither is available, the job
    fails, because no later load could overwrite those rows.
    """
    parsed_month = regexp_substr("source_file", lit(_MONTH_IN_FILE_NAME)).try_cast(
        "date"
    )
    no_month_error = raise_error(
        concat("source_file", lit(" has no file_month, and no yyyy-MM in its name."))
    )
    trips = read_with_schema_drift(spark, folder, schemas.TRIPS, required)
    return trips.withColumn(
        "file_month", coalesce("file_month", parsed_month, no_month_error)
    ).drop("source_file")


def load_bronze_deliveries(
    run: RunContext, trips: DataFrame, overwrite_months: Sequence[date] = ()
) -> list[date]:
    """Overwrite ``bronze_trips`` partitions with complete deliveries of raw trips and return their months.

    ``overwrite_months`` are always included; their partitions are cleared if they have no incoming trips.
    """
    bronze_trips = run.stamp(nan_to_null(trips), INGESTED_AT)
    return sorted(
        {
            *overwrite_months,
            *run.lake.replace_partitions(
                BRONZE_TRIPS, bronze_trips, expected=overwrite_months
            ),
        }
    )


def load_deliveries(
    run: RunContext,
    trips: DataFrame,
    months: Sequence[date] | None = None,
    even_if_empty: bool = False,
) -> list[date]:
    """Load the given deliveries of raw trips (all by default) into bronze and silver, and return the loaded months."""
    loaded_months = load_bronze_deliveries(
        run, filter_deliveries(trips, months), months if even_if_empty else ()
    )
    silver_trips = silver.to_silver_trips(
        run, run.lake.read(BRONZE_TRIPS, loaded_months)
    )
    run.lake.replace_partitions(SILVER_TRIPS, silver_trips, expected=loaded_months)
    return loaded_months


def initialize_fact(run: RunContext, trips: DataFrame) -> None:
    """Build the daily fact table from silver trips, and write per-delivery subtotals for later incremental merges."""
    run.lake.replace(
        FACT_SUBTOTALS,
        run.stamp(gold.compute_subtotals(trips, FACT_SUBTOTALS.key), AGGREGATED_AT),
    )
    gold.publish_fact(run, gold.combine_subtotals(run.lake.read(FACT_SUBTOTALS)))


def merge_into_fact(run: RunContext, trips: DataFrame, months: Sequence[date]) -> None:
    """Merge the given deliveries of silver trips into the fact tables without reading any other trips.

    Fact rows affected by the new or previous version of a delivery are recomputed from the subtotals of all
    deliveries. Measures are overwritten rather than incremented, so repeating a merge cannot double count.
    """
    lake = run.lake
    incoming = materialize(
        run.stamp(
            gold.compute_subtotals(
                filter_deliveries(trips, months), FACT_SUBTOTALS.key
            ),
            AGGREGATED_AT,
        )
    )
    unchanged = lake.read(FACT_SUBTOTALS).filter(~col("file_month").isin(list(months)))
    affected = union_all(
        [lake.read(FACT_SUBTOTALS, months).select(*FACT_GRAIN), incoming]
    )
    totals = gold.combine_subtotals(
        union_all(
            [affected, join_null_safe(unchanged, affected, FACT_GRAIN, "left_semi")]
        )
    )
    recomputed = materialize(
        run.stamp(gold.build_fact_rows(totals, lake.read(DIM_DATE)), AGGREGATED_AT)
    )

    # trip_count is null when a corrected delivery removed all of a row's remaining trips. Write the subtotals last
    # so that a retry can still identify the rows affected by the previous version.
    upserts = recomputed.filter("trip_count > 0")
    deletes = recomputed.filter("trip_count IS NULL")
    lake.upsert(FACT_DAILY, upserts, removed=deletes)
    if lake.exists(FACT_ENRICHED):
        lake.upsert(FACT_ENRICHED, gold.with_payment_labels(upserts), removed=deletes)
    lake.replace_partitions(FACT_SUBTOTALS, incoming, expected=months)


def update_trips(
    run: RunContext,
    trips: DataFrame,
    months: Sequence[date] | None = None,
    even_if_empty: bool = False,
) -> DataFrame:
    """Run the monthly bronze, silver and gold load for the given deliveries (all by default) and return a summary.

    A requested month with no incoming trips is left unchanged unless ``even_if_empty`` is set.
    """
    can_merge = _subtotals_in_sync(run.lake)
    loaded_months = load_deliveries(run, trips, months, even_if_empty)
    if can_merge:
        merge_into_fact(run, run.lake.read(SILVER_TRIPS), loaded_months)
    else:
        build_dim_date(run)
        initialize_fact(run, run.lake.read(SILVER_TRIPS))
        gold.build_enriched_fact(run)
    return filter_deliveries(summarize_deliveries(run.lake), loaded_months)


def restate_delivery(run: RunContext, files: str, month: date) -> DataFrame:
    """Overwrite a delivery with the corrected ``files`` and return a before/after comparison of the enriched fact.

    ``previous_trips`` and ``previous_revenue`` are 0 for inserted rows. Rows with no remaining trips have a
    ``trip_count`` of 0 and nulls for the other current measures. Nothing is written if any file has a schema mismatch.
    """
    lake = run.lake
    corrected_trips = read_with_schema(lake.spark, files, schemas.TRIPS)
    if unexpected_months := set(list_delivery_months(corrected_trips)) - {month}:
        raise ValueError(
            f"{files} should hold the delivery of {month} only, but has that of {min(unexpected_months)}."
        )
    previous_measures = (
        "trip_count AS previous_trips",
        "total_revenue AS previous_revenue",
    )
    before = materialize(
        lake.read(FACT_ENRICHED).selectExpr(*FACT_GRAIN, *previous_measures)
    )
    update_trips(run, corrected_trips, [month], even_if_empty=True)
    report_rows(
        f"{SILVER_TRIPS.name}: sample of {month}",
        lambda: lake.read(SILVER_TRIPS, [month]).limit(5),
    )

    after = lake.read(FACT_ENRICHED).drop(AGGREGATED_AT)
    comparisons = [
        join_null_safe(after, before, FACT_GRAIN, "left"),
        join_null_safe(before, after, FACT_GRAIN, "left_anti"),
    ]
    return union_all(comparisons).fillna(
        0, ["trip_count", "previous_trips", "previous_revenue"]
    )


def summarize_deliveries(lake: Lakehouse) -> DataFrame:
    """Return the bronze row count, silver row count and silver revenue for each loaded delivery."""
    bronze_counts = (
        lake.read(BRONZE_TRIPS)
        .groupBy("file_month")
        .agg(count("*").alias("bronze_rows"))
    )
    silver_by_month = lake.read(SILVER_TRIPS).groupBy("file_month")
    silver_totals = silver_by_month.agg(
        count("*").alias("silver_rows"), F.sum("total_amount").alias("total_revenue")
    )
    return bronze_counts.join(silver_totals, "file_month", "left").fillna(
        {"silver_rows": 0}
    )


def classify_fact_changes(lake: Lakehouse, months: Sequence[date]) -> DataFrame:
    """Return the daily fact table with each row labeled as inserted, updated or unchanged by the given deliveries."""
    added_counts = gold.combine_subtotals(lake.read(FACT_SUBTOTALS, months)).selectExpr(
        *FACT_GRAIN, "trip_count AS added"
    )
    change_type = "CASE WHEN added IS NULL THEN 'unchanged' WHEN added < trip_count THEN 'updated' ELSE 'inserted' END"
    fact = join_null_safe(lake.read(FACT_DAILY), added_counts, FACT_GRAIN, "left")
    return fact.withColumn("change_type", expr(change_type)).drop("added")


def trips_monthly_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the earlier deliveries, then load the latest delivery twice, and return the delivery summary."""
    run = RunContext.open(spark, input_dir)
    months = list_delivery_months(run.inputs.trips)
    for batch in (months[:-1], months[-1:], months[-1:]):
        load_deliveries(run, run.inputs.trips, batch)
    return summarize_deliveries(run.lake)


def fact_daily_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the daily fact table from the earlier deliveries, merge in the latest, and return it with change types."""
    run = RunContext.open(spark, input_dir)
    months = list_delivery_months(run.inputs.trips)
    trips = silver.clean_trips(run.inputs.trips)
    build_dim_date(run)
    initialize_fact(run, filter_deliveries(trips, months[:-1]))
    merge_into_fact(run, trips, months[-1:])
    return classify_fact_changes(run.lake, months[-1:]).drop(
        "taxi_fact_key", AGGREGATED_AT
    )


def _subtotals_in_sync(lake: Lakehouse) -> bool:
    """Check if the same run last wrote the facts and subtotals. Full rebuilds or failed merges make subtotals stale."""
    tables = (FACT_DAILY, FACT_ENRICHED, FACT_SUBTOTALS)
    if not all(lake.exists(table) for table in (*tables, DIM_DATE)):
        return False
    return (
        len(
            set(
                union_all(
                    lake.read(table).agg(F.max(AGGREGATED_AT)) for table in tables
                ).collect()
            )
        )
        == 1
    )
