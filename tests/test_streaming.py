"""Test streaming queries with failures, restarts and late-arriving data."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.plans import bronze, silver
from meterlake.plans.calendar import build_dim_date
from meterlake.sources import schemas
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.parquet import read_with_schema
from meterlake.streaming import trips as streams
from meterlake.streaming.arrivals import read_file_stream, replay
from meterlake.streaming.rates import LIVE_RATE_BOARD, start_rate_board
from tests.builders import (
    FEBRUARY,
    NAN,
    make_arrow_table,
    parse_datetime,
    make_fx_download,
    make_rates_csv,
    make_trip,
)
from tests.comparison import values


class CrashAfterWriteLakehouse(Lakehouse):
    """Lakehouse that writes a micro-batch, then fails before the stream commits it to the checkpoint."""

    def replace_partitions(self, *args, **kwargs):
        super().replace_partitions(*args, **kwargs)
        raise OSError("crash made up for the test")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that writes rows to a new file and runs a stream from its checkpoint until caught up."""

    def write_and_process(lake, start_query, rows, schema=schemas.TRIPS):
        pq.write_table(
            make_arrow_table(rows, schema),
            tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
        )
        start_query(
            lake, read_file_stream(spark, str(tmp_path), schema), until_drained=True
        ).awaitTermination()

    return write_and_process


def test_daily_fact_is_idempotent_on_batch_retry_and_includes_late_trips(
    spark, lake, new_run, feed
):
    build_dim_date(new_run())
    feed(lake, streams.start_daily_fact, [make_trip(), make_trip("2099-01-01")])
    assert values(lake.read(streams.LIVE_FACT), "trip_count") == [1, 1]
    with pytest.raises(StreamingQueryException, match="crash made up"):
        feed(
            CrashAfterWriteLakehouse(spark, lake.namespace),
            streams.start_daily_fact,
            [make_trip(total_amount=20.0)],
        )
    feed(lake, streams.start_daily_fact, [make_trip(total_amount=60.0)])
    fact_rows = values(
        lake.read(streams.LIVE_FACT), "date_id", "trip_count", "avg_revenue_per_trip"
    )
    assert fact_rows == [(20240115, 3, 30.0), (None, 1, 10.0)]


def test_deduplication_state_survives_restart_and_crash(spark, lake, feed):
    feed(lake, streams.start_distinct_records, [make_trip(extra=0.0, mta_tax=None)] * 2)
    duplicate = make_trip(extra=-0.0, mta_tax=NAN, file_month=FEBRUARY)
    correction = make_trip(extra=0.0, total_amount=11.0)
    with pytest.raises(StreamingQueryException, match="crash made up"):
        feed(
            CrashAfterWriteLakehouse(spark, lake.namespace),
            streams.start_distinct_records,
            [duplicate, correction],
        )
    assert values(lake.read(streams.LIVE_RECORDS), "total_amount") == [10.0, 11.0]
    feed(
        lake, streams.start_distinct_records, [correction, make_trip(total_amount=12.0)]
    )
    assert values(lake.read(streams.LIVE_RECORDS), "total_amount") == [10.0, 11.0, 12.0]


@pytest.mark.parametrize(
    ("files", "sizes"), [(1, [4, 4, 4]), (4, [3, 3, 6])], ids=["copied", "in place"]
)
def test_replay_runs_multiple_batches_with_restart_and_preserves_source(
    spark, lake, tmp_path, files, sizes
):
    for file_index in range(files):
        path = tmp_path / f"trips, {file_index}.parquet"
        pq.write_table(
            make_arrow_table([make_trip()] * (12 // files), schemas.TRIPS), path
        )
        os.utime(path, (0, parse_datetime(f"2024-0{file_index + 1}-01").timestamp()))
    queries = []

    def start_query(*args, **kwargs):
        queries.append(streams.start_silver_trips(*args, **kwargs))
        return queries[-1]

    result_df = replay(
        lake,
        spark.read.parquet(str(tmp_path)),
        str(tmp_path),
        start_query,
        streams.LIVE_TRIPS,
    )
    assert [
        [batch.numInputRows for batch in query.recentProgress] for query in queries
    ] == [sizes[:2], sizes[2:]]
    assert result_df.count() == 12 and len(list(tmp_path.iterdir())) == files


def test_source_partitioned_by_file_month_is_streamed_in_place(spark, lake, tmp_path):
    for month in range(1, 4):
        partition_dir = tmp_path / f"file_month=2024-0{month}-01"
        partition_dir.mkdir()
        pq.write_table(
            make_arrow_table([make_trip()], schemas.TRIPS).drop_columns("file_month"),
            partition_dir / f"{month}.parquet",
        )
    queries = []

    def start_query(*args, **kwargs):
        queries.append(streams.start_silver_trips(*args, **kwargs))
        return queries[-1]

    result_df = replay(
        lake,
        read_with_schema(spark, str(tmp_path), schemas.TRIPS),
        str(tmp_path),
        start_query,
        streams.LIVE_TRIPS,
    )
    assert values(result_df, "file_month") == [
        date(2024, month, 1) for month in range(1, 4)
    ]
    assert all(
        str(tmp_path) in query.lastProgress.sources[0].description for query in queries
    )


def test_stream_fails_on_file_with_missing_column(lake, feed, tmp_path):
    feed(lake, streams.start_silver_trips, [make_trip()])
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIPS).drop_columns("passenger_count"),
        tmp_path / "short.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match="short.parquet: passenger_count absent"
    ):
        feed(lake, streams.start_silver_trips, [make_trip()])
    lake.refresh(streams.LIVE_TRIPS)
    assert lake.read(streams.LIVE_TRIPS).count() == 1


def test_late_trip_rewrites_only_its_week_without_partition_recovery(
    spark, lake, feed, monkeypatch
):
    feed(
        lake,
        streams.start_zone_demand,
        [make_trip("2024-01-09 08:00"), make_trip("2024-01-16 08:00")],
    )
    files_before = set(lake.read(streams.LIVE_DEMAND).inputFiles())
    monkeypatch.setattr(spark.catalog, "recoverPartitions", None)
    feed(
        lake,
        streams.start_zone_demand,
        [make_trip("2024-01-10 08:00"), make_trip("2024-01-24 08:00")],
    )
    assert len(files_before & set(lake.read(streams.LIVE_DEMAND).inputFiles())) == 1
    assert lake.read(streams.LIVE_DEMAND).count() == 8


def test_new_application_resumes_appending_from_checkpoint(spark, lake, feed):
    feed(
        lake,
        streams.start_silver_trips,
        [make_trip(), make_trip(), make_trip(total_amount=0.0)],
    )
    reopened_lake = Lakehouse(spark, f"{lake.namespace}_reopened", lake.location)
    assert reopened_lake.read(streams.LIVE_TRIPS).count() == 2
    feed(
        reopened_lake,
        streams.start_silver_trips,
        [make_trip(total_amount=20.0, file_month=FEBRUARY)],
    )
    assert values(reopened_lake.read(streams.LIVE_TRIPS), "total_amount") == [
        10.0,
        10.0,
        20.0,
    ]


def test_stream_reads_rates_updated_by_another_application(spark, lake, new_run, feed):
    streaming_lake = Lakehouse(spark, f"{lake.namespace}_streaming", lake.location)
    for pickup, lines in {
        "2024-01-15": ["2024-01-15,2"],
        "2024-04-02": ["2024-01-15,2", "2024-04-02,5"],
    }.items():
        run = new_run(fx_downloads=[make_fx_download(1, make_rates_csv(*lines))])
        bronze.load_fx(run)
        silver.build_fx(run)
        feed(streaming_lake, streams.start_hourly_revenue, [make_trip(pickup)])
    assert values(streaming_lake.read(streams.LIVE_REVENUE), "revenue_eur") == [
        2.0,
        5.0,
    ]


def test_rate_board_ignores_invalid_rates_and_stale_updates(lake, feed):
    batches = [
        make_fx_download(
            1, make_rates_csv("2024-01-02,1", "2024-01-05,3"), fetched="2024-02-01"
        ),
        make_fx_download(
            2, make_rates_csv("2024-01-04,2", "2024-01-05,9"), fetched="2024-01-05"
        ),
        make_fx_download(
            3, make_rates_csv("2024-01-05,", "2024-01-08,0"), fetched="2024-03-01"
        ),
    ]
    for batch in batches:
        feed(lake, start_rate_board, [batch], schemas.FX_DOWNLOADS)
    latest_rates = values(
        lake.read(LIVE_RATE_BOARD),
        "rate_date",
        "exchange_rate",
        "previous_date",
        "change_pct",
    )
    assert latest_rates == [(date(2024, 1, 5), 3.0, date(2024, 1, 4), 50.0)]
