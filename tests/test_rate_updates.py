"""Test that incremental rate updates match a full rebuild and write only changed data."""

import re
from dataclasses import replace
from datetime import date

import pytest

from meterlake.plans import bronze, history, rate_updates, silver, tables, views
from meterlake.sources import schemas
from meterlake.sources.fx_csv import parse_fx_quotes
from meterlake.sources.lakehouse import Lakehouse
from tests.builders import parse_datetime, make_fx_download, make_df, make_rates_csv
from tests.comparison import assert_same_rows, values
from tests.executed_plans import executed_plans

RATE_TABLES = (tables.BRONZE_FX, tables.SILVER_FX, tables.FX_HISTORY)


def test_upsert_does_not_overwrite_newer_rates_with_stale_download(spark, lake):
    newer = make_fx_download(
        1, make_rates_csv("2023-12-29,2", "2024-01-02,"), fetched="2024-02-01"
    )
    older = make_fx_download(
        2,
        make_rates_csv("2023-12-28,1", "2023-12-29,1", "2024-01-02,1"),
        fetched="2024-01-05",
    )
    for batch in (newer, older, older):
        rate_updates.upsert_rates(
            lake, parse_fx_quotes(make_df(spark, [batch], schemas.FX_DOWNLOADS))
        )
    assert values(
        lake.read(tables.FX_HISTORY), "date", "exchange_rate", "download_id"
    ) == [
        (date(2023, 12, 28), 1.0, 2),
        (date(2023, 12, 29), 2.0, 1),
        (date(2024, 1, 2), None, 1),
    ]


def test_revised_rate_recomputes_affected_days(spark, new_run, lake):
    downloads = [
        make_fx_download(
            1,
            make_rates_csv("2024-03-29,1", "2024-03-31,1", "2024-04-30,1"),
            "2024-05-01",
        ),
        make_fx_download(
            2, make_rates_csv("2024-03-29,5"), "2024-05-01", pair="AAA/EUR"
        ),
    ]
    for step in (bronze.load_fx, silver.build_fx, history.build_fx_history):
        step(new_run(fx_downloads=downloads))
    run = new_run(
        fx_downloads=[
            *downloads,
            make_fx_download(
                3, make_rates_csv("2024-03-29,8", "2024-05-01,1"), "2024-05-02"
            ),
        ]
    )

    changes = values(
        rate_updates.update_rates(run, since=parse_datetime("2024-05-02")),
        "date",
        "change_type",
    )

    # The revised rate is forward-filled for one day, which stays in the 7-day moving average for six more days.
    assert [change for _, change in changes] == ["updated"] * 8 + ["inserted"]
    assert (changes[0][0], changes[7][0]) == (date(2024, 3, 29), date(2024, 4, 5))
    rebuilt_df = views.daily_rates_view(spark, run.inputs.folder)
    assert_same_rows(
        lake.read(tables.SILVER_FX).select(*rebuilt_df.columns), rebuilt_df
    )
    for table in (tables.BRONZE_FX, tables.FX_HISTORY):
        assert values(lake.read(table), "exchange_rate") == [1.0, 1.0, 1.0, 5.0, 8.0]
    assert rate_updates.update_rates(run).isEmpty()


def test_late_stale_download_does_not_overwrite_reconfirmed_rate(new_run, lake):
    for step in (bronze.load_fx, silver.build_fx):
        step(
            new_run(
                fx_downloads=[
                    make_fx_download(1, make_rates_csv("2024-01-02,1"), "2024-01-03")
                ]
            )
        )
    for download in (
        make_fx_download(2, make_rates_csv("2024-01-02,1"), "2024-01-09"),
        make_fx_download(3, make_rates_csv("2024-01-02,7"), "2024-01-05"),
    ):
        run = new_run(fx_downloads=[download])
        assert rate_updates.repair_series(run, run.inputs.fx_downloads).isEmpty()
    assert values(lake.read(tables.SILVER_FX), "exchange_rate", "download_id") == [
        (1.0, 2)
    ]


def test_revised_rate_rewrites_one_file_per_table_and_stale_downloads_rewrite_none(
    new_run, lake
):
    body = make_rates_csv("2023-06-01,1", "2024-02-01,1", "2024-05-01,1")
    downloads = [
        make_fx_download(download_id, body, pair=f"C{download_id}/EUR")
        for download_id in range(16)
    ]
    for step in (bronze.load_fx, silver.build_fx, history.build_fx_history):
        step(new_run(fx_downloads=downloads))
    files_before = {table: set(lake.read(table).inputFiles()) for table in RATE_TABLES}

    rate_updates.update_rates(
        new_run(
            fx_downloads=[
                *downloads,
                make_fx_download(99, make_rates_csv("2024-05-01,2"), pair="C0/EUR"),
            ]
        )
    )
    for table, files in files_before.items():
        assert len(files) > 8 and len(files - set(lake.read(table).inputFiles())) == 1


def test_mistyped_year_does_not_create_many_small_files(new_run, lake):
    run = new_run(
        fx_downloads=[
            make_fx_download(1, make_rates_csv("2024-01-02,1", "2204-01-02,2"))
        ]
    )
    bronze.load_fx(run)
    assert silver.build_fx(run) == (date(2204, 1, 2) - date(2024, 1, 1)).days
    assert len(lake.read(tables.SILVER_FX).inputFiles()) == 4


def test_incremental_update_matches_rebuild_after_as_of_date_advances(
    spark, new_run, lake
):
    downloads = [
        make_fx_download(
            1,
            make_rates_csv(
                "2024-06-27,1", "2024-07-02,", "2024-07-04,3", "2024-07-20,4"
            ),
        ),
        make_fx_download(2, make_rates_csv("2024-02-01,5"), pair="OLD/EUR"),
    ]
    initial_run = new_run(fx_downloads=downloads)
    later_as_of = date(2025, 6, 30)
    rate_updates.update_rates(initial_run)
    changes_df = rate_updates.update_rates(replace(new_run(), as_of=later_as_of))

    assert changes_df.filter("change_type = 'expired'").count() == 5 + 1
    assert values(lake.read(tables.BRONZE_FX), "exchange_rate") == [3.0, 4.0, None]
    rebuilt_df = views.daily_rates_view(spark, initial_run.inputs.folder, later_as_of)
    assert_same_rows(
        lake.read(tables.SILVER_FX).select(*rebuilt_df.columns), rebuilt_df
    )


def test_bucket_count_cannot_change_after_first_use(spark, lake):
    assert Lakehouse(spark, lake.namespace, buckets=3).buckets == lake.buckets == 3
    with pytest.raises(ValueError, match="have 3 buckets, not 4"):
        assert Lakehouse(spark, lake.namespace, buckets=4).buckets


def test_revised_and_expired_days_are_never_broadcast(spark, new_run, lake):
    rate_updates.update_rates(
        new_run(
            fx_downloads=[
                make_fx_download(1, make_rates_csv("2024-06-28,1", "2024-07-01,2"))
            ]
        )
    )
    later_run = replace(
        new_run(fx_downloads=[make_fx_download(2, make_rates_csv("2024-07-01,3"))]),
        as_of=date(2025, 6, 30),
    )
    plans = "".join(executed_plans(spark, lambda: rate_updates.update_rates(later_run)))
    assert set(re.findall(r"(\w+Join).*\nLeft keys .*\bdate#", plans)) == {
        "SortMergeJoin"
    }
    assert values(lake.read(tables.SILVER_FX), "exchange_rate") == [3.0]


def test_update_pushes_down_retention_filter_and_recomputes_series_in_one_shuffle(
    spark, new_run, lake
):
    download = make_fx_download(
        1, make_rates_csv("2024-06-28,1", "2024-07-01,2", "2024-07-20,4")
    )
    rate_updates.update_rates(new_run(fx_downloads=[download]))
    later_run = replace(
        new_run(fx_downloads=[make_fx_download(2, make_rates_csv("2024-07-01,3"))]),
        as_of=date(2025, 6, 30),
    )
    plans = executed_plans(spark, lambda: rate_updates.update_rates(later_run))

    for table in (tables.BRONZE_FX, tables.SILVER_FX):
        [write_plan] = [
            plan
            for plan in plans
            if f"Arguments: {lake.path(table)}," in plan and "Join" in plan
        ]
        assert (
            len(set(re.findall(r"Right keys .*\nJoin type: LeftAnti", write_plan))) == 1
        )
        assert "GreaterThanOrEqual(date,2024-06-30)" in write_plan
    [recompute_plan] = [plan for plan in plans if "_until#" in plan]
    assert not re.search(r"hashpartitioning\([^)]*date#", recompute_plan)


def test_days_before_new_series_start_are_reported_as_expired(new_run, lake):
    downloads = [
        make_fx_download(1, make_rates_csv("2024-06-26,1", "2024-06-28,2")),
        make_fx_download(2, make_rates_csv("2024-02-01,5"), pair="OLD/EUR"),
    ]
    rate_updates.update_rates(new_run(fx_downloads=downloads))
    later_run = replace(
        new_run(fx_downloads=[make_fx_download(3, make_rates_csv("2024-07-02,3"))]),
        as_of=date(2025, 6, 30),
    )
    changes_df = rate_updates.update_rates(later_run)

    expired_dates = [
        date(2024, 2, 1),
        *(date(2024, 6, day) for day in range(26, 31)),
        date(2024, 7, 1),
    ]
    assert values(changes_df, "date", *silver.RATE_COLUMNS, "change_type") == [
        *((day, None, None, None, "expired") for day in expired_dates),
        (date(2024, 7, 2), 3.0, 3.0, 3.0, "inserted"),
    ]
    for table in (tables.BRONZE_FX, tables.SILVER_FX):
        assert values(lake.read(table), "date") == [date(2024, 7, 2)]


def test_retention_window_advances_with_duplicate_empty_and_null_currency_downloads(
    new_run, lake
):
    # These malformed downloads are synthetic test data.
    duplicate = make_fx_download(1, make_rates_csv("2024-06-29,1", "2024-06-30,"))
    unlabelled = make_fx_download(2, make_rates_csv("2024-06-29,7"))
    rate_updates.update_rates(
        new_run(fx_downloads=[duplicate, duplicate, unlabelled | {"currency": None}])
    )
    new_downloads = [
        make_fx_download(3, None),
        make_fx_download(4, ""),
        *[make_fx_download(5, make_rates_csv("2024-07-01,2", "2024-07-01,3"))] * 2,
    ]
    rate_updates.update_rates(
        replace(new_run(fx_downloads=new_downloads), as_of=date(2025, 6, 30))
    )

    retained_rows = [(date(2024, 6, 30), "USD", None), (date(2024, 7, 1), "USD", 3.0)]
    columns = "date", "base_currency", "exchange_rate"
    assert values(lake.read(tables.BRONZE_FX), *columns) == retained_rows
    assert values(lake.read(tables.SILVER_FX), *columns) == [
        (date(2024, 6, 29), None, 7.0),
        *retained_rows,
    ]


@pytest.mark.parametrize(
    "as_of, whole_scans",
    [(date(2024, 7, 20), 0), (date(2024, 7, 21), 1), (date(2025, 1, 1), 1)],
)
def test_latest_rates_report_falls_back_to_full_scan_only_when_needed(
    spark, new_run, reports, as_of, whole_scans
):
    run = replace(
        new_run(
            fx_downloads=[
                make_fx_download(1, make_rates_csv("2024-02-01,1", "2024-07-20,2"))
            ]
        ),
        as_of=as_of,
    )
    plans = executed_plans(spark, lambda: rate_updates.update_rates(run))

    report_rows = [line.split() for line in reports.messages[-1].splitlines()[2:]]
    assert [row[0] for row in report_rows] == [
        f"2024-07-{day}" for day in range(20, 10, -1)
    ]
    assert report_rows[1][1:] == ["null", "1.0", "1.0", "USD", "EUR"]
    assert (
        sum("TakeOrdered" in plan and "GreaterThan(date," not in plan for plan in plans)
        == whole_scans
    )
