"""End-to-end CLI tests, from the initial refresh to queries and exports."""

import csv

import pyarrow.parquet as pq
import pytest

from meterlake.cli import main
from meterlake.jobs import JOBS, parse_parameters
from meterlake.sources import schemas
from tests.builders import (
    FEBRUARY,
    MARCH,
    make_gdp_body,
    make_arrow_table,
    make_fx_download,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
    write_inputs,
)
from tests.comparison import values


@pytest.fixture
def command(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads its output as a DataFrame."""

    def run(*arguments):
        output_dir = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, arguments), "--output", output_dir, "--log-level", "WARNING"])
        return spark.read.parquet(output_dir)

    return run


def test_builds_updates_queries_and_exports_lakehouse(command, tmp_path):
    lake_options = ("--namespace", "from_command_line", "--location", tmp_path / "lake")
    gdp_responses = [
        make_gdp_response(
            1, make_gdp_body(record("USA", 2023, 2e9), record("USA", 2022, 1e9))
        )
    ]
    write_inputs(
        tmp_path,
        taxi_trips=[make_trip()],
        gdp_responses=gdp_responses,
        fx_downloads=[make_fx_download(1, make_rates_csv("2024-01-12,2"))],
    )
    assert command("refresh", "--input", tmp_path, *lake_options).count() == 10

    new_trips = [
        make_trip("2024-02-01", file_month=FEBRUARY, payment_type=2),
        make_trip(file_month=MARCH),
    ]
    downloads = [
        make_fx_download(1, make_rates_csv("2024-01-12,2")),
        make_fx_download(2, make_rates_csv("2024-01-16,4"), "2024-07-01"),
    ]
    write_inputs(tmp_path, taxi_trips=new_trips, fx_downloads=downloads)
    assert values(
        command("load-trips", "--months", "2024-02", "--input", tmp_path, *lake_options)
    ) == [(FEBRUARY, 1, 1, 10.0)]
    assert (
        command(
            "load-rates", "--since", "2024-07-01", "--input", tmp_path, *lake_options
        ).count()
        == 4
    )

    assert values(command("reconcile", *lake_options), "in_step") == [True, True]
    assert values(
        command("tables", "--prefix", "bronze_", *lake_options), "row_count"
    ) == [2, 2, 2]
    query = (
        "SELECT date_id FROM fact_taxi_daily_enriched WHERE payment_type_name = :name"
    )
    assert values(command("sql", query, "--param", "name=Cash", *lake_options)) == [
        20240201
    ]

    main(
        [
            "build",
            "gdp_history",
            "--input",
            write_inputs(tmp_path, gdp_responses=gdp_responses),
            *map(str, lake_options),
        ]
    )
    for as_of, expected_count in {"2024-05-31": 0, "2024-06-01": 2}.items():
        assert (
            command(
                "report",
                "gdp_point_in_time",
                "--param",
                f"moment={as_of}",
                *lake_options,
            ).count()
            == expected_count
        )

    exported = {}
    for name, row_count in values(
        command("dashboard", tmp_path / "site", *lake_options),
        "extract_name",
        "row_count",
    ):
        (path,) = (tmp_path / "site" / name).glob("*.csv")
        exported[name] = list(csv.DictReader(path.read_text().splitlines()))
        assert len(exported[name]) == row_count
    assert [
        (row["pickup_date"], row["revenue_eur"]) for row in exported["daily_revenue"]
    ] == [
        ("2024-01-15", "5.0"),
        ("2024-02-01", ""),
    ]
    assert [row["yoy_growth_pct"] for row in exported["home_gdp"]] == ["", "100.0"]
    assert exported["headline"][0]["trips"] == "2"


def test_builds_single_table_and_runs_stream_by_name(spark, lake, tmp_path):
    write_inputs(tmp_path, taxi_trips=[make_trip(), make_trip(passenger_count=0.0)])
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIPS),
        tmp_path / "landing" / "a.parquet",
    )
    options = ["--namespace", lake.namespace, "--log-level", "WARNING"]
    main(["build", "quarantine_trips", "--input", str(tmp_path), *options])
    main(
        [
            "stream",
            "live_silver_trips",
            str(tmp_path / "landing"),
            "--until-drained",
            *options,
        ]
    )
    assert values(lake.sql("SELECT failed_rules FROM quarantine_trips")) == [
        "passengers_positive"
    ]
    assert values(lake.sql("SELECT trip_type FROM live_silver_trips")) == ["short"]


def test_jobs_are_listed_and_run_by_name(spark, command, tmp_path, capsys):
    main(["jobs", "--log-level", "WARNING"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    write_inputs(
        tmp_path, taxi_trips=[make_trip()] * 15 + [make_trip(total_amount=0.0)]
    )
    assert values(command("job", "trip_rejection_rate", "--input", tmp_path)) == [
        (16, 15, 1, 6.3)
    ]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_parameters_are_parsed_as_declared_types():
    raw_params = {"economies": "USA,XBZ", "years": "2020,2021"}
    assert parse_parameters(JOBS["economy_mart_run"], raw_params) == {
        "economies": ("USA", "XBZ"),
        "years": (2020, 2021),
    }
    assert parse_parameters(JOBS["tip_model"], {"split": "2024-03-01"}) == {
        "split": MARCH
    }
    with pytest.raises(ValueError, match="the choice is: split"):
        parse_parameters(JOBS["tip_model"], {"start": "2024-03-01"})


@pytest.mark.parametrize(
    "arguments",
    [[], ["refresh"], ["job", "none", "--input", "."], ["sql", "x", "--param", "y"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
