"""Reading CSV downloads, JSON answers and Parquet files. The broken bodies are made up for the tests."""

import csv
import io
import json
import os
import random
from collections import Counter
from datetime import UTC, date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat

from meterlake.sources import schemas
from meterlake.sources.fx_csv import parse_fx_quotes
from meterlake.sources.gdp_json import parse_gdp_pages, parse_gdp_records
from meterlake.sources.parquet import (
    SchemaMismatch,
    read_with_schema,
    read_with_schema_drift,
)
from meterlake.sources.raw import RawInputs
from tests.brute_force import parse_rates, parse_records
from tests.builders import (
    NAN,
    make_gdp_body,
    make_arrow_table,
    parse_datetime,
    make_fx_download,
    make_df,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
)
from tests.comparison import values


def make_quotes_df(spark, *bodies):
    return parse_fx_quotes(
        make_df(
            spark,
            [make_fx_download(n, body) for n, body in enumerate(bodies)],
            schemas.FX_DOWNLOADS,
        )
    )


def make_responses_df(spark, *bodies):
    return make_df(
        spark,
        [make_gdp_response(n, body) for n, body in enumerate(bodies)],
        schemas.GDP_RESPONSES,
    )


def test_rates_round_trip_across_csv_dialects(spark):
    rng, bodies, expected = random.Random(1), [], []
    for download_id in range(60):
        header = [
            "TIME_PERIOD",
            "OBS_VALUE",
            *(f'TIME_PERIOD,"{n}' for n in range(rng.choice([0, 3, 300]))),
        ]
        rng.shuffle(header)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        body = io.StringIO()
        writer = csv.DictWriter(body, header, quoting=quoting, lineterminator=line_end)
        writer.writeheader()
        for day_offset in range(rng.randrange(8)):
            day = date(2024, 2, 26) + timedelta(day_offset)
            rate = rng.lognormvariate(0, 20)
            noise = {
                name: "".join(rng.choices('a1é ,"%\\', k=rng.randrange(5)))
                for name in header
            }
            writer.writerow(noise | {"TIME_PERIOD": day, "OBS_VALUE": rate})
            expected.append((download_id, day, rate))
        bodies.append(rng.choice(["", "\N{BYTE ORDER MARK}"]) + body.getvalue())
    assert (
        values(make_quotes_df(spark, *bodies), "download_id", "date", "exchange_rate")
        == expected
    )


def test_fx_parser_matches_python_csv_on_sample_downloads(spark, larger_input):
    downloads_df = RawInputs(spark, larger_input).fx_downloads
    expected = [
        (n, *line)
        for n, body in values(downloads_df, "download_id", "body")
        for line in parse_rates(body)
    ]
    assert Counter(
        values(parse_fx_quotes(downloads_df), "download_id", "date", "exchange_rate")
    ) == Counter(expected)


def test_gdp_parser_matches_python_json_on_sample_and_fuzzed_responses(
    spark, larger_input
):
    rng = random.Random(12)
    bodies = values(RawInputs(spark, larger_input).gdp_responses, "body")
    valid_body = make_gdp_body(
        record("Aé", 2020, 12345678901234567.5),
        record("B", 2021, "1e5"),
        record("C", 2022, -3e-40),
    )
    for _ in range(5000):
        offset = rng.randrange(len(valid_body) + 1)
        noise = "".join(rng.choices("[]{}\",:\\ \t\n0e.-+/'u", k=rng.randrange(3)))
        bodies.append(
            valid_body[:offset] + noise + valid_body[offset + rng.randrange(3) :]
        )
    expected = [
        (n, *fields) for n, body in enumerate(bodies) for fields in parse_records(body)
    ]
    actual = values(
        parse_gdp_records(make_responses_df(spark, *bodies)),
        "response_id",
        "country_code",
        "year",
        "gdp_usd",
    )
    assert Counter(actual) == Counter(expected)


def test_invalid_date_drops_row_and_invalid_rate_becomes_null(spark):
    body = make_rates_csv(
        "2024-02-30,1",
        "2024-1-5,1",
        ",1",
        "",
        " 2024-01-02 , 1.5 ",
        '2024-01-03,"1,5"',
        "2024-01-04",
    )
    assert values(make_quotes_df(spark, body), "date", "exchange_rate") == [
        (date(2024, 1, 2), 1.5),
        (date(2024, 1, 3), None),
        (date(2024, 1, 4), None),
    ]


def test_unclosed_quote_does_not_affect_other_lines(spark):
    body = (
        'TITLE,TIME_PERIOD,OBS_VALUE\n"open,2024-01-02,1\n'
        + '"a""' * 20_000
        + "\nshut,2024-01-03,2\r"
    )
    assert values(make_quotes_df(spark, body), "date", "exchange_rate") == [
        (date(2024, 1, 3), 2.0)
    ]


def test_downloads_missing_required_columns_yield_no_quotes(spark):
    assert make_quotes_df(
        spark, None, "", "<html></html>", "TIME_PERIOD, OBS_VALUE\n2024-01-02,1"
    ).isEmpty()


def test_records_with_unparseable_fields_are_retained(spark):
    body = make_gdp_body(
        record("A", 2020, 1.5),
        record("", "2021Q3", " 7 "),
        record(None, None, ".."),
        "no record",
        {},
    )
    assert values(
        parse_gdp_records(make_responses_df(spark, body)),
        "record_no",
        "country_code",
        "year",
        "gdp_usd",
    ) == [
        (0, "A", 2020, 1.5),
        (1, "", None, 7.0),
        (2, None, None, None),
        (4, None, None, None),
    ]


def test_malformed_json_body_yields_no_records(spark):
    valid_body = make_gdp_body(record("A", 2020, 1))
    suffixes = ("x", "]", ",1", ',"end"', ',"end"]', valid_body)
    malformed_df = make_responses_df(
        spark,
        None,
        "",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        *(valid_body + suffix for suffix in suffixes),
    )
    assert values(parse_gdp_records(malformed_df), "response_id") == []
    assert set(values(parse_gdp_pages(malformed_df), "page", "records")) == {
        (None, None)
    }


def test_gdp_parser_tolerates_duplicate_keys_and_large_unused_field(spark):
    valid_body = make_gdp_body(record("A", 2020, 1), record("A", 2021, 2))
    duplicate_key_df = make_responses_df(
        spark, valid_body.replace('"date"', '"unit": "", "unit": "x", "date"')
    )
    filler = repeat(col("response_id").cast("string"), 130 * 2**20)
    padded_body = concat(lit(valid_body[:-1] + ', "'), filler, lit('"]'))
    assert values(parse_gdp_pages(duplicate_key_df), "page", "records") == [(1, 2)]
    for responses_df in (
        duplicate_key_df,
        duplicate_key_df.withColumn("body", padded_body),
    ):
        assert values(parse_gdp_records(responses_df), "gdp_usd") == [1.0, 2.0]


def test_json_embedded_in_string_is_not_parsed(spark):
    gdp_record = record("[A", 2020, 1, name='{"B"')
    responses_df = make_responses_df(
        spark,
        json.dumps([{}, json.dumps([gdp_record])]),
        make_gdp_body(json.dumps(gdp_record), gdp_record),
    )
    assert values(
        parse_gdp_records(responses_df), "record_no", "country_code", "country_name"
    ) == [(1, "[A", '{"B"')]


def test_reads_responses_from_raw_csv_and_json_files(spark, tmp_path):
    files = {
        "fx_downloads/USD/EUR/a.csv": make_rates_csv("2024-01-02,1.1"),
        "gdp_responses/first/page1.json": make_gdp_body(record("A", 2020, 1)),
        "gdp_responses/first/page2.json": make_gdp_body(record("A", 2021, 2)),
    }
    fetched_at = parse_datetime("2024-03-10 02:30")
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (0, fetched_at.replace(tzinfo=UTC).timestamp()))
    inputs = RawInputs(spark, tmp_path)
    quotes = values(
        parse_fx_quotes(inputs.fx_downloads),
        "base_currency",
        "target_currency",
        "exchange_rate",
        "fetched_at",
    )
    assert quotes == [("USD", "EUR", 1.1, fetched_at)]
    assert values(parse_gdp_records(inputs.gdp_responses), "year", "gdp_usd") == [
        (2020, 1.0),
        (2021, 2.0),
    ]
    assert len(set(values(inputs.gdp_responses, "request_id"))) == 1


def test_strict_reader_reports_all_schema_mismatches(spark, tmp_path):
    trips = make_arrow_table([make_trip()], schemas.TRIPS).drop_columns(
        ["extra", "vendorid"]
    )
    pq.write_table(
        trips.append_column("VendorID", pa.array(["1"])), tmp_path / "a.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="vendorid should be bigint but is string; extra .* is absent",
    ):
        read_with_schema(spark, str(tmp_path), schemas.TRIPS)


@pytest.mark.parametrize("files", [1, 100])
def test_detects_column_missing_from_single_file(spark, tmp_path, files):
    trips = make_arrow_table([make_trip()], schemas.TRIPS)
    for file_index in range(files):
        pq.write_table(trips, tmp_path / f"{file_index}.parquet")
    pq.write_table(trips.drop_columns("extra"), tmp_path / "short one.parquet")
    spark.sparkContext.setJobGroup(tmp_path.name, "")
    with pytest.raises(SchemaMismatch, match="short one.parquet: extra"):
        read_with_schema(spark, str(tmp_path), schemas.TRIPS)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name)) <= 4


def test_distinguishes_missing_from_all_null_columns_for_every_type(spark, tmp_path):
    all_null_table = make_arrow_table([{}], schemas.TRIPS)
    pq.write_table(all_null_table, tmp_path / "a.parquet")
    assert read_with_schema(spark, str(tmp_path), schemas.TRIPS).count() == 1
    pq.write_table(all_null_table.select(["vendorid"]), tmp_path / "b.parquet")
    with pytest.raises(
        SchemaMismatch, match=f"b.parquet: {', '.join(schemas.TRIPS.names[1:])} absent"
    ):
        read_with_schema(spark, str(tmp_path), schemas.TRIPS)


def test_schema_drift_is_resolved_per_file(spark, tmp_path):
    pickup = parse_datetime("2024-03-10 02:30")
    pq.write_table(
        pa.table({"RatecodeID": [2.0, NAN], "remark": ["a", "b"]}),
        tmp_path / "a.parquet",
    )
    tz_aware_data = {schemas.PICKUP: [pickup.replace(tzinfo=UTC)], "ratecodeid": ["5"]}
    pq.write_table(pa.table(tz_aware_data), tmp_path / "b.parquet")
    trips_df = read_with_schema_drift(spark, str(tmp_path), schemas.TRIPS)
    assert (
        trips_df.drop("source_file").schema.simpleString()
        == schemas.TRIPS.simpleString()
    )
    assert values(trips_df, "source_file", "ratecodeid", schemas.PICKUP) == [
        ("a.parquet", 2, None),
        ("a.parquet", None, None),
        ("b.parquet", 5, pickup),
    ]


@pytest.mark.parametrize("value", [1.5, 2**31, "two", float("inf")])
def test_read_fails_on_lossy_or_invalid_cast(spark, tmp_path, value):
    pq.write_table(pa.table({"ratecodeid": [value]}), tmp_path / "a.parquet")
    with pytest.raises(PySparkException, match="ratecodeid: int cannot hold"):
        read_with_schema_drift(spark, str(tmp_path), schemas.TRIPS).collect()
