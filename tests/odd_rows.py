"""Rows at the edges of every rule. All are made up for the tests, the corrupted bodies included."""

from __future__ import annotations

import json
from datetime import date, timedelta

from meterlake.sources import schemas
from tests.builders import (
    FEBRUARY,
    NAN,
    make_gdp_body,
    parse_datetime,
    make_fx_download,
    make_geo_trip,
    make_rates_csv,
    record,
    make_gdp_response,
    make_trip,
    make_zone,
)

# Greater than every ID in the sample tables.
_FIRST_ID = 10**12


def make_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "taxi_trips": _make_trips(),
        "taxi_trips_geo": _make_geo_trips(),
        "taxi_zones": _make_zones(),
        "gdp_responses": _make_gdp_responses(),
        "fx_downloads": _make_fx_downloads(),
    }


def _make_trips() -> list[dict]:
    double_columns = [
        field.name for field in schemas.TRIPS if field.dataType.typeName() == "double"
    ]
    base_pickup = parse_datetime("2022-05-01 09:00")
    return [
        # Data skew: combined with the sample trips, these duplicates make up a third of the table.
        *[make_trip("2024-11-05 17:30")] * 1900,
        *(
            make_trip(**{name: None})
            for name in schemas.TRIPS.names
            if name != "file_month"
            for _ in range(2)
        ),
        *(
            make_trip(**{name: value})
            for name in double_columns
            for value in (NAN, 0.0, -0.0, -10.0)
        ),
        *(
            make_trip(seconds=seconds)
            for seconds in (-1, 0, 0.000001, 899, 900, 2700, 2701, 3 * 86_400)
        ),
        *(
            make_trip(payment_type=code)
            for code in (-(2**31), -1, *range(8), 2**31 - 1)
        ),
        *(
            make_trip(pulocationid=code, dolocationid=-code)
            for code in (0, -5, 2**62)
            for _ in range(3)
        ),
        *(make_trip(store_and_fwd_flag=flag) for flag in ("n", " N", "")),
        make_trip("2024-01-15 08:00:00.9", 899.2),
        # A trip that starts when the default trip ends, a duplicate in the next file, a correction and a reversal.
        make_trip("2024-01-15 08:10"),
        make_trip(file_month=FEBRUARY),
        make_trip(file_month=FEBRUARY, tip_amount=3.0, total_amount=11.0),
        make_trip(vendorid=None, total_amount=-10.0),
        # New York DST transitions, calendar range boundaries and far out-of-range timestamps.
        make_trip("2024-03-10 01:55", 1800),
        make_trip("2024-03-10 02:30:00.5"),
        make_trip("2024-11-03 00:55", 7200),
        *(
            make_trip(day)
            for day in (
                "2018-12-31 23:59:59.9",
                "2019-01-01",
                "2026-12-31 23:59",
                "2027-01-01",
            )
        ),
        make_trip("1969-12-31 23:59:58.5", 2),
        make_trip("0001-01-01 00:40"),
        make_trip("2099-01-01"),
        # A file with no valid trips, and months where collinear features leave no unique best-fit tariff.
        make_trip(file_month=date(2022, 12, 1), total_amount=0.0),
        *(
            make_trip(
                base_pickup + timedelta(hours=n),
                120 * n,
                trip_distance=n / 2,
                fare_amount=3.0 + n,
            )
            for n in range(1, 41)
        ),
        *(make_trip("2022-06-01", 60 * n, fare_amount=3.0 + n) for n in range(1, 41)),
    ]


def _make_geo_trips() -> list[dict]:
    return [
        *[make_geo_trip(-73.9012, 40.7034)] * 400,
        *(
            make_geo_trip(**{name: None})
            for name in schemas.GEO_TRIPS.names
            if name != "file_month"
        ),
        *(
            make_geo_trip(**{name: value})
            for name in schemas.COORDINATE_COLUMNS
            for value in (NAN, 0.0)
        ),
        *(
            make_geo_trip(**{name: NAN})
            for name in (
                "trip_distance",
                "passenger_count",
                "total_amount",
                "tip_amount",
            )
        ),
        *(
            make_geo_trip(longitude)
            for longitude in (-74.0500001, -74.0499999, -73.7500001, -73.7499999)
        ),
        make_geo_trip(40.75, -73.98),
        make_geo_trip(trip_distance=-1.0),
        # A long diagonal chain of dense grid cells.
        *(
            make_geo_trip(-74.0411 + step / 256, 40.8911 - step / 256)
            for step in range(40)
            for _ in range(2)
        ),
    ]


def _make_zones() -> list[dict]:
    west = -74.0301
    east = -73.8003
    south = 40.6002
    north = 40.8804
    return [
        make_zone(
            -5,
            [(west, south), (east, north), (east, south), (west, north)],
            borough="unknown",
            zone_name="Bow tie",
        ),
        make_zone(0, [(west, south), (east, north)], zone_name="A line"),
        make_zone(-6, [(west, south), (east, south), (east, NAN), (west, north)]),
        make_zone(-7, [(west, south), (east, south), (None, north), (west, north)]),
        make_zone(-8, []),
        make_zone(
            _FIRST_ID,
            [(-80.0, 40.0), (-70.0, 40.0), (-75.0, 40.95)],
            zone_name="Far larger than the city",
        ),
    ]


def _make_gdp_responses() -> list[dict]:
    valid_body = make_gdp_body(record("ODD", 2020, 1e9))
    nested_record = {
        "extra": {"date": "1999", "value": 5, "countryiso3code": "NO"},
        **record("ODD", 2016, 3e9, 'Ö "dd"'),
    }
    values = (
        1e9,
        0,
        5e8,
        -2e9,
        1.005e9,
        None,
        " 1234.5 ",
        "..",
        "1e3",
        "NaN",
        "1,5",
        True,
        [1],
        10**22,
    )
    bodies = [
        *(
            None,
            "",
            "<html>busy</html>",
            "[]",
            "{}",
            "null",
            '[{"message": "no such code"}]',
            valid_body[:-1],
            valid_body + "]",
        ),
        *(
            '[{"page": 1, "pages": 1, "total": 0}, null]',
            make_gdp_body(),
            f" {valid_body}\n",
            valid_body + valid_body,
        ),
        make_gdp_body(
            *(record("VAL", 2000 + index, value) for index, value in enumerate(values))
        ),
        make_gdp_body(
            *(
                record("ODD", year, 2e9)
                for year in (None, "2021Q3", "999", " 2020", "0007", 2011, 2014)
            )
        ),
        make_gdp_body(
            *(record(code, 2020, 4e9) for code in (None, "", "odd", "ODD ", "TIE"))
        ),
        make_gdp_body(
            record("ODD", 2020, 7e9),
            record("ODD", 2020, 8e9),
            {},
            None,
            3,
            "text",
            [record("NO", 2020, 1)],
        ),
        json.dumps(
            [{"total": 1, "pages": 1, "page": "1"}, [nested_record], "a third element"],
            indent=2,
        ),
    ]
    revisions = [
        ("01", 1e9),
        ("03", 1e9),
        ("05", None),
        ("05", 2e9),
        ("08", None),
        ("09", 1e9),
        ("02", 3e9),
    ]
    pages = [(1, 2), (1, 1), (3, 1)]
    return [
        *(make_gdp_response(_FIRST_ID + n, body) for n, body in enumerate(bodies)),
        *(
            make_gdp_response(
                _FIRST_ID + 100 + n,
                make_gdp_body(record("REV", 2020, value)),
                f"2024-{month}-01",
            )
            for n, (month, value) in enumerate(revisions)
        ),
        *(
            make_gdp_response(
                _FIRST_ID + 200 + n,
                make_gdp_body(*[{}] * size, page=page, pages=3, total=3),
                request_id=-1,
            )
            for n, (page, size) in enumerate(pages)
        ),
    ]


def _make_fx_downloads() -> list[dict]:
    values = (
        "",
        "NaN",
        "-",
        "0",
        " 1.5 ",
        '"1.25"',
        '"1,5"',
        "1e-2",
        "-3",
        "1e999",
        "Infinity",
        "1.5d",
        ".5",
        "2.",
    )
    dates = (
        "",
        "2024-02-30",
        "2024-2-3",
        "03.02.2024",
        " 2024-02-29 ",
        '"2024-03-05"',
        "2024-03-06T00",
        "2023-12-31",
    )
    malformed_bodies = (
        None,
        "",
        "<html>busy</html>",
        "time_period,obs_value\n2024-01-02,1",
        "\n" + make_rates_csv("2024-01-02,1"),
    )
    quoted_csv = '﻿"OBS_VALUE",TITLE,TIME_PERIOD\r\n2,"a ""b"", c",2024-03-01\r\n \r\n3,,2024-03-09\r\n4,"cut, of'
    downloads = [
        *(
            (body, "2024-06-01", "BAD/EUR")
            for body in (
                *malformed_bodies,
                make_rates_csv(),
                make_rates_csv(" ", ""),
                make_rates_csv("x,1"),
            )
        ),
        (
            make_rates_csv(
                *(f"2024-01-{day + 1:02},{value}" for day, value in enumerate(values))
            ),
            "2024-06-01",
            "VAL/EUR",
        ),
        (
            make_rates_csv(*(f"{day},1.5" for day in dates), "2024-03-10"),
            "2024-06-01",
            "DAY/EUR",
        ),
        (quoted_csv, "2024-06-01", "usd/EUR"),
        (make_rates_csv("2024-01-01,", "2024-01-09,"), "2024-06-01", "EUR/EUR"),
        (
            make_rates_csv(
                "2024-09-02,1", "2024-09-02,2", "2024-09-04,3", "2024-09-20,4"
            ),
            "2024-09-30",
            "REV/USD",
        ),
        (
            make_rates_csv("2024-09-04,", "2024-08-30,6", "2025-01-03,7"),
            "2024-10-01",
            "REV/USD",
        ),
        (make_rates_csv("2024-08-30,8"), "2024-10-01", "REV/USD"),
        (make_rates_csv("2024-09-02,9", "2024-09-04,9"), "2024-09-05", "REV/USD"),
    ]
    return [make_fx_download(_FIRST_ID + n, *args) for n, args in enumerate(downloads)]
