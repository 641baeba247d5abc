"""Edge case tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_add

from meterlake.functions import clock, keys, labels, numbers, text
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.operators.surrogate_keys import with_surrogate_key
from tests.builders import parse_datetime
from tests.comparison import values


def apply(spark, expression, inputs, schema):
    """Evaluate the expression for each input and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        create_arrow_dataframe(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps(spark, expression, cases, schema):
    assert (
        dict(zip(cases, apply(spark, expression, cases, schema), strict=True)) == cases
    )


def test_minutes_between_counts_whole_wall_clock_seconds(spark):
    cases = {
        (
            parse_datetime("2024-01-01 00:00:00.1"),
            parse_datetime("2024-01-01 00:00:00.5"),
        ): 0.0,
        (
            parse_datetime("2024-01-01 00:00:00.8"),
            parse_datetime("2024-01-01 00:00:01.2"),
        ): 0.02,
        (
            parse_datetime("2024-01-01 00:00:00.9"),
            parse_datetime("2024-01-01 00:15:00.1"),
        ): 15.0,
        (parse_datetime("2024-03-10 01:30"), parse_datetime("2024-03-10 03:30")): 120.0,
        (
            parse_datetime("1969-12-31 23:59:59.5"),
            parse_datetime("1970-01-01 00:00:00.5"),
        ): 0.02,
        (parse_datetime("2024-01-01"), None): None,
    }
    assert_maps(
        spark,
        clock.minutes_between("a", "b"),
        cases,
        "a timestamp_ntz, b timestamp_ntz",
    )


def test_minutes_between_matches_half_up_rounding_for_every_second_of_two_days(spark):
    start = clock.timestamp_ntz_literal(parse_datetime("2024-01-01"))
    trips_df = spark.range(2 * 86_400).withColumns(
        {"a": start, "b": timestamp_add("SECOND", "id", start)}
    )
    assert trips_df.filter(
        clock.minutes_between("a", "b") != F.round(col("id") / 60, 2)
    ).isEmpty()


def test_floor_time_preserves_an_hour_in_the_session_time_zone_dst_gap(spark):
    cases = {
        parse_datetime("2024-03-10 02:59:59.9"): parse_datetime("2024-03-10 02:00"),
        parse_datetime("1969-12-31 23:59:59.9"): parse_datetime("1969-12-31 23:00"),
    }
    assert_maps(spark, clock.floor_time("t", clock.HOUR), cases, "t timestamp_ntz")


def test_medium_duration_band_has_inclusive_bounds(spark):
    cases = {
        0.0: "short",
        14.98: "short",
        15.0: "medium",
        45.0: "medium",
        45.02: "long",
    }
    assert_maps(spark, labels.duration_band("minutes"), cases, "minutes double")


def test_silver_and_gold_use_different_payment_type_labels(spark):
    silver_labels = {
        1: "Credit card",
        3: "No charge",
        5: "Unknown",
        6: "Unknown",
        0: "Unknown",
        None: "Unknown",
    }
    gold_labels = {
        1: "Credit Card",
        3: "No Charge",
        5: "Unknown",
        6: "Voided Trip",
        0: "Other",
        None: "Other",
    }
    assert_maps(
        spark, labels.SILVER_PAYMENT_LABELS.of("code"), silver_labels, "code int"
    )
    assert_maps(spark, labels.PAYMENT_NAMES.of("code"), gold_labels, "code int")


def test_fact_keys_are_unique_for_extreme_dates_and_codes(spark):
    days = (date.min, date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2), date.max)
    natural_keys = [
        (day, code) for day in days for code in (None, -(2**31), -1, 0, 1, 2**31 - 1)
    ]
    fact_keys = apply(
        spark, keys.date_and_code_key("day", "code"), natural_keys, "day date, code int"
    )
    assert len(set(fact_keys) - {None}) == len(natural_keys)


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    codes_df = spark.range(100).selectExpr("string(id) AS code")
    # Leave only two bits for the hash to force collisions.
    keyed_rows = values(with_surrogate_key(codes_df, "code", "key", tie_bits=62))
    assert len({key for key, _ in keyed_rows}) == 100
    assert (
        values(with_surrogate_key(codes_df.repartition(3), "code", "key", tie_bits=62))
        == keyed_rows
    )


def test_surrogate_keys_are_stable_when_codes_are_added(spark):
    small_df, large_df = (
        with_surrogate_key(
            spark.range(n).selectExpr("string(id) AS code"), "code", "key"
        )
        for n in (5, 500)
    )
    assert set(values(small_df)) < set(values(large_df))


def test_growth_pct_is_null_for_null_inputs_or_a_zero_previous_value(spark):
    cases = {
        (3.0, 2.0): 50.0,
        (1.0, -2.0): -150.0,
        (1.0, 0.0): None,
        (1.0, None): None,
        (None, 1.0): None,
    }
    assert_maps(
        spark,
        numbers.growth_pct(col("now"), col("before")),
        cases,
        "now double, before double",
    )


def test_log_scale_buckets_preserve_sort_order(spark):
    ascending = [
        float("-inf"),
        -1e308,
        -2.0,
        -1e-300,
        0.0,
        1e-300,
        1.0,
        1.05,
        1e308,
        float("inf"),
    ]
    buckets = apply(spark, numbers.log_scale_bucket("x"), ascending, "x double")
    assert buckets == sorted(buckets)
    assert buckets[6] < buckets[7]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "1": 1.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "1E3": 1000.0,
        "0": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1 5",
        "1.5d",
        "0x1p3",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert_maps(
        spark,
        text.parse_decimal(col("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
        "x string",
    )


def test_parse_year_accepts_only_four_digits(spark):
    cases = {"2021": 2021, "0007": 7} | dict.fromkeys(
        ["999", "20210", " 2021", "2021\n", "2021Q3", "-202", "", None]
    )
    assert_maps(spark, text.parse_year(col("x")), cases, "x string")
