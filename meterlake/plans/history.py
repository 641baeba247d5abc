"""Full history tables for exchange rates and GDP values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions.clock import timestamp_ntz_literal
from meterlake.operators.dedup import get_latest_per_key, build_scd2_versions
from meterlake.plans.bronze import get_latest_quotes
from meterlake.plans.run import RunContext
from meterlake.plans.silver import filter_identified_records
from meterlake.plans.tables import GDP_KEY, FX_HISTORY, GDP_HISTORY
from meterlake.sources.fx_csv import parse_fx_quotes
from meterlake.sources.gdp_json import RECORD_ORDER, parse_gdp_records


def build_gdp_versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of GDP per country and year, with a validity interval for each version."""
    fetched_at, *tiebreakers = RECORD_ORDER
    gdp_values = filter_identified_records(records).select(
        *GDP_KEY, "gdp_usd", *RECORD_ORDER
    )
    latest_per_fetch = get_latest_per_key(
        gdp_values, [*GDP_KEY, fetched_at], tiebreakers
    )
    return build_scd2_versions(latest_per_fetch, GDP_KEY, fetched_at, "gdp_usd")


def gdp_as_known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """Return GDP values as of a wall-clock timestamp, for reproducing point-in-time reports."""
    as_of = timestamp_ntz_literal(moment)
    is_effective = (col("valid_from") <= as_of) & (
        col("is_current") | (as_of < col("valid_to"))
    )
    return versions.filter(is_effective).select(*GDP_KEY, "gdp_usd")


def build_fx_history(run: RunContext) -> int:
    """Overwrite ``fx_history`` with the latest quotes across all saved downloads."""
    return run.publish(
        FX_HISTORY, get_latest_quotes(parse_fx_quotes(run.inputs.fx_downloads))
    )


def build_gdp_history(run: RunContext) -> int:
    """Overwrite ``gdp_history`` with the versions from all saved API responses."""
    return run.publish(
        GDP_HISTORY, build_gdp_versions(parse_gdp_records(run.inputs.gdp_responses))
    )


def gdp_revision_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return every published version of each GDP value."""
    run = RunContext.open(spark, input_dir)
    build_gdp_history(run)
    return run.lake.read(GDP_HISTORY)
