"""Registry of standalone jobs that read an input directory and reports that read stored lakehouse tables."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import (
    dashboard,
    demand,
    economies,
    estimates,
    hotspots,
    rates,
    revenue,
    routes,
)
from meterlake.models import anomalies, duration, forecast, tariff, tips, waiting_points
from meterlake.plans import (
    bronze,
    deliveries,
    dimensions,
    economy_mart,
    gold,
    history,
    incremental,
    layouts,
    rate_updates,
    refresh,
    silver,
    tables,
)
from meterlake.quality import feeds, reconciliation
from meterlake.quality import trips as trip_checks
from meterlake.sources.lakehouse import Lakehouse
from meterlake.streaming import rates as rate_streams
from meterlake.streaming import trips as trip_streams

Job = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    bronze,
    silver,
    gold,
    refresh,
    history,
    dimensions,
    layouts,
    economy_mart,
)
_UPDATE_MODULES = (deliveries, rate_updates, incremental)
_CHECK_MODULES = (trip_checks, feeds, reconciliation)
_REPORT_MODULES = (
    demand,
    revenue,
    routes,
    hotspots,
    rates,
    economies,
    estimates,
    dashboard,
)
_STREAM_MODULES = (trip_streams, rate_streams)
_MODEL_MODULES = (tariff, duration, tips, waiting_points, forecast, anomalies)

# A job is any public function whose first two parameters are named spark and input_dir.
JOBS: dict[str, Job] = {
    name: function
    for module in _PLAN_MODULES
    + _UPDATE_MODULES
    + _CHECK_MODULES
    + _REPORT_MODULES
    + _STREAM_MODULES
    + _MODEL_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}

# Maps each job that can also run on stored tables to its transformation and input tables.
STORED_REPORTS = {
    "payment_summary": (gold.aggregate_revenue_by_payment, tables.FACT_ENRICHED),
    "payment_mix_monthly": (revenue.payment_mix, tables.FACT_DAILY),
    "revenue_calendar_rollup": (
        revenue.roll_up_calendar,
        tables.FACT_DAILY,
        tables.DIM_DATE,
    ),
    "dim_date_coverage": (
        reconciliation.compute_calendar_coverage,
        tables.DIM_DATE,
        tables.FACT_DAILY,
    ),
    "daily_revenue_eur": (
        revenue.convert_to_euros,
        tables.FACT_DAILY,
        tables.FX_HISTORY,
    ),
    "monthly_revenue_by_currency": (
        revenue.convert_to_all_currencies,
        tables.FACT_DAILY,
        tables.SILVER_FX,
    ),
    "annual_revenue_vs_gdp": (
        economies.compare_revenue_to_gdp,
        tables.SILVER_TRIPS_ALL,
        tables.SILVER_GDP,
    ),
    "zone_daily_series": (demand.compute_daily_demand_by_zone, tables.SILVER_TRIPS),
    "zone_monthly_growth": (demand.compute_monthly_growth_by_zone, tables.SILVER_TRIPS),
    "weekday_hour_demand": (demand.compute_demand_by_hour_of_week, tables.SILVER_TRIPS),
    "trip_type_profile": (demand.compute_duration_profile, tables.SILVER_TRIPS),
    "peak_concurrent_trips": (
        demand.compute_daily_peak_concurrency,
        tables.SILVER_TRIPS,
    ),
    "fare_long_series": (revenue.compute_fare_per_mile_by_second, tables.SILVER_TRIPS),
    "fare_model_monthly": (tariff.fit_monthly_tariffs, tables.SILVER_TRIPS),
    "top_routes_monthly": (
        routes.find_busiest_routes,
        tables.SILVER_TRIPS,
        tables.DIM_ZONE,
    ),
    "borough_flows": (
        routes.compute_borough_flows,
        tables.SILVER_TRIPS,
        tables.DIM_ZONE,
    ),
    "route_fare_outliers": (routes.find_fare_outliers, tables.SILVER_TRIPS),
    "zone_flow_rank": (routes.rank_zones, tables.SILVER_TRIPS),
    "pickup_hotspots": (hotspots.find_hotspots, tables.SILVER_TRIPS_GEO),
    "approx_distinct_routes": (estimates.distinct_routes, tables.ROUTE_SKETCHES),
    "trip_dedup": (trip_checks.deduplicate_trips, tables.SILVER_TRIPS),
    "trip_late_arrivals": (trip_checks.count_late_arrivals, tables.SILVER_TRIPS),
    "trip_file_drift": (trip_checks.detect_file_drift, tables.SILVER_TRIPS),
    "trip_charge_mismatches": (
        trip_checks.summarize_charge_mismatches,
        tables.SILVER_TRIPS,
    ),
    "fx_latest_rates": (rates.get_latest_days, tables.SILVER_FX),
    "fx_gap_report": (silver.summarize_rate_gaps, tables.SILVER_FX),
    "fx_stale_runs": (feeds.find_stale_periods, tables.SILVER_FX),
    "fx_monthly_summary": (rates.compute_monthly_rate_stats, tables.FX_HISTORY),
    "fx_exponential_smoothing": (rates.compute_smoothed_rates, tables.FX_HISTORY),
    "fx_cross_rate_check": (feeds.compute_cross_rate_deviations, tables.FX_HISTORY),
    "gdp_latest_growth": (silver.get_latest_growth, tables.SILVER_GDP),
    "gdp_year_grid": (economies.forward_fill_gdp, tables.SILVER_GDP),
    "gdp_eur_ranking": (economies.rank_economies, tables.SILVER_GDP, tables.FX_HISTORY),
    "gdp_point_in_time": (economies.get_gdp_as_of, tables.GDP_HISTORY),
    "economy_mart_run": (
        economy_mart.build_economy_report,
        *economy_mart.REPORT_TABLES,
    ),
}


def run_stored_report(lake: Lakehouse, name: str, **parameters: Any) -> DataFrame:
    """Compute the named job's result from the stored tables instead of the raw inputs."""
    transformation, *input_tables = STORED_REPORTS[name]
    if missing := [table.name for table in input_tables if not lake.exists(table)]:
        raise LookupError(f"{name} needs {' and '.join(missing)} to be built first.")
    return transformation(
        *(lake.read(table).drop(*tables.AUDIT_COLUMNS) for table in input_tables),
        **parameters,
    )


def parse_parameters(
    function: Callable, raw_values: Mapping[str, str]
) -> dict[str, Any]:
    """Parse a job's or report's optional parameters from strings. Lists are comma-separated and mappings are JSON."""
    parameters = inspect.signature(function).parameters.values()
    optional_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]
    if unknown := sorted(set(raw_values) - set(optional_names)):
        raise ValueError(
            f"There is no parameter {unknown[0]}; the choice is: {', '.join(optional_names) or 'none'}."
        )
    type_hints = get_type_hints(function)
    return {
        name: _parse_value(text, type_hints[name]) for name, text in raw_values.items()
    }


def _parse_value(text: str, type_hint: Any) -> Any:
    if get_origin(type_hint) is UnionType:
        return _parse_value(text, get_args(type_hint)[0]) if text else None
    if get_origin(type_hint) is Mapping:
        return json.loads(text)
    if get_origin(type_hint):
        return tuple(
            _parse_value(item, get_args(type_hint)[0]) for item in text.split(",")
        )
    return (
        type_hint.fromisoformat(text)
        if type_hint in (date, datetime)
        else type_hint(text)
    )
