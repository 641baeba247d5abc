"""Lakehouse table definitions, including keys and partitioning."""

from dataclasses import replace

from meterlake.sources.fx_csv import CURRENCY_PAIR
from meterlake.sources.lakehouse import Table

# Audit columns recording when each layer wrote a row.
INGESTED_AT = "ingestion_timestamp"
CLEANED_AT = "silver_processed_timestamp"
AGGREGATED_AT = "fact_ingestion_timestamp"
AUDIT_COLUMNS = (INGESTED_AT, CLEANED_AT, AGGREGATED_AT)

FACT_GRAIN = ("pickup_date", "payment_type")
RATE_KEY = (*CURRENCY_PAIR, "date")
GDP_KEY = ("country_code", "year")


def _define_rate_table(name: str, partition_expr: str) -> Table:
    """Define a rate table partitioned by period and bucketed by currency pair.

    Periods are cyclic, so mistyped years cannot inflate the partition count.
    """
    return Table(
        name,
        key=RATE_KEY,
        partition="rate_part",
        partition_from=partition_expr,
        small=True,
        bucket_by=CURRENCY_PAIR,
    )


# Trips are partitioned by source file month because reloads happen per monthly file. Partitioning by pickup time
# would make every task write many small files because of late-arriving trips and bad timestamps.
BRONZE_TRIPS = Table("bronze_trips", partition="file_month")
BRONZE_GDP = Table("bronze_gdp")
BRONZE_FX = _define_rate_table("bronze_fx", "quarter(date)")

SILVER_TRIPS = Table("silver_trips", partition="file_month")
SILVER_TRIPS_GEO = Table(
    "silver_trips_geo", partition="file_year", partition_from="year(file_month)"
)
SILVER_TRIPS_ALL = Table("silver_trips_all_layouts", partition="layout")
SILVER_GDP = Table("silver_gdp", key=GDP_KEY)
SILVER_FX = _define_rate_table("silver_fx", "quarter(date)")
QUARANTINE_TRIPS = Table(
    "quarantine_trips", partition="file_year", partition_from="year(file_month)"
)
FX_HISTORY = _define_rate_table("fx_history", "year(date) % 10")
GDP_HISTORY = Table("gdp_history", key=(*GDP_KEY, "version_no"))
# Full results of the silver layer's quality checks. The log shows only the first rows.
CHECK_GDP_GROWTH = Table("check_gdp_latest_growth", key=GDP_KEY)
CHECK_FX_GAPS = Table("check_fx_gaps", key=CURRENCY_PAIR)

DIM_DATE = Table("dim_date", key=("date_id",))
DIM_ZONE = Table("dim_zone", key=("locationid",))
DIM_CURRENCY = Table("dim_currency", key=("currency_key",))
DIM_GDP_COUNTRY = Table("dim_gdp_country", key=("country_key",))
FACT_DAILY = Table(
    "fact_taxi_daily",
    key=FACT_GRAIN,
    partition="pickup_year",
    partition_from="year(pickup_date)",
    small=True,
)
FACT_ENRICHED = replace(FACT_DAILY, name="fact_taxi_daily_enriched")
FACT_SUBTOTALS = Table(
    "fact_taxi_daily_subtotals", key=("file_month", *FACT_GRAIN), partition="file_month"
)
FACT_GDP = Table("fact_gdp_yearly", key=("country_key", "year"))
FACT_FX = Table("fact_fx_daily", key=RATE_KEY)
ROUTE_SKETCHES = Table("route_sketches_daily", key=("pickup_date",))
