"""Streaming job that maintains the rate board, the latest exchange rate per currency pair, from FX downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.numbers import growth_pct
from meterlake.operators.ranking import get_top_n_per_group
from meterlake.plans.bronze import get_latest_quotes
from meterlake.plans.run import RunContext
from meterlake.sources.fx_csv import LINE_ORDER, CURRENCY_PAIR, parse_fx_quotes
from meterlake.sources.lakehouse import Lakehouse, Table
from meterlake.streaming.arrivals import replay
from meterlake.streaming.sinks import update_stream

LIVE_RATE_BOARD = Table(
    "live_rate_board",
    key=CURRENCY_PAIR,
    partition="bucket",
    partition_from="0",
    small=True,
    bucket_by=CURRENCY_PAIR,
)


def build_rate_board(quotes_df: DataFrame) -> DataFrame:
    """Return each currency pair's rates for its two latest dates, their percent change and those two ``quotes``."""
    latest_two_df = get_top_n_per_group(
        get_latest_quotes(quotes_df), CURRENCY_PAIR, [desc("date")], 2, "recency"
    )
    sorted_quotes = sort_array(
        collect_list(struct("date", "exchange_rate", *LINE_ORDER)), asc=False
    )
    return (
        latest_two_df.groupBy(*CURRENCY_PAIR)
        .agg(sorted_quotes.alias("quotes"))
        .selectExpr(
            "*",
            "quotes[0].date AS rate_date",
            "quotes[0].exchange_rate AS exchange_rate",
            "get(quotes, 1).date AS previous_date",
            "get(quotes, 1).exchange_rate AS previous_rate",
        )
        .withColumn(
            "change_pct", growth_pct(col("exchange_rate"), col("previous_rate"))
        )
    )


def start_rate_board(
    lake: Lakehouse, arrivals: DataFrame, until_drained: bool = False
) -> StreamingQuery:
    """Start the stream that updates the rate board. Downloads may arrive out of order; only positive rates are used.

    The table itself serves as the state, since a quote outside a pair's latest two can never re-enter them. Unlike
    a stateful operator, this pre-aggregates the rows of a skewed currency pair in parallel before the shuffle.
    """

    def merge_quotes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return build_rate_board(
            existing_df.unionByName(updates_df).select(*CURRENCY_PAIR, inline("quotes"))
        )

    def upsert_batch(downloads_df: DataFrame) -> None:
        lake.upsert(
            LIVE_RATE_BOARD,
            build_rate_board(parse_fx_quotes(downloads_df).filter("exchange_rate > 0")),
            merge_quotes,
        )

    return update_stream(lake, LIVE_RATE_BOARD, arrivals, upsert_batch, until_drained)


def stream_fx_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the FX downloads through the rate board stream and return the resulting table."""
    run = RunContext.open(spark, input_dir)
    downloads_df = run.inputs.fx_downloads
    source_path = run.inputs.path("fx_downloads")
    return replay(
        run.lake, downloads_df, source_path, start_rate_board, LIVE_RATE_BOARD
    ).drop("quotes")
