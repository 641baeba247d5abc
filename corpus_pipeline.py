"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the last
returns a subset of its input rows with all columns unchanged, including any extra columns. All stages accept empty
input, and long texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from meterlake.llm.corpus import read_table
from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.jaccard import drop_near_duplicates
from meterlake.llm.mixing import mix_sources
from meterlake.llm.quality import drop_low_quality
from meterlake.llm.sharding import with_shards, write_shards
from meterlake.operators.frames import Workspace, materialize
from meterlake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group (nulls last).

    Texts with no words never match another document and are kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def apply_source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mix that weights each source, including null, by the square root of its row count.

    Rows are returned in schedule order, so any contiguous range of the result follows the source weights.
    """
    mixed = mix_sources(docs.select("doc_id", "source", struct("*").alias("row")))
    return mixed.filter("selected").orderBy("position").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Rows with the same ID, including null, share a shard.

    Slots preserve the mixing order within each shard.
    """
    return with_shards(docs, keep_order=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", apply_source_mixing),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), superseding=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
