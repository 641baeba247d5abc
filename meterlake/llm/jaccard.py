"""Exact Jaccard similarity join on word n-grams using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Each document's n-grams are sorted by ascending frequency. Two sets that meet the threshold must share an n-gram near
the start of that order, so only those prefixes are joined. Length, positional and suffix filters prune candidates
within the join, and each remaining pair is verified once against the full sets.

A document is represented as the set of 64-bit hashes of its ASCII-lowercased word n-grams. A text shorter than ``n``
words is a single n-gram. A text that is null or has no words is the empty set and matches nothing. Long texts are
processed whole, using tens of times their size in memory. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import TokenizedBatch, sizes_to_offsets
from meterlake.llm.corpus import (
    content_key,
    unique_column_name,
    has_unique_ids,
    null_to_empty,
    read_table,
)
from meterlake.llm.window_join import NgramJoin, NgramWindows, estimate_bucket_count
from meterlake.operators.frames import Workspace, materialize
from meterlake.operators.graph import connected_components

# Each prefix n-gram's posting list is salted into tiles of roughly this many sets.
_TILE = 512
# Number of fixed buckets the suffix filter splits the hash space into.
_SUFFIX_PARTS = 32
_POSTING_SCHEMA = "shingle long, frequency long, doc long, size long, rest long, previous long, suffix array<int>"


def find_similar_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Documents that are already connected are not compared, so the cost of a large near-duplicate group is roughly
    linear in its size rather than quadratic. Rows with null or duplicate ids are processed normally;
    ``component_id`` is null only if every id in the group is null.
    """
    join = _JaccardJoin(docs, n, threshold, id_column, text_column)
    return join.with_ids(join.groups(), "component").select(
        col("id").alias(id_column), col("size").alias("n_shingles"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity join as edges between equivalence classes of identical sets, plus their members.

    Edges have ``left_id``, ``right_id`` and ``similarity``. Members have one row per input row, with its id,
    ``n_shingles`` and ``class_id``, the minimum id in its class. Null and duplicate ids are handled as in
    :func:`find_similar_groups`.
    """
    join = _JaccardJoin(docs, n, threshold, id_column, text_column)
    edges, members = join.pairs()
    members = join.with_ids(members, "class")
    if not join.keyed_by_id:
        class_ids = members.select("class", "class_id").distinct()
        for side in ("a", "b"):
            edges = (
                edges.join(class_ids.toDF(side, "name"), side)
                .withColumn(side, col("name"))
                .drop("name")
            )
    return (
        edges.select(
            least("a", "b").alias("left_id"),
            greatest("a", "b").alias("right_id"),
            "similarity",
        ),
        members.select(
            col("id").alias(id_column), col("size").alias("n_shingles"), "class_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_similar_groups`, preserving all columns.

    Null ids sort last, and only one copy of a duplicated row is kept.
    """
    join = _JaccardJoin(docs, n, threshold, id_column, text_column)
    groups = join.groups()
    key_column = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_column, join.key)
    if join.keyed_by_id:
        return keyed.join(
            groups.filter("doc != component").select(col("doc").alias(key_column)),
            key_column,
            "left_anti",
        ).drop(key_column)
    canonical_key = F.min(struct(isnull("id"), "id", "doc"))["doc"].alias(key_column)
    canonical_docs = (
        groups.join(join.ids, "doc").groupBy("component").agg(canonical_key)
    )
    return (
        keyed.join(canonical_docs, key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


class _JaccardJoin:
    """Stages of a Jaccard join. Documents are keyed by the long column ``doc``, and pairs by ``a`` and ``b``."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        threshold: float,
        id_column: str,
        text_column: str,
    ):
        # Store the threshold as a fraction so pairs exactly at the threshold are compared with integer arithmetic.
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        if n < 1 or not 0 < self.part <= self.whole:
            raise ValueError(
                "An n-gram has at least one word, and the threshold lies above 0 and at most at 1."
            )
        self.n = n
        self.keyed_by_id = has_unique_ids(docs, id_column)
        self.key = (
            col(id_column).cast("long")
            if self.keyed_by_id
            else content_key(id_column, text_column)
        )
        self.ids = docs.select(self.key.alias("doc"), col(id_column).alias("id"))
        self.texts = docs.select(
            self.key.alias("doc"), null_to_empty(text_column).alias("text")
        )

    def groups(self) -> DataFrame:
        """Return the set ``size`` and connected ``component`` of each ``doc``."""
        with Workspace() as workspace:
            members, sets, postings = self._index(workspace)
            # Comparing each set with one representative per prefix n-gram connects most of each group.
            initial_pairs = workspace.store(self._pairs_with_centres(postings))
            components = _find_components(self._verified(initial_pairs, sets))
            # Verify all remaining cross-component candidates to make the result exact.
            labelled = _with_component(postings, "doc", components)
            remaining_pairs = self._pairs_across_components(labelled, workspace).join(
                _symmetrize_pairs(initial_pairs), ["a", "b"], "anti"
            )
            new_edges = workspace.store(
                self._verified(remaining_pairs, sets).select("a", "b")
            )
            if not new_edges.isEmpty():
                components = _find_components(new_edges.union(components))
            return materialize(
                _with_component(members, "class", components).drop("class")
            )

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return all edges between classes, and the set ``size`` and ``class`` of each ``doc``."""
        with Workspace() as workspace:
            members, sets, postings = self._index(workspace)
            candidates = self._pairs_across_components(
                postings.withColumn("component", col("doc")), workspace
            )
            return materialize(self._verified(candidates, sets)), materialize(members)

    def with_ids(self, rows: DataFrame, group: str) -> DataFrame:
        """Return one row per input row, with its original ``id`` and its group's minimum id as ``<group>_id``."""
        if self.keyed_by_id:
            return rows.withColumns({"id": col("doc"), f"{group}_id": col(group)})
        joined = materialize(rows.join(self.ids, "doc"))
        return joined.join(
            materialize(joined.groupBy(group).agg(F.min("id").alias(f"{group}_id"))),
            group,
        )

    def _index(self, workspace: Workspace) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's ``class``, one set per class that could match, and those sets' prefix postings.

        An n-gram unique to one document sorts first and cannot match, so it is only counted. Documents whose prefix
        contains only such n-grams are pruned. DataFrames with hot keys are materialized before joining, because
        Spark cannot split a skewed partition when an aggregate feeds directly into the join.
        """
        n = self.n

        def extract_shingles(batch: pa.RecordBatch) -> NgramWindows:
            words = TokenizedBatch(pc.ascii_lower(batch["text"]))
            remaining = words.remaining()
            starts = np.flatnonzero((remaining >= n) | (words.position == 0))
            return NgramWindows(words, starts, np.minimum(remaining[starts], n))

        matches = NgramJoin(
            extract_shingles, estimate_bucket_count(self.texts), positions=False
        ).matches(self.texts)
        size = col("windows")
        shared_count = F.size("matched")
        # A set can only have an exact duplicate if all its n-grams are shared.
        dedup_key = when((shared_count == size) & (size > 0), col("matched")).otherwise(
            array("doc", size)
        )
        documents = workspace.store(
            matches.select(
                "doc",
                size.alias("size"),
                when(
                    (size > 0) & (shared_count * self.whole >= size * self.part),
                    col("matched"),
                ).alias("shared"),
                struct(
                    *(
                        xxhash64(lit(half), dedup_key).alias(half)
                        for half in ("high", "low")
                    )
                ).alias("digest"),
            )
        )
        sets = workspace.store(
            documents.filter("shared IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc").alias("doc"),
                first("size").alias("size"),
                first("shared").alias("shared"),
            )
        )
        members = documents.join(
            sets.selectExpr("digest", "doc AS class"), "digest", "left"
        ).select("doc", "size", coalesce("class", "doc").alias("class"))

        occurrences = sets.select("doc", "size", explode("shared").alias("shingle"))
        frequencies = workspace.store(
            occurrences.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        doc_shingles = (
            occurrences.join(frequencies, "shingle")
            .repartition("doc")
            .groupBy("doc", "size")
            .agg(
                collect_list("frequency").alias("frequencies"),
                collect_list("shingle").alias("shingles"),
            )
        )
        threshold_ratio = self.part, self.whole
        return (
            members,
            sets,
            workspace.store(
                doc_shingles.mapInArrow(
                    lambda batches: _build_prefix_postings(batches, *threshold_ratio),
                    _POSTING_SCHEMA,
                )
            ),
        )

    def _may_be_similar(self) -> Column:
        """Build the candidate filter for postings ``x`` and ``y``. Similar pairs pass at their first common n-gram."""
        min_size = least("x.size", "y.size")
        max_size = greatest("x.size", "y.size")
        scaled_min_overlap = (min_size + max_size) * self.part
        max_suffix_overlap = expr(
            " + ".join(
                f"least(x.suffix[{i}], y.suffix[{i}])" for i in range(_SUFFIX_PARTS)
            )
        )
        length_filter = min_size * self.whole >= max_size * self.part
        positional_filter = (
            least("x.rest", "y.rest") * (self.part + self.whole) >= scaled_min_overlap
        )
        suffix_filter = (max_suffix_overlap.cast("long") + 1) * (
            self.part + self.whole
        ) >= scaled_min_overlap
        return length_filter & positional_filter & suffix_filter

    def _pairs_with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each set with a representative ``b`` per prefix n-gram: the set in which that n-gram ranks earliest."""
        priority = struct(expr("rest / size"), bitwise_not("doc"))
        representatives = (
            postings.groupBy("shingle", "frequency")
            .agg(
                max_by(struct("doc", "size", "rest", "suffix"), priority).alias(
                    "centre"
                )
            )
            .select("shingle", "centre.*", _explode_tiles("frequency").alias("tile"))
        )
        return (
            postings.withColumn("tile", _assign_tile("frequency"))
            .alias("x")
            .join(representatives.alias("y"), ["shingle", "tile"])
            .filter(expr("x.doc != y.doc") & self._may_be_similar())
            .groupBy(least("x.doc", "y.doc"), greatest("x.doc", "y.doc"))
            .agg(F.min("x.doc").alias("a"), F.max("y.doc").alias("b"))
            .select("a", "b")
        )

    def _pairs_across_components(
        self, postings: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return all distinct cross-component pairs that share a prefix n-gram and pass the filters.

        For each n-gram, only postings outside its largest component probe for matches, so pairs within that
        component are never enumerated. Both sides are salted into tiles to bound the work per join key.
        """
        # Largest candidate set size for which a posting still passes the positional filter.
        max_candidate_size = expr(
            f"rest * {self.part + self.whole} DIV {self.part} - size"
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "frequency", "component")
            .agg(
                F.count("*").alias("sets"),
                F.min("size").alias("size"),
                F.max(max_candidate_size).alias("reach"),
            )
            .groupBy("shingle", "frequency")
            .agg(
                F.max(struct("sets", "component"))["component"].alias("largest"),
                F.sum("sets").alias("listed"),
                (F.sum("sets") - F.max("sets")).alias("strays"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
            )
            .filter("strays > 0")
            .withColumn("tile", _explode_tiles("frequency"))
        )
        candidates = workspace.store(
            postings.withColumn("tile", _assign_tile("frequency"))
            .join(cross_component_shingles.drop("frequency"), ["shingle", "tile"])
            .filter(
                (max_candidate_size >= col("least_size")) & expr("size <= most_reach")
            )
        )
        probes = candidates.filter("component != largest").withColumn(
            "row", _assign_tile("strays")
        )
        targets = candidates.withColumn("row", _explode_tiles("strays")).withColumn(
            "column", _assign_tile("listed")
        )
        return (
            probes.withColumn("column", _explode_tiles("listed"))
            .alias("x")
            .join(targets.alias("y"), ["shingle", "row", "column"])
            .filter(
                "x.component != y.component AND (y.component = y.largest OR x.doc < y.doc)"
            )
            # Skip sets with the same preceding n-gram, since they were already paired on it.
            .filter(
                expr("x.previous IS NULL OR NOT x.previous <=> y.previous")
                & self._may_be_similar()
            )
            .select(
                least("x.doc", "y.doc").alias("a"),
                greatest("x.doc", "y.doc").alias("b"),
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact Jaccard ``similarity``."""
        for side in ("a", "b"):
            pairs = pairs.join(
                sets.select("doc", "size", "shared").toDF(
                    side, f"size_{side}", f"set_{side}"
                ),
                side,
            )
        overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
        total_size = col("size_a") + col("size_b")
        similar_pairs = pairs.filter(
            overlap * (self.part + self.whole) >= total_size * self.part
        )
        return similar_pairs.select(
            "a", "b", (overlap / (total_size - overlap)).alias("similarity")
        )


def _build_prefix_postings(
    batches: Iterator[pa.RecordBatch], numerator: int, denominator: int
) -> Iterator[pa.RecordBatch]:
    """Sort each set by ascending frequency and emit a posting for each n-gram in its prefix.

    ``rest`` counts the remaining n-grams including the current one; ``suffix`` counts those after it per hash bucket.
    """
    for batch in batches:
        counts = pc.list_value_length(batch["shingles"]).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), counts)
        offsets = sizes_to_offsets(counts)
        frequencies, shingles = (
            batch[name].flatten().to_numpy() for name in ("frequencies", "shingles")
        )
        order = np.lexsort((shingles, frequencies, row_indices))
        frequencies = frequencies[order]
        shingles = shingles[order]

        sizes = batch["size"].to_numpy()
        remaining = offsets[row_indices + 1] - np.arange(len(row_indices))
        prefix = np.flatnonzero(
            remaining * denominator >= sizes[row_indices] * numerator
        )
        prefix_rows = row_indices[prefix]
        buckets = shingles % _SUFFIX_PARTS
        suffix_counts = np.empty((len(prefix), _SUFFIX_PARTS), np.int32)
        for bucket in range(_SUFFIX_PARTS):
            cumulative_counts = np.cumsum(buckets == bucket, dtype=np.int32)
            suffix_counts[:, bucket] = (
                cumulative_counts[offsets[prefix_rows + 1] - 1]
                - cumulative_counts[prefix]
            )
        yield pa.record_batch(
            {
                "shingle": shingles[prefix],
                "frequency": frequencies[prefix],
                "doc": batch["doc"].take(prefix_rows),
                "size": sizes[prefix_rows],
                "rest": remaining[prefix],
                "previous": pa.array(
                    shingles[prefix - 1], mask=prefix == offsets[prefix_rows]
                ),
                "suffix": pa.FixedSizeListArray.from_arrays(
                    suffix_counts.ravel(), _SUFFIX_PARTS
                ).cast(pa.list_(pa.int32())),
            }
        )


def _assign_tile(count: str) -> Column:
    return pmod(xxhash64("doc"), ceil(col(count) / _TILE))


def _explode_tiles(count: str) -> Column:
    return explode(sequence(lit(0), ceil(col(count) / _TILE) - 1))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(_symmetrize_pairs(edges).toDF("source", "target"))


def _with_component(
    rows: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    joined = rows.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", coalesce("component", node_column))


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similar_groups(
        read_table(spark, input_dir, "documents"), n=4, threshold=0.85
    )
