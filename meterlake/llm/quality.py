"""Filter documents with a cascade of quality rules that short-circuits on the first rejection.

Rule order affects the cost of the filter, but not which documents pass. All rules are first profiled on a sample,
then ordered greedily by how many of the remaining documents they reject per unit of time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    least,
    lit,
    octet_length,
    reflect,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.corpus import (
    WORD_PATTERN,
    unique_column_name,
    hash_sample_predicate,
    let,
    null_to_empty,
    read_table,
    split_words,
)
from meterlake.operators.frames import with_columns_no_pushdown
from meterlake.reporting import report

_REPEAT_NGRAM_SIZE = 8
QualityMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named predicate over :func:`build_quality_metrics`. True rejects the document; false and null do not."""

    name: str
    rejects: Callable[[QualityMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per document and its rejection rate among the sampled documents that reach it."""

    rule: QualityRule
    microseconds: float
    rejection_rate: float


BASE_RULES = (
    QualityRule("too_short", lambda doc: doc["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda doc: 100 * doc["n_repeat_words"] > 30 * doc["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    QualityRule("symbols", lambda doc: 4 * doc["n_symbols"] > doc["n_words"]),
    QualityRule(
        "odd_word_length",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2, 15),
    ),
    QualityRule("mostly_digits", lambda doc: 2 * doc["n_digits"] > doc["word_chars"]),
    QualityRule(
        "mostly_capitals", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]
    ),
    QualityRule("exclamations", lambda doc: 2 * doc["n_exclamations"] > doc["n_words"]),
)


def build_quality_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions available to rules. A metric is computed only when an evaluated rule uses it.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by 8-grams that repeat within the text, including the first occurrence.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines,
            lambda line_array: size(line_array) - size(array_distinct(line_array)),
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }
    return {
        "text": text,
        "words": words,
        **{name: count.cast("long") for name, count in counts.items()},
    }


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    shown: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics from :func:`build_quality_metrics` listed in ``shown``.

    Every document is evaluated on its full text; a sample of about ``sample_rows`` determines the rule order. Timings
    vary, so ``rejected_by`` may differ between runs if a document fails several rules. ``kept`` is deterministic.

    Null text is treated as empty, with zero words. Rows are evaluated independently, so duplicates and nulls elsewhere
    have no effect. Existing columns with the output names are overwritten.
    """
    words_column = unique_column_name(docs, "words")
    rejection_column = unique_column_name(docs, "verdict")
    metrics = build_quality_metrics(null_to_empty(text_column), col(words_column))
    metrics_df = with_columns_no_pushdown(
        docs.drop(*shown), **{words_column: split_words(text_column)}
    )
    if shown:
        metrics_df = with_columns_no_pushdown(
            metrics_df, **{name: metrics[name] for name in shown}
        )
        metrics |= {name: col(name) for name in shown}

    # Spark pushes the sample filter down, so it runs before word splitting.
    cascade = order_rules(
        metrics_df.filter(hash_sample_predicate(docs, text_column, sample_rows)),
        rules,
        metrics,
    )
    summaries = (
        f"{step.rule.name} ({step.rejection_rate:.1%}, {step.microseconds:.0f} µs)"
        for step in cascade
    )
    report(f"Quality rules in order: {', '.join(summaries)}")

    rejections = [when(step.rule.rejects(metrics), step.rule.name) for step in cascade]
    evaluated_df = with_columns_no_pushdown(
        metrics_df,
        **{rejection_column: coalesce(*rejections, lit(None).cast("string"))},
    )
    return evaluated_df.withColumns(
        {"kept": isnull(rejection_column), "rejected_by": col(rejection_column)}
    ).drop(words_column, rejection_column)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    evaluated_df = evaluate_quality(
        docs.select(struct("*").alias("row"), col(text_column).alias("text")), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def order_rules(
    sample_df: DataFrame, rules: Sequence[QualityRule], metrics: QualityMetrics
) -> list[RuleEstimate]:
    """Profile the rules on the sample and order them greedily by marginal rejection rate per unit of cost.

    Rules that reject no additional documents come last, cheapest first. An empty sample preserves the input order.
    """
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rule(rule: QualityRule) -> Column:
        def evaluate_with_timing(start_time: Column) -> Column:
            rejected = coalesce(rule.rejects(metrics), lit(False))
            return let(
                rejected,
                lambda result: struct(
                    result.alias("rejected"), (nano_time - start_time).alias("nanos")
                ),
            )

        return let(nano_time, evaluate_with_timing)

    if not rules:
        return []
    # One row per distinct combination of rule results.
    outcomes = (
        sample_df.select(array(*map(profile_rule, rules)).alias("trials"))
        .groupBy(col("trials.rejected").alias("rejected"))
        .agg(
            F.count("*").alias("docs"),
            array(
                *(F.sum(col("trials")[index]["nanos"]) for index in range(len(rules)))
            ).alias("nanos"),
        )
        .collect()
    )
    sample_count = max(sum(row.docs for row in outcomes), 1)
    costs = {
        index: max(sum(row.nanos[index] for row in outcomes), 1) / sample_count / 1000
        for index in range(len(rules))
    }
    cascade = []
    while costs:
        remaining_count = max(sum(row.docs for row in outcomes), 1)
        rates = {
            index: sum(row.docs for row in outcomes if row.rejected[index])
            / remaining_count
            for index in costs
        }
        *_, best_index = min(
            (-rates[index] / cost, cost, index) for index, cost in costs.items()
        )
        cascade.append(
            RuleEstimate(rules[best_index], costs.pop(best_index), rates[best_index])
        )
        outcomes = [row for row in outcomes if not row.rejected[best_index]]
    return cascade


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, using 64-bit hashes that are sorted only if the text has a duplicate."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        repeated_word_count = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), repeated_word_count
        ).otherwise(0)

    def double_ngram_size(ngrams: Column, length: int) -> Column:
        """Hash each n-gram of ``length`` words with the next non-overlapping one."""

        def hash_pairs(halves: Column) -> Column:
            left_halves, right_halves = (
                F.slice(halves, start, size(halves) - length)
                for start in (1, length + 1)
            )
            return zip_with(
                left_halves, right_halves, lambda left, right: xxhash64(left, right)
            )

        return let(ngrams, hash_pairs)

    hashes = reduce(double_ngram_size, (1, 2, 4), words)
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, let(hashes, count_repeated_words)
    ).otherwise(0)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(
        read_table(spark, input_dir, "documents"), shown=metric_names
    )
    too_short, repetitive = (
        rule.rejects({name: col(name) for name in metric_names}) for rule in BASE_RULES
    )
    return evaluated_df.select(
        "doc_id", *metric_names, (too_short | repetitive).alias("base_failed"), "kept"
    )
