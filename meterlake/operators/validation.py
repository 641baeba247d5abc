"""Row-level validation with named rules.

A rule is a SQL predicate. A row passes only if it evaluates to true; null counts as a failure. Filtering,
quarantine and failure counts all use the same rules, which keeps them consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, create_map, explode, expr, lit, when

from meterlake.functions.numbers import percent

Rules = Mapping[str, str]


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(combine_rules(rules))


def filter_invalid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the comma-separated rule names in ``failed_rules``."""
    failures = (
        when(expr(_failure_predicate(rule)), name) for name, rule in rules.items()
    )
    return df.filter(_failure_predicate(combine_rules(rules))).withColumn(
        "failed_rules", concat_ws(",", *failures)
    )


def count_rule_failures(
    df: DataFrame, rules: Rules, group_cols: Sequence[str]
) -> DataFrame:
    """For each group and rule, count the rows checked, the rows that fail it and the rows that fail only that rule.

    Rows are pre-aggregated by a bitmask of their failed rules, so only the small aggregated result is
    exploded per rule.
    """
    rule_bits = {name: 1 << i for i, name in enumerate(rules)}
    bitmask = expr(
        " + ".join(
            f"IF({_failure_predicate(rule)}, {rule_bits[name]}L, 0L)"
            for name, rule in rules.items()
        )
    )
    exploded_rules = explode(
        create_map(*(lit(item) for entry in rule_bits.items() for item in entry))
    )
    return (
        df.groupBy(*group_cols, bitmask.alias("failed_set"))
        .count()
        .select("*", exploded_rules.alias("rule_name", "bit"))
        .groupBy(*group_cols, "rule_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            expr("sum(IF(failed_set & bit != 0, count, 0))").alias("failed_rows"),
            expr("sum(IF(failed_set = bit, count, 0))").alias("sole_failures"),
        )
        .withColumn("failed_pct", percent(col("failed_rows"), col("checked_rows")))
    )


def count_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row with ``raw_count`` and ``valid_count``, computed in a single pass."""
    return df.selectExpr(
        "count(*) AS raw_count", f"count_if({combine_rules(rules)}) AS valid_count"
    )


def with_rejection_rate(counts: DataFrame) -> DataFrame:
    """Add the rejected row count and percentage (to one decimal place) from ``raw_count`` and ``valid_count``."""
    # Use integer arithmetic to guarantee half-up rounding.
    pct_tenths = expr("(2000 * removed_count + raw_count) DIV nullif(2 * raw_count, 0)")
    return counts.withColumn(
        "removed_count", expr("raw_count - valid_count")
    ).withColumn("removed_pct", pct_tenths / 10)


def combine_rules(rules: Rules) -> str:
    """Combine all rules into a single SQL predicate with AND."""
    return " AND ".join(f"({rule})" for rule in rules.values())


def _failure_predicate(rule: str) -> str:
    return f"(({rule}) IS NOT TRUE)"
