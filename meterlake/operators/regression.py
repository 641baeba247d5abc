"""Grouped ordinary least squares (OLS) regression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, var_pop

# Relative variation below this threshold is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], target: str, feature_a: str, feature_b: str
) -> DataFrame:
    """Fit ``target = intercept + first_slope * feature_a + second_slope * feature_b`` per group by least squares.

    Also returns the number of ``observations`` and the ``rmse``. The fit is null if it has no unique solution,
    because a feature is constant or the two are collinear. It is solved in closed form from means and
    covariances, which Spark aggregates in one pass regardless of group size. Inputs must not be null.
    """
    variables = {"a": feature_a, "b": feature_b, "y": target}
    moments = df.groupBy(*keys).agg(
        count("*").alias("observations"),
        *(avg(column).alias(f"mean_{name}") for name, column in variables.items()),
        *(var_pop(column).alias(f"var_{name}") for name, column in variables.items()),
        *(
            covar_pop(variables[p], variables[q]).alias(f"cov_{p}{q}")
            for p, q in combinations(variables, 2)
        ),
    )
    determinant = "var_a * var_b - cov_ab * cov_ab"
    non_constant = f"sqrt(var_a) > {_NUMERICAL_TOLERANCE} * abs(mean_a) AND sqrt(var_b) > {_NUMERICAL_TOLERANCE} * abs(mean_b)"
    non_collinear = f"{determinant} > {_NUMERICAL_TOLERANCE} * var_a * var_b"
    return (
        moments.selectExpr(
            "*",
            f"IF({non_constant} AND {non_collinear}, {determinant}, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(cov_ay * var_b - cov_by * cov_ab) / determinant AS first_slope",
            "(cov_by * var_a - cov_ay * cov_ab) / determinant AS second_slope",
        )
        .selectExpr(
            "*", "var_y - first_slope * cov_ay - second_slope * cov_by AS unexplained"
        )
        .selectExpr(
            *keys,
            "observations",
            "mean_y - first_slope * mean_a - second_slope * mean_b AS intercept",
            "first_slope",
            "second_slope",
            "sqrt(IF(unexplained < 0, 0, unexplained)) AS rmse",
        )
    )
