"""Train Spark ML linear models on weighted aggregates of trips instead of individual rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, sort_array

from meterlake.operators.frames import materialize

# Default train/test split: models train on pickups before this date and score those on or after it.
DEFAULT_SPLIT = date(2024, 10, 1)


@dataclass(frozen=True)
class Features:
    """Model features defined as SQL expressions.

    ``categories`` are integers. Each value seen in training, including null, gets a coefficient; unseen values get 0.
    ``numbers`` must be non-null and should have low variance within each combination of categories.
    """

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    def fit(
        self,
        df: DataFrame,
        label_col: str,
        estimator: LinearRegression | LogisticRegression,
        shrinkage: float,
    ) -> Column | None:
        """Fit the estimator and return its linear predictor as a column expression, or None if ``df`` is empty.

        Training uses one weighted row per combination of categories. ``shrinkage`` is a ridge penalty that does not
        scale with the row count: it keeps coefficients of rare values near zero and barely affects common ones.
        """
        categorical_exprs = {
            f"slot_{i}": expr for i, expr in enumerate(self.categories)
        }
        numeric_exprs = {f"number_{i}": expr for i, expr in enumerate(self.numbers)}
        class_cols = [label_col] if isinstance(estimator, LogisticRegression) else []
        aggregated_df = df.groupBy(
            *(F.expr(f"{expr} AS {name}") for name, expr in categorical_exprs.items()),
            *class_cols,
        ).agg(
            count("*").alias("weight"),
            avg(label_col).alias("label"),
            *(F.expr(f"avg({expr}) AS {name}") for name, expr in numeric_exprs.items()),
        )
        observation = Observation()
        train_df = materialize(
            aggregated_df.observe(observation, F.sum("weight").alias("rows"))
        )
        if not observation.get["rows"]:
            return None

        vocabularies = train_df.agg(
            *(sort_array(collect_set(name)) for name in categorical_exprs)
        ).first()
        for name, values in zip(categorical_exprs, vocabularies, strict=True):
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 2}}
            train_df = train_df.withColumn(
                name, F.expr(_slot(name, values))
            ).withMetadata(name, metadata)
        encoded_cols = [f"{name}_encoded" for name in categorical_exprs]
        encoder = OneHotEncoder(
            inputCols=list(categorical_exprs), outputCols=encoded_cols, dropLast=False
        ).fit(train_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *encoded_cols], outputCol="features"
        )
        regularized_estimator = estimator.copy().setParams(
            weightCol="weight",
            regParam=shrinkage / observation.get["rows"],
            standardization=False,
        )
        model = regularized_estimator.fit(
            assembler.transform(encoder.transform(train_df))
        )
        return self._score(
            model.intercept, model.coefficients.toArray().tolist(), vocabularies
        )

    def _score(
        self,
        intercept: float,
        coefficients: list[float],
        vocabularies: Sequence[list[int]],
    ) -> Column:
        """Build the score with one array lookup per category, which is far cheaper than a feature vector per trip."""
        weights = (f"{coefficient!r}D" for coefficient in coefficients)
        # The intercept is infinite when all training rows belong to the same class.
        terms = [
            f"double('{intercept!r}')",
            *(f"{next(weights)} * ({expr})" for expr in self.numbers),
        ]
        for category, values in zip(self.categories, vocabularies, strict=True):
            terms.append(
                f"array({', '.join(islice(weights, len(values) + 2))})[{_slot(category, values)}]"
            )
        return F.expr(" + ".join(terms))


def _slot(category: str, vocabulary: list[int]) -> str:
    """Build SQL to index a category: known values from 1, then null. Unseen values map to 0, which has zero weight."""
    literals = ", ".join(f"{value}L" for value in vocabulary)
    return f"int(coalesce(array_position(array({literals}), {category}), {len(vocabulary) + 1}))"
