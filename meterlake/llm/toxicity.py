"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from meterlake.llm.corpus import hash_sample_predicate, null_to_empty, read_table
from meterlake.llm.toxicity_features import (
    NUM_FOLDS,
    WORD_LISTS,
    Lexicon,
    learn_lexicon,
)
from meterlake.operators.frames import Workspace, create_arrow_dataframe
from meterlake.operators.joins import Lookup

TOXICITY_THRESHOLD = 0.3
# Every Nth example of each class is held out from GBT training for calibration.
_CALIBRATION_STEP = 4
# Isotonic regression produces tied scores. Blend in the uncalibrated probability at this weight to preserve ranking.
_TIE_BREAK = 0.01
_SAVED_MODEL_SCHEMA = "word_lists string, terms array<string>, weights array<array<double>>, prior double, has_trees boolean"


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by :func:`fit_toxicity`. Without trees, it predicts the ``prior`` for every text."""

    lexicon: Lexicon
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, computed solely from the row's full text.

        Null text is treated as empty, and long texts are processed whole. An existing ``score`` column is overwritten.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.prior))
        features = array_to_vector(self.lexicon.features(text_column))
        features_df = docs.select(struct("*").alias("row"), features.alias("features"))
        scored_df = self.calibration.transform(self.trees.transform(features_df))
        score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * vector_to_array(
            "probability"
        )[1]
        return scored_df.select(
            col("row").withField("score", score).alias("row")
        ).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later applications can score without the labels."""
        lexicon = self.lexicon
        has_trees = self.trees is not None
        row = (
            json.dumps(dict(lexicon.word_lists)),
            lexicon.terms.to_pylist(),
            lexicon.weights.tolist(),
        )
        create_arrow_dataframe(
            spark, [(*row, self.prior, has_trees)], _SAVED_MODEL_SCHEMA
        ).write.parquet(f"{path}/lexicon")
        if has_trees:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(f"{path}/lexicon").first()
        lexicon = Lexicon(
            json.loads(row.word_lists),
            pa.array(row.terms, pa.string()),
            np.array(row.weights),
        )
        if not row.has_trees:
            return cls(lexicon, row.prior)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            lexicon,
            row.prior,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    labelled_df: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    lexicon_size: int = 50_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a model on texts labelled 1 (toxic) or 0 (clean). Rows with any other label, including null, are ignored.

    The lexicon is learned from all examples and keeps at most ``lexicon_size`` terms. The trees and calibration are
    fitted on separate splits of at most ``max_examples`` rows, sampled by text hash. Their features use out-of-fold
    weights, learned without the text or its duplicates, to avoid label leakage.

    Null text is treated as empty, and rows are not deduplicated. Unless both classes are present, the model predicts
    a constant score, which is 0 if there are no examples.
    """
    text = null_to_empty(text_column)
    label = col(label_column).try_cast("double")
    examples_df = labelled_df.filter(label.isin(0, 1)).select(
        text.alias("text"),
        label.cast("int").alias("label"),
        pmod(xxhash64(text), lit(NUM_FOLDS)).alias("fold"),
    )
    with Workspace() as workspace:
        examples_df = workspace.store(examples_df)
        lexicon = learn_lexicon(examples_df, word_lists, lexicon_size)
        # Sample first, since a limit alone would send the top rows of every partition to a single task.
        features_df = examples_df.filter(
            hash_sample_predicate(examples_df, "text", max_examples)
        ).select(
            xxhash64("text").alias("draw"),
            "label",
            lexicon.features("text", col("fold")).alias("features"),
        )
        sample_df = workspace.store(
            workspace.store(features_df)
            .orderBy("draw", "label")
            .limit(max_examples)
            .withColumn(
                "number", row_number().over(Window.partitionBy("label").orderBy("draw"))
            )
        ).withColumn("features", array_to_vector("features"))

        clean_count, toxic_count = sample_df.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        prior = toxic_count / max(clean_count + toxic_count, 1)
        if not clean_count or not toxic_count:
            return ToxicityModel(lexicon, prior)
        train_df = calibration_df = sample_df
        if min(clean_count, toxic_count) >= _CALIBRATION_STEP:
            is_calibration = col("number") % _CALIBRATION_STEP == 0
            train_df, calibration_df = sample_df.filter(
                ~is_calibration
            ), sample_df.filter(is_calibration)
        min_leaf_size = min(8, max(min(clean_count, toxic_count) // 4, 1))
        classifier = GBTClassifier(
            maxIter=20,
            maxDepth=3,
            maxBins=64,
            minInstancesPerNode=min_leaf_size,
            seed=0,
        )
        trees = classifier.fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="calibrated"
        )
        return ToxicityModel(
            lexicon, prior, trees, isotonic.fit(trees.transform(calibration_df))
        )


def document_toxicity(
    spark: SparkSession, input_dir: str, max_labels: int = 500_000
) -> DataFrame:
    """Return each document's toxicity score and predicted label. Labels for a quarter of the documents are held out.

    The model is fitted on at most ``max_labels`` of the remaining labels, sampled by ID hash. The sample is small
    enough to broadcast, which avoids shuffling the corpus. No fixed word lists are used, so the model learns only
    from the labelled examples.
    """
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels_df = (
        read_table(spark, input_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    sample_df = (
        labels_df.filter(hash_sample_predicate(labels_df, "doc_id", max_labels))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    scored_df = fit_toxicity(
        Lookup(sample_df, ["doc_id"]).join(docs), word_lists={}
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
