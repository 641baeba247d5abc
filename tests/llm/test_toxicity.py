"""The toxicity features, and the model on texts that it has not seen. The insults are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from meterlake.llm.corpus import hash_sample_predicate, read_table
from meterlake.llm.toxicity import ToxicityModel, document_toxicity, fit_toxicity
from meterlake.llm.toxicity_features import NUM_FOLDS, Lexicon, learn_lexicon
from meterlake.operators.frames import create_arrow_dataframe
from tests.comparison import values
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words


def test_features_detect_obfuscation_and_second_person_pronouns(spark):
    lexicon = Lexicon(
        {"insults": ["idiot", "dumb"]},
        pa.array([], pa.string()),
        np.zeros((NUM_FOLDS + 1, 0)),
    )
    texts = ["You utter IDIOT!!", "1d10t i.d.i.o.t duuumb?", "thank you all"]
    features_by_id = dict(
        make_documents_df(spark, texts)
        .coalesce(1)
        .select("doc_id", lexicon.features("text"))
        .collect()
    )
    # Feature order: five lexicon densities, second person, proximity, capitals, "!", "?", obfuscations, obfuscated hits.
    expected_counts = [
        [1] * 5 + [1, 0.5, 1, 2, 0, 0, 0],
        [3] * 5 + [0, 0, 0, 0, 1, 3, 3],
        [0] * 5 + [1, 0, 0, 0, 0, 0, 0],
    ]
    np.testing.assert_allclose(
        [features_by_id[doc_id] for doc_id in range(3)], np.array(expected_counts) / 33
    )


def test_term_seen_in_one_fold_has_zero_out_of_fold_weight(spark):
    rows = (
        [("zork blarg", 1, 0)] * 6
        + [("blarg", 1, 1)] * 6
        + [("hello", 0, fold) for fold in range(NUM_FOLDS)] * 20
    )
    lexicon = learn_lexicon(
        create_arrow_dataframe(spark, rows, "text string, label int, fold long"),
        {},
        size=10,
    )
    weights = dict(zip(lexicon.terms.to_pylist(), lexicon.weights.T, strict=True))
    assert weights.keys() == {"zork", "blarg"}
    assert (
        weights["zork"][0]
        == 0
        < weights["zork"][NUM_FOLDS]
        == weights["blarg"][0]
        < weights["blarg"][NUM_FOLDS]
    )


def test_rare_term_is_learned_unless_it_cooccurs_with_higher_weight_term(spark):
    rows = [("blarg", 1, fold) for fold in range(NUM_FOLDS)] * 5 + [
        ("hello", 0, fold) for fold in range(NUM_FOLDS)
    ] * 50
    rows += [("blarg lamp", 1, 0), ("snerd", 1, 0)] * 3 + [("", 1, 1)]
    lexicon = learn_lexicon(
        create_arrow_dataframe(spark, rows, "text string, label int, fold long"),
        {},
        size=10,
    )
    assert set(lexicon.terms.to_pylist()) == {"blarg", "snerd"}


def test_hash_sample_approximates_target_size_or_keeps_all_rows(spark):
    df = spark.range(5000)
    sizes = [
        df.filter(hash_sample_predicate(df, "id", size)).count() for size in (500, 5000)
    ]
    assert sizes == [pytest.approx(500, rel=0.15), 5000]


def test_model_learns_unlisted_insults_and_scores_edge_cases_before_and_after_reload(
    spark, tmp_path
):
    rng = random.Random(7)

    def make_text(is_toxic):
        clean_words = generate_words(rng, rng.randrange(20, 80))
        return " ".join(
            clean_words
            + rng.choices(["zorkface", "blargling", "snerd"], k=3 * is_toxic)
        )

    rows = [(make_text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    rows += [(None, 0), ("", 0), ("snerd", None), ("snerd", 7)]
    model = fit_toxicity(create_arrow_dataframe(spark, rows, "text string, toxic int"))

    toxic_texts = [make_text(True) for _ in range(10)] + [
        f"{make_text(False)} z0rkf4ce SNERD! blarglings",
        make_text(True) * 500,
    ]
    clean_texts = [make_text(False) for _ in range(10)] + EDGE_CASE_TEXTS * 2
    scored_df = model.score(
        corpora.with_conflicting_columns(
            make_documents_df(spark, toxic_texts + clean_texts), "score", "probability"
        )
    )
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert (
        0
        <= min(scores)
        <= max(scores[len(toxic_texts) :])
        < 0.3
        <= min(scores[: len(toxic_texts)])
        <= max(scores)
        <= 1
    )
    corpora.assert_conflicting_columns_preserved(scored_df)

    model.save(spark, str(tmp_path))
    rescored_df = ToxicityModel.load(spark, str(tmp_path)).score(
        make_documents_df(spark, toxic_texts + clean_texts)
    )
    assert [score for _, score in values(rescored_df, "doc_id", "score")] == scores


def test_single_class_model_returns_constant_score(spark, tmp_path):
    model = fit_toxicity(
        make_documents_df(spark, ["a b", "a b", None]).withColumn("toxic", lit(True))
    )
    model.save(spark, str(tmp_path))
    for scorer in (model, ToxicityModel.load(spark, str(tmp_path))):
        assert values(scorer.score(make_documents_df(spark, ["c", None])), "score") == [
            1.0,
            1.0,
        ]


def test_holdout_f1_meets_threshold_and_scores_are_calibrated(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = (
        document_toxicity(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    labels, predictions, scores = np.array(
        scored_df.select("toxic", "predicted", "score").collect()
    ).T
    assert 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum()) >= 0.85
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
