"""Dense feature extraction and lexicon learning for toxicity scoring.

Words are lowercased, stripped of surrounding punctuation and deobfuscated before lookup. The fixed word lists are
supplemented by a lexicon learned from labelled texts, which lets the model generalize to other languages and slang.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, sqrt, when

from meterlake.llm.batches import TokenizedBatch, slice_by_bytes
from meterlake.llm.corpus import null_to_empty
from meterlake.operators.frames import Workspace

# Common abusive English words, by category.
WORD_LISTS = {
    "insults": """
        clown coward creep cretin disgusting dumb dumbass fool freak idiot idiotic idiots ignorant imbecile jerk loser
        losers moron morons pathetic scum scumbag stupid trash ugly useless vile worthless
    """.split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucker fucking piss prick shit".split(),
    "threats": "choke die hang hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself youre u ur dich dir dein deine euch tu toi tes vous votre tú usted ustedes vosotros
""".split()
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

NUM_FOLDS = 4
# Prefixes of these lengths also count as terms, so a word matches its inflections and compounds.
_STEM_LENGTHS = (5, 7)
_WEIGHT_TIERS = (0.2, 0.35, 0.6)
# A text's leading terms are those with at least this fraction of its maximum word weight.
_LEADING_SHARE = 0.6
# Smooth rates with this pseudocount of neutral words, so that a single word cannot dominate a short text.
_PRIOR_WORDS = 30
# Term counts are pre-aggregated in Python over batches of this many bytes of text.
_COUNT_BATCH_BYTES = 4 * 2**20
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
# Sentinel term that holds the total document counts. It cannot collide with a real word.
_ALL_TEXTS_SENTINEL = " "


@dataclass(frozen=True)
class Lexicon:
    """Fixed ``word_lists`` and learned ``terms`` with ``weights`` between 0 and 1.

    Row f of ``weights`` holds the out-of-fold weights for fold f, and row ``NUM_FOLDS`` is learned from all texts.
    """

    word_lists: Mapping[str, Sequence[str]]
    terms: pa.Array
    weights: np.ndarray

    def features(self, text: Column | str, fold: Column | None = None) -> Column:
        """Return the text's feature array. If ``fold`` is given, use out-of-fold weights to avoid label leakage."""

        @arrow_udf("array<double>")
        def toxicity_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            matrix = np.vstack(
                [
                    self._measure(texts[batch_slice], folds[batch_slice].to_numpy())
                    for batch_slice in slice_by_bytes(texts)
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                matrix.ravel(), matrix.shape[1]
            ).cast(pa.list_(pa.float64()))

        return toxicity_features(
            null_to_empty(text), lit(NUM_FOLDS) if fold is None else fold
        )

    def leads(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        """For each row of ``weights`` and each term, count the texts outside that fold where it is a leading term."""
        words = TokenizedBatch(texts)
        num_terms = len(self.terms)
        term_indices, _, weights_by_fold = self._look_up(
            _normalize_words(words.vocabulary)[0]
        )
        term_indices = term_indices[:, words.codes]
        rows, terms = np.divmod(
            pd.unique((words.row * num_terms + term_indices)[term_indices >= 0]),
            max(num_terms, 1),
        )
        counts = np.zeros(self.weights.shape, np.int64)
        for fold, weights in enumerate(self.weights):
            max_weights = np.zeros(len(texts))
            np.maximum.at(max_weights, words.row, weights_by_fold[fold, words.codes])
            is_leading = (weights[terms] >= _LEADING_SHARE * max_weights[rows]) & (
                folds[rows] != fold
            )
            counts[fold] = np.bincount(terms[is_leading], minlength=num_terms)
        return counts

    def _look_up(
        self, normalized_words: pa.Array
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the words' term indices (-1 if missing), a membership mask per word list, and weights by fold."""
        term_indices = np.array(
            [
                pc.index_in(form, self.terms).fill_null(-1).to_numpy()
                for form in _extract_terms(normalized_words)
            ]
        )
        list_masks = [
            _is_in(normalized_words, word_list)
            for word_list in self.word_lists.values()
        ]
        learned_weights = np.pad(self.weights, ((0, 0), (0, 1)))[:, term_indices].max(
            axis=1
        )
        return (
            term_indices,
            list_masks,
            np.maximum(learned_weights, np.any(list_masks, axis=0)),
        )

    def _measure(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        words = TokenizedBatch(texts)
        normalized_words, is_obfuscated = _normalize_words(words.vocabulary)
        _, list_masks, weights_by_fold = self._look_up(normalized_words)
        weights = weights_by_fold[folds[words.row], words.codes]

        def compute_rate(values: np.ndarray) -> np.ndarray:
            return np.bincount(words.row, values, len(texts)) / (
                words.counts + _PRIOR_WORDS
            )

        def compute_vocab_rate(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
            return compute_rate(np.asarray(vocab_values)[words.codes])

        is_second_person = _is_in(normalized_words, SECOND_PERSON_WORDS)[words.codes]
        return np.column_stack(
            [
                *(compute_rate(weights > tier) for tier in _WEIGHT_TIERS),
                compute_rate(weights**2),
                *map(compute_vocab_rate, list_masks),
                compute_rate(is_second_person),
                compute_rate(weights * _compute_proximity(words, is_second_person)),
                compute_vocab_rate(
                    pc.and_(
                        pc.utf8_is_upper(words.vocabulary),
                        pc.greater(pc.utf8_length(normalized_words), 1),
                    )
                ),
                compute_vocab_rate(pc.count_substring(words.vocabulary, "!")),
                compute_vocab_rate(pc.count_substring(words.vocabulary, "?")),
                compute_vocab_rate(is_obfuscated),
                compute_rate(weights * is_obfuscated[words.codes]),
            ]
        )


def learn_lexicon(
    examples_df: DataFrame, word_lists: Mapping[str, Sequence[str]], size: int
) -> Lexicon:
    """Count the terms in all examples (``text``, ``label``, ``fold``) and keep the ``size`` most predictive ones.

    A term's weight measures how far the Wilson lower bound of its toxicity rate exceeds the base rate. Toxic texts
    containing a word from ``word_lists`` are excluded, so their toxicity is not attributed to their other words.
    """
    listed_words = [word for word_list in word_lists.values() for word in word_list]
    count_columns = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
                terms, counts = _count_document_frequencies(
                    batch[batch_slice], listed_words
                )
                yield pa.record_batch([terms, *counts], ["term", *count_columns])

    def sum_out_of_fold_counts(fold: int) -> list[Column]:
        other_folds = [other for other in range(NUM_FOLDS) if other != fold]
        return [
            sum(col(f"{label}_{other}") for other in other_folds)
            for label in ("toxic", "clean")
        ]

    def compute_weight(fold: int) -> Column:
        return greatest(
            (_wilson_lower_bound(*sum_out_of_fold_counts(fold)) - base_rate)
            / (1 - base_rate),
            lit(0.0),
        )

    partial_counts_df = examples_df.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
    )
    toxic_count, clean_count = sum_out_of_fold_counts(NUM_FOLDS)
    with Workspace() as workspace:
        counts_df = workspace.store(
            partial_counts_df.groupBy("term")
            .agg(*(F.sum(c).alias(c) for c in count_columns))
            .where(toxic_count > 1)
        )
        base_rate_row = (
            counts_df.where(col("term") == _ALL_TEXTS_SENTINEL)
            .select(toxic_count / (toxic_count + clean_count + 1))
            .first()
        )
        base_rate = base_rate_row[0] if base_rate_row else 0.0
        top_terms_df = (
            counts_df.where(compute_weight(NUM_FOLDS) > _WEIGHT_TIERS[0] / 2)
            .orderBy(compute_weight(NUM_FOLDS).desc(), "term")
            .limit(size)
        )
        table = top_terms_df.select(
            "term",
            *(
                compute_weight(fold).alias(f"fold_{fold}")
                for fold in range(NUM_FOLDS + 1)
            ),
        ).toArrow()
    weights = np.array([column.to_numpy() for column in table.columns[1:]])
    return _prune_spurious_terms(
        Lexicon(word_lists, table["term"].combine_chunks(), weights), examples_df
    )


def _prune_spurious_terms(lexicon: Lexicon, examples_df: DataFrame) -> Lexicon:
    """Keep a weight only if its term is a leading term in at least two toxic examples.

    In a large vocabulary, some rare words correlate with toxicity by chance or because a toxic text is duplicated.
    They co-occur with much higher-weighted words and would only cause false positives on clean texts.
    """

    def count_leading_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(lexicon.weights.size, np.int64)
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"]):
                counts += lexicon.leads(
                    batch["text"][batch_slice], batch["fold"][batch_slice].to_numpy()
                ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = examples_df.where("label = 1").mapInArrow(
        count_leading_terms, "cell long, texts long"
    )
    retained_indices = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1")
        .toArrow()["cell"]
        .to_numpy()
    )
    weights = np.zeros(lexicon.weights.shape)
    weights.flat[retained_indices] = lexicon.weights.flat[retained_indices]
    has_weight = weights.any(axis=0)
    return Lexicon(
        lexicon.word_lists, lexicon.terms.filter(has_weight), weights[:, has_weight]
    )


def _wilson_lower_bound(successes: Column, failures: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or 0 for fewer than two successes."""
    trials = successes + failures
    margin = z * sqrt(successes / trials * failures + z**2 / 4)
    return when(
        successes > 1, (successes + z**2 / 2 - margin) / (trials + z**2)
    ).otherwise(0.0)


def _count_document_frequencies(
    batch: pa.RecordBatch, listed_words: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms in a batch and their document frequencies by fold and label."""
    words = TokenizedBatch(batch["text"])
    labels = batch["label"].to_numpy()
    normalized_words, _ = _normalize_words(words.vocabulary)
    is_excluded = (labels == 1) & (
        np.bincount(
            words.row, _is_in(normalized_words, listed_words)[words.codes], len(labels)
        )
        > 0
    )
    word_mask = ~is_excluded[words.row]
    rows, codes = np.divmod(
        pd.unique(
            words.row[word_mask] * len(normalized_words) + words.codes[word_mask]
        ),
        max(len(normalized_words), 1),
    )

    dict_array = pa.concat_arrays(
        [
            pa.array([_ALL_TEXTS_SENTINEL], normalized_words.type),
            *_extract_terms(normalized_words),
        ]
    ).dictionary_encode()
    num_terms = len(dict_array.dictionary)
    terms = (
        dict_array.indices.fill_null(0)
        .to_numpy()[1:]
        .reshape(1 + len(_STEM_LENGTHS), len(normalized_words))[:, codes]
    )
    doc_term_keys = np.concatenate(
        [np.flatnonzero(~is_excluded) * num_terms, (rows * num_terms + terms).ravel()]
    )
    rows, terms = np.divmod(pd.unique(doc_term_keys), num_terms)
    group_ids = (2 * batch["fold"].to_numpy() + labels).astype(np.int64)
    counts = np.bincount(
        group_ids[rows] * num_terms + terms, minlength=2 * NUM_FOLDS * num_terms
    ).reshape(2 * NUM_FOLDS, num_terms)
    return dict_array.dictionary, counts


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized words and a mask of obfuscated ones, such as ``1d10t``, ``f.o.o.l`` or ``duuumb``."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation + "¡¿«»“”‘’…")
    has_symbols = pc.match_substring_regex(trimmed, r"\pL[0-9@$!*._]|[0-9@$!*._]\pL")
    is_obfuscated = pc.or_(
        has_symbols, pc.match_substring_regex(trimmed, _ELONGATION_PATTERN)
    )
    deobfuscated = [
        re.sub(
            r"(.)\1{2,}", r"\1", re.sub(r"[*._]", "", word.translate(_LEETSPEAK_TABLE))
        )
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalized_words = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return pc.replace_substring(normalized_words, "'", ""), np.asarray(is_obfuscated)


def _extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems for each stem length. A stem is null unless the word exceeds that length."""

    def extract_stems(length: int) -> pa.Array:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(normalized_words, 0, length), length + 1, "-"
        )
        return pc.if_else(
            pc.greater(pc.utf8_length(normalized_words), length), stems, None
        )

    return [normalized_words, *map(extract_stems, _STEM_LENGTHS)]


def _is_in(words: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(word_list, words.type)))


def _compute_proximity(words: TokenizedBatch, is_target: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest target word in the same text, or 0 if there is none."""
    target_positions = np.flatnonzero(is_target)
    positions = np.arange(len(is_target))
    if not len(target_positions):
        return np.zeros(len(is_target))
    cumulative_counts = np.cumsum(is_target)
    neighbours = target_positions[
        np.clip(
            [cumulative_counts - 1, cumulative_counts], 0, len(target_positions) - 1
        )
    ]
    return np.max(
        (words.row[neighbours] == words.row)
        / np.maximum(np.abs(neighbours - positions), 1),
        axis=0,
    )
