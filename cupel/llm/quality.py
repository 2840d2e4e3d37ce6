"""Document quality scoring by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a latent score, and ascending thresholds split that
scale into grades: P(grade >= g) = sigmoid(score - threshold of g). All grades share the weights, so these probabilities
are monotonic in g, and the same model supports both lenient and strict filtering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cupel.llm.code_points import (
    SPACE,
    SYMBOL,
    CharacterTable,
    CodePoints,
    combine_hashes,
    find_true_runs,
)
from cupel.llm.dataflow import map_texts, repartition_small_file, with_struct_fields
from cupel.llm.training import sample_labelled_docs, minimize, sigmoid

HASH_BITS = 17

# Smoothing term added to the token count when normalizing features, so that a few tokens are never strong evidence.
_PRIOR_TOKENS = 10

_FEATURES_TYPE = "array<struct<bucket:int,value:float>>"
_GRADE_TYPE = "struct<expected_grade:double,tail_probability:double,selected:boolean>"


def _hash_token_features(
    texts: list[bytes], alphabet: CharacterTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text index and feature buckets (word, shape, repetition), and each text's scale factor."""
    points = CodePoints(texts, alphabet)
    starts, ends = find_true_runs(points.kinds != SPACE)
    text_idx = points.text_at(starts)
    word_hashes = points.hashes(starts, ends)

    def get_char_shapes(positions: np.ndarray) -> np.ndarray:
        return np.where(
            points.kinds[positions] == SYMBOL,
            points.codes[positions],
            points.kinds[positions],
        )

    shapes = combine_hashes(
        get_char_shapes(starts),
        points.kinds[np.minimum(starts + 1, ends - 1)],
        get_char_shapes(ends - 1),
    )

    word_keys = combine_hashes(word_hashes, text_idx)
    repeats_previous = np.r_[False, word_keys[1:] == word_keys[:-1]][: len(word_hashes)]
    repeats_trigram = np.r_[False, False, (text_idx[2:] == text_idx[:-2])][
        : len(word_hashes)
    ]
    repeats_trigram[
        2
        + np.unique(
            combine_hashes(word_keys[:-2], word_keys[1:-1], word_keys[2:]),
            return_index=True,
        )[1]
    ] = False

    buckets = np.stack(
        [word_hashes, shapes, combine_hashes(repeats_previous, repeats_trigram)]
    ) >> np.uint64(64 - HASH_BITS)
    return (
        text_idx,
        buckets.astype(np.intp),
        1 / (np.bincount(text_idx, minlength=len(texts)) + _PRIOR_TOKENS),
    )


def _extract_features(texts: list[bytes], alphabet: CharacterTable) -> pa.ListArray:
    text_idx, buckets, scales = _hash_token_features(texts, alphabet)
    keys, counts = np.unique(text_idx << HASH_BITS | buckets, return_counts=True)
    text_idx, bucket = np.divmod(keys, 2**HASH_BITS)
    entries = pa.StructArray.from_arrays(
        [bucket, (counts * scales[text_idx]).astype(np.float32)], ["bucket", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )


@dataclass(frozen=True)
class QualityModel:
    """The sorted `grades` seen in training, the thresholds between adjacent grades, and one weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def judge(
        self,
        texts: list[bytes],
        alphabet: CharacterTable,
        min_grade: int,
        min_probability: float,
    ) -> pa.StructArray:
        names = ["expected_grade", "tail_probability", "selected"]
        if not len(self.grades):
            nulls = pa.nulls(len(texts), pa.float64())
            return pa.StructArray.from_arrays(
                [nulls, nulls, np.ones(len(texts), bool)], names
            )
        text_idx, buckets, scales = _hash_token_features(texts, alphabet)
        scores = (
            np.bincount(text_idx, self.weights[buckets].sum(axis=0), len(texts))
            * scales
        )
        prob_at_least = sigmoid(
            scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
        )
        expected_grades = (-np.diff(prob_at_least) * self.grades).sum(axis=1)
        tail_probs = prob_at_least[:, np.searchsorted(self.grades, min_grade)].copy()
        return pa.StructArray.from_arrays(
            [expected_grades, tail_probs, tail_probs >= min_probability], names
        )


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    *,
    max_docs: int = 6_000,
    max_bytes: int = 2**24,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model to `ratings` (`id_col`, `grade_col`), whose grades are integers in a small range (higher is better).

    Training uses a sample of at most `max_docs` untruncated texts and `max_bytes` in total. `penalty` is the L2
    regularization strength. Null grades are ignored, and a text with several grades yields one example per grade. If
    only one grade occurs, the model always predicts it.
    """
    sample = sample_labelled_docs(
        docs, ratings, grade_col, max_docs, max_bytes, id_col, text_col
    )
    features = map_texts(
        "text",
        _FEATURES_TYPE,
        lambda: partial(_extract_features, alphabet=CharacterTable()),
    )
    examples = (
        sample.select("example", "label", "weight", features.alias("features"))
        .toArrow()
        .sort_by("example")
    )
    grades, grade_idx = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(2**HASH_BITS))
    return QualityModel(
        grades, *_fit_cumulative_link(examples, grade_idx, len(grades) - 1, penalty)
    )


def grade(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or better) and `selected` columns to `docs`.

    A text is selected if its tail probability is at least `min_probability`. Predictions use the full text and no other
    column. A null or blank text has no features, so its latent score is 0. A model fitted without ratings predicts
    nulls and selects every row. All rows are graded, including duplicates, and existing columns with the same names
    are overwritten.
    """
    return with_struct_fields(
        repartition_small_file(docs),
        _predict_grade(model, min_grade, min_probability, text_col),
    )


def select(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter `docs` to the rows that `grade` marks as selected, leaving the columns unchanged."""
    return docs.filter(
        _predict_grade(model, min_grade, min_probability, text_col)["selected"]
    )


def _predict_grade(
    model: QualityModel, min_grade: int, min_probability: float, text_col: str
) -> Column:
    predict = partial(model.judge, min_grade=min_grade, min_probability=min_probability)
    return map_texts(
        text_col, _GRADE_TYPE, lambda: partial(predict, alphabet=CharacterTable())
    )


def _fit_cumulative_link(
    examples: pa.Table, grade_idx: np.ndarray, n_thresholds: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalized maximum likelihood. Optimizing log gaps keeps the thresholds ordered."""
    sample_weight = examples["weight"].to_numpy()
    features = examples["features"].combine_chunks()
    example_idx = pc.list_parent_indices(features).to_numpy()
    bucket, value = (field.to_numpy() for field in features.flatten().flatten())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.r_[params[0], np.exp(params[1:n_thresholds].clip(max=50))]),
            params[n_thresholds:],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        scores = np.bincount(example_idx, weights[bucket] * value, len(grade_idx))
        bounds = np.r_[-np.inf, thresholds, np.inf]
        p_ge = sigmoid(scores - bounds[grade_idx])
        p_gt = sigmoid(scores - bounds[grade_idx + 1])
        prob = p_ge - p_gt + 1e-12
        grad_lower = sample_weight * p_ge * (1 - p_ge) / prob
        grad_upper = -sample_weight * p_gt * (1 - p_gt) / prob
        grad_bounds = np.bincount(grade_idx, grad_lower, len(bounds)) + np.bincount(
            grade_idx + 1, grad_upper, len(bounds)
        )
        grad_log_gaps = (
            np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.r_[1, np.diff(thresholds)]
        )
        grad_weights = penalty * weights - np.bincount(
            bucket, (grad_lower + grad_upper)[example_idx] * value, len(weights)
        )
        return (
            penalty / 2 * weights @ weights - sample_weight @ np.log(prob),
            np.r_[grad_log_gaps, grad_weights],
        )

    return unpack(
        minimize(objective, np.zeros(n_thresholds + 2**HASH_BITS), max_steps=100)
    )
