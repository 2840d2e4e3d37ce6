"""Toxicity classification by multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. A logistic model over words and word stems gives
each sentence a probability, and a document is toxic if any of its sentences is (noisy-or). Fitting this aggregate to
the document labels learns sentence-level scores, so a single insult is not diluted by a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.code_points import (
    DIGIT,
    SPACE,
    CharacterTable,
    CodePoints,
    find_true_runs,
)
from cupel.llm.dataflow import map_texts, repartition_small_file, with_struct_fields
from cupel.llm.training import sample_labelled_docs, minimize, sigmoid
from cupel.storage.scratch import scratch_space

# Prefixes serve as stems, since inflected and compound forms of an insult share a prefix.
STEM_LENGTHS = range(3, 9)

# Terminators end a sentence only when followed by whitespace. Hard breaks always end one.
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?…"]
_HARD_SENTENCE_BREAKS = [ord(char) for char in "\n。！？"]

_SIGNIFICANT_Z_SCORE = 5

_SCORE_TYPE = "struct<score:double,n_sentences:int,offending:array<struct<start:int,end:int,score:double>>>"


class Sentences:
    """Whitespace-trimmed sentence spans for a batch of texts, with the index of the text each belongs to."""

    def __init__(self, texts: list[bytes], alphabet: CharacterTable):
        self.points = points = CodePoints(texts, alphabet)
        is_space = points.kinds == SPACE
        is_end = np.isin(points.codes, _HARD_SENTENCE_BREAKS) | (
            np.isin(points.codes, _SENTENCE_TERMINATORS) & np.roll(is_space, -1)
        )
        non_space_idx = np.flatnonzero(~is_space)
        boundaries = np.unique(
            np.searchsorted(non_space_idx, np.r_[-1, np.flatnonzero(is_end)], "right")
        )
        self.starts = non_space_idx[boundaries[:-1]]
        self.ends = non_space_idx[boundaries[1:] - 1] + 1
        self.text = points.text_at(self.starts)
        self.per_text = np.bincount(self.text, minlength=len(texts))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, feature hashes) for full words, then for the stems of each length."""
        starts, ends = find_true_runs(self.points.kinds >= DIGIT)
        sentence_idx = np.searchsorted(self.starts, starts, "right") - 1
        yield sentence_idx, ~self.points.hashes(starts, ends)
        for length in STEM_LENGTHS:
            longer_idx = np.flatnonzero(ends - starts > length)
            sentence_idx = sentence_idx[longer_idx]
            starts = starts[longer_idx]
            ends = ends[longer_idx]
            yield sentence_idx, self.points.hashes(starts, starts + length)

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of every match against `cues`, a sorted array of feature hashes."""
        prefilter = np.zeros(2**16, bool)
        prefilter[cues.astype(np.uint16)] = True
        matches = []
        for sentence_idx, hashes in self.features():
            candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
            cue_idx = np.searchsorted(cues, hashes[candidates], "right") - 1
            is_match = cues[cue_idx] == hashes[candidates]
            matches.append((sentence_idx[candidates[is_match]], cue_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def by_text(self, sentence_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group `values` into one list per text, given the sentence index of each value."""
        text_idx = self.text[sentence_idx]
        order = np.argsort(text_idx, kind="stable")
        offsets = np.searchsorted(text_idx[order], np.arange(self.points.n_texts + 1))
        return pa.ListArray.from_arrays(offsets, values.take(order))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model over `cues`, the sorted hashes of the selected features.

    A sentence's log-odds are `bias` plus the corresponding weight for each cue occurrence.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(
        self, texts: list[bytes], alphabet: CharacterTable, threshold: float
    ) -> pa.StructArray:
        sentences = Sentences(texts, alphabet)
        sentence_idx, cue_idx = sentences.find(self.cues)
        log_odds = self.bias + np.bincount(
            sentence_idx, self.weights[cue_idx], len(sentences.starts)
        )
        hazard = np.logaddexp(0, log_odds)
        scores = -np.expm1(
            -np.bincount(sentences.text, hazard, len(texts)).astype(float)
        )

        # Several borderline sentences can jointly push a text over the threshold. Flag the highest-scoring ones.
        probs = sigmoid(log_odds)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, sentences.text, probs)
        cutoffs = np.where(
            scores >= threshold, np.minimum(threshold, max_probs / 2), np.inf
        )
        flagged = np.flatnonzero(probs >= cutoffs[sentences.text])
        text_starts = sentences.points.text_starts[sentences.text[flagged]]
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[flagged] - text_starts,
                sentences.ends[flagged] - text_starts,
                probs[flagged],
            ],
            ["start", "end", "score"],
        )
        return pa.StructArray.from_arrays(
            [scores, sentences.per_text, sentences.by_text(flagged, spans)],
            ["score", "n_sentences", "offending"],
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_docs: int = 16_000,
    max_bytes: int = 2**26,
    max_cues: int = 2_000,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a sentence-level model to the document labels in `labels` (`id_col`; `label_col` is 1 for toxic, else 0).

    Training uses a sample of at most `max_docs` untruncated texts and `max_bytes` in total. The candidate features
    (cues) are the `max_cues` words and stems most associated with toxic texts. `penalty` is the L1 regularization
    strength, scaled up for cues whose association could be due to chance. Null labels are ignored. If there are no
    toxic examples, every text scores 0.
    """
    with scratch_space(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.materialize(
            sample_labelled_docs(
                docs, labels, label_col, max_docs, max_bytes, id_col, text_col
            )
        )
        sample = sample.withColumn("toxic", F.col("label") > 0)
        n_toxic, n_texts = sample.agg(F.count_if("toxic"), F.count("*")).first()
        if not n_toxic:
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
        cues, z_scores = _select_features(sample, n_toxic / n_texts, max_cues)
        bag = map_texts(
            "text",
            "struct<n_sentences:int,hits:array<struct<sentence:int,cue:int>>>",
            lambda: partial(_build_feature_bags, alphabet=CharacterTable(), cues=cues),
        )
        bags = with_struct_fields(sample, bag).drop("text").toArrow().sort_by("example")
    weights, bias = _fit_noisy_or(
        bags, penalty * np.maximum(0.1, (_SIGNIFICANT_Z_SCORE / z_scores) ** 2)
    )
    is_active = weights > 1e-2
    return ToxicityModel(cues[is_active], weights[is_active], bias)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, `predicted` (1 if score >= `threshold`, else 0), `n_sentences` and `offending` columns to `docs`.

    `offending` lists the flagged sentences of a toxic text as (start, end, score), using zero-based, end-exclusive code
    point offsets. Predictions use the full text and no other column. A null or blank text has no sentences and scores
    0. All rows are scored, including duplicates, and existing columns with the same names are overwritten.
    """
    prediction = map_texts(
        text_col,
        _SCORE_TYPE,
        lambda: partial(model.judge, alphabet=CharacterTable(), threshold=threshold),
    )
    scored = with_struct_fields(repartition_small_file(docs), prediction)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter `docs` to the rows that score below `threshold`, leaving the columns unchanged."""
    prediction = map_texts(
        text_col,
        _SCORE_TYPE,
        lambda: partial(model.judge, alphabet=CharacterTable(), threshold=threshold),
    )
    return docs.filter(prediction["score"] < threshold)


def _extract_features(texts: list[bytes], alphabet: CharacterTable) -> pa.ListArray:
    sentences = Sentences(texts, alphabet)
    sentence_idx, hashes = map(np.concatenate, zip(*sentences.features()))
    return sentences.by_text(sentence_idx, pa.array(hashes.view(np.int64)))


def _select_features(
    sample: DataFrame, toxic_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most significantly associated with toxicity, and their z-scores.

    A feature must also more than double the odds of toxicity, because in a large sample even common stems show
    statistically significant associations.
    """
    features = map_texts(
        "text",
        "array<long>",
        lambda: partial(_extract_features, alphabet=CharacterTable()),
    )
    counts = (
        sample.select("toxic", F.explode(F.array_distinct(features)).alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n_texts"))
    )
    residual = (F.col("n_toxic") - toxic_rate * F.col("n_texts")) / F.sqrt("n_texts")
    doubles_odds = F.col("n_toxic") * (1 + toxic_rate) > 2 * toxic_rate * F.col(
        "n_texts"
    )
    selected = (
        counts.filter((F.col("n_toxic") > 1) & doubles_odds)
        .orderBy(residual.desc(), "feature")
        .limit(max_cues)
    )
    hashes, residuals = (
        values.to_numpy()
        for values in selected.select("feature", residual).toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], residuals[order] / np.sqrt(
        toxic_rate * (1 - toxic_rate)
    )


def _build_feature_bags(
    texts: list[bytes], alphabet: CharacterTable, cues: np.ndarray
) -> pa.StructArray:
    """Return each text's sentence count and a (sentence, cue) index pair for each cue occurrence."""
    sentences = Sentences(texts, alphabet)
    sentence_idx, cue_idx = sentences.find(cues)
    offsets = np.cumsum(sentences.per_text) - sentences.per_text
    hits = pa.StructArray.from_arrays(
        [sentence_idx - offsets[sentences.text[sentence_idx]], cue_idx],
        ["sentence", "cue"],
    )
    return pa.StructArray.from_arrays(
        [sentences.per_text, sentences.by_text(sentence_idx, hits)],
        ["n_sentences", "hits"],
    )


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the cue weights and bias to the document labels by penalized maximum likelihood.

    A sentence's hazard is -log(1 - p), so noisy-or reduces to a sum of hazards. Weights are parameterized as squares
    to keep them non-negative, so no word can cancel out another.
    """
    is_toxic, sample_weight, n_sentences = (
        bags[name].to_numpy() for name in ("toxic", "weight", "n_sentences")
    )
    hits = bags["hits"].combine_chunks()
    sentence_pos, cue_idx = (field.to_numpy() for field in hits.flatten().flatten())
    keys, sentence_idx = np.unique(
        pc.list_parent_indices(hits).to_numpy() << 32 | sentence_pos,
        return_inverse=True,
    )
    text_idx = keys >> 32
    n_unmatched = n_sentences - np.bincount(text_idx, minlength=len(bags))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, bias = params[:-1], params[-1]
        log_odds = bias + np.bincount(
            sentence_idx, (sqrt_weights**2)[cue_idx], len(text_idx)
        )
        hazard = (
            1e-9
            + np.bincount(text_idx, np.logaddexp(0, log_odds), len(bags))
            + n_unmatched * np.logaddexp(0, bias)
        )
        probs = -np.expm1(-hazard)
        loss = (
            sample_weight @ np.where(is_toxic, -np.log(probs), hazard)
            + penalties @ sqrt_weights**2
        )
        grad_hazard = sample_weight * np.where(is_toxic, 1 - 1 / probs, 1)
        grad_log_odds = grad_hazard[text_idx] * sigmoid(log_odds)
        grad_sqrt_weights = (
            2
            * sqrt_weights
            * (
                np.bincount(cue_idx, grad_log_odds[sentence_idx], len(sqrt_weights))
                + penalties
            )
        )
        return (
            loss,
            np.r_[
                grad_sqrt_weights,
                grad_log_odds.sum() + grad_hazard @ n_unmatched * sigmoid(bias),
            ],
        )

    best_params = minimize(
        objective, np.r_[np.full(len(penalties), 0.3), -7.0], max_steps=400
    )
    return best_params[:-1] ** 2, float(best_params[-1])
