"""Training utilities shared by the classifiers: bounded sampling of labelled texts and an L-BFGS optimizer."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.frames import create_dataframe
from cupel.llm.dataflow import hash_fraction, text_or_empty
from cupel.storage.scratch import scratch_space

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_docs` distinct labelled texts, at most `max_bytes` in total, as (example, text, label, weight).

    Texts are never truncated, and are deduplicated so that a heavily duplicated text doesn't dominate. The sample is
    stratified equally across labels until a label runs out of texts; `weight` restores the true label distribution and
    has mean 1. Labels are integers in a small range. Rows with a null id or label are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    valid_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    text_sizes = texts.select(
        "id", "text_hash", F.octet_length("text").alias("n_bytes")
    )
    with scratch_space(spark, "labelled") as scratch:
        candidates = scratch.materialize(
            text_sizes.join(valid_labels, "id").drop("id").distinct()
        )
        n_texts = dict(candidates.groupBy("label").count().collect())
        label_counts = F.map_from_arrays(
            F.lit([*n_texts]).cast("array<int>"),
            F.lit([*n_texts.values()]).cast("array<long>"),
        )
        approx_rank = hash_fraction("text_hash") * label_counts[F.col("label")]
        candidate_rows = (
            candidates.filter(approx_rank < max_docs)
            .orderBy(approx_rank, "label")
            .limit(max_docs)
            .collect()
        )

    sampled = []
    for row in candidate_rows:
        if row.n_bytes <= max_bytes:
            max_bytes -= row.n_bytes
            sampled.append(row)
    n_sampled = Counter(row.label for row in sampled)
    weights = {
        label: n_texts[label] / sum(n_texts.values()) * len(sampled) / n
        for label, n in n_sampled.items()
    }
    examples = create_dataframe(
        spark,
        [
            (idx, row.text_hash, row.label, weights[row.label])
            for idx, row in enumerate(sampled)
        ],
        "example int, text_hash long, label int, weight double",
    )
    return (
        texts.join(F.broadcast(examples), "text_hash")
        .select("example", "text", "label", "weight")
        .distinct()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimize `objective`, which returns (loss, gradient), using L-BFGS with a backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not loss - new_loss > 1e-9 * abs(loss):
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        else:
            history.clear()
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
