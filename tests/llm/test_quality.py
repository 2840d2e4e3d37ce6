"""Tests for ordinal regression on quality ratings. The texts and injected noise are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.functions.frames import create_dataframe
from cupel.llm import quality, queries
from tests.helpers import collect_rows, read_table_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_DOCS, generate_prose

RATED_SCHEMA = "doc_id long, text string, grade int"
NOISE_RATE_BY_GRADE = {1: 0.9, 2: 0.6, 4: 0.3, 5: 0.0}


def generate_rated_docs(seed, n_docs):
    rng = random.Random(seed)
    for doc_id in range(n_docs):
        grade = rng.choice(list(NOISE_RATE_BY_GRADE))
        words = [
            word + "$$$" * (rng.random() < NOISE_RATE_BY_GRADE[grade])
            for word in generate_prose(rng, 25).split()
        ]
        yield doc_id, " ".join(words), grade


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_dataframe(spark, generate_rated_docs(1, 400), RATED_SCHEMA)
    return quality.fit(docs_df, docs_df)


def test_predicts_grades_for_unseen_documents(frame, model):
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert (np.diff(model.thresholds) > 0).all()
    rows = collect_rows(
        quality.grade(
            frame(RATED_SCHEMA, generate_rated_docs(2, 200)), model, min_grade=4
        )
    )
    assert np.mean([abs(row["expected_grade"] - row["grade"]) for row in rows]) < 0.15
    assert np.mean([row["selected"] == (row["grade"] >= 4) for row in rows]) >= 0.98


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(frame, model):
    docs_df = frame(RATED_SCHEMA, generate_rated_docs(3, 20))
    columns = "doc_id", "tail_probability", "expected_grade"
    graded = np.array(
        [
            collect_sorted_values(quality.grade(docs_df, model, min_grade), *columns)
            for min_grade in range(7)
        ]
    )
    tail_probs = graded[:, :, 1]
    expected_grades = graded[0, :, 2]
    assert (
        (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[1] == 1).all()
        and (tail_probs[6] == 0).all()
    )
    assert tail_probs[1:].sum(axis=0) == pytest.approx(expected_grades)


def test_grade_is_independent_of_other_rows_in_batch(frame, model, settings):
    docs_df = frame(
        RATED_SCHEMA,
        [*generate_rated_docs(4, 9), (9, "ka ka", 1), (10, "ka ka", 1), (11, "ka", 1)],
    ).coalesce(1)
    batched_grades = collect_sorted_values(
        quality.grade(docs_df, model, 4), "doc_id", "expected_grade"
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (
        collect_sorted_values(
            quality.grade(docs_df, model, 4), "doc_id", "expected_grade"
        )
        == batched_grades
    )


def test_edge_case_rows_and_column_name_collisions(odd_docs, no_docs, model):
    docs_df = odd_docs.withColumn("selected", F.lit("old"))
    rows = collect_rows(quality.grade(docs_df, model, 4))
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert all(1 <= round(row["expected_grade"], 9) <= 5 for row in rows)
    assert (
        len({row["expected_grade"] for row in rows if row["doc_id"] in (1, 2, 3)}) == 1
    )
    assert collect_sorted_values(quality.select(docs_df, model, 4), "selected") == [
        "old"
    ] * sum(row["selected"] for row in rows)
    assert quality.grade(no_docs, model, 4).isEmpty()


@pytest.mark.parametrize(
    "ratings, result",
    [
        ([], (None, None, True)),
        ([(2, 3), (4, 3), (6, None), (None, 1)], (3.0, 0.0, False)),
    ],
)
def test_fit_handles_empty_or_single_grade_ratings(frame, odd_docs, ratings, result):
    graded_df = quality.grade(
        odd_docs,
        quality.fit(odd_docs, frame("doc_id long, grade int", ratings)),
        min_grade=4,
    )
    assert set(
        collect_sorted_values(
            graded_df, "expected_grade", "tail_probability", "selected"
        )
    ) == {result}


def test_fit_handles_empty_texts_and_conflicting_ratings(frame, odd_docs):
    model = quality.fit(
        odd_docs, frame("doc_id long, grade int", [(1, 0), (2, 1), (6, 0), (6, 1)])
    )
    assert collect_sorted_values(
        quality.grade(odd_docs.filter("doc_id = 6"), model, 1), "tail_probability"
    ) == [0.5, 0.5]


def test_held_out_accuracy(spark, large_corpus_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(large_corpus_dir, "labels")
    }
    graded = collect_rows(
        queries.quality_grades(spark, large_corpus_dir).filter("held_out")
    )
    pairs = [
        (true_labels[row["doc_id"]], row["selected"])
        for row in graded
        if row["doc_id"] in true_labels
    ]
    assert pairs.count((1, False)) <= 0.005 * pairs.count((1, True))
    assert pairs.count((0, True)) <= 0.05 * pairs.count((0, False))
