"""Tests for sentence-level toxicity scores learned from document labels. The insults are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from cupel.functions.frames import create_dataframe
from cupel.llm import queries, toxicity
from cupel.llm.training import sample_labelled_docs
from tests.helpers import collect_rows, read_table_rows, collect_sorted_values
from tests.llm.corpus import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_prose,
    sentence,
)

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def generate_synthetic_docs(seed, n_docs):
    """Yield (text, toxic sentence or None) pairs, varying the suffix of each insult."""
    rng = random.Random(seed)
    for doc_id in range(n_docs):
        insult = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "ery"])
        toxic_sentence = sentence(rng, insult) if doc_id % 5 == 0 else None
        parts = (
            generate_prose(rng, rng.randint(1, 15)),
            toxic_sentence,
            generate_prose(rng, rng.randint(1, 15)),
        )
        yield " ".join(filter(None, parts)), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_sentences = zip(*generate_synthetic_docs(1, 600))
    labels = [
        (doc_id, int(toxic_sentence is not None))
        for doc_id, toxic_sentence in enumerate(toxic_sentences)
    ]
    return toxicity.fit(
        create_dataframe(spark, enumerate(texts), DOCS),
        create_dataframe(spark, labels, LABELS),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(frame, model):
    for row in collect_rows(
        toxicity.score(
            frame("text string, offence string", generate_synthetic_docs(2, 300)), model
        )
    ):
        assert row["predicted"] == (row["offence"] is not None)
        flagged_sentences = [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ]
        assert flagged_sentences == [row["offence"]] * row["predicted"]


def test_sentence_scores_combine_by_noisy_or(frame, model):
    texts = ["Ka lo mi.", "Ren dolts tu!", "Ka lo mi. Ren dolts tu!\nKa lo mi."]
    scores = dict(
        collect_sorted_values(
            toxicity.score(frame("text string", zip(texts)), model), "text", "score"
        )
    )
    benign_score, toxic_score, combined_score = map(scores.get, texts)
    assert 1 - combined_score == pytest.approx(
        (1 - benign_score) ** 2 * (1 - toxic_score)
    )


def test_detects_insult_at_end_of_long_text(frame, model):
    text = f"{LONG_TEXT} You “NUMBSKULLS”!"
    (row,) = collect_rows(toxicity.score(frame("text string", [(text,)]), model))
    assert [text[span["start"] : span["end"]] for span in row["offending"]] == [
        "You “NUMBSKULLS”!"
    ]


def test_edge_case_rows_and_column_name_collisions(odd_docs, no_docs, model):
    docs_df = odd_docs.withColumns(
        {"Score": F.lit("old"), "offending": F.lit(1), "_source_fields": F.lit(2)}
    )
    rows = collect_rows(toxicity.score(docs_df, model))
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert all(0 <= row["score"] <= 1 and row["_source_fields"] == 2 for row in rows)
    assert {
        (row["score"], row["n_sentences"]) for row in rows if row["doc_id"] in (1, 2, 3)
    } == {(0, 0)}
    assert toxicity.score(no_docs, model).isEmpty()
    short_docs_df = docs_df.filter("doc_id IS DISTINCT FROM 5")
    assert collect_sorted_values(
        toxicity.drop_toxic(short_docs_df, model)
    ) == collect_sorted_values(short_docs_df)


@pytest.mark.parametrize(
    "labels, verdict",
    [
        ([], 0),
        ([(4, 0), (6, None), (None, 1)], 0),
        ([(2, 1), (4, 1), (6, 1), (6, 1)], 1),
    ],
)
def test_empty_or_single_class_labels_give_constant_prediction(
    frame, odd_docs, labels, verdict
):
    model = toxicity.fit(odd_docs, frame(LABELS, labels))
    assert set(
        collect_sorted_values(
            toxicity.score(odd_docs.filter("doc_id > 3"), model), "predicted"
        )
    ) == {verdict}


def test_sampling_respects_limits_and_deduplicates_texts(frame):
    docs_df = frame(
        DOCS,
        [
            (n, "a much copied text" if n >= 200 else f"text number {n:06}")
            for n in range(300)
        ],
    )
    labels_df = frame(LABELS, [(n, int(n < 10)) for n in range(300)])

    def collect_sample(max_docs, max_bytes):
        return collect_rows(
            sample_labelled_docs(
                docs_df, labels_df, "toxic", max_docs, max_bytes, "doc_id", "text"
            )
        )

    assert len(collect_sample(1000, 10**6)) == 201
    assert len(collect_sample(1000, 18 * 7)) == 7
    sampled_rows = collect_sample(50, 10**6)
    assert (len(sampled_rows), sum(row["label"] for row in sampled_rows)) == (50, 10)
    assert sum(
        row["weight"] * row["label"] for row in sampled_rows
    ) / 50 == pytest.approx(10 / 201)


def test_held_out_accuracy(spark, large_corpus_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_corpus_dir, "labels")
    }
    scored = collect_rows(
        queries.toxicity_scores(spark, large_corpus_dir).filter("held_out")
    )
    pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["doc_id"] in true_labels
    ]
    assert pairs.count((1, 1)) >= 0.8 * (pairs.count((1, 1)) + pairs.count((1, 0)))
    assert pairs.count((0, 1)) <= 0.01 * pairs.count((0, 0))
