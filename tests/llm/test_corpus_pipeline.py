"""End-to-end tests for the corpus pipeline, from raw documents to tokens."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import queries
from tests.helpers import collect_rows, read_table_rows, collect_sorted_values
from tests.llm.test_simhash import reference_groups


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, tokenizer_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_by_stage = [{row["doc_id"]: row for row in collect_rows(docs_df)}]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        docs_by_stage.append({row["doc_id"]: row for row in collect_rows(docs_df)})
        assert len(docs_by_stage[-1]) == docs_df.count()
    for before, after in zip(docs_by_stage, docs_by_stage[1:-1]):
        assert len(after) < len(before) and all(
            before[doc_id] == row for doc_id, row in after.items()
        )

    _, non_toxic, high_quality, deduplicated, mixed, tokenized = docs_by_stage
    labels = read_table_rows(corpus_dir, "labels")

    def compute_retention_rate(rows, **label_filter):
        ids = [
            label["doc_id"] for label in labels if label_filter.items() <= label.items()
        ]
        return sum(doc_id in rows for doc_id in ids) / len(ids)

    assert (
        compute_retention_rate(non_toxic, toxic=1) < 0.15
        and compute_retention_rate(high_quality, quality=0) < 0.1
    )
    assert compute_retention_rate(high_quality, quality=1, toxic=0) > 0.98
    assert set(deduplicated) == {
        canonical_id
        for *_, canonical_id in reference_groups(
            (doc_id, row["text"]) for doc_id, row in high_quality.items()
        )
    }
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, queries.TOKENIZER))
    assert {doc_id: row["ids"] for doc_id, row in tokenized.items()} == {
        doc_id: tokenizer.encode(row["text"]).ids for doc_id, row in mixed.items()
    }


# Eight edge-case documents are not duplicates. All are retained, including the only one from the lowest-weight source.
@pytest.mark.parametrize("rows, n_kept", [("odd_docs", 8), ("no_docs", 0)])
def test_handles_edge_case_and_empty_tables(
    request, spark, frame, tokenizer_dir, tmp_path, rows, n_kept
):
    colliding_cols = {
        name: F.lit(name)
        for name in ("score", "selected", "fingerprint", "slot", "ids")
    }
    request.getfixturevalue(rows).withColumns(colliding_cols).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    frame("doc_id long, quality int, toxic int", [(4, None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        len(
            collect_sorted_values(
                corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "n_tokens"
            )
        )
        == n_kept
    )
