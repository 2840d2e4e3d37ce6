"""Fixtures for the training-data operators."""

import os

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, EDGE_CASE_SCHEMA


def _get_folder_or_skip(env_var):
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(_get_folder_or_skip("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    return os.path.join(_get_folder_or_skip("TEST_DATA_DIR"), "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return _get_folder_or_skip("TOKENIZER_DIR")


@pytest.fixture
def odd_docs(frame):
    return frame(EDGE_CASE_SCHEMA, EDGE_CASE_DOCS)


@pytest.fixture
def no_docs(frame):
    return frame(EDGE_CASE_SCHEMA)


@pytest.fixture
def tiny_batches(settings):
    """Shrink Arrow batches and disable auto-broadcast, so small inputs exercise cross-batch state and shuffle joins."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
