"""Fixtures for the corpus operators: small documents made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], DOCS)

    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
