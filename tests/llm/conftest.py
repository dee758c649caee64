"""Shared corpus and tokenizer fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tercet.llm.byte_level import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.support import read_feed_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the text of each sample document, keyed by document id."""
    return {
        row["doc_id"]: row["text"] for row in read_feed_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return hf_tokenizer
