"""Corpus and tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from gustline.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir):
    """Return the path to a directory containing a realistic corpus."""
    return fleet_dir


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    """Parametrize a test over a tokenizer that ignores whitespace and one that preserves it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def production_tokenizer():
    return Tokenizer.from_file(default_tokenizer())
