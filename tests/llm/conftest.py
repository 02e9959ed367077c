from collections.abc import Callable

import pytest
import tokenizers

from platescore.llm import skew
from platescore.llm.queries import VOCABULARY_FILE
from platescore.llm.vocabulary import Tokenizer, get_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(get_vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="session")
def true_ids() -> Callable[[str | None], list[int]]:
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path(VOCABULARY_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def small_salts(monkeypatch):
    """Lower the salting threshold so that keys with only a few rows are treated as hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
