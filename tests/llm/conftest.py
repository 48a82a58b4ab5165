from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from holdfast.llm.queries import TOKENIZER_FILE
from holdfast.llm.vocabulary import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_json(vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))


@pytest.fixture(scope="session")
def plain_ids(tokenizer: Tokenizer) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
