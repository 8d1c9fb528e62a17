import os

import pytest
from tokenizers import Tokenizer

from zonesift.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer whose token ids the encoder must match."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
