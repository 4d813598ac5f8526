import random

import pytest

from flowlens.llm.bpe import Vocabulary
from flowlens.llm.tokenizer_files import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE))
