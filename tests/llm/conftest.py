from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
