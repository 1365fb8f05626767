import pytest

from riskspark.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer()
