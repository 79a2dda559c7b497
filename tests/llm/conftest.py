"""Fixtures for the corpus operator tests."""

import pytest
import tokenizers

from lotline.llm import queries
from lotline.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer(spark):
    return queries.default_tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return an encoder that calls ``tokenizers`` directly, as the reference for cached encoding."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
