from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from airshed.llm.queries import END_ID, VOCABULARY
from airshed.llm.token_ids import get_vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_vocabulary_path(VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends END_ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
