"""Shared fixtures for the training-data operator tests."""

from collections.abc import Callable

import pytest

from spokework.llm.tables import SCHEMAS
from spokework.llm.tokenizer import Tokenizer
from tests.llm.corpora import table


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def make_corpus(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes tuples to a directory of input tables. Omitted tables are empty."""

    def write_corpus(**rows_by_table: list[tuple]) -> str:
        output_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            table(spark, rows_by_table.get(name, []), schema).write.parquet(
                f"{output_dir}/{name}.parquet"
            )
        return str(output_dir)

    return write_corpus
