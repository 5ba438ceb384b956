import pytest

from tests.llm.builders import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))
