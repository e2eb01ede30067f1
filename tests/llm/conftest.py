import pytest

from starkeep.llm.bpe import Vocabulary
from tests.llm import corpus


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, duplicates and column name collisions."""
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"))
