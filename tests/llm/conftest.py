import pytest

from tests.llm.corpus import awkward_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward_corpus"), **awkward_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "awkward_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
