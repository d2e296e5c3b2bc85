"""Fixtures for the sample, edge-case and empty corpora that every operator is tested on."""

import pytest

from tests.llm.corpus import EDGE_CASE_LABELS, EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, EDGE_CASE_LABELS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [], [])


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
