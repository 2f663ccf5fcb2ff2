"""Fixtures for the sample, edge-case and empty corpus directories."""

import os

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("odd_corpus"), corpora.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"), {})
