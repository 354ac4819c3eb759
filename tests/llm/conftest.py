"""Fixtures for the sample corpus."""

from __future__ import annotations

import pytest

from tests.support.tables import get_sample_dir
from tillwise.llm.corpus import read_corpus_table


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_table(spark, sample):
    return lambda name: read_corpus_table(spark, sample, name)
