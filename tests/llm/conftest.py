"""Small corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_docs, make_documents_df


@pytest.fixture(scope="session")
def awkward():
    """Edge-case rows: nulls in every column, empty and very long texts, ties and duplicates."""
    return make_edge_case_docs()


@pytest.fixture(scope="session")
def awkward_docs(spark, awkward):
    return make_documents_df(spark, awkward)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
