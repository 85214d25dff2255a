from __future__ import annotations

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, read_table_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_extract) -> list[tuple]:
    return read_table_rows(sample_extract, "documents", "doc_id", "text")
