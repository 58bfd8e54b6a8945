"""Edge-case input fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql.functions import lit

from shelfcast.session import create_summary_df
from tests.llm.corpora import COLLIDING_COLUMNS, DOCUMENT_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs_df = create_summary_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(
        2
    )
    return docs_df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
