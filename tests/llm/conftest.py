import pytest

from caretrail.llm.tables import read_table
from tests.llm.corpus import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")
