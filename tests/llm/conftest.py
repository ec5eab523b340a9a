import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Make a table of documents from (doc_id, text) pairs, with a column that clashes with names the operators use."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
