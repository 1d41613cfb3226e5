import os

import pytest

SCHEMA = "doc_id long, text string, lang string, component long, name string"


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made up for the tests: nulls, empty and long texts, equal texts, a repeated row, a repeated id, columns named like results."""
    long_text = " ".join(f"word{i} of a long text." for i in range(4000))
    texts = [(1, None), (2, ""), (3, "the same words here"), (4, "the same words here"), (4, "the same words here"), (4, "another text"),
             (None, "no id"), (None, None), (5, long_text), (6, long_text), (7, long_text + "!"), (8, " \n\t "), (9, "é😀 ü x")]
    return spark.createDataFrame([(i, t, None if i == 9 else "en", 0, "n") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
