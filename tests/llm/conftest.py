import os

import pytest

from shiftwise.llm import byte_bpe

# Texts made up for the tests: empty, null, odd characters, white space of all kinds, very long words.
TEXTS = [
    None, "", " ", "\n\t", "a", "the cat sat on the mat", "The  cat\nsat on the mat ", "é😀 ñandú ﬁ\x00   x", "x" * 30_000,
    "don't 'll 123 4567 !!! ??", " ".join(f"word{i % 97}" for i in range(5000)), "the cat sat on the mat", "一二三" * 700,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, a null id and columns that operators use inside."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(4, "a", "x", 4), (None, "no id", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, id long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def ranks():
    return byte_bpe.vocabulary_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def labels(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
