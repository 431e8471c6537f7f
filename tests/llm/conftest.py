import os

import pytest

# Made-up texts with the odd cases every text operator must take.
LONG = " ".join(f"word{i % 700} and the thing{i % 91}," for i in range(6000))
ODD_TEXTS = [
    "The quick brown fox is jumping over a lazy dog. It's 12 o'clock, don't wait!",
    "The quick brown fox is jumping over a lazy dog. It's 12 o'clock, don't wait!",
    None,
    "",
    " ",
    "  two  spaces \n\n and lines\t",
    "x",
    "日本語 のテキスト é ñ 😀 und Straße",
    "aaaa" * 300,
    LONG,
    "<|endoftext|> is text",
]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts with extra columns whose names operators use themselves."""
    rows = [(i, text, "src", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, ids long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
