from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def made_texts() -> list[str | None]:
    """Invented texts: long prose, copies, edited copies, shared passages, NULL, empty, blank and one-word ones."""
    random.seed(4)
    words = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(random.choice(words) + random.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))

    base, passage = prose(300), prose(90)
    edited = [base.replace(words[i], f"X{i}", 1) for i in range(12)]
    return [
        base, base, *edited, passage, prose(100) + passage, prose(50) + passage + prose(60), *(prose(120) for _ in range(8)),
        None, "", " \n\t", "one", "ONE", "a b", "aaaa " * 300, "é ü 世界 😀 " * 40, "<|endoftext|> x", prose(6000),
    ]


@pytest.fixture(scope="session")
def made_documents(spark, made_texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(made_texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Repeated rows, NULL ids and NULLs in every column."""
    text = "the same words again and again\n" * 30
    rows = [(1, text, "en", None, 3), (1, text, "en", None, 3), (None, text, None, "s", None), (None, None, None, None, None), (2, None, "en", "s", 0)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
