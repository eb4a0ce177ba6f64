"""Small made-up documents for the training-data operators, with the odd rows real crawls have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row_id long, link long, hash_a string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alpha", "Beta", "gamma.", "delta,", "été", "zürich", "x", "42"]) + str(rng.randint(0, 60)) for _ in range(n))


def made_up_documents() -> list[tuple]:
    """doc_id, text and extra columns whose names clash with columns the operators use inside."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one ", "\n\n", "a" * 300, "ab " * 4000, "日本語 テキスト 😀 x" * 5]
    shared = [_words(rng, 12) for _ in range(6)]
    for i in range(90):
        lines = [_words(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), " " * (i % 2) + shared[i % 6].upper() if i % 4 == 0 else shared[i % 6])
        texts.append("\n".join(lines))
    texts += [texts[20], texts[20].replace(" ", "  "), texts[21] + " extra", texts[22][5:], "word " + texts[23]]
    rows = [(1000 - i if i % 2 else i, t, "en", 7, 7, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[30], (None, texts[40], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
