"""Small documents, made up for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names the operators also use inside.
EXTRA = ["id", "key", "row", "length", "text_sha256", "size", "component", "words"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} string" for c in EXTRA)

ODD_TEXTS = [None, "", None, " \t\n\r\x0b\x0c", "a", "  x\u0000y", "é" * 50, "word " * 3000, "z" * 30_000]


def made(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, *EXTRA) for i, t in rows], SCHEMA).repartition(5)


def passages(seed: int, texts: int, words: int = 60) -> list[str]:
    """Texts of random words that share passages, whole texts and lightly edited texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]
    shared = [rng.choices(vocabulary, k=rng.randint(20, 90)) for _ in range(6)]
    out: list[str] = []
    for _ in range(texts):
        draw = rng.random()
        if draw < 0.15 and out:
            out.append(rng.choice(out))
        elif draw < 0.4 and out:
            copy = rng.choice(out).split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
        else:
            body = rng.choices(vocabulary, k=rng.randint(0, words))
            for _ in range(rng.randint(0, 2)):
                at = rng.randint(0, len(body))
                body[at:at] = rng.choice(shared)
            out.append(rng.choice([" ", " ", "  \n"]).join(body))
    return out


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Ids with texts: nulls, empty and long texts, copies, and rows that repeat an id or all of it."""
    texts = [*ODD_TEXTS, *passages(1, 90)]
    rows: list[tuple[int | None, str | None]] = [(3 * i, t) for i, t in enumerate(texts)]
    return [*rows, rows[20], rows[21], (rows[22][0], "another text of the same id"), rows[3]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    return made(spark, odd_rows).cache()


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
