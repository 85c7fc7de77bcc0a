"""Small documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, component string"


def _prose(rng: random.Random, words: int, letters: str) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Texts made up for the tests; the last two columns only clash with names that operators use."""
    rng = random.Random(5)
    texts = [(_prose(rng, rng.randint(5, 120), letters), lang) for letters, lang in (("etaoinsh", "en"), ("êéàuxlqa", "fr")) for _ in range(30)]
    shared = _prose(rng, 40, "etaoinsh")
    texts += [(f"{_prose(rng, 20, 'etaoinsh')} {shared} {_prose(rng, k, 'etaoinsh')}", "en") for k in (3, 30)]
    texts += [texts[0], texts[0], texts[1], (texts[2][0] + "\n", "en"), (None, "en"), ("", None), (" \t\n", "fr"), ("1 2 3 !!", None), ("one", "en")]
    texts += [("a b c d " * 500, "en"), (_prose(rng, 30_000, "etaoinsh"), "en"), ("<|endoftext|> It's ΣΑΣ É́, x\x0b\x1cy", "en")]
    return [(i, t, lang, rng.choice(["a", "b", None]), "x", "y") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark):
    """Rows that repeat an id, and rows without one."""
    return spark.createDataFrame([(1, "one two", "en", "a", "", "")] * 2 + [(None, "one two", "en", None, "", "")] * 2 + [(None, None, None, None, None, None)], SCHEMA)
