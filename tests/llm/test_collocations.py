"""Phrase filters by exact round trips, and collocations against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from labrador.llm import collocations
from labrador.llm.collocations import mine_collocations, scored_phrases
from labrador.llm.phrase_filters import Counts, Packing


@pytest.mark.parametrize("words,id_bits", [(2, 2), (3, 5), (4, 16), (2, 32), (4, 32)])
@pytest.mark.parametrize("known_bits", [0, 1, 3])
def test_filters_give_back_every_phrase_and_count(words, id_bits, known_bits):
    rng = np.random.default_rng(2)
    packing = Packing(words, id_bits)
    ids = [rng.integers(0, min(1 << id_bits, 50), 3000).astype(np.uint64) for _ in range(words)]
    ids[0][:5] = (1 << id_bits) - 1
    known_bits = min(known_bits, packing.left_bits)
    found = Counter()
    for place, part in Counts.of(*packing.mix(ids)).ranges(packing, 0, known_bits or 1):
        again = Counts.merged([Counts.read(part.filter(packing, known_bits), packing, place if known_bits else 0, known_bits)] * 300)
        again = Counts.read(again.filter(packing, known_bits), packing, place if known_bits else 0, known_bits)
        for *phrase, n in zip(*packing.ids(again.left, again.right), again.count):
            found[tuple(map(int, phrase))] += int(n)
    assert found == {k: 300 * n for k, n in Counter(zip(*(i.tolist() for i in ids))).items()}


def _by_hand(rows: list[tuple], least: int, most: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[k: k + s])) for s in (1, 2, 3, 4) for k in range(len(w) - s + 1))
    often = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    out = []
    for lang in n:
        scored = []
        for (g, p), a in often.items():
            longer = [b for (h, q), b in often.items() if h == g == lang and len(q) > len(p) and any(q[k: k + len(p)] == p for k in range(len(q)))]
            if g == lang and not any(100 * b >= 80 * a for b in longer):
                score, _, l, r = min((2_000_000 * a // (f[g, p[:k]] + f[g, p[k:]]), k, f[g, p[:k]], f[g, p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return out


@pytest.mark.parametrize("range_bits", [1, 7])
def test_collocations_equal_a_plain_count(spark, monkeypatch, range_bits):
    """One bit a range makes several rounds of merging."""
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 500)
    monkeypatch.setattr(collocations, "RANGE_BITS", range_bits)
    rng = random.Random(4)
    vocabulary = ["New", "york", "city", "hall", "of", "the", "É", "x-1", "ab", "z\x1c"]
    rows = [(" ".join(rng.choice([*vocabulary, "New York City", "the hall, of", "of the.\n", "a\tb"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]))
            for _ in range(150)]
    rows += [(None, "en"), ("", None), ("one two " * 3000, "de"), ("same same same", "und")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "text string, lang string, word string, id int, block string").repartition(3)
    found = sorted(tuple(r) for r in mine_collocations(docs, least=5, most=40).collect())
    assert found == sorted(_by_hand(rows, 5, 40))


def test_no_phrases(spark, nothing, repeated):
    assert mine_collocations(nothing).count() == 0 and mine_collocations(repeated).count() == 0


def test_scores_of_very_high_counts(spark):
    """Made-up counts whose products pass 64 bits."""
    a, b = 3 * 10**17, 5 * 10**17 + 1
    phrases = spark.createDataFrame([([1, 2], a)], "ids array<long>, f long")
    singles = spark.createDataFrame([(1, a, "en"), (2, b, "en")], "id long, f long, lang string")
    assert scored_phrases(phrases, singles).first()["score"] == 2_000_000 * a // (a + b)
