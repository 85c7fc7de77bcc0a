"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from labrador.llm.components import connected_components
from labrador.llm.exact_duplicates import BITMAP_BITS, CrowdedKeys, exact_duplicates, without_exact_duplicates
from labrador.llm.repeated_passages import SuffixAutomaton, without_repeated_passages
from labrador.llm.simhash_duplicates import BITS, FEW, groups_within, keys, simhash, simhash_duplicates, without_near_duplicates


#: Every way to flip at most two bits.
FLIPS = np.array([0, *(1 << i for i in range(BITS)), *(1 << i | 1 << j for i, j in combinations(range(BITS), 2))], dtype=np.uint64)


def test_exact_duplicates(docs, rows):
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r["doc_id"]: r["source"] for r in exact_duplicates(docs, also=("source",)).collect()} == {r["doc_id"]: r["source"] for r in docs.collect()}
    assert without_exact_duplicates(docs).count() == len(groups)
    assert without_exact_duplicates(docs).columns == docs.columns


def test_few_other_keys_pass_for_crowded_ones_however_many_there_are(spark):
    rows = spark.range(300_000).select((F.col("id") % 200_000).alias("key"))  # the first 100,000 occur twice
    crowded = CrowdedKeys(rows, F.col("key"))
    assert crowded.bits > BITMAP_BITS
    held = rows.distinct().join(crowded.bitmaps, crowded.hold(F.col("key")), "left_semi")
    assert held.where("key < 100000").count() == 100_000
    assert held.where("key >= 100000").count() < 15_000


def test_simhash_and_components(docs, rows):
    prints = {i: simhash(t) for i, t, *_ in rows}
    one = ["one two three", "two three four"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in one]
    assert simhash("One two\tTHREE four") == hashes[0] & hashes[1]
    assert simhash(None) == simhash(" ") == 0
    smallest = {i: i for i in prints}
    for _ in prints:
        smallest = {i: min(smallest[j] for j, q in prints.items() if (p ^ q).bit_count() <= 2) for i, p in prints.items()}
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_duplicates(docs).collect()}
    assert found == {i: (prints[i], smallest[i]) for i in prints}
    assert without_near_duplicates(docs).count() == len(set(smallest.values()))


def test_keys_find_every_pair_within_two_bits():
    rng = np.random.default_rng(3)
    a = np.repeat(rng.integers(0, 1 << 63, 20, dtype=np.uint64), len(FLIPS))
    b = a ^ np.tile(FLIPS, 20)
    (key_a, owner_a), (key_b, owner_b) = keys(a), keys(b)
    shared = set(zip(owner_a.tolist(), key_a.tolist())) & set(zip(owner_b.tolist(), key_b.tolist()))
    assert {o for o, _ in shared} == set(range(len(a)))


def test_large_groups_are_linked_by_lookups():
    chain = np.cumsum(np.ones(3000, np.uint64)).astype(np.uint64)  # neighbours differ in few bits
    far = np.array([(1 << 62) | (1 << 50) | (1 << 40) | (1 << 30)], np.uint64)
    group = groups_within(np.concatenate([chain, far]))
    assert set(group[:-1].tolist()) == {0} and group[-1] == len(chain)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("n", [40, FEW + 200])
def test_groups_equal_those_of_all_pairs(n, distance):
    rng = np.random.default_rng(n)
    seeds = rng.integers(0, 1 << 63, n // 4, dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, *(seeds ^ rng.choice(FLIPS, len(seeds)) ^ rng.choice(FLIPS[:65], len(seeds)) for _ in range(3))]))
    near = np.bitwise_count(values[:, None] ^ values) <= distance
    expected = np.arange(len(values))
    for _ in values:
        expected = np.where(near, expected, len(values)).min(axis=1)
    assert (groups_within(values, distance) == expected).all()


def test_many_unlinked_fingerprints_of_one_key_take_seconds():
    values = np.unique(np.random.default_rng(5).integers(0, 1 << 63, 200_000, dtype=np.uint64))
    start = time.monotonic()
    assert (groups_within(values) == np.arange(len(values))).all()
    assert time.monotonic() - start < 30


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found: dict = {}
    for r in connected_components(links).collect():
        found.setdefault(r["component"], set()).add(r["node"])
    assert sorted(map(sorted, found.values())) == [list(range(41)), [100, 101]]


def test_matching_statistics():
    rng = np.random.default_rng(1)
    known = [tuple(rng.integers(0, 3, 12).tolist()) for _ in range(5)]
    automaton = SuffixAutomaton()
    for k in known:
        automaton.add(k)
    text = tuple(rng.integers(0, 3, 60).tolist())
    parts = {k[a:b] for k in known for a in range(len(k)) for b in range(a, len(k) + 1)}
    assert list(automaton.matches(text)) == [max(n for n in range(i + 2) if text[i + 1 - n: i + 1] in parts) for i in range(len(text))]


@pytest.mark.parametrize("most_parts", [10_000, 1])
def test_repeated_passages(docs, rows, most_parts):
    first: dict = {}
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k: k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k: k + 13])] < i for j in range(k, k + 13)}
        expected[i] = len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeated_passages(docs, most_parts=most_parts).collect()}
    assert found == expected and any(n for _, n, _ in found.values())


@pytest.mark.parametrize("stage", [without_exact_duplicates, without_near_duplicates])
def test_a_shared_id_does_not_take_a_unique_text_along(spark, stage):
    rows = [(2, "a text that is there twice"), (2, "quite another one"), (1, "a text that is there twice"), (3, "a text that is there twice")]
    found = stage(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in found) == ["a text that is there twice", "quite another one"]


@pytest.mark.parametrize("stage", [without_exact_duplicates, without_near_duplicates])
def test_one_row_stays_of_repeated_rows_and_of_rows_without_an_id(spark, stage):
    rows = [(1, "loaded two times", "a")] * 2 + [(None, "no id here", "a")] * 3 + [(None, "an id in one row", "a"), (7, "an id in one row", "a"), (None, None, None), (None, "", None)]
    found = stage(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3))
    assert sorted((r["text"] or "", r["doc_id"] or 0) for r in found.collect()) == [("", 0), ("an id in one row", 7), ("loaded two times", 1), ("no id here", 0)]


@pytest.mark.parametrize("operator", [exact_duplicates, simhash_duplicates, without_repeated_passages])
def test_empty_tables_and_repeated_rows(operator, nothing, repeated):
    assert operator(nothing).count() == 0
    assert operator(repeated).count() == 5
