"""Removes passages that an earlier document already has, by suffix automata.

A suffix automaton holds every substring of its reference texts. Streaming a document through
it gives at each word the longest match that ends there; where that reaches the length limit,
the words of the match go.

One automaton of the whole corpus would fit nowhere, and a document must not have to pass
every shard of it. So shards are made by content. Of the short word groups in a window, the one with
the smallest hash is its anchor; equal windows have equal anchors, wherever they stand. All
windows around one anchor make one shard, and only they are streamed through its automaton.
A first pass finds the anchors that more than one document has. All else, which is most of a
corpus, never leaves its block.

Within a shard, documents come in ascending order: each is streamed first and then added, so
the automaton always holds the earlier documents and nothing twice.

An anchor of very many documents would make too large a shard. Its windows are dealt by all
their words instead, and a block sends each of them only for its first document: the others
in the block are known to repeat it. So no shard has more than a few rows from any block.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored

ANCHOR_WORDS = 5
BLOCK_WORDS = 2_000_000
NO_ID = np.iinfo(np.int64).max
LONGS = pa.list_(pa.int64())
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of ``state``'s longest string and ``symbol``, made from a longer one if need be."""
        target, length = self.next[state][symbol], self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, self.next[target].copy())
        self.link[copy], self.link[target] = self.link[target], copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: tuple) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new, state = self._state(self.length[last] + 1, {}), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            self.link[new] = self._split(state, symbol) if state >= 0 else 0
            last = new

    def matches(self, sequence: tuple) -> Iterator[int]:
        """Matching statistics: at each symbol the length of the longest known substring that ends there."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield length


def seen_before(shard: list[tuple[int, tuple]], window: int) -> list[int]:
    """For each part of a shard the bits of its windows that a document with a smaller id has.

    ``shard``: document id and words of each part, by ascending id.
    """
    automaton, known, fresh, current, out = SuffixAutomaton(), set(), {}, None, []
    for doc, words in shard:
        if doc != current:
            for part in fresh:
                automaton.add(part)
            known.update(fresh)
            fresh, current = {}, doc
        if words in known:
            out.append((1 << len(words) - window + 1) - 1)
            continue
        out.append(sum(1 << i for i, n in enumerate(automaton.matches(words), 1 - window) if n >= window) if known else 0)
        fresh[words] = None
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many documents with their words as numbers; ``words``: the distinct ones."""
    def empty() -> tuple:
        index = defaultdict()
        index.default_factory = index.__len__
        return index, [], [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().hex], "ids": pa.array([ids], LONGS), "lengths": pa.array([[len(c) for c in codes]], LONGS),
            "codes": [np.concatenate(codes).tobytes()], "words": [b" ".join(index)]})

    index, ids, codes, held = empty()
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = (text.as_py() or "").encode().split()
            codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            ids.append(doc)
            held += len(words)
            if held >= BLOCK_WORDS:
                yield block()
                index, ids, codes, held = empty()
    if ids:
        yield block()


class Parts:
    """A block's windows, in parts that share an anchor: ``first`` window, how many (``n``), ``anchor`` and ``doc``."""

    def __init__(self, block: dict, window: int) -> None:
        words = block["words"].split(b" ")
        self.lengths = np.array(block["lengths"], np.int64)
        self.code = np.frombuffer(block["codes"], np.int32)
        self.hashes = hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
        self.symbol = (hashes >> np.uint64(32)).astype(np.uint32)
        self.first = self.n = self.doc = np.empty(0, np.int64)
        self.anchor = np.empty(0, np.uint64)
        if len(self.code) < window:
            return
        h, size = hashes[self.code], len(self.code) - ANCHOR_WORDS + 1
        group = np.zeros(size, np.uint64)
        for k in range(ANCHOR_WORDS):
            group = (group ^ h[k: k + size]) * MIX
            group ^= group >> np.uint64(29)
        span = window - ANCHOR_WORDS + 1
        place = np.lib.stride_tricks.sliding_window_view(group, span).argmin(axis=1) + np.arange(size - span + 1)
        doc_of = np.repeat(np.arange(len(self.lengths)), self.lengths)
        inside = np.flatnonzero(doc_of[: len(place)] == doc_of[window - 1:])
        new = np.flatnonzero(np.diff(place[inside], prepend=-1) | (np.diff(doc_of[inside], prepend=-1) != 0))
        self.first, self.n = inside[new], np.diff(new, append=len(inside))
        # Smallest hashes are small numbers; multiplied, they spread over all ranges.
        self.anchor, self.doc = group[place[self.first]] * MIX, doc_of[self.first]

    def split(self, window: int, common: np.ndarray) -> None:
        """Makes each window of the parts marked in ``common`` a part, with the hash of its words as anchor."""
        n = self.n[common]
        first = np.repeat(self.first[common] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        anchor = np.full(len(first), window, np.uint64)
        for k in range(window):
            anchor = (anchor ^ self.hashes[self.code[first + k]]) * MIX
            anchor ^= anchor >> np.uint64(29)
        self.doc = np.concatenate([self.doc[~common], np.repeat(self.doc[common], n)])
        self.anchor = np.concatenate([self.anchor[~common], anchor])
        self.first = np.concatenate([self.first[~common], first])
        self.n = np.concatenate([self.n[~common], np.ones_like(first)])


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _pieces(keys: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """Range, begin and end of the runs of ascending ``keys``."""
    cuts = np.searchsorted(_range_of(keys, ranges), np.arange(ranges + 1))
    return [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]


def without_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text",
                              most_parts: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that stays.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a
    smaller id; what counts is the input, not what is left. Words that stay are joined by one
    space. Ids are whole numbers; rows without one count as the last document, and rows that
    repeat an id as one document. A null text has no words. ``most_parts``: size from which on
    a shard is split; it has no effect on the result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = stored(rows.mapInArrow(_blocks, "block string, ids array<long>, lengths array<long>, codes binary, words binary"), "coded-texts", compression="zstd")
    words = blocks.select(F.sum(F.length("codes") / 4)).first()[0] or 0
    ranges = int(words // BLOCK_WORDS) + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's anchors, ascending, and how many parts have them; 1 if all are of one document."""
        for batch in batches:
            for block in batch.to_pylist():
                parts = Parts(block, window)
                order = np.argsort(parts.anchor, kind="stable")
                keys, doc = parts.anchor[order], parts.doc[order]
                begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
                ends = np.append(begins[1:], len(keys))[: len(begins)]
                count = np.where(doc[begins] != doc[ends - 1], np.minimum(ends - begins, 0xFFFF), 1).astype(np.uint16)
                keys = keys[begins]
                runs = _pieces(keys, ranges)
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([r for r, _, _ in runs], pa.int64()), "block": pa.array([block["block"]] * len(runs), pa.string()),
                    "keys": pa.array([keys[a:b].tobytes() for _, a, b in runs], pa.binary()),
                    "counts": pa.array([count[a:b].tobytes() for _, a, b in runs], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        """For each block those of its anchors that another document has, and which of them are too common."""
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint16) for c in table.column("counts")])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.split(np.bincount(place, weights=counts)[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table.column("block"),
                         "keys": pa.array([k[(t > 1) & (t <= most_parts)].tobytes() for k, t in zip(keys, total)], pa.binary()),
                         "common": pa.array([k[t > most_parts].tobytes() for k, t in zip(keys, total)], pa.binary())})

    known = (blocks.mapInArrow(anchors, "range long, block string, keys binary, counts binary")
             .groupBy("range").applyInArrow(shared, "block string, keys binary, common binary"))

    def to_shards(own: pa.Table, answers: pa.Table) -> pa.Table:
        """The words around each shared anchor, for the shard of that anchor; ``settled``: windows that the block itself has before."""
        block = own.to_pylist()[0]
        parts = Parts(block, window)
        keys, common = (np.frombuffer(b"".join(answers.column(c).to_pylist()), np.uint64) for c in ("keys", "common"))
        ids = np.array([NO_ID if i is None else i for i in block["ids"]], np.int64)
        whole, settled = np.isin(parts.anchor, common), np.empty(0, np.int64)
        chosen = np.isin(parts.anchor, keys)
        if whole.any():
            chosen = np.concatenate([chosen[~whole], np.ones(parts.n[whole].sum(), bool)])
            parts.split(window, whole)
            single = np.arange(np.count_nonzero(~whole), len(parts.first))
            _, group = np.unique(parts.anchor[single], return_inverse=True)
            least = np.full(group.max() + 1, NO_ID)
            np.minimum.at(least, group, ids[parts.doc[single]])
            later = single[ids[parts.doc[single]] > least[group]]
            chosen[later], settled = False, parts.first[later]
        chosen = np.flatnonzero(chosen)
        chosen = chosen[np.argsort(parts.anchor[chosen], kind="stable")]
        anchor, size = parts.anchor[chosen], parts.n[chosen] + window - 1
        ends = np.cumsum(size)
        at = np.repeat(parts.first[chosen] - (ends - size), size) + np.arange(int(size.sum()))
        symbols = parts.symbol[parts.code[at]]
        doc = ids[parts.doc[chosen]]
        runs, begins = _pieces(anchor, ranges), ends - size
        return pa.table({
            "range": pa.array([r for r, _, _ in runs], pa.int64()), "block": pa.array([block["block"]] * len(runs), pa.string()),
            "first": pa.array([parts.first[chosen[a:b]].astype(np.int32).tobytes() for _, a, b in runs], pa.binary()),
            "settled": pa.array([settled.astype(np.int32).tobytes() if k == 0 else b"" for k in range(len(runs))], pa.binary()),
            "anchor": pa.array([anchor[a:b].tobytes() for _, a, b in runs], pa.binary()),
            "doc": pa.array([doc[a:b].tobytes() for _, a, b in runs], pa.binary()),
            "size": pa.array([size[a:b].astype(np.uint8).tobytes() for _, a, b in runs], pa.binary()),
            "symbols": pa.array([symbols[begins[a]: ends[b - 1]].tobytes() for _, a, b in runs], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        """For each block the first windows of its parts with windows seen before, and which those are."""
        column = lambda name, kind: np.concatenate([np.frombuffer(v.as_py(), kind) for v in table.column(name)])
        anchor, doc, size = column("anchor", np.uint64), column("doc", np.int64), column("size", np.uint8).astype(np.int64)
        symbols, ends = column("symbols", np.uint32), np.cumsum(size)
        order = np.lexsort((doc, anchor))
        cuts = np.append(np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]) != 0), len(order))
        bits = np.zeros(len(order), np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            members = order[a:b]
            shard = [(d, tuple(symbols[e - s: e].tolist())) for d, s, e in zip(doc[members].tolist(), size[members].tolist(), ends[members].tolist())]
            bits[members] = seen_before(shard, window)
        owner = np.cumsum([len(v.as_py()) // 4 for v in table.column("first")])[:-1]
        found = [(np.append(f[m > 0], s), np.append(m[m > 0], np.ones(len(s), np.int64)))
                 for f, m, s in zip(np.split(column("first", np.int32), owner), np.split(bits, owner),
                                    (np.frombuffer(v.as_py(), np.int32) for v in table.column("settled")))]
        return pa.table({"block": table.column("block"), "first": pa.array([f.tobytes() for f, _ in found], pa.binary()), "bits": pa.array([m.tobytes() for _, m in found], pa.binary())})

    same_block = blocks.groupBy("block")
    found = (same_block.cogroup(known.groupBy("block"))
             .applyInArrow(to_shards, "range long, block string, first binary, settled binary, anchor binary, doc binary, size binary, symbols binary")
             .groupBy("range").applyInArrow(match, "block string, first binary, bits binary"))

    def remove(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = own.to_pylist()[0]
        words, lengths, code = block["words"].split(b" "), np.array(block["lengths"], np.int64), np.frombuffer(block["codes"], np.int32)
        first = np.frombuffer(b"".join(answers.column("first").to_pylist()), np.int32)
        bits = np.frombuffer(b"".join(answers.column("bits").to_pylist()), np.int64)
        change = np.zeros(len(code) + 1, np.int64)
        for k in range(window):
            start = first[bits >> k & 1 == 1] + k
            change[start] += 1
            change[start + window] -= 1
        stays = np.cumsum(change[:-1]) == 0
        ends = np.cumsum(lengths)
        texts, removed = [], []
        for a, b in zip((ends - lengths).tolist(), ends.tolist()):
            kept = code[a:b][stays[a:b]].tolist()
            texts.append(b" ".join([words[c] for c in kept]).decode())
            removed.append(b - a - len(kept))
        return pa.table({"doc_id": pa.array(block["ids"], pa.int64()), "n_words": pa.array(lengths), "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(texts, pa.string())})

    return same_block.cogroup(found.groupBy("block")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
