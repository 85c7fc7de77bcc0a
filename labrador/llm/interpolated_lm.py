"""Scores texts with a word language model of deleted interpolation.

The probability of a word is a mix of its share after the word before it and its share among
all words. How much the former counts depends on how often the word before has been seen:
each class of context frequency has a weight of its own. Expectation-maximisation finds the
weights on counts from which the token in question has been deleted, so no token vouches for
itself.

Texts are coded once into blocks of a few million tokens. A block asks for each of its
distinct words and word pairs only once, with its own counts; sorted keys are dealt to
ranges, added up there, and the totals go back to the block. So counts cover the whole
corpus, and no vocabulary has to fit on one machine.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored

BLOCK_TOKENS = 3_000_000
END = b"\n"  # no word holds white space
#: Classes of context frequency (powers of two), and steps of the log-ratio of the two shares, for learning.
CLASSES, STEPS, LOWEST, STEP = 16, 1024, -8.0, 1 / 32
LONGS = pa.list_(pa.int64())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes the words of many documents; ``words`` holds the hash of each code."""
    def empty() -> tuple:
        index = defaultdict()
        index.default_factory = index.__len__
        index[END]
        return index, [], []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().hex], "rows": pa.array([[r for r, _ in rows]], LONGS), "learn": pa.array([[int(k) for _, k in rows]], LONGS),
            "lengths": pa.array([[len(c) for c in codes]], LONGS), "codes": [np.concatenate(codes).tobytes()],
            "words": [np.array([xxhash.xxh3_64_intdigest(w) for w in index], np.uint64).tobytes()]})

    index, rows, codes = empty()
    held = 0
    for batch in batches:
        for row, learn, text in zip(batch.column("row").to_pylist(), batch.column("learn").to_pylist(), batch.column("text")):
            words = (text.as_py() or "").encode().lower().split()
            words.append(END)
            codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            rows.append((row, learn))
            held += len(words)
            if held >= BLOCK_TOKENS:
                yield block()
                (index, rows, codes), held = empty(), 0
    if rows:
        yield block()


def _grams(block: dict) -> dict:
    """The tokens' codes and contexts, which tokens to learn from, and the sorted keys of words and pairs."""
    words, lengths = np.frombuffer(block["words"], np.uint64), np.array(block["lengths"])
    code = np.frombuffer(block["codes"], np.int32)
    learn = np.repeat(np.array(block["learn"], bool), lengths)
    before = np.concatenate([[0], code[:-1]])  # a text starts after the end of another
    pair, pair_of = np.unique(before.astype(np.int64) << 32 | code, return_inverse=True)
    first, second = words[pair >> 32], words[pair & 0xFFFFFFFF]
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return {"code": code, "before": before, "learn": learn, "lengths": lengths, "pair_of": pair_of,
            "keys": (words, mixed), "counts": (np.bincount(code[learn], minlength=len(words)), np.bincount(pair_of[learn], minlength=len(pair)))}


def _requests(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Per range of keys one row with a block's keys there, ascending, and how often it has each."""
    for batch in batches:
        for block in batch.to_pylist():
            grams = _grams(block)
            for kind in (0, 1):
                order = np.argsort(grams["keys"][kind])
                keys, counts = grams["keys"][kind][order], grams["counts"][kind][order].astype(np.uint32)
                place = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(place, np.arange(ranges + 1))
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([kind * ranges + r for r, _, _ in parts], pa.int64()), "block": [block["block"]] * len(parts),
                    "keys": [keys[a:b].tobytes() for _, a, b in parts], "counts": [counts[a:b].tobytes() for _, a, b in parts]})


def _totals(table: pa.Table) -> pa.Table:
    """For each block in the range the corpus counts of its keys; ``seen``: keys that were counted at all."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table.column("counts")]), minlength=len(distinct))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({
        "range": table.column("range"), "block": table.column("block"),
        "totals": [t.astype(np.uint64).tobytes() for t in np.split(total[place], cuts)],
        "seen": pa.array([int((total > 0).sum())] + [0] * (len(keys) - 1), pa.int64())})


def context_shares(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens: float, outcomes: float) -> tuple[np.ndarray, np.ndarray]:
    """Class of context frequency, and the word's share after the context over that among all words."""
    frequency = np.minimum(np.log2(np.maximum(context, 1)).astype(np.uint8) + (context > 0), CLASSES - 1)
    return frequency, np.where(pair > 0, pair, 0) / np.maximum(context, 1) * (tokens + outcomes) / (word + 1)


def tally(frequency: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """How many tokens have which class and step of the log-ratio; step 0: the pair is unseen."""
    step = np.zeros(len(ratio), np.int64)
    seen = ratio > 0
    step[seen] = np.clip(np.rint((np.log(ratio[seen]) - LOWEST) / STEP), 1, STEPS - 1)
    return np.bincount(frequency.astype(np.int64) * STEPS + step, minlength=CLASSES * STEPS)


RATIOS = np.where(np.arange(STEPS) > 0, np.exp(LOWEST + STEP * np.arange(STEPS)), 0.0)


def mixture_weights(cells: np.ndarray, passes: int = 100) -> np.ndarray:
    """Weight of the share after the context, per class of context frequency.

    ``cells``: how many tokens have which class and log-ratio, their own occurrence deleted.
    """
    table = cells.reshape(CLASSES, STEPS)
    weight = np.full(CLASSES, 0.5)
    for _ in range(passes):
        part = weight[:, None] * RATIOS
        weight = (table * part / (part + 1 - weight[:, None])).sum(axis=1) / np.maximum(table.sum(axis=1), 1)
        weight = np.clip(weight, 1e-6, 1 - 1e-6)
    weight[0] = 0.0  # contexts never seen
    return weight


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", learn_column: str = "learn") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows marked in ``learn_column``.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (seen in learning),
    ``train_tokens``, ``base_score`` (shares among all words, plus one) and ``score``. Words are
    lower-cased in A-Z. A null text has the end alone. Ids are whole numbers. Repeated rows are
    scored each, and learned from each. Nothing to learn from gives every token the same share.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("row"), F.coalesce(learn_column, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    blocks = stored(rows.mapInArrow(_blocks, "block string, rows array<long>, learn array<long>, lengths array<long>, codes binary, words binary"),
                    "coded-texts", compression="zstd")
    n_blocks, tokens, learned = blocks.select(
        F.count("*"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)),
        F.sum(F.aggregate(F.zip_with("lengths", "learn", lambda n, k: n * k), F.lit(0).cast("long"), lambda a, n: a + n))).first()
    tokens, learned = tokens or 0, learned or 0
    ranges = -(-max(tokens, 1) // BLOCK_TOKENS)
    by_block = max(n_blocks, 1), "block"  # as many partitions as blocks, so that tasks do not grow with the corpus

    requests = blocks.mapInArrow(lambda b: _requests(b, ranges), "range long, block string, keys binary, counts binary")
    totals = stored(requests.repartition(2 * ranges, "range").groupBy("range").applyInArrow(_totals, "range long, block string, totals binary, seen long"), "corpus-counts", compression="zstd")
    vocabulary = totals.where(F.col("range") < ranges).agg(F.sum("seen")).first()[0] or 0
    outcomes = vocabulary + 1

    def weigh(own: pa.Table, answers: pa.Table) -> pa.Table:
        """Per document its base score and its tokens' classes and ratios; one more row holds the block's deleted counts."""
        grams = _grams(own.to_pylist()[0])
        parts = sorted((r, t) for r, t in zip(answers.column("range").to_pylist(), answers.column("totals").to_pylist()))
        count = []
        for kind in (0, 1):
            total = np.frombuffer(b"".join(t for r, t in parts if (r >= ranges) == bool(kind)), np.uint64)
            count.append(np.empty(len(total)))
            count[kind][np.argsort(grams["keys"][kind])] = total
        word, context, pair = count[0][grams["code"]], count[0][grams["before"]], count[1][grams["pair_of"]]
        k = grams["learn"]
        deleted = tally(*context_shares(pair[k] - 1, context[k] - 1, word[k] - 1, learned - 1, outcomes))
        starts = np.cumsum(grams["lengths"]) - grams["lengths"]
        frequency, ratio = context_shares(pair, context, word, learned, outcomes)
        base = np.add.reduceat(np.log10((word + 1) / (learned + outcomes)), starts)
        known = np.add.reduceat((word > 0).astype(np.int64), starts)
        ids = own.column("rows")[0].as_py()
        return pa.table({
            "doc_id": pa.array([*ids, None], pa.int64()), "n_tokens": pa.array([*grams["lengths"].tolist(), None], pa.int64()),
            "n_known": pa.array([*known.tolist(), None], pa.int64()), "base_score": pa.array([*base.tolist(), None], pa.float64()),
            "frequency": pa.array([*(f.tobytes() for f in np.split(frequency.astype(np.uint8), starts[1:])), None], pa.binary()),
            "ratio": pa.array([*(r.tobytes() for r in np.split(ratio.astype(np.float32), starts[1:])), None], pa.binary()),
            "deleted": pa.array([None] * len(ids) + [deleted.tobytes()], pa.binary())})

    weighed = stored(blocks.repartition(*by_block).groupBy("block").cogroup(totals.select("block", "range", "totals").repartition(*by_block).groupBy("block"))
                     .applyInArrow(weigh, "doc_id long, n_tokens long, n_known long, base_score double, frequency binary, ratio binary, deleted binary"), "token-shares", compression="zstd")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * STEPS, np.int64)
        for batch in batches:
            for cells in batch.column("deleted"):
                total += np.frombuffer(cells.as_py(), np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(found, pa.int64()), "n": pa.array(total[found])})

    deleted = np.zeros(CLASSES * STEPS)
    for r in weighed.where("n_tokens is null").select("deleted").mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        deleted[r["cell"]] = r["n"]  # at most CLASSES x STEPS rows
    weights = mixture_weights(deleted)

    @F.pandas_udf("double")
    def mixed(frequency: pd.Series, ratio: pd.Series) -> pd.Series:
        def gain(f: bytes, r: bytes) -> float:
            weight = weights[np.frombuffer(f, np.uint8)]
            return float(np.log10(weight * np.frombuffer(r, np.float32) + 1 - weight).sum())
        return pd.Series(map(gain, frequency, ratio), dtype="float64")

    return weighed.where("n_tokens is not null").select(
        "doc_id", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", (F.col("base_score") + mixed("frequency", "ratio")).alias("score"))
