"""Token files: whole documents as entropy-coded token ids, in ascending order of their ids.

Coding: a static range asymmetric numeral system. One frequency table, counted over all
tokens, serves all blocks of a folder. In a block, token ``i`` belongs to stream ``i % STREAMS``;
the streams are coded side by side and share one row of 32-bit words. Every block stands for
itself, and inside it checkpoints (the streams' states and the place in the words) let a
reader start near any token. Each stretch between checkpoints has a checksum of its tokens.

A folder holds two Parquet tables: ``frequencies`` (``symbol``, ``frequency``) and ``blocks``,
one row per block with whole documents: ``doc_ids``, ``lengths``, ``start`` (tokens in the
folder before it), ``n_tokens``, ``words`` and the checkpoints' ``places``, ``states`` and
``checksums``. Blocks lie in subfolders ``part=0``, ``part=1`` and so on, by ascending ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labrador.llm.scratch import stored
from labrador.llm.tokens import read_model, word_tokenizer

STREAMS = 4096
#: Frequencies of a table sum to two to this power.
SCALE = 20
LOWEST = np.uint64(1 << 31)  # of a state between two tokens
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 21


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` as whole frequencies that sum to the table's size, at least 1 where a token occurs."""
    size, present = 1 << SCALE, counts > 0
    if not present.any():
        return np.zeros(len(counts), np.int64)
    spare = size - int(present.sum())
    exact = counts / counts.sum() * spare
    out = np.floor(exact).astype(np.int64) + present
    out[np.argsort(out - exact, kind="stable")[: size - int(out.sum())]] += 1
    return out


@dataclass
class Coder:
    """Encodes and decodes blocks with one frequency table."""

    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.frequency = self.frequencies.astype(np.uint64)
        self.first = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies)

    def encode(self, tokens: np.ndarray) -> dict:
        """``words`` and the checkpoints of a block; tokens go in last to first, to come out in order."""
        state = np.full(STREAMS, LOWEST)
        scale, half, words, written, checkpoints = np.uint64(SCALE), np.uint64(32), [], 0, []
        for step in range(-(-len(tokens) // STREAMS) - 1, -1, -1):
            part = tokens[step * STREAMS: (step + 1) * STREAMS]
            f, x = self.frequency[part], state[: len(part)]
            over = x >= f << np.uint64(63 - SCALE)
            words.append((x[over] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            x = np.where(over, x >> half, x)
            quotient = x // f
            state[: len(part)] = (quotient << scale) + (x - quotient * f) + self.first[part]
            if step % CHECKPOINT_STEPS == 0:
                stretch = tokens[step * STREAMS: (step + CHECKPOINT_STEPS) * STREAMS]
                checkpoints.append((written, state.copy(), crc32(stretch.astype("<u4").tobytes())))
        checkpoints.reverse()
        return {
            "words": b"".join(w.tobytes() for w in reversed(words)),
            "places": [written - c[0] for c in checkpoints],
            "states": b"".join(c[1].astype("<u8").tobytes() for c in checkpoints),
            "checksums": [c[2] for c in checkpoints],
        }

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Tokens ``first`` to ``last`` (exclusive), read from the checkpoint before them on."""
        last = block["n_tokens"] if last is None else min(last, block["n_tokens"])
        if first >= last:
            return np.empty(0, "<u4")
        words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        states = np.frombuffer(block["states"], "<u8").reshape(-1, STREAMS)
        length, out = CHECKPOINT_STEPS * STREAMS, []
        for k in range(first // length, -(-last // length)):
            tokens = self._stretch(words, block["places"][k], states[k].copy(), min(length, block["n_tokens"] - k * length))
            if crc32(tokens.tobytes()) != block["checksums"][k]:
                raise ValueError(f"damaged token block: wrong checksum after token {k * length}")
            out.append(tokens)
        skipped = first // length * length
        return np.concatenate(out)[first - skipped: last - skipped]

    def _stretch(self, words: np.ndarray, place: int, state: np.ndarray, n: int) -> np.ndarray:
        scale, half, mask, out = np.uint64(SCALE), np.uint64(32), np.uint64((1 << SCALE) - 1), np.empty(n, "<u4")
        for at in range(0, n, STREAMS):
            x = state[: min(STREAMS, n - at)]
            slot = x & mask
            part = self.symbol[slot]
            x = self.frequency[part] * (x >> scale) + slot - self.first[part]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << half) | words[place: place + len(low)]
            place += len(low)
            state[: len(x)], out[at: at + len(x)] = x, part
        return out


BLOCK_SCHEMA = ("part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, words binary, "
                "places array<long>, states binary, checksums array<long>")
LONGS = pa.list_(pa.int64())
BLOCK_ARROW = pa.schema({"part": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": LONGS, "lengths": LONGS,
                         "words": pa.binary(), "places": LONGS, "states": pa.binary(), "checksums": LONGS})


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2, tokenizer_file: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the token ids of all documents, each with ``end_id`` after it, to a new ``folder``.

    Ids of documents are whole numbers; null ones come first. A null or empty text has the end
    id alone. Repeated rows are written each. An empty table gives empty tables.
    """
    model = read_model(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = word_tokenizer(model, 1_000_000), 0
        for batch in batches:
            data = [tokenizer.encode(t.as_py()) + end for t in batch.column("text")]
            lengths = np.array([len(d) // 4 for d in data], np.int64)
            ids = np.frombuffer(b"".join(data), "<u4")
            wide = len(ids) > 0 and int(ids.max()) > 0xFFFF  # two bytes are enough for nearly all vocabularies
            at = np.concatenate([[0], np.cumsum(lengths)])
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(data), [
                None, pa.py_buffer(at * (4 if wide else 2)), pa.py_buffer(ids.astype("<u4" if wide else "<u2"))])
            # The batch's token counts ride on its first row, so that counting need not read the ids again.
            counts = np.bincount(ids).astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict({
                "counts": pa.array(([counts] + [None] * len(data))[: len(data)], pa.binary()),
                "doc_id": batch.column("doc_id"), "at": pa.array(before + at[:-1]), "n": pa.array(lengths),
                "wide": pa.array([wide] * len(data)), "ids": packed.cast(pa.binary())})
            before += len(ids)

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    tokens = stored(ordered.mapInArrow(encode, "counts binary, doc_id long, at long, n long, wide boolean, ids binary")
                    .withColumn("part", F.spark_partition_id()), "token-ids", compression="zstd")

    def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(i.as_py(), "<u4" if w.as_py() else "<u2") for i, w in zip(batch.column("ids"), batch.column("wide"))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                found = np.frombuffer(counts.as_py(), "<u4").astype(np.int64)
                longer, shorter = (found, total) if len(found) > len(total) else (total, found)
                longer[: len(shorter)] += shorter
                total = longer
        symbol = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"symbol": pa.array(symbol, pa.int64()), "n": pa.array(total[symbol], pa.int64())})

    counted = tokens.where("counts is not null").select("counts").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).collect()  # the vocabulary
    counts = np.zeros(max((r["symbol"] for r in counted), default=-1) + 1, np.int64)
    for r in counted:
        counts[r["symbol"]] = r["n"]
    frequencies = scaled_frequencies(counts)
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies)], "symbol long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")

    # Where each sorted part starts: one row per part.
    sizes = tokens.groupBy("part").agg(F.sum("n").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = {r["part"]: r["start"] for r in sizes.select("part", before.alias("start")).collect()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, owners, part, start, size = Coder(frequencies), [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "start": starts[part] + start, "n_tokens": size, "doc_ids": owners, "lengths": [len(i) for i in held]}
            return pa.RecordBatch.from_pylist([row | coder.encode(np.concatenate(held))], schema=BLOCK_ARROW)

        for batch in batches:
            for doc_id, own_part, at, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "at")), unpack(batch)):
                if held and (size >= BLOCK_TOKENS or (own_part, at) != (part, start + size)):  # a task may read pieces of several parts
                    yield block()
                    held, owners, size = [], [], 0
                if not held:
                    part, start = own_part, at
                held.append(ids)
                owners.append(doc_id)
                size += len(ids)
        if held:
            yield block()

    (tokens.select("part", "doc_id", "at", "wide", "ids").mapInArrow(blocks, BLOCK_SCHEMA)
     .write.partitionBy("part").parquet(f"{folder}/blocks", compression="none"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("symbol").collect()  # the vocabulary
    frequencies = np.array([r["frequency"] for r in table], np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                ids = coder.decode(block)
                ends = np.cumsum(block["lengths"])
                begins = ends - block["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": pa.array(begins + block["start"], pa.int64()),
                    "n_tokens": pa.array(block["lengths"], pa.int64()), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks").drop("part")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
