"""Token files, packing and mixing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labrador.llm.mixing import mix_sources, mixed_documents
from labrador.llm.packing import GROUP_PIECES, MOST_GROUP_SEQUENCES, pack, pack_documents, pack_pieces
from labrador.llm.scratch import new_folder
from labrador.llm.token_files import STREAMS, Coder, read_token_files, scaled_frequencies, write_token_files
from labrador.llm.tokens import read_model, word_tokenizer


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_model())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, rows, nothing, repeated, encode):
    folder = new_folder(spark, "token-files")
    write_token_files(docs, folder)
    found, start = {r["doc_id"]: r for r in read_token_files(spark, folder).collect()}, 0
    for i, text, *_ in rows:
        ids = [*encode(text), 2]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    for table, n in ((nothing, 0), (repeated, 5)):
        folder = new_folder(spark, "token-files")
        write_token_files(table, folder)
        assert read_token_files(spark, folder).count() == n


def test_blocks_can_be_read_from_any_token_and_notice_damage():
    rng = np.random.default_rng(2)
    tokens = (rng.zipf(1.3, 700 * STREAMS + 5) % 5000).astype(np.uint32)
    coder = Coder(scaled_frequencies(np.bincount(tokens)))
    block = coder.encode(tokens) | {"n_tokens": len(tokens)}
    for first, last in ((0, None), (600 * STREAMS + 3, 600 * STREAMS + 9), (len(tokens) - 1, None), (5, 5)):
        assert (coder.decode(block, first, last) == tokens[first:last]).all()
    broken = bytearray(block["words"])
    broken[100] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block | {"words": bytes(broken)})


def test_packing(docs, rows, nothing, repeated, encode):
    found: dict = {}
    sequences: dict = {}
    for r in pack_documents(docs, with_ids=True).collect():
        found.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        pieces = sorted(found[i], key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == [*encode(text), 1]
        assert all(r["length"] == 4096 for r in pieces[:-1])
    total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= total // 4096 + 2
    assert pack_documents(nothing).count() == 0 and pack_documents(repeated).count() == 5


def test_packing_completes_sequences():
    sequence, _ = pack(np.array([60, 50, 45, 40, 35, 30, 25, 15]), 100)  # greedy filling needs four
    assert sequence.max() + 1 == 3


@pytest.mark.parametrize("lengths,capacity", [
    ([2164, 1964, 1700, 1500, 1500, 1228, 1100, 500], 4096),  # best-fit decreasing finds three sequences
    ([47, 13, 29, 30, 62, 34, 58, 23], 100),  # only other fillings of earlier sequences do
])
def test_packing_goes_back_for_fewer_sequences(lengths, capacity):
    sequence, _ = pack(np.array(lengths), capacity)
    assert sequence.max() + 1 == 3 and np.bincount(sequence, weights=lengths).max() <= capacity


def test_documents_without_an_id_are_packed_in_several_groups(spark):
    pieces = spark.range(3 * GROUP_PIECES).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
        (F.col("id") % 90 + 1).alias("length"), F.crc32(F.col("id").cast("string").cast("binary")).alias("ids_crc32"))
    groups = pack_pieces(pieces, 100).groupBy(F.floor(F.col("sequence_id") / MOST_GROUP_SEQUENCES)).count().collect()
    assert max(r["count"] for r in groups) < 1.2 * GROUP_PIECES


def test_mixing(spark, nothing, repeated):
    rows = [(i, s, (i * 37) % 90 + 1) for i in range(900) for s in [("a", "b", None)[(i > 500) + (i > 800)]]] + [(900, "a", None), (901, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    found = mix_sources(docs, [3, 1, 2], 1.5).join(docs.select("doc_id", "source"), "doc_id").collect()
    size = {s: sum(r["size"] for r in found if r["source"] == s) for s in ("a", "b", None)}
    target = {"a": 0.0, "b": 0.0, None: 2.0 * size[None]}
    rest = 1.5 * sum(size.values()) - target[None]
    target |= {"a": min(2 * size["a"], rest * 3 / 4)}
    target["b"] = min(2 * size["b"], rest - target["a"])
    for s in size:
        mine = [r for r in found if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target[s]) and abs(sum(r["taken"] for r in mine) - target[s]) <= 180
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in mine)
    assert mix_sources(nothing.withColumn("size", F.lit(1)), [1], 1.0).count() == 0
    assert mix_sources(repeated.withColumn("size", F.lit(1)), [1], 1.0).count() == 5
    assert mixed_documents(nothing, [1], 1.0).columns == nothing.columns


def test_processes_keep_no_words_after_packing(spark, docs):
    model = read_model()

    def words_held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(word_tokenizer(model))] * batch.num_rows, pa.int64())})

    assert pack_documents(docs).count() >= docs.count()
    assert spark.range(0, 64, 1, 16).mapInArrow(words_held, "n long").agg(F.max("n")).first()[0] == 0
