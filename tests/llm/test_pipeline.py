"""From documents to packed sequences, on odd documents, and what its stages rely on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labrador.llm.interpolated_lm import _totals
from labrador.llm.mixing import mixed_documents


def test_counts_above_32_bits_stay_whole():
    """A made-up key that two blocks have 3,000,000,000 times each."""
    key, count = np.array([7], np.uint64).tobytes(), np.array([3 * 10**9], np.uint32).tobytes()
    table = pa.table({"range": [0, 0], "block": ["a", "b"], "keys": [key, key], "counts": [count, count]})
    assert [np.frombuffer(t.as_py(), np.uint64).tolist() for t in _totals(table).column("totals")] == [[6 * 10**9]] * 2


@pytest.mark.parametrize("own_id", [True, False])
def test_mix_meets_its_targets_without_ids_too(spark, own_id):
    rows = [(i if own_id else None, " ".join([f"w{i}"] * (20 + i % 9)), "ab"[i % 2], "x", "y") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row string, _copies string")
    words = sum(20 + i % 9 for i in range(2000))
    mixed = mixed_documents(docs, [3, 1], 1.5, 2)
    assert mixed.columns == docs.columns
    taken = mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(taken - 1.5 * words) < 0.01 * words


def test_pipeline_on_odd_documents(spark, docs, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline", reason="the pipeline may be left out")
    docs.write.parquet(str(tmp_path / "documents"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(len(r["ids"]) == 4 * r["length"] <= 4 * 4096 for r in packed)
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
