"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Components are rounded down to whole numbers, so scores are exact. Several candidates share one
wide number: their components, shifted to be positive, lie in separate fields of it. One product
with an anchor's component serves all of them, and the sum over all components holds each
candidate's score in its field. The wide numbers are doubles, whose 53 bits hold exact whole
numbers, as long as a field is small enough, and whole numbers of any length beyond that.

Rows are kept in blocks. Each block of candidates meets each block of anchors in a task of its own
and keeps only what may still be among the best, so memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrador.llm.scratch import stored

CANDIDATES, ANCHORS = 50_000, 1_000  # rows of a block
CELLS = 4_000_000  # scores worked out at a time
EXACT_BITS, WIDE_FIELDS = 53, 16
NONE = np.iinfo(np.int64).min


class Kronecker:
    """Exact inner products of whole-numbered vectors through packed candidates."""

    def __init__(self, largest: int, dims: int):
        self.shift, self.dims = largest, dims
        self.width = max(1, (4 * dims * largest * largest).bit_length())
        self.exact = self.width <= EXACT_BITS
        self.fields = EXACT_BITS // self.width if self.exact else WIDE_FIELDS

    def positive(self, rows: np.ndarray) -> np.ndarray:
        return rows + self.shift if self.exact else np.vectorize(int, otypes=[object])(rows) + self.shift

    def packed(self, candidates: np.ndarray) -> np.ndarray:
        """``candidates`` (a row each) as columns of wide numbers, a few candidates in each."""
        rows = self.positive(candidates)
        missing = -len(rows) % self.fields
        rows = np.concatenate([rows, np.zeros((missing, self.dims), rows.dtype)]).reshape(-1, self.fields, self.dims)
        return sum(rows[:, k] * (1 << k * self.width) for k in range(self.fields)).T

    def scores(self, anchors: np.ndarray, candidates: np.ndarray, packed: np.ndarray) -> np.ndarray:
        """Inner products of every anchor with every candidate, as 64-bit numbers."""
        rows = self.positive(anchors)
        wide = rows @ packed
        if self.exact:
            wide = wide.astype(np.int64)
        field = np.stack([(wide >> k * self.width) & ((1 << self.width) - 1) for k in range(self.fields)], axis=2)
        found = field.reshape(len(anchors), -1)[:, : len(candidates)].astype(np.int64, copy=False)
        # What the shifts added.
        sums = [self.shift * side.sum(axis=1).astype(np.int64) for side in (anchors, candidates)]
        return found - sums[0][:, None] - sums[1][None, :] - self.dims * self.shift * self.shift


def highest(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``most`` highest scores, best first; of equal ones the first columns. ``NONE`` is left out."""
    most = min(most, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    order = np.lexsort((-scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < most
    return row[keep], column[keep]


def _blocks(rows: DataFrame, most: int, dims: int) -> DataFrame:
    """``rows`` (``id``, ``label``, ``components`` and other whole numbers or lists of them) in blocks ordered by id."""
    others = [f.name for f in rows.schema if f.name not in ("id", "label", "components")]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("id").combine_chunks()
            values = table.column("components").combine_chunks()
            lengths = values.value_lengths().to_numpy()
            matrix = np.zeros((len(lengths), dims))
            matrix[np.arange(dims) < lengths[:, None]] = values.flatten().to_numpy()
            columns = {c: [table.column(c).to_pylist()] for c in ("id", "label", *others)}
            return pa.RecordBatch.from_pydict(columns | {"components": [matrix.tobytes()]}, schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                if sum(b.num_rows for b in held) + part.num_rows > most:
                    yield block()
                    held.clear()
                held.append(part)
        if sum(b.num_rows for b in held):
            yield block()

    schema = pa.schema([(c, pa.list_(pa.int64())) for c in ("id", "label")] + [
        (c, pa.list_(pa.list_(pa.int64()) if rows.schema[c].dataType.typeName() == "array" else pa.int64())) for c in others] + [("components", pa.binary())])
    kinds = ", ".join(f"{c} array<{rows.schema[c].dataType.simpleString()}>" for c in others)
    return stored(rows.mapInArrow(gather, f"id array<bigint>, label array<bigint>{', ' * bool(others)}{kinds}, components binary"), "vector-blocks")


def _met(candidates: DataFrame, anchors: DataFrame, find: Callable[[dict, dict, slice], dict], schema: str) -> DataFrame:
    """What ``find`` returns for each block of candidates with each block of anchors, a slice of the anchors at a time."""
    sides = [("", candidates.columns), ("anchor_", anchors.columns)]
    pairs = candidates.crossJoin(anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns)))  # of blocks, not of rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ours, theirs = ({c: row[prefix + c] for c in names} for prefix, names in sides)
                step = max(1, CELLS // len(ours["id"]))
                for at in range(0, len(theirs["id"]), step):
                    yield pa.RecordBatch.from_pydict(find(ours, theirs, slice(at, at + step)))

    return pairs.mapInArrow(run, schema)


def _best(rows: DataFrame, most: int, keys: list[str]) -> DataFrame:
    """The best ``most`` rows for each of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256, most_positives: int = 5, most_negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels
    whose score is between ``least_percent`` and ``most_percent`` of that row's.

    Components count as ``floor(scale * x)``, scores are inner products of these, and of equal scores
    the smaller id comes first. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Anchors are the rows for which ``is_anchor`` is true.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no
    part. Ids and labels are whole numbers. A shorter vector counts as filled up with zeros. Rows that repeat an
    id are candidates each; repeats of an anchor's whole row are one anchor, and rows with its id are not its
    positives. Scores must fit 63 bits. No anchors, or no row of the same or of another label, give no rows.
    """
    x = F.transform(vector_column, lambda v: v.cast("double") * scale)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v).cast("double")).alias("components"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    dims, largest = rows.agg(F.max(F.size("components")), F.max(F.array_max(F.transform("components", F.abs)))).first()
    if (dims or 0) * (largest or 0) ** 2 >= 2**63:
        raise ValueError(f"scores of {dims} components of up to {largest:g} do not fit 63 bits")
    dims, product = dims or 0, Kronecker(int(largest or 0), dims or 0)
    candidates = _blocks(rows.drop("is_anchor"), CANDIDATES, dims)
    anchors = stored(rows.where("is_anchor").drop("is_anchor").distinct().withColumn("anchor", F.monotonically_increasing_id()), "anchors")

    def scored(ours: dict, theirs: dict, part: slice) -> tuple[np.ndarray, ...]:
        ids, labels = np.array(ours["id"]), np.array(ours["label"])
        matrix = np.frombuffer(ours["components"]).reshape(len(ids), dims)
        if "packed" not in ours:
            ours["packed"] = product.packed(matrix)
        scores = product.scores(np.frombuffer(theirs["components"]).reshape(-1, dims)[part], matrix, ours["packed"])
        return ids, labels == np.array(theirs["label"][part])[:, None], scores

    def positives(ours: dict, theirs: dict, part: slice) -> dict:
        ids, same, scores = scored(ours, theirs, part)
        row, column = highest(np.where(same & (ids != np.array(theirs["id"][part])[:, None]), scores, NONE), most_positives)
        return {"anchor": np.array(theirs["anchor"][part])[row], "id": ids[column], "score": scores[row, column]}

    def negatives(ours: dict, theirs: dict, part: slice) -> dict:
        ids, same, scores = scored(ours, theirs, part)
        found = []
        for k in range(most_positives):
            wanted = [(i[k], s[k]) if k < len(i) else (0, None) for i, s in zip(theirs["positive_ids"][part], theirs["positive_scores"][part])]
            low = np.array([-(-least_percent * s // 100) if s is not None else 1 for _, s in wanted])[:, None]
            high = np.array([most_percent * s // 100 if s is not None else 0 for _, s in wanted])[:, None]
            row, column = highest(np.where(~same & (scores >= low) & (scores <= high), scores, NONE), most_negatives)
            found.append((np.array(theirs["anchor"][part])[row], np.full(len(row), k), ids[column], scores[row, column]))
        return dict(zip(("anchor", "positive", "id", "score"), map(np.concatenate, zip(*found))))

    close = _best(_met(candidates, _blocks(anchors, ANCHORS, dims), positives, "anchor long, id long, score long"), most_positives, ["anchor"])
    close = stored(close, "positives")
    lists = close.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("p")).select(
        "anchor", F.col("p.id").alias("positive_ids"), F.col("p.score").alias("positive_scores"))
    far = _best(_met(candidates, _blocks(anchors.join(lists, "anchor"), ANCHORS, dims), negatives, "anchor long, positive long, id long, score long"),
                most_negatives, ["anchor", "positive"])
    names = close.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor", (F.col("rank") - 1).cast("long").alias("positive"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(names, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
