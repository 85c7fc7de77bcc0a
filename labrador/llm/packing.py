"""Packing token sequences by bin completion.

Around the largest piece left, a branch-and-bound search fills the rest of a sequence: it
tries larger pieces first, stops at a perfect fit, and leaves a branch once even its largest
pieces could not waste less than the best filling found, which at the start is the best-fit
one. A single piece that fills the gap exactly beats every other filling, so nothing else is
tried then.

If that takes more sequences than the tokens need at least, best-fit decreasing is tried as
well. A second search then looks for a packing with fewer sequences than the better of the two:
it goes back to earlier sequences and takes other fillings, as long as all sequences together
do not waste too much and its budget lasts.

Pieces are packed in groups of a few thousand, dealt by a hash. The few sequences of a group
that stay emptier than the rest are opened again and packed together with those of the other
groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored
from labrador.llm.tokens import read_model, word_tokenizer

GROUP_PIECES = 5000
NODES = 400  # search steps per sequence, after which the best filling found is used
BRANCHES = 200  # fillings that the search for fewer sequences may try besides one for each sequence
FULL = 0.995
MOST_GROUP_SEQUENCES = 1 << 24
BATCH_DOCUMENTS = 1000  # whose ids are held at a time


def best_filling(sizes: list[int], left: dict[int, int], room: int, nodes: int = NODES) -> list[int]:
    """Sizes with the largest sum up to ``room``. ``sizes``: those left, ascending; ``left``: how many of each."""
    best: list[int] = []
    best_sum, steps = 0, 0
    smallest = sizes[0] if sizes else room + 1

    def search(room_left: int, most: int, chosen: list[int]) -> None:
        nonlocal best, best_sum, steps
        total = room - room_left
        if total > best_sum:
            best, best_sum = chosen.copy(), total
        if room_left < smallest or best_sum == room:
            return
        if left.get(room_left, 0) > chosen.count(room_left) and room_left <= most:
            best, best_sum = [*chosen, room_left], room
            return
        for k in range(bisect_right(sizes, min(room_left, most)) - 1, -1, -1):
            size = sizes[k]
            if left[size] <= chosen.count(size):
                continue
            # With this size as the largest, what can still be filled at most:
            if total + room_left // size * size + (room_left % size if smallest < size else 0) <= best_sum:
                continue
            steps += 1
            search(room_left - size, size, [*chosen, size])
            if best_sum == room or steps >= nodes:
                return

    search(room, room, [])
    return best


def undominated_fillings(sizes: list[int], left: dict[int, int], room: int, nodes: int = NODES) -> list[list[int]]:
    """Fillings of ``room``, fullest first, that no exchange with the pieces left improves.

    Such an exchange adds a piece, or puts a larger one in the place of one or two.
    """
    found: list[list[int]] = []
    steps = 0

    def is_left(low: int, high: int, chosen: list[int]) -> bool:
        return any(left[n] > chosen.count(n) for n in sizes[bisect_left(sizes, low): bisect_right(sizes, high)])

    def search(gap: int, most: int, chosen: list[int]) -> None:
        nonlocal steps
        steps += 1
        if not is_left(1, gap, chosen):
            if not (any(is_left(n + 1, n + gap, chosen) for n in set(chosen))
                    or any(is_left(a + b, a + b + gap, chosen) for a, b in combinations(chosen, 2))):
                found.append(chosen)
            return
        for k in range(bisect_right(sizes, min(gap, most)) - 1, -1, -1):
            if steps >= nodes:
                return
            if left[sizes[k]] > chosen.count(sizes[k]):
                search(gap - sizes[k], sizes[k], [*chosen, sizes[k]])

    search(room, room, [])
    return sorted(found, key=sum, reverse=True)


class _Stock:
    """Sizes of the pieces left, ascending, and how many there are of each."""

    def __init__(self, lengths: list[int]) -> None:
        self.left = dict(Counter(lengths))
        self.sizes = sorted(self.left)

    def take(self, pieces: list[int]) -> None:
        for size in pieces:
            self.left[size] -= 1
            if not self.left[size]:
                del self.left[size]
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, pieces: list[int]) -> None:
        for size in pieces:
            if size not in self.left:
                insort(self.sizes, size)
            self.left[size] = self.left.get(size, 0) + 1

    def fullest(self, capacity: int) -> list[int]:
        """The largest piece and the best filling around it, which are taken."""
        largest = self.sizes[-1]
        self.take([largest])
        rest = best_filling(self.sizes, self.left, capacity - largest)
        self.take(rest)
        return [largest, *rest]

    def sequences(self, capacity: int) -> Iterator[list[int]]:
        """What may go with the largest piece; nothing is taken. Pieces taken in between must be back for the next one."""
        first = self.fullest(capacity)
        self.put_back(first)
        yield first
        if len(first) == 2 and sum(first) == capacity:
            return
        self.take(first[:1])
        others = undominated_fillings(self.sizes, self.left, capacity - first[0])
        self.put_back(first[:1])
        yield from ([first[0], *rest] for rest in others if rest != sorted(first[1:], reverse=True))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Largest pieces first, each into the fullest sequence that has room for it."""
    out: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for size in sorted(lengths, reverse=True):
        k = bisect_left(rooms, (size, 0))
        if k < len(rooms):
            room, number = rooms.pop(k)
        else:
            room, number = capacity, len(out)
            out.append([])
        out[number].append(size)
        insort(rooms, (room - size, number))
    return out


def pack_into(lengths: list[int], capacity: int, most: int) -> list[list[int]] | None:
    """A packing into at most ``most`` sequences, if the search finds one within its budget."""
    stock, spare = _Stock(lengths), most * capacity - sum(lengths)
    out: list[list[int]] = []
    levels = [stock.sequences(capacity)]
    for _ in range(most + BRANCHES):
        while (pieces := next(levels[-1], None)) is None:
            levels.pop()
            if not levels:
                return None
            stock.put_back(out[-1])
            spare += capacity - sum(out.pop())
        waste = capacity - sum(pieces)
        if waste > spare:
            continue
        stock.take(pieces)
        spare -= waste
        out.append(pieces)
        if not stock.sizes:
            return out
        levels.append(stock.sequences(capacity))
    return None


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. No length may exceed ``capacity``."""
    where = defaultdict(list)
    for i, n in enumerate(lengths.tolist()):
        where[n].append(i)
    stock, packing = _Stock(lengths.tolist()), []
    while stock.sizes:
        packing.append(stock.fullest(capacity))
    least = -(-int(lengths.sum()) // capacity)
    if len(packing) > least:
        packing = min(packing, best_fit(lengths.tolist(), capacity), key=len)
        while len(packing) > least and (fewer := pack_into(lengths.tolist(), capacity, len(packing) - 1)):
            packing = fewer
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, pieces in enumerate(packing):
        at = 0
        for size in pieces:
            row = where[size].pop()
            sequence[row], offset[row] = number, at
            at += size
    return sequence, offset


def _packed(pieces: DataFrame, capacity: int, first_group: int) -> tuple[DataFrame, int]:
    """``pieces`` (``number``, ``length``) with ``sequence_id``, ``offset`` and ``filled`` (tokens in the sequence); the next free group."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def fill(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = pack(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)[sequence]
        return pa.table({"number": table.column("number"), "length": table.column("length"), "filled": filled, "offset": offset,
                         "sequence_id": table.column("packing_group").to_numpy() * MOST_GROUP_SEQUENCES + sequence})

    group = F.pmod(F.xxhash64("number"), F.lit(groups)) + first_group
    rows = pieces.select("number", "length", group.alias("packing_group"))
    return rows.groupBy("packing_group").applyInArrow(fill, "number long, length long, filled long, offset long, sequence_id long"), first_group + groups


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` (long) in it.

    ``pieces`` has ``length`` (long, up to ``capacity``) and any other columns, which stay; they are
    numbered, and only numbers and lengths are packed. Repeated rows are packed each.
    """
    numbered = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces", "zstd")
    first, free = _packed(numbered, capacity, 0)
    first = stored(first, "packed")
    loose = F.col("filled") < FULL * capacity
    second, _ = _packed(first.where(loose), capacity, free)
    places = first.where(~loose).unionByName(second).select("number", "sequence_id", "offset")
    return numbered.join(places, "number").drop("number")


def token_pieces(docs: DataFrame, capacity: int, end_id: int, model: str, with_ids: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces only where longer than ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the little-endian ids), and with ``with_ids`` the
    ``ids`` as bytes. A null or empty text has the end id alone.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(model)
        try:
            for batch in (b.slice(at, BATCH_DOCUMENTS) for b in batches for at in range(0, b.num_rows, BATCH_DOCUMENTS)):
                owner, piece, start, data = [], [], [], []
                for i, text in enumerate(batch.column("text")):
                    ids = tokenizer.encode(text.as_py()) + end
                    for k, at in enumerate(range(0, len(ids), width)):
                        owner.append(i)
                        piece.append(k)
                        start.append(at // 4)
                        data.append(ids[at: at + width])
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array([len(d) // 4 for d in data], pa.int64()),
                    "ids_crc32": pa.array(map(crc32, data), pa.int64()),
                } | ({"ids": pa.array(data, pa.binary())} if with_ids else {})
                yield pa.RecordBatch.from_pydict(columns)
        finally:  # the process outlives its task, and later steps need the memory
            tokenizer.clear()
            pa.default_memory_pool().release_unused()

    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids binary" * with_ids)
    return rows.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer_file: str | None = None,
                   with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents in as few sequences of up to ``capacity`` tokens as the search finds.

    One row per piece, see ``token_pieces``, with ``sequence_id`` and a gapless ``offset``.
    Repeated rows are packed each. An empty table gives an empty result.
    """
    pieces = token_pieces(docs, capacity, end_id, read_model(tokenizer_file), with_ids, id_column, text_column)
    return pack_pieces(pieces, capacity)
