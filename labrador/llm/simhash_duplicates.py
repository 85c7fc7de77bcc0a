"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

Two fingerprints of 64 bits are linked if at most two bits differ. They are cut into three
segments, so at least one segment is the same in both (two errors cannot reach three
segments), and the segment after it has at most two errors. The binary Golay code makes the
latter a lookup: any two 23-bit words that differ in at most two bits have a codeword within
four bits of both. A fingerprint therefore gets a key for each segment, joined with each
codeword near the next segment: up to 18 keys of 34 bits.

Within a key, bit distances are verified and each group of linked fingerprints gives one link
per member, not one per pair. The links of all keys then merge into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.llm.components import connected_components
from labrador.llm.copies import less_copies, text_hash
from labrador.llm.scratch import stored

BITS = 64
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR, LENGTH, CHECK_BITS = 0b110001110101, 23, 11  # of the binary Golay code
CHUNK = 1 << 16
#: No bit, and each bit alone.
ONE_BIT = np.array([0, *(1 << i for i in range(BITS))], dtype=np.uint64)
FEW, MOST_VARIANTS = 512, 1 << 22


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits, and per syndrome the errors of up to four bits (else -1)."""
    single = []
    for i in range(LENGTH):
        rest = 1 << i
        for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - CHECK_BITS)
        single.append(rest)
    syndrome = np.zeros(1 << 12, dtype=np.int64), np.zeros(1 << 11, dtype=np.int64)
    for i, s in enumerate(single):
        table, bit = (syndrome[0], i) if i < 12 else (syndrome[1], i - 12)
        table[np.arange(len(table)) >> bit & 1 == 1] ^= s
    errors: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            s = 0
            for p in places:
                s ^= single[p]
            errors[s].append(sum(1 << p for p in places))
    most = max(map(len, errors))
    return *syndrome, np.array([e + [-1] * (most - len(e)) for e in errors], dtype=np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the numbers of the codewords within four bits, -1 where there are fewer."""
    low, high, errors = _golay()
    words = words.astype(np.int64)
    e = errors[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(e < 0, -1, (words[:, None] ^ e) >> CHECK_BITS)


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all fingerprints, and the index of the fingerprint of each."""
    parts = [(fingerprints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    out, owner = [], []
    for k, same in enumerate(parts):
        near = near_codewords(parts[(k + 1) % len(parts)])
        row, col = np.nonzero(near >= 0)
        out.append(k << 40 | same[row] << 12 | near[row, col])
        owner.append(row)
    return np.concatenate(out), np.concatenate(owner)


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's word shingles.

    A-Z are lower-cased. Fewer words than a shingle has make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = words[at: at + CHUNK + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one that the links lead to."""
    group = np.arange(n)
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _links_by_variants(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` (1 or 2) bits, at most 65 for each.

    Two fingerprints differ in at most two bits exactly if flipping at most one bit in each can
    make them equal. So all such variants are sorted, and equal ones link their owners. For one
    bit, the variant must be a fingerprint itself. Variants are dealt to several sorts by their
    value, so that memory stays bounded.
    """
    sorts = len(fingerprints) * len(ONE_BIT) // MOST_VARIANTS + 1
    left, right = [], []
    for part in range(sorts):
        variants, owners = [], []
        for flip in ONE_BIT:
            variant = fingerprints ^ flip
            mine = np.flatnonzero(variant % np.uint64(sorts) == part) if sorts > 1 else np.arange(len(variant))
            variants.append(variant[mine])
            owners.append(mine)
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        same = np.flatnonzero(variant[order[1:]] == variant[order[:-1]])
        if distance == 1:
            same = same[np.isin(variant[order[same]], fingerprints)]
        left.append(owner[order[same]])
        right.append(owner[order[same + 1]])
    return np.concatenate(left), np.concatenate(right)


def groups_within(fingerprints: np.ndarray, distance: int = 2) -> np.ndarray:
    """For each of the distinct fingerprints, the index of the first member of its linked group.

    A few are compared with each other. For more, the work grows like that of sorting them.
    """
    if distance == 0:
        return np.arange(len(fingerprints))
    if len(fingerprints) <= FEW:
        links = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance)
    else:
        links = _links_by_variants(fingerprints, distance)
    return _lowest_linked(len(fingerprints), *links)


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each key; ``batches`` are sorted by key, and a key may go on in the next batch."""
    held_key, held = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is None:
            key, value, end = held_key, held, len(held)
        else:
            key = np.concatenate([held_key, batch.column("key").to_numpy()])
            value = np.concatenate([held, batch.column("fingerprint").to_numpy()])
            end = int(np.searchsorted(key, key[-1])) if len(key) else 0
        held_key, held = key[end:], value[end:]
        cuts = np.flatnonzero(np.diff(key[:end])) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [end]])
        left, right = [], []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            members = value[a:b]
            group = groups_within(members.view(np.uint64), distance)
            other = group != np.arange(len(group))
            left.append(members[group[other]])
            right.append(members[other])
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id``: the smallest id that links lead to, the document itself included;
    ``distance``: most differing bits of linked fingerprints, 2 or fewer. Null and empty texts
    have fingerprint 0 and are linked like others. Repeated rows get a row each.
    """
    if not 0 <= distance <= 2:
        raise ValueError("keys find fingerprints that differ in at most two bits")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            key, owner = keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[owner])], ["key", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    marked = stored(rows.mapInArrow(fingerprint, f"doc_id {id_type}, fingerprint long"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    keyed = distinct.select("fingerprint").mapInArrow(with_keys, "key long, fingerprint long")
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda b: _links(b, distance), "a long, b long").distinct())
    components = connected_components(links)
    grouped = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of linked documents: that with the smallest id, or one without an id if none has one."""
    # Ordered by id, those without one last; the hash tells rows apart that share an id.
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), text_hash(text_column).alias("hash"))
    found = simhash_duplicates(docs.select(key.alias("_key"), F.col(text_column).alias("_text")), shingle_words, distance, "_key", "_text")
    verdicts = found.select(F.col("doc_id.id").alias("_id"), F.col("doc_id.hash").alias("_hash"), (F.col("doc_id") == F.col("component_id")).alias("_kept"))
    return less_copies(docs, verdicts, id_column, text_column)
