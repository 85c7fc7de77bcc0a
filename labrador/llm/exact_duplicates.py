"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at rows whose cheaper key occurs more than once, so most texts of a
corpus are never hashed in full. Which keys occur more than once is passed on as a bitmap of
their hashes, with ``BITS_PER_KEY`` bits for each, so it tells keys apart equally well in a
corpus of any size. It is broadcast and no text is ever shuffled. ``MOST_BITS`` bounds it to
128 MB; beyond some 130 million crowded keys it fills up slowly. Rows that share a bit by
chance only cost a needless hash; the groups are formed on the full key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.llm.copies import less_copies, text_hash
from labrador.llm.scratch import stored

BITS_PER_KEY, MOST_BITS = 8, 1 << 30
BITMAP_BITS = 1 << 15  # of each that ``bitmap_construct_agg`` makes
PREFIX_CHARS = 256


class CrowdedKeys:
    """Which keys more than one row has: a bitmap that may also hold a few others."""

    def __init__(self, rows: DataFrame, *keys: Column) -> None:
        names = [f"k{i}" for i in range(len(keys))]
        counts = rows.select(*(k.alias(n) for k, n in zip(keys, names))).groupBy(*names).count()
        crowded = stored(counts.where("count > 1").select(F.xxhash64(*names).alias("key")), "crowded-keys")
        self.bits = min(max(BITMAP_BITS, 1 << (BITS_PER_KEY * crowded.count()).bit_length()), MOST_BITS)
        bit = F.pmod("key", F.lit(self.bits))
        self.bitmaps = F.broadcast(crowded.groupBy(F.floor(bit / BITMAP_BITS).alias("part"))
                                   .agg(F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bitmap")))

    def hold(self, *keys: Column) -> Column:
        """The condition on which a row joins ``bitmaps``: its key's bit is set."""
        bit = F.pmod(F.xxhash64(*keys), F.lit(self.bits))
        place = (bit % BITMAP_BITS).cast("int")
        byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return (F.floor(bit / BITMAP_BITS) == F.col("part")) & (F.getbit(byte, place % 8) == 1)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical; a null text equals an empty one. Of equal texts the row
    with the largest id stays. Rows that repeat both id and text get the same verdict, and a
    row without an id stays only if no equal text has one. Of the other columns, those named in
    ``also`` are handed on.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), *also)
    length, prefix = F.octet_length("text"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS))

    same_length = CrowdedKeys(rows, length)
    short_list = rows.join(same_length.bitmaps, same_length.hold(length), "left_semi")
    same_start = CrowdedKeys(short_list, length, prefix)

    # A row whose start is its own needs no full hash; its id keeps such rows spread evenly.
    keyed = rows.join(same_start.bitmaps, same_start.hold(length, prefix), "left").select(
        "doc_id",
        F.when(F.col("part").isNotNull(), F.sha2("text", 256))
        .otherwise(F.concat(F.lit("own "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))).alias("content"),
        F.col("part").isNotNull().alias("hashed"),
        *also,
    )
    groups = (keyed.where("hashed").groupBy("content")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    return keyed.join(groups, "content", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *also,
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each text: that with the largest id, or any one if several rows have that id or none has one."""
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), text_hash(text_column).alias("_hash"))
    found = exact_duplicates(rows, "_id", "_text", also=("_hash",))
    found = found.where("group_size > 1")
    return less_copies(docs, found.select(F.col("doc_id").alias("_id"), "_hash", F.col("kept").alias("_kept")), id_column, text_column)
