"""Phrases whose words stand together far more often than apart, for each language.

Texts are coded once into blocks of a few million words. Words that are frequent enough in the
whole corpus get ids; a phrase with a rarer word is rare itself. Each block counts its phrases in
quotient filters, one for each range of mixed values, and the filters of a range are merged. As many
blocks share few ranges, merged filters are split into finer ranges and merged again, until each
range has a single one. So the rows written for a block stay the same however large the corpus is.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrador.functions.ranking import numbered
from labrador.llm.phrase_filters import MOST_ID_BITS, MOST_WORDS, Counts, Packing
from labrador.llm.scratch import stored

BLOCK_WORDS = 2_000_000
RANGE_BITS = 7  # a filter is split into up to 128 ranges, and as many filters are merged at once
BREAK = b"\xff"  # no UTF-8 text holds this byte
_ENDS = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of word codes, 0 between pieces, with the language, word and count of each code from 1."""
    def empty() -> tuple:
        number = count(1)
        return defaultdict(lambda: defaultdict(number.__next__, {BREAK: 0})), []

    def block() -> pa.RecordBatch:
        known = sorted((code, lang, word) for lang, index in indexes.items() for word, code in index.items() if code)
        all_codes = np.concatenate(codes)
        return pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().hex], "codes": [all_codes.tobytes()],
            "langs": pa.array([[lang for _, lang, _ in known]], pa.list_(pa.string())),
            "words": pa.array([[word.decode() for *_, word in known]], pa.list_(pa.string())),
            "counts": pa.array([np.bincount(all_codes, minlength=len(known) + 1)[1:]], pa.list_(pa.int64()))})

    (indexes, codes), held = empty(), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = text.as_py().encode().translate(_ENDS).replace(BREAK, b" \xff ").split()
            words.append(BREAK)
            codes.append(np.fromiter(map(indexes[lang].__getitem__, words), np.int32, len(words)))
            held += len(words)
            if held >= BLOCK_WORDS:
                yield block()
                (indexes, codes), held = empty(), 0
    if codes:
        yield block()


def _filters(parts: list[tuple[int, Counts]], packing: Packing, bits: int, group: int) -> dict:
    return {"words": [packing.words] * len(parts), "range": [r for r, _ in parts], "part": [group] * len(parts),
            "filter": [c.filter(packing, bits) for _, c in parts]}


_FILTERS = "words int, range decimal(20,0), part long, filter binary"
_FILTER_SCHEMA = pa.schema([("words", pa.int32()), ("range", pa.decimal128(20)), ("part", pa.int64()), ("filter", pa.binary())])


def phrase_counts(blocks: DataFrame, ids: DataFrame, most_id: int, least: int) -> DataFrame:
    """``ids`` (of the words, an array) and ``f`` of each phrase of two to four words that occurs ``least`` times.

    ``blocks`` has ``block`` and ``codes``; ``ids`` has ``owner`` (the block), ``code`` and ``id`` (1 to ``most_id``) of frequent words.
    """
    id_bits = max(most_id.bit_length(), 2)
    if id_bits > MOST_ID_BITS:
        raise ValueError(f"{most_id} frequent words are more than {MOST_ID_BITS} bits can number")
    packings = {n: Packing(n, id_bits) for n in range(2, MOST_WORDS + 1)}
    groups = blocks.count()

    def count_block(own: pa.Table, known: pa.Table) -> pa.Table:
        codes = np.frombuffer(own.column("codes")[0].as_py(), np.int32)
        id_of = np.zeros(codes.max() + 1, np.uint64)
        id_of[known.column("code").to_numpy()] = known.column("id").to_numpy()
        word = id_of[codes]
        tables = []
        run = word > 0  # where a phrase of so many frequent words starts
        for n, packing in packings.items():
            run = run[:-1] & (word[n - 1:] > 0)
            start = np.flatnonzero(run)
            counts = Counts.of(*packing.mix([word[start + k] for k in range(n)]))
            bits = min(RANGE_BITS, packing.left_bits)
            tables.append(pa.table(_filters(counts.ranges(packing, 0, bits), packing, bits, own.column("part")[0].as_py()), schema=_FILTER_SCHEMA))
        return pa.concat_tables(tables)

    def merge(level: int, last: bool) -> tuple:
        def run(key: tuple, table: pa.Table) -> pa.Table:
            packing = packings[key[0].as_py()]
            known_bits = min(level * RANGE_BITS, packing.left_bits)
            place, part = int(key[1].as_py()), key[2].as_py()
            merged = Counts.merged([Counts.read(f.as_py(), packing, place, known_bits) for f in table.column("filter")])
            if last:
                often = merged.count >= least
                words = packing.ids(merged.left[often], merged.right[often])
                return pa.table({"ids": pa.array(list(np.stack(words, axis=1).astype(np.int64)), pa.list_(pa.int64())),
                                 "f": pa.array(merged.count[often].astype(np.int64))})
            bits = min(RANGE_BITS, packing.left_bits - known_bits)
            return pa.table(_filters(merged.ranges(packing, known_bits, bits), packing, known_bits + bits, part), schema=_FILTER_SCHEMA)

        return run, "ids array<long>, f long" if last else _FILTERS

    def dealt(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("long")

    groups = -(-groups // (1 << RANGE_BITS))
    found = blocks.withColumn("part", dealt("block")).groupBy("block").cogroup(ids.groupBy("owner")).applyInArrow(count_block, _FILTERS)
    level = 1
    while groups > 1:
        found = found.groupBy("words", "range", "part").applyInArrow(*merge(level, False))
        groups = -(-groups // (1 << RANGE_BITS))
        found, level = found.withColumn("part", dealt("part")), level + 1
    return found.groupBy("words", "range", "part").applyInArrow(*merge(level, True))


def _whole(column: str | Column) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def scored_phrases(phrases: DataFrame, singles: DataFrame, scale: int = 2_000_000, covered_percent: int = 80) -> DataFrame:
    """The phrases with the score of their weakest cut, less those that a longer phrase mostly stands for.

    ``phrases``: ``ids`` and ``f``; ``singles``: ``id``, ``f`` and ``lang`` of the words. Adds ``lang``, ``l``, ``r`` and ``score``.
    """
    size = F.size("ids")
    parts = phrases.select(F.col("ids").alias("part"), F.col("f").alias("part_f"), F.lit(None).cast("string").alias("lang")).unionByName(
        singles.select(F.array("id").alias("part"), F.col("f").alias("part_f"), "lang"))
    sides = phrases.select("ids", "f", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "ids", "f", "k", F.posexplode(F.array(F.slice("ids", F.lit(1), F.col("k")), F.slice("ids", F.col("k") + 1, size - F.col("k")))).alias("side", "part"))
    cuts = sides.join(parts, "part").groupBy("ids", "f", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("part_f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("part_f"))).alias("r"), F.max("lang").alias("lang"))
    score = F.expr(f"(cast({scale} as decimal(10,0)) * cast(f as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = cuts.groupBy("ids", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max(F.when(F.col("k") == 1, F.col("lang"))).alias("lang"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda k: F.slice("ids", k, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("ids"), F.col("f").alias("longer_f")).groupBy("ids").agg(F.max("longer_f").alias("longer_f"))
    covered = _whole("longer_f") * 100 >= _whole("f") * covered_percent
    return weakest.join(longer, "ids", "left").where(~F.coalesce(covered, F.lit(False))).select("ids", "f", "lang", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words of each language, of those found ``least`` times.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its two parts),
    ``n`` (words of the language) and ``score``, ``2000000 * a / (l + r)`` rounded down, where the phrase is cut
    so that this is lowest. Phrases lie within a piece of text without ``.,;:!?`` or line ends, in lower case.
    Phrases that a longer one contains, which is found at least 80% as often, are left out. Equal scores are
    ordered by count, then by phrase. A null language is ``und``, a null text has no words, and repeated rows
    count each. An empty table gives no phrases.
    """
    rows = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    blocks = stored(rows.mapInArrow(_coded, "block string, codes binary, langs array<string>, words array<string>, counts array<long>"), "coded-words", "zstd")
    words = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("code", "w")).select(
        "block", (F.col("code") + 1).alias("code"), F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("f")), "word-counts")
    singles = stored(numbered(totals.where(F.col("f") >= least), ["lang", "word"], "id"), "frequent-words")
    most_id = singles.agg(F.max("id")).first()[0] or 0
    ids = words.join(singles, ["lang", "word"]).select(F.col("block").alias("owner"), "code", "id")
    phrases = stored(phrase_counts(blocks.select("block", "codes"), ids, most_id, least), "phrase-counts")
    best_first = [F.desc("score"), F.desc("f")]
    # Equal ones stay for now, as only their words can order them.
    leading = stored(scored_phrases(phrases, singles).withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best_first)))
                     .where(F.col("rank") <= most), "leading-phrases")
    spelled = leading.select("ids", F.posexplode("ids").alias("at", "id")).join(singles.select("id", "word"), "id").groupBy("ids").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = leading.drop("rank").join(spelled, "ids").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first, "phrase"))).where(F.col("rank") <= most)
    return ranked.join(totals.groupBy("lang").agg(F.sum("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
