"""Mixing sources to token targets by entropy balancing.

Each document gets a rate: how often it should occur in the mix. Of all rates that meet every
source's token target, the wanted ones stay closest in entropy to one copy of each document,
with an upper limit on the copies of any document. They have the form
``least(limit, exp(tilt * size))`` with one tilt per source, which Newton steps on the convex
dual find. The steps need only how many documents of a source have about which size, so the
cluster counts that once, in size classes of a fixed number, and then solves all sources side
by side.

Rates then become whole copies: a fixed number between 0 and 1 drawn from the document's id
is added and the sum cut down. A shift per source takes out what rounding and the size
classes add or lose, so that the words taken come close to the target. Nothing depends on
partitions or on chance, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrador.llm.copies import unused
from labrador.llm.scratch import stored
from labrador.llm.text import word_count

NEWTON_STEPS = 40
#: Size classes per doubling of the size, and steps of the shift per copy.
CLASSES, STEPS = 32, 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: float) -> DataFrame:
    """One row per source: ``source``, its number ``source_no``, ``source_size`` and ``target``.

    Sources by code point, null last, take the ``weights`` in turn and together get ``share``
    of all sizes. No target exceeds ``limit`` times its source's size; what is above that goes
    to the others by weight. That is a common level per unit of weight, filled up from the
    source that reaches its limit first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = (totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights)))
                .withColumn("most", limit * F.col("source_size")))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    levels = (weighted
              .withColumn("full", F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
              .withColumn("common", F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]))
    return levels.select("source", "source_no", "source_size", F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"))


def _tilts(sizes: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """``targets`` with ``mean_size`` and the ``tilt`` that solves each source's constraint."""
    most = math.log(limit)
    classes = (sizes.where("size > 0").groupBy("source_no", F.floor(F.log2("size") * CLASSES).alias("class"))
               .agg(F.sum("size").alias("tokens"), F.count("*").alias("docs")))
    by_source = classes.groupBy("source_no").agg(
        (F.sum("tokens") / F.sum("docs")).alias("mean_size"),
        F.array_sort(F.collect_list(F.struct("class", "tokens", "docs"))).alias("classes"))

    def newton(state: Column, _: Column) -> Column:
        """One step, or half the interval where a step would leave it. ``state``: tilt, low, high."""
        def add(sums: Column, c: Column) -> Column:
            z = c["tokens"] / c["docs"] / F.col("mean_size")
            rate = F.exp(F.least(state["tilt"] * z, F.lit(most)))
            return F.struct((sums["gap"] + c["tokens"] * rate).alias("gap"),
                            (sums["slope"] + F.when(state["tilt"] * z < most, c["tokens"] * z * rate).otherwise(0.0)).alias("slope"))

        def move(sums: Column) -> Column:
            low = F.when(sums["gap"] < 0, state["tilt"]).otherwise(state["low"])
            high = F.when(sums["gap"] > 0, state["tilt"]).otherwise(state["high"])
            step = state["tilt"] - F.try_divide(sums["gap"], sums["slope"])
            return F.struct(F.when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))

        return F.aggregate("classes", F.struct((-F.col("target")).alias("gap"), F.lit(0.0).alias("slope")), add, move)

    # At the upper end even a document of one word is at the limit.
    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), (most * F.col("mean_size")).alias("high"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, newton)["tilt"]
    return (targets.join(by_source, "source_no", "left")
            .select("source_no", "source_size", "target", F.coalesce("mean_size", F.lit(1.0)).alias("mean_size"),
                    F.round(F.coalesce(solved, F.lit(0.0)), 6).alias("tilt")))


def mix_sources(docs: DataFrame, weights: list[float], share: float, limit: int = 2,
                id_column: str = "doc_id", source_column: str = "source", size_column: str = "size") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``share``: size of the mix as a share of all sizes; ``limit``: most copies of a document.
    A null source is a source of its own; a null size counts as 0, and such documents have no
    effect on the others. Repeated rows count each and get the same copies. An empty table
    gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               F.coalesce(size_column, F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, limit), "targets")
    numbers = targets.select(F.col("source").alias("name"), "source_no")
    sizes = sizes.join(numbers, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    # One row per source; written, so that Spark sees how small it is and sends it to the documents.
    tilts = stored(_tilts(sizes, targets, limit), "tilts")
    own = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean_size"), F.lit(math.log(limit))))
    # The document's k-th copy is taken if the source's shift is at or above the k-th number.
    copies_from = F.transform(F.sequence(F.lit(1), F.lit(limit)), lambda k: F.ceil((k - rate - own) * STEPS))
    rated = stored(sizes.join(tilts, "source_no").select(
        "doc_id", "source_no", "size", "source_size", "target", copies_from.alias("copies_from")), "rates")

    steps = (rated.select("source_no", "target", "size", F.explode("copies_from").alias("shift"))
             .groupBy("source_no", "target", "shift").agg(F.sum("size").alias("size")))
    taken = F.sum("size").over(Window.partitionBy("source_no").orderBy("shift"))  # a fixed number of steps per source
    shifts = stored(steps.withColumn("off", F.abs(taken - F.col("target"))).groupBy("source_no", "target")
              .agg(F.min(F.struct("off", "shift")).alias("best"))
              .select("source_no", F.when(F.col("best.off") <= F.col("target"), F.col("best.shift")).alias("shift")), "shifts")
    return (rated.join(shifts, "source_no")
            .withColumn("copies", F.size(F.filter("copies_from", lambda c: F.coalesce(c <= F.col("shift"), F.lit(False)))).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, limit: int = 2,
                    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, sized in words.

    A row is told by its id and text, so rows that share an id or lack one are drawn each on their own.
    """
    row, copies = unused(docs, "_row"), unused(docs, "_copies")
    own = F.xxhash64(id_column, F.coalesce(text_column, F.lit("")))
    sized = docs.select(own.alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    drawn = mix_sources(sized, weights, share, limit).groupBy(F.col("doc_id").alias(row)).agg(F.max("copies").cast("int").alias(copies))
    taken = docs.withColumn(row, own).join(drawn.where(F.col(copies) > 0), row)
    return taken.withColumn(row, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
