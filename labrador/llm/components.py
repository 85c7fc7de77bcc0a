"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of ``links`` (``a``, ``b``).

    In each pass every node joins its smallest neighbour, if that is smaller than itself, and
    the links between the nodes that are left form the next, smaller graph. Smallest is meant
    by hash, so that long chains shrink by a constant share in each pass.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("least"))
        joins = stored(nearest.select(
            F.col("a").alias("node"),
            F.when(F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b")) < F.col("least"), F.col("a")).otherwise(F.col("least.b")).alias("component")), "labels")
        to = {c: joins.select(F.col("node").alias(c), F.col("component").alias(f"new_{c}")) for c in ("a", "b")}
        links = stored(links.join(to["a"], "a").join(to["b"], "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = joins
        else:
            later = joins.select(F.col("node").alias("component"), F.col("component").alias("later"))
            labels = stored(labels.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component")), "labels")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
