"""Row numbers within groups that may be very large.

A plain ``row_number() over (partition by g order by o)`` sends a whole group to one
task. ``ranked_within`` splits each group into buckets of bounded size (for example
the hour of a sample time, or a block of record ids), counts the buckets with a
partial aggregate, turns the counts into offsets with a window over the much smaller
bucket table, and numbers rows inside each bucket. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrador.functions.dims import null_safe_join
from labrador.session import cut_lineage


def ranked_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    bucket: Column,
    rank_name: str = "rank",
    previous_name: str | None = None,
) -> DataFrame:
    """Add ``rank_name`` = 1-based position of each row within its group by ``order_col``.

    ``order_col`` must be unique within a group and ``bucket`` must be monotone in it
    (a larger bucket never holds a smaller value). When ``previous_name`` is given, the
    previous row's ``order_col`` in the group is added too (NULL for the first row).
    """
    g = list(group_cols)
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    per_bucket = with_bucket.groupBy(*g, b).agg(
        F.count(F.lit(1)).alias("_n"), F.max(order_col).alias("_last")
    )
    w_groups = Window.partitionBy(*g).orderBy(b)
    offsets = per_bucket.select(
        *g,
        b,
        F.coalesce(
            F.sum("_n").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(w_groups).alias("_prev_last"),
    )
    w_rows = Window.partitionBy(*g, b).orderBy(order_col)
    # Group keys may hold NULLs that still name one group.
    joined = null_safe_join(with_bucket, offsets, [*g, b], "inner")
    out = joined.withColumn(rank_name, (F.col("_offset") + F.row_number().over(w_rows)).cast("int"))
    if previous_name:
        out = out.withColumn(
            previous_name, F.coalesce(F.lag(order_col).over(w_rows), F.col("_prev_last"))
        )
    return out.drop(b, "_offset", "_prev_last")


def numbered(df: DataFrame, order: Sequence[str], name: str, after: int = 0) -> DataFrame:
    """Number all rows from ``after`` + 1 in ``order``, without gaps.

    Rows are sorted by ranges. Each row's place in its range is written down, then the sizes
    of the ranges before it (one figure per partition) are added.
    """
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at") % (1 << 33))
    starts = []
    for r in sorted(placed.groupBy("_range").count().collect()):
        starts.append((r["_range"], after))
        after += r["count"]
    starts = df.sparkSession.createDataFrame(starts, "_range long, _start long")
    return placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + F.col("_at") + 1).drop("_range", "_at", "_start")
