"""Broadcasting of dimension tables behind a checked size.

A side is broadcast only after counting it: fixed dimensions (controls, maps, design)
stay far below the bound, and anything that outgrows it is joined by shuffle instead,
where adaptive execution may still pick a broadcast from the real shuffle size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def fits_broadcast(*sources: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when every source table has at most ``max_rows`` rows.

    Lookups derived from these tables by filters, projections and aggregations are no
    larger than their source, so one count per source bounds all of them.
    """
    return all(src.limit(max_rows + 1).count() <= max_rows for src in sources)


def broadcast_if(df: DataFrame, bounded: bool) -> DataFrame:
    """``broadcast(df)`` when its size has been bounded by ``fits_broadcast``."""
    return F.broadcast(df) if bounded else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column.

    Group keys such as (study, position, panel, subset) may hold a NULL that still
    names a group; ``<=>`` keeps such rows together and is planned as an equi-join.
    For inner, left, semi and anti joins only.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_ns_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(F.col(f"_ns_{k}"))
    return left.join(r, cond, how).drop(*[f"_ns_{k}" for k in keys])
