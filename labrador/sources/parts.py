"""Tables in partitions, of which a run writes only those that it changes.

A row's partition follows from a column that never changes, so a new version of a row replaces
the old one within its partition. The new partitions are complete before they take the place of the
old ones; a run that breaks off can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from labrador.session import cut_lineage

PART = "part"
DOCUMENTS_PER_PART = 100_000


def month_part(column: str) -> Column:
    """Month of a time as a number such as 202601; 0 without a time."""
    return F.coalesce(F.date_format(column, "yyyyMM").cast("int"), F.lit(0))


def document_part(column: str = "document_id") -> Column:
    """Documents are numbered as they are stored, so those of one time share a partition."""
    return F.floor(F.col(column) / DOCUMENTS_PER_PART).cast("int")


def parts_of(rows: DataFrame, part: Column) -> list[int]:
    """The partitions that ``rows`` belong to."""
    return [r[PART] for r in rows.select(part.alias(PART)).distinct().collect()]


def _table(path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, which may still be empty, with the columns of ``like`` and their partition."""
    schema = StructType([*like.schema.fields, StructField(PART, IntegerType())])
    return like.sparkSession.read.schema(schema).parquet(path)


def read_parts(path: str, like: DataFrame, parts: list[int]) -> DataFrame:
    """Rows of some partitions of the table at ``path``, which has the columns of ``like``; the others are not read."""
    return _table(path, like).where(F.col(PART).isin(parts)).drop(PART)


def write_parts(rows: DataFrame, path: str, part: Column, spread: int | None = None) -> DataFrame:
    """Write ``rows`` in partitions and return the table at ``path``. Partitions without any of ``rows`` stay as they are.

    Rows of a partition are gathered into few files. Those of the partition ``spread``, which has rows
    enough for a file of each task, are written where they are and not shuffled.
    """
    rows = rows.withColumn(PART, part)
    gathered = rows if spread is None else rows.where(F.col(PART) != spread)
    gathered = gathered.hint("rebalance", F.col(PART))
    (gathered if spread is None else gathered.unionByName(rows.where(F.col(PART) == spread))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    return _table(path, rows.drop(PART)).drop(PART)


def replace_rows(table: DataFrame, path: str, changed: DataFrame, key: Sequence[str], part: Column) -> DataFrame:
    """``table``, which lies at ``path``, with ``changed`` rows added, in place of those with the same ``key``."""
    changed = changed.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema))
    touched = parts_of(changed, part)
    rest = read_parts(path, table, touched).join(changed.select(*key), list(key), "left_anti")
    # Written aside first: the partitions to replace are read for it. Most rows that a run adds are of the newest one.
    return write_parts(cut_lineage(rest.unionByName(changed)), path, part, max(touched, default=None))
