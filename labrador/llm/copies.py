"""Taking copies out of a table in which ids may repeat or be missing: a row is told by its id and its text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored


def text_hash(text_column: str) -> Column:
    return F.xxhash64(F.coalesce(text_column, F.lit("")))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def less_copies(docs: DataFrame, verdicts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` less the rows that ``verdicts`` reject, and with one of the rows that share id and text.

    ``verdicts`` has ``_id``, ``_hash`` (of the text) and ``_kept`` for each row in question.
    Only rows that repeat both id and text are compared among themselves. Texts are shuffled only
    where the rejected rows are too many for Spark to broadcast.
    """
    counted = verdicts.groupBy("_id", "_hash").agg(F.max("_kept").alias("_kept"), F.count("*").alias("_rows"))
    marked = stored(counted.where("not _kept or _rows > 1").drop("_rows"), "copies")
    own, digest = unused(docs, "_id"), unused(docs, "_hash")
    rejected, repeating = (marked.where(c).select(F.col("_id").alias(own), F.col("_hash").alias(digest)) for c in ("true", "_kept"))
    same = F.col(id_column).eqNullSafe(F.col(own)) & (text_hash(text_column) == F.col(digest))
    repeated = docs.join(repeating, same, "left_semi").withColumn(digest, text_hash(text_column))
    return docs.join(rejected, same, "left_anti").unionByName(repeated.dropDuplicates([id_column, digest]).drop(digest))
