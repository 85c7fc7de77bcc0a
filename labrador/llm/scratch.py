"""Intermediate tables in the shared folder that the session names.

A table that several later steps read is written once. Executors can be lost at any time:
what is written in the shared folder is read again, not computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labrador.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder of this run's own, not yet made."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the shared folder, and read from there."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
