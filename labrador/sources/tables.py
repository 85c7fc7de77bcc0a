"""The working tables, read from a folder that holds one Parquet dataset per table.

Reading is lazy: a table is scanned only when a job uses it, and Catalyst prunes
its columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the data, and fixed dimensions.
GROWING = (
    "lab_results", "lab_observations", "manual_hold", "enrolments",
    "stored_panels", "stored_answers", "lab_ledger", "delivered_lines",
)
FIXED = ("study_controls", "intake_controls", "test_map", "unit_map", "form_design", "grade_bands", "requeue_rules")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``name.parquet`` if present, else ``name``)."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, base).lab_ledger``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.store: str | None = None  # folder of the tables that runs change in place
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base", "store"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables with the given ones in place of those in the folder."""
        new = Tables(self.spark, self.base)
        new.store, new._cache = self.store, self._cache | tables
        return new

    def of_runs(self, name: str) -> DataFrame | None:
        """A table that only an earlier run can have left, if there was one."""
        return self._cache.get(name)
