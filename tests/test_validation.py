"""The rule chain gives each row the reason of the first rule that it breaks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from labrador.plans import jobs, runs
from labrador.sources.tables import Tables

# Made-up faults in the order of the rules, with the reason that each gives.
FAULTS = [
    ("normal_range", "1" * 31, "NORMAL_VALUE to Long (> 30)"),
    ("position", None, "Patient not on-study"),
    ("result", None, "Lab Result is null"),
    ("sample_ts", None, "Sample Date/Time is Null"),
    ("test_name", " temperature ", "Lab Test is invalid"),
    ("unit", "no such unit", "Invalid Unit of Measure"),
]


def test_first_failure_wins(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ledger, dims = Tables(spark, folder).lab_ledger, jobs.dimensions(Tables(spark, folder))
    good = runs.validate_ledger(ledger, dims).where("status = 'N'").orderBy("record_id").first()["record_id"]
    row = ledger.where(F.col("record_id") == good)
    cases = row
    for k in range(len(FAULTS)):
        broken = {name: F.lit(value).cast(ledger.schema[name].dataType) for name, value, _ in FAULTS[k:]}
        cases = cases.unionByName(row.withColumns(broken | {"record_id": F.lit(-k - 1).cast("long")}))
    found = {r["record_id"]: (r["status"], r["reason"]) for r in runs.validate_ledger(cases, dims).collect()}
    assert found == {good: ("N", None)} | {-k - 1: ("E", reason) for k, (_, _, reason) in enumerate(FAULTS)}
