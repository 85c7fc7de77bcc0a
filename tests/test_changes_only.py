"""Runs look at and write only what changed, and the results are those of a full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labrador.operators import changes, roster
from labrador.plans import runs
from labrador.session import new_folder
from labrador.sources import parts
from labrador.sources.tables import Tables


def test_changed_rows_rewrite_only_their_partitions(spark, tmp_path):
    months = [dt.datetime(2025, 1 + i % 12, 3) for i in range(120)]
    rows = spark.createDataFrame([(i, "old", at) for i, at in enumerate(months)], "record_id long, result string, created_ts timestamp_ntz")
    path, month = str(tmp_path / "ledger"), parts.month_part("created_ts")
    table = parts.write_parts(rows, path, month)
    files = set(table.inputFiles())
    changed = rows.where("record_id in (3, 15)").withColumn("result", F.lit("new")).unionByName(
        spark.createDataFrame([(999, "new", months[3])], rows.schema))
    after = parts.replace_rows(table, path, changed, ["record_id"], month)
    assert after.count() == 121 and {r["record_id"] for r in after.where("result = 'new'").collect()} == {3, 15, 999}
    written = set(after.inputFiles())
    assert {f.split("part=")[1][:6] for f in written - files} == {"202504"} and len(files & written) == len(files) - 1


def test_copies_for_changes_equal_a_full_run(spark):
    """Made-up enrolments: patient 1 gains a position, and one result is new."""
    columns = "record_id long, patient_id string, laboratory string, study string, position string, sample_ts timestamp_ntz, test_id string, result string"
    at = dt.datetime(2025, 1, 1)
    ledger = spark.createDataFrame([(i, str(1 + i % 2), "CDW", "A", str(1 + i % 2), at, f"t{i}", "5") for i in range(10)], columns)
    old = spark.createDataFrame([("1", "CDW", "A", "1"), ("2", "CDW", "A", "2"), ("2", "CDW", "B", "2")], "patient_id string, laboratory string, study string, position string")
    new = old.union(spark.createDataFrame([("1", "CDW", "C", "1")], old.schema))

    def copied(found, ledger):
        rows = found.join(ledger.drop("study", "position").withColumnRenamed("record_id", "source_record_id"), "source_record_id")
        return ledger.unionByName(rows.withColumn("record_id", F.col("source_record_id") + 100).select(*ledger.columns))

    before = copied(roster.fan_out_enrolments(ledger.where("record_id < 9"), old), ledger.where("record_id < 9"))
    now = before.unionByName(ledger.where("record_id = 9"))
    part = roster.fan_out_enrolments(now, new, ledger.where("record_id = 9"), roster.enrolment_positions(old))
    full = roster.fan_out_enrolments(now, new)
    key = ["study", "position"]
    assert sorted(map(tuple, part.select(*key).collect())) == sorted(map(tuple, full.select(*key).collect())) and part.count() == 6
    nothing = roster.fan_out_enrolments(now, old, now.limit(0), roster.enrolment_positions(old))
    assert nothing.count() == 0 and "Join" not in nothing._jdf.queryExecution().toString()


def test_history_is_reduced_before_it_is_grouped(spark, small):
    ledger = Tables(spark, small).lab_ledger
    plan = changes.mark_loaded_duplicates(ledger)._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("Aggregate [study"):]
    assert "LeftSemi" in grouped


def test_streamed_results_join_the_ledger_once(spark, small):
    before = Tables(spark, small)
    rows = spark.createDataFrame([("s1", None, "7", "CDW", "N"), ("s2", "5", "7", "CDW", "N")], "source_id string, result string, patient_id string, laboratory string, status string")
    after = runs.append_streamed(before, new_folder(spark, "streamed"), rows)
    again = runs.append_streamed(after, new_folder(spark, "streamed"), rows)
    assert again.lab_ledger.count() == before.lab_ledger.count() + 2
    top = before.lab_ledger.agg(F.max("record_id")).first()[0]
    assert {r["record_id"] for r in again.lab_ledger.where("source_id in ('s1', 's2')").collect()} == {top + 1, top + 2}


def test_readiness_counts_every_new_result(spark, small):
    t = Tables(spark, small)
    found = runs.readiness(t.lab_ledger, t.enrolments, runs._dims(t))
    assert found.agg(F.sum("results")).first()[0] == t.lab_ledger.where("status = 'N'").count()
    assert found.where("(outcome = 'REJECTED') <> (reason is not null)").count() == 0
