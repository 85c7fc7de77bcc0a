"""Composed runs: what they store, and that running them again changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labrador.functions.ranking import numbered
from labrador.operators import ingest, reprocess, roster
from labrador.plans import jobs, runs
from labrador.session import new_folder
from labrador.sources.tables import Tables

NEXT_DAY = dt.datetime(2026, 1, 2)


@pytest.fixture(scope="module")
def first(spark, small):
    return runs.run_pipeline(Tables(spark, small), new_folder(spark, "loads"), requeue_rules=jobs.REQUEUE_RULES)


def test_second_load_of_the_same_feeds_changes_nothing(first, spark):
    tables = ("stored_panels", "stored_answers", "lab_ledger", "run_log")
    rows = {name: Counter(tuple(r) for r in getattr(first, name).collect()) for name in tables}
    files = {name: set(getattr(first, name).inputFiles()) for name in tables}
    again = runs.run_pipeline(first, new_folder(spark, "loads"), run_ts=NEXT_DAY)
    for name in tables:
        assert Counter(tuple(r) for r in getattr(again, name).collect()) == rows[name]
        assert set(getattr(again, name).inputFiles()) == files[name], "nothing is written anew"


def test_only_patients_on_the_roster_are_loaded(first, spark, small):
    before = Tables(spark, small)
    new = first.lab_ledger.where("laboratory = 'CDW'").join(before.lab_ledger, "record_id", "left_anti")
    people = {r["patient_id"].zfill(7) for r in roster.build_roster(before.enrolments).collect()}
    assert {r["patient_id"] for r in new.select("patient_id").distinct().collect()} <= people


def test_daily_load_keeps_its_records(first, spark):
    folder = first.lab_ledger.inputFiles()[0].rsplit("/lab_ledger/", 1)[0]
    counts = spark.read.parquet(f"{folder}/feed_counts").first()
    assert counts["lines_read"] == first.lab_results.count() and counts["lines_taken"] + counts["lines_skipped"] == counts["lines_read"]
    assert spark.read.parquet(f"{folder}/batch_status").agg(F.sum("rows")).first()[0] == first.manual_hold.count()
    left = reprocess.read_rules(first.requeue_rules)
    assert jobs.REQUEUE_RULES[0] in left
    log = {r["measure"]: r["rows"] for r in first.run_log.collect()}
    assert log["E"] == first.lab_ledger.where("status = 'E' and modified_ts = timestamp_ntz'2026-01-01'").count()


def test_transform_that_fails_on_a_value_rejects_its_study_only(spark):
    """Made-up transforms and results."""
    rows = spark.createDataFrame([("S1", "1"), ("S1", "POSITIVE"), ("S2", "1"), ("S3", "1"), (None, "x")], "resolved_study string, result string")
    plus_one, none = "result = cast(result as int) + 1", None
    intake = spark.createDataFrame([("S1", True, plus_one), ("S2", True, plus_one), ("S3", True, "units = 1"), ("S4", False, plus_one), ("S5", True, none)],
                                   "study string, run_hold_transform boolean, hold_transform string")
    found = {tuple(r) for r in ingest.apply_study_transforms(rows, intake, "hold").collect()}
    assert found == {("S1", "1", True), ("S1", "POSITIVE", True), ("S2", "2", False), ("S3", "1", True), (None, "x", False)}


def test_last_of_three_corrections_is_stored(first, spark, small):
    """Three made-up versions of one result, at a time without a form."""
    row = first.lab_ledger.where("status = 'C' and laboratory = 'CDW'").orderBy("record_id").limit(1)
    versions = spark.createDataFrame([(1, "1.1"), (2, "2.2"), (3, "3.3")], "record_id long, result string")
    ledger = row.drop("record_id", "result").withColumns({"status": F.lit("L"), "sample_ts": F.lit("2025-03-03 07:00:00").cast("timestamp_ntz")}).crossJoin(versions)
    before = Tables(spark, small)
    after = runs.run_pipeline(before.replaced(lab_ledger=ledger.select(*runs.LEDGER_COLUMNS)), new_folder(spark, "loads"), "BATCH")
    assert [r["status"] for r in after.lab_ledger.orderBy("record_id").collect()] == ["C", "U", "U"]
    values = after.stored_answers.exceptAll(before.stored_answers).where("question = 'LVALUE'")
    assert {(r["value"], r["end_ts"] is None) for r in values.collect()} == {("1.1", False), ("2.2", False), ("3.3", True)}


def test_rows_are_numbered_in_order_without_gaps(spark):
    rows = spark.range(0, 1000, 1, 7).select((F.col("id") * 37 % 1000).alias("k"))
    assert all(r["n"] == r["k"] + 11 for r in numbered(rows, ["k"], "n", 10).collect())
    assert numbered(rows.where("k < 0"), ["k"], "n").count() == 0


def test_matched_one_time_rules_are_used_up(spark):
    """Made-up rejects and rules."""
    ledger = spark.createDataFrame([(1, "E", "S1", "7", "bad unit", None), (2, "E", "S2", "7", "late", None), (3, "C", "S1", "7", "bad unit", None)],
                                   "record_id long, status string, study string, patient_id string, reason string, modified_ts timestamp_ntz")
    rules = [reprocess.RequeueRule("S1", "%", "bad%", "o"), reprocess.RequeueRule("%", "%", "late", "R"), reprocess.RequeueRule("S3", "%", "%", "O")]
    assert reprocess.remaining_rules(ledger, rules) == rules[1:]
    after = reprocess.requeued(ledger, rules, NEXT_DAY).orderBy("record_id").collect()
    assert [(r["status"], r["reason"]) for r in after] == [("N", "Reloaded due to: bad unit"), ("N", "Reloaded due to: late"), ("C", "bad unit")]
