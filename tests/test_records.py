"""Run log, re-queueing, deliveries, concept trees and patient ids, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labrador.operators import reports, reprocess, roster
from labrador.plans import runs
from labrador.session import new_folder
from labrador.sources.registry import concepts_below
from labrador.sources.tables import Tables


def test_each_day_enters_the_log_once_and_old_days_move(spark, tmp_path):
    rows = [("C", None, dt.datetime(2025, 1, d, 8)) for d in (1, 1, 2, 9)] + [("E", "Lab Test is unmapped", dt.datetime(2025, 1, 9))]
    ledger = spark.createDataFrame(rows, "status string, reason string, modified_ts timestamp_ntz")
    log = reports.enter_days(ledger, str(tmp_path / "log"))
    first = sorted(map(tuple, log.collect()))
    log = reports.enter_days(ledger.where("day(modified_ts) = 9"), str(tmp_path / "log"))
    assert sorted(map(tuple, log.collect())) == first
    for _ in range(2):
        kept, archived = reports.archive_days(log, str(tmp_path / "archive"), dt.date(2025, 1, 3))
        assert {r["run_date"].day for r in kept.collect()} == {9} and {r["run_date"].day for r in archived.collect()} == {1, 2}
        assert kept.unionByName(archived).agg(F.sum("rows")).first()[0] == 6  # the unmapped row counts twice: as E and by its reason


def test_levels_add_up(spark, small):
    ledger = Tables(spark, small).lab_ledger
    sums = {r["level"]: r["n"] for r in reports.status_levels(ledger).groupBy("level").agg(F.sum("rows").alias("n")).collect()}
    assert sums == dict.fromkeys(("study", "patient", "sample day", "reason"), ledger.count())


def test_tests_below_a_root_come_once(spark):
    """Four levels, a child that two groups share, and a circle."""
    tree = [("LAB", "blood"), ("LAB", "urine"), ("blood", "sugar"), ("urine", "sugar"), ("sugar", "glucose"), ("glucose", "LAB"), ("VITALS", "pulse")]
    found = [r["concept"] for r in concepts_below(spark.createDataFrame(tree, "parent string, child string"), "LAB").collect()]
    assert sorted(found) == ["LAB", "blood", "glucose", "sugar", "urine"]


def test_patient_ids_come_from_the_configured_questions(spark):
    columns = "answer_id long, study string, position string, panel string, question string, repeat int, value string, exception_value string, end_ts timestamp_ntz"
    gone = dt.datetime(2025, 1, 1)
    answers = [(1, "S", "1", "P", "ID", 1, "old", None, gone), (2, "S", "1", "P", "ID", 1, "\t100-1 ", " ", None), (3, "S", "1", "P", "ID", 2, "x", "7", None),
               (4, "S", "1", "P", "INST", 1, "A", None, None), (5, "S", "1", "P", "INST", 1, "B", None, None), (6, "S", "2", "P", "ID", 1, " ", None, None),
               (7, "T", "1", "P", "ID", 1, "9", None, None)]
    ctl = spark.createDataFrame([("S", "P", "ID", "P", "INST", "MHC")], "study string, id_panel string, id_question string, institution_panel string, institution_question string, institution_constant string")
    found = roster.extract_patient_ids(spark.createDataFrame(answers, columns), ctl)
    assert sorted(map(tuple, found.collect())) == [("S", "1", "100-1", "B"), ("S", "1", "7", "MHC")]


def test_deliveries_join_the_ledger_once(spark, small):
    """The files as delivered, with a line cut off and one sent again."""
    before = Tables(spark, small)
    lines = before.delivered_lines
    good = lines.where("file = 'RESULTS' and line_no > 1")
    cut = good.limit(1).withColumns({"line_id": F.lit(-1).cast("long"), "line": F.substring("line", 1, 12)})
    later = good.withColumns({"line_id": F.col("line_id") + 10**6, "delivery": F.lit(99).cast("long")})
    before = before.replaced(delivered_lines=lines.unionByName(cut).unionByName(later))
    after = runs.receive_deliveries(before, new_folder(spark, "deliveries"))
    total = after.receipts.agg(F.sum("added").alias("added"), F.sum("damaged").alias("damaged"), F.sum("repeated").alias("repeated")).first()
    new = after.lab_ledger.join(before.lab_ledger, "record_id", "left_anti")
    assert total["added"] == total["repeated"] > 0 and total["damaged"] == 1 and new.where("laboratory = 'CDW'").count() == total["added"]
    assert new.where("laboratory = 'PARTNER'").count() > 0 and new.where("status <> 'N'").count() == 0
    assert after.received_lines.where("outcome = 'damaged' and text is null").count() == 0
    rows = after.lab_ledger.count()
    again = runs.receive_deliveries(after, new_folder(spark, "deliveries"))
    assert again.lab_ledger.count() == rows and again.receipts.agg(F.sum("added")).first()[0] == 0
    assert again.receipts.agg(F.sum("known")).first()[0] >= total["added"]


def test_requeued_results_are_new_in_the_ledger(spark, small):
    before = Tables(spark, small)
    counts = reprocess.requeue_counts(before.lab_ledger, "%", "%unmapped%").first()
    marks = reprocess.requeue_errors(before.lab_ledger, "%", "%unmapped%")
    assert counts["matched"] >= counts["marked"] == marks.count() > 0
    after = runs.requeue(before, new_folder(spark, "requeue"), marks)
    changed = after.lab_ledger.join(marks.select("record_id"), "record_id")
    assert changed.where("status = 'N' and reason like 'Reloaded due to: %'").count() == counts["marked"]
    assert after.lab_ledger.count() == before.lab_ledger.count()
