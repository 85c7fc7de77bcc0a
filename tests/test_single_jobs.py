"""Single jobs on made-up rows: each test fails if the job's rule is broken."""

from __future__ import annotations

import datetime as dt

import pytest

from labrador.operators import mapping, reports, roster
from labrador.sources.parts import month_part
from labrador.streaming import feeds

DAY = dt.datetime(2020, 3, 1, 8)
LATER = dt.datetime(2020, 3, 2, 8)
PLACEMENTS = "study string, panel string, subset string, analyte string, default_repeat int, visit string, visit_order int"
PANELS = "document_id long, study string, position string, panel string, subset string, sample_ts timestamp_ntz, visit string, slot int, end_ts timestamp_ntz"
ANSWERS = "document_id long, question string, repeat int, value string, exception_value string, end_ts timestamp_ntz"
ROWS = "record_id long, study string, position string, panel string, subset string, sample_ts timestamp_ntz, visit string, analyte string, unit string"


@pytest.fixture(scope="module")
def design(spark):
    return spark.createDataFrame([("S", "CHEM", "0", "SODIUM", 1, "V1", 1), ("S", "CHEM", "0", "GLUCOSE", 5, "V1", 1), ("S", "CHEM", "0", "UREA", None, "V1", 1)], PLACEMENTS)


@pytest.fixture(scope="module")
def panels(spark):
    return spark.createDataFrame([(1, "S", "1", "CHEM", "0", DAY, "V1", 94, None)], PANELS)


@pytest.fixture(scope="module")
def answers(spark):
    return spark.createDataFrame([(1, "LPARM", 1, "IRON", None, None), (1, "LPARM", 2, "GLUCOSE", None, None)], ANSWERS)


def _results(spark, *found):
    return spark.createDataFrame([(i, "S", p, "CHEM", "0", ts, visit, analyte, "mg") for i, p, ts, visit, analyte in found], ROWS)


def test_visible_studies(spark):
    studies = spark.createDataFrame([("A_1", "P1"), ("AB1", "P2"), ("C%", None), (None, "P1")], "study string, program string")
    users = spark.createDataFrame([("root", True), ("ann", False), ("bob", None)], "user_id string, is_super boolean")
    grants = spark.createDataFrame([("ann", "A_1", None), ("team", None, "%2"), ("bob", "C\\%", None), ("bob", "X%", None)], "grantee string, study_pattern string, program_pattern string")
    members = spark.createDataFrame([("ann", "team"), ("bob", "team")], "user_id string, group_id string")
    found = {tuple(r) for r in reports.visible_studies(studies, users, grants, members).where("user_id <> 'team'").collect()}
    assert found == {("root", "A_1", "SUPER"), ("root", "AB1", "SUPER"), ("root", "C%", "SUPER"),
                     ("ann", "A_1", "DIRECT"), ("ann", "AB1", "DIRECT"), ("bob", "AB1", "GROUP"), ("bob", "C%", "DIRECT")}


def test_patient_ids_take_one_institution(spark):
    rows = [(1, "ID", "PID", 1, "77", None), (2, "ID", "PID", 2, "78", "79"), (3, "SITE", "INST", 1, "OLD", None), (4, "SITE", "INST", 1, "NEW", None)]
    answers = spark.createDataFrame([(i, "S", "1", *r, None) for i, *r in rows], "answer_id long, study string, position string, panel string, question string, repeat int, value string, exception_value string, end_ts timestamp_ntz")
    settings = spark.createDataFrame([("S", "ID", "PID", "SITE", "INST", "MHC")], "study string, id_panel string, id_question string, institution_panel string, institution_question string, institution_constant string")
    assert {tuple(r) for r in roster.extract_patient_ids(answers, settings).collect()} == {("S", "1", "77", "NEW"), ("S", "1", "79", "MHC")}


def test_unit_dictionary_changes(spark):
    def units(*rows):
        return spark.createDataFrame([("LAB", *r) for r in rows], "laboratory string, source string, preferred string")

    changes = mapping.diff_unit_dictionary(units(("a", "x"), ("b", "x"), ("c", "x"), ("c", "y")), units(("a", "x"), ("b", "z"), ("c", "y"), ("c", "v"), ("c", "w"), ("d", None)))
    assert {tuple(r) for r in changes.select("action", "source", "old_preferred", "new_preferred").collect()} == {
        ("UPDATE", "b", "x", "z"), ("UPDATE", "c", "x", "v"), ("INSERT", "c", None, "w"), ("INSERT", "d", None, None)}


def test_late_rows_read_only_their_own_partitions(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.createDataFrame([(i, dt.datetime(2020, 1 + i % 12, 1)) for i in range(24)] + [(99, None)], "id int, at timestamp_ntz")
    for _ in range(2):
        feeds._append_new(rows, path, ["id", "at"], month_part("at"))
    assert feeds.written_rows(spark, path).count() == 25
    late = rows.where("id = 3").withColumn(feeds.PART, month_part("at"))
    read = feeds.touched(spark.read.parquet(path), late)
    assert read.select("_metadata.file_path").distinct().count() == 1 and read.count() == 2
    assert "PartitionFilters: [isnotnull(part" in read._jdf.queryExecution().toString()
