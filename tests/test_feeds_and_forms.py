"""Site files, observation feed, protocol lists, load lines and design checks, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labrador.operators import ingest, validate
from labrador.sources import registry
from labrador.sources.tables import Tables


def test_site_rows_take_the_ledger_layout(spark):
    columns = "record_id long, patient_id string, position string, study string, laboratory string, date_raw string, time_raw string, test_name string, result string, unit string, range string, range_low string, range_high string, visit string, qualifying_value string"
    rows = [(1, "\t100-0001 ", "3-1", " S ", None, "05-MAR-24\r", "\t930", "GLU", " 5 ", " ", None, "1", "9 ", "V1", None),
            (2, "7", None, None, "LABX", "31-FEB-24", "2500", "GLU", None, None, "2-3", "1", None, None, "Q")]
    first, second = ingest.adapt_site_rows(spark.createDataFrame(rows, columns), laboratory="PARTNER", study="T").orderBy("record_id").collect()
    assert (first["patient_id"], first["position"], first["study"], first["laboratory"]) == ("1000001", "31", "S", "PARTNER")
    assert (first["sample_ts"], first["result"], first["unit"], first["normal_range"]) == (dt.datetime(2024, 3, 5, 9, 30), "5", None, "1-9")
    assert (second["study"], second["laboratory"], second["sample_ts"], second["normal_range"]) == ("T", "LABX", None, "2-3")


def test_observation_feed_has_tests_below_the_root_only(spark):
    at = dt.datetime(2025, 1, 1, 8)
    results = spark.createDataFrame([("o1", "e1", "s1", "glucose", "5.10", at, "mg", None, at), ("o2", "e2", "s1", "pulse", "80", at, None, None, at), ("o3", "e3", "s9", "glucose", "6", at, None, None, at)],
                                    "observation_id string, event_id string, subject_id string, concept string, value_text string, observed_at timestamp_ntz, unit string, range string, extracted_at timestamp_ntz")
    subjects = spark.createDataFrame([("s1", "7")], "subject_id string, patient_id string")
    attributes = spark.createDataFrame([("glucose", "LOCAL_CODE", "GLU"), ("glucose", "COLOUR", "A")], "concept string, attribute string, value string")
    tree = spark.createDataFrame([("LAB", "sugar"), ("sugar", "glucose"), ("VITALS", "pulse")], "parent string, child string")
    found = registry.extract_observations(results, subjects, attributes, tree, "LAB").collect()
    assert [(r["observation_id"], r["patient_id"], r["test_code"], r["result"], r["extract_date"]) for r in found] == [("o1", "7", "GLU", "5.10", "2025-01-01 08:00:00")]


def test_protocol_lists_name_studies_they_lack(spark):
    members = spark.createDataFrame([("Z24-C-01", "s1"), ("Z24-C-01", "s1"), ("Z24-C-02", "s2")], "protocol string, subject_id string")
    subjects = spark.createDataFrame([("s1", "7"), ("s2", "8")], "subject_id string, patient_id string")
    roster = spark.createDataFrame([("Z24_C_01",), ("Z24_C_09",)], "study string")
    found = registry.protocol_membership(members, subjects, roster)
    assert sorted((r["kind"], r["protocol"], r["patient_id"] or "") for r in found.collect()) == [
        ("MEMBER", "Z24-C-01", "7"), ("MEMBER", "Z24-C-02", "8"), ("MISSING", "Z24-C-09", ""), ("PROTOCOL", "Z24-C-01", ""), ("PROTOCOL", "Z24-C-02", "")]


def test_unknown_and_twice_placed_analytes_are_rejected(spark, small):
    t = Tables(spark, small)
    design = t.form_design
    placed = design.where("question_type = 'LAB TEST' and analyte is not null and book_default and book_active and form_active and not question_retired")
    one = placed.orderBy("study", "analyte", "panel").limit(1)
    again = one.withColumn("panel", F.lit("SECOND PANEL"))
    dims = validate.Dimensions.build(t.enrolments, t.study_controls, t.test_map, t.unit_map, design.unionByName(again))
    study, analyte = one.select("study", "analyte").first()
    rows = validate.new_rows(t.lab_ledger).limit(1).withColumn("study", F.lit(study)).drop("analyte").crossJoin(
        spark.createDataFrame([(analyte,), ("NO SUCH ANALYTE",)], "analyte string"))
    known = {r["analyte"]: r["_r"] for r in validate.rule_analyte_known(rows, dims, name="_r").collect()}
    assert known[analyte] is None and known["NO SUCH ANALYTE"]
    single = {r["analyte"]: r["_r"] for r in validate.rule_single_panel(rows, dims, name="_r").collect()}
    assert single[analyte] and single["NO SUCH ANALYTE"] is None
