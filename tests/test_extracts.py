"""Delivered files in the hospital's line formats, ids, and the warehouse ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labrador.functions.text import clean_feed_patient
from labrador.operators.ingest import take_warehouse_results
from labrador.operators.reports import ERROR_CATEGORIES, daily_run_log
from labrador.plans import jobs

TIME = "Mar  4 2024 12:05:00:000AM"


def test_longer_patient_ids_stay_whole(spark):
    ids = spark.createDataFrame([("10000011",), ("10000012",), ("\t42 \n",), (None,)], "p string")
    assert [r[0] for r in ids.select(clean_feed_patient("p")).collect()] == ["10000011", "10000012", "0000042", None]


def test_delivered_files_of_the_tables(spark, small):
    results = jobs.load_result_files(spark, small)
    assert results.where("bad").count() < results.count() / 4
    assert jobs.read_registry_extracts(spark, small).where("title is not null").count() > 0


def test_repeated_feed_lines_enter_once(spark, small):
    """Repeats of a result that differ in another column are one result."""
    feed = spark.read.parquet(f"{small}/lab_results.parquet")
    enrolments = spark.read.parquet(f"{small}/enrolments.parquet")
    ledger = spark.read.parquet(f"{small}/lab_ledger.parquet")
    once = take_warehouse_results(feed, ledger, enrolments)
    twice = take_warehouse_results(feed.unionByName(feed.withColumn("test_name", F.concat("test_name", F.lit(" again")))), ledger, enrolments)
    assert twice.count() == once.count() == once.select("source_id", "inserted_ts", "result").distinct().count()


def test_run_log_counts_each_category_once(spark):
    day = dt.datetime(2024, 5, 1, 9)
    rows = [("E", p.replace("%", "x"), day) for p in ERROR_CATEGORIES.values()] + [("C", None, day), ("E", "other", day), ("N", None, dt.datetime(2024, 5, 2))]
    found = {(r["run_date"].day, r["measure"]): r["rows"] for r in
             daily_run_log(spark.createDataFrame(rows, "status string, reason string, modified_ts timestamp_ntz")).collect()}
    assert found[1, "C"] == 1 and found[1, "E"] == len(ERROR_CATEGORIES) + 1 and found[1, "X"] == 0
    assert all(found[1, name] == 1 for name in ERROR_CATEGORIES) and not any(n for (d, _), n in found.items() if d == 2)
