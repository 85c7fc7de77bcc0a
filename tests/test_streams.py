"""Stream ingest is idempotent: replaying every micro-batch appends nothing."""

from __future__ import annotations

import collections
import datetime as dt
import time

from pyspark.sql import functions as F

from labrador.sources.tables import read_table
from labrador.streaming import feeds


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_replayed_stream_appends_nothing(spark, small, tmp_path):
    observations = read_table(spark, small, "lab_observations")
    ledger = read_table(spark, small, "lab_ledger")
    source = str(tmp_path / "inbox")
    observations.repartition(3).write.parquet(source)
    sink = str(tmp_path / "out")
    rows = feeds.run_observation_feed(spark, source, observations.schema, ledger, sink, str(tmp_path / "ck1"))
    first = _bag(spark.read.parquet(rows))
    assert sum(first.values()) == observations.select("observation_id").distinct().join(
        ledger.filter("laboratory = 'OBS'").selectExpr("source_id AS observation_id"), "observation_id",
        "left_anti").count()
    # A lost checkpoint replays every micro-batch from the start.
    feeds.run_observation_feed(spark, source, observations.schema, ledger, sink, str(tmp_path / "ck2"))
    assert _bag(spark.read.parquet(rows)) == first


def test_known_ids_come_from_the_state_and_not_from_the_ledger(spark, tmp_path):
    """Made-up results: the ledger is given only when the stream first starts, and many ids follow later."""
    columns = "result_id string, patient_id string, test_id long, test_code string, test_name string, text_result string, test_unit string, range string, inserted_ts timestamp_ntz, collected_ts timestamp_ntz"

    def lines(ids, result, day):
        at = dt.datetime(2025, 1, day)
        return spark.createDataFrame([(str(i), "7", 1, "GLU", "Glucose", result, None, None, at, None) for i in ids], columns)

    ledger = spark.createDataFrame([(str(i), "1.5", "CDW") for i in range(0, 2000, 2)] + [("1", "1.5", "OBS")], "source_id string, result string, laboratory string")
    enrolments = spark.createDataFrame([("7",)], "patient_id string")
    source, sink, checkpoint = (str(tmp_path / name) for name in ("inbox", "out", "ck"))

    def run(known):
        rows = feeds.run_result_feed(spark, source, lines([], "", 1).schema, known, enrolments, sink, checkpoint)
        return sorted((int(r["source_id"]), r["result"], r["inserted_ts"].day) for r in feeds.written_rows(spark, rows).collect())

    lines([0, 2], " 1.5", 1).write.parquet(source)
    assert run(ledger) == []
    lines(range(2000), "1.5", 2).union(lines([4, 4], "2", 2)).write.mode("append").parquet(source)
    expected = sorted([(i, "1.5", 2) for i in range(1, 2000, 2)] + [(4, "2", 2)])
    assert run(ledger.limit(0)) == expected
    lines([1, 4], "1.5", 2).union(lines([4], "2", 3)).write.mode("append").parquet(source)
    assert run(ledger.limit(0)) == sorted([*expected, (4, "2", 3)])


def test_streamed_results_equal_the_batch_ingest(spark, tmp_path, monkeypatch):
    """Made-up results without an id or a value, repeated ones, and ones that the ledger knows. No value is streamed twice."""
    first, second = dt.datetime(2025, 1, 1, 8, 0, 30), dt.datetime(2025, 1, 2)
    lines = [[(None, "7", "5", first), ("1", " 7", " ", first), ("2", "7", "=", first), ("3", "7", "6", first), ("4", "8", "6", first), ("5", "7", None, first)],
             [(None, "7", "5", first), ("1", "7", None, first), ("2", "7", "=", second), ("3", "7", " 6", second), ("3", "7", "7", second), ("5", "7", "", second)]]
    columns = "result_id string, patient_id string, test_id long, test_code string, test_name string, text_result string, test_unit string, range string, inserted_ts timestamp_ntz, collected_ts timestamp_ntz"
    parts = [spark.createDataFrame([(i, patient, 1, "GLU", None, value, "mg", " ", at, first) for i, patient, value, at in part], columns) for part in lines]
    ledger = spark.createDataFrame([("3", "6", "CDW"), ("5", None, "CDW"), ("1", "", "CDW"), ("2", "=", "OBS")], "source_id string, result string, laboratory string")
    enrolments, source, sink = spark.createDataFrame([("7",), ("7",), ("0-7",)], "patient_id string"), str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
    streamed, unknown = [], feeds.unknown
    monkeypatch.setattr(feeds, "unknown", lambda batch, batch_id: streamed.append(batch.columns) or unknown(batch, batch_id))
    expected = feeds.ingest.take_warehouse_results(parts[0].union(parts[1]), ledger, enrolments)
    for checkpoint in ("first", "second"):  # a new checkpoint takes none again
        rows = feeds.written_rows(spark, feeds.run_result_feed(spark, source, parts[0].schema, ledger, enrolments, sink, str(tmp_path / checkpoint)))
        assert rows.columns == expected.columns and _bag(rows) == _bag(expected) and rows.count() == 5
    assert len(streamed) == 4 and not {"result", "inserted_ts", "laboratory", "status"} & {c for columns in streamed for c in columns}


def test_many_results_take_seconds(spark, tmp_path):
    """Made-up results of 120,000 ids, a third of them known to the ledger. A new checkpoint takes none again."""
    ids = spark.range(120_000).select(F.col("id").cast("string").alias("result_id"))
    feed = ids.selectExpr("result_id", "'7' AS patient_id", "1L AS test_id", "'GLU' AS test_code", "'Glucose' AS test_name", "'1.5' AS text_result",
                          "'' AS test_unit", "'' AS range", "timestamp_ntz'2025-01-01' AS inserted_ts", "timestamp_ntz'2025-01-01' AS collected_ts")
    ledger = ids.where("result_id % 3 = 0").selectExpr("result_id AS source_id", "'1.5' AS result", "'CDW' AS laboratory")
    enrolments = spark.createDataFrame([("7",)], "patient_id string")
    source, sink = str(tmp_path / "inbox"), str(tmp_path / "out")
    feed.repartition(2).write.parquet(source)
    started = time.monotonic()
    for checkpoint in ("first", "second"):
        rows = feeds.run_result_feed(spark, source, feed.schema, ledger, enrolments, sink, str(tmp_path / checkpoint))
        assert feeds.written_rows(spark, rows).select("source_id").distinct().count() == feeds.written_rows(spark, rows).count() == 80_000
    assert time.monotonic() - started < 90


def test_many_observations_take_seconds(spark, tmp_path):
    """Made-up observations of 120,000 ids, a third of them known to the ledger."""
    feed = spark.range(120_000).selectExpr("CAST(id AS string) AS observation_id", "'7' AS patient_id", "'2025-01-01 08:00:00' AS date_text", "'1' AS test_id",
                                           "'GLU' AS test_code", "'Glucose' AS test_name", "'1.5' AS result", "'' AS unit", "'' AS range")
    ledger = feed.where("observation_id % 3 = 0").selectExpr("observation_id AS source_id", "'OBS' AS laboratory")
    source = str(tmp_path / "inbox")
    feed.repartition(2).write.parquet(source)
    started = time.monotonic()
    rows = feeds.run_observation_feed(spark, source, feed.schema, ledger, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert feeds.written_rows(spark, rows).select("source_id").distinct().count() == feeds.written_rows(spark, rows).count() == 80_000
    assert time.monotonic() - started < 90
