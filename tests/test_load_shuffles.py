"""The daily load shuffles results, cells and answers no more often than it has to."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from labrador.operators import ingest

RUN = dt.datetime(2026, 1, 1)
ANSWERS = "document_id long, question string, repeat int, value string, exception_value string, end_ts timestamp_ntz"


def _shuffles(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_feed_lines_are_shuffled_once(spark, capsys):
    """Made-up results: known ones, a corrected one, one without a value and a repeated line."""
    at = dt.datetime(2025, 1, 1)
    lines = [("1", "5", at), ("1", "6", at), ("2", None, at), ("2", None, at), ("3", None, at), ("3", "", at)]
    feed = spark.createDataFrame([(i, "7", 1, "GLU", "Glucose", value, None, None, ts, None) for i, value, ts in lines],
                                 "result_id string, patient_id string, test_id long, test_code string, test_name string, text_result string, test_unit string, range string, inserted_ts timestamp_ntz, collected_ts timestamp_ntz")
    ledger = spark.createDataFrame([("1", "5", "CDW"), ("3", None, "CDW"), ("2", None, "OBS")], "source_id string, result string, laboratory string")
    taken = ingest.take_warehouse_results(feed, ledger, spark.createDataFrame([("7",)], "patient_id string"))
    assert sorted((r["source_id"], r["result"]) for r in taken.where("result is not null").collect()) == [("1", "6")]
    assert [r["source_id"] for r in taken.where("result is null").collect()] == ["2"]
    # One for the lines, one for what the ledger knows and one for the roster.
    assert _shuffles(taken, capsys) == 3


def test_feed_lines_are_shuffled_without_copies_of_values(spark, capsys):
    """Made-up results: without an id, without a value where the ledger has an empty one, and repeats at other times."""
    at, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    lines = [(None, "5", at), (None, "5", at), ("1", " ", at), ("1", None, at), ("2", " 6 ", at), ("2", "6", later), ("3", "", at)]
    feed = spark.createDataFrame([(i, "7", 1, "GLU", "Glucose", value, None, None, ts, None) for i, value, ts in lines],
                                 "result_id string, patient_id string, test_id long, test_code string, test_name string, text_result string, test_unit string, range string, inserted_ts timestamp_ntz, collected_ts timestamp_ntz")
    ledger = spark.createDataFrame([("1", "", "CDW"), ("3", None, "CDW"), (None, "5", "CDW")], "source_id string, result string, laboratory string")
    taken = ingest.take_warehouse_results(feed, ledger, spark.createDataFrame([("7",)], "patient_id string"))
    assert Counter((r["source_id"], r["result"], r["inserted_ts"], r["received_ts"]) for r in taken.collect()) == Counter([
        (None, "5", at, at), ("1", None, at, at), ("2", "6", at, at), ("2", "6", later, later)])
    capsys.readouterr()
    taken.explain("formatted")
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert max(widths) == len(ingest.LEDGER_FEED_COLUMNS) - 2  # all but the laboratory and the status, which are constant
