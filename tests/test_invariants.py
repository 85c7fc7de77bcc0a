"""Results do not depend on input order or partitioning; reruns change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labrador.operators import changes
from labrador.sources.tables import read_table

T = dt.datetime(2025, 3, 1, 8, 30)
# Made-up ledger rows: one result key with repeats, corrections and NULL keys.
ROWS = [
    (1, "N", "S1", "1", T, "K", "4.1", "mmol/L"),
    (2, "N", "S1", "1", T, "K", "4.1", "MMOL/L"),
    (3, "D", "S1", "1", T, "K", "4.1", None),
    (4, "N", "S1", "1", T, "K", "4.2", "mmol/L"),
    (5, "C", "S1", "1", T, "K", "4.2", "mmol/L"),
    (6, "N", None, "1", T, "K", "4.1", "mmol/L"),
    (7, "N", "S1", "1", T, "NA", "140", None),
    (8, "U", "S1", "1", T, "NA", "140", None),
]
SCHEMA = ("record_id long, status string, study string, position string, sample_ts timestamp_ntz, "
          "analyte string, result string, unit string")


def _rows(spark, parts):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(parts, F.rand(7))


def test_batch_duplicates_by_hand(spark):
    got = {(r.record_id, r.survivor_id) for r in changes.mark_batch_duplicates(_rows(spark, 3)).collect()}
    assert got == {(2, 1), (3, 1)}


def test_loaded_duplicates_by_hand(spark):
    got = {(r.record_id, r.match_id) for r in changes.mark_loaded_duplicates(_rows(spark, 2)).collect()}
    assert got == {(4, 5), (7, 8)}


def test_correction_chain_by_hand(spark):
    got = {r.record_id: (r.wave, r.predecessor_id, r.status)
           for r in changes.sequence_corrections(_rows(spark, 4)).collect()}
    assert got == {1: (1, None, "N"), 2: (2, 1, "D"), 4: (3, 2, "D"), 6: (1, None, "N"), 7: (1, None, "N")}


def test_duplicates_independent_of_partitioning(spark, small):
    ledger = read_table(spark, small, "lab_ledger")
    one = set(changes.mark_batch_duplicates(ledger.coalesce(1)).collect())
    many = set(changes.mark_batch_duplicates(ledger.repartition(7, F.rand(3))).collect())
    assert one == many
