"""Each fully determined job equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from labrador.plans import jobs
from labrador.plans.reference_sql import BY_QUERY
from labrador.sources.tables import FIXED, GROWING


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(microsecond=0).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


# Jobs that find nothing in the smallest tables, with the tables in which they find some.
RARE = dict.fromkeys(("repeat_enrolments", "check_study_open", "check_repeat_enrolment", "check_required", "check_unit", "check_qualifier", "receive_deliveries"), "sf0.01") | {
    "clean_and_bound": "sf0.1", "check_blocklists": "sf0.1"}


def _views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*GROWING, *FIXED):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_equals_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, RARE.get(name, "sf0.001"))
    df, duck = getattr(jobs, name)(spark, folder), _views(folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.sql(BY_QUERY[name])
    assert len(rel.columns) == len(df.columns)
    want = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want
    assert got or name not in RARE
