"""Physical plans keep the properties the jobs rely on at scale: filters reach the
Parquet scan, only needed columns are read, and grading does not shuffle results."""

from __future__ import annotations

import re

from labrador.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_scan(spark, small):
    plan = _plan(jobs.check_required(spark, small))
    scan = next(line for line in plan.split("\n") if "lab_ledger" in line and "FileScan" in line)
    assert "EqualTo(status,N)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "created_ts" not in read and "test_code" not in read


def test_grading_does_not_shuffle_results(spark, small):
    plan = _plan(jobs.grade_results(spark, small))
    shuffles = [line for line in plan.split("\n") if "Exchange" in line and "BroadcastExchange" not in line]
    assert shuffles == []
