"""Re-queueing of rejected results.

Patterns are SQL LIKE, case-sensitive, and a NULL value never matches. A rule table is
configuration of a few rows, so its rules become one column expression (first matching
rule wins) instead of a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.times import zoneless


def _match(study_pat: str, reason_pat: str, patient_pat: str) -> Column:
    return (
        F.coalesce(F.col("study").like(study_pat), F.lit(False))
        & F.coalesce(F.col("reason").like(reason_pat), F.lit(False))
        & F.coalesce(F.col("patient_id").like(patient_pat), F.lit(False))
    )


def requeue_errors(ledger: DataFrame, study: str, reason: str, patient: str = "%") -> DataFrame:
    """MARK: matching rejected rows back to N, reason prefixed (record_id, status, reason)."""
    rows = ledger.filter((F.col("status") == config.ST_ERROR) & _match(study, reason, patient))
    return rows.select(
        "record_id", F.lit(config.ST_NEW).alias("status"),
        F.concat(F.lit(config.REQUEUE_PREFIX), F.col("reason")).alias("reason"),
    )


def requeue_counts(ledger: DataFrame, study: str, reason: str, patient: str = "%") -> DataFrame:
    """COUNT: rejected rows matching the patterns, rows without a study included, next to
    the number MARK would reset (which skips rows without a study)."""
    errors = ledger.filter(F.col("status") == config.ST_ERROR)
    loose = (F.col("study").isNull() | F.coalesce(F.col("study").like(study), F.lit(False))) & F.coalesce(
        F.col("reason").like(reason), F.lit(False)) & F.coalesce(F.col("patient_id").like(patient), F.lit(False))
    return errors.agg(
        F.count_if(loose).alias("matched"),
        F.count_if(_match(study, reason, patient)).alias("marked"),
    )


@dataclass(frozen=True)
class RequeueRule:
    study: str
    patient: str
    reason: str
    cycle: str  # 'O' one-time, 'R' recurring


def _rule_no(rules: list[RequeueRule]) -> Column:
    """Number of the first rule that matches a row, from 1; NULL if none does."""
    return F.coalesce(*(F.when(_match(r.study, r.reason, r.patient), F.lit(i)) for i, r in enumerate(rules, start=1)), F.lit(None).cast("int"))


def apply_requeue_rules(ledger: DataFrame, rules: list[RequeueRule]) -> DataFrame:
    """Rejected rows re-queued by the first matching rule (record_id, status, reason,
    rule_no). ``remaining_rules`` tells which rules are left afterwards."""
    rows = ledger.filter(F.col("status") == config.ST_ERROR).withColumn("rule_no", _rule_no(rules))
    return rows.filter(F.col("rule_no").isNotNull()).select(
        "record_id", F.lit(config.ST_NEW).alias("status"),
        F.concat(F.lit(config.REQUEUE_PREFIX), F.col("reason")).alias("reason"), "rule_no",
    )


def requeued(ledger: DataFrame, rules: list[RequeueRule], run_ts) -> DataFrame:
    """The whole ledger with the rejected rows that match a rule set back to new."""
    hit = (F.col("status") == config.ST_ERROR) & _rule_no(rules).isNotNull()
    new = {"status": F.lit(config.ST_NEW), "reason": F.concat(F.lit(config.REQUEUE_PREFIX), F.col("reason")), "modified_ts": zoneless(run_ts)}
    return ledger.select(*(F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in ledger.columns))


def consumed_rules(ledger: DataFrame, rules: list[RequeueRule]) -> DataFrame:
    """Per rule: whether it matched any rejected row (a matched one-time rule is consumed)."""
    errors = ledger.filter(F.col("status") == config.ST_ERROR)
    aggs = [F.bool_or(_match(r.study, r.reason, r.patient)).alias(f"r{i}") for i, r in enumerate(rules, start=1)]
    return errors.agg(*aggs)


def remaining_rules(ledger: DataFrame, rules: list[RequeueRule]) -> list[RequeueRule]:
    """The rule table after a run: recurring rules, and one-time rules that matched nothing."""
    row = consumed_rules(ledger, rules).first()
    return [r for i, r in enumerate(rules, start=1) if r.cycle.upper() != "O" or not row[f"r{i}"]]


RULE_TABLE = "rule_no long, study string, patient_id string, reason string, cycle string"


def write_rules(spark: SparkSession, rules: list[RequeueRule], path: str) -> DataFrame:
    """Store a rule table and return it."""
    rows = [(i, r.study, r.patient, r.reason, r.cycle) for i, r in enumerate(rules, start=1)]
    spark.createDataFrame(rows, RULE_TABLE).write.parquet(path)
    return spark.read.parquet(path)


def read_rules(table: DataFrame) -> list[RequeueRule]:
    """The rules of a stored table, in their order. The table is configuration of a few rows."""
    return [RequeueRule(r["study"], r["patient_id"], r["reason"], r["cycle"]) for r in table.orderBy("rule_no").collect()]


def recheck_unmapped(ledger: DataFrame, test_map: DataFrame) -> DataFrame:
    """Unmapped rejects per (study, test_id, laboratory) and whether the test maps now."""
    rejects = (
        ledger.filter((F.col("status") == config.ST_ERROR) & (F.col("reason") == config.REASON_UNMAPPED))
        .groupBy("study", "test_id", "laboratory")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    maps = (
        test_map.filter(F.col("analyte").isNotNull())
        .select("test_id", "laboratory").distinct().withColumn("now_maps", F.lit(True))
    )
    return rejects.join(maps, ["test_id", "laboratory"], "left").select(
        "study", "test_id", "laboratory", "rejects", F.coalesce("now_maps", F.lit(False)).alias("now_maps")
    )


def requeue_now_mapped(ledger: DataFrame, test_map: DataFrame) -> DataFrame:
    """Unmapped rejects whose test maps now, back to N with the reason prefixed."""
    maps = test_map.filter(F.col("analyte").isNotNull()).select("test_id", "laboratory").distinct()
    rows = ledger.filter((F.col("status") == config.ST_ERROR) & (F.col("reason") == config.REASON_UNMAPPED))
    return rows.join(maps, ["test_id", "laboratory"], "left_semi").select(
        "record_id", F.lit(config.ST_NEW).alias("status"),
        F.concat(F.lit(config.REQUEUE_PREFIX), F.col("reason")).alias("reason"),
    )
