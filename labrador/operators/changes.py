"""Duplicates, corrections, routing and update waves.

The source system walks sorted cursors comparing each row with the previous one.
Here each rule is a grouped aggregate joined back to its rows: the aggregate is
combined map-side, so even a result key that holds a large share of all rows is
reduced before the shuffle, and the join back lets adaptive execution split a skewed
key over several tasks. Rows with a NULL key column never match, as in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.ranking import ranked_within

RESULT_KEY = ("study", "position", "sample_ts", "analyte")
DOCUMENT_KEY = ("study", "position", "panel", "subset", "sample_ts")
# Record ids per bucket when numbering long correction chains.
RECORD_BUCKET = 1 << 16


def _key_present(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _wanted(history: DataFrame, todo: DataFrame, key) -> DataFrame:
    """Rows of the long history that share a key with one of the few rows to process."""
    return history.join(todo.select(*key).distinct(), list(key), "left_semi")


def mark_loaded_duplicates(ledger: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """New or deferred rows that repeat a loaded row exactly: (record_id, status X, match_id).

    A loaded row (C, U or L) matches on the result key, the exact result text and a
    NULL-safe equal unit; the smallest matching record id is named.
    """
    rows = ledger if rows is None else rows
    todo = rows.filter(F.col("status").isin(config.ST_NEW, config.ST_DEFERRED) & _key_present(RESULT_KEY)
                       & F.col("result").isNotNull())
    history = ledger.filter(F.col("status").isin(*config.LOADED_STATUSES) & _key_present(RESULT_KEY) & F.col("result").isNotNull())
    loaded = (
        _wanted(history, todo, (*RESULT_KEY, "result"))
        .groupBy(*RESULT_KEY, "result", "unit")
        .agg(F.min("record_id").alias("match_id"))
    )
    l = loaded.select(*[F.col(c).alias(f"_l_{c}") for c in (*RESULT_KEY, "result", "unit")], "match_id")
    cond = F.lit(True)
    for c in (*RESULT_KEY, "result"):
        cond = cond & (F.col(c) == F.col(f"_l_{c}"))
    cond = cond & F.col("unit").eqNullSafe(F.col("_l_unit"))
    # Loaded rows are grouped by the full match key, so each row meets at most one group.
    return todo.join(l, cond, "inner").select(
        "record_id", F.lit(config.ST_DUPLICATE).alias("status"), "match_id"
    )


def mark_batch_duplicates(rows: DataFrame) -> DataFrame:
    """Among new and deferred rows with one result key and result, all but the smallest
    record id become X: (record_id, status, survivor_id). Unit is not compared."""
    todo = rows.filter(F.col("status").isin(config.ST_NEW, config.ST_DEFERRED) & _key_present(RESULT_KEY)
                       & F.col("result").isNotNull())
    groups = todo.groupBy(*RESULT_KEY, "result").agg(F.min("record_id").alias("survivor_id"))
    return (
        todo.join(groups, [*RESULT_KEY, "result"])
        .filter(F.col("record_id") != F.col("survivor_id"))
        .select("record_id", F.lit(config.ST_DUPLICATE).alias("status"), "survivor_id")
    )


def route_for_review(ledger: DataFrame, controls: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """New status for pending rows (N, D, R): A or L from a matching archived or ready row,
    else N rows go to review (R) or ready (L) by the study setting, E without one."""
    rows = ledger if rows is None else rows
    key = ("study", "position", "sample_ts", "test_name")
    todo = rows.filter(F.col("status").isin(config.ST_NEW, config.ST_DEFERRED, config.ST_REVIEW))
    history = ledger.filter(F.col("status").isin(config.ST_ARCHIVED, config.ST_READY) & _key_present(key))
    earlier = (
        _wanted(history, todo, key)
        .groupBy(*key)
        .agg(
            F.bool_or(F.col("status") == config.ST_ARCHIVED).alias("_has_a"),
            F.bool_or(F.col("status") == config.ST_READY).alias("_has_l"),
        )
    )
    ctl = controls.select(F.col("study").alias("_c_study"), F.col("laboratory").alias("_c_lab"),
                          F.col("review").alias("_review"), F.lit(True).alias("_c_found"))
    out = todo.join(earlier, list(key), "left").join(
        ctl, (F.col("study") == F.col("_c_study")) & (F.col("laboratory") == F.col("_c_lab")), "left"
    )
    setting = (
        F.when(F.col("_review") == F.lit(True), F.lit(config.ST_REVIEW))
        .when(F.col("_review") == F.lit(False), F.lit(config.ST_READY))
        .otherwise(F.lit(config.ST_ERROR))
    )
    status = (
        F.when(F.coalesce(F.col("_has_a"), F.lit(False)), F.lit(config.ST_ARCHIVED))
        .when(F.coalesce(F.col("_has_l"), F.lit(False)), F.lit(config.ST_READY))
        .when(F.col("status") == config.ST_NEW, setting)
        .otherwise(F.col("status"))
    )
    return out.select("record_id", status.alias("status"))


def latest_in_slot(panels: DataFrame) -> DataFrame:
    """Ended stored panels that are still the latest in their (study, position, visit, slot)."""
    slot = ("study", "position", "visit", "slot")
    per_slot = panels.groupBy(*slot).agg(
        F.bool_or(F.col("end_ts").isNull()).alias("_live"), F.max("end_ts").alias("_last_end")
    )
    return (
        panels.filter(F.col("end_ts").isNotNull())
        .join(per_slot, list(slot))
        .filter(~F.col("_live") & (F.col("end_ts") >= F.col("_last_end")))
        .drop("_live", "_last_end")
    )


def classify_changes(rows: DataFrame, panels: DataFrame) -> DataFrame:
    """Ready rows (L) that update a live panel (W), reload a deleted one (S), or wait (D).

    A deleted panel is reloaded only while it is the latest in its slot; among reloads of
    one document and analyte the smallest source id goes first and the rest wait.
    """
    ready = rows.filter(F.col("status") == config.ST_READY)
    live = panels.filter(F.col("end_ts").isNull()).select(*DOCUMENT_KEY).distinct().withColumn("_live", F.lit(True))
    reloadable = latest_in_slot(panels).select(*DOCUMENT_KEY).distinct().withColumn("_reload", F.lit(True))
    out = ready.join(live, list(DOCUMENT_KEY), "left").join(reloadable, list(DOCUMENT_KEY), "left")
    out = out.withColumn(
        "_new",
        F.when(F.coalesce(F.col("_live"), F.lit(False)), F.lit(config.ST_UPDATE))
        .when(F.coalesce(F.col("_reload"), F.lit(False)), F.lit(config.ST_RELOAD)),
    ).filter(F.col("_new").isNotNull())
    reloads = out.filter(F.col("_new") == config.ST_RELOAD)
    first = reloads.groupBy(*DOCUMENT_KEY, "analyte").agg(
        F.min(F.struct("source_id", "record_id")).alias("_first")
    )
    # Analyte may be NULL: compare it NULL-safely so such rows still find their group.
    f = first.select(*[F.col(c).alias(f"_f_{c}") for c in (*DOCUMENT_KEY, "analyte")], "_first")
    cond = F.lit(True)
    for c in DOCUMENT_KEY:
        cond = cond & (F.col(c) == F.col(f"_f_{c}"))
    cond = cond & F.col("analyte").eqNullSafe(F.col("_f_analyte"))
    reload_status = reloads.join(f, cond).select(
        "record_id",
        F.when(F.col("record_id") == F.col("_first.record_id"), F.lit(config.ST_RELOAD))
        .otherwise(F.lit(config.ST_DEFERRED)).alias("status"),
    )
    updates = out.filter(F.col("_new") == config.ST_UPDATE).select("record_id", F.col("_new").alias("status"))
    return updates.unionByName(reload_status)


def sequence_corrections(rows: DataFrame) -> DataFrame:
    """Versions of one result (status N, same result key) in record-id order.

    wave = position in the chain from 1, predecessor_id = the previous version, status N
    for the first and D (deferred) for the later ones. A row with a NULL key column
    matches nothing, so it is a chain of its own (wave 1). Chains of any length are
    numbered in buckets of record ids, so no single task holds a whole long chain.
    """
    new = rows.filter(F.col("status") == config.ST_NEW)
    todo = new.filter(_key_present(RESULT_KEY)).select("record_id", *RESULT_KEY)
    ranked = ranked_within(
        todo, RESULT_KEY, "record_id", F.floor(F.col("record_id") / RECORD_BUCKET),
        rank_name="wave", previous_name="predecessor_id",
    ).select("record_id", "wave", "predecessor_id")
    alone = new.filter(~_key_present(RESULT_KEY)).select(
        "record_id", F.lit(1).alias("wave"), F.lit(None).cast("bigint").alias("predecessor_id")
    )
    return ranked.unionByName(alone).select(
        "record_id", "wave", "predecessor_id",
        F.when(F.col("wave") == 1, F.lit(config.ST_NEW)).otherwise(F.lit(config.ST_DEFERRED)).alias("status"),
    )


def plan_update_waves(rows: DataFrame) -> DataFrame:
    """One pending update (W or D) released per (study, position, visit, sample_ts).

    Groups with a pending insert or reload (L or S) are held back; otherwise the smallest
    source id (then record id) is released.
    """
    key = ("study", "position", "visit", "sample_ts")
    groups = (
        rows.filter(_key_present(key))
        .groupBy(*key)
        .agg(
            F.bool_or(F.col("status").isin(config.ST_READY, config.ST_RELOAD)).alias("_held"),
            F.min(F.when(F.col("status").isin(config.ST_UPDATE, config.ST_DEFERRED),
                         F.struct("source_id", "record_id"))).alias("_first"),
        )
    )
    return groups.filter(~F.col("_held") & F.col("_first").isNotNull()).select(
        F.col("_first.record_id").alias("record_id"), *key
    )
