"""Ingest from the warehouse feed, the observation feed and site-keyed batches.

Each feed decides what is new by comparing with what the ledger already holds: the
warehouse feed by per-patient insert-time watermarks plus a late-data sweep on result
ids, the observation feed by observation id. The roster side of every join is first
reduced to distinct patient ids (bounded broadcast, else a shuffle join that adaptive
execution can split), so a patient holding a large share of the feed is never sent
to one task together with a copy of the roster.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException, PySparkException

from labrador import config
from labrador.functions.dims import bounded_broadcast
from labrador.functions.text import blank_to_null, clean_enrolment_patient, clean_feed_patient, strip, trimmed_or_null
from labrador.functions.times import combine_date_minutes, parse_dd_mon_rr, parse_hhmm, parse_iso_seconds, to_minute, zoneless

LEDGER_FEED_COLUMNS = (
    "source_id", "patient_id", "sample_ts", "laboratory", "test_id", "test_code", "test_name",
    "result", "unit", "normal_range", "received_ts", "status",
)


def enrolled(enrolments: DataFrame, institution_pattern: str | None = None) -> DataFrame:
    """Distinct normalised patient ids of the roster, optionally of matching institutions."""
    e = enrolments
    if institution_pattern is not None:
        e = e.filter(F.col("institution").like(institution_pattern))
    return e.select(clean_enrolment_patient("patient_id").alias("patient_id")).distinct()


def patient_watermarks(results: DataFrame, enrolments: DataFrame,
                       institution_pattern: str = config.INSTITUTION_PATTERN) -> DataFrame:
    """Latest insert time per patient with feed lines, plus eligible enrolled patients with
    none, marked new (watermark NULL)."""
    seen = results.groupBy(clean_feed_patient("patient_id").alias("patient_id")).agg(
        F.max("inserted_ts").alias("watermark")
    )
    fresh = enrolled(enrolments, institution_pattern).join(seen, "patient_id", "left_anti")
    return seen.withColumn("is_new", F.lit(False)).unionByName(
        fresh.select("patient_id", F.lit(None).cast("timestamp_ntz").alias("watermark"), F.lit(True).alias("is_new"))
    )


def take_new_results(results: DataFrame, enrolments: DataFrame, cutoff,
                     institution_pattern: str = config.INSTITUTION_PATTERN) -> DataFrame:
    """Feed lines inserted strictly after their patient's watermark as of ``cutoff``.

    Patients without lines up to the cutoff take everything if they are enrolled at an
    eligible institution; other patients are skipped. Repeated lines count once.
    """
    cut = zoneless(cutoff)
    lines = results.select(
        "result_id", "inserted_ts", "text_result", clean_feed_patient("patient_id").alias("patient_id")
    )
    marks = (
        lines.filter(F.col("inserted_ts") <= cut)
        .groupBy("patient_id")
        .agg(F.max("inserted_ts").alias("_mark"))
    )
    fresh = enrolled(enrolments, institution_pattern).join(marks, "patient_id", "left_anti").withColumn(
        "_fresh", F.lit(True)
    )
    out = lines.join(marks, "patient_id", "left").join(bounded_broadcast(fresh), "patient_id", "left")
    taken = (F.col("_mark").isNotNull() & (F.col("inserted_ts") > F.col("_mark"))) | (
        F.col("_mark").isNull() & F.col("_fresh").isNotNull()
    )
    return out.filter(taken).select("result_id", "inserted_ts", "text_result", "patient_id").distinct()


def recover_missed(results: DataFrame, ledger: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Lines of enrolled patients whose result id never reached the ledger, whatever their
    time: one row per result id with its patient and first insert time."""
    lines = results.select("result_id", "inserted_ts", clean_feed_patient("patient_id").alias("patient_id"))
    known = ledger.select(F.col("source_id").alias("result_id")).distinct()
    return (
        lines.join(bounded_broadcast(enrolled(enrolments)), "patient_id", "left_semi")
        .join(known, "result_id", "left_anti")
        .groupBy("result_id")
        .agg(F.min("patient_id").alias("patient_id"), F.min("inserted_ts").alias("first_inserted_ts"))
    )


def backfill(results: DataFrame, ledger: DataFrame, patients: DataFrame) -> DataFrame:
    """Historical lines of chosen ``patients`` (normalised ids) less known result ids."""
    lines = results.select(
        "result_id", "inserted_ts", "text_result", clean_feed_patient("patient_id").alias("patient_id")
    )
    known = ledger.select(F.col("source_id").alias("result_id")).distinct()
    return (
        lines.join(bounded_broadcast(patients.select("patient_id").distinct()), "patient_id", "left_semi")
        .join(known, "result_id", "left_anti")
        .distinct()
        .select("result_id", "inserted_ts", "text_result", "patient_id")
    )


def adapt_warehouse(results: DataFrame) -> DataFrame:
    """Feed lines in the ledger layout, one row per line, as new results."""
    return results.select(
        F.col("result_id").alias("source_id"),
        clean_feed_patient("patient_id").alias("patient_id"),
        to_minute("collected_ts").alias("sample_ts"),
        F.lit(config.WAREHOUSE_LAB).alias("laboratory"),
        F.col("test_id").cast("string").alias("test_id"),
        "test_code", "test_name",
        trimmed_or_null("text_result").alias("result"),
        trimmed_or_null("test_unit").alias("unit"),
        trimmed_or_null("range").alias("normal_range"),
        F.col("inserted_ts").alias("received_ts"),
        F.lit(config.ST_NEW).alias("status"),
    )


def advance_feed_watermark(results: DataFrame, previous) -> DataFrame:
    """The global feed mark moved to the newest insert time after ``previous``."""
    prev = zoneless(previous)
    newer = results.filter(F.col("inserted_ts") > prev)
    return newer.agg(
        F.coalesce(F.max("inserted_ts"), prev).alias("mark"),
        F.count(F.lit(1)).alias("new_lines"),
    )


def take_warehouse_results(results: DataFrame, ledger: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Feed lines of enrolled patients not yet in the ledger, in the ledger layout.

    A line is new when no warehouse ledger row has its result id and the same trimmed
    result (NULL-safe): new ids, late lines and corrections with a changed value enter,
    repeats of the same result once, whatever else differs in them. Columns: the ledger feed columns plus ``inserted_ts``.
    """
    # A taken result is never empty, so empty text can stand for NULL: the result is then a plain key, and lines are shuffled
    # once for both steps below. Each value crosses that shuffle in one column only; its copies are made afterwards.
    version = F.coalesce("result", F.lit(""))
    have = ledger.filter((F.col("laboratory") == config.WAREHOUSE_LAB) & (F.col("result").isNull() | (F.col("result") != ""))).select(
        F.col("source_id").alias("_h_id"), version.alias("_h_version")
    ).distinct()
    taken = (
        adapt_warehouse(results).withColumn("_version", version)
        .join(bounded_broadcast(enrolled(enrolments)), "patient_id", "left_semi")
        .join(have, (F.col("source_id") == F.col("_h_id")) & (F.col("_version") == F.col("_h_version")), "left_anti")
    )
    rest = [c for c in LEDGER_FEED_COLUMNS if c not in ("source_id", "result")]
    return taken.groupBy("source_id", "_version", F.col("received_ts").alias("inserted_ts")).agg(F.min(F.struct(*rest)).alias("_line")).select(
        "source_id", "inserted_ts", blank_to_null("_version").alias("result"), "_line.*")


def first_observations(observations: DataFrame) -> DataFrame:
    """One row per observation id: the earliest extract, ties by smallest event id."""
    return (
        observations.groupBy("observation_id")
        .agg(F.min(F.struct("extract_date", "event_id", *[c for c in observations.columns
                                                         if c not in ("observation_id", "extract_date", "event_id")]))
             .alias("_o"))
        .select("observation_id", "_o.*")
    )


def take_new_observations(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Observations whose id the ledger has not seen, once each."""
    seen = ledger.filter(F.col("laboratory") == config.OBSERVATION_LAB).select(
        F.col("source_id").alias("observation_id")
    ).distinct()
    return first_observations(observations.join(seen, "observation_id", "left_anti"))


def adapt_observations(observations: DataFrame) -> DataFrame:
    """Observations in the ledger layout; blocked test codes are rejected on entry."""
    blocked = F.upper(strip("test_code")).isin(*config.BLOCKED_TESTS)
    return observations.select(
        F.col("observation_id").alias("source_id"),
        "patient_id",
        parse_iso_seconds("date_text").alias("sample_ts"),
        F.lit(config.OBSERVATION_LAB).alias("laboratory"),
        "test_id", "test_code", "test_name",
        F.substring("result", 1, config.MAX_OBSERVATION_RESULT_LENGTH).alias("result"),
        "unit",
        F.col("range").alias("normal_range"),
        F.when(blocked, F.lit(config.ST_ERROR)).otherwise(F.lit(config.ST_NEW)).alias("status"),
        F.when(blocked, F.lit(config.REASON_BLOCKED_CODE)).alias("reason"),
    )


def ingest_observations(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each unseen observation once, in the ledger layout."""
    return adapt_observations(take_new_observations(observations, ledger))


# --- site-keyed batches -------------------------------------------------------------


def parse_manual_times(hold: DataFrame) -> DataFrame:
    """One sample time per hold row from ``DD-MON-RR`` date and ``HMM``/``HHMM`` time text;
    ``bad`` marks rows that cannot be parsed."""
    ts = combine_date_minutes(parse_dd_mon_rr("date_raw"), parse_hhmm("time_raw"))
    return hold.select("record_id", ts.alias("sample_ts"), ts.isNull().alias("bad"))


def study_names(intake: DataFrame) -> DataFrame:
    """Every accepted study name or inbound alias with the study it stands for."""
    own = intake.select(F.col("study").alias("_name"), "study", F.lit(1).alias("_priority"))
    alias = intake.filter(F.col("inbound_study").isNotNull()).select(
        F.col("inbound_study").alias("_name"), "study", F.lit(2).alias("_priority")
    )
    return own.unionByName(alias).groupBy("_name").agg(
        F.min_by("study", F.struct("_priority", "study")).alias("resolved_study")
    )


def resolve_batch_study(hold: DataFrame, intake: DataFrame) -> DataFrame:
    """Hold rows with the real study behind their study or alias; others are rejected."""
    names = study_names(intake)
    out = hold.join(names, strip("study") == F.col("_name"), "left").drop("_name")
    return out.withColumn("rejected", F.col("resolved_study").isNull())


_ASSIGN = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*=\s*(.+?)\s*$", re.S)


def parse_transform(text: str | None) -> list[tuple[str, str]]:
    """``column = expression`` assignments, one per ``;``-separated part; empty for none."""
    if text is None or not text.strip():
        return []
    out = []
    for part in text.split(";"):
        if not part.strip():
            continue
        m = _ASSIGN.match(part)
        if not m:
            raise ValueError(f"not an assignment: {part!r}")
        out.append((m.group(1), m.group(2)))
    return out


def transform_problems(intake_rows: list, layout: DataFrame, phase: str) -> dict[str, str]:
    """Studies whose enabled transform for ``phase`` ('hold' or 'stage') cannot run on
    ``layout``, with the error. The intake controls are a small fixed table."""
    bad = {}
    for r in intake_rows:
        if not r[f"run_{phase}_transform"]:
            continue
        try:
            for target, expr in parse_transform(r[f"{phase}_transform"]):
                if target not in layout.columns:
                    raise ValueError(f"unknown column {target}")
                layout.select(F.expr(expr)).schema
        except (ValueError, AnalysisException) as err:
            bad[r["study"]] = str(err).splitlines()[0] if str(err) else type(err).__name__
    return bad


def fails_on_values(rows: DataFrame) -> bool:
    """Whether computing ``rows`` fails on a value in them, such as text that is no number."""
    try:
        rows.write.format("noop").mode("overwrite").save()
    except PySparkException as err:
        # Only SQL states of class 22 are about data; a lost cluster is no fault of a transform.
        if (err.getSqlState() or "").startswith("22"):
            return True
        raise
    return False


def apply_study_transforms(rows: DataFrame, intake: DataFrame, phase: str,
                           study_col: str = "resolved_study") -> DataFrame:
    """Apply each study's enabled ``phase`` transform to its rows.

    Adds ``transform_failed``: true for every row of a study whose transform names a
    missing column, does not compile or fails on one of its rows' values; those rows keep
    their values. An empty transform does nothing.

    All transforms are tried on the rows in one pass; only if that fails, study by study.
    """
    ctl = intake.collect()
    bad = set(transform_problems(ctl, rows, phase))
    active = {r["study"]: parse_transform(r[f"{phase}_transform"]) for r in ctl if r[f"run_{phase}_transform"] and r["study"] not in bad}
    active = {study: steps for study, steps in active.items() if steps}

    def changed(studies) -> DataFrame:
        out = rows
        for study in studies:
            for target, expr in active[study]:
                out = out.withColumn(target, F.when(F.col(study_col) == study, F.expr(expr).cast(
                    rows.schema[target].dataType)).otherwise(F.col(target)))
        return out

    def fails(studies) -> bool:
        targets = {target for study in studies for target, _ in active[study]}
        return bool(targets) and fails_on_values(changed(studies).where(F.col(study_col).isin(*studies)).select(*targets))

    if fails(active):
        bad |= {study for study in active if fails([study])}
    failed = F.col(study_col).isin(*bad) if bad else F.lit(False)
    return changed([study for study in active if study not in bad]).withColumn("transform_failed", F.coalesce(failed, F.lit(False)))


def intake_batches(hold: DataFrame, intake: DataFrame) -> DataFrame:
    """Hold rows moved as far as their study's intake switches allow.

    stage: REJECTED (unresolved study or a broken enabled transform), HOLD, STAGE or
    LEDGER; ``source_id`` is ``ML-B<batch>S<record>`` for rows that reach the ledger.
    Transform results are carried in the row values.
    """
    resolved = resolve_batch_study(hold, intake)
    held = apply_study_transforms(resolved, intake, "hold").withColumnRenamed("transform_failed", "_hold_failed")
    staged = apply_study_transforms(held, intake, "stage").withColumnRenamed("transform_failed", "_stage_failed")
    sw = intake.select(F.col("study").alias("resolved_study"), "accept_hold", "accept_stage", "load_ledger")
    out = staged.join(sw, "resolved_study", "left")
    stage = (
        F.when(F.col("rejected") | F.col("_hold_failed") | F.col("_stage_failed"), F.lit("REJECTED"))
        .when(~(F.col("accept_hold") & F.col("accept_stage")), F.lit("HOLD"))
        .when(~F.col("load_ledger"), F.lit("STAGE"))
        .otherwise(F.lit("LEDGER"))
    )
    out = out.withColumn("stage", stage)
    source = F.when(F.col("stage") == "LEDGER", F.concat(F.lit("ML-B"), F.col("batch_id").cast("string"),
                                                           F.lit("S"), F.col("record_id").cast("string")))
    return out.withColumn("source_id", source).drop("accept_hold", "accept_stage", "load_ledger", "_hold_failed",
                                                   "_stage_failed")


def batch_status(outcome: DataFrame) -> DataFrame:
    """Per site batch, its study and how many of its rows went how far."""
    return outcome.groupBy("batch_id").agg(
        F.min("resolved_study").alias("study"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stage") == "LEDGER").alias("to_ledger"), F.count_if(F.col("stage") == "REJECTED").alias("rejected"))


def feed_counts(results: DataFrame, taken: DataFrame) -> DataFrame:
    """One row on a delivery of the warehouse feed: lines read, taken and skipped, and the
    newest insert time, from which the next delivery goes on."""
    read = results.agg(F.count(F.lit(1)).alias("lines_read"), F.max("inserted_ts").alias("feed_mark"))
    new = taken.where(F.col("laboratory") == config.WAREHOUSE_LAB).agg(F.count(F.lit(1)).alias("lines_taken"))
    return read.join(new).select("lines_read", "lines_taken", (F.col("lines_read") - F.col("lines_taken")).alias("lines_skipped"), "feed_mark")


def manual_ledger_rows(batches: DataFrame) -> DataFrame:
    """Ledger rows of hold rows that reached the ledger stage; the test name seeds the analyte."""
    rows = batches.filter(F.col("stage") == "LEDGER")
    times = parse_manual_times(rows).select("record_id", "sample_ts")
    return rows.join(times, "record_id").select(
        "source_id", clean_feed_patient("patient_id").alias("patient_id"), "sample_ts",
        F.coalesce(F.upper(strip("laboratory")), F.lit("PARTNER")).alias("laboratory"),
        F.col("test_name").alias("test_id"), F.lit(None).cast("string").alias("test_code"), "test_name",
        trimmed_or_null("result").alias("result"), trimmed_or_null("unit").alias("unit"),
        trimmed_or_null("range").alias("normal_range"),
        F.col("resolved_study").alias("study"), trimmed_or_null("position").alias("position"),
        F.col("test_name").alias("analyte"), trimmed_or_null("visit").alias("visit"),
        trimmed_or_null("qualifying_value").alias("qualifying_value"),
        F.lit(config.ST_NEW).alias("status"),
    )


def adapt_site_rows(rows: DataFrame, laboratory: str | None = None, study: str | None = None) -> DataFrame:
    """Partner-site rows in the ledger layout: date and time joined, dashes stripped from
    ids, and a constant laboratory or study where the site file has none."""
    ts = combine_date_minutes(parse_dd_mon_rr("date_raw"), parse_hhmm("time_raw"))
    lab: Column = F.coalesce(strip("laboratory"), F.lit(laboratory)) if laboratory else strip("laboratory")
    st: Column = F.coalesce(strip("study"), F.lit(study)) if study else strip("study")
    return rows.select(
        "record_id",
        F.regexp_replace(strip("patient_id"), "-", "").alias("patient_id"),
        F.regexp_replace(strip("position"), "-", "").alias("position"),
        st.alias("study"), lab.alias("laboratory"),
        ts.alias("sample_ts"), "test_name",
        trimmed_or_null("result").alias("result"), trimmed_or_null("unit").alias("unit"),
        F.coalesce(trimmed_or_null("range"),
                   F.when(F.col("range_low").isNotNull() | F.col("range_high").isNotNull(),
                          F.concat_ws("-", strip("range_low"), strip("range_high")))).alias("normal_range"),
        trimmed_or_null("visit").alias("visit"),
        trimmed_or_null("qualifying_value").alias("qualifying_value"),
    )


def normalize_feed_times(rows: DataFrame, column: str, fmt: str, target: str = "sample_ts") -> tuple[DataFrame, DataFrame]:
    """(rows with ``target`` parsed from ``column`` in format ``fmt``, rows whose text does
    not parse). Rows with NULL text stay in the first set with ``target`` NULL."""
    from labrador.functions.times import parse_feed_time

    parsed = rows.withColumn(target, parse_feed_time(column, fmt))
    bad = F.col(column).isNotNull() & F.col(target).isNull()
    return parsed.filter(~bad), parsed.filter(bad)
