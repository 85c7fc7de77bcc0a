"""Roster jobs: who is enrolled where, with which dates, and stored answers per position.

Enrolments grow with the data but stay far smaller than the result feeds. Every join
of results to the roster first reduces the roster to one row per join key, so the
hot patient that holds a large share of all results meets a single roster row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.dims import bounded_broadcast, null_safe_join
from labrador.functions.text import clean_enrolment_patient, clean_feed_patient, is_blank, strip, strip_all_space_and_dashes
from labrador.session import cut_lineage


def current_answers(panels: DataFrame, answers: DataFrame) -> DataFrame:
    """The current non-blank answer per (study, position, panel, question).

    Several current answers are reported as a conflict (value NULL), not resolved.
    """
    live_panels = panels.filter(F.col("end_ts").isNull()).select(
        "document_id", "study", "position", "panel"
    )
    live_answers = answers.filter(
        F.col("end_ts").isNull() & ~is_blank("value")
    ).select("document_id", "question", "value")
    joined = live_answers.join(live_panels, "document_id")
    return (
        joined.groupBy("study", "position", "panel", "question")
        .agg(F.count(F.lit(1)).alias("answers"), F.max("value").alias("_value"))
        .select(
            "study", "position", "panel", "question",
            F.when(F.col("answers") == 1, F.col("_value")).alias("value"),
            "answers",
            (F.col("answers") > 1).alias("conflict"),
        )
    )


def extract_patient_ids(answers: DataFrame, id_ctl: DataFrame) -> DataFrame:
    """Patient id and institution per (study, position) from configured questions.

    ``answers``: answer_id, study, position, panel, question, repeat, value, exception_value and end_ts.
    ``id_ctl`` names, per study, the panel and question holding the patient id, and the
    panel and question holding the institution, or a constant institution. An exception text
    comes before the value, and a blank one counts as none. The institution is the latest answer on
    the same repeat as the id, else the study's constant.
    """
    text = F.coalesce(*(F.when(~is_blank(c), strip(c)) for c in ("exception_value", "value")))
    live = answers.where("end_ts is null").withColumn("_text", text).where("_text is not null")

    def asked(kind: str) -> DataFrame:
        questions = id_ctl.select("study", F.col(f"{kind}_panel").alias("panel"), F.col(f"{kind}_question").alias("question"))
        return live.join(bounded_broadcast(questions), ["study", "panel", "question"])

    occasion = ["study", "position", "repeat"]
    institutions = asked("institution").groupBy(*occasion).agg(F.max_by("_text", "answer_id").alias("_institution"))
    constants = id_ctl.select("study", F.col("institution_constant").alias("_constant"))
    return asked("id").join(institutions, occasion, "left").join(bounded_broadcast(constants), "study", "left").select(
        "study", "position", F.col("_text").alias("patient_id"), F.coalesce("_institution", "_constant").alias("institution")).distinct()


def build_roster(enrolments: DataFrame, institution_pattern: str = config.INSTITUTION_PATTERN) -> DataFrame:
    """The loading roster: one row per (study, position, patient_id, laboratory).

    Ids lose dashes and surrounding space; only eligible institutions are kept; ids with
    letters, dots, slashes or spaces are dropped, and so is, everywhere, any id that
    appears more than once within one position.
    """
    cleaned = enrolments.select(
        "study", "position", "laboratory", "institution",
        strip(F.regexp_replace("patient_id", "-", "")).alias("patient_id"),
    ).filter(F.col("institution").like(institution_pattern))
    valid = cleaned.filter(~F.col("patient_id").rlike(r"[A-Za-z./ ]"))
    ambiguous = (
        valid.groupBy("study", "position", "patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("patient_id")
        .distinct()
    )
    kept = valid.join(bounded_broadcast(ambiguous), "patient_id", "left_anti")
    return kept.groupBy("study", "position", "patient_id", "laboratory").agg(
        F.min("institution").alias("institution")
    )


def repeat_enrolments(enrolments: DataFrame) -> DataFrame:
    """Patients enrolled more than once in one study (ids without dashes and space)."""
    return (
        enrolments.select("study", strip_all_space_and_dashes("patient_id").alias("patient_id"))
        .groupBy("study", "patient_id")
        .agg(F.count(F.lit(1)).alias("enrolments"))
        .filter(F.col("enrolments") > 1)
    )


def enrolment_windows(enrolments: DataFrame) -> DataFrame:
    """Earliest pre-study, enrolment and off-study date per (study, position)."""
    return enrolments.groupBy("study", "position").agg(
        F.min("prestudy_date").alias("prestudy_date"),
        F.min("enrol_date").alias("enrol_date"),
        F.min("offstudy_date").alias("offstudy_date"),
    )


def enrolled_patients(enrolments: DataFrame) -> DataFrame:
    """Distinct normalised patient ids of the roster (column ``patient_id``)."""
    return enrolments.select(clean_enrolment_patient("patient_id").alias("patient_id")).distinct()


def enrolment_positions(enrolments: DataFrame) -> DataFrame:
    """Distinct (patient_id, laboratory, study, position), patient ids normalised."""
    return enrolments.select(
        clean_enrolment_patient("patient_id").alias("patient_id"), "laboratory", "study", "position"
    ).distinct()


def _first_positions(enrolments: DataFrame) -> DataFrame:
    """The smallest (study, position) of each patient and laboratory."""
    return enrolment_positions(enrolments).groupBy(F.col("patient_id").alias("_patient"), F.col("laboratory").alias("_laboratory")).agg(
        F.min(F.struct("study", "position")).alias("_first"))


def with_study(rows: DataFrame, enrolments: DataFrame) -> DataFrame:
    """``rows`` with a missing study or position filled from the roster, if their patient is enrolled for their laboratory."""
    lacks = F.col("study").isNull() | F.col("position").isNull()
    match = lacks & (clean_feed_patient("patient_id") == F.col("_patient")) & (F.col("laboratory") == F.col("_laboratory"))
    out = rows.join(bounded_broadcast(_first_positions(enrolments)), match, "left")
    return out.select(*(F.coalesce(c, f"_first.{c}").alias(c) if c in ("study", "position") else c for c in rows.columns))


def assign_study(ledger: DataFrame, enrolments: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Study and position for ledger rows that lack either, from the roster.

    The smallest (study, position) enrolled for the row's patient and laboratory is
    taken; both stay NULL when the patient is not enrolled there. The columns ``carried``
    come along in a struct ``row``, so that rows need not be joined with what was found.
    """
    todo = ledger.filter(F.col("study").isNull() | F.col("position").isNull())
    match = (clean_feed_patient("patient_id") == F.col("_patient")) & (F.col("laboratory") == F.col("_laboratory"))
    row = [F.struct(*carried).alias("row")] if carried else []
    return todo.select("record_id", "patient_id", "laboratory", *row).join(bounded_broadcast(_first_positions(enrolments)), match, "left").select(
        "record_id", F.col("_first.study").alias("study"), F.col("_first.position").alias("position"), *(["row"] if carried else []))


def fan_out_enrolments(ledger: DataFrame, enrolments: DataFrame, new_rows: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Copies of results of multiply enrolled patients for positions that lack them.

    Every ledger row with a study and position, whatever its status, is offered to each
    other enrolment of the same patient and laboratory, unless that position already has
    a row with the same sample time, test and result (NULL-safe). Columns:
    source_record_id, study, position, status ('N').

    Where an earlier run has offered all rows to the positions ``known`` (see
    ``enrolment_positions``), only what changed since is offered: ``new_rows`` of the ledger to
    all positions, and the others to new positions. The result is that of a full run.
    """
    positions = enrolment_positions(enrolments)
    if known is None:
        offers = _offers(ledger, positions)
    else:
        offers = _offers(new_rows, positions)
        added = cut_lineage(null_safe_join(positions, known, positions.columns, "left_anti"))
        if not added.isEmpty():
            offers = offers.unionByName(_offers(ledger, added)).distinct()
    # Only positions that receive offers can already hold a copy.
    offers = cut_lineage(offers)
    if offers.isEmpty():
        return offers.select("source_record_id", "study", "position", F.lit(config.ST_NEW).alias("status"))
    existing = ledger.join(offers.select("study", "position").distinct(), ["study", "position"], "left_semi")
    copied = ["study", "position", "sample_ts", "test_id", "result"]
    missing = null_safe_join(offers, existing.select(*copied), copied, "left_anti")
    return missing.select("source_record_id", "study", "position", F.lit(config.ST_NEW).alias("status")).distinct()


def _offers(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Each row with a study and position at every other one of ``positions`` that its patient and laboratory have."""
    placed = rows.filter(F.col("study").isNotNull() & F.col("position").isNotNull()).select(
        F.col("record_id").alias("source_record_id"), clean_feed_patient("patient_id").alias("patient_id"), "laboratory",
        F.col("study").alias("_own_study"), F.col("position").alias("_own_position"), "sample_ts", "test_id", "result")
    own = (F.col("study") == F.col("_own_study")) & (F.col("position") == F.col("_own_position"))
    return placed.join(bounded_broadcast(positions), ["patient_id", "laboratory"]).filter(~own).select(
        "source_record_id", "study", "position", "sample_ts", "test_id", "result")
