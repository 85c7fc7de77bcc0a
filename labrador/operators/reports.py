"""Reports over the ledger: run summaries, error digests, counts, work queues, coverage,
patient audit listings, natural position order and the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.times import zoneless
from labrador.functions.dims import bounded_broadcast
from labrador.functions.ranking import ranked_within
from labrador.functions.text import clean_feed_patient, like_any
from labrador.operators.changes import DOCUMENT_KEY
from labrador.operators.design import active_default_rows
from labrador.sources import parts


def run_summary(ledger: DataFrame, start, end) -> DataFrame:
    """Per status, rows changed in [start, end) and how many of them carry a reason."""
    s, e = zoneless(start), zoneless(end)
    rows = ledger.filter((F.col("modified_ts") >= s) & (F.col("modified_ts") < e))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rows_with_reason")
    )


def error_digest(ledger: DataFrame, patterns: list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct (study, test_id, test_name, reason) of rejects whose reason matches a pattern."""
    return (
        ledger.filter((F.col("status") == config.ST_ERROR) & like_any("reason", patterns))
        .select("study", "test_id", "test_name", "reason")
        .distinct()
    )


def write_error_digest(digest: DataFrame, path: str) -> None:
    """Write the digest as one ordered CSV listing (study, then reason)."""
    digest.orderBy(F.col("study").asc_nulls_first(), "reason", "test_id", "test_name").write.mode(
        "overwrite").option("header", True).csv(path)


def status_counts(ledger: DataFrame, by: str = "study") -> DataFrame:
    """Ledger rows per (``by``, status), NULL as its own group."""
    return ledger.groupBy(by, "status").agg(F.count(F.lit(1)).alias("rows"))


def status_levels(ledger: DataFrame) -> DataFrame:
    """Ledger rows by status for each study, patient, sample day and reason, counted in one pass.

    ``level`` says which column a row counts by, ``value`` is its value as text, NULL as its own
    group. The counts of each level add up to all rows.
    """
    levels = {"study": F.col("study"), "patient": clean_feed_patient("patient_id"), "sample day": F.to_date("sample_ts").cast("string"), "reason": F.col("reason")}
    rows = ledger.select("status", *(c.alias(name) for name, c in levels.items()))
    sets = [["status", name] for name in levels]
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets], "status", *levels).agg(
        F.count(F.lit(1)).alias("rows"), *(F.grouping(name).alias(f"no {name}") for name in levels))
    level, value = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in levels:
        here = F.col(f"no {name}") == 0
        level, value = F.when(here, F.lit(name)).otherwise(level), F.when(here, F.col(name)).otherwise(value)
    return grouped.select(level.alias("level"), value.alias("value"), "status", "rows")


def work_queue(ledger: DataFrame, design: DataFrame, status: str = config.ST_REVIEW) -> DataFrame:
    """Rows with ``status`` and the active form of their panel (smallest if several)."""
    forms = active_default_rows(design).groupBy("study", "panel").agg(F.min("form").alias("form"))
    rows = ledger.filter(F.col("status") == status)
    return rows.join(bounded_broadcast(forms), ["study", "panel"], "left").select(
        "record_id", "study", "position", "form"
    )


def panel_coverage(placements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every designed (study, panel, analyte) with its loaded (C or U) results, zero if none."""
    designed = placements.select("study", "panel", "analyte").distinct()
    loaded = (
        ledger.filter(F.col("status").isin(config.ST_INSERTED, config.ST_UPDATED))
        .groupBy("study", "panel", "analyte")
        .agg(F.count(F.lit(1)).alias("results"))
    )
    return designed.join(loaded, ["study", "panel", "analyte"], "left").select(
        "study", "panel", "analyte", F.coalesce("results", F.lit(0)).cast("bigint").alias("results")
    )


def stored_values(panels: DataFrame, answers: DataFrame) -> DataFrame:
    """Current (document key, analyte) -> value pairs of stored panels, with how many
    repeats hold that analyte."""
    live = panels.filter(F.col("end_ts").isNull()).select("document_id", *DOCUMENT_KEY)
    cur = answers.filter(F.col("end_ts").isNull())
    names = cur.filter(F.col("question") == config.Q_ANALYTE).select(
        "document_id", "repeat", F.col("value").alias("_analyte"))
    values = cur.filter(F.col("question") == config.Q_VALUE).select(
        "document_id", "repeat", F.col("value").alias("_value"))
    pairs = names.join(values, ["document_id", "repeat"], "left").join(live, "document_id")
    return pairs.groupBy(*DOCUMENT_KEY, "_analyte").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_value").alias("_value")
    )


def patient_trace(ledger: DataFrame, panels: DataFrame, answers: DataFrame, patient_id: str) -> DataFrame:
    """One patient's ledger rows with status, reason and the value stored for them."""
    rows = ledger.filter(clean_feed_patient("patient_id") == patient_id)
    sv = stored_values(panels, answers)
    cond = [rows[c] == sv[c] for c in DOCUMENT_KEY] + [rows["analyte"] == sv["_analyte"]]
    out = rows.join(sv, cond, "left")
    return out.select(
        rows["record_id"], rows["status"], rows["reason"],
        F.when(F.col("_n") == 1, F.col("_value")).alias("stored_value"),
    )


def order_positions(enrolments: DataFrame) -> DataFrame:
    """Natural order of each study's positions: ``3-1`` sorts as 3.1, letter-led ids after
    all numeric ones (by text), other unparseable ids as 0, ties by text."""
    pos = enrolments.select("study", "position").distinct()
    number = F.expr("try_cast(translate(position, '-', '.') AS DECIMAL(38, 10))")
    letter_led = F.col("position").rlike("^[A-Za-z]")
    key_group = F.when(letter_led, F.lit(1)).otherwise(F.lit(0))
    key_number = F.when(letter_led, F.lit(None)).otherwise(F.coalesce(number, F.lit(0)))
    keyed = pos.withColumn("_order", F.struct(key_group.alias("g"), key_number.alias("n"), "position"))
    # Steps of the order that keep large studies from being numbered in one task.
    step = F.struct(F.col("_order.g"), F.floor(F.col("_order.n") / 1000).alias("n"), F.when(letter_led, F.substring("position", 1, 3)).alias("start"))
    return ranked_within(keyed, ["study"], "_order", step).select("study", "position", "rank")


def visible_studies(studies: DataFrame, users: DataFrame, grants: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    """Studies each user may see: (user_id, study, via).

    ``studies``: study, program. ``users``: user_id, is_super. ``grants``: grantee (a user
    or a group), study_pattern and program_pattern (SQL LIKE, either may be NULL).
    ``memberships``: user_id, group_id. A super user sees every study; other users see
    studies matching a grant held directly or through a group. A name can match a pattern only
    if it starts with the text before the pattern's first wildcard, so the two are joined on
    the starts of names.
    """
    direct = grants.select(F.col("grantee").alias("user_id"), "study_pattern", "program_pattern",
                           F.lit("DIRECT").alias("via"))
    grouped = memberships.join(grants, F.col("group_id") == F.col("grantee")).select(
        "user_id", "study_pattern", "program_pattern", F.lit("GROUP").alias("via"))
    supers = users.filter(F.coalesce(F.col("is_super"), F.lit(False))).select(
        "user_id", F.lit("%").alias("study_pattern"), F.lit(None).cast("string").alias("program_pattern"),
        F.lit("SUPER").alias("via"))
    held = direct.unionByName(grouped).unionByName(supers)

    def patterns(kind: str) -> DataFrame:
        pattern = F.col(f"{kind}_pattern")
        return held.where(pattern.isNotNull()).select("user_id", "via", F.lit(kind).alias("kind"), pattern.alias("pattern"),
                                                      F.regexp_extract(pattern, r"^[^%_\\]*", 0).alias("start"))

    def names(kind: str) -> DataFrame:
        starts = F.transform(F.sequence(F.lit(0), F.length(kind)), lambda n: F.substring(kind, F.lit(1), n))
        return studies.where(F.col(kind).isNotNull()).select("study", F.lit(kind).alias("kind"), F.col(kind).alias("name"), F.explode(starts).alias("start"))

    seen = (patterns("study").unionByName(patterns("program"))
            .join(names("study").unionByName(names("program")).distinct(), ["kind", "start"])
            .where(F.expr("name LIKE pattern")))
    return seen.groupBy("user_id", "study").agg(F.min("via").alias("via"))


#: Reasons of rejected results that the run log counts on their own, as LIKE patterns.
ERROR_CATEGORIES = {
    "OTHER_LABS": '% does not load "Other Labs".',
    "UNMAPPED": "Lab Test is unmapped",
    "INVALID_RESULT": "Lab Result is invalid",
    "STUDY_CLOSED": "Study is no longer loading labs.%",
    "NO_EVENT": "Update Record missing its Event and Subevent",
    "NO_LABORATORY": 'Laboratory "CDW" not defined for study.',
    "AFTER_STUDY": "% days after Off Study Date",
    "NO_PRESTUDY": "PreStudy Lab Date is NULL.",
    "BEFORE_STUDY": "Lab Sample Date is less than PreStudy Lab Date + Offset",
    "DOUBLE_MAPPED": "%double-mapped%",
    "SLOTS_FULL": "SubEvent Has Reached 95+.  Lab Not Loaded.",
}


def daily_run_log(ledger: DataFrame) -> DataFrame:
    """For each day with ledger changes, rows by status and rejected rows by category; 0 if none."""
    counted = {s: F.col("status") == s for s in "CURAXDWE"}
    counted |= {name: (F.col("status") == "E") & F.col("reason").like(p) for name, p in ERROR_CATEGORIES.items()}
    days = ledger.groupBy(F.to_date("modified_ts").alias("run_date")).agg(*(F.count_if(c).alias(m) for m, c in counted.items()))
    return days.unpivot("run_date", list(counted), "measure", "rows")


def _enter(days: DataFrame, path: str) -> DataFrame:
    month = parts.month_part("run_date")
    parts.write_parts(days.limit(0), path, month)  # a log that is new is empty
    return parts.replace_rows(days, path, days, ["run_date", "measure"], month)


def enter_days(ledger: DataFrame, path: str) -> DataFrame:
    """Enter the days of ``ledger`` into the run log at ``path`` and return the log.

    ``ledger`` has all rows changed on these days. A day that is entered again replaces its
    entry, and months without any of these days are neither read nor written.
    """
    return _enter(daily_run_log(ledger), path)


def archive_days(log: DataFrame, archive: str, before) -> tuple[DataFrame, DataFrame]:
    """Move the days before ``before`` from a run log to the one at ``archive``: (days kept, days archived so far)."""
    old = F.col("run_date") < (before if isinstance(before, Column) else F.lit(before).cast("date"))
    return log.where(~old), _enter(log.where(old), archive)
