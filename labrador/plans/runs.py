"""Composed runs: the daily load and its parts.

``run_pipeline`` runs roster -> ingest -> enrolment -> validation -> duplicates and routing
-> placement -> load cells -> merge -> verification. Every stage is a DataFrame
transformation; plans are cut with reliable checkpoints, so that planning stays fast and a
lost executor recomputes from written data. The ledger is split once: open rows pass
through the stages, settled rows are only compared with them. Ledger, panels and answers lie in
partitions, by month and by ranges of documents, and a run writes only those that it changes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.dims import bounded_broadcast, null_safe_join
from labrador.functions.ranking import numbered
from labrador.functions.times import zoneless
from labrador.operators import cells, changes, deliveries, design, ingest, mapping, reports, reprocess, roster, slots, validate
from labrador.session import cut_lineage
from labrador.sources import extracts, parts, site_files
from labrador.sources.tables import Tables

LEDGER_COLUMNS = (
    "record_id", "source_id", "patient_id", "sample_ts", "laboratory", "test_id", "test_code", "test_name",
    "result", "unit", "normal_range", "study", "position", "analyte", "panel", "subset", "visit",
    "qualifying_value", "status", "reason", "created_ts", "modified_ts",
)
OUTCOME_COLUMNS = ("record_id", "status", "reason", "analyte", "panel", "subset", "visit", "unit")


def _dims(t: Tables) -> validate.Dimensions:
    return validate.Dimensions.build(t.enrolments, t.study_controls, t.test_map, t.unit_map, t.form_design)


def apply_outcomes(rows: DataFrame, outcomes: DataFrame, run_ts=None) -> DataFrame:
    """``rows`` with the columns present in ``outcomes`` replaced for its record ids. With
    ``run_ts``, rows whose values change get it as their modified time."""
    cols = [c for c in outcomes.columns if c != "record_id"]
    o = outcomes.select("record_id", *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_o_hit"))
    out = rows.join(o, "record_id", "left")
    # One projection for all replaced columns keeps the plan shallow.
    replaced = {c: F.when(F.col("_o_hit"), F.col(f"_o_{c}")).otherwise(F.col(c)) for c in cols}
    if run_ts is not None:
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in cols))
        replaced["modified_ts"] = F.when(F.col("_o_hit") & ~same, zoneless(run_ts)).otherwise(F.col("modified_ts"))
    return out.select(*[replaced.get(c, F.col(c)).alias(c) for c in rows.columns])


def validate_ledger(ledger: DataFrame, dims: validate.Dimensions) -> DataFrame:
    """Every new row with its status (N or E), first reason and mapped placement."""
    checked = validate.validate(validate.new_rows(ledger), dims)
    return checked.select(*OUTCOME_COLUMNS)


def validated(rows: DataFrame, dims: validate.Dimensions, run_ts=None) -> DataFrame:
    """``rows`` with the outcome of ``validate_ledger`` in the new ones. Validation keeps each row whole, so none is joined."""
    before = F.struct(*OUTCOME_COLUMNS[1:])
    checked = validate.validate(validate.new_rows(rows).withColumn("_before", before), dims)
    if run_ts is not None:
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in OUTCOME_COLUMNS[1:]))
        checked = checked.withColumn("modified_ts", F.when(~same, zoneless(run_ts)).otherwise(F.col("modified_ts")))
    return checked.select(*rows.columns).unionByName(rows.where(F.col("status") != config.ST_NEW))


def enrolled(rows: DataFrame, people: DataFrame, run_ts) -> DataFrame:
    """``rows`` with the study and position that ``roster.assign_study`` finds for new ones without."""
    lacking = (F.col("status") == config.ST_NEW) & (F.col("study").isNull() | F.col("position").isNull())
    found = roster.assign_study(rows.where(lacking), people, rows.columns)
    new = {"study": F.col("study"), "position": F.col("position"), "modified_ts": zoneless(run_ts)}
    found = found.select(*(F.when(F.col("study").isNotNull(), new[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.{c}") for c in rows.columns))
    return rows.where(~lacking).unionByName(found)


def process_and_route(todo: DataFrame, settled: DataFrame, dims: validate.Dimensions, panels: DataFrame,
                      run_ts=None, route: bool = True) -> DataFrame:
    """Validate new rows, mark duplicates, then route and classify the survivors.

    ``todo`` holds the rows to process (status N, D or R) and comes back whole, with the
    statuses E, X (the reason names the matched record), A, R, L, W, S or D. ``settled``
    holds all other ledger rows; they are only compared with. Rows that validation rejects,
    often the most, take no part in the later steps and are not shuffled for them.
    """
    checked = cut_lineage(validated(todo, dims, run_ts))
    rejected, checked = (checked.where(c) for c in (F.col("status") == config.ST_ERROR, F.col("status") != config.ST_ERROR))
    repeats = changes.mark_loaded_duplicates(settled, checked).withColumnRenamed("match_id", "_of")
    fresh = checked.join(repeats, "record_id", "left_anti")
    repeats = repeats.unionByName(changes.mark_batch_duplicates(fresh).withColumnRenamed("survivor_id", "_of"))
    deduped = apply_outcomes(checked, repeats.select(
        "record_id", "status", F.concat(F.lit("Duplicate of record "), F.col("_of").cast("string")).alias("reason")), run_ts)
    if not route:
        return deduped.unionByName(rejected)
    # None of the rows to process is archived or ready yet, so only settled ones can be the earlier match.
    routed = changes.route_for_review(settled, dims.controls, deduped)
    routed = routed.withColumn("reason", F.when(F.col("status") == config.ST_ERROR, F.lit("No review setting for study")))
    after = cut_lineage(apply_outcomes(deduped, routed, run_ts))
    return apply_outcomes(after, changes.classify_changes(after, panels), run_ts).unionByName(rejected)


def readiness(ledger: DataFrame, enrolments: DataFrame, dims: validate.Dimensions) -> DataFrame:
    """Per study, new results ready to load and rejections per reason.

    The short chain used for daily monitoring: fill missing studies from the roster,
    check the study is open, lengths, required values and the date window, map the
    analyte, check it is mapped, and set aside repeats within the batch. Columns:
    study, outcome (READY, REJECTED or DUPLICATE), reason, results.
    """
    rows = roster.with_study(validate.new_rows(ledger), enrolments)
    r = validate.with_controls(rows, dims.controls)
    r = validate.rule_study_open(r, dims)
    r = validate.rule_clean_and_bound(r)
    r = validate.rule_required(r)
    r = validate.rule_date_window(r, dims)
    r = mapping.mapped_analyte(r, dims.maps).withColumn("analyte", F.col("mapped_analyte")).drop("mapped_analyte")
    # Only the "unmapped" half of the mapping check applies before placement.
    r = validate.rule_mapped(r.withColumn("_no_panel", F.lit(None).cast("string")), dims,
                             panel="_no_panel").drop("_no_panel")
    order = ("_r_open", "_r_bound", "_r_required", "_r_window", "_r_mapped")
    r = r.withColumn("reason", F.coalesce(*[F.col(c) for c in order]))
    passed = r.filter(F.col("reason").isNull())
    dups = changes.mark_batch_duplicates(passed).select("record_id", F.lit(True).alias("_dup"))
    out = r.join(dups, "record_id", "left").select(
        "study",
        F.when(F.col("reason").isNotNull(), F.lit("REJECTED"))
        .when(F.col("_dup").isNotNull(), F.lit("DUPLICATE"))
        .otherwise(F.lit("READY")).alias("outcome"),
        "reason",
    )
    return out.groupBy("study", "outcome", "reason").agg(F.count(F.lit(1)).alias("results"))


def place(routed: DataFrame, dims: validate.Dimensions, panels: DataFrame, answers: DataFrame,
          checkpoint: bool = True) -> DataFrame:
    """Visits, slots, documents and repeats for rows to load (L, S, W, D).

    Returns those rows with visit, slot, document_id and repeat set; rows that cannot
    be placed come back with status E and a reason. The rows to place feed every
    branch (inserts, fixed visits, updates, repeats), so they are materialised once.
    """
    if checkpoint:
        routed = cut_lineage(routed)
    ready = routed.filter((F.col("status") == config.ST_READY) & F.col("panel").isNotNull()
                          & F.col("subset").isNotNull())
    ready = validate.with_controls(ready, dims.controls)
    finding = validate.drop_controls(ready.filter(F.coalesce(F.col("ctl_find_visit"), F.lit(True))))
    fixed = validate.drop_controls(ready.filter(~F.coalesce(F.col("ctl_find_visit"), F.lit(True))))
    inserts = slots.allocate_visits(finding, panels, dims.placements).unionByName(
        slots.check_fixed_visits(fixed, panels, dims.placements))
    changes_ = slots.resolve_document_slot(routed, panels).withColumn(
        "status", F.when(F.col("reason").isNotNull(), F.lit(config.ST_ERROR)))
    live = panels.filter(F.col("end_ts").isNull()).select(*changes.DOCUMENT_KEY, "document_id")
    base = routed.drop("visit").filter(
        F.col("status").isin(config.ST_READY, config.ST_RELOAD, config.ST_UPDATE, config.ST_DEFERRED))
    ins = base.filter(F.col("status") == config.ST_READY).drop("reason").join(
        inserts.withColumnRenamed("status", "_st"), "record_id").withColumn(
        "status", F.col("_st")).drop("_st").withColumn("document_id", F.lit(None).cast("bigint"))
    upd = base.filter(F.col("status") != config.ST_READY).drop("reason").join(
        changes_.withColumnRenamed("status", "_st"), "record_id").withColumn(
        "status", F.coalesce(F.col("_st"), F.col("status"))).drop("_st").join(
        live, list(changes.DOCUMENT_KEY), "left")
    placed = ins.unionByName(upd.select(*ins.columns))
    if checkpoint:
        placed = cut_lineage(placed)
    ok = placed.filter(F.col("status") != config.ST_ERROR)
    ins_rep = slots.assign_insert_repeats(ok.filter(F.col("status").isin(config.ST_READY, config.ST_RELOAD)),
                                          dims.placements, panels, answers).select("record_id", "repeat")
    upd_rep = slots.assign_update_repeats(ok.filter(F.col("status").isin(config.ST_UPDATE, config.ST_DEFERRED)),
                                          dims.placements, panels, answers).select(
        "record_id", "repeat", F.col("reason").alias("_rep_reason"))
    reps = ins_rep.withColumn("_rep_reason", F.lit(None).cast("string")).unionByName(upd_rep)
    out = placed.join(reps, "record_id", "left")
    out = out.withColumn("status", F.when(F.col("_rep_reason").isNotNull(), F.lit(config.ST_ERROR))
                          .otherwise(F.col("status"))).withColumn(
        "reason", F.coalesce("reason", "_rep_reason")).drop("_rep_reason")
    return cut_lineage(out) if checkpoint else out


def load_cells(placed: DataFrame, design_rows: DataFrame, placements: DataFrame) -> DataFrame:
    """Cells of placed rows plus name-only cells for empty default repeats."""
    ok = placed.filter(F.col("status") != config.ST_ERROR)
    c = cells.to_load_cells(ok, design_rows)
    return c.unionByName(cells.pad_missing_repeats(c, placements))


def placed_versions(rows: DataFrame, dims: validate.Dimensions, panels: DataFrame, answers: DataFrame) -> DataFrame:
    """``place`` for rows that may hold several versions of one result.

    The first version of a result takes its place on the form; the later ones correct it
    there. So a chain of corrections of any length loads in one pass.
    """
    key = [*changes.DOCUMENT_KEY, "analyte"]
    first = rows.groupBy(*key).agg(F.min(F.struct(F.col("status") == config.ST_DEFERRED, "record_id"))["record_id"].alias("first_id"))
    # A row without one of the key's values matches nothing, so it is its own first version.
    rows = cut_lineage(rows.join(first, key, "left").withColumn("first_id", F.coalesce("first_id", "record_id")))
    placed = place(rows.where("record_id = first_id").drop("first_id"), dims, panels, answers)
    at = placed.select(F.col("record_id").alias("first_id"), "visit", "slot", "document_id", "repeat", "reason",
                       (F.col("status") == config.ST_ERROR).alias("_failed"))
    later = rows.where("record_id != first_id").drop("visit", "reason").join(at, "first_id").withColumn(
        "status", F.when(F.col("_failed"), F.lit(config.ST_ERROR)).otherwise(F.lit(config.ST_UPDATE)))
    return placed.unionByName(later.select(*placed.columns))


def number_new_rows(existing: DataFrame, new: DataFrame, order: list[str], run_ts) -> DataFrame:
    """``new`` with record ids after the highest existing one, in ``order``, and with the
    run time as created and modified time."""
    top = existing.agg(F.max("record_id")).first()[0] or 0
    return numbered(new, order, "record_id", top).withColumns({"created_ts": zoneless(run_ts), "modified_ts": zoneless(run_ts)})


def _as_ledger(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*(F.col(c) if c in df.columns else F.lit(None).alias(c) for c in (*LEDGER_COLUMNS, *extra)))


# Stages each run mode performs: ingest new feed rows, enrol (re-queue, assign studies,
# fan out), validate (with duplicates), route, and load (place, cells, merge, verify).
MODES = {
    "FULL": ("ingest", "enrol", "validate", "route", "load"),
    "GET_PROC": ("ingest", "enrol", "validate"),
    "GET_PROC_MARK": ("ingest", "enrol", "validate", "route"),
    "WAITING": ("enrol", "validate", "route", "load"),
    "WAIT_PROC": ("enrol", "validate"),
    "WAIT_PROC_MARK": ("enrol", "validate", "route"),
    "BATCH": ("load",),
    "WAIT_PROC_MARK_LOAD": ("validate", "route", "load"),
}


OPEN = (config.ST_NEW, config.ST_DEFERRED, config.ST_REVIEW)
WAITING = (config.ST_READY, config.ST_RELOAD, config.ST_UPDATE, config.ST_DEFERRED)


def in_store(t: Tables, target: str) -> Tables:
    """``t`` with the tables that runs change in partitions under ``target``, unless an earlier run has put them in a store."""
    if t.store:
        return t
    t = t.replaced(lab_ledger=parts.write_parts(t.lab_ledger.select(*LEDGER_COLUMNS), f"{target}/lab_ledger", parts.month_part("created_ts")),
                   stored_panels=parts.write_parts(t.stored_panels, f"{target}/stored_panels", parts.document_part()),
                   stored_answers=parts.write_parts(t.stored_answers, f"{target}/stored_answers", parts.document_part()))
    t.store = target
    return t


def arrivals(t: Tables, people: DataFrame, run_ts, target: str) -> DataFrame:
    """New ledger rows for ``people`` (the roster) from the warehouse feed, the observation feed and site batches that
    reached the ledger stage. What the ledger has already stays out, so a rerun adds nothing.

    Writes ``site_rows`` (how far each row of the site batches went), ``batch_status``,
    ``feed_counts`` and ``taken`` (results and observations that their source may mark as
    done) under ``target``."""
    site_rows = _written(ingest.intake_batches(t.manual_hold, t.intake_controls), f"{target}/site_rows")
    ingest.batch_status(site_rows).write.parquet(f"{target}/batch_status")
    warehouse = ingest.take_warehouse_results(t.lab_results, t.lab_ledger, people)
    observations = ingest.ingest_observations(t.lab_observations, t.lab_ledger)
    manual = ingest.manual_ledger_rows(site_rows).join(
        t.lab_ledger.select("source_id"), "source_id", "left_anti")
    found = [_as_ledger(rows, ("received_ts",)).drop("record_id", "created_ts", "modified_ts") for rows in (warehouse, observations, manual)]
    new = _as_ledger(number_new_rows(t.lab_ledger, found[0].unionByName(found[1]).unionByName(found[2]),
                                     ["laboratory", "source_id", "received_ts", "result"], run_ts))
    new = cut_lineage(new)
    new.select("laboratory", "source_id", "status").write.partitionBy("laboratory").parquet(f"{target}/taken")
    ingest.feed_counts(t.lab_results, new).write.parquet(f"{target}/feed_counts")
    return new


def enrolment_copies(t: Tables, people: DataFrame, ledger: DataFrame, new_rows: DataFrame, run_ts) -> DataFrame:
    """New rows that copy results of patients enrolled several times to positions without them.

    After a first run, only ``new_rows`` and new positions are looked at."""
    copies = cut_lineage(roster.fan_out_enrolments(ledger, people, new_rows, t.of_runs("served_positions")))
    source = ledger.drop("study", "position", "status", "reason", "analyte", "panel", "subset", "created_ts", "modified_ts")
    # Copies are few beside the ledger, whose rows then stay where they are.
    rows = source.withColumnRenamed("record_id", "source_record_id").join(bounded_broadcast(copies), "source_record_id")
    return _as_ledger(number_new_rows(ledger, rows, ["source_record_id", "study", "position"], run_ts))


def load(t: Tables, dims: validate.Dimensions, waiting: DataFrame, run_ts, target: str) -> tuple[DataFrame, Tables]:
    """Place the waiting rows, write their load file, merge them into the stored panels and
    answers and mark the rows found there afterwards.

    Changes the stored panels and answers where they lie (see ``in_store``) and writes ``load_file`` and
    ``load_file_rejects`` (cells that a line cannot hold) under ``target``. Returns the rows and the tables.
    """
    t = in_store(t, target)
    waiting = cut_lineage(apply_outcomes(waiting, changes.classify_changes(waiting, t.stored_panels), run_ts))
    placed = cut_lineage(placed_versions(waiting, dims, t.stored_panels, t.stored_answers))
    to_load = cut_lineage(load_cells(placed, t.form_design, dims.placements))
    keyed, new_panels = map(cut_lineage, cells.cell_documents(to_load, t.stored_panels))
    of_document = parts.document_part()
    touched = parts.read_parts(f"{t.store}/stored_answers", t.stored_answers, parts.parts_of(keyed, of_document))
    answers = cut_lineage(cells.merge_answers(keyed, touched, run_ts))
    after = t.replaced(stored_panels=parts.replace_rows(t.stored_panels, f"{t.store}/stored_panels", new_panels, ["document_id"], of_document),
                       stored_answers=parts.write_parts(answers, f"{t.store}/stored_answers", of_document))
    # Forms that got a panel in this run are filled up with their missing sibling panels.
    occasion = ["study", "position", "visit", "slot", "sample_ts"]
    missing = cells.pad_missing_panels(after.stored_panels, design.sibling_panels(t.form_design)).join(
        to_load.select(*occasion).distinct(), occasion, "left_semi")
    cells.write_load_file(to_load.unionByName(missing), f"{target}/load_file").write.parquet(f"{target}/load_file_rejects")
    done = cells.reconcile(placed.filter(F.col("status") != config.ST_ERROR), after.stored_panels, after.stored_answers, run_ts)
    rows = apply_outcomes(waiting, placed.select("record_id", "status", "reason", "visit"), run_ts)
    return apply_outcomes(rows, done, run_ts), after


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_pipeline(t: Tables, target: str, mode: str = "FULL", study: str | None = None,
                 run_ts=dt.datetime(2026, 1, 1), requeue_rules=()) -> Tables:
    """One run in the given mode. Returns ``t`` with the tables after it, ready for the next run.

    The first run puts ledger, panels and answers into the new folder ``target``; later ones, given the
    tables that it returned, change them there. Each writes its records to its own ``target``.

    Results are taken for patients on the cleaned roster only. Only rows that are still open are
    processed. With ``study`` set, only that study's rows are processed and loaded. One-time re-queue
    rules are used up by a match; the table ``requeue_rules`` of the result holds those left.
    ``run_log`` counts the rows changed on each day of a run, ``error_digest`` lists why rows failed.
    """
    stages = MODES[mode]
    dims, t = _dims(t), in_store(t, target)
    people = _written(roster.build_roster(t.enrolments), f"{target}/roster")
    ledger = t.lab_ledger
    mine = F.lit(True) if study is None else F.coalesce(F.col("study") == study, F.lit(False))
    in_run = F.col("modified_ts") == zoneless(run_ts)
    if "enrol" in stages and requeue_rules:
        left = reprocess.remaining_rules(ledger, list(requeue_rules))
        t = t.replaced(requeue_rules=reprocess.write_rules(t.spark, left, f"{target}/requeue_rules"))
        ledger = reprocess.requeued(ledger, list(requeue_rules), run_ts)
    is_open = F.col("status").isin(*OPEN) & mine
    todo, settled = ledger.filter(is_open), ledger.filter(~is_open)
    if "ingest" in stages:
        todo = todo.unionByName(arrivals(t, people, run_ts, target))
    if "enrol" in stages:
        todo = cut_lineage(enrolled(todo, people, run_ts))
        if study is None:
            todo = todo.unionByName(enrolment_copies(t, people, settled.unionByName(todo), todo.where(in_run), run_ts))
            t = t.replaced(served_positions=_written(roster.enrolment_positions(people), f"{target}/served_positions"))
    if "validate" in stages:
        todo = cut_lineage(process_and_route(todo, settled, dims, t.stored_panels, run_ts, route="route" in stages))
    if "load" in stages:
        is_waiting = F.col("status").isin(*WAITING) & mine
        waiting = cut_lineage(todo.unionByName(settled).filter(is_waiting))
        loaded, t = load(t, dims, waiting, run_ts, target)
        todo = loaded.unionByName(todo.filter(~is_waiting))
    changed = cut_lineage(todo.where(in_run).select(*LEDGER_COLUMNS))
    after = parts.replace_rows(t.lab_ledger, f"{t.store}/lab_ledger", changed, ["record_id"], parts.month_part("created_ts"))
    log = reports.enter_days(after.where(F.to_date("modified_ts") == F.to_date(zoneless(run_ts))), f"{t.store}/run_log")
    reports.write_error_digest(reports.error_digest(changed, ["%"]), f"{target}/error_digest")
    return t.replaced(lab_ledger=after, run_log=log)


def requeue(t: Tables, target: str, marks: DataFrame, run_ts=dt.datetime(2026, 1, 1), process: bool = False) -> Tables:
    """Set rejected results back to new in the ledger, and with ``process`` load them at once.

    ``marks`` has their record_id, status and reason, see ``reprocess``. Returns the tables after it.
    """
    t = in_store(t, f"{target}/requeued")
    rows = t.lab_ledger.join(marks.select("record_id"), "record_id", "left_semi")
    rows = cut_lineage(apply_outcomes(rows, marks.select("record_id", "status", "reason"), run_ts))
    t = t.replaced(lab_ledger=parts.replace_rows(t.lab_ledger, f"{t.store}/lab_ledger", rows, ["record_id"], parts.month_part("created_ts")))
    return run_pipeline(t, target, "WAITING", run_ts=run_ts) if process else t


def receive_deliveries(t: Tables, target: str, run_ts=dt.datetime(2026, 1, 1)) -> Tables:
    """Bring delivered result files of the hospital and of partner sites into the ledger.

    Each hospital line is marked with what became of it in ``received_lines``, damaged ones with their text;
    ``receipts`` counts them for each delivery. Partner lines are stored in ``partner_lines``. Lines that the
    ledger has stay out, so a second run on the same files adds nothing. Returns the tables after it.
    """
    t = in_store(t, target)
    lines = t.delivered_lines.where("file = 'RESULTS' and line_no > 1").select("line_id", "delivery", "line_no", "line")
    parsed = extracts.parse_results(lines.withColumn("text", F.col("line"))).withColumn("text", F.when(F.col("bad"), F.col("text")))
    marked = deliveries.sort_lines(parsed, t.lab_ledger, roster.build_roster(t.enrolments))
    marked.write.partitionBy("delivery", "outcome").parquet(f"{target}/received_lines")
    marked = t.spark.read.schema(marked.schema).parquet(f"{target}/received_lines")
    receipts = _written(deliveries.receipts(marked), f"{target}/receipts")

    partner = t.delivered_lines.where("file = 'PARTNER'")
    stored = deliveries.stored_lines(site_files.parse_partner_results(partner, "delivery"), f"{target}/partner_lines")
    own = stored.where("not bad").withColumn("source_id", F.concat(F.lit("PF-L"), F.col("line_id").cast("string"))).join(
        t.lab_ledger.select("source_id"), "source_id", "left_anti")
    added = _as_ledger(ingest.adapt_warehouse(marked.where("outcome = 'added'"))).unionByName(_as_ledger(own))
    return _appended(t, added, run_ts).replaced(received_lines=marked, receipts=receipts)


def _appended(t: Tables, rows: DataFrame, run_ts) -> Tables:
    """``t`` with ``rows`` in its stored ledger, numbered as new records."""
    rows = rows.drop("record_id", "created_ts", "modified_ts")
    new = cut_lineage(_as_ledger(number_new_rows(t.lab_ledger, rows, ["laboratory", "source_id", "result"], run_ts)))
    return t.replaced(lab_ledger=parts.replace_rows(t.lab_ledger, f"{t.store}/lab_ledger", new, ["record_id"], parts.month_part("created_ts")))


def append_streamed(t: Tables, target: str, rows: DataFrame, run_ts=dt.datetime(2026, 1, 1)) -> Tables:
    """Bring what a stream took (``feeds.written_rows``) into the ledger; what the ledger has stays out."""
    t = in_store(t, target)
    key = ["laboratory", "source_id", "result"]
    return _appended(t, _as_ledger(null_safe_join(rows, t.lab_ledger.select(*key), key, "left_anti")), run_ts)


def export_cells(spark: SparkSession, base: str) -> DataFrame:
    """Load cells of the rows the ledger holds ready (L, S, W, D): placed, given repeats,
    padded with empty default repeats and with empty sibling panels of stored forms."""
    t = Tables(spark, base)
    dims = _dims(t)
    rows = t.lab_ledger.filter(F.col("status").isin(config.ST_READY, config.ST_RELOAD, config.ST_UPDATE,
                                                    config.ST_DEFERRED))
    placed = place(rows, dims, t.stored_panels, t.stored_answers)
    c = load_cells(placed, t.form_design, dims.placements)
    panels_pad = cells.pad_missing_panels(t.stored_panels, design.sibling_panels(t.form_design))
    return c.unionByName(panels_pad)
