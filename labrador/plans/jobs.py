"""Named jobs over a folder of working tables.

Each job takes a Spark session and the folder that holds the tables, reads what it
needs and returns a DataFrame; nothing is collected. Run settings (cut-off times,
patterns, the study of a one-study load) are keyword arguments with the defaults of
the daily run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrador import config
from labrador.operators import changes, deliveries, design, ingest, mapping, reports, reprocess, roster, slots, validate
from labrador.operators.controls import effective_controls as _effective_controls
from labrador.session import new_folder
from labrador.sources import extracts, site_files
from labrador.sources.tables import Tables

# Settings of the daily run.
FEED_CUTOFF = dt.datetime(2025, 7, 1)
PREVIOUS_FEED_MARK = dt.datetime(2025, 6, 30)
BACKFILL_STUDY = "Z24_C_0101"
REQUEUE_STUDY, REQUEUE_REASON, REQUEUE_PATIENT = "Z24_C_01%", "%unmapped%", "%"
REQUEUE_RULES = (
    reprocess.RequeueRule("%", "%", "%unmapped%", "R"),
    reprocess.RequeueRule("Z24_C_0140", "%", "Patient not on-study", "O"),
    reprocess.RequeueRule("%", "1000001", "%", "O"),
)
DIGEST_PATTERNS = ("%unmapped%", "Invalid Unit%", "%on-study%")
RUN_START, RUN_END = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
TRACE_PATIENT = "1000001"
UNIT_SOURCE_LAB, UNIT_TARGET_LAB = "CDW", "PARTNER"
LOG_RETENTION_DAYS = 14


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def dimensions(t: Tables) -> validate.Dimensions:
    return validate.Dimensions.build(t.enrolments, t.study_controls, t.test_map, t.unit_map, t.form_design)


def _checked(t: Tables, rule) -> DataFrame:
    """Ledger rows with status N that ``rule`` rejects: (record_id, reason)."""
    rows = validate.new_rows(t.lab_ledger)
    return validate.rejected(rule(rows), "_r")


# --- controls, design, roster ---------------------------------------------------------


def effective_controls(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return _effective_controls(t.enrolments, t.study_controls)


def flatten_design(spark: SparkSession, base: str) -> DataFrame:
    return design.flatten_design(_t(spark, base).form_design)


def lab_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return design.lab_vocabularies(t.form_design, t.unit_map)


def audit_design(spark: SparkSession, base: str) -> DataFrame:
    return design.audit_design(_t(spark, base).form_design)


def current_answers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roster.current_answers(t.stored_panels, t.stored_answers)


def build_roster(spark: SparkSession, base: str) -> DataFrame:
    return roster.build_roster(_t(spark, base).enrolments)


def repeat_enrolments(spark: SparkSession, base: str) -> DataFrame:
    return roster.repeat_enrolments(_t(spark, base).enrolments)


def enrolment_windows(spark: SparkSession, base: str) -> DataFrame:
    return roster.enrolment_windows(_t(spark, base).enrolments)


def assign_study(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roster.assign_study(t.lab_ledger, t.enrolments)


def fan_out_enrolments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return roster.fan_out_enrolments(t.lab_ledger, t.enrolments)


# --- single checks -------------------------------------------------------------------


def check_study_open(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_study_open(r, dims, "_r"))


def clean_and_bound(spark: SparkSession, base: str) -> DataFrame:
    return _checked(_t(spark, base), lambda r: validate.rule_clean_and_bound(r, "_r"))


def check_repeat_enrolment(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_repeat_enrolment(r, dims, "_r"))


def check_required(spark: SparkSession, base: str) -> DataFrame:
    return _checked(_t(spark, base), lambda r: validate.rule_required(r, "_r"))


def check_blocklists(spark: SparkSession, base: str) -> DataFrame:
    return _checked(_t(spark, base), lambda r: validate.rule_blocklists(r, "_r"))


def check_date_window(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_date_window(r, dims, "_r"))


def check_analyte_known(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_analyte_known(r, dims, name="_r"))


def check_single_panel(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_single_panel(r, dims, name="_r"))


def check_mapped(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_mapped(r, dims, name="_r"))


def check_form(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_form(r, dims, name="_r"))


def check_unit(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_unit(r, dims, name="_r"))


def check_qualifier(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_qualifier(r, dims, name="_r"))


def check_double_mapped(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return _checked(t, lambda r: validate.rule_double_mapped(r, dims, "_r"))


# --- mapping -------------------------------------------------------------------------


def test_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return mapping.test_crosswalk(_t(spark, base).test_map)


def count_mappings(spark: SparkSession, base: str) -> DataFrame:
    return mapping.count_mappings(_t(spark, base).test_map)


def map_analytes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    rows = validate.with_controls(validate.new_rows(t.lab_ledger), dims.controls)
    return mapping.mapped_analyte(rows, dims.maps).select("record_id", F.col("mapped_analyte").alias("analyte"))


def place_on_panel(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    rows = validate.new_rows(t.lab_ledger).filter(F.col("analyte").isNotNull())
    placed = validate.place_on_panel(rows, dims)
    return placed.filter(F.col("placed_panel").isNotNull()).select(
        "record_id", F.col("placed_panel").alias("panel"), F.col("placed_subset").alias("subset"),
        F.col("placed_visit").alias("visit"),
    )


def route_other_labs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    rows = validate.new_rows(t.lab_ledger).filter(F.col("analyte").isNotNull() & F.col("panel").isNull())
    out = validate.other_labs(rows, dims, name="_r")
    return out.select("record_id", F.col("other_panel").alias("panel"), F.col("other_subset").alias("subset"),
                      F.col("other_visit").alias("visit"), F.col("_r").alias("reason"))


def normalize_units(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = mapping.normalized_unit(t.lab_ledger.select("record_id", "laboratory", "unit"), t.unit_map)
    return out.select("record_id", "unit", F.col("unit_conflict").alias("conflict"))


def discover_observed_tests(spark: SparkSession, base: str) -> DataFrame:
    return mapping.discover_tests(_t(spark, base).lab_observations)


def seed_test_map(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return mapping.seed_test_map(t.lab_observations, t.test_map)


def inherit_mappings(spark: SparkSession, base: str) -> DataFrame:
    return mapping.inherit_mappings(_t(spark, base).test_map)


def clone_unit_map(spark: SparkSession, base: str) -> DataFrame:
    return mapping.clone_unit_map(_t(spark, base).unit_map, UNIT_SOURCE_LAB, UNIT_TARGET_LAB)


def diff_unit_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Changes between the unit dictionary and its clean form (trimmed, upper-cased
    source units, one preferred unit per source): what a dictionary clean-up would log."""
    units = _t(spark, base).unit_map
    cleaned = units.groupBy("laboratory", F.upper(F.trim("source")).alias("source")).agg(
        F.min("preferred").alias("preferred"))
    return mapping.diff_unit_dictionary(units, cleaned)


# --- duplicates, routing, waves, slots -------------------------------------------------


def mark_loaded_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return changes.mark_loaded_duplicates(_t(spark, base).lab_ledger)


def mark_batch_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return changes.mark_batch_duplicates(_t(spark, base).lab_ledger)


def route_for_review(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return changes.route_for_review(t.lab_ledger, dimensions(t).controls)


def classify_changes(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return changes.classify_changes(t.lab_ledger, t.stored_panels)


def sequence_corrections(spark: SparkSession, base: str) -> DataFrame:
    return changes.sequence_corrections(_t(spark, base).lab_ledger)


def plan_update_waves(spark: SparkSession, base: str) -> DataFrame:
    return changes.plan_update_waves(_t(spark, base).lab_ledger)


def _ready_rows(t: Tables, dims: validate.Dimensions, find_visit: bool) -> DataFrame:
    rows = t.lab_ledger.filter((F.col("status") == config.ST_READY) & F.col("panel").isNotNull()
                               & F.col("subset").isNotNull())
    rows = validate.with_controls(rows, dims.controls)
    return validate.drop_controls(rows.filter(F.col("ctl_find_visit") == F.lit(find_visit)))


def allocate_visits(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return slots.allocate_visits(_ready_rows(t, dims, True), t.stored_panels, dims.placements)


def check_fixed_visits(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dims = dimensions(t)
    return slots.check_fixed_visits(_ready_rows(t, dims, False), t.stored_panels, dims.placements)


def resolve_document_slot(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return slots.resolve_document_slot(t.lab_ledger, t.stored_panels)


def assign_insert_repeats(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    rows = t.lab_ledger.filter(F.col("status").isin(config.ST_READY, config.ST_RELOAD) & F.col("panel").isNotNull())
    return slots.assign_insert_repeats(rows, design.flatten_design(t.form_design), t.stored_panels, t.stored_answers)


def assign_update_repeats(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    rows = t.lab_ledger.filter(F.col("status").isin(config.ST_UPDATE, config.ST_DEFERRED) & F.col("panel").isNotNull())
    return slots.assign_update_repeats(rows, design.flatten_design(t.form_design), t.stored_panels, t.stored_answers)


# --- ingest --------------------------------------------------------------------------


def parse_manual_times(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_manual_times(_t(spark, base).manual_hold)


def patient_watermarks(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.patient_watermarks(t.lab_results, t.enrolments)


def take_new_results(spark: SparkSession, base: str, cutoff=FEED_CUTOFF) -> DataFrame:
    t = _t(spark, base)
    return ingest.take_new_results(t.lab_results, t.enrolments, cutoff)


def recover_missed_results(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.recover_missed(t.lab_results, t.lab_ledger, t.enrolments)


def backfill_patients(spark: SparkSession, base: str, study: str = BACKFILL_STUDY) -> DataFrame:
    t = _t(spark, base)
    chosen = ingest.enrolled(t.enrolments.filter(F.col("study") == study))
    return ingest.backfill(t.lab_results, t.lab_ledger, chosen)


def adapt_warehouse_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest.adapt_warehouse(_t(spark, base).lab_results)


def advance_feed_watermark(spark: SparkSession, base: str, previous=PREVIOUS_FEED_MARK) -> DataFrame:
    return ingest.advance_feed_watermark(_t(spark, base).lab_results, previous)


def take_new_observations(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.take_new_observations(t.lab_observations, t.lab_ledger).select(
        "observation_id", "event_id", "extract_date")


def ingest_warehouse_results(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.take_warehouse_results(t.lab_results, t.lab_ledger, t.enrolments)


def ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.ingest_observations(t.lab_observations, t.lab_ledger)


def resolve_batch_study(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.resolve_batch_study(t.manual_hold, t.intake_controls).select(
        "record_id", "resolved_study", "rejected")


def apply_study_transforms(spark: SparkSession, base: str, phase: str = "hold") -> DataFrame:
    t = _t(spark, base)
    resolved = ingest.resolve_batch_study(t.manual_hold, t.intake_controls)
    return ingest.apply_study_transforms(resolved, t.intake_controls, phase)


def intake_manual_batches(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ingest.intake_batches(t.manual_hold, t.intake_controls).select(
        "record_id", "batch_id", "resolved_study", "stage", "source_id")


def adapt_site_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest.adapt_site_rows(_t(spark, base).manual_hold, laboratory="PARTNER")


# --- re-queueing ---------------------------------------------------------------------


def requeue_errors(spark: SparkSession, base: str) -> DataFrame:
    return reprocess.requeue_errors(_t(spark, base).lab_ledger, REQUEUE_STUDY, REQUEUE_REASON, REQUEUE_PATIENT)


def requeue_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many rejected results a re-queue would match, those without a study included, and reset."""
    return reprocess.requeue_counts(_t(spark, base).lab_ledger, REQUEUE_STUDY, REQUEUE_REASON, REQUEUE_PATIENT)


def apply_requeue_rules(spark: SparkSession, base: str) -> DataFrame:
    return reprocess.apply_requeue_rules(_t(spark, base).lab_ledger, list(REQUEUE_RULES))


def recheck_unmapped(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reprocess.recheck_unmapped(t.lab_ledger, t.test_map)


# --- reports -------------------------------------------------------------------------


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.run_summary(_t(spark, base).lab_ledger, RUN_START, RUN_END)


def error_digest(spark: SparkSession, base: str) -> DataFrame:
    return reports.error_digest(_t(spark, base).lab_ledger, DIGEST_PATTERNS)


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.status_counts(_t(spark, base).lab_ledger)


def status_levels(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows by status for each study, patient, sample day and reason."""
    return reports.status_levels(_t(spark, base).lab_ledger)


def work_queue(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.work_queue(t.lab_ledger, t.form_design)


def panel_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.panel_coverage(design.flatten_design(t.form_design), t.lab_ledger)


def patient_trace(spark: SparkSession, base: str, patient_id: str = TRACE_PATIENT) -> DataFrame:
    t = _t(spark, base)
    return reports.patient_trace(t.lab_ledger, t.stored_panels, t.stored_answers, patient_id)


def order_positions(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_positions(_t(spark, base).enrolments)


def daily_run_log(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_run_log(_t(spark, base).lab_ledger)


def _delivered(spark: SparkSession, base: str, file: str) -> DataFrame:
    """Lines of a delivered file, without their header."""
    return _t(spark, base).delivered_lines.where((F.col("file") == file) & (F.col("line_no") > 1))


def load_result_files(spark: SparkSession, base: str) -> DataFrame:
    """Delivered result lines as typed results, damaged ones marked and empty."""
    rows = extracts.parse_results(_delivered(spark, base, "RESULTS").select("line_id", "delivery", "line"))
    return deliveries.stored_lines(rows, new_folder(spark, "result-files")).drop("delivery")


def read_registry_extracts(spark: SparkSession, base: str) -> DataFrame:
    """The hospital registry: each protocol's patients with its title and the patient's record."""
    protocols, members, patients = (read(_delivered(spark, base, file)).distinct() for file, read in (
        ("PROTOCOLS", extracts.read_protocols), ("PROTOCOL_PATIENTS", extracts.read_protocol_patients), ("PATIENTS", extracts.read_patients)))
    created = patients.groupBy("patient_id").agg(F.min("created_ts").alias("created_ts"))
    titles = protocols.groupBy("protocol").agg(F.min("title").alias("title"))
    return members.join(titles, "protocol", "left").join(created, "patient_id", "left").select(
        "protocol", "title", "patient_id", "record_number", "listed_name", "created_ts")


def audit_feed_delivery(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return deliveries.audit_feed_delivery(t.lab_results, t.lab_ledger, t.enrolments)


def load_partner_files(spark: SparkSession, base: str) -> DataFrame:
    """Result lines of the partner site in the ledger layout, bad ones marked and empty."""
    rows = site_files.parse_partner_results(_t(spark, base).delivered_lines.where("file = 'PARTNER'"), "delivery")
    return deliveries.stored_lines(rows, new_folder(spark, "partner-files")).drop("delivery")


def receive_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """A receipt for each delivery of result files, whose new lines join the ledger."""
    from labrador.plans import runs

    return runs.receive_deliveries(_t(spark, base), new_folder(spark, "deliveries")).of_runs("receipts")


def find_misfiled_results(spark: SparkSession, base: str) -> DataFrame:
    """Results filed under another patient's study position, and where they belong."""
    t = _t(spark, base)
    return deliveries.find_misfiled_results(t.lab_ledger, t.enrolments, t.stored_panels)


def preview_map_version(spark: SparkSession, base: str, old: str = "V1", new: str = "V2") -> DataFrame:
    """Which results would get another analyte, lose or gain one under a new test map version."""
    t = _t(spark, base)
    dims = dimensions(t)
    return mapping.preview_map_version(validate.with_controls(t.lab_ledger, dims.controls), dims.maps, old, new)


def reconcile_registry(spark: SparkSession, base: str) -> DataFrame:
    """The registry's lists next to the enrolments. Its tables are stored anew on the way."""
    folder = new_folder(spark, "registry")
    tables = []
    for file, read in (("PROTOCOL_PATIENTS", extracts.read_protocol_patients), ("PROTOCOLS", extracts.read_protocols), ("PATIENTS", extracts.read_patients)):
        read(_delivered(spark, base, file)).distinct().write.parquet(f"{folder}/{file.lower()}")
        tables.append(spark.read.parquet(f"{folder}/{file.lower()}"))
    return deliveries.reconcile_registry(*tables, _t(spark, base).enrolments)


def refresh_test_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The newest test catalogue, stored anew, next to the tests mapped so far."""
    lines = _delivered(spark, base, "TESTS")
    newest = _t(spark, base).delivered_lines.where("file = 'TESTS'").agg(F.max("delivery").alias("delivery"))
    folder = new_folder(spark, "test-catalog")
    extracts.read_test_catalog(lines.join(F.broadcast(newest), "delivery", "left_semi")).write.parquet(folder)
    return deliveries.compare_test_catalog(spark.read.parquet(folder), _t(spark, base).test_map)


def archive_run_log(spark: SparkSession, base: str) -> DataFrame:
    """The ledger's days entered into a run log, those past the retention period moved to its archive."""
    folder, ledger = new_folder(spark, "run-logs"), _t(spark, base).lab_ledger
    log = reports.enter_days(ledger, f"{folder}/log")
    before = F.date_sub(log.agg(F.max("run_date")).scalar(), LOG_RETENTION_DAYS)
    kept, archived = reports.archive_days(log, f"{folder}/archive", before)
    return kept.withColumn("archived", F.lit(False)).unionByName(archived.withColumn("archived", F.lit(True)))


# --- composed runs -------------------------------------------------------------------


def validate_ledger(spark: SparkSession, base: str) -> DataFrame:
    from labrador.plans import runs

    t = _t(spark, base)
    return runs.validate_ledger(t.lab_ledger, dimensions(t))


def process_and_route(spark: SparkSession, base: str) -> DataFrame:
    from labrador.plans import runs

    t = _t(spark, base)
    is_open = F.col("status").isin(*runs.OPEN)
    rows = runs.process_and_route(t.lab_ledger.filter(is_open), t.lab_ledger.filter(~is_open), dimensions(t), t.stored_panels)
    return rows.select(*runs.OUTCOME_COLUMNS)


def study_load_readiness(spark: SparkSession, base: str) -> DataFrame:
    from labrador.plans import runs

    t = _t(spark, base)
    return runs.readiness(t.lab_ledger, t.enrolments, dimensions(t))


def full_lab_load(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after the daily load. The load's tables lie in a new folder of their own."""
    from labrador.plans import runs

    t = _t(spark, base)
    return runs.run_pipeline(t, new_folder(spark, "daily-loads"), requeue_rules=reprocess.read_rules(t.requeue_rules)).lab_ledger


def load_one_study(spark: SparkSession, base: str, study: str = BACKFILL_STUDY) -> DataFrame:
    """The ledger after processing and loading the waiting results of one study."""
    from labrador.plans import runs

    return runs.run_pipeline(_t(spark, base), new_folder(spark, "study-loads"), "WAIT_PROC_MARK_LOAD", study).lab_ledger


def to_load_cells(spark: SparkSession, base: str) -> DataFrame:
    from labrador.plans import runs

    t = _t(spark, base)
    dims = dimensions(t)
    rows = t.lab_ledger.filter(F.col("status").isin(config.ST_READY, config.ST_RELOAD, config.ST_UPDATE,
                                                    config.ST_DEFERRED))
    placed = runs.place(rows, dims, t.stored_panels, t.stored_answers)
    from labrador.operators import cells

    return cells.to_load_cells(placed.filter(F.col("status") != config.ST_ERROR), t.form_design)


def pad_missing_repeats(spark: SparkSession, base: str) -> DataFrame:
    from labrador.operators import cells

    t = _t(spark, base)
    return cells.pad_missing_repeats(to_load_cells(spark, base), design.flatten_design(t.form_design))


def pad_missing_panels(spark: SparkSession, base: str) -> DataFrame:
    from labrador.operators import cells

    t = _t(spark, base)
    return cells.pad_missing_panels(t.stored_panels, design.sibling_panels(t.form_design))


def export_load_file(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the load file for the rows ready to load, in file order."""
    from labrador.operators import cells
    from labrador.plans import runs

    lines = cells.load_file_lines(runs.export_cells(spark, base))
    return lines.filter(~F.col("bad")).orderBy("study", "panel", "position", "slot", "sample_ts", "question",
                                               "repeat")


def write_load_file(spark: SparkSession, base: str) -> DataFrame:
    """The load file of the ready rows, written under the checkpoint folder and read back."""
    from labrador.operators import cells
    from labrador.plans import runs

    path = new_folder(spark, "load-files")
    cells.write_load_file(runs.export_cells(spark, base), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def apply_load_cells(spark: SparkSession, base: str, run_ts=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Stored answers after applying the ready rows' cells (closed rows carry the run time)."""
    from labrador.operators import cells
    from labrador.plans import runs

    t = _t(spark, base)
    c = runs.export_cells(spark, base).filter(F.col("kind") != "PAD_PANEL")
    _, answers = cells.apply_cells(c, t.stored_panels, t.stored_answers, run_ts)
    return answers


def reconcile_loaded(spark: SparkSession, base: str) -> DataFrame:
    from labrador.operators import cells

    t = _t(spark, base)
    return cells.reconcile(t.lab_ledger, t.stored_panels, t.stored_answers)


def load_correction_waves(spark: SparkSession, base: str, run_ts=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Load all waiting results, chains of corrections included: the stored answers that this
    adds or ends. Of a chain, the last version stays current."""
    from labrador.plans import runs

    t = _t(spark, base)
    waiting = t.lab_ledger.filter(F.col("status").isin(*runs.WAITING))
    _, after = runs.load(t, dimensions(t), waiting, run_ts, new_folder(spark, "correction-loads"))
    return after.stored_answers.exceptAll(t.stored_answers)


def grade_results(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity grade of every ledger result that has an analyte."""
    from labrador.operators import grading

    t = _t(spark, base)
    rows = t.lab_ledger.filter(F.col("analyte").isNotNull()).select("record_id", "analyte", "unit", "result", "normal_range")
    return grading.grade_results(rows, t.grade_bands)


def toxicity_shift_table(spark: SparkSession, base: str) -> DataFrame:
    """Positions per study and analyte by toxicity grade before enrolment and worst grade after."""
    from labrador.operators import grading

    t = _t(spark, base)
    rows = t.lab_ledger.where("status in ('C', 'U') and study is not null and position is not null and analyte is not null")
    graded = grading.grade_results(rows.select("study", "position", "sample_ts", "analyte", "unit", "result", "normal_range"), t.grade_bands)
    return grading.toxicity_shifts(graded, roster.enrolment_windows(t.enrolments))
