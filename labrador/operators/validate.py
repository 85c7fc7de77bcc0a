"""Validation of new ledger rows.

Every rule adds one reason column (NULL when the row passes). A single check reports
the rows its column rejects; the chain evaluates all rules in one projection and keeps
the first reason in rule order, so the first failure wins without re-reading rows.
All lookups are fixed dimensions, pre-aggregated to one row per key and broadcast
behind a size check; the only growing lookups (roster windows and repeat enrolments)
are grouped to one row per key before they meet the ledger.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.dims import bounded_broadcast, broadcast_if, fits_broadcast
from labrador.functions.text import is_blank, null_safe_concat, pad_patient, strip, strip_all_space_and_dashes
from labrador.operators import design as design_ops
from labrador.operators import mapping as map_ops
from labrador.operators.controls import SETTINGS, effective_controls, own_stop_flags
from labrador.operators.roster import enrolment_windows
from labrador.session import cut_lineage

CONTROL_PREFIX = "ctl_"


def new_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows still to validate."""
    return ledger.filter(F.col("status") == config.ST_NEW)


class Dimensions:
    """Lookups shared by the validation, routing and placement jobs.

    Each lookup is derived on first use, so a job that needs one check pays only for
    the lookups that check reads (each broadcast behind its own size check).
    """

    def __init__(self, enrolments: DataFrame, study_controls: DataFrame, test_map: DataFrame,
                 unit_map: DataFrame, design: DataFrame):
        self.enrolments = enrolments
        self.study_controls = study_controls
        self.test_map = test_map
        self.unit_map = unit_map
        self.design = design

    @classmethod
    def build(cls, enrolments: DataFrame, study_controls: DataFrame, test_map: DataFrame,
              unit_map: DataFrame, design: DataFrame) -> "Dimensions":
        return cls(enrolments, study_controls, test_map, unit_map, design)

    @cached_property
    def _design_small(self) -> bool:
        return fits_broadcast(self.design)

    @cached_property
    def _units_small(self) -> bool:
        return fits_broadcast(self.unit_map)

    @cached_property
    def controls(self) -> DataFrame:
        # Read by most rules and by routing and placement: written once to the checkpoint
        # folder, so every branch scans a few stored rows instead of re-deriving them.
        return bounded_broadcast(cut_lineage(effective_controls(self.enrolments, self.study_controls)))

    @cached_property
    def stops(self) -> DataFrame:
        return bounded_broadcast(own_stop_flags(self.study_controls))

    @cached_property
    def placements(self) -> DataFrame:
        flat = design_ops.flatten_design(self.design)
        return broadcast_if(cut_lineage(flat) if self._design_small else flat, self._design_small)

    @cached_property
    def panel_counts(self) -> DataFrame:
        return broadcast_if(design_ops.panel_placements(design_ops.flatten_design(self.design)), self._design_small)

    @cached_property
    def analytes(self) -> DataFrame:
        return broadcast_if(design_ops.valid_analytes(self.design), self._design_small)

    @cached_property
    def units(self) -> DataFrame:
        return broadcast_if(design_ops.valid_units(self.unit_map), self._units_small)

    @cached_property
    def windows(self) -> DataFrame:
        # One row per position: roster-sized, far smaller than the ledger, so broadcast
        # when it fits; a position holding many results then never skews a shuffle.
        return bounded_broadcast(enrolment_windows(self.enrolments))

    @cached_property
    def repeats(self) -> DataFrame:
        ids = pad_patient(strip_all_space_and_dashes("patient_id"))
        return bounded_broadcast(
            self.enrolments.groupBy("study", ids.alias("_rp_patient"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select("study", "_rp_patient")
        )

    @cached_property
    def forms(self) -> DataFrame:
        design = self.design
        return broadcast_if(design.groupBy("study", "panel", "subset").agg(
            F.countDistinct(F.when(F.col("form_active") & F.col("book_active"), F.col("form"))).alias("_forms"),
            F.bool_or(F.col("form_active") & F.col("form_needs_time")).alias("_needs_time"),
            F.bool_or(F.col("form_active") & F.col("book_active")).alias("_active"),
        ), self._design_small)

    @cached_property
    def qualifiers(self) -> DataFrame:
        return broadcast_if(
            self.design.filter(F.col("qualifier").isNotNull())
            .select("study", "panel", F.col("qualifier").alias("qualifying_value"))
            .distinct(),
            self._design_small,
        )

    @cached_property
    def maps(self) -> map_ops.MapLookups:
        return map_ops.MapLookups(self.test_map)


def with_controls(rows: DataFrame, controls: DataFrame) -> DataFrame:
    """Attach the effective controls of each row's (study, laboratory) as ``ctl_*``."""
    if "ctl_found" in rows.columns:
        return rows
    ctl = controls.select(
        F.col("study").alias("_c_study"), F.col("laboratory").alias("_c_lab"),
        F.lit(True).alias("ctl_found"),
        *[F.col(s).alias(CONTROL_PREFIX + s) for s in SETTINGS],
    )
    out = rows.join(ctl, (F.col("study") == F.col("_c_study")) & (F.col("laboratory") == F.col("_c_lab")), "left")
    return out.withColumn("ctl_found", F.coalesce(F.col("ctl_found"), F.lit(False))).drop("_c_study", "_c_lab")


def drop_controls(rows: DataFrame) -> DataFrame:
    return rows.drop(*[c for c in rows.columns if c.startswith(CONTROL_PREFIX)])


# --- rules: each adds one reason column -----------------------------------------------


def rule_study_open(rows: DataFrame, dims: Dimensions, name: str = "_r_open") -> DataFrame:
    rows = with_controls(rows, dims.controls)
    stops = dims.stops.select(F.col("study").alias("_s_study"), F.col("laboratory").alias("_s_lab"),
                              F.lit(True).alias("_stopped"))
    out = rows.join(stops, (F.col("study") == F.col("_s_study")) & (F.col("laboratory") == F.col("_s_lab")), "left")
    reason = (
        F.when(~F.col("ctl_found"), null_safe_concat(F.lit('Laboratory "'), F.col("laboratory"),
                                                     F.lit('" not defined for study.')))
        .when(F.coalesce(F.col("_stopped"), F.lit(False)), F.lit(config.REASON_STUDY_STOPPED))
    )
    return out.withColumn(name, reason).drop("_s_study", "_s_lab", "_stopped")


def rule_clean_and_bound(rows: DataFrame, name: str = "_r_bound") -> DataFrame:
    reason = (
        F.when(F.length(strip("result")) > config.MAX_RESULT_LENGTH, F.lit(config.REASON_RESULT_TOO_LONG))
        .when(F.length(strip("normal_range")) > config.MAX_RANGE_LENGTH, F.lit(config.REASON_RANGE_TOO_LONG))
    )
    return rows.withColumn(name, reason)


def rule_repeat_enrolment(rows: DataFrame, dims: Dimensions, name: str = "_r_repeat") -> DataFrame:
    rows = with_controls(rows, dims.controls)
    rp = dims.repeats.select(F.col("study").alias("_rp_study"), "_rp_patient", F.lit(True).alias("_repeated"))
    pid = pad_patient(strip_all_space_and_dashes("patient_id"))
    out = rows.join(rp, (F.col("study") == F.col("_rp_study")) & (pid == F.col("_rp_patient")), "left")
    reason = F.when(
        F.coalesce(F.col("_repeated"), F.lit(False)) & (F.col("ctl_allow_repeat") == F.lit(False)),
        F.lit(config.REASON_REPEAT_ENROLMENT),
    )
    return out.withColumn(name, reason).drop("_rp_study", "_rp_patient", "_repeated")


def rule_required(rows: DataFrame, name: str = "_r_required") -> DataFrame:
    reason = (
        F.when(is_blank("position"), F.lit(config.REASON_NOT_ON_STUDY))
        .when(is_blank("result"), F.lit(config.REASON_RESULT_NULL))
        .when(F.col("sample_ts").isNull(), F.lit(config.REASON_SAMPLE_NULL))
    )
    return rows.withColumn(name, reason)


def rule_blocklists(rows: DataFrame, name: str = "_r_blocked") -> DataFrame:
    reason = (
        F.when(F.upper(strip("result")).isin(*config.BLOCKED_RESULTS), F.lit(config.REASON_RESULT_INVALID))
        .when(F.upper(strip("test_name")).isin(*config.BLOCKED_TESTS), F.lit(config.REASON_TEST_INVALID))
    )
    return rows.withColumn(name, reason)


def rule_date_window(rows: DataFrame, dims: Dimensions, name: str = "_r_window") -> DataFrame:
    rows = with_controls(rows, dims.controls)
    w = dims.windows.select(
        F.col("study").alias("_w_study"), F.col("position").alias("_w_pos"),
        "prestudy_date", "enrol_date", "offstudy_date", F.lit(True).alias("_w_found"),
    )
    out = rows.join(w, (F.col("study") == F.col("_w_study")) & (F.col("position") == F.col("_w_pos")), "left")
    mode = F.col("ctl_date_check")
    day = F.to_date("sample_ts")
    base = F.coalesce(
        F.col("prestudy_date"),
        F.when(F.coalesce(F.col("ctl_use_enrolment"), F.lit(False)), F.col("enrol_date")),
    )
    check_start = mode.isin("PRE", "BOTH")
    check_end = mode.isin("OFF", "BOTH")
    start_reason = (
        F.when(base.isNull(), F.lit(config.REASON_PRESTUDY_NULL))
        .when(F.col("ctl_pre_offset").isNotNull() & (day < F.date_add(base, F.col("ctl_pre_offset"))),
              F.lit(config.REASON_BEFORE_PRESTUDY))
    )
    end_reason = F.when(
        F.col("offstudy_date").isNotNull() & F.col("ctl_off_offset").isNotNull()
        & (day > F.date_add(F.col("offstudy_date"), F.col("ctl_off_offset"))),
        F.concat(F.lit("Lab Sample Date is more than "), F.col("ctl_off_offset").cast("string"),
                 F.lit(" days after Off Study Date")),
    )
    reason = F.when(
        F.coalesce(F.col("_w_found"), F.lit(False)) & F.col("sample_ts").isNotNull(),
        F.coalesce(F.when(check_start, start_reason), F.when(check_end, end_reason)),
    )
    return out.withColumn(name, reason).drop("_w_study", "_w_pos", "prestudy_date", "enrol_date",
                                             "offstudy_date", "_w_found")


def rule_analyte_known(rows: DataFrame, dims: Dimensions, analyte: str = "analyte",
                       name: str = "_r_known") -> DataFrame:
    va = dims.analytes.select(F.col("value").alias("_va"), F.lit(True).alias("_va_ok"))
    out = rows.join(va, F.col(analyte) == F.col("_va"), "left")
    reason = F.when(F.col(analyte).isNotNull() & F.col("_va_ok").isNull(), F.lit(config.REASON_ANALYTE_UNKNOWN))
    return out.withColumn(name, reason).drop("_va", "_va_ok")


def rule_single_panel(rows: DataFrame, dims: Dimensions, analyte: str = "analyte",
                      name: str = "_r_panels") -> DataFrame:
    pc = dims.panel_counts.select(F.col("study").alias("_pc_study"), F.col("analyte").alias("_pc_analyte"),
                                  F.col("placements").alias("_pc_n"))
    out = rows.join(pc, (F.col("study") == F.col("_pc_study")) & (F.col(analyte) == F.col("_pc_analyte")), "left")
    reason = F.when(F.coalesce(F.col("_pc_n"), F.lit(0)) > 1, F.lit(config.REASON_SEVERAL_PANELS))
    return out.withColumn(name, reason).drop("_pc_study", "_pc_analyte", "_pc_n")


def rule_mapped(rows: DataFrame, dims: Dimensions, analyte: str = "analyte", panel: str = "panel",
                name: str = "_r_mapped") -> DataFrame:
    keys = dims.placements.select(
        F.col("study").alias("_m_study"), F.col("panel").alias("_m_panel"), F.col("analyte").alias("_m_analyte"),
    ).distinct().withColumn("_m_ok", F.lit(True))
    out = rows.join(
        keys,
        (F.col("study") == F.col("_m_study")) & (F.col(panel) == F.col("_m_panel"))
        & (F.col(analyte) == F.col("_m_analyte")),
        "left",
    )
    reason = (
        F.when(F.col(analyte).isNull(), F.lit(config.REASON_UNMAPPED))
        .when(F.col(panel).isNotNull() & (F.col(panel) != config.OTHER_LABS_PANEL) & F.col("_m_ok").isNull(),
              F.lit(config.REASON_NOT_IN_PANEL))
    )
    return out.withColumn(name, reason).drop("_m_study", "_m_panel", "_m_analyte", "_m_ok")


def rule_form(rows: DataFrame, dims: Dimensions, panel: str = "panel", subset: str = "subset",
              name: str = "_r_form") -> DataFrame:
    f = dims.forms.select(F.col("study").alias("_f_study"), F.col("panel").alias("_f_panel"),
                          F.col("subset").alias("_f_subset"), "_forms", "_needs_time", "_active")
    out = rows.join(
        f,
        (F.col("study") == F.col("_f_study")) & (F.col(panel) == F.col("_f_panel"))
        & (F.col(subset) == F.col("_f_subset")),
        "left",
    )
    reason = (
        F.when(F.coalesce(F.col("_forms"), F.lit(0)) > 1, F.lit(config.REASON_SEVERAL_FORMS))
        .when(F.coalesce(F.col("_needs_time"), F.lit(False)), F.lit(config.REASON_FORM_NEEDS_TIME))
        .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit(config.REASON_NO_ACTIVE_BOOK))
    )
    return out.withColumn(name, reason).drop("_f_study", "_f_panel", "_f_subset", "_forms", "_needs_time",
                                             "_active")


def rule_unit(rows: DataFrame, dims: Dimensions, unit: str = "unit", name: str = "_r_unit") -> DataFrame:
    vu = dims.units.select(F.col("value").alias("_vu"), F.lit(True).alias("_vu_ok"))
    out = rows.join(vu, strip(F.col(unit)) == F.col("_vu"), "left")
    reason = F.when(~is_blank(unit) & F.col("_vu_ok").isNull(), F.lit(config.REASON_INVALID_UNIT))
    return out.withColumn(name, reason).drop("_vu", "_vu_ok")


def rule_qualifier(rows: DataFrame, dims: Dimensions, panel: str = "panel", name: str = "_r_qual") -> DataFrame:
    rows = with_controls(rows, dims.controls)
    q = dims.qualifiers.select(F.col("study").alias("_q_study"), F.col("panel").alias("_q_panel"),
                               F.col("qualifying_value").alias("_q_value"), F.lit(True).alias("_q_ok"))
    out = rows.join(
        q,
        (F.col("study") == F.col("_q_study")) & (F.col(panel) == F.col("_q_panel"))
        & (F.col("qualifying_value") == F.col("_q_value")),
        "left",
    )
    reason = F.when(
        F.coalesce(F.col("ctl_use_qualifier"), F.lit(False)) & F.col("_q_ok").isNull(),
        F.lit(config.REASON_INVALID_QUALIFIER),
    )
    return out.withColumn(name, reason).drop("_q_study", "_q_panel", "_q_value", "_q_ok")


def rule_double_mapped(rows: DataFrame, dims: Dimensions, name: str = "_r_double") -> DataFrame:
    return map_ops.double_mapped_reason(rows, dims.test_map, name)


# --- placement steps used inside the chain ------------------------------------------


def place_on_panel(rows: DataFrame, dims: Dimensions, analyte: str = "analyte") -> DataFrame:
    """Add ``placed_panel``, ``placed_subset``, ``placed_visit`` for rows whose analyte has
    exactly one placement; the visit is the earliest, unless the study supplies visits."""
    rows = with_controls(rows, dims.controls)
    pc = dims.panel_counts.filter(F.col("placements") == 1).select(
        F.col("study").alias("_pp_study"), F.col("analyte").alias("_pp_analyte"),
        F.col("panel").alias("placed_panel"), F.col("subset").alias("placed_subset"),
    )
    first_visit = dims.placements.groupBy("study", "panel", "subset", "analyte").agg(
        F.min_by("visit", F.struct("visit_order", "visit")).alias("_pv_visit")
    ).select(F.col("study").alias("_pv_study"), F.col("panel").alias("_pv_panel"),
             F.col("subset").alias("_pv_subset"), F.col("analyte").alias("_pv_analyte"), "_pv_visit")
    out = rows.join(pc, (F.col("study") == F.col("_pp_study")) & (F.col(analyte) == F.col("_pp_analyte")), "left")
    out = out.join(
        first_visit,
        (F.col("study") == F.col("_pv_study")) & (F.col("placed_panel") == F.col("_pv_panel"))
        & (F.col("placed_subset") == F.col("_pv_subset")) & (F.col(analyte) == F.col("_pv_analyte")),
        "left",
    )
    keep_own = F.col("ctl_find_visit") == F.lit(False)
    visit = F.when(F.col("placed_panel").isNotNull(),
                   F.when(keep_own, F.col("visit")).otherwise(F.col("_pv_visit")))
    return out.withColumn("placed_visit", visit).drop(
        "_pp_study", "_pp_analyte", "_pv_study", "_pv_panel", "_pv_subset", "_pv_analyte", "_pv_visit"
    )


def other_labs(rows: DataFrame, dims: Dimensions, analyte: str = "analyte", panel: str = "panel",
               name: str = "_r_other") -> DataFrame:
    """Route mapped rows without a panel to the catch-all panel, or reject them.

    Adds ``other_panel``, ``other_subset``, ``other_visit`` and the reason column.
    """
    rows = with_controls(rows, dims.controls)
    todo = F.col(analyte).isNotNull() & F.col(panel).isNull()
    allowed = F.coalesce(F.col("ctl_load_other"), F.lit(False))
    return rows.withColumns({
        "other_panel": F.when(todo & allowed, F.lit(config.OTHER_LABS_PANEL)),
        "other_subset": F.when(todo & allowed, F.lit(config.OTHER_LABS_SUBSET)),
        "other_visit": F.when(todo & allowed, F.lit(config.OTHER_LABS_VISIT)),
        name: F.when(todo & ~allowed, null_safe_concat(
            F.lit("Study/Lab "), F.col("study"), F.lit("/"), F.col("laboratory"),
            F.lit(' does not load "Other Labs".'))),
    })


# --- single checks ------------------------------------------------------------------


def rejected(rows: DataFrame, reason_col: str) -> DataFrame:
    return rows.filter(F.col(reason_col).isNotNull()).select("record_id", F.col(reason_col).alias("reason"))


# --- the chain ----------------------------------------------------------------------

# Reason columns in the order the rules are evaluated; the first non-NULL one wins.
CHAIN_ORDER = (
    "_r_open", "_r_bound", "_r_repeat", "_r_required", "_r_blocked", "_r_window",
    "_r_known", "_r_double", "_r_panels", "_r_other", "_r_mapped", "_r_form", "_r_unit", "_r_qual",
)


def validate(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Run the ordered rule chain over ledger rows with status N.

    Analytes are mapped, results placed on panels (or the catch-all panel) and units
    relabelled on the way, so later rules see the mapped values. Every row comes out
    with status E and its first reason, or N with reason NULL and its placement.
    """
    r = with_controls(rows, dims.controls)
    r = rule_study_open(r, dims)
    r = rule_clean_and_bound(r)
    r = rule_repeat_enrolment(r, dims)
    r = rule_required(r)
    r = rule_blocklists(r)
    r = rule_date_window(r, dims)
    r = map_ops.mapped_analyte(r, dims.maps)
    r = r.withColumn("analyte", F.col("mapped_analyte")).drop("mapped_analyte")
    r = rule_analyte_known(r, dims)
    r = rule_double_mapped(r, dims)
    r = rule_single_panel(r, dims)
    r = place_on_panel(r, dims)
    r = r.withColumns({
        "panel": F.coalesce("placed_panel", "panel"),
        "subset": F.coalesce("placed_subset", "subset"),
        "visit": F.when(F.col("placed_panel").isNotNull(), F.col("placed_visit")).otherwise(F.col("visit")),
    }).drop("placed_panel", "placed_subset", "placed_visit")
    r = other_labs(r, dims)
    r = r.withColumns({
        "panel": F.coalesce("panel", "other_panel"),
        "subset": F.coalesce("subset", "other_subset"),
        "visit": F.when(F.col("other_panel").isNotNull(), F.col("other_visit")).otherwise(F.col("visit")),
    }).drop("other_panel", "other_subset", "other_visit")
    r = rule_mapped(r, dims)
    r = rule_form(r, dims)
    r = map_ops.normalized_unit(r, dims.unit_map)
    r = rule_unit(r, dims)
    r = rule_qualifier(r, dims)
    reason = F.coalesce(*[F.col(c) for c in CHAIN_ORDER])
    out = r.withColumns({
        "reason": reason,
        "status": F.when(reason.isNotNull(), F.lit(config.ST_ERROR)).otherwise(F.lit(config.ST_NEW)),
    })
    return drop_controls(out.drop(*CHAIN_ORDER, "unit_conflict"))
