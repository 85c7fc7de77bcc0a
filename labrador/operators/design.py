"""Study design: placements of analytes on panels and visits, and the vocabularies.

The design is a fixed dimension, flattened once per run to one row per
(study, panel, subset, analyte, visit) and then broadcast to the jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAB_TEST = "LAB TEST"


def active_default_rows(design: DataFrame) -> DataFrame:
    """Rows of active default books on active forms."""
    return design.filter(F.col("book_default") & F.col("book_active") & F.col("form_active"))


def flatten_design(design: DataFrame) -> DataFrame:
    """One placement per (study, panel, subset, analyte, visit) of the active default book.

    Only lab-test questions with a default repeat count; when a key repeats with
    different values the smallest of each is kept.
    """
    rows = active_default_rows(design).filter(
        (F.col("question_type") == LAB_TEST) & F.col("default_repeat").isNotNull()
    )
    return rows.groupBy("study", "panel", "subset", "analyte", "visit").agg(
        F.min("default_repeat").alias("default_repeat"),
        F.min("display_order").alias("display_order"),
        F.min("visit_order").alias("visit_order"),
    )


def valid_analytes(design: DataFrame) -> DataFrame:
    """Distinct valid analyte names (column ``value``)."""
    q = F.col("question")
    return (
        design.filter(
            (F.col("question_type") == LAB_TEST)
            & ~F.col("question_retired")
            & (q != "LPARM")
            & ~q.startswith("LAB_")
        )
        .select(q.alias("value"))
        .distinct()
    )


def valid_units(unit_map: DataFrame) -> DataFrame:
    """Distinct valid unit names (column ``value``)."""
    return unit_map.select(F.col("preferred").alias("value")).where(F.col("value").isNotNull()).distinct()


def lab_vocabularies(design: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Valid analytes and units, as (kind, value) rows; compared case-sensitively, untrimmed."""
    return valid_analytes(design).select(F.lit("ANALYTE").alias("kind"), "value").unionByName(
        valid_units(unit_map).select(F.lit("UNIT").alias("kind"), "value")
    )


def panel_placements(placements: DataFrame) -> DataFrame:
    """Number of distinct (panel, subset) placements per (study, analyte)."""
    return placements.groupBy("study", "analyte").agg(
        F.countDistinct("panel", "subset").alias("placements"),
        F.min(F.struct("panel", "subset")).alias("_first"),
    ).select("study", "analyte", "placements", F.col("_first.panel").alias("panel"),
             F.col("_first.subset").alias("subset"))


def audit_design(design: DataFrame) -> DataFrame:
    """Design problems: analytes placed twice in one book, and unknown analyte questions.

    Only non-retired questions of active books are considered.
    """
    live = design.filter(F.col("book_active") & ~F.col("question_retired"))
    twice = (
        live.filter(F.col("analyte").isNotNull())
        .groupBy("study", "book", "analyte")
        .agg(F.countDistinct("panel", "subset").alias("n"))
        .filter(F.col("n") > 1)
        .select("study", "book", F.col("analyte").alias("name"), F.lit("PLACED_TWICE").alias("issue"))
    )
    unknown = (
        live.filter(F.col("question_type") == LAB_TEST)
        .select("study", "book", F.col("question").alias("name"))
        .distinct()
        .join(valid_analytes(design), F.col("name") == F.col("value"), "left_anti")
        .select("study", "book", "name", F.lit("UNKNOWN_ANALYTE").alias("issue"))
    )
    return twice.unionByName(unknown)


def sibling_panels(design: DataFrame) -> DataFrame:
    """Panels of multi-panel active forms, with each panel's first non-derived question."""
    rows = active_default_rows(design).filter(~F.col("derived"))
    per_panel = rows.groupBy("study", "form", "panel", "subset").agg(
        F.min_by("question", F.struct("display_order", "question")).alias("first_question")
    )
    counts = per_panel.groupBy("study", "form").agg(F.count(F.lit(1)).alias("panels"))
    return per_panel.join(counts.filter(F.col("panels") > 1), ["study", "form"]).drop("panels")
