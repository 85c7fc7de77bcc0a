"""Effective loading controls per (study, laboratory).

A study's own row leaves settings blank to inherit them: first from the ``ALL`` row of
the same laboratory, then from the ``ALL`` row of the default laboratory. The stop flag
is never inherited (blank means loading) and a blank visit-finding switch means on.
A study with no row of its own takes every ``ALL`` row whole.

The controls table is a fixed dimension; the study list comes from the roster and is
reduced to distinct values before it meets the controls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.dims import bounded_broadcast

SETTINGS = (
    "stop", "load_other", "review", "name_is_analyte", "find_visit", "allow_repeat",
    "use_qualifier", "date_check", "pre_offset", "off_offset", "use_enrolment", "map_version",
)
# Settings that are not inherited from the ALL rows.
NOT_INHERITED = {"stop": False, "find_visit": True}


def effective_controls(studies: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per (study, laboratory) of each study in ``studies`` (column ``study``).

    Columns: study, laboratory, then the settings of the controls table. The ``ALL``
    rows are looked up by key (study ``ALL``, and laboratory ``CDW`` for the last
    fallback) with broadcast equi-joins against the fixed controls table.
    """
    ctl = controls.select("study", "laboratory", *SETTINGS).distinct()
    defaults = ctl.filter(F.col("study") == config.DEFAULT_STUDY)
    lab_default = bounded_broadcast(defaults.select(
        F.col("study").alias("_lab_study"), F.col("laboratory").alias("_lab_laboratory"),
        *[F.col(s).alias(f"_lab_{s}") for s in SETTINGS]))
    base_default = bounded_broadcast(defaults.filter(F.col("laboratory") == config.DEFAULT_LABORATORY).select(
        F.col("study").alias("_base_study"), *[F.col(s).alias(f"_base_{s}") for s in SETTINGS]))
    wanted = studies.select("study").where(F.col("study").isNotNull()).distinct()
    wanted = wanted.filter(F.col("study") != config.DEFAULT_STUDY)

    own = ctl.filter(F.col("study") != config.DEFAULT_STUDY).join(
        bounded_broadcast(wanted), "study", "left_semi"
    )
    inherit_from = F.lit(config.DEFAULT_STUDY)
    resolved = (
        own.join(lab_default, (inherit_from == F.col("_lab_study"))
                 & (F.col("laboratory") == F.col("_lab_laboratory")), "left")
        .join(base_default, inherit_from == F.col("_base_study"), "left")
    )
    cols = []
    for s in SETTINGS:
        if s in NOT_INHERITED:
            cols.append(F.coalesce(F.col(s), F.lit(NOT_INHERITED[s])).alias(s))
        else:
            cols.append(F.coalesce(F.col(s), F.col(f"_lab_{s}"), F.col(f"_base_{s}")).alias(s))
    with_own = resolved.select("study", "laboratory", *cols)

    # Each study without rows of its own takes every ALL row, looked up by study 'ALL'.
    without = wanted.join(own.select("study").distinct(), "study", "left_anti")
    copied = without.join(lab_default, inherit_from == F.col("_lab_study")).select(
        "study", F.col("_lab_laboratory").alias("laboratory"), *[F.col(f"_lab_{s}").alias(s) for s in SETTINGS]
    )
    return with_own.unionByName(copied)


def own_stop_flags(controls: DataFrame) -> DataFrame:
    """(study, laboratory) pairs whose own controls row stops loading."""
    return (
        controls.filter((F.col("study") != config.DEFAULT_STUDY) & F.coalesce(F.col("stop"), F.lit(False)))
        .select("study", "laboratory")
        .distinct()
    )
