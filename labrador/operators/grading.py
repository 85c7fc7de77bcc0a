"""Toxicity grading of lab results against a table of bands.

A band says: for this analyte and unit, a value beyond ``from_value``, up to ``to_value`` (included; NULL
is open), has this grade. It leads away from the normal range: upwards on side HIGH, downwards on side LOW.
Relative ends are multiples of that side's normal limit of the result. Bands may leave gaps.

The table is configuration of a few hundred rows. It is gathered into one row per analyte and broadcast, and
each result picks its unit's bands with array functions, so grading is a map over the results with no shuffle.

Precedence for one result: unknown analyte or NULL indicator gives NULL; indicator
NORMAL gives 0; a unit the analyte is not graded in gives -1; then the lowest matching
band grade (1-4); then indicator NORANG or NONNUM gives -1; then a value abnormal in
a direction that has no bands gives -2; otherwise NULL.

Grades are data for review, not for clinical use without checking the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.functions.dims import bounded_broadcast
from labrador.session import cut_lineage

HIGH, LOW = "HIGH", "LOW"


def bands_by_analyte(bands: DataFrame) -> DataFrame:
    """One row per analyte with its graded units, each with its bands."""
    band = F.struct(F.col("grade").cast("int").alias("grade"), "side", F.col("from_value").cast("double").alias("from_value"), "from_relative",
                    "from_included", F.col("to_value").cast("double").alias("to_value"), "to_relative")
    units = bands.groupBy("analyte", F.upper(F.trim("unit")).alias("unit")).agg(F.collect_list(band).alias("bands"))
    return units.groupBy("analyte").agg(F.collect_list(F.struct("unit", "bands")).alias("variants"))


def _in_band(b: Column, v: Column, low: Column, high: Column) -> Column:
    upwards = b["side"] == HIGH
    limit = F.when(upwards, high).otherwise(low)
    start, end = (F.when(b[f"{e}_relative"], b[f"{e}_value"] * limit).otherwise(b[f"{e}_value"]) for e in ("from", "to"))
    beyond = F.when(upwards, v > start).otherwise(v < start) | (b["from_included"] & (v == start))
    return F.coalesce(beyond & (b["to_value"].isNull() | F.when(upwards, v <= end).otherwise(v >= end)), F.lit(False))


def indicator(value: Column, low: Column, high: Column) -> Column:
    """NONNUM for a non-numeric value, NORANG without a usable range, NORMAL within it,
    else ABNORMAL."""
    return (F.when(value.isNull(), F.lit("NONNUM"))
            .when(low.isNull() | high.isNull(), F.lit("NORANG"))
            .when((value >= low) & (value <= high), F.lit("NORMAL"))
            .otherwise(F.lit("ABNORMAL")))


def grade_results(results: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``value``, ``normal_low``, ``normal_high``, ``indicator`` and ``grade`` (string).

    ``results`` needs analyte, unit, result and normal_range (``low-high`` text); ``bands`` is the band table.
    """
    pattern = r"^\s*(-?[0-9]*\.?[0-9]+)\s*-\s*([0-9]*\.?[0-9]+)\s*$"
    r = results.select(
        "*",
        F.trim("result").try_cast("double").alias("value"),
        F.nullif(F.regexp_extract("normal_range", pattern, 1), F.lit("")).try_cast("double").alias("normal_low"),
        F.nullif(F.regexp_extract("normal_range", pattern, 2), F.lit("")).try_cast("double").alias("normal_high"),
    )
    r = r.withColumn("indicator", indicator(F.col("value"), F.col("normal_low"), F.col("normal_high")))
    b = cut_lineage(bands_by_analyte(bands)).withColumnRenamed("analyte", "_g_analyte")
    out = r.join(bounded_broadcast(b), F.col("analyte") == F.col("_g_analyte"), "left")
    unit_u = F.upper(F.trim("unit"))
    out = out.withColumn("_variant", F.try_element_at(
        F.filter("variants", lambda x: x["unit"].eqNullSafe(unit_u)), F.lit(1)))
    out = out.withColumn("_bands", F.col("_variant.bands"))
    v, lo, hi = F.col("value"), F.col("normal_low"), F.col("normal_high")
    hit = F.array_min(F.transform(F.filter("_bands", lambda x: _in_band(x, v, lo, hi)), lambda x: x["grade"]))
    def has(side: str) -> Column:
        return F.exists("_bands", lambda x: x["side"] == side)

    wrong_side = (~has(LOW) & (v < lo)) | (~has(HIGH) & (v > hi))
    ind = F.col("indicator")
    grade = (
        F.when(F.col("_g_analyte").isNull() | ind.isNull(), F.lit(None))
        .when(ind == "NORMAL", F.lit("0"))
        .when(F.col("_bands").isNull(), F.lit("-1"))
        .when(hit.isNotNull(), hit.cast("string"))
        .when(ind.isin("NORANG", "NONNUM"), F.lit("-1"))
        .when(F.coalesce(wrong_side, F.lit(False)), F.lit("-2"))
    )
    return out.withColumn("grade", grade.cast("string")).drop("_g_analyte", "variants", "_variant", "_bands")


def toxicity_shifts(graded: DataFrame, windows: DataFrame) -> DataFrame:
    """Positions per study and analyte by grade before enrolment and worst grade after it.

    ``graded`` holds loaded results with their grade, ``windows`` the enrolment date of each
    position. The grade before is that of the latest sample up to the enrolment day; without
    a sample on one side the grade there is NONE.
    """
    rows = graded.where(F.col("grade").between("0", "4")).join(windows.where("enrol_date is not null"), ["study", "position"])
    before = F.to_date("sample_ts") <= F.col("enrol_date")
    shifts = rows.groupBy("study", "position", "analyte").agg(
        F.max(F.when(before, F.struct("sample_ts", "grade")))["grade"].alias("baseline_grade"), F.max(F.when(~before, F.col("grade"))).alias("worst_grade"))
    return shifts.fillna("NONE", ["baseline_grade", "worst_grade"]).groupBy("study", "analyte", "baseline_grade", "worst_grade").agg(
        F.count(F.lit(1)).alias("positions"))
