"""Band boundaries and precedence of toxicity grading, on hand-made results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labrador.operators import grading
from labrador.sources.tables import read_table

SCHEMA = "record_id long, analyte string, unit string, result string, normal_range string"

CASES = [
    # upper-normal multiples: (1, 2.5] x ULN is grade 1, above 20 x ULN grade 4
    (1, "ALK_PHOS", "U/L", "250", "40-100", "1"),
    (2, "ALK_PHOS", "u/l", "250.5", "40-100", "2"),
    (3, "ALK_PHOS", "U/L", "2001", "40-100", "4"),
    (4, "ALK_PHOS", "U/L", "80", "40-100", "0"),
    (5, "ALK_PHOS", "U/L", "30", "40-100", "-2"),
    (6, "ALK_PHOS", "MG/DL", "300", "40-100", "-1"),
    (7, "ALK_PHOS", "U/L", "POSITIVE", "40-100", "-1"),
    (8, "ALK_PHOS", "U/L", "300", None, "-1"),
    # two-sided absolute bands
    (9, "POTASSIUM", "MEQ/L", "5.5", "3.5-5.0", "1"),
    (10, "POTASSIUM", "MEQ/L", "2.4", "3.5-5.0", "4"),
    (11, "POTASSIUM", "MEQ/L", "2.5", "3.5-5.0", "3"),
    (12, "SODIUM", "MMOL/L", "161", "135-145", "4"),
    # low side with absolute cut points
    (13, "HEMOGLOBIN", "G/DL", "10", "12-17", "1"),
    (14, "HEMOGLOBIN", "G/DL", "9.99", "12-17", "2"),
    (15, "HEMOGLOBIN", "G/DL", "6.4", "12-17", "4"),
    (16, "HEMOGLOBIN", "G/DL", "18", "12-17", "-2"),
    # lower-normal fractions
    (17, "FIBRINOGEN", "MG/DL", "150", "200-400", "1"),
    (18, "FIBRINOGEN", "MG/DL", "49", "200-400", "4"),
    # analytes without bands are not graded
    (19, "GLUCOSE_UNKNOWN", "MG/DL", "500", "70-110", None),
    # inclusive ranges leave gaps that grade nothing beyond the direction check
    (20, "ALBUMIN_SERUM", "G/DL", "2.95", "3.5-5.0", None),
    (21, "ALBUMIN_SERUM", "G/DL", "2.9", "3.5-5.0", "2"),
    (22, "GLUCOSE", "MG/DL", "501", "70-110", "4"),
    (23, "GLUCOSE", "MG/DL", "54.9", "70-110", "2"),
    (24, "PH", None, "7.2", "7.35-7.45", "3"),
    (25, "PH", "U", "7.2", "7.35-7.45", "-1"),
    (26, "MAGNESIUM", "MG/DL", "1.0", "1.6-2.6", None),
    (27, "LYMPHOCYTES_ABS", "K/UL", "0.2", "1.0-4.8", "3"),
    (28, "URIC_ACID", "MG/DL", "10.5", "3.0-7.0", "4"),
]


@pytest.fixture(scope="module")
def graded(spark, small):
    rows = spark.createDataFrame([c[:5] for c in CASES], SCHEMA)
    out = grading.grade_results(rows, read_table(spark, small, "grade_bands")).select("record_id", "grade").collect()
    return {r.record_id: r.grade for r in out}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_grade(graded, case):
    assert graded[case[0]] == case[5]


def test_a_changed_band_changes_the_grade(spark, small):
    bands = read_table(spark, small, "grade_bands")
    stricter = bands.withColumn("to_value", F.when((F.col("analyte") == "ALK_PHOS") & (F.col("grade") == "1"), F.lit(2).cast("decimal(9,4)")).otherwise(F.col("to_value")))
    stricter = stricter.withColumn("from_value", F.when((F.col("analyte") == "ALK_PHOS") & (F.col("grade") == "2"), F.lit(2).cast("decimal(9,4)")).otherwise(F.col("from_value")))
    row = spark.createDataFrame([CASES[0][:5]], SCHEMA)
    assert [grading.grade_results(row, b).first()["grade"] for b in (bands, stricter)] == ["1", "2"]
