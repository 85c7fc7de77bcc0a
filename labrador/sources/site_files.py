"""Comma-separated files keyed in by partner sites.

Fields are optionally quoted; a line may stop early, its missing trailing fields being
NULL. A line with more fields than its layout, or an unbalanced quote, is set aside as
bad instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrador.functions.text import pad_patient
from labrador.functions.times import combine_date_minutes, parse_dd_mon_rr, parse_hhmm

# Field order of each site file layout.
LAYOUTS = {
    "manual": ("patient_id", "date_raw", "time_raw", "test_name", "result", "unit", "range"),
    "manual_with_visit": ("patient_id", "date_raw", "time_raw", "test_name", "result", "unit", "range", "visit"),
    "partner_results": ("patient_id", "analyte", "test_id", "test_name", "long_name", "date_raw", "time_raw",
                        "result", "hi_low", "range", "unit"),
    "partner_test_map": ("test_id", "analyte", "test_code", "test_name", "laboratory"),
}


def read_site_csv(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """(rows, bad rows) of the site files under ``path`` in the named layout; bad rows keep
    what could be parsed and the raw ``line``.

    Lines are parsed against the layout plus one spare field: a value in the spare field
    means the line is too long. Short lines parse with NULL trailing fields.
    """
    fields = LAYOUTS[layout]
    wide = ", ".join(f"f{i} string" for i in range(len(fields) + 1))
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select(F.col("value").alias("line"),
                          F.from_csv("value", wide, {"quote": '"', "escape": '"'}).alias("p"))
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    bad = F.col(f"p.f{len(fields)}").isNotNull() | (quotes % 2 == 1)
    out = parsed.select(*[F.col(f"p.f{i}").alias(f) for i, f in enumerate(fields)], "line", bad.alias("_is_bad"))
    rows = out.filter(~F.col("_is_bad")).drop("line", "_is_bad")
    rejects = out.filter(F.col("_is_bad")).drop("_is_bad")
    return rows, rejects


# A comma and the field after it: in double quotes, plain, or empty.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def parse_partner_results(lines: DataFrame, *also: str) -> DataFrame:
    """Result lines of a partner site (``line_id``, ``line``) in the ledger layout, with the columns ``also``.

    ``bad`` marks lines with an open quote, too many fields, a time that cannot be read, or
    no patient or test. Their other columns are NULL.
    """
    text = F.concat(F.lit(","), F.col("line"))
    fields = F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1)), lambda x: F.nullif(F.when(
        x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x), F.lit("")))
    # Where quotes do not pair up, the fields found are not the whole line.
    whole = F.array_join(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(0)), "") == text
    layout = LAYOUTS["partner_results"]
    raw = lines.select("line_id", *also, whole.alias("_whole"), fields.alias("f")).select(
        "line_id", *also, "_whole", F.size("f").alias("_size"), *(F.get("f", F.lit(k)).alias(c) for k, c in enumerate(layout)))
    raw = raw.withColumn("sample_ts", combine_date_minutes(parse_dd_mon_rr("date_raw"), parse_hhmm("time_raw")))
    good = F.coalesce(F.col("_whole") & (F.col("_size") <= len(layout)), F.lit(False))
    for c in ("sample_ts", "patient_id", "test_id"):
        good = good & F.col(c).isNotNull()
    values = {
        "patient_id": pad_patient(F.replace("patient_id", F.lit("-"), F.lit(""))), "analyte": F.col("analyte"), "test_id": F.col("test_id"),
        "test_code": F.col("test_name"), "test_name": F.col("test_name"), "long_name": F.col("long_name"), "sample_ts": F.col("sample_ts"),
        "result": F.col("result"), "unit": F.col("unit"), "normal_range": F.col("range"), "laboratory": F.lit("PARTNER"), "status": F.lit("N"),
    }
    return raw.select("line_id", *also, (~good).alias("bad"), *(F.when(good, v).alias(c) for c, v in values.items()))
