"""Text rules of the source systems.

Feeds send ``' '`` for empty fields and the forms database treats an empty string as
NULL, so a trimmed empty value becomes NULL wherever a value is stored. Patient ids
arrive unpadded or with dashes; they compare after trimming and zero-padding to 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATIENT_ID_WIDTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, else the value unchanged."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.trim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


def pad_patient(c: Column) -> Column:
    """Patient id left-padded with zeros to 7 characters; longer ids stay whole."""
    return F.when(F.length(c) < PATIENT_ID_WIDTH, F.lpad(c, PATIENT_ID_WIDTH, "0")).otherwise(c)


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return blank_to_null(strip(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def clean_feed_patient(c: Column | str) -> Column:
    """Feed patient id: trimmed and left-padded with zeros to 7 characters."""
    return pad_patient(strip(c))


def clean_enrolment_patient(c: Column | str) -> Column:
    """Enrolment patient id: dashes dropped, trimmed, left-padded with zeros to 7."""
    return pad_patient(strip(F.regexp_replace(_col(c), "-", "")))


def strip_all_space_and_dashes(c: Column | str) -> Column:
    """Id with every dash and white-space character removed."""
    return F.regexp_replace(_col(c), r"[\s-]", "")


def null_safe_concat(*parts: Column | str) -> Column:
    """Concatenation in which a NULL part counts as empty text, as the forms database does."""
    cols = [F.coalesce(_col(p).cast("string"), F.lit("")) if not isinstance(p, str) else F.lit(p) for p in parts]
    return F.concat(*cols)


def like_any(c: Column | str, patterns: list[str] | tuple[str, ...]) -> Column:
    """True when the value matches any SQL LIKE pattern (case-sensitive); NULL never matches."""
    c = _col(c)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(c.like(p), F.lit(False))
    return cond
