"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from labrador.functions.text import (
    blank_to_null,
    clean_enrolment_patient,
    clean_feed_patient,
    is_blank,
    like_any,
    null_safe_concat,
    strip_all_space_and_dashes,
    trimmed_or_null,
)
from labrador.functions.times import parse_dd_mon_rr, parse_hhmm, parse_iso_seconds, to_minute
from labrador.functions.dims import bounded_broadcast
from labrador.functions.ranking import ranked_within

__all__ = [
    "blank_to_null",
    "bounded_broadcast",
    "clean_enrolment_patient",
    "clean_feed_patient",
    "is_blank",
    "like_any",
    "null_safe_concat",
    "parse_dd_mon_rr",
    "parse_hhmm",
    "parse_iso_seconds",
    "ranked_within",
    "strip_all_space_and_dashes",
    "to_minute",
    "trimmed_or_null",
]
