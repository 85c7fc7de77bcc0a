"""Date and time text of the feeds, parsed with built-in expressions.

Every parser returns NULL for text it cannot read, so callers set such rows aside
instead of failing the run. Sample times are kept to the minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from labrador.functions.text import strip

# Three-letter English month names, in calendar order.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 50

_DD_MON_RR = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
_HHMM = r"^\d{1,4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zoneless(moment: dt.datetime | str) -> Column:
    """A given time as a literal without a zone, whatever the session's zone is."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def _month_number(mon: Column) -> Column:
    expr = F.lit(None).try_cast("int")
    for i, name in reversed(list(enumerate(MONTHS, start=1))):
        expr = F.when(F.upper(mon) == name, F.lit(i)).otherwise(expr)
    return expr


def parse_dd_mon_rr(c: Column | str) -> Column:
    """``DD-MON-RR`` text to a date; NULL when absent, malformed or not a real day.

    Surrounding white space is ignored, the month is matched in any case and a
    two-digit year below 50 is read as 20xx, otherwise as 19xx.
    """
    t = strip(c)
    ok = t.rlike(_DD_MON_RR)
    day = F.regexp_extract(t, _DD_MON_RR, 1).try_cast("int")
    month = _month_number(F.regexp_extract(t, _DD_MON_RR, 2))
    yy = F.regexp_extract(t, _DD_MON_RR, 3).try_cast("int")
    year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok & month.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def parse_hhmm(c: Column | str) -> Column:
    """``HMM``/``HHMM`` text to minutes after midnight; NULL when malformed or out of range."""
    t = strip(c)
    padded = F.lpad(t, 4, "0")
    hours = F.substring(padded, 1, 2).try_cast("int")
    minutes = F.substring(padded, 3, 2).try_cast("int")
    ok = t.rlike(_HHMM) & (hours <= 23) & (minutes <= 59)
    return F.when(ok, hours * 60 + minutes)


def combine_date_minutes(day: Column, minutes: Column) -> Column:
    """A date plus minutes after midnight as a zone-less timestamp."""
    return F.when(
        day.isNotNull() & minutes.isNotNull(),
        F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"), F.lit(0),
        ),
    )


def parse_iso_seconds(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MI:SS[.ffffff]`` text to a timestamp with the fraction dropped."""
    t = F.regexp_replace(strip(c), r"\.\d*$", "")
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), t.try_cast("timestamp_ntz"))


def to_minute(c: Column | str) -> Column:
    """A timestamp cut to the minute, keeping its zone-less type."""
    c, none = _col(c).cast("timestamp_ntz"), F.lit(0)
    return c - F.make_dt_interval(none, none, none, F.extract(F.lit("SECOND"), c))


# Text formats of sample and report times in the feeds.
FEED_TIME_FORMATS = ("MON_DD_YYYY_AMPM", "ISO", "YYYYMMDD", "MMDDRRHH24MI", "DD_MON_RR")


def _pivot_year(yy: Column) -> Column:
    """Two-digit year: 00-49 is 2000-2049, 50-99 is 1950-1999."""
    y = yy.cast("int")
    return F.when(y < CENTURY_PIVOT, y + 2000).otherwise(y + 1900)


def parse_feed_time(c: Column | str, fmt: str) -> Column:
    """Timestamp of feed time text in one of ``FEED_TIME_FORMATS``; NULL when it does not parse.

    MON_DD_YYYY_AMPM: ``Jan  5 2024 10:15:30:000AM`` (milliseconds dropped);
    ISO: ``YYYY-MM-DD HH:MI:SS`` with any fraction dropped; YYYYMMDD: the date prefix;
    MMDDRRHH24MI: ten digits with a two-digit year; DD_MON_RR: ``05-JAN-24``.
    """
    c = strip(c)
    if fmt == "MON_DD_YYYY_AMPM":
        m = F.regexp_extract(c, r"^([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?::\d{1,3})?\s*([AaPp][Mm])$", 0)
        norm = F.regexp_replace(F.regexp_replace(m, r":\d{1,3}\s*([AaPp][Mm])$", " $1"), r"\s+", " ")
        return F.when(m != "", F.try_to_timestamp(F.initcap(norm), F.lit("MMM d yyyy h:mm:ss a")).cast("timestamp_ntz"))
    if fmt == "ISO":
        return parse_iso_seconds(c)
    if fmt == "YYYYMMDD":
        return F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d).*$", "$1-$2-$3").try_cast("timestamp_ntz")
    if fmt == "MMDDRRHH24MI":
        ok = c.rlike(r"^\d{10}$")
        text = F.concat(_pivot_year(F.substring(c, 5, 2)).cast("string"), F.regexp_replace(c, r"^(..)(..)..(..)(..)$", "-$1-$2 $3:$4:00"))
        return F.when(ok, text.try_cast("timestamp_ntz"))
    if fmt == "DD_MON_RR":
        return parse_dd_mon_rr(c).cast("timestamp_ntz")
    raise ValueError(f"unknown feed time format {fmt!r}")


def parse_hospital_time(c: Column | str) -> Column:
    """``Mar  4 2024 10:05:00:000AM`` as a time without a zone, milliseconds dropped; else NULL."""
    pattern = r"^([A-Z][a-z]{2}) +(\d{1,2}) (\d{4}) +(\d{1,2}:\d{2}:\d{2}):\d{3}([AP]M)$"
    # Read as UTC, where no hour is skipped or repeated.
    utc = F.try_to_timestamp(F.regexp_replace(_col(c), pattern, "$1 $2 $3 $4 $5Z"), F.lit("MMM d yyyy h:mm:ss aX"))
    none = F.lit(0)
    return zoneless("1970-01-01") + F.make_dt_interval(none, none, none, F.unix_seconds(utc))
