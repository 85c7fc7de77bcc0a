"""Site date and time text, including malformed and missing values."""

from __future__ import annotations

import datetime as dt

from labrador.functions import times
from labrador.operators import ingest

ROWS = [
    (1, "05-JAN-24", "930", dt.datetime(2024, 1, 5, 9, 30)),
    (2, " 05-jan-24 ", "0930", dt.datetime(2024, 1, 5, 9, 30)),
    (3, "01-JAN-49", "2359", dt.datetime(2049, 1, 1, 23, 59)),
    (4, "01-JAN-50", "0000", dt.datetime(1950, 1, 1, 0, 0)),
    (5, "29-FEB-24", "1200", dt.datetime(2024, 2, 29, 12, 0)),
    (6, "30-FEB-24", "1200", None),
    (7, "05-JAN-24", "2400", None),
    (8, "05-JAN-24", "1260", None),
    (9, "05-JAN-24", "12:30", None),
    (10, "2024/01/05", "1200", None),
    (11, None, "1200", None),
    (12, "05-JAN-24", "", None),
    (13, "05-XYZ-24", "1200", None),
]


def test_parse_manual_times(spark):
    hold = spark.createDataFrame([(r[0], r[1], r[2]) for r in ROWS], "record_id long, date_raw string, time_raw string")
    got = {r.record_id: (r.sample_ts, r.bad) for r in ingest.parse_manual_times(hold).collect()}
    for record_id, _, _, want in ROWS:
        assert got[record_id] == (want, want is None), record_id


FEED_TIMES = [
    ("MON_DD_YYYY_AMPM", "Jan  5 2024 10:15:30:000AM", dt.datetime(2024, 1, 5, 10, 15, 30)),
    ("MON_DD_YYYY_AMPM", "DEC 31 2023  1:02:03:123PM", dt.datetime(2023, 12, 31, 13, 2, 3)),
    ("ISO", "2024-03-05 07:08:09.123456", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("YYYYMMDD", "20240305 ignored", dt.datetime(2024, 3, 5)),
    ("MMDDRRHH24MI", "0305241730", dt.datetime(2024, 3, 5, 17, 30)),
    ("MMDDRRHH24MI", "0305991730", dt.datetime(1999, 3, 5, 17, 30)),
    ("MMDDRRHH24MI", "1305241730", None),
    ("DD_MON_RR", "05-mar-24", dt.datetime(2024, 3, 5)),
    ("ISO", "2024-02-30 00:00:00", None),
]


def test_feed_time_formats(spark):
    for i, (fmt, text, want) in enumerate(FEED_TIMES):
        rows = spark.createDataFrame([(i, text)], "id long, t string")
        good, bad = ingest.normalize_feed_times(rows, "t", fmt)
        got = [r.sample_ts for r in good.collect()]
        assert got == ([want] if want is not None else []), (fmt, text)
        assert bad.count() == (0 if want is not None else 1), (fmt, text)


def test_site_csv_short_rows_are_good(spark, tmp_path):
    from labrador.sources.site_files import read_site_csv

    # Made-up site file: a quoted field, a short row, a long row and an unclosed quote.
    path = tmp_path / "site.csv"
    path.write_text('1000001,05-JAN-24,930,"Sodium, serum",140,mmol/L,135-145\n'
                    "1000002,05-JAN-24,1000,Potassium\n"
                    "1000003,05-JAN-24,1000,K,4.1,mmol/L,3.5-5.0,extra\n"
                    '"1000004,05-JAN-24,1000,K,4.1\n')
    rows, bad = read_site_csv(spark, str(path), "manual")
    got = {r.patient_id: (r.test_name, r.result) for r in rows.collect()}
    assert got == {"1000001": ("Sodium, serum", "140"), "1000002": ("Potassium", None)}
    assert bad.count() == 2


def test_times_do_not_depend_on_the_session_zone(spark, small):
    """Half past two on 10 March 2024 does not exist in New York."""
    rows = spark.createDataFrame([("2024-03-10 02:36:41", "0310240236", "Mar 10 2024  2:36:41:000AM")], "iso string, digits string, hospital string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = rows.select(
            times.parse_iso_seconds("iso"), times.to_minute(times.parse_iso_seconds("iso")), times.parse_feed_time("digits", "MMDDRRHH24MI"),
            times.parse_hospital_time("hospital"), times.zoneless(dt.datetime(2024, 3, 10, 2, 36)))
        assert [str(v) for v in found.first()] == ["2024-03-10 02:36:41", "2024-03-10 02:36:00", "2024-03-10 02:36:00", "2024-03-10 02:36:41", "2024-03-10 02:36:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
