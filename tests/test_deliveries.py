"""Partner files, feed audits, catalogue changes and toxicity shifts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from labrador.operators.grading import toxicity_shifts
from labrador.sources.site_files import parse_partner_results


def test_partner_lines(spark):
    lines = [
        '100-0001,GLUCOSE,T1,GLU,"Glucose, ""fasting""",5-MAY-24,930,99,H,70-110,mg/dL',
        "12345678,,T1,GLU,,05-MAY-24,0930",
        '1,GLUCOSE,T1,GLU,"open,05-MAY-24,0930,99',
        "1,GLUCOSE,T1,GLU,x,05-MAY-24,0930,99,,,,more",
        "1,GLUCOSE,T1,GLU,x,31-FEB-24,0930,99",
        ",GLUCOSE,T1,GLU,x,05-MAY-24,0930,99",
        "1,GLUCOSE,,GLU,x,05-MAY-24,0930,99",
        "", None, "," * 50_000,
    ]
    found = parse_partner_results(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).orderBy("line_id").collect()
    assert [r["bad"] for r in found] == [False, False] + [True] * 8
    first, short = found[0], found[1]
    assert (first["patient_id"], first["long_name"], first["result"], first["unit"]) == ("1000001", 'Glucose, "fasting"', "99", "mg/dL")
    assert first["sample_ts"] == dt.datetime(2024, 5, 5, 9, 30) and first["test_code"] == first["test_name"] == "GLU"
    assert (short["patient_id"], short["analyte"], short["result"]) == ("12345678", None, None)
    assert all(v is None for k, v in found[2].asDict().items() if k not in ("line_id", "bad"))


def test_toxicity_before_and_after_enrolment(spark):
    day = [dt.datetime(2024, 5, d, 8) for d in range(1, 6)]
    rows = [("S", "1", day[0], "NA", "3"), ("S", "1", day[1], "NA", "1"), ("S", "1", day[1], "NA", "2"), ("S", "1", day[3], "NA", "4"), ("S", "1", day[4], "NA", "0"),
            ("S", "2", day[3], "NA", "1"), ("S", "3", day[3], "NA", "1"), ("S", "2", day[0], "K", "-1"), ("S", "9", day[0], "K", "1")]
    windows = [("S", "1", day[1].date()), ("S", "2", day[1].date()), ("S", "3", day[1].date()), ("S", "9", None)]
    found = toxicity_shifts(spark.createDataFrame(rows, "study string, position string, sample_ts timestamp_ntz, analyte string, grade string"),
                            spark.createDataFrame(windows, "study string, position string, enrol_date date"))
    assert {tuple(r) for r in found.collect()} == {("S", "NA", "2", "4", 1), ("S", "NA", "NONE", "1", 2)}
