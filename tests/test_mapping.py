"""Filling unmapped observation tests from warehouse mappings, on a made-up test map."""

from __future__ import annotations

from labrador.operators import mapping

SCHEMA = ("test_id string, test_code string, test_name string, laboratory string, map_version string, "
          "analyte string, ec_id long")
ROWS = [
    # warehouse tests; 501 and 502 share an equivalence class
    ("500", "NA1", "Sodium serum", "CDW", "V1", "SODIUM", None),
    ("501", "K1", "Potassium", "CDW", "V1", None, 7),
    ("502", "K2", "Potassium whole blood", "CDW", "V1", "POTASSIUM", 7),
    # observation gaps: one by code and 30-character name, one through the crosswalk, one not at all
    ("900", "NA1", "Sodium serum", "OBS", "V1", None, None),
    ("901", "K1", "Potassium", "OBS", "V1", None, None),
    ("902", "ZZ", "Unknown thing", "OBS", "V1", None, None),
    ("903", "NA1", "Sodium serum", "OBS", "V2", None, None),
]


def test_inherit_mappings(spark):
    test_map = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.test_id, r.analyte, r.filled_by) for r in mapping.inherit_mappings(test_map).collect()}
    assert got == {("900", "SODIUM", "CODE_AND_NAME"), ("901", "POTASSIUM", "CROSSWALK")}
