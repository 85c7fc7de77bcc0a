"""Test and unit mapping, and maintenance of the maps.

A local test maps to a standard analyte through the test map of its laboratory:
warehouse tests by map version, falling back to tests of the same equivalence class;
observation tests by version; partner-site tests ignoring version. Maps are fixed
dimensions: each is pre-aggregated to one row per lookup key and broadcast, so a
result row meets at most one map row and ambiguity becomes a count, not a fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labrador import config
from labrador.functions.dims import bounded_broadcast, broadcast_if, fits_broadcast


def test_crosswalk(test_map: DataFrame) -> DataFrame:
    """Mappings that warehouse tests inherit from other tests of their equivalence class.

    One row per (test_id, via_test_id, map_version, analyte); a test never maps through
    itself and chains are not followed. The test map is a fixed dimension and classes
    are small, so the pairs of a class are bounded.
    """
    cdw = test_map.filter((F.col("laboratory") == config.WAREHOUSE_LAB) & F.col("ec_id").isNotNull())
    members = cdw.select("ec_id", "test_id").distinct()
    mapped = cdw.filter(F.col("analyte").isNotNull()).select(
        "ec_id", F.col("test_id").alias("via_test_id"), "map_version", "analyte"
    )
    return (
        members.join(mapped, "ec_id")
        .filter(F.col("test_id") != F.col("via_test_id"))
        .select("test_id", "via_test_id", "map_version", "analyte")
        .distinct()
    )


def direct_counts(test_map: DataFrame) -> DataFrame:
    """Distinct analytes per (test_id, laboratory, map_version), with the smallest one."""
    return test_map.groupBy("test_id", "laboratory", "map_version").agg(
        F.countDistinct("analyte").alias("direct"), F.min("analyte").alias("analyte")
    )


def crosswalk_counts(crosswalk: DataFrame) -> DataFrame:
    """Distinct analytes per (test_id, map_version) through the crosswalk."""
    return crosswalk.groupBy("test_id", "map_version").agg(
        F.countDistinct("analyte").alias("via_crosswalk"), F.min("analyte").alias("analyte")
    )


def count_mappings(test_map: DataFrame) -> DataFrame:
    """Distinct analytes per (test_id, laboratory, map_version).

    Warehouse tests with no direct analyte also report how many the crosswalk offers.
    """
    direct = direct_counts(test_map).drop("analyte")
    via = crosswalk_counts(test_crosswalk(test_map)).select(
        F.col("test_id").alias("_t"), F.col("map_version").alias("_v"), F.col("via_crosswalk").alias("_via")
    )
    joined = direct.join(
        via,
        (F.col("test_id") == F.col("_t")) & (F.col("map_version") == F.col("_v")),
        "left",
    )
    return joined.select(
        "test_id", "laboratory", "map_version", "direct",
        F.when(
            (F.col("laboratory") == config.WAREHOUSE_LAB) & (F.col("direct") == 0),
            F.coalesce(F.col("_via"), F.lit(0)),
        ).otherwise(F.lit(0)).cast("bigint").alias("via_crosswalk"),
    )


class MapLookups:
    """Pre-aggregated, broadcast lookups used to map ledger rows to analytes."""

    def __init__(self, test_map: DataFrame):
        upper_lab = F.upper(F.col("laboratory"))
        versioned = test_map.groupBy("test_id", upper_lab.alias("_lab_u"), "map_version").agg(
            F.countDistinct("analyte").alias("_n"), F.min("analyte").alias("_a")
        )
        versionless = test_map.groupBy("test_id", upper_lab.alias("_lab_u")).agg(
            F.countDistinct("analyte").alias("_n"), F.min("analyte").alias("_a")
        )
        cross = crosswalk_counts(test_crosswalk(test_map))
        # All three are aggregates of the test map; the crosswalk pairs tests within an
        # equivalence class, so it is bounded by the map's rows times the class size and
        # keeps its own check.
        small = fits_broadcast(test_map)
        self.versioned = broadcast_if(versioned, small)
        self.versionless = broadcast_if(versionless, small)
        self.crosswalk = bounded_broadcast(cross) if small else cross


def mapped_analyte(rows: DataFrame, lookups: MapLookups, name: str = "mapped_analyte") -> DataFrame:
    """Add ``name``: the analyte of each row by its study's mapping policy.

    ``rows`` must carry ledger columns and the effective control columns
    (``ctl_found``, ``ctl_name_is_analyte``, ``ctl_map_version``). A row with no
    effective controls keeps its ledger analyte; several candidates give NULL.
    """
    lab_u = F.upper(F.col("laboratory"))
    v = lookups.versioned.select(
        F.col("test_id").alias("_v_test"), F.col("_lab_u").alias("_v_lab"),
        F.col("map_version").alias("_v_ver"), F.col("_n").alias("_v_n"), F.col("_a").alias("_v_a"),
    )
    nv = lookups.versionless.select(
        F.col("test_id").alias("_nv_test"), F.col("_lab_u").alias("_nv_lab"),
        F.col("_n").alias("_nv_n"), F.col("_a").alias("_nv_a"),
    )
    x = lookups.crosswalk.select(
        F.col("test_id").alias("_x_test"), F.col("map_version").alias("_x_ver"),
        F.col("via_crosswalk").alias("_x_n"), F.col("analyte").alias("_x_a"),
    )
    out = (
        rows.join(v, (F.col("test_id") == F.col("_v_test")) & (lab_u == F.col("_v_lab"))
                  & (F.col("ctl_map_version") == F.col("_v_ver")), "left")
        .join(nv, (F.col("test_id") == F.col("_nv_test")) & (lab_u == F.col("_nv_lab")), "left")
        .join(x, (F.col("test_id") == F.col("_x_test")) & (F.col("ctl_map_version") == F.col("_x_ver")), "left")
    )
    direct_one = F.when(F.col("_v_n") == 1, F.col("_v_a"))
    direct_none = F.coalesce(F.col("_v_n"), F.lit(0)) == 0
    by_lab = (
        F.when(lab_u == config.WAREHOUSE_LAB,
               F.when(direct_none, F.when(F.col("_x_n") == 1, F.col("_x_a"))).otherwise(direct_one))
        .when(lab_u == config.OBSERVATION_LAB, direct_one)
        .when(lab_u.isin(*config.VERSIONLESS_LABS), F.when(F.col("_nv_n") == 1, F.col("_nv_a")))
    )
    value = (
        F.when(~F.col("ctl_found"), F.col("analyte"))
        .when(F.coalesce(F.col("ctl_name_is_analyte"), F.lit(False)),
              F.substring("test_name", 1, config.NAME_AS_ANALYTE_LENGTH))
        .otherwise(by_lab)
    )
    keep = [c for c in out.columns if not c.startswith(("_v_", "_nv_", "_x_"))]
    return out.select(*keep, value.alias(name))


def preview_map_version(rows: DataFrame, lookups: MapLookups, old: str, new: str) -> DataFrame:
    """What a move of all studies from map version ``old`` to ``new`` would change: results per study,
    laboratory, test and pair of analytes that differ, and how many of them are loaded.

    ``rows`` are ledger rows with their effective controls. A mapping depends on the version only by
    study, laboratory and test, so rows are counted by these before anything is looked up.
    """
    loaded = F.col("status").isin(config.ST_INSERTED, config.ST_UPDATED)
    tests = rows.where("ctl_found").groupBy("study", "laboratory", "test_id").agg(
        F.first("ctl_name_is_analyte").alias("ctl_name_is_analyte"), F.count(F.lit(1)).alias("results"), F.count_if(loaded).alias("loaded"))
    # Where a test's name is its analyte, any name will do: it stays the same.
    same = {"ctl_found": F.lit(True), "analyte": F.lit(None).cast("string"), "test_name": F.lit("")}
    for version, name in ((old, "old_analyte"), (new, "new_analyte")):
        tests = mapped_analyte(tests.withColumns(same | {"ctl_map_version": F.lit(version)}), lookups, name)
    return tests.where(~F.col("old_analyte").eqNullSafe(F.col("new_analyte"))).select(
        "study", "laboratory", "test_id", "old_analyte", "new_analyte", "results", "loaded")


def double_mapped_tests(test_map: DataFrame) -> DataFrame:
    """(test_id, laboratory) pairs with several analytes in one version, directly or via
    the crosswalk (warehouse tests only). Placeholder test ids are ignored."""
    real = test_map.filter(~F.col("test_id").isin(*config.PLACEHOLDER_TEST_IDS))
    direct = (
        direct_counts(real).filter(F.col("direct") > 1).select("test_id", "laboratory")
    )
    via = (
        crosswalk_counts(test_crosswalk(real))
        .filter(F.col("via_crosswalk") > 1)
        .select("test_id", F.lit(config.WAREHOUSE_LAB).alias("laboratory"))
    )
    return direct.unionByName(via).distinct()


def double_mapped_reason(rows: DataFrame, test_map: DataFrame, name: str = "_r_double") -> DataFrame:
    dm = bounded_broadcast(double_mapped_tests(test_map).withColumn("_dm", F.lit(True)))
    out = rows.join(dm, ["test_id", "laboratory"], "left")
    reason = F.when(
        F.coalesce(F.col("_dm"), F.lit(False)),
        F.concat(F.lit("Lab Test Component ID ("), F.col("test_id"), F.lit(") is double-mapped.")),
    )
    return out.withColumn(name, reason).drop("_dm")


def unit_lookup(unit_map: DataFrame) -> DataFrame:
    """Distinct preferred units per (laboratory, upper-cased trimmed source unit)."""
    return unit_map.groupBy("laboratory", F.upper(F.trim("source")).alias("_src")).agg(
        F.countDistinct("preferred").alias("_n"), F.min("preferred").alias("_preferred")
    )


def normalized_unit(rows: DataFrame, unit_map: DataFrame, unit_col: str = "unit") -> DataFrame:
    """Replace ``unit_col`` with its laboratory's preferred label and add ``unit_conflict``.

    Matching ignores case and surrounding space. Without a match the unit stays trimmed;
    with several preferred labels it stays and the conflict is flagged. Values are never
    converted.
    """
    lk = bounded_broadcast(unit_lookup(unit_map)).withColumnRenamed("laboratory", "_ulab")
    out = rows.join(
        lk,
        (F.col("laboratory") == F.col("_ulab")) & (F.upper(F.trim(F.col(unit_col))) == F.col("_src")),
        "left",
    )
    conflict = F.coalesce(F.col("_n"), F.lit(0)) > 1
    unit = F.when(F.col("_n") == 1, F.col("_preferred")).otherwise(F.trim(F.col(unit_col)))
    return out.withColumn(unit_col, unit).withColumn("unit_conflict", conflict).drop(
        "_ulab", "_src", "_n", "_preferred"
    )


def discover_tests(observations: DataFrame) -> DataFrame:
    """Every observed test variant with first and last report time and its row count."""
    from labrador.functions.times import parse_iso_seconds

    return observations.groupBy("test_id", "test_name", "test_code", "unit", "range").agg(
        F.min(parse_iso_seconds("report_date")).alias("first_report"),
        F.max(parse_iso_seconds("report_date")).alias("last_report"),
        F.count(F.lit(1)).alias("observations"),
    )


def seed_test_map(observations: DataFrame, test_map: DataFrame, laboratory: str = config.OBSERVATION_LAB) -> DataFrame:
    """Unmapped rows for observed tests missing from an existing map version."""
    # The map versions are a small fixed set, attached to each test as a scalar subquery.
    versions = (
        test_map.filter((F.col("laboratory") == laboratory) & F.col("map_version").isNotNull())
        .agg(F.collect_set("map_version"))
        .scalar()
    )
    tests = observations.groupBy("test_id").agg(F.min("test_name").alias("test_name"))
    have = test_map.filter(F.col("laboratory") == laboratory).select("test_id", "map_version").distinct()
    return (
        tests.select("test_id", "test_name", F.explode(versions).alias("map_version"))
        .join(have, ["test_id", "map_version"], "left_anti")
        .select(
            "test_id", F.lit(laboratory).alias("laboratory"), "map_version", "test_name",
            F.lit(None).cast("string").alias("analyte"),
        )
    )


def inherit_mappings(test_map: DataFrame, source_lab: str = config.WAREHOUSE_LAB,
                     target_lab: str = config.OBSERVATION_LAB, prefix_length: int = 30) -> DataFrame:
    """Fill unmapped tests of ``target_lab`` from ``source_lab``.

    A gap takes the single analyte of the ``source_lab`` rows of its map version whose
    test name equals the gap's name cut to ``prefix_length`` characters and whose test
    code equals its code. Failing that, source tests with the gap's exact name and code
    lead through the crosswalk to a single analyte of that version. One row per gap
    that can be filled: test_id, laboratory, map_version, analyte, filled_by.
    """
    gaps = test_map.filter(F.col("analyte").isNull() & (F.col("laboratory") == target_lab))
    source = test_map.filter(F.col("laboratory") == source_lab)
    by_code = (
        source.filter(F.col("analyte").isNotNull())
        .groupBy(F.col("test_name").alias("_s_name"), F.col("test_code").alias("_s_code"),
                 F.col("map_version").alias("_s_version"))
        .agg(F.countDistinct("analyte").alias("_n"), F.min("analyte").alias("_by_code"))
        .filter(F.col("_n") == 1).drop("_n")
    )
    cross = crosswalk_counts(test_crosswalk(test_map)).select(
        F.col("test_id").alias("_x_test"), F.col("map_version").alias("_x_version"), F.col("analyte").alias("_x_a"))
    catalog = source.select(F.col("test_id").alias("_x_test"), F.col("test_name").alias("_c_name"),
                            F.col("test_code").alias("_c_code")).distinct()
    by_crosswalk = (
        catalog.join(cross, "_x_test")
        .groupBy("_c_name", "_c_code", "_x_version")
        .agg(F.countDistinct("_x_a").alias("_n"), F.min("_x_a").alias("_by_crosswalk"))
        .filter(F.col("_n") == 1).drop("_n")
    )
    small = fits_broadcast(test_map)
    joined = (
        gaps.join(broadcast_if(by_code, small),
                  (F.substring("test_name", 1, prefix_length) == F.col("_s_name"))
                  & (F.col("test_code") == F.col("_s_code")) & (F.col("map_version") == F.col("_s_version")),
                  "left")
        .join(broadcast_if(by_crosswalk, small),
              (F.col("test_name") == F.col("_c_name")) & (F.col("test_code") == F.col("_c_code"))
              & (F.col("map_version") == F.col("_x_version")), "left")
    )
    return joined.select(
        "test_id", "laboratory", "map_version",
        F.coalesce("_by_code", "_by_crosswalk").alias("analyte"),
        F.when(F.col("_by_code").isNotNull(), F.lit("CODE_AND_NAME"))
        .when(F.col("_by_crosswalk").isNotNull(), F.lit("CROSSWALK"))
        .alias("filled_by"),
    ).filter(F.col("analyte").isNotNull())


def clone_unit_map(unit_map: DataFrame, source: str, target: str) -> DataFrame:
    """Distinct (source, preferred) pairs of laboratory ``source`` that ``target`` lacks."""
    pairs = unit_map.filter(F.col("laboratory") == source).select("source", "preferred").distinct()
    have = unit_map.filter(F.col("laboratory") == target).select("source", "preferred")
    return pairs.join(have, ["source", "preferred"], "left_anti").withColumn("laboratory", F.lit(target))


def diff_unit_dictionary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Insert, update and delete log between two unit dictionaries keyed by
    (laboratory, source): action, laboratory, source, old_preferred, new_preferred.

    Units that both have are left out. Where a source has several preferred units, the
    other ones are matched in their order, so each appears once.
    """
    key = ["laboratory", "source"]
    entry, nth = [*key, "preferred"], F.row_number().over(Window.partitionBy(*key).orderBy("preferred"))
    old, new = (x.select(*entry).distinct() for x in (before, after))
    gone, come = (x.withColumn("nth", nth) for x in (old.subtract(new), new.subtract(old)))
    b = gone.select("nth", F.col("laboratory").alias("_b_lab"), F.col("source").alias("_b_src"),
                    F.col("preferred").alias("old_preferred"))
    a = come.select(F.col("nth").alias("_a_nth"), F.col("laboratory").alias("_a_lab"), F.col("source").alias("_a_src"),
                     F.col("preferred").alias("new_preferred"))
    same = (F.col("nth") == F.col("_a_nth")) & F.col("_b_lab").eqNullSafe(F.col("_a_lab")) & F.col("_b_src").eqNullSafe(F.col("_a_src"))
    j = b.withColumn("_b", F.lit(True)).join(a.withColumn("_a", F.lit(True)), same, "full_outer")
    action = (
        F.when(F.col("_b").isNull(), F.lit("INSERT"))
        .when(F.col("_a").isNull(), F.lit("DELETE"))
        .when(~F.col("old_preferred").eqNullSafe(F.col("new_preferred")), F.lit("UPDATE"))
    )
    return j.select(
        action.alias("action"),
        F.coalesce("_b_lab", "_a_lab").alias("laboratory"),
        F.coalesce("_b_src", "_a_src").alias("source"),
        "old_preferred", "new_preferred",
    ).filter(F.col("action").isNotNull())
