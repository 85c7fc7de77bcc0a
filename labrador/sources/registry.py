"""Registry and observation-warehouse joins: the observation feed and protocol membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrador.functions.dims import bounded_broadcast
from labrador.session import cut_lineage


def concepts_below(parents: DataFrame, root: str) -> DataFrame:
    """Every ``concept`` below ``root``, at any depth, once. ``parents`` has ``parent`` and ``child``.

    Each pass adds the children of the concepts that the last one found, less those known
    already, so shared children count once and a circle ends.
    """
    found = newest = cut_lineage(parents.where(F.col("parent") == root).select(F.col("child").alias("concept")).distinct())
    while not newest.isEmpty():
        children = parents.join(newest, parents["parent"] == newest["concept"]).select(F.col("child").alias("concept")).distinct()
        newest = cut_lineage(children.join(found, "concept", "left_anti"))
        found = found.unionByName(newest)
    return found


def extract_observations(results: DataFrame, subjects: DataFrame, attributes: DataFrame,
                         concepts: DataFrame, root: str, code_attribute: str = "LOCAL_CODE") -> DataFrame:
    """The observation feed: source results of tests that descend from ``root``, with the
    patient number and the local test code.

    ``results``: observation_id, event_id, subject_id, concept, value_text, observed_at,
    unit, range, extracted_at. ``subjects``: subject_id, patient_id. ``attributes``:
    concept, attribute, value. ``concepts``: parent, child. The
    text value is kept, since a numeric value may be rounded.
    """
    below = concepts_below(concepts, root)
    codes = attributes.filter(F.col("attribute") == code_attribute).groupBy("concept").agg(
        F.min("value").alias("test_code"))
    return (
        results.join(bounded_broadcast(below), "concept", "left_semi")
        .join(subjects.select("subject_id", "patient_id"), "subject_id")
        .join(bounded_broadcast(codes), "concept", "left")
        .select("observation_id", "event_id", "patient_id", F.col("concept").alias("test_id"), "test_code",
                F.col("value_text").alias("result"), "unit", "range",
                F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("date_text"),
                F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss").alias("extract_date"))
    )


def protocol_membership(protocol_subjects: DataFrame, subjects: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct protocols, distinct (protocol, patient) pairs and roster studies missing
    from the protocols, as rows of kind PROTOCOL, MEMBER and MISSING.

    Protocols are written with hyphens where studies use underscores.
    """
    pairs = protocol_subjects.join(subjects.select("subject_id", "patient_id"), "subject_id").select(
        "protocol", "patient_id").distinct()
    protocols = protocol_subjects.select("protocol").distinct()
    wanted = roster.select(F.translate("study", "_", "-").alias("protocol")).distinct()
    missing = wanted.join(protocols, "protocol", "left_anti")
    none = F.lit(None).cast("string")
    return (
        protocols.select(F.lit("PROTOCOL").alias("kind"), "protocol", none.alias("patient_id"))
        .unionByName(pairs.select(F.lit("MEMBER").alias("kind"), "protocol", "patient_id"))
        .unionByName(missing.select(F.lit("MISSING").alias("kind"), "protocol", none.alias("patient_id")))
    )
