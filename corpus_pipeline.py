"""From raw documents to packed training sequences.

Documents of no clear language go, then exact copies, then near copies. What is left is mixed
by source and packed into sequences. Each stage's result is written as Parquet and read again
by the next, so a lost executor or a broken run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labrador.llm.exact_duplicates import without_exact_duplicates
from labrador.llm.jobs import MIX_SHARE, MOST_COPIES, SOURCE_WEIGHTS
from labrador.llm.language_id import in_known_language
from labrador.llm.mixing import mixed_documents
from labrador.llm.packing import pack_documents
from labrador.llm.scratch import stored
from labrador.llm.simhash_duplicates import without_near_duplicates
from labrador.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the sequences, with their token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
