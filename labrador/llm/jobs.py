"""The operators applied to a folder of tables, each as ``job(spark, folder)``.

A folder holds ``documents``, ``pages`` and ``labels`` as Parquet datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrador.llm.collocations import mine_collocations
from labrador.llm.exact_duplicates import exact_duplicates
from labrador.llm.host_reputation import judge_urls
from labrador.llm.interpolated_lm import score_texts
from labrador.llm.language_id import identify_languages, learn_languages
from labrador.llm.license_scan import scan_licenses
from labrador.llm.mixing import mix_sources
from labrador.llm.packing import pack_documents
from labrador.llm.quality_rules import judge_quality
from labrador.llm.repeated_passages import without_repeated_passages
from labrador.llm.scratch import new_folder
from labrador.llm.simhash_duplicates import simhash_duplicates
from labrador.llm.text import id_remainder, word_count
from labrador.llm.token_files import read_token_files, write_token_files
from labrador.sources.tables import read_table

#: Hosts, each with the start of a path, that have a verdict of their own.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Weights that the sources take in turn, and the size of the mix as a share of all words.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = [3, 1, 2], 1.5, 2


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, by fixed rules and by rules learned from labels."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    return judge_quality(read_table(spark, folder, "documents"), labels)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which urls to crawl or keep: by fixed rules, else by the reputation of their host.

    A page is labelled by the document of the same id: bad if toxic or of low quality.
    """
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad"))
    return judge_urls(read_table(spark, folder, "pages"), labels, URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document occurs in a mix of 1.5 times all words, weighted by source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with its text, with the text's SHA-256."""
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_duplicates(docs, also=("text_sha256",))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return simhash_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and returns what the files hold of each document."""
    files = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by its text; a third of the documents is held out from learning."""
    held_out = id_remainder("doc_id", 3) == 1
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a seventh is held out from learning."""
    held_out = id_remainder("doc_id", 7) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones already have, in passages of 13 words and more."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, or holds the wording of."""
    return scan_licenses(read_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(read_table(spark, folder, "documents"))
