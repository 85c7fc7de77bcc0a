"""The three feeds as Structured Streaming jobs.

Each feed is a folder that receives files; a file stream reads them in arrival order.

* warehouse results: lines taken by the ledger rule, once per distinct (result id, insert time,
  result); per-patient insert-time watermarks are kept as a table beside the rows. No line is
  dropped for lateness: the rule decides, not a streaming watermark.
* observations: each observation id admitted once, whenever it arrives.
* site batches: intake of each submitted batch, recorded per batch.

What the ledger knows of a result or observation lies in Spark's keyed state. It is filled from the
ledger when a stream first starts; from then on a micro-batch looks up the ids that it holds and
neither reads nor copies the ledger, however many months or partitions these ids come from. What a
micro-batch takes goes to a partition of its own, so one that is replayed after a failure writes that
partition again and nothing twice. A stream that starts anew without its checkpoint fills the state
with what it has written as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labrador import config
from labrador.functions.dims import bounded_broadcast, null_safe_join
from labrador.operators import ingest

ROWS = "rows"
WATERMARKS = "watermarks"
BATCHES = "batches"
PART = "part"
ID_PARTS = 64


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _id_part(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ID_PARTS)).cast("int")


def touched(written: DataFrame, rows: DataFrame) -> DataFrame:
    """``written`` less the partitions that none of ``rows`` belongs to; those are not read."""
    return written.where(F.col(PART).isin([r[PART] for r in rows.select(PART).distinct().collect()]))


def _unwritten(rows: DataFrame, written: DataFrame | None, keys: list[str]) -> DataFrame:
    """``rows`` whose keys are not yet in ``written``."""
    if written is None or PART not in written.columns:
        return rows
    return null_safe_join(rows, touched(written, rows).select(*keys).distinct(), keys, "left_anti")


def _append_new(rows: DataFrame, path: str, keys: list[str], part: Column) -> None:
    """Append the rows whose keys the output lacks. ``part`` follows from the keys."""
    rows, written = rows.withColumn(PART, part).persist(), _existing(rows.sparkSession, path)
    new = _unwritten(rows, written, keys)
    if written is None and new.isEmpty():
        new.drop(PART).write.parquet(path)  # an empty table still has its columns
    else:
        new.hint("rebalance", F.col(PART)).write.mode("append").partitionBy(PART).parquet(path)
    rows.unpersist()


def written_rows(spark: SparkSession, path: str) -> DataFrame:
    """What a stream has written to ``path`` so far."""
    return spark.read.parquet(path).drop(PART)


# What a stream must not take: a line of a source id, or with a version all lines of that version.
KNOWN = StructType([StructField(name, StringType()) for name in ("source_id", "version", "line")])


def first_arrivals(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Lines of the stream ``feed`` that it did not have before, and marks of what else is known; see ``unknown``.

    Each ``line`` of a ``source_id`` arrives once. The stream ``known`` has the columns of ``KNOWN``; its first
    micro-batch holds all of it. Lines without a column ``version`` are compared by ``line`` only.
    """
    feed, known = feed.withColumn("known", F.lit(False)), known.withColumn("known", F.lit(True))
    arrived = known.where("line is not null")
    lines = feed.unionByName(arrived, allowMissingColumns=True).dropDuplicates(["source_id", "line"]).where("not known")
    found = lines.unionByName(arrived, allowMissingColumns=True)
    if "version" not in feed.columns:
        return found
    key = ["source_id", "version"]
    versions = feed.select(*key, "known").unionByName(known.where("version is not null").select(*key, "known"))
    return found.unionByName(versions.groupBy(*key).agg(F.max("known").alias("known")).where("known"), allowMissingColumns=True)


def unknown(batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines in a micro-batch of ``first_arrivals`` that none of its marks names, with their ``version``.

    Known lines are marked in the first micro-batch, 0, and known versions in all.
    """
    def marked(column: str) -> Column:
        return F.max(F.col("known") & F.col(column).isNotNull()).over(Window.partitionBy("source_id", column))

    named = marked("version") if batch_id else marked("line") | marked("version")
    return batch.repartition("source_id").withColumn("_marked", named).where("not known and not _marked").drop("_marked", "known", "line")


def _text(column: str) -> Column:
    """A value as text in which NULL differs from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _value(text: str) -> Column:
    """The string that ``_text`` was made of."""
    return F.when(F.col(text) != "", F.substr(F.col(text), F.lit(2)))


def _known(spark: SparkSession, checkpoint: str, *sources: DataFrame | None) -> DataFrame:
    """Rows of ``sources`` (columns of ``KNOWN``) as a stream. They are copied beside the checkpoint when the
    stream first starts; later starts do not read them."""
    path = f"{checkpoint}/known"
    if _existing(spark, path) is None:
        rows = spark.createDataFrame([], KNOWN)
        for source in sources:
            rows = rows if source is None else rows.unionByName(source, allowMissingColumns=True)
        rows.write.mode("append").parquet(path)
    return spark.readStream.schema(KNOWN).parquet(path)


def _write_batch(rows: DataFrame, path: str, checkpoint: str, batch_id: int) -> DataFrame:
    """Write what a micro-batch took to its own partition and return it; a replay of the same micro-batch replaces it."""
    part = f"{path}/{PART}={zlib.crc32(checkpoint.encode()):08x}-{batch_id}"
    rows.write.mode("overwrite").parquet(part)
    return rows.sparkSession.read.schema(rows.schema).parquet(part)


# Keyed state lies in RocksDB, on disk, so it may outgrow memory; all stores of an executor share one bounded cache.
_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state as ``_STATE`` says."""
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _arriving(spark: SparkSession, source: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _drain(rows: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Pass all that has arrived through ``process``, then stop."""
    rows.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_result_feed(spark: SparkSession, source: str, schema: StructType, ledger: DataFrame,
                    enrolments: DataFrame, sink: str, checkpoint: str, files_per_batch: int = 1) -> str:
    """Ingest the warehouse feed arriving in ``source``; returns the folder of taken rows.

    ``sink/rows`` holds the taken lines in the ledger layout (as the batch ingest makes
    them), ``sink/watermarks`` the latest insert time per patient per micro-batch of its rows.
    """
    rows_path, marks_path = f"{sink}/{ROWS}", f"{sink}/{WATERMARKS}"
    version, line = _text("result"), F.concat(_text("inserted_ts"), _text("result"))
    written = _existing(spark, rows_path)
    known = _known(spark, checkpoint, ledger.where(F.col("laboratory") == config.WAREHOUSE_LAB).select("source_id", version.alias("version")),
                   None if written is None else written.select("source_id", line.alias("line")))

    def process(batch: DataFrame, batch_id: int) -> None:
        rest = (c for c in ingest.LEDGER_FEED_COLUMNS if c not in ("source_id", "result"))
        whole = unknown(batch, batch_id).withColumns({
            "inserted_ts": F.col("received_ts"), "result": _value("version"), "laboratory": F.lit(config.WAREHOUSE_LAB), "status": F.lit(config.ST_NEW)})
        taken = _write_batch(whole.select("source_id", "inserted_ts", "result", *rest), rows_path, checkpoint, batch_id)
        _write_batch(taken.groupBy("patient_id").agg(F.max("inserted_ts").alias("watermark")), marks_path, checkpoint, batch_id)

    roster = ingest.enrolled(enrolments).persist()  # every micro-batch is joined with it
    try:
        lines = ingest.adapt_warehouse(_arriving(spark, source, schema, files_per_batch)).withColumn("inserted_ts", F.col("received_ts"))
        lines = lines.join(bounded_broadcast(roster), "patient_id", "left_semi").withColumns({"version": version, "line": line})
        # Lines are shuffled twice. Columns that are constant or repeat another are made again in ``process``.
        lines = lines.drop("inserted_ts", "result", "laboratory", "status")
        with _keyed_state(spark):
            _drain(first_arrivals(lines, known), checkpoint, process)
    finally:
        roster.unpersist()
    return rows_path


def feed_watermarks(spark: SparkSession, sink: str) -> DataFrame:
    """Latest insert time seen per patient across all micro-batches of a result feed."""
    return spark.read.parquet(f"{sink}/{WATERMARKS}").groupBy("patient_id").agg(
        F.max("watermark").alias("watermark"))


def run_observation_feed(spark: SparkSession, source: str, schema: StructType, ledger: DataFrame,
                         sink: str, checkpoint: str, files_per_batch: int = 1) -> str:
    """Admit each observation id once, its first arrival; returns the folder of admitted ledger rows."""
    rows_path, same = f"{sink}/{ROWS}", F.lit("").alias("line")
    lines = ingest.adapt_observations(_arriving(spark, source, schema, files_per_batch)).select("*", same)
    written = _existing(spark, rows_path)
    known = _known(spark, checkpoint, ledger.where(F.col("laboratory") == config.OBSERVATION_LAB).select("source_id", same),
                   None if written is None else written.select("source_id", same))
    with _keyed_state(spark):
        _drain(first_arrivals(lines, known), checkpoint, lambda batch, batch_id: _write_batch(unknown(batch, batch_id).drop("version"), rows_path, checkpoint, batch_id))
    return rows_path


def run_manual_batches(spark: SparkSession, source: str, schema: StructType, intake: DataFrame,
                       sink: str, checkpoint: str, files_per_batch: int = 1) -> str:
    """Intake of site batches as they arrive; returns the folder of per-row outcomes.

    A batch whose id is already recorded in ``sink/batches`` is skipped, so a replayed
    or re-submitted finished batch changes nothing. Each batch's status row gives its
    study and how many rows reached each stage.
    """
    rows_path, batches_path = f"{sink}/{ROWS}", f"{sink}/{BATCHES}"

    def process(batch: DataFrame, batch_id: int) -> None:
        todo = _unwritten(batch.withColumn(PART, _id_part("batch_id")), _existing(spark, batches_path), ["batch_id"]).drop(PART)
        outcome = ingest.intake_batches(todo, intake).select(
            "record_id", "batch_id", "resolved_study", "stage", "source_id")
        _append_new(outcome, rows_path, ["record_id"], _id_part("record_id"))
        status = ingest.batch_status(outcome).withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
        _append_new(status, batches_path, ["batch_id"], _id_part("batch_id"))

    _drain(_arriving(spark, source, schema, files_per_batch), checkpoint, process)
    return rows_path
