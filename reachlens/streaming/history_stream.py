"""Structured Streaming ingestion of posting history.

All jobs read Parquet files of raw history records as they arrive and keep
their progress and state in a checkpoint folder, so a stopped query resumes
where it left off. Each micro-batch is written with ``foreachBatch`` as its
own table partition keyed by the batch id: a batch replayed after a failure
rewrites the same partition, so nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachlens.operators.activity import silent_influencers
from reachlens.sources import ingest
from reachlens.sources.tables import POSTING_HISTORY_SCHEMA, check_files

BATCH = "stream_batch"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (local disk, checkpointed) instead of executor memory.

    The deduplication state holds every post id seen, so it must not be
    bounded by executor heap. A provider the session already names other than
    the in-memory default is left alone.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def history_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw history records as a stream, read with the declared schema."""
    reader = spark.readStream.schema(POSTING_HISTORY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(query_df, write, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Starts the query with at most two state partitions per core.

    Every micro-batch opens and commits the state of every partition, however few rows it has. A query
    that resumes keeps the number of its checkpoint.
    """
    spark = query_df.sparkSession
    use_disk_state(spark)
    writer = query_df.writeStream.outputMode(mode).foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    partitions = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        # The query takes a copy of the session's settings.
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_CONF, partitions)


def start_clean_history(
    spark: SparkSession,
    source_dir: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a clean table of valid posts, each ``post_id`` once, from the stream.

    Cross-batch deduplication is Spark's streaming ``dropDuplicates`` on
    ``post_id``, whose state lives in the checkpoint. There is no watermark:
    a record may arrive any number of days late and is still accepted (or
    still recognised as a repeat). A file that lacks a declared column or has
    others fails the query before any of its rows is written, unless all of its
    rows repeat posts that other files delivered.
    """
    stream = history_stream(spark, source_dir, files_per_batch).select("*", F.col("_metadata.file_path").alias("file"))
    deduped = stream.dropDuplicates(["post_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", ingest.invalid_reason()).persist()
        name = f"{batch_id:012d}"
        try:
            files = [unquote(r.file) for r in tagged.select("file").distinct().collect()]
            check_files(spark, files, POSTING_HISTORY_SCHEMA)
            valid = tagged.where(F.col("reason").isNull()).select(*ingest.HISTORY_COLUMNS)
            ingest.write_batch(valid, clean_path, name)
            ingest.write_batch(tagged.where(F.col("reason").isNotNull()).drop("file"), quarantine_path, name)
        finally:
            tagged.unpersist()

    return _start(deduped, write, checkpoint, available_now)


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    changes_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains distinct posts per (influencer, day), updating past days as late records arrive.

    The stream deduplicates by ``post_id`` and counts per (influencer_id,
    post_date) in update mode; each micro-batch writes the new totals of the
    days it touched as one partition of a change table. The current counts
    are the latest total per day (:func:`daily_counts`).
    """
    stream = history_stream(spark, source_dir, files_per_batch)
    counts = (
        stream.where(F.col("post_date").isNotNull())
        .dropDuplicates(["post_id"])
        .groupBy("influencer_id", "post_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest.write_batch(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), changes_path,
                           f"{batch_id:012d}")

    return _start(counts, write, checkpoint, available_now, mode="update")


def start_active_days(
    spark: SparkSession,
    source_dir: str,
    days_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a table of the days on which each influencer posted, each once, however late a record arrives.

    The state holds a row per influencer and active day, not per post.
    """
    stream = history_stream(spark, source_dir, files_per_batch).where(F.col("post_date").isNotNull())
    days = stream.select("influencer_id", "post_date").dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest.write_batch(batch, days_path, f"{batch_id:012d}")

    return _start(days, write, checkpoint, available_now)


def now_silent(spark: SparkSession, days_path: str, day=ingest.SPAN_END) -> DataFrame:
    """The influencers silent on ``day`` for longer than ever before, by the days recorded so far.

    The list follows from the recorded days whenever it is read, so a late record corrects it.
    """
    schema = f"influencer_id bigint, post_date date, {ingest.BATCH_COLUMN} string"
    return silent_influencers(spark.read.schema(schema).parquet(days_path), day)


def daily_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """``(influencer_id, post_date, n_posts)``: the latest total of every day."""
    changes = spark.read.parquet(changes_path)
    return changes.groupBy("influencer_id", "post_date").agg(
        F.max_by("n_posts", BATCH).cast("bigint").alias("n_posts")
    )


DAILY_POST_COUNTS_BY_INFLUENCER_SQL = """
SELECT influencer_id, post_date, count(DISTINCT post_id) AS n_posts
FROM posting_history WHERE post_date IS NOT NULL GROUP BY influencer_id, post_date
"""
