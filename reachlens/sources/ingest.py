"""Loading raw tables into the clean tables the jobs read.

The clean posting-history table is a Parquet folder partitioned by
``ingest_batch``: the initial load is one batch, and every later merge or
stream micro-batch adds its own. A batch is written with dynamic partition
overwrite, so Spark stages it and moves it into place when the write commits.
A replayed merge finds its rows in place and writes nothing, so stopping it does
no harm. A replayed stream batch rewrites its partition; if it is stopped while
that is moved, the stream replays it again when it restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reachlens.sources.tables import (
    FB_POSTS_SCHEMA,
    INFLUENCERS_SCHEMA,
    POSTING_HISTORY_SCHEMA,
    name_table,
    read_declared,
    save_as_table,
)

SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2018, 8, 1)
BATCH_COLUMN = "ingest_batch"
HISTORY_COLUMNS = [f.name for f in POSTING_HISTORY_SCHEMA.fields]


def invalid_reason(start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> Column:
    """Why a history row is invalid: a null date or a date outside the span; null if valid."""
    date = F.col("post_date")
    return (
        F.when(date.isNull(), F.lit("null_post_date"))
        .when(~date.between(F.lit(start), F.lit(end)), F.lit("out_of_span"))
    )


def write_batch(df: DataFrame, path: str, batch: str) -> None:
    """Writes ``df`` as partition ``ingest_batch=batch`` of the table at ``path``.

    Other partitions are untouched; this partition is replaced at commit, so
    writing the same batch twice leaves one copy.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _contents(df: DataFrame) -> Row:
    """The number of rows and a sum of their hashes: equal for equal rows in any order."""
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()


def _merge_batch(df: DataFrame, table: DataFrame, path: str, batch: str) -> None:
    """:func:`write_batch`, unless ``table``, read from ``path``, holds the same rows as this batch already."""
    before = table.where(F.col(BATCH_COLUMN) == batch).select(df.columns)
    if before.isEmpty() or _contents(before) != _contents(df):
        write_batch(df, path, batch)


def _stored(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """A batch-partitioned history table, which may still be without any file.

    The declared schema also keeps batch names text where they look like numbers.
    """
    names = [f"{f.name} {f.dataType.simpleString()}" for f in POSTING_HISTORY_SCHEMA.fields]
    return spark.read.schema(", ".join([*names, *filter(None, [extra]), f"{BATCH_COLUMN} string"])).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean history table without its batch column."""
    return _stored(spark, path).select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The invalid rows with their ``reason``."""
    return _stored(spark, path, "reason string").drop(BATCH_COLUMN)


def name_history(spark: SparkSession, name: str, path: str, extra: str = "") -> None:
    """Makes ``name`` in the catalog the history table at ``path``, which may still be without any row."""
    rows = _stored(spark, path, extra)
    if rows.isEmpty():
        save_as_table(rows, name)
    else:
        name_table(spark, name, path)


def load_posting_history(
    spark: SparkSession, source: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Reads raw history with the declared schema and writes the clean table.

    Invalid rows go to the quarantine table with their reason. Both tables are
    replaced, so running twice on the same input leaves the same tables.
    """
    raw = read_declared(spark, source, POSTING_HISTORY_SCHEMA)
    return load_history_frame(raw, clean_path, quarantine_path)


def load_history_frame(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validates ``raw`` and replaces the clean and quarantine tables with it.

    The deduplicated, tagged rows are persisted (spilling to disk as needed)
    so both tables come from one scan of the raw records.
    """
    spark = raw.sparkSession
    tagged = raw.dropDuplicates(["post_id"]).withColumn("reason", invalid_reason())
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = tagged.where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)
        quarantined = tagged.where(F.col("reason").isNotNull())
        for df, path in ((valid, clean_path), (quarantined, quarantine_path)):
            df.withColumn(BATCH_COLUMN, F.lit("initial")).write.mode("overwrite").partitionBy(
                BATCH_COLUMN
            ).parquet(path)
    finally:
        tagged.unpersist()
    return read_clean(spark, clean_path)


def merge_posting_history(
    batch: DataFrame, clean_path: str, quarantine_path: str, batch_name: str
) -> DataFrame:
    """Upserts a batch of raw history rows into the clean table by ``post_id``.

    The batch is validated like the load. A post already in the table (in any
    other batch) stays as it is; new posts are written as partition
    ``batch_name``, which appears at once when its files are complete. Replaying
    a batch changes nothing; other rows under its name replace it.
    """
    spark = batch.sparkSession
    tagged = batch.dropDuplicates(["post_id"]).withColumn("reason", invalid_reason())
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    valid, quarantined = tagged.where("reason is null"), tagged.where("reason is not null")
    clean, held = _stored(spark, clean_path), _stored(spark, quarantine_path, "reason string")
    other = F.col(BATCH_COLUMN) != batch_name
    fresh = valid.join(clean.where(other).select("post_id"), "post_id", "left_anti").select(*HISTORY_COLUMNS)
    new_held = quarantined.join(held.where(other).select("post_id"), "post_id", "left_anti")
    try:
        _merge_batch(fresh, clean, clean_path, batch_name)
        _merge_batch(new_held, held, quarantine_path, batch_name)
    finally:
        tagged.unpersist()
    return read_clean(spark, clean_path)


def load_influencers(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Profiles with every value as given, one row per ``influencer_id``, written to ``path``."""
    raw = read_declared(spark, source, INFLUENCERS_SCHEMA)
    raw.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_fb_posts(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Distinct posts by ``post_id``, messages byte for byte, written to ``path``."""
    raw = read_declared(spark, source, FB_POSTS_SCHEMA)
    raw.dropDuplicates(["post_id"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


LOAD_POSTING_HISTORY_SQL = """
SELECT DISTINCT post_id, influencer_id, post_date, ingested_at FROM posting_history
WHERE post_date BETWEEN DATE '2018-01-01' AND DATE '2018-08-01'
"""

LOAD_INFLUENCERS_SQL = """
SELECT * FROM influencers
"""

LOAD_FB_POSTS_SQL = """
SELECT DISTINCT * FROM fb_posts
"""
