"""Table readers with declared schemas, table profiles and table sinks."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reachlens import config

# Declared schemas of the input tables.
_STRINGS = ArrayType(StringType())

INFLUENCERS_SCHEMA = StructType(
    [
        StructField("influencer_id", LongType()),
        StructField("handle", StringType()),
        StructField("interests", _STRINGS),
        StructField("languages", _STRINGS),
        StructField("age", IntegerType()),
    ]
)
POSTING_HISTORY_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("influencer_id", LongType()),
        StructField("post_date", DateType()),
        StructField("ingested_at", TimestampType()),
    ]
)
FB_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("page_name", StringType()),
        StructField("category", StringType()),
        StructField("fan_count", LongType()),
        StructField("created_time", TimestampType()),
    ]
)
FB_POST_LANGUAGES_SCHEMA = StructType(
    [StructField("post_id", LongType()), StructField("language", StringType())]
)
FB_POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("page_id", LongType()),
        StructField("message", StringType()),
        StructField("created_time", TimestampType()),
    ]
)

SCHEMAS = {
    "influencers": INFLUENCERS_SCHEMA,
    "posting_history": POSTING_HISTORY_SCHEMA,
    "fb_pages": FB_PAGES_SCHEMA,
    "fb_posts": FB_POSTS_SCHEMA,
    "fb_post_languages": FB_POST_LANGUAGES_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when stored data does not have the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a named Parquet table from ``data_dir`` with the schema stored in it."""
    return spark.read.parquet(table_path(data_dir, name))


def _signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads Parquet at ``path`` with ``schema``; fails if any file there has another one."""
    # Only lists the files: their content isn't selected.
    files = spark.read.format("binaryFile").load(path).select("path")
    check_files(spark, [r.path for r in files.collect()], schema)
    return spark.read.schema(schema).parquet(path)


def check_files(spark: SparkSession, files: Iterable[str], schema: StructType) -> None:
    """Raises :class:`SchemaMismatchError` if one of the Parquet ``files`` hasn't exactly the columns of ``schema``.

    Each file is looked at by itself, since Spark takes the schema of a folder from one of its files and
    fills columns that others lack with nulls. Only footers are read, so the check costs no scan.
    Nullability is not compared: Parquet writers mark every column nullable.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, stored in pool.map(lambda f: (f, spark.read.parquet(f).schema), files):
            if _signature(stored) != _signature(schema):
                raise SchemaMismatchError(
                    f"{file}: stored schema {stored.simpleString()} differs from declared {schema.simpleString()}"
                )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, engine type, 1-based position, row and null counts.

    All counts come from a single aggregation pass over ``df``; the per-column
    rows are then produced by ``stack`` on that one-row result.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [
        F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"n{i}")
        for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    parts = []
    for i, f in enumerate(fields):
        parts += [
            F.lit(f.name),
            F.lit(f.dataType.simpleString()),
            F.lit(i + 1),
            F.col(f"n{i}"),
        ]
    stacked = counts.select(
        "n_rows",
        F.stack(F.lit(len(fields)), *parts).alias(
            "column_name", "data_type", "position", "n_nulls"
        ),
    )
    return stacked.select(
        "column_name",
        "data_type",
        F.col("position").cast("int").alias("position"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_nulls").cast("bigint").alias("n_nulls"),
    )


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, ascending (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def rebalance(df: DataFrame, n: int = 32) -> DataFrame:
    """Round-robin repartition into ``n`` partitions, so a write makes ``n`` files."""
    return df.repartition(n)


def write_table(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path``, replacing any earlier table there.

    With ``n_files`` the rows are spread round-robin over that many files.
    Returns the table read back from storage.
    """
    out = rebalance(df, n_files) if n_files else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def name_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Makes ``name`` in the session's catalog the table of the Parquet files at ``path``.

    Whatever table ``name`` stood for before is replaced in the catalog, but its files stay,
    so a job that is still reading them isn't disturbed. A table that owns its files
    (a managed one) would lose them, so it is left alone and a ``ValueError`` raised.
    """
    if "." not in name:
        # Else a temporary view of that name would be meant.
        name = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table or a view; choose another name or drop it first")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, source="parquet")
    table = spark.table(name)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return table


def save_as_table(df: DataFrame, name: str, n_files: int | None = None, path: str | None = None) -> DataFrame:
    """Writes ``df`` and makes it the catalog table ``name``, replacing the one of an earlier run.

    The files go to ``path``, by default a new folder below the shared one, and the name changes over
    only when they are complete. Returns the table read by its name.
    """
    path = path or config.run_path(df.sparkSession, f"tables/{name}")
    write_table(df, path, n_files)
    return name_table(df.sparkSession, name, path)
