"""Seeded per-group sampling and distributed global ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config


def sample_per_group(
    df: DataFrame, group: str, key: str, n: int, seed: int
) -> DataFrame:
    """At most ``n`` rows per ``group``, each subset of that size equally likely.

    Every row gets a pseudo-random sort key from a seeded 64-bit hash of its
    unique ``key``; keeping the ``n`` smallest per group is a uniform sample
    without replacement, and the same seed always gives the same sample.
    ``row_number() <= n`` is planned with a per-task group limit before the
    shuffle, so a very large group sends only ``n`` rows per task.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(group).orderBy(order, F.col(key))
    return (
        df.withColumn("_draw", F.row_number().over(w))
        .where(F.col("_draw") <= n)
        .drop("_draw")
    )


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Adds a 1-based position in a total order over all rows, computed in parallel.

    ``order`` must end in a unique key so the order is total. Rows are range
    partitioned and sorted, and the sorted table is checkpointed so its
    partitions are fixed. Each row's rank is then the number of rows in the
    partitions before it plus its position within its own partition; only one
    count per partition is gathered. No step moves all rows into one task, as
    an unpartitioned window would.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = config.checkpoint(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id()
        )
    )
    sizes = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first")
    )
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_local", "_first", "_before")
