"""Contiguous shards of nearly equal size in bytes, from global prefix sums.

Documents are put in one order, by a hash of the text and then by id, which
also mixes sources. Each partition of that order reports its total; the totals
give every partition its offset, so every document knows where it begins in
the whole corpus. The corpus is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.storage import stored

SHARDS = 8
# A group of equal texts stays whole if that moves a cut by no more than this part of a shard.
LEEWAY = 0.02


def shard_documents(docs: DataFrame, shards: int = SHARDS, leeway: float = LEEWAY) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus 1 (1 for a null text),
    ``text_crc32`` its checksum (null for a null text), ``shard`` is from 0 to
    ``shards - 1`` and ``slot`` numbers a shard's documents from 0. Sizes of
    shards differ by at most one document at each cut, and by ``leeway`` where a cut
    moves aside to keep equal texts together; a larger group of copies is cut.
    An empty table gives no rows, repeated rows count each. Only ``doc_id`` and
    ``text`` are read and no text is shuffled.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).__add__(1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    order = ["text_hash", "doc_id"]
    ordered = stored(
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
    )
    # One row per partition reaches the driver.
    totals = ordered.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    byte, row, offsets = 0, 0, []
    for t in sorted(totals.collect()):
        offsets.append((t.part, byte, row))
        byte, row = byte + t["size"], row + t.n
    if not offsets:
        return ordered.select(
            "doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")
        )
    starts = docs.sparkSession.createDataFrame(offsets, "part int, byte0 long, row0 long")
    before = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(F.broadcast(starts), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        "text_hash",
        (F.col("byte0") + F.coalesce(F.sum("size").over(before), F.lit(0))).alias("begin"),
        (F.col("row0") + F.count("size").over(before)).alias("index"),
    )
    placed = stored(placed)
    cuts = _cuts(placed, byte, shards, leeway)
    shard = sum((F.when(F.col("begin") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard.cast("int"))
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("index").alias("first")))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first")).alias("slot")
    )


def _cuts(placed: DataFrame, total: int, shards: int, leeway: float) -> list[int]:
    """Where each shard but the first begins: the first document at or after its target."""
    targets = [total * k // shards for k in range(1, shards)]
    across = F.lit(False)
    for target in targets:
        across |= (F.col("begin") < target) & (F.col("begin") + F.col("size") >= target)
    # At most two documents touch a target.
    cut_texts = [r.text_hash for r in placed.where(across).select("text_hash").distinct().collect()]
    groups = (
        placed.where(F.col("text_hash").isin(cut_texts))
        .groupBy("text_hash")
        .agg(F.min("begin").alias("low"), F.max(F.col("begin") + F.col("size")).alias("high"))
        .collect()
    )
    cuts = []
    for target in targets:
        edges = [e for g in groups if g.low <= target <= g.high for e in (g.low, g.high)]
        near = min(edges, key=lambda e: (abs(e - target), e), default=target)
        cuts.append(near if abs(near - target) <= leeway * total / shards else target)
    return cuts
