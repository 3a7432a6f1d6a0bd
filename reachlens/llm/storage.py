"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.config import run_path

# Most bytes of values that a side of a join may have to be broadcast.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the cluster's shared folder and read back.

    That cuts the lineage, so a lost executor costs no more than its own
    tasks, and unlike a checkpoint it computes ``df`` once.
    """
    path = run_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame) -> DataFrame:
    """A stored table of names or numbers as the smaller side of a join with texts.

    Up to :data:`BROADCAST_BYTES` are broadcast, so that the texts are not
    shuffled; with more, Spark joins by a shuffle. Values that aren't strings count as 8 bytes.
    """
    strings = [name for name, kind in df.dtypes if kind == "string"]
    sizes = [F.coalesce(F.sum(F.octet_length(name)), F.lit(0)) for name in strings]
    size = sum(sizes, F.count("*") * 8 * len(df.columns))
    return F.broadcast(df) if df.agg(size).first()[0] <= BROADCAST_BYTES else df
