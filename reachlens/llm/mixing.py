"""Mixing of sources to target weights, in DataFrame functions only.

Every source should give the mixture words in proportion to its weight, but no
more than a number of passes over it (its maximum of epochs). Sources that reach
that cap are clamped, and what they can't give is shared again among the others by
weight, until none is above its cap. A source's documents are then all repeated
the whole number of times, and a seeded draw of them once more.

The draw follows from each document's own hash, so it never depends on how
the data is partitioned, and it meets the target closely although documents are
taken only whole: those with a large share of their source are drawn first, largest
first, each so that the sum stays as near as possible, and the many small ones,
found by a threshold on their hash, make up for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import stored
from reachlens.operators.sampling import global_rank

MAX_EPOCHS = 2.0
SEED = 1
# A document with more than this share of its source's words is drawn on its own,
# so a source has fewer than 1 / LARGE of them.
LARGE = 0.001
# Steps of the hash in which the small documents' words are summed.
STEPS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    # Only the first and the last piece can be empty.
    empty = (F.get(words, 0) == "").cast("int") + (
        (F.size(words) > 1) & (F.element_at(words, -1) == "")
    ).cast("int")
    return (F.size(words) - empty).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: the weights in turn for the sources in code-point order, null last."""
    ranked = global_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.expr(f"int((rank - 1) % {len(weights)})"))
    return ranked.select("source", turn.alias("weight"))


def _level(sources: DataFrame, total: float) -> float:
    """Words for a weight of 1, such that ``min(cap, level * weight)`` sums to ``total``.

    Each round clamps the sources above their cap and shares the rest anew. If all
    are clamped the level is too high for any of them.
    """
    level, above = 0.0, F.lit(False)
    while True:
        free = F.when(above, 0.0).otherwise(F.col("weight"))
        clamped = F.when(above, F.col("cap")).otherwise(0.0)
        row = sources.agg(F.sum(free).alias("free"), F.sum(clamped).alias("clamped")).first()
        if not row.free:
            return 1e300
        before, level = level, (total - row.clamped) / row.free
        if level <= before:
            return before
        above = F.lit(level) * F.col("weight") > F.col("cap")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size, target)`` for documents ``sizes`` (source, size).

    The targets sum to ``share`` times all sizes, or to what the caps allow. A source
    without a weight, or with a null one, has the target 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").cast("double").alias("weight"))
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    cap = (F.col("source_size") * max_epochs).alias("cap")
    sources = stored(sources.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), cap))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least("cap", F.lit(_level(sources, total)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _draws(rows: DataFrame) -> DataFrame:
    """``(source, large_taken, threshold)``: which documents are taken once more.

    ``rows`` have ``source``, ``size``, ``hash``, ``large`` and ``part``, the share of the
    source's words wanted. Taken are the large documents listed by hash in ``large_taken`` and the
    small ones whose hash is below ``threshold``, a number of steps.
    """
    # Repeated rows have one hash and are taken together.
    units = rows.where("large").groupBy("source", "part", "hash").agg(F.sum("size").alias("size"))
    unit = F.struct(-F.floor(F.log2("size")), "hash", "size")
    listed = units.groupBy("source", "part").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    start = F.struct(F.lit(0.0).alias("missing"), F.array().cast("array<bigint>").alias("taken"))

    def draw(state: Column, unit: Column) -> Column:
        missing = state["missing"] + F.col("part") * unit["size"]
        take = 2 * missing >= unit["size"]
        return F.struct(
            F.when(take, missing - unit["size"]).otherwise(missing).alias("missing"),
            F.when(take, F.concat(state["taken"], F.array(unit["hash"]))).otherwise(state["taken"]).alias("taken"),
        )

    large = listed.select(F.col("source").alias("of"), F.aggregate("units", start, draw).alias("drawn"))
    # One row for each source and step, whatever the number of documents.
    steps = rows.where("not large").groupBy("source", "part", _step(F.col("hash")).cast("int").alias("step"))
    steps = steps.agg(F.sum("size").alias("size")).groupBy("source", "part").agg(
        F.sum("size").alias("small_size"),
        F.array_sort(F.collect_list(F.struct("step", "size"))).alias("steps"),
    )
    both = steps.join(large, F.col("source").eqNullSafe(F.col("of")), "full")
    wanted = F.col("part") * F.col("small_size") + F.coalesce("drawn.missing", F.lit(0.0))

    def reach(state: Column, step: Column) -> Column:
        left = F.greatest(F.lit(0.0), F.least(F.lit(1.0), state["missing"] / step["size"]))
        return F.struct(
            (state["missing"] - step["size"]).alias("missing"),
            F.when(state["missing"] > 0, step["step"] + left).otherwise(state["threshold"]).alias("threshold"),
        )

    begin = F.struct(wanted.alias("missing"), F.lit(0.0).alias("threshold"))
    return both.select(
        F.when(F.col("steps").isNull(), F.col("of")).otherwise(F.col("source")).alias("source"),
        F.coalesce("drawn.taken", F.array().cast("array<bigint>")).alias("large_taken"),
        F.coalesce(F.aggregate("steps", begin, reach)["threshold"], F.lit(0.0)).alias("threshold"),
    )


def _step(value: Column) -> Column:
    """A 64-bit hash as a number from 0 to below :data:`STEPS`."""
    return F.shiftrightunsigned(value, 11) / float((1 << 53) // STEPS)


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, repeats, taken)``, one row per row of ``docs``.

    ``weights`` are (source, weight). The mixture has ``share`` times the words of ``docs``, if
    ``max_epochs`` passes over each source suffice. ``repeats`` says how often the mixture has the
    document, always whole; ``taken`` is ``repeats`` times its words. Null and empty texts have
    no words. A null source is a source like any other. The same ``seed`` gives the same
    mixture; rows that repeat another one are taken alike. An empty table gives an empty one.
    Only ``doc_id``, ``text`` and ``source`` are read, so other columns can't clash.
    """
    value = F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), value))
    targets = source_targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "of")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumns(
        {
            "whole": F.floor(epochs),
            "part": epochs - F.floor(epochs),
            "large": F.col("size") > LARGE * F.col("source_size"),
        }
    )
    draws = stored(_draws(rows.where("size > 0"))).withColumnRenamed("source", "of")
    rows = rows.join(draws, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    again = F.when(F.col("large"), F.array_contains("large_taken", F.col("hash"))).otherwise(
        _step(F.col("hash")) < F.col("threshold")
    )
    repeats = F.when(F.col("size") > 0, F.col("whole") + again.cast("int")).otherwise(F.col("whole"))
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", repeats.cast("int").alias("repeats")
    ).withColumn("taken", F.col("repeats") * F.col("size"))


def mixture(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as ``mixed`` (of :func:`mix_sources`) says.

    ``doc_id`` must be unique. ``docs`` keeps its columns.
    """
    often = mixed.where("repeats > 0").select("doc_id", F.sequence(F.lit(1), "repeats").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(often, "doc_id")
    return rows.select("doc", F.explode("copies").alias("copy")).select("doc.*")
