"""Quality rules and a log-likelihood ratio between trusted and raw text, in SQL functions only.

Words and word pairs are hashed into buckets. Their counts in trusted documents and
in the whole corpus give two multinomial models. A document's score is the mean
log ratio of the two over its own n-grams, so its length doesn't matter. A
document is kept if it passes the rules and scores no worse than nearly all
trusted documents do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import lookup_side, stored

# A power of two.
BUCKETS = 4096
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
# Standard deviations below the trusted documents' mean score at which a document fails.
DEVIATIONS = 3.0

_WHITE = r"[\x20\x09-\x0D]+"
_POSITION_BITS = 24
_SYMBOLS = "#*$%&|<>"


def _with_words(docs: DataFrame) -> DataFrame:
    """Adds ``words``, the runs of anything but white space, and ``hashes``; none for a null text."""
    split = F.split(F.coalesce("text", F.lit("")), _WHITE)
    docs = docs.withColumn("words", F.filter(split, lambda w: w != ""))
    return docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def _ngram_buckets(hashes: Column) -> Column:
    """Buckets of the words and of each two neighbours."""
    last = F.lit(BUCKETS - 1)
    single = F.transform(hashes, lambda h: h.bitwiseAND(last))
    pair = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)).bitwiseAND(last))
    return F.concat(single, pair)


def _coded_windows(hashes: Column) -> Column:
    """Each 3-word window as one number, its hash's upper bits above its position, sorted.

    Equal windows are neighbours in that order.
    """

    def numbered(w: Column, i: Column) -> Column:
        code = F.xxhash64(w, F.get(hashes, i + 1), F.get(hashes, i + 2))
        return F.shiftleft(F.shiftright(code, _POSITION_BITS), _POSITION_BITS).bitwiseOR(i.cast("long"))

    heads = F.slice(hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0)))
    return F.sort_array(F.transform(heads, numbered))


def with_rule_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use, and ``base_failed``, to ``docs`` (doc_id, text)."""
    rows = _with_words(docs.select("doc_id", "text"))
    rows = rows.withColumn("coded", _coded_windows(F.col("hashes")))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")

    def alike(x: Column, y: Column) -> Column:
        return F.coalesce(F.shiftright(x.bitwiseXOR(y), _POSITION_BITS) == 0, F.lit(False))

    def same(x: Column, y: Column) -> Column:
        equal = alike(x, y)
        for j in range(REPEAT_WINDOW):
            equal &= F.get("words", place(x) + j) == F.get("words", place(y) + j)
        return F.coalesce(equal, F.lit(False))

    def beside(column: str, test) -> Column:
        return F.filter(
            column, lambda x, i: test(x, F.get(column, i + 1)) | test(x, F.get(column, i - 1))
        )

    # Few windows have a neighbour of equal hash; of these the words are compared as well.
    rows = rows.withColumn("alike", beside("coded", alike))
    twice = beside("alike", same)
    rows = rows.withColumn("twice", F.sort_array(F.transform(twice, place)))
    # A repeated window adds the words up to the next one, three at most.
    added = F.transform(
        "twice",
        lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("twice", i + 1) - p, F.lit(REPEAT_WINDOW))),
    )
    n_repeat = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("lines", lines)
    white = " \t\n\x0b\f\r"
    n_words = F.size("words").cast("long")
    rows = rows.select(
        "doc_id",
        "hashes",
        n_words.alias("n_words"),
        F.length(F.translate(text, white, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return rows.withColumn("base_failed", failed)


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in ``trusted`` documents (doc_id) to its share in all."""
    marked = trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    rows = _with_words(docs.select("doc_id", "text")).join(lookup_side(stored(marked)), "doc_id", "left")
    counts = (
        rows.select("trusted", F.explode(_ngram_buckets(F.col("hashes"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
        .collect()
    )
    raw, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        raw[row.bucket] += row.n
        target[row.bucket] += row.t
    n, t = sum(raw), sum(target)
    return [round(math.log(y / t) - math.log(x / n), 6) for x, y in zip(raw, target)]


def _score(hashes: Column, weights: list[float]) -> Column:
    """Mean weight of a document's n-grams; 0 without words."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    total = F.aggregate(
        _ngram_buckets(hashes), F.lit(0.0), lambda total, bucket: total + F.get(table, bucket.cast("int"))
    )
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes))).otherwise(F.lit(0.0))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The counts of :func:`with_rule_counts` with ``score`` and ``kept``, one row per row of ``docs``.

    ``trusted`` names (doc_id) documents known to be good. ``kept`` is false if the rules
    fail, else true if ``score`` reaches the trusted documents' mean less
    :data:`DEVIATIONS` standard deviations, taken over those that pass the rules. Without
    trusted documents the rules alone decide. Null and empty texts have no words and fail.
    """
    weights = bucket_weights(docs, trusted)
    judged = with_rule_counts(docs).withColumn("score", _score(F.col("hashes"), weights)).drop("hashes")
    judged = stored(judged)
    good = judged.where("not base_failed").join(
        lookup_side(stored(trusted.select("doc_id").distinct())), "doc_id", "left_semi"
    )
    mean, spread = good.agg(F.avg("score"), F.stddev_pop("score")).first()
    least = float("-inf") if mean is None else round(mean - DEVIATIONS * spread, 6)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(least)))
