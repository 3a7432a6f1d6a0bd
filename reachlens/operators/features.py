"""Point-in-time labels and features for next-day activity prediction.

Everything an influencer needs (label, recency, post count) comes from one
aggregation over the posting history, filtered in the scan to rows dated up
to the end of the label horizon. Rows after the cutoff only ever reach the
label, never a feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.arrays import array_first, array_length
from reachlens.operators.activity import as_date, distinct_posts

CUTOFF = dt.date(2018, 7, 31)
HORIZON_DAYS = 1
SPLIT_SEED = 24
TRAIN_SHARE = 0.7
FOLD_SEED = 7


def hash_bucket(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit number.

    A row's bucket depends only on its own key, never on other rows or on how
    the data is partitioned.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_of(bucket: Column, share: float = TRAIN_SHARE) -> Column:
    return F.when(bucket < F.lit(float(share * 2**32)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    influencers: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE, key: str = "influencer_id"
) -> DataFrame:
    """``(key, bucket, split)``: about ``share`` of the keys in train."""
    bucket = hash_bucket(key, seed)
    return influencers.select(key, bucket.alias("bucket")).withColumn(
        "split", split_of(F.col("bucket"), share)
    )


def profile_features(influencers: DataFrame) -> DataFrame:
    """``(influencer_id, num_interests, num_languages, first_interest)``."""
    return influencers.select(
        "influencer_id",
        array_length("interests").alias("num_interests"),
        array_length("languages").alias("num_languages"),
        array_first("interests").alias("first_interest"),
    )


def with_labels(
    influencers: DataFrame, history: DataFrame, cutoff=CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """``influencers`` with ``label``: 1 if a post falls in (cutoff, cutoff + horizon], else 0."""
    c = as_date(cutoff)
    end = c + dt.timedelta(days=horizon_days)
    active = (
        history.where((F.col("post_date") > F.lit(c)) & (F.col("post_date") <= F.lit(end)))
        .select("influencer_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    joined = influencers.join(active, "influencer_id", "left")
    return joined.withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))


def next_day_labels(
    influencers: DataFrame, history: DataFrame, cutoff=CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """``(influencer_id, label)`` of every influencer."""
    return with_labels(influencers.select("influencer_id"), history, cutoff, horizon_days)


def history_aggregates(history: DataFrame, cutoff=CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``(influencer_id, label, days_since_last_post, n_posts)`` in one pass.

    Posts are deduplicated by ``post_id`` (spreading a very active account over
    the shuffle), then each influencer's label flag, latest date up to the
    cutoff and post count up to the cutoff are partial aggregates.
    """
    c = as_date(cutoff)
    end = c + dt.timedelta(days=horizon_days)
    posts = distinct_posts(history.where(F.col("post_date") <= F.lit(end)))
    before = F.col("post_date") <= F.lit(c)
    agg = posts.groupBy("influencer_id").agg(
        F.max(F.when(~before, 1).otherwise(0)).alias("label"),
        F.max(F.when(before, F.col("post_date"))).alias("last_post_date"),
        F.count(F.when(before, 1)).alias("n_posts"),
    )
    return agg.select(
        "influencer_id",
        F.col("label").cast("int").alias("label"),
        F.datediff(F.lit(c), F.col("last_post_date")).cast("int").alias("days_since_last_post"),
        F.col("n_posts").cast("bigint").alias("n_posts"),
    )


def history_features(
    influencers: DataFrame, history: DataFrame, cutoff=CUTOFF, keep_inactive: bool = False
) -> DataFrame:
    """``(influencer_id, days_since_last_post, n_posts)`` from rows up to the cutoff."""
    c = as_date(cutoff)
    posts = distinct_posts(history.where(F.col("post_date") <= F.lit(c)))
    agg = posts.groupBy("influencer_id").agg(
        F.max("post_date").alias("last_post_date"), F.count(F.lit(1)).alias("n_posts")
    )
    how = "left" if keep_inactive else "inner"
    joined = influencers.select("influencer_id").join(agg, "influencer_id", how)
    return joined.select(
        "influencer_id",
        F.datediff(F.lit(c), F.col("last_post_date")).cast("int").alias("days_since_last_post"),
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
    )


def training_examples(
    influencers: DataFrame,
    history: DataFrame,
    cutoff=CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    seed: int = SPLIT_SEED,
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Every influencer with label, profile features, point-in-time history and split."""
    agg = history_aggregates(history, cutoff, horizon_days)
    profiles = influencers.select(
        "influencer_id",
        array_length("interests").alias("num_interests"),
        array_length("languages").alias("num_languages"),
        array_first("interests").alias("first_interest"),
        "age",
        split_of(hash_bucket("influencer_id", seed), share).alias("split"),
    )
    joined = profiles.join(agg, "influencer_id", "left")
    return joined.select(
        "influencer_id",
        F.coalesce("label", F.lit(0)).cast("int").alias("label"),
        "num_interests",
        "num_languages",
        "first_interest",
        "days_since_last_post",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        "split",
        "age",
    )


def dated_examples(
    influencers: DataFrame, history: DataFrame, dates, horizon_days: int = HORIZON_DAYS, extra=()
) -> DataFrame:
    """The examples of every one of several ``dates``, from one pass over the history.

    ``(date, influencer_id, label, num_interests, num_languages, days_since_last_post, n_posts, *extra)``.
    At a date an influencer is an example if it had posted by then; its features know the history up to
    that date, and ``label`` is 1 if it posts in the ``horizon_days`` after. ``extra`` are numeric columns of
    ``influencers``, null given as -1.
    """
    dates = sorted(as_date(d) for d in dates)
    last = dates[-1] + dt.timedelta(days=horizon_days)
    posts = distinct_posts(history.where(F.col("post_date") <= F.lit(last)))
    aggregates = []
    for i, date in enumerate(dates):
        known = F.col("post_date") <= F.lit(date)
        soon = ~known & (F.col("post_date") <= F.lit(date + dt.timedelta(days=horizon_days)))
        aggregates += [
            F.max(F.when(known, F.col("post_date"))).alias(f"last_{i}"),
            F.count(F.when(known, 1)).alias(f"n_{i}"),
            F.max(F.when(soon, 1).otherwise(0)).alias(f"label_{i}"),
        ]
    wide = posts.groupBy("influencer_id").agg(*aggregates)
    each = [
        F.struct(
            F.lit(date).alias("date"),
            F.col(f"label_{i}").alias("label"),
            F.datediff(F.lit(date), f"last_{i}").alias("days_since_last_post"),
            F.col(f"n_{i}").alias("n_posts"),
        )
        for i, date in enumerate(dates)
    ]
    long = wide.select("influencer_id", F.inline(F.array(*each))).where("n_posts > 0")
    profiles = influencers.select(
        "influencer_id",
        array_length("interests").alias("num_interests"),
        array_length("languages").alias("num_languages"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in extra],
    )
    return profiles.join(long, "influencer_id")


def category_index(examples: DataFrame) -> tuple[DataFrame, int]:
    """``(first_interest, train_count, category_index)`` and K, the number of categories.

    Categories are the non-null first interests of train rows, numbered by
    train frequency descending, ties by value; other values (and null) get
    index K. Like a fitted string indexer, the category list is a model
    parameter: the numbering runs over one row per distinct value, never per
    influencer.
    """
    values = examples.groupBy("first_interest").agg(
        F.count(F.when(F.col("split") == "train", 1)).cast("bigint").alias("train_count")
    )
    cats = values.where(F.col("first_interest").isNotNull() & (F.col("train_count") > 0))
    order = Window.orderBy(F.col("train_count").desc(), F.col("first_interest").asc())
    numbered = cats.select(
        F.col("first_interest").alias("category"),
        (F.row_number().over(order) - 1).cast("int").alias("idx"),
    )
    k = cats.count()
    index = values.join(
        numbered, values["first_interest"].eqNullSafe(numbered["category"]), "left"
    ).select(
        "first_interest",
        "train_count",
        F.coalesce(F.col("idx"), F.lit(k)).cast("int").alias("category_index"),
    )
    return index, k


def one_hot(examples: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``(influencer_id, one_hot)``: K indicators, all zeros for unseen or null values.

    Only the K train categories meet the influencers, so the joined side has
    exactly K rows.
    """
    known = index.where(F.col("category_index") < k).select("first_interest", "category_index")
    joined = examples.select("influencer_id", "first_interest").join(
        known, "first_interest", "left"
    )
    positions = F.sequence(F.lit(0), F.lit(k - 1)) if k > 0 else F.array().cast("array<int>")
    return joined.select(
        "influencer_id",
        F.transform(
            positions,
            lambda i: F.when(i == F.col("category_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
        ).alias("one_hot"),
    )
