"""Words that set one group of posts apart: clusters from all posts, a month from the one before.

A word counts once a post. Groups are compared by the share of their posts that
have the word, and the words with the largest gain are reported. Counts are per
(group, word), so no group's posts are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.dates import utc_month
from reachlens.operators import text as tx

# Gains are rounded to this many places, so that ties don't hang on the last bit.
PLACES = 9


def post_words(posts: DataFrame, group: str) -> DataFrame:
    """``(group, word)``: each distinct word of each distinct post, without punctuation and stop words."""
    words = tx.topic_tokens(posts).select(group, F.array_distinct("tokens").alias("words"))
    # explode_outer, because explode would make Spark compute the tokens twice to drop empty lists.
    rows = words.select(group, F.explode_outer("words").alias("word"))
    return rows.where(F.col("word") != "")


def _largest(rows: DataFrame, group: str, gain: Column, n: int) -> DataFrame:
    """The ``n`` rows of each group with the largest ``gain``, with their ``rank``."""
    order = Window.partitionBy(group).orderBy(F.col("gain").desc(), F.col("word").asc())
    ranked = rows.withColumn("gain", F.round(gain, PLACES)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n)


def group_keywords(posts: DataFrame, group: str, n: int = 10) -> DataFrame:
    """``(group, rank, word, n_posts, share, overall_share)``: the ``n`` most typical words of each group.

    ``n_posts`` posts of the group have the word, a ``share`` of them; ``overall_share`` is the
    same over all groups. Typical is a word whose share exceeds the overall one most.
    """
    sizes = tx.posts_with_messages(posts).groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    everything = Window.partitionBy(F.lit(0))
    # One row per group.
    sizes = sizes.withColumn("all", F.sum("size").over(everything))
    counts = post_words(posts, group).groupBy("word", group).agg(F.count(F.lit(1)).alias("n_posts"))
    counts = counts.withColumn("everywhere", F.sum("n_posts").over(Window.partitionBy("word")))
    shares = counts.join(sizes, group).select(
        group,
        "word",
        "n_posts",
        (F.col("n_posts") / F.col("size")).alias("share"),
        (F.col("everywhere") / F.col("all")).alias("overall_share"),
    )
    found = _largest(shares, group, F.col("share") - F.col("overall_share"), n)
    return found.select(group, "rank", "word", "n_posts", "share", "overall_share")


def trending_words(posts: DataFrame, n: int = 10) -> DataFrame:
    """``(month, rank, word, n_posts, share, previous_share)``: the words that rose most since the month before.

    Months are those of ``created_time`` in UTC, named by their first day. A word appears only if its share
    of the month's posts rose. A month whose preceding calendar month has no posts gives no rows.
    """
    dated = posts.where(F.col("created_time").isNotNull()).withColumn("month", utc_month("created_time"))
    months = tx.posts_with_messages(dated).groupBy("month").agg(F.count(F.lit(1)).alias("size"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("size").alias("previous_size"))
    months = months.join(before, "month")
    counts = post_words(dated, "month").groupBy("word", "month").agg(F.count(F.lit(1)).alias("n_posts"))
    # Each count also goes to the month after, where it is the previous one; so no join is needed.
    here = F.struct("month", "n_posts", F.lit(0).cast("bigint").alias("previous"))
    after = F.struct(
        F.add_months("month", 1).alias("month"), F.lit(0).cast("bigint").alias("n_posts"), F.col("n_posts").alias("previous")
    )
    both = counts.select("word", F.inline(F.array(here, after))).groupBy("word", "month")
    both = both.agg(F.sum("n_posts").alias("n_posts"), F.sum("previous").alias("previous"))
    shares = both.where("n_posts > 0").join(months, "month").select(
        "month",
        "word",
        "n_posts",
        (F.col("n_posts") / F.col("size")).alias("share"),
        (F.col("previous") / F.col("previous_size")).alias("previous_share"),
    )
    rose = shares.where(F.round(F.col("share") - F.col("previous_share"), PLACES) > 0)
    found = _largest(rose, "month", F.col("share") - F.col("previous_share"), n)
    return found.select("month", "rank", "word", "n_posts", "share", "previous_share")


# Reference SQL (DuckDB, over views named after the input tables).
TRENDING_WORDS_SQL = tx.DATED_TOPIC_TOKENS + """,
months AS (SELECT month, count(*) AS size FROM kept GROUP BY month),
counts AS (
  SELECT month, word, count(*) AS n_posts
  FROM (SELECT month, unnest(list_distinct(tokens)) AS word FROM kept)
  WHERE word != '' GROUP BY month, word
), shares AS (
  SELECT c.month, c.word, c.n_posts, c.n_posts / m.size AS share,
         coalesce(p.n_posts, 0) / b.size AS previous_share
  FROM counts c JOIN months m USING (month)
  JOIN months b ON b.month = c.month - INTERVAL 1 MONTH
  LEFT JOIN counts p ON p.month = b.month AND p.word = c.word
)
SELECT month, CAST(rank AS INTEGER) AS rank, word, n_posts, share, previous_share
FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(share - previous_share, 9) DESC, word) AS rank
  FROM shares WHERE round(share - previous_share, 9) > 0
) WHERE rank <= 10
"""
