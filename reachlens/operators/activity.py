"""Posting-history operators: date filters, per-day and per-month activity.

Date predicates use date literals so Spark pushes them into the Parquet scan
(they show up as ``PushedFilters``). Distinct counts are written as two-level
aggregations to avoid the row expansion Spark needs for several distinct
aggregates in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def distinct_posts(history: DataFrame) -> DataFrame:
    """One row per ``post_id``: repeated deliveries of a post are identical rows.

    The shuffle is on ``post_id``, which spreads even the busiest account.
    """
    return history.dropDuplicates(["post_id"])


def in_date_range(history: DataFrame, start, end, col: str = "post_date") -> DataFrame:
    """Rows with ``start <= col <= end``; a null date never matches."""
    return history.where(F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def up_to_cutoff(history: DataFrame, cutoff, col: str = "post_date") -> DataFrame:
    """Rows dated on or before ``cutoff``; null dates are dropped."""
    return history.where(F.col(col) <= F.lit(as_date(cutoff)))


def last_post_date(history: DataFrame, cutoff) -> DataFrame:
    """``(influencer_id, last_post_date, n_posts)`` from rows up to the cutoff."""
    posts = distinct_posts(up_to_cutoff(history, cutoff))
    return posts.groupBy("influencer_id").agg(
        F.max("post_date").alias("last_post_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
    )


def activity_summary(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """Posts, active days, longest streak and longest pause of every influencer.

    ``(influencer_id, n_posts, n_active_days, first_post_date, last_post_date, longest_streak,
    longest_pause)``. A streak is a run of calendar days with a post each, a pause the days without
    one between two active days. Posts without a date count only in ``n_posts``. Silent
    influencers have zeros and nulls; with fewer than two active days the pause is null.

    Posts are counted per day first, so the windows hold a row per active day, however
    many posts an account has.
    """
    daily = distinct_posts(history).groupBy("influencer_id", "post_date").agg(F.count(F.lit(1)).alias("n"))
    days = Window.partitionBy("influencer_id").orderBy(F.col("post_date").asc_nulls_first())
    gap = F.datediff("post_date", F.lag("post_date").over(days))
    daily = daily.withColumn("gap", gap).withColumn(
        "streak", F.sum(F.when(F.col("gap") == 1, 0).otherwise(1)).over(days)
    )
    streaks = daily.groupBy("influencer_id", "streak").agg(
        F.sum("n").alias("n"),
        F.count("post_date").alias("days"),
        F.min("post_date").alias("first"),
        F.max("post_date").alias("last"),
        F.max("gap").alias("gap"),
    )
    found = streaks.groupBy("influencer_id").agg(
        F.sum("n").alias("n_posts"),
        F.sum("days").alias("n_active_days"),
        F.min("first").alias("first_post_date"),
        F.max("last").alias("last_post_date"),
        F.max("days").alias("longest_streak"),
        F.max(F.col("gap") - 1).alias("longest_pause"),
    )
    joined = influencers.select("influencer_id").join(found, "influencer_id", "left")
    return joined.select(
        "influencer_id",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_active_days", F.lit(0)).cast("bigint").alias("n_active_days"),
        "first_post_date",
        "last_post_date",
        F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        F.col("longest_pause").cast("int").alias("longest_pause"),
    )


def silent_influencers(days: DataFrame, day) -> DataFrame:
    """``(influencer_id, last_post_date, silent_days, longest_pause)``: who has been silent longer than ever.

    ``days`` has the columns ``influencer_id`` and ``post_date``; repeats, null dates and dates after ``day``
    don't matter. A pause is the number of days without a post between two active days; the silence is
    that since the last one, up to and including ``day``. With one active day there is no pause to compare.
    """
    day = F.lit(as_date(day))
    active = days.where(F.col("post_date") <= day).select("influencer_id", "post_date").distinct()
    before = F.lag("post_date").over(Window.partitionBy("influencer_id").orderBy("post_date"))
    pauses = active.withColumn("pause", F.datediff("post_date", before) - 1).groupBy("influencer_id").agg(
        F.max("post_date").alias("last_post_date"), F.max("pause").alias("longest_pause")
    )
    silent = pauses.withColumn("silent_days", F.datediff(day, "last_post_date"))
    return silent.where("silent_days > longest_pause").select(
        "influencer_id", "last_post_date", "silent_days", "longest_pause"
    )


def row_repeats(df: DataFrame) -> DataFrame:
    """``(n_rows, n_distinct, n_repeated)`` with whole-row equality, nulls equal.

    Grouping by every column counts each distinct row once; summing the group
    sizes gives the row count in the same pass.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
    )


def daily_post_counts(history: DataFrame) -> DataFrame:
    """``(post_date, n_posts, n_influencers)`` per non-null date, in date order."""
    per_author = (
        distinct_posts(history.where(F.col("post_date").isNotNull()))
        .groupBy("post_date", "influencer_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_author.groupBy("post_date")
        .agg(
            F.sum("c").cast("bigint").alias("n_posts"),
            F.count(F.lit(1)).cast("bigint").alias("n_influencers"),
        )
        .orderBy("post_date")
    )


def approx_daily_active(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(post_date, n_rows, n_influencers_estimate)`` with a HyperLogLog++ estimate.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps each
    estimate within 5% with overwhelming probability. Sketches merge map-side,
    so a busy day costs no more than one sketch per task.
    """
    return history.where(F.col("post_date").isNotNull()).groupBy("post_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("influencer_id", rsd).cast("bigint").alias(
            "n_influencers_estimate"
        ),
    )


def active_months(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """``(influencer_id, months)``: each profiled influencer's set of months with a post.

    One partially aggregated pass over the history; a set holds at most one
    entry per calendar month, so even the busiest account yields one short
    array. Only those rows meet the profile table, through an inner join on
    its unique key (a semi join would be pushed below the aggregation).
    """
    return (
        history.where(F.col("post_date").isNotNull())
        .groupBy("influencer_id")
        .agg(F.collect_set(F.trunc("post_date", "month")).alias("months"))
        .join(influencers.select("influencer_id"), "influencer_id", "inner")
    )


def monthly_active(influencers: DataFrame, history: DataFrame) -> DataFrame:
    """``(month, n_active, n_retained)``: monthly actives and those active the month before.

    Whether a month follows an active month is read from the influencer's own
    month set (:func:`active_months`), with no self-join.
    """
    flagged = active_months(influencers, history).select(
        F.explode(
            F.transform(
                "months",
                lambda m: F.struct(
                    m.alias("month"),
                    F.array_contains("months", F.add_months(m, -1)).alias("retained"),
                ),
            )
        ).alias("m")
    )
    return (
        flagged.groupBy(F.col("m.month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_active"),
            F.count(F.when(F.col("m.retained"), 1)).cast("bigint").alias("n_retained"),
        )
        .orderBy("month")
    )


def retention_curve(influencers: DataFrame, history: DataFrame, horizons=range(1, 7)) -> DataFrame:
    """``(cohort_month, months_later, n_active, n_retained, retention)``.

    For influencers active in a month, how many are active again ``n`` months
    later, for each ``n`` in ``horizons`` whose target month is not after the
    last month in the data. Read from each influencer's month set, then one
    small aggregation per (month, n).
    """
    hs = [int(h) for h in horizons]
    rows = active_months(influencers, history).select(
        F.explode("months").alias("cohort_month"), "months"
    )
    flags = rows.select(
        "cohort_month",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("months_later"),
                        F.array_contains("months", F.add_months("cohort_month", h)).alias("back"),
                    )
                    for h in hs
                ]
            )
        ).alias("r"),
    )
    counts = flags.groupBy("cohort_month", F.col("r.months_later").alias("months_later")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_active"),
        F.count(F.when(F.col("r.back"), 1)).cast("bigint").alias("n_retained"),
    )
    # one row per (month, n): the window over the whole table stays tiny
    last = F.max("cohort_month").over(Window.partitionBy(F.lit(0)))
    return (
        counts.withColumn("_last", last)
        .where(F.add_months("cohort_month", F.col("months_later")) <= F.col("_last"))
        .select(
            "cohort_month",
            F.col("months_later").cast("int"),
            "n_active",
            "n_retained",
            (F.col("n_retained") / F.col("n_active")).alias("retention"),
        )
        .orderBy("cohort_month", "months_later")
    )


def page_post_counts(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """``(page_id, page_name, category, n_posts)`` for every page of either table."""
    counts = posts.groupBy("page_id").agg(
        F.countDistinct("post_id").cast("bigint").alias("n_posts")
    )
    return (
        pages.select("page_id", "page_name", "category")
        .join(counts, "page_id", "full_outer")
        .select(
            "page_id",
            "page_name",
            "category",
            F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        )
        .orderBy(F.col("n_posts").desc(), F.col("page_id").asc())
    )


def weekday_profile(history: DataFrame) -> DataFrame:
    """``(weekday, n_posts, n_influencers)`` with weekday 1 = Monday … 7 = Sunday.

    Distinct posts with a date; per (weekday, influencer) counts first, so a
    very active account adds one row per task to the final merge.
    """
    posts = distinct_posts(history.where(F.col("post_date").isNotNull()))
    weekday = ((F.dayofweek("post_date") + 5) % 7 + 1).alias("weekday")
    per_author = posts.groupBy(weekday, "influencer_id").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_author.groupBy("weekday")
        .agg(
            F.sum("c").cast("bigint").alias("n_posts"),
            F.count(F.lit(1)).cast("bigint").alias("n_influencers"),
        )
        .select(F.col("weekday").cast("int"), "n_posts", "n_influencers")
        .orderBy("weekday")
    )


def ingestion_lag(history: DataFrame) -> DataFrame:
    """``(lag_days, n_posts)``: distinct posts by whole days from post_date (00:00 UTC) to arrival.

    Computed from epoch seconds, so the session time zone plays no part.
    """
    posts = distinct_posts(history.where(F.col("post_date").isNotNull()))
    seconds = F.unix_seconds("ingested_at") - F.unix_date("post_date").cast("bigint") * 86400
    lag = F.floor(seconds / 86400).cast("int").alias("lag_days")
    return (
        posts.groupBy(lag)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
        .orderBy("lag_days")
    )


# Reference SQL (DuckDB, over views named after the input tables).

POSTS_IN_DATE_RANGE_SQL = """
SELECT * FROM posting_history
WHERE post_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-31'
"""

HISTORY_UP_TO_CUTOFF_SQL = """
SELECT * FROM posting_history WHERE post_date <= DATE '2018-07-31'
"""

LAST_POST_DATE_SQL = """
SELECT influencer_id, max(post_date) AS last_post_date, count(DISTINCT post_id) AS n_posts
FROM posting_history WHERE post_date <= DATE '2018-07-31' GROUP BY influencer_id
"""

DISTINCT_HISTORY_ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM posting_history) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM posting_history)) AS n_distinct,
       (SELECT count(*) FROM posting_history)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM posting_history)) AS n_repeated
"""

DAILY_POST_COUNTS_SQL = """
SELECT post_date, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT influencer_id) AS n_influencers
FROM posting_history WHERE post_date IS NOT NULL GROUP BY post_date
"""

MONTHLY_ACTIVE_INFLUENCERS_SQL = """
WITH m AS (
  SELECT DISTINCT h.influencer_id, CAST(date_trunc('month', h.post_date) AS DATE) AS month
  FROM posting_history h JOIN influencers i USING (influencer_id)
  WHERE h.post_date IS NOT NULL
)
SELECT a.month, count(*) AS n_active, count(b.influencer_id) AS n_retained
FROM m a LEFT JOIN m b
  ON a.influencer_id = b.influencer_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
GROUP BY a.month
"""

PAGE_POST_COUNTS_SQL = """
WITH c AS (SELECT page_id, count(DISTINCT post_id) AS n_posts FROM fb_posts GROUP BY page_id)
SELECT coalesce(p.page_id, c.page_id) AS page_id, p.page_name, p.category,
       coalesce(c.n_posts, 0) AS n_posts
FROM fb_pages p FULL OUTER JOIN c ON p.page_id = c.page_id
"""

POSTS_OF_PAGES_SQL = """
SELECT * FROM fb_posts
WHERE page_id IN (SELECT page_id FROM fb_pages ORDER BY page_id LIMIT 10)
"""

WEEKDAY_POSTING_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT post_id, influencer_id, post_date FROM posting_history
           WHERE post_date IS NOT NULL)
SELECT CAST(isodow(post_date) AS INTEGER) AS weekday, count(*) AS n_posts,
       count(DISTINCT influencer_id) AS n_influencers
FROM p GROUP BY 1
"""

INGESTION_LAG_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT post_id, post_date, ingested_at FROM posting_history
           WHERE post_date IS NOT NULL)
SELECT CAST(floor((epoch(ingested_at) - epoch(CAST(post_date AS TIMESTAMP))) / 86400) AS INTEGER)
         AS lag_days,
       count(*) AS n_posts
FROM p GROUP BY 1
"""

RETENTION_CURVE_SQL = """
WITH m AS (
  SELECT DISTINCT h.influencer_id, CAST(date_trunc('month', h.post_date) AS DATE) AS month
  FROM posting_history h JOIN influencers i USING (influencer_id)
  WHERE h.post_date IS NOT NULL
), n AS (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS months_later),
c AS (
  SELECT a.month AS cohort_month, n.months_later,
         count(*) AS n_active, count(b.influencer_id) AS n_retained
  FROM m a CROSS JOIN n
  LEFT JOIN m b ON b.influencer_id = a.influencer_id
             AND b.month = CAST(a.month + to_months(n.months_later) AS DATE)
  WHERE CAST(a.month + to_months(n.months_later) AS DATE) <= (SELECT max(month) FROM m)
  GROUP BY 1, 2
)
SELECT cohort_month, months_later, n_active, n_retained, n_retained / n_active AS retention FROM c
"""

ACTIVITY_SUMMARY_SQL = """
WITH posts AS (SELECT DISTINCT post_id, influencer_id, post_date FROM posting_history),
days AS (
  SELECT influencer_id, post_date,
         post_date - lag(post_date) OVER (PARTITION BY influencer_id ORDER BY post_date) AS gap,
         post_date - CAST(row_number() OVER (PARTITION BY influencer_id ORDER BY post_date) AS INTEGER) AS run
  FROM (SELECT DISTINCT influencer_id, post_date FROM posts WHERE post_date IS NOT NULL)
), streaks AS (
  SELECT influencer_id, max(n) AS longest FROM
    (SELECT influencer_id, run, count(*) AS n FROM days GROUP BY influencer_id, run) GROUP BY influencer_id
), active AS (
  SELECT influencer_id, count(*) AS n_days, min(post_date) AS first_day, max(post_date) AS last_day,
         max(gap) - 1 AS pause
  FROM days GROUP BY influencer_id
), counts AS (SELECT influencer_id, count(*) AS n FROM posts GROUP BY influencer_id)
SELECT i.influencer_id, coalesce(c.n, 0) AS n_posts, coalesce(a.n_days, 0) AS n_active_days,
       a.first_day AS first_post_date, a.last_day AS last_post_date,
       CAST(coalesce(s.longest, 0) AS INTEGER) AS longest_streak, CAST(a.pause AS INTEGER) AS longest_pause
FROM influencers i LEFT JOIN counts c USING (influencer_id) LEFT JOIN active a USING (influencer_id)
LEFT JOIN streaks s USING (influencer_id)
"""

SILENT_INFLUENCERS_SQL = """
WITH days AS (
  SELECT influencer_id, post_date,
         post_date - lag(post_date) OVER (PARTITION BY influencer_id ORDER BY post_date) - 1 AS pause
  FROM (SELECT DISTINCT influencer_id, post_date FROM posting_history WHERE post_date <= DATE '2018-08-01')
)
SELECT influencer_id, max(post_date) AS last_post_date,
       CAST(DATE '2018-08-01' - max(post_date) AS INTEGER) AS silent_days, CAST(max(pause) AS INTEGER) AS longest_pause
FROM days GROUP BY influencer_id HAVING DATE '2018-08-01' - max(post_date) > max(pause)
"""
