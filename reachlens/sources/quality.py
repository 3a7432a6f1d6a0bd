"""Data-quality report over the four input tables, before any job runs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2018, 8, 1)
LATE_SECONDS = 48 * 3600
BLANK_PATTERN = r"\A[ \t\n\r]*\z"


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``_c`` (one shuffle, partial counts)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))


def _grouped_checks(groups: DataFrame, table: str, checks: dict[str, Column], repeats: bool) -> DataFrame:
    """Counts the rows failing each check, in one aggregation over weighted rows.

    ``groups`` carries each row's multiplicity ``_c``: repeated rows are
    ``_c - 1`` and every other check is weighted by ``_c``.
    """
    aggs = [F.sum("_c").alias("n_rows")]
    if repeats:
        aggs.append(F.sum(F.col("_c") - 1).alias("repeated_rows"))
    for name, cond in checks.items():
        aggs.append(F.sum(F.when(cond, F.col("_c")).otherwise(0)).alias(name))
    wide = groups.agg(*aggs)
    names = (["repeated_rows"] if repeats else []) + list(checks)
    stacked = wide.select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.stack(
            F.lit(len(names)),
            *[x for n in names for x in (F.lit(n), F.coalesce(F.col(n), F.lit(0)))],
        ).alias("check", "n_bad"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        "check",
        F.col("n_bad").cast("bigint").alias("n_bad"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def _orphans(groups: DataFrame, parent: DataFrame, key: str, table: str, check: str) -> DataFrame:
    """Rows whose ``key`` is absent from ``parent``, from the weighted distinct rows.

    Rows are first summed per key (partial sums, so a hot key costs one row
    per task) and only those per-key sums meet the parent's keys.
    """
    per_key = groups.groupBy(key).agg(F.sum("_c").alias("_n"))
    known = parent.select(key).distinct().withColumn("_known", F.lit(1))
    joined = per_key.join(known, key, "left")
    return joined.agg(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("n_bad"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def quality_report(
    influencers: DataFrame, history: DataFrame, pages: DataFrame, posts: DataFrame
) -> DataFrame:
    """``(table_name, check, n_bad, n_rows)`` for every check of every table.

    Each table with a repeated-rows check is grouped by all its columns once;
    the same grouped rows (one shuffle, reused by Spark within the query)
    feed every check of that table, orphans included.
    """
    date = F.col("post_date")
    history_groups = _row_groups(history)
    # A message takes part as its hash and flags, so its text is never shuffled.
    message = F.col("message")
    post_groups = _row_groups(
        posts.select(
            *[c for c in posts.columns if c != "message"],
            F.xxhash64(message).alias("message_hash"),
            message.isNull().alias("null_message"),
            message.rlike(BLANK_PATTERN).alias("blank_message"),
        )
    )
    single = F.lit(1).alias("_c")
    parts = [
        _grouped_checks(
            influencers.select("*", single),
            "influencers",
            {
                "null_interests": F.col("interests").isNull(),
                "empty_interests": F.size("interests") == 0,
                "null_languages": F.col("languages").isNull(),
                "null_age": F.col("age").isNull(),
            },
            repeats=False,
        ),
        _grouped_checks(
            history_groups,
            "posting_history",
            {
                "null_post_date": date.isNull(),
                "out_of_span": ~date.between(F.lit(SPAN_START), F.lit(SPAN_END)),
                "late_arrival": (
                    F.unix_seconds(F.col("ingested_at")) - F.unix_date(date).cast("bigint") * 86400
                )
                >= LATE_SECONDS,
            },
            repeats=True,
        ),
        _orphans(history_groups, influencers, "influencer_id", "posting_history", "orphan_influencer"),
        _grouped_checks(
            pages.select("*", single), "fb_pages", {"null_name": F.col("page_name").isNull()}, repeats=False
        ),
        _grouped_checks(
            post_groups,
            "fb_posts",
            {
                "null_message": F.col("null_message"),
                "blank_message": F.col("blank_message"),
            },
            repeats=True,
        ),
        _orphans(post_groups, pages, "page_id", "fb_posts", "orphan_page"),
    ]
    return reduce(DataFrame.unionByName, parts)


DATA_QUALITY_REPORT_SQL = """
WITH h AS (SELECT * FROM posting_history), p AS (SELECT * FROM fb_posts)
SELECT 'influencers' AS table_name, 'null_interests' AS "check",
       count(*) FILTER (WHERE interests IS NULL) AS n_bad, count(*) AS n_rows FROM influencers
UNION ALL SELECT 'influencers', 'empty_interests', count(*) FILTER (WHERE len(interests) = 0), count(*) FROM influencers
UNION ALL SELECT 'influencers', 'null_languages', count(*) FILTER (WHERE languages IS NULL), count(*) FROM influencers
UNION ALL SELECT 'influencers', 'null_age', count(*) FILTER (WHERE age IS NULL), count(*) FROM influencers
UNION ALL SELECT 'posting_history', 'repeated_rows',
       (SELECT count(*) FROM h) - (SELECT count(*) FROM (SELECT DISTINCT * FROM h)), (SELECT count(*) FROM h)
UNION ALL SELECT 'posting_history', 'null_post_date', count(*) FILTER (WHERE post_date IS NULL), count(*) FROM h
UNION ALL SELECT 'posting_history', 'out_of_span',
       count(*) FILTER (WHERE post_date < DATE '2018-01-01' OR post_date > DATE '2018-08-01'), count(*) FROM h
UNION ALL SELECT 'posting_history', 'orphan_influencer',
       count(*) FILTER (WHERE influencer_id NOT IN (SELECT influencer_id FROM influencers)), count(*) FROM h
UNION ALL SELECT 'posting_history', 'late_arrival',
       count(*) FILTER (WHERE epoch(ingested_at) - epoch(CAST(post_date AS TIMESTAMP)) >= 172800), count(*) FROM h
UNION ALL SELECT 'fb_pages', 'null_name', count(*) FILTER (WHERE page_name IS NULL), count(*) FROM fb_pages
UNION ALL SELECT 'fb_posts', 'repeated_rows',
       (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)), (SELECT count(*) FROM p)
UNION ALL SELECT 'fb_posts', 'null_message', count(*) FILTER (WHERE message IS NULL), count(*) FROM p
UNION ALL SELECT 'fb_posts', 'blank_message',
       count(*) FILTER (WHERE regexp_full_match(message, '[ \\t\\n\\r]*')), count(*) FROM p
UNION ALL SELECT 'fb_posts', 'orphan_page',
       count(*) FILTER (WHERE page_id NOT IN (SELECT page_id FROM fb_pages)), count(*) FROM p
"""
