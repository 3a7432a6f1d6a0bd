"""Posting-history, page and profiling jobs over the input tables in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import activity as act
from reachlens.operators.sampling import sample_per_group
from reachlens.sources import quality
from reachlens.sources.tables import read_table, table_profile as profile

JULY = (dt.date(2018, 7, 1), dt.date(2018, 7, 31))
CUTOFF = dt.date(2018, 7, 31)


def posts_in_date_range(
    spark: SparkSession, data_dir: str, start=JULY[0], end=JULY[1]
) -> DataFrame:
    """Posting-history rows dated within [start, end]."""
    return act.in_date_range(read_table(spark, data_dir, "posting_history"), start, end)


def history_up_to_cutoff(spark: SparkSession, data_dir: str, cutoff=CUTOFF) -> DataFrame:
    """Posting-history rows dated on or before the cutoff."""
    return act.up_to_cutoff(read_table(spark, data_dir, "posting_history"), cutoff)


def last_post_date(spark: SparkSession, data_dir: str, cutoff=CUTOFF) -> DataFrame:
    """Latest post date and post count per influencer, up to the cutoff."""
    return act.last_post_date(read_table(spark, data_dir, "posting_history"), cutoff)


def influencer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, active days, longest streak and longest pause of every influencer, silent ones included."""
    return act.activity_summary(
        read_table(spark, data_dir, "influencers"), read_table(spark, data_dir, "posting_history")
    )


def distinct_history_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated deliveries of the posting history."""
    return act.row_repeats(read_table(spark, data_dir, "posting_history"))


def daily_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and posting influencers per calendar day."""
    return act.daily_post_counts(read_table(spark, data_dir, "posting_history"))


def approx_daily_active_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact row count and estimated distinct posting influencers."""
    return act.approx_daily_active(read_table(spark, data_dir, "posting_history"))


def monthly_active_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active influencers and how many were active the month before."""
    return act.monthly_active(
        read_table(spark, data_dir, "influencers"), read_table(spark, data_dir, "posting_history")
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's active influencers active again 1 to 6 months later."""
    return act.retention_curve(
        read_table(spark, data_dir, "influencers"), read_table(spark, data_dir, "posting_history")
    )


def page_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled posts per page with the page's name and category."""
    return act.page_post_counts(
        read_table(spark, data_dir, "fb_pages"), read_table(spark, data_dir, "fb_posts")
    )


def posts_of_pages(
    spark: SparkSession, data_dir: str, pages: list[int] | None = None
) -> DataFrame:
    """fb_posts rows of the given pages (default: the 10 smallest page ids).

    The id list is applied as an ``IN`` filter, which Parquet can push down.
    """
    if pages is None:
        smallest = read_table(spark, data_dir, "fb_pages").select("page_id").orderBy("page_id")
        pages = [r.page_id for r in smallest.limit(10).collect()]
    return read_table(spark, data_dir, "fb_posts").where(F.col("page_id").isin(list(pages)))


def sample_posts_per_page(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42
) -> DataFrame:
    """A seeded uniform sample of at most n distinct posts per page."""
    posts = act.distinct_posts(read_table(spark, data_dir, "fb_posts"))
    return sample_per_group(posts, "page_id", "post_id", n, seed).select(
        "post_id", "page_id", "message", "created_time"
    )


def weekday_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and posting influencers per weekday (1 = Monday)."""
    return act.weekday_profile(read_table(spark, data_dir, "posting_history"))


def ingestion_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts by whole days between their date and their arrival."""
    return act.ingestion_lag(read_table(spark, data_dir, "posting_history"))


def table_profile(spark: SparkSession, data_dir: str, table: str = "posting_history") -> DataFrame:
    """One row per column of ``table``: name, type, position, rows and nulls."""
    return profile(read_table(spark, data_dir, table))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each expectation the jobs rely on, per table and check."""
    return quality.quality_report(
        read_table(spark, data_dir, "influencers"),
        read_table(spark, data_dir, "posting_history"),
        read_table(spark, data_dir, "fb_pages"),
        read_table(spark, data_dir, "fb_posts"),
    )


TABLE_PROFILE_SQL = """
SELECT 'post_id' AS column_name, 'bigint' AS data_type, 1 AS position,
       count(*) AS n_rows, count(*) FILTER (WHERE post_id IS NULL) AS n_nulls FROM posting_history
UNION ALL SELECT 'influencer_id', 'bigint', 2, count(*), count(*) FILTER (WHERE influencer_id IS NULL)
FROM posting_history
UNION ALL SELECT 'post_date', 'date', 3, count(*), count(*) FILTER (WHERE post_date IS NULL)
FROM posting_history
UNION ALL SELECT 'ingested_at', 'timestamp', 4, count(*), count(*) FILTER (WHERE ingested_at IS NULL)
FROM posting_history
"""
