"""Audience jobs: each reads the input tables from ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators import audience as aud
from reachlens.sources.tables import preview, read_table, write_table

COHORT_TAGS = {"interests": "Technology", "languages": "en"}
COHORT_ACTIVE = (dt.date(2018, 7, 1), dt.date(2018, 7, 31))
COHORT_INACTIVE = (dt.date(2018, 6, 1), dt.date(2018, 6, 30))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "influencers"), read_table(
        spark, data_dir, "posting_history"
    )


def _profiles_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    influencers, history = _inputs(spark, data_dir)
    return aud.with_post_counts(influencers, history)


def distinct_language_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct language values over all profiles."""
    return aud.distinct_element_count(
        read_table(spark, data_dir, "influencers"), "languages", "n_languages"
    )


def interest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared interest value with its number of declarations."""
    return aud.element_frequency(read_table(spark, data_dir, "influencers"), "interests", "interest")


def july_not_june_cohort(
    spark: SparkSession,
    data_dir: str,
    required: dict[str, str] = COHORT_TAGS,
    active: tuple = COHORT_ACTIVE,
    inactive: tuple = COHORT_INACTIVE,
) -> DataFrame:
    """Tagged influencers that posted in the active period but not the inactive one."""
    influencers, history = _inputs(spark, data_dir)
    return aud.cohort_count(aud.activity_cohort(influencers, history, required, active, inactive))


def influencer_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of influencers with posts, plus their post count."""
    return _profiles_with_counts(spark, data_dir)


def top_influencers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k influencers with the most posts, ranked."""
    influencers, history = _inputs(spark, data_dir)
    return aud.top_by_posts(influencers, history, k)


def _interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = aud.element_rows(_profiles_with_counts(spark, data_dir), "interests", "interest", "n_posts")
    return aud.value_pair_counts(rows, "interest")


def interest_n_posts_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (interest, n_posts) pair."""
    return _interest_pairs(spark, data_dir)


def n_posts_value_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interest, the share of its rows at each distinct post count."""
    return aud.value_probabilities(_interest_pairs(spark, data_dir), "interest")


def interest_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the post-count distribution of each interest, lowest first."""
    return aud.tag_entropy(_profiles_with_counts(spark, data_dir), "interests", "interest")


def language_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the post-count distribution of each language, lowest first."""
    return aud.tag_entropy(_profiles_with_counts(spark, data_dir), "languages", "language")


def interest_n_posts_histogram(
    spark: SparkSession, data_dir: str, interest: str = "Technology"
) -> DataFrame:
    """For one interest, how many of its rows have each post count."""
    return aud.tag_value_histogram(_profiles_with_counts(spark, data_dir), "interests", interest)


def influencer_rows_with_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (influencer, interest) row with its post count and interest entropy."""
    return aud.rows_with_entropy(_profiles_with_counts(spark, data_dir), "interests", "interest")


def n_posts_values_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interest, the sorted post counts of its rows, repeats kept."""
    return aud.values_by_tag(_interest_pairs(spark, data_dir), "interest")


def approx_n_posts_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interest, row count, median and 90th percentile of post counts."""
    return aud.value_quantiles(_interest_pairs(spark, data_dir), "interest")


def interest_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influencers declaring each unordered pair of different interests."""
    return aud.cooccurrence(read_table(spark, data_dir, "influencers"), "interests")


def influencer_interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed interest with its 0-based position."""
    return aud.element_positions(
        read_table(spark, data_dir, "influencers"), "influencer_id", "interests", "interest"
    )


def influencers_with_tags(
    spark: SparkSession, data_dir: str, required: dict[str, str] = COHORT_TAGS
) -> DataFrame:
    """Profiles containing the required interest and language exactly."""
    return aud.tagged(read_table(spark, data_dir, "influencers"), required)


def top_interests_per_language(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each language, the k interests declared by the most of its influencers."""
    return aud.top_tags_per_group(
        read_table(spark, data_dir, "influencers"), "languages", "language", "interests", "interest", k
    )


def monthly_posts_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and posting influencers per calendar month and declared interest."""
    influencers, history = _inputs(spark, data_dir)
    return aud.monthly_posts_by_tag(influencers, history, "interests", "interest")


def preview_influencers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n profiles with the smallest keys."""
    return preview(read_table(spark, data_dir, "influencers"), "influencer_id", n)


def audience_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answers the six audience questions in one run.

    The history is read once: a per-influencer summary (post count and the
    two period flags) is written below ``out_dir`` (a fresh folder in the
    shared directory by default) and serves the cohort, the post counts, the
    top ten and the entropy. The five earlier answers are written as tables
    next to it; the entropy per interest is returned.
    """
    out = out_dir or config.run_path(spark, "audience_questions")
    influencers, history = _inputs(spark, data_dir)
    activity = write_table(
        aud.influencer_activity(history, COHORT_ACTIVE, COHORT_INACTIVE), f"{out}/influencer_activity"
    )
    write_table(
        aud.distinct_element_count(influencers, "languages", "n_languages"),
        f"{out}/distinct_language_count",
    )
    write_table(aud.element_frequency(influencers, "interests", "interest"), f"{out}/interest_frequency")
    write_table(
        aud.cohort_count(aud.cohort_from_activity(influencers, activity, COHORT_TAGS)),
        f"{out}/july_not_june_cohort",
    )
    profiles = write_table(
        influencers.join(activity.select("influencer_id", "n_posts"), "influencer_id"),
        f"{out}/influencer_post_counts",
    )
    write_table(aud.top_k_counts(profiles, 10), f"{out}/top_influencers")
    entropy = aud.tag_entropy(profiles, "interests", "interest")
    return write_table(entropy, f"{out}/interest_entropy").orderBy(
        F.col("entropy").asc(), F.col("interest").asc_nulls_last()
    )
