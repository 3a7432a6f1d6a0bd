"""Load jobs: raw input tables in ``data_dir`` to the clean tables the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens import config
from reachlens.operators import profiles
from reachlens.sources import ingest
from reachlens.sources.tables import name_table, read_table, save_as_table, table_path


def load_posting_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "clean_posting_history"
) -> DataFrame:
    """Clean posting history (valid dates, each post once) as the catalog table ``table``.

    Invalid rows are the table ``<table>_quarantine``.
    """
    out = out_dir or config.run_path(spark, "load_posting_history")
    clean, held = f"{out}/posting_history", f"{out}/quarantine"
    loaded = ingest.load_posting_history(spark, table_path(data_dir, "posting_history"), clean, held)
    ingest.name_history(spark, table, clean)
    ingest.name_history(spark, f"{table}_quarantine", held, "reason string")
    return loaded


def load_influencers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "influencer_profiles"
) -> DataFrame:
    """The profiles, values exactly as given, as the catalog table ``table``."""
    out = f"{out_dir or config.run_path(spark, 'load_influencers')}/influencers"
    ingest.load_influencers(spark, table_path(data_dir, "influencers"), out)
    return name_table(spark, table, out)


def load_fb_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "page_posts"
) -> DataFrame:
    """The posts, one row per post, messages kept byte for byte, as the catalog table ``table``."""
    out = f"{out_dir or config.run_path(spark, 'load_fb_posts')}/fb_posts"
    ingest.load_fb_posts(spark, table_path(data_dir, "fb_posts"), out)
    return name_table(spark, table, out)


def clean_influencer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "clean_influencers"
) -> DataFrame:
    """Profiles with one spelling for each interest and language, as the catalog table ``table``.

    Audience questions on it miss nobody over case, spaces or regional codes.
    """
    out = out_dir and f"{out_dir}/clean_influencers"
    return save_as_table(profiles.clean_profiles(read_table(spark, data_dir, "influencers")), table, path=out)
