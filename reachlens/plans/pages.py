"""Jobs that describe and compare the public pages in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.operators import pages
from reachlens.sources.tables import read_table


def page_overview(spark: SparkSession, data_dir: str, n_keywords: int = 5) -> DataFrame:
    """Every page's main language and typical words, to pick pages without reading their posts."""
    tables = (read_table(spark, data_dir, t) for t in ("fb_pages", "fb_posts", "fb_post_languages"))
    return pages.page_overview(*tables, n_keywords)


def similar_pages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The pages that write most like each page, to find more like a known one."""
    return pages.similar_pages(read_table(spark, data_dir, "fb_posts"), read_table(spark, data_dir, "fb_pages"), n)
