"""Page descriptions and similar pages against SQL, and against one block of pages."""

from reachlens.operators import pages
from reachlens.plans import pages as plans
from tests.helpers import assert_same_rows, data_dir

POSTS = "post_id bigint, page_id bigint, message string"


def test_overview_matches_sql(spark):
    for folder in ("odd", "sf0.01"):
        assert_same_rows(plans.page_overview(spark, data_dir(folder)), pages.PAGE_OVERVIEW_SQL, data_dir(folder))


def test_similar_pages_match_sql(spark):
    for folder in ("odd", "sf0.01"):
        assert_same_rows(plans.similar_pages(spark, data_dir(folder)), pages.SIMILAR_PAGES_SQL, data_dir(folder))


def test_blocks_of_pages_change_nothing(spark):
    d = data_dir("sf0.01")
    posts, names = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("fb_posts", "fb_pages"))
    whole = pages.similar_pages(posts, names).collect()
    assert whole and sorted(map(str, whole)) == sorted(map(str, pages.similar_pages(posts, names, block_pages=7).collect()))


def test_similar_pages_of_made_up_posts(spark):
    """Pages 1 and 2 differ only in case and punctuation; 3 shares nothing; 4 has only a word that all have."""
    texts = {1: "all Goal, match", 2: "ALL goal match!", 3: "all soup", 4: "all", 5: None}
    rows = [(i, i, text and text.replace("all", "every").replace("ALL", "EVERY")) for i, text in texts.items()]
    names = spark.createDataFrame([(1, "one"), (3, None)], "page_id bigint, page_name string")
    found = pages.similar_pages(spark.createDataFrame([*rows, rows[0]], POSTS), names).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, None, 1.0), (2, 1, 1, "one", 1.0)]
    assert pages.similar_pages(spark.createDataFrame([], POSTS), names).count() == 0


def test_more_blocks_shuffle_no_more_weights(spark):
    d = data_dir("sf0.001")
    posts, names = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("fb_posts", "fb_pages"))
    plan = pages.similar_pages(posts, names, block_pages=2)._jdf.queryExecution().toString()
    # A row of weights for every block that its page meets would be made by an explode.
    assert "explode" not in plan and "Window" in plan
