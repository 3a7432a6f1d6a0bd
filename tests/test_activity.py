import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reachlens.operators import activity as act
from reachlens.operators.sampling import global_rank, sample_per_group
from reachlens.plans import activity as plans
from reachlens.sources import quality
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (plans.posts_in_date_range, act.POSTS_IN_DATE_RANGE_SQL),
    (plans.history_up_to_cutoff, act.HISTORY_UP_TO_CUTOFF_SQL),
    (plans.last_post_date, act.LAST_POST_DATE_SQL),
    (plans.distinct_history_row_count, act.DISTINCT_HISTORY_ROW_COUNT_SQL),
    (plans.daily_post_counts, act.DAILY_POST_COUNTS_SQL),
    (plans.monthly_active_influencers, act.MONTHLY_ACTIVE_INFLUENCERS_SQL),
    (plans.page_post_counts, act.PAGE_POST_COUNTS_SQL),
    (plans.posts_of_pages, act.POSTS_OF_PAGES_SQL),
    (plans.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (plans.table_profile, plans.TABLE_PROFILE_SQL),
    (plans.weekday_posting_profile, act.WEEKDAY_POSTING_PROFILE_SQL),
    (plans.ingestion_lag_histogram, act.INGESTION_LAG_HISTOGRAM_SQL),
    (plans.retention_curve, act.RETENTION_CURVE_SQL),
    (plans.influencer_activity_summary, act.ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_approx_daily_active_within_error(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[2] for r in duck_rows(act.DAILY_POST_COUNTS_SQL, d)}
    rows = plans.approx_daily_active_influencers(spark, d).collect()
    assert len(rows) == len(exact)
    close = sum(abs(r.n_influencers_estimate - exact[r.post_date]) <= 0.05 * exact[r.post_date]
                for r in rows)
    assert close >= 0.95 * len(rows)


def test_sample_per_group_sizes_and_seed(spark):
    d = data_dir("odd")
    a = plans.sample_posts_per_page(spark, d, n=20, seed=1)
    b = plans.sample_posts_per_page(spark, d, n=20, seed=1)
    c = plans.sample_posts_per_page(spark, d, n=20, seed=2)
    ids_a = sorted(r.post_id for r in a.collect())
    assert ids_a == sorted(r.post_id for r in b.collect())
    assert ids_a != sorted(r.post_id for r in c.collect())
    sizes = {r.page_id: r.n for r in a.groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    totals = {r.page_id: r.n for r in act.distinct_posts(
        spark.read.parquet(f"{d}/fb_posts.parquet")).groupBy("page_id").agg(
        F.count("*").alias("n")).collect()}
    assert sizes == {p: min(20, n) for p, n in totals.items()}
    assert len(ids_a) == len(set(ids_a))


def test_sample_is_uniform(spark):
    # 600 groups of 10 rows each; every group is one independent draw of 3
    df = spark.range(0, 6000).select((F.col("id") / 10).cast("int").alias("g"), F.col("id").alias("k"))
    hits = collections.Counter(r.k % 10 for r in sample_per_group(df, "g", "k", 3, 5).collect())
    # each position is expected 180 times
    assert all(135 <= hits[k] <= 225 for k in range(10)), hits


def test_global_rank_matches_sort(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") * 7919 % 13).cast("double").alias("score")
    )
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()], partitions=7)
    got = [(r.rank, r.id) for r in ranked.collect()]
    expected = sorted(((-r.score, r.id) for r in df.collect()))
    assert sorted(got) == [(i + 1, k) for i, (_, k) in enumerate(expected)]


def test_table_profile_of_every_table(spark):
    d = data_dir("odd")
    for table in ("influencers", "posting_history", "fb_pages", "fb_posts"):
        rows = plans.table_profile(spark, d, table).orderBy("position").collect()
        cols = duck_rows(f"DESCRIBE SELECT * FROM {table}", d)
        assert [r.column_name for r in rows] == [c[0] for c in cols]
        total = duck_rows(f"SELECT count(*) FROM {table}", d)[0][0]
        for r in rows:
            nulls = duck_rows(f'SELECT count(*) FROM {table} WHERE "{r.column_name}" IS NULL', d)[0][0]
            assert (r.n_rows, r.n_nulls) == (total, nulls)
        if table == "influencers":
            assert rows[2].data_type == "array<string>" and rows[4].data_type == "int"


def test_activity_summary_equals_a_walk_over_the_days(spark):
    """Made-up histories, with posts without a date, repeated rows and a silent influencer."""
    rng = random.Random(4)
    start = dt.date(2018, 1, 1)
    rows = []
    for i in range(30):
        days = rng.sample(range(60), rng.randint(0, 45)) if i else []
        rows += [(i * 1000 + j, i, start + dt.timedelta(days=d)) for j, d in enumerate(days * rng.randint(1, 2))]
        rows += [(i * 1000 + 999, i, None)] * (i % 3)
    people = spark.createDataFrame([(i,) for i in range(30)], "influencer_id bigint")
    history = spark.createDataFrame(rows + rows[::3], "post_id bigint, influencer_id bigint, post_date date")
    for r in act.activity_summary(people, history).collect():
        own = {row for row in rows if row[1] == r.influencer_id}
        days = {row[2] for row in own if row[2]}
        streak = pause = 0
        best, longest, seen = 0, None, False
        for d in (start + dt.timedelta(days=n) for n in range(60)):
            if d in days:
                if seen:
                    longest = max(longest or 0, pause)
                streak, pause, seen = streak + 1, 0, True
                best = max(best, streak)
            else:
                streak, pause = 0, pause + 1
        want = (len(own), len(days), min(days, default=None), max(days, default=None), best, longest)
        assert tuple(r)[1:] == want, r.influencer_id


def test_silent_influencers(spark):
    """Made-up days: 1 is silent for longest now, 2 was silent longer before, 3 posted once, 4 only later."""
    days = {1: ["07-20", "07-22", "07-25", "07-25"], 2: ["01-01", "07-25", "07-26"], 3: ["07-01"], 4: ["08-02", "08-09"]}
    rows = [(i, dt.date.fromisoformat(f"2018-{d}")) for i, found in days.items() for d in found] + [(1, None)]
    posted = spark.createDataFrame(rows, "influencer_id bigint, post_date date")
    found = act.silent_influencers(posted, "2018-08-01").collect()
    assert list(map(tuple, found)) == [(1, dt.date(2018, 7, 25), 7, 2)]
    for folder in ("odd", "sf0.01"):
        history = spark.read.parquet(f"{data_dir(folder)}/posting_history.parquet")
        silent = act.silent_influencers(history, "2018-08-01")
        assert_same_rows(silent, act.SILENT_INFLUENCERS_SQL, data_dir(folder))
