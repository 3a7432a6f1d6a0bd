import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reachlens.operators import audience as aud
from reachlens.plans import audience as plans
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (plans.distinct_language_count, aud.DISTINCT_LANGUAGE_COUNT_SQL),
    (plans.interest_frequency, aud.INTEREST_FREQUENCY_SQL),
    (plans.july_not_june_cohort, aud.JULY_NOT_JUNE_COHORT_SQL),
    (plans.influencer_post_counts, aud.INFLUENCER_POST_COUNTS_SQL),
    (plans.top_influencers, aud.TOP_INFLUENCERS_SQL),
    (plans.n_posts_value_probabilities, aud.N_POSTS_VALUE_PROBABILITIES_SQL),
    (plans.interest_entropy, aud.INTEREST_ENTROPY_SQL),
    (plans.language_entropy, aud.LANGUAGE_ENTROPY_SQL),
    (plans.interest_n_posts_histogram, aud.INTEREST_N_POSTS_HISTOGRAM_SQL),
    (plans.influencer_rows_with_entropy, aud.INFLUENCER_ROWS_WITH_ENTROPY_SQL),
    (plans.n_posts_values_by_interest, aud.N_POSTS_VALUES_BY_INTEREST_SQL),
    (plans.interest_cooccurrence, aud.INTEREST_COOCCURRENCE_SQL),
    (plans.interest_n_posts_pair_counts, aud.INTEREST_N_POSTS_PAIR_COUNTS_SQL),
    (plans.influencer_interest_pairs, aud.INFLUENCER_INTEREST_PAIRS_SQL),
    (plans.influencers_with_tags, aud.INFLUENCERS_WITH_TAGS_SQL),
    (plans.preview_influencers, aud.PREVIEW_INFLUENCERS_SQL),
    (plans.approx_n_posts_quantiles, aud.APPROX_N_POSTS_QUANTILES_SQL),
    (plans.top_interests_per_language, aud.TOP_INTERESTS_PER_LANGUAGE_SQL),
    (plans.monthly_posts_by_interest, aud.MONTHLY_POSTS_BY_INTEREST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_ordering(spark):
    d = data_dir("sf0.01")
    freq = plans.interest_frequency(spark, d).collect()
    keys = [(-r.frequency, r.interest is None, r.interest or "") for r in freq]
    assert keys == sorted(keys)
    ent = [r.entropy for r in plans.interest_entropy(spark, d).collect()]
    assert ent == sorted(ent)
    top = plans.top_influencers(spark, d).collect()
    assert [r.rank for r in top] == list(range(1, 11))


def _golden(spark):
    profiles = spark.createDataFrame(
        [
            (1, "a", ["Technology", "Sports"], ["en", "cs"], 30),
            (2, "b", ["Technology"], ["en"], 30),
            (3, "c", ["Technology"], ["de"], 30),
            (4, "d", ["Technology", "Food"], ["en"], 30),
            (5, "e", [], [], 30),
            (6, "f", None, None, 30),
            (7, "g", ["Food"], ["en"], 30),
            (8, "h", ["Sports"], ["EN"], 30),
        ],
        "influencer_id bigint, handle string, interests array<string>, languages array<string>, age int",
    )
    dates = {
        1: ["06-30", "07-01"],
        2: ["07-31", "07-31"],
        3: ["07-10", "07-20", "08-01"],
        4: ["05-31", "07-01", "08-01", "08-01"],
        5: ["06-15"],
        6: ["01-01"],
        8: ["08-01"],
        99: ["07-15"],
    }
    rows, pid = [], 0
    for acc, ds in dates.items():
        for d in ds:
            pid += 1
            day = dt.date.fromisoformat(f"2018-{d}")
            rows.append((pid, acc, day, dt.datetime(2018, 8, 5)))
    history = spark.createDataFrame(
        rows, "post_id bigint, influencer_id bigint, post_date date, ingested_at timestamp"
    )
    return profiles, history


def test_golden_cases(spark):
    profiles, history = _golden(spark)
    assert aud.distinct_element_count(profiles, "languages", "n").first()[0] == 4
    freq = [tuple(r) for r in aud.element_frequency(profiles, "interests", "interest").collect()]
    assert freq == [("Technology", 4), ("Food", 2), ("Sports", 2)]
    cohort = aud.activity_cohort(
        profiles, history, {"interests": "Technology", "languages": "en"},
        (dt.date(2018, 7, 1), dt.date(2018, 7, 31)), (dt.date(2018, 6, 1), dt.date(2018, 6, 30)),
    )
    assert aud.cohort_count(cohort).first()[0] == 2
    counts = aud.top_by_posts(profiles, history, 10).collect()
    assert [(r.influencer_id, r.n_posts) for r in counts] == [
        (4, 4), (3, 3), (1, 2), (2, 2), (5, 1), (6, 1), (8, 1)
    ]
    ent = {r.interest: r.entropy for r in aud.tag_entropy(
        aud.with_post_counts(profiles, history), "interests", "interest").collect()}
    assert ent["Food"] == 0.0 and math.copysign(1, ent["Food"]) == 1
    assert ent["Sports"] == pytest.approx(0.693147, abs=1e-6)
    assert ent["Technology"] == pytest.approx(1.039721, abs=1e-6)


def test_entropy_bounds_and_routes(spark):
    d = data_dir("odd")
    ent = {r.interest: r.entropy for r in plans.interest_entropy(spark, d).collect()}
    vals = {r.interest: r["values"] for r in plans.n_posts_values_by_interest(spark, d).collect()}
    for interest, e in ent.items():
        v = vals[interest]
        n = len(v)
        shares = [v.count(x) / n for x in set(v)]
        direct = -sum(p * math.log(p) for p in shares)
        assert e == pytest.approx(direct, abs=1e-9)
        assert -1e-12 <= e <= math.log(len(set(v))) + 1e-12
    rows = plans.influencer_rows_with_entropy(spark, d).collect()
    for r in rows:
        assert r.entropy == pytest.approx(ent[r.interest], abs=1e-12)


def test_quantiles_within_bounds(spark):
    d = data_dir("odd")
    vals = {r.interest: sorted(r["values"]) for r in plans.n_posts_values_by_interest(spark, d).collect()}
    for r in plans.approx_n_posts_quantiles(spark, d).collect():
        v = vals[r.interest]
        assert r.n_rows == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(v))
            ok = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(pos - target) <= 0.01 * len(v) + 1 for pos in ok)


def test_entropy_equals_grouped_pandas_route(spark):
    d = data_dir("odd")
    rows = aud.element_rows(plans.influencer_post_counts(spark, d), "interests", "interest", "n_posts")

    def group_entropy(pdf: pd.DataFrame) -> pd.DataFrame:
        shares = pdf["n_posts"].value_counts(normalize=True)
        e = float(-(shares * np.log(shares)).sum())
        return pd.DataFrame({"interest": [pdf["interest"].iloc[0]], "entropy": [e + 0.0]})

    routed = rows.groupBy("interest").applyInPandas(group_entropy, "interest string, entropy double")
    want = {r.interest: r.entropy for r in routed.collect()}
    got = {r.interest: r.entropy for r in plans.interest_entropy(spark, d).collect()}
    assert set(got) == set(want)
    for k in got:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_cohort_counts_accounts_that_posted_in_july_only(spark, scratch_dir):
    both = (["Technology"], ["en"])
    profiles = {1: both, 2: both, 3: both, 4: (["Knitting"], ["en"]), 5: (None, ["en"])}
    days = {1: ["07-01", "07-31"], 2: ["06-30", "07-02"], 3: ["08-01"], 4: ["07-05"], 5: ["07-05"]}
    folder = f"{scratch_dir}/cohort"
    spark.createDataFrame(
        [(i, *tags) for i, tags in profiles.items()],
        "influencer_id bigint, interests array<string>, languages array<string>",
    ).write.parquet(f"{folder}/influencers.parquet")
    posts = [(10 * i + n, i, dt.date.fromisoformat(f"2018-{d}")) for i, ds in days.items() for n, d in enumerate(ds)]
    spark.createDataFrame(posts, "post_id bigint, influencer_id bigint, post_date date").write.parquet(
        f"{folder}/posting_history.parquet"
    )
    wanted = {i for i, tags in profiles.items() if tags == both}
    in_month = {m: {i for i, ds in days.items() if any(d.startswith(m) for d in ds)} for m in ("06", "07")}
    got = plans.july_not_june_cohort(spark, folder).first()[0]
    assert got == len((wanted & in_month["07"]) - in_month["06"])


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = plans.interest_entropy(spark, d).collect()
            results.append(sorted((repr(r.interest), round(r.entropy, 9)) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_audience_questions_side_outputs(spark, scratch_dir):
    d = data_dir("odd")
    out = f"{scratch_dir}/audience-odd"
    got = plans.audience_questions(spark, d, out)
    assert_same_rows(got, aud.INTEREST_ENTROPY_SQL, d)
    for name, sql in (
        ("distinct_language_count", aud.DISTINCT_LANGUAGE_COUNT_SQL),
        ("interest_frequency", aud.INTEREST_FREQUENCY_SQL),
        ("july_not_june_cohort", aud.JULY_NOT_JUNE_COHORT_SQL),
        ("influencer_post_counts", aud.INFLUENCER_POST_COUNTS_SQL),
        ("top_influencers", aud.TOP_INFLUENCERS_SQL),
    ):
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), sql, d)
