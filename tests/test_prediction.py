import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reachlens.operators import audience
from reachlens.operators import features as ft
from reachlens.operators import prediction as pr
from reachlens.plans import prediction as plans
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (plans.next_day_labels, plans.NEXT_DAY_LABELS_SQL),
    (plans.class_balance, plans.CLASS_BALANCE_SQL),
    (plans.profile_features, plans.PROFILE_FEATURES_SQL),
    (plans.history_features, plans.HISTORY_FEATURES_SQL),
    (plans.train_test_split, plans.TRAIN_TEST_SPLIT_SQL),
    (plans.training_examples, plans.TRAINING_EXAMPLES_SQL),
    (plans.history_feature_vectors, plans.HISTORY_FEATURE_VECTORS_SQL),
    (plans.interest_index, plans.INTEREST_INDEX_SQL),
    (plans.first_interest_one_hot, plans.FIRST_INTEREST_ONE_HOT_SQL),
    (plans.roc_auc, plans.ROC_AUC_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_split_example(spark):
    df = spark.createDataFrame([(7,)], "influencer_id bigint")
    r = ft.train_test_split(df).first()
    assert (r.bucket, r.split) == (684025067, "train")


def test_auc_golden(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, label int")
    assert pr.auc(df, "s") == pytest.approx(0.875)
    one = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, label int")
    assert pr.auc(one, "s") is None


def test_golden_labels_and_history(spark):
    from tests.test_audience import _golden

    profiles, history = _golden(spark)
    labels = {r.influencer_id: r.label for r in ft.next_day_labels(profiles, history).collect()}
    assert sorted(k for k, v in labels.items() if v == 1) == [3, 4, 8] and len(labels) == 8
    hist = {r.influencer_id: (r.days_since_last_post, r.n_posts)
            for r in ft.history_features(profiles, history).collect()}
    assert hist == {1: (30, 2), 2: (0, 2), 3: (11, 2), 4: (30, 2), 5: (46, 1), 6: (211, 1)}


def test_no_leakage_after_cutoff(spark):
    d = data_dir("odd")
    infl = spark.read.parquet(f"{d}/influencers.parquet")
    hist = spark.read.parquet(f"{d}/posting_history.parquet")
    late = hist.where(F.col("post_date") > F.lit(dt.date(2018, 7, 31))).withColumn(
        "post_id", F.col("post_id") + 1).withColumn("post_date", F.lit(dt.date(2018, 8, 5)))
    a = ft.history_features(infl, hist).collect()
    b = ft.history_features(infl, hist.unionByName(late)).collect()
    assert sorted(a) == sorted(b)


def test_indexer_pipeline_matches_one_hot_table(spark):
    d = data_dir("odd")
    rows = plans.examples(spark, d)
    index, k = ft.category_index(rows)
    table = {r.influencer_id: r.one_hot for r in ft.one_hot(rows, index, k).collect()}
    pipe = pr.classifier_pipeline([], pr.forest(), categorical=True)
    stages = pipe.getStages()[:2]
    from pyspark.ml import Pipeline

    fitted = Pipeline(stages=stages).fit(rows.where(F.col("split") == "train"))
    for r in fitted.transform(rows).select("influencer_id", "first_interest_vec").collect():
        assert list(r.first_interest_vec.toArray()) == table[r.influencer_id]


def _planted(spark):
    # made-up accounts for the test: half post most days, half rarely
    rnd = random.Random(11)
    profiles, posts, pid = [], [], 0
    start = dt.date(2018, 1, 1)
    for acc in range(2000):
        rate = 0.8 if acc % 2 == 0 else 0.05
        profiles.append((acc, f"h{acc}", ["Food"], ["en"], 30))
        for day in range(213):
            if rnd.random() < rate:
                pid += 1
                posts.append((pid, acc, start + dt.timedelta(days=day), dt.datetime(2018, 8, 5)))
    p = spark.createDataFrame(profiles, "influencer_id bigint, handle string, interests array<string>, languages array<string>, age int")
    h = spark.createDataFrame(posts, "post_id bigint, influencer_id bigint, post_date date, ingested_at timestamp")
    return p, h


def test_planted_signal(spark):
    profiles, history = _planted(spark)
    rows = ft.training_examples(profiles, history).cache()
    hist = pr.fit_and_score(rows.where("n_posts > 0"), pr.HISTORY_FEATURES, pr.forest())
    basic = pr.fit_and_score(rows, pr.BASIC_FEATURES, pr.forest())
    assert hist.test_auc > 0.8
    assert basic.test_auc is None or basic.test_auc < 0.6
    structure = pr.forest_structure(hist.model.stages[-1])
    assert len(structure) == 20
    assert all(n % 2 == 1 and n <= 63 and dpt <= 5 for _, n, dpt, _ in structure)
    assert sum(n for _, n, _, _ in structure) == hist.model.stages[-1].totalNumNodes


def test_grid_search_small(spark):
    profiles, history = _planted(spark)
    rows = ft.training_examples(profiles, history).cache()
    best, scores = pr.grid_search(rows.where("n_posts > 0"), depths=(2, 3), trees=(5, 10))
    got = scores.collect()
    assert len(got) == 4 and sum(r.is_best for r in got) == 1
    top = max(r.mean_auc for r in got)
    assert [r for r in got if r.is_best][0].mean_auc == top


def test_category_index_and_one_hot_golden(spark):
    rows = spark.createDataFrame(
        [(1, "b", "train"), (2, "a", "train"), (3, "c", "train"), (4, "c", "train"),
         (5, "z", "test"), (6, None, "train")],
        "influencer_id bigint, first_interest string, split string",
    )
    index, k = ft.category_index(rows)
    got = {r.first_interest: (r.train_count, r.category_index) for r in index.collect()}
    assert k == 3
    assert got == {"c": (2, 0), "a": (1, 1), "b": (1, 2), "z": (0, 3), None: (1, 3)}
    hot = {r.influencer_id: r.one_hot for r in ft.one_hot(rows, index, k).collect()}
    assert hot[3] == [1.0, 0.0, 0.0] and hot[2] == [0.0, 1.0, 0.0] and hot[1] == [0.0, 0.0, 1.0]
    assert hot[5] == [0.0, 0.0, 0.0] and hot[6] == [0.0, 0.0, 0.0]


def test_labels_of_one_class_still_give_probabilities(spark):
    rows = [(i, 0, i % 5, i % 3, "train" if i % 4 else "test") for i in range(40)]
    examples = spark.createDataFrame(
        rows, "influencer_id bigint, label int, num_interests int, num_languages int, split string"
    )
    trained = pr.fit_and_score(examples, pr.BASIC_FEATURES, pr.forest(num_trees=2))
    assert {r.probability for r in trained.scored.collect()} == {0.0}
    assert trained.n_test == 10 and trained.test_auc is None


def test_dated_examples_equal_those_of_each_date(spark):
    d = data_dir("odd")
    people, history = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("influencers", "posting_history"))
    dates = [dt.date(2018, 2, 28), dt.date(2018, 5, 30), dt.date(2018, 7, 31)]
    found = ft.dated_examples(people, history, dates, 3, ("age",))
    columns = ["influencer_id", "label", *pr.HISTORY_FEATURES]
    for date in dates:
        want = ft.training_examples(people, history, date, 3).where("n_posts > 0")
        got = found.where(F.col("date") == F.lit(date))
        assert sorted(got.select(columns).collect()) == sorted(want.select(columns).collect())
        ages = {r.influencer_id: -1.0 if r.age is None else r.age for r in want.collect()}
        assert {r.influencer_id: r.age for r in got.collect()} == ages


def test_backtest_scores_ignore_later_posts(spark):
    d = data_dir("sf0.01")
    people, history = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("influencers", "posting_history"))
    cutoff = dt.date(2018, 5, 31)
    before = cutoff - dt.timedelta(days=1)

    def scores(posts, *dates):
        rows = ft.dated_examples(people, posts, [before, cutoff, *dates])
        model = pr.fit_at(rows, before, pr.HISTORY_FEATURES)
        found = pr.score(model, rows.where(F.col("date") == F.lit(cutoff)))
        return {r.influencer_id: r.probability for r in found.collect()}

    whole = scores(history, dt.date(2018, 7, 31))
    assert whole and whole == scores(history.where(F.col("post_date") <= F.lit(cutoff)))


def test_backtest_counts_and_quality(spark):
    d = data_dir("sf0.1")
    rows = plans.backtest_next_day_prediction(spark, d, ("2018-07-31", "2018-03-31", "2017-01-01")).collect()
    assert [r.cutoff.isoformat() for r in rows] == ["2017-01-01", "2018-03-31", "2018-07-31"]
    assert tuple(rows[0])[1:] == (0, 0, 0, None)
    for r in rows[1:]:
        assert r.n_test >= 1000 and r.test_auc >= 0.8 and 0 < r.n_positive < r.n_test


def test_backtest_with_one_label(spark):
    """Made-up examples: all alike on the first date, both labels on the second."""
    rows = [(dt.date(2018, 1, day), i, int(day > 1 and i % 2), 1, 1, i, 3) for day in (1, 2) for i in range(20)]
    names = "date date, influencer_id bigint, label int, num_interests int, num_languages int, "
    examples = spark.createDataFrame(rows, names + "days_since_last_post int, n_posts bigint")
    first, second = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    assert pr.backtest(examples, first, second, pr.HISTORY_FEATURES) == (20, 20, 10, 0.5)
    assert pr.backtest(examples, second, first, pr.HISTORY_FEATURES) == (20, 20, 0, None)


def test_tuned_prediction_at_another_cutoff(spark, scratch_dir):
    d = data_dir("sf0.01")
    out = f"{scratch_dir}/tuned"
    rows = plans.predict_tuned(spark, d, out, "2018-06-30", 2, depths=(3,), trees=(5, 10))
    examples = ft.training_examples(*plans._inputs(spark, d), "2018-06-30", 2)
    tested = examples.where("n_posts > 0 and split = 'test'").select("influencer_id", "label")
    assert sorted(rows.select("influencer_id", "label").collect()) == sorted(tested.collect())
    assert pr.auc(rows) > 0.7
    assert spark.read.parquet(f"{out}/grid_search_scores").where("is_best").count() == 1


def test_silent_influencers_are_kept_on_request(spark):
    people = spark.createDataFrame([(1,), (2,)], "influencer_id bigint")
    history = spark.createDataFrame([(5, 1, dt.date(2018, 7, 1))], "post_id bigint, influencer_id bigint, post_date date")
    found = ft.history_features(people, history, keep_inactive=True).collect()
    assert sorted(map(tuple, found)) == [(1, 30, 1), (2, None, 0)]
    counted = audience.with_post_counts(people, history, keep_inactive=True)
    assert sorted(map(tuple, counted.collect())) == [(1, 1), (2, 0)]


def test_shortlist_of_made_up_scores(spark):
    scores = spark.createDataFrame([(i, p) for i, p in enumerate([0.5, 0.9, 0.5, 0.1, 0.99])], "influencer_id bigint, probability double")
    people = [(0, "a", ["Food", "Art"], ["en"]), (1, "b", ["Food"], ["en", "cs"]), (2, "c", ["Food"], ["en"]),
              (3, "d", ["Food"], ["en"]), (4, "e", ["Food"], None), (9, "f", ["Food"], ["en"])]
    profiles = spark.createDataFrame(people, "influencer_id bigint, handle string, interests array<string>, languages array<string>")
    assert sorted(map(tuple, pr.shortlist(scores, profiles, 2).collect())) == [
        ("Art", "en", 1, 0, "a", 0.5, 1),
        ("Food", "cs", 1, 1, "b", 0.9, 1),
        ("Food", "en", 1, 1, "b", 0.9, 4),
        ("Food", "en", 2, 0, "a", 0.5, 4),
    ]


def test_campaign_shortlist_saves_every_probability_and_ignores_later_posts(spark, scratch_dir):
    d, out = data_dir("sf0.01"), f"{scratch_dir}/shortlist"
    listed = plans.campaign_shortlist(spark, d, "2018-05-31", out_dir=out).collect()
    saved = {r.influencer_id: r.probability for r in spark.read.parquet(f"{out}/probabilities").collect()}
    history = spark.read.parquet(f"{d}/posting_history.parquet")
    people = spark.read.parquet(f"{d}/influencers.parquet")
    known = history.where("post_date <= '2018-05-31'").join(people, "influencer_id").select("influencer_id").distinct()
    assert set(saved) == {r.influencer_id for r in known.collect()}
    assert listed and all(saved[r.influencer_id] == r.probability and r["rank"] <= 10 <= max(10, r.n_candidates) for r in listed)
    dates = [dt.date(2018, 5, 30), dt.date(2018, 5, 31)]
    rows = ft.dated_examples(people, history, [*dates, dt.date(2018, 7, 31)])
    model = pr.fit_at(rows, dates[0], pr.HISTORY_FEATURES)
    scored = pr.score(model, rows.where(F.col("date") == F.lit(dates[1]))).collect()
    assert {r.influencer_id: r.probability for r in scored} == saved
    assert plans.campaign_shortlist(spark, d, "2017-01-01").count() == 0


def test_larger_training_tables_have_more_partitions(spark, monkeypatch):
    d = data_dir("sf0.01")
    n, cores = spark.read.parquet(f"{d}/influencers.parquet").count(), spark.sparkContext.defaultParallelism
    monkeypatch.setattr(plans, "ROWS_PER_TASK", n // (3 * cores))
    for rows in (plans.examples(spark, d), plans.label_examples(spark, d)):
        assert rows.count() == n and rows.rdd.getNumPartitions() >= 3 * cores
