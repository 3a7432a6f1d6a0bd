import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reachlens.operators import clustering as cl
from reachlens.operators import text as tx
from reachlens.operators import topics as tp
from reachlens.plans import clustering as plans
from reachlens.plans import topics as topic_plans
from tests.helpers import data_dir


def _nearest_ok(features, assignments, centers, cosine=False):
    cents = {r.cluster: np.array(r.center) for r in centers.collect()}
    by_post = {r.post_id: r.cluster for r in assignments.collect()}
    for r in features.collect():
        if r.post_id not in by_post:
            continue
        v = r.features.toArray()
        if cosine:
            score = {c: -float(v @ m) / (np.linalg.norm(v) * np.linalg.norm(m)) for c, m in cents.items()}
        else:
            score = {c: float(((v - m) ** 2).sum()) for c, m in cents.items()}
        assert score[by_post[r.post_id]] <= min(score.values()) + 1e-9


def test_cluster_posts_laws(spark):
    d = data_dir("sf0.001")
    posts = spark.read.parquet(f"{d}/fb_posts.parquet")
    model, features = cl.featurize(posts)
    result = cl.fit_clusters(features, 5, 1)
    kept = tx.kept_posts(posts).select("post_id")
    ids = [r.post_id for r in result.assignments.collect()]
    assert len(ids) == len(set(ids)) == kept.count()
    sizes = [(r.cluster, r.n_posts) for r in result.sizes.collect()]
    assert [c for c, _ in sizes] == list(range(len(sizes)))
    assert [n for _, n in sizes] == sorted((n for _, n in sizes), reverse=True)
    _nearest_ok(features, result.assignments, result.centers)


def test_planted_clusters_recovered(spark):
    rnd = random.Random(3)
    vocabularies = [[f"w{g}x{i}" for i in range(30)] for g in range(3)]
    rows = []
    for g, words in enumerate(vocabularies):
        for j in range(100):
            rows.append((g * 1000 + j, g, " ".join(rnd.choice(words) for _ in range(20))))
    posts = spark.createDataFrame(rows, "post_id bigint, page_id bigint, message string")
    _, features = cl.featurize(posts)
    result = cl.fit_clusters(features, 3, 1)
    got = result.assignments.groupBy("page_id", "cluster").count().collect()
    best = {}
    for r in got:
        best[r.page_id] = max(best.get(r.page_id, 0), r["count"])
    assert sum(best.values()) / 300 > 0.9


def test_cosine_and_sweep(spark):
    d = data_dir("sf0.001")
    posts = spark.read.parquet(f"{d}/fb_posts.parquet")
    _, features = cl.featurize(posts)
    nz = cl.non_zero(features)
    result = cl.fit_clusters(nz, 5, 1, distance="cosine")
    assert result.assignments.count() == nz.count()
    _nearest_ok(nz, result.assignments, result.centers, cosine=True)
    sweep = cl.k_sweep(features).collect()
    n = features.count()
    assert [r.k for r in sweep] == [4, 5, 6, 7, 8]
    for r in sweep:
        assert 0 <= r.cost <= 2 * n and r.n_clusters <= r.k


def test_cluster_vocabulary_runs(spark):
    d = data_dir("sf0.001")
    df = plans.cluster_vocabulary(spark, d)
    assert df.columns == ["post_id", "page_id", "cluster"]
    assert df.count() == tx.kept_posts(spark.read.parquet(f"{d}/fb_posts.parquet")).count()


def test_topic_job_reads_the_latest_export_by_name(spark):
    d = data_dir("sf0.01")
    plans.cluster_and_export_posts(spark, d, clusters=(0, 1))
    latest = plans.cluster_and_export_posts(spark, d, clusters=(1,))
    assert {r.cluster for r in latest.collect()} == {1}
    assert len(latest.inputFiles()) == 32
    topics = topic_plans.topic_model_posts(spark, d, posts=plans.SELECTED_POSTS)
    assert {r.post_id for r in topics.select("post_id").collect()} == {
        r.post_id for r in latest.select("post_id").collect()
    }


def test_english_post_topics_has_the_saved_posts_in_both_runs(spark):
    d = data_dir("sf0.01")
    runs = []
    for _ in range(2):
        found = {r.post_id: r for r in topic_plans.english_post_topics(spark, d, table="english_test").collect()}
        saved = spark.table("english_test")
        assert len(saved.inputFiles()) == 32
        assert sorted(found) == sorted(r.post_id for r in saved.collect())
        runs.append(sorted(found))
        for r in found.values():
            assert abs(sum(r.topics) - 1) < 1e-6 or not any(r.topics)
            assert r.dominant_topic == r.topics.index(max(r.topics))
    assert runs[0] == runs[1] != []
    none = topic_plans.english_post_topics(spark, d, language="xx", table="english_test")
    assert none.count() == spark.table("english_test").count() == 0


def test_language_purity_of_made_up_labels(spark):
    posts = [(i, i // 6) for i in range(18)]
    labels = ["en", "en-GB", "EN ", "cs", None, "de"] + ["cs", "de", "", "-", " ", None] + [None] * 6
    rows = [(i, label) for i, label in enumerate(labels)] * 2 + [(99, "en")]
    del rows[5]
    found = cl.language_purity(
        spark.createDataFrame(posts, "post_id bigint, cluster int"),
        spark.createDataFrame(rows, "post_id bigint, language string"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (0, 6, 5, "en", 0.6), (1, 6, 2, "cs", 0.5), (2, 6, 0, None, None)
    ]


def test_clusters_follow_language_more_than_all_posts_do(spark):
    d = data_dir("sf0.01")
    kept = tx.kept_posts(spark.read.parquet(f"{d}/fb_posts.parquet"))
    labels = cl.post_languages(spark.read.parquet(f"{d}/fb_post_languages.parquet"))
    rows = plans.cluster_language_purity(spark, d).collect()
    assert sum(r.n_posts for r in rows) == kept.count()
    most = max(r["count"] for r in kept.join(labels, "post_id").groupBy("language").count().collect())
    assert sum(r.purity * r.n_labelled for r in rows) >= most - 1e-6


def test_new_posts_get_the_nearest_saved_centre_whatever_comes_with_them(spark, scratch_dir):
    d = data_dir("sf0.01")
    posts = spark.read.parquet(f"{d}/fb_posts.parquet")
    out = f"{scratch_dir}/assign"
    found = {r.post_id: r for r in plans.assign_new_posts(spark, d, out_dir=out).collect()}
    saved = cl.load_clustering(spark, f"{out}/post_clusters")
    new = posts.where("created_time is null or created_time >= '2018-07-01'")
    assert sorted(found) == sorted(r.post_id for r in tx.kept_posts(new).collect())
    centers = {r.cluster: np.array(r.center) for r in saved.centers.collect()}
    vectors = saved.features_model.transform(cl.prepared_posts(new)).select("post_id", "features")
    for r in vectors.collect():
        far = {c: float(np.linalg.norm(r.features.toArray() - m)) for c, m in centers.items()}
        row = found[r.post_id]
        assert abs(row.distance - far[row.cluster]) < 1e-9 and row.distance <= min(far.values()) + 1e-9
    some = cl.assign_posts(new.where("post_id % 7 = 0"), saved).collect()
    assert some and all(found[r.post_id] == r for r in some)


def test_the_length_filter_tokenises_once(spark):
    posts = spark.read.parquet(f"{data_dir('sf0.001')}/fb_posts.parquet")
    counting = cl.PipelineModel(cl.feature_stages()[:4])
    for df in (tx.kept_posts(posts), counting.transform(cl.prepared_posts(posts)).select("post_id", "tf")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("UDF(message") == 1


def test_topic_model_laws(spark):
    d = data_dir("sf0.001")
    posts = topic_plans.topic_input(spark, d)
    model = tp.fit_topics(posts, seed=3)
    mix = model.mixtures.collect()
    assert len(mix) == posts.count()
    for r in mix:
        s = sum(r.topics)
        assert len(r.topics) == 7 and min(r.topics) >= 0
        assert abs(s - 1) < 1e-6 or s == 0
    words = tp.topic_words(model.lda, model.vocabulary, 10).collect()
    vocab = set(tx.vocabulary_terms(model.vocabulary))
    assert len(words) == 70 and all(w.term in vocab for w in words)
    for t in range(7):
        ws = [w.weight for w in sorted((w for w in words if w.topic == t), key=lambda w: w.rank)]
        assert ws == sorted(ws, reverse=True) and sum(ws) <= 1 + 1e-9


def test_planted_topics_recovered(spark):
    rnd = random.Random(5)
    vocabularies = [[f"t{g}y{i}" for i in range(30)] for g in range(3)]
    rows = []
    for g, words in enumerate(vocabularies):
        for j in range(100):
            rows.append((g * 1000 + j, g, " ".join(rnd.choice(words) for _ in range(20))))
    posts = spark.createDataFrame(rows, "post_id bigint, page_id bigint, message string")
    model = tp.fit_topics(posts, k=3, max_iter=50, subsampling_rate=0.5, seed=2)
    dom = tp.with_topics(model.mixtures).join(posts, "post_id")
    counts = dom.groupBy("page_id", "dominant_topic").count().collect()
    best = {}
    for r in counts:
        best[r.page_id] = max(best.get(r.page_id, 0), r["count"])
    assert sum(best.values()) / 300 > 0.9


def test_mixture_helpers(spark):
    m = spark.createDataFrame(
        [(1, [0.2, 0.4, 0.4]), (2, [0.0, 0.0, 0.0]), (3, [0.5, 0.1, 0.4])],
        "post_id bigint, topics array<double>",
    )
    dom = {r.post_id: (r.dominant_topic, r.probability) for r in tp.dominant_topic(m).collect()}
    assert dom == {1: (1, 0.4), 2: (0, 0.0), 3: (0, 0.5)}
    vocab = spark.createDataFrame([("c", 0), ("z", 1), ("a", 2), ("b", 3), ("y", 4)], "term string, term_index int")
    lists = spark.createDataFrame([(0, [0, 2, 4, 9])], "topic int, term_indices array<int>")
    got = [(r.position, r.term) for r in tp.decode_terms(lists, vocab).orderBy("position").collect()]
    assert got == [(0, "c"), (1, "a"), (2, "y"), (3, None)]


def test_identical_posts_get_identical_mixtures(spark):
    rows = [(i, 1, "alpha beta gamma delta " * (1 + i % 3)) for i in range(40)]
    rows += [(100, 1, "alpha beta gamma delta"), (101, 1, "alpha beta gamma delta")]
    posts = spark.createDataFrame(rows, "post_id bigint, page_id bigint, message string")
    model = tp.fit_topics(posts, k=3, seed=4)
    mix = {r.post_id: r.topics for r in model.mixtures.collect()}
    assert mix[100] == mix[101]


def test_topic_trends_of_made_up_mixtures(spark):
    """January and February follow each other, April has no month before it; one post is undated, one has no topic."""
    days = ["2018-01-05", "2018-01-31", "2018-02-01", "2018-04-30", None, "2018-04-01"]
    shares = [0.25, 0.75, 1.0, 0.5, 0.9, None]
    rows = [
        (day and dt.datetime.fromisoformat(day), [0.0, 0.0] if s is None else [s, 1 - s]) for day, s in zip(days, shares)
    ]
    words = [(t, rank, f"{w}{t}") for t in (0, 1) for rank, w in ((2, "a"), (1, "b"))]
    found = tp.topic_trends(
        spark.createDataFrame(rows, "created_time timestamp, topics array<double>"),
        spark.createDataFrame(words, "topic int, rank int, term string"),
    )
    first, second, fourth = (dt.date(2018, month, 1) for month in (1, 2, 4))
    assert sorted(map(tuple, found.collect())) == [
        (first, 0, ["b0", "a0"], 2, 0.5, None),
        (first, 1, ["b1", "a1"], 2, 0.5, None),
        (second, 0, ["b0", "a0"], 1, 1.0, 0.5),
        (second, 1, ["b1", "a1"], 1, 0.0, -0.5),
        (fourth, 0, ["b0", "a0"], 1, 0.5, None),
        (fourth, 1, ["b1", "a1"], 1, 0.5, None),
    ]


def test_english_topic_trends(spark):
    rows = topic_plans.english_topic_trends(spark, data_dir("sf0.01")).collect()
    months = {r.month: [] for r in rows}
    for r in rows:
        months[r.month].append(r)
        assert len(r.words) == 10
    saved = spark.table("english_posts").select("post_id").distinct().count()
    for parts in months.values():
        assert sorted(r.topic for r in parts) == list(range(7)) and abs(sum(r.share for r in parts) - 1) < 1e-6
        assert len({r.n_posts for r in parts}) == 1
    assert 0 < sum(parts[0].n_posts for parts in months.values()) <= saved


def test_topic_count_is_chosen_by_the_coherence_of_its_words(spark, scratch_dir):
    d = data_dir("sf0.001")
    out = f"{scratch_dir}/topic_count"
    rows = topic_plans.choose_topic_count(spark, d, counts=[4, 2, 3], out_dir=out).collect()
    assert sorted((r.n_topics, r.topic) for r in rows) == [(k, t) for k in (2, 3, 4) for t in range(k)]
    posts = [set(r.tokens) for r in tx.topic_tokens(spark.read.parquet(f"{d}/fb_posts.parquet")).collect()]
    means = {}
    for r in rows:
        assert len(r.words) == 10
        pairs = [
            math.log((sum(a in p and b in p for p in posts) + 1) / sum(a in p for p in posts))
            for a, b in combinations(r.words, 2)
        ]
        assert r.coherence == pytest.approx(sum(pairs) / len(pairs))
        assert r.coherence <= math.log(2)
        means.setdefault(r.n_topics, []).append(r.coherence)
    best = max(means, key=lambda k: (sum(means[k]) / k, -k))
    assert {r.n_topics for r in rows if r.chosen} == {best}
    assert all(r.chosen for r in rows if r.n_topics == best)
    assert PipelineModel.load(f"{out}/topic_model").stages[-1].getK() == best


def test_topic_count_models_are_those_of_the_topic_job(spark):
    d = data_dir("sf0.001")
    rows = topic_plans.choose_topic_count(spark, d, counts=[7]).collect()
    words = {}
    for r in topic_plans.topic_words(spark, d).orderBy("topic", "rank").collect():
        words.setdefault(r.topic, []).append(r.term)
    assert {r.topic: r.words for r in rows} == words


def test_topics_of_one_word_have_no_coherence_and_ties_go_to_fewer_topics(spark):
    posts = spark.createDataFrame([(1, "harbour"), (2, "harbour harbour"), (3, None)], "post_id bigint, message string")
    rows = topic_plans.choose_topic_count(spark, "", posts=posts, counts=[3, 2]).collect()
    assert {(tuple(r.words), r.coherence) for r in rows} == {(("harbour",), None)}
    assert {r.n_topics for r in rows if r.chosen} == {2}
