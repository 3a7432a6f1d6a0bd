import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover

from reachlens.operators import text as tx
from tests.helpers import data_dir


def test_stop_list_is_sparks(spark):
    assert list(tx.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_golden_text_cases(spark):
    df = spark.createDataFrame(
        [(1, 1, " A  b\tC\n "), (2, 1, ""), (3, 1, "  "), (4, 1, None), (5, 1, "x(y), it's #d-e!")],
        "post_id bigint, page_id bigint, message string",
    )
    toks = {r.post_id: r.tokens for r in tx.post_tokens(df).collect()}
    assert toks[1] == ["", "a", "", "b", "c"] and toks[2] == [""] and toks[3] == [] and 4 not in toks
    kept = {r.post_id: r.tokens for r in tx.post_tokens(df, extra=()).collect()}
    assert kept[1] == ["", "", "b", "c"]
    clean = {r.post_id: r.message for r in tx.clean_messages(df).collect()}
    assert clean[5] == "x y   it's #d-e " and clean[4] is None


def test_vocabulary_and_idf_golden(spark):
    docs = spark.createDataFrame(
        [(1, ["z", "z", "z", "c"]), (2, ["b", "a", "c"]), (3, ["y", "c"]), (4, [])],
        "post_id bigint, tokens array<string>",
    )
    vocab = tx.vocabulary(docs)
    assert tx.vocabulary_terms(vocab) == ["c", "z", "a", "b", "y"]
    w = {(r.post_id, r.term_index): r.weight for r in tx.tf_idf(tx.term_counts(docs, vocab), vocab, 4).collect()}
    assert w[(1, 1)] == pytest.approx(3 * 0.916291, abs=1e-6)
    assert w[(1, 0)] == pytest.approx(0.223144, abs=1e-6)


def test_long_form_matches_hashed_vectors(spark):
    d = data_dir("odd")
    kept = tx.kept_posts(spark.read.parquet(f"{d}/fb_posts.parquet"))
    longform = {(r.post_id, r.bucket): r["count"] for r in tx.hashed_term_counts(kept).collect()}
    vectors = HashingTF(inputCol="tokens", outputCol="v", numFeatures=1000).transform(kept)
    expected = {}
    for r in vectors.select("post_id", "v").collect():
        for i, v in zip(r.v.indices, r.v.values):
            expected[(r.post_id, int(i))] = int(v)
    assert longform == expected


def test_split_and_min_token_golden(spark):
    from reachlens.functions.text import split_spaces

    got = spark.createDataFrame([(" a  b ",)], "m string").select(split_spaces("m").alias("p")).first().p
    assert got == ["", "a", "", "b", ""]
    nine = " ".join(f"w{i}" for i in range(9))
    ten = " ".join(f"w{i}" for i in range(10))
    posts = spark.createDataFrame([(1, 1, nine), (2, 1, ten)], "post_id bigint, page_id bigint, message string")
    kept = {r.post_id: r.n_tokens for r in tx.kept_posts(posts).collect()}
    assert kept == {2: 10}


def test_tokens_without_empty_ones(spark):
    posts = spark.createDataFrame([(1, " A  b\t\n"), (2, "")], "post_id bigint, message string")
    found = {r.post_id: r.tokens for r in tx.tokenize(posts, drop_empty=True).collect()}
    assert found == {1: ["a", "b"], 2: []}


def test_terms_are_counted_without_a_row_per_post(spark):
    rows = [(1, ["a", "b", "a"]), (2, ["a", ""]), (3, [])]
    counts = tx.token_document_counts(spark.createDataFrame(rows, "post_id bigint, tokens array<string>"))
    assert sorted(map(tuple, counts.collect())) == [("", 1, 1), ("a", 3, 2), ("b", 1, 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("post_id" in line for line in groups)
