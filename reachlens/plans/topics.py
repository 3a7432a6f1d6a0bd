"""Topic-modelling jobs over the page posts in ``data_dir``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators import clustering as cl
from reachlens.operators import text as tx
from reachlens.operators import topics as tp
from reachlens.plans.clustering import fit_post_clusters
from reachlens.sources.tables import read_table, write_table


def topic_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts with a message: what the topic job reads from fb_posts."""
    return tx.posts_with_messages(read_table(spark, data_dir, "fb_posts"))


def model_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seven-topic LDA on normalised TF-IDF; each post's mixture. The model is saved."""
    model = tp.fit_topics(topic_input(spark, data_dir))
    out = out_dir or config.run_path(spark, "model_topics")
    model.pipeline.write().overwrite().save(f"{out}/topic_model")
    return model.mixtures


def model_topics_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same LDA fitted on raw vocabulary counts."""
    return tp.fit_topics(topic_input(spark, data_dir), weighting="count").mixtures


def topic_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each topic's n heaviest vocabulary words with their weights."""
    model = tp.fit_topics(topic_input(spark, data_dir))
    return tp.topic_words(model.lda, model.vocabulary, n)


def topic_model_posts(
    spark: SparkSession,
    data_dir: str,
    posts: DataFrame | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Topic mixture and dominant topic per post; topic words and sizes saved as tables.

    ``posts`` is a table with post_id and message or its name in the catalog, such as
    the clustering export's; by default every post of ``data_dir``.
    """
    if isinstance(posts, str):
        posts = spark.table(posts)
    source = tx.posts_with_messages(posts) if posts is not None else topic_input(spark, data_dir)
    model = tp.fit_topics(source)
    out = out_dir or config.run_path(spark, "topic_model_posts")
    model.pipeline.write().overwrite().save(f"{out}/topic_model")
    write_table(tp.topic_words(model.lda, model.vocabulary, 10), f"{out}/topic_words")
    scored = write_table(tp.with_topics(model.mixtures), f"{out}/post_topics")
    write_table(tp.topic_sizes(scored), f"{out}/topic_sizes")
    return scored


def choose_topic_count(
    spark: SparkSession,
    data_dir: str,
    posts: DataFrame | str | None = None,
    counts: Iterable[int] = range(4, 11),
    out_dir: str | None = None,
) -> DataFrame:
    """Which number of topics suits the posts: each model's topics, their ten words and coherence.

    ``posts`` are as in :func:`topic_model_posts`. The model with the most coherent topics is
    marked ``chosen`` and saved.
    """
    if isinstance(posts, str):
        posts = spark.table(posts)
    source = tx.posts_with_messages(posts) if posts is not None else topic_input(spark, data_dir)
    features = tp.topic_features(source)
    compared, best = tp.compare_topic_counts(features, counts)
    out = out_dir or config.run_path(spark, "choose_topic_count")
    best.pipeline.write().overwrite().save(f"{out}/topic_model")
    return compared


def english_post_topics(
    spark: SparkSession,
    data_dir: str,
    language: str = "en",
    table: str = "english_posts",
    out_dir: str | None = None,
) -> DataFrame:
    """Topics of the posts in the clusters whose most common language is ``language``.

    All posts of those clusters are saved as the catalog table ``table``, and the topic
    model reads them from there. Topic words and sizes are saved as in
    :func:`topic_model_posts`. Without such a cluster, table and result are empty.
    """
    clusters = fit_post_clusters(spark, data_dir).assignments
    labels = read_table(spark, data_dir, "fb_post_languages")
    purity = cl.language_purity(clusters, labels)
    chosen = [r.cluster for r in purity.where(F.col("top_language") == language).collect()]
    saved = cl.export_clusters(clusters, chosen, table, columns=("post_id", "page_id", "message", "cluster"))
    if chosen:
        topics = topic_model_posts(spark, data_dir, table, out_dir)
    else:
        topics = spark.createDataFrame([], "post_id bigint, topics array<double>, dominant_topic int")
    return saved.join(topics, "post_id").select("post_id", "page_id", "cluster", "topics", "dominant_topic")


def english_topic_trends(
    spark: SparkSession,
    data_dir: str,
    language: str = "en",
    table: str = "english_posts",
    out_dir: str | None = None,
) -> DataFrame:
    """What part of the posts of :func:`english_post_topics` each topic takes up from month to month."""
    out = out_dir or config.run_path(spark, "english_topic_trends")
    topics = english_post_topics(spark, data_dir, language, table, out)
    created = tx.distinct_posts(read_table(spark, data_dir, "fb_posts")).select("post_id", "created_time")
    if topics.isEmpty():
        words = spark.createDataFrame([], "topic int, rank int, term string")
    else:
        words = spark.read.parquet(f"{out}/topic_words")
    return tp.topic_trends(topics.join(created, "post_id"), words)
