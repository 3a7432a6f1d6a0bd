"""Clustering jobs over the page posts in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators import clustering as cl
from reachlens.operators import keywords
from reachlens.operators import text as tx
from reachlens.sources.tables import read_table, write_table

SELECTED_POSTS = "selected_posts"
NEW_SINCE = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fb_posts")


def fit_post_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    seed: int = 1,
    max_iter: int = 20,
    buckets: int = tx.DEFAULT_BUCKETS,
    min_tokens: int = tx.DEFAULT_MIN_TOKENS,
) -> cl.Clustering:
    """Hashed TF-IDF features of the kept posts, clustered by Euclidean k-means."""
    model, features = cl.featurize(_posts(spark, data_dir), buckets, min_tokens)
    return cl.fit_clusters(features, k, seed, max_iter, features_model=model)


def cluster_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each kept post with its cluster (0-4 by falling size); centres saved as a table."""
    result = fit_post_clusters(spark, data_dir)
    out = out_dir or config.run_path(spark, "cluster_posts")
    write_table(result.centers, f"{out}/cluster_centers")
    return result.assignments.select("post_id", "page_id", "cluster")


def page_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each page's kept posts spread over the five clusters."""
    result = fit_post_clusters(spark, data_dir)
    return cl.page_cluster_mix(result.assignments, read_table(spark, data_dir, "fb_pages"))


def cluster_cosine(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Cosine k-means of the kept posts, leaving out all-zero vectors."""
    _, features = cl.featurize(_posts(spark, data_dir))
    result = cl.fit_clusters(cl.non_zero(features), k, seed, distance="cosine")
    return result.assignments.select("post_id", "page_id", "cluster")


def cluster_k_sweep(spark: SparkSession, data_dir: str, ks=(4, 5, 6, 7, 8)) -> DataFrame:
    """Within-cluster cost and used clusters for each k on the same vectors."""
    _, features = cl.featurize(_posts(spark, data_dir))
    return cl.k_sweep(features, ks)


def cluster_vocabulary(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """k-means on vocabulary term counts (top 1,000 kept tokens) instead of hashes."""
    posts = _posts(spark, data_dir)
    vocab = cl.vocabulary_of_kept(posts)
    _, features = cl.featurize(posts, vocabulary=vocab)
    result = cl.fit_clusters(features, k, seed)
    return result.assignments.select("post_id", "page_id", "cluster")


def cluster_and_export_posts(
    spark: SparkSession,
    data_dir: str,
    clusters=(0,),
    out_dir: str | None = None,
    n_files: int = 32,
    table: str = SELECTED_POSTS,
) -> DataFrame:
    """Clusters the posts, saves sizes and centres, and exports the chosen clusters.

    The exported posts (post_id, page_id, message, cluster) are the catalog table
    ``table``, by whose name the topic job reads the latest export.
    """
    result = fit_post_clusters(spark, data_dir)
    out = out_dir or config.run_path(spark, "cluster_and_export_posts")
    write_table(result.sizes, f"{out}/cluster_sizes")
    write_table(result.centers, f"{out}/cluster_centers")
    return cl.export_clusters(
        result.assignments, clusters, table, n_files, ("post_id", "page_id", "message", "cluster")
    )


def cluster_language_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's most common language and its share, to see whether clusters follow language."""
    result = fit_post_clusters(spark, data_dir)
    return cl.language_purity(result.assignments, read_table(spark, data_dir, "fb_post_languages"))


def cluster_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words most typical of each cluster: what an analyst reads before choosing clusters to export."""
    return keywords.group_keywords(fit_post_clusters(spark, data_dir).assignments, "cluster", n)


def assign_new_posts(
    spark: SparkSession, data_dir: str, since: dt.datetime = NEW_SINCE, out_dir: str | None = None
) -> DataFrame:
    """Clusters posts created before ``since`` and assigns all others with the saved model.

    Posts without a creation time are new. The model is saved below ``out_dir`` and read back.
    """
    old = F.unix_micros("created_time") < round(since.timestamp() * 1_000_000)
    posts = _posts(spark, data_dir).withColumn("old", F.coalesce(old, F.lit(False)))
    model, features = cl.featurize(posts.where("old"))
    path = f"{out_dir or config.run_path(spark, 'assign_new_posts')}/post_clusters"
    cl.save_clustering(cl.fit_clusters(features, features_model=model), path)
    return cl.assign_posts(posts.where("not old"), cl.load_clustering(spark, path))
