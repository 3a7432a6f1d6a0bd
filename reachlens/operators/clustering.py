"""k-means clustering of page posts on normalised TF-IDF vectors.

Features are built with Spark ML stages (tokenizer, stop words, a minimum
length filter, hashed or vocabulary term counts, IDF, L2 normaliser) and the
term counts are checkpointed once, so the k-means iterations and every
later step read them instead of re-tokenising the posts. Only model parameters
(k centres, k cluster sizes) and the bounded vocabulary reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators import text as tx
from reachlens.sources.tables import save_as_table


def feature_stages(
    buckets: int = tx.DEFAULT_BUCKETS,
    min_tokens: int = tx.DEFAULT_MIN_TOKENS,
    vocabulary: list[str] | None = None,
) -> list:
    """Tokenizer → stop words → length filter → term counts → IDF → L2 normaliser.

    With ``vocabulary`` the term counts are over those terms (by index) instead
    of hash buckets. The filter is a pipeline stage, so it applies again
    whenever the fitted pipeline scores new posts.
    """
    counts = (
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="kept", outputCol="tf")
        if vocabulary is not None
        else HashingTF(inputCol="kept", outputCol="tf", numFeatures=buckets)
    )
    # As in with_min_tokens: a plain filter would run the tokenizer twice.
    long_enough = (
        "SELECT * FROM __THIS__ LATERAL VIEW OUTER "
        f"explode(if(size(kept) >= {int(min_tokens)}, array(size(kept)), null)) lengths AS n_tokens "
        "WHERE n_tokens IS NOT NULL"
    )
    return [
        Tokenizer(inputCol="message", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=tx.english_stop_words()),
        SQLTransformer(statement=long_enough),
        counts,
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ]


def prepared_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with a message, in a layout fixed by ``post_id``.

    k-means initialisation samples by partition, so the rows are placed and
    ordered by key to make a seeded fit repeatable. Deduplication already
    hash-partitions the posts by ``post_id``; sorting within those partitions
    fixes the order without another shuffle.
    """
    base = tx.posts_with_messages(posts).select("post_id", "page_id", "message")
    return base.sortWithinPartitions("post_id")


def featurize(
    posts: DataFrame,
    buckets: int = tx.DEFAULT_BUCKETS,
    min_tokens: int = tx.DEFAULT_MIN_TOKENS,
    vocabulary: list[str] | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fits the feature stages and returns them with the feature table.

    The posts are tokenised once: their term counts are checkpointed, and the
    weights are fitted on and applied to that table.
    """
    prepared = prepared_posts(posts)
    stages = feature_stages(buckets, min_tokens, vocabulary)
    first_fitted = next(i for i, stage in enumerate(stages) if isinstance(stage, IDF))
    counting = PipelineModel(stages[:first_fitted])
    counted = config.checkpoint(
        counting.transform(prepared).select("post_id", "page_id", "message", "tf")
    )
    weighting = Pipeline(stages=stages[first_fitted:]).fit(counted)
    features = weighting.transform(counted).select("post_id", "page_id", "message", "features")
    return PipelineModel(counting.stages + weighting.stages), features


def non_zero(features: DataFrame, col: str = "features") -> DataFrame:
    """Rows whose vector has at least one non-zero component."""
    return features.where(F.exists(vector_to_array(col), lambda x: x != 0))


@dataclass
class Clustering:
    """A fitted clustering: per-post assignment, renumbered centres and sizes."""

    assignments: DataFrame
    centers: DataFrame
    sizes: DataFrame
    model: KMeansModel
    features_model: PipelineModel | None = None

    @property
    def cost(self) -> float:
        return self.model.summary.trainingCost


def kmeans(k: int = 5, seed: int = 1, max_iter: int = 20, distance: str = "euclidean") -> KMeans:
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, distanceMeasure=distance, featuresCol="features",
        predictionCol="raw_cluster",
    )


def renumber(assigned: DataFrame) -> DataFrame:
    """``(raw_cluster, cluster)``: clusters numbered 0.. by falling size, ties by smallest post_id.

    Works on one row per cluster, so the numbering is cheap and independent of
    the order k-means happened to produce.
    """
    stats = assigned.groupBy("raw_cluster").agg(
        F.count(F.lit(1)).alias("n"), F.min("post_id").alias("first_post")
    )
    order = Window.orderBy(F.col("n").desc(), F.col("first_post").asc())
    return stats.select("raw_cluster", (F.row_number().over(order) - 1).cast("int").alias("cluster"))


def fit_clusters(
    features: DataFrame,
    k: int = 5,
    seed: int = 1,
    max_iter: int = 20,
    distance: str = "euclidean",
    features_model: PipelineModel | None = None,
) -> Clustering:
    """Fits k-means on a (checkpointed) feature table and renumbers its clusters."""
    spark = features.sparkSession
    model = kmeans(k, seed, max_iter, distance).fit(features)
    raw = model.transform(features).select("post_id", "page_id", "message", "raw_cluster")
    mapping_rows = renumber(raw).collect()
    mapping = spark.createDataFrame(
        [(r.raw_cluster, r.cluster) for r in mapping_rows], "raw_cluster int, cluster int"
    )
    assignments = raw.join(F.broadcast(mapping), "raw_cluster").drop("raw_cluster")
    by_raw = {r.raw_cluster: r.cluster for r in mapping_rows}
    centers = spark.createDataFrame(
        [
            (by_raw[i], [float(x) for x in c])
            for i, c in enumerate(model.clusterCenters())
            if i in by_raw
        ],
        "cluster int, center array<double>",
    )
    sizes = cluster_sizes(assignments)
    return Clustering(assignments, centers, sizes, model, features_model)


@dataclass
class SavedClustering:
    """What :func:`assign_posts` needs: term weights, centres and the clusters' numbers."""

    features_model: PipelineModel
    model: KMeansModel
    centers: DataFrame


def save_clustering(clustering: Clustering, path: str) -> None:
    """Saves a fitted clustering below ``path``, a folder of its own."""
    clustering.features_model.write().overwrite().save(f"{path}/features")
    clustering.model.write().overwrite().save(f"{path}/kmeans")
    numbers = {tuple(r.center): r.cluster for r in clustering.centers.collect()}
    rows, unused = [], len(numbers)
    for raw, center in enumerate(clustering.model.clusterCenters()):
        values = tuple(float(x) for x in center)
        # A centre that no post was nearest to still attracts later ones; it is numbered last.
        number = numbers.pop(values, None)
        if number is None:
            number, unused = unused, unused + 1
        rows.append((raw, number, list(values)))
    centers = clustering.assignments.sparkSession.createDataFrame(
        rows, "raw_cluster int, cluster int, center array<double>"
    )
    centers.coalesce(1).write.mode("overwrite").parquet(f"{path}/centers")


def load_clustering(spark: SparkSession, path: str) -> SavedClustering:
    """The clustering that :func:`save_clustering` wrote to ``path``."""
    return SavedClustering(
        PipelineModel.load(f"{path}/features"),
        KMeansModel.load(f"{path}/kmeans"),
        spark.read.parquet(f"{path}/centers"),
    )


def _distance(vector: str, center: str) -> Column:
    """Euclidean distance of a vector to an array of doubles."""
    gaps = F.zip_with(vector_to_array(vector), center, lambda x, c: (x - c) * (x - c))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x))


def assign_posts(posts: DataFrame, saved: SavedClustering) -> DataFrame:
    """``(post_id, page_id, cluster, distance)``: the nearest saved centre of each long-enough post.

    Nothing is fitted, so a post's row doesn't depend on the other posts. Posts without a
    message or with too few tokens are left out.
    """
    features = saved.features_model.transform(prepared_posts(posts)).select("post_id", "page_id", "features")
    nearest = saved.model.transform(features)
    # One row per centre.
    return nearest.join(F.broadcast(saved.centers), "raw_cluster").select(
        "post_id", "page_id", "cluster", _distance("features", "center").alias("distance")
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """``(cluster, n_posts)``, largest first, ties by cluster."""
    return (
        assigned.groupBy("cluster")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
        .orderBy(F.col("n_posts").desc(), F.col("cluster").asc())
    )


def cluster_members(assigned: DataFrame, cluster: int) -> DataFrame:
    """The posts of one cluster."""
    return assigned.where(F.col("cluster") == cluster)


def export_clusters(
    assigned: DataFrame,
    clusters,
    table: str,
    n_files: int = 32,
    columns=("page_id", "message"),
    path: str | None = None,
) -> DataFrame:
    """Saves ``columns`` of the posts in the chosen clusters as the catalog table ``table``.

    Replaces the table of an earlier run and returns the new one read by its name, so a
    later job (topic modelling) reads exactly what was saved.
    """
    chosen = assigned.where(F.col("cluster").isin(list(clusters))).select(*columns)
    return save_as_table(chosen, table, n_files, path)


def post_languages(labels: DataFrame) -> DataFrame:
    """``(post_id, language)``: each labelled post's language without region, in lower case.

    Null and empty labels are left out, and repeated deliveries of one count once.
    """
    language = F.lower(F.trim(F.substring_index("language", "-", 1)))
    named = labels.select("post_id", language.alias("language"))
    return named.where("language != ''").dropDuplicates(["post_id"])


def language_purity(assigned: DataFrame, labels: DataFrame, group: str = "cluster") -> DataFrame:
    """``(group, n_posts, n_labelled, top_language, purity)``: does a group of posts follow a language?

    ``purity`` is the share of the most common language (of equal ones the first in code-point order) in the
    group's labelled posts. Without any, it and ``top_language`` are null.
    """
    counts = (
        assigned.select("post_id", group)
        .join(post_languages(labels), "post_id", "left")
        .groupBy(group, "language")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = F.col("language").isNotNull()
    top = F.min(F.when(labelled, F.struct((-F.col("n")).alias("less"), "language")))
    found = counts.groupBy(group).agg(
        F.sum("n").alias("n_posts"),
        F.coalesce(F.sum(F.when(labelled, F.col("n"))), F.lit(0)).cast("bigint").alias("n_labelled"),
        top.alias("top"),
    )
    return found.select(
        group,
        "n_posts",
        "n_labelled",
        F.col("top.language").alias("top_language"),
        (-F.col("top.less") / F.col("n_labelled")).alias("purity"),
    )


def page_cluster_mix(assigned: DataFrame, pages: DataFrame) -> DataFrame:
    """``(page_id, page_name, cluster, n_posts, share)`` of each page's kept posts.

    The share's denominator is a window over at most k rows per page.
    """
    counts = assigned.groupBy("page_id", "cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts")
    )
    share = F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("page_id"))
    mixed = counts.withColumn("share", share)
    return mixed.join(pages.select("page_id", "page_name"), "page_id", "left").select(
        "page_id", "page_name", "cluster", "n_posts", "share"
    )


def k_sweep(features: DataFrame, ks=(4, 5, 6, 7, 8), seed: int = 1, max_iter: int = 20) -> DataFrame:
    """``(k, cost, n_clusters)``: within-cluster cost of one fit per k on the same vectors.

    The fits read the same (checkpointed) vectors and are independent, so
    they are submitted together and Spark schedules their tasks side by side.
    """

    def fit(k: int) -> tuple[int, float, int]:
        summary = kmeans(k, seed, max_iter).fit(features).summary
        return int(k), float(summary.trainingCost), sum(1 for s in summary.clusterSizes if s > 0)

    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        rows = list(pool.map(fit, ks))
    return features.sparkSession.createDataFrame(rows, "k int, cost double, n_clusters int")


def vocabulary_of_kept(posts: DataFrame, size: int = tx.DEFAULT_VOCAB_SIZE,
                       min_tokens: int = tx.DEFAULT_MIN_TOKENS) -> list[str]:
    """Top ``size`` tokens by total count over the kept posts, ties by token."""
    return tx.vocabulary_terms(tx.vocabulary(tx.kept_posts(posts, min_tokens), size))

