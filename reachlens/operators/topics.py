"""LDA topic modelling of post text and the tables read from topic mixtures.

Mixtures are handled as ``array<double>`` columns with built-in array
functions (no Python UDFs): the dominant topic is the first index of the
largest component, and an all-zero mixture (a post with no vocabulary term)
falls under topic 0 with probability 0.0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens import config
from reachlens.functions.dates import utc_month
from reachlens.operators import text as tx
from reachlens.operators.sampling import global_rank

DEFAULT_TOPICS = 7
DEFAULT_SEED = 1


@dataclass
class TopicModel:
    """A fitted topic model: feature stages plus LDA, its vocabulary and mixtures."""

    pipeline: PipelineModel
    vocabulary: DataFrame
    mixtures: DataFrame

    @property
    def lda(self) -> LocalLDAModel:
        return self.pipeline.stages[-1]


@dataclass
class TopicFeatures:
    """Posts ready for topic models: their tokens, their weighted vectors and the stages that made them."""

    stages: list
    vocabulary: DataFrame
    tokens: DataFrame
    vectors: DataFrame


def topic_features(
    posts: DataFrame, vocab_size: int = tx.DEFAULT_VOCAB_SIZE, weighting: str = "tfidf"
) -> TopicFeatures:
    """The cleaned posts' vocabulary weights.

    ``weighting="tfidf"`` gives L2-normalised TF-IDF, ``"count"`` raw
    vocabulary counts. The vocabulary (at most ``vocab_size`` terms) is built
    deterministically, by count then term. Tokens and vectors are checkpointed:
    the vocabulary, the document frequencies and the vectors all need the
    tokens, and every iteration of a model reads the vectors.
    """
    if weighting not in ("tfidf", "count"):
        raise ValueError(f"unknown weighting {weighting!r}")
    tokens = tx.topic_tokens(posts).select("post_id", "tokens")
    tokens = config.checkpoint(tokens.sortWithinPartitions("post_id"))
    vocab = tx.local_vocabulary(tx.vocabulary(tokens, vocab_size))
    terms = tx.vocabulary_terms(vocab)
    stages = [CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts")]
    vectors = stages[0].transform(tokens)
    if weighting == "tfidf":
        idf = IDF(inputCol="counts", outputCol="tfidf").fit(vectors)
        norm = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
        stages += [idf, norm]
        vectors = norm.transform(idf.transform(vectors))
    else:
        vectors = vectors.withColumnRenamed("counts", "features")
        stages[0].setOutputCol("features")
    return TopicFeatures(stages, vocab, tokens, config.checkpoint(vectors.select("post_id", "features")))


def fit_lda(
    features: TopicFeatures,
    k: int = DEFAULT_TOPICS,
    max_iter: int = 10,
    seed: int = DEFAULT_SEED,
    subsampling_rate: float = 0.05,
) -> TopicModel:
    """Fits online LDA with ``k`` topics on prepared posts."""
    lda = LDA(
        k=k, maxIter=max_iter, seed=seed, optimizer="online",
        subsamplingRate=subsampling_rate, featuresCol="features",
    ).fit(features.vectors)
    mixtures = lda.transform(features.vectors).select(
        "post_id", vector_to_array("topicDistribution").alias("topics")
    )
    return TopicModel(PipelineModel(stages=features.stages + [lda]), features.vocabulary, mixtures)


def fit_topics(
    posts: DataFrame,
    k: int = DEFAULT_TOPICS,
    max_iter: int = 10,
    vocab_size: int = tx.DEFAULT_VOCAB_SIZE,
    seed: int = DEFAULT_SEED,
    weighting: str = "tfidf",
    subsampling_rate: float = 0.05,
) -> TopicModel:
    """:func:`fit_lda` on the :func:`topic_features` of ``posts``."""
    features = topic_features(posts, vocab_size, weighting)
    return fit_lda(features, k, max_iter, seed, subsampling_rate)


def document_pair_counts(features: TopicFeatures) -> np.ndarray:
    """How many posts hold both of two vocabulary terms, as a matrix by term index.

    The diagonal counts the posts with one term. It is the product of the posts' 0/1 term
    vectors with themselves: each task adds up its own posts, and only the sums travel,
    whose size depends on the vocabulary alone.
    """
    terms = tx.vocabulary_terms(features.vocabulary)
    present = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="present").setBinary(True)
    rows = present.transform(features.tokens).select("present")
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "present")).computeGramianMatrix().toArray()


def coherence(terms: list[int], together: np.ndarray) -> float | None:
    """How well terms belong together: the mean of ln((D(a, b) + 1) / D(a)) over each a and later b.

    ``D`` are the counts of :func:`document_pair_counts`. None for fewer than two terms.
    """
    pairs = [math.log((together[a, b] + 1) / together[a, a]) for a, b in combinations(terms, 2)]
    return math.fsum(pairs) / len(pairs) if pairs else None


def compare_topic_counts(
    features: TopicFeatures, counts: Iterable[int], n_words: int = 10, parallelism: int = 4
) -> tuple[DataFrame, TopicModel]:
    """Fits a model for each number of topics; their topics' coherence, and the most coherent model.

    The table is ``(n_topics, topic, words, coherence, chosen)``. The chosen count has the
    highest mean coherence over its topics, ties go to the smaller one. Iterations on
    samples of the posts are short jobs, so ``parallelism`` models are fitted at a time.
    """
    spark = features.vectors.sparkSession
    counts = sorted(set(counts))
    together = document_pair_counts(features)
    terms = tx.vocabulary_terms(features.vocabulary)
    with ThreadPool(parallelism) as pool:
        models = pool.map(inheritable_thread_target(spark)(lambda k: fit_lda(features, k)), counts, chunksize=1)
    rows, means = [], []
    for k, model in zip(counts, models):
        topics = model.lda.describeTopics(n_words).orderBy("topic").collect()
        scores = [coherence(t.termIndices, together) for t in topics]
        known = [s for s in scores if s is not None]
        means.append(math.fsum(known) / len(known) if known else -math.inf)
        rows += [(k, t.topic, [terms[i] for i in t.termIndices], s) for t, s in zip(topics, scores)]
    best = means.index(max(means))
    schema = "n_topics int, topic int, words array<string>, coherence double, chosen boolean"
    return spark.createDataFrame([(*row, row[0] == counts[best]) for row in rows], schema), models[best]


def topic_words(model: LocalLDAModel, vocab: DataFrame, n: int = 10) -> DataFrame:
    """``(topic, rank, term, term_index, weight)``: each topic's n heaviest terms."""
    described = model.describeTopics(n)
    rows = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"),
    )
    return rows.join(
        F.broadcast(vocab.select("term", "term_index")),  # at most the vocabulary size
        F.col("tw.termIndices") == F.col("term_index"),
        "left",
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "term",
        F.col("tw.termIndices").cast("int").alias("term_index"),
        F.col("tw.termWeights").alias("weight"),
    )


def decode_terms(term_lists: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(topic, position, term_index, term)`` for lists of vocabulary indices.

    Order is kept by position; an index outside the vocabulary gives null.
    """
    rows = term_lists.select("topic", F.posexplode("term_indices").alias("position", "term_index"))
    return rows.join(
        F.broadcast(vocab.select("term_index", "term")), "term_index", "left"
    ).select(
        F.col("topic").cast("int"), F.col("position").cast("int"),
        F.col("term_index").cast("int"), "term",
    )


def dominant_index(topics: Column) -> Column:
    """0-based index of the first largest component (0 for all zeros)."""
    return (F.array_position(topics, F.array_max(topics)) - 1).cast("int")


def dominant_topic(mixtures: DataFrame) -> DataFrame:
    """``(post_id, dominant_topic, probability)``."""
    topics = F.col("topics")
    return mixtures.select(
        "post_id",
        dominant_index(topics).alias("dominant_topic"),
        F.array_max(topics).cast("double").alias("probability"),
    )


def topic_probability(mixtures: DataFrame, topic: int = 0) -> DataFrame:
    """``(post_id, probability)`` of one 0-based topic."""
    return mixtures.select("post_id", F.get("topics", topic).alias("probability"))


def topic_sizes(mixtures: DataFrame) -> DataFrame:
    """``(topic, n_posts)``: posts per dominant topic."""
    return (
        dominant_topic(mixtures)
        .groupBy(F.col("dominant_topic").alias("topic"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
        .orderBy("topic")
    )


def rank_by_topic(mixtures: DataFrame, posts: DataFrame, topic: int = 0) -> DataFrame:
    """``(rank, post_id, message, probability)`` over all posts by falling probability.

    Ties go to the smaller post_id. Only the narrow (post_id, probability)
    rows are ranked, with a distributed range sort, never in a single task;
    messages join the ranked rows afterwards.
    """
    probs = topic_probability(mixtures, topic)
    ranked = global_rank(probs, [F.col("probability").desc(), F.col("post_id").asc()])
    return ranked.join(posts.select("post_id", "message"), "post_id").select(
        "rank", "post_id", "message", "probability"
    )


def topic_trends(dated: DataFrame, words: DataFrame) -> DataFrame:
    """``(month, topic, words, n_posts, share, change)``: how much of each month's posts every topic takes up.

    ``dated`` has ``created_time`` and ``topics`` of each post; posts without a time or with all topics 0 are left
    out. ``share`` is the mean of a topic over the month's ``n_posts`` posts, ``change`` its difference from the
    calendar month before, null if that has none. ``words`` are those of :func:`topic_words`, heaviest first.
    """
    usable = dated.where(F.col("created_time").isNotNull() & (F.array_max("topics") > 0))
    parts = usable.select(utc_month("created_time").alias("month"), F.posexplode("topics").alias("topic", "value"))
    shares = parts.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("value").alias("share"))
    # One row per month and topic.
    months = Window.partitionBy("topic").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    shares = shares.withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(months)))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term")))
    lists = words.groupBy("topic").agg(ranked["term"].alias("words"))
    return shares.join(lists, "topic", "left").select("month", "topic", "words", "n_posts", "share", "change")


def with_topics(mixtures: DataFrame) -> DataFrame:
    """``(post_id, topics, dominant_topic)``."""
    return mixtures.select("post_id", "topics", dominant_index(F.col("topics")).alias("dominant_topic"))
