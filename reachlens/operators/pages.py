"""What a page writes about and which pages write alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from reachlens.config import checkpoint
from reachlens.operators import text as tx
from reachlens.operators.clustering import language_purity
from reachlens.operators.keywords import PLACES, group_keywords

BLOCK_PAGES = 1000
# Words multiplied at a time; with BLOCK_PAGES it bounds the dense slices of a task to 16 MB each.
SLICE_WORDS = 2048
# Groups of blocks, each of which meets each: a page's best matches are shuffled once for every group.
MOST_GROUPS = 32


def page_overview(pages: DataFrame, posts: DataFrame, labels: DataFrame, n_keywords: int = 5) -> DataFrame:
    """``(page_id, page_name, n_posts, language, language_share, keywords)`` of every page.

    ``language`` is the one most of the page's labelled posts have, a ``language_share`` of them; both
    are null without any. ``keywords`` are the words whose share of the page's posts exceeds their share
    of all posts most. A page without posts has 0 of them and no keywords.
    """
    languages = language_purity(tx.distinct_posts(posts), labels, "page_id")
    ranked = F.array_sort(F.collect_list(F.struct("rank", "word")))
    keywords = group_keywords(posts, "page_id", n_keywords).groupBy("page_id").agg(ranked["word"].alias("keywords"))
    described = pages.select("page_id", "page_name").join(languages, "page_id", "left").join(keywords, "page_id", "left")
    return described.select(
        "page_id",
        "page_name",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.col("top_language").alias("language"),
        F.col("purity").alias("language_share"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
    )


def page_word_weights(posts: DataFrame) -> DataFrame:
    """``(page_id, word, weight)``: TF-IDF of each page's words over all its posts, scaled to unit length.

    Words that every page has weigh nothing and are left out.
    """
    words = tx.topic_tokens(posts).select("page_id", F.explode_outer("tokens").alias("word")).where("word != ''")
    counts = checkpoint(words.groupBy("page_id", "word").agg(F.count(F.lit(1)).alias("n")))
    n_pages = counts.agg(F.count_distinct("page_id")).first()[0]
    spread = counts.groupBy("word").agg(F.log(F.lit(n_pages + 1) / (F.count(F.lit(1)) + 1)).alias("idf"))
    weights = counts.join(spread.where("idf > 0"), "word").withColumn("weight", F.col("n") * F.col("idf"))
    norms = weights.groupBy("page_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weights.join(norms, "page_id").select("page_id", "word", (F.col("weight") / F.col("norm")).alias("weight"))


def _packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of pages: its page ids, and the page's position, word and weight of each entry by word."""
    rows = rows.sort_values("word")
    pages, page = np.unique(rows["page_id"], return_inverse=True)
    columns = (pages, page.astype(np.int32), rows["word"].to_numpy(), rows["weight"].to_numpy())
    return pd.DataFrame([(key[0], *(c.tobytes() for c in columns))], columns=["block", "pages", "page", "word", "weight"])


def _unpacked(block: Row) -> tuple[np.ndarray, ...]:
    kinds = {"pages": np.int64, "page": np.int32, "word": np.int64, "weight": np.float64}
    return tuple(np.frombuffer(block[name], kind) for name, kind in kinds.items())


def _products(left: Row, right: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pages of two blocks and the products of their vectors, summed over slices of the words that both have."""
    (ours, *_), (theirs, *_) = sides = _unpacked(left), _unpacked(right)
    shared = np.intersect1d(sides[0][2], sides[1][2])
    total = np.zeros((len(ours), len(theirs)))
    for start in range(0, len(shared), SLICE_WORDS):
        words = shared[start : start + SLICE_WORDS]
        dense = []
        for pages, page, word, weight in sides:
            first, last = np.searchsorted(word, words[0], "left"), np.searchsorted(word, words[-1], "right")
            at = np.searchsorted(words, word[first:last])
            known = words[at] == word[first:last]
            part = np.zeros((len(pages), len(words)))
            part[page[first:last][known], at[known]] = weight[first:last][known]
            dense.append(part)
        total += dense[0] @ dense[1].T
    return ours, theirs, total


def _nearest(pages: np.ndarray, others: np.ndarray, products: np.ndarray, n: int) -> pd.DataFrame:
    """The ``n`` largest products above 0 of each page; ``others`` ascend, so a stable sort settles ties."""
    order = np.argsort(-products, axis=1, kind="stable")[:, :n]
    best = np.take_along_axis(products, order, axis=1)
    found = pd.DataFrame(
        {"page_id": np.repeat(pages, order.shape[1]), "similar_page_id": others[order].ravel(), "similarity": best.ravel()}
    )
    return found[found["similarity"] > 0]


def similar_pages(posts: DataFrame, pages: DataFrame, n: int = 5, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """``(page_id, rank, similar_page_id, similar_page_name, similarity)``: the ``n`` pages that write most alike.

    ``similarity`` is the cosine of the pages' TF-IDF weights, rounded, ties to the smaller id. Almost every two
    pages share a word, so each page is compared with all others: blocks of pages are multiplied as
    matrices, and a task returns only the best ``n`` per page, never the pairs. Tasks read the blocks they
    compare from the checkpoint, so no weight is shuffled more than once, however many blocks there are.
    """
    weights = checkpoint(page_word_weights(posts))
    n_blocks = -(-weights.select("page_id").distinct().count() // block_pages) or 1
    # Equal 64-bit hashes of two words are too rare to matter, and numbers are cheaper to send and sort.
    rows = weights.select(
        "page_id",
        F.pmod(F.xxhash64("page_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.xxhash64("word").alias("word"),
        "weight",
    )
    dealt = rows.repartition(min(n_blocks, MOST_GROUPS), "block")
    blocks = checkpoint(
        dealt.groupBy("block").applyInPandas(_packed, "block int, pages binary, page binary, word binary, weight binary")
    ).rdd

    def compare(pairs: Iterator[tuple[Row, Row]]) -> Iterator[tuple]:
        best = pd.DataFrame()
        for left, right in pairs:
            # Both orders of two blocks come up. Odd sums take one and even sums the other, so that all tasks have work.
            if left.block != right.block and (left.block < right.block) == (left.block + right.block) % 2:
                continue
            ours, theirs, products = _products(left, right)
            products = np.round(products, PLACES)
            if left.block == right.block:
                np.fill_diagonal(products, 0)
                found = [_nearest(ours, theirs, products, n)]
            else:
                found = [_nearest(ours, theirs, products, n), _nearest(theirs, ours, products.T, n)]
            best = pd.concat([best, *found])
            best = best.sort_values(["page_id", "similarity", "similar_page_id"], ascending=[True, False, True])
            best = best.groupby("page_id").head(n)
        return zip(*(best[c].tolist() for c in best.columns))

    found = posts.sparkSession.createDataFrame(
        blocks.cartesian(blocks).mapPartitions(compare),
        "page_id bigint, similar_page_id bigint, similarity double",
        verifySchema=False,
    )
    order = Window.partitionBy("page_id").orderBy(F.col("similarity").desc(), F.col("similar_page_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    names = pages.select(F.col("page_id").alias("similar_page_id"), F.col("page_name").alias("similar_page_name"))
    return ranked.join(names, "similar_page_id", "left").select(
        "page_id", "rank", "similar_page_id", "similar_page_name", "similarity"
    )


# Reference SQL (DuckDB, over views named after the input tables).
PAGE_OVERVIEW_SQL = tx.TOPIC_TOKENS + """,
sizes AS (SELECT page_id, count(*) AS size FROM kept GROUP BY page_id),
counts AS (
  SELECT page_id, word, count(*) AS n FROM (SELECT page_id, unnest(list_distinct(tokens)) AS word FROM kept)
  WHERE word != '' GROUP BY page_id, word
), gains AS (
  SELECT c.page_id, c.word, round(c.n / s.size - a.n / (SELECT count(*) FROM kept), 9) AS gain
  FROM counts c JOIN sizes s USING (page_id) JOIN (SELECT word, sum(n) AS n FROM counts GROUP BY word) a USING (word)
), words AS (
  SELECT page_id, list(word ORDER BY gain DESC, word)[1:5] AS keywords FROM gains GROUP BY page_id
), spoken AS (
  SELECT page_id, language, count(*) AS n FROM (SELECT DISTINCT post_id, page_id FROM fb_posts)
  JOIN (SELECT DISTINCT post_id, lower(trim(split_part(language, '-', 1))) AS language FROM fb_post_languages)
  USING (post_id) WHERE language != '' GROUP BY page_id, language
), main AS (
  SELECT page_id, first(language ORDER BY n DESC, language) AS language, max(n) / sum(n) AS share
  FROM spoken GROUP BY page_id
), posted AS (SELECT page_id, count(DISTINCT post_id) AS n FROM fb_posts GROUP BY page_id)
SELECT p.page_id, p.page_name, coalesce(o.n, 0) AS n_posts, m.language, m.share AS language_share,
       coalesce(w.keywords, []) AS keywords
FROM fb_pages p LEFT JOIN posted o USING (page_id) LEFT JOIN main m USING (page_id) LEFT JOIN words w USING (page_id)
"""

SIMILAR_PAGES_SQL = tx.TOPIC_TOKENS + """,
counts AS (
  SELECT page_id, word, count(*) AS n FROM (SELECT page_id, unnest(tokens) AS word FROM kept)
  WHERE word != '' GROUP BY page_id, word
), weights AS (
  SELECT page_id, word, n * ln(((SELECT count(DISTINCT page_id) FROM counts) + 1) / (d + 1)) AS w
  FROM counts JOIN (SELECT word, count(*) AS d FROM counts GROUP BY word) USING (word)
), norms AS (SELECT page_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY page_id),
products AS (
  SELECT a.page_id, b.page_id AS other, sum(a.w * b.w) AS product
  FROM weights a JOIN weights b ON a.word = b.word AND a.page_id != b.page_id
  WHERE a.w > 0 AND b.w > 0 GROUP BY a.page_id, b.page_id
), cosines AS (
  SELECT p.page_id, p.other, round(p.product / (x.norm * y.norm), 9) AS similarity
  FROM products p JOIN norms x ON x.page_id = p.page_id JOIN norms y ON y.page_id = p.other
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, other) AS rank
  FROM cosines WHERE similarity > 0
)
SELECT r.page_id, CAST(r.rank AS INTEGER) AS rank, r.other AS similar_page_id, p.page_name AS similar_page_name,
       r.similarity
FROM ranked r LEFT JOIN fb_pages p ON p.page_id = r.other WHERE r.rank <= 5
"""
