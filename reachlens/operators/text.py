"""Text preparation of page posts: cleaning, tokens, stop words, vocabulary, TF-IDF.

Posts are distinct ``post_id`` with a non-null message. Deduplicating by
``post_id`` hash-partitions the posts by it, and every per-post step after
that (tokens, per-post term counts, per-post norms) stays inside that
partitioning, so the only further shuffles are the per-term document
frequencies. Long-form term counts are MLlib's own sparse vectors, unpacked.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import clean_punctuation, split_spaces

DEFAULT_MIN_TOKENS = 10
DEFAULT_BUCKETS = 1000
DEFAULT_VOCAB_SIZE = 1000
EXTRA_STOP_WORDS = ("today", "new", "like", "get", "one")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id`` (rows sharing one are identical deliveries)."""
    return posts.dropDuplicates(["post_id"])


def posts_with_messages(posts: DataFrame) -> DataFrame:
    """Distinct posts whose message is not null (copies of a post are identical)."""
    return distinct_posts(posts.where(F.col("message").isNotNull()))


def cleaned(posts: DataFrame, col: str = "message") -> DataFrame:
    """Punctuation of the topic job replaced by spaces; null stays null."""
    return posts.withColumn(col, clean_punctuation(col))


def tokenize(
    posts: DataFrame, col: str = "message", out: str = "tokens", drop_empty: bool = False
) -> DataFrame:
    """Lower-case tokens cut at space, tab, newline, vertical tab, form feed, return.

    This is the ML ``Tokenizer``: empty pieces are tokens except trailing
    ones, unless ``drop_empty`` is set. It fails on null, so callers drop null messages first.
    """
    tokens = Tokenizer(inputCol=col, outputCol=out).transform(posts)
    return tokens.withColumn(out, F.filter(out, lambda t: t != "")) if drop_empty else tokens


def english_stop_words(extra=()) -> list[str]:
    """Spark's standard 181-word English list, plus ``extra`` words."""
    return StopWordsRemover.loadDefaultStopWords("english") + [w for w in extra]


def remove_stop_words(
    df: DataFrame, col: str = "tokens", out: str | None = None, extra=()
) -> DataFrame:
    """Drops stop words ignoring case, keeping order and repeats; '' is kept."""
    target = out or f"{col}_kept"
    remover = StopWordsRemover(
        inputCol=col, outputCol=target, stopWords=english_stop_words(extra), caseSensitive=False
    )
    result = remover.transform(df)
    if out is None:
        result = result.drop(col).withColumnRenamed(target, col)
    return result


def post_tokens(posts: DataFrame, extra=None) -> DataFrame:
    """``(post_id, page_id, message, tokens)``; stop words removed unless ``extra`` is None."""
    toks = tokenize(posts_with_messages(posts))
    if extra is not None:
        toks = remove_stop_words(toks, "tokens", extra=extra)
    return toks


def with_min_tokens(tokens: DataFrame, n: int = DEFAULT_MIN_TOKENS, col: str = "tokens") -> DataFrame:
    """Rows whose token list has at least ``n`` elements, empty tokens included.

    A plain filter would be moved below the tokenizer and run it a second time, so the
    size passes through ``explode_outer``, which gives null for a short list.
    """
    size = F.size(col)
    enough = F.explode_outer(F.when(size >= n, F.array(size)))
    return tokens.select("*", enough.alias("n_tokens")).where(F.col("n_tokens").isNotNull())


def kept_posts(posts: DataFrame, min_tokens: int = DEFAULT_MIN_TOKENS) -> DataFrame:
    """Posts with at least ``min_tokens`` tokens after stop-word removal."""
    return with_min_tokens(post_tokens(posts, extra=()), min_tokens)


def hashed_term_counts(tokens: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(post_id, bucket, count)``: tokens per hash bucket; collisions add up."""
    hasher = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=buckets)
    return _vector_entries(hasher.transform(tokens), "bucket")


def _vector_entries(rows: DataFrame, index: str) -> DataFrame:
    """``(post_id, index, count)``: the non-zero entries of the sparse vectors ``counts``."""
    vector = F.unwrap_udt("counts")
    entries = F.explode(F.arrays_zip(vector["indices"].alias("i"), vector["values"].alias("v")))
    return rows.select("post_id", entries.alias("e")).select(
        "post_id", F.col("e.i").alias(index), F.col("e.v").cast("bigint").alias("count")
    )


def token_document_counts(tokens: DataFrame) -> DataFrame:
    """``(term, total_count, doc_count)`` over all token lists, one for each post.

    A post gives a row per token, and one more per distinct token for the posts
    that have it. Both are summed by term before the shuffle, so a task
    holds its distinct terms, not its pairs of a term and a post.
    """
    occurrences = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("posts")))
    in_post = F.transform(
        F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("posts"))
    )
    # A plain explode would make the optimizer infer a filter on the size, which runs the tokenizer a second time.
    rows = tokens.select(F.explode_outer(F.concat(occurrences, in_post)).alias("t")).where("t is not null")
    return rows.groupBy(F.col("t.term").alias("term")).agg(
        F.sum("t.n").cast("bigint").alias("total_count"), F.sum("t.posts").cast("bigint").alias("doc_count")
    )


def vocabulary(tokens: DataFrame, size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(term, term_index, total_count, doc_count)``: the ``size`` most frequent terms.

    Ordered by total count, ties by term in code-point order, so the indices
    never depend on partitioning. Sort plus limit runs as a distributed top-k.
    """
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = token_document_counts(tokens).orderBy(*order).limit(size)
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        "total_count",
        "doc_count",
    )


def local_vocabulary(vocab: DataFrame) -> DataFrame:
    """The vocabulary collected once and rebuilt as a local table.

    It holds at most the vocabulary size in rows, so every later join
    broadcasts it without recomputing the corpus counts behind it.
    """
    rows = vocab.collect()
    return vocab.sparkSession.createDataFrame(rows, vocab.schema)


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list ordered by index (bounded by the vocabulary size)."""
    return [r.term for r in vocab.orderBy("term_index").select("term").collect()]


def term_counts(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(post_id, term_index, count)`` for vocabulary terms; other tokens are ignored."""
    terms = vocabulary_terms(vocab)
    if not terms:
        return tokens.sparkSession.createDataFrame([], "post_id bigint, term_index int, count bigint")
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="counts")
    return _vector_entries(counter.transform(tokens), "term_index")


def tf_idf(counts: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``(post_id, term_index, weight)`` with weight = count * ln((N + 1) / (df + 1))."""
    idf = vocab.select(
        "term_index",
        F.log((F.lit(n_docs) + 1) / (F.col("doc_count") + 1)).alias("idf"),
    )
    return counts.join(idf, "term_index").select(
        "post_id", "term_index", (F.col("count") * F.col("idf")).alias("weight")
    )


def l2_normalize(weights: DataFrame) -> DataFrame:
    """Scales each post's weights to unit Euclidean length; all-zero posts stay zero."""
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("post_id")))
    return weights.select(
        "post_id",
        "term_index",
        F.when(norm > 0, F.col("weight") / norm).otherwise(F.lit(0.0)).alias("weight"),
    )


def clean_messages(posts: DataFrame) -> DataFrame:
    """``(post_id, message)`` with punctuation replaced; null messages stay null."""
    return cleaned(distinct_posts(posts)).select("post_id", "message")


def distinct_words(posts: DataFrame) -> DataFrame:
    """Distinct pieces of the cleaned messages cut at single spaces; repeated posts add none."""
    msgs = cleaned(posts.where(F.col("message").isNotNull()))
    return msgs.select(F.explode(split_spaces("message")).alias("word")).distinct()


def distinct_word_count(posts: DataFrame) -> DataFrame:
    return distinct_words(posts).agg(F.count(F.lit(1)).cast("bigint").alias("n_words"))


def approx_distinct_word_count(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`distinct_word_count`; sketches merge map-side."""
    msgs = cleaned(posts.where(F.col("message").isNotNull()))
    words = msgs.select(F.explode(split_spaces("message")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_estimate"))


def topic_tokens(posts: DataFrame) -> DataFrame:
    """Tokens of the topic job: punctuation removed, tokenised, stop words dropped."""
    return remove_stop_words(tokenize(cleaned(posts_with_messages(posts))), "tokens")


# Spark's standard English stop-word list, in its own order; the DuckDB
# SQL below inlines it (the library itself loads it from Spark).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot",
    "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


_STOP = _sql_list(ENGLISH_STOP_WORDS)
_STOP_EXTRA = _sql_list(ENGLISH_STOP_WORDS + EXTRA_STOP_WORDS)

# Reference SQL (DuckDB, over views named after the input tables).

_POSTS_CTE = """
WITH posts AS (
  SELECT DISTINCT post_id, page_id, message FROM fb_posts WHERE message IS NOT NULL
)"""


def _tokens_cte(source: str, stop: str) -> str:
    return rf""",
low AS (
  SELECT post_id, page_id, message, lower(text) AS m,
         regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM (SELECT post_id, page_id, message, {source} AS text FROM posts)
), tok AS (
  SELECT post_id, page_id, message,
         CASE WHEN m = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END AS tokens
  FROM low
), kept AS (
  SELECT post_id, page_id, message,
         list_filter(tokens, lambda t: NOT list_contains({stop}, t)) AS tokens
  FROM tok
)"""


_KMEANS_TOKENS = _POSTS_CTE + _tokens_cte("message", _STOP)
TOPIC_TOKENS = _POSTS_CTE + _tokens_cte(
    "translate(message, '().|?,:;!><', '           ')", _STOP
)
# The topic job's tokens with the month of each post, for comparisons between months.
DATED_TOPIC_TOKENS = TOPIC_TOKENS.replace(
    "post_id, page_id, message", "post_id, month, message"
).replace(
    "SELECT DISTINCT post_id, month, message FROM fb_posts WHERE message IS NOT NULL",
    "SELECT DISTINCT post_id, CAST(date_trunc('month', created_time) AS DATE) AS month, message\n"
    "  FROM fb_posts WHERE message IS NOT NULL AND created_time IS NOT NULL",
)
_VOCAB_CTE = TOPIC_TOKENS + """,
rows AS (SELECT post_id, unnest(tokens) AS term FROM kept),
stats AS (
  SELECT term, count(*) AS total_count, count(DISTINCT post_id) AS doc_count
  FROM rows GROUP BY term
), vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER)
         AS term_index, total_count, doc_count
  FROM stats ORDER BY total_count DESC, term LIMIT 1000
), counts AS (
  SELECT r.post_id, v.term_index, count(*) AS count
  FROM rows r JOIN vocab v USING (term) GROUP BY r.post_id, v.term_index
), tfidf AS (
  SELECT c.post_id, c.term_index,
         c.count * ln(((SELECT count(*) FROM posts) + 1.0) / (v.doc_count + 1.0)) AS weight
  FROM counts c JOIN vocab v USING (term_index)
)"""

POST_TOKENS_SQL = _KMEANS_TOKENS + """
SELECT post_id, tokens FROM tok
"""

POST_TOKENS_WITHOUT_STOP_WORDS_SQL = _KMEANS_TOKENS + """
SELECT post_id, tokens FROM kept
"""

EXTRA_STOP_WORDS_SQL = _POSTS_CTE + _tokens_cte("message", _STOP_EXTRA) + """
SELECT post_id, tokens FROM kept
"""

POSTS_WITH_MIN_TOKENS_SQL = _KMEANS_TOKENS + """
SELECT post_id, page_id, message, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM kept WHERE len(tokens) >= 10
"""

CLEAN_MESSAGES_SQL = """
SELECT DISTINCT post_id, translate(message, '().|?,:;!><', '           ') AS message FROM fb_posts
"""

DISTINCT_WORD_COUNT_SQL = _POSTS_CTE + """
SELECT count(*) AS n_words FROM (
  SELECT DISTINCT unnest(string_split(translate(message, '().|?,:;!><', '           '), ' ')) AS w
  FROM posts
)
"""

POST_VOCABULARY_SQL = _VOCAB_CTE + """
SELECT term, term_index, total_count, doc_count FROM vocab
"""

VOCABULARY_TERM_COUNTS_SQL = _VOCAB_CTE + """
SELECT post_id, term_index, count FROM counts
"""

POST_TFIDF_SQL = _VOCAB_CTE + """
SELECT post_id, term_index, weight FROM tfidf
"""

POST_TFIDF_NORMALIZED_SQL = _VOCAB_CTE + """
SELECT post_id, term_index,
       CASE WHEN norm > 0 THEN weight / norm ELSE 0.0 END AS weight
FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY post_id)) AS norm FROM tfidf)
"""
