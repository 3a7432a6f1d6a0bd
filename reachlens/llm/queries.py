"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a data folder.

Each takes ``(spark, data_dir)``, runs one operator over the whole table and
returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import (
    decontamination,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    ngram_join,
    pieces,
    pii,
    quality,
    sharding,
    spelling,
    toxicity,
)

TOKENIZER_FILE = "piece_bpe_32k.model"
# Surrogates can be linked to their originals by anyone who has the key, so pass your own.
EXAMPLE_KEY = b"example key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int, held_out: int) -> Column:
    """Whether a document is held out: the crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == held_out


def tokenizer_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, data_dir: str, shards: int = sharding.SHARDS) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's token ids, and whether decoding them gives the text back."""
    model = tokenizer_model(model_path)
    encoded = pieces.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_tokens(F.col("token_ids"), model)
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        decoded.eqNullSafe(F.col("text")).alias("round_trip"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, contaminated or not."""
    found = decontamination.find_benchmark(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    items = F.sha2(F.array_join("items", ","), 256)
    return decontamination.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        items.alias("items_sha256"),
        "contaminated",
        "items",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that occur before, exactly or nearly."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by 5-word shingles."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules and verdict for every document, trusting those labelled good."""
    labels = _table(spark, data_dir, "labels")
    return quality.judge_quality(_table(spark, data_dir, "documents"), labels.where("quality = 1"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5, 0)
    lexicon = toxicity.learn_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4, 2)
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin")


def documents_without_personal_data(
    spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY
) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return pii.replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical_search.search(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def source_mixture(
    spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5
) -> DataFrame:
    """How often a mixture of ``share`` times the corpus has each document.

    The sources, in code-point order, have the ``weights`` in turn.
    """
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, weights), share).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the corpus with its usual spelling."""
    return spelling.spelling_variants(spelling.letter_runs(_table(spark, data_dir, "documents")))
