"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept. ``run`` applies them
all and writes every stage's result to the shared folder, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.decontamination import contamination, find_benchmark
from reachlens.llm.language_id import with_known_language
from reachlens.llm.line_dedup import dedup_lines
from reachlens.llm.ngram_join import near_duplicates
from reachlens.llm.pieces import encode_texts
from reachlens.llm.queries import tokenizer_model
from reachlens.llm.storage import lookup_side, stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(lookup_side(stored(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(
        docs.columns
    )


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts that are null or have no letter go."""
    return with_known_language(docs, docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line stays once in the corpus; documents left without any line go.

    ``n_chars`` counts the characters of the shorter text.
    """
    shorter = dedup_lines(docs)
    changed = F.size("removed_lines") > 0
    shorter = shorter.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows once."""
    groups = stored(near_duplicates(docs))
    docs = _without(docs, groups.where("component_id != doc_id"))
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    again = lookup_side(stored(repeated.select("doc_id")))
    once = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return docs.join(again, "doc_id", "left_anti").select(docs.columns).union(once)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the table ``benchmark``."""
    found = contamination(find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return _without(docs, found.where("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their text."""
    encoded = encode_texts(docs, tokenizer_model())
    return encoded.withColumn("n_tokens", F.size("token_ids")).drop("text")


STAGES = [
    ("language ID", keep_known_language),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
