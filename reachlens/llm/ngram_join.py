"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The documents form a sparse 0/1 matrix, one row a document, one column an
n-gram. The join is the product of that matrix with its transpose, taken
column block by column block, with bounds that follow from the set sizes:

* two similar sets of sizes s and t share at least ``similarity * max(s, t)``
  n-grams, so in one order of all n-grams their first
  ``s - ceil(similarity * s) + 1`` and ``t - ceil(similarity * t) + 1``
  columns have one in common. Only documents that share one of those are multiplied;
* blocks of documents that share a column are multiplied as bit rows of fixed width, which bound the
  overlap from above, and pairs below what their sizes require are discarded;
* the rest are compared exactly on their whole sets.

The order puts rare n-grams first, by counts over the whole corpus in a table of fixed size. So a
passage that many documents share doesn't pair them up if they have enough of their own. The order
affects the cost only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.linking import (
    block_count,
    linked_components,
    may_be_similar,
    posting_blocks,
    similar_pairs,
    sketch,
    sketch_blocks,
)
from reachlens.llm.storage import lookup_side, stored
from reachlens.llm.wordscan import shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# Counters for the n-grams' frequencies: a byte each in every task.
COUNTER_BITS = 24
COUNTER_PARTS = 64


def _node(ngrams: np.ndarray) -> int:
    """64-bit name of a set: equal sets have equal names."""
    return int(ngrams.sum(dtype=np.uint64).view(np.int64))


def ngram_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text: ``node`` names the set of n-grams, ``n_shingles`` counts it.

    A document without words has ``node`` null and ``n_shingles`` 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                nodes.append(_node(s) if len(s) else None)
            columns = [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, node long, n_shingles long")


def ngram_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """The size class (number of binary digits) of how many documents have an n-gram.

    The counters are addressed by the first :data:`COUNTER_BITS` bits of an n-gram's hash, so rare
    n-grams may seem more frequent than they are, but never the other way round.
    """
    shift = np.uint64(64 - COUNTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Enough for a task: what is frequent in the corpus is so in many tasks.
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint8)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                sets = [s >> shift for s in shingle_sets(batch.column("text").slice(low, 1000), words)]
                at, n = np.unique(np.concatenate(sets), return_counts=True)
                counters[at] = np.minimum(counters[at] + n, 0xFF)
        parts = [part.tobytes() for part in np.split(counters, COUNTER_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts)], ["part", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch.column("part").to_pylist(), batch.column("n")):
                counters = np.frombuffer(n.as_buffer(), np.uint8).astype(np.int64)
                totals[part] = totals[part] + counters if part in totals else counters
        for part, total in totals.items():
            classes = np.frexp(total.astype(np.float64))[1].astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([classes.tobytes()])], ["part", "n"])

    kind = "part int, n binary"
    counted = docs.select("text").mapInArrow(count, kind).repartition(COUNTER_PARTS, "part").mapInArrow(add, kind)
    found = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), dtype=np.uint8)
    for row in counted.collect():
        found[row.part] = np.frombuffer(row.n, np.uint8)
    return found.ravel()


def _postings(docs: DataFrame, words: int, similarity: float, blocks: int) -> DataFrame:
    """Blocks of postings: the columns in which each document has to meet those similar to it."""
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, words))
    shift = np.uint64(64 - COUNTER_BITS)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = frequencies.value, set()
        for batch in batches:
            keys, nodes, sizes, sketches = [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                node = _node(s)
                # Copies of a text are one node; each task reports it once.
                if len(s) == 0 or node in seen:
                    continue
                seen.add(node)
                n = len(s)
                rarest = np.argsort(classes[s >> shift], kind="stable")
                keys.append(s[rarest[: n - int(np.ceil(similarity * n - 1e-9)) + 1]])
                nodes.append(node)
                sizes.append(n)
                sketches.append(sketch(s))
            if keys:
                each = [len(k) for k in keys]
                yield posting_blocks(
                    np.concatenate(keys), np.repeat(nodes, each), np.repeat(sizes, each), blocks
                )
                yield sketch_blocks(np.array(nodes), np.array(sketches), blocks)

    return docs.select("text").mapInArrow(select, "block int, postings binary")


def _texts(docs: DataFrame, words: int) -> DataFrame:
    """``(node, text)`` of every document that has words."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            nodes = [_node(s) if len(s) else None for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), texts], ["node", "text"])

    return docs.select("text").mapInArrow(name, "node long, text string").where("node is not null")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles have a Jaccard similarity of ``similarity`` or more; A-Z count as
    a-z. ``component_id`` is the smallest ``doc_id`` that links reach,
    the document's own included. Documents without words (null and empty texts)
    are linked with nothing. Repeated rows stay, in one component. Only
    ``doc_id`` and ``text`` are read, so other columns can't clash.
    """
    hundredths = round(100 * similarity)
    sets = stored(ngram_sets(docs, words))
    firsts = sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id")
    )
    firsts = stored(firsts)

    def verify(pairs: DataFrame) -> DataFrame:
        nodes = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        # One document for each node is enough.
        ids = stored(firsts.join(nodes, "node").select(F.col("first_id").alias("doc_id")).distinct())
        found = _texts(docs.join(lookup_side(ids), "doc_id", "left_semi"), words)
        found = found.join(lookup_side(nodes), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
        return similar_pairs(pairs, stored(found), lambda t: shingle_sets(t, words), hundredths)

    blocks = block_count(docs)
    groups = linked_components(
        _postings(docs, words, similarity, blocks),
        blocks,
        verify,
        lambda x, y: may_be_similar(x, y, hundredths),
        hundredths,
    )
    nodes = firsts.join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    names = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(names, "component").select("node", "component_id")
    return sets.join(nodes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
