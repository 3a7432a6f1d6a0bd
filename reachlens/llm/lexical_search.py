"""Ranked search of a corpus for many texts at once, without random access (NRA).

Documents are scanned once: of each, the postings (term, occurrences) of those terms that
the queries have are stored. Every task then turns its documents' postings into lists, one for each
term, sorted by impact, the score a posting adds. For a query the lists are read in step,
from high impacts to low. What was read of a document is its lower bound; that and the
highest impacts left in the lists it hasn't been seen in are its upper bound. Documents
whose upper bound can't reach the best k are dropped, and the reading goes on until the
lists end or the bounds of all that are left meet, so that membership, ties and scores are final.

The k-th score that a task has found so far holds for its next documents as well, so later
ones are mostly dropped at once. Each task returns k documents a query, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.storage import stored
from reachlens.llm.wordscan import LETTERS_DIGITS, scan_words

TOP = 50
# Text bytes of the queries that one pass over the postings answers; more queries take more passes.
QUERY_BYTES = 8 << 20
# Postings read as one set of lists: some ten MB in a task.
SEGMENT_POSTINGS = 1 << 20


@dataclass
class Queries:
    """Query texts as numbers: the distinct terms' hashes, and each query's terms among them."""

    ids: list
    terms: np.ndarray
    of: list[np.ndarray]


def _queries(rows: list[tuple]) -> Queries:
    """``rows`` are (id, text). Texts under one id are one query; each term counts once."""
    texts = pa.array([text for _, text in rows], pa.string())
    found: dict = {}
    for low, high, offsets, words in scan_words(texts, LETTERS_DIGITS):
        for i in range(low, high):
            found.setdefault(rows[i][0], []).append(words[offsets[i - low] : offsets[i - low + 1]])
    sets = {name: np.unique(np.concatenate(words)) for name, words in found.items()}
    terms = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]))
    return Queries(list(sets), terms, [np.searchsorted(terms, s) for s in sets.values()])


def _grouped(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def term_postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)`` for each row of ``docs`` that has any term.

    ``n_terms`` counts all terms with repeats; ``terms`` are indices into the sorted hashes ``terms``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # One bit of a hash's upper part rules out nearly all other words.
        maybe = np.zeros(1 << 22, dtype=bool)
        maybe[known >> np.uint64(42)] = True
        for batch in batches:
            for low, high, offsets, words in scan_words(batch.column("text"), LETTERS_DIGITS):
                lengths = np.diff(offsets)
                at = np.flatnonzero(maybe[words >> np.uint64(42)])
                place = np.searchsorted(known, words[at]) if len(known) else at
                right = known[np.minimum(place, len(known) - 1)] == words[at] if len(known) else at > 0
                row = np.searchsorted(offsets, at[right], "right") - 1
                keys, n = np.unique(row.astype(np.int64) << 32 | place[right], return_counts=True)
                each = np.bincount(keys >> 32, minlength=high - low)
                columns = [
                    batch.column("doc_id").slice(low, high - low),
                    pa.array(lengths.astype(np.int64)),
                    _grouped((keys & 0xFFFFFFFF).astype(np.int32), each),
                    _grouped(n.astype(np.int32), each),
                ]
                part = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])
                yield part.filter(pa.array(lengths > 0))

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>"
    )


def document_frequencies(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term: one number a query term, whatever the corpus's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            df += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(df[at])], ["term", "df"])

    counted = postings.select("terms").mapInArrow(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(n_terms, dtype=np.int64)
    for row in counted.collect():
        df[row.term] = row.df
    return df


def term_weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    """Whole numbers that fall with a term's document frequency."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


class ImpactLists:
    """The postings of some documents, a list for each term, sorted by impact.

    Impacts are read in layers, each going down to half of the one before.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int) -> None:
        order = np.lexsort((-impacts, terms))
        self.terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        self.starts = np.searchsorted(self.terms, np.arange(n_terms + 1))
        self.n_docs = n_docs
        layer = np.frexp(self.impacts.astype(np.float64))[1]
        self.layers = int(layer.max(initial=0))
        self.layer_ends = np.empty((self.layers + 1, n_terms), dtype=np.int64)
        place = self.terms.astype(np.int64) * (self.layers + 1) + self.layers - layer
        for k in range(self.layers + 1):
            # The end of layer k in each list.
            self.layer_ends[k] = np.searchsorted(place, np.arange(n_terms) * (self.layers + 1) + self.layers - k, "right")

    def _next_impacts(self, position: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The highest impact left in each list, 0 at its end."""
        left = position < end
        return np.where(left, self.impacts[np.minimum(position, len(self.impacts) - 1)], 0)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and final scores that may be among the ``k`` best and have at least ``least``."""
        position, end = self.starts[terms], self.starts[terms + 1]
        terms, position, end = (x[position < end] for x in (terms, position, end))
        lower = np.zeros(self.n_docs, dtype=np.int64)
        if not len(terms) or self._next_impacts(position, end).sum() < least:
            return np.zeros(0, np.int64), lower[:0]
        alive = np.ones(self.n_docs, dtype=bool)
        seen_docs, seen_lists = [], []
        for layer in range(self.layers, 0, -1):
            # The next layer of every list, as one array of places.
            until = self.layer_ends[layer][terms]
            n = until - position
            total = int(n.sum())
            if total == 0:
                continue
            which = np.repeat(np.arange(len(terms)), n)
            at = np.arange(total) + np.repeat(position - (np.cumsum(n) - n), n)
            position = until
            docs = self.docs[at]
            keep = alive[docs]
            docs, which, at = docs[keep], which[keep], at[keep]
            np.add.at(lower, docs, self.impacts[at])
            seen_docs.append(docs)
            seen_lists.append(which)
            left = self._next_impacts(position, end)
            if not left.any():
                break
            # Of the lists not read to the end, a document can still gain from those it wasn't seen in.
            upper = lower + left.sum()
            docs, which = np.concatenate(seen_docs), np.concatenate(seen_lists)
            keep = alive[docs] & (left[which] > 0)
            docs, which = docs[keep], which[keep]
            np.subtract.at(upper, docs, left[which])
            if self.n_docs > k:
                least = max(least, int(np.partition(lower, -k)[-k]))
            alive &= upper >= least
            seen_docs, seen_lists = [docs], [which]
            if not (upper[alive] > lower[alive]).any():
                break
        found = np.flatnonzero(alive & (lower >= max(least, 1)))
        return found, lower[found]


def _best_of_tasks(postings: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, total: int, k: int) -> DataFrame:
    """``(query, doc_id, score)``: the ``k`` best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((queries.of, weights))
    kind = postings.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SEGMENT_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        # The best so far of each query, highest first.
        scores, ids = [np.zeros(0, np.int64)] * len(asked), None
        for table in segments(batches):
            doc_ids = table.column("doc_id").combine_chunks()
            lists = table.column("terms").combine_chunks()
            term = lists.flatten().to_numpy()
            n = np.diff(lists.offsets.to_numpy())
            doc = np.repeat(np.arange(len(doc_ids)), n)
            count = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * table.column("n_terms").to_numpy() * n_docs // total
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
            some = impact > 0
            index = ImpactLists(term[some], doc[some], impact[some], len(weight), len(doc_ids))
            if ids is None:
                ids = [doc_ids[:0]] * len(asked)
            for q, terms in enumerate(asked):
                least = int(scores[q][-1]) if len(scores[q]) == k else 1
                found, score = index.best(terms, k, least)
                if len(found):
                    every = pa.concat_arrays([ids[q], doc_ids.take(pa.array(found))])
                    value = np.concatenate([scores[q], score])
                    order = pc.sort_indices(
                        pa.table({"score": value, "id": every}),
                        [("score", "descending"), ("id", "ascending")],
                        null_placement="at_start",
                    )[:k]
                    ids[q], scores[q] = every.take(order), value[order.to_numpy()]
        if ids is not None:
            for q, (each, score) in enumerate(zip(ids, scores)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(score), q, np.int32)), each, pa.array(score)], ["query", "doc_id", "score"]
                )

    return postings.mapInArrow(search, f"query int, doc_id {kind}, score long")


def _search_block(docs: DataFrame, rows: list[tuple], k: int, item_kind: str) -> DataFrame:
    spark = docs.sparkSession
    queries = _queries(rows)
    postings = stored(term_postings(docs, queries.terms))
    n_docs, total = postings.agg(F.count("*"), F.sum("n_terms")).first()
    weights = term_weights(document_frequencies(postings, len(queries.terms)), n_docs)
    found = _best_of_tasks(postings, queries, weights, n_docs, total or 1, k)
    names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {item_kind}")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    # No more names than fit into QUERY_BYTES.
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item (item_id, text).

    Terms are runs of ASCII letters and digits and all non-ASCII characters, A-Z counting as a-z. A
    document's score sums over the item's distinct terms: a term's weight falls with the number of
    documents that have it, and what it adds rises with its occurrences, the less the longer the
    document is. Only documents with a score above 0 are returned, equal scores by ascending ``doc_id``, null first.
    Null and empty texts have no terms, on either side, and items without terms no rows. Texts that
    share an ``item_id`` are one item; every row of ``docs`` is a document of its own. Only ``doc_id``
    (or ``item_id``) and ``text`` are read, so other columns can't clash.
    """
    items = items.where(F.length("text") > 0).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    items = items.withColumn("block", F.expr(f"pmod(xxhash64(item_id), {blocks})"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in items.where(F.col("block") == block).collect()]
        each = _search_block(docs, rows, k, kind)
        found = each if found is None else found.union(each)
    return found
