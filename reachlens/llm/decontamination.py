"""Benchmark passages in training documents, found with a positional inverted index.

The documents are indexed in segments, one row each: the sorted hashes of the
segment's words and, for every word, the positions where it stands. A
benchmark item is looked up window by window. The search starts from the
positions of the window's rarest word and keeps those for which every other
word's list, shifted by its offset in the window, has an entry as well: at the
very place for an exact phrase, or within ``slop`` words of it for a proximity
match. A segment needs nothing from the others, so neither texts nor
positions are shuffled.

Benchmarks are broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import stored
from reachlens.llm.wordscan import LETTERS_DIGITS, scan_words

WINDOW_WORDS = 13
# UTF-8 bytes of benchmark text that are broadcast at once.
BLOCK_BYTES = 16 << 20

_INDEX = (
    "doc_ids array<long>, word_starts array<int>, "
    "terms array<long>, posting_starts array<int>, positions array<int>"
)
_FOUND = (
    "doc_id long, n_words long, "
    "matches array<struct<item_id: string, start: int, length: int, distance: int>>"
)


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of a positional index of ``docs`` (doc_id, text), in words of letters and digits.

    Document i of a segment has the positions ``word_starts[i]`` to
    ``word_starts[i + 1] - 1``; term j has the places
    ``positions[posting_starts[j]:posting_starts[j + 1]]``, in order.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, starts, words in scan_words(batch.column("text"), LETTERS_DIGITS):
                order = np.argsort(words, kind="stable")
                words = words[order]
                fresh = np.ones(len(words), dtype=bool)
                fresh[1:] = words[1:] != words[:-1]
                at = np.flatnonzero(fresh)
                columns = [
                    batch.column("doc_id").slice(low, high - low),
                    pa.array(starts.astype(np.int32)),
                    pa.array(words[at].view(np.int64)),
                    pa.array(np.append(at, len(words)).astype(np.int32)),
                    pa.array(order.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                    ["doc_ids", "word_starts", "terms", "posting_starts", "positions"],
                )

    return docs.select("doc_id", "text").mapInArrow(index, _INDEX)


class _Windows:
    """All windows of a block of benchmark items, one row of words each."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        rows, self.items, self.lengths = [], [], []
        texts = pa.array([text for _, text in items], pa.string())
        for low, _, starts, words in scan_words(texts, LETTERS_DIGITS):
            for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                n = min(size, b - a)
                for begin in range(a, b - n + 1 if n else a):
                    row = np.zeros(size, dtype=np.uint64)
                    row[:n] = words[begin : begin + n]
                    rows.append(row)
                    self.items.append(items[low + i][0])
                    self.lengths.append(n)
        self.words = np.array(rows, dtype=np.uint64).reshape(-1, size)
        self.lengths = np.array(self.lengths, dtype=np.int64)
        self.terms, of = np.unique(self.words, return_inverse=True)
        self.term_of = of.reshape(self.words.shape)

    def search(self, segment: dict, slop: int) -> Iterator[tuple[int, int, int, int]]:
        """(window, start, length, distance) of each match within one document of the segment."""
        terms = segment["terms"].view(np.uint64)
        if not len(terms) or not len(self.words):
            return
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        begins, ends = segment["posting_starts"][at], segment["posting_starts"][at + 1]
        counts = np.where(terms[at] == self.terms, ends - begins, 0).astype(np.int64)
        inside = np.arange(self.words.shape[1]) < self.lengths[:, None]
        frequency = np.where(inside, counts[self.term_of], np.iinfo(np.int64).max)
        starts = segment["word_starts"]
        for w in np.flatnonzero(frequency.min(axis=1) > 0).tolist():
            length = int(self.lengths[w])
            by_rarity = np.argsort(frequency[w, :length], kind="stable").tolist()
            found = distance = None
            for offset in by_rarity:
                term = self.term_of[w, offset]
                places = segment["positions"][begins[term] : ends[term]] - offset
                if found is None:
                    found, distance = places, np.zeros(len(places), dtype=np.int64)
                    continue
                right = np.searchsorted(places, found)
                gap = np.minimum(
                    np.abs(places[np.minimum(right, len(places) - 1)] - found),
                    np.abs(places[np.maximum(right - 1, 0)] - found),
                )
                near = gap <= slop
                found, distance = found[near], np.maximum(distance, gap)[near]
                if not len(found):
                    break
            else:
                # A window lies within one document.
                doc = np.searchsorted(starts, found, "right") - 1
                whole = (found >= 0) & (found + length <= starts[np.minimum(doc + 1, len(starts) - 1)])
                for start, far in zip(found[whole].tolist(), distance[whole].tolist()):
                    yield w, start, length, far


def _search_block(index: DataFrame, items: list[tuple[str, str]], size: int, slop: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(shared.value, size)
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {
                    name: batch.column(name).slice(i, 1).flatten().to_numpy(zero_copy_only=False)
                    for name in batch.schema.names
                }
                starts = segment["word_starts"]
                matches: list[list[dict]] = [[] for _ in segment["doc_ids"]]
                for w, start, length, distance in windows.search(segment, slop):
                    doc = int(np.searchsorted(starts, start, "right")) - 1
                    matches[doc].append(
                        {
                            "item_id": windows.items[w],
                            "start": start - int(starts[doc]),
                            "length": length,
                            "distance": distance,
                        }
                    )
                kind = pa.list_(
                    pa.struct(
                        [("item_id", pa.string())]
                        + [(n, pa.int32()) for n in ("start", "length", "distance")]
                    )
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment["doc_ids"]),
                        pa.array(np.diff(starts).astype(np.int64)),
                        pa.array(matches, kind),
                    ],
                    ["doc_id", "n_words", "matches"],
                )

    return index.mapInArrow(search, _FOUND)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """``(doc_id, n_words, matches)``, one row per row of ``docs``.

    ``matches`` lists where a window of ``size`` consecutive words of a
    benchmark item (item_id, text) occurs: the item, the first word's number in
    the document, the window's length and its ``distance``, 0 for an exact phrase and
    up to ``slop`` for a proximity match. A-Z count as a-z. An item with fewer
    words is one window. Null and empty texts have no words and no matches, on
    either side. Repeated documents and items are each looked up.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    index = build_index(docs)
    if blocks <= 1:
        return _search_block(index, [tuple(r) for r in items.distinct().collect()], size, slop)
    # The index is written once and read for every block.
    index = stored(index.withColumn("segment", F.monotonically_increasing_id())).drop("segment")
    items = stored(items.distinct().withColumn("block", F.expr(f"pmod(xxhash64(item_id, text), {blocks})")))
    found = None
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.col("block") == block).drop("block").collect()]
        each = _search_block(index, part, size, slop).withColumn("row", F.monotonically_increasing_id())
        found = each if found is None else found.union(each)
    merged = found.groupBy("row", "doc_id", "n_words").agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )
    return merged.drop("row")


def contamination(found: DataFrame) -> DataFrame:
    """Per row of :func:`find_benchmark`: words hit, items found and the verdict.

    A word is hit if it lies in any match. A document is ``contaminated`` if hit
    words are at least a twentieth of its words. ``items`` are the distinct items,
    sorted as strings.
    """
    spans = F.transform(
        "matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - F.lit(1))
    )
    hit = F.size(F.array_distinct(F.flatten(spans))).cast("long")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        items.alias("items"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )
