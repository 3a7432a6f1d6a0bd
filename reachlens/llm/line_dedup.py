"""Removal of lines that occur again, exactly or nearly, anywhere in a corpus.

Distinct lines get MinHash signatures. Lines that agree in one of a signature's bands are compared,
first by sketches (four bits of each hash; where many lines share a band, a bit for each shingle), then on
their whole sets of character shingles. However many lines share a band, no pair is skipped. Similar ones are joined
by distributed union-find, and one line of each component stays.

Any two long lines of a language have many shingles of :data:`SHINGLE_CHARACTERS` in common, so bands of
those would hold thousands of unrelated lines. The signature of a long line is made of its passages of
twice that length instead: unrelated lines share hardly any. A changed character takes out twice as
many of them, which leaves lines with a similarity of 0.7 at least 0.43 of their passages, so that 24
bands of two miss one such pair in 130 at worst, and one in 40,000 at a similarity of 0.8. Short lines
have few passages, but also few shingles in common by chance: 16 bands of three shingles miss one pair in
800 at 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.linking import (
    block_count,
    linked_components,
    posting_blocks,
    similar_pairs,
    sketch,
    sketch_blocks,
)
from reachlens.llm.storage import lookup_side, stored
from reachlens.llm.wordscan import line_shingles, mix64, sorted_unique

# Short enough for a changed year in a copyright line of 40 characters.
SHINGLE_CHARACTERS = 5
SIMILARITY = 0.7
# Of 0.7 times as many shingles as a short line has at most, a line also has a long line's bands.
SHORT_SHINGLES = 60
LONG_SHINGLES = 42
SHORT_BANDS, SHORT_ROWS = 16, 3
LONG_BANDS, LONG_ROWS = 24, 2
# Of the 48 hashes, lines at the threshold have 35 or more (short) and 22 or more (long) in common on
# average, four bits of each compared, and unrelated ones of one band about 6. These are 3 or more deviations lower.
SHORT_AGREEING, LONG_AGREEING = 22, 12

# Postings that a task holds before it passes them on.
POSTINGS_AT_ONCE = 1 << 18

_HASHES = LONG_BANDS * LONG_ROWS
_MULTIPLIERS = (mix64(np.arange(1, _HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PASSAGE_STEP = np.uint64(0xD6E8FEB86659FD93)


def _lowest(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function (row) over each line's hashes (column); lines have ``n`` each."""
    lowest = np.empty((_HASHES, len(n)), dtype=np.uint32)
    if len(n):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum(n) - n
        for i, multiplier in enumerate(_MULTIPLIERS):
            lowest[i] = np.minimum.reduceat(short * multiplier, first)
    return lowest


def _bands(lowest: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band (row) and line (column)."""
    keys = np.repeat(mix64(np.arange(bands, dtype=np.uint64) + np.uint64(rows << 32))[:, None], lowest.shape[1], 1)
    for row in range(rows):
        keys = mix64(keys ^ lowest[row : bands * rows : rows])
    return keys


def _outline(lowest: np.ndarray) -> np.ndarray:
    """Four bits of each hash, as a row of 64-bit words for each line."""
    four = (lowest & np.uint32(15)).astype(np.uint8).T
    return np.ascontiguousarray(four[:, ::2] << 4 | four[:, 1::2]).view(np.uint64)


def _agreeing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many hashes agree in two arrays of :func:`_outline`; none where one is missing, that is, 0."""
    other = x ^ y
    other |= other >> np.uint64(2)
    other |= other >> np.uint64(1)
    differing = np.bitwise_count(other & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    return np.where(x.any(axis=1) & y.any(axis=1), _HASHES - differing, 0)


def _may_be_similar(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    half = x.shape[1] // 2
    long = _agreeing(x[:, :half], y[:, :half]) >= LONG_AGREEING
    return long | (_agreeing(x[:, half:], y[:, half:]) >= SHORT_AGREEING)


def _signed(part: dict, fresh: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(keys, outlines, lines)`` of the ``fresh`` lines among those of :func:`line_shingles`, for short and for long ones."""
    shingles, first, n = part["shingles"], part["first"], part["n"]

    def places(lines: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.arange(int(length.sum())) + np.repeat(first[lines] - np.cumsum(length) + length, length)

    long = fresh[n[fresh] >= LONG_SHINGLES]
    length = n[long] - size
    at = places(long, length)
    lowest = _lowest(shingles[at] * _PASSAGE_STEP + shingles[at + size], length)
    yield _bands(lowest, LONG_BANDS, LONG_ROWS), _outline(lowest), long
    # The smallest of n random numbers below 1 is 1 / (n + 1) on average, so the signature tells how many
    # distinct passages a line has. A long line that repeats a few characters is like a short one.
    distinct = _HASHES * 2.0**32 / np.maximum(lowest.sum(axis=0, dtype=np.float64), 1.0)
    few = long[(distinct <= 2 * SHORT_SHINGLES) & (n[long] > SHORT_SHINGLES)]
    short = np.concatenate([fresh[n[fresh] <= SHORT_SHINGLES], few])
    lowest = _lowest(shingles[places(short, n[short])], n[short])
    yield _bands(lowest, SHORT_BANDS, SHORT_ROWS), _outline(lowest), short


def _postings(docs: DataFrame, size: int, blocks: int) -> DataFrame:
    """Blocks of postings: each distinct line with its signature's bands."""

    def packed(keys: list, nodes: list, named: list, outlines: list) -> Iterator[pa.RecordBatch]:
        if sum(map(len, keys)):
            joined = np.concatenate(nodes)
            yield posting_blocks(np.concatenate(keys), joined, np.zeros(len(joined), np.int64), blocks)
            yield sketch_blocks(np.concatenate(named), np.concatenate(outlines), blocks)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, named, outlines = [], [], [], []
            for part in line_shingles(batch.column("text"), size):
                if sum(map(len, keys)) >= POSTINGS_AT_ONCE:
                    yield from packed(keys, nodes, named, outlines)
                    keys, nodes, named, outlines = [], [], [], []
                fresh = []
                for i, node in enumerate(part["node"].tolist()):
                    if node not in seen:
                        seen.add(node)
                        fresh.append(i)
                node = part["node"].view(np.int64)
                both = np.zeros((len(node), 2, _HASHES // 16), dtype=np.uint64)
                for kind, (found, outline, lines) in enumerate(_signed(part, np.array(fresh, dtype=np.int64), size)):
                    keys.append(found.T.ravel())
                    nodes.append(np.repeat(node[lines], len(found)))
                    both[lines, kind] = outline
                named.append(node[fresh])
                outlines.append(both[fresh].reshape(len(fresh), _HASHES // 8))
            yield from packed(keys, nodes, named, outlines)

    return docs.select("text").mapInArrow(sign, "block int, postings binary")


def _line_texts(docs: DataFrame) -> DataFrame:
    """``(node, text)`` of every line."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            split = pc.split_pattern(texts, "\n")
            lines, offsets = split.flatten(), split.offsets.to_numpy()
            offsets = offsets - offsets[0] if len(offsets) else offsets
            for part in line_shingles(texts, 1 << 30):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["node"].view(np.int64)), lines.take(pa.array(offsets[part["row"]] + part["line"]))],
                    ["node", "text"],
                )

    return docs.select("text").mapInArrow(name, "node long, text string")


def _places(docs: DataFrame) -> DataFrame:
    """``(doc_id, row_key, line, node)``: every occurrence of every line."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in line_shingles(batch.column("text"), 1 << 30):
                row = pa.array(part["row"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row),
                        batch.column("row_key").take(row),
                        pa.array(part["line"].astype(np.int32)),
                        pa.array(part["node"].view(np.int64)),
                    ],
                    ["doc_id", "row_key", "line", "node"],
                )

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return keyed.mapInArrow(place, "doc_id long, row_key long, line int, node long")


def _line_sets(size: int):
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for part in line_shingles(texts, size):
            ends = part["first"] + part["n"]
            for a, b in zip(part["first"].tolist(), ends.tolist()):
                yield sorted_unique(part["shingles"][a:b])

    return sets


def _sketches(size: int):
    """Lines ``(node, text)`` as ``(node, sketch)``, with the sketch of their whole set of shingles."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(s).tobytes() for s in _line_sets(size)(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "sketch"])

    return make


def repeated_lines(
    docs: DataFrame, size: int = SHINGLE_CHARACTERS, similarity: float = SIMILARITY
) -> DataFrame:
    """``(row_key, repeated)``: line numbers to remove, for documents that have any.

    ``row_key`` is ``xxhash64(doc_id, text)``. Of the lines in one component
    the one with the smallest ``(doc_id, row_key, line)`` is kept.
    """
    hundredths = round(100 * similarity)
    blocks = block_count(docs)

    def texts_of(nodes: DataFrame) -> DataFrame:
        lines = _line_texts(docs).join(lookup_side(nodes), "node", "left_semi")
        return lines.groupBy("node").agg(F.first("text").alias("text"))

    def verify(pairs: DataFrame) -> DataFrame:
        nodes = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
        return similar_pairs(pairs, stored(texts_of(nodes)), _line_sets(size), hundredths)

    def precise(nodes: DataFrame) -> DataFrame:
        return stored(texts_of(nodes).mapInArrow(_sketches(size), "node long, sketch binary"))

    groups = linked_components(
        _postings(docs, size, blocks), blocks, verify, _may_be_similar, hundredths, precise
    )
    places = stored(_places(docs))
    place = F.struct("doc_id", "row_key", "line")
    nodes = places.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    # Most lines occur once and are like no other, so they needn't be looked at again.
    nodes = stored(nodes.join(groups, "node", "left").where("n > 1 or component is not null"))
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    kept = nodes.groupBy("component").agg(F.min("first").alias("kept"))
    kept = stored(nodes.join(kept, "component").select("node", "kept"))
    removed = places.join(lookup_side(kept), "node").where(place != F.col("kept"))
    return removed.groupBy("row_key").agg(F.collect_set("line").alias("repeated"))


def dedup_lines(
    docs: DataFrame, size: int = SHINGLE_CHARACTERS, similarity: float = SIMILARITY
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and the array ``removed_lines``.

    Two lines are similar when their sets of ``size``-character shingles have a
    Jaccard similarity of ``similarity`` or more, A-Z counting as a-z; of the
    lines that similarity connects, the first by ``doc_id`` and position stays.
    White-space-only lines are never removed. ``removed_lines`` holds the
    numbers (from 0) of the lines taken out, in order, and is empty where
    nothing repeats. A text that loses all its lines becomes empty; null texts
    stay null. Rows that repeat another row in full are treated alike, so their
    copies keep the same lines. Columns besides ``doc_id`` and ``text`` pass
    through; one named ``removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    repeated = stored(repeated_lines(docs, size, similarity))
    named = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    both = named.join(repeated, "row_key", "left")
    kept = F.filter(F.split("doc.text", "\n", -1), lambda _, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return both.select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns],
        F.coalesce(F.array_sort("repeated"), F.array().cast("array<int>")).alias("removed_lines"),
    )
