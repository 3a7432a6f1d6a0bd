"""Spelling variants of a corpus's words, grouped under their most frequent form.

Every prefix of a word is a node of a trie, every suffix a node of the trie of the
reversed words. A word then has two kinds of integer pairs (prefix node, suffix node):
those that meet between two characters, and those that leave one character out. Two words
differ by one replaced character exactly if they have a pair of the second kind
in common, and by one inserted character if a pair of the first kind of one is a
pair of the second kind of the other. So all words at a pair are near
each other, and there are at most as many as characters that can stand in the gap.

A node's number is a 64-bit hash of its path. All tasks number a node alike
without having seen each other's words, so no table of nodes is needed; two different pairs
agree in both numbers with a probability of about 2**-128.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import stored
from reachlens.llm.wordscan import mix64, row_chunks, span_hashes, text_bytes
from reachlens.operators.sampling import global_rank

MIN_LENGTH = 5
MIN_COUNT = 3
# How many times as frequent a word's form is, at least.
FORM_RATIO = 2

_LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
# Kinds of pairs: nothing left out, a character left out, and the latter where the next character differs.
_WHOLE, _GAP, _LAST_GAP = 0, 1, 2


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; all other characters stay."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, _UPPER, _LOWER))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters of ``text``, A-Z lower-cased; null has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_LETTERS), 0)).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch.column("word"))
        rank, n = (batch.column(c).to_numpy() for c in ("rank", "n"))
        for low, high in row_chunks(rows):
            b, at = data[rows[low] : rows[high]], rows[low : high + 1] - rows[low]
            codes = _BYTE_CODES[b]
            start = np.flatnonzero((b & 0xC0) != 0x80)
            end = np.append(start[1:], len(b))
            word = np.searchsorted(at, start, "right") - 1
            first, last = at[word], at[word + 1]
            character = span_hashes(codes, start, end)
            differs = np.append(character[1:] != character[:-1], True) | (end == last)
            # Besides the place before each character there is one after the last.
            before, after = span_hashes(codes, first, start), span_hashes(codes, start, last)
            whole = span_hashes(codes, at[:-1], at[1:])
            prefix = np.concatenate([before, before, whole])
            suffix = np.concatenate([span_hashes(codes, end, last), after, np.zeros_like(whole)])
            kind = np.concatenate([np.where(differs, _LAST_GAP, _GAP), np.full(len(start) + len(whole), _WHOLE)])
            of = np.concatenate([word, word, np.arange(high - low)]) + low
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prefix.view(np.int64), suffix.view(np.int64), kind.astype(np.int32), rank[of], n[of])],
                ["prefix", "suffix", "kind", "rank", "n"],
            )


def near_words(ranked: DataFrame) -> DataFrame:
    """``(rank, n_near, best, best_n)`` of every word that has near ones.

    ``ranked`` are distinct words (rank, word, n), ranked from the most frequent one. Near
    are words one inserted, deleted or replaced character away. ``best`` is the
    most frequent of the word and those near it.
    """
    pairs = ranked.select("rank", "n", "word").mapInArrow(
        _node_pairs, "prefix long, suffix long, kind int, rank long, n long"
    )
    met = pairs.groupBy("prefix", "suffix").agg(
        F.collect_list(F.struct("rank", "kind")).alias("words"),
        F.min(F.struct("rank", "n")).alias("best"),
        F.count_if(F.col("kind") != _WHOLE).alias("gaps"),
        F.count_if(F.col("kind") == _LAST_GAP).alias("last_gaps"),
    )
    met = met.where(F.size("words") > 1)
    # A word with a doubled letter loses either of them to the same effect, so only the last one counts.
    whole_met = (F.size("words") > F.col("gaps")) & (F.col("kind") == _LAST_GAP)
    near = F.when(F.col("kind") == _WHOLE, F.col("last_gaps")).otherwise(F.col("gaps") - 1 + whole_met.cast("int"))
    each = met.select("*", F.inline("words")).select("rank", near.alias("near"), "best")
    found = each.groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("rank", "n_near", F.col("best.rank").alias("best"), F.col("best.n").alias("best_n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``(rank, root)``: where the steps ``forms`` (rank, form) lead in the end.

    Each round doubles the steps taken. Every step at least doubles the count, up to ``most``.
    """
    ahead = forms.withColumnRenamed("form", "root")
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 2), FORM_RATIO)))):
        ahead = stored(ahead)
        further = ahead.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        ahead = ahead.join(further, "root", "left").select("rank", F.coalesce("further", "root").alias("root"))
    return ahead


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word that is long and frequent enough.

    ``words`` has one row per occurrence of a ``word``. ``n`` counts them, ``n_near`` the distinct words
    that differ by one inserted, deleted or replaced character. The most frequent of these (of
    equal ones the first in code-point order) is the word's ``form``, if it occurs at
    least :data:`FORM_RATIO` times as often, with ``form_n`` occurrences; else both are null. ``root``
    follows the forms to the last, and is the word itself without one. Null and empty words don't
    count; an empty table gives an empty one.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))
    ranked = stored(global_rank(counts, [F.col("n").desc(), F.col("word").asc()]))
    found = ranked.select("rank", "n").join(near_words(ranked), "rank")
    better = F.col("best_n") >= FORM_RATIO * F.col("n")
    found = stored(
        found.select("rank", "n_near", F.when(better, F.col("best")).alias("form"), F.when(better, F.col("best_n")).alias("form_n"))
    )
    most = ranked.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form is not null").select("rank", "form"), most)
    form_names = ranked.select(F.col("rank").alias("form"), F.col("word").alias("form_word"))
    root_names = ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    named = found.join(roots, "rank", "left").join(form_names, "form", "left").join(root_names, "root", "left")
    named = named.select("rank", "n_near", "form_n", "form_word", "root_word")
    return ranked.join(named, "rank", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("form_n").cast("long").alias("form_n"),
    )
