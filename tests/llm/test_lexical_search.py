"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reachlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def _ranked(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    n, total = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for i, c in docs:
            m = 50 + 50 * c.total() * n // total
            score = 0
            for t in terms & set(c):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        rows += [(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common and rare words, copies that tie, and odd rows."""
    rng = random.Random(11)
    words = [f"{rng.choice('bcdf')}{rng.choice('aeiou')}{i}" for i in range(300)]
    pick = lambda n: " ".join(words[min(int(rng.paretovariate(0.6)), 299)] for _ in range(n))
    docs = [(i, pick(rng.randint(3, 120))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]
    docs += [(500, None), (501, ""), (502, " ,;\n"), (503, pick(20000)), (None, docs[3][1]), docs[5], docs[5]]
    docs += [(504, "Éa É1 É1"), (505, docs[9][1].upper())]
    items = [(i, pick(rng.randint(1, 40))) for i in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, ""), (53, "--"), (54, "nowhere"), (55, "É1 éa"), items[0], (1, "extra words")]
    return docs, items


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_search_equals_scoring_every_document(spark, rows, k):
    docs, items = rows
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item_id string")
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, doc_id string")
    found = lexical_search.search(frame.repartition(5), asked, k)
    assert Counter(map(tuple, found.collect())) == _ranked(docs, items, k)


def test_later_segments_and_query_blocks_change_nothing(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 500)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = lexical_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), 10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, found)) == _ranked(docs, items, 10)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame(rows[1], "item_id int, text string")
    assert lexical_search.search(none, some).count() == 0
    assert lexical_search.search(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    """One document is far ahead, so the low impacts needn't be read to drop the others."""
    terms = np.repeat([0, 1], 1000)
    docs = np.tile(np.arange(1000), 2)
    impacts = np.where(docs == 3, 1 << 20, docs % 7 + 1)
    lists = lexical_search.ImpactLists(terms, docs, impacts, 2, 1000)
    found, score = lists.best(np.array([0, 1]), 1, 1)
    assert (found.tolist(), score.tolist()) == ([3], [2 << 20])
