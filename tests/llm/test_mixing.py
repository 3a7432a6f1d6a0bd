"""Mixtures against water-filling in plain Python, and the laws of the draw."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reachlens.llm import mixing

WEIGHTS = (3.0, 1.0, 2.0)


def _targets(sizes, weights, total, epochs):
    """Clamps and shares again, one round after another."""
    clamped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in clamped and w}
        left = total - sum(clamped.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s, x in shares.items() if x > epochs * sizes[s]}
        if not over:
            return {**dict.fromkeys(weights, 0.0), **clamped, **shares}
        clamped |= over


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up sources: one with a third of all rows, one with a single long text, one without words."""
    rng = random.Random(8)
    rows = [(i, " ".join("ab" for _ in range(rng.randint(1, 60))), rng.choice("aaabcdé")) for i in range(3000)]
    rows += [(3000 + i, "\tx  y\n" * 40 * i, None) for i in range(9)]
    rows += [(4000, "w " * 5000, "b"), (4001, "w " * 500, "single"), (4002, None, "empty"), (4003, " \n", "empty")]
    rows += [(5, rows[5][1], rows[5][2])] * 3
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, source string, hash string, size int").cache()


@pytest.mark.parametrize("share, epochs", [(1.5, 2.0), (0.2, 2.0), (3.0, 2.5), (0.9, 1.0)])
def test_targets_equal_water_filling_and_are_met(docs, share, epochs):
    rows = docs.collect()
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, WEIGHTS), share, epochs).collect()
    assert len(mixed) == len(rows)
    words = {}
    for r in rows:
        words[r.source] = words.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    order = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    total = min(share, epochs) * sum(words.values())
    if share >= epochs:
        targets = {s: epochs * n for s, n in words.items()}
    else:
        targets = _targets(words, weights, total, epochs)
    taken = dict.fromkeys(words, 0)
    for m in mixed:
        assert m.source_size == words[m.source]
        assert m.target == pytest.approx(targets[m.source])
        assert m.taken == m.repeats * m["size"] and 0 <= m.repeats <= -(-epochs // 1)
        taken[m.source] += m.taken
    for source, n in taken.items():
        # Documents are taken whole, so a source of one document can't do better than half of it.
        slack = 250 if source == "single" else max(40, 0.02 * targets[source])
        assert abs(n - targets[source]) <= slack, source


def test_same_seed_same_mixture(docs):
    weights = mixing.cycled_weights(docs, WEIGHTS)
    first = mixing.mix_sources(docs, weights, 0.5)
    again = mixing.mix_sources(docs.repartition(7), weights, 0.5)
    other = mixing.mix_sources(docs, weights, 0.5, seed=2)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert sorted(map(str, first.collect())) != sorted(map(str, other.collect()))


def test_mixture_repeats_documents(docs):
    unique = docs.dropDuplicates(["doc_id"])
    mixed = mixing.mix_sources(unique, mixing.cycled_weights(unique, WEIGHTS), 1.5).cache()
    made = mixing.mixture(unique, mixed)
    assert made.columns == docs.columns
    assert made.count() == mixed.agg(F.sum("repeats")).first()[0]


def test_sources_without_weight_and_empty_tables(spark, docs):
    only = spark.createDataFrame([("a", 1.0), ("b", None)], "source string, weight double")
    taken = mixing.mix_sources(docs, only).groupBy("source").agg(F.sum("taken").alias("n")).collect()
    assert {r.source for r in taken if r.n} == {"a"}
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.cycled_weights(none, WEIGHTS)).count() == 0
