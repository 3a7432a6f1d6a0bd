"""Typical and trending words against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

from reachlens.operators import keywords

SCHEMA = "post_id bigint, page_id bigint, message string, created_time timestamp, cluster int"


def _posts():
    """Made-up posts in three clusters and four months, one of them empty; each cluster has a word of its own."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        cluster = i % 3
        words = [f"w{min(int(rng.paretovariate(1)), 40)}" for _ in range(6)] + ["Own%d," % cluster] * (i % 2 + 1)
        month = rng.choice([1, 2, 4, 5])
        rows.append((i, 1, " ".join(words), dt.datetime(2018, month, rng.randint(1, 28)), cluster))
    rows += [(400, 1, None, dt.datetime(2018, 2, 1), 0), (401, 1, " !! ", dt.datetime(2018, 2, 1), 0)]
    rows += [(402, 1, "undated", None, 1), *rows[:20]]
    return rows


def _words(rows, group):
    sizes, counts = Counter(), defaultdict(Counter)
    for post_id, _, message, created, cluster in set(rows):
        key = group(created, cluster)
        if message is None or key is None:
            continue
        sizes[key] += 1
        counts[key].update(set(message.lower().replace(",", " ").replace("!", " ").split()))
    return sizes, counts


def _ranked(shares, least=None):
    found = []
    for key, rows in shares.items():
        gains = sorted((-round(share - other, 9), word, n, share, other) for word, n, share, other in rows)
        gains = [g for g in gains if least is None or -g[0] > least][:10]
        found += [(key, r, *g[1:]) for r, g in enumerate(gains, 1)]
    return sorted(found)


def test_group_keywords_equal_plain_counts_and_start_with_the_planted_word(spark):
    rows = _posts()
    sizes, counts = _words(rows, lambda created, cluster: cluster)
    total = sum(counts.values(), Counter())
    shares = {
        g: [(w, n, n / sizes[g], total[w] / sizes.total()) for w, n in c.items()] for g, c in counts.items()
    }
    found = keywords.group_keywords(spark.createDataFrame(rows, SCHEMA), "cluster").collect()
    assert sorted(map(tuple, found)) == _ranked(shares)
    assert {(r.cluster, r.word) for r in found if r["rank"] == 1} == {(g, f"own{g}") for g in range(3)}


def test_trending_words_equal_plain_counts(spark):
    rows = _posts()
    sizes, counts = _words(rows, lambda created, _: created and created.date().replace(day=1))
    shares = {}
    for month, c in counts.items():
        before = (month - dt.timedelta(days=1)).replace(day=1)
        if sizes[before]:
            shares[month] = [(w, n, n / sizes[month], counts[before][w] / sizes[before]) for w, n in c.items()]
    found = sorted(map(tuple, keywords.trending_words(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == _ranked(shares, 0)
    assert {r[0].month for r in found} == {2, 5}
