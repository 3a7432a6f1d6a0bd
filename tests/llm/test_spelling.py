"""Spelling variants against comparing all words."""

import random
from collections import Counter

from reachlens.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for _ in range(12):
        word = "".join(rng.choice("abéñ") for _ in range(rng.randint(4, 7)))
        words += [word] * 90
        for _ in range(60):
            at = rng.randrange(len(word))
            words += [rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at:]])] * rng.randint(1, 9)
    words += ["aabbb", "aaabbb", "aabbbb"] * 5 + ["", None, "a" * 3000, "a" * 3001] * 4
    frame = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    for min_length, min_count in ((5, 3), (1, 1)):
        found = spelling.spelling_variants(frame, min_length, min_count).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == _variants(words, min_length, min_count)


def test_letter_runs(spark):
    rows = [(1, "Ab ÉcÀ-d3É×x", "extra"), (2, None, ""), (3, "", ""), (None, "ñ", ""), (1, "Ab", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string")
    found = sorted(map(tuple, spelling.letter_runs(docs).collect()), key=str)
    assert found == sorted([(1, "ab"), (1, "ÉcÀ"), (1, "d"), (1, "É×x"), (None, "ñ"), (1, "ab")], key=str)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
