"""Toxicity by a learned lexicon that also catches misspelled terms.

Words and word stems that occur far more often in toxic than in other labelled
documents form the lexicon. It is stored as a trie and intersected with the
Levenshtein automaton of distance 1, so a word is looked up in one pass
over its letters, right or misspelled. Each hit counts by how reliable its term
is and by the words around it: less inside quotation marks or after a word of
reporting, more where somebody is addressed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import stored

# Labelled documents to learn from at most, chosen by a hash of their id.
SAMPLE_LABELS = 40_000
# Twice the log-likelihood ratio that a term needs: hardly any word gets there by chance.
MIN_EVIDENCE = 24.0
MIN_PRECISION = 0.7
STEM_LETTERS = (4, 5)
# Shorter terms have too many neighbours to accept a wrong letter.
MISSPELLED_FROM = 5
MISSPELLED_WEIGHT = 0.45
# Log-likelihood ratio from which a neighbour of a term is shown to be a clean word.
CLEAN_EVIDENCE = 3.0
CONTEXT_CHARACTERS = 40
QUOTED_WEIGHT = 0.4
ADDRESSED_WEIGHT = 1.3

_WORD = re.compile(r"[^\W\d_]+")
_SPLIT = r"[^\p{L}]+"
_OPEN, _CLOSE = "\"“„«‘‹", "\"”“»’›"
_REPORTING = frozenset("said says called wrote word quote quoted dit mot sagte wort dijo palabra".split())
_ADDRESSING = frozenset("you your youre u tu te toi vous du dich dein tú eres usted".split())


@dataclass
class Lexicon:
    """Terms and stems (ending in ``*``) with their weight from 0 to 1, and look-alikes to ignore.

    ``doubtful`` are look-alikes that count only by the given share.
    """

    terms: dict[str, float]
    innocent: frozenset[str] = frozenset()
    doubtful: dict[str, float] = field(default_factory=dict)


class Matcher:
    """The lexicon's trie times the Levenshtein automaton, determinised as words ask for it.

    A state is a set of (trie node, errors so far). Transitions are kept, so
    most words end after a few dictionary look-ups.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self.innocent = lexicon.innocent
        self.doubtful = lexicon.doubtful
        self.children: list[dict[str, int]] = [{}]
        self.word: list[float] = [0.0]
        self.stem: list[float] = [0.0]
        self.fuzzy: list[str] = [""]
        for term, weight in lexicon.terms.items():
            node = 0
            whole = not term.endswith("*")
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.word.append(0.0)
                    self.stem.append(0.0)
                    self.fuzzy.append("")
                node = self.children[node][letter]
            if whole:
                self.word[node] = weight
                if len(term) >= MISSPELLED_FROM:
                    self.fuzzy[node] = term
            else:
                self.stem[node] = weight
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.next: list[dict[str, int]] = []
        self.found: list[tuple[float, float, float]] = []
        self._state(())
        self._state(self._closed({0: 0}))

    def _closed(self, nodes: dict[int, int]) -> tuple:
        """With the nodes reached by leaving out a letter of a term."""
        for node, errors in list(nodes.items()):
            if errors == 0:
                for child in self.children[node].values():
                    nodes[child] = min(nodes.get(child, 1), 1)
        return tuple(sorted(nodes.items()))

    def _state(self, members: tuple) -> int:
        if members not in self.states:
            self.states[members] = len(self.members)
            self.members.append(members)
            self.next.append({})
            right = [node for node, errors in members if errors == 0]
            wrong = [node for node, errors in members if errors == 1 and self.fuzzy[node]]
            self.found.append(
                (
                    max((self.stem[n] for n in right), default=0.0),
                    max((self.word[n] for n in right), default=0.0),
                    max((self.word[n] for n in wrong), default=0.0),
                )
            )
        return self.states[members]

    def neighbours(self, word: str) -> list[str]:
        """The terms that ``word`` may misspell."""
        state = 1
        for letter in word:
            after = self.next[state].get(letter)
            state = self._step(state, letter) if after is None else after
        return [self.fuzzy[n] for n, errors in self.members[state] if errors and self.fuzzy[n]]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, errors in self.members[state]:
            if letter in self.children[node]:
                child = self.children[node][letter]
                after[child] = min(after.get(child, errors), errors)
            if errors == 0:
                for near in (node, *self.children[node].values()):
                    after[near] = min(after.get(near, 1), 1)
        found = self.next[state][letter] = self._state(self._closed(after))
        return found

    def match(self, word: str) -> tuple[float, bool]:
        """(weight, misspelled) of a lower-case word; weight 0 if no term is within reach."""
        state, stem = 1, 0.0
        for letter in word:
            after = self.next[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == 0:
                return stem, False
            stem = max(stem, self.found[state][0])
        _, exact, near = self.found[state]
        if exact or stem:
            return max(exact, stem), False
        if near and word not in self.innocent:
            return near * MISSPELLED_WEIGHT * self.doubtful.get(word, 1.0), True
        return 0.0, False


def _context_weight(text: str, start: int, end: int) -> float:
    """How much a hit at ``text[start:end]`` counts, from the words and marks around it."""
    before = text[max(0, start - CONTEXT_CHARACTERS) : start].split("\n")[-1]
    after = text[end : end + CONTEXT_CHARACTERS].split("\n")[0]
    words = _WORD.findall(before.lower())[-4:]
    opened = sum(before.count(c) for c in _OPEN) % 2 == 1
    if (opened and any(c in after for c in _CLOSE)) or not _REPORTING.isdisjoint(words):
        return QUOTED_WEIGHT
    near = words + _WORD.findall(after.lower())[:4]
    return ADDRESSED_WEIGHT if not _ADDRESSING.isdisjoint(near) else 1.0


def toxicity_score(text: str | None, matcher: Matcher) -> float:
    """Probability that a text is abusive: its hits combined as independent pieces of evidence."""
    clean = 1.0
    for word in _WORD.finditer(text or ""):
        weight, _ = matcher.match(word[0].lower())
        if weight:
            weight *= _context_weight(text, word.start(), word.end())
            clean *= 1.0 - min(weight, 0.99)
    return 1.0 - clean


def _stems(words: str, letters: int) -> Column:
    """The distinct beginnings of the longer words, each followed by ``*``."""
    longer = F.filter(words, lambda w: F.length(w) > letters)
    return F.array_distinct(F.transform(longer, lambda w: F.concat(w.substr(1, letters), F.lit("*"))))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_LABELS) -> Lexicon:
    """The lexicon of ``docs`` (doc_id, text) labelled 0 or 1 by ``labels`` (doc_id, toxic).

    A term must have more than chance evidence for toxicity, and most documents with
    it must be toxic. Words next to a term are kept as innocent if their own documents show
    that they are as clean as others, rather than as toxic as a term. With less evidence
    they count less.
    ``sample`` bounds the labels used; without any, the lexicon is empty.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    words = F.array_distinct(F.filter(F.split(F.lower("text"), _SPLIT), lambda w: w != ""))
    features = F.col("words")
    for n in STEM_LETTERS:
        features = F.concat(features, _stems("words", n))
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = labelled.select("toxic", words.alias("words")).select("toxic", F.explode(features).alias("term"))
    counts = rows.groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    counts = stored(counts)
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    if not n_bad:
        return Lexicon({})
    share = n_bad / (n_bad + n_good)
    bad, good = F.col("bad"), F.col("good")
    total = bad + good
    rest = F.when(good > 0, good * F.log(good / (total * (1 - share + 1e-9)))).otherwise(0.0)
    evidence = 2 * (bad * F.log(bad / (total * share)) + rest)
    likely = counts.where((bad > MIN_PRECISION * total) & (bad > share * total) & (evidence >= MIN_EVIDENCE))
    found = {r.term: r for r in likely.collect()}
    words = [r for term, r in found.items() if not term.endswith("*")]
    for stem in [term for term in found if term.endswith("*")]:
        # A stem that owes its evidence to one word says nothing about others.
        if any(w.term.startswith(stem[:-1]) and 3 * w.bad > 2 * found[stem].bad for w in words):
            del found[stem]
    lexicon = Lexicon({term: (r.bad + 0.5) / (r.bad + r.good + 1) for term, r in found.items()})

    def lookalikes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            yield batch[[w not in lexicon.terms and bool(matcher.neighbours(w)) for w in batch["term"]]]

    usual = min(share, 0.5)
    shown = bad * math.log(usual / MIN_PRECISION) + good * math.log((1 - usual) / (1 - MIN_PRECISION))
    clean = counts.select("term", shown.alias("shown")).where((F.col("shown") > 0) & ~F.col("term").endswith("*"))
    near = {r.term: r.shown for r in clean.mapInPandas(lookalikes, "term string, shown double").collect()}
    innocent = frozenset(word for word, clear in near.items() if clear >= CLEAN_EVIDENCE)
    doubtful = {word: math.exp(-clear) for word, clear in near.items() if word not in innocent}
    return Lexicon(lexicon.terms, innocent, doubtful)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the whole ``text``; 0 for null and empty texts.

    Other columns pass through; one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(shared.value)
        for texts in batches:
            yield pd.Series([toxicity_score(t, matcher) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
