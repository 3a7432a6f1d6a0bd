"""Language identification by compression.

Each language has a dictionary, the words of a sample of its texts with the
most frequent last, where references to them are shortest. A document's words
are compressed with every dictionary, and the language whose dictionary leaves the
fewest bytes wins. Results below a margin over the next best can be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
DICTIONARY_BYTES = 32 * 1024
# Texts sampled per language.
SAMPLE_TEXTS = 500
# Share of bytes that the best language must save over the second best.
MARGIN = 0.002

_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _words(text: str) -> list[str]:
    """The text's distinct words in lower case, in order of first occurrence."""
    return list(dict.fromkeys(w for w in _NOT_LETTERS.split(text.lower()) if w))


def language_dictionaries(labelled: DataFrame, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of ``size`` bytes at most for each language in ``labelled`` (text, lang).

    It is made from the whole of at most :data:`SAMPLE_TEXTS` texts per language, chosen by hash
    and so the same however the table is partitioned. It has the words that the most texts have, the
    commonest last, where a compressor finds them soonest. Rows without text or language are not used.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    hashed = known.select("lang", F.xxhash64("text").alias("h"), "text")
    # One text per language and bin: the one with the smallest hash.
    sample = hashed.groupBy("lang", F.pmod("h", F.lit(SAMPLE_TEXTS)).alias("bin")).agg(
        F.min(F.struct("h", "text")).alias("first")
    )
    words = F.array_distinct(F.split(F.lower("first.text"), r"[^\p{L}\p{M}]+"))
    counts = sample.select("lang", F.explode(words).alias("word")).where("word != ''").groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    used = F.sum(F.octet_length("word") + 1).over(order.rowsBetween(Window.unboundedPreceding, 0))
    dictionaries: dict[str, list[str]] = {}
    for row in counts.withColumn("used", used).where(F.col("used") < size).orderBy("lang", "used").collect():
        dictionaries.setdefault(row.lang, []).append(row.word)
    return {lang: f" {' '.join(reversed(kept))} ".encode() for lang, kept in dictionaries.items()}


def _coders(dictionaries: dict[str, bytes]) -> list:
    options = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=14,
        chain_log=15,
        search_log=4,
        min_match=3,
        target_length=32,
        write_content_size=0,
        strategy=zstandard.STRATEGY_BTLAZY2,
    )
    coders = []
    for lang, sample in dictionaries.items():
        raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=options)
        coders.append((lang, zstandard.ZstdCompressor(compression_params=options, dict_data=raw)))
    return coders


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct ``(lang_pred, score, margin)`` of a text column.

    ``lang_pred`` is the language whose dictionary compresses the words of the
    whole text best (ties: the first by name), or ``und`` for a null text or one
    without a letter. ``margin`` is the share of bytes it saves over the second
    best, and ``score`` the same on a scale that nears 1 for a clear decision; both
    are 0 for ``und``, and 1 where only one language is known.
    """

    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = _coders(dictionaries)
        for texts in batches:
            rows = []
            for text in texts:
                if not coders or text is None or not _LETTER.search(text):
                    rows.append((UNDETERMINED, 0.0, 0.0))
                    continue
                data = f"{' '.join(_words(text))} ".encode()
                sizes = sorted((len(coder.compress(data)), lang) for lang, coder in coders)
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                score = 1.0 if len(sizes) == 1 else margin / (margin + 0.02)
                rows.append((sizes[0][1], score, margin))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "margin"])

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``margin`` learned from ``labelled``.

    Only the text decides. Columns of those names in ``docs`` are replaced.
    Without a labelled row every document is ``und``.
    """
    new = ("lang_pred", "score", "margin")
    found = predict_language(F.col("text"), language_dictionaries(labelled))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return docs.select(*rest, found.alias("found")).select(*docs.drop(*new).columns, "found.*")


def with_known_language(docs: DataFrame, labelled: DataFrame, margin: float = MARGIN) -> DataFrame:
    """The documents whose language is clear: not ``und`` and won by ``margin`` or more."""
    found = docs.select(
        F.struct("*").alias("doc"),
        predict_language(F.col("text"), language_dictionaries(labelled)).alias("found"),
    )
    clear = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.margin") >= margin)
    return found.where(clear).select("doc.*")
