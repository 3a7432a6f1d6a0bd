"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over a model's pieces reads a text once. At each
position its output links list the pieces that end there, and each of them
relaxes the best segmentation known up to that position, so one pass finds
the best one. For unigram models the best is the highest sum of piece scores. For
BPE models a segmentation is what the merges would leave, which holds exactly
if no merge crosses any of its borders; so there a piece may follow another only
if merging the two alone keeps them apart, and one segmentation is left.

Pieces hold a space only at their start, and most models keep letters and other characters apart. So a
text is cut into words and the marks between them, and the result of frequent ones is kept.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
# Bytes of the words whose pieces, and of the pairs whose verdict, a task keeps; beyond that it starts over.
KEPT_WORD_BYTES = 96 << 20
KEPT_PAIR_BYTES = 64 << 20
# What a dictionary needs for an entry besides its text and its ids.
ENTRY_BYTES = 200

_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class PieceModel:
    """A SentencePiece model file's pieces, ready to encode and decode.

    Supported are unigram and BPE models with identity normalisation, where
    spaces are kept; others raise ``ValueError``.
    """

    def __init__(self, serialized: bytes) -> None:
        model = model_pb2.ModelProto()
        model.ParseFromString(serialized)
        rules = model.normalizer_spec
        self.bpe = model.trainer_spec.model_type == _BPE
        if not self.bpe and model.trainer_spec.model_type != _UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models with identity normalisation are supported")
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with white space at the end of pieces are not supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.unknown = model.trainer_spec.unk_id
        self.bytes = {}
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(model.pieces):
            text = piece.piece
            self.scores.append(piece.score)
            if piece.type == _BYTE:
                self.bytes[int(text[3:5], 16)] = i
            elif piece.type in (_NORMAL, _USER_DEFINED):
                if re.search(f"[^{SPACE}]{SPACE}", text):
                    raise ValueError("pieces that span words are not supported")
                self.ids[text] = i
                self.automaton.add_word(text, (i, len(text), piece.score))
        self.automaton.make_automaton()
        self.characters = {text for text in self.ids if len(text) == 1}
        if not self.characters.issuperset("".join(self.ids)):
            raise ValueError("every character of a piece must be a piece as well")
        self.texts = {i: text for text, i in self.ids.items()}
        self.units = re.compile(self._units())
        self._halves: dict[int, tuple[int, ...]] = {}
        self._apart = _Apart(self)

    def _units(self) -> str:
        """A pattern of what a text can be cut into: no piece reaches over a border between two matches.

        Marks are the ASCII characters that aren't letters, and all that share a piece with one.
        """
        marks: set[str] = set()
        # A run of unknown characters is one piece, whatever they are, unless they become bytes.
        if self.bytes:
            marks = {c for c in map(chr, range(128)) if not c.isalpha() and c != " "}
            pieces = [set(text) - {SPACE} for text in self.ids if len(text) > 1]
            while joined := [p for p in pieces if not marks.isdisjoint(p) and not marks.issuperset(p)]:
                marks.update(*joined)
        space = f" {SPACE}"
        listed = re.escape("".join(sorted(marks)))
        words = f"[{space}]*[^{space}{listed}]+|[{space}]+"
        return f"[{space}]*[{listed}]+|{words}" if marks else words

    def merged(self, text: str, left: int = 1) -> list[str]:
        """The pieces that merging leaves, best pair first and leftmost among equals; it stops at ``left`` pieces."""
        parts = list(text)
        while len(parts) > left:
            pairs = [
                (-self.scores[i], k)
                for k in range(len(parts) - 1)
                if (i := self.ids.get(parts[k] + parts[k + 1])) is not None
            ]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def halves(self, piece: int) -> tuple[int, ...]:
        """The two pieces that the last merge of a piece joins; none for a character.

        A piece that was added by hand may have merges of another order; it has itself alone.
        """
        found = self._halves.get(piece)
        if found is None:
            text = self.texts[piece]
            found = tuple(self.ids[part] for part in self.merged(text, 2)) if len(text) > 1 else ()
            earlier = (len(self.texts[i]) == 1 or self.scores[i] > self.scores[piece] for i in found)
            if len(found) > 2 or not all(earlier):
                found = (piece,)
            self._halves[piece] = found
        return found

    def apart(self, a: int, b: int) -> bool:
        """Whether merging the texts of two pieces leaves just these two.

        Their merges are undone, last one first. At no time may a merge across the border have been the best.
        """
        scores, before, limit, ties = self.scores, (a, b), -np.inf, False
        while True:
            joined = self.ids.get(self.texts[a] + self.texts[b])
            if joined is not None and (scores[joined] > limit or (ties and scores[joined] == limit)):
                return False
            x, y = self.halves(a), self.halves(b)
            if not x and not y:
                return True
            # Among equals the leftmost goes first, so that of the right piece is the last.
            ties = not x or (bool(y) and scores[b] <= scores[a])
            undone, parts = (b, y) if ties else (a, x)
            limit = scores[undone]
            if len(parts) == 1:
                texts = [self.texts[i] for i in before]
                return self.merged("".join(texts)) == texts
            if ties:
                b = parts[0]
            else:
                a = parts[1]

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, whose characters must all be known."""
        whole = self.ids.get(text) if self.bpe else None
        if whole is not None:
            return [whole]
        n = len(text)
        last = [-1] * (n + 1)
        start_of = [0] * (n + 1)
        if self.bpe:
            apart = self._apart
            for end, (piece, length, _) in self.automaton.iter(text):
                end += 1
                if last[end] < 0:
                    start = end - length
                    if start == 0 or apart[last[start], piece]:
                        last[end] = piece
                        start_of[end] = start
        else:
            best = [0.0] + [-np.inf] * n
            for end, (piece, length, score) in self.automaton.iter(text):
                end += 1
                total = best[end - length] + score
                if total > best[end]:
                    best[end], last[end], start_of[end] = total, piece, end - length
        ids = []
        while n:
            ids.append(last[n])
            n = start_of[n]
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, which has :data:`SPACE` for its spaces.

        No piece reaches over an unknown character. It becomes its UTF-8 bytes where
        the model has pieces for them; else a run of them is one unknown piece.
        """
        if self.characters.issuperset(text):
            return self.segment(text)
        ids: list[int] = []
        for known, run in groupby(text, self.characters.__contains__):
            run = "".join(run)
            if known:
                ids += self.segment(run)
            elif self.bytes:
                ids += [self.bytes[b] for b in run.encode()]
            else:
                ids.append(self.unknown)
        return ids


class _Apart(dict):
    """Whether merging the texts of a pair of pieces leaves just these two."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) * ENTRY_BYTES >= KEPT_PAIR_BYTES:
            self.clear()
        self[pair] = result = self.model.apart(*pair)
        return result


class _Words(dict):
    """Word -> its ids as bytes, encoded when first asked for."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.bytes = 0

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.model.encode(word.replace(" ", SPACE))).tobytes()
        size = ENTRY_BYTES + 2 * len(word) + len(ids)
        if self.bytes + size > KEPT_WORD_BYTES:
            self.clear()
            self.bytes = 0
        if size <= KEPT_WORD_BYTES:
            self[word] = ids
            self.bytes += size
        return ids

    def forget(self) -> None:
        """Frees the kept words and pairs; the model stays."""
        self.clear()
        self.bytes = 0
        self.model._apart.clear()


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[str, _Words]:
    """The text that goes before each document, and the words' ids. The model is kept for a worker's next tasks."""
    pieces = PieceModel(model)
    return pieces.prefix, _Words(pieces)


def _ids_of(texts: pa.Array, prefix: str, words: _Words) -> pa.Array:
    """The token ids of each text, one text at a time."""
    parts, lengths = [], []
    cut = words.model.units.findall
    for text in texts:
        text = text.as_py()
        ids = b"".join([words[w] for w in cut(prefix + text)]) if text else b""
        parts.append(ids)
        lengths.append(None if text is None else len(ids) // 4)
    ends = np.cumsum([n or 0 for n in lengths]).tolist()
    # A null offset makes its list null; the last one closes the last list.
    starts = [None if n is None else end - n for n, end in zip(lengths, ends)]
    offsets = pa.array([*starts, ends[-1] if ends else 0], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the piece ids of the whole ``text``.

    The ids equal those of the SentencePiece library for the same model file.
    An empty text has no ids, a null text a null array. A text of any length is encoded word by word. Other
    columns pass through; one named ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefix, words = _encoder(shared.value)
        try:
            for texts in batches:
                yield _ids_of(texts, prefix, words)
        finally:
            # Workers live on, and other jobs' tasks on the same executor need the memory.
            words.forget()

    return docs.withColumn("token_ids", encode("text"))


def piece_bytes(model: bytes) -> tuple[list[bytes], int]:
    """What each piece id stands for, and how many bytes to leave out at a text's start."""
    proto = model_pb2.ModelProto()
    proto.ParseFromString(model)
    surface = []
    for i, piece in enumerate(proto.pieces):
        if piece.type == _BYTE:
            surface.append(bytes([int(piece.piece[3:5], 16)]))
        elif piece.type in (_NORMAL, _USER_DEFINED):
            surface.append(piece.piece.replace(SPACE, " ").encode())
        else:
            surface.append(" ⁇ ".encode() if i == proto.trainer_spec.unk_id else b"")
    return surface, int(proto.normalizer_spec.add_dummy_prefix)


def _texts_of(lists: pa.ListArray, surface: pa.Array, skip: int) -> pa.Array:
    """The text of each list of piece ids, without its first ``skip`` bytes."""
    offsets = lists.offsets.to_numpy()
    pieces = surface.take(lists.values.slice(offsets[0], offsets[-1] - offsets[0]))
    # The pieces lie one after the other, so a text is a part of their bytes.
    ends = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, 8 * pieces.offset)
    data = memoryview(pieces.buffers()[2] or b"")
    borders = ends[offsets - offsets[0]].tolist()
    texts = [
        str(data[min(start + skip, end) : end], "utf-8", "replace") if valid else None
        for start, end, valid in zip(borders, borders[1:], lists.is_valid().to_pylist())
    ]
    return pa.array(texts, pa.string())


def decode_tokens(token_ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; null for a null array."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surface, skip = piece_bytes(model)
        known = pa.array(surface, pa.large_binary())
        for lists in batches:
            yield _texts_of(lists, known, skip)

    return decode(token_ids)
