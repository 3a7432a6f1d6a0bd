"""Personal data replaced by made-up values of the same type and format.

Detected values are e-mail addresses, phone numbers, long account and card
numbers, IP addresses, secret keys and names after a title. A keyed hash
picks each replacement, so a value gets the same one wherever it
occurs. It keeps the original's format: digits stay digits, letters keep
their case and script, separators and a phone's country code stay, and a Latin, Cyrillic
or Greek name keeps the gender of its title. Names in other scripts become as many
random letters of their own script.

Given names and surnames are replaced one by one, so "Mr John Smith" and "Mr Smith"
stay one person. Once a text has a name after a title, its other mentions there
are replaced as well, such as a plain "Smith", "John Smith" or "Smith's". Any word spelled
like the name with a capital counts as a mention.

Two values must not become one, and a replacement must not be another person's real
value. Spark gathers the corpus's distinct values, compares them with all
replacements, and gives those that collide the next candidate, from a larger range
each time. Only a given name may be one that others have.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.storage import lookup_side, stored

_PATTERNS = {
    "email": r"[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9A-Za-z_\-]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}"
    r"|(?:sk|pk|ghp|xox[abp]|AKIA)[-_]?[0-9A-Za-z_\-]{16,})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "number": r"(?<![\w.])\d{3}-\d{2}-\d{4}(?![\w-])|(?<![\w.])\d{4}(?:[ -]\d{4}){3}(?!\d)|(?<![\w.])\d{13,19}(?!\w)",
}
_NUMERIC = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_DIGIT_OR_AT = re.compile(r"[0-9@]")
# After so many taken replacements a value's next ones are a character longer, and so on.
LONGER_FROM = 4

# Titles by the gender they tell, and given names that replace those after them.
_FEMALE, _MALE = "female", "male"
TITLES = {
    "Mrs": _FEMALE, "Ms": _FEMALE, "Miss": _FEMALE, "Frau": _FEMALE, "Mme": _FEMALE, "Madame": _FEMALE,
    "Señora": _FEMALE, "Sra": _FEMALE, "Госпожа": _FEMALE, "Κυρία": _FEMALE,
    "Mr": _MALE, "Herr": _MALE, "Monsieur": _MALE, "Señor": _MALE, "Sr": _MALE, "Господин": _MALE, "Κύριος": _MALE,
}
GIVEN_NAMES = {
    ("latin", _FEMALE): "Ada Alma Clara Edith Elena Emma Eva Flora Greta Hanna Ida Irene Julia Laura Lena Lucia Maria Nina Nora Olga Paula Rosa Sara Vera".split(),
    ("latin", _MALE): "Adam Albert Anton Bruno Carl David Emil Erik Felix Georg Hugo Ivan Jakob Jonas Julian Leo Martin Max Oskar Otto Paul Simon Tomas Viktor".split(),
    ("cyrillic", _FEMALE): "Алла Анна Вера Галина Дарья Елена Ирина Лидия Мария Нина Ольга Софья".split(),
    ("cyrillic", _MALE): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман".split(),
    ("greek", _FEMALE): "Άννα Βασιλική Ελένη Ειρήνη Ζωή Κατερίνα Μαρία Νίκη Σοφία Χριστίνα".split(),
    ("greek", _MALE): "Αλέξης Γιάννης Δημήτρης Κώστας Μάριος Νίκος Πέτρος Σπύρος Στέλιος Φώτης".split(),
}
_SYLLABLES = {
    "latin": "bar bel dor fen gar hol kel lan mar nor pel ran sel tor vel win".split(),
    "cyrillic": "бар бел дор фен гар хол кел лан мар нор пел ран сел тор вел вин".split(),
    "greek": "βαρ βελ γαρ δορ ζαν καλ κελ λαν μαρ νορ πελ ραν σελ τορ φεν χολ".split(),
}
# The letters of alphabets in plain order; other scripts follow Unicode's.
_ALPHABETS = [("a", "z"), ("а", "я"), ("α", "ω")]
def _script(letter: str) -> str:
    """The first word of a letter's Unicode name, such as "greek"."""
    return unicodedata.name(letter, "latin").split()[0].lower()


# Words between a title or given name and the surname, which stay.
_DEGREE = r"(?:(?:Dr|Prof|Dipl|Ing|Mag)\b\.? )"
_PARTICLE = r"(?:(?:(?:von|van|zu)(?: de[rmn]?)?|vom|zur|de(?: l[ao]s?)?|del|della|di|da|dos|du|bin|ten|ter) |[dl]['’])"
# Georgian words start with the letters that Unicode calls lower-case, in names too.
_LOWER = "".join(c for c in map(chr, range(0x10000)) if c.islower() and _script(c) != "georgian")
# Accents and vowel signs, which follow the letter that they belong to.
_MARKS = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Mn", "Mc"))
_LETTER = rf"(?:[^\W\d_]|[{_MARKS}])"
_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
# A capital (or a letter of a script without case) and more letters, but no title and no "Jr".
_NAME_WORD = rf"(?!(?:{_TITLE}|Jr|II|III|IV)\b)(?![{_LOWER}])[^\W\d_]{_LETTER}*(?:['’](?!s\b){_LETTER}+)*"
# One space or hyphen, or the full stop of an initial.
_JOINT = r"(?:(?<=\b\w)\. ?|[ \u00a0-])"
_TITLED = re.compile(
    rf"\b(?P<title>{_TITLE})\b\.?[ \u00a0]{_DEGREE}*(?P<name>{_PARTICLE}*{_NAME_WORD}(?:{_JOINT}{_PARTICLE}*{_NAME_WORD})*)"
)
_WORD = re.compile(rf"(?<!\w){_NAME_WORD}")
_JOINED = re.compile(rf"{_JOINT}{_PARTICLE}*")
# What a mention may add to a name: a genitive or plural s, Russian cases.
_ENDINGS = ("s", "ым", "ом", "ой", "а", "у", "е", "ы")
_ENDING_FROM = 4


class Entity(NamedTuple):
    """Personal data at ``text[start:end]``; ``parts`` are what is replaced, each with its kind and value."""

    start: int
    end: int
    type: str
    parts: list[tuple[int, int, str, str]]


def _known(word: str, names: dict[str, tuple[str, str]]) -> str | None:
    """The name in ``names`` that a word mentions, with or without an ending."""
    if word in names:
        return word
    for ending in _ENDINGS:
        stem = word.removesuffix(ending)
        if stem != word and len(stem) >= _ENDING_FROM and stem in names:
            return stem
    return None


def _find_names(text: str) -> list[Entity]:
    """Names after a title, and the other mentions of their words."""
    found: list[Entity] = []
    # The type and the kind of each name's word; a surname comes before a given name.
    names: dict[str, tuple[str, str]] = {}
    for titled in _TITLED.finditer(text):
        gender = TITLES[titled["title"]]
        words = list(_WORD.finditer(text, *titled.span("name")))
        parts = []
        for i, word in enumerate(words):
            value = word[0].lower()
            kind = "surname" if i == len(words) - 1 else f"given {gender}"
            kind = "initial" if len(value) == 1 and value.upper() != value else kind
            parts.append((*word.span(), kind, value))
            if kind != "initial" and (value not in names or (kind == "surname" != names[value][1])):
                names[value] = (f"name {gender}", kind)
        found.append(Entity(*titled.span("name"), f"name {gender}", parts))
    if not found:
        return found
    titles = iter([*found, None])
    title = next(titles)
    mentions: list[Entity] = []
    for word in _WORD.finditer(text):
        while title and title.end <= word.start():
            title = next(titles)
        name = _known(word[0].lower(), names)
        if name is None or (title and title.start <= word.start()):
            continue
        type_, kind = names[name]
        part = (word.start(), word.start() + len(name), kind, name)
        if mentions and _JOINED.fullmatch(text, mentions[-1].end, part[0]):
            before = mentions.pop()
            mentions.append(Entity(before.start, part[1], before.type, [*before.parts, part]))
        else:
            mentions.append(Entity(part[0], part[1], type_, [part]))
    return found + mentions


def find_entities(text: str) -> list[Entity]:
    """The personal data in a text, in order and without overlap.

    The type of a name includes its gender.
    """
    found = []
    if _DIGIT_OR_AT.search(text):
        found = [
            Entity(*m.span(), m.lastgroup, [(*m.span(), m.lastgroup, m[0])]) for m in _NUMERIC.finditer(text)
        ]
    names = _find_names(text)
    if not names:
        return found
    taken, last = [], 0
    for entity in sorted(found + names):
        if entity.start >= last:
            taken.append(entity)
            last = entity.end
    return taken


class _Stream:
    """Endless pseudo-random numbers from a key and a value."""

    def __init__(self, key: bytes, *parts: object) -> None:
        self.key, self.seed, self.block, self.left = key, "\x00".join(map(str, parts)), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            message = f"{self.block}\x00{self.seed}".encode()
            self.left, self.block = hmac.digest(self.key, message, hashlib.sha256), self.block + 1
        value, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return value % n


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The ``attempt``-th replacement for a value: the same type and format, never the value itself.

    Later attempts draw from larger ranges, so free replacements never run out. Words
    of names are lower-case.
    """
    draw = attempt
    while True:
        made = _surrogate(_Stream(key, kind, value, draw), kind, value, attempt)
        if made != value:
            return made
        draw += 1_000_003


@lru_cache(maxsize=4096)
def _letters_like(letter: str) -> str:
    """The alphabet of a lower-case letter; in other scripts, the letters among its 128 neighbours."""
    for first, last in _ALPHABETS:
        if first <= letter <= last:
            return "".join(map(chr, range(ord(first), ord(last) + 1)))
    start = ord(letter) & ~127
    near = [c for c in map(chr, range(start, start + 128)) if c.isalpha() and c == c.lower() and len(c.upper()) == 1]
    alike = "".join(c for c in near if _script(c) == _script(letter))
    return alike if letter in alike and len(alike) > 1 else _letters_like("a")


def _initial(key: bytes, letter: str) -> str:
    """Another letter; different letters of an alphabet get different ones."""
    letters = _letters_like(letter)
    shift = 1 + _Stream(key, "initial", letters[0]).below(len(letters) - 1)
    return letters[(letters.find(letter) + shift) % len(letters)]


def _surrogate(random: _Stream, kind: str, value: str, attempt: int) -> str:
    if kind == "initial":
        return _initial(random.key, value)
    if kind == "surname" or kind.startswith("given"):
        script = _script(value[0])
        if script not in _SYLLABLES:
            longer = value + value[0] * (2 * attempt)
            alphabets = [_letters_like(c) if c.isalpha() else c for c in longer]
            return "".join(letters[random.below(len(letters))] for letters in alphabets)
        syllables = _SYLLABLES[script]
        start, more = "", 4 + 2 * attempt
        if kind != "surname":
            given = GIVEN_NAMES[script, kind.split()[1]]
            start, more = given[random.below(len(given))].lower(), 2 * attempt
        return start + "".join(syllables[random.below(len(syllables))] for _ in range(more))
    if kind == "ip":
        return ".".join(str(1 + random.below(254)) for _ in range(4))
    keep = re.match(r"\+\d{1,3}(?=\D)", value).end() if re.match(r"\+\d{1,3}\D", value) else 0
    domain = value.index("@") if kind == "email" else len(value)
    hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)
    made = []
    # Short values have few replacements of their length.
    if attempt >= LONGER_FROM:
        longer = attempt // LONGER_FROM
        value = "a" * longer + value if kind == "email" else value + "0" * longer
        domain += longer
    for i, c in enumerate(value):
        if i < keep or (kind == "email" and i > domain and "." not in value[i:]):
            made.append(c)
        elif hexadecimal:
            digit = "0123456789abcdef"[random.below(16)]
            made.append(digit.upper() if value.isupper() else digit)
        elif "0" <= c <= "9":
            made.append(str(random.below(10)))
        elif c.isalpha():
            letters = _letters_like(c.lower()[0])
            letter = letters[random.below(len(letters))]
            made.append(letter.upper() if c.isupper() else letter)
        else:
            made.append(c)
    return "".join(made)


def entity_table(docs: DataFrame) -> DataFrame:
    """``(text_key, type, value)``: the personal data in each ``text``, named by its xxhash64."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {
                (text_key, kind, value)
                for text_key, text in zip(batch["text_key"], batch["text"])
                for entity in find_entities(text)
                for _, _, kind, value in entity.parts
            }
            yield pd.DataFrame(sorted(seen), columns=["text_key", "type", "value"])

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInPandas(find, "text_key long, type string, value string")


def colliding_values(entities: DataFrame, key: bytes) -> DataFrame:
    """``(type, value, attempt)``: values whose first replacement collides, with the attempt to use.

    A replacement collides with a real value of the corpus, or with the
    replacement of a value that comes first by attempt, type and text. ``entities`` are
    the distinct ``(type, value)``.
    """

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["type"], batch["value"], batch["attempt"])
            yield batch.assign(made=[surrogate(key, *row) for row in rows])

    def replaced(values: DataFrame) -> DataFrame:
        return values.mapInPandas(replace, "type string, value string, attempt int, made string")

    # An initial's replacement is unique by itself.
    entities = entities.where("type != 'initial'")
    real = entities.where("type not like 'given%'").select(F.col("value").alias("made"), F.lit(True).alias("real"))
    real = real.distinct()
    made = stored(replaced(entities.withColumn("attempt", F.lit(0))))
    rank = F.struct("attempt", "type", "value")
    while True:
        first = made.groupBy("made").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
        taken = stored(first.join(real, "made", "left").where("n > 1 or real"))
        if taken.isEmpty():
            return made.where("attempt > 0").select("type", "value", "attempt")
        both = made.join(lookup_side(taken), "made", "left")
        again = F.col("n").isNotNull() & (
            (F.col("real").isNotNull() & ~F.col("type").startswith("given")) | (rank != F.col("first"))
        )
        both = stored(both.select("type", "value", "attempt", "made", again.alias("again")))
        if both.where("again").isEmpty():
            return made.where("attempt > 0").select("type", "value", "attempt")
        next_ = both.where("again").select("type", "value", (F.col("attempt") + 1).alias("attempt"))
        made = stored(both.where("not again").drop("again").union(replaced(next_)))


def _in_case_of(word: str, made: str) -> str:
    return made.upper() if word.isupper() else made.capitalize()


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``entities``: their type, start and length.

    Positions are characters of the new text. Texts without personal data, empty and
    null texts stay as they are, with no entities. The same value gets the same
    surrogate in every document and every run with the same ``key`` and corpus, and
    different values get different ones. Other columns pass through; one named
    ``entities`` is replaced.
    """
    found = stored(entity_table(docs))
    again = stored(colliding_values(found.select("type", "value").distinct(), key))
    # The attempts go to the texts that need them.
    attempt = F.array("type", "value", F.col("attempt").cast("string"))
    attempts = found.join(lookup_side(again), ["type", "value"]).groupBy("text_key")
    attempts = stored(attempts.agg(F.collect_set(attempt).alias("attempts")))

    @F.pandas_udf("text string, entities array<struct<type: string, start: int, length: int>>")
    def replace(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, retries in batches:
            rows = []
            for text, retry in zip(texts, retries):
                again = {} if retry is None else {(kind, value): int(n) for kind, value, n in retry}
                parts, entities, last, length = [], [], 0, 0
                for entity in find_entities(text) if text else ():
                    length += entity.start - last
                    parts.append(text[last : entity.start])
                    last, new = entity.start, []
                    for start, end, kind, value in entity.parts:
                        made = surrogate(key, kind, value, again.get((kind, value), 0))
                        if entity.type.startswith("name"):
                            made = _in_case_of(text[start:end], made)
                        new += (text[last:start], made)
                        last = end
                    new = "".join([*new, text[last : entity.end]])
                    parts.append(new)
                    entities.append({"type": entity.type, "start": length, "length": len(new)})
                    length, last = length + len(new), entity.end
                rows.append(("".join([*parts, text[last:]]) if parts else text, entities))
            yield pd.DataFrame(rows, columns=["text", "entities"])

    columns = [c for c in docs.columns if c not in ("text", "entities")]
    keyed = docs.select(F.struct(*[f"`{c}`" for c in columns], "text").alias("doc"), F.xxhash64("text").alias("text_key"))
    new = keyed.join(lookup_side(attempts), "text_key", "left")
    return new.select("doc", replace("doc.text", "attempts").alias("new")).select(
        *[F.col(f"doc.`{c}`").alias(c) for c in columns], "new.text", "new.entities"
    )
