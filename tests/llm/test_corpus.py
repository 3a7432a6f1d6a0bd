"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import os
import random
import re
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from reachlens.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    ngram_join,
    pieces,
    pii,
    quality,
    queries,
    sharding,
    toxicity,
)
from tests.helpers import data_dir

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = r"[^\x20\x09-\x0D]+"


def _texts() -> list:
    """Made-up texts: near copies, a passage that many share, repeats, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioubcdfgl") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    base = [rng.choice(words) for _ in range(80)]
    shared = " ".join(rng.choice(words) for _ in range(12))
    texts = []
    for i in range(24):
        copy = list(base)
        for at in rng.sample(range(80), i % 5):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(40)) + f"\n{shared}" for _ in range(20)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "é " * 30, "x" * 5000, "ab " * 4000, "#*$ || <>"]
    return texts + odd + [texts[0], texts[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(_texts())]
    # Columns whose names the operators use as well.
    return spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, node string, size int").cache()


def _shingles(text, n=5):
    w = re.findall(SPACE, (text or "").translate(ASCII_LOWER))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def _groups(ids, sets, similar):
    root = list(range(len(sets)))
    for i, s in enumerate(sets):
        for j in range(i):
            if s and sets[j] and similar(len(s & sets[j]), len(s | sets[j])) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = {}
    for r, i in zip(root, ids):
        first[r] = min(first.get(r, i), i)
    return [first[r] for r in root]


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    sets = [_shingles(r.text) for r in rows]
    groups = _groups([r.doc_id for r in rows], sets, lambda both, any_: 100 * both >= 75 * any_)
    want = Counter((r.doc_id, len(s), g) for r, s, g in zip(rows, sets, groups))
    assert Counter(map(tuple, ngram_join.near_duplicates(docs).collect())) == want


def test_repeated_lines_equal_all_pairs(docs):
    rows = sorted(docs.dropDuplicates(["doc_id"]).collect())
    lines = [
        (r.doc_id, n, line.translate(ASCII_LOWER))
        for r in rows
        for n, line in enumerate((r.text or "").split("\n"))
        if re.search(SPACE, line)
    ]
    sets = [{t[i : i + 8] for i in range(max(1, len(t) - 7))} for _, _, t in lines]
    groups = _groups(range(len(lines)), sets, lambda both, any_: 100 * both >= 80 * any_)
    want = {r.doc_id: [] for r in rows}
    for i, (doc, n, _) in enumerate(lines):
        if groups[i] != i:
            want[doc].append(n)
    got = line_dedup.dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "node", "size", "removed_lines"]
    text = {r.doc_id: r.text for r in rows}
    for r in got.collect():
        assert r.removed_lines == want[r.doc_id]
        kept = [t for n, t in enumerate((text[r.doc_id] or "").split("\n")) if n not in r.removed_lines]
        assert r.text == (None if text[r.doc_id] is None else "\n".join(kept))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 60])
def test_benchmark_windows_equal_brute_force(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    texts = _texts()
    items = [(1, texts[0][:150]), (2, "TWO, words"), (3, None), (4, "..."), (5, texts[30].split("\n")[1]), (5, "one")]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows = {}
    for item, text in items:
        w = re.findall(pattern, (text or "").translate(ASCII_LOWER))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    want = Counter()
    for r in docs.collect():
        w = re.findall(pattern, (r.text or "").translate(ASCII_LOWER))
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want[r.doc_id, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.contamination(decontamination.find_benchmark(docs, benchmark)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == want


def test_proximity_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "a quick very brown fox"), (2, "fox a b c d e quick")], "doc_id bigint, text string")
    item = spark.createDataFrame([(1, "quick brown fox")], "item_id int, text string")
    near = {r.doc_id: [m.distance for m in r.matches] for r in decontamination.find_benchmark(docs, item, slop=1).collect()}
    assert near[1] and max(near[1]) == 1 and near[2] == []


def test_shards_are_even_gapless_and_keep_copies(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert len(rows) == docs.count() and set(size) <= set(range(4))
    largest = max(r.size for r in rows)
    assert all(abs(s - sum(size.values()) / 4) <= 1.1 * largest for s in size.values())
    for shard in size:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_pieces_equal_the_library_and_decode_back(docs):
    model = queries.tokenizer_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_texts(docs, model).withColumn("back", pieces.decode_tokens(F.col("token_ids"), model))
    for r in encoded.collect():
        assert r.token_ids == (None if r.text is None else library.encode(r.text))
        assert r.back == r.text


def test_rule_counts_equal_brute_force(docs):
    got = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in quality.judge_quality(docs, docs.where("doc_id < 20")).collect()
    )
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        w = re.findall(SPACE, text)
        n = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if n[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[r.doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    assert got == want


def test_misspelled_and_quoted_terms():
    lexicon = toxicity.Lexicon({"numbskull": 0.9, "grub*": 0.8}, frozenset({"numbskill"}))
    matcher = toxicity.Matcher(lexicon)
    for word in ("numbskull", "grubby", "grub"):
        assert matcher.match(word)[0] > 0 and not matcher.match(word)[1]
    for word in ("numskull", "numbskulll", "nunbskull"):
        assert matcher.match(word)[1]
    assert all(matcher.match(w)[0] == 0 for w in ("numbskill", "nmskull", "skull", "gru", ""))
    score = toxicity.toxicity_score
    assert score('They said "numbskull" again', matcher) < 0.5 < score("What a numbskull", matcher)
    assert score(None, matcher) == score("", matcher) == 0


def test_surrogates_keep_the_script_of_a_name(spark):
    # Made-up people.
    names = {
        "GREEK": "Παπαδόπουλος", "ARABIC": "الحسن", "HEBREW": "כהן", "DEVANAGARI": "शर्मा", "GEORGIAN": "ქავთარაძე",
        "KATAKANA": "コバヤシ", "CJK": "山田", "HANGUL": "김민수", "CYRILLIC": "Иванов", "LATIN": "Dvořák",
    }
    rows = [(7, script, f"Mr {name} called. Then {name} left.") for script, name in names.items()]
    docs = spark.createDataFrame(rows * 2, "type int, value string, text string")
    got = pii.replace_personal_data(docs, b"k").collect()
    assert Counter((r.type, r.value) for r in got) == {(7, script): 2 for script in names}
    assert len({r.text for r in got}) == len(names)
    for r in got:
        first, second = re.fullmatch(r"Mr (.+) called\. Then (.+) left\.", r.text).groups()
        assert first == second != names[r.value]
        assert {unicodedata.name(c).split()[0] for c in first if c.isalpha()} == {r.value}


def test_initials_of_an_alphabet_stay_different():
    for letters in ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω"):
        made = [pii.surrogate(b"k", "initial", letter) for letter in letters]
        assert len(set(made)) == len(letters)
        assert all(new != old for new, old in zip(made, letters))


def test_surrogates_keep_type_and_tell_values_apart(spark):
    # Made-up personal data.
    rows = [(1, "Mail ann.lee@mail.test.org or +1 (212) 555-0101."), (2, "ann.lee@mail.test.org, 10.0.0.7"), (3, None), (4, "Mrs Ann Lee met Mr Lee")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, b"k").collect()}
    found = {i: [(e.type, r.text[e.start : e.start + e.length]) for e in r.entities] for i, r in got.items()}
    assert [t for t, _ in found[1]] == ["email", "phone"] and [t for t, _ in found[2]] == ["email", "ip"]
    assert found[1][0] == found[2][0] and "ann.lee" not in got[1].text
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1][1][1])
    assert got[3].text is None and found[3] == []
    assert found[4][0][1].split()[0] in pii.GIVEN_NAMES["latin", "female"]


def test_mentions_of_a_name_stay_one_person(spark):
    # Made-up people.
    text = "Mr John Ronald Smith came. Later Mr Smith, then John Smith and SMITH's dog. Frau von Dvořák-Łęcka; Dvořák. Mr J. Poe"
    docs = spark.createDataFrame([(1, text), (2, "Mrs Smith, blacksmith")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, b"k").collect()}
    form = r"Mr (\w+) \w+ (\w+) came\. Later Mr (\w+), then (\w+) (\w+) and (\w+)'s dog\. Frau von (\w+)-\w+; (\w+)\. Mr \w\. \w+"
    john, smith, *others, name, again = re.fullmatch(form, got[1].text).groups()
    assert others == [smith, john, smith, smith.upper()] and name == again
    assert not re.search("john|ronald|smith|dvo|řák|cka|poe", got[1].text.lower())
    assert got[2].text == f"Mrs {smith}, blacksmith"
    assert [got[1].text[e.start : e.start + e.length] for e in got[1].entities][:3] == [
        re.match(r"Mr (.*?) came", got[1].text)[1], smith, f"{john} {smith}"
    ]


def test_replacements_never_run_out(spark):
    # Made-up addresses that take up all of their form, and more given names than there are replacements.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{a}@{b}.test",) for a in letters for b in letters] + [(f"Mr J{a}n Lee",) for a in letters]
    got = pii.replace_personal_data(spark.createDataFrame(rows, "text string"), b"k").collect()
    assert len({r.text for r in got}) == len(rows) and not {r.text for r in got} & {text for text, in rows}
    assert len(pii.surrogate(b"k", "surname", "lee", 3)) > len(pii.surrogate(b"k", "surname", "lee"))


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><header>Site</header><div class=menu>Home</div><div class='post-{n}'><h1>A &amp; B</h1><p>First  <b>one</b>"
        "<p>Second<div class='comments'><p>Nice!</div></div><form>Search</form><script>x<p></script><footer>F</footer>"
    )
    rows = [(i, f"https://www.a.test/{i}", page.format(n=i)) for i in range(3)]
    rows += [(8, None, None), (9, "b", ""), (10, "http://a.test/x", "plain words")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()}
    want = "A & B\nFirst one\nSecond"
    assert got == {**{i: (want, len(want)) for i in range(3)}, 8: ("", 0), 9: ("", 0), 10: ("plain words", 11)}


def test_main_text_is_the_whole_article(spark):
    body = "<div class=body><p>" + "Long story. " * 40 + "</div>"
    story = ("Long story. " * 40).strip()
    pages = {
        f"<body><p>Ad</p><article class='post comments-open'><header class=entry-header><h1>Head</h1></header><p>Lead</p>{body}"
        "<div class=comments>Nice!</div></article>": f"Head\nLead\n{story}",
        f"<body><div class='page has-sidebar'><h1>Head</h1>{story}<div class=sidebar>More</div></div>": f"Head\n{story}",
        f"<body><div class=text><h1>Head</h1>Short.</div><div class=comments>{'Nice! ' * 9}</div>": "Head\nShort.",
    }
    rows = [(i, f"http://{i}.test/", page) for i, page in enumerate(pages)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == list(pages.values())


def test_misspellings_count_however_many_clean_words_are_near(spark):
    # Made-up labelled texts: an insult, clean words one letter off, and one slip in a clean text.
    clean = ["grumbla", "grumblo", "grumbli", "grumblu", "crumble"]
    rows = [("you grumble", 1)] * 40 + [(w, 0) for w in clean for _ in range(20)] + [("grumbel grumblle", 0)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    matcher = toxicity.Matcher(toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    assert all(matcher.match(w)[0] == 0 for w in clean)
    assert matcher.match("grumblle")[1] and matcher.match("grumbke")[1]


def test_held_out_languages_and_toxicity(spark):
    folder = data_dir("sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(lang, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95
    toxic = spark.read.parquet(f"{folder}/labels.parquet")
    right = queries.document_toxicity(spark, folder).where("held_out").join(toxic, "doc_id")
    assert right.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    results = [
        ngram_join.near_duplicates(none),
        line_dedup.dedup_lines(none),
        sharding.shard_documents(none),
        decontamination.find_benchmark(none, items),
        quality.judge_quality(none, none),
        toxicity.score_toxicity(none, toxicity.Lexicon({})),
        language_id.identify_languages(none, none.withColumn("lang", F.lit("en"))),
        pii.replace_personal_data(none, b"k"),
        pieces.encode_texts(none, queries.tokenizer_model()),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder)
    assert set(left.columns) == {*docs.columns, "token_ids", "n_tokens"} - {"text"}
    assert 0.8 * docs.count() < left.count() < docs.count()
    assert os.environ["TOKENIZER_DIR"]


def test_lines_that_differ_in_a_year_or_in_length_are_one(spark):
    """Made-up documents with the lines that sites repeat with small changes."""
    rows = [
        (1, "Copyright 2019 Example Press, all rights reserved.\nfirst text"),
        (2, "second text\nCopyright 2020 Example Press, all rights reserved."),
        (3, "-" * 100 + "\nthird text"),
        (4, "fourth text\n" + "-" * 400),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "second text", 3: rows[2][1], 4: "fourth text"}


def test_similar_lines_are_found(spark):
    """Recall in groups of made-up lines, each a copy of one with a few words changed."""
    rng = random.Random(21)
    words = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    lines = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(8, 40))]
        for _ in range(rng.choice([2, 3, 10])):
            copy = list(base)
            for at in rng.sample(range(len(base)), rng.randint(0, len(base) // 8)):
                copy[at] = rng.choice(words)
            lines.append(" ".join(copy))
    size = line_dedup.SHINGLE_CHARACTERS
    sets = [{line[i : i + size] for i in range(len(line) - size + 1)} for line in lines]
    groups = _groups(range(len(lines)), sets, lambda both, any_: both >= line_dedup.SIMILARITY * any_)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.dedup_lines(docs).collect() if r.removed_lines}
    wanted = {i for i, first in enumerate(groups) if first != i}
    assert removed <= wanted
    assert len(removed) >= 0.9 * len(wanted)


def test_groups_of_near_copies_lose_no_link(spark):
    """Made-up copies of one text that are partly too far apart, in blocks of a few rows."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(120)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 9)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    groups = _groups(range(150), sets, lambda both, any_: 100 * both >= 75 * any_)
    assert len(set(groups)) > 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert [found[i] for i in range(150)] == groups


def test_token_ids_replace_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id int, text string, token_ids string")
    model = queries.tokenizer_model()
    found = pieces.encode_texts(docs, model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [r.token_ids for r in found] == [library.encode("a b"), None]


def test_main_text_loses_nothing_to_its_neighbours(spark):
    """Made-up pages with elements that look like others, and with furniture longer than the article."""
    comments = "<div class='comments'>" + "<article><p>Nice!</p></article>" * 12 + "</div>"
    notice = f"<div class='cookie-notice'>{'We use cookies. ' * 40}</div>"
    pages = {
        "<p>One</p><video-js id=v></video-js><p>Two</p>": "One\nTwo",
        "<p>One <svg viewBox='0 0 1 1'/> more</p><p>Two</p><svg><text>no</text></svg>": "One more\nTwo",
        "<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then</p>": "If x=2 then",
        f"<article><h1>Head</h1><p>Short.</p></article>{comments}{notice}": "Head\nShort.",
        f"<div class=text><p>Short.</p></div>{notice}{comments}": "Short.",
        f"<div class='page has-sidebar'><p>Short.</p>{comments}</div>": "Short.",
        "<div class='sidebar-layout'><main><p>Story.</p></main></div>": "Story.",
    }
    rows = [(i, f"http://{i}.test/", f"<body>{page}</body>", "x") for i, page in enumerate(pages)]
    rows += [rows[0], rows[0]]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    got = html_text.extract_main_text(frame)
    assert [r.text for r in got.orderBy("page_id").collect()] == ["One\nTwo"] * 2 + list(pages.values())
    assert html_text.extract_main_text(frame.limit(0)).count() == 0


def test_languages_of_odd_texts(spark):
    """Made-up texts in two languages; the whole of a learned text counts, not just its start."""
    start = "12 34 " * 500
    known = [(start + "the cat and the dog are here " * 9, "en"), (start + "der hund und die katze sind da " * 9, "de")]
    labelled = spark.createDataFrame([*known, (None, "en"), ("x", None)], "text string, lang string")
    docs = [(1, "the dog and the cat are here", "a"), (2, "der hund und die katze sind da", "b"), (3, None, "c"), (4, "", "d"), (5, "12 !", "e"), (1, "the dog and the cat are here", "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(frame, labelled).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    one = language_id.identify_languages(frame, labelled.where("lang = 'en'")).collect()
    assert {r.lang_pred for r in one if r.score} == {"en"} and len(one) == 6


def test_pairs_at_the_threshold_are_found(spark):
    """Pairs of made-up lines, each with single characters changed until they are hardly similar enough."""
    rng = random.Random(8)
    size = line_dedup.SHINGLE_CHARACTERS
    lines = []
    while len(lines) < 1200:
        line = [rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(rng.choice([30, 80, 200, 400]))]
        copy = list(line)
        for at in rng.sample(range(len(line)), max(1, len(line) // 28)):
            copy[at] = "0"
        a, b = ({"".join(t[i : i + size]) for i in range(len(t) - size + 1)} for t in (line, copy))
        if line_dedup.SIMILARITY <= len(a & b) / len(a | b) < 0.76:
            lines += ["".join(line), "".join(copy)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.dedup_lines(docs).collect() if r.removed_lines}
    assert removed <= set(range(1, len(lines), 2))
    assert len(removed) >= 0.99 * len(lines) / 2


def test_similar_lines_are_found_among_many_with_a_common_passage(spark):
    """Made-up lines that all hold one long passage; each is similar to one other line only."""
    rng = random.Random(5)

    def letters(n):
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))

    common, lines = letters(120), []
    for _ in range(300):
        shared = letters(12)
        lines += [letters(24) + common + shared, letters(24) + common + shared]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.dedup_lines(docs).collect() if r.removed_lines}
    assert removed == set(range(1, len(lines), 2))


def test_workers_keep_no_words_after_encoding(spark):
    model = queries.tokenizer_model()
    docs = spark.range(400).selectExpr("concat('word', id, ' and ', id * 7) AS text").repartition(8)
    assert pieces.encode_texts(docs, model).where("size(token_ids) = 0").count() == 0

    def kept(_):
        words = pieces._encoder(model)[1]
        yield len(words) + len(words.model._apart)

    assert spark.sparkContext.parallelize(range(16), 16).mapPartitions(kept).collect() == [0] * 16


def test_words_are_encoded_once_whatever_marks_follow():
    model = queries.tokenizer_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    prefix, words = pieces._encoder(model)
    texts = [f"old {a}houses{b}\n{b}².{a}7 ▁{b} été" for a in "(\"_'" for b in ",.;!?_)~"]
    assert pieces._ids_of(pa.array(texts), prefix, words).to_pylist() == library.encode(texts)
    assert sum("houses" in word for word in words) <= 2
    words.forget()


def test_pieces_stay_apart_as_merging_leaves_them():
    model = pieces.PieceModel(queries.tokenizer_model())
    rng = random.Random(8)
    for _ in range(2000):
        pair = rng.choices(sorted(model.texts), k=2)
        texts = [model.texts[i] for i in pair]
        assert model.apart(*pair) == (model.merged("".join(texts)) == texts)


def test_line_signatures_leave_a_task_in_small_parts(spark):
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "concat_ws('\\n', transform(sequence(1, 40), i -> sha2(concat(id, '-', i), 256))) AS text"
    )
    parts = line_dedup._postings(docs, 5, 1).where("block = 0").selectExpr("length(postings) / 14 AS n").collect()
    assert sum(r.n for r in parts) > 1_000_000
    assert max(r.n for r in parts) < 2 * line_dedup.POSTINGS_AT_ONCE
