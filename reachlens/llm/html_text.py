"""Main text of web pages, where pages of one host agree on its place.

Every page's containers are scored by the text directly in their blocks, less
what is in links. Each page votes for its best container's path, written with
tags and class names without digits, so that pages of one template vote alike. A container
within an article or main element stands for all of it, with headline and lead. Spark counts
the votes per host, and every page is then read again along its host's winning path;
a page without that path falls back to its own best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.storage import lookup_side, stored

# Comments, elements whose content is no text, tags and declarations.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|iframe|object|video|audio)(?=[\s/>])[^>]*/>"
    r"|<(script|style|template|noscript|svg|iframe|textarea|select|title|object|video|audio)(?=[\s/>])"
    r"[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article body div main section td".split())
# Elements that never hold the article.
_FURNITURE = frozenset("aside button dialog footer head menu nav".split())
# Elements that hold all of an article.
_WHOLE = frozenset("article main".split())
# Parts of class names, ids and roles that mark what surrounds an article.
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus"
    r"|footer|header|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond"
    r"|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# The same for what may also head an article.
_HEADING_NAME = re.compile(r"(?:^|(?<=[\s_-]))(?:banner|header|masthead)(?=$|[\s_-])", re.I)
# Names that tell something about a page's layout, not what a container holds.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|no)-\S+|\S+-(?:open|closed|enabled|disabled)(?!\S)", re.I)
_COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
# Ends the element of the same name that is still open.
_SELF_ENDING = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}


def _blocks(page: str) -> list[tuple[str, str, int]]:
    """``(path, text, linked)`` of each block of readable text in page order.

    ``path`` names the containers around it, ``linked`` counts its characters in links.
    Containers marked as furniture by their names are left out, unless the article itself lies in them: an
    article or main element, or the page's main heading with more than half of the text that isn't
    furniture. Comments are kept for neither their length nor their markup.
    """
    around: set[int] = set()
    blocks = list(_marked_blocks(page, around))
    if not any(marks for *_, marks, _ in blocks):
        return [block[:3] for block in blocks]
    headed = {mark for *_, marks, heading in blocks if heading for mark in marks}
    held: Counter[int] = Counter()
    total = 0
    for _, text, linked, marks, _ in blocks:
        if headed.union(around).issuperset(marks):
            size = len(text) - min(linked, len(text))
            total += size
            for mark in marks:
                held[mark] += size
    kept = around | {m for m in headed if 2 * held[m] > total}
    return [block[:3] for block in blocks if kept.issuperset(block[3])]


def _marked_blocks(page: str, around: set[int]) -> Iterator[tuple[str, str, int, tuple[int, ...], bool]]:
    """Blocks with the marked containers around them (by position), and whether they are a main heading.

    ``around`` gets the marked containers with an article or main element that has no mark of its own.
    """
    comments: set[int] = set()
    # Open elements: name, whether it is furniture, path, marked containers.
    open_: list[tuple[str, bool, str, tuple[int, ...]]] = [("", False, "", ())]
    parts: list[str] = []
    linked = links = at = 0
    place: tuple[str, tuple[int, ...], bool] = ("", (), False)

    def finish() -> Iterator[tuple[str, str, int, tuple[int, ...], bool]]:
        nonlocal parts, linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text:
            yield place[0], text, linked, *place[1:]
        parts, linked = [], 0

    for token in _TOKEN.finditer(page):
        if token.start() > at and not open_[-1][1]:
            text = page[at : token.start()]
            if not parts:
                place = (*open_[-1][2:], open_[-1][0] == "h1")
            parts.append(text)
            if links:
                linked += len(text)
        at = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if name in _BLOCKS or name == "br":
            # A line break within a block is white space.
            if name == "br":
                parts.append(" ") if parts else None
            else:
                yield from finish()
        if token[2]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
            links = max(0, links - 1) if name == "a" else links
            continue
        if name in _VOID or token[4].endswith("/"):
            continue
        if name == "a":
            links += 1
            continue
        if name not in _BLOCKS and name not in _FURNITURE:
            continue
        if name in _SELF_ENDING and open_[-1][0] in _SELF_ENDING[name].split():
            open_.pop()
        _, furniture, path, marks = open_[-1]
        names = " ".join("".join(found) for found in _NAMES.findall(token[4])) if token[4] else ""
        within = any(f"/{whole}" in path for whole in _WHOLE)
        if name in _CONTAINERS:
            path += f"/{name}" + "".join(f".{re.sub(r'[0-9/]+', '', n)}" for n in sorted(names.split()))
        furniture = furniture or name in _FURNITURE or (name == "header" and not within)
        telling = _LAYOUT_NAME.sub("", _HEADING_NAME.sub("", names) if within else names)
        if name == "form" or (telling and name not in ("html", "body") and _FURNITURE_NAME.search(telling)):
            marks = (*marks, token.start())
            if _COMMENT_NAME.search(telling):
                comments.add(token.start())
        elif name in _WHOLE and comments.isdisjoint(marks):
            around.update(marks)
        open_.append((name, furniture, path, marks))
    if at < len(page) and not open_[-1][1]:
        if not parts:
            place = (*open_[-1][2:], open_[-1][0] == "h1")
        parts.append(page[at:])
    yield from finish()


def _whole(path: str) -> str:
    """The outermost article or main element around a container, or else the container."""
    parts = path.split("/")
    for i, part in enumerate(parts):
        if part.partition(".")[0] in _WHOLE:
            return "/".join(parts[: i + 1])
    return path


def _best_path(page: str) -> str | None:
    """The container whose blocks have the most text outside links, the inner one among equals.

    Within an article or main element that is all of it.
    """
    direct: Counter[str] = Counter()
    for path, text, linked in _blocks(page):
        direct[path] += len(text) - 2 * linked
    if not direct:
        return None
    # A container also gets what is in its parts, at a discount for every level between.
    scores: Counter[str] = Counter()
    for path, score in direct.items():
        share, inner = 1.0, path
        while inner:
            scores[inner] += score * share
            inner, share = inner.rpartition("/")[0], share * 0.8
    return _whole(max(scores, key=lambda p: (scores[p], len(p), p), default=""))


def _text_under(page: str, path: str | None) -> str | None:
    """The blocks in ``path`` and its parts, one a line; None if the page has no such block."""
    if path is None:
        return None
    inside = f"{path}/"
    found = [text for at, text, _ in _blocks(page) if at == path or at.startswith(inside) or not path]
    return "\n".join(found) if found else None


def host_of(url: str = "url") -> Column:
    """The host name in a URL, lower-case and without ``www.`` or a port; empty if there is none."""
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)"
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), pattern, 1)


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container that most pages of each host vote for, ties by name."""

    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_best_path(t) if t else None for t in texts], dtype="object")

    votes = pages.select(host_of().alias("host"), vote("html").alias("path")).where("path is not null")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    first = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    return votes.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("host", "path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages`` (page_id, url, html).

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, markup and comments: character references
    decoded, white space within a block as one space, blocks joined by newlines. It is
    empty for null and empty pages and those without text. Pages without a host
    vote together. Repeated pages each have their row. Very long pages are read whole, one at a
    time; only the three columns named are read, so others can't clash.
    """
    paths = stored(host_paths(pages))

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            found = []
            for page, path in zip(texts, places):
                text = _text_under(page, path) if page else ""
                found.append(text if text is not None else _text_under(page, _best_path(page)) or "")
            yield pd.Series(found, dtype="object")

    known = pages.select("page_id", "url", "html", host_of().alias("host"))
    known = known.join(lookup_side(paths), "host", "left")
    text = known.select("page_id", "url", read("html", "path").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
