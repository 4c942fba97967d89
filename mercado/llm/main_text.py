"""The main text of web pages as a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score by where they stand and tags score
negative, with weights learned from labelled pages. One linear scan finds the contiguous
region with the highest sum: the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.llm.common import sample_by_hash

TRAINING_PAGES = 2_000
_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z) | <(?P<raw>script|style|template|noscript|textarea|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | <[/!?][^>]*> | (?P<text>[^<]+|<)""", re.X | re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that never hold main text, and words in a class, id or role that say the same.
_APART = frozenset("head title nav footer aside form button select menu dialog iframe object".split())
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form masthead menu nav navbar navigation newsletter notice notices popup promo "
    "related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split())
# Those of parts that can be longer than the article; all others can name the layout of a page's body.
_REMARKS = frozenset("comment comments consent cookie cookies disqus notice notices replies reply".split())
_HEADERS = frozenset(("header",))  # a page's header is no main text, an article's own is
_BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_BLOCK = frozenset(("p",))
_MAIN = frozenset(("article", "main"))


def _names(rest: str) -> set[str]:
    """The words in the class, id and role of a start tag."""
    return {w for m in _NAMES.finditer(rest) for w in re.findall("[a-z]+", (m[1] or m[2] or m[3] or "").lower())}


def _wrappers(tokens: list[re.Match]) -> set[int]:
    """The start tags, by place, of forms and named elements that wrap the main text.

    They hold the longest ``article`` or ``main`` of those that the fewest such elements
    hold, or most words of the page. Links do not count as words, and comments and notices
    must hold the page's ``h1`` too, as they can be longer than the article.
    """
    open_: list[tuple[str, int, int, int, tuple[int, ...]]] = []  # name, place, words and h1 before it, suspects around
    suspects: dict[int, bool] = {}  # place, whether it is named as a remark
    held: dict[int, tuple[int, int]] = {}
    articles: set[int] = set()  # without single comments, which can be ``article`` elements too
    mains: list[tuple[int, int, tuple[int, ...]]] = []
    words = titles = links = 0

    def close() -> str:
        nonlocal links
        name, place, before, titles_before, around = open_.pop()
        links -= name == "a"
        if place in suspects:
            held[place] = words - before, titles - titles_before
        if place in articles:
            mains.append((len(around), before - words, around))
        return name

    for place, found in enumerate(tokens):
        name, text = (found["name"] or "").lower(), found["text"]
        if text:
            if not links and not (open_ and open_[-1][0] == "title"):
                words += len(text.split())
        elif name and found["close"]:
            if any(name == x[0] for x in open_):
                while close() != name:
                    pass
        elif name and name not in _VOID and not found["rest"].endswith("/"):
            if name in _BLOCKS and open_ and open_[-1][0] in _CLOSED_BY_BLOCK:
                close()
            around = open_[-1][4] if open_ else ()
            if name in _MAIN:
                if not around or _REMARKS.isdisjoint(_names(found["rest"])):
                    articles.add(place)
            elif name not in ("html", "body"):
                names = _names(found["rest"]) & _APART_NAMES
                if names or name in _APART or name in _HEADERS:
                    around = (*around, place)
                if name == "form" or (names and name not in _APART):
                    suspects[place] = not _REMARKS.isdisjoint(names)
            open_.append((name, place, words, titles, around))
            links += name == "a"
            titles += name == "h1"
    while open_:
        close()
    wrapping = {p for p, (n, h1) in held.items() if 2 * n > words and (h1 or not suspects[p])}
    return wrapping.union(suspects.keys() & min(mains)[2] if mains else ())


class _Tokens:
    """The words and tags of a page in order, with what the page's structure says of them.

    ``kinds`` names what a weight belongs to: ``</p`` or ``<div`` for tags, for a run of
    words the element around it, and one kind each for all that stands apart (menus, forms,
    adverts). ``words`` is 0 for tags. ``blocks`` numbers the blocks.
    """

    def __init__(self, html: str):
        self.kinds: list[str] = []
        self.words: list[int] = []
        self.texts: list[str] = []
        self.blocks: list[int] = []
        self.apart: list[bool] = []
        self.inside: list[bool] = []
        open_: list[tuple[str, str, bool, bool]] = []  # name, kind, apart, in main element
        block = 0
        tokens = list(_TOKEN.finditer(html))
        wrappers = _wrappers(tokens)
        for place, found in enumerate(tokens):
            name, text = (found["name"] or "").lower(), found["text"]
            _, kind, apart, inside = open_[-1] if open_ else ("", "page", False, False)
            if text:
                if words := len(unescape(text).split()):
                    self._add("in " + kind, words, text, block, apart, inside)
                elif self.texts:
                    self._add("", 0, text, block, apart, inside)
                continue
            if not name:
                continue
            block += name in _BLOCKS
            if found["close"]:
                if any(name == x[0] for x in open_):
                    while open_.pop()[0] != name:
                        pass
            elif name not in _VOID and not found["rest"].endswith("/"):
                if name in _BLOCKS and open_ and open_[-1][0] in _CLOSED_BY_BLOCK:
                    _, kind, apart, inside = open_[-2] if len(open_) > 1 else ("", "page", False, False)
                    open_.pop()
                apart = apart or (place not in wrappers and (
                    name in _APART or (name in _HEADERS and not inside)
                    or (name not in ("html", "body", *_MAIN) and not _APART_NAMES.isdisjoint(_names(found["rest"])))))
                inside = inside or name in _MAIN
                open_.append((name, name if name in _BLOCKS or apart else kind, apart, inside))
            self._add("<" + found["close"] + name, 0, "", block, apart, inside)

    def _add(self, kind: str, words: int, text: str, block: int, apart: bool, inside: bool) -> None:
        if apart and kind:
            kind = "<apart" if kind[0] == "<" else "in apart"
        self.kinds.append(kind)
        self.words.append(words)
        self.texts.append(text)
        self.blocks.append(block)
        self.apart.append(apart)
        self.inside.append(inside)


def learn_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Learn what a word in each element, and each tag, scores.

    Pages that mark their article with ``article`` or ``main`` are the labelled ones; at most
    ``most`` of them, chosen by a hash of the row, are read. A weight is the log-odds that
    such a token lies in the article, from -1 to 3 for words and from -1 to -0.1 for tags.
    Without a labelled page there are none, and :func:`extract` uses its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                page = _Tokens(html.as_py())
                for kind, words, apart, inside in zip(page.kinds, page.words, page.apart, page.inside, strict=True):
                    if kind:
                        seen[kind, inside and not apart] += words or 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in seen], pa.string()), pa.array([i for _, i in seen], pa.bool_()),
             pa.array(list(seen.values()), pa.int64())], ["kind", "inside", "n"])

    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    sample = sample_by_hash(marked, most, *pages.columns)
    rows = (sample.select("html").mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("n_in"), F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "kind").limit(10_000).collect())
    odds = {r.kind: math.log((r.n_in + 1) / (r.n - r.n_in + 1)) for r in rows}
    return {k: max(-1.0, min(w, -0.1 if k[0] == "<" else 3.0)) for k, w in odds.items()}


def best_region(scores: list[float]) -> tuple[int, int]:
    """The start and end of the contiguous part with the largest positive sum; 0, 0 if none has."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def extract(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: its blocks in order, parted by an empty line.

    Menus, forms, adverts and the like score negative and are left out even inside the
    region. Character references are decoded, and white space in a block becomes one space.
    A page without main text, an empty and a null one give an empty text.
    """
    page = _Tokens(html or "")

    def score(i: int) -> float:
        kind, words = page.kinds[i], page.words[i]
        if words:
            return words * weights.get(kind, -1.0 if page.apart[i] else 3.0)
        return weights.get(kind, -0.3) if kind else 0.0

    start, end = best_region([score(i) for i in range(len(page.kinds))])
    blocks: dict[int, list[str]] = {}
    for i in range(start, end):
        if not page.apart[i]:
            blocks.setdefault(page.blocks[i], []).append(
                page.texts[i] or (" " if page.kinds[i] == "<br" else ""))
    texts = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """The main text of a column of pages, each read whole."""

    @F.arrow_udf("string")
    def of(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([extract(html.as_py(), weights) for html in batch], pa.string())

    return of(html)
