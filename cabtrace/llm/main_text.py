"""Main text of web pages: page structure, and runs of words that repeat on other pages of the host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.cross_entropy import word_hashes
from cabtrace.llm.ragged import WordTable

# Comments and elements without readable text are one token each, as is every other tag.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form menu dialog button head".split())
MAIN = frozenset(["article", "main"])
# Words in the class, id or role of elements that hold adverts or readers' comments, and of others beside the main text.
ADDED = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promoted promotion comment comments disqus".split())
BESIDE = ADDED | frozenset(
    "banner nav navbar navigation menu sidebar complementary contentinfo footer cookie cookies consent notice popup modal share sharing social"
    " related newsletter subscribe breadcrumb breadcrumbs".split()
)
# Words that only say where or what kind of box an element is.
BOX = frozenset("left right top bottom site page main box bar block list area section container wrapper inner slot unit thread widget links".split())
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# A run of this many words that other pages of the host have too isn't the page's own text.
REPEATED_WORDS = 8
BLOCKS = "texts array<string>, main array<boolean>, apart array<boolean>"


def named_apart(attributes: str, main: bool) -> bool:
    """Whether a class, id or role says that an element isn't part of the text; in the ``main`` part only as an advert or comments.

    All words of a name must say so, as in ``cookie-notice``. A name like ``notice-period`` may mean anything.
    """
    for values in NAMED.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(re.split("[-_]+", name))
            if words & (ADDED if main else BESIDE) and words <= BESIDE | BOX:
                return True
    return False


def blocks(html: str) -> list[tuple[str, bool, bool]]:
    """Text blocks of a page in order: text, whether it's in the page's main part, and whether its element sets it apart.

    Elements set apart are menus, page headers, footers, sidebars, forms and those whose
    class, id or role says so. Unclosed elements end with the element around them.
    """
    out, text, at = [], [], 0
    open_: list[tuple[str, bool, bool]] = [("", False, False)]

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            out.append((words, *open_[-1][1:]))
        text.clear()

    for tag in TOKENS.finditer(html):
        text.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if name in VOID:
            continue
        _, main, apart = open_[-1]
        if not tag[2]:
            apart = apart or name in ASIDE or (name == "header" and not main) or (name != "body" and bool(tag[4]) and named_apart(tag[4], main))
            if apart != open_[-1][2]:
                close()
            open_.append((name, main or name in MAIN, apart))
        elif any(name == other for other, _, _ in open_):
            while open_[-1][0] != name:
                open_.pop()
            if open_[-2][2] != apart:
                close()
            open_.pop()
    text.append(html[at:])
    close()
    return out


def runs(batch: pa.RecordBatch, table: WordTable, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``words`` words around the main parts of pages.

    Returns a number for its words and host, the row of its page in ``batch``, the place of its
    first word there, and whether it holds a word that isn't set apart.
    """
    texts, apart, lengths = [], [], []
    for page in batch.select(["texts", "main", "apart"]).to_pylist():
        around = [(t.split(" "), a) for t, m, a in zip(page["texts"], page["main"], page["apart"]) if not m]
        texts += [w for ws, _ in around for w in ws]
        apart += [a for ws, a in around for _ in ws]
        lengths.append(sum(len(ws) for ws, _ in around))
    lengths = np.array(lengths, np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(texts)) - (np.cumsum(lengths) - lengths)[owner]
    first = np.flatnonzero(place + words <= lengths[owner])
    word = table(texts).astype(np.uint64)
    key = batch.column("host").to_numpy().astype(np.uint64)[owner[first]]
    for i in range(words):
        key = key * np.uint64(0x9E3779B97F4A7C15) + word[first + i]
    own = np.r_[0, np.cumsum(~np.array(apart, bool))]
    return key.astype(np.int64), owner[first], place[first], own[first + words] > own[first]


def repeated_runs(pages: DataFrame, words: int) -> DataFrame:
    """``row`` of the pages with a run of words that another page of the host has too, and where these runs start (``found``).

    Pages with the same text throughout count as one, so none of them loses text to its copies.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_hashes)
        for batch in batches:
            key, at, _, _ = runs(batch, table, words)
            page = word_hashes(["\n".join(texts) for texts in batch.column("texts").to_pylist()])[at]
            order = np.lexsort((page, key))
            key, page = key[order], page[order]
            new = np.r_[True, key[1:] != key[:-1]][: len(key)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[new], page[new], page[np.r_[new[1:], True][: len(key)]])], ["run", "low", "high"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_hashes)
        for batch in batches:
            key, at, place, own = runs(batch, table, words)
            yield pa.RecordBatch.from_arrays([pa.array(x[own]) for x in (key, batch.column("row").to_numpy()[at], place)], ["run", "row", "at"])

    several = pages.mapInArrow(count, "run bigint, low bigint, high bigint").groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    places = pages.mapInArrow(look_up, "run bigint, row bigint, at bigint")
    found = places.join(several.where("low < high").select("run"), "run", "left_semi")
    return found.groupBy("row").agg(F.collect_set("at").alias("found"))


def main_text(texts: list[str], main: list[bool], apart: list[bool], found: list[int], words: int) -> str:
    """Main text of a page from its blocks, without the repeated runs that start at ``found``.

    Blocks in an article or main element are kept. Around them, words that repeat on
    another page go and the page's own runs stay. What its element sets apart goes anywhere.
    """
    repeated = {i for at in found for i in range(at, at + words)}
    kept, at = [], 0
    for text, inside, aside in zip(texts, main, apart):
        if not inside:
            own = text.split(" ")
            if repeated:
                text = " ".join(w for i, w in enumerate(own, at) if i not in repeated)
            at += len(own)
        if text and not aside:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, words: int = REPEATED_WORDS) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Each page is compared with all others of its host, whatever their number: around its
    main part, a run of ``words`` words that another page has too isn't its own. Pages are read
    and parsed once for each step, which is cheaper than to write their text. Returns
    ``page_id``, ``url``, ``text`` (blocks joined by one space, empty if there is none) and
    ``n_chars``. Null html counts as empty, pages without a host in their url are compared with
    each other, copies of a whole page all keep its text, other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.coalesce("html", F.lit(""))
    # A page has the same number in each step, wherever it is read.
    rows = pages.select("page_id", "url", html.alias("html"), F.xxhash64(host).alias("host"), F.xxhash64("page_id", "url", html).alias("row"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(h) for h in batch.column("html").to_pylist()]
            columns = [pa.array([[b[i] for b in page] for page in found], pa.list_(t)) for i, t in enumerate((pa.string(), pa.bool_(), pa.bool_()))]
            kept = ["page_id", "url", "host", "row"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "texts", "main", "apart"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (batch.column(c).to_pylist() for c in ("texts", "main", "apart", "found"))
            texts = [main_text(t, m, a, f or [], words) for t, m, a, f in zip(*parts)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    parsed = rows.mapInArrow(parse, f"page_id {kind}, url string, host bigint, row bigint, {BLOCKS}")
    joined = parsed.join(repeated_runs(parsed, words), "row", "left").select("page_id", "url", "texts", "main", "apart", "found")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
