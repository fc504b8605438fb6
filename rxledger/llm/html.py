"""The main text of web pages, without what their host repeats.

Runs of words that recur on any other page of the host are boilerplate wherever
they stand outside an article. They are counted by their hashes, so a host may
have any number of pages. Markup adds what repetition can't tell: menus, forms,
adverts and reader comments go even if unique, and an article stays even if the
site shows it twice.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text as T
from rxledger.session import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title|textarea|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
BODY = frozenset(("article", "main"))
#: Parts of a name in class, id or role that tell what isn't the article, as in ``site-header``.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Whole names of what isn't part of the article it stands in. Others, as ``entry-header`` or ``share-price``, may well be.
NAMES_INSIDE = re.compile(
    r"(?:^|\s)(?:ads?|advert|advertisement|breadcrumbs?|(?:reader-|user-)?comments?(?:-list|-section)?|disqus(?:_thread)?|nav|navbar|navigation|newsletter|pagination"
    r"|cookie-(?:banner|notice)|notice|promo|related(?:-articles|-posts)?|replies|share|share-buttons|sharing|sidebar|social|sponsored|subscribe|widget|complementary)(?=$|\s)", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_furniture(tag: str, attrs: str, in_body: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_body):
        return True
    names = NAMES_INSIDE if in_body else NAMES
    return tag not in ("html", "body") and tag not in BODY and any(names.search(a or b or c) for a, b, c in NAMED.findall(attrs))


def blocks(page: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page that markup doesn't rule out, each with whether it is in an article."""
    page = page or ""
    tokens = [(m.start(), m.end(), (m["tag"] or "").lower(), bool(m["end"]), m["attrs"] or "") for m in TOKEN.finditer(page)]
    found: list[tuple[str, bool]] = []
    parts: list[str] = []
    body, at, k = 0, 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, body > 0))
        parts.clear()

    while k < len(tokens):
        start, end, tag, ending, attrs = tokens[k]
        parts.append(page[at:start])
        at, k = end, k + 1
        if not tag or tag in INLINE and not _is_furniture(tag, attrs, body > 0):
            continue
        close()
        if tag in BODY:
            body = max(0, body + (-1 if ending else 1))
        elif tag == "head" and not ending or not ending and _is_furniture(tag, attrs, body > 0):
            depth, j = 1, k
            while j < len(tokens) and depth:
                depth += (tokens[j][2] == tag) * (-1 if tokens[j][3] else 1)
                j += 1
            if depth:  # never closed: it ends where the next part of the page begins
                j = next((i for i in range(k, len(tokens)) if tokens[i][2] in BODY | FURNITURE | {"body", "section"}), len(tokens))
                at, k = (tokens[j][0] if j < len(tokens) else len(page)), j
            else:
                at, k = tokens[j - 1][1], j
    parts.append(page[at:])
    close()
    return found


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages in, their text out: a line per block and whether each is in an article, or one line and null if all are."""
    for part in (p for b in batches for p in T.pieces(b, "html")):
        texts, inside = [], []
        for page in part.column("html").to_pylist():
            found = blocks(page)
            settled = all(in_body for _, in_body in found)
            texts.append((" " if settled else "\n").join(text for text, _ in found))
            inside.append(None if settled else [in_body for _, in_body in found])
        columns = [part.column(c) for c in ("page_id", "url", "host")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(inside, pa.list_(pa.bool_()))],
                                         ["page_id", "url", "host", "text", "inside"])


def _hash(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")


def _runs(part: pa.RecordBatch, length: int) -> tuple[list[list[str]], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each page; of all runs of ``length`` words in a page, the page, the first word's place and a hash with the host."""
    pages = [text.split() for text in part.column("text").to_pylist()]
    sizes = [len(p) for p in pages]
    hashes = {w: _hash(w) for w in set(chain.from_iterable(pages))}
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(pages)), np.uint64, sum(sizes))
    page = np.repeat(np.arange(len(pages)), sizes)
    n = max(len(words) - length + 1, 0)
    keys = np.array([_hash(h) for h in part.column("host").to_pylist()], np.uint64)[page[:n]]
    for i in range(length):
        keys = T.mix(keys * T.MULTIPLIER + words[i : i + n])
    at = np.flatnonzero(page[:n] == page[len(page) - n :])
    return pages, page[at], at, keys[at].view(np.int64)


def _outside(part: pa.RecordBatch) -> np.ndarray:
    """Whether each word of pages with text outside articles is such text."""
    sizes = [line.count(" ") + 1 for text in part.column("text").to_pylist() for line in text.split("\n")]
    return np.repeat(~np.array(list(chain.from_iterable(part.column("inside").to_pylist())), bool), sizes)


def _places(length: int, outside: bool):
    """Each distinct run with the pages that have it; if ``outside``, only runs that reach outside an article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in T.pieces(b, limit=T.SLICE_BYTES)):
            _, page, at, keys = _runs(part, length)
            if outside:
                before = np.append(0, np.cumsum(_outside(part)))
                reaching = before[at + length] > before[at]
                page, keys = page[reaching], keys[reaching]
            ids = part.column("page").to_numpy()[page]
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[: len(keys)]
            ids, keys = ids[new], keys[new]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(keys)), pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[heads], pa.int64()), lists], ["run", "pages"])

    return run


def _without_repeats(length: int):
    """Pages with their repeated runs in, their main text out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in T.pieces(b, limit=T.SLICE_BYTES)):
            pages, _, at, keys = _runs(part, length)
            outside = _outside(part)
            found = at[np.isin(keys, part.column("repeated").flatten().to_numpy())]
            covered = np.zeros(len(outside) + 1, np.int64)
            covered[found] += 1
            covered[found + length] -= 1
            kept = iter((~outside | (np.cumsum(covered)[:-1] == 0)).tolist())
            texts = [" ".join([w for w in page if next(kept)]) for page in pages]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame, length: int = 10) -> DataFrame:
    """Main text of every page (columns page_id, url, html).

    A run of ``length`` words found on two pages of a host, in an article or not,
    is boilerplate outside articles. A null page has an empty text; pages with a
    null url form one host; a page_id that is there twice is one page, and comes
    out twice. Returns page_id, url and text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    split = keyed.mapInArrow(_split, "page_id long, url string, host string, text string, inside array<boolean>")
    split = written(split.withColumn("page", F.coalesce("page_id", -1 - F.monotonically_increasing_id())), "pages")
    mixed = split.where("inside is not null")

    # Only hosts with text outside articles have runs to look for.
    hosts = written(mixed.select("host").distinct(), "hosts")
    places = split.select("page", "host", "text").join(hosts, "host", "left_semi").mapInArrow(_places(length, False), "run long, pages array<long>")
    ends = places.select("run", F.col("pages")[0].alias("first"), F.element_at("pages", -1).alias("last"))
    repeated = ends.groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last").select("run")
    own = mixed.select("page", "host", "text", "inside").mapInArrow(_places(length, True), "run long, pages array<long>")
    own = own.join(written(repeated, "runs"), "run", "left_semi").select("run", F.explode("pages").alias("page"))
    own = own.groupBy("page").agg(F.collect_list("run").alias("repeated"))
    rest = mixed.join(own.hint("shuffle_hash"), "page", "left").select("page_id", "url", "host", "text", "inside", "repeated")
    rest = rest.mapInArrow(_without_repeats(length), "page_id long, url string, text string")
    return split.where("inside is null").select("page_id", "url", "text").union(rest)
