"""Extract the main text of web pages with wrappers inferred for each host.

A page is a stream of text slots, each named by the elements around it.  The streams of all pages
of a host are aligned one after the other into a wrapper: a union-free regular expression, in
which what only some pages have is optional, `(slot)?`, and what recurs is repeated, `(slots)+`.
Each page is matched against the wrapper of its host.  Where all pages that match a place of the
wrapper have the same text, that text belongs to the template; where it differs, it is the page's
own.  The main text is that of the page's `article` elements.  A page without them gives the region
that holds its own text.  Menus, adverts and other page furniture are left out of both.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdiff.llm.tables import pages, ship_package
from snapdiff.llm.text import slices
from snapdiff.llm.url_filter import host_of

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|textarea|select|svg|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
    |<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br img".split()
)
#: Elements that an opening tag ends if they are still open; any other block ends a paragraph.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that aren't the article, and the words that name such parts in classes, ids and roles.
FURNITURE = set("nav header footer aside form button dialog menu head".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice"
    " alert disclaimer comment comments commentlist commentform reply replies respond disqus sidebar aside complementary menu"
    " nav navbar navigation breadcrumb breadcrumbs pagination header masthead footer contentinfo search share sharing social"
    " related recommended subscribe newsletter signup login popup modal overlay widget toolbar hidden".split()
)
#: Words that only say which one it is, as in `left-sidebar` or `comments-area`.
PLACE_WORDS = set(
    "site main top bottom left right primary secondary global area bar block box button buttons container form icons inner"
    " item items lead links list message outer panel policy posts section slot text thread unit wrap wrapper".split()
)
#: Parts of these are furniture too, but for their headers, which hold the title.
ARTICLE_WORDS = set("article entry page post story".split())
#: Elements that divide a page into regions; others hold text.
REGIONS = set("html body main div section center table tbody tr td form".split())
MOST_OF_PAGE = 2 / 3


@lru_cache(4096)
def names_furniture(name: str) -> bool:
    """Whether a whole class name, id or role names page furniture: `site-header`, not `with-sidebar`."""
    words = {w.lower() for w in _WORDS.findall(name)}
    kinds, others = words & FURNITURE_WORDS, words - FURNITURE_WORDS - PLACE_WORDS
    return bool(kinds) and (not others or others <= ARTICLE_WORDS and kinds != {"header"})


def _label(tag: str, attributes: str) -> str:
    """The element's name, with `!` if it is page furniture and with its class and id."""
    furniture, named = tag in FURNITURE, []
    for m in _NAMES.finditer(attributes) if attributes.strip(" /") else ():
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
            furniture = True
        elif name != "style":
            furniture |= tag not in ("html", "body") and any(map(names_furniture, value.split()))
            named.append(re.sub(r"\d+|[\s/()+?]+", "-", value))
    return "!" * furniture + ".".join([tag, *named])


def text_slots(html: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with the path of block elements around it."""
    found: list[tuple[str, str]] = []
    open_: list[tuple[str, str]] = []  # name and label
    parts: list[str] = []

    def close_block() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                # Text that stands in inline furniture or in a link of its own keeps that in its path.
                path = "/".join(label for name, label in open_ if name not in INLINE or label[0] == "!")
                found.append((path, text))
            parts.clear()

    done = 0
    for m in _MARKUP.finditer(html):
        if m.start() > done:
            parts.append(html[done : m.start()])
        done = m.end()
        if m[3] is None:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if closing:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if at is None:
                continue
            if any(name not in INLINE or label[0] == "!" for name, label in open_[at:]):
                if tag in INLINE and any(name not in INLINE for name, _ in open_[at:]):
                    continue  # a stray end of an inline element doesn't end the blocks within it
                close_block()
            del open_[at:]
        else:
            label = _label(tag, m[4])
            if tag not in INLINE or label[0] == "!":
                close_block()
            if ends := ENDS.get(tag, set() if tag in INLINE else {"p"}):
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] in ends:
                        del open_[i:]
                        break
                    if open_[i][0] not in INLINE:
                        break
            open_.append((tag, label))
    parts.append(html[done:])
    close_block()
    return found


def _folded(stream: list[str], longest: int = 6) -> tuple[list[str], list[int]]:
    """The folded stream, and how many slots of the stream each item of it stands for."""
    size, widths = 1, [1] * len(stream)
    while size <= longest:
        out, wide, i = [], [], 0
        while i < len(stream):
            group, n = stream[i : i + size], 1
            while len(group) == size and stream[i + n * size : i + (n + 1) * size] == group:
                n += 1
            if n > 1:
                out.append(group[0] if size == 1 and group[0].endswith(")+") else f"({' '.join(group)})+")
            else:
                out.append(stream[i])
            taken = n * size if n > 1 else 1
            wide.append(sum(widths[i : i + taken]))
            i += taken
        size = size + 1 if len(out) == len(stream) else 1
        stream, widths = out, wide
    return stream, widths


def folded(stream: list[str], longest: int = 6) -> list[str]:
    """The stream with each group that recurs at once written as one repeated group."""
    return _folded(stream, longest)[0]


def outlined(blocks: list[tuple[str, str]]) -> tuple[list[str], list[list[tuple[str, str]]]]:
    """The folded stream of a page's text blocks, and the blocks of each item of it."""
    runs = [list(same) for _, same in groupby(blocks, key=lambda block: block[0])]
    stream, widths = _folded([run[0][0] for run in runs])
    rest = iter(runs)
    return stream, [[block for _ in range(n) for block in next(rest)] for n in widths]


def _core(item: str) -> str:
    core = item.removesuffix("?").removesuffix("+")
    return core[1:-1] if core[:1] == "(" else core


@lru_cache(4096)
def _slots(core: str) -> tuple[str, ...]:
    """The distinct slots of an item, in order."""
    return tuple(dict.fromkeys(re.findall(r"[^\s()+?]+", core)))


def aligned(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened so that it also fits the stream; both are in order.

    Items that differ only in being repeated become repeated; what one side lacks, optional.
    """
    a, b = [_core(x) for x in wrapper], [_core(x) for x in stream]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            many = wrapper[i].rstrip("?").endswith("+") or stream[j].rstrip("?").endswith("+")
            maybe = wrapper[i].endswith("?") or stream[j].endswith("?")
            out.append((f"({a[i]})+" if many else f"({a[i]})" if maybe else a[i]) + "?" * maybe)
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append(wrapper[i] if wrapper[i].endswith("?") else f"({a[i]})" + "+" * wrapper[i].endswith("+") + "?")
            i += 1
        else:
            out.append(stream[j] if stream[j].endswith("?") else f"({b[j]})" + "+" * stream[j].endswith("+") + "?")
            j += 1
    return out


def matched(wrapper: list[str], stream: list[str]) -> list[int]:
    """The place in the wrapper of each item of a stream that it fits: the first that is free.

    Both are given without the marks for optional and repeated items.
    """
    places, at = [], 0
    for core in stream:
        at = wrapper.index(core, at) + 1
        places.append(at - 1)
    return places


#: What a wrapper says of the text of a slot: the same on all pages, differing, or on too few pages to tell.
TEMPLATE, OWN, OPEN = "=~."


def infer_wrapper(streams: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of one host from its distinct streams, the most frequent first.

    `marks` tells for each item of the wrapper what the text of each of its slots is.
    """
    streams = streams.sort_values(["n", "stream"], ascending=[False, True])
    layouts = [stream.split("\n") if stream else [] for stream in streams["stream"]]
    wrapper = layouts[0]
    for stream in layouts[1:]:
        wrapper = aligned(wrapper, stream)
    cores = [_core(item) for item in wrapper]
    found: dict[tuple[int, str], tuple[int, int, int]] = {}
    for stream, low, high, n in zip(layouts, streams["low"], streams["high"], streams["n"]):
        ends = zip(low, high)
        first, last = next(ends)  # of whole pages: copies of one page count once
        stream = [_core(item) for item in stream]
        for at, core in zip(matched(cores, stream), stream):
            for slot, (a, b) in zip(_slots(core), ends):
                seen, least, most = found.get((at, slot), (0, a, b))
                found[at, slot] = seen + (n if first < last else 1), min(a, least), max(b, most)

    def mark(at: int, slot: str) -> str:
        seen, least, most = found.get((at, slot), (0, 0, 0))
        return OWN if least < most else TEMPLATE if seen > 1 else OPEN

    marks = ["".join(mark(at, slot) for slot in _slots(core)) for at, core in enumerate(cores)]
    return pd.DataFrame({"host": [streams["host"].iloc[0]], "wrapper": ["\n".join(wrapper)], "marks": ["\n".join(marks)]})


@lru_cache(256)
def _read_wrapper(wrapper: str, marks: str) -> tuple[list[str], list[dict[str, str]]]:
    cores = [_core(item) for item in wrapper.split("\n")]
    return cores, [dict(zip(_slots(core), mark)) for core, mark in zip(cores, marks.split("\n"))]


def _element(label: str) -> str:
    return label.lstrip("!").split(".", 1)[0]


#: Where a block lies, the best first.
ARTICLE, MAIN, FREE, FRAMED_ARTICLE, IN_FORM, FRAMED = range(6)


@lru_cache(4096)
def _place(slot: str) -> tuple[int, tuple[str, ...]]:
    """Where a slot lies, and the labels of the elements around it."""
    path = tuple(part for part in slot.split("/") if part)
    frames = [i for i, label in enumerate(path) if label[0] == "!"]
    article = next((i for i, label in enumerate(path) if _element(label) == "article"), None)
    # The header of an article holds its title.
    if article is not None and all(i < article or path[i].startswith("!header") for i in frames):
        return (FRAMED_ARTICLE if frames and frames[0] < article else ARTICLE), path
    if frames:
        return (IN_FORM if all(_element(path[i]) == "form" for i in frames) else FRAMED), path
    return (MAIN if any(_element(label) == "main" for label in path) else FREE), path


def own_region(blocks: list[tuple[tuple[str, ...], str, bool]]) -> list[str]:
    """The texts of the region that holds the page's own text, from (path, text, whether it is own).

    From the whole page, this goes on into the part that has most of the own text, unless that
    leaves out a title or own text next to the part.  All of the region is kept, but for template
    text at its ends that lies in parts of their own or directly in the body.
    """
    if not any(own for *_, own in blocks):
        blocks = [(path, text, True) for path, text, _ in blocks]
    depth = 0
    while True:
        parts = [path[depth] if len(path) > depth and _element(path[depth]) in REGIONS else "" for path, *_ in blocks]
        sizes: dict[str, int] = {}
        for part, (_, text, own) in zip(parts, blocks):
            sizes[part] = sizes.get(part, 0) + own * len(text)
        most = max(sizes, key=sizes.__getitem__)
        around = _element(blocks[0][0][depth - 1]) if depth else "body"
        whole = around in ("html", "body")
        outside = [path for part, (path, _, own) in zip(parts, blocks) if own and part != most]
        titled = any(_element(label) in ("h1", "h2") for path in outside for label in path)
        beside = not whole and any(own and not part for part, (*_, own) in zip(parts, blocks))
        if not most or titled or beside or sizes[most] < MOST_OF_PAGE * sum(sizes.values()):
            break
        blocks = [block for part, block in zip(parts, blocks) if part == most]
        depth += 1
    kept = [own or not (whole or part) for part, (*_, own) in zip(parts, blocks)]
    first, last = kept.index(True), len(kept) - kept[::-1].index(True)
    return [text for _, text, _ in blocks[first:last]]


def main_text(html: str, wrapper: str, marks: str) -> str:
    """The main text of a page by the wrapper of its host.

    This is all text of its `article` elements outside page furniture.  A page without them gives the
    region that holds its own text, within `main` if there is one.  If a form goes around the whole
    page, it isn't furniture.  A page of nothing but furniture gives the text there that differs by page.
    """
    stream, groups = outlined(text_slots(html))
    cores, kinds = _read_wrapper(wrapper, marks)
    found: dict[int, list[tuple[tuple[str, ...], str, str]]] = {}
    for at, blocks in zip(matched(cores, [_core(item) for item in stream]), groups):
        for slot, text in blocks:
            place, path = _place(slot)
            found.setdefault(place, []).append((path, text, kinds[at][slot]))
    best = min(found, default=FRAMED)
    blocks = found.get(best, [])
    if best in (MAIN, FREE, IN_FORM):
        return "\n\n".join(own_region([(path, text, kind != TEMPLATE) for path, text, kind in blocks]))
    return "\n\n".join(text for _, text, kind in blocks if best != FRAMED or kind == OWN)


_STREAMS = "host string, stream string, low array<long>, high array<long>, n long"


def infer_wrappers(df: DataFrame, host: Column, html: str = "html") -> DataFrame:
    """One row for each host: its `wrapper` and the `marks` of that, from all its pages.

    Pages are reduced to their streams first, so a host's task gets its distinct layouts only.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found = batch.column(0).to_pylist(), {}
            for row, part in slices(batch.column(1)):
                for k, page in enumerate(part.to_pylist()):
                    stream, groups = outlined(text_slots(page))
                    sums = [zlib.crc32(repr(groups).encode("utf-8", "replace"))]
                    for item, blocks in zip(stream, groups):
                        texts: dict[str, dict[str, None]] = {slot: {} for slot in _slots(_core(item))}
                        for slot, text in blocks:
                            texts[slot][text] = None
                        sums += [zlib.crc32("\0".join(t).encode("utf-8", "replace")) for t in texts.values()]
                    key = hosts[row + k], "\n".join(stream)
                    n, low, high = found.get(key, (0, sums, sums))
                    found[key] = n + 1, list(map(min, low, sums)), list(map(max, high, sums))
            rows = [{"host": h, "stream": s, "low": low, "high": high, "n": n} for (h, s), (n, low, high) in found.items()]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    schema = StructType.fromDDL(_STREAMS)
    ship_package(df.sparkSession)
    each = df.select(host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html")).mapInArrow(outline, schema)
    # Equal streams have sums of the same slots, in the same order.
    spots = each.select("host", "stream", "n", F.posexplode(F.arrays_zip("low", "high")).alias("at", "end"))
    merged = (
        spots.groupBy("host", "stream", "at")
        .agg(F.min("end.low").alias("low"), F.max("end.high").alias("high"), F.sum("n").alias("n"))
        .groupBy("host", "stream")
        .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("ends"))
        .selectExpr("host", "stream", "ends.low as low", "ends.high as high", "n")
    )
    return merged.groupBy("host").applyInPandas(infer_wrapper, "host string, wrapper string, marks string")


def extract_text(df: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """`df` with `text`, the main text of each whole page: its blocks joined by empty lines.

    Null and empty pages have an empty text, and pages without a host are taken as one host's.
    An existing column `text` is replaced.
    """
    host = host_of(F.col(f"`{url}`"))
    back = [f for f in df.schema.fields if f.name != "text" and (keep is None or f.name in keep)]
    schema = StructType([*back, *StructType.fromDDL("text string")])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, wrapper, marks = (batch.column(len(back) + i) for i in range(3))
            for row, part in slices(html):
                known = zip(wrapper.slice(row, len(part)).to_pylist(), marks.slice(row, len(part)).to_pylist())
                texts = [main_text(page or "", *one) for page, one in zip(part.to_pylist(), known)]
                rest = [batch.column(i).slice(row, len(part)) for i in range(len(back))]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string())], names=schema.names)

    wrappers = infer_wrappers(df, host, html).toDF("_host", "_wrapper", "_marks")
    rows = df.select(*(F.col(f"`{f.name}`") for f in back), F.col(f"`{html}`").alias("_html"), host.alias("_at"))
    rows = rows.join(wrappers, F.col("_at") == F.col("_host"), "left").drop("_at", "_host")
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(pages(spark, folder).select("page_id", "url", "html"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
