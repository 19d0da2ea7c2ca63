"""Main text of web pages by removal of site templates.

Pages of one site share their frame: menus, banners, footers.  Every page is cut into
element subtrees, each known by a hash of its element path (names, ids and classes, with
numbers left out).  Spark counts on how many pages of a host a subtree occurs and how
much running text it carries there.  Subtrees that recur across the host's pages but
carry little text next to the host's main one are its template and are deleted.  Inside
the article that holds for equal text only: its tables, quotes and summaries have the same
place on every page, but only what articles share word for word belongs to the site.

Elements that say themselves that they are not part of the article (menus, forms,
scripts, adverts, reader comments) are left out while parsing, so a host of which only a
page or two is known comes out clean as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored
from feedlens.llm.words import steps
from feedlens.sources.sizing import broadcast_if_small

#: Pages of a host on which a subtree has to recur, and the running text it may carry
#: there, as a share of that of the host's main subtree.
LEAST_PAGES = 3
MOST_TEXT = 0.2

#: Elements whose content is never text of the page.
RAW = "script style noscript template textarea title svg iframe select"
#: Elements that are never part of the article.
OUTSIDE = set("nav header footer aside form button dialog menu head".split())
#: Elements that make up the frame of a page and so the paths of its subtrees.
FRAME = OUTSIDE | set("body main article section div table".split())
#: Elements within a line; any other ends the block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup time tt u var wbr br".split())
#: Words in an id, class or role that mark a subtree as not part of the article.
MARKS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
            "cookie cookies consent disqus footer header menu modal nav navbar navigation newsletter "
            "notice notices popup promo promoted related share sharing sidebar social sponsor "
            "sponsored subscribe widget".split())

#: Elements that only matter to the frame where a name marks them, and those inside them.
MARKED = set("p ul ol dl".split())


def marked(name: str, names: str) -> bool:
    """Whether the id, class and role of an element mark it as not part of the article.

    The whole page and its main part are never marked, whatever their classes say of what
    surrounds them, and an article only by a whole name such as ``comment``.
    """
    if name in ("body", "main"):
        return False
    return not MARKS.isdisjoint(names.split() if name == "article" else re.split(r"[^a-z]+", names))


_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    rf"|<({RAW.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|</?[a-z][^<>]*\Z""",
    re.I | re.S)
_NAMES = re.compile(r"""\b(?:id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANK = re.compile(r"\s+")
#: The article around the main subtree: its outermost article element, else its main
#: element, else what its sections and tables are part of, unless that is the whole page.
_ARTICLE = (r"coalesce(nullif(regexp_extract(main.path, '^(.*?>article(?![a-z])[^>]*)', 1), ''), "
            r"nullif(regexp_extract(main.path, '^(.*?>main(?![a-z])[^>]*)', 1), ''), "
            r"nullif(regexp_extract(main.path, '^(.*>(?!body|section|table)[^>]*)(?:>(?:section|table)[^>]*)+$', 1), ''), "
            "main.path)")


def subtrees(html: str) -> list[tuple[str, str, int]]:
    """Path, text and number of characters in links of each run of blocks of a page.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by a line feed.  Unclosed and misplaced tags are tolerated.
    """
    found: list[tuple[str, str, int]] = []
    frame: list[tuple[str, str, bool]] = [("", "", True)]
    text: list[str] = []
    in_link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        block = _BLANK.sub(" ", unescape("".join(text))).strip()
        if block and frame[-1][2]:
            path = frame[-1][1]
            if found and found[-1][0] == path:
                found[-1] = (path, f"{found[-1][1]}\n{block}", found[-1][2] + linked)
            else:
                found.append((path, block, linked))
        text.clear()
        linked = 0

    for tag in _TAG.finditer(html):
        if tag.start() > at:
            text.append(html[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        closing, name, rest = ((tag[2], tag[3], tag[4]) if tag[3] else (tag[5], tag[6], tag[7]))
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not closing
        if name == "br":
            text.append(" ")
        if name in INLINE:
            continue
        end_block()
        if frame[-1][0] == "p" and not closing:
            frame.pop()  # a paragraph ends where another block begins
        if name not in FRAME and name not in MARKED:
            continue
        if closing:
            depth = next((k for k in range(len(frame) - 1, 0, -1) if frame[k][0] == name), 0)
            if depth:
                del frame[depth:]
        elif not rest.endswith("/"):
            names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(rest)).lower()
            shown = frame[-1][2] and name not in OUTSIDE and not marked(name, names)
            if shown and name in MARKED:
                continue
            label = re.sub(r"\d+", "", f"{name}.{names}" if names else name)
            frame.append((name, f"{frame[-1][1]}>{label}", shown))
    if at < len(html):
        text.append(html[at:])
    end_block()
    return found


def _parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("links", pa.int64())]))
    for batch in batches:
        for part in steps(batch, "html"):
            cut = [[{"path": path, "text": text, "links": links} for path, text, links in subtrees(html)]
                   for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(cut, kind)],
                ["page_id", "url", "parts"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` holds the blocks of the article in page order, joined by a line feed; it is
    empty for NULL or empty pages and for those without an article.  Pages without a
    host in their url count as one site.  Repeated rows stay repeated.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _parse_rows, f"page_id {kind}, url string, parts array<struct<path:string,text:string,links:bigint>>")
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)),
                                       F.lit(""))), "parsed-pages")

    # One row for each subtree of a page, however often its path occurs there.
    sizes = parsed.select("host", F.explode(F.expr(
        "transform(array_distinct(transform(parts, p -> p.path)), path -> struct(path, "
        "aggregate(filter(parts, p -> p.path = path), 0L, (n, p) -> n + length(p.text) - p.links) AS text))"
    )).alias("part")).groupBy("host", "part.path").agg(F.count("*").alias("pages"), F.avg("part.text").alias("text"),
                                                        F.sum("part.text").alias("total"))
    main = sizes.groupBy("host").agg(F.max(F.struct("total", "path", "text")).alias("main")).select(
        "host", F.col("main.text").alias("main"), F.expr(_ARTICLE).alias("article"))
    inside = F.expr("path = article OR startswith(path, article || '>')")
    template = stored(sizes.filter(f"pages >= {LEAST_PAGES}").join(main, "host").filter(
        f"text < {MOST_TEXT} * main").withColumn("inside", inside).groupBy("host").agg(
        F.collect_list(F.when(~F.col("inside"), F.xxhash64("path"))).alias("template"),
        F.collect_list(F.when(F.col("inside"), F.xxhash64("path"))).alias("inner")), "templates")
    pages = parsed.join(broadcast_if_small(template), "host", "left").withColumn("page", F.xxhash64("parts"))
    if template.filter("size(inner) > 0").isEmpty():
        pages = pages.withColumn("shared", F.lit(None).cast("array<bigint>"))
    else:
        pages = pages.join(broadcast_if_small(_shared_text(pages)), ["host", "page"], "left")
    text = F.expr("array_join(transform(filter(parts, p -> NOT (coalesce(array_contains(template, xxhash64(p.path)), "
                  "false) OR coalesce(array_contains(shared, xxhash64(p.path, p.text)), false))), p -> p.text), '\\n')")
    return pages.select("page_id", "url", text.alias("text"))


def _shared_text(pages: DataFrame) -> DataFrame:
    """``host, page, shared``: the text inside the article of a page, in subtrees ``inner``,
    that other articles of the host hold too.

    Pages with the same longest text are copies of one article and count once.
    """
    parts = stored(pages.filter("size(inner) > 0").select(
        "host", "page", F.expr("array_max(transform(parts, p -> struct(length(p.text), xxhash64(p.text) AS print))).print")
        .alias("print"), F.explode(F.expr(
            "array_distinct(transform(filter(parts, p -> array_contains(inner, xxhash64(p.path))), "
            "p -> xxhash64(p.path, p.text)))")).alias("part")).distinct(), "article-parts")
    shared = parts.select("host", "part", "print").distinct().groupBy("host", "part").count().filter(
        F.col("count") >= LEAST_PAGES).select("host", "part")
    return stored(parts.join(broadcast_if_small(stored(shared, "shared-parts")), ["host", "part"]).groupBy(
        "host", "page").agg(F.collect_list("part").alias("shared")), "shared-text")
