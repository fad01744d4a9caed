"""Extract the main text of web pages with the help of the other pages of their site.

The pages of a site are merged into one tree: elements with the same tags and
classes on the way to them are one node. A node matters when its content is
each page's own, and when the branch that it is part of is laid out differently
from page to page, as articles are; menus and notices come in one form with the
same words. Both are measured as entropies over the pages of the site. What an
element says of itself counts as well: pages name their navigation, footers,
adverts and articles, which also serves sites of very few pages. Branches that
matter little are left out of every page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import prepare_workers, stored, table

#: Importance, as a share of the site's most important node, below which text is left out.
LEAST_IMPORTANCE = 0.2
#: What the content of a branch counts for if its layout never changes.
FIXED_LAYOUT = 0.1

#: Elements that break the text into blocks; the others, such as links, stay within a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody"
    " td tfoot th thead tr ul".split()
)
#: Elements without content, and so without an end.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold main text.
ASIDE = frozenset(
    "aside audio button canvas dialog footer form head iframe label math menu nav noembed noframes noscript object option"
    " script search select style svg template textarea title video xmp".split()
)
#: Words in classes, ids and roles that mean the same (so does "header" outside of articles).
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: A start tag of these ends an open element of the second kind.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
    "tfoot": {"tbody", "tr", "td", "th"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
#: ... unless one of these was opened in between.
SCOPES = frozenset("body div dl menu ol select table ul".split())

# Comments, declarations, tags, and a tag that the page's end cuts off.
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>"""
    r"""|</?[a-zA-Z][^>]*\Z""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![^\s"'/])(?:hidden(?![^\s=/])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_NUMBER = re.compile(r"\d+")
_IN_MAIN = re.compile(r"/(?:article|main)(?![^./])")

BLOCK = pa.struct([("node", pa.string()), ("kind", pa.int32()), ("linked", pa.int32()), ("text", pa.string())])
LAYOUT = pa.struct([("node", pa.string()), ("layout", pa.string())])
PARSED = (
    "page_id long, url string, site string, blocks array<struct<node: string, kind: int, linked: int, text: string>>,"
    " layouts array<struct<node: string, layout: string>>"
)

#: What a page says of its text: no main text, nothing, main text.
ASIDE_TEXT, ANY_TEXT, MAIN_TEXT = -1, 0, 1


@dataclass(slots=True)
class Element:
    """An open element; one that does not break the text shares the node of the element around it."""

    name: str
    node: str
    kind: int
    breaks: bool
    linked: bool = False
    children: list[str] = field(default_factory=list)


class PageReader:
    """Reads one page into ``blocks`` and ``layouts``.

    Broken markup is read much as browsers do: missing end tags are added, and
    end tags without a start ignored.
    """

    def __init__(self, page: str):
        self.stack = [Element("", "", ANY_TEXT, True)]
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, int, int, str]] = []
        self.layouts: list[tuple[str, str]] = []
        at = 0
        while tag := _TAG.search(page, at):
            self._add(page[at : tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if not name:
                continue
            if tag["end"]:
                self._end(name)
            elif name in RAW:
                ending = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = ending.end() if ending else len(page)
            else:
                self._start(name, tag["attributes"])
        self._add(page[at:])
        self._close(1)
        self._flush()
        if any(kind == MAIN_TEXT for _, kind, _, _ in self.blocks):
            # A page that names its main part has none outside of it.
            self.blocks = [(n, k if _IN_MAIN.search(n) else ASIDE_TEXT, *rest) for n, k, *rest in self.blocks]

    def _add(self, piece: str) -> None:
        # Asides within a line are left out at once; others are blocks of their own.
        if piece and (self.stack[-1].kind != ASIDE_TEXT or self._holder().kind == ASIDE_TEXT):
            self.text.append(html.unescape(piece))
            if self.stack[-1].linked:
                self.linked += len(piece)

    def _holder(self) -> Element:
        return next(e for e in reversed(self.stack) if e.breaks)

    def _flush(self) -> None:
        if self.text and (line := " ".join("".join(self.text).split())):
            holder = self._holder()
            self.blocks.append((holder.node, holder.kind, min(self.linked, len(line)), line))
        self.text.clear()
        self.linked = 0

    def _close(self, depth: int) -> None:
        """End the elements from this depth on."""
        if any(e.breaks for e in self.stack[depth:]):
            self._flush()
        self.layouts += [(e.node, ",".join(e.children)) for e in self.stack[depth:] if e.children]
        del self.stack[depth:]

    def _end(self, name: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].name == name:
                return self._close(depth)
            if self.stack[depth].breaks and name not in BLOCKS:
                return

    def _start(self, name: str, attributes: str) -> None:
        breaks = name in BLOCKS
        if breaks:
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].name in SCOPES:
                    break
                if self.stack[depth].name == "p" or self.stack[depth].name in ENDS.get(name, ()):
                    self._close(depth)
            self._flush()
        if name in EMPTY:
            return self._add(" ")
        classes, words, hidden = _declared(attributes)
        outer, holder = self.stack[-1], self._holder()
        aside = hidden or name in ASIDE or not ASIDE_WORDS.isdisjoint(words)
        aside |= outer.kind != MAIN_TEXT and not _IN_MAIN.search(outer.node) and (name == "header" or "header" in words)
        if name in ("html", "body"):
            kind = ANY_TEXT
        elif name in ("article", "main") and not aside and (outer.kind != ASIDE_TEXT or any(e.name == "form" for e in self.stack)):
            kind = MAIN_TEXT  # some sites wrap whole pages in a form
        elif aside or outer.kind == ASIDE_TEXT:
            kind = ASIDE_TEXT
        else:
            # Parts of an article with a class of their own are judged by what the site does with them.
            kind = ANY_TEXT if classes and breaks else outer.kind
        if breaks:
            holder.children.append(name + classes)
        node = f"{holder.node}/{name}{classes}" if breaks else holder.node
        self.stack.append(Element(name, node, kind, breaks, outer.linked or name == "a"))


def _declared(attributes: str) -> tuple[str, set[str], bool]:
    """Classes, ids and role as they name a node, the words in them, and whether the element is hidden."""
    names, words = set(), set()
    if not attributes:
        return "", words, False
    for _, *values in _ATTRIBUTE.findall(attributes):
        for name in "".join(values).lower().replace("/", "").split():
            names.add("." + _NUMBER.sub("0", name))
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in ("has", "with", "no"):  # such classes tell of other elements
                words.update(parts)
    return "".join(sorted(names)), words, _HIDDEN.search(attributes) is not None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [PageReader(page or "") for page in batch.column(3).to_pylist()]
        blocks = pa.array([[dict(zip(BLOCK.names, b)) for b in page.blocks] for page in pages], pa.list_(BLOCK))
        layouts = pa.array([[dict(zip(LAYOUT.names, v)) for v in page.layouts] for page in pages], pa.list_(LAYOUT))
        names = ["page_id", "url", "site", "blocks", "layouts"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], blocks, layouts], names=names)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each row. Blocks stand
    on lines of their own, character references are decoded, white space within
    a block becomes one space, and nothing is cut. A null or empty page has an
    empty text. Pages whose ``url`` is null or names no host form a site of their
    own. Pages with equal content count once in their site; each still gets its
    text, as do repeated rows.
    """
    prepare_workers(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    slim = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(host, F.lit("")).alias("site"),
        F.col("html").cast("string").alias("html"),
    )
    parsed = stored(slim.mapInArrow(_parsed, PARSED), "parsed-pages", "zstd")
    left_out = stored(_unimportant(parsed), "unimportant-nodes").withColumnRenamed("site", "place")
    own = F.array_intersect(F.transform("blocks", lambda b: b.node), F.coalesce("nodes", F.array().cast("array<string>")))
    kept = F.filter("blocks", lambda b: (b.kind == MAIN_TEXT) | ((b.kind == ANY_TEXT) & ~F.array_contains("own", b.node)))
    text = F.array_join(F.transform("kept", lambda b: b.text), "\n")
    return (
        parsed.join(left_out, F.col("site") == F.col("place"), "left")
        .withColumn("own", own)
        .withColumn("kept", kept)
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _unimportant(parsed: DataFrame) -> DataFrame:
    """For each site, the nodes whose text is left out where pages say nothing about it."""
    page = F.xxhash64(F.transform("blocks", lambda b: b.text)).alias("page")
    blocks = parsed.select("site", page, F.explode("blocks").alias("b")).select(
        "site", "page", "b.node", "b.kind", F.xxhash64("b.text").alias("text"), F.length("b.text").alias("length"), "b.linked"
    )
    blocks = blocks.distinct()
    # Entropy of a text over the pages that have it, as a share of the most that is possible.
    same = blocks.groupBy("site", "node", "text").agg(
        F.count("*").alias("k"), F.sum("length").alias("length"), F.sum("linked").alias("linked"), F.min("kind").alias("kind")
    )
    texts = same.groupBy("site", "node").agg(
        (F.sum(F.col("k") * F.log("k")) / F.sum("k")).alias("repeated"),
        (1 - F.sum("linked") / F.sum("length")).alias("unlinked"),
        F.max((F.col("kind") == ANY_TEXT).cast("int")).alias("open"),
    )
    spread = blocks.select("site", "node", "page").distinct().groupBy("site", "node").agg(F.log(F.count("*")).alias("most"))
    layouts = parsed.select("site", page, F.explode("layouts").alias("v")).select("site", "page", "v.*").distinct()
    layouts = layouts.groupBy("site", "node", "layout").agg(F.count("*").alias("k")).groupBy("site", "node")
    layouts = layouts.agg(F.log(F.sum("k")).alias("most"), (F.sum(F.col("k") * F.log("k")) / F.sum("k")).alias("same"))
    layouts = layouts.select("site", F.col("node").alias("branch"), F.when(F.col("most") > 0, 1 - F.col("same") / F.col("most")).otherwise(1.0).alias("varied"))
    # The branches that lead to a node, without the page's own body.
    steps = F.split("node", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = F.filter(above, lambda b: ~b.rlike(r"/(html|body)[^/]*$"))
    nodes = texts.join(spread, ["site", "node"])
    branches = nodes.where("node <> ''").select("site", "node", F.explode(above).alias("branch")).join(layouts, ["site", "branch"])
    varied = branches.groupBy("site", "node").agg(F.max("varied").alias("varied"))
    own_words = F.when(F.col("most") > 0, 1 - F.col("repeated") / F.col("most")).otherwise(1.0)
    layout = F.coalesce("varied", F.when(F.col("most") > 0, 0.0).otherwise(1.0))
    importance = own_words * F.col("unlinked") * (FIXED_LAYOUT + (1 - FIXED_LAYOUT) * layout)
    nodes = nodes.join(varied, ["site", "node"], "left").select("site", "node", "open", importance.alias("importance"))
    best = nodes.groupBy("site").agg(F.max("importance").alias("best"))
    low = nodes.join(best, "site").where((F.col("open") == 1) & (F.col("importance") < LEAST_IMPORTANCE * F.col("best")))
    return low.groupBy("site").agg(F.collect_list("node").alias("nodes"))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(table(spark, tables_dir, "pages"))
