"""Main text of web pages, told from what a site repeats by a style tree.

The pages of one host are merged into one tree.  A node of it is a branch, the labels (tag,
class and role) from the root down to an element.  Two entropies say how much a branch
matters: how its presentation, the sequence of child elements, differs between pages, and
how its content, the text blocks anywhere below it, does.  Menus, notices and adverts
repeat, so they carry little; an article's text is new on every page.  Branches of low
importance are removed from each page, and what is left is its text.

What the markup says of a branch (``nav``, ``class="advert"``, ``article``) weighs its
importance, which also tells reader comments, new on every page, from the article.  A few
pages prove little, so the entropies count the more, the more different pages a host has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from filingflow.llm.tables import read_table, stored, with_column
from filingflow.session import lookup_join, ship_library

# Comments, declarations and tags; a tag with an open quote ends at the next bracket.
MARKUP = re.compile(
    r"""<!--(?s:.*?)(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>"""
)
NAMING = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose text is never part of a page's text; that of the first ones is no markup either.
RAW = frozenset("script style title textarea noscript iframe xmp".split())
HIDDEN = RAW | frozenset("head template select option button object svg math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# What a new element ends if it is still open inside the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH = ({"p"}, {"table", "td", "th", "li", "div", "article", "section", "blockquote", "body"})

SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
SIDE_WORDS = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disclaimer|footer|login|masthead|menu|modal|navbar|nav|navigation|newsletter|notices?|pagination|popup|promo|related|"
    r"search|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?![a-z])"
)
MAIN_TAGS = frozenset({"article", "main"})
# Factors that the words of the markup put on a branch's importance, which is 1 at most.
SIDE, PLAIN, MAIN = 0.3, 1.0, 2.0
LEAST_IMPORTANCE = 0.35
# As many different pages of a host as count as much as the assumption that a branch matters.
EVIDENCE = 10
# A branch with more styles than one is judged more by these than by its content.
CONTENT_WEIGHT = 0.9


class Element:
    """An open element; ``branch`` numbers the labels from below the body down to it."""

    __slots__ = ("tag", "branch", "weights", "children", "hidden")

    def __init__(self, tag: str, branch: tuple[int, ...], weights: tuple[float, ...], hidden: bool):
        self.tag, self.branch, self.weights, self.hidden = tag, branch, weights, hidden
        self.children: list[int] = []


@lru_cache(100_000)
def _label(tag: str, names: str, in_main: bool) -> tuple[int, float]:
    """The number of a label, and the weight of its words.  An article's own header belongs to it."""
    weight = MAIN if tag in MAIN_TAGS else PLAIN
    if tag in SIDE_TAGS or (tag == "header" and not in_main) or SIDE_WORDS.search(names):
        weight = SIDE
    return xxhash.xxh3_64_intdigest(f"{tag} {re.sub(r'[0-9]+', '0', names)} {in_main}") >> 1, weight


@lru_cache(100_000)
def _below(branch: int, label: int) -> int:
    return xxhash.xxh3_64_intdigest(b"%d %d" % (branch, label)) >> 1


class Page:
    """The text blocks of a page with their branches, and the style of each element."""

    def __init__(self, html: str):
        self.blocks: list[tuple[Element, str]] = []
        self.elements: list[Element] = []
        self._open = [Element("body", (), (), False)]
        self._text: list[str] = []
        at = 0
        while match := MARKUP.search(html, at):
            if match.start() > at:
                self._text.append(html[at : match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._end({tag}, ())
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            else:
                self._start(tag, match[3])
        self._text.append(html[at:])
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE or tag in VOID or tag in ("html", "body"):
            if tag == "br" or tag not in INLINE:
                self._text.append(" ")
            if tag == "hr":
                self._finish_block()
            return
        self._finish_block()
        self._end(*PARAGRAPH)
        if tag in ENDS:
            self._end(*ENDS[tag])
        above = self._open[-1]
        names = " ".join(m[1].strip("\"'") for m in NAMING.finditer(attributes)).lower() if attributes else ""
        label, weight = _label(tag, names, MAIN in above.weights)
        above.children.append(label)
        branch = (*above.branch, _below(above.branch[-1] if above.branch else 0, label))
        element = Element(tag, branch, (*above.weights, weight), above.hidden or tag in HIDDEN)
        self.elements.append(element)
        if not attributes.endswith("/") or tag not in ("svg", "math"):
            self._open.append(element)

    def _end(self, tags: set[str], within: set[str] | tuple) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if next(iter(tags)) in INLINE:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags:
                self._finish_block()
                del self._open[i:]
                return
            if self._open[i].tag in within:
                return

    def _finish_block(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            self._text = []
            if text and not self._open[-1].hidden:
                self.blocks.append((self._open[-1], text))


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _items(html: str | None) -> list[tuple]:
    """(branch, weights, is a style, value) of every different block and style of a page."""
    page = Page(html or "")
    texts = {(e.branch, e.weights, False, _number(text)) for e, text in page.blocks}
    # The same elements many times in a row are one style, whatever their number.
    styles = {
        (e.branch, e.weights, True, _number(repr([label for label, _ in groupby(e.children)])))
        for e in page.elements
        if e.children and not e.hidden
    }
    return sorted(texts | styles)


def _site(url: str) -> Column:
    """The lower-case host of a URL; null without one."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    return F.when(host != "", host)


def low_importance_branches(pages: DataFrame) -> DataFrame:
    """(site, noise) with the numbers of all branches of little importance; ``pages`` has site and html.

    Copies of a page count once.  A text block or style in all of a site's pages has an
    entropy of 1, one that is in a single page an entropy of 0; every different block of a
    branch counts alike, so a passage that many articles share does not outweigh the rest.
    """
    items = "array<struct<branch: array<long>, weights: array<float>, style: boolean, value: long>>"

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 100):
                part = batch.slice(row, 100)
                found = [[((), (), False, 0), *_items(html.as_py())] for html in part.column("html")]
                found = [[dict(zip(("branch", "weights", "style", "value"), i, strict=True)) for i in page] for page in found]
                yield pa.RecordBatch.from_arrays([*part.select(["site", "copy"]).columns, pa.array(found, arrow)], names=["site", "copy", "items"])

    rows = pages.select("site", F.xxhash64("html").alias("copy"), "html")
    schema = with_column(rows.select("site", "copy"), f"items {items}")
    arrow = to_arrow_schema(schema).field("items").type
    different = rows.mapInArrow(survey, schema).groupBy("site", "copy").agg(F.first("items").alias("items"))
    counted = different.select("site", F.inline("items")).groupBy("site", "branch", "weights", "style", "value").agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    spread = counted.groupBy("site", "branch", "weights", "style").agg(
        F.count(F.lit(1)).alias("values"),
        F.sum(F.log("n")).alias("logs"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.log("n")).alias("n_logs"),
    )
    spread = stored(spread, "site-branches")
    sizes = spread.where("size(branch) = 0").select("site", F.log("n").alias("most"), (F.col("n") - 1).alias("evidence"))
    # A block counts for every branch that it lies in, a style for its own element.
    within = F.arrays_zip(F.col("branch").alias("branch"), F.col("weights").alias("weight"))
    within = F.when(F.col("style"), F.slice(within, -1, 1)).otherwise(within)
    text, style = (lambda c: F.sum(F.when(~F.col("style"), F.col(c)))), (lambda c: F.sum(F.when(F.col("style"), F.col(c))))
    branches = (
        spread.where("size(branch) > 0")
        .select("site", F.explode(within).alias("at"), "style", "values", "logs", "n", "n_logs")
        .groupBy("site", "at")
        .agg(
            (text("logs") / text("values")).alias("repeated"),
            F.coalesce(style("values"), F.lit(0)).alias("styles"),
            (F.log(style("n")) - style("n_logs") / style("n")).alias("variety"),
        )
        .join(sizes.where("most > 0"), "site", "left")
    )
    content = 1 - F.coalesce(F.col("repeated") / F.col("most"), F.lit(0.0))
    presentation = F.coalesce(F.col("variety") / F.col("most"), F.lit(0.0))
    share = F.pow(F.lit(CONTENT_WEIGHT), "styles")
    entropy = share * content + (1 - share) * presentation
    evidence = F.coalesce("evidence", F.lit(0.0))
    importance = F.col("at.weight") * (EVIDENCE + evidence * F.coalesce(entropy, F.lit(0.0))) / (EVIDENCE + evidence)
    return branches.where(importance < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_set("at.branch").alias("noise"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``main_text``: the blocks of the page outside low-importance branches, one a line.

    ``pages`` has url and html; other columns pass through, an existing ``main_text`` is
    replaced.  Pages without a host are sites of their own, so only their markup is judged.
    Null and empty pages have an empty text; text without markup is kept as one block.
    """
    ship_library(pages.sparkSession)
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "main_text")]
    site = F.coalesce(_site("url"), F.concat(F.lit("//"), F.xxhash64("html").cast("string")))
    rows = pages.select(site.alias("site"), F.struct(*others).alias("page"), "html")
    noise = stored(low_importance_branches(rows), "site-noise")
    schema = with_column(rows.select("page"), "main_text string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = [], {}
            for site, html, noise in zip(*(batch.column(c) for c in ("site", "html", "noise")), strict=True):
                site = site.as_py()
                if site not in known:
                    known[site] = frozenset(noise.as_py() or ())
                blocks = Page(html.as_py() or "").blocks
                texts.append("\n".join(text for element, text in blocks if known[site].isdisjoint(element.branch)))
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], names=["page", "main_text"])

    return lookup_join(rows, noise, "site").select("site", "page", "html", "noise").mapInArrow(extract, schema).select("page.*", "main_text")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
