"""Main text of web pages, with the template that pages of a host share taken away."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import materialize

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|iframe|object|textarea|select|canvas|annotation|annotation-xml|title|head"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})(?=[\s/>])[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    # formulas
    " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second kind starts.
_CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_INSIDE_P = _INLINE | {"button", "input"}
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog button".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TITLED = _HEADINGS | {"section"}
#: Whole class names, ids and roles of parts set aside.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disclaimer disqus footer form header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted"
    " related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that set a part aside within a longer name too, as in comments-area, unless it holds the article.
_ASIDE_PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu nav navbar"
    " newsletter pagination popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Names that start so describe the layout around a part: has-sidebar, no-comments.
_LAYOUT_WORDS = frozenset("has is no not with without".split())
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
#: Pages of a host that must share a class of tokens, and their share of the host, for it to be template.
MIN_PAGES, MIN_SHARE = 10, 0.5


class Block(NamedTuple):
    path: str  # stands for the open elements with their classes
    around: str  # the same without the innermost element
    text: str
    heading: str  # h1 to h6, or empty
    in_article: bool
    aside: bool


class _Element(NamedTuple):
    name: str
    path: str
    around: str
    in_article: bool
    aside: bool
    part: int  # the innermost part around it whose longer name has a telling word


_OUTSIDE = _Element("", "", "", False, False, 0)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order. White space inside is one space; inline elements don't end a block.

    The first <main> is never set aside, whatever the elements around it are
    called. On a page that has all its articles in parts set aside, the same holds for the first article.
    """
    found = _blocks(html, "main")
    if not any(b.in_article for b in found) and "<article" in html.lower():
        found = _blocks(html, "article")
    return found


def _named_aside(names: list[str]) -> bool:
    """Whether a longer name, such as comments-area, has a word that sets its part aside."""
    words = [re.split("[-_]+", name) for name in names]
    return any(len(w) > 1 and w[0] not in _LAYOUT_WORDS and not _ASIDE_PARTS.isdisjoint(w) for w in words)


def _without_parts(found: list[tuple[Block, int]], parents: list[int]) -> list[Block]:
    """Set aside the parts with longer telling names, but not those with the page's title or all of its text."""
    said, titled = [0] * len(parents), [False] * len(parents)
    for block, part in found:
        if not block.aside:
            said[part] += len(block.text)
            titled[part] |= block.heading == "h1"
    for part in range(len(parents) - 1, 0, -1):
        said[parents[part]] += said[part]
        titled[parents[part]] |= titled[part]
    aside = [False] * len(parents)
    for part in range(1, len(parents)):
        aside[part] = aside[parents[part]] or not titled[part] and said[part] < said[0]
    return [block._replace(aside=True) if aside[part] else block for block, part in found]


def _blocks(html: str, body: str) -> list[Block]:
    found: list[tuple[Block, int]] = []
    open_: list[_Element] = [_OUTSIDE]
    parents = [0]  # of the parts with longer telling names
    text: list[str] = []
    body_seen = False

    def end_block() -> None:
        said = " ".join(unescape("".join(text)).split())
        text.clear()
        if said:
            inner = next(x for x in reversed(open_) if x.name not in _INLINE)
            heading = inner.name if inner.name in _HEADINGS else ""
            found.append((Block(inner.path, inner.around, said, heading, open_[-1].in_article, open_[-1].aside), open_[-1].part))

    at = 0
    for m in _TOKEN.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            if m["silent"] and not m["silent"].lower().startswith("annotation"):
                text.append(" ")
            continue
        if name == "br":
            text.append(" ")
        if name not in _INLINE:
            end_block()
        if m["close"]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].name == name:
                    del open_[k:]
                    break
            continue
        if name in _VOID:
            continue
        if name not in _INSIDE_P:  # unclosed paragraphs and list items end here, with the inline elements in them
            for k in range(len(open_) - 1, 0, -1):
                closer = _CLOSED_BY.get(open_[k].name, ())
                if closer is None or name in closer:
                    del open_[k:]
                    break
                if open_[k].name not in _INLINE:
                    break
        named = [(key.lower(), "".join(value).lower()) for key, *value in _MARKS.findall(m["rest"])]
        marks = " ".join(value for _, value in named)
        _, path, around, article, aside, part = open_[-1]
        if name == body and not body_seen:
            body_seen, aside, part = True, False, 0
        apart = name in _ASIDE_TAGS or name == "header" and not article
        if named and name not in ("body", "html", "article", "main"):
            # in an article, the id of a heading or section names its subject
            telling = " ".join(value for key, value in named if key != "id" or not (article and name in _TITLED)).split()
            apart = apart or not _ASIDE_WORDS.isdisjoint(telling)
            if not apart and _named_aside(" ".join(value for key, value in named if key != "id" or not article).split()):
                parents.append(part)
                part = len(parents) - 1
        if name not in _INLINE:
            path, around = blake2b(f"{path}>{name}.{marks}".encode(), digest_size=8).hexdigest(), path
        open_.append(_Element(name, path, around, article or name in ("article", "main") and not aside, aside or apart, part))
    text.append(html[at:])
    end_block()
    return _without_parts(found, parents)


def host_of(url: F.Column) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """host and `template`: the texts, each after its path and a line break, that its pages' template holds.

    A token is the page itself, a path of elements, or a text with its path. Tokens that occur
    equally often in every page of a host form an equivalence class. Vectors
    of occurrences are never gathered: each page adds its own random number
    times the count, so tokens have equal sums where they have equal vectors,
    and sums combine before the shuffle. A class is valid if it spans enough
    pages and holds the page or a path besides its texts: then the texts are
    fixed parts nested in the template, and all other texts fill its slots.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
                counts = {("page", ""): 1}
                for block in blocks(html):
                    for token in ((block.path, ""), (block.path, block.text)):
                        counts[token] = counts.get(token, 0) + 1
                rows += [(host, path, text, page, n) for (path, text), n in counts.items()]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["host", "path", "text", "page", "n"])

    keyed = pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("page_id", "url", "html").alias("page"), F.coalesce("html", F.lit("")))
    found = keyed.mapInArrow(tokens, "host string, path string, text string, page bigint, n bigint").select(
        "host", "path", F.when(F.col("text") != "", F.concat_ws("\n", "path", "text")).alias("said"),
        F.pmod("page", F.lit(2**40)).alias("page"), "n",
    )
    totals = keyed.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    vectors = found.groupBy("host", "path", "said").agg(
        F.sum((F.col("page") * F.col("n")).cast("decimal(38,0)")).alias("vector"), F.count(F.lit(1)).alias("pages")
    ).where(F.col("pages") >= MIN_PAGES)
    shared = materialize(vectors.join(totals, "host").where(F.col("pages") >= MIN_SHARE * F.col("host_pages")))
    classes = shared.groupBy("host", "vector").agg(
        F.count(F.when(F.col("said").isNull(), 1)).alias("paths"), F.collect_set("said").alias("texts")
    )
    return classes.where("paths > 0 AND size(texts) > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def _slots(said: list[Block], fixed: set[str]) -> list[Block]:
    """The blocks that fill the template's slots, with the fixed wording that belongs to them.

    Articles share headings such as "Sources", and phrases. A fixed text stays
    if two of these hold: it lies between slots, it shares its element with
    one, it is a heading with a slot after it.
    """
    slots = [k for k, b in enumerate(said) if f"{b.path}\n{b.text}" not in fixed]
    if not slots:
        return []
    around, filled = {said[k].around for k in slots}, set(slots)
    return [
        b for k, b in enumerate(said)
        if k in filled or (slots[0] < k < slots[-1]) + (b.around in around) + (b.heading != "" and k < slots[-1]) >= 2
    ]


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: its article without menus, notices, adverts, forms and comments.

    Blocks are joined by an empty line. Where a page marks its article, only
    blocks in it count. The fixed texts of the host's template go (see
    ``host_templates``) and what fills its slots stays, with the headings and
    phrases between them that articles share, and without parts set aside,
    such as comments. An article that has only fixed texts keeps them:
    its host repeats the article. Character references are decoded.

    Needs page_id, url and html; one row per input row. A null or empty page
    has an empty text; pages without a host share one template.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, fixed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                found = blocks(html or "")
                fixed = set(fixed or ())
                article = [b for b in found if b.in_article]
                said = [b for b in article or found if not b.aside]
                kept = _slots(said, fixed)
                if article and not kept:  # copies of one article, not a template
                    kept = said
                texts.append("\n\n".join(b.text for b in kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(host_templates(pages), "host", "left")
    return joined.select(F.col("page_id").cast("long"), "url", "html", "template").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
