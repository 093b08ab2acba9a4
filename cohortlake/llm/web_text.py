"""The main text of web pages, from the template that pages of one host share.

Pages of a host are filled-in copies of a template. Each page is read as a list
of tokens: its containers, named by their path, and the text blocks they hold.
Tokens that occur equally often in every page form an equivalence class: their
occurrence vectors are equal, which sums of hashes over (page, count) show
without gathering a host's pages in one place. Text in the class of a container
comes with the template, as a menu or a disclaimer does. A container with other
text is a slot, and all slots together are the page's own text. Slots also hold advertisements, comments and
the like, which differ from page to page; those are known by the names of their
containers.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlake.llm.scratch import Scratch

# Attribute values in quotes may hold a ">".
TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
CONTAINERS = {"html", "head", "body", "nav", "header", "footer", "aside", "article", "main", "section", "div", "form", "ul", "ol", "dl", "table", "dialog", "menu", "figure", "details"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "blockquote", "pre", "figcaption", "hr", "address", "summary", "tbody", "thead", "caption"} | CONTAINERS
# Containers that never hold the article; a form or a header may.
FURNITURE = {"head", "nav", "footer", "aside", "dialog", "menu"}
# Containers of the page or its article, whatever words their attributes hold.
ARTICLE = {"main", "article"}
NEVER_FURNITURE = {"html", "body"} | ARTICLE
# Words in class and id attributes that mark page furniture.
NOTICE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|disqus|sidebar|menu|navbar|nav|breadcrumbs?|footer|share|social|related)(?:$|[\s_-])", re.IGNORECASE)
# Of these, the words that articles use for their own parts too, such as a section on related work.
AMBIGUOUS = re.compile(r"(?:^|[\s_-])(?:banner|promo\w*|notice|menu|nav|footer|share|social|related|replies)(?=$|[\s_-])", re.IGNORECASE)
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Different pages that must share a text before it counts as part of their template.
LEAST_PAGES = 4


@dataclass(slots=True)
class Container:
    """A container of a page, with what it and the containers inside it hold."""

    name: str
    path: str
    parent: int
    in_article: bool = False
    furniture: bool = False
    named: bool = False
    ambiguous: bool = False
    header: bool = False
    chars: int = 0
    linked: int = 0
    articles: int = 0
    headlines: int = 0


def _mark_furniture(found: list[Container]) -> None:
    """Decides for each container whether it is page furniture, from its name and what it holds.

    A name alone does not condemn a container with most of the page's text,
    unless the page has an article elsewhere, nor a header with a headline.
    Inside an article, a part whose name may be one of the article's own goes
    only if links make up most of it. Where articles hold most of the text,
    a container outside them needs a headline to stay.
    """
    for one in reversed(found[1:]):
        above = found[one.parent]
        above.chars += one.chars
        above.linked += one.linked
        above.articles += one.articles
        above.headlines += one.headlines
    page = found[0]
    mostly_article = 2 * sum(one.chars for one in found if one.articles and one.name in ARTICLE and not one.in_article) > page.chars
    for one in found[1:]:
        holds_article = 2 * one.chars > page.chars and (one.in_article or one.articles == page.articles)
        own_part = one.in_article and one.ambiguous and 2 * one.linked <= one.chars
        by_name = one.named and not holds_article and not own_part
        by_header = one.header and not (one.in_article or one.headlines or holds_article)
        outside = mostly_article and not (one.in_article or one.articles or one.headlines)
        one.furniture |= found[one.parent].furniture or by_name or by_header or outside


def read_blocks(page: str | None) -> Iterator[tuple[int, str, str, bool]]:
    """(container, its path, block text, in page furniture) for each text block of a page, in order.

    A container also yields an empty block where it starts. Paths leave out
    numbers, which often count articles; a container with a number in its name
    yields a second empty block under the full name.
    """
    found = [Container("", "", 0)]
    path = [0]
    blocks: list[tuple[int, str, str]] = []
    parts: list[str] = []
    at = 0
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((path[-1], found[path[-1]].path, text))
            found[path[-1]].chars += len(text)

    page = page or ""
    for tag in TOKEN.finditer(page):
        parts.append(page[at : tag.start()])
        found[path[-1]].linked += len(parts[-1]) if in_link else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if name not in CONTAINERS:
            found[path[-1]].headlines += name == "h1" and not tag[2]
            continue
        if tag[2]:
            if opened := [k for k, p in enumerate(path) if found[p].name == name]:
                del path[opened[-1] :]
            continue
        labels = " ".join(a or b or c for a, b, c in LABEL.findall(tag[4]))
        mark = re.sub(r"[\d/]+", "#", labels)
        above = found[path[-1]]
        one = Container(name, f"{above.path}/{name}{'.' + mark if mark else ''}", path[-1])
        one.in_article = above.in_article or above.name in ARTICLE
        one.articles = int(name in ARTICLE)
        one.furniture = name in FURNITURE
        if name not in NEVER_FURNITURE:
            one.named = name == "form" or bool(NOTICE.search(labels))
            one.ambiguous = name != "form" and not NOTICE.search(AMBIGUOUS.sub(" ", labels))
            one.header = name == "header" or bool(HEADER.search(labels))
        path.append(len(found))
        blocks.append((len(found), one.path, ""))
        if mark != labels:
            blocks.append((len(found), f"{above.path}/{name}.{labels}", ""))
        found.append(one)
    parts.append(page[at:])
    end_block()
    _mark_furniture(found)
    for k, place, text in blocks:
        yield k, place, text, found[k].furniture


def _token(path: str, text: str) -> int:
    """A signed hash that names a block of text, or a container by an empty text."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


def _tokens(pages: DataFrame, host, page: str) -> DataFrame:
    """(host, token, is_text, left, right, seen): each token's occurrence vector as two sums of hashes.

    ``seen`` has a bit for each page with the token, so equal pages set the same
    one, and its bits never outnumber the different pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict = defaultdict(lambda: [0, 0, 0])
            for site, content in zip(*batch.columns, strict=True):
                site, content = site.as_py(), content.as_py()
                times = Counter((_token(path, text), text != "") for _, path, text, outside in read_blocks(content) if not outside)
                name = xxhash.xxh64_intdigest((content or "").encode())
                for token, n in times.items():
                    entry = found[site, *token]
                    part = xxhash.xxh64_intdigest(f"{name} {n}".encode())
                    entry[0] += part >> 32
                    entry[1] += part & 0xFFFFFFFF
                    entry[2] |= 1 << name % 63
            rows = [(*key, *entry) for key, entry in found.items()]
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            names = ["host", "token", "is_text", "left", "right", "seen"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "host string, token bigint, is_text boolean, left bigint, right bigint, seen bigint"
    local = pages.select(host, F.col(page)).mapInArrow(count, schema)
    sums = [F.sum("left").alias("left"), F.sum("right").alias("right"), F.bit_or("seen").alias("seen")]
    return local.groupBy("host", "token", "is_text").agg(*sums)


def template_texts(tokens: DataFrame) -> DataFrame:
    """(host, template): the text tokens that belong to each host's template.

    They occur in the same pages, and as often in each, as one of its containers.
    """
    common = tokens.where(F.bit_count("seen") >= LEAST_PAGES)
    texts = F.collect_list(F.when(F.col("is_text"), F.col("token")))
    classes = common.groupBy("host", "left", "right").agg(F.bool_or(~F.col("is_text")).alias("tagged"), texts.alias("texts"))
    return classes.where(F.col("tagged") & (F.size("texts") > 0)).groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def main_text(page: str | None, template: Collection[int] = ()) -> str:
    """The text blocks of a page without its furniture and the containers that its template fills.

    A repeated sentence beside text of the page's own stays, as does everything
    in a page that has no text of its own.
    """
    blocks = [(k, path, text) for k, path, text, outside in read_blocks(page) if text and not outside]
    slots = {k for k, path, text in blocks if _token(path, text) not in template} if template else set()
    return "\n\n".join(text for k, _, text in blocks if not slots or k in slots)


@F.arrow_udf(StringType())
def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, templates in batches:
        yield pa.array([main_text(p.as_py(), frozenset(t.as_py() or ())) for p, t in zip(pages, templates, strict=True)], pa.string())


def extract_articles(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of its markup.

    Blocks are separated by an empty line and hold single spaces. Null and empty
    pages give an empty text; pages without a host in their address share one
    template. Repeated rows are extracted each. A column of ``pages`` named
    text is replaced.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    # As a written table, the templates are broadcast when small; otherwise the pages of a large host are split over tasks.
    templates = Scratch(pages.sparkSession).write(template_texts(_tokens(pages, host.alias("host"), page)), "host-templates")
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in ("text", page)]).alias("row"), F.col(page).alias("page"), host.alias("host"))
    return rows.join(templates, "host", "left").select("row.*", _extract("page", "template").alias("text"))
