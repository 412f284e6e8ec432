"""Main text of web pages through a style tree of each site.

The element trees of all pages of a host are laid over each other: branches with the same
path of element names and classes are one node of the site's tree. A node's importance is
the diversity (normalised entropy) of what the pages hold there, of its presentation (the
sequence of child elements) and of its content (the text), whichever is larger: what is the
same everywhere is template, not text. Branches that say what they are, such as menus, forms,
adverts and comments, have the importance 0 from the start. A page's text is what remains
without its unimportant branches, inside and outside of elements marked as article. Such a
mark only adds evidence: a marked branch that holds most of a page's text is never template,
and inside of an article, where a name such as "social" may be the subject, a name alone
removes nothing that the site's tree finds important.

Character references are decoded, white space is one space, blocks are joined by one space.
Null, empty and textless pages have an empty text. Pages without a readable host, and hosts
of few pages, have no template to learn and are judged by what their elements say. A text that
a host holds on many pages counts once, also if only the marked article is the same, so copies
don't make the place of the text look like template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.html_tree import INLINE, RAW, Element, parse
from gleaner.llm.tables import map_texts, stored

MIN_PAGES = 10
MIN_IMPORTANCE = 0.2

#: Elements and roles that are never part of an article's text.
NEVER_TEXT = RAW | frozenset(
    "head nav footer aside form button select input dialog menu svg canvas object audio video map".split()
)
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids of menus, notices, adverts, comments and the like.
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion "
    "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "footer masthead sidebar sidebars rail widget widgets related recommended "
    "comment comments commentlist disqus respond replies "
    "cookie cookies consent gdpr notice notices notification popup modal overlay disclaimer alert "
    "newsletter subscribe subscription signup login share sharing social search skip".split()
)
_WORD = re.compile(r"[a-z]+")
_MAIN = ("article", "main")
_TITLED = ("section", "h1", "h2", "h3", "h4", "h5", "h6")


def _is_other(element: Element, in_article: bool) -> bool:
    """Whether an element's kind, role or state tells that it isn't article text."""
    a = element.attributes
    return (
        element.tag in NEVER_TEXT
        or element.tag == "header" and not in_article
        or "hidden" in a
        or a.get("aria-hidden") == "true"
        or a.get("role", "").lower() in OTHER_ROLES
    )


def _named_other(element: Element, in_article: bool) -> bool:
    """Whether an element's class or id tells that it isn't article text. The ids of an
    article's sections and headings are made from its words and tell nothing."""
    a = element.attributes
    names = [a.get("class", ""), "" if in_article and element.tag in _TITLED else a.get("id", "")]
    if element.tag in ("html", "body", "main") or not any(names):
        return False
    text = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(names)).lower()
    text = re.sub(r"\b(has|no|with|without)[-_]\S+", "", text)
    words = set(_WORD.findall(text))
    return bool(words & OTHER_NAMES) or "header" in words and not in_article


def _holds_main(element: Element) -> bool:
    todo = [element]
    while todo:
        for child in todo.pop().elements():
            if child.tag in _MAIN and not _is_other(child, False) and not _named_other(child, False):
                return True
            todo.append(child)
    return False


def _step(element: Element) -> str:
    names = re.sub(r"\d+", "", element.attributes.get("class", ""))
    return f"{element.tag}.{'.'.join(sorted(names.split()))}"


def _left_out(element: Element, in_article: bool) -> bool:
    if element.tag in NEVER_TEXT or in_article:
        return _is_other(element, in_article)
    return (_is_other(element, False) or _named_other(element, False)) and not _holds_main(element)


class _Page:
    """The branches of a page that may be text, with their place in the site's tree."""

    def __init__(self, html: str):
        self.root = parse(html)
        self.parents: dict[int, Element] = {}

    def walk(self, skip: Set[int] | None, kept: Set[int] = frozenset()) -> Iterator[tuple[int, Element, list[str], int]]:
        """Every block branch and every one named like a menu or advert, children first: its
        place, itself, its text in pieces and the id of the marked article around it, or 0.
        Places in ``skip`` add nothing to the branch around them, unless the element is one
        of ``kept``. Without a tree to tell, ``skip`` is None and the names decide."""
        stack = [(self.root, _place(0, self.root), iter(self.root.content), [], 0, False)]
        while stack:
            element, place, content, pieces, article, named = stack[-1]
            child = next(content, None)
            if isinstance(child, str):
                pieces.append(child)
            elif child is None:
                stack.pop()
                if element.tag not in INLINE:
                    pieces.append(" ")
                if element.tag not in INLINE or named:
                    yield place, element, pieces, article if article != id(element) else 0
                unimportant = named if skip is None else place in skip
                if stack and (not unimportant or id(element) in kept):
                    stack[-1][3].extend(pieces)
            elif child.tag == "br" or child.tag == "hr":
                pieces.append(" ")
            elif not _left_out(child, bool(article)):
                self.parents[id(child)] = element
                start = [] if child.tag in INLINE else [" "]
                marked = child.tag == "article" or child.tag == "main" and not _holds_main(child)
                named = bool(article) and _named_other(child, True)
                inner = _place(place, child, child.attributes.get("id", "") if named else "")
                stack.append((child, inner, iter(child.content), start, article or marked and id(child), named))

    def _story(self) -> set[int]:
        """The marked article that holds most of the page's text, with all that is around it."""
        longest, size = None, 0
        for _, element, pieces, article in self.walk(None):
            if element.tag in _MAIN and not article or element is self.root:
                length = len(_bare(pieces))
                if element is not self.root and length > size:
                    longest, size = element, length
        found: set[int] = set()
        while longest and 2 * size > length:
            found.add(id(longest))
            longest = self.parents.get(id(longest))
        return found

    def text(self, skip: Set[int] | None) -> str:
        *_, (_, _, pieces, _) = self.walk(skip, self._story() if skip else frozenset())
        return _bare(pieces)


def _bare(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def _place(parent: int, element: Element, name: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{parent} {_step(element)} {re.sub(r'[0-9]+', '', name)}") >> 1


_ROOT = _place(0, Element("", {}))


def host(url: Column) -> Column:
    """The host of a URL in lower case, or null."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.when(found != "", found)


def unimportant_branches(
    pages: DataFrame, *, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """``host, places``: the template branches, maybe none, of each host that has at least
    ``min_pages`` different pages, from ``host, html``."""

    def branches(pages: list[str | None]) -> list:
        out = []
        for html in pages:
            texts, parts = {}, defaultdict(list)
            for place, element, pieces, article in _Page(html or "").walk(None):
                shape = " ".join(_step(c) for c in element.elements() if c.tag not in INLINE)
                text = xxhash.xxh64_intdigest(_bare(pieces)) >> 1
                parts[article].append({"place": place, "shape": xxhash.xxh64_intdigest(shape) >> 1, "content": text})
                texts[id(element)] = texts[0] = text
            out.append([{"text": texts[a], "article": a != 0, "branches": rows} for a, rows in parts.items()])
        return [out]

    part = "struct<text: long, article: boolean, branches: array<struct<place: long, shape: long, content: long>>>"
    seen = map_texts(pages, ["host"], "html", f"parts array<{part}>", branches).select("host", F.explode("parts").alias("part"))
    seen = seen.groupBy("host", "part.text", "part.article").agg(F.min("part.branches").alias("branches"))
    values = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(f"b.{k}").alias("value")) for k in ("shape", "content")]
    )
    seen = seen.select("host", F.explode("branches").alias("b")).select("host", "b.place", F.explode(values).alias("v"))
    counts = seen.groupBy("host", "place", "v").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    nodes = counts.groupBy("host", "place", "v.kind").agg(
        total.alias("n"), (entropy / F.greatest(F.log(total), F.lit(1e-9))).alias("importance")
    )
    low = nodes.groupBy("host", "place").agg(F.max("importance").alias("importance"), F.max("n").alias("n"))
    template = (F.col("n") >= min_pages) & (F.col("importance") < min_importance)
    hosts = low.groupBy("host").agg(
        F.collect_set(F.when(template, F.col("place"))).alias("places"),
        F.max(F.when(F.col("place") == _ROOT, F.col("n"))).alias("pages"),
    )
    return hosts.where(F.col("pages") >= min_pages).select("host", "places")


def main_texts(pages: DataFrame, *, keep: list[str], url: str = "url", html: str = "html", **options) -> DataFrame:
    """The columns ``keep`` of ``pages`` with ``text``, the main text of the whole page."""
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), host(F.col(url)).alias("host"), F.col(html).alias("html"))
    low = stored(unimportant_branches(rows.where(F.col("host").isNotNull()).select("host", "html"), **options), "page-templates")
    rows = rows.join(low, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, skipped = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            texts = [_Page(s or "").text(None if p is None else set(p)) for s, p in zip(sources, skipped, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["kept", "text"])

    source = rows.select("kept", "html", "places")
    found = source.mapInArrow(run, f"kept {source.schema['kept'].dataType.simpleString()}, text string")
    return found.select("kept.*", "text")
