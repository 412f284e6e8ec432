"""A forgiving HTML reader that builds a small element tree."""

from __future__ import annotations

import re
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*)>?", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp template".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that end when another of their kind, or of those named, begins.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option", "optgroup"},
}
_LISTS = frozenset("ul ol dl table select".split())


class Element:
    """An element with its attributes; ``content`` holds elements and decoded texts."""

    __slots__ = ("attributes", "content", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.content: list[Element | str] = []

    def elements(self) -> list[Element]:
        return [c for c in self.content if isinstance(c, Element)]


def _close_for(stack: list[Element], tag: str) -> None:
    """End the open elements that the start of ``tag`` ends."""
    for i in range(len(stack) - 1, 0, -1):
        open_tag = stack[i].tag
        if open_tag == "p" and tag not in INLINE and tag not in VOID or tag in ENDED_BY.get(open_tag, ()):
            del stack[i:]
        elif open_tag in _LISTS or open_tag not in INLINE and open_tag not in ENDED_BY:
            return


def parse(html: str) -> Element:
    """The tree of a page. Whatever the markup lacks is made up for, nothing is an error."""
    root = Element("", {})
    stack, at = [root], 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            stack[-1].content.append(unescape(html[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        _close_for(stack, tag)
        attributes = {}
        for name, *values in _ATTRIBUTE.findall(found[3] or ""):
            attributes.setdefault(name.lower(), unescape(next((v for v in values if v), "")))
        element = Element(tag, attributes)
        stack[-1].content.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(element)
    if at < len(html):
        stack[-1].content.append(unescape(html[at:]))
    return root
