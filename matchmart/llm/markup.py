"""Tokenize HTML into tags and text runs, tolerating malformed markup as a browser would.

Each token records whether it is inside boilerplate (page furniture such as menus, ads and comments,
detected by tag name or class), a link, or the content that the page marks as its article.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")

# HTML elements grouped by parsing and rendering behavior.
VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = (
    "script style title textarea noscript iframe noembed noframes".split()
)
BLOCK_ELEMENTS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Open blocks that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?", re.I)
    for name in RAW_TEXT_ELEMENTS
}

# Boilerplate is identified by these elements, or by one of these words in a class, id or role.
BOILERPLATE_ELEMENTS = set(
    """aside audio button canvas dialog footer form menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A header is boilerplate unless it is inside the article, where it contains the headline.
HEADER_WORDS = {"header", "head"}
# Modifier classes like "has-sidebar" or "tag-social" do not indicate the element's role.
DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Apparent boilerplate with more than this fraction of the page's text may be a content wrapper.
DOMINANT_PAGE_FRACTION = 0.6


@dataclass(eq=False)
class Element:
    name: str
    parent: "Element | None" = None
    labels: frozenset[str] = frozenset()
    hidden: bool = False
    size: int = 0
    has_headline: bool = False
    has_article: bool = False
    in_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False


class Token(NamedTuple):
    """A tag or text run located at ``html[start:end]``. ``tag`` is None for text."""

    tag: str | None
    start: int
    end: int
    element: Element


def _build_element(name: str, attributes: str, parent: Element) -> Element:
    if not attributes:
        return Element(name, parent)
    attrs = {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
    }
    label_text = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
    labels = frozenset(
        map(str.lower, CLASS_WORD.findall(DESCRIPTIVE_CLASS.sub("", label_text)))
    )
    hidden = "hidden" in attrs or bool(HIDDEN_STYLE.search(attrs.get("style", "")))
    return Element(name, parent, labels, hidden)


class Page:
    """A parsed HTML page. ``tokens`` excludes comments, scripts and styles."""

    def __init__(self, html: str):
        self.html = html
        self.tokens: list[Token] = []
        self._elements = [Element("")]
        self._open, self._open_blocks = list(self._elements), list(self._elements)
        self._open_names = Counter()
        self._parse()
        self._measure()
        self._classify()
        self._has_article = any(e.in_article and e.size for e in self._elements)
        self.is_marked = self._has_article or any(
            e.in_main and e.size for e in self._elements
        )

    def is_marked_content(self, element: Element) -> bool:
        """Return whether the element is in the page's ``article``, or ``main`` if it has none."""
        return element.in_article if self._has_article else element.in_main

    def _parse(self) -> None:
        position = 0
        while match := MARKUP.search(self.html, position):
            self._add_text(position, match.start())
            position = match.end()
            name = (match["name"] or "").lower()
            if name in RAW_TEXT_ENDS:
                if not match["slash"] and not match["rest"].endswith("/"):
                    end_tag = RAW_TEXT_ENDS[name].search(self.html, position)
                    position = end_tag.end() if end_tag else len(self.html)
            elif name:
                element = (
                    self._close(name)
                    if match["slash"]
                    else self._start(name, match["rest"])
                )
                self.tokens.append(Token(name, *match.span(), element))
        self._add_text(position, len(self.html))

    def _add_text(self, start: int, end: int) -> None:
        if start < end:
            self._open[-1].size += len(self.html[start:end].strip())
            self.tokens.append(Token(None, start, end, self._open[-1]))

    def _start(self, name: str, attributes: str) -> Element:
        if name in BLOCK_ELEMENTS:
            while (
                open_tag := self._open_blocks[-1].name
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(name, ()):
                self._close(open_tag)
        element = _build_element(name, attributes, self._open[-1])
        self._elements.append(element)
        if name not in VOID_ELEMENTS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            self._open.append(element)
            self._open_names[name] += 1
            if name in BLOCK_ELEMENTS:
                self._open_blocks.append(element)
        return element

    def _close(self, name: str) -> Element:
        """Close the innermost open ``name`` element and its descendants. Ignore unmatched tags."""
        while self._open_names[name]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name in BLOCK_ELEMENTS:
                self._open_blocks.pop()
            if element.name == name:
                return element
        return self._open[-1]

    def _measure(self) -> None:
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.size += element.size
            parent.has_headline |= element.has_headline or element.name == "h1"
            parent.has_article |= element.has_article or element.name in (
                "article",
                "main",
            )

    def _is_furniture(self, element: Element) -> bool:
        name = element.name
        labels = element.labels
        in_article = element.parent.in_article
        if name in ("html", "body", "main"):
            return False
        is_header = name == "header" or not labels.isdisjoint(HEADER_WORDS)
        matches_boilerplate = (
            name in BOILERPLATE_ELEMENTS
            or not labels.isdisjoint(BOILERPLATE_WORDS)
            or (name == "article" if in_article else is_header)
        )
        return element.hidden or (matches_boilerplate and not self._wraps_page(element))

    def _wraps_page(self, element: Element) -> bool:
        """Return whether the element wraps the content, e.g. a page-wide form or unclosed menu."""
        name = element.name
        is_dominant = element.size > DOMINANT_PAGE_FRACTION * self._elements[0].size
        if element.has_headline:
            return (
                is_dominant
                or name == "article"
                or (element.has_article and name != "aside")
            )
        return is_dominant and element.has_article and name in ("form", "header", "nav")

    def _classify(self) -> None:
        for element in self._elements[1:]:
            parent = element.parent
            element.in_furniture = parent.in_furniture or self._is_furniture(element)
            element.in_link = parent.in_link or element.name == "a"
            content_tag = "" if element.in_furniture else element.name
            element.in_article = parent.in_article or content_tag == "article"
            element.in_main = parent.in_main or content_tag == "main"
