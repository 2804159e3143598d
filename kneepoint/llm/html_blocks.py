"""Split an HTML page into blocks of visible text, each linked to its element in the DOM tree."""

import re
import sys
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by parsing behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Tags and ARIA roles that by definition contain no article content.
_STRUCTURAL_WORDS = set(
    """alert alertdialog aside banner complementary contentinfo dialog footer header menu nav
    navigation search toolbar""".split()
)
# Keywords in class names and ids that hint at an element's content.
_HEADER_WORDS = {"header", "masthead", "topbar", "banner"}
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "reply", "respond"}
_BOILERPLATE_WORDS = (
    _STRUCTURAL_WORDS
    | _HEADER_WORDS
    | _COMMENT_WORDS
    | set(
        """ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs consent
    cookie cookies copyright disclaimer foot form gdpr login modal navbar newsletter notice pager
    pagination popup promo recommended related share sharing sidebar signup social sponsor
    sponsored subscribe""".split()
    )
)
_AMBIGUOUS_WORDS = {"discussion", "side", "widget"}
_CONTENT_WORDS = {"article", "content", "entry", "post", "story"}
# Modifier classes such as "has-sidebar" or "comments-open" do not identify the element's purpose.
_QUALIFIER_PATTERN = re.compile(
    r"(?:category|has|no|tag|with)-.+|.+-(?:closed|disabled|enabled|open)"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Container suffixes appended without a separator, as in "commentlist".
_CONTAINER_SUFFIX_PATTERN = re.compile(
    "(?<=.{2})(?:area|box|form|links|list|posts|section|thread|wrap|wrapper)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ARTICLE_LEVEL = 3


class BoilerplateCue(Enum):
    """The type of signal indicating that an element is boilerplate."""

    STRUCTURE = auto()
    COMMENTS = auto()
    NAME = auto()
    WEAK = auto()


class BoilerplateMarker(NamedTuple):
    """A boilerplate cue and the tag, role, class name or id that triggered it."""

    cue: BoilerplateCue
    name: str
    is_header: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the properties derived from its markup.

    Attributes:
        claim: How strongly this element or an ancestor is marked as content: 3 for an article,
            2 for the main region, 1 for a content class name or id, otherwise 0.
        inside: For an inline element, the container that its text belongs to.
        blocks_until: Number of blocks on the page that start before this element ends.
    """

    tag: str
    parent: "Element | None" = field(repr=False)
    depth: int = 0
    is_hidden: bool = False
    is_main: bool = False
    claim: int = 0
    mark: BoilerplateMarker | None = None
    inside: "Element | None" = field(default=None, repr=False)
    blocks_until: int = sys.maxsize


@dataclass(slots=True)
class Block:
    """The text between two block boundaries and its link density (the fraction inside links)."""

    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page(NamedTuple):
    """The blocks and elements of a page, both in document order."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into blocks and elements, tolerating malformed markup."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return Page(parser.blocks, parser.elements)


def tree_distance(a: Element, b: Element, limit: int) -> int:
    """Return the path length between two elements in the tree, capped at ``limit``."""
    for distance in range(limit):
        if a is b:
            return distance
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
    return limit


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("", None)
        self.elements: list[Element] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._is_in_link = False
        self._link_letters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        self._is_in_link |= tag == "a" and "href" in attributes
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            while (container := self._holder()).tag in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ("p",)
            ):
                self.handle_endtag(container.tag)
        element = _build_element(tag, attributes, self._current)
        if tag in _INLINE_TAGS and self._holder().tag in ("p", "pre", *HEADING_TAGS):
            element.mark = None
        if element.mark:
            self._end_block()
        elif tag in _INLINE_TAGS:
            element.inside = self._holder()
        self._current = element
        self.elements.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        while True:
            element = self._current
            if _is_block_container(element):
                self._end_block()
            element.blocks_until = len(self.blocks)
            self._open[element.tag] -= 1
            self._is_in_link &= element.tag != "a"
            self._current = element.parent
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append(data)
            self._link_letters += len(data.strip()) if self._is_in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Treat "<![" as a comment, as browsers do; the standard library parser may raise on it.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _holder(self) -> Element:
        """Return the container of the current text, skipping enclosing inline elements."""
        return self._current.inside or self._current

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_letters / len(text), 1), self._holder())
            )
        self._pieces, self._link_letters = [], 0


def _is_block_container(element: Element) -> bool:
    return bool(element.mark) or not (
        element.tag in _INLINE_TAGS or element.tag in _NON_TEXT_TAGS
    )


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    """Build an element with its own boilerplate marker.

    Classes and ids on ``html`` and ``body`` are ignored because they describe the whole page.
    """
    role = attributes.get("role", "")
    classes = [] if tag in ("html", "body") else attributes.get("class", "").split()
    # Ignore heading ids, which just repeat the heading text, as in "related-work".
    element_id = (
        "" if tag in ("html", "body", *HEADING_TAGS) else attributes.get("id", "")
    )
    words_by_name = {
        name: _tokenize_name(name) for name in [*classes, element_id] if name
    }
    words = frozenset().union(*words_by_name.values())
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    has_content_name = bool(
        words & _CONTENT_WORDS or "main" in words and not words & _HEADER_WORDS
    )
    is_invisible = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return Element(
        tag,
        parent,
        parent.depth + 1,
        is_hidden=parent.is_hidden or is_invisible or tag in _NON_TEXT_TAGS,
        is_main=is_main,
        claim=max(
            parent.claim, ARTICLE_LEVEL * is_article, 2 * is_main, int(has_content_name)
        ),
        mark=_detect_marker(
            tag, role, words_by_name, topic=element_id if tag == "section" else ""
        ),
    )


def _detect_marker(
    tag: str, role: str, words_by_name: dict[str, frozenset[str]], topic: str
) -> BoilerplateMarker | None:
    """Return the strongest boilerplate marker from an element's tag, role, classes and id, if any."""
    for name in (tag, role):
        if name in _STRUCTURAL_WORDS or name == "form":
            return BoilerplateMarker(
                BoilerplateCue.NAME if name == "form" else BoilerplateCue.STRUCTURE,
                name,
                name in _HEADER_WORDS,
            )
    is_post = any(words and words <= _CONTENT_WORDS for words in words_by_name.values())
    markers = []
    for name, words in words_by_name.items():
        matched_words = words & _BOILERPLATE_WORDS
        # Partial matches can mislead: "ad-free" may describe a post, "social-impact" a section's topic.
        if words & _COMMENT_WORDS and (matched_words == words or not is_post):
            markers.append(BoilerplateMarker(BoilerplateCue.COMMENTS, name))
        elif matched_words and (
            matched_words == words or not (is_post or tag == "article" or name == topic)
        ):
            markers.append(
                BoilerplateMarker(
                    BoilerplateCue.NAME, name, matched_words <= _HEADER_WORDS
                )
            )
        elif matched_words or words & _AMBIGUOUS_WORDS:
            markers.append(BoilerplateMarker(BoilerplateCue.WEAK, name))
    return min(markers, key=lambda marker: marker.cue.value, default=None)


@lru_cache(4096)
def _tokenize_name(name: str) -> frozenset[str]:
    words = (
        ()
        if _QUALIFIER_PATTERN.fullmatch(name)
        else map(str.lower, _NAME_WORD_PATTERN.findall(name))
    )
    return frozenset(_CONTAINER_SUFFIX_PATTERN.sub("", word) for word in words)
