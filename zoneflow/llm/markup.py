"""Parse possibly malformed HTML into properly nested block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags that only style a run of text and do not end its block.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# Tags without content or an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open tags that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "option": {"option"}}
# Words in a class, id or role attribute that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Elements that are never part of an article.
_BOILERPLATE_TAGS = set(
    "#hidden aside button dialog footer head header iframe menu nav noscript select svg template".split()
)
# Elements that help locate the article.
_LANDMARK_TAGS = {"article", "h1", "main", "p"}

# Every alternative can terminate at the end of the input, so nothing is scanned twice.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_RE = re.compile("[a-z]+")
# Wrappers are built recursively, so plain containers with this many levels both above and below them are unwrapped.
_OUTER_LEVELS, _INNER_LEVELS = 64, 32


class Text(NamedTuple):
    """A decoded, whitespace-normalized text block, with its index in the page (``place``) and link character count."""

    place: int
    value: str
    link_chars: int


class Tag(NamedTuple):
    """The key used to match elements: the tag name and the words in its class, id and role, excluding digits."""

    name: str
    words: str = ""

    @property
    def names_furniture(self) -> bool:
        """Whether any of the words indicates boilerplate, such as a menu, advert, notice or comment."""
        return not _BOILERPLATE_WORDS.isdisjoint(self.words.split())

    def is_furniture(self, contains_tag: Callable[[str], object]) -> bool:
        """Return whether the element is boilerplate. ``contains_tag`` checks it and its descendants for a tag name."""
        if self.name in _BOILERPLATE_TAGS:
            return True
        if self.name in ("html", "body", "main") or not (
            self.names_furniture or self.name == "form"
        ):
            return False
        # Some sites wrap the whole page in a form, or in a class such as "with-sidebar".
        return not (contains_tag("main") or (contains_tag("h1") and contains_tag("p")))


HIDDEN = Tag("#hidden")


@dataclass(slots=True)
class Element:
    """A block element with its children in document order."""

    tag: Tag
    children: list[Element | Text] = field(default_factory=list)


def parse_page(html: str) -> Element:
    """Parse a page into a tree of blocks under a single root, skipping scripts, styles, the title and comments."""
    parser = _PageParser()
    parts = _TOKEN_RE.split(html)
    parser.add_text(parts[0])
    for closing, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    if parser.depth >= _OUTER_LEVELS + _INNER_LEVELS:
        _limit_depth(parser.root)
    return parser.root


def _limit_depth(root: Element) -> None:
    """Flatten a deeply nested page in place, preserving text order and outermost boilerplate and landmark ancestors."""
    elements, heights, landmarks = [root], {}, {}
    for element in elements:
        elements += (child for child in element.children if isinstance(child, Element))
    for element in reversed(elements):
        child_ids = [
            id(child) for child in element.children if isinstance(child, Element)
        ]
        heights[id(element)] = max(
            (heights[child] + 1 for child in child_ids), default=0
        )
        landmarks[id(element)] = (_LANDMARK_TAGS & {element.tag.name}).union(
            *(landmarks[child] for child in child_ids)
        )

    stack = [(root, Element(root.tag), 0, frozenset())]
    while stack:
        node, parent, depth, roles = stack.pop()
        if isinstance(node, Text) or heights[id(node)] < _INNER_LEVELS:
            parent.children.append(node)
            continue
        node_roles = (
            {"furniture"}
            if node.tag.is_furniture(landmarks[id(node)].__contains__)
            else set()
        )
        node_roles |= _LANDMARK_TAGS & {node.tag.name}
        children, node.children = node.children, []
        if depth < _OUTER_LEVELS or not node_roles <= roles:
            parent.children.append(node)
            parent, roles = node, roles if depth < _OUTER_LEVELS else roles | node_roles
        stack += ((child, parent, depth + 1, roles) for child in reversed(children))


def _parse_tag(name: str, attributes: str) -> Tag:
    if not attributes:
        return Tag(name)
    values = dict(_ATTRIBUTE_RE.findall(attributes.lower()))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return HIDDEN
    return Tag(
        name,
        " ".join(
            _LETTERS_RE.findall(
                " ".join(values.get(key, "") for key in ("class", "id", "role"))
            )
        ),
    )


class _PageParser:
    def __init__(self) -> None:
        self.root = Element(Tag("#page"))
        self.depth = 0
        self._open = [("", self.root)]
        self._open_names = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._blocks = 0

    def add_text(self, raw_text: str) -> None:
        self._run.append(unescape(raw_text))
        self._link_chars += self._in_link * len(self._run[-1])

    def end_block(self) -> None:
        if self._run:
            if value := " ".join("".join(self._run).split()):
                self._open[-1][1].children.append(
                    Text(self._blocks, value, min(self._link_chars, len(value)))
                )
                self._blocks += 1
            self._run, self._link_chars = [], 0

    def start(self, name: str, attributes: str) -> None:
        self._in_link |= name == "a"
        if name in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            self._run.append("" if name in _INLINE_TAGS else " ")
            return
        tag = _parse_tag(name, attributes)
        # Keep an inline tag nested in an element of the same name, so its end tag does not close the outer element.
        if name in _INLINE_TAGS and not (
            tag is HIDDEN or tag.names_furniture or self._open_names[name]
        ):
            return
        self.end_block()
        ends_paragraph = name not in _INLINE_TAGS and name not in (
            "button",
            "label",
            "noscript",
            "select",
            "svg",
        )
        while (top := self._open[-1][0]) in _IMPLIED_END_TAGS.get(name, ()) or (
            ends_paragraph and top in ("p", "head")
        ):
            self._close_top()
        self._open[-1][1].children.append(element := Element(tag))
        self.depth = max(self.depth, len(self._open))
        self._open.append((name, element))
        self._open_names[name] += 1

    def end(self, name: str) -> None:
        self._in_link &= name in _INLINE_TAGS and name != "a"
        if self._open_names[name]:
            self.end_block()
            while self._close_top() != name:
                pass
        elif name not in _INLINE_TAGS:
            self._run.append(" ")

    def _close_top(self) -> str:
        name, _ = self._open.pop()
        self._open_names[name] -= 1
        return name
