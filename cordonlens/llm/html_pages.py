"""Parse HTML into block elements and text blocks, each identified by a hash of its DOM path (its `role`)."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories.
RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
LIST_TAGS = set(
    "ul ol li dl dt dd figure figcaption caption address summary hgroup".split()
)
CONTAINER_TAGS = set(
    "html body main article section div center details table thead tbody tfoot tr td th "
    "header footer nav aside menu form fieldset dialog".split()
)
IGNORED_TAGS = set(
    "button select label option template svg canvas object audio video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Tag names and class, id or role keywords that indicate boilerplate.
HEADER_WORDS = {"header", "masthead"}
BOILERPLATE_WORDS = HEADER_WORDS | set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "footer contentinfo copyright aside sidebar complementary widget related recommended share sharing social "
    "notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup form search "
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo "
    "comment comments replies reply".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits, and a number this long is not a valid code point.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. `role` hashes the kind and sibling index of each element on its DOM path."""

    tag: str
    kind: str = ""
    role: int = 0
    parent: "Element | None" = None
    marks: frozenset[str] = frozenset()
    kinds_seen: Counter = field(default_factory=Counter)

    def __post_init__(self):
        self.container = (
            self
            if self.parent is None or self.tag in CONTAINER_TAGS
            else self.parent.container
        )


class Block(NamedTuple):
    """The text between two block-level tags. `unlinked` is the number of characters outside links."""

    role: int
    element: Element
    text: str
    unlinked: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    depth_of_element: int
    linked: bool = False
    muted: bool = False


class Page:
    """An HTML page parsed leniently from any string.

    `tokens` holds the path hashes of the start tags, end tags and text blocks in document order. Missing end tags are
    inferred and unmatched ones are ignored, so the tokens are always properly nested.
    """

    def __init__(self, source: str):
        self.root = Element("html")
        self.elements = [self.root]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._stack = [_OpenElement("", self.root, 0)]
        self._open_tags: Counter = Counter()
        self._parts: list[str] = []
        self._linked = 0
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            closing = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_END[tag].search(source, position).end()
            elif tag and tag not in VOID_TAGS:
                self._open(tag, attributes)
        self._add_text(source[position:])
        self._pop_to(1)
        self._end_block()

    def tagged(self, *tags: str) -> list[Element]:
        return [element for element in self.elements if element.tag in tags]

    def within(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and their descendants."""
        descendants = set(elements)
        for element in self.elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def around(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and their ancestors."""
        return set(self.totals(Counter(elements)))

    def totals(self, counts: Counter) -> Counter:
        """Sum `counts` over each element's subtree, including the element itself."""
        totals = counts.copy()
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].muted:
            text = (
                html.unescape(_OVERSIZED_CHAR_REF.sub("�", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._stack[-1].linked else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._stack[-1].element
                path_hash = _hash_token_path(element.role, f" {text}")
                self.blocks.append(
                    Block(path_hash, element, text, max(0, len(text) - self._linked))
                )
                self.tokens.append(path_hash)
            self._parts, self._linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        keywords, hidden = _parse_attributes(attributes) if attributes else ([], False)
        markers = frozenset(BOILERPLATE_WORDS.intersection((tag, *keywords)))
        if _is_block(tag):
            self._end_block()
            while (
                top := self._stack[-1]
            ).element.tag == "p" or top.element.tag in IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                self._pop_to(top.depth_of_element)
            parent = top.element
            kind = " ".join((tag, *keywords))
            # Containers of the same kind are distinguished by sibling index; paragraphs and list items reuse one hash.
            parent.kinds_seen[kind] += tag in CONTAINER_TAGS
            element = Element(
                tag,
                kind,
                _hash_token_path(parent.role, f"{kind} {parent.kinds_seen[kind]}"),
                parent,
                markers,
            )
            self.elements.append(element)
            self.tokens.append(element.role)
            self._stack.append(
                _OpenElement(
                    tag, element, len(self._stack), top.linked, top.muted or hidden
                )
            )
        else:
            top = self._stack[-1]
            skip_text = top.muted or hidden or bool(markers) or tag in IGNORED_TAGS
            self._stack.append(
                _OpenElement(
                    tag,
                    top.element,
                    top.depth_of_element,
                    top.linked or tag == "a",
                    skip_text,
                )
            )
        self._open_tags[tag] += 1
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            self._close(tag)

    def _close(self, tag: str) -> None:
        if _is_block(tag):
            self._end_block()
        if self._open_tags[tag]:
            # An inline end tag cannot close a block element.
            stop_depth = 0 if _is_block(tag) else self._stack[-1].depth_of_element
            for depth in range(len(self._stack) - 1, stop_depth, -1):
                if self._stack[depth].tag == tag:
                    self._pop_to(depth)
                    return

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            top = self._stack[-1]
            if top.depth_of_element == len(self._stack) - 1:
                self._end_block()
                self.tokens.append(~top.element.role)
            self._open_tags[self._stack.pop().tag] -= 1


def _is_block(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in LIST_TAGS or tag in CONTAINER_TAGS


def _hash_token_path(parent_hash: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_hash) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in a tag's class, id and role attributes, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return [word.lower() for word in _NAME_WORD.findall(identifiers)], bool(hidden)
