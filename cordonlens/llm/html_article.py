"""Select a page's article content from its template slots."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from cordonlens.llm.html_pages import (
    BOILERPLATE_WORDS,
    HEADER_WORDS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)

# Minimum share of the text required to accept a content candidate identified by markup or by the headline.
_MIN_TEXT_SHARE = 0.2
_MAX_CAPTION_WORDS = 3


class TemplateToken(NamedTuple):
    """A token's equivalence class, position in that class, class size, page count and mean direct text length."""

    group: int
    place: int
    size: int
    pages: int
    chars: float


Template = Mapping[int, TemplateToken]


def extract_article_blocks(
    page: Page, template: Template, min_pages: int
) -> list[Block]:
    """Return the blocks of the page region with the most slot text, excluding static template text.

    Inside an `article` element, template text is only removed if it appears on at least `min_pages` pages.
    """
    blocks = _remove_boilerplate(page, template)
    weights = _compute_slot_weights(page, blocks, template)
    headline = next(
        (
            block
            for block in blocks
            if block.element.tag == "h1" and block.role not in template
        ),
        None,
    )
    if content_roots := _find_content_by_tag(page, "article", weights, headline):
        content_elements = page.within(content_roots)
    else:
        content_elements = page.within(
            _find_content_by_tag(page, "main", weights, headline) or [page.root]
        )
        blocks = [
            block
            for block in blocks
            if block.element in content_elements and not _is_link_list(block)
        ]
        slots = [
            block
            for block in blocks
            if block.role not in template and block is not headline
        ]
        content_roots, min_pages = [
            _find_main_container(
                page, slots, _compute_slot_weights(page, blocks, template), headline
            )
        ], 2
        content_elements = page.within(content_roots) | (
            {headline.element} if headline else set()
        )
    blocks = [block for block in blocks if block.element in content_elements]
    if sum(weights[root] for root in content_roots) < 1:
        # This region is identical across the host's pages, so the repeated text is the article itself.
        return blocks
    return [
        block
        for block in blocks
        if block.role not in template or template[block.role].pages < min_pages
    ]


def _is_link_list(block: Block) -> bool:
    return 2 * block.unlinked < len(block.text) and block.element.tag not in PROSE_TAGS


def _remove_boilerplate(page: Page, template: Template) -> list[Block]:
    """Return the blocks not flagged as boilerplate by a tag, a CSS class or a static caption such as "Comments".

    Flags are ignored on elements that wrap all the content, such as a body with class `has-sidebar`. Nested articles
    are treated as comments, and the headline in an article's own header is kept.
    """
    text_lengths: Counter = Counter()
    flagged = {element for element in page.elements if element.marks}
    for block in page.blocks:
        container = block.element.container
        if (
            container not in text_lengths
            and block.role in template
            and _is_boilerplate_caption(block.text)
        ):
            flagged.add(container)
        text_lengths[container] += block.unlinked if block.element.tag != "h1" else 0
    in_article = page.within(page.tagged("article"))
    flagged.update(
        element for element in page.tagged("article") if element.parent in in_article
    )

    text_lengths = page.totals(text_lengths)
    wrappers = page.around(page.tagged("main", "body"))
    h1_ancestors = page.around(page.tagged("h1"))
    flagged -= wrappers | {
        element
        for element in h1_ancestors
        if element.tag != "header"
        and 2 * text_lengths[element] > text_lengths[page.root]
    }
    article_headers = {
        element
        for element in flagged & in_article
        if element.marks and element.marks <= HEADER_WORDS
    }
    excluded = page.within(flagged)
    excluded_for_h1 = page.within(flagged - article_headers)
    return [
        b
        for b in page.blocks
        if b.element not in (excluded_for_h1 if b.element.tag == "h1" else excluded)
    ]


def _is_boilerplate_caption(text: str) -> bool:
    words = text.lower().rstrip(":").split(maxsplit=_MAX_CAPTION_WORDS)
    return len(words) <= _MAX_CAPTION_WORDS and not BOILERPLATE_WORDS.isdisjoint(words)


def _compute_slot_weights(
    page: Page, blocks: list[Block], template: Template
) -> Counter:
    """Sum slot text length per subtree, using the host mean for template containers and this page's text otherwise."""
    direct_weights: Counter = Counter()
    for block in blocks:
        container = block.element.container
        if container.role in template:
            direct_weights.setdefault(container, template[container.role].chars)
        else:
            direct_weights[container] += block.unlinked
        if block.role in template:
            direct_weights[container] -= block.unlinked
    return page.totals(+direct_weights)


def _find_content_by_tag(
    page: Page, tag: str, weights: Counter, headline: Block | None
) -> list[Element]:
    """Return the `tag` elements, preferring those containing the headline, or none if they have too little text."""
    headline_ancestors = page.around([headline.element] if headline else [])
    candidates = [
        element for element in page.tagged(tag) if element in headline_ancestors
    ] or page.tagged(tag)
    return (
        candidates
        if sum(weights[element] for element in candidates)
        >= _MIN_TEXT_SHARE * weights[page.root]
        else []
    )


def _find_main_container(
    page: Page, slots: list[Block], weights: Counter, headline: Block | None
) -> Element:
    """Find the main container by descending into the child with the headline and prose, or else most of the weight.

    Traversal stops at paragraphs, or at sibling containers of the same kind, which are sections of a single article.
    """
    prose_containers = {
        block.element.container for block in slots if block.element.tag in PROSE_TAGS
    }
    prose_ancestors = page.around(prose_containers)
    headline_ancestors = page.around([headline.element] if headline else [])
    children = defaultdict(list)
    for element in page.elements[1:]:
        if element.container is element and weights[element]:
            children[element.parent.container].append(element)
    node = page.root
    while children[node]:
        candidates = [
            child for child in children[node] if child in prose_ancestors
        ] or children[node]
        direct_weight = weights[node] - sum(weights[child] for child in children[node])
        total_weight = direct_weight + sum(weights[child] for child in candidates)
        heaviest = max(candidates, key=weights.get)
        selected = next(
            (
                child
                for child in candidates
                if child in headline_ancestors and child in prose_ancestors
            ),
            None,
        )
        if not selected or weights[selected] < _MIN_TEXT_SHARE * total_weight:
            selected = (
                heaviest
                if node not in prose_containers and 2 * weights[heaviest] > total_weight
                else None
            )
        if not selected or sum(child.kind == selected.kind for child in candidates) > 1:
            break
        node = selected
    return node
