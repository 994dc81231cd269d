"""Main content extraction: select the wrapper slots that contain a page's article.

The article is the element whose prose contributes the most *novel* non-link text per page of the host. Menus score low
on link density, notices and footers on repetition, and comments on length, since each is scored separately. Elements
whose tag or class names indicate boilerplate are excluded, which also handles hosts with a single page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from zoneflow.llm.markup import Text
from zoneflow.llm.wrappers import PROSE_TAGS, TEXT_SLOT, WrapperNode

# Score multiplier for being inside an article or main element, and the maximum multiplier for having a headline.
_HINT_WEIGHT = 4
# Minimum number of observed texts needed to classify a slot as template content.
_MIN_OBSERVATIONS = 3


def extract_article_text(wrapper: WrapperNode) -> str:
    """Return the article's text in document order, given a host wrapper generalized with the page's own wrapper."""
    score, body, intro = max(
        _score_containers(wrapper, [wrapper], [], False),
        key=lambda candidate: candidate[0],
    )
    if not score:
        return ""
    variety = max(
        (slot for part in body for slot in _find_slots(part)), key=_novel_text_length
    ).variety()
    parts = [*(part for part in intro if not _is_constant(part, variety)), *body]
    return " ".join(
        text.value
        for text in sorted(
            {text for part in parts for text in _iter_content_texts(part, variety)}
        )
    )


def _find_by_tag(part: WrapperNode, tag_name: str) -> list[WrapperNode]:
    return [node for node in part.walk() if node.tag.name == tag_name]


def _find_slots(part: WrapperNode) -> list[WrapperNode]:
    return _find_by_tag(part, TEXT_SLOT.name)


def _is_boilerplate(part: WrapperNode) -> bool:
    return part.tag.is_furniture(lambda tag_name: _find_by_tag(part, tag_name))


def _novel_text_length(part: WrapperNode) -> float:
    """Return the non-link character count of an element's own prose, discounted for repeated text."""
    if part.tag == TEXT_SLOT:
        return (part.chars - part.link_chars) * part.variety()
    return sum(
        _novel_text_length(child)
        for child in part.children()
        if child.tag.name in PROSE_TAGS and not _is_boilerplate(child)
    )


def _headline_score(parts: Sequence[WrapperNode]) -> float:
    """Score the best heading from 0 (missing or constant) to 1 (an ``h1`` that differs on every page)."""
    tag_weights = {"h1": 1, "h2": 0.5}
    headings = (part for part in parts if part.tag.name in tag_weights)
    return max(
        (
            tag_weights[part.tag.name] * slot.variety()
            for part in headings
            for slot in _find_slots(part)
        ),
        default=0,
    )


def _score_containers(
    part: WrapperNode,
    body: list[WrapperNode],
    intro: list[WrapperNode],
    in_content_tag: bool,
) -> Iterator[tuple[float, list[WrapperNode], list[WrapperNode]]]:
    """Yield a ``(score, body, intro)`` article candidate for each container in the page.

    ``body`` is the enclosing article element, or else the container and the siblings that continue it. ``intro`` is a
    preceding headline plus any prose in between.
    """
    in_content_tag = in_content_tag or part.tag.name in ("article", "main")
    children = [
        child
        for child in part.children()
        if child.texts is not None and not _is_boilerplate(child)
    ]
    if any(child.tag.name == "h1" for child in children):
        intro = []
    hint_score = in_content_tag + _headline_score([*intro, *children])
    scored_nodes = [part] if body[0].tag.name == "article" else body
    yield sum(
        _novel_text_length(node) / node.count for node in scored_nodes
    ) * _HINT_WEIGHT**hint_score, body, intro

    for child in children:
        if child.tag.name == "h1" or (child.tag.name == "h2" and not intro):
            intro = [child]
        elif child.tag.name in PROSE_TAGS:
            # A single block is a lead paragraph. Repeated blocks are the headline's own article, so reset the intro.
            intro = [*intro, child] if intro and child.count <= part.count else []
        else:
            can_merge_siblings = child.tag.name == "section" or (
                child.tag.words and child.tag.name != "article"
            )
            child_body = (
                [
                    node
                    for node in children
                    if node is child or _is_continuation(node, child)
                ]
                if can_merge_siblings
                else [child]
            )
            yield from _score_containers(
                child,
                body if body[0].tag.name == "article" else child_body,
                intro,
                in_content_tag,
            )
            # A headline, even one nested in its own container, belongs to the next container with paragraphs.
            nested_headlines = [
                headline
                for headline in _find_by_tag(child, "h1")
                if headline.texts is not None
            ]
            intro = [] if _find_by_tag(child, "p") else nested_headlines or intro


def _is_continuation(sibling: WrapperNode, container: WrapperNode) -> bool:
    return sibling.tag == container.tag and any(
        child.tag.name == "p" for child in sibling.children()
    )


def _is_constant(part: WrapperNode, article_variety: float) -> bool:
    """Return whether an element's text is nearly constant compared with the article's."""
    max_variety = article_variety / _MIN_OBSERVATIONS
    return all(
        slot.count >= _MIN_OBSERVATIONS and slot.variety() <= max_variety
        for slot in _find_slots(part)
    )


def _is_link_list(part: WrapperNode) -> bool:
    slots = _find_slots(part)
    return 2 * sum(slot.link_chars for slot in slots) > sum(
        slot.chars for slot in slots
    )


def _iter_content_texts(part: WrapperNode, article_variety: float) -> Iterator[Text]:
    """Yield the page's texts under an article node, skipping nested boilerplate and template blocks."""
    yield from part.texts
    for child in part.children():
        if child.texts is None:
            continue
        is_container = child.tag.name in ("div", "section") or (
            child.tag.words and child.tag.name in PROSE_TAGS
        )
        if "header" in (child.tag.name, *child.tag.words.split()):
            for headline in (
                _find_by_tag(child, "h1") if part.tag.name != "body" else ()
            ):
                yield from (
                    text for slot in _find_slots(headline) for text in slot.texts or ()
                )
        elif not (
            _is_boilerplate(child)
            or (
                is_container
                and (_is_link_list(child) or _is_constant(child, article_variety))
            )
        ):
            yield from _iter_content_texts(child, article_variety)
