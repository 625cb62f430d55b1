"""Extract the main text of web pages by scoring each page's element tree.

Each paragraph is scored on its length and comma count, and its points propagate to its ancestors
with weights that decay with distance. An element's score is its total points, discounted by its
link density. The top-scoring element is selected, along with any siblings that continue it.

Two heuristics work without semantic tags or class names: the container of the lead paragraph is
boosted, and paragraphs in repeated entries with bylines, such as reader comments, are penalized.
"""

from collections import Counter
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tidyload.llm.batches import map_text_chunks
from tidyload.llm.columns import with_struct_fields
from tidyload.llm.html_tree import (
    COMPOUND_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_ARTICLE_POINTS = 5
_ARTICLE_FACTOR = 2
_LEAD_PARAGRAPH_FACTOR = 3
_CONTENT_FACTOR = 1.5
_COMMENT_FACTOR = 0.1

# The rest of the page title is usually the site name.
_HEADLINE_SHARE_OF_TITLE = 0.4
_MAX_BLOCKS_UNDER_HEADLINE = 4
_MAX_BYLINE_CHARS = 60
_COMMENT_TAGS = ("div", "li", "article")
_SENTENCE_ENDS = (".", "!", "?", "。")

_SIBLING_SCORE = 10
_SIBLING_SHARE = 0.2
_PARAGRAPH_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    The text is empty if the HTML is null or has no main content. Each page is parsed independently
    and in full, regardless of length or nesting depth. An existing ``text`` column is overwritten.
    """

    def extract_chunk(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, htmls.to_pylist()), pa.string())

    return with_struct_fields(
        pages, struct(map_text_chunks("html", extract_chunk, pa.string()).alias("text"))
    )


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    title, elements, blocks = parse_page(html)
    elements = _remove_boilerplate(elements)
    remaining = set(elements)
    blocks = [block for block in blocks if block.element in remaining]
    scores = _score_elements(blocks, _find_comment_elements(elements, blocks))
    if not any(scores.values()):
        return ""
    lead_containers = _find_lead_containers(title, blocks)
    selected = _select_content_elements(elements, blocks, scores, lead_containers)
    for element in elements:
        if element.parent in selected and not _is_menu(element):
            selected.add(element)
    selected |= {
        headline
        for container, headline in lead_containers.items()
        if container in selected
    }
    return "\n".join(block.text for block in blocks if block.element in selected)


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Drop likely boilerplate and roll up the remaining elements' counts to their ancestors.

    An element that contains the page's heading and most of its prose is treated as a wrapper, even
    if its name suggests boilerplate.
    """
    root, descendants = elements[0], elements[1:]
    prose_chars = Counter(
        {element: element.chars - element.link_chars for element in elements}
    )
    for element in reversed(descendants):
        element.parent.has_landmark |= element.has_landmark
        if element.tag not in HEADING_TAGS:
            prose_chars[element.parent] += prose_chars[element]

    remaining = {root: None}
    for element in descendants:
        is_wrapper = (
            element.has_landmark and 2 * prose_chars[element] > prose_chars[root]
        )
        is_boilerplate = element.looks_like_furniture and (
            element.tag == "header" or not is_wrapper
        )
        if element.parent in remaining and not is_boilerplate:
            remaining[element] = None
    for element in reversed(remaining):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.n_links += element.n_links
    return list(remaining)


def _find_lead_containers(title: str, blocks: list[Block]) -> dict[Element, Element]:
    """Map each lead paragraph's container to the headline that the paragraph closely follows.

    A headline is an ``h1``, or any other heading that matches a large part of the page title.
    """
    lead_containers = {}
    headline = None
    headline_index = 0
    for i, block in enumerate(blocks):
        if block.element.tag in HEADING_TAGS:
            is_long = len(block.text) >= _HEADLINE_SHARE_OF_TITLE * len(title)
            if block.element.tag == "h1" or (
                is_long and block.text.lower() in title.lower()
            ):
                headline, headline_index = block.element, i
            elif headline and block.element.parent is not headline.parent:
                headline = None
        elif headline and _is_paragraph(block):
            if i - headline_index <= _MAX_BLOCKS_UNDER_HEADLINE:
                lead_containers.setdefault(_get_container(block), headline)
            headline = None
    return lead_containers


def _find_comment_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return likely reader comments and their descendants.

    Comments are siblings with the same tag and classes, each with a byline followed by more text.
    """
    group_keys = {
        element: (element.parent, element.tag, element.classes)
        for element, first_block in _find_first_blocks(blocks).items()
        if element.tag in _COMMENT_TAGS and not element.has_landmark
        if _is_byline(first_block)
        and element.chars > len(first_block.text)
        and not _is_menu(element)
    }
    group_sizes = Counter(group_keys.values())
    comment_elements = set()
    for element in elements:
        if (
            element.parent in comment_elements
            or group_sizes[group_keys.get(element)] > 1
        ):
            comment_elements.add(element)
    return comment_elements


def _score_elements(
    blocks: list[Block], comment_elements: Collection[Element]
) -> Counter[Element]:
    scores = Counter()
    for block in blocks:
        n_commas = sum(map(block.text.count, ",，、،"))
        points = (
            1 + n_commas + min(len(block.text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
        )
        if block.element in comment_elements:
            points *= _COMMENT_FACTOR
        ancestor = _get_container(block)
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                scores[ancestor] += weight * points
                ancestor = ancestor.parent
    for element, points in scores.items():
        if element.tag == "article":
            points = _ARTICLE_FACTOR * (points + _ARTICLE_POINTS)
        elif element.looks_like_content:
            points *= _CONTENT_FACTOR
        scores[element] = (
            0 if _is_menu(element) else points * (1 - _link_density(element))
        )
    return scores


def _select_content_elements(
    elements: list[Element],
    blocks: list[Block],
    scores: Counter[Element],
    lead_containers: Collection[Element],
) -> set[Element]:
    best = max(
        scores,
        key=lambda el: scores[el]
        * (_LEAD_PARAGRAPH_FACTOR if el in lead_containers else 1),
    )
    best, best_score = best.article or best, scores[best]
    has_semantic_tag = best.tag in ("article", "main")
    while best.parent and (
        best.tag in COMPOUND_TAGS or best.parent.chars == best.chars
    ):
        best = best.parent
    sentence_elements = {
        block.element for block in blocks if block.text.endswith(_SENTENCE_ENDS)
    }
    contiguous_text_elements = _find_contiguous_text_elements(elements, blocks)
    lacks_heading = _find_first_blocks(blocks)[best].element.tag not in HEADING_TAGS

    def should_include(sibling: Element, precedes_content: bool) -> bool:
        if _link_density(sibling) > _PROSE_LINK_DENSITY:
            return False
        if (
            sibling in lead_containers
            and len(lead_containers) == 1
            and precedes_content
            and lacks_heading
        ):
            return True
        has_high_score = scores[sibling] >= max(
            _SIBLING_SCORE, _SIBLING_SHARE * best_score
        )
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if has_semantic_tag:
            is_title = (
                sibling.tag == "h1" and precedes_content and not best.has_landmark
            )
            return is_title or (has_same_markup and has_high_score)
        if sibling.tag in HEADING_TAGS:
            return precedes_content
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in COMPOUND_TAGS:
            return sibling.chars >= _PARAGRAPH_CHARS or sibling in sentence_elements
        is_continuation = has_same_markup and (
            bool(best.classes) or best.tag == "section"
        )
        return is_continuation or (
            has_high_score and sibling in contiguous_text_elements
        )

    selected = set()
    for sibling in reversed(elements):
        if sibling is best or (
            sibling.parent is best.parent and should_include(sibling, bool(selected))
        ):
            selected.add(sibling)
    return selected


def _find_contiguous_text_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return elements with most of their text in a single container, unlike a comment thread."""
    max_container_chars = Counter()
    for block in blocks:
        max_container_chars[_get_container(block)] += len(block.text)
    for element in reversed(elements):
        max_container_chars[element.parent] = max(
            max_container_chars[element.parent], max_container_chars[element]
        )
    return {
        element
        for element in elements
        if 2 * max_container_chars[element] > element.chars
    }


def _find_first_blocks(blocks: list[Block]) -> dict[Element, Block]:
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element] = block
            element = element.parent
    return first_blocks


def _is_paragraph(block: Block) -> bool:
    is_prose = _link_density(block.element) <= _PROSE_LINK_DENSITY
    return is_prose and (
        len(block.text) >= _PARAGRAPH_CHARS or block.text.endswith(_SENTENCE_ENDS)
    )


def _is_byline(block: Block) -> bool:
    is_short = len(block.text) <= _MAX_BYLINE_CHARS
    return (
        is_short and block.element.tag not in HEADING_TAGS and not _is_paragraph(block)
    )


def _get_container(block: Block) -> Element:
    return (
        block.element.parent if block.element.tag in PARAGRAPH_TAGS else block.element
    )


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _is_menu(element: Element) -> bool:
    is_mostly_links = (
        element.n_links > 1 and _link_density(element) > _MENU_LINK_DENSITY
    )
    return is_mostly_links and element.tag not in PARAGRAPH_TAGS
