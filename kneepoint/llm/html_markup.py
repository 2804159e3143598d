"""Score each block of a page from its markup, weighted by how the page's text is distributed.

Element names are unreliable: an article may be ``ad-free`` or sit in a ``widget``, and a one-line
teaser may be an ``<article>``. No name is therefore conclusive. A boilerplate marker loses weight
as its prose dominates the page, and content markup counts only if it covers enough of the prose.
"""

import re
from collections import Counter
from collections.abc import Iterator

from kneepoint.llm.html_blocks import (
    ARTICLE_LEVEL,
    HEADING_TAGS,
    Block,
    BoilerplateCue,
    Element,
    BoilerplateMarker,
    Page,
)

# In log-odds.
_CONTENT_LOG_ODDS = 4.0
_STRONG_MARKER_WEIGHT = 11.0
_WEAK_MARKER_WEIGHT = 3.0

# Minimum length of an article and maximum length of a teaser, in characters of prose.
_MIN_ARTICLE_LENGTH = 160
_MAX_TEASER_LENGTH = 320

# Matches comment section headings. Inside an article, a bare match may be a regular topic heading.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+|no|one|readers?'?|user) (?:comments?|repl(?:y|ies)|responses?)(?: (?:on|to) .*)?"
    r"|comments ?\(\d+\)|leave a (?:comment|reply)|(?P<bare>comments|responses)",
    re.IGNORECASE,
)


def compute_markup_log_odds(page: Page) -> list[float]:
    """Return the markup's contribution to each block's log-odds of being content."""
    h1_elements = (element for element in page.elements if element.tag == "h1")
    headline = max(h1_elements, key=lambda h1: h1.claim, default=None)
    penalties = _compute_marker_weights(page, _collect_markers(page, headline))
    for i in _find_comment_blocks(page):
        penalties[i] = _STRONG_MARKER_WEIGHT

    candidate_indices = [
        i for i, penalty in enumerate(penalties) if penalty < _STRONG_MARKER_WEIGHT / 2
    ]
    content_level = _select_content_level(
        [page.blocks[i] for i in candidate_indices], headline
    )
    log_odds = [-penalty for penalty in penalties]
    # The headline inherits the content level of the next candidate block, if that is higher.
    for i, next_index in zip(
        candidate_indices, [*candidate_indices[1:], *candidate_indices[-1:]]
    ):
        element, next_element = page.blocks[i].element, page.blocks[next_index].element
        block_level = (
            max(element.claim, next_element.claim)
            if element is headline
            else element.claim
        )
        if content_level and not 0 < block_level < content_level:
            log_odds[i] += _CONTENT_LOG_ODDS if block_level else -_CONTENT_LOG_ODDS
    return log_odds


def _collect_markers(
    page: Page, headline: Element | None
) -> dict[Element, BoilerplateMarker]:
    """Collect boilerplate markers, skipping content wrappers and marking teasers and nested articles."""
    headline_ancestors = _get_self_and_ancestors(headline)
    main_ancestors = _get_self_and_ancestors(
        next((element for element in page.elements if element.is_main), None)
    )
    markers = {}
    article_by_element = {}
    nested_articles = _find_articles_after_text(page)
    for element in page.elements:
        outer_article = article_by_element.get(element.parent)
        article_by_element[element] = outer_article or (
            element if element.claim == ARTICLE_LEVEL else None
        )
        marker = element.mark
        if element in main_ancestors:
            continue
        if element in headline_ancestors:
            marker = (
                marker
                if marker
                and (marker.is_header or marker.cue is BoilerplateCue.STRUCTURE)
                else None
            )
        elif element in nested_articles:
            marker = BoilerplateMarker(BoilerplateCue.COMMENTS, "nested article")
        if marker:
            markers[element] = marker

    prose_lengths = Counter()
    nearest_markers = _find_nearest_strong_markers(page, markers)
    for block in page.blocks:
        if not nearest_markers.get(block.element):
            prose_lengths[article_by_element.get(block.element)] += block.prose
    teaser_threshold = min(
        _MAX_TEASER_LENGTH, max(prose_lengths.values(), default=0) * 2 / 3
    )
    for article, length in prose_lengths.items():
        if article and length < teaser_threshold and article not in headline_ancestors:
            markers[article] = BoilerplateMarker(BoilerplateCue.STRUCTURE, "teaser")
    return markers


def _find_articles_after_text(page: Page) -> set[Element]:
    """Find nested articles preceded by text in the outer article, which is thus not just a wrapper."""
    text_elements = {block.element for block in page.blocks}
    nested_articles, has_text = set(), False
    for element in page.elements:
        has_text &= element.parent.claim == ARTICLE_LEVEL
        if has_text and element.tag == "article":
            nested_articles.add(element)
        has_text |= element in text_elements
    return nested_articles


def _find_nearest_strong_markers(
    page: Page, markers: dict[Element, BoilerplateMarker]
) -> dict[Element, BoilerplateMarker | None]:
    nearest_markers = {}
    for element in page.elements:
        marker = markers.get(element)
        is_strong = marker and marker.cue is not BoilerplateCue.WEAK
        nearest_markers[element] = (
            marker if is_strong else nearest_markers.get(element.parent)
        )
    return nearest_markers


def _compute_marker_weights(
    page: Page, markers: dict[Element, BoilerplateMarker]
) -> list[float]:
    """Return, for each block, the maximum marker weight over its element and that element's ancestors."""
    nearest_markers = _find_nearest_strong_markers(page, markers)
    prose_lengths = Counter()
    for block in page.blocks:
        prose_lengths[nearest_markers.get(block.element)] += block.prose
    candidates = Counter(
        {
            m: length
            for m, length in prose_lengths.items()
            if not m or m.cue is BoilerplateCue.NAME
        }
    )
    top_candidates = candidates.most_common(2)

    def compute_weight(marker: BoilerplateMarker) -> float:
        if marker.cue in (BoilerplateCue.WEAK, BoilerplateCue.STRUCTURE):
            return _STRONG_MARKER_WEIGHT * (marker.cue is BoilerplateCue.STRUCTURE)
        marked_length = prose_lengths[marker]
        other_length = next((length for m, length in top_candidates if m != marker), 0)
        if marker.cue is BoilerplateCue.COMMENTS:
            # Comments can be far longer than their article, so only check that an article exists.
            dominance = max(1 - 4 * other_length / _MIN_ARTICLE_LENGTH, 0)
        else:
            dominance = max(
                (marked_length / (marked_length + other_length + 1)) ** 4,
                1 - (other_length / _MIN_ARTICLE_LENGTH) ** 2,
            )
        return _STRONG_MARKER_WEIGHT * (
            1 - dominance * min(marked_length / _MIN_ARTICLE_LENGTH, 1) ** 2
        )

    header_weights = Counter()
    other_weights = Counter()
    has_weak_marker = {}
    for element in page.elements:
        marker, parent = markers.get(element), element.parent
        header_weights[element], other_weights[element] = (
            header_weights[parent],
            other_weights[parent],
        )
        has_weak_marker[element] = has_weak_marker.get(parent) or bool(
            marker and marker.cue is BoilerplateCue.WEAK
        )
        if marker:
            weights = header_weights if marker.is_header else other_weights
            weights[element] = max(weights[element], compute_weight(marker))
        # A heading in an article's own header is part of the article, so clear its header penalty.
        if element.tag in HEADING_TAGS and element.claim:
            header_weights[element] = 0
    unmarked_blocks = (
        b
        for b in page.blocks
        if not (nearest_markers.get(b.element) or has_weak_marker.get(b.element))
    )
    weak_weight = (
        _WEAK_MARKER_WEIGHT
        * sum(block.prose for block in unmarked_blocks)
        / (prose_lengths[None] + 1)
    )
    elements = (block.element for block in page.blocks)
    return [
        max(
            header_weights[e],
            other_weights[e],
            weak_weight * has_weak_marker.get(e, False),
        )
        for e in elements
    ]


def _find_comment_blocks(page: Page) -> Iterator[int]:
    """Yield the indices of the blocks from each comments heading to the end of its section."""
    heading = None
    for i, block in enumerate(page.blocks[1:], 1):
        element = block.element
        if heading and (
            i >= heading.parent.blocks_until or _ends_section(element, heading)
        ):
            heading = None
        if not heading and element.tag in HEADING_TAGS and element.tag != "h1":
            match = _COMMENTS_HEADING_PATTERN.fullmatch(block.text.rstrip(":"))
            next_element = page.blocks[min(i + 1, len(page.blocks) - 1)].element
            if match and not (
                match["bare"] and _is_topic_heading(element, next_element)
            ):
                heading = element
        if heading:
            yield i


def _ends_section(element: Element, heading: Element) -> bool:
    return element.tag == heading.tag and element.parent is heading.parent


def _is_topic_heading(heading: Element, next_element: Element) -> bool:
    """Return whether a heading is inside an article and followed by an unmarked sibling."""
    return (
        heading.claim == ARTICLE_LEVEL
        and next_element.parent is heading.parent
        and not next_element.mark
    )


def _select_content_level(blocks: list[Block], headline: Element | None) -> int:
    """Return the highest content level that covers enough prose for an article, or 0 if none does."""
    length_threshold = min(sum(block.prose for block in blocks) / 3, _MAX_TEASER_LENGTH)
    for level in range(ARTICLE_LEVEL, 0, -1):
        content_blocks = [block for block in blocks if block.element.claim >= level]
        has_headline = level > 1 and any(
            block.element is headline for block in content_blocks
        )
        if (
            has_headline
            or sum(block.prose for block in content_blocks) > length_threshold
        ):
            return level
    return 0


def _get_self_and_ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element is not None:
        ancestors.add(element)
        element = element.parent
    return ancestors
