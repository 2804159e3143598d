"""Extract the main text of web pages, removing boilerplate with a minimum cut.

A classifier assigns each block of a page the log-odds of being content, based on its text and the
surrounding markup. These become the source and sink capacities. Adjacent blocks and siblings are
connected by edges whose weights decay with distance in the element tree, so a short line between
two paragraphs is kept and a sentence inside a menu is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kneepoint.llm.frames import bounded_sample
from kneepoint.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
    tree_distance,
)
from kneepoint.llm.html_markup import compute_markup_log_odds
from kneepoint.llm.min_cut import solve_min_cut
from kneepoint.session import get_task_count

# In log-odds. Text features are capped so they only decide blocks whose markup is inconclusive.
_MAX_TEXT_LOG_ODDS = 3.0
_MAX_LINK_LOG_ODDS = 6.0
_NEIGHBOUR_EDGE_WEIGHT = 1.0
_HEADING_EDGE_WEIGHT = 2.5
_SIBLING_EDGE_WEIGHT = 0.75
_CAPACITY_PER_LOG_ODDS = 100
# Strength of the prior (the default weights) during fitting, as an equivalent number of blocks.
_PRIOR_BLOCKS = 50


class BlockClassifier(NamedTuple):
    """Logistic regression weights for a block's text features. The defaults are the fitting prior."""

    bias: float = -3.5
    per_doubling_of_length: float = 0.75
    ends_like_a_sentence: float = 1.0
    all_links: float = -5.0

    def log_odds(self, block: Block) -> float:
        """Return the log-odds that a block is content, based on its text alone."""
        *text_terms, link_term = (
            weight * value for weight, value in zip(self, _extract_features(block))
        )
        return _clamp(sum(text_terms), _MAX_TEXT_LOG_ODDS) + _clamp(
            link_term, _MAX_LINK_LOG_ODDS
        )


def fit_block_classifier(pages: DataFrame, max_pages: int = 2000) -> BlockClassifier:
    """Fit the classifier on markup-labelled blocks from at most ``max_pages`` of ``pages``.

    Pages with explicit article markup provide the training labels for classifying pages without it.
    Only the counts of the few hundred possible feature values are collected to the driver. If no
    blocks are labelled, the default weights are returned.
    """
    sample_df = bounded_sample(pages, ["page_id", "html"], max_pages).select("html")
    count_rows = (
        sample_df.repartition(get_task_count(pages.sparkSession))
        .mapInArrow(
            _count_labelled_blocks,
            "features array<double>, is_content boolean, blocks long",
        )
        .groupBy("features", "is_content")
        .agg(F.sum("blocks"))
        .collect()
    )
    prior = weights = np.array(BlockClassifier())
    if count_rows:
        features, labels, counts = map(np.array, zip(*sorted(count_rows)))
        # Using an upper bound on the Hessian guarantees that every step improves the objective.
        hessian_bound = features.T * counts @ features / 4 + _PRIOR_BLOCKS * np.eye(
            len(prior)
        )
        for _ in range(500):
            residuals = counts * (labels - 1 / (1 + np.exp(-features @ weights)))
            gradient = residuals @ features - _PRIOR_BLOCKS * (weights - prior)
            weights = weights + np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(*weights.tolist())


def main_text(
    html: Column | str, classifier: BlockClassifier = BlockClassifier()
) -> Column:
    """Return the main text of each page: its content blocks in page order, joined by a space.

    Character references are decoded and whitespace is collapsed. Null, empty and content-free
    pages return an empty string, and malformed HTML is parsed on a best-effort basis. Pages are
    processed independently, so this adds no shuffle, duplicate rows give the same text, and other
    columns are ignored. Each page is parsed fully in memory, regardless of length or nesting depth.
    """

    @arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", classifier) for page in pages],
            pa.string(),
        )

    return extract_main_text(html)


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text of a single page. See :func:`main_text`."""
    page = parse_page(html)
    blocks = page.blocks
    terminal_capacities = [
        _to_capacity(classifier.log_odds(block) + markup_log_odds)
        for block, markup_log_odds in zip(blocks, compute_markup_log_odds(page))
    ]
    is_content = solve_min_cut(terminal_capacities, _build_edges(blocks))
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _build_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        distance = tree_distance(block.element, next_block.element, limit=8)
        # A heading is too short to classify on its own, so link it more strongly to the next block.
        edge_weight = (
            _HEADING_EDGE_WEIGHT
            if block.element.tag in HEADING_TAGS
            else _NEIGHBOUR_EDGE_WEIGHT
        )
        yield i, i + 1, _to_capacity(edge_weight / 2 ** max(distance - 2, 0))
    last_child_index: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if block.element.parent in last_child_index:
            yield last_child_index[block.element.parent], i, _to_capacity(
                _SIBLING_EDGE_WEIGHT
            )
        last_child_index[block.element.parent] = i


def _extract_features(block: Block) -> tuple[float, ...]:
    """Return a block's discretized features, in the same order as the classifier's weights."""
    log2_length = round(math.log2(len(block.text)))
    is_sentence = block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "。", "…"))
    return (
        1.0,
        float(log2_length),
        float(is_sentence),
        round(float(block.link_share), 1),
    )


def _clamp(value: float, limit: float) -> float:
    return max(-limit, min(value, limit))


def _to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _count_labelled_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_counts: Counter[tuple] = Counter()
    for batch in batches:
        for html in batch["html"]:
            page = parse_page(html.as_py() or "")
            for block, markup_log_odds in zip(
                page.blocks, compute_markup_log_odds(page)
            ):
                if abs(markup_log_odds) > _MAX_TEXT_LOG_ODDS:
                    block_counts[_extract_features(block), markup_log_odds > 0] += 1
    if block_counts:
        features, labels = zip(*block_counts)
        columns = {
            "features": features,
            "is_content": labels,
            "blocks": block_counts.values(),
        }
        yield pa.record_batch({name: list(values) for name, values in columns.items()})
