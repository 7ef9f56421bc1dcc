"""Extract the main text of web pages by minimum-cut labelling.

Each text block is a graph node. A classifier's log odds that it is content set its source or sink capacity.
Smoothness edges penalise different labels on blocks that are adjacent or close in the DOM tree. The minimum cut
therefore keeps a short line surrounded by paragraphs and drops a long one surrounded by menus.

The classifier adds a markup-based prior to a linear score of the block's features. Feature weights are learned by
weak supervision, from sampled blocks with unambiguous markup, and generalise to pages without semantic markup.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import batches
from starsift.llm.fitting import fit_ridge
from starsift.llm.html_blocks import HEADING_TAGS, Block, Zone, parse_blocks
from starsift.llm.min_cut import solve_min_cut
from starsift.llm.tables import sample_at_most, stored
from starsift.session import register_pickle_by_value

# Prior feature weights: intercept, log text length, link density, sentence-end flag, heading flag.
DEFAULT_WEIGHTS = (-5.0, 1.1, -4.0, 0.8, 1.5)

# Prior log odds from the markup, and the range that the feature score is clipped to.
_ZONE_LOG_ODDS = {
    Zone.ARTICLE: 6.0,
    Zone.ARTICLE_HEADER: -2.0,
    Zone.UNMARKED: -1.0,
    Zone.BESIDE_ARTICLE: -4.0,
    Zone.FURNITURE: -20.0,
}
_MAIN_CONTAINER_LOG_ODDS = 4.0
_FEATURE_SCORE_RANGE = (-9.0, 3.0)
_ZONE_LABELS = {Zone.FURNITURE: 0.0, Zone.ARTICLE: 1.0}

# Penalties for assigning different labels to adjacent blocks and to blocks in the same container.
_ADJACENT_EDGE_WEIGHT = 0.3
_SAME_CONTAINER_EDGE_WEIGHT = 1.2
_CAPACITY_SCALE = 1000


def fit_block_weights(
    pages: DataFrame, max_pages: int = 1_000, max_blocks: int = 20_000
) -> tuple[float, ...]:
    """Fit feature weights on the ``html`` column, sampling at most ``max_blocks`` blocks from ``max_pages`` pages.

    Weights are regularised towards ``DEFAULT_WEIGHTS``, and equal them if no sampled page has unambiguous markup.
    """

    def extract_examples(
        page_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in page_batches:
            examples = [
                {
                    "page": page_hash,
                    "block": index,
                    "row": (
                        _ZONE_LABELS[block.element.zone],
                        *_extract_block_features(block),
                    ),
                }
                for page_hash, html in zip(
                    batch["page"].to_pylist(), batch["html"], strict=True
                )
                for index, block in enumerate(parse_blocks(html.as_py() or ""))
                if block.element.zone in _ZONE_LABELS
            ]
            if examples:
                yield pa.RecordBatch.from_pylist(examples)

    register_pickle_by_value()
    sampled_pages = sample_at_most(
        pages.select(F.xxhash64("html").alias("page"), "html"), max_pages, F.col("page")
    )
    labelled_blocks = stored(
        sampled_pages.mapInArrow(
            extract_examples, "page long, block long, row array<double>"
        ),
        "block-examples",
    )
    sampled_rows = (
        sample_at_most(labelled_blocks, max_blocks, F.struct("page", "block"))
        .toArrow()["row"]
        .combine_chunks()
    )
    training_data = (
        sampled_rows.flatten().to_numpy().reshape(-1, 1 + len(DEFAULT_WEIGHTS))
    )
    l2_penalty = 1 + 0.05 * len(training_data)
    return tuple(
        fit_ridge(
            training_data[:, 1:],
            training_data[:, 0],
            np.array(DEFAULT_WEIGHTS),
            l2_penalty,
        ).tolist()
    )


def extract_main_text(
    html: Column | str, weights: Sequence[float] = DEFAULT_WEIGHTS, separator: str = " "
) -> Column:
    """Return a page's content blocks joined in order by ``separator``; empty if the page is null or has no content.

    Entities are decoded and whitespace within a block is collapsed. Each row is processed independently.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                separator.join(extract_content_blocks(page, weights))
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return batches.make_text_udf(lambda: extract_batch, "string")(html)


def extract_content_blocks(
    html: str, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> list[str]:
    """Return the text of each block that the minimum cut labels as content."""
    blocks = parse_blocks(html)
    scores = [
        round(log_odds * _CAPACITY_SCALE)
        for log_odds in _compute_log_odds(blocks, weights)
    ]
    edges = (
        (left, right, round(cost * _CAPACITY_SCALE))
        for left, right, cost in _build_smoothness_edges(blocks)
    )
    return [
        block.text
        for block, is_content in zip(blocks, solve_min_cut(scores, edges), strict=True)
        if is_content
    ]


def _extract_block_features(block: Block) -> tuple[float, ...]:
    ends_sentence = block.text.rstrip("\"')”»").endswith((".", "!", "?", "。"))
    return (
        1.0,
        math.log(len(block.text)),
        block.link_share,
        float(ends_sentence),
        float(block.element.tag in HEADING_TAGS),
    )


def _compute_log_odds(blocks: list[Block], weights: Sequence[float]) -> Iterator[float]:
    # Without article markup, the container with the most non-link text is most likely the article.
    chars_by_container = Counter()
    for block in blocks:
        if block.element.zone is Zone.UNMARKED:
            chars_by_container[block.container] += block.prose
    main_container = max(chars_by_container, key=chars_by_container.get, default=None)

    for block in blocks:
        element = block.element
        prior = _ZONE_LOG_ODDS[element.zone]
        if element.zone is Zone.ARTICLE_HEADER and element.tag in HEADING_TAGS:
            prior = _ZONE_LOG_ODDS[Zone.ARTICLE]
        elif element.zone is Zone.UNMARKED and block.container is main_container:
            prior = _MAIN_CONTAINER_LOG_ODDS
        yield prior + min(
            max(
                sum(map(mul, weights, _extract_block_features(block))),
                _FEATURE_SCORE_RANGE[0],
            ),
            _FEATURE_SCORE_RANGE[1],
        )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to its predecessor and to the previous block in the same container and zone."""
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _ADJACENT_EDGE_WEIGHT
        key = block.container, block.element.zone
        if key in last_index_by_key:
            yield last_index_by_key[key], index, _SAME_CONTAINER_EDGE_WEIGHT
        last_index_by_key[key] = index
