"""Extract the main text of web pages using two-pass block classification.

The first pass classifies each block independently by length, stop word density and link density.
The second labels each undecided block from its nearest decided neighbours (Pomikalek, "Removing
boilerplate and duplicate content from web corpora", 2011). Markup that identifies boilerplate or
the article narrows the candidate blocks for both passes.
"""

import re
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.common.arrays import to_python_list
from tillroll.llm.common.slices import apply_sliced_udf, sanitise_text
from tillroll.llm.extraction.blocks import HEADING_TAGS, Block, Container, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that
    the their they this to was we were which will with you
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit
    nach nicht sich sie sind und von war wir wird zu
    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas
    plus pour que qui se sont sur un une vous
    al como con del el esta fue ha las lo los más no o para pero por su sus una y
    """.split())
# Headings that start a comment section, in the same languages.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|(1|one) comment|leave a (comment|reply)",
    re.IGNORECASE,
)

Label = Enum("Label", "GOOD NEAR_GOOD DOUBTFUL BAD")
_UNDECIDED_LABELS = (Label.NEAR_GOOD, Label.DOUBTFUL)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first pass. Lengths are in characters, and densities range from 0 to 1."""

    max_link_density: float = 0.5
    max_paragraph_link_density: float = 0.8
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def is_plain(self, block: Block) -> bool:
        """Return whether a block is not boilerplate and is within the link density limit."""
        limit = (
            self.max_paragraph_link_density
            if block.tag == "p"
            else self.max_link_density
        )
        return not block.is_furniture and block.link_density <= limit

    def judge(self, block: Block, in_article: bool) -> Label:
        """Classify a block independently of its neighbours. An article's title may be a link."""
        if not (self.is_plain(block) or (in_article and block.tag == "h1")):
            return Label.BAD
        if block.tag == "h1":
            return Label.GOOD
        if len(block.text) < self.short_length:
            return Label.DOUBTFUL
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        if stop_density >= self.low_stop_density:
            return Label.GOOD if in_article else Label.NEAR_GOOD
        # Tables, code blocks and paragraphs in other languages also lack stop words.
        return Label.DOUBTFUL if in_article or block.tag in ("p", "pre") else Label.BAD


def main_text(
    page: Column | str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Extract each HTML page's main text, removing boilerplate, scripts, markup and user comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a single space. Null pages and pages with no main text yield an empty
    string. Malformed markup never raises an error, and no shuffle is required.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page(page_html, thresholds)
                for page_html in to_python_list(pages)
            ],
            pa.string(),
        )

    return apply_sliced_udf(extract_batch, "string", sanitise_text(page))


def extract_page(page: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text of a single page. See ``main_text`` for details."""
    blocks, containers = split_blocks(page)
    blocks = _mark_comments_as_boilerplate(blocks)
    article_range = _find_article_range(blocks, containers)
    if article_range is not None:
        title = [
            block for block in blocks[: article_range.start][-1:] if block.tag == "h1"
        ]
        article_blocks = title + blocks[article_range.start : article_range.stop]
        blocks = [block for block in article_blocks if not block.is_furniture]
    labels = [thresholds.judge(block, article_range is not None) for block in blocks]

    # If no body block is labelled good, seed the second pass with the longest eligible one.
    body_indices = [
        i
        for i, block in enumerate(blocks)
        if thresholds.is_plain(block) and block.tag != "h1"
    ]
    if body_indices and all(labels[i] is not Label.GOOD for i in body_indices):
        labels[max(body_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD
    keep_mask = _classify_by_neighbours(blocks, labels, article_range is not None)
    return " ".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def _mark_comments_as_boilerplate(blocks: list[Block]) -> list[Block]:
    """Mark the first section that starts with a heading such as "3 comments" as boilerplate."""
    for i, (prev_block, block) in enumerate(pairwise(blocks), 1):
        opens_section = (
            block.parent > prev_block.parent and block.tag in HEADING_TAGS - {"h1"}
        )
        if (
            opens_section
            and not block.is_furniture
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            section = takewhile(
                lambda candidate: candidate.parent >= block.parent, blocks[i:]
            )
            comments = [comment._replace(is_furniture=True) for comment in section]
            return blocks[:i] + comments + blocks[i + len(comments) :]
    return blocks


def _find_article_range(
    blocks: list[Block], containers: list[Container]
) -> range | None:
    """Return the block range of the most likely article container, or None if none qualifies.

    An ``article`` element with the page's title always qualifies. Other containers need a large
    enough share of the page's non-boilerplate, non-link text. Prefer an ``article`` element, then
    the smallest container with the title, then the one with the most text.
    """
    weights = [0 if block.is_furniture else 1 - block.link_density for block in blocks]
    cumulative_lengths = [
        0,
        *accumulate(weight * len(block.text) for weight, block in zip(weights, blocks)),
    ]
    cumulative_titles = [
        0,
        *accumulate(block.tag == "h1" and not block.is_furniture for block in blocks),
    ]
    scores = {}
    for tag, block_range, is_marked in containers:
        text_ratio = (
            cumulative_lengths[block_range.stop] - cumulative_lengths[block_range.start]
        ) / (cumulative_lengths[-1] or 1)
        has_title = (
            cumulative_titles[block_range.stop] > cumulative_titles[block_range.start]
        )
        if tag == "article" and (has_title or text_ratio > 0.2):
            scores[block_range] = (True, has_title, text_ratio)
        elif text_ratio > (0.5 if has_title else 0.75) and (
            is_marked or len(block_range) < len(blocks)
        ):
            scores.setdefault(
                block_range,
                (False, has_title, -text_ratio if has_title else text_ratio),
            )
    return max(scores, key=scores.get, default=None)


def _classify_by_neighbours(
    blocks: list[Block], labels: list[Label], in_article: bool
) -> list[bool]:
    """Return a keep mask, resolving undecided blocks from their nearest decided neighbours.

    Article boundaries count as good neighbours, and page boundaries as bad ones. One good
    neighbour is enough if the block is inside an article, is near-good, is a heading before that
    neighbour, or shares its tag (other than ``div``) and parent. Any other block needs two.
    """
    n_blocks = len(blocks)
    is_decided = [label not in _UNDECIDED_LABELS for label in labels]
    prev_indices = accumulate(
        (i if is_decided[i] else -1 for i in range(n_blocks)), max
    )
    next_indices = accumulate(
        (i if is_decided[i] else n_blocks for i in range(n_blocks)[::-1]), min
    )

    def is_good(index: int) -> bool:
        return labels[index] is Label.GOOD if 0 <= index < n_blocks else in_article

    def should_keep(
        block: Block, label: Label, prev_index: int, next_index: int
    ) -> bool:
        good_indices = [i for i in (prev_index, next_index) if is_good(i)]
        if len(good_indices) != 1 or in_article or label is Label.NEAR_GOOD:
            return bool(good_indices)
        matches_neighbour = (block.tag, block.parent) == (
            blocks[good_indices[0]].tag,
            blocks[good_indices[0]].parent,
        )
        return (matches_neighbour and block.tag != "div") or (
            block.tag in HEADING_TAGS and good_indices == [next_index]
        )

    return list(
        map(should_keep, blocks, labels, prev_indices, list(next_indices)[::-1])
    )
