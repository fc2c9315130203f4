"""Main text extraction from web pages by two-pass block classification (Pomikálek, "Removing Boilerplate", 2011).

The context-free pass labels each block from its length, link density and stop-word density. These features can't
separate headings, short paragraphs and lists from boilerplate, so in the context-sensitive pass such blocks inherit
the label of their nearest GOOD or BAD neighbours. Both passes use semantic markup where available: elements marked as
boilerplate are always excluded, and the boundaries of a marked-up article count as GOOD neighbours.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from wardflow.llm.batches import map_texts
from wardflow.llm.html_blocks import Block, split_blocks

# The most frequent function words of English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """a about an and are as at be been but by can for from had has have he her his i if in is it its more not of on
    or she so than that the their there they this to was we were what when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat im ist mit nach nicht
    sich sie sind und von wie wird zu zum
    à au aux avec ce dans de du elle en est et être il la le les mais ne ou par pas plus pour que qui se son sur un une
    al como con del el lo las los más no o para pero por su sus una y""".split()
)

# Common comment section headings in the same languages.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


class _Neighbour(NamedTuple):
    """A block's GOOD or BAD neighbour, with the depths of their common ancestor and of the neighbour's container."""

    label: Label
    shared_depth: int
    container_depth: int


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the context-free pass. Lengths are in characters, and densities are fractions from 0 to 1."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.5


def extract_main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's content blocks in order, separated by blank lines. Runs row by row, without a shuffle.

    Returns an empty string for null pages and pages with no content. Malformed markup is parsed on a best-effort
    basis, and there is no limit on page size or nesting depth.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, rules) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(extract_batch, html, "string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    all_blocks = split_blocks(html)
    blocks, in_article = _select_candidate_blocks(all_blocks)
    boundary = _Neighbour(
        Label.GOOD if in_article else Label.BAD,
        min((b.shared_depth for b in all_blocks[1:]), default=0),
        0,
    )
    labels = _inherit_labels(blocks, _label_blocks(blocks, rules, in_article), boundary)
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label is Label.GOOD
    )


def _select_candidate_blocks(blocks: list[Block]) -> tuple[list[Block], bool]:
    """Return the blocks not excluded by markup, and whether the markup identifies them as the article.

    Sites also mark up teasers as articles, so the markup is trusted only if it covers the title or a quarter of the
    non-link text. A match on class name alone must cover more than half.
    """
    blocks = [block for block in blocks if not block.element.is_furniture]
    for candidates in (
        [b for b in blocks if b.element.in_article],
        [b for b in blocks if b.element.in_main],
    ):
        has_title = any(block.element.tag == "h1" for block in candidates)
        if candidates and (
            has_title
            or 4 * _count_non_link_chars(candidates) >= _count_non_link_chars(blocks)
        ):
            return candidates, True
    class_matches = [block for block in blocks if block.element.in_named_content]
    use_class_matches = 2 * _count_non_link_chars(
        class_matches
    ) > _count_non_link_chars(blocks)
    return (
        _drop_reader_comments(class_matches if use_class_matches else blocks),
        use_class_matches,
    )


def _drop_reader_comments(blocks: list[Block]) -> list[Block]:
    """Drop comment sections identified only by a heading, which would otherwise be classified as prose.

    A comment section follows the main text and ends at the next heading of the same or a higher level, or at the end
    of its parent element.
    """
    content_blocks, heading = [], None
    for block in blocks:
        if heading and (
            block.shared_depth < heading.depth - 1
            or "h1" <= block.element.tag <= heading.tag
        ):
            heading = None
        if (
            content_blocks
            and not heading
            and "h2" <= block.element.tag <= "h6"
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            heading = block.element
        if not heading:
            content_blocks.append(block)
    return content_blocks


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _label_blocks(
    blocks: Sequence[Block], rules: BlockRules, in_article: bool
) -> list[Label]:
    """Run the context-free pass. Inside an article, blocks with few stop words are NEAR_GOOD rather than BAD."""
    densities = [_stop_word_density(block.text, rules.stop_words) for block in blocks]
    # If no block looks like prose, assume the stop words don't cover the page's language and skip the density check.
    if not any(
        d >= rules.low_stop_density and len(b.text) >= rules.short_length
        for b, d in zip(blocks, densities)
    ):
        densities = [1.0] * len(blocks)

    def classify_block(block: Block, stop_density: float) -> Label:
        if block.link_density > rules.max_link_density:
            return Label.BAD
        if len(block.text) < rules.short_length:
            return Label.BAD if "©" in block.text and not in_article else Label.SHORT
        if stop_density < rules.low_stop_density:
            return Label.NEAR_GOOD if in_article else Label.BAD
        is_confident = (
            stop_density >= rules.high_stop_density
            and len(block.text) >= rules.long_length
        )
        return Label.GOOD if is_confident else Label.NEAR_GOOD

    return list(map(classify_block, blocks, densities))


def _stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    words = text.lower().split()
    return sum(word.strip(string.punctuation) in stop_words for word in words) / len(
        words
    )


def _inherit_labels(
    blocks: list[Block], labels: list[Label], boundary: _Neighbour
) -> list[Label]:
    """Resolve NEAR_GOOD and then SHORT blocks from their neighbours. ``boundary`` is the sentinel at both ends."""
    shared_depths = [
        boundary.shared_depth,
        *(block.shared_depth for block in blocks[1:]),
        boundary.shared_depth,
    ]
    near_good_indices = [
        i for i, label in enumerate(labels) if label is Label.NEAR_GOOD
    ]
    labels = labels.copy()
    if near_good_indices and Label.GOOD not in labels:
        labels[max(near_good_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD
    for pending_label in (Label.NEAR_GOOD, Label.SHORT):
        before = _find_labelled_neighbours(blocks, labels, shared_depths, boundary)
        after = _find_labelled_neighbours(
            blocks[::-1], labels[::-1], shared_depths[::-1], boundary
        )[::-1]
        for i, block in enumerate(blocks):
            if labels[i] is pending_label:
                labels[i] = _inherit_label(
                    block, before[i], after[i], in_article=boundary.label is Label.GOOD
                )
    return labels


def _inherit_label(
    block: Block, before: _Neighbour, after: _Neighbour, in_article: bool
) -> Label:
    """Return the neighbours' label if they agree, otherwise the label of the one closer in the DOM tree.

    The GOOD neighbour also takes precedence if the block is in its container, is its heading, or is in an article.
    """
    if before.label is after.label:
        return before.label
    good, bad = (before, after) if before.label is Label.GOOD else (after, before)
    belongs_to_content = (
        good.shared_depth > bad.shared_depth
        or good.shared_depth >= good.container_depth
    )
    return (
        Label.GOOD
        if belongs_to_content
        or in_article
        or (block.element.in_heading and good is after)
        else Label.BAD
    )


def _find_labelled_neighbours(
    blocks: list[Block],
    labels: list[Label],
    shared_depths: list[int],
    boundary: _Neighbour,
) -> list[_Neighbour]:
    """Return the nearest preceding GOOD or BAD neighbour of each block.

    ``shared_depths[i]`` is the depth of the common ancestor of block ``i`` and its predecessor.
    """
    neighbours, previous = [], boundary
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if shared_depths[i] < previous.shared_depth:
            previous = previous._replace(shared_depth=shared_depths[i])
        neighbours.append(previous)
        if label in (Label.GOOD, Label.BAD):
            previous = _Neighbour(
                label, shared_depths[i + 1], block.element.block_depth - 1
            )
    return neighbours
