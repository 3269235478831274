"""Main text extraction from web pages using two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second pass resolves short and borderline blocks from the labels of their nearest good or bad
neighbors.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.frames import valid_utf8_text, with_struct_fields
from tallyflow.llm.html_blocks import Block, split_blocks
from tallyflow.llm.tasks import Columns, make_chunk_step, map_rows

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she so that the their there they this to was we were which will with you
    aber als an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    in ist mit nach nicht oder sich sie sind und von war wie wir wird zu zum zur
    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus
    pour que qui sa se son sont sur un une vous
    a al como con de del el en es la las le lo los más no o para pero por que se su sus un una y
    """.split())

_GOOD = "good"
_BAD = "bad"
_LIKELY = "likely"
_SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    # Blocks under `short_chars` need context to classify. From `long_chars` up, a block can be
    # labeled good on its own.
    short_chars: int = 70
    long_chars: int = 200
    # Below `min_stop_density` a block is not prose. From `good_stop_density` up, it clearly is.
    min_stop_density: float = 0.1
    good_stop_density: float = 0.2
    # Maximum fraction of link text in a block, outside and inside the article element.
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    # An article element is a teaser if the good text outside it is longer by this many characters.
    teaser_margin_chars: int = 1500
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add `text`, the main text extracted from `html`, and `block_ends`, each block's end offset.

    Blocks are joined in page order with a single space. Scripts, styles and hidden elements are
    skipped. Blocks marked up as a menu, header, footer, sidebar, form, notice, advert or comment
    are dropped as boilerplate. If the page marks up its article, text outside it is dropped, and
    the article boundaries count as good neighbors so that its headline and last line are retained.

    Null or empty HTML and pages without main text yield an empty string. Malformed or truncated
    markup is parsed as far as possible. Each row is processed independently and in full,
    regardless of length or id. Output columns overwrite existing columns of the same name.
    """
    fields = "text STRING, block_ends ARRAY<INT>"
    return with_struct_fields(
        pages,
        map_rows(
            make_chunk_step(_extract_batch, rules), fields, valid_utf8_text("html")
        ),
    )


def _extract_batch(batch: pa.RecordBatch, rules: BlockRules) -> Columns:
    pages = [
        _main_blocks(split_blocks(html), rules) for html in batch["text"].to_pylist()
    ]
    block_ends = (
        [end - 1 for end in accumulate(len(text) + 1 for text in page)]
        for page in pages
    )
    return list(map(" ".join, pages)), list(block_ends)


def _main_blocks(blocks: list[Block], rules: BlockRules) -> list[str]:
    labeled_blocks = [(block, _classify_block(block, rules)) for block in blocks]
    article_blocks = [
        pair
        for pair in labeled_blocks
        if pair[0].in_article and not pair[0].is_furniture
    ]
    article_chars = _count_chars(
        block for block, label in article_blocks if label != _BAD
    )
    outside_chars = _count_chars(
        block
        for block, label in labeled_blocks
        if not block.in_article and label == _GOOD
    )
    if article_chars and outside_chars - article_chars < rules.teaser_margin_chars:
        return _filter_by_context(article_blocks, edge=_GOOD)
    return _filter_by_context(_ensure_good_block(labeled_blocks), edge=_BAD)


def _count_chars(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _classify_block(block: Block, rules: BlockRules) -> str:
    max_link_density = (
        rules.max_article_link_density if block.in_article else rules.max_link_density
    )
    if block.is_furniture or block.link_density > max_link_density:
        return _BAD
    if (
        not block.in_article
        and "©" in block.text
        and len(block.text) < rules.long_chars
    ):
        return _BAD
    if len(block.text) < rules.short_chars:
        return _SHORT
    words = [word.strip(string.punctuation) for word in block.text.lower().split()]
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density < rules.min_stop_density:
        return _LIKELY if block.in_article else _BAD
    is_long_prose = (
        stop_density >= rules.good_stop_density and len(block.text) >= rules.long_chars
    )
    return _GOOD if is_long_prose or block.in_article else _LIKELY


def _ensure_good_block(
    labeled_blocks: list[tuple[Block, str]],
) -> list[tuple[Block, str]]:
    """Promote the longest likely block to good if the page is too short to have a good block."""
    likely_blocks = [block for block, label in labeled_blocks if label == _LIKELY]
    if not likely_blocks or any(label == _GOOD for _, label in labeled_blocks):
        return labeled_blocks
    longest_block = max(likely_blocks, key=lambda block: len(block.text))
    return [
        (block, _GOOD if block is longest_block else label)
        for block, label in labeled_blocks
    ]


def _filter_by_context(labeled_blocks: list[tuple[Block, str]], edge: str) -> list[str]:
    """Reclassify undecided blocks from their neighbors and return the text of all good blocks.

    Likely blocks are resolved first and need one of their nearest decided neighbors to be good.
    Short blocks then need both, or only the next for a heading, or either within an article.
    """
    labels = [label for _, label in labeled_blocks]
    for undecided_label in (_LIKELY, _SHORT):
        prev_labels = _previous_decided_labels(labels, edge)
        next_labels = _previous_decided_labels(labels[::-1], edge)[::-1]
        for i, (block, _) in enumerate(labeled_blocks):
            if labels[i] == undecided_label:
                prev_is_good = prev_labels[i] == _GOOD
                next_is_good = next_labels[i] == _GOOD
                if undecided_label == _LIKELY or edge == _GOOD:
                    is_good = prev_is_good or next_is_good
                else:
                    is_good = next_is_good and (prev_is_good or block.is_heading)
                labels[i] = _GOOD if is_good else _BAD
    return [
        block.text
        for (block, _), label in zip(labeled_blocks, labels)
        if label == _GOOD
    ]


def _previous_decided_labels(labels: list[str], edge: str) -> list[str]:
    """Return the nearest preceding good or bad label for each block, defaulting to `edge`."""
    prev_labels = [edge]
    for label in labels:
        prev_labels.append(label if label in (_GOOD, _BAD) else prev_labels[-1])
    return prev_labels[:-1]
