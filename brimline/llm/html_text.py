"""Extract main text from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density.
The second resolves each ambiguous block from its nearest good or bad neighbours, treating
boilerplate as bad and an article boundary as good.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brimline.llm.html_blocks import PARAGRAPH_TAGS, Block, Element, parse_page
from brimline.llm.html_layout import Layout
from brimline.llm.runtime import Columns, map_slices, text_or_empty
from brimline.llm.stop_words import STOP_WORDS

_SENTENCE_END = re.compile(r"""[.!?…。！？؟।]["'”’»)]*$""")


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


_PROSE_LABELS = (Label.GOOD, Label.NEARLY_GOOD)
_DECIDED_LABELS = (Label.GOOD, Label.BAD)


class NeighbourSupport(IntEnum):
    """Support from the nearest good or bad block on one side. ``CLOSE`` means same container."""

    NONE = 0
    FAR = 1
    CLOSE = 2


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules and thresholds.

    Lengths are in characters, and densities are fractions of a block's words or characters.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    low_link_density: float = 0.25
    max_link_density: float = 0.5

    def main_text(self, html: str) -> str:
        """Return a page's content blocks in document order, separated by blank lines."""
        blocks, elements = parse_page(html)
        labels = self.first_pass(blocks)
        is_prose = [
            label in _PROSE_LABELS or _is_sentence(block)
            for block, label in zip(blocks, labels)
        ]
        layout = Layout(
            blocks, elements, is_prose, [label is Label.GOOD for label in labels]
        )
        page = _Page(blocks, labels, layout.regions)
        content_blocks = page.second_pass(layout.furniture(spare_anchor=False))
        if (
            not page.is_story(content_blocks)
            and layout.anchor_length >= self.long_length
        ):
            content_blocks = page.second_pass(layout.furniture(spare_anchor=True))
        return "\n\n".join(block.text for block in content_blocks)

    def first_pass(self, blocks: Sequence[Block]) -> list[Label]:
        """Classify each block, ignoring stop-word density if the page's language is unknown."""
        block_words = [block.text.lower().split() for block in blocks]
        stop_counts = [
            sum(map(self.stop_words.__contains__, words)) for words in block_words
        ]
        prose_indices = [
            i for i, block in enumerate(blocks) if self.judge(block, 1) in _PROSE_LABELS
        ]
        is_known_language = (
            sum(
                stop_counts[i] - self.low_stop_density * len(block_words[i])
                for i in prose_indices
            )
            >= 0
        )
        return [
            self.judge(block, stop_count / len(words) if is_known_language else 1)
            for block, stop_count, words in zip(blocks, stop_counts, block_words)
        ]

    def judge(self, block: Block, stop_density: float) -> Label:
        """Classify a block. One with few stop words and links may be a table, so it is ``SHORT``."""
        if block.link_density > self.max_link_density:
            return Label.BAD
        if block.length < self.short_length:
            return Label.SHORT
        if stop_density < self.low_stop_density:
            return (
                Label.BAD if block.link_density > self.low_link_density else Label.SHORT
            )
        if stop_density >= self.high_stop_density and block.length >= self.long_length:
            return Label.GOOD
        return Label.NEARLY_GOOD


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html``, without a shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    null or empty page, or one without main text, yields an empty string. Null ids and URLs pass
    through and other columns are ignored. Each input row yields one output row, even duplicates.
    """
    html_df = pages_df.select(
        col("page_id").cast("long"), "url", text_or_empty("html").alias("html")
    )
    return map_slices(
        html_df,
        partial(_extract_batch, rules=rules),
        "page_id long, url string, text string",
    )


def _extract_batch(batch: pa.RecordBatch, rules: BlockRules) -> Columns:
    texts = [rules.main_text(html) for html in batch["html"].to_pylist()]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


class _Page:
    """The blocks of a page, with their first-pass labels and regions."""

    def __init__(
        self, blocks: list[Block], labels: list[Label], regions: list[Element | None]
    ) -> None:
        self._blocks = blocks
        self._labels = labels
        self._regions = regions

    def is_story(self, content_blocks: list[Block]) -> bool:
        """Return whether any non-heading block is good, in a region or accompanied by a title."""
        has_title = any(block.tag == "h1" for block in content_blocks)
        return any(
            has_title
            or self._regions[block.number]
            or self._labels[block.number] is Label.GOOD
            for block in content_blocks
            if not block.is_heading
        )

    def second_pass(self, is_boilerplate: list[bool]) -> list[Block]:
        """Return the content blocks. Boilerplate inside a region does not count as a neighbour."""
        blocks = [
            b
            for b in self._blocks
            if not (is_boilerplate[b.number] and self._regions[b.number])
        ]
        labels = [
            Label.BAD if is_boilerplate[b.number] else self._label_in_place(b)
            for b in blocks
        ]
        labels = self._settle_nearly_good(blocks, self._settle_titles(blocks, labels))

        content_blocks = []
        contexts = zip(
            self._support(blocks, labels), _find_nearest_labels(labels, _DECIDED_LABELS)
        )
        for block, label, ((prev_support, next_support), (_, next_idx)) in zip(
            blocks, labels, contexts
        ):
            if label is not Label.SHORT:
                keep = label is Label.GOOD
            elif block.is_heading:
                precedes_content = (
                    next_idx is not None and labels[next_idx] is Label.GOOD
                )
                precedes_content = precedes_content and blocks[next_idx].tag != "h1"
                keep = (
                    next_support
                    or precedes_content
                    or (prev_support and not content_blocks)
                )
            else:
                is_paragraph = _is_sentence(block) or block.tag in PARAGRAPH_TAGS
                keep = prev_support and (next_support or _is_sentence(block))
                keep = keep or (
                    is_paragraph
                    and NeighbourSupport.CLOSE in (prev_support, next_support)
                )
            if keep:
                content_blocks.append(block)
        return content_blocks

    def _label_in_place(self, block: Block) -> Label:
        """Adjust a block's first-pass label based on its region.

        Inside a region, headings and sentences may be link-heavy. Outside, copyright lines are bad.
        """
        label = self._labels[block.number]
        if self._regions[block.number]:
            is_sentence = (
                block.tag == "p" and block.link_density < 1 and _ends_sentence(block)
            )
            allow_links = block.is_heading or is_sentence
            return Label.SHORT if allow_links and label is Label.BAD else label
        return Label.BAD if label is not Label.GOOD and "©" in block.text else label

    def _settle_titles(self, blocks: list[Block], labels: list[Label]) -> list[Label]:
        """Label a title good if it is in a region, introduces prose, or has no prose after it."""
        last_prose_idx = max(
            (i for i, label in enumerate(labels) if label in _PROSE_LABELS), default=-1
        )
        resolved_labels = list(labels)
        for i, (_, next_idx) in enumerate(
            _find_nearest_labels(labels, (*_PROSE_LABELS, Label.BAD))
        ):
            is_title = blocks[i].tag == "h1" or (
                last_prose_idx < 0 and blocks[i].is_heading
            )
            if is_title and labels[i] is not Label.BAD:
                has_valid_position = (
                    i >= last_prose_idx or labels[next_idx] in _PROSE_LABELS
                )
                if has_valid_position or self._regions[blocks[i].number]:
                    resolved_labels[i] = Label.GOOD
        return resolved_labels

    def _settle_nearly_good(
        self, blocks: list[Block], labels: list[Label]
    ) -> list[Label]:
        """Resolve each ``NEARLY_GOOD`` label to ``GOOD`` or ``BAD``.

        Outside a region, a block needs a good neighbour, unless the page has no other main content
        and the block does not precede the title.
        """
        good_blocks = [
            block for block, label in zip(blocks, labels) if label is Label.GOOD
        ]
        regions = self._regions
        has_main_content = any(
            b.tag == "h1" if regions[b.number] else not b.is_heading
            for b in good_blocks
        )
        title_idx = next(
            (block.number for block in good_blocks if block.tag == "h1"), 0
        )
        resolved_labels = list(labels)
        for i, (block, support) in enumerate(
            zip(blocks, self._support(blocks, labels))
        ):
            if labels[i] is Label.NEARLY_GOOD:
                is_main_content = regions[block.number] or (
                    not has_main_content and block.number >= title_idx
                )
                resolved_labels[i] = (
                    Label.GOOD if is_main_content or any(support) else Label.BAD
                )
        return resolved_labels

    def _support(
        self, blocks: list[Block], labels: list[Label]
    ) -> list[tuple[NeighbourSupport, NeighbourSupport]]:
        """Return each block's support from its previous and next good or bad neighbours.

        A region boundary supports the blocks inside it, and a title supports the blocks after it.
        """

        def get_support(block: Block, neighbour_idx: int | None) -> NeighbourSupport:
            region = self._regions[block.number]
            if (
                neighbour_idx is None
                or self._regions[blocks[neighbour_idx].number] is not region
            ):
                return NeighbourSupport.CLOSE if region else NeighbourSupport.NONE
            neighbour = blocks[neighbour_idx]
            precedes_title = (
                neighbour.tag == "h1" and neighbour.number > block.number and not region
            )
            if labels[neighbour_idx] is Label.BAD or precedes_title:
                return NeighbourSupport.NONE
            shares_container = (
                neighbour.container.first <= block.number < neighbour.container.end
            )
            return NeighbourSupport.CLOSE if shares_container else NeighbourSupport.FAR

        neighbours = zip(blocks, _find_nearest_labels(labels, _DECIDED_LABELS))
        return [
            (get_support(b, prev_idx), get_support(b, next_idx))
            for b, (prev_idx, next_idx) in neighbours
        ]


def _is_sentence(block: Block) -> bool:
    return block.link_density == 0 and _ends_sentence(block)


def _ends_sentence(block: Block) -> bool:
    return bool(_SENTENCE_END.search(block.text[-4:]))


def _find_nearest_labels(
    labels: list[Label], target_labels: Sequence[Label]
) -> list[tuple[int | None, int | None]]:
    """For each block, return the indices of the previous and next blocks with a target label."""

    def scan(indices: Iterable[int]) -> list[int | None]:
        last_match, nearest_indices = None, []
        for i in indices:
            nearest_indices.append(last_match)
            last_match = i if labels[i] in target_labels else last_match
        return nearest_indices

    indices = range(len(labels))
    return list(zip(scan(indices), reversed(scan(reversed(indices)))))
