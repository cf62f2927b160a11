"""Combine page markup with block-level signals to separate main content from boilerplate.

Markup is decisive only when it is unambiguous: page frame elements such as ``nav``, and user
comments. Teasers, elements named as boilerplate, and anything outside ``main`` are dropped if the
main content is found elsewhere. Other class keywords count only against ambiguous blocks. Unmarked
text next to titled content is dropped only when nearby links identify it as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from brimline.llm.html_blocks import (
    Block,
    Element,
    make_block_counter,
    make_contains_predicate,
)
from brimline.llm.html_comments import find_comment_threads
from brimline.llm.html_marks import Mark

# Ad labels in English, German, French and Spanish, and common copyright notice formats.
_ADVERT_LABEL = re.compile(
    r"\W*+(?:advertisements?|sponsored(?: content| links)?|anzeige|werbung|publicité|publicidad"
    r"|(?:story|article) continues below(?: this ad| advertisement)?)\W*+",
    re.IGNORECASE,
)
_LEGAL_NOTICE = re.compile(r"©|copyright (?:©|\(c\)|\d{4})", re.IGNORECASE)
_LINK_ONLY_DENSITY = 0.9


class Layout:
    """Detect boilerplate blocks from the structure of a page.

    ``is_prose`` flags blocks that look like prose, and ``is_good`` flags the high-confidence ones.
    A block's *region* is its enclosing article or content element. The *anchor* is the first prose
    block of the container with the most prose, and ``anchor_length`` is that prose's total length.
    """

    def __init__(
        self,
        blocks: list[Block],
        elements: list[Element],
        is_prose: list[bool],
        is_good: list[bool],
    ) -> None:
        self._blocks = blocks
        self._elements = elements
        self._reads = is_prose
        articles = self._outermost(self._marked(Mark.ARTICLE))
        self._holds_article = make_contains_predicate(articles)
        self._holds_good = make_contains_predicate(is_good)
        self._holds_title = make_contains_predicate(
            [block.tag == "h1" for block in blocks]
        )
        self._holds_text = make_contains_predicate(is_prose)
        self._in_main = self._outermost(self._marked(Mark.MAIN))
        content_elements = [
            e
            for e in self._marked(Mark.MAIN, Mark.CONTENT)
            if not self._holds_article(e)
        ]
        self.regions = [
            article or content
            for article, content in zip(articles, self._outermost(content_elements))
        ]
        self._has_titled_region = any(
            map(self._holds_title, filter(None, self.regions))
        )

        comments = find_comment_threads(blocks, elements, articles, is_prose)
        frames = filter(
            self._is_frame, sorted([*elements, *comments], key=lambda e: e.first)
        )
        self._in_frame = self._outermost(frames)

        prose_blocks = [
            b for b in blocks if is_prose[b.number] and not self._in_frame[b.number]
        ]
        prose_lengths: Counter[Element] = Counter()
        for block in prose_blocks:
            prose_lengths[block.container] += block.length
        self._anchor = max(
            prose_blocks, key=lambda block: prose_lengths[block.container], default=None
        )
        self.anchor_length = max(prose_lengths.values(), default=0)

    def furniture(self, spare_anchor: bool) -> list[bool]:
        """Return a boilerplate flag per block. Headings and prose in an article header are kept."""
        in_named_boilerplate = self._outermost(
            e for e in self._elements if self._is_named(e, spare_anchor)
        )
        in_header = self._outermost(self._marked(Mark.HEADER))
        in_teaser = self._outermost(filter(self._is_teaser, self._marked(Mark.ARTICLE)))
        unmarked_boilerplate = self._beside_story()
        anchor, main_elements = self._anchor, self._marked(Mark.MAIN)
        lacks_title = not any(map(self._holds_title, main_elements))
        if anchor and not self._in_main[anchor.number]:
            is_main_content = spare_anchor or (
                lacks_title and self._holds_title(anchor.container)
            )
            main_elements = [] if is_main_content else main_elements
        return [
            bool(
                self._in_frame[i]
                or in_named_boilerplate[i]
                or in_teaser[i]
                or i in unmarked_boilerplate
                or self._is_notice(block)
                or (
                    main_elements
                    and not self._in_main[i]
                    and not (lacks_title and block.tag == "h1")
                )
                or (in_header[i] and not self._reads[i] and not block.is_heading)
            )
            for i, block in enumerate(self._blocks)
        ]

    def _beside_story(self) -> set[int]:
        """Return the indices of unmarked boilerplate, if the main content contains every title.

        This covers blocks above a menu that precedes the main content and, outside an article,
        containers that start with a heading and have more link blocks than prose blocks.
        """
        if not self._anchor:
            return set()
        blocks = self._blocks
        region = self.regions[self._anchor.number]
        main_content = region or self._anchor.container
        is_link = [block.link_density > _LINK_ONLY_DENSITY for block in blocks]
        title_indices = [
            b.number for b in blocks if b.tag == "h1" and not is_link[b.number]
        ]
        title_in_content = [
            main_content.first <= i < main_content.end
            for i in title_indices
            if not self._in_frame[i]
        ]
        if not title_in_content or not all(title_in_content):
            return set()
        menu_idx = max(
            (i for i in range(main_content.first - 1) if is_link[i] and is_link[i + 1]),
            default=0,
        )
        count_links = make_block_counter(is_link)
        count_prose = make_block_counter(self._reads)

        def is_sidebar(container: Element) -> bool:
            is_separate = (
                bool(region)
                and _are_disjoint(container, main_content)
                and blocks[container.first].is_heading
            )
            return is_separate and count_links(container) > count_prose(container)

        unmarked_blocks = (block for block in blocks if not self.regions[block.number])
        return {
            b.number
            for b in unmarked_blocks
            if b.number < menu_idx or is_sidebar(b.container)
        }

    def _is_notice(self, block: Block) -> bool:
        if block.tag in ("div", "p", "center") and _ADVERT_LABEL.fullmatch(block.text):
            return True
        in_main_content = (
            self._anchor is not None and block.container is self._anchor.container
        )
        is_outside = not in_main_content and not self.regions[block.number]
        return is_outside and bool(_LEGAL_NOTICE.match(block.text))

    def _is_frame(self, element: Element) -> bool:
        match element.mark:
            case Mark.HEADER if (
                self.regions[element.first] or self._in_main[element.first]
            ):
                return False
            case Mark.HEADER if self._holds_title(element) and self._holds_good(
                element
            ):
                return False
            case Mark.FRAME | Mark.HEADER if element.has_end_tag:
                return not element.holds_main
            case Mark.FRAME | Mark.HEADER | Mark.COMMENTS:
                return not self._wraps_story(element)
        return False

    def _is_named(self, element: Element, spare_anchor: bool) -> bool:
        if element.mark not in (Mark.NAMED, Mark.HINTED) or self._wraps_story(element):
            return False
        contains_anchor = (
            self._anchor and element.first <= self._anchor.number < element.end
        )
        if element.mark is Mark.NAMED:
            return not (
                contains_anchor and (spare_anchor or self._holds_article(element))
            )
        if contains_anchor:
            return False
        if self._has_titled_region and not self.regions[element.first]:
            return True
        is_section = self._blocks[element.first].is_heading and self._holds_text(
            element
        )
        return not is_section and not self._holds_good(element)

    def _is_teaser(self, article: Element) -> bool:
        """Check for a linked heading and at most one prose block, outside titled main content."""
        if not self._anchor or self.regions[article.first] is not article:
            return False
        main_content = self.regions[self._anchor.number] or self._anchor.container
        if self._holds_title(article) or not self._holds_title(main_content):
            return False
        blocks = self._blocks[article.first : article.end]
        has_linked_heading = any(
            b.is_heading and b.link_density > _LINK_ONLY_DENSITY for b in blocks
        )
        is_short = sum(self._reads[article.first : article.end]) <= 1
        return has_linked_heading and is_short and _are_disjoint(article, main_content)

    def _wraps_story(self, element: Element) -> bool:
        return element.holds_main or (
            self._holds_title(element) and self._holds_text(element)
        )

    def _marked(self, *marks: Mark) -> list[Element]:
        return [element for element in self._elements if element.mark in marks]

    def _outermost(self, elements: Iterable[Element]) -> list[Element | None]:
        """Return each block's outermost enclosing element, given ``elements`` in document order."""
        ancestors: list[Element | None] = []
        for element in elements:
            ancestors += [None] * (element.first - len(ancestors))
            ancestors += [element] * (element.end - len(ancestors))
        return ancestors + [None] * (len(self._blocks) - len(ancestors))


def _are_disjoint(left: Element, right: Element) -> bool:
    return left.end <= right.first or right.end <= left.first
