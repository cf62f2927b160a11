"""Detect reader comment sections by their heading when no class name identifies them.

An article can have its own section titled "Comments" or "Responses", so such a heading needs a
second signal: it is outside the article, or the content after it is structured as a thread.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from brimline.llm.html_blocks import Block, Element, make_contains_predicate
from brimline.llm.html_marks import Mark

# Comment section headings in English, German, French and Spanish.
_COMMENT_KEYWORDS = r"comments?|responses|replies|kommentare|commentaires|comentarios"
_BARE_HEADING_PATTERN = re.compile(
    rf"[\W\d]*(?:(?:readers?'? )?(?:{_COMMENT_KEYWORDS})|leave a (?:comment|reply))[\W\d]*",
    re.IGNORECASE,
)
_COMMENT_COUNT_PATTERN = re.compile(rf"\d+ (?:{_COMMENT_KEYWORDS})", re.IGNORECASE)
# Unambiguous headings that would never title a section of the article itself.
_EXPLICIT_HEADING_PATTERN = re.compile(
    r"readers?'? comments|leave a (?:comment|reply)|comments \(\d+\)"
    r"""|(?:\d+|one) (?:comments?|repl(?:y|ies)|responses?|thoughts?) (?:on|to) ["“].*["”]""",
    re.IGNORECASE,
)
# The attribution and reply lines that surround each comment in a thread.
_THREAD_LINE_PATTERN = re.compile(r".{1,40} (?:says|said|wrote):|reply", re.IGNORECASE)


def find_comment_threads(
    blocks: list[Block],
    elements: list[Element],
    articles: list[Element | None],
    prose_flags: list[bool],
) -> Iterator[Element]:
    """Yield an element spanning each detected comment thread.

    ``articles`` holds each block's outermost article, and ``prose_flags`` marks the prose blocks.
    """
    headings = [block for block in blocks if block.is_heading]
    candidates = [
        h
        for h in headings
        if _BARE_HEADING_PATTERN.fullmatch(h.text)
        or _EXPLICIT_HEADING_PATTERN.fullmatch(h.text)
    ]
    if not candidates:
        return
    section_ends = _find_section_ends(headings)
    contains_prose = make_contains_predicate(prose_flags)
    numbered_counts = Counter(
        heading.tag for heading in headings if heading.text[0].isdigit()
    )
    entry_starts = {
        element.first for element in elements if element.tag in ("article", "form")
    }
    contains_entry = make_contains_predicate(
        [block.number in entry_starts or _is_thread_line(block) for block in blocks]
    )
    titled_articles = (
        articles[heading.number] for heading in headings if heading.tag == "h1"
    )
    main_article_end = min(
        (article.end for article in titled_articles if article), default=len(blocks)
    )

    for heading in candidates:
        index, container, article = (
            heading.number,
            heading.container,
            articles[heading.number],
        )
        starts_container = container.first == index
        thread = Element(
            heading.tag,
            Mark.COMMENTS,
            index,
            container.end if starts_container else section_ends[index],
        )
        if (
            starts_container
            and not article
            and _BARE_HEADING_PATTERN.fullmatch(heading.text)
        ):
            yield thread
            continue
        is_title = heading.tag == "h1" or (
            article is not None and article.first == index
        )
        # A heading that precedes the article text or is a link only points to comments further down.
        follows_prose = contains_prose(Element("", None, container.first, index))
        if is_title or not (
            starts_container or (follows_prose and not heading.link_density)
        ):
            continue
        is_comment_count = (
            _COMMENT_COUNT_PATTERN.fullmatch(heading.text)
            and numbered_counts[heading.tag] == 1
        )
        is_after_article = not article and index >= main_article_end
        if (
            _EXPLICIT_HEADING_PATTERN.fullmatch(heading.text)
            or is_comment_count
            or is_after_article
            or contains_entry(thread)
        ):
            yield thread


def _is_thread_line(block: Block) -> bool:
    return block.tag != "p" and bool(_THREAD_LINE_PATTERN.fullmatch(block.text))


def _find_section_ends(headings: list[Block]) -> dict[int, int]:
    """Map each heading's block index to the exclusive end of its section.

    A section ends with its container or at the next heading of the same or a higher rank.
    """
    section_ends = {heading.number: heading.container.end for heading in headings}
    open_headings: list[Block] = []
    for heading in headings:
        while open_headings and open_headings[-1].tag >= heading.tag:
            index = open_headings.pop().number
            section_ends[index] = min(section_ends[index], heading.number)
        open_headings.append(heading)
    return section_ends
