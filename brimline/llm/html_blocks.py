"""Split an HTML page into text blocks and track which marked elements contain them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, takewhile

from brimline.llm.html_marks import Mark, mark_of

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
# Block elements start a new block, void elements are empty, and raw text is not parsed as markup.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr legend li main menu nav ol p pre search section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_BOILERPLATE_MARKS = (Mark.FRAME, Mark.COMMENTS, Mark.NAMED)

_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <!\[CDATA\[[^<]*?\]\]>
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CJK_CHARS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# (preceding text, tag name, attributes), where attributes is None for an end tag.
_Token = tuple[str, str, str | None]


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    mark: Mark | None
    first: int
    end: int = 0
    has_end_tag: bool = False
    holds_main: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A block of text.

    ``tag`` comes from the enclosing heading, if any, or else from the block's own element.
    ``container`` is the parent of the block's own element.
    """

    number: int
    text: str
    link_density: float
    tag: str
    container: Element

    @property
    def length(self) -> int:
        """Character count, weighting Chinese and Japanese by three for their information density."""
        cjk_count = 0 if self.text.isascii() else len(_CJK_CHARS.findall(self.text))
        return len(self.text) + 2 * cjk_count

    @property
    def is_heading(self) -> bool:
        return self.tag in HEADING_TAGS


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and the marked elements containing them, in document order.

    Malformed markup is parsed on a best-effort basis. An inline element counts as boilerplate only
    outside paragraphs and for whole blocks, so a class name never removes words from a sentence. If
    it is unclosed, its mark expires at the next block, so a broken menu does not drop the article.
    """
    parser = _BlockParser(html)
    return parser.blocks, [
        element for element in parser.marked if element.end > element.first
    ]


def make_block_counter(flags: Sequence[object]) -> Callable[[Element], int]:
    """Return a function that counts the flagged blocks in an element."""
    prefix_sums = [0, *accumulate(map(bool, flags))]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def make_contains_predicate(flags: Sequence[object]) -> Callable[[Element], bool]:
    """Return a predicate that checks whether an element contains any flagged block."""
    count_flagged = make_block_counter(flags)
    return lambda element: count_flagged(element) > 0


def _tokens(html: str) -> Iterator[_Token]:
    pos = 0
    while match := _MARKUP.search(html, pos):
        tag = (match["tag"] or "").lower()
        is_start_tag = bool(tag) and not match["end"]
        yield html[pos : match.start()], tag, (
            match["attributes"] if is_start_tag else None
        )
        pos = match.end()
        if (
            is_start_tag
            and tag in _RAW_TEXT_TAGS
            and not _is_self_closing(match["attributes"])
        ):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield html[pos:], "body", None


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash, ignoring one that ends an unquoted value (``src=/js/``)."""
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))


def _find_unclosed_tags(tokens: list[_Token]) -> set[int]:
    """Return the token indices of inline start tags that have no matching end tag."""
    open_by_tag: dict[str, list[int]] = defaultdict(list)
    for index, (_, tag, attributes) in enumerate(tokens):
        if tag in _BLOCK_TAGS:
            continue
        if attributes is not None:
            open_by_tag[tag].append(index)
        elif open_by_tag[tag]:
            open_by_tag[tag].pop()
    return {index for indices in open_by_tag.values() for index in indices}


def _decode_entities(raw: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


class _BlockParser:
    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.marked: list[Element] = []
        root = Element("", None, 0)
        self._stack = [root]
        self._block_level = [root, root]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, bool]] = []
        self._unread: set[Element] = set()
        self._links: set[Element] = set()
        # An inset is an inline element marked as boilerplate, such as a span containing an ad.
        self._inset: Element | None = None
        self._last_inset: Element | None = None
        self._insets_of_parts: list[Element | None] = []
        self._until_next_block: list[Element] = []
        self._after_break = False
        tokens = list(_tokens(html))
        unclosed_indices = _find_unclosed_tags(tokens)
        for index, (text, tag, attributes) in enumerate(tokens):
            self.add_text(text)
            if attributes is None:
                self.close(tag)
            else:
                self.open(tag, attributes, index in unclosed_indices)
        for element in self._stack:
            element.end = len(self.blocks)

    def add_text(self, raw: str) -> None:
        if raw and not self._unread:
            self._parts.append((_decode_entities(raw), bool(self._links)))
            if not raw.isspace():
                self._insets_of_parts.append(self._inset)
                self._after_break = False

    def open(self, tag: str, attributes: str, is_unclosed: bool) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._finish_block()
        if tag in _BLOCK_TAGS:
            self.close("p")
            while self._until_next_block:
                self._end_effect(self._until_next_block.pop())
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
            self.close(self._stack[-1].tag)
        if tag in _VOID_TAGS or tag in _RAW_TEXT_TAGS or _is_self_closing(attributes):
            return
        element = Element(tag, mark_of(tag, attributes), len(self.blocks))
        if element.mark is Mark.MAIN:
            for ancestor in takewhile(
                lambda ancestor: not ancestor.holds_main, reversed(self._stack)
            ):
                ancestor.holds_main = True
        self._stack.append(element)
        self._open[tag] += 1
        if element.mark is Mark.UNREAD:
            self._unread.add(element)
        elif element.mark is Mark.LINK:
            self._links.add(element)
        elif (
            element.mark in _BOILERPLATE_MARKS
            and tag not in _BLOCK_TAGS
            and not self._inset
        ):
            block_tag = self._block_level[-1].tag
            self._inset = (
                None
                if block_tag in PARAGRAPH_TAGS or block_tag in HEADING_TAGS
                else element
            )
        if is_unclosed:
            self._until_next_block.append(element)
        if tag in _BLOCK_TAGS:
            self._block_level.append(element)
            if element.mark and tag not in HEADING_TAGS:
                self.marked.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            element = self._stack.pop()
            if element.tag in _BLOCK_TAGS:
                self._finish_block()
                self._block_level.pop()
            self._open[element.tag] -= 1
            self._end_effect(element)
            element.end, element.has_end_tag = len(self.blocks), element.tag == tag

    def _end_effect(self, element: Element) -> None:
        self._unread.discard(element)
        self._links.discard(element)
        if element is self._inset:
            self._inset = None

    def _finish_block(self) -> None:
        parts, self._parts = self._parts, []
        inline_boilerplate, self._insets_of_parts = self._insets_of_parts, []
        text = " ".join("".join(text for text, _ in parts).split())
        if text:
            link_chars = sum(
                len(" ".join(text.split())) for text, in_link in parts if in_link
            )
            container, element = self._block_level[-2:]
            tag = min(
                (tag for tag in HEADING_TAGS if self._open[tag]), default=element.tag
            )
            self.blocks.append(
                Block(len(self.blocks), text, link_chars / len(text), tag, container)
            )
            if all(inline_boilerplate):
                self._extend_over_last_block(inline_boilerplate[0])

    def _extend_over_last_block(self, element: Element) -> None:
        if element is not self._last_inset:
            element.first, self._last_inset = len(self.blocks) - 1, element
            self.marked.append(element)
        element.end = len(self.blocks)
