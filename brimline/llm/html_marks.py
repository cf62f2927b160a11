"""Classify an HTML element's role in the page from its tag and attributes."""

from __future__ import annotations

import re
from enum import Enum, auto
from functools import lru_cache

# Tags and ARIA roles of the page frame, and controls and media players whose text is not prose.
_FRAME_TAGS = frozenset("aside dialog footer menu nav search".split())
_FRAME_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Pages set aria-hidden on these wrappers while a dialog is open, so they may still contain content.
_WRAPPER_TAGS = frozenset("article div main section".split())
# Class and id keywords for user comments, other boilerplate, main content, and generic layout
# (position or shape).
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising alert aside banner breadcrumb
    breadcrumbs consent cookie cookies copyright footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related search secondary share sharing
    sidebar signup social sponsor sponsored subscribe teaser toolbar widgets""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    """app area articles bar block body bottom box buttons column container form inner item js left
    links list outer page panel posts primary reader right section site slot text thread top
    unit user widget wrap wrapper""".split()
)
# Words that indicate boilerplate only in these pairs.
_BOILERPLATE_WORD_PAIRS = [
    frozenset(pair.split("-"))
    for pair in """about-author app-header author-bio author-box author-info global-header left-rail
    right-rail side-bar site-header top-bar""".split()
]
_STATE_AND_TOPIC_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Mark(Enum):
    """Element roles. ``UNREAD`` through ``HINTED`` are boilerplate signals, strongest first."""

    UNREAD = auto()
    FRAME = auto()
    COMMENTS = auto()
    NAMED = auto()
    HINTED = auto()
    HEADER = auto()
    MAIN = auto()
    ARTICLE = auto()
    CONTENT = auto()
    LINK = auto()


@lru_cache(maxsize=1024)
def mark_of(tag: str, attributes: str) -> Mark | None:
    """Return the mark for an element, or ``None`` if no mark applies.

    A clear boilerplate name such as ``sidebar-left`` is ``NAMED``; ``binary-search`` is only
    ``HINTED``. A custom element's tag, such as ``cookie-banner``, is treated as a class name.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = next(iter(attrs.get("role", "").lower().split()), None)
    is_aria_hidden = attrs.get("aria-hidden") == "true"
    if tag in ("html", "body"):
        return None
    if (
        _is_hidden(attrs)
        or tag in _CONTROL_TAGS
        or (is_aria_hidden and tag not in _WRAPPER_TAGS)
    ):
        return Mark.UNREAD
    if tag == "a":
        is_link_target = "href" not in attrs and ("name" in attrs or "id" in attrs)
        return None if is_link_target else Mark.LINK
    if "main" in (tag, role):
        return Mark.MAIN
    if tag in _FRAME_TAGS or role in _FRAME_ROLES:
        return Mark.FRAME
    if tag == "header":
        return Mark.HEADER

    classes, ids, itemprops = (
        _names(attrs.get(key, "")) for key in ("class", "id", "itemprop")
    )
    classes += _names(tag) if "-" in tag else []
    if any(
        _matches_keywords(name, _COMMENT_WORDS) for name in classes + ids + itemprops
    ):
        return Mark.COMMENTS
    is_article_body = {"article", "body"} in itemprops
    is_content = is_article_body or any(
        name <= _CONTENT_WORDS for name in classes + ids
    )
    # Ignore section ids, which are as likely to describe a topic as a role.
    role_names = (
        classes if tag == "section" or {"section"} in classes else classes + ids
    )
    has_boilerplate_name = not is_content and any(map(_is_boilerplate_name, role_names))
    if (
        has_boilerplate_name
        or tag in ("form", "fieldset")
        or role == "alert"
        or is_aria_hidden
    ):
        return Mark.NAMED
    if tag == "article":
        return Mark.ARTICLE
    words = set().union(*classes, *ids)
    if words & _BOILERPLATE_WORDS and not is_content:
        return Mark.HINTED
    return Mark.CONTENT if is_article_body or words & _CONTENT_WORDS else None


def _is_hidden(attrs: dict[str, str]) -> bool:
    """Check if an element is hidden. Collapsed but searchable ``until-found`` text is not."""
    style = attrs.get("style", "").replace(" ", "").lower()
    declarations = {
        declaration.strip().removesuffix("!important")
        for declaration in style.split(";")
    }
    is_css_hidden = not declarations.isdisjoint(("display:none", "visibility:hidden"))
    return is_css_hidden or attrs.get("hidden", "until-found").lower() != "until-found"


def _names(attr_value: str) -> list[set[str]]:
    """Tokenize each name into words, skipping state and topic names such as ``has-sidebar``."""
    names = [
        name
        for name in attr_value.split()
        if not name.startswith(_STATE_AND_TOPIC_PREFIXES)
    ]
    word_sets = [{word.lower() for word in _NAME_PARTS.findall(name)} for name in names]
    return [words for words in word_sets if words]


def _is_boilerplate_name(name: set[str]) -> bool:
    matched_pairs = [pair for pair in _BOILERPLATE_WORD_PAIRS if pair <= name]
    return _matches_keywords(name, _BOILERPLATE_WORDS.union(*matched_pairs))


def _matches_keywords(name: set[str], keywords: frozenset[str]) -> bool:
    return not name.isdisjoint(keywords) and name - keywords <= _LAYOUT_WORDS
