"""PII detection rules: four exact formats, heuristic formats and labeling functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    exists,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from brimline.llm.expressions import let, matches
from brimline.llm.stop_words import STOP_WORDS

Test = Callable[[Column], Column]

# Gazetteers: common given names, street suffixes, top-level domains, access key prefixes, card
# issuer prefixes and country calling codes.
GIVEN_NAMES = """Ahmed Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco François Hans Isabel James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Lukas Manuel Maria María
    Marie Mary Matthew Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Pierre
    Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Road Square Street Way".split()
)
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ github_pat_ sk- sk_live_ xoxb- xoxp-".split()
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()

# Titles and other cue words that precede a name but are not part of it.
_NAME_CUES = (
    "Mr Mrs Ms Dr Prof Dear Contact Herr Frau Madame Monsieur Señor Señora".split()
)
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,30}+"
_DIGIT = "[0-9]"


@dataclass(frozen=True)
class Format:
    """Pattern for one kind of span. Only texts matching the prefilter ``needs`` are searched."""

    kind: str
    needs: str
    pattern: str
    is_valid: Test = lambda value: lit(True)


@dataclass(frozen=True)
class LabelingFunction:
    """Labels a span as PII (1) or non-PII (-1) when ``fires`` is true, and abstains otherwise."""

    name: str
    vote: int
    fires: Test


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


# Quantifiers are possessive and matches cannot start mid-run. This does not change the results, but
# keeps matching linear and avoids stack overflows on very long runs of letters or digits.
EXACT_FORMATS = (
    Format(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Format(
        "ip",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$"
        ),
    ),
    Format(
        "card",
        _DIGIT,
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: when(
            length(_extract_digits(value)).between(16, 19), _passes_luhn(value)
        ),
    ),
    Format(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


def _heuristic_format(kind: str, prefilter: str, pattern: str) -> Format:
    return Format(
        kind, prefilter, rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"
    )


# Patterns that may indicate PII. Each is matched separately, so none can consume another's match.
HEURISTIC_FORMATS = (
    _heuristic_format(
        "mailbox",
        r"at(?:[\])]| [\w-]++(?:\.\w| ?[\[(]?dot))",
        r"[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}",
    ),
    _heuristic_format("host", ":", r"(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}"),
    _heuristic_format(
        "iban",
        _DIGIT,
        r"[A-Z]{2}\d{2}(?:(?! [A-Z]{2}\d{2}) ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ),
    _heuristic_format(
        "account", _DIGIT, r"\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d(?:[ -]?\d){12,18}"
    ),
    _heuristic_format("ssn", _DIGIT, r"\d{3}-\d{2}-\d{4}"),
    _heuristic_format(
        "telephone",
        _DIGIT,
        r"(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![.-]\d)",
    ),
    _heuristic_format(
        "birthdate", _DIGIT, r"\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4}"
    ),
    _heuristic_format("address", _DIGIT, rf"\d{{1,5}}+(?: {_CAPITALIZED}){{2,4}}"),
    _heuristic_format(
        "name",
        " ",
        rf"(?=\p{{Lu}})(?!{_regex_alternation(_NAME_CUES)} ){_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}",
    ),
    _heuristic_format(
        "secret",
        r"\w",
        r"(?=[\w-]{16})[A-Za-z]?[a-z_-]{0,32}+[0-9A-Z][\w-]*+|(?<=assword=)[^\s\"']{6,}+",
    ),
)

# Keywords that typically appear shortly before a span of each kind.
_CONTEXT_KEYWORDS = {
    ("email", "mailbox"): "e-?mail|mailto|write to|contact|courriel|correo",
    ("phone", "telephone"): "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ("ip", "host"): "ip|ipv6|client|logged in from",
    (
        "card",
        "account",
        "iban",
    ): "card|visa|mastercard|amex|account|iban|konto|compte|tarjeta",
    ("ssn",): "ssn|social security",
    ("birthdate",): "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ("address",): "address|lives at|resides at|adresse|dirección",
    ("secret",): "password|passwd|pwd|token|secret|key|bearer",
}


def find_candidate_spans(text: Column) -> Column:
    """Return the valid matches of all exact and heuristic formats. Different kinds may overlap."""

    def match_format(fmt: Format, search_text: Column) -> Column:
        valid_matches = F.filter(
            matches(search_text, fmt.pattern), lambda m: fmt.is_valid(m["value"])
        )
        return transform(
            valid_matches, lambda match: match.withField("kind", lit(fmt.kind))
        )

    def match_with_prefilter(prefilter: str, formats: Sequence[Format]) -> Column:
        search_text = when(text.rlike(prefilter), text).otherwise("")
        return let(
            search_text,
            lambda bound_text: concat(
                *[match_format(fmt, bound_text) for fmt in formats]
            ),
        )

    by_prefilter: dict[str, list[Format]] = {}
    for fmt in (*EXACT_FORMATS, *HEURISTIC_FORMATS):
        by_prefilter.setdefault(fmt.needs, []).append(fmt)
    return concat(
        *[
            match_with_prefilter(prefilter, formats)
            for prefilter, formats in by_prefilter.items()
        ]
    )


def _matches_by_kind(field: str, patterns: dict[str, str]) -> Test:
    """Build a predicate that matches a span's ``field`` against the pattern for its kind."""

    def predicate(span: Column) -> Column:
        cases = [
            when(span["kind"] == kind, span[field].rlike(p))
            for kind, p in patterns.items()
        ]
        return coalesce(*cases, lit(False))

    return predicate


def _has_valid_checksum(span: Column) -> Column:
    """Return whether the span's checksum is valid, or null if its kind has no checksum."""
    value = span["value"]
    return when(span["kind"].isin("card", "account"), _passes_luhn(value)).when(
        span["kind"] == "iban", _passes_mod_97(value)
    )


# Labeling functions also vote on the exact formats. Accuracy can only be estimated where several
# functions vote on the same spans, and exact-format spans are the most common in a corpus.
_STANDARD_LAYOUTS = {
    "email": r"^[A-Za-z]++(?:[._-][A-Za-z]++)?\d*+@",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$",
    "phone": r"^\+\d{1,3}(?:[ .-]\(?\d{1,8}\)?){2,5}$",
    "mailbox": r"[\[(]at[\])]| dot ",
    "host": "^[23f]",
    "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
    "telephone": r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
}
_GAZETTEER_PATTERNS = {
    "name": f"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
    "address": rf" {_regex_alternation(STREET_SUFFIXES)}\b",
    **dict.fromkeys(
        ["email", "mailbox"], rf"\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$"
    ),
    "card": f"^{_regex_alternation(CARD_PREFIXES)}",
    "phone": rf"^\+{_regex_alternation(CALLING_CODES)}",
    "secret": f"^{_regex_alternation(KEY_PREFIXES)}",
}
_CONTEXT_PATTERNS = {
    kind: rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}{{1,5}}\p{{L}}{{1,8}})?\P{{L}}{{1,5}}$"
    for kinds, keywords in _CONTEXT_KEYWORDS.items()
    for kind in kinds
} | {
    "name": rf"(?:(?<!\p{{L}}){_regex_alternation(_NAME_CUES)}\.?|[Nn]ame is|[Nn]ame:|signed by) $"
}
_NON_PII_CONTEXT_PATTERN = (
    r"(?i)\b(?:version|isbn|invoice|order|serial|commit|checksum|sha\d*|md5)\P{L}{1,5}$"
)

LABELING_FUNCTIONS = (
    LabelingFunction(
        "exact_format",
        1,
        lambda span: span["kind"].isin([fmt.kind for fmt in EXACT_FORMATS]),
    ),
    LabelingFunction(
        "standard_layout", 1, _matches_by_kind("value", _STANDARD_LAYOUTS)
    ),
    LabelingFunction(
        "checksum_holds",
        1,
        # One in ten digit strings passes Luhn by chance, so account spans also need a card prefix.
        lambda s: _has_valid_checksum(s)
        & ((s["kind"] != "account") | s["value"].rlike("^3[47]")),
    ),
    LabelingFunction("checksum_fails", -1, lambda span: ~_has_valid_checksum(span)),
    LabelingFunction(
        "repetitive", -1, lambda span: span["value"].rlike(r"^(\S+) \1\b|(.)\2{7}")
    ),
    LabelingFunction("gazetteer", 1, _matches_by_kind("value", _GAZETTEER_PATTERNS)),
    LabelingFunction(
        "function_word",
        -1,
        lambda span: span["kind"].isin("name", "address")
        & exists(
            split(lower(span["value"]), " "), lambda w: w.isin(sorted(STOP_WORDS))
        ),
    ),
    LabelingFunction("announced", 1, _matches_by_kind("before", _CONTEXT_PATTERNS)),
    LabelingFunction(
        "impersonal_context",
        -1,
        lambda span: span["before"].rlike(_NON_PII_CONTEXT_PATTERN),
    ),
)

# Classifier features in addition to the span's kind and the labeling function votes.
SPAN_FEATURES: dict[str, Test] = {
    "long": lambda span: length(span["value"]) >= 20,
    "letters_and_digits": lambda span: span["value"].rlike(r"\p{L}\d|\d\p{L}"),
    "no_lower_case": lambda span: ~span["value"].rlike(r"\p{Ll}"),
    "starts_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?\n])\s*$"),
    "assigned": lambda span: span["before"].rlike(r"[:=]\s*[\"']?$"),
}
