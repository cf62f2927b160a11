"""Detects and redacts PII by weak supervision, using only SQL expressions.

Regex, gazetteer and context labeling functions vote on every candidate span in the corpus. A single
aggregation counts the combinations of votes and features. From those counts,
expectation-maximisation estimates the accuracy of each labeling function, and the resulting soft
labels train a logistic span classifier, which is also applied as an expression. Valid e-mail
addresses, IP addresses, card numbers and international phone numbers are always treated as PII; the
classifier only adds spans. Text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    bit_get,
    col,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from brimline.functions.numbers import total
from brimline.llm.expressions import let, prefix_scan
from brimline.llm.label_model import estimate_accuracies, train_classifier
from brimline.llm.pii_patterns import (
    EXACT_FORMATS,
    LABELING_FUNCTIONS,
    HEURISTIC_FORMATS,
    SPAN_FEATURES,
    find_candidate_spans,
)
from brimline.llm.runtime import checkpoint_to_storage, text_or_empty

EXACT_KINDS = [fmt.kind for fmt in EXACT_FORMATS]
KINDS = [fmt.kind for fmt in (*EXACT_FORMATS, *HEURISTIC_FORMATS)]
FEATURES = [*(lf.name for lf in LABELING_FUNCTIONS), *SPAN_FEATURES, *KINDS]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier over ``FEATURES``, with each labeling function's estimated accuracy."""

    accuracies: dict[str, float]
    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(cls, documents: DataFrame) -> SpanClassifier:
        """Fit on all candidate spans, falling back to the prior accuracy if there are none."""
        return cls.of_candidates(documents.select(_featurize_candidates()))

    @classmethod
    def of_candidates(cls, candidates_df: DataFrame) -> SpanClassifier:
        features_df = candidates_df.select(
            explode("candidates.features").alias("features")
        )
        pattern_counts = sorted(features_df.groupBy("features").count().collect())
        patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
        features = patterns[:, None] >> np.arange(len(FEATURES)) & 1

        polarity = np.array([lf.vote for lf in LABELING_FUNCTIONS])
        estimates = estimate_accuracies(
            features[:, : len(LABELING_FUNCTIONS)] * polarity, counts
        )
        weights, bias = train_classifier(features, counts, polarity, estimates)
        accuracies = {
            lf.name: float(accuracy)
            for lf, accuracy in zip(LABELING_FUNCTIONS, estimates)
        }
        return cls(accuracies, dict(zip(FEATURES, weights.tolist())), bias)

    def choose(self, candidates: Column) -> Column:
        """Return ``start``, ``end`` and ``kind`` of the exact and accepted spans, sorted by start.

        Overlaps are resolved after classification, so a rejected span never suppresses another.
        """

        def with_sort_key(span: Column) -> Column:
            is_heuristic = ~span["kind"].isin(EXACT_KINDS)
            longest_first = when(is_heuristic, -span["end"]).alias("longest_first")
            return struct(
                *[
                    span["start"].alias("start"),
                    is_heuristic.alias("added"),
                    longest_first,
                ],
                *[span["end"].alias("end"), span["kind"].alias("kind")],
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans, lambda s, i: ~s["added"] | (s["end"] > max_ends[i])
                )

            return let(_running_max_end(spans), filter_spans)

        accepted = F.filter(
            candidates, lambda s: s["kind"].isin(EXACT_KINDS) | self._accepts(s)
        )
        selected = let(
            sort_array(transform(accepted, with_sort_key)), drop_nested_spans
        )
        return transform(
            selected, lambda span: span.dropFields("added", "longest_first")
        )

    def _accepts(self, span: Column) -> Column:
        weights = lit([self.weights[name] for name in FEATURES])
        terms = transform(
            weights, lambda weight, bit: weight * bit_get(span["features"], bit)
        )
        return aggregate(terms, lit(self.bias), lambda margin, term: margin + term) >= 0


def find_spans(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each full text, in code points (end-exclusive).

    If ``classifier`` is omitted, one is fitted on these documents, still scanning each text only
    once. Null or empty text has no spans. Each input row produces one output row, and other columns
    are ignored. Spans may overlap, but a heuristic span is never fully contained in an earlier one.
    Among spans with the same start, exact spans come first, ordered by end.
    """
    spans_df = _with_spans(documents, col("doc_id"), classifier)
    return spans_df.select(col("kept").alias("doc_id"), "spans")


def redact(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text, text without spans and all other columns are
    left unchanged.
    """
    text = col("kept.text")

    def replace_spans(spans: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            preceding_text = substring(
                text, max_ends[i] + 1, span["start"] - max_ends[i]
            )
            segment = concat(preceding_text, lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= max_ends[i], segment)

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    redacted = let(
        col("spans"),
        lambda spans: let(
            _running_max_end(spans), lambda ends: replace_spans(spans, ends)
        ),
    )
    spans_df = _with_spans(documents, struct("*"), classifier)
    return spans_df.select(inline(array(col("kept").withField("text", redacted))))


def _with_spans(
    documents: DataFrame, passthrough: Column, classifier: SpanClassifier | None
) -> DataFrame:
    candidates_df = documents.select(passthrough.alias("kept"), _featurize_candidates())
    if classifier is None:
        candidates_df = checkpoint_to_storage(candidates_df, "candidates")
        classifier = SpanClassifier.of_candidates(candidates_df)
    return candidates_df.select(
        "kept", classifier.choose(col("candidates")).alias("spans")
    )


def _featurize_candidates() -> Column:
    """Return the offsets and kind of each candidate span, with its ``FEATURES`` as a bitmask."""

    def featurize(span: Column) -> Column:
        predicates = [*(lf.fires for lf in LABELING_FUNCTIONS), *SPAN_FEATURES.values()]
        flags = [
            *(predicate(span) for predicate in predicates),
            *(span["kind"] == kind for kind in KINDS),
        ]
        bitmask = total(
            when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)
        )
        span_fields = [span[field].alias(field) for field in ("start", "end", "kind")]
        return struct(*span_fields, bitmask.alias("features"))

    return transform(find_candidate_spans(text_or_empty()), featurize).alias(
        "candidates"
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each span, followed by the overall maximum."""
    ends = array_prepend(transform(spans, lambda span: span["end"]), 0)
    return prefix_scan(ends, greatest)
