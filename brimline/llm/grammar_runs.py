"""Find all runs (maximal repetitions) in a sequence using its Re-Pair grammar.

A run crosses the boundary between the two children of the lowest node that contains it. The runs
crossing each rule's boundary are therefore computed once per rule (Main and Lorentz, 1984), shifted
to every occurrence of that rule, and merged where an ancestor node extends the same run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brimline.llm.arrays import lengths_to_offsets, concat_ranges, split_by_weight
from brimline.llm.re_pair import Grammar

_PERIODS_PER_BATCH = 1 << 18


class Runs(NamedTuple):
    """Half-open intervals and the smallest period of each."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_runs(symbols: np.ndarray, min_length: int) -> Runs:
    """Return runs spanning at least ``min_length`` and two periods, sorted by start and period."""
    grammar = Grammar.of(symbols)
    node_offsets = lengths_to_offsets(np.bincount(grammar.node_rule))
    rule, *local_runs = _find_boundary_runs(
        symbols, grammar, grammar.node_start[node_offsets[:-1]], min_length
    )

    node_counts = np.diff(node_offsets)[rule]
    shift = grammar.node_start[concat_ranges(node_offsets[rule], node_counts)]
    start, end, period = (np.repeat(values, node_counts) for values in local_runs)
    return _merge_overlapping_runs(
        Runs(start + shift, end + shift, period), len(symbols)
    )


class _SubstringIndex:
    """Ranks substrings of length 1, 2, 4, ... by prefix doubling. Only equal ones share a rank."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._names: list[np.ndarray] = []
        distinct, ranks = np.unique(symbols, return_inverse=True)
        while len(distinct) < len(ranks):
            width = 1 << len(self._names)
            self._names.append(ranks.astype(np.int32))
            pair_keys = ranks[:-width] * len(distinct) + ranks[width:]
            distinct, ranks = np.unique(pair_keys, return_inverse=True)

    def agreement(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray, ahead: bool
    ) -> np.ndarray:
        """Return the longest common extension of distinct positions ``a`` and ``b``.

        Extends forward if ``ahead`` is true and backward otherwise, up to ``limits`` symbols.
        """
        lengths = np.zeros(len(a), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            active = np.flatnonzero(lengths + (1 << level) <= limits)
            offset = lengths[active] if ahead else -lengths[active] - (1 << level)
            lengths[active[ranks[a[active] + offset] == ranks[b[active] + offset]]] += (
                1 << level
            )
        return lengths


def _find_boundary_runs(
    symbols: np.ndarray, grammar: Grammar, rule_start: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (rule, start, end, period) for the boundary-crossing runs in each rule's expansion.

    Such a run repeats the symbol after the boundary one period earlier or later, so only other
    occurrences of that symbol are checked. ``rule_start`` is the offset of one expansion per rule.
    """
    rules = np.flatnonzero(grammar.length >= min_length)
    size = len(symbols)
    boundary = rule_start + grammar.left_length
    rule_end = rule_start + grammar.length
    sorted_keys = np.sort(symbols.astype(np.int64) * size + np.arange(size))
    base_keys = symbols[boundary[rules]].astype(np.int64) * size
    first, last = (
        np.searchsorted(sorted_keys, base_keys + bound[rules])
        for bound in (rule_start, rule_end)
    )

    index = _SubstringIndex(symbols)
    results = [np.zeros((4, 0), np.int64)]
    for batch in split_by_weight(last - first, _PERIODS_PER_BATCH):
        counts = last[batch] - first[batch]
        rule = np.repeat(rules[batch], counts)
        position = sorted_keys[concat_ranges(first[batch], counts)] % size
        rule, position = (
            rule[position != boundary[rule]],
            position[position != boundary[rule]],
        )
        low = np.minimum(position, boundary[rule])
        high = np.maximum(position, boundary[rule])
        start = low - index.agreement(low, high, low - rule_start[rule], ahead=False)
        end = high + index.agreement(low, high, rule_end[rule] - high, ahead=True)
        runs = np.stack(
            [rule, start - rule_start[rule], end - rule_start[rule], high - low]
        )
        results.append(
            _deduplicate_runs(
                runs[:, end - start >= np.maximum(2 * (high - low), min_length)]
            )
        )
    return np.hstack(results)


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per rule and interval, as its multiples yield the same interval."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_overlapping_runs(partial_runs: Runs, sequence_length: int) -> Runs:
    """Merge intervals that share a period and overlap by at least that period."""
    period_order = np.lexsort((partial_runs.start, partial_runs.period))
    start, end, period = (values[period_order] for values in partial_runs)
    # Offset each period into a disjoint range so a single running maximum handles all periods.
    offset = period * (sequence_length + 1)
    max_end = np.maximum.accumulate(offset + end)
    group_starts = np.flatnonzero(
        offset + start + period > np.concatenate([[-1], max_end])[:-1]
    )
    runs = Runs(
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
        period[group_starts],
    )
    order = np.lexsort((runs.period, runs.start))
    return Runs(*(values[order] for values in runs))
