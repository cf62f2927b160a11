"""Re-Pair grammar compression (Larsson and Moffat, 1999): replace the most frequent adjacent pair.

If no more frequent pair overlaps a pair, its count cannot change before it is replaced. All such
pairs are therefore replaced in one pass, which gives the same grammar as sequential replacement.

When counts decrease monotonically along a passage, as in captions that repeat a growing line, each
pass replaces only one pair. Once the scan budget is exhausted, counts within a factor of two are
therefore treated as ties. The grammar may be slightly larger, but derives the same sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from brimline.llm.arrays import get_positions_in_runs, splitmix64

# Scan budget for ranking by exact counts, as a multiple of the input length.
_MAX_EXACT_PASSES = 32


@dataclass(frozen=True)
class Grammar:
    """Binary rules that derive one sequence, with the nodes of its derivation tree.

    A rule expands to ``length`` symbols, the first ``left_length`` of them from its left child.
    The nodes are ordered by ``node_rule``, and each begins at ``node_start`` in the sequence.
    """

    length: np.ndarray
    left_length: np.ndarray
    node_rule: np.ndarray
    node_start: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> Grammar:
        """Compress non-negative integers, finishing with a balanced tree once no pair repeats."""
        symbols = symbols.astype(np.int64)
        offsets = np.arange(len(symbols) + 1)
        num_terminals = int(symbols.max(initial=0)) + 1
        num_rules = 0
        has_repeats = True
        parts = [np.zeros((4, 0), np.int64)]
        scan_budget = _MAX_EXACT_PASSES * len(symbols)
        while len(symbols) > 1:
            if has_repeats:
                scan_budget -= len(symbols)
                pairs = symbols[:-1] * (num_terminals + num_rules) + symbols[1:]
                positions, pair_ids = _leading_pairs(pairs, exact=scan_budget > 0)
                has_repeats = len(positions) > 0
            if not has_repeats:
                positions = pair_ids = np.arange(0, len(symbols) - 1, 2)
            _, first_indices, rule_ids = np.unique(
                pair_ids, return_index=True, return_inverse=True
            )
            start, mid, end = (
                offsets[positions[first_indices] + step] for step in range(3)
            )
            order = np.argsort(rule_ids, kind="stable")
            parts.append(
                (
                    end - start,
                    mid - start,
                    num_rules + rule_ids[order],
                    offsets[positions[order]],
                )
            )

            symbols[positions] = num_terminals + num_rules + rule_ids
            symbols, offsets = np.delete(symbols, positions + 1), np.delete(
                offsets, positions + 1
            )
            num_rules += len(first_indices)
        return cls(*map(np.concatenate, zip(*parts)))


def _leading_pairs(pairs: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ids of repeated pairs that outrank every overlapping pair."""
    unique_pairs, pair_ids = np.unique(pairs, return_inverse=True)
    # In a run of identical symbols, only every other pair can be replaced.
    is_replaceable = get_positions_in_runs(pair_ids) % 2 == 0
    counts = np.bincount(pair_ids[is_replaceable], minlength=len(unique_pairs))
    weights = counts if exact else np.frexp(counts)[1]
    rank_by_pair = np.empty(len(unique_pairs), np.int64)
    # Breaking ties by hash shrinks a repeated passage by a third per pass and keeps its tree shallow.
    rank_by_pair[np.lexsort((splitmix64(unique_pairs), weights))] = np.arange(
        len(unique_pairs)
    )

    is_leading = counts > 1
    ranks = rank_by_pair[pair_ids]
    is_leading[pair_ids[1:][ranks[1:] < ranks[:-1]]] = False
    is_leading[pair_ids[:-1][ranks[:-1] < ranks[1:]]] = False
    positions = np.flatnonzero(is_leading[pair_ids] & is_replaceable)
    return positions, pair_ids[positions]
