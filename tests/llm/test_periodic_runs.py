import random
import re
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest

from brimline.llm import re_pair
from brimline.llm.grammar_runs import find_runs
from brimline.llm.periodic_runs import find_periodic_runs
from brimline.llm.re_pair import Grammar
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_executed_plan, generate_text


def reference_runs(words, min_words=12):
    """Return (start, length, smallest period) for every run by trying all periods."""
    ids = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(ids) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            runs.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*run, period) for run, period in runs.items()), key=lambda run: run[::2]
    )


def reference_result(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(np.array(words, object))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return tuple(runs), " ".join(
        word for i, word in enumerate(words) if i not in dropped
    )


def collect_detected_runs(spark, rows):
    result = find_periodic_runs(documents(spark, rows)).collect()
    return Counter(
        (n, tuple(map(tuple, runs)), collapsed) for n, runs, collapsed in result
    )


def make_morphic_sequence(substitutions, steps):
    symbols = [0]
    for _ in range(steps):
        symbols = [
            replacement for symbol in symbols for replacement in substitutions[symbol]
        ]
    return symbols


def make_nested_repeats(seed):
    """Generate a short random sequence with nested repeats."""
    rng = random.Random(seed)
    symbols = []
    for _ in range(rng.randint(0, 8)):
        symbols += rng.choices(range(2 + seed % 5), k=rng.randint(1, 9))
        symbols += (symbols[-rng.randint(1, 40) :] * 4)[: rng.randint(0, 60)]
    return symbols


SEQUENCES = {
    "fibonacci": [make_morphic_sequence([[0, 1], [0]], 14)],
    "thue_morse": [make_morphic_sequence([[0, 1], [1, 0]], 11)],
    "one_symbol": [[0] * size for size in range(40)],
    "growing_prefixes": [[symbol for size in range(40) for symbol in range(size)]],
    "random": [make_nested_repeats(seed) for seed in range(400)],
}


@pytest.mark.parametrize("min_length", [2, 12])
@pytest.mark.parametrize("kind", SEQUENCES)
def test_runs_match_brute_force(kind, min_length):
    for symbols in SEQUENCES[kind]:
        start, end, period = find_runs(np.array(symbols, int), min_length)
        assert list(zip(start, end - start, period)) == reference_runs(
            symbols, min_length
        )


def test_grammar_compresses_repeats_and_rules_expand_consistently():
    symbols = np.array(
        [*make_nested_repeats(3), *list(range(50)) * 200, *make_nested_repeats(4)]
    )
    grammar = Grammar.of(symbols)
    assert len(grammar.node_rule) == len(symbols) - 1
    assert len(grammar.length) < 200
    for rule, nodes in groupby(
        zip(grammar.node_rule, grammar.node_start), lambda node: node[0]
    ):
        assert (
            len({symbols[i : i + grammar.length[rule]].tobytes() for _, i in nodes})
            == 1
        )


def test_most_frequent_pair_takes_precedence_on_overlap():
    grammar = Grammar.of(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]))
    assert grammar.node_start[grammar.node_rule == 0].tolist() == [1, 5, 8]


def test_growing_prefixes_need_far_fewer_passes_than_distinct_symbols():
    symbols = np.array([symbol for size in range(300) for symbol in range(size)])
    with patch.object(
        re_pair, "_leading_pairs", wraps=re_pair._leading_pairs
    ) as leading_pairs_spy:
        start, end, period = find_runs(symbols, 12)
    assert leading_pairs_spy.call_count < 75
    assert list(zip(start, end - start, period)) == reference_runs(symbols)


def test_runs_match_brute_force_and_respect_document_boundaries(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *[
            (100 + seed, " ".join(map(str, make_nested_repeats(seed))))
            for seed in range(200)
        ],
        *[(30, "la " * 11)] * 20,
        *[(31, "a b c d e f " * 2)] * 20,
        (32, "\x0bGo\tgo\r\n" * 9 + "go\xa0go"),
    ]
    assert collect_detected_runs(spark, rows) == Counter(
        (n, *reference_result(text)) for n, text in rows
    )


def test_very_long_texts(spark):
    passage = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (1, f"start {f'{passage} ' * 4}w0 end"),
        (2, "ha " * 300_000),
        (3, generate_text(11, 60_000)),
    ]
    assert collect_detected_runs(spark, rows) == {
        (1, ((1, 200_001, 50_000),), f"start {passage} end"): 1,
        (2, ((0, 300_000, 1),), "ha"): 1,
        (3, (), rows[2][1]): 1,
    }


def test_empty_table_and_no_shuffle(spark):
    assert collect_detected_runs(spark, []) == {}
    df = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    assert "Exchange" not in get_executed_plan(find_periodic_runs(df))
