import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from brimline.llm import queries
from brimline.llm.bm25 import TERMS, CorpusStatistics, ShardIndex
from brimline.llm.packing import PackingSettings, pack, assemble_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, documents, unpack_ids, generate_text
from tests.support import collect_by_key, data_dir


def validate_and_group_pieces(pieces, window_size):
    """Group pieces by sequence ID, asserting they are contiguous from 0 and fit the window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(other["length"] for other in preceding)
        assert 0 < piece["length"] <= window_size - piece["offset"]
        preceding.append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_packs_each_token_once_for_edge_cases_and_duplicates(
    spark, tokenizer, closed_ids
):
    rows = [*EDGE_CASE_ROWS, *[(100 + i, generate_text(1, 90)) for i in range(200)]]
    packed_df = pack(
        documents(spark, rows),
        tokenizer,
        PackingSettings(window=256, shard_tokens=10_000),
    )
    pieces = packed_df.collect()
    sequences = validate_and_group_pieces(pieces, 256)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(unpack_ids(piece["ids"]), piece["start"])
    )
    encoded = [(doc_id, closed_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (n, len(ids), *pair) for n, ids in encoded for pair in enumerate(ids)
    )
    assert actual.total() > 0.97 * 256 * len(sequences)

    for sequence_id, row in collect_by_key(
        assemble_sequences(packed_df, 256), "sequence_id"
    ).items():
        ids = [
            token
            for piece in sequences[sequence_id]
            for token in unpack_ids(piece["ids"])
        ]
        assert (row["n_tokens"], unpack_ids(row["ids"])) == (
            len(ids),
            ids + [0] * (256 - len(ids)),
        )


def test_packs_documents_by_topic(spark, tokenizer):
    topics = [
        [f"{word}{letter * 2}" for word in generate_text(0, 30).split()]
        for letter in "bcdfgh"
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 6], k=15))) for n in range(300)
    ]
    pieces = pack(
        documents(spark, rows), tokenizer, PackingSettings(window=256)
    ).collect()
    is_mixed = [
        len({p["doc_id"] % 6 for p in seq}) > 1
        for seq in validate_and_group_pieces(pieces, 256).values()
    ]
    assert sum(is_mixed) <= 6 < len(is_mixed) / 5


def test_distributes_many_empty_rows_across_shards(spark, tokenizer):
    df = spark.range(40_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    token_counts = collect_by_key(
        assemble_sequences(pack(df, tokenizer)), "sequence_id", "n_tokens"
    ).values()
    assert sum(token_counts) == 40_000
    assert sum(n_tokens < 2048 for n_tokens in token_counts) == 3


def test_breaks_ties_by_lowest_doc_id(spark, tokenizer):
    packed_df = pack(
        documents(spark, [(n, "same words") for n in (5, 3, 9, 1)]), tokenizer
    )
    assert [piece["doc_id"] for piece in packed_df.orderBy("offset").collect()] == [
        1,
        3,
        5,
        9,
    ]


def test_scores_match_bm25_formula():
    docs = [[1, 2, 2, 3], [2, 4], [1, 1, 5, 6, 7], [8]]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    stats = CorpusStatistics.of(
        np.bincount(list(doc_freq.elements()), minlength=TERMS), 4, 12
    )
    batches = [(docs[0] + docs[1], [0, 4, 6]), (docs[2] + docs[3], [0, 5, 6])]
    index = ShardIndex(
        [(np.array(terms), np.array(offsets)) for terms, offsets in batches], stats
    )

    def score_term(term, doc):
        idf = math.log(1 + (4 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.25 * len(doc)))
        )

    expected = [sum(score_term(term, doc) for term in (1, 2, 3)) for doc in docs[1:]]
    assert index.scores(0)[1:] == pytest.approx(expected, rel=1e-6)


def reference_packing(docs, sizes, window_size):
    """Return (document index, BM25 score) pairs in greedy packing order.

    Each step scores every remaining document against all terms of the seed document.
    """
    bags = [Counter(doc) for doc in docs]
    doc_freq = Counter(t for bag in bags for t in bag)
    avg_len = np.mean([len(d) for d in docs])

    def score(seed, candidate):
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[candidate]) / avg_len)
        return sum(
            math.log(1 + (len(bags) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (term_freq * 2.2 / (term_freq + length_norm))
            for term, term_freq in bags[candidate].items()
            if term in bags[seed]
        )

    remaining, seed, offset, order = (
        list(range(1, len(docs))),
        0,
        sizes[0] % window_size,
        [(0, 0.0)],
    )
    while remaining:
        best = max(
            remaining, key=lambda candidate: (score(seed, candidate), -candidate)
        )
        order.append((best, score(seed, best)))
        remaining.remove(best)
        seed = best if offset == 0 or offset + sizes[best] > window_size else seed
        offset = (offset + sizes[best]) % window_size
    return order


def test_order_and_scores_match_reference_greedy_packer(spark, tokenizer, closed_ids):
    # Every word is a single token here, so token IDs can be used directly as BM25 terms.
    words = [
        w.removesuffix("</w>") for w in sorted(tokenizer.load().get_vocab())[20_000::40]
    ]
    words = [word for word in words if word.isalpha() and len(closed_ids(word)) == 2][
        :300
    ]
    weights = [1 / (rank + 3) for rank in range(len(words))]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(words, weights, k=20 + n * 7 % 150)) for n in range(90)
    ]
    token_ids = [closed_ids(text) for text in texts]
    expected = reference_packing(token_ids, list(map(len, token_ids)), 512)

    packed_df = pack(
        documents(spark, enumerate(texts)), tokenizer, PackingSettings(window=512)
    )
    actual = packed_df.where("start = 0").orderBy("sequence_id", "offset").collect()
    assert [piece["doc_id"] for piece in actual] == [doc_id for doc_id, _ in expected]
    for piece, (_, score) in zip(actual, expected):
        assert piece["score"] == (
            pytest.approx(score, rel=1e-5) if piece["offset"] else None
        )


def test_empty_table(spark, tokenizer):
    assert pack(documents(spark, []), tokenizer).count() == 0


def test_query_covers_all_documents_with_minimal_padding(spark, closed_ids):
    input_dir = data_dir("sf0.001")
    texts = collect_by_key(
        queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(closed_ids(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, input_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len(validate_and_group_pieces(pieces, 2048)) == math.ceil(
        total_tokens / 2048
    )
    for piece in pieces:
        expected_ids = token_ids[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids)
