import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest

from brimline.llm import bpe, queries
from brimline.llm.tokens import TOKEN_IDS_TYPE, TokenizerFile
from brimline.llm.word_memory import WordEncodingCache
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_by_key, data_dir

# Fuzz inputs built from fragments that stress normalization, splitting and overlapping merges.
TEXT_FRAGMENTS = [
    *"aab  \t\n\x0b\x85.!'1ßİΣé́　漢😀",
    "'ll",
    "ing",
    "the",
    "<|endoftext|>",
]
FUZZ_ROWS = [
    (100 + n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=40)))
    for n in range(300)
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer_file = TokenizerFile.read(name)
    rows = [*EDGE_CASE_ROWS, *FUZZ_ROWS]
    reference = tokenizer_file.load()
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer_file), tokenizer_file
    ).collect()
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result
    ) == Counter(expected)


def test_pair_index_merges_by_rank_and_resolves_overlaps_left_to_right():
    merges = {(2, 3): (0, 10), (1, 2): (1, 11), (1, 1): (2, 12), (12, 10): (3, 13)}
    words = [[1, 2, 3], [1, 1, 1], [], [1, 1, 2, 3], [1], [1, 2]]
    merged = bpe.PairIndex(words, merges).merged_words()
    assert merged.to_pylist() == [[1, 10], [12, 1], [], [13], [1], [11]]


def test_cache_eviction_does_not_change_results():
    def encode_as_lengths(words):
        return pa.array([[len(word)] for word in words.to_pylist()], TOKEN_IDS_TYPE)

    cache = WordEncodingCache(encode_as_lengths, capacity=4)
    similar_words = " ".join(["a\0", "a", *["x" * size for size in range(21, 27)]])
    for text in [
        "a bb ccc dddd eeeee ffffff",
        "ffffff a",
        "ggggggg bb dddd",
        "",
        similar_words,
        similar_words,
    ] * 2:
        assert cache(pa.array([text])).to_pylist() == [
            [len(word) for word in text.split()]
        ]


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, [0, None, 99_999, -1, 2]), (2, None)]
    df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert collect_by_key(bpe.decode(df, tokenizer), "doc_id", "text") == {
        1: "! #",
        2: "",
    }


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).count() == 0
    )
    settings = tokenizer.settings()
    settings["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), TokenizerFile(json.dumps(settings)))


def test_round_trip_query_digests_match_reference_tokenizer(spark, tokenizer):
    sf_dir = data_dir("sf0.001")
    reference = tokenizer.load()
    result = collect_by_key(queries.bpe_round_trip(spark, sf_dir), "doc_id")
    for row in queries.read_table(spark, sf_dir, "documents").collect():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(result[row["doc_id"]]) == [row["doc_id"], len(ids), *digests]
