"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoder.

Merges are applied in bulk rather than word by word. The distinct words in a partition slice are
stored in one linked list of symbols, and an index maps each mergeable pair to its positions in
that list. Applicable merges run in ascending rank order, each at all its positions at once, and
index only the two new pairs they create. Words are produced by the normalizer and pre-tokenizer
defined in the tokenizer file.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brimline.llm.arrays import to_list_array, flatten, lengths_to_offsets
from brimline.llm.runtime import Columns, select_id_and_text, map_slices
from brimline.llm.tokens import TokenizerFile
from brimline.llm.word_memory import Encoder

Pair = tuple[int, int]
# Maps a pair of token IDs to (merge rank, merged token ID).
Merges = dict[Pair, tuple[int, int]]

_BORDER, _MERGED_AWAY = -1, -2
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize each text in full, returning ``doc_id`` and ``ids`` without adding special tokens.

    Null or empty text produces an empty list. Special tokens that appear literally in the text map
    to their IDs. Each input row produces one output row, so duplicates are preserved. Other
    columns are ignored.
    """
    _require_plain_bpe(tokenizer)
    encode_fn = partial(_encode_slice, tokenizer=tokenizer)
    return map_slices(
        select_id_and_text(documents), encode_fn, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode token IDs, including special tokens, returning ``doc_id``, ``ids`` and ``text``.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are
    skipped, and a null list decodes to an empty string.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    decode_fn = partial(_decode_slice, tokenizer=tokenizer)
    return map_slices(ids_df, decode_fn, "doc_id long, ids array<int>, text string")


class PairIndex:
    """Stores words in one linked list of symbols and indexes the positions of mergeable pairs."""

    def __init__(self, words: Iterable[list[int]], merges: Merges) -> None:
        self._merges = merges
        self._symbols = [_BORDER]
        for word in words:
            self._symbols += word
            self._symbols.append(_BORDER)
        indices = list(range(len(self._symbols)))
        self._before = [0, *indices]
        self._after = indices[1:]
        self._positions: dict[Pair, list[int]] = {}
        self._active: list[tuple[int, int, Pair]] = []
        positions_by_pair = defaultdict(list)
        for position, pair in zip(indices, pairwise(self._symbols)):
            positions_by_pair[pair].append(position)
        for pair, positions in positions_by_pair.items():
            self._file(pair, positions)

    def merged_words(self) -> pa.ListArray:
        """Apply all pending merges, lowest rank first, and return the words in input order."""
        while self._active:
            _, merged_id, pair = heapq.heappop(self._active)
            self._merge_everywhere(pair, merged_id)
        symbols = np.array(self._symbols, np.int32)
        return to_list_array(
            symbols[symbols >= 0], np.cumsum(symbols >= 0)[symbols == _BORDER]
        )

    def _file(self, pair: Pair, positions: list[int]) -> None:
        if pair in self._positions:
            self._positions[pair] += positions
        elif pair in self._merges:
            self._positions[pair] = positions
            heapq.heappush(self._active, (*self._merges[pair], pair))

    def _merge_everywhere(self, pair: Pair, merged_id: int) -> None:
        symbols = self._symbols
        prev_links = self._before
        next_links = self._after
        left_id, right_id = pair
        positions_by_prev = defaultdict(list)
        positions_by_next = defaultdict(list)
        # Merge left to right to resolve overlapping pairs, as in "aaa". Skip stale positions.
        for left in sorted(self._positions.pop(pair)):
            if (
                symbols[left] == left_id
                and symbols[right := next_links[left]] == right_id
            ):
                prev_pos = prev_links[left]
                next_pos = next_links[right]
                symbols[left], symbols[right] = merged_id, _MERGED_AWAY
                next_links[left], prev_links[next_pos] = next_pos, left
                positions_by_prev[symbols[prev_pos]].append(prev_pos)
                positions_by_next[symbols[next_pos]].append(left)
        for symbol, positions in positions_by_prev.items():
            self._file((symbol, merged_id), positions)
        for symbol, positions in positions_by_next.items():
            self._file((merged_id, symbol), positions)


class _IndexEncoder:
    """Pre-tokenizes strings and applies BPE merges to their distinct words in one ``PairIndex``."""

    def __init__(self, file: TokenizerFile) -> None:
        settings, tokenizer = file.settings(), file.load()
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = settings["model"]["vocab"]
        self._suffix = settings["model"].get("end_of_word_suffix") or ""
        self._merges = _build_merge_table(settings["model"]["merges"], self._vocabulary)
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        piece_to_index: dict[str | int, int] = {}
        piece_indices, text_offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for piece in self._pieces(text):
                piece_indices.append(
                    piece_to_index.setdefault(piece, len(piece_to_index))
                )
            text_offsets.append(len(piece_indices))
        encoded_pieces = PairIndex(
            map(self._symbols, piece_to_index), self._merges
        ).merged_words()
        ids, piece_offsets = flatten(encoded_pieces.take(np.array(piece_indices, int)))
        return to_list_array(ids, piece_offsets[text_offsets])

    def _pieces(self, text: str) -> Iterator[str | int]:
        """Yield pre-tokenized words and added-token IDs in the order they appear in ``text``."""
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield word

    def _symbols(self, piece: str | int) -> list[int]:
        if isinstance(piece, int):
            return [piece]
        symbols = map(self._vocabulary.get, [*piece[:-1], piece[-1] + self._suffix])
        return [symbol for symbol in symbols if symbol is not None]


class _Decoder:
    def __init__(self, file: TokenizerFile) -> None:
        self._tokens = pa.array(file.tokens())
        self._finish = file.load().decoder if file.settings()["decoder"] else None

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        values, offsets = flatten(id_lists)
        ids = values.fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        tokens = to_list_array(
            self._tokens.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        if self._finish is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._finish.decode(row) for row in tokens.to_pylist()], pa.string()
        )


def _require_plain_bpe(file: TokenizerFile) -> None:
    settings = file.settings()
    model = settings["model"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        n
        for n in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[n] for t in settings["added_tokens"])
    ]
    if model.get("type") != "BPE" or not settings["pre_tokenizer"] or unsupported:
        raise ValueError(
            f"Only plain BPE after a pre-tokenizer is supported; options used: {unsupported}"
        )


def _build_merge_table(
    merge_rules: list[str | list[str]], vocabulary: dict[str, int]
) -> Merges:
    merges: Merges = {}
    consumed_ids: set[int] = set()
    for rank, rule in enumerate(merge_rules):
        left, right = rule.split(" ") if isinstance(rule, str) else rule
        pair = (vocabulary[left], vocabulary[right])
        merged_id = vocabulary[left + right]
        if merged_id in consumed_ids:
            raise ValueError(
                f"Merge {rank} makes a token that an earlier merge already uses"
            )
        consumed_ids.update(pair)
        merges[pair] = rank, merged_id
    return merges


@lru_cache(maxsize=1)
def _get_encoder(file: TokenizerFile) -> Encoder:
    encoder = _IndexEncoder(file)
    return file.word_memory(encoder) or encoder


@lru_cache(maxsize=1)
def _get_decoder(file: TokenizerFile) -> _Decoder:
    return _Decoder(file)


def _encode_slice(batch: pa.RecordBatch, tokenizer: TokenizerFile) -> Columns:
    return {"doc_id": batch["doc_id"], "ids": _get_encoder(tokenizer)(batch["text"])}


def _decode_slice(batch: pa.RecordBatch, tokenizer: TokenizerFile) -> Columns:
    text = _get_decoder(tokenizer)(batch["ids"])
    return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": text}
