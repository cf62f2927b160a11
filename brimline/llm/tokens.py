"""Token ids of whole texts from a ``tokenizers`` JSON file, at the cost of their new words."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from brimline.llm.arrays import to_list_array, flatten
from brimline.llm.word_memory import Encoder, WordEncodingCache

# The id that closes each document in packed sequences and token files.
END_OF_DOCUMENT = 1
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The steps of a tokenizer that drops white space and looks at one word at a time.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file. It travels with the tasks, which need not see the file."""

    content: str

    @classmethod
    def read(
        cls, name: str = "word_bpe_49k.json", folder: str | None = None
    ) -> TokenizerFile:
        """Read a file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("Give the tokenizer's folder, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_text(encoding="utf-8"))

    def settings(self) -> dict[str, Any]:
        return json.loads(self.content)

    def load(self) -> Tokenizer:
        """The tokenizer, without truncation or padding, and on one thread like its task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def tokens(self) -> list[str]:
        """The token of each id. An unused id has an empty one."""
        settings = self.settings()
        known = {number: token for token, number in settings["model"]["vocab"].items()}
        known |= {added["id"]: added["content"] for added in settings["added_tokens"]}
        return [known.get(number, "") for number in range(max(known) + 1)]

    def word_ends(self) -> np.ndarray:
        """Whether each id ends a word. If the tokenizer does not mark that, every id does."""
        suffix = self.settings()["model"].get("end_of_word_suffix") or ""
        return np.array([token.endswith(suffix) for token in self.tokens()])

    def word_memory(self, encode: Encoder) -> WordEncodingCache | None:
        """A memory for ``encode``, if a text's ids must be those of its words in a row."""
        settings = self.settings()
        added = "".join(token["content"] for token in settings["added_tokens"])
        is_wordwise = (
            all(
                s in _WORDWISE_NORMALIZERS
                for s in _component_steps(settings["normalizer"], "normalizers")
            )
            and _component_steps(settings["pre_tokenizer"], "pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and not any(token["single_word"] for token in settings["added_tokens"])
            and not any(map(str.isspace, added))
        )
        marks = "".join(mark for mark in string.punctuation if mark not in added)
        return WordEncodingCache(encode, marks) if is_wordwise else None


class _ArrowTokenizer:
    """The tokenizers library over Arrow arrays, without special tokens."""

    def __init__(self, file: TokenizerFile) -> None:
        self._encode = partial(file.load().encode_batch_fast, add_special_tokens=False)
        self._word_ends = file.word_ends()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._encode([text])[0].ids for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """A call costs more than a word, so words of letters alone go in many at a time."""
        is_plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        plain = words.filter(is_plain)
        parts = [self.encode_texts(words.filter(~is_plain))]
        for start in range(0, len(plain), _WORDS_PER_CALL):
            parts.append(self._encode_together(plain[start : start + _WORDS_PER_CALL]))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(self._encode([text])[0].ids, np.int32)
        ends = np.flatnonzero(self._word_ends[ids]) + 1
        if len(ends) != len(words):
            return self.encode_texts(words)
        return to_list_array(ids, np.append(0, ends))


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> Encoder:
    """Encodes whole texts as the library does. A worker keeps it between tasks."""
    library = _ArrowTokenizer(file)
    return file.word_memory(library.encode_words) or library.encode_texts


def encode_with_end_token(
    texts: pa.Array, file: TokenizerFile, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and the offsets of the documents."""
    ids, offsets = flatten(library_encoder(file)(texts))
    return np.insert(ids.to_numpy(), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def _component_steps(
    component: dict[str, Any] | None, key: str
) -> list[dict[str, Any]]:
    return component.get(key, [component]) if component else []
