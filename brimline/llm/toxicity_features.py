"""Dense text features for the toxicity model, computed one batch of texts at a time.

Token-level properties are computed once per distinct token in the batch.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brimline.llm.arrays import flatten, offsets_to_parent_indices

# Common insults and profanity, and second-person pronouns, in English, German, French and Spanish.
INSULTS = """asshole bastard bitch cretin dumb dumbass fuck fucker fucking idiot idiots imbecile
    jerk loser moron scum shit slut stupid whore arschloch dummkopf scheiße trottel abruti connard
    crétin imbécile merde salope cabrón estúpido gilipollas idiota imbécil mierda""".split()
SECOND_PERSON = (
    """you your yours yourself you're u ur dein deine dich dir euch toi ton tu vous
    votre tú usted ustedes vosotros eres""".split()
)

# Prefix lengths used as lexicon stems; 0 means the whole word.
STEM_LENGTHS = (0, 3, 4, 5, 6, 7)
# Lexicon entries are tiered by the lower confidence bound on their share of toxic occurrences.
TIER_THRESHOLDS = {"weak": 0.3, "medium": 0.5, "strong": 0.75}
_PROXIMITY_WINDOW = 5

_PUNCTUATION = string.punctuation + "«»„“”‘’¡¿…–—"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATED_PATTERN = (
    r"^[0-9]?\pL+(?:[013457@$!*]{1,3}\pL*)+$|^[013457]\pL{3,}$|^(?:\pL[.*_-]){2,}\pL$"
)
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Terms with a column of weights for each view of the training data. Stems end in a space."""

    terms: list[str]
    weights: np.ndarray


class Tokens:
    """The whitespace-separated tokens of a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, offsets = flatten(pc.utf8_split_whitespace(texts))
        encoded = tokens.dictionary_encode()
        self.counts = np.diff(offsets)
        self.text_of = offsets_to_parent_indices(offsets)
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary
        self.bare = pc.utf8_trim(self.distinct, _PUNCTUATION)

        lowercased = pc.utf8_lower(self.bare)
        self.masked = pc.match_substring_regex(lowercased, _OBFUSCATED_PATTERN)
        self.stretched = pc.match_substring_regex(lowercased, _ELONGATED_PATTERN)
        is_obfuscated = pc.or_(self.masked, self.stretched)
        deobfuscated = [
            _deobfuscate(word) for word in lowercased.filter(is_obfuscated).to_pylist()
        ]
        self.words = pc.replace_with_mask(
            lowercased, is_obfuscated, pa.array(deobfuscated, pa.string())
        )

    def terms(self, stem_length: int) -> pa.Array:
        """Return each distinct token's word or stem. The stem is null if the word is too short."""
        if not stem_length:
            return self.words
        stems = pc.utf8_replace_slice(
            self.words, stem_length, np.iinfo(np.int32).max, " "
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(self.words), stem_length), stems, None
        )

    def places(self, flags: pa.Array | np.ndarray) -> np.ndarray:
        """Return every position of the distinct tokens whose flag is true or non-zero."""
        return np.flatnonzero(np.asarray(flags).astype(bool)[self.codes])

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct token, over the tokens of each text."""
        positions = self.places(values)
        token_values = np.asarray(values)[self.codes[positions]]
        return np.bincount(self.text_of[positions], token_values, len(self.counts))


def dense_features(
    texts: pa.Array, views: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute named features for non-null texts. ``views`` selects each text's lexicon weights."""
    tokens = Tokens(texts)
    num_tokens = np.maximum(tokens.counts, 1)
    features: dict[str, np.ndarray] = {}

    is_insult = pc.is_in(tokens.words, pa.array(INSULTS))
    offensive_positions = [tokens.places(is_insult)]
    counts = {"insult": tokens.total(is_insult)}
    for name, stem_lengths in (("word", STEM_LENGTHS[:1]), ("stem", STEM_LENGTHS)):
        positions, weights = _lexicon_hits(tokens, views, lexicon, stem_lengths)
        text_indices = tokens.text_of[positions]
        features[f"{name}_peak"] = np.zeros(len(texts))
        np.maximum.at(features[f"{name}_peak"], text_indices, weights)
        for tier, threshold in TIER_THRESHOLDS.items():
            counts[f"{tier}_{name}"] = np.bincount(
                text_indices[weights >= threshold], minlength=len(texts)
            )
        offensive_positions.append(positions[weights >= TIER_THRESHOLDS["medium"]])
    for name, count in counts.items():
        features |= {f"{name}_count": count, f"{name}_density": count / num_tokens}

    is_second_person = pc.is_in(tokens.words, pa.array(SECOND_PERSON))
    pronoun_positions = tokens.places(is_second_person)
    features |= _proximity_features(
        tokens, np.unique(np.concatenate(offensive_positions)), pronoun_positions
    )
    word_lengths = pc.utf8_length(tokens.bare)
    token_features = {
        "second_person": is_second_person,
        "capitals": pc.and_(pc.utf8_is_upper(tokens.bare), pc.greater(word_lengths, 1)),
        "punctuation": pc.subtract(pc.utf8_length(tokens.distinct), word_lengths),
        "exclamation": pc.count_substring(tokens.distinct, "!"),
        "question": pc.count_substring(tokens.distinct, "?"),
        "masked": tokens.masked,
        "stretched": tokens.stretched,
    }
    features |= {
        f"{name}_rate": tokens.total(value) / num_tokens
        for name, value in token_features.items()
    }
    # Trees break ties between splits by feature order, so text length goes last.
    return features | {"log_tokens": np.log1p(tokens.counts)}


def _deobfuscate(word: str) -> str:
    return _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))


def _lexicon_hits(
    tokens: Tokens, views: np.ndarray, lexicon: Lexicon, stem_lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens that match the lexicon, and the maximum weight of each."""
    vocabulary = pa.array(lexicon.terms, pa.string())
    max_weights = np.zeros((len(tokens.distinct), lexicon.weights.shape[1]), np.float32)
    for stem_length in stem_lengths:
        term_ids = (
            pc.index_in(tokens.terms(stem_length), vocabulary).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_ids >= 0)
        max_weights[matched] = np.maximum(
            max_weights[matched], lexicon.weights[term_ids[matched]]
        )
    positions = tokens.places(max_weights.any(axis=1))
    return (
        positions,
        max_weights[tokens.codes[positions], views[tokens.text_of[positions]]],
    )


def _proximity_features(
    tokens: Tokens, offensive_positions: np.ndarray, pronoun_positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute how close offensive words get to a second-person pronoun, and how many are near one."""
    closeness = np.zeros(len(offensive_positions))
    text_indices = tokens.text_of[offensive_positions]
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, offensive_positions)
        for adjacent_indices in (next_indices - 1, next_indices):
            adjacent_positions = pronoun_positions[
                np.clip(adjacent_indices, 0, len(pronoun_positions) - 1)
            ]
            distance = np.maximum(np.abs(adjacent_positions - offensive_positions), 1)
            closeness = np.maximum(
                closeness,
                (tokens.text_of[adjacent_positions] == text_indices) / distance,
            )
    max_closeness = np.zeros(len(tokens.counts))
    np.maximum.at(max_closeness, text_indices, closeness)
    targeted_counts = np.bincount(
        text_indices[closeness >= 1 / _PROXIMITY_WINDOW], minlength=len(max_closeness)
    )
    return {"second_person_closeness": max_closeness, "aimed_count": targeted_counts}
