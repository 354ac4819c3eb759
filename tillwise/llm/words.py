"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm import ragged


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens, where text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> TokenizedTexts:
        """Deduplicate the tokens within each text. Token order is not preserved."""
        base = max(len(self.vocabulary), 1)
        pairs = np.sort(ragged.offsets_to_segment_ids(self.offsets) * base + self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = np.searchsorted(pairs, np.arange(len(self.offsets)) * base)
        return TokenizedTexts(self.vocabulary, pairs % base, offsets)

    def expand(self, subtokens: TokenizedTexts) -> TokenizedTexts:
        """Replace each token with its subtokens. `subtokens` has one text per vocabulary entry."""
        counts = np.diff(subtokens.offsets)[self.codes]
        codes = subtokens.codes[
            ragged.concat_ranges(subtokens.offsets[self.codes], counts)
        ]
        return TokenizedTexts(
            subtokens.vocabulary, codes, ragged.lengths_to_offsets(counts)[self.offsets]
        )

    def as_lists(self) -> pa.Array:
        """Decode the tokens into one list of strings per text."""
        return pa.ListArray.from_arrays(self.offsets, self.vocabulary.take(self.codes))


def _encode_words(
    tokens: pa.Array, offsets: np.ndarray, mask: pa.Array
) -> TokenizedTexts:
    """Dictionary-encode the tokens selected by `mask` and adjust the offsets to match."""
    encoded = tokens.filter(mask).dictionary_encode()
    offset_map = ragged.lengths_to_offsets(mask.to_numpy(zero_copy_only=False))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offset_map[offsets]
    )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalising the tokens."""
    split = pc.ascii_split_whitespace(texts)
    return _encode_words(
        split.values, split.offsets.to_numpy(), pc.not_equal(split.values, "")
    )


def tokenize_on_non_letters(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split on anything other than letters and combining marks."""
    tokens = tokenize_on_whitespace(texts)
    split = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(split.values, r"\pL")
    return tokens.expand(
        _encode_words(split.values, split.offsets.to_numpy(), has_letter)
    )


def to_string_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, much faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all strings as one flat array."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
