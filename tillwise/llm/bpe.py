"""Byte-level BPE without a merge loop.

Every prefix of a BPE encoding is itself a valid encoding, and a token sequence is valid if and only
if every adjacent pair is. So of the tokens that end at a position, exactly one is compatible with
the last token of the preceding prefix. An Aho-Corasick automaton over the vocabulary finds the
candidates, a table stores the compatible token for each prefix, and backtracking yields the ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tillwise.llm import ragged
from tillwise.llm.tasks import BoundedCache, compute_text_columns

# The pre-tokenization pattern of byte-level tokenizers. Tokens never cross pre-token boundaries.
PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space followed by non-whitespace always starts a pre-token, regardless of context.
_WORD_START = re.compile(r" (?=\S)")
# Bytes that map to themselves in a vocabulary file. The rest map to code points from 256 upwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SINGLE_BYTE = -1


class BytePairCodec:
    """Encodes text to token ids and decodes ids back to text.

    `merges` are token pairs in rank order. `added` tokens, such as an end-of-text marker, are
    matched before pre-tokenization and are never merged.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added: Mapping[str, int] | None = None,
    ) -> None:
        self._added = dict(added or {})
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")
        bytes_by_id = {token: data for data, token in ids.items()}
        bytes_by_id |= {token: text.encode() for text, token in self._added.items()}
        self._size = max(bytes_by_id) + 1
        token_bytes = [bytes_by_id.get(token, b"") for token in range(self._size)]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = list(map(len, token_bytes))

        self._merge_count = len(merges)
        self._ranks = {
            ids[a] * self._size + ids[b]: rank for rank, (a, b) in enumerate(merges)
        }
        # Map each token the encoder can produce to its (merge rank, left token, right token).
        self._origins = {
            ids[bytes([byte])]: (_SINGLE_BYTE, 0, 0) for byte in range(256)
        }
        for rank, (a, b) in enumerate(merges):
            left, right = ids[a], ids[b]
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins.setdefault(ids[a + b], (rank, left, right))
        self._endings = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._origins:
            self._endings.add_word(token_bytes[token].decode("latin-1"), token)
        self._endings.make_automaton()

        self._fitting = BoundedCache(self._fits)
        self._pieces = BoundedCache(self._encode_piece)
        self._words = BoundedCache(self._encode_word)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a local byte-level BPE file in the JSON format of the `tokenizers` library."""
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        model = spec["model"]
        token_bytes = {
            text: text.translate(byte_decoder).encode("latin-1")
            for text in model["vocab"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {token_bytes[text]: token for text, token in model["vocab"].items()},
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = ragged.lengths_to_offsets(list(map(len, packed))) // ids.itemsize
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < self._size)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = ragged.lengths_to_offsets(is_known)[ragged.lengths_to_offsets(counts)]
        parts = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(ids[is_known])
        )
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_text(self, text: str) -> bytes:
        parts = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                parts.append(array("i", [self._added[segment]]))
            else:
                head, *words = _WORD_START.split(segment)
                parts += map(self._pieces.__getitem__, _pretokenise(head))
                parts += map(self._words.__getitem__, words)
        return b"".join(parts)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _pretokenise(" " + word)))

    def _encode_piece(self, pretoken: str) -> bytes:
        data = pretoken.encode().decode("latin-1")
        lengths = self._lengths
        is_compatible = self._fitting
        vocab_size = self._size
        last_token = [None] * len(data)
        for end, token in self._endings.iter(data):
            if last_token[end] is None:
                prev_end = end - lengths[token]
                if (
                    prev_end < 0
                    or is_compatible[last_token[prev_end] * vocab_size + token]
                ):
                    last_token[end] = token
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= lengths[ids[-1]]
        return ids[::-1].tobytes()

    def _fits(self, pair_key: int) -> bool:
        return self._stay_apart(*divmod(pair_key, self._size), self._merge_count)

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the boundary of two tokens.

        Undoes their merges in reverse order. No pair exposed at the boundary may take priority
        over the merge that consumed one of its tokens. Rank ties go to the leftmost merge.
        """
        while self._ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank == _SINGLE_BYTE:
                return True
            else:
                right, rank_limit = right_head, right_rank + 1
        return False


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, *, decoded: bool = False
) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids` and `n_tokens` columns.

    If `decoded` is set, the same task also decodes the ids into a `decoded` column. Null or empty
    text yields no tokens, and duplicate rows get identical results. Other columns pass through
    unless they share an output column's name. Empty input gives empty output. No shuffle occurs.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            *([codec.decode(ids)] if decoded else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decoded else ""
    )
    return documents.withColumns(compute_text_columns(encode, schema))


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null list decodes to an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn("decoded", decode("token_ids"))


def _pretokenise(text: str) -> list[str]:
    if text.isprintable() or "Cn" not in map(unicodedata.category, text):
        return PRETOKEN_PATTERN.findall(text)
    # Defer to `tokenizers`: its Unicode tables decide whether a recent code point is a letter.
    spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
