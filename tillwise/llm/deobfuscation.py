"""Deobfuscation of leetspeak, letter spacing and repetition using a noisy channel model.

Each character of a token has a few candidate replacements, each with a channel cost for that
obfuscation. Viterbi search finds the path through this lattice that minimises the channel cost
plus the cost under a character language model of the corpus. Costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import ragged
from tillwise.llm.tasks import (
    Batches,
    BoundedCache,
    map_text_batches,
    compute_text_columns,
)
from tillwise.llm.words import to_code_points, tokenize_on_whitespace, to_string_list

# The letters that a character commonly stands for in leetspeak.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between the letters of a word: spaces, punctuation and invisible characters.
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

HOMOGLYPH_COST = 2.0
SEPARATOR_COST = 1.5
# A symbol directly before a letter is rarely literal, unless it is opening punctuation.
EXTRA_SYMBOL_COST = 4.0
OPENING_PUNCTUATION = "(*"
# Ordinary words contain double letters, but almost never triple letters.
DOUBLING_COST = 6.0
ELONGATION_COST = 0.1
# A double letter is not suspicious if its surrounding n-gram exceeds this relative frequency.
COMMON_NGRAM_FREQUENCY = 1e-6

# The language model uses 4-grams. A symbol is a word boundary, digit, a-z or other-letter bucket.
NGRAM_ORDER = 4
ALPHABET_SIZE = 32
_BOUNDARY = 0
_DIGIT = 1
_LETTER_A = 2
_OTHER_LETTER = 28
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)

_LOOKALIKE, _SPACER = (
    f"[{re.escape(''.join(chars))}]" for chars in (HOMOGLYPHS, SEPARATORS)
)
_SUSPICIOUS_CHAR_PATTERN = rf"{_LOOKALIKE}|{_SPACER}\pL"
_SPACED_WORD_PATTERN = re.compile(r"""([ \n("'])(\S \S (?:\S )*\S)(?!\w)""")
_REPEATED_CHAR_PATTERN = re.compile(rf"(\w|{_LOOKALIKE})(?:{_SPACER}?\1)+")


class Deobfuscator:
    """Deobfuscates text using a character language model built from `ngram_counts`."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._costs = _compute_smoothed_costs(ngram_counts)
        self._is_usual = ngram_counts > max(
            COMMON_NGRAM_FREQUENCY * ngram_counts.sum(), 2
        )
        self._symbols = BoundedCache(_encode_character)
        self._tokens = BoundedCache(self._restore_token)

    @classmethod
    def fit(cls, documents: DataFrame) -> Deobfuscator:
        """Fit on the character 4-grams of `text`. Collects at most 32^4 counts to the driver."""
        partial_counts = map_text_batches(
            documents.select("text"), _count_ngrams, "gram long, count long"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated form of the text, in lower case."""
        return self.restore_all(pa.array([text]))[0].as_py()

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a batch of texts as in `restore`, decoding each distinct token once."""
        lowercased = to_string_list(pc.utf8_lower(texts))
        token_lists = pc.split_pattern(
            pa.array(map(self._close_gaps, lowercased), pa.string()), " "
        )
        tokens = token_lists.values.dictionary_encode()
        is_suspicious = pa.array(self._shows_disguise(tokens.dictionary))
        decoded = map(
            self._tokens.__getitem__,
            to_string_list(tokens.dictionary.filter(is_suspicious)),
        )
        restored = pc.replace_with_mask(
            tokens.dictionary, is_suspicious, pa.array(decoded, pa.string())
        )
        restored_lists = pa.ListArray.from_arrays(
            token_lists.offsets, restored.take(tokens.indices)
        )
        return pc.binary_join(restored_lists, " ")

    def _close_gaps(self, text: str) -> str:
        return _SPACED_WORD_PATTERN.sub(
            lambda match: match[1] + self._tokens[match[2]], f" {text}"
        )[1:]

    def _restore_token(self, token: str) -> str:
        if "\n" in token:
            return "\n".join(map(self._tokens.__getitem__, token.split("\n")))
        return self._viterbi(token) if any(map(str.isalpha, token)) else token

    def _shows_disguise(self, tokens: pa.Array) -> np.ndarray:
        """Flag tokens with a suspicious character, a triple letter or an uncommon double letter."""
        code_points, ngrams, offsets = _extract_ngrams(tokens)
        is_repeat = (code_points == np.roll(code_points, 1)) & (
            ngrams % ALPHABET_SIZE != _BOUNDARY
        )
        is_unusual = np.roll(is_repeat, 1) & (is_repeat | ~self._is_usual[ngrams])
        has_suspicious_char = pc.match_substring_regex(
            tokens, _SUSPICIOUS_CHAR_PATTERN
        ).to_numpy(zero_copy_only=False)
        return has_suspicious_char | ragged.sum_segments(is_unusual, offsets)

    def _viterbi(self, token: str) -> str:
        """Decode a token, keeping the lowest-cost path for each language model context."""
        ngram_cost = self._costs.item
        symbols = self._symbols
        paths = {0: (0.0, None)}
        for candidates in _build_lattice(token):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    total_cost = cost + channel_cost
                    next_context = context
                    if candidate:
                        symbol = symbols[candidate]
                        ngram = context * ALPHABET_SIZE + symbol
                        total_cost += ngram_cost(ngram)
                        next_context = (
                            ngram % _NUM_CONTEXTS if symbol != _BOUNDARY else 0
                        )
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (
                            total_cost,
                            (candidate, backpointer),
                        )
            paths = next_paths
        candidates, backpointer = [], paths[0][1][1]
        while backpointer:
            candidate, backpointer = backpointer
            candidates.append(candidate)
        return "".join(reversed(candidates))


def deobfuscate_texts(documents: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a `restored` column with the full deobfuscated `text`, or an empty string for null."""
    columns = compute_text_columns(
        lambda texts: [deobfuscator.restore_all(texts)], "restored string"
    )
    return documents.withColumns(columns)


def _build_lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each character, then a final word boundary."""
    skip_costs = _get_repeat_skip_costs(token)
    for index, character in enumerate(token):
        candidates = [(character, 0.0)]
        if not character.isalpha():
            is_opening = (
                character in OPENING_PUNCTUATION
                and not token[index - 1 : index].isalnum()
            )
            is_symbol = character in HOMOGLYPHS and not character.isdigit()
            next_is_alnum = token[index + 1 : index + 2].isalnum()
            if is_symbol and next_is_alnum and not is_opening:
                candidates = [(character, EXTRA_SYMBOL_COST)]
            if next_is_alnum or character != "*":
                candidates += [
                    (letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(character, "")
                ]
            if character in SEPARATORS and 0 < index < len(token) - 1:
                candidates.append(("", SEPARATOR_COST))
        if index in skip_costs:
            candidates.append(("", skip_costs[index]))
        yield candidates
    yield [(" ", 0.0)]


def _get_repeat_skip_costs(token: str) -> dict[int, float]:
    """Map the position of each repeated character, ignoring separators, to its skip cost."""
    costs = {}
    for match in _REPEATED_CHAR_PATTERN.finditer(token):
        _, *positions = (
            index for index in range(*match.span()) if token[index] == match[1]
        )
        costs |= dict.fromkeys(
            positions, ELONGATION_COST if len(positions) > 1 else DOUBLING_COST
        )
    return costs


def _encode_character(character: str) -> int:
    if "a" <= character <= "z":
        return _LETTER_A + ord(character) - ord("a")
    if character.isalpha():
        return _OTHER_LETTER + ord(character) % (ALPHABET_SIZE - _OTHER_LETTER)
    return _DIGIT if character.isdigit() else _BOUNDARY


def _extract_ngrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, per-position n-grams and offsets of the space-terminated tokens.

    An n-gram's context is truncated at the start of its word.
    """
    terminated = pc.binary_join_element_wise(tokens, "", " ")
    code_points = to_code_points(terminated)
    unique_points = np.flatnonzero(np.bincount(code_points))
    symbol_table = np.zeros(code_points.max(initial=0) + 1, np.int32)
    symbol_table[unique_points] = [
        _encode_character(chr(point)) for point in unique_points
    ]
    symbols = ngrams = symbol_table[code_points]
    has_context = np.roll(symbols, 1) != _BOUNDARY
    for _ in range(NGRAM_ORDER - 1):
        ngrams = np.roll(ngrams, 1) * has_context * ALPHABET_SIZE + symbols
    return (
        code_points,
        ngrams,
        ragged.lengths_to_offsets(pc.utf8_length(terminated).to_numpy()),
    )


def _count_ngrams(chunks: Batches) -> Batches:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for chunk in chunks:
        words = tokenize_on_whitespace(chunk["text"])
        _, ngrams, offsets = _extract_ngrams(pc.utf8_lower(words.vocabulary))
        np.add.at(counts, ngrams, np.repeat(np.bincount(words.codes), np.diff(offsets)))
    seen_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen_ngrams, "count": counts[seen_ngrams]})


def _compute_smoothed_costs(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute -log P(last symbol | context) for each n-gram, with Witten-Bell smoothing."""
    counts = np.concatenate([[0], ngram_counts[1:]]).reshape(
        (ALPHABET_SIZE,) * NGRAM_ORDER
    )
    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for backoff in reversed(range(NGRAM_ORDER)):
        order_counts = counts.sum(axis=tuple(range(backoff)))
        num_types = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + num_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    # Consecutive word boundaries form an empty word, which has no cost.
    costs[0] = 0
    return costs
