"""Main text extraction from web pages, classifying each block in the context of the full page."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import ragged
from tillwise.llm.block_network import BlockNetwork, Sequences
from tillwise.llm.corpus import sample_wide_rows_by_hash
from tillwise.llm.html_blocks import Block, parse_blocks
from tillwise.llm.page_examples import (
    Example,
    HtmlPageGenerator,
    label_blocks_from_markup,
)
from tillwise.llm.tasks import compute_text_columns
from tillwise.llm.words import tokenize_on_whitespace

WORD_HASH_BUCKETS = 2048
# Weight words below tags, since the same sentence can appear in both an article and its footer.
WORD_FEATURE_WEIGHT = 0.3
# Minimum number of training pages a tag or name must appear on to become a feature.
MIN_PAGES = 3
PAGES_PER_BATCH = 16
FILLER_WORDS = 100_000
_NUM_NUMERIC_FEATURES = 7


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier: a network and a mapping from DOM path tokens to feature indices."""

    path_features: dict[str, int]
    network: BlockNetwork

    def main_texts(self, pages: pa.Array) -> list[str]:
        """Return the article text of each page, with blocks separated by blank lines."""
        parsed = [parse_blocks(html) for html in pages.to_pylist()]
        predictions = iter((self.network.log_odds(self.describe(parsed)) > 0).tolist())
        return [
            "\n\n".join(block.text for block in page if next(predictions))
            for page in parsed
        ]

    def describe(self, pages: Sequence[list[Block]]) -> Sequences:
        """Extract numeric, tag path and hashed word features for each block."""
        blocks = [block for page in pages for block in page]
        path_vocab = self.path_features
        paths = [
            sorted(
                path_vocab[token]
                for token in _get_path_tokens(block)
                if token in path_vocab
            )
            for block in blocks
        ]
        words = tokenize_on_whitespace(
            pa.array([block.text for block in blocks], pa.string())
        )
        word_bytes = pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_pylist()
        word_features = (
            _NUM_NUMERIC_FEATURES
            + np.fromiter(map(zlib.crc32, word_bytes), np.int64) % WORD_HASH_BUCKETS
        )

        path_counts = np.fromiter(map(len, paths), np.int64)
        word_counts = np.diff(words.offsets)
        counts = _NUM_NUMERIC_FEATURES + path_counts + word_counts
        starts = ragged.lengths_to_offsets(counts)[:-1]
        features = np.zeros(counts.sum(), np.int32)
        values = np.ones(counts.sum(), np.float32)
        indices = starts[:, None] + np.arange(_NUM_NUMERIC_FEATURES)
        features[indices] = np.arange(_NUM_NUMERIC_FEATURES)
        values[indices] = np.reshape(
            [row for page in pages for row in _extract_numeric_features(page)],
            indices.shape,
        )
        indices = ragged.concat_ranges(starts + _NUM_NUMERIC_FEATURES, path_counts)
        features[indices] = [feature for path in paths for feature in path]
        indices = ragged.concat_ranges(
            starts + _NUM_NUMERIC_FEATURES + path_counts, word_counts
        )
        features[indices] = word_features[words.codes]
        values[indices] = WORD_FEATURE_WEIGHT / np.repeat(word_counts, word_counts)
        return Sequences(
            features, values, counts, np.fromiter(map(len, pages), np.int64)
        )


def fit_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 300,
    sample_page_bytes: int = 100_000,
    composed_pages: int = 1200,
    steps: int = 300,
) -> BlockLabeller:
    """Train a labeller on up to `sample_pages` pages whose `html` is at most `sample_page_bytes`.

    The sampled text is also used to generate `composed_pages` synthetic pages with other layouts.
    These are sufficient for training even if `pages` is empty.
    """
    short_html = F.when(
        F.octet_length("html") <= sample_page_bytes, F.make_valid_utf8("html")
    )
    sampled_df = sample_wide_rows_by_hash(
        pages.select("page_id", short_html.alias("html")), "page_id", sample_pages
    )
    sample = [
        label_blocks_from_markup(html)
        for html in sorted({row.html or "" for row in sampled_df.collect()})
    ]
    filler_text = " ".join(
        block.text for blocks, _ in sample for block in blocks if not block.link_share
    )
    page_generator = HtmlPageGenerator(
        filler_text.split(maxsplit=FILLER_WORDS)[:FILLER_WORDS]
    )
    examples = [example for example in sample if example[0]]
    examples += [page_generator.example() for _ in range(composed_pages)]

    page_counts = Counter(
        token
        for blocks, _ in examples
        for token in set().union(*map(_get_path_tokens, blocks))
    )
    frequent_tokens = sorted(
        token for token, count in page_counts.items() if count >= MIN_PAGES
    )
    path_offset = _NUM_NUMERIC_FEATURES + WORD_HASH_BUCKETS
    path_features = {
        token: path_offset + index for index, token in enumerate(frequent_tokens)
    }
    labeller = BlockLabeller(
        path_features, BlockNetwork(path_offset + len(frequent_tokens))
    )
    labeller.network.fit(_iter_training_batches(labeller, examples), steps)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the article from each row's full `html` into `text`, with its length in `n_chars`.

    The headline is included, and line breaks within a block become spaces. Null or empty HTML, or
    HTML with no article, yields an empty string; malformed HTML is parsed on a best-effort basis.
    Duplicate rows get identical results, and other columns pass through unless they share an
    output column's name. Empty input gives empty output. No shuffle occurs.
    """
    columns = compute_text_columns(
        lambda chunk: [labeller.main_texts(chunk)], "text string", "html"
    )
    return pages.withColumns(columns).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _get_path_tokens(block: Block) -> list[str]:
    return [f"{block.tag}>", *block.path]


def _extract_numeric_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's bias, log length, relative length, link density and DOM depth changes."""
    max_length = max((len(block.text) for block in page), default=0) + 1
    prev_depth = 1
    for block in page:
        length = len(block.text)
        descent = block.depth - prev_depth + block.climb
        depth_features = (
            min(block.climb, 4) / 2,
            min(descent, 4) / 2,
            block.climb == descent == 1,
        )
        yield 1, math.log1p(
            length
        ) / 2 - 2, length / max_length, 2 * block.link_share, *depth_features
        prev_depth = block.depth


def _iter_training_batches(
    labeller: BlockLabeller, examples: list[Example]
) -> Iterator[tuple]:
    page_features = [labeller.describe([blocks]) for blocks, _ in examples]
    rng = np.random.default_rng(0)
    while examples:
        order = rng.permutation(len(examples))
        for batch in np.array_split(order, math.ceil(len(order) / PAGES_PER_BATCH)):
            labels = np.concatenate([examples[index][1] for index in batch])
            yield Sequences.joined([page_features[index] for index in batch]), labels
