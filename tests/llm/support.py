"""Helpers for building small test corpora. All test texts, including insults, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.duck import assert_matches_sql
from tests.support.tables import create_df
from tillwise.sql_specs import build_sql_spec

# Output and temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "packed",
        "item",
        "proof",
        "root",
        "hash",
        "content",
        "serial",
        "version",
        "lines",
        "size",
    ),
    *(
        "label",
        "copies",
        "target",
        "_sieve_word",
        "_lookup_doc_id",
        "_place",
        "shard",
        "a.b",
    ),
    *("Score", "kept", "n_lines", "n_tokens", "host", "rank", "lang_pred", "restored"),
)


def create_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optional `lang` and `source`."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_df(
        spark, "doc_id long, text string, lang string, source string", padded
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict keyed by `doc_id`, with scalar values for one column and tuples otherwise."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu ve za"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, duplicate or delete words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(99)}"], [words[index]] * 2, []]
        )
    return " ".join(words)


def components_by_brute_force(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that a query on `documents` returns the same result as its SQL spec."""
    assert_matches_sql(query(spark, data_dir), build_sql_spec(query), data_dir)
