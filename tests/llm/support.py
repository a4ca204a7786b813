"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from covermill.operators.reshape import create_literal_df

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "_finding",
    "id",
    "key",
    "shard",
    "size",
    "doc",
    "copies",
    "payload",
    "bucket",
    "a.b c",
)

# Syllables for five synthetic languages. Related languages share most of their syllables.
SYLLABLES = {
    "en": "th er an st ing wh en".split(),
    "de": "sch er an st ung ei en".split(),
    "fr": "la que mi ra eau è ou".split(),
    "es": "la que mi ra ción ñ os".split(),
    "ja": "の に は を た が て".split(),
}


def generate_text(rng: random.Random, words: int, lang: str = "en") -> str:
    """Generate random space-separated words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_han_text(rng: random.Random, sentences: int) -> str:
    """Generate sentences of 40 random Han characters with no whitespace."""
    characters = [chr(code_point) for code_point in range(0x4E00, 0x5600)]
    return "".join(
        "".join(rng.choices(characters, k=40)) + "。" for _ in range(sentences)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_cols`, each with its own name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def has_clashing_columns(row) -> bool:
    """Return whether all `CONFLICTING_COLUMNS` in the row still have their original values."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component by propagating minimum labels until convergence."""
    labels, edges = {node_id: node_id for node_id in node_ids}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister the shuffle output of completed stages to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
