"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich_from_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace columns of `rows` by left-joining a lookup table with unique keys.

    `on` maps the join keys of `lookup` to expressions over `rows`; null keys never match.
    `derive_columns` receives the matched row as a struct, which is null if there is no match. The
    struct gets a temporary name not present in `rows`, so it cannot collide with caller columns.
    """
    temp_name = "_finding"
    while temp_name in map(str.lower, rows.columns):
        temp_name += "_"
    matched_row = F.col(temp_name)
    lookup_structs = lookup.select(F.struct(*lookup.columns).alias(temp_name))
    joined = rows.join(
        lookup_structs, [value == matched_row[key] for key, value in on.items()], "left"
    )
    return joined.withColumns(derive_columns(matched_row)).drop(temp_name)


def deterministic_rand(key: Column | str, salt: str, seed: int = 0) -> Column:
    """Hash `key` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), key), 11) / float(
        1 << 53
    )


def compute_sampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction that yields at least `sample_size` rows with high probability."""
    return (sample_size + 6 * sample_size**0.5 + 20) / max(total_rows, 1)


def bounded_sample(
    rows: DataFrame, key: Column | str, size: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of at most `size` rows.

    Rows are prefiltered, so the final limit receives about `size` rows in total rather than that
    many from every task.
    """
    random_value = deterministic_rand(key, "sample", seed)
    return (
        rows.where(random_value < compute_sampling_fraction(size, rows.count()))
        .orderBy(random_value)
        .limit(size)
    )


def deal_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Repartition by `shard` (0 to `shards` - 1), round-robin over the shuffle partitions.

    Hash partitioning so few keys would give some tasks several shards and others none.
    """
    num_partitions = min(
        shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
