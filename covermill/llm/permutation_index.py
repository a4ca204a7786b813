"""Approximate nearest neighbour search using each vector's ranking of a set of pivots by distance.

The index follows Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted
Files" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import complex_literal
from covermill.functions.vectors import to_list_array, as_matrix
from covermill.llm.batches import Batches, split_batches_by_key
from covermill.llm.embeddings import (
    to_float64_matrix,
    nullify_invalid_vectors,
    count_vectors_by_dimension,
)
from covermill.llm.frames import bounded_sample, deal_shards
from covermill.operators.hashed_neighbours import find_exact_neighbour_vectors
from covermill.operators.reshape import create_literal_df
from covermill.workspace import stage

# A query probes enough inverted files to cover this fraction of the trial queries' true
# neighbours, and scans at least this many postings to justify the task overhead.
_COVERAGE, _LEAST_POSTINGS = 0.97, 2000
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 512, 10
_SAMPLE_PER_PIVOT = 16
_VALUES_PER_BATCH = 1 << 20
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorSpace:
    """Vectors of the same dimension, each indexed with its permutation under its nearest pivot.

    The pivots' inverted files are concatenated and split into equal shards, so small files share a
    shard and large ones span several. A query probes the files of its `reach` nearest pivots.
    """

    entries: DataFrame
    pivots: np.ndarray
    file_sizes: np.ndarray
    prefix: int
    reach: int
    shards: int
    shard_rows: int


@dataclass(frozen=True)
class PermutationIndex:
    """An index of valid vectors by pivot permutation, with one `VectorSpace` per dimension."""

    spaces: dict[int, VectorSpace]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int | None = None,
        prefix: int = 64,
        sample_rows: int = 100_000,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index each (vec_id, embedding) row by its `prefix` nearest pivots out of `pivots`.

        The pivot count defaults to four times the square root of the row count, so queries scan a
        smaller fraction of the table as it grows. Only the pivots are fitted on a sample, of at
        most `sample_rows` vectors. The probe depth is calibrated by an exact search for a few
        hundred sampled vectors: clustered data needs few files, and unclustered data needs many.

        Vectors of different dimensions are never compared. Vectors that are null or zero, have a
        null or non-finite component, or lack an id are excluded. Duplicate rows count once, other
        columns are ignored, and empty input produces an index that returns no results.
        """
        if not 1 <= prefix <= 255:
            raise ValueError("A permutation lists between 1 and 255 pivots")
        vectors = nullify_invalid_vectors(embeddings)
        spaces = {}
        for dim, num_vectors in count_vectors_by_dimension(vectors).items():
            dim_vectors = vectors.where(F.array_size("embedding") == dim)
            num_pivots = min(
                pivots or max(4 * isqrt(num_vectors), 256), np.iinfo(np.int16).max
            )
            sample = _sample_distinct_vectors(
                dim_vectors, min(_SAMPLE_PER_PIVOT * num_pivots, sample_rows), seed
            )
            spaces[dim] = _post(
                dim_vectors,
                _fit_pivots(sample, num_pivots, seed),
                prefix,
                shard_rows,
                seed,
            )
        return cls(spaces)

    def search(self, queries: DataFrame, k: int = 10, patience: float = 3) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours: query_id, rank, vec_id and score.

        Each (vec_id, embedding) query is routed to the shards holding the inverted files of its
        nearest pivots, and only those postings are ranked by footrule distance. Exact distances are
        then computed in that order until `patience` times as many candidates have been scored as it
        took to find the top `k`. There is no fixed candidate limit, so hard queries search deeper.

        The score is the Euclidean distance in double precision. Ties are broken by the smaller
        vec_id, a query never matches its own id, and invalid queries return no rows. If several
        vectors share a query id, the smallest is used.
        """
        return self._nearest(queries, k, patience, exhaustive=False)

    def search_exhaustively(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run `search` by brute force, comparing each query with every vector of its dimension."""
        return self._nearest(queries, k, inf, exhaustive=True)

    def recall(self, queries: DataFrame, k: int = 10, patience: float = 3) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none."""
        retrieved = self.search(queries, k, patience).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        ground_truth = self.search_exhaustively(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

    def share_read(self, queries: DataFrame, k: int = 10) -> float:
        """Return the ratio of postings scanned by `search` to pairs compared by brute force."""
        num_scanned = num_pairs = 0
        for space, routed_queries in self._visits(queries, k, exhaustive=False):
            files = routed_queries.select("vec_id", F.explode("files").alias("file"))
            file_size = complex_literal(space.file_sizes.tolist(), "array<long>")[
                F.col("file")
            ]
            postings, num_queries = files.agg(
                F.sum(file_size), F.count_distinct("vec_id")
            ).first()
            num_scanned = num_scanned + (postings or 0)
            num_pairs = num_pairs + num_queries * space.file_sizes.sum().item()
        return num_scanned / max(num_pairs, 1)

    def _visits(
        self, queries: DataFrame, k: int, exhaustive: bool
    ) -> Iterator[tuple[VectorSpace, DataFrame]]:
        unique_queries = (
            nullify_invalid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.expr("min(embedding) embedding"))
        )
        schema = f"{unique_queries.schema.toDDL()}, permutation array<short>, shard long, files array<short>"
        for dim, space in self.spaces.items():
            route = partial(
                _route_queries,
                pivots=space.pivots,
                file_sizes=space.file_sizes,
                shard_rows=space.shard_rows,
                prefix=space.prefix,
                reach=len(space.pivots) if exhaustive else space.reach,
                postings=max(k + 1, _LEAST_POSTINGS),
            )
            yield space, unique_queries.where(
                F.array_size("embedding") == dim
            ).mapInArrow(route, schema)

    def _nearest(
        self, queries: DataFrame, k: int, patience: float, exhaustive: bool
    ) -> DataFrame:
        space_results = (
            space.entries.withColumn("asks", F.lit(0))
            .unionByName(
                routed_queries.withColumn("asks", F.lit(1)), allowMissingColumns=True
            )
            .transform(deal_shards, space.shards)
            .sortWithinPartitions("shard", "asks", "vec_id", "embedding")
            .mapInArrow(
                partial(
                    _search_shards, pivots=len(space.pivots), k=k, patience=patience
                ),
                _SEARCH_RESULT_SCHEMA,
            )
            for space, routed_queries in self._visits(queries, k, exhaustive)
        )
        results = reduce(
            DataFrame.union,
            space_results,
            create_literal_df(queries.sparkSession, [], _SEARCH_RESULT_SCHEMA),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            f"rank <= {k}"
        )


def footrule_distance(
    indexed_perms: np.ndarray, query_perms: np.ndarray, pivots: int
) -> np.ndarray:
    """Return the Spearman footrule distance between each query and each indexed permutation.

    A pivot missing from a prefix is ranked just past its end. The distance is computed as that of
    two disjoint prefixes minus a correction for the pivots they share.
    """
    prefix = query_perms.shape[1]
    weight_table = np.zeros((pivots, len(query_perms)), np.uint8)
    weights = np.arange(prefix, 0, -1, dtype=np.uint8)
    weight_table[query_perms, np.arange(len(query_perms))[:, None]] = weights
    overlap = np.minimum(weight_table[indexed_perms.T], weights[:, None, None]).sum(
        axis=0, dtype=np.uint16
    )
    return prefix * (prefix + 1) - 2 * overlap.T


class _Shard:
    """One shard's deduplicated rows, sorted by id, and the postings of each inverted file."""

    def __init__(self, entries: pa.RecordBatch, pivots: int) -> None:
        ids = entries["vec_id"].to_numpy()
        vectors = to_float64_matrix(entries["embedding"])
        is_new = np.append(
            True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        )
        self._ids = ids[is_new]
        self._vectors = vectors[is_new]
        self._pivots = pivots
        self._permutations = as_matrix(entries["permutation"])[is_new]
        self._files = dict(_group_indices_by_value(self._permutations[:, 0]))

    def search(
        self, queries: pa.RecordBatch, k: int, patience: float
    ) -> pa.RecordBatch:
        """Search the shard, scoring each inverted file once for all queries that probe it."""
        ids = queries["vec_id"].to_numpy()
        permutations = as_matrix(queries["permutation"])
        probe_to_query = np.repeat(
            np.arange(len(ids)), queries["files"].value_lengths()
        )
        footrule_scores = np.full((len(ids), len(self._ids)), -1, np.int32)
        for pivot, probe_indices in _group_indices_by_value(
            queries["files"].flatten().to_numpy()
        ):
            if (rows := self._files.get(pivot)) is not None:
                query_rows = probe_to_query[probe_indices]
                indexed_perms = self._permutations[rows]
                footrule_scores[query_rows[:, None], rows] = footrule_distance(
                    indexed_perms, permutations[query_rows], self._pivots
                )
        query_args = zip(
            ids, to_float64_matrix(queries["embedding"]), footrule_scores, strict=True
        )
        neighbour_ids, scores = zip(
            *(self._rerank(*query, k, patience) for query in query_args), strict=True
        )
        return pa.record_batch(
            {
                "query_id": np.repeat(ids, list(map(len, neighbour_ids))),
                "vec_id": np.concatenate(neighbour_ids),
                "score": np.concatenate(scores),
            }
        )

    def _rerank(
        self,
        query_id: int,
        vector: np.ndarray,
        footrule_scores: np.ndarray,
        k: int,
        patience: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and exact distances among the best candidates by footrule."""
        candidates = np.flatnonzero(footrule_scores >= 0)
        candidates = candidates[self._ids[candidates] != query_id]
        ranked = candidates[
            footrule_scores[candidates].astype(np.uint16).argsort(kind="stable")
        ]
        distances = np.empty(0)
        top_k = np.empty(0, int)
        top_k_depth = 4 * k
        while len(distances) < (depth := int(min(len(ranked), patience * top_k_depth))):
            diffs = self._vectors[ranked[len(distances) : depth]] - vector
            distances = np.append(distances, np.sqrt((diffs * diffs).sum(axis=1)))
            shortlist = np.flatnonzero(distances <= np.sort(distances)[:k][-1])
            top_k = shortlist[np.lexsort((ranked[shortlist], distances[shortlist]))[:k]]
            top_k_depth = top_k.max() + 1
        return self._ids[ranked[top_k]], distances[top_k]


def _search_shards(batches: Batches, pivots: int, k: int, patience: float) -> Batches:
    """Load each shard and stream its queries through it. Entries must be sorted before queries."""
    current_shard_id, entries, shard = None, [], None
    for (shard_id, is_query), batch in split_batches_by_key(batches, "shard", "asks"):
        if shard_id != current_shard_id:
            current_shard_id = shard_id
            entries = []
            shard = None
        if not is_query:
            entries.append(batch)
        elif entries:
            shard = shard or _Shard(pa.concat_batches(entries), pivots)
            for start in range(0, len(batch), 128):
                yield shard.search(batch.slice(start, 128), k, patience)


def _route_queries(
    batches: Batches,
    pivots: np.ndarray,
    file_sizes: np.ndarray,
    shard_rows: int,
    prefix: int,
    reach: int,
    postings: int,
) -> Batches:
    """Yield one row per query and target shard, with its permutation and the `files` to probe."""
    file_ends = file_sizes.cumsum()
    shard_starts = (file_ends - file_sizes) // shard_rows
    shard_stops = (file_ends - 1) // shard_rows + 1
    for input_batch in batches:
        for start in range(0, len(input_batch), 64):
            batch = input_batch.slice(start, 64)
            rankings = _rank_nearest_pivots(
                to_float64_matrix(batch["embedding"]), pivots, len(pivots)
            )
            sizes = file_sizes[rankings]
            is_probed = np.empty(rankings.shape, bool)
            is_near = (np.arange(len(pivots)) < reach) | (
                sizes.cumsum(axis=1) - sizes < postings
            )
            np.put_along_axis(is_probed, rankings, is_near & (sizes > 0), axis=1)

            rows, files = np.nonzero(is_probed)
            spans = shard_stops[files] - shard_starts[files]
            shards = np.repeat(shard_stops[files] - spans.cumsum(), spans) + np.arange(
                spans.sum()
            )
            rows = rows.repeat(spans)
            files = files.repeat(spans).astype(np.int16)
            group_starts = np.flatnonzero(
                np.diff(rows * shard_stops[-1] + shards, prepend=-1)
            )
            permutations = to_list_array(
                rankings[:, :prefix].ravel(), np.full(len(batch), prefix)
            )
            yield (
                batch.append_column("permutation", permutations)
                .take(rows[group_starts])
                .append_column("shard", pa.array(shards[group_starts]))
                .append_column(
                    "files",
                    to_list_array(files, np.diff(group_starts, append=len(files))),
                )
            )


def _post(
    vectors: DataFrame, pivots: np.ndarray, prefix: int, shard_rows: int, seed: int
) -> VectorSpace:
    prefix = min(prefix, len(pivots))

    @F.arrow_udf("array<short>")
    def compute_permutation(embedding: pa.Array) -> pa.Array:
        nearest = _rank_nearest_pivots(to_float64_matrix(embedding), pivots, prefix)
        return to_list_array(nearest.ravel(), np.full(len(nearest), prefix))

    entries = stage(vectors.withColumn("permutation", compute_permutation("embedding")))
    file_id = F.col("permutation")[0]
    file_sizes = np.zeros(len(pivots), np.int64)
    for pivot, size in entries.groupBy(file_id).count().collect():
        file_sizes[pivot] = size
    num_shards = ceil(file_sizes.sum() / shard_rows)
    shard_rows = ceil(file_sizes.sum() / num_shards)
    file_start = complex_literal(
        (file_sizes.cumsum() - file_sizes).tolist(), "array<long>"
    )[file_id]
    position = file_start + F.pmod(
        F.xxhash64("vec_id"),
        complex_literal(file_sizes.tolist(), "array<long>")[file_id],
    )
    probe_depth = _estimate_probe_depth(entries, file_sizes.sum().item(), pivots, seed)
    sharded = entries.withColumn("shard", F.floor(position / shard_rows))
    return VectorSpace(
        sharded, pivots, file_sizes, prefix, probe_depth, num_shards, shard_rows
    )


def _estimate_probe_depth(
    entries: DataFrame, size: int, pivots: np.ndarray, seed: int
) -> int:
    """Estimate from trial queries how many files to probe to find `_COVERAGE` of true neighbours."""
    queries = _sample_distinct_vectors(entries, _TRIAL_QUERIES, seed + 1)
    corpus = entries.selectExpr(
        "vec_id AS id", "cast(embedding AS array<double>) AS vector"
    )
    neighbours = find_exact_neighbour_vectors(
        queries, corpus, min(_TRIAL_NEIGHBOURS + 1, size)
    )
    files = _rank_nearest_pivots(np.concatenate(neighbours), pivots, 1).reshape(
        len(queries), -1
    )
    pivot_ranks = np.argsort(_rank_nearest_pivots(queries, pivots, len(pivots)), axis=1)
    is_not_self = (neighbours != queries[:, None]).any(axis=2)
    required_depths = np.append(
        np.take_along_axis(pivot_ranks, files, 1)[is_not_self], 0
    )
    return 1 + int(np.quantile(required_depths, _COVERAGE, method="higher"))


def _sample_distinct_vectors(vectors: DataFrame, size: int, seed: int) -> np.ndarray:
    sample = bounded_sample(vectors, "vec_id", size, seed).select("embedding").toArrow()
    return np.unique(to_float64_matrix(sample["embedding"]), axis=0)


def _rank_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, top_n: int
) -> np.ndarray:
    """Return the indices of each vector's `top_n` nearest pivots, nearest first."""
    centre = np.median(pivots[:256], axis=0)
    centred = pivots - centre
    batch_size = 1 + _VALUES_PER_BATCH // len(pivots)
    half_sq_norms = (centred * centred).sum(axis=1) / 2
    rankings = np.empty((len(vectors), top_n), np.int16)
    for start in range(0, len(vectors), batch_size):
        scores = (
            half_sq_norms - (vectors[start : start + batch_size] - centre) @ centred.T
        )
        nearest = scores.argpartition(top_n - 1, axis=1)[:, :top_n]
        order = np.take_along_axis(scores, nearest, 1).argsort(axis=1)
        rankings[start : start + batch_size] = np.take_along_axis(nearest, order, 1)
    return rankings


def _fit_pivots(sample: np.ndarray, num_pivots: int, seed: int) -> np.ndarray:
    """Select pivots with batched k-means++ seeding, so dense regions aren't oversampled.

    Two Lloyd iterations then move each pivot to the centroid of its vectors to balance file sizes.
    """
    rng = np.random.default_rng(seed)
    pivots = sample[:0]
    new_pivots = sample[rng.integers(len(sample), size=1)]
    sq_distances = inf
    while len(new_pivots):
        pivots = np.vstack([pivots, new_pivots])
        nearest = new_pivots[_rank_nearest_pivots(sample, new_pivots, 1)[:, 0]]
        sq_distances = np.minimum(sq_distances, ((sample - nearest) ** 2).sum(axis=1))
        num_new = min(
            num_pivots - len(pivots),
            1 + len(pivots) // 4,
            np.count_nonzero(sq_distances),
        )
        new_pivots = sample[
            np.argsort(-sq_distances / rng.exponential(size=len(sample)))[:num_new]
        ]
    for _ in range(2):
        for pivot, rows in _group_indices_by_value(
            _rank_nearest_pivots(sample, pivots, 1)[:, 0]
        ):
            pivots[pivot] = sample[rows].mean(axis=0)
    return pivots


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = values.argsort(kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    spans = pairwise([*starts.tolist(), len(values)])
    return zip(
        unique_values.tolist(), (order[start:end] for start, end in spans), strict=True
    )
