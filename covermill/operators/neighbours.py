"""A k-nearest-neighbour join that is exact by default and avoids comparing all pairs.

1. Among candidates with identical vectors, keep the k lowest ids, since ties are broken by id.
2. Start with all candidates in one cell. Split each oversized cell along hyperplanes that a task
   fits to a bounded sample of it, and repeat until no oversized cells remain.
3. Search each query's home cell. The distance to its k-th neighbour there is an upper bound on the
   distance to its true neighbours.
4. Route the query only to the other cells within that radius, typically two or three.
5. Send the candidates found there back to the query's home task, which builds its neighbour list.
   A task's queries mostly find the same candidates, so deduplication greatly reduces this shuffle.

Queries are only shuffled by task, and nothing is joined back to them. A task holds one cell, the
candidates received from other cells and a bounded number of queries, so a cell with many queries is
searched by several tasks. Duplicate queries within a task are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermill.functions import geometry
from covermill.functions.columns import complex_literal, quoted
from covermill.functions.geometry import OrientedBoundingBox, SplitNode
from covermill.functions.vectors import to_list_array, as_matrix
from covermill.operators.joins import lookup_join, sort_merge_lookup_join
from covermill.operators.ordering import top_n_per_key
from covermill.operators.reshape import create_literal_df
from covermill.workspace import stage

CELL_SIZE = 10_000

# Approximate sample size for splitting a cell, and the minimum sample size per new cell.
_SAMPLE_PER_CUT, _SAMPLE_PER_CELL = 2**16, 64
# Every task receives all hyperplanes and bounding boxes, under 1 kB per cell in 20 dimensions.
# Beyond roughly this many cells, the cell size grows instead of the cell count.
_MAX_CELLS = 2**17
_QUERIES_PER_TASK = (2_000, 50_000)
# Colocate duplicate queries whose ids differ only in this many low bits; the limit bounds skew.
_COLOCATION_BITS = 10

NEIGHBOUR_LIST_SCHEMA = "id long, distances array<double>, neighbour_ids array<long>"
_NEIGHBOUR_ENTRIES_TYPE = "array<struct<distances:double,neighbour_ids:long>>"

# Decodes a non-empty column of vectors, in any encoding, into a matrix with one row per vector.
UnpackFn = Callable[[pa.Array | pa.ChunkedArray], np.ndarray]
# Computes one task's result from its queries and candidates.
SearchFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class TaskAssignment:
    """The contiguous range of task ids assigned to each cell."""

    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int32)

    def one_of(self, group: str, by: Column | str = "id") -> Column:
        """Pick one of the task ids for the row's group by hashing `by`."""
        start, stop = self._ends(group)
        return start + F.pmod(F.hash(by, F.lit(group)), stop - start)

    def each_of(self, group: str) -> Column:
        """Return an expression that explodes a row into one row per task id of its group."""
        start, stop = self._ends(group)
        return F.explode(F.when(start < stop, F.sequence(start, stop - 1)))

    def _ends(self, group: str) -> tuple[Column, Column]:
        starts = complex_literal(self.starts.tolist(), "array<int>")
        return F.get(starts, group), F.get(starts, F.col(group) + 1)


@dataclass(frozen=True)
class _CellIndex:
    """A spatial index of the candidates: the partition tree and each cell's bounding box."""

    cuts: SplitNode | int
    boxes: dict[int, OrientedBoundingBox]

    def within(
        self, points: np.ndarray, reach: np.ndarray, excluded_cell: int
    ) -> pa.ListArray:
        """Return the cells within distance `reach` of each point, except `excluded_cell`."""
        pairs = [np.zeros((0, 2), dtype=np.int32)]
        for cell, indices in geometry.find_regions_within_radius(
            self.cuts, points, reach
        ):
            if cell != excluded_cell and cell in self.boxes:
                in_range = indices[
                    self.boxes[cell].distance(points[indices]) <= reach[indices]
                ]
                pairs.append(np.column_stack([in_range, np.full_like(in_range, cell)]))
        point_index, cell = np.concatenate(pairs).T
        lengths = np.bincount(point_index, minlength=len(points))
        return to_list_array(cell[np.argsort(point_index)].astype(np.int32), lengths)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    slack: float = 0.0,
    cell_size: int = CELL_SIZE,
    unpack: UnpackFn = as_matrix,
    carry: Sequence[str] = (),
    details: DataFrame | None = None,
) -> DataFrame:
    """Return the `distances` and `neighbour_ids` of the `k` nearest candidates per query `id`.

    Both inputs have a unique bigint `id` and a `vector` of finite doubles. Lists are ordered by
    Euclidean distance, rounded to six decimals, and then by id.

    With `slack` above 0 the search is approximate: it prunes regions that could improve a distance
    by at most a factor of 1 + `slack`, so every distance is within that factor of the true one.
    `other_cells` counts the cells searched for a query in addition to its own `cell`.

    If the vectors derive from a more compact encoding, pass that as the `vector` of both inputs
    and the decoder as `unpack`. Only the compact encoding is then shuffled.

    Neighbour lists are much larger than queries, so avoid joining them. Use `carry` to pass query
    columns through instead. Passing `details`, a table with a unique candidate `id`, also adds
    `neighbour_details`: each `neighbour_id` with its columns from that table, null if unmatched.
    """
    if k < 1 or slack < 0 or cell_size < k:
        raise ValueError("The search needs k >= 1, slack >= 0 and cell_size >= k")
    # Alias passthrough columns to avoid name collisions with the search's internal columns.
    carry_aliases = {f"_carried_{i}": name for i, name in enumerate(carry)}
    queries = queries.select("id", "vector", *carry).toDF(
        "id", "vector", *carry_aliases
    )
    candidates = candidates.select("id", "vector")
    eligible_df = stage(
        top_n_per_key(candidates, [F.xxhash64("vector"), "vector"], "id", k)
    )
    indexed_df, cell_index = _partition_candidates(eligible_df, cell_size, unpack)
    enriched_df = (
        indexed_df
        if details is None
        else stage(_add_candidate_details(indexed_df, details))
    )
    list_sources = {"neighbour_ids": "id"} | (
        {} if details is None else {"neighbour_details": "details"}
    )

    def route_queries(task_queries: pa.Table, task_candidates: pa.Table) -> pa.Table:
        points, first_indices, inverse = _deduplicate_points(
            unpack(task_queries["vector"])
        )
        candidate_points = (
            unpack(task_candidates.sort_by("id")["vector"])
            if len(task_candidates)
            else points[:0]
        )
        radius = geometry.closest(points, candidate_points, k, math.inf, slack)[2]
        other_cells = cell_index.within(
            points, radius / (1 + slack), task_queries["cell"][0].as_py()
        )
        return (
            task_queries.append_column("radius", pa.array(radius[inverse]))
            .append_column("elsewhere", other_cells.take(inverse))
            .append_column(
                "travels",
                pa.array(first_indices[inverse] == np.arange(len(task_queries))),
            )
        )

    def search_remote_cell(
        task_queries: pa.Table, task_candidates: pa.Table
    ) -> pa.Table:
        task_candidates = task_candidates.sort_by("id")
        points = unpack(task_queries["vector"])
        _, indices, lengths = _find_nearest_within_radius(
            points, task_queries["radius"].to_numpy(), task_candidates, k, slack, unpack
        )
        home_task_ids = task_queries["home"].to_numpy().astype(np.int64).repeat(lengths)
        home_task_ids, indices = np.divmod(
            np.unique(home_task_ids * len(task_candidates) + indices),
            len(task_candidates),
        )
        matches = task_candidates.drop_columns("task").take(indices)
        return matches.append_column("task", pa.array(home_task_ids, pa.int32()))

    def build_neighbour_lists(
        task_queries: pa.Table, task_candidates: pa.Table
    ) -> pa.Table:
        # Deduplicate, since several tasks of one cell may have returned the same candidate.
        task_candidates = task_candidates.take(
            np.unique(task_candidates["id"].to_numpy(), return_index=True)[1]
        )
        points, first_indices, inverse = _deduplicate_points(
            unpack(task_queries["vector"])
        )
        radius = task_queries["radius"].to_numpy()[first_indices]
        distances, indices, lengths = _find_nearest_within_radius(
            points, radius, task_candidates, k, 0.0, unpack
        )
        result = task_queries.drop_columns(["vector", "radius", "task"])
        result = result.append_column(
            "distances", to_list_array(distances, lengths).take(inverse)
        )
        indices = to_list_array(indices, lengths).take(inverse).flatten()
        for name, source in list_sources.items():
            values = task_candidates[source].combine_chunks().take(indices)
            result = result.append_column(name, to_list_array(values, lengths[inverse]))
        return result

    query_cells_df = stage(
        queries.withColumn("cell", _assign_cell(cell_index.cuts, unpack))
    )
    home_tasks = _allocate_tasks(query_cells_df)
    colocation_key = F.xxhash64("vector", F.shiftright("id", _COLOCATION_BITS))
    assigned_df = query_cells_df.withColumn(
        "task", home_tasks.one_of("cell", colocation_key)
    )
    routing_schema = f"{assigned_df.schema.toDDL()}, radius double, elsewhere array<int>, travels boolean"
    routed_df = stage(
        _search_tasks(
            assigned_df,
            _replicate_candidates(indexed_df, home_tasks),
            home_tasks,
            route_queries,
            routing_schema,
        )
    )

    remote_queries = routed_df.where("travels").select(
        "vector",
        "radius",
        F.col("task").alias("home"),
        F.explode("elsewhere").alias("cell"),
    )
    remote_tasks = _allocate_tasks(remote_queries)
    home_candidates = _replicate_candidates(enriched_df, home_tasks)
    remote_queries = remote_queries.withColumn(
        "task", remote_tasks.one_of("cell", "vector")
    ).drop("cell")
    remote_candidates = _search_tasks(
        remote_queries,
        _replicate_candidates(enriched_df, remote_tasks),
        remote_tasks,
        search_remote_cell,
        home_candidates.schema.toDDL(),
    )

    list_columns_df = enriched_df.select(
        *(F.array(source).alias(name) for name, source in list_sources.items())
    )
    home_queries = routed_df.withColumn("other_cells", F.array_size("elsewhere"))
    home_queries = home_queries.drop("elsewhere", "travels")
    passthrough_df = home_queries.drop("vector", "radius", "task")
    schema = f"{passthrough_df.schema.toDDL()}, distances array<double>, {list_columns_df.schema.toDDL()}"
    neighbours_df = _search_tasks(
        home_queries,
        home_candidates.unionByName(remote_candidates),
        home_tasks,
        build_neighbour_lists,
        schema,
    )
    result_df = neighbours_df.select(
        "id", *carry_aliases, "distances", *list_sources, "other_cells", "cell"
    )
    return result_df.withColumnsRenamed(carry_aliases)


def explode_neighbours(neighbours_df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key` and 1-based `neighbour_rank`, with `neighbour_id` and `distance`."""
    return neighbours_df.select(
        "*", F.posexplode("neighbour_ids").alias("place", "neighbour_id")
    ).select(
        key,
        (F.col("place") + 1).alias("neighbour_rank"),
        "neighbour_id",
        F.get("distances", "place").alias("distance"),
    )


def aggregate_neighbours(
    neighbours_df: DataFrame,
    candidates: DataFrame | None,
    *aggregates: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each query's neighbours, returning `id`, `carry` and a `neighbours` count as well.

    `candidates` has a unique `id` and the columns that the aggregates read. Pass None if the search
    received them as `details`. That is cheapest, as pairs are aggregated where the lists are built.

    Queries in the same `cell` share most of their neighbours. If that column is present, each
    candidate is fetched once per cell, and the pairs are built and aggregated within a task.
    """
    agg_exprs = F.count("neighbour_id").alias("neighbours"), *aggregates
    if candidates is None:
        enriched_df = neighbours_df.select(
            "id", *carry, F.inline_outer("neighbour_details")
        )
        return enriched_df.groupBy("id", *carry).agg(*agg_exprs)
    if "cell" in neighbours_df.columns:
        enriched_df = _join_candidates_by_cell(neighbours_df, candidates)
    else:
        pairs_df = neighbours_df.select(
            "id", F.explode_outer("neighbour_ids").alias("neighbour_id")
        )
        enriched_df = lookup_join(pairs_df, candidates, {"neighbour_id": "id"})
    aggregated_df = enriched_df.groupBy("id").agg(*agg_exprs)
    return (
        sort_merge_lookup_join(
            neighbours_df.select("id", *carry), aggregated_df, ["id"]
        )
        if carry
        else aggregated_df
    )


def _add_candidate_details(indexed_df: DataFrame, details: DataFrame) -> DataFrame:
    """Add a `details` struct with the candidate's id as `neighbour_id` and its detail columns."""
    lookup_df = details.select(
        "id", F.struct(*map(quoted, details.drop("id").columns)).alias("row")
    )
    details_struct = F.struct(F.col("id").alias("neighbour_id"), "row.*").alias(
        "details"
    )
    return sort_merge_lookup_join(indexed_df, lookup_df, ["id"]).select(
        *indexed_df.columns, details_struct
    )


def _join_candidates_by_cell(
    neighbours_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join candidate columns to each (`id`, `neighbour_id`). An empty list gives a row of nulls."""

    def join_candidates(task_queries: pa.Table, task_candidates: pa.Table) -> pa.Table:
        neighbour_ids = task_queries["neighbour_ids"].combine_chunks()
        indices = pc.index_in(neighbour_ids.flatten(), task_candidates["neighbour_id"])
        matches = task_candidates.drop_columns(["cell", "task"]).take(indices)
        return matches.add_column(
            0, "id", task_queries["id"].take(neighbour_ids.value_parent_indices())
        )

    # Alias candidate columns to avoid name collisions with the search's internal columns.
    aliases = {
        name: f"_column_{i}"
        for i, name in enumerate(candidates.columns)
        if name != "id"
    }
    lookup_df = candidates.withColumnsRenamed({**aliases, "id": "neighbour_id"})
    padded_ids_expr = (
        "if(array_size(neighbour_ids) > 0, neighbour_ids, array(NULL)) AS neighbour_ids"
    )
    neighbours_df = stage(neighbours_df.selectExpr("id", "cell", padded_ids_expr))
    keys_df = neighbours_df.select("cell", F.explode("neighbour_ids")).toDF(
        "cell", "neighbour_id"
    )
    cell_candidates = sort_merge_lookup_join(
        keys_df.distinct(), lookup_df, ["neighbour_id"]
    )
    schema = f"id long, {cell_candidates.drop('cell').schema.toDDL()}"
    joined_df = search_cells(neighbours_df, cell_candidates, join_candidates, schema)
    return joined_df.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def _partition_candidates(
    candidates: DataFrame, cell_size: int, unpack: UnpackFn = as_matrix
) -> tuple[DataFrame, _CellIndex]:
    """Assign each candidate to a `cell` and compute the cells' bounding boxes.

    The first split fits axes for each cell. Later splits inherit them, which keeps the boxes small.
    """
    candidate_count = candidates.count()
    dimensions = (
        unpack(pa.array([candidates.first()["vector"]])).shape[1]
        if candidate_count
        else 0
    )
    cell_size = max(cell_size, 2 * candidate_count // _MAX_CELLS)
    tree = 0
    axes = [np.eye(dimensions)]
    cells_to_split = {0: candidate_count}
    indexed_df = candidates.withColumn("cell", F.lit(0))
    boxes = {}
    while cells_to_split:
        subtrees, child_cells = {}, set()
        splits = _split_cells(indexed_df, cells_to_split, cell_size, not boxes, unpack)
        for cell, subtree, region_count, region_axes in splits:
            cell_ids = [cell, *range(len(axes), len(axes) + region_count - 1)]
            axes = region_axes or axes + [axes[cell]] * (region_count - 1)
            subtrees[cell] = geometry.replace_regions(
                subtree, dict(enumerate(cell_ids))
            )
            child_cells.update(cell_ids if region_count > 1 else ())
        tree = geometry.replace_regions(tree, subtrees)
        indexed_df = stage(candidates.withColumn("cell", _assign_cell(tree, unpack)))
        cells_to_split = {}
        for cell, count, low, high in _compute_cell_bounds(
            indexed_df, axes, unpack
        ).collect():
            boxes[cell] = OrientedBoundingBox(axes[cell], np.array(low), np.array(high))
            if count > 2 * cell_size and cell in child_cells:
                cells_to_split[cell] = count
    return indexed_df, _CellIndex(tree, boxes)


def _split_cells(
    indexed_df: DataFrame,
    sizes: dict[int, int],
    cell_size: int,
    with_axes: bool,
    unpack: UnpackFn,
) -> list[tuple]:
    """Fit a partition tree per cell and return (cell, tree, region count, optional axes) tuples."""
    strides_df = create_literal_df(
        indexed_df.sparkSession,
        [
            (cell, max(1, math.ceil(size / _SAMPLE_PER_CUT)))
            for cell, size in sizes.items()
        ],
        "cell int, stride long",
    )
    min_samples = min(_SAMPLE_PER_CELL, cell_size)

    def fit_tree(sampled_rows: pa.Table) -> pa.Table:
        sample = unpack(sampled_rows.sort_by("id")["vector"])
        stride = sampled_rows["stride"][0].as_py()
        tree, regions = geometry.build_partition_tree(
            sample, max(min_samples, cell_size // stride)
        )
        axes = (
            [OrientedBoundingBox.around(sample[indices]).axes for indices in regions]
            if with_axes
            else None
        )
        fitted = tree, len(regions), axes
        return pa.table(
            {"cell": sampled_rows["cell"][:1], "fitted": [cloudpickle.dumps(fitted)]}
        )

    sample_df = indexed_df.join(F.broadcast(strides_df), "cell").where(
        "xxhash64(id) % stride = 0"
    )
    results = (
        sample_df.groupBy("cell")
        .applyInArrow(fit_tree, "cell int, fitted binary")
        .collect()
    )
    return [(cell, *cloudpickle.loads(fitted)) for cell, fitted in sorted(results)]


def _assign_cell(tree: SplitNode | int, unpack: UnpackFn) -> Column:
    @F.arrow_udf("int")
    def find_cell(vectors):
        return pa.array(geometry.assign_regions(tree, unpack(vectors)))

    return find_cell("vector")


def _compute_cell_bounds(
    indexed_df: DataFrame, axes: list[np.ndarray], unpack: UnpackFn
) -> DataFrame:
    """Return each cell's point count and its minimum and maximum coordinates along its axes."""

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by("cell")
            cell_ids, starts = np.unique(
                sorted_batch["cell"].to_numpy(), return_index=True
            )
            groups = zip(
                cell_ids,
                np.split(unpack(sorted_batch["vector"]), starts[1:]),
                strict=True,
            )
            projected = [points @ axes[cell] for cell, points in groups]
            yield pa.record_batch(
                {
                    "cell": cell_ids,
                    "size": [len(points) for points in projected],
                    "low": [points.min(axis=0) for points in projected],
                    "high": [points.max(axis=0) for points in projected],
                }
            )

    dimensions = range(len(axes[0]))
    return (
        indexed_df.mapInArrow(
            compute_batch_bounds,
            "cell int, size long, low array<double>, high array<double>",
        )
        .groupBy("cell")
        .agg(
            F.sum("size"),
            F.array(*(F.min(F.get("low", axis)) for axis in dimensions)),
            F.array(*(F.max(F.get("high", axis)) for axis in dimensions)),
        )
    )


def search_cells(
    queries: DataFrame, candidates: DataFrame, search: SearchFn, schema: str
) -> DataFrame:
    """Apply `search` to the queries and candidates of each `cell`, in tasks of bounded size.

    A cell's queries are spread over as many tasks as needed, with its candidates replicated to each.
    """
    tasks = _allocate_tasks(queries)
    assigned_df = queries.withColumn("task", tasks.one_of("cell"))
    return _search_tasks(
        assigned_df, _replicate_candidates(candidates, tasks), tasks, search, schema
    )


def _allocate_tasks(queries: DataFrame) -> TaskAssignment:
    """Allocate tasks to each `cell` in proportion to its query count."""
    counts_by_cell = dict(queries.groupBy("cell").count().collect())
    counts = np.array(
        [
            counts_by_cell.get(cell, 0)
            for cell in range(max(counts_by_cell, default=0) + 1)
        ]
    )
    target_task_size = (
        counts.sum() / queries.sparkSession.sparkContext.defaultParallelism
    )
    return TaskAssignment(
        np.ceil(counts / math.ceil(np.clip(target_task_size, *_QUERIES_PER_TASK)))
    )


def _replicate_candidates(candidates: DataFrame, tasks: TaskAssignment) -> DataFrame:
    return candidates.withColumn("task", tasks.each_of("cell"))


def _search_tasks(
    queries: DataFrame,
    candidates: DataFrame,
    tasks: TaskAssignment,
    search: SearchFn,
    schema: str,
) -> DataFrame:
    """Cogroup queries and candidates by `task` and apply `search`, with one partition per task."""
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def group_by_task(df: DataFrame) -> GroupedData:
        return df.repartitionById(max(int(tasks.starts[-1]), 1), "task").groupBy("task")

    def search_task(task_queries: pa.Table, task_candidates: pa.Table) -> pa.Table:
        return (
            search(task_queries, task_candidates) if len(task_queries) else empty_result
        )

    return (
        group_by_task(queries)
        .cogroup(group_by_task(candidates))
        .applyInArrow(search_task, schema)
    )


def _deduplicate_points(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique points, their first-occurrence indices and the inverse indices."""
    return np.unique(points, axis=0, return_index=True, return_inverse=True)


def _find_nearest_within_radius(
    points: np.ndarray,
    radius: np.ndarray,
    candidates: pa.Table,
    k: int,
    slack: float,
    unpack: UnpackFn,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distances, indices and per-point counts of up to `k` neighbours within `radius`."""
    candidate_points = unpack(candidates["vector"]) if len(candidates) else points[:0]
    distances, indices, _ = geometry.closest(points, candidate_points, k, radius, slack)
    is_match = np.isfinite(distances)
    return distances[is_match], indices[is_match], is_match.sum(axis=1)


def merge_neighbour_lists(
    first: DataFrame, extra_df: DataFrame, k: int, *passthrough_cols: str
) -> DataFrame:
    """Merge the lists in `first` with other cells' lists of up to `k`, keeping the `k` nearest."""
    return _select_top_k(
        _attach_extra_neighbours(first, extra_df), k, *passthrough_cols
    )


def _attach_extra_neighbours(queries: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Collect each query's entries from `extra_df` into `more`, which is null if there are none."""
    entries = F.flatten(F.collect_list(F.arrays_zip("distances", "neighbour_ids")))
    by_query = extra_df.where("array_size(distances) > 0").groupBy("id")
    return queries.join(
        by_query.agg(entries.cast(_NEIGHBOUR_ENTRIES_TYPE).alias("more")).hint("merge"),
        "id",
        "left",
    )


def _select_top_k(joined_df: DataFrame, k: int, *passthrough_cols: str) -> DataFrame:
    entries = F.arrays_zip("distances", "neighbour_ids")
    top_k = F.slice(F.sort_array(F.concat("more", entries)), 1, k)
    return joined_df.withColumn("best", F.when(F.isnotnull("more"), top_k)).selectExpr(
        "id",
        "coalesce(best.distances, distances) AS distances",
        "coalesce(best.neighbour_ids, neighbour_ids) AS neighbour_ids",
        *passthrough_cols,
    )
