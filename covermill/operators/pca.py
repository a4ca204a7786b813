"""Principal component analysis (PCA) of numeric and categorical features.

Numeric features are mean-imputed, categorical features are one-hot encoded, constant columns are
dropped and the rest are standardized. These steps are linear, so tasks aggregate the sparse raw
columns and the transformation is applied to the aggregates afterwards.

A low-dimensional encoding is fitted from its Gram matrix in two passes over the data, whereas a
pipeline of imputer, indexer, encoder, scaler and PCA would take six. A high-dimensional encoding
never materializes that matrix: each pass multiplies it by a small block of vectors, which converge
to the principal axes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.functions.columns import complex_literal
from covermill.functions.vectors import to_list_array, as_matrix
from covermill.operators.reshape import create_literal_df
from covermill.workspace import stage

logger = logging.getLogger(__name__)

# Up to this many columns, the Gram matrix is small enough to decompose on the driver.
MAX_DENSE_COLUMNS = 1000
# Bounds the size of the loadings, which have one row per column and are sent to every task.
MAX_COLUMNS = 100_000

_VARIANCE_TOLERANCE = 1e-9
_CACHE_BLOCK_ROWS = 4096
# Up to this many levels, a dense one-hot matrix product is cheaper than sparse indexing.
_LOW_CARDINALITY_THRESHOLD = 32
_CELLS_PER_CHUNK = 1024
_MODEL_SCHEMA = """
    place int, feature string, level string, minimum double, mean double, deviation double,
    loadings array<double>, variances array<double>
"""

# Sparse representation of a batch: pairs of raw column indices and the rows' values in them.
Entries = list[tuple[np.ndarray | int, np.ndarray]]


@dataclass(frozen=True)
class Encoding:
    """Raw column layout: a constant 1, presence flags, min-shifted numerics and one-hot levels."""

    minimums: Mapping[str, float]
    levels: Mapping[str, Sequence[str]]

    @property
    def width(self) -> int:
        """The number of encoded columns, as listed by `names`."""
        return len(self.minimums) + sum(map(len, self.levels.values()))

    @property
    def raw_width(self) -> int:
        """The number of raw columns. The last `width` of them correspond to `names`."""
        return 1 + len(self.minimums) + self.width

    def names(self) -> list[str]:
        """Return the encoded column names: numeric features, then `feature=level` per level."""
        one_hot = (
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        )
        return [*self.minimums, *one_hot]

    def inputs(self) -> list[Column]:
        """Return the inputs to `entries`: a constant 1, shifted numerics and categoricals."""
        shifted = (
            F.try_subtract(name, F.lit(minimum))
            for name, minimum in self.minimums.items()
        )
        return [
            F.lit(1.0),
            *shifted,
            *(F.col(name).cast("string") for name in self.levels),
        ]

    def packed(self) -> Column:
        """Serialize a row as a comma-separated string: 1, numeric values and category indices."""
        indices = (
            F.array_position(
                complex_literal(list(levels), "array<string>"),
                F.col(name).cast("string"),
            )
            for name, levels in self.levels.items()
        )
        return F.concat_ws(
            ",",
            F.lit("1"),
            *(
                F.coalesce(F.col(name).cast("string"), F.lit("nan"))
                for name in self.minimums
            ),
            *(F.coalesce(index - 1, F.lit(-1)) for index in indices),
        )

    def unpacked(self, texts: pa.Array | pa.ChunkedArray) -> list[pa.Array]:
        """Deserialize `packed` rows into the inputs to `entries`."""
        fields = (
            pc.list_flatten(pc.split_pattern(texts, ",")).cast(pa.float64()).to_numpy()
        )
        numerics, indices = np.split(
            fields.reshape(len(texts), -1).T, [1 + len(self.minimums)]
        )
        shifted = numerics - np.array([0.0, *self.minimums.values()])[:, None]
        return [*map(pa.array, shifted), *map(pa.array, indices.astype(np.int32))]

    def entries(self, inputs: Sequence[pa.Array]) -> Entries:
        """Encode a batch as sparse raw columns. Null and unseen categories get the value 0.

        Categories are given either as strings or as level indices, with -1 for missing.
        """
        ones, *numerics = (
            column.to_numpy(zero_copy_only=False)
            for column in inputs[: 1 + len(self.minimums)]
        )
        present = [1.0 - np.isnan(values) for values in numerics]
        entries: Entries = list(
            enumerate([ones, *present, *map(np.nan_to_num, numerics)])
        )
        offset = len(entries)
        for codes, levels in zip(
            inputs[1 + len(numerics) :], self.levels.values(), strict=True
        ):
            if not pa.types.is_integer(codes.type):
                codes = pc.index_in(codes, pa.array(levels, codes.type)).fill_null(-1)
            indices = codes.to_numpy()
            entries.append((offset + np.maximum(indices, 0), 1.0 * (indices >= 0)))
            offset += len(levels)
        return entries


@dataclass(frozen=True)
class Scaling:
    """Linear map from raw to standardized columns. `means` holds the raw column means.

    Numeric values are centred only where present, which is equivalent to mean imputation.
    """

    encoding: Encoding
    means: np.ndarray
    deviations: np.ndarray

    def raw_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert weights on standardized columns to equivalent weights on raw columns."""
        scaled = weights / self.deviations[:, None]
        n_numeric = len(self.encoding.minimums)
        shifts = -self.means[:, None] * scaled
        return np.vstack([shifts[n_numeric:].sum(axis=0), shifts[:n_numeric], scaled])

    def standardized(self, sums: np.ndarray) -> np.ndarray:
        """Convert cross-products with raw columns to cross-products with standardized columns."""
        feature_sums = sums[len(sums) - self.encoding.width :]
        return (
            feature_sums
            - self.means[:, None] * sums[_get_presence_indices(self.encoding)]
        ) / self.deviations[:, None]


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model. `loadings` has a row per encoded column and a unit vector per axis."""

    scaling: Scaling
    loadings: np.ndarray
    variances: np.ndarray

    @property
    def encoding(self) -> Encoding:
        """The encoding of the features retained during fitting."""
        return self.scaling.encoding

    @property
    def raw_weights(self) -> np.ndarray:
        """The weights that map raw columns to PCA scores."""
        return self.scaling.raw_weights(self.loadings)

    def scores_of_packed(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return one row of scores per `packed` row, matching `add_pca_scores`."""
        scores = np.empty((len(texts), len(self.variances)))
        weights = self.raw_weights
        for start in range(0, len(texts), _CACHE_BLOCK_ROWS):
            rows = slice(start, start + _CACHE_BLOCK_ROWS)
            entries = self.encoding.entries(self.encoding.unpacked(texts[rows]))
            scores[rows] = _apply_weights(entries, weights).T
        return scores

    def with_variance(self) -> PrincipalAxes:
        """Return the model without its zero-variance axes, whose direction is arbitrary."""
        mask = self.variances > _VARIANCE_TOLERANCE
        return PrincipalAxes(self.scaling, self.loadings[:, mask], self.variances[mask])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per encoded column. Every row repeats the variances."""
        encoding, scaling = self.encoding, self.scaling
        columns = [(name, None, minimum) for name, minimum in encoding.minimums.items()]
        for name, levels in encoding.levels.items():
            columns += [(name, level, 0.0) for level in levels]
        column_stats = zip(
            columns, scaling.means, scaling.deviations, self.loadings, strict=True
        )
        rows = (
            (index, *column, column[2] + mean, stddev, loadings, self.variances)
            for index, (column, mean, stddev, loadings) in enumerate(column_stats)
        )
        return create_literal_df(spark, rows, _MODEL_SCHEMA)

    @staticmethod
    def from_table(model_df: DataFrame) -> PrincipalAxes:
        """Load a model serialized by `to_table`."""
        rows = sorted(model_df.collect())
        minimums = {}
        levels = {}
        for row in rows:
            if row["level"] is None:
                minimums[row["feature"]] = row["minimum"]
            else:
                levels.setdefault(row["feature"], []).append(row["level"])
        means = np.array([row["mean"] - row["minimum"] for row in rows])
        deviations = np.array([row["deviation"] for row in rows])
        variances = np.array(rows[0]["variances"] if rows else [])
        loadings = np.reshape(
            [row["loadings"] for row in rows], (len(rows), len(variances))
        )
        scaling = Scaling(Encoding(minimums, levels), means, deviations)
        return PrincipalAxes(scaling, loadings, variances)


def fit_axes(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    k: int = 20,
    max_columns: int = MAX_COLUMNS,
    dense_columns: int = MAX_DENSE_COLUMNS,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> PrincipalAxes:
    """Fit up to `k` principal axes, by descending variance. Categorical columns must be strings.

    With more than `dense_columns` encoded columns, an iterative solver runs until every residual
    is within `tolerance`, or stops with a warning after `max_passes`. Exceeding `max_columns`
    raises `SchemaError`.
    """
    encoding = _fit_encoding(df, numeric, categorical, max_columns)
    if not encoding.width:
        empty = np.zeros(0)
        return PrincipalAxes(Scaling(encoding, empty, empty), np.zeros((0, 0)), empty)
    inputs = df.select(
        *(column.alias(str(i)) for i, column in enumerate(encoding.inputs()))
    )
    if encoding.width <= dense_columns:
        scaling, variances, axes = _fit_dense(inputs, encoding, k)
    else:
        indexed_df = stage(_index_categories(inputs, encoding))
        scaling, variances, axes = _fit_sparse(
            indexed_df, encoding, k, tolerance, max_passes
        )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])
    return PrincipalAxes(scaling, axes, np.maximum(variances, 0.0))


def add_pca_scores(df: DataFrame, axes: PrincipalAxes) -> DataFrame:
    """Add each row's PCA `scores` and their Euclidean norm, `score_norm`.

    Unseen categories are treated as null, and features dropped during fitting are ignored.
    """
    encoding = axes.encoding
    weights = axes.raw_weights

    @F.arrow_udf("array<double>")
    def project(*inputs):
        scores = _apply_weights(encoding.entries(inputs), weights)
        return to_list_array(scores.T.ravel(), np.full(scores.shape[1], len(scores)))

    squared_norm = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + score * score
    )
    scored_df = df.withColumn("scores", project(*encoding.inputs()))
    return scored_df.withColumn("score_norm", F.sqrt(squared_norm))


def _apply_weights(entries: Entries, weights: np.ndarray) -> np.ndarray:
    """Project every row of a batch onto each column of `weights`.

    Accumulating entry by entry guarantees identical results for identical rows, which a matrix
    product does not.
    """
    scores = np.zeros((weights.shape[1], len(entries[0][1])))
    axis_weights = weights.T.copy()
    for columns, values in entries:
        scores += axis_weights.take(np.atleast_1d(columns), axis=1) * values
    return scores


def _get_presence_indices(encoding: Encoding) -> np.ndarray:
    """Return the raw column index of each encoded column's presence flag."""
    indices = 1 + np.arange(encoding.width)
    return np.where(indices <= len(encoding.minimums), indices, 0)


def _compute_scaling(
    encoding: Encoding, sums: np.ndarray, square_sums: np.ndarray
) -> Scaling:
    feature_sums = sums[-encoding.width :]
    feature_square_sums = square_sums[-encoding.width :]
    means = feature_sums / sums[_get_presence_indices(encoding)]
    return Scaling(
        encoding,
        means,
        np.sqrt((feature_square_sums - means * feature_sums) / (sums[0] - 1)),
    )


def _fit_dense(
    inputs: DataFrame, encoding: Encoding, k: int
) -> tuple[Scaling, np.ndarray, np.ndarray]:
    """Fit the axes by eigendecomposition of the full correlation matrix.

    Integer features sum exactly, so their axes do not depend on how the rows are partitioned.
    """
    raw_width = encoding.raw_width

    def compute_gram_matrix(entries: Entries) -> np.ndarray:
        raw = np.zeros((raw_width, len(entries[0][1])))
        for columns, values in entries:
            raw[columns, np.arange(len(values))] = values
        return raw @ raw.T

    gram = _sum_batch_matrices(inputs, encoding, compute_gram_matrix, raw_width)
    scaling = _compute_scaling(encoding, gram[0], np.diag(gram))
    correlations = scaling.standardized(scaling.standardized(gram).T) / (gram[0, 0] - 1)
    variances, axes = np.linalg.eigh(correlations)
    return scaling, variances[::-1][:k], axes[:, ::-1][:, :k]


def _fit_sparse(
    inputs: DataFrame, encoding: Encoding, k: int, tolerance: float, max_passes: int
) -> tuple[Scaling, np.ndarray, np.ndarray]:
    """Fit the axes by subspace iteration from a random block of up to `2 * k` vectors.

    One-hot columns have clustered eigenvalues, for which plain iteration converges slowly. Each
    step therefore picks the best vectors in the span of the current block, its residuals and the
    previous block, as in Knyazev, "Toward the Optimal Preconditioned Eigensolver" (2001; LOBPCG).
    """
    raw_width = encoding.raw_width
    block_size = min(2 * k, encoding.width)

    def scatter_add(entries: Entries, factors: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(factors), raw_width))
        for columns, values in entries:
            if isinstance(columns, int):
                sums[:, columns] += factors @ values
            else:
                sums += [
                    np.bincount(columns, factor * values, raw_width)
                    for factor in factors
                ]
        return sums.T

    def compute_moments(entries: Entries) -> np.ndarray:
        squared = [(columns, values * values) for columns, values in entries]
        return np.hstack(
            [scatter_add(terms, entries[0][1][None]) for terms in (entries, squared)]
        )

    sums, square_sums = _sum_batch_matrices(inputs, encoding, compute_moments, 2).T
    scaling = _compute_scaling(encoding, sums, square_sums)

    def apply_correlation(vectors: np.ndarray) -> np.ndarray:
        weights = scaling.raw_weights(vectors)
        batch_fn = partial(_compute_cross_products, encoding=encoding, weights=weights)
        cross_products = _sum_batch_matrices(
            inputs, encoding, batch_fn, weights.shape[1]
        )
        return scaling.standardized(cross_products) / (sums[0] - 1)

    basis = _orthonormalize(
        np.random.default_rng(0).normal(size=(encoding.width, block_size))
    )
    products = apply_correlation(basis)
    for n_passes in range(1, max_passes + 1):
        variances, rotation = np.linalg.eigh(basis.T @ products)
        variances = variances[::-1][:block_size]
        rotation = rotation[:, ::-1][:, :block_size]
        axes = basis @ rotation
        residuals = products @ rotation - axes * variances
        max_residual = np.linalg.norm(residuals[:, :k], axis=0).max()
        if max_residual <= tolerance or n_passes == max_passes:
            break
        subspace = np.linalg.qr(
            np.hstack([rotation, np.eye(len(rotation), block_size)])
        )[0]
        basis = basis @ subspace
        products = products @ subspace
        new_vectors = _orthonormalize(residuals - basis @ (basis.T @ residuals))
        new_vectors = _orthonormalize(new_vectors - basis @ (basis.T @ new_vectors))
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, apply_correlation(new_vectors)])
    if max_residual > tolerance:
        logger.warning(
            "After %d passes, an axis is still off by %.1e", n_passes, max_residual
        )
    return scaling, variances[:k], axes[:, :k]


def _index_categories(inputs: DataFrame, encoding: Encoding) -> DataFrame:
    """Replace categories with their level indices to avoid repeating the lookup on every pass."""
    offset = 1 + len(encoding.minimums)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [pa.array(levels, pa.string()) for levels in encoding.levels.values()]
        for batch in batches:
            indices = (
                idx.fill_null(-1)
                for idx in map(pc.index_in, batch.columns[offset:], lookups)
            )
            yield pa.record_batch(
                [*batch.columns[:offset], *indices], batch.schema.names
            )

    dtypes = ("double" if i < offset else "int" for i in range(len(inputs.columns)))
    return inputs.mapInArrow(
        index_partition, ", ".join(map("`{}` {}".format, inputs.columns, dtypes))
    )


def _compute_cross_products(
    entries: Entries, encoding: Encoding, weights: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix of a batch's raw columns by `weights`.

    Numeric and low-cardinality features use dense matrix products. Only high-cardinality features
    use per-row gather and scatter, each restricted to its own columns.
    """
    offset = 1 + 2 * len(encoding.minimums)
    dense = [values for _, values in entries[:offset]]
    dense_columns = [*range(offset)]
    sparse = []
    for (columns, values), levels in zip(
        entries[offset:], encoding.levels.values(), strict=True
    ):
        feature_columns = np.arange(offset, offset + len(levels))
        if len(levels) <= _LOW_CARDINALITY_THRESHOLD:
            dense.extend((columns == feature_columns[:, None]) * values)
            dense_columns.extend(feature_columns)
        else:
            sparse.append((offset, len(levels), columns, np.flatnonzero(values == 0)))
        offset += len(levels)

    raw = np.stack(dense)
    scores = raw.T @ weights[dense_columns]
    for _, _, columns, missing in sparse:
        gathered = weights.take(columns, axis=0)
        gathered[missing] = 0
        scores += gathered
    sums = np.zeros(weights.shape[::-1])
    scores_by_axis = scores.T.copy()
    sums[:, dense_columns] = (raw @ scores).T
    for start, size, columns, missing in sparse:
        indices = columns.astype(np.intp) - start
        indices[missing] = size
        for axis, axis_scores in enumerate(scores_by_axis):
            sums[axis, start : start + size] = np.bincount(indices, axis_scores, size)[
                :size
            ]
    return sums.T


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping directions due to rounding."""
    basis, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return basis[:, singular_values > 1e-6 * singular_values[0]]


def _fit_encoding(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], max_columns: int
) -> Encoding:
    """Collect numeric minimums and categorical levels, dropping constant features."""
    struct_type = "struct<name:string,level:string,low:double,high:double>"

    def to_struct_array(entries: Iterator[tuple]) -> Column:
        structs = (F.struct(*map(F.lit, entry)).cast(struct_type) for entry in entries)
        return F.array(*structs).cast(f"array<{struct_type}>")

    # Deduplicate per feature, as combinations of high-cardinality values are nearly all distinct.
    ranges = to_struct_array((name, None, F.min(name), F.max(name)) for name in numeric)
    categories = to_struct_array(
        (name, F.col(name), None, None) for name in categorical
    )
    stats = (
        df.agg(ranges.alias("entries"))
        .select(F.inline("entries"))
        .unionByName(
            df.select(F.inline(categories)).select("name", "level").distinct(),
            allowMissingColumns=True,
        )
        .orderBy("name", "level")
        .take(max_columns + 1)
    )
    if len(stats) > max_columns:
        raise SchemaError(
            f"The features make over {max_columns} columns; merge rare categories"
        )
    minimums = {row["name"]: row["low"] for row in stats if row["low"] != row["high"]}
    values = {
        name: [row["level"] for row in stats if row["name"] == name]
        for name in categorical
    }
    return Encoding(
        {name: minimums[name] for name in numeric if name in minimums},
        {
            name: [level for level in levels if level is not None]
            for name, levels in values.items()
            if len(levels) > 1
        },
    )


def _sum_batch_matrices(
    inputs: DataFrame,
    encoding: Encoding,
    batch_fn: Callable[[Entries], np.ndarray],
    n_columns: int,
) -> np.ndarray:
    """Sum the matrices that `batch_fn` returns for all batches, with one row per raw column.

    Each task emits its partial sum in chunks of cells. Partial sums are merged in fixed point, as
    integer parts and billionths, so the result does not depend on merge order.
    """
    shape = encoding.raw_width, n_columns

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += batch_fn(encoding.entries(batch.columns))
        chunk_offsets = np.arange(0, sums.size, _CELLS_PER_CHUNK)
        cells = to_list_array(sums.ravel(), np.diff(chunk_offsets, append=sums.size))
        yield pa.record_batch({"slab": chunk_offsets, "cells": cells})

    def sum_chunk(partial_sums: pa.Table) -> pa.Table:
        fractional_parts, integer_parts = np.modf(as_matrix(partial_sums["cells"]))
        billionths = np.rint(fractional_parts * 1e9).sum(axis=0).astype(np.longdouble)
        cells = integer_parts.sum(axis=0, dtype=np.longdouble) + billionths / 1e9
        return pa.table(
            {"slab": partial_sums["slab"][:1], "cells": [cells.astype(float)]}
        )

    schema = "slab long, cells array<double>"
    chunks = (
        inputs.mapInArrow(sum_partition, schema)
        .groupBy("slab")
        .applyInArrow(sum_chunk, schema)
    )
    return (
        pc.list_flatten(chunks.toArrow().sort_by("slab")["cells"])
        .to_numpy()
        .reshape(shape)
    )
