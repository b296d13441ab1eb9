"""Exact near-duplicate detection for embeddings, using tiled comparisons with early pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and moves most
of their norm into the leading dimensions. Tiles accumulate dot products a few dimensions at a time.
The product of the suffix norms bounds the remainder, so most pairs are pruned after a step or two.

Vectors are range-partitioned into blocks along the first axis, and block pairs too far apart to
match are skipped. For isotropic vectors, the number of tiles is still quadratic in the input size.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit

from transitlake.errors import UsageError
from transitlake.llm.arrays import from_binary
from transitlake.llm.links import TILE_LINKS_SCHEMA, TileLinks, build_duplicate_clusters
from transitlake.llm.routing import assign_weighted_partitions, compute_key_offsets
from transitlake.operators.joins import look_up
from transitlake.storage.scratch import materialize, save
from transitlake.tuning import Limit

BLOCK_VECTORS = Limit("spark.transitlake.llm.blockVectors", 8192)
# A vector counts as one row per this many dimensions, which also bounds a block's size in bytes.
_DIMENSIONS_PER_ROW = 512
# Maximum total number of entries in the axis matrices collected on the driver and sent to tasks.
AXIS_ENTRIES = Limit("spark.transitlake.llm.axisEntries", 4096**2)
# Bins per unit length along the first axis, which bounds the size of the block layout.
_NUM_BINS = 256
_STEP_DIMENSIONS = 16
_PANEL_ROWS = 256
# Switch to per-pair evaluation once less than this fraction of a panel's pairs remain candidates.
_SPARSE_THRESHOLD = 0.02
# Well above the rounding error of a cosine similarity computed after rotation.
_TOLERANCE = 1e-9


def embedding_near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Rows are linked if the double-precision cosine similarity of `embedding` is at least `threshold`.
    `component_id` is the lowest ID in the connected component, and rows with that ID are `kept`.

    Null, empty or zero vectors, and those with null or non-finite elements, are never linked, nor
    are vectors of different lengths. Duplicate rows link to each other. `component_id` is null only
    if all IDs in the component are null. Other columns are ignored; empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise UsageError("the threshold must be a cosine")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    element_type, dtype = (
        ("float", np.float32) if is_float32 else ("double", np.float64)
    )
    serialized = arrow_udf(
        _serialize_vectors, "key binary, dimensions int, vector binary"
    )(col("embedding").cast(f"array<{element_type}>"))
    keyed = save(
        vectors.select("vec_id", serialized.alias("packed")).select(
            "vec_id", "packed.*"
        )
    )
    valid_vectors = keyed.rows.filter("key IS NOT NULL")
    distinct_vectors = save(
        valid_vectors.groupBy("key", "dimensions").agg(
            count("*").alias("copies"), F.first("vector").alias("vector")
        )
    )
    axes = _compute_principal_axes(distinct_vectors.rows, dtype)
    binned = save(_with_bins(distinct_vectors.rows, axes, dtype))
    distinct_vectors.discard()
    tile_links = (
        _tiles(binned.rows, threshold)
        .groupBy("dimensions", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, axes, dtype, threshold),
            TILE_LINKS_SCHEMA,
        )
    )
    clusters = build_duplicate_clusters(
        valid_vectors.selectExpr("vec_id AS id", "key", "key AS node"), tile_links
    )
    members = materialize(keyed.rows.selectExpr("vec_id", "key AS node"))
    keyed.discard()
    binned.discard()
    component_id = coalesce("component_id", "vec_id")
    return look_up(members, clusters, "node", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _serialize_vectors(embeddings: pa.Array) -> pa.Array:
    """Serialize each valid vector to bytes with a content hash key; invalid vectors become null."""

    def serialize(embedding: pa.ListScalar) -> tuple | None:
        if not embedding.is_valid:
            return None
        values = embedding.values.to_numpy(zero_copy_only=False)
        if not (np.isfinite(values).all() and values.any()):
            return None
        return hashlib.sha256(values).digest()[:16], len(values), values.tobytes()

    fields = {"key": pa.binary(), "dimensions": pa.int32(), "vector": pa.binary()}
    return pa.array(map(serialize, embeddings), pa.struct(fields))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring can't overflow."""
    values = from_binary(vectors, dtype)[0].reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch], dtype: DTypeLike
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension, yielding each group's rows and unit vectors."""
    for batch in batches:
        dims = batch["dimensions"].to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            yield rows, _l2_normalize(_to_scaled_matrix(rows["vector"], dtype))


def _select_dimensions_to_rotate(distinct_vectors: DataFrame) -> list[int]:
    """Select the most common vector dimensions whose axes fit in the `AXIS_ENTRIES` budget."""
    budget = AXIS_ENTRIES.of(distinct_vectors)
    selected_dims = []
    counts = (
        distinct_vectors.filter(col("dimensions") <= math.isqrt(budget))
        .groupBy("dimensions")
        .count()
    )
    for dim, _ in sorted(
        counts.collect(), key=lambda row: (-row["count"], row.dimensions)
    ):
        if dim**2 <= budget:
            selected_dims.append(dim)
            budget -= dim**2
    return selected_dims


def _project_onto_axes(
    unit_vectors: np.ndarray, axes: dict[int, np.ndarray], first: int | None = None
) -> np.ndarray:
    """Project onto the `first` axes. Without axes, pruning is weaker but no match is missed."""
    basis = axes.get(unit_vectors.shape[1])
    return unit_vectors[:, :first] if basis is None else unit_vectors @ basis[:, :first]


def _compute_principal_axes(
    distinct_vectors: DataFrame, dtype: DTypeLike
) -> dict[int, np.ndarray]:
    """Compute second-moment matrix eigenvectors per vector dimension, largest eigenvalue first."""

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for _, unit_vectors in _group_by_dimension(batches, dtype):
            sums[unit_vectors.shape[1]] += unit_vectors.T @ unit_vectors
        for dim, total in sums.items():
            columns = [np.full(total.size, dim), np.arange(total.size), total.ravel()]
            yield pa.record_batch(columns, names=["length", "cell", "moment"])

    moments = (
        distinct_vectors.filter(
            col("dimensions").isin(_select_dimensions_to_rotate(distinct_vectors))
        )
        .select("dimensions", "vector")
        .mapInArrow(sum_second_moments, "length long, cell long, moment double")
        .groupBy("length", "cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    dims = moments["length"].to_numpy()
    values = moments["moment"].to_numpy()
    return {
        dim: np.linalg.eigh(values[dims == dim].reshape(dim, dim))[1][:, ::-1].copy()
        for dim in set(dims.tolist())
    }


def _with_bins(
    distinct_vectors: DataFrame, axes: dict[int, np.ndarray], dtype: DTypeLike
) -> DataFrame:
    """Add the `bin` of each vector along the first axis."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _group_by_dimension(batches, dtype):
            projection = _project_onto_axes(unit_vectors, axes, first=1).ravel()
            yield rows.append_column(
                "bin", pa.array(np.floor(projection * _NUM_BINS).astype(np.int64))
            )

    return distinct_vectors.mapInArrow(
        assign_bins, f"{distinct_vectors.schema.toDDL()}, bin long"
    )


def _tiles(binned: DataFrame, threshold: float) -> DataFrame:
    """Replicate each vector to every tile (block pair `low`, `high`) where it may have a match."""
    bin_radius = math.ceil(math.sqrt(2 - 2 * threshold) * _NUM_BINS) + 1
    neighbor_window = (
        Window.partitionBy("dimensions")
        .orderBy("bin")
        .rangeBetween(-bin_radius, bin_radius)
    )
    layout = compute_key_offsets(binned, "bin", lit(1), "dimensions").select(
        "*",
        F.min("key_offset").over(neighbor_window).alias("nearest"),
        F.max(expr("key_offset + key_weight - 1"))
        .over(neighbor_window)
        .alias("farthest"),
    )
    block_size = f"greatest({BLOCK_VECTORS.of(binned)} div ceil(dimensions / {_DIMENSIONS_PER_ROW}), 1)"
    return (
        assign_weighted_partitions(binned, layout, block_size, "key")
        .selectExpr(
            "*",
            f"explode(sequence(nearest div {block_size}, farthest div {block_size})) AS other",
        )
        .selectExpr(
            *binned.drop("bin").columns,
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "part > other AS is_high",
        )
    )


def _find_tile_links(
    tile: pa.Table, axes: dict[int, np.ndarray], dtype: DTypeLike, threshold: float
) -> pa.Table:
    """Find the near-duplicate links within one block or between two blocks."""
    tile = tile.sort_by("is_high")
    is_diagonal = tile["low"][0] == tile["high"][0]
    num_low_rows = len(tile) - np.count_nonzero(tile["is_high"].to_numpy())
    unrotated = _to_scaled_matrix(tile["vector"], dtype)
    rotated = _RotatedVectors(_project_onto_axes(_l2_normalize(unrotated), axes))
    links = TileLinks(tile["key"], tile["copies"].to_numpy())
    for row_start in range(0, num_low_rows, _PANEL_ROWS):
        rows = slice(row_start, min(row_start + _PANEL_ROWS, num_low_rows))
        for col_start in range(
            row_start if is_diagonal else num_low_rows, len(tile), _PANEL_ROWS
        ):
            columns = slice(col_start, col_start + _PANEL_ROWS)
            left, right, cosines = rotated.reaching(threshold, rows, columns)
            # Rotation adds rounding error, so recompute borderline pairs from unrotated vectors.
            borderline = np.flatnonzero(cosines < threshold + _TOLERANCE)
            cosines[borderline] = [
                _cosine_similarity(unrotated[left[i]], unrotated[right[i]])
                for i in borderline
            ]
            is_link = (cosines >= threshold) & (left < right)
            links.add(left[is_link], right[is_link])
    return links.table()


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return a @ b / math.sqrt((a @ a) * (b @ b))


class _RotatedVectors:
    """Unit vectors on their principal axes, split into chunks of dimensions with suffix norms."""

    def __init__(self, unit_vectors: np.ndarray) -> None:
        self._steps = []
        sum_squares = np.zeros(len(unit_vectors))
        for start in reversed(range(0, unit_vectors.shape[1], _STEP_DIMENSIONS)):
            chunk = unit_vectors[:, start : start + _STEP_DIMENSIONS].copy()
            self._steps.append((chunk, np.sqrt(sum_squares)))
            sum_squares += np.einsum("ij,ij->i", chunk, chunk)
        self._steps.reverse()

    def reaching(
        self, threshold: float, rows: slice, columns: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and cosines of panel pairs that meet `threshold` within tolerance."""
        steps = iter(self._steps)
        dot_products = 0.0
        cutoff = threshold - _TOLERANCE
        for chunk, suffix_norms in steps:
            dot_products += chunk[rows] @ chunk[columns].T
            is_candidate = (
                dot_products + np.outer(suffix_norms[rows], suffix_norms[columns])
                >= cutoff
            )
            if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
                break
        flat_indices = np.flatnonzero(is_candidate)
        left, right = np.divmod(flat_indices, is_candidate.shape[1])
        left = left + rows.start
        right = right + columns.start
        dot_products = dot_products.ravel()[flat_indices]
        for chunk, suffix_norms in steps:
            if not len(dot_products):
                break
            dot_products += np.einsum("ij,ij->i", chunk[left], chunk[right])
            is_candidate = (
                dot_products + suffix_norms[left] * suffix_norms[right] >= cutoff
            )
            left = left[is_candidate]
            right = right[is_candidate]
            dot_products = dot_products[is_candidate]
        return left, right, dot_products
