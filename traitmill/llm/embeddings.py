"""Exact near-duplicate grouping of embeddings, using tiled comparison in principal-component order.

Unit vectors are rotated so that their leading coordinates carry the most energy. A pair's cosine
similarity is at most the partial dot product plus the product of the residual norms, so each stage
prunes the rows that can no longer reach the threshold. Tiles are range partitions on the first
coordinate, and tile pairs that are too far apart on it are skipped.

Pruning efficiency depends on the spectrum. For isotropic vectors nearly all tile pairs are
compared, so the work is quadratic, although it stays balanced and bounded per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    mode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from traitmill.llm.documents import repartition_for_compute
from traitmill.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, assign_components
from traitmill.llm.totals import sum_vectors
from traitmill.operators.joins import lookup_join, materialize_with_stats, salted_join
from traitmill.operators.ordering import with_position
from traitmill.runtime import materialize

# Cumulative energy fractions at which the pruning stages end.
_ENERGY_STEPS = (0.5, 0.7, 0.9)
# Allows for rounding error in the bounds, which are computed in single precision.
_BOUND_TOLERANCE = 1e-3
_BLOCK_ROWS = 256
_BANDS_PER_UNIT = 64


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_bytes: int = 2**21
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest ID in the connected component, and `kept` marks rows with that
    ID. Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other, and
    `component_id` is null only if all IDs in the component are null. Other columns are ignored.
    `tile_bytes` does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    values = col("embedding").cast("array<double>")
    is_valid = forall(values, lambda x: F.abs(x) < math.inf) & exists(
        values, lambda x: x != 0
    )
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, values).alias("values")
    )
    dedup_aggs = F.min("vec_id").alias("first_id"), count("*").alias("copies")
    deduped = rows.filter("values IS NOT NULL").groupBy("values").agg(*dedup_aggs)
    deduped = materialize(deduped.withColumn("width", size("values")))

    axes = _Axes.fit(deduped)
    leading_udf = arrow_udf(lambda batch: axes.leading(batch), "double")
    deduped = with_position(
        deduped.withColumn("lead", leading_udf("values")), ["width", "lead"], "node"
    )
    pairs = _build_tile_pairs(
        deduped, math.sqrt(2 - 2 * threshold) + _BOUND_TOLERANCE, tile_bytes
    )
    grouped = repartition_for_compute(pairs, "width", "low", "high").groupBy(
        "width", "low", "high"
    )
    link_counts = grouped.applyInArrow(
        lambda tiles: _compare(tiles, axes, threshold), LINK_COUNTS_SCHEMA
    )

    components = assign_components(
        deduped.select("node", "first_id", "copies", *_vector_hash_columns()),
        link_counts,
    )
    joined = salted_join(
        rows.select("vec_id", *_vector_hash_columns()),
        components,
        ["hash_0", "hash_1"],
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _vector_hash_columns() -> list[Column]:
    return [xxhash64(lit(i), "values").alias(f"hash_{i}") for i in range(2)]


def _build_tile_pairs(vectors: DataFrame, radius: float, tile_bytes: int) -> DataFrame:
    """Replicate each tile's `members` for every candidate tile pair `(low, high)` it belongs to."""
    tile = expr(f"node DIV greatest(1, {tile_bytes} DIV (8 * greatest(width, 16)))")
    vectors = vectors.withColumn("tile", tile)

    def to_band(lead: Column) -> Column:
        return floor(lead * _BANDS_PER_UNIT)

    tile_range = F.min("tile").alias("first"), F.max("tile").alias("last")
    bands = materialize_with_stats(
        vectors.groupBy("width", to_band(col("lead")).alias("band")).agg(*tile_range)
    )
    band_range = to_band(F.min("lead") - radius).alias("near"), to_band(
        F.max("lead") + radius
    ).alias("far")
    tiles = vectors.groupBy("width", "tile")
    matched_bands = lookup_join(
        tiles.agg(*band_range),
        bands,
        ["width"],
        where=expr("band BETWEEN near AND far"),
    )
    partner_range = F.min("first").alias("first"), F.max("last").alias("last")
    members = collect_list(struct("node", "copies", "values")).alias("members")
    return (
        tiles.agg(members)
        .join(
            matched_bands.groupBy("width", "tile").agg(*partner_range),
            ["width", "tile"],
        )
        .withColumn("partner", explode(sequence("first", "last")))
        .select("width", "tile", "members", "partner")
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Axes:
    """Uncentred principal axes, fitted on all unit vectors of the most common length.

    Centring would change cosine similarities, whereas rotation preserves them. Vectors of other
    lengths are not rotated.
    """

    rotation: np.ndarray
    energy: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame) -> "_Axes":
        width = vectors.agg(mode("width", deterministic=True)).first()[0] or 1

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            normalized = _l2_normalize(_to_scaled_matrix(batch["values"]))
            return (normalized.T @ normalized).ravel()

        gram = sum_vectors(
            vectors.filter(vectors.width == width).select("values"),
            compute_gram_matrix,
            width**2,
        )
        energy, rotation = np.linalg.eigh(gram.reshape(width, width))
        return cls(rotation[:, ::-1].copy(), energy[::-1].clip(1e-12))

    def rotate(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize the vectors and project them onto the principal axes."""
        is_fitted = matrix.shape[1] == len(self.energy)
        return (
            _l2_normalize(matrix) @ self.rotation
            if is_fitted
            else _l2_normalize(matrix)
        )

    def leading(self, vectors: pa.ListArray) -> pa.Array:
        """Return the first principal coordinate of each vector."""
        widths = vectors.value_lengths().to_numpy()
        lead = np.empty(len(vectors))
        for width in np.unique(widths):
            lead[widths == width] = self.rotate(
                _to_scaled_matrix(vectors.filter(widths == width))
            )[:, 0]
        return pa.array(lead)

    def steps(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return each pruning stage's coordinates, residual norms and previous residual norms."""
        rotated = self.rotate(matrix).astype(np.float32)
        energy = (
            self.energy
            if matrix.shape[1] == len(self.energy)
            else np.ones(matrix.shape[1])
        )
        ends = np.unique(
            np.searchsorted(energy.cumsum() / energy.sum(), _ENERGY_STEPS) + 1
        )
        residual_norms = [np.linalg.norm(rotated[:, end:], axis=1) for end in ends]
        prev_norms = [np.zeros_like(residual_norms[0]), *residual_norms]
        return [
            np.column_stack(stage)
            for stage in zip(np.hsplit(rotated, ends), residual_norms, prev_norms)
        ]


def _compare(tiles: pa.Table, axes: _Axes, threshold: float) -> pa.Table:
    """Find links within one tile or between two. A pair with a missing tile yields no links."""
    is_self_join = tiles["low"][0] == tiles["high"][0]
    member_lists = tiles["members"].combine_chunks()
    members = member_lists.flatten()
    n_left = len(member_lists[0])
    counter = LinkCounter(
        members.field("node").to_numpy(), members.field("copies").to_numpy()
    )
    matrix = _to_scaled_matrix(members.field("values"))
    norms = np.linalg.norm(matrix, axis=1)
    stages = axes.steps(matrix)
    for left, right in _iter_row_blocks(n_left, len(members), is_self_join):
        left, right = _prune_candidates(
            stages, left, right, threshold - _BOUND_TOLERANCE
        )
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero((cosines >= threshold) & (left[:, None] < right))
        counter.add(left[rows], right[columns])
    return counter.to_table()


def _iter_row_blocks(
    n_left: int, n_total: int, is_self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, n_left, _BLOCK_ROWS):
        left = np.arange(start, min(start + _BLOCK_ROWS, n_left))
        yield left, np.arange(start if is_self_join else n_left, n_total)


def _prune_candidates(
    stages: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """At each stage, drop rows on either side whose upper bounds are all below `threshold`."""
    bounds = None
    for stage in stages:
        # One matrix product adds this stage's dot product and replaces the previous residual bound.
        left_block = stage[left]
        left_block[:, -1] *= -1
        delta = left_block @ stage[right].T
        bounds = delta if bounds is None else bounds + delta
        is_candidate = bounds >= threshold
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left = left[rows]
        right = right[columns]
        bounds = bounds[np.ix_(rows, columns)]
        if not len(left):
            break
    return left, right
