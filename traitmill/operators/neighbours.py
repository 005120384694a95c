"""K-nearest-neighbour search within groups, avoiding an all-pairs comparison.

Each group's feature space is partitioned into cells. Searching a row's own cell gives an upper
bound on its neighbour distances, and only the other cells within that radius are then searched.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    row_number,
    sort_array,
    xxhash64,
)

from traitmill.functions.names import quote_identifier
from traitmill.kernels.arrays import to_matrix
from traitmill.kernels.nearest import DISTANCE_TOLERANCE, find_nearest_neighbours
from traitmill.kernels.splits import build_partition_tree
from traitmill.operators.cells import (
    coordinate_exprs,
    axis_names,
    build_cell_tree,
    plan_cell_partitions,
)
from traitmill.operators.joins import apply_by_key, lookup_join, materialize_with_stats
from traitmill.runtime import materialize

_NEIGHBOURS_SCHEMA = "found array<struct<distance double, neighbour_id bigint>>"


def nearest_neighbours(
    df: DataFrame,
    n_rows: int,
    key: str,
    features: Sequence[str],
    group_col: str,
    k: int = 5,
    stretch: float = 1.0,
    query_filter: Column | None = None,
) -> DataFrame:
    """Return each row's `k` nearest neighbours: `key`, `neighbour_rank`, `neighbour_id`, `distance`.

    `df` is scanned twice and must have `n_rows` rows with a unique integer key, finite features and
    an integer group. Neighbours are ranked within the group by Euclidean distance, with ties broken
    by smallest key. `stretch` is the approximation factor: above 1, fewer cells are searched and
    the distance at each rank is at most `stretch` times the exact distance. `query_filter` selects
    the rows to find neighbours for; all rows remain candidate neighbours.
    """
    axes = axis_names(features)
    point_exprs = [
        f"string({quote_identifier(group_col)}) AS cell",
        f"bigint({quote_identifier(key)}) AS id",
        *coordinate_exprs(features),
    ]
    capacity, n_tasks = plan_cell_partitions(df.sparkSession, n_rows)
    reference_points = materialize(
        _limit_duplicate_points(df.selectExpr(*point_exprs), axes, k + 1)
    )
    cell_tree = build_cell_tree(
        reference_points,
        axes,
        lambda sample, limit: build_partition_tree(to_matrix(sample, axes), limit),
        capacity,
    )
    reference_points = (
        materialize(cell_tree.place(reference_points))
        if cell_tree.levels
        else reference_points
    )

    def search(queries: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
            neighbours = _search_cell(cell_queries, cell_points, axes, k, 1 / stretch)
            return cell_queries.select(passthrough_cols).append_column(
                "found", neighbours
            )

        schema = (
            f"{queries.select(*passthrough_cols).schema.toDDL()}, {_NEIGHBOURS_SCHEMA}"
        )
        return apply_by_key(
            queries, reference_points, "cell", search_cell, schema, n_tasks, n_rows
        )

    filtered_df = df if query_filter is None else df.filter(query_filter)
    queries = cell_tree.place(
        filtered_df.selectExpr(*point_exprs, "double('inf') AS radius")
    )
    if not cell_tree.levels:
        return _explode_neighbours(search(queries, ["id"]), key)
    same_cell_matches = materialize(search(queries, ["cell", "id", *axes]))
    probes = same_cell_matches.selectExpr(
        "substring_index(cell, '.', 1) AS cell",
        "cell AS home",
        "id",
        *axes,
        f"coalesce(get(found, {k - 1}).distance, double('inf')) AS radius",
    )
    radius_expr = f"radius * {(1 + DISTANCE_TOLERANCE) / stretch!r}D"
    probes = cell_tree.within(probes, radius_expr).filter("cell != home").drop("home")
    cross_cell_matches = search(
        _filter_by_bounding_box(probes, reference_points, axes, radius_expr), ["id"]
    ).filter("size(found) > 0")
    # A row has at most k candidates from each cell within its radius.
    candidates = (
        same_cell_matches.select("id", "found")
        .unionByName(cross_cell_matches)
        .groupBy("id")
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    return _explode_neighbours(candidates.agg(top_k.alias("found")), key)


def _filter_by_bounding_box(
    probes: DataFrame,
    reference_points: DataFrame,
    axes: Sequence[str],
    radius_expr: str,
) -> DataFrame:
    """Prune probes by distance to the bounding box of a cell's points; outer cells are unbounded."""
    bound_exprs = [
        expr(f"{agg}({x}) AS {agg}_{x}") for x in axes for agg in ("min", "max")
    ]
    squared_distance = " + ".join(
        f"pow(greatest(0D, min_{x} - {x}, {x} - max_{x}), 2)" for x in axes
    )
    boxes = materialize_with_stats(reference_points.groupBy("cell").agg(*bound_exprs))
    return lookup_join(
        probes,
        boxes,
        ["cell"],
        where=expr(f"sqrt({squared_distance}) <= {radius_expr}"),
    )[probes.columns]


def _limit_duplicate_points(
    points: DataFrame, axes: Sequence[str], max_copies: int
) -> DataFrame:
    """Keep the `max_copies` lowest ids per point, since other duplicates cannot be neighbours.

    Spark also applies the limit before the shuffle, so heavily duplicated points do not cause skew.
    """
    window = Window.partitionBy("hash", "cell", *axes).orderBy("id")
    hashed_df = points.withColumn("hash", xxhash64(*axes))
    numbered_df = hashed_df.withColumn("copy", row_number().over(window))
    return numbered_df.filter(col("copy") <= max_copies).drop("hash", "copy")


def _search_cell(
    queries: pa.Table,
    reference_points: pa.Table,
    axes: Sequence[str],
    k: int,
    radius_scale: float,
) -> pa.ListArray:
    offsets = [0] * (queries.num_rows + 1)
    ids = []
    distances = []
    if queries.num_rows and reference_points.num_rows:
        offsets, ids, distances = find_nearest_neighbours(
            to_matrix(queries, axes),
            queries["id"].to_numpy(),
            queries["radius"].to_numpy(),
            to_matrix(reference_points, axes),
            reference_points["id"].to_numpy(),
            k,
            radius_scale,
        )
    fields = [pa.array(distances, pa.float64()), pa.array(ids, pa.int64())]
    pairs = pa.StructArray.from_arrays(fields, ["distance", "neighbour_id"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def _explode_neighbours(neighbours: DataFrame, key: str) -> DataFrame:
    return neighbours.selectExpr(
        "id", "posexplode(found) AS (position, pair)"
    ).selectExpr(
        f"id AS {quote_identifier(key)}",
        "position + 1 AS neighbour_rank",
        "pair.neighbour_id",
        "pair.distance",
    )
