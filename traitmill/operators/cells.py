"""Spatial partitioning of grouped points into cells small enough for one task.

This is multidimensional range partitioning: a sample of each oversized cell is used only to choose
its split boundaries, and then every point is routed. Bounding boxes are stored as DataFrames and
routing is an equi-join on the parent cell, so neither has to fit on one machine.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from traitmill import settings
from traitmill.functions.draws import seeded_uniform
from traitmill.functions.names import quote_identifier
from traitmill.kernels.splits import LEAF, TreeNodes
from traitmill.operators.joins import Measured, lookup_join, materialize_with_stats

_MIN_CELL_CAPACITY = 16_384
_LEAST_DRAWN, _MOST_DRAWN = 256, 16_384
# Approximate upper bounds on the children per cell at each level, and on their fill factor.
_FAN_OUT, _FILL = 32, 0.75

# Builds a cell's split tree from a sample of its points and the maximum sample size per leaf.
CellSplitter = Callable[[pa.Table, float], TreeNodes]


def axis_names(features: Sequence[str]) -> list[str]:
    """Return the coordinate column name for each feature."""
    return [f"x{i}" for i in range(len(features))]


def coordinate_exprs(features: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast the features to double, aliased to their `axis_names`."""
    return [
        f"double({quote_identifier(name)}) AS x{i}" for i, name in enumerate(features)
    ]


def plan_cell_partitions(spark: SparkSession, n_points: int) -> tuple[int, int]:
    """Return the cell capacity and task count, keeping cells small enough to use every core."""
    n_tasks = settings.task_count(spark, n_points, least_rows=_LEAST_DRAWN)
    # Hash partitioning distributes cells unevenly; extra tasks offset the skew when cells are large.
    n_padded_tasks = min(4 * n_tasks, n_points // (2 * _MIN_CELL_CAPACITY))
    return settings.target_partition_rows(spark, n_points, _MIN_CELL_CAPACITY), max(
        n_tasks, n_padded_tasks
    )


@dataclass(frozen=True)
class CellTree:
    """A spatial partition tree with one table of bounding boxes per level.

    Each table has `cell` and `child` columns, plus `low_<axis>` and `high_<axis>` for every axis.
    """

    axes: Sequence[str]
    levels: Sequence[Measured]

    def place(self, points_df: DataFrame) -> DataFrame:
        """Route each point from its initial `cell` to the leaf cell that contains it."""
        in_bounds = " AND ".join(
            f"{x} > low_{x} AND {x} <= high_{x}" for x in self.axes
        )
        for boxes in self.levels:
            points_df = _route_to_children(points_df, boxes, in_bounds, {})
        return points_df

    def within(self, points_df: DataFrame, radius: str) -> DataFrame:
        """Replicate each point to every leaf cell under its `cell` that lies within `radius`."""
        axis_distances = {
            f"gap_{x}": f"greatest(gap_{x}, low_{x} - {x}, {x} - high_{x})"
            for x in self.axes
        }
        in_radius = f"sqrt({' + '.join(f'pow({dist}, 2)' for dist in axis_distances.values())}) <= {radius}"
        points_df = points_df.selectExpr(
            "*", *(f"0D AS {name}" for name in axis_distances)
        )
        for boxes in self.levels:
            points_df = _route_to_children(points_df, boxes, in_radius, axis_distances)
        return points_df.drop(*axis_distances)


def _route_to_children(
    points_df: DataFrame, boxes: Measured, condition: str, updates: dict[str, str]
) -> DataFrame:
    updates = {"cell": "coalesce(child, cell)", **updates}
    joined_df = lookup_join(points_df, boxes, ["cell"], "left", expr(condition))
    return joined_df.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in points_df.columns)
    )


def build_cell_tree(
    points_df: DataFrame,
    axes: Sequence[str],
    splitter: CellSplitter,
    capacity: int,
    seed: int = settings.SEED,
) -> CellTree:
    """Split each `cell` of materialized points into boxes, targeting at most `capacity` points each.

    Levels are added until every cell is guaranteed to fit in one task. Identical points cannot be
    separated, so the caller must deduplicate them first.
    """

    def split_cell(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        cell_size = sample["count"][0].as_py()
        n_children = min(_FAN_OUT, cell_size / (_FILL * capacity))
        tree = splitter(sample.sort_by("draw"), sample.num_rows / n_children)
        low, high = (corner[tree.feature == LEAF] for corner in tree.boxes(len(axes)))
        columns = {
            "cell": [cell] * len(low),
            "child": [f"{cell}.{n}" for n in range(len(low))],
        }
        for i, x in enumerate(axes):
            columns |= {f"low_{x}": low[:, i], f"high_{x}": high[:, i]}
        # Return no boxes for a cell that cannot be split, leaving it unchanged.
        return pa.table(columns) if len(low) > 1 else pa.table(columns).slice(0, 0)

    bounds_schema = ", ".join(f"low_{x} double, high_{x} double" for x in axes)
    schema = f"cell string, child string, {bounds_schema}"
    spark, levels = points_df.sparkSession, []
    sample_size = min(max(capacity, _LEAST_DRAWN), _MOST_DRAWN)
    while True:
        counts_df = points_df.groupBy("cell").count()
        oversized = materialize_with_stats(
            counts_df.filter(col("count") > capacity), largest=F.max("count")
        )
        if not oversized.n_rows:
            break
        sample_df = (
            lookup_join(points_df, oversized, ["cell"])
            .withColumn("draw", seeded_uniform(seed, "cells", *points_df.columns))
            .filter(col("draw") * col("count") < sample_size)
        )
        n_tasks = settings.task_count(
            spark, oversized.n_rows * sample_size, least_rows=sample_size
        )
        by_cell = sample_df.repartition(n_tasks, "cell").groupBy("cell")
        boxes = materialize_with_stats(by_cell.applyInArrow(split_cell, schema))
        if not boxes.n_rows:
            break
        levels.append(boxes)
        if oversized.facts["largest"] <= settings.rows_per_task(spark):
            break
        points_df = CellTree(axes, [boxes]).place(points_df)
    return CellTree(axes, levels)
