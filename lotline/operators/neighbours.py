"""Exact k-nearest-neighbour search on the Earth's surface, robust to spatial skew.

A fixed-grid join pairs every point in a dense cell with every nearby point. Instead, each cell
emits a limited number of points, those with the lowest ids. Its remaining points are summarised as
one entry with a bounding box and a minimum id, which together give a lower bound on their ranks.
Each subject keeps the entries up to its k-th point. Any cells among those entries are subdivided,
until only points remain. Sparse areas finish in a single iteration.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from lotline.functions.geo import AXES, distance_to_box
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import top_per_key
from lotline.sources.scratch import ScratchDir

_CANDIDATES_PER_CELL = 16
_SUBDIVISION_FACTOR = 4


def find_nearest_neighbours(
    subjects: DataFrame,
    candidates: DataFrame,
    k: int,
    max_distance_m: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Find each subject's ``k`` nearest candidates of the same kind within ``max_distance_m``.

    Both inputs need a unique ``id``, a ``kind`` and a ``position``, and may have other columns. The
    result contains the matched rows as the structs ``subject`` and ``neighbour``, ``distance_m``
    rounded to whole metres, and a 1-based ``rank`` ordered by that distance, then by neighbour id.
    """
    radius = max_distance_m + 1
    cell_size = 2.0 ** math.ceil(math.log2(2 * radius))
    corner_cells = [
        _cell_key(cell_size, offsets)
        for offsets in product((-radius, radius), repeat=len(AXES))
    ]
    frontier = subjects.select(
        struct(*subjects.columns).alias("subject"),
        explode(array_distinct(array(*corner_cells))).alias("parent"),
        lit(max_distance_m).alias("bound"),
    )

    is_cell = col("cell").isNotNull()
    results = []
    pending_points = []
    open_cell_count = None
    while open_cell_count != 0:
        nodes, candidates = _subdivide_cells(candidates, cell_size, scratch)
        cell_size /= _SUBDIVISION_FACTOR
        pairs = lookup_join(frontier, nodes, ["parent"], "inner")
        entries = reduce(
            DataFrame.unionByName, pending_points, _filter_within_bound(pairs)
        )
        top_k, open_cell_count = scratch.save_counting(
            _prune_to_top_k(entries, k, max_distance_m), is_cell
        )

        results.append(top_k.filter(~col("undecided")))
        pending_points = [
            top_k.filter(col("undecided") & ~is_cell).select(*entries.columns)
        ]
        frontier = top_k.filter(is_cell).select(
            "subject", col("cell").alias("parent"), "bound"
        )

    return reduce(DataFrame.union, results).select(
        "subject", "neighbour", "distance_m", "rank"
    )


def _cell_key(cell_size: float, offsets: tuple[int, ...] = (0, 0, 0)) -> Column:
    """Return the cell key of a row's offset position. Power-of-two sizes make cells nest exactly."""
    index_exprs = (
        f"floor((position.{axis} + {offset}) / {cell_size}D) AS {axis}"
        for axis, offset in zip(AXES, offsets)
    )
    return expr(f"struct(kind, {', '.join(index_exprs)})")


def _subdivide_cells(
    points: DataFrame, cell_size: float, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Subdivide cells of ``cell_size``, returning their entries and the points not yet emitted."""
    indexed = points.withColumns(
        {
            "parent": _cell_key(cell_size),
            "cell": _cell_key(cell_size / _SUBDIVISION_FACTOR),
        }
    )
    ranked = top_per_key(indexed, ["cell"], ["id"], _CANDIDATES_PER_CELL + 1, "place")
    is_emitted = col("place") <= _CANDIDATES_PER_CELL

    dense_cells = ranked.filter(~is_emitted).select(
        "cell", col("id").alias("first_withheld")
    )
    dense_cell_points = lookup_join(
        indexed, dense_cells, ["cell"], "inner", spread_by=["id"]
    )
    deferred_points = scratch.save(dense_cell_points.filter("id >= first_withheld"))

    point_nodes = ranked.filter(is_emitted).select(
        "parent",
        "id",
        col("position").alias("low"),
        col("position").alias("high"),
        struct(*points.columns).alias("neighbour"),
    )
    bounding_boxes = deferred_points.groupBy("parent", "cell").agg(
        F.min("id").alias("id"),
        struct(*(F.min(f"position.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"position.{axis}").alias(axis) for axis in AXES)).alias("high"),
    )
    nodes = point_nodes.unionByName(bounding_boxes, allowMissingColumns=True)
    return nodes, deferred_points.select(*points.columns)


def _filter_within_bound(pairs: DataFrame) -> DataFrame:
    distance_m = distance_to_box(col("subject.position"), col("low"), col("high"))
    with_distance = pairs.withColumn("distance_m", floor(distance_m + 0.5).cast("int"))
    within_bound = with_distance.filter("distance_m <= bound")
    return within_bound.select("subject", "distance_m", "id", "neighbour", "cell")


def _prune_to_top_k(entries: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    subject_window = Window.partitionBy("subject_id")
    preceding_window = subject_window.orderBy("distance_m", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_k_points = count("neighbour").over(subject_window) == k
    bound = when(has_k_points, F.max("distance_m").over(subject_window)).otherwise(
        max_distance_m
    )
    return (
        entries.withColumn("subject_id", col("subject.id"))
        .withColumn("rank", (count("neighbour").over(preceding_window) + 1).cast("int"))
        .filter(col("rank") <= k)
        .withColumns(
            {"bound": bound, "undecided": count("cell").over(subject_window) > 0}
        )
    )
