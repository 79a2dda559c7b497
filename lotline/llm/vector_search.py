"""Approximate cosine nearest-neighbour search using an inverted file (IVF) index and adaptive scans.

Each vector is assigned to the inverted list of its nearest centroid. A query scans its nearest list
first, then uses the distance to its k-th neighbour there to prune candidates in the other probed
lists. Lists and their queries are both split into blocks and cogrouped, so an oversized list is
spread across tasks and neither side is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from lotline.llm.dimension_scan import (
    DimensionScan,
    cosine_similarities,
    normalise_rows,
)
from lotline.llm.frames import deterministic_uniform
from lotline.llm.workers import prepare_workers
from lotline.operators.ranking import first_per_key, top_per_key
from lotline.session import create_small_df
from lotline.sources.scratch import ScratchDir

_KMEANS_PASSES = 8
_CALIBRATION_QUERIES = 256
_PAIR_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class _IvfModel:
    centroids: np.ndarray
    n_probes: int
    scan: DimensionScan


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scratch: ScratchDir,
    *,
    target_recall: float = 0.97,
    sample_size: int = 32_768,
    block_rows: int = 2048,
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are dropped. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties are broken by ascending id.

    Every candidate is indexed, but the centroids are fitted on at most ``sample_size`` of them. The
    probe count is calibrated against a brute-force search of that sample to reach ``target_recall``.

    Rows are ignored if the id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one among the candidates. Duplicate ids
    keep the lexicographically smallest vector. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    prepare_workers(spark)
    length_counts = (
        _filter_valid_vectors(candidates)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return create_small_df(
            spark, [], "query_id long, rank int, vec_id long, score double"
        )
    dimensions, n_rows = most_common
    has_expected_length = size("embedding") == dimensions
    queries, candidates = (
        first_per_key(
            _filter_valid_vectors(df).filter(has_expected_length),
            ["vec_id"],
            ["embedding"],
        )
        for df in (queries, candidates)
    )

    sample_key = deterministic_uniform("vec_id")
    sample = (
        candidates.filter(sample_key < 2 * sample_size / n_rows)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    vectors = _to_matrix(sample.toArrow()["embedding"].combine_chunks(), dimensions)
    model = spark.sparkContext.broadcast(
        _fit_ivf_model(normalise_rows(vectors), n_rows, k, target_recall)
    )

    assigned_candidates = scratch.save(
        candidates.withColumn("list", _find_nearest_lists(model, 1)[0])
    )
    # Split oversized lists into blocks of up to about 1.5 times the mean list size to limit skew.
    max_block_rows = math.ceil(1.5 * n_rows / len(model.value.centroids))
    index = _Blocks(assigned_candidates, min(block_rows, max_block_rows), scratch)
    assigned_queries = scratch.save(
        queries.withColumn("lists", _find_nearest_lists(model, model.value.n_probes))
    )

    def search(probes: DataFrame) -> DataFrame:
        return _scan_index(
            _Blocks(probes.drop("lists"), block_rows, scratch), index, model, k
        )

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")

    initial_probes = assigned_queries.withColumns(
        {"list": col("lists")[0], "to_beat": lit(-1.0)}
    )
    initial_matches = scratch.save(select_top_k(search(initial_probes)))
    thresholds = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "to_beat")
    )
    remaining_lists = explode(F.slice("lists", 2, model.value.n_probes))
    bounded_queries = assigned_queries.join(thresholds, "vec_id", "left").fillna(
        -1.0, "to_beat"
    )
    matches = initial_matches.drop("rank").unionByName(
        search(bounded_queries.withColumn("list", remaining_lists))
    )
    return select_top_k(matches).select("query_id", "rank", "vec_id", "score")


class _Blocks:
    """Rows hash-partitioned into blocks of about ``block_rows`` within each ``list``."""

    def __init__(self, df: DataFrame, block_rows: int, scratch: ScratchDir) -> None:
        block_counts = df.groupBy("list").agg(
            ceil(count("*") / block_rows).alias("n_blocks")
        )
        # Safe to broadcast: one row per centroid, so no larger than the model.
        self._counts = broadcast(scratch.save(block_counts.coalesce(1)))
        block_id = pmod(F.hash("vec_id"), col("n_blocks"))
        self._rows = (
            df.join(self._counts, "list").withColumn("block", block_id).drop("n_blocks")
        )

    def facing(self, other: "_Blocks") -> DataFrame:
        """Replicate each row once per block of ``other`` in the same list."""
        other_block_id = explode(sequence(lit(0), col("n_blocks") - 1))
        return (
            self._rows.join(other._counts, "list")
            .withColumn("facing", other_block_id)
            .drop("n_blocks")
        )


def _scan_index(
    queries: _Blocks, index: _Blocks, model: Broadcast, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches from every block of the lists it probes."""

    def scan_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _search_tile(query_table, candidate_table, model.value.scan, k)
        )

    return (
        queries.facing(index)
        .groupBy("list", "block", "facing")
        .cogroup(index.facing(queries).groupBy("list", "facing", "block"))
        .applyInArrow(scan_tile, "query_id long, vec_id long, score double")
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, scan: DimensionScan, k: int
) -> Iterator[pa.Table]:
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    queries, candidates = (
        _to_matrix(table["embedding"].combine_chunks(), len(scan.rotation))
        for table in (query_table, candidate_table)
    )
    query_blocks = scan.column_blocks(queries)
    candidate_blocks = scan.column_blocks(candidates)
    max_sq_distances = 2 - 2 * query_table["to_beat"].to_numpy()
    batch_size = max(1, _PAIR_BATCH_SIZE // len(candidate_ids))
    for start in range(0, len(query_ids), batch_size):
        batch = slice(start, start + batch_size)
        # Request k + 1 because a query may match itself.
        rows, columns = scan.survivors(
            query_blocks[:, batch], candidate_blocks, max_sq_distances[batch], k + 1
        )
        rows += start
        non_self_mask = query_ids[rows] != candidate_ids[columns]
        rows = rows[non_self_mask]
        columns = columns[non_self_mask]
        scores = cosine_similarities(queries[rows], candidates[columns])
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_k = np.lexsort((candidate_ids[columns], -scores, rows))[ranks < k]
        matches = query_ids[rows[top_k]], candidate_ids[columns[top_k]], scores[top_k]
        yield pa.table(matches, ["query_id", "vec_id", "score"])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _find_nearest_lists(model: Broadcast, n_lists: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_lists(embeddings: pa.Array) -> pa.Array:
        centroids = model.value.centroids
        list_ids = _find_nearest_indices(
            normalise_rows(_to_matrix(embeddings, centroids.shape[1])),
            centroids,
            n_lists,
        )
        return pa.array(list(list_ids.astype(np.int32)), pa.list_(pa.int32()))

    return nearest_lists("embedding")


def _fit_ivf_model(
    sample: np.ndarray, n_rows: int, k: int, target_recall: float
) -> _IvfModel:
    """Fit spherical k-means and calibrate the probe count against the sample's exact neighbours."""
    n_lists = min(math.isqrt(n_rows), len(sample) // (8 * k))
    scan = DimensionScan.of(sample.shape[1])
    if n_lists <= 1:
        return _IvfModel(np.zeros((1, sample.shape[1]), np.float32), 1, scan)
    centroids = sample[:n_lists]
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_indices(sample, centroids, 1)[:, 0], sample)
        centroids = normalise_rows(sums[sums.any(axis=1)]) if sums.any() else centroids
    assignments = _find_nearest_indices(sample, centroids, 1)[:, 0]

    calibration_queries = sample[-_CALIBRATION_QUERIES:]
    neighbours = _find_nearest_indices(calibration_queries, sample, k + 1)[:, 1:]
    list_ranks = np.argsort(
        _find_nearest_indices(calibration_queries, centroids, len(centroids)), axis=1
    )
    required_probes = (
        np.take_along_axis(list_ranks, assignments[neighbours], axis=1) + 1
    )
    # Probe more than k lists so a query finds k neighbours even if each list has only one vector.
    n_probes = max(math.ceil(np.quantile(required_probes, target_recall)), k + 1)
    centroids = centroids[np.unique(assignments)]
    return _IvfModel(centroids, min(n_probes, len(centroids)), scan)


def _find_nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates for each unit vector, nearest first."""
    indices = np.empty((len(vectors), k), np.int64)
    batch_size = max(1, _ROW_BATCH_SIZE**2 // len(candidates))
    for start in range(0, len(vectors), batch_size):
        scores = vectors[start : start + batch_size] @ candidates.T
        ranked = (
            scores.argmax(1, keepdims=True)
            if k == 1
            else np.argsort(-scores, stable=True)
        )
        indices[start : start + batch_size] = ranked[:, :k]
    return indices


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)
