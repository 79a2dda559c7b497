"""Link near-duplicate 64-bit fingerprints by Hamming distance, using an inverted byte index.

Two fingerprints within ``d`` bits differ in at most ``d`` of their 8 bytes, so they co-occur in at
least ``8 - d`` of the (position, byte) posting lists. Matches are counted per pair, and pairs that
reach this threshold become candidates whose exact distance is then verified.

A global index would have only 2,048 posting lists, each growing with the corpus. The index is
therefore built per shard: fingerprints are sharded on a few byte positions, which count towards the
match threshold. The positions are chosen so that every near-duplicate pair shares a shard.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotline.llm.workers import prepare_workers
from lotline.operators.joins import lookup_join
from lotline.sources.scratch import ScratchDir

_FINGERPRINT_BYTES = 8
_MEAN_POSTING_LIST_LENGTH = 2
_PROBE_BATCH_SIZE = 64


def find_spanning_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    scratch: ScratchDir,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``source``/``target`` edges spanning each connected component of near-duplicates.

    ``fingerprints`` has about ``n_fingerprints`` distinct ``fingerprint`` values; the count is only
    used to size the shards. Each task reduces its pairs to a spanning forest, so a large cluster of
    near-duplicates emits no more edges than it has index entries. A task holds at most about twice
    ``block_rows`` fingerprints.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("beyond 7 differing bits, no byte is sure to be shared")
    prepare_workers(fingerprints.sparkSession)
    min_matches = _FINGERPRINT_BYTES - max_distance
    n_key_bytes = math.ceil(
        math.log(max(n_fingerprints / _MEAN_POSTING_LIST_LENGTH, 2), 256)
    )
    n_shard_bytes = min(n_key_bytes, min_matches) - 1
    masks = build_shard_masks(min_matches, n_shard_bytes)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for left, right, n_matches in _count_pair_matches(
            values, tile["mask"].to_numpy(), roots
        ):
            is_candidate = n_shard_bytes + n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            is_near = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            _union_pairs(roots, left[is_near], right[is_near])
        has_edge = values != values[roots]
        return pa.table({"source": values[has_edge], "target": values[roots[has_edge]]})

    n_buckets = max(1, math.ceil(2 * n_fingerprints * len(masks) / block_rows))
    shard_hash = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = (
        fingerprints.select("fingerprint")
        .withColumn("mask", explode(lit(masks).cast("array<long>")))
        .withColumn("bucket", pmod(shard_hash, lit(n_buckets)))
    )
    tiles = _tile_large_buckets(entries, block_rows, scratch)
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        build_spanning_forest, "source long, target long"
    )


def build_shard_masks(min_matches: int, n_shard_bytes: int) -> list[int]:
    """Build masks of ``n_shard_bytes`` bytes so that any ``min_matches`` positions contain one."""
    candidates = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), n_shard_bytes)
    ]
    uncovered = [
        set(matched) for matched in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= matched for matched in uncovered),
        )
        uncovered = [matched for matched in uncovered if not best <= matched]
        mask = bytes(
            0xFF * (position in best) for position in range(_FINGERPRINT_BYTES)
        )
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def _tile_large_buckets(
    entries: DataFrame, block_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Split skewed buckets into blocks and replicate rows into one tile per pair of blocks."""
    n_blocks = ceil(count("*") / block_rows).cast("int").alias("n_blocks")
    skewed_buckets = scratch.save(
        entries.groupBy("bucket").agg(n_blocks).filter(col("n_blocks") > 1)
    )
    blocks_per_bucket = coalesce("n_blocks", lit(1))
    block_id = pmod(F.hash("fingerprint"), blocks_per_bucket)
    return (
        lookup_join(entries, skewed_buckets, ["bucket"])
        .withColumn("other", explode(sequence(lit(0), blocks_per_bucket - 1)))
        .withColumns(
            {"low": least(block_id, "other"), "high": greatest(block_id, "other")}
        )
        .drop("n_blocks", "other")
    )


def _count_pair_matches(
    fingerprints: np.ndarray, masks: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of same-shard row pairs with their number of matching bytes outside the mask.

    Pairs already connected in ``roots`` when their batch is processed are skipped.
    """
    n_rows = len(fingerprints)
    mask_ids = np.unique(masks, return_inverse=True)[1]
    shard_ids = (
        mask_ids * n_rows + np.unique(fingerprints & masks, return_inverse=True)[1]
    )
    rows, positions = np.nonzero(
        masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    byte_values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        rows, positions
    ]
    index_keys = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + byte_values

    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    next_posting = np.argsort(order) + 1
    n_remaining = (
        np.searchsorted(index_keys[order], index_keys, side="right") - next_posting
    )

    batch_bounds = np.searchsorted(
        rows, np.arange(0, n_rows + _PROBE_BATCH_SIZE, _PROBE_BATCH_SIZE)
    )
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        counts = n_remaining[batch]
        left = np.repeat(rows[batch], counts)
        offsets = np.repeat(next_posting[batch] - (np.cumsum(counts) - counts), counts)
        right = postings[np.arange(len(left)) + offsets]
        pair_keys = (left * n_rows + right)[roots[left] != roots[right]]
        unique_pairs, n_matches = np.unique(pair_keys, return_counts=True)
        yield *np.divmod(unique_pairs, n_rows), n_matches


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair in the union-find array ``roots`` in place, with full path compression."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
