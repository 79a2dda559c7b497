"""Exact set membership with a Bloom filter cascade, using only built-in Spark functions.

Based on Larisch et al., "CRLite" (2017). The first level encodes the member keys, the second the
first level's false positives in the universe, the third the members that are false positives of the
second, and so on until a level has no false positives. The first level that rejects a key determines
its membership. Results are exact for keys in the universe, at a few bytes per member.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    every,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from lotline.sources.scratch import ScratchDir

# Later levels have a 1/64 false positive rate, trading slightly more space for far fewer passes.
_LATER_LEVEL_HASH_COUNT = 6


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    n_hashes: int
    words: list[int]

    def lets_through(self, key: Column) -> Column:
        # The JSON is parsed once at planning time and is cheaper to send than one literal per word.
        words = from_json(lit(json.dumps(self.words)), "array<long>")

        def is_bit_set(seed: Column) -> Column:
            bit_index = _bit_index(key, self.depth, seed, len(self.words))
            return bit_get(words[shiftright(bit_index, 6)], bit_index % 64) == 1

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. It is embedded in the query plan, so lookups need no join."""

    levels: tuple[_BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test the key for membership. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.lets_through(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = 64 << 20
) -> BloomCascade:
    """Build a cascade separating the ``key`` values in ``members`` from the rest of ``universe``.

    The universe is scanned twice and never shuffled: the first level is sized to yield only about
    as many false positives as there are members. Null and duplicate keys are ignored. Raise
    ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    levels: list[_BloomLevel] = []

    def add_level(keys: DataFrame, n_keys: int, n_hashes: int) -> Column:
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(f"the cascade needs more than {max_bytes} bytes")
        levels.append(_build_level(keys, len(levels), n_hashes, n_words))
        return levels[-1].lets_through(col("key"))

    with ScratchDir(members.sparkSession, "cascade") as scratch:
        encoded, n_encoded = scratch.save_counting(
            members.select("key").dropna().distinct()
        )
        if not n_encoded:
            return BloomCascade(())
        universe = universe.select("key").dropna()
        n_hashes = math.ceil(math.log2(max(universe.count() / n_encoded, 2)))
        matches = universe.filter(add_level(encoded, n_encoded, n_hashes))
        false_positives, n_false_positives = scratch.save_counting(
            _subtract_keys(matches, encoded)
        )
        while n_false_positives:
            matches = encoded.filter(
                add_level(false_positives, n_false_positives, _LATER_LEVEL_HASH_COUNT)
            )
            encoded = false_positives
            false_positives, n_false_positives = scratch.save_counting(matches)
    return BloomCascade(tuple(levels))


def _subtract_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    tagged = keys.withColumn("kept", lit(True)).union(
        excluded.withColumn("kept", lit(False))
    )
    return (
        tagged.groupBy("key")
        .agg(every("kept").alias("kept"))
        .filter("kept")
        .select("key")
    )


def _bit_index(key: Column, depth: int, seed: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(depth), seed, key), lit(64 * n_words)).cast("int")


def _build_level(
    keys: DataFrame, depth: int, n_hashes: int, n_words: int
) -> _BloomLevel:
    seeded_keys = keys.withColumn("draw", explode(sequence(lit(1), lit(n_hashes))))
    bit_indices = seeded_keys.select(
        _bit_index(col("key"), depth, col("draw"), n_words).alias("place")
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("place") % 64)
    nonzero_words = (
        bit_indices.groupBy(shiftright("place", 6)).agg(bit_or(bit_mask)).toArrow()
    )
    words = [0] * n_words
    for word_index, word in zip(
        nonzero_words[0].to_pylist(), nonzero_words[1].to_pylist()
    ):
        words[word_index] = word
    return _BloomLevel(depth, n_hashes, words)
