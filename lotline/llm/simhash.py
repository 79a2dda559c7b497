"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, xxhash64

from lotline.llm.byte_index import find_spanning_edges
from lotline.llm.frames import text_or_empty, make_unique_column_name
from lotline.llm.workers import prepare_workers
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import top_per_key
from lotline.sources.scratch import ScratchDir

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    documents: DataFrame,
    scratch: ScratchDir,
    shingle_size: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A fingerprint bit is set if
    it is set in over half of the shingles' XXH64 hashes, counting duplicates. Text with fewer than
    ``shingle_size`` words forms one shingle. Blank or null text has fingerprint 0 and is matched
    like any other.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``,
    with no false negatives. ``component_id`` is the smallest non-null id in the connected
    component. Duplicate rows are preserved and other columns are dropped.
    """
    fingerprints, representatives = _compute_fingerprints_and_representatives(
        documents, scratch, shingle_size, max_distance
    )
    # Materialise so the join gets its own shuffle, where partitions skewed by duplicates can be split.
    return lookup_join(
        fingerprints, scratch.save(representatives), ["fingerprint"]
    ).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    scratch: ScratchDir,
    shingle_size: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, even with duplicate rows or non-unique or null ids.
    """
    _, representatives = _compute_fingerprints_and_representatives(
        documents, scratch, shingle_size, max_distance
    )
    key_col = make_unique_column_name(documents, "identity")
    rank_col = make_unique_column_name(documents, "rank")
    # Casting the join key to string lets the join reuse the ranking's shuffle.
    retained_keys = representatives.filter("first = leader").select(
        col("leader").cast("string").alias(key_col)
    )
    deduplicated = top_per_key(
        documents.withColumn(key_col, _document_key().cast("string")),
        [key_col],
        [key_col],
        1,
        rank_col,
    )
    return deduplicated.join(retained_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def compute_fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    ngrams = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _document_key() -> Column:
    """Build a key that distinguishes documents sharing an id and sorts by id with nulls last."""
    id_is_null = col("doc_id").isNull().alias("unnamed")
    return struct(id_is_null, "doc_id", xxhash64("text").alias("text_hash"))


def _compute_fingerprints_and_representatives(
    documents: DataFrame, scratch: ScratchDir, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and the minimum document key of each fingerprint and its component."""
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(documents.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_size) for text in texts],
            pa.int64(),
        )

    fingerprint = fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint")
    fingerprints = scratch.save(
        documents.select(_document_key().alias("identity"), fingerprint)
    )

    # Deduplicate so that later stages process one row per fingerprint.
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    min_keys, n_distinct = scratch.save_counting(min_keys)
    edges = find_spanning_edges(min_keys, n_distinct, max_distance, scratch)
    components = connected_components(edges, scratch).toDF("fingerprint", "component")
    component_min_keys = (
        components.join(min_keys, "fingerprint")
        .groupBy("component")
        .agg(F.min("first"))
    )
    representatives = lookup_join(
        components,
        scratch.save(component_min_keys.toDF("component", "leader")),
        ["component"],
    )
    representative = coalesce("leader", "first").alias("leader")
    return fingerprints, min_keys.join(representatives, "fingerprint", "left").select(
        "fingerprint", "first", representative
    )
