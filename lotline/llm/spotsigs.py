"""Document fingerprinting with spot signatures, using only built-in Spark functions.

Follows Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Each signature consists of a very
common anchor word and the chain of content words that follows it. Anchors are frequent in prose
and rare in boilerplate such as menus and lists, so the signature set represents the prose.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    nullif,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotline.llm.frames import let, text_or_empty
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key
from lotline.sources.scratch import ScratchDir

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be
    der die das ein eine ist sind
    le la les un une est sont
    el los las una es son
""".split()

# Other function words in those languages, skipped when building chains.
STOP_WORDS = """
    and as at by for from in it not of on or that this to with
    als auf dem den des für im mit nicht sich und von zu
    au avec dans de du en et par pas pour que qui sur
    al con del lo no para por se y
""".split()

# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor using chains of ``chain_length`` content words at stride ``spot_distance``."""

    anchors: tuple[str, ...] = tuple(ANCHORS)
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 3
    spot_distance: int = 1

    def signatures(self, text: Column | str = "text") -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text.

        Words are lowercased runs of letters, marks and digits. Chains are truncated at the end of
        the text. Text without an anchor falls back to a single hash of its words, or of the raw
        text if it has no words, so the result is never empty. Null is treated as empty text.
        """
        text = text_or_empty(text)

        def compute_signatures(words: Column) -> Column:
            fallback_hash = xxhash64(
                coalesce(nullif(array_join(words, ""), lit("")), text)
            )
            excluded_words = sorted({"", *self.stop_words} - set(self.anchors))
            return let(
                let(
                    F.filter(words, lambda word: ~word.isin(excluded_words)),
                    self._chains,
                ),
                lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
                    array(fallback_hash)
                ),
            )

        words = split(lower(text), r"[^\p{L}\p{M}\p{N}]+")
        return sort_array(array_distinct(let(words, compute_signatures)))

    def _chains(self, words: Column) -> Column:
        anchor_positions = transform(
            words, lambda word, i: when(word.isin(*self.anchors), i)
        )

        def hash_chains(content_words: Column) -> Column:
            def hash_chain(
                anchor_position: Column, n_earlier_anchors: Column
            ) -> Column:
                prev_idx = anchor_position - n_earlier_anchors - 1
                steps = range(1, self.chain_length + 1)
                chain = (
                    get(content_words, prev_idx + step * self.spot_distance)
                    for step in steps
                )
                return xxhash64(words[anchor_position], *chain)

            return transform(array_compact(anchor_positions), hash_chain)

        return let(F.filter(words, lambda word: ~word.isin(*self.anchors)), hash_chains)


def length_partition(size: Column, threshold: float) -> Column:
    """Return a size bucket that differs by at most 1 for sets meeting the Jaccard ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(size) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes rule out ``threshold``."""
    sizes = F.size(left), F.size(right)
    smaller = least(*sizes)
    larger = greatest(*sizes)
    adjacent = (
        length_partition(larger, threshold) - length_partition(smaller, threshold) <= 1
    )
    passes_length_filter = adjacent & (smaller / larger >= threshold)
    jaccard = let(
        F.size(array_intersect(left, right)), lambda n: n / (smaller + larger - n)
    )
    return when(passes_length_filter, jaccard).otherwise(0.0)


def find_matching_groups(
    documents: DataFrame,
    scratch: ScratchDir,
    threshold: float = 0.8,
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its connected component.

    Documents match if the Jaccard similarity of their signatures is at least ``threshold``, with no
    false negatives. Prefix filtering limits comparisons to sets sharing one of their rarest
    signatures within a length partition. Identical sets are deduplicated, and each posting list is
    first compared against one pivot to avoid all-pairs comparison in large near-duplicate clusters.
    Duplicate rows are preserved, null ids are ignored in the minimum, and other columns are dropped.
    """
    doc_signatures = documents.select(
        "doc_id", extractor.signatures().alias("signatures")
    )
    doc_signatures = scratch.save(
        doc_signatures.withColumn("node", md5(col("signatures").cast("string")))
    )
    signature_sets = scratch.save(
        first_per_key(doc_signatures, ["node"], [asc_nulls_last("doc_id")])
    )
    postings = scratch.save(_build_prefix_postings(signature_sets, threshold))

    pivots = postings.groupBy("list").agg(F.min("node").alias("other"))
    pivot_edges = scratch.save(
        _verify_candidates(
            lookup_join(postings, pivots, ["list"]), signature_sets, threshold
        )
    )
    labelled_postings = scratch.save(
        _with_component(postings, connected_components(pivot_edges, scratch))
    )
    cross_edges = _verify_candidates(
        _find_cross_component_pairs(labelled_postings), signature_sets, threshold
    )

    components = connected_components(pivot_edges.union(cross_edges), scratch)
    labelled_docs = _with_component(doc_signatures.drop("signatures"), components)
    component_ids = labelled_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labelled_docs, component_ids, ["component"]).select(
        "doc_id", "component_id"
    )


def _build_prefix_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set, in its own and the next length partition, by a rarest-first signature prefix
    long enough to overlap with any match. Signatures unique to a set count towards that length.
    """
    entries = signature_sets.select(
        "node", F.size("signatures").alias("size"), explode("signatures")
    )
    entries = entries.toDF("node", "size", "signature")
    shared_signatures = entries.groupBy("signature").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    min_overlap = ceil(col("size") * threshold - _EPSILON)
    prefix_length = greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    partition = length_partition(col("size"), threshold)
    return (
        lookup_join(entries, shared_signatures, ["signature"], "inner")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"))
        .select(
            "node",
            "size",
            explode(F.slice("shared", 1, prefix_length)).alias("signature"),
        )
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select("node", xxhash64("partition", "signature").alias("list"))
    )


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate pairs that share a posting list but belong to different components."""
    components = postings.select("list", col("component").alias("later")).distinct()
    node_component_pairs = lookup_join(postings, components, ["list"]).filter(
        col("component") < col("later")
    )
    members = postings.select("list", "component", "node").toDF(
        "list", "later", "other"
    )
    return lookup_join(node_component_pairs, members, ["list", "later"])


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = (
        candidates.filter(col("node") != col("other"))
        .select("node", "other")
        .distinct()
    )
    pairs = pairs.toDF("source", "target")
    for side in ("source", "target"):
        pairs = lookup_join(
            pairs,
            signature_sets.select("node", "signatures").toDF(side, f"of_{side}"),
            [side],
        )
    similarity = pruned_jaccard(col("of_source"), col("of_target"), threshold)
    return pairs.filter(similarity >= threshold).select("source", "target")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))
