"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001):
each chunk is assigned to the fullest open sequence it fits in. When opening a new sequence would
exceed the limit on open sequences, the fullest one is closed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotline.llm.frames import make_unique_column_name
from lotline.llm.tokens import ID_TYPE, Tokenizer
from lotline.llm.workers import prepare_workers

# Each stream leaves one or two sequences underfilled, which is negligible at this stream size.
_DOCUMENTS_PER_STREAM = 32_768


class OpenBins:
    """Tracks up to ``limit`` open sequences, indexed by a bitset of their remaining capacities."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._spaces = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = 0
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a chunk to a sequence and return the sequence number and offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._spaces >> length:
            sequence, free_space = self._take_fullest(at_least=length)
        else:
            if self._n_open == self._limit:
                self._take_fullest(at_least=0)
            sequence = self._n_opened
            free_space = self._capacity
            self._n_opened += 1
        if remaining := free_space - length:
            self._by_space[remaining].append(sequence)
            self._spaces |= 1 << remaining
            self._n_open += 1
        return sequence, self._capacity - free_space

    def _take_fullest(self, at_least: int) -> tuple[int, int]:
        candidate_bits = self._spaces >> at_least
        free_space = at_least + (candidate_bits & -candidate_bits).bit_length() - 1
        sequence = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._n_open -= 1
        return sequence, free_space


def chunk_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and the binary-encoded ``ids``. Null or empty text yields one chunk
    containing ``end_id``. Every row is treated as a document, including duplicates and rows with a
    null id. Other columns are dropped.
    """
    chunk_bytes = capacity * ID_TYPE.itemsize
    starts = F.sequence(lit(1), F.length("ids"), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("ids", start, chunk_bytes))
    return (
        documents.select("doc_id", tokenizer.ids("text", end_id).alias("ids"))
        .select("doc_id", posexplode(chunks).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
            "ids",
        )
    )


def choose_stream_count(documents: DataFrame) -> int:
    """Return a stream count that keeps the work per stream constant as the corpus grows."""
    return max(1, math.ceil(documents.count() / _DOCUMENTS_PER_STREAM))


def pack(
    chunks: DataFrame,
    capacity: int,
    streams: int,
    max_open_bins: int = 256,
    content: Sequence[str] = (),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks are hash-partitioned into ``streams``, each packed independently in hash order. This
    mixes sources, spreads out long documents, and keeps the result deterministic regardless of
    input partitioning or executor loss. If ids can be null or non-unique, pass disambiguating
    columns, such as a checksum, in ``content``. A null length is treated as 0.
    """
    if min(capacity, streams, max_open_bins) < 1:
        raise ValueError("capacity, streams and open_bins must be positive")
    prepare_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    stream_col = make_unique_column_name(chunks, "stream")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch[stream_col].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, max_open_bins)
                sequence, offset = bins.place(length or 0)
                sequence_ids.append(sequence * streams + stream)
                offsets.append(offset)
            yield (
                batch.drop_columns(stream_col)
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    chunk_hash = xxhash64("doc_id", "piece", "length", *content)
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.withColumn(stream_col, pmod(chunk_hash, lit(streams)))
        .repartition(stream_col)
        .sortWithinPartitions(stream_col, chunk_hash, "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
