"""A tokenised corpus stored as directly addressable code (DAC) files, with I/O on the executors.

Directory layout::

    codes/    data files in the ``lotline.llm.dac`` format
    written/  Parquet manifest of the files written by committed task attempts
    index/    Parquet: each file's ``name``, ``n_tokens`` and ``start`` (its offset in the corpus)

Each task attempt writes unique file names, and only indexed files are read. A failed or speculative
task can therefore leave an orphaned file but cannot corrupt the store. The directory must be on a
file system accessible to both Spark and PyArrow.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from lotline.llm.dac import DacFileReader, encode_file
from lotline.llm.frames import text_or_empty
from lotline.llm.tokens import ID_TYPE, Tokenizer
from lotline.llm.workers import prepare_workers
from lotline.operators.joins import lookup_join
from lotline.sources.files import Files

# Positions are range-joined to files using buckets of 2**_CELL_BITS tokens.
_CELL_BITS = 20


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer: Tokenizer,
    eos_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenise each document, append ``eos_id``, and write a new store in ``doc_id`` order.

    Files roll over at the first document boundary at or after ``tokens_per_file``, which bounds
    writer and reader memory. Null or empty text is stored as just ``eos_id``. Every row is stored:
    null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = documents.sparkSession
    files = Files(documents.sparkSession)
    if files.names(store_dir):
        raise FileExistsError(f"{store_dir} is not empty")
    codes_uri = files.qualified(f"{store_dir}/codes")
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(codes_uri)
        encode = tokenizer.encoder().encode
        partition_id = TaskContext.get().partitionId()
        encoded_docs = (
            (doc_id.as_py(), ids.as_py() + eos_bytes)
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"]))
        )
        for file_number, (doc_ids, ids, n_tokens) in enumerate(
            _iter_file_batches(encoded_docs, tokens_per_file)
        ):
            name = f"{partition_id:06d}-{file_number:05d}-{uuid4().hex}.dac"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}") as file:
                file.writelines(encode_file(doc_ids, ids))
            entry = {
                "part": partition_id,
                "number": file_number,
                "name": name,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ("doc_id", xxhash64("text"))
    manifest = (
        documents.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_files, "part long, number long, name string, n_tokens long")
    )
    manifest.write.parquet(f"{store_dir}/written")
    _with_file_offsets(spark.read.parquet(f"{store_dir}/written")).write.parquet(
        f"{store_dir}/index"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and packed ``ids``."""
    prepare_workers(spark)
    codes_uri = Files(spark).qualified(f"{store_dir}/codes")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(codes_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['name']}") as file:
                reader = DacFileReader(file)
                (doc_ids, bounds), ids = reader.documents(), reader.ids(
                    0, reader.n_tokens
                )
            offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
                }
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = spark.read.parquet(f"{store_dir}/index").repartition(n_partitions)
    return index.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Return the ``token_id`` at each distinct corpus ``position``, using a few small reads each.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    prepare_workers(spark)
    codes_uri = Files(spark).qualified(f"{store_dir}/codes")

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(codes_uri)
        for batch in batches:
            for (name, start), rows in groupby(
                batch.to_pylist(), itemgetter("name", "start")
            ):
                requested_positions = [row["position"] for row in rows]
                with fs.open_input_file(f"{path}/{name}") as file:
                    reader = DacFileReader(file)
                    ids = [
                        int(reader.ids(pos - start, pos - start + 1)[0])
                        for pos in requested_positions
                    ]
                yield pa.record_batch(
                    {"position": requested_positions, "token_id": ids}
                )

    last_position = col("start") + col("n_tokens") - 1
    buckets = sequence(
        shiftright("start", _CELL_BITS), shiftright(last_position, _CELL_BITS)
    )
    index = spark.read.parquet(f"{store_dir}/index").withColumn(
        "cell", explode(buckets)
    )
    lookups = positions.select(col("position").cast("long")).distinct()
    lookups = lookups.withColumn("cell", shiftright("position", _CELL_BITS))
    return (
        lookup_join(lookups, index, ["cell"], "inner")
        .filter(col("position").between(col("start"), last_position))
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position long, token_id long")
    )


def _iter_file_batches(
    encoded_docs: Iterable[tuple[int | None, bytes]], tokens_per_file: int
) -> Iterator[tuple[list[int | None], list[bytes], int]]:
    doc_ids, ids, n_tokens = [], [], 0
    for doc_id, packed_ids in encoded_docs:
        doc_ids.append(doc_id)
        ids.append(packed_ids)
        n_tokens += len(packed_ids) // ID_TYPE.itemsize
        if n_tokens >= tokens_per_file:
            yield doc_ids, ids, n_tokens
            doc_ids, ids, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, ids, n_tokens


def _with_file_offsets(manifest: DataFrame) -> DataFrame:
    """Compute each file's start offset from cumulative sums within and across partitions."""
    partition_totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number"))
    start = col("before_part") + running_total - col("n_tokens")
    return manifest.join(
        partition_totals.withColumn("before_part", partition_offset), "part"
    ).select("name", "n_tokens", start.alias("start"))


def _open(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
