"""Exact round-trip tests for directly addressable codes (DAC) and the token store."""

import itertools
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import queries, token_store
from lotline.llm.dac import DacFileReader, encode_file
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


def make_token_file_bytes(ids):
    return b"".join(encode_file([1], [np.array(ids, "<u4").tobytes()]))


class ByteCountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, n_bytes, offset):
        self.bytes_read += n_bytes
        return super().read_at(n_bytes, offset)


@pytest.mark.parametrize("n_symbols", [1, 256, 257, 70_000])
def test_range_reads_round_trip_for_any_level_count(n_symbols):
    rng = np.random.default_rng(n_symbols)
    ids = 3 * rng.permutation(
        np.append(np.arange(n_symbols), rng.zipf(1.3, 5000) % n_symbols)
    )
    dac_reader = DacFileReader(pa.BufferReader(make_token_file_bytes(ids)))
    boundary_ranges = [
        (0, len(ids)),
        (511, 513),
        (512, 1024),
        (len(ids) - 1, len(ids)),
        (len(ids), len(ids)),
    ]
    for start, stop in [
        *boundary_ranges,
        *np.sort(rng.integers(len(ids), size=(200, 2))).tolist(),
    ]:
        assert np.array_equal(dac_reader.ids(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        dac_reader.ids(0, len(ids) + 1)


def test_point_lookup_reads_few_bytes_and_frequent_ids_use_one_chunk():
    ids = 49_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 49_000
    file_bytes = make_token_file_bytes(ids)
    assert len(file_bytes) < 1.7 * len(ids)
    counting_reader = ByteCountingReader(file_bytes)
    dac_reader = DacFileReader(counting_reader)
    rare_position = int(ids.argmin())
    counting_reader.bytes_read = 0
    assert dac_reader.ids(rare_position, rare_position + 1) == [ids[rare_position]]
    assert counting_reader.bytes_read <= 2 + 64 + 8


def test_rejects_truncated_file():
    with pytest.raises(ValueError):
        DacFileReader(pa.BufferReader(make_token_file_bytes(range(600))[:-1]))


def test_edge_case_documents_round_trip_in_order(
    spark, odd_documents, tokenizer, plain_ids, tmp_path
):
    store_dir = tmp_path / "a store"
    token_store.write_token_store(
        odd_documents, str(store_dir), tokenizer, 2, tokens_per_file=50
    )
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        next(store_dir.glob("codes/*.dac")),
        store_dir / "codes" / "000000-00000-lost.dac",
    )

    stored_rows = (
        token_store.read_token_store(spark, str(store_dir)).orderBy("start").collect()
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = [[*plain_ids(text), 2] for _, text in sorted_rows]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == ids
    assert [row.start + row.n_tokens for row in stored_rows] == [
        *itertools.accumulate(map(len, ids))
    ]

    corpus_ids = list(itertools.chain(*ids))
    valid_positions = [0, 0, len(corpus_ids) - 1, *range(1, len(corpus_ids), 997)]
    positions_df = create_small_df(
        spark, zip([*valid_positions, -1, len(corpus_ids), None]), "position long"
    )
    result = token_store.lookup_tokens(positions_df, str(store_dir)).collect()
    assert sorted(map(tuple, result)) == sorted(
        {(pos, corpus_ids[pos]) for pos in valid_positions}
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, no_documents, tokenizer, tmp_path
):
    token_store.write_token_store(no_documents, str(tmp_path), tokenizer, 2)
    assert token_store.read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        token_store.write_token_store(no_documents, str(tmp_path), tokenizer, 2)


def test_sample_corpus_round_trips(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
        == expected
    )
