"""Tests for bounded-space best-fit packing: list-based reference checks and round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotline.llm import packing, queries
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows
from tests.support.helpers import collect_row_counts


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield each piece's best-fit offset, tracking the free space of open bins in a list."""
    free_spaces = []
    for length in lengths:
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        yield capacity - space


def expected_pieces(rows, plain_ids, capacity):
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def assert_contiguous_and_get_fills(packed_rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_best_fit_matches_reference(limit):
    lengths = random.Random(limit).choices(range(1, 101), k=2000)
    bins = packing.OpenBins(100, limit)
    assert [bins.place(n)[1] for n in lengths] == list(
        reference_best_fit(lengths, 100, limit)
    )


def test_closes_fullest_bin_first():
    bins = packing.OpenBins(capacity=10, limit=2)
    assert [bins.place(n) for n in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]
    with pytest.raises(ValueError):
        bins.place(11)


def test_packing_preserves_all_tokens_of_edge_case_documents(
    odd_documents, tokenizer, plain_ids
):
    packed_df = packing.pack(
        packing.chunk_documents(odd_documents, tokenizer, 300, 1), 300, streams=3
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_rows
    ]
    assert Counter(actual) == Counter(expected_pieces(EDGE_CASE_ROWS, plain_ids, 300))
    assert max(assert_contiguous_and_get_fills(packed_rows)) <= 300


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id doc_id", "0 piece", "1 + id * id % 90 length"
    )
    baseline_df, repartitioned_df = (
        packing.pack(pieces_df.repartition(n), 100, streams=4) for n in (1, 7)
    )
    assert collect_row_counts(baseline_df) == collect_row_counts(repartitioned_df)


def test_empty_input_returns_no_pieces(no_documents, tokenizer):
    pieces_df = packing.chunk_documents(no_documents, tokenizer, 300, 1)
    assert (
        packing.pack(pieces_df, 300, packing.choose_stream_count(no_documents)).count()
        == 0
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, plain_ids):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, plain_ids, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    sequence_lengths = assert_contiguous_and_get_fills(packed_rows)
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 4096)


def test_null_doc_ids_are_distributed_across_streams_deterministically(spark):
    rows = [(None, 0, 3, checksum) for checksum in range(120)]

    def collect_placements(input_rows):
        pieces_df = create_small_df(
            spark, input_rows, "doc_id long, piece int, length long, checksum long"
        )
        packed_df = packing.pack(pieces_df, 10, streams=4, content=["checksum"])
        return {
            row.checksum: (row.sequence_id, row.offset) for row in packed_df.collect()
        }

    placements = collect_placements(rows)
    assert placements == collect_placements(rows[::-1])
    assert {sequence_id % 4 for sequence_id, _ in placements.values()} == {0, 1, 2, 3}
