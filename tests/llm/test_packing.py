"""Tests for sequence packing: placement against brute force and lossless token ID round trips."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.packing import Packer, Piece, pack_sum_of_squares
from firmfold.llm.queries import packed_sequences
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table_rows


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 9), max_size=50))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def simulate_placement(level):
        return level_counts - Counter([level]) + Counter([level + length])

    def sum_of_squares(level):
        return sum(
            count**2
            for fill_level, count in simulate_placement(level).items()
            if fill_level < 9
        )

    level_counts = Counter()
    for length in lengths:
        feasible_levels = sorted(
            (level for level in (0, *level_counts) if level + length <= 9), reverse=True
        )
        level_counts = simulate_placement(min(feasible_levels, key=sum_of_squares))
    full, partial = pack_sum_of_squares([Piece(0, 0, length) for length in lengths], 9)
    assert (
        Counter(sum(piece.length for piece in sequence) for sequence in full + partial)
        == level_counts
    )


@pytest.mark.parametrize("top_up", [True, False])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, library_ids, top_up):
    rows = make_edge_case_documents() + [(77, "the same row")] * 300
    packer = Packer(capacity=200, end_id=50256, top_up=top_up, lane_bytes=20_000)
    pieces = packer.pack(
        with_conflicting_columns(create_docs_df(spark, rows), "ids", "offset")
    ).collect()
    assert max(sequence_lengths(pieces)) == 200

    tokenized_docs = [(doc_id, [*library_ids(text), 50256]) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert expected == Counter(
        (doc_id, doc_tokens, *indexed_token)
        for doc_id, start, _, doc_tokens, *_, ids in pieces
        for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
    )


def test_sequences_do_not_depend_on_partitioning_and_can_be_assembled(spark):
    docs_df = create_docs_df(
        spark, [(n % 150, generate_text(n, n % 40)) for n in range(200)]
    )
    packer = Packer(capacity=64, lane_bytes=30_000)
    pieces_df = packer.pack(docs_df)
    assert to_multiset(pieces_df) == to_multiset(packer.pack(docs_df.repartition(5)))

    sequences = {
        row.sequence_id: row for row in packer.assemble(pieces_df, pad_id=9).collect()
    }
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
    assert all(
        row.ids[4 * row.n_tokens :] == as_bytes([9] * (64 - row.n_tokens))
        for row in sequences.values()
    )


def test_packs_sample_corpus_with_minimal_padding(spark, sample_dir, library_ids):
    tokens_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 0]
        for row in read_table_rows(sample_dir, "documents")
    }
    pieces = sorted(packed_sequences(spark, sample_dir).collect())
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and len(lengths) == -(
        -sum(map(len, tokens_by_doc.values())) // 1024
    )

    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        )
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, token_ids in tokens_by_doc.items():
        offsets = list(
            accumulate((piece.length for piece in pieces_by_doc[doc_id]), initial=0)
        )
        assert offsets == [
            *(piece.start for piece in pieces_by_doc[doc_id]),
            len(token_ids),
        ]
