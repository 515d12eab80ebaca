"""Pack documents into token sequences with sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned into buckets of bounded size, called lanes, and each lane is packed
online in doc_id order. The result depends only on the input rows, so a retried task produces the
same sequences.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from firmfold.llm.arrays import lengths_to_offsets, pack, run_offsets, slices_by_size
from firmfold.llm.tasks import SLICE_BYTES, sanitized_text
from firmfold.llm.tokens import TokenLookup
from firmfold.session import get_shuffle_partitions

_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""

# Estimated per-row overhead, added to the text size when sizing lanes.
_ROW_BYTES = 256
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A slice of `length` tokens from offset `start`; `document` is an index within the lane."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class Packer:
    """Packs tokenized documents, each terminated by `end_id`, into sequences of `capacity` tokens.

    Each document is split into as many full sequences as possible, and the remainder is placed as
    one piece by `pack_sum_of_squares`. With `top_up`, sequences still open at the end of a lane
    are filled with tokens from the least full ones. This splits some documents further, but leaves
    at most one padded sequence per lane. Each lane holds about `lane_bytes` of text.
    """

    capacity: int = 1024
    end_id: int = 0
    top_up: bool = True
    lane_bytes: int = 8 << 20
    tokens: TokenLookup = field(default_factory=TokenLookup)

    def __post_init__(self):
        if self.capacity < 1:
            raise ValueError("A sequence must have room for at least one token.")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

        `start` is the piece's token offset in its document, and `offset` is that in its sequence.
        `ids` holds the token ids as little-endian uint32. Null or empty text yields only the end
        id. Every row is packed, including duplicates and rows with a null doc_id. Only the doc_id
        and text columns are read.
        """
        texts_df = docs.select(
            col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        total_bytes = (
            texts_df.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[
                0
            ]
            or 1
        )
        num_lanes = math.ceil(total_bytes / self.lane_bytes)
        encoder = self.tokens.broadcast(texts_df, with_ids=True)
        kernel = _LanePacker(
            self.capacity, self.end_id, self.top_up, num_lanes, self.lane_bytes, encoder
        )
        lane = pmod(xxhash64("doc_id", "text"), lit(num_lanes)).cast("int")
        num_partitions = min(
            num_lanes, get_shuffle_partitions(docs.sparkSession, total_bytes)
        )
        partitioned_df = texts_df.withColumn("lane", lane).repartitionById(
            num_partitions, "lane"
        )
        return partitioned_df.sortWithinPartitions("lane", "doc_id", "text").mapInArrow(
            kernel, _PIECES_SCHEMA
        )

    def assemble(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its id, `n_tokens`, padded `ids` and piece `offsets`."""
        # The size of the collected list is bounded by the sequence capacity.
        sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
        token_ids = aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padded_ids = rpad(
            token_ids, 4 * self.capacity, lit(pad_id.to_bytes(4, "little"))
        )
        return pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            padded_ids.alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )


@dataclass(frozen=True)
class _LanePacker:
    """Packs the document batches of one partition, which must be sorted by lane."""

    capacity: int
    end_id: int
    top_up: bool
    lanes: int
    lane_bytes: int
    encoder: Broadcast

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, group in groupby(
            _split_by_lane(batches), lambda batch: batch["lane"][0].as_py()
        ):
            yield from self._pack_lane(group, lane)

    def _pack_lane(
        self, batches: Iterator[pa.RecordBatch], lane: int
    ) -> Iterator[pa.RecordBatch]:
        num_emitted = 0
        # A lane only overflows with many duplicate rows; it is then packed in several chunks.
        for docs in _rebatch_by_bytes(batches, 2 * self.lane_bytes):
            ids, lengths = self._encode(docs["text"].combine_chunks())
            sequences = self._fill(lengths.tolist())
            doc_idx, start, length, seq_idx, offset = np.array(
                sorted(_iter_placements(sequences))
            ).T
            pieces = {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": lengths[doc_idx],
                "sequence_id": (num_emitted + seq_idx) * self.lanes + lane,
                "offset": offset,
                "ids": pack(ids, lengths_to_offsets(length)),
            }
            num_emitted += len(sequences)
            yield from pa.table(pieces).to_batches(_PIECES_PER_BATCH)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        all_ids, lengths = [], []
        for row_slice in slices_by_size(texts, SLICE_BYTES):
            ids, offsets = self.encoder.value.encode(texts[row_slice])
            all_ids.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(all_ids, dtype="<u4"), np.concatenate(lengths)

    def _fill(self, lengths: list[int]) -> list[list[Piece]]:
        pieces = [
            Piece(doc_idx, start, min(self.capacity, length - start))
            for doc_idx, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        full_seqs, open_seqs = pack_sum_of_squares(pieces, self.capacity)
        return full_seqs + (
            _fill_open_sequences(open_seqs, self.capacity) if self.top_up else open_seqs
        )


def pack_sum_of_squares(
    pieces: list[Piece], capacity: int
) -> tuple[list[list[Piece]], list[list[Piece]]]:
    """Pack the pieces online and return the full sequences and the open ones (fullest first).

    `counts[level]` is the number of open sequences holding `level` tokens. Each piece is assigned
    to the fill level, or to a new sequence, that minimizes the sum of squared counts. Ties go to
    the higher level.
    """
    counts = np.zeros(capacity + 1, np.int64)
    by_level: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]
    for piece in pieces:
        source_counts = counts[: capacity - piece.length + 1]
        target_counts = counts[piece.length :]
        source_delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, 4 * len(pieces)
        )
        target_delta = 1 + 2 * target_counts
        # Empty and full sequences do not contribute to the sum of squares.
        source_delta[0] = target_delta[-1] = 0
        level = (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )
        new_level = level + piece.length

        sequence = by_level[level].pop() if level else []
        sequence.append(piece)
        by_level[new_level].append(sequence)
        counts[level] -= level > 0
        counts[new_level] += new_level < capacity
    return by_level.pop(), [
        sequence for group in reversed(by_level) for sequence in group
    ]


def _fill_open_sequences(
    fullest_first: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    pending, packed = deque(fullest_first), []
    while pending:
        sequence = pending.popleft()
        remaining = capacity - sum(piece.length for piece in sequence)
        while remaining and pending:
            doc_idx, start, length = pending[-1].pop()
            num_moved = min(remaining, length)
            sequence.append(Piece(doc_idx, start + length - num_moved, num_moved))
            remaining -= num_moved
            if num_moved < length:
                pending[-1].append(Piece(doc_idx, start, length - num_moved))
            elif not pending[-1]:
                pending.pop()
        packed.append(sequence)
    return packed


def _iter_placements(sequences: list[list[Piece]]) -> Iterator[tuple[int, ...]]:
    for seq_idx, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            yield *piece, seq_idx, offset
            offset += piece.length


def _split_by_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["lane"].to_numpy())):
            yield batch[start:end]


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup documents into tables of about `target_bytes`, regardless of batch boundaries."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            bytes_read = offsets[-1]
            chunk_ids = offsets[:-1] // target_bytes
            for start, end in pairwise(run_offsets(chunk_ids)):
                yield chunk_ids[start], batch[start:end]

    for _, group in groupby(assign_chunk_ids(), lambda item: item[0]):
        yield pa.Table.from_batches([batch for _, batch in group])
