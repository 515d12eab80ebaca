"""Compute token counts and token ids with a map-side, two-tier lookup.

A small set of pre-tokens makes up most of a corpus. These are encoded once and broadcast as a
compact hash table. Each Python worker caches the remaining pre-tokens locally and calls the
tokenizers library only when both tiers miss. Pre-tokens are never shuffled, and the contents of
the tables do not affect the result.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firmfold.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    pack,
    concat_ranges,
    slices_by_size,
    unpack,
)
from firmfold.llm.pretokens import PreTokenizer
from firmfold.llm.tasks import SLICE_BYTES, annotate, sample_texts, share

# Limit the input per call: the tokenizers library uses a few hundred bytes per output token.
_LIBRARY_CALL_BYTES = 1 << 16
_IDS_PER_ENTRY = 8


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE file in the $TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class TokenLookup:
    """A two-tier lookup for the byte-level BPE tokenizer defined by the JSON file at `path`.

    The file is read on the driver; executors need only the tokenizers library. The broadcast
    table holds the `table_entries` most frequent pre-tokens from up to `sample_size` texts of at
    most `sample_text_bytes`. A worker's cache is reset when it reaches `cache_entries`.
    """

    path: str = field(default_factory=default_vocabulary)
    table_entries: int = 1 << 18
    cache_entries: int = 1 << 20
    sample_size: int = 8000
    sample_text_bytes: int = 1 << 15

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, the token count of each full text as encoded by the tokenizers library.

        No special tokens are added, and one that appears in the text counts as a single token.
        Null or empty texts have 0 tokens. All rows are kept; an existing `n_tokens` is replaced.
        """
        encoder = self.broadcast(docs, with_ids=False)
        return annotate(
            docs,
            lambda texts: {"n_tokens": encoder.value.count(texts)},
            "n_tokens long",
        )

    def broadcast(self, docs: DataFrame, *, with_ids: bool) -> Broadcast:
        """Broadcast an `Encoder` preloaded with the most frequent pre-tokens in `docs`."""
        encoder = Encoder(
            Path(self.path).read_text(encoding="utf-8"), self.cache_entries, with_ids
        )
        pre_tokenizer = encoder.pre_tokenizer
        max_entries = self.table_entries

        def find_most_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _find_frequent_pieces(
                pre_tokenizer, max_entries, batches
            ).to_batches()

        sample = sample_texts(docs, self.sample_size, self.sample_text_bytes)
        encoder.learn(
            sample.mapInArrow(find_most_frequent, "piece binary").toArrow()["piece"]
        )
        return share(docs.sparkSession, encoder)


class Encoder:
    """Encodes batches of texts. Each worker reuses its instance and cache across tasks."""

    def __init__(self, tokenizer_json: str, cache_entries: int, with_ids: bool):
        self.pre_tokenizer = PreTokenizer(
            _get_special_tokens(json.loads(tokenizer_json))
        )
        self._definition = tokenizer_json
        self._cache_entries = cache_entries
        self._with_ids = with_ids
        self._frequent = _PreTokenHashTable(0, with_ids)
        self._cache = _PreTokenHashTable(0, with_ids)
        self._library: _BatchTokenizer | None = None

    def learn(self, pieces: pa.ChunkedArray) -> None:
        """Build the first-tier lookup table from the given distinct pre-tokens."""
        data, offsets = unpack(pieces, np.uint8)
        self._frequent = _PreTokenHashTable(len(pieces), self._with_ids)
        self._frequent.add(
            _keys(data, offsets),
            *_BatchTokenizer(self._definition).encode(pack(data, offsets))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        token_offsets, first_piece_indices, _ = self._look_up(texts)
        return np.diff(token_offsets[first_piece_indices])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        token_offsets, first_piece_indices, tiers = self._look_up(texts)
        ids = np.empty(token_offsets[-1], np.uint32)
        for table, piece_indices, slots in tiers:
            lengths = table.lengths[slots]
            ids[concat_ranges(token_offsets[piece_indices], lengths)] = table.ids[
                concat_ranges(table.starts[slots], lengths)
            ]
        return ids, token_offsets[first_piece_indices]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        """Split the texts into pre-tokens (pieces) and look them up in both tiers.

        Return the per-piece token offsets, the index of each text's first piece, and a
        (table, piece indices, slots) tuple for each tier.
        """
        data, text_offsets = unpack(texts, np.uint8)
        piece_offsets = self.pre_tokenizer.cut(data, text_offsets)
        keys = _keys(data, piece_offsets)
        slots, found = self._frequent.find(keys)
        hits = np.flatnonzero(found)
        misses = np.flatnonzero(~found)
        cache_slots = self._through_cache(
            keys[misses], pack(data, piece_offsets).take(misses)
        )
        lengths = self._frequent.lengths[slots]
        lengths[misses] = self._cache.lengths[cache_slots]
        tiers = [
            (self._frequent, hits, slots[hits]),
            (self._cache, misses, cache_slots),
        ]
        return (
            lengths_to_offsets(lengths),
            np.searchsorted(piece_offsets, text_offsets),
            tiers,
        )

    def _through_cache(self, keys: np.ndarray, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each pre-token, encoding and caching any misses."""
        keys, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        if not self._cache.has_room(len(keys)):
            self._cache = _PreTokenHashTable(
                max(self._cache_entries, len(keys)), self._with_ids
            )
        slots, found = self._cache.find(keys)
        if not found.all():
            self._library = self._library or _BatchTokenizer(self._definition)
            encoded = self._library.encode(pieces.take(first_indices[~found]))
            slots[~found] = self._cache.add(keys[~found], *encoded)
        return slots[inverse]


class _PreTokenHashTable:
    """An open-addressing table from 64-bit pre-token hashes to token counts and optional ids."""

    def __init__(self, capacity: int, with_ids: bool):
        num_slots = 2 << max(capacity - 1, 0).bit_length()
        self._free = capacity
        self._max_ids = _IDS_PER_ENTRY * capacity
        self._keys = np.zeros(num_slots, np.uint64)
        self.lengths = np.zeros(num_slots, np.int32)
        self.starts = np.zeros(num_slots, np.int32) if with_ids else None
        self.ids = np.zeros(0, np.uint32)

    def has_room(self, num_entries: int) -> bool:
        return num_entries <= self._free and len(self.ids) <= self._max_ids

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (or insertion slot, if absent) and a mask of the keys found."""
        mask = len(self._keys) - 1
        slots = (keys >> 1).view(np.int64) & mask
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & mask
            stored_keys[collisions] = probed_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (probed_keys != keys[collisions]) & (probed_keys != 0)
            ]
        return slots, stored_keys != 0

    def add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Insert distinct new keys with their tokens, and return their slots."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            slots[pending] = target_slots = self.find(keys[pending])[0]
            self._keys[target_slots] = keys[pending]
            pending = pending[self._keys[target_slots] != keys[pending]]
        self._free -= len(keys)
        self.lengths[slots] = np.diff(offsets)
        if self.starts is not None:
            self.starts[slots] = len(self.ids) + offsets[:-1]
            self.ids = np.concatenate([self.ids, ids])
        return slots


class _BatchTokenizer:
    """A wrapper around the tokenizers library that encodes many pre-tokens per call."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Regular vocabulary tokens use one character per byte, so length equals byte size.
        sizes = {id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            id_: len(token.content.encode()) for id_, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pre-token independently and return the flattened ids and their offsets."""
        id_chunks = [np.zeros(0, np.uint32)]
        for chunk in slices_by_size(pieces, _LIBRARY_CALL_BYTES):
            strings = (
                pieces[chunk].view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), unpack(pieces, np.uint8)[1]
        )


def _keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a nonzero hash of each pre-token; 0 is reserved for empty slots."""
    return hash_spans(data, offsets[:-1], np.diff(offsets)) | 1


def _get_special_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer is compatible with `PreTokenizer` and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text as it is are supported."
        )
    return [token["content"] for token in added_tokens]


def _find_frequent_pieces(
    pre_tokenizer: PreTokenizer, max_entries: int, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    """Find the most frequent pre-tokens in a stream of texts using bounded memory."""

    def merge_counts(partial_counts: list[pa.Table], top_k: int) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("piece", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.take(np.argsort(-totals["count"].to_numpy())[:top_k])

    partial_counts = [
        pa.schema({"piece": pa.binary(), "count": pa.int64()}).empty_table()
    ]
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], SLICE_BYTES):
            data, offsets = unpack(batch["text"][row_slice], np.uint8)
            piece_counts = pack(data, pre_tokenizer.cut(data, offsets)).value_counts()
            partial_counts.append(pa.table(piece_counts.flatten(), ["piece", "count"]))
            if sum(map(len, partial_counts)) > 3 * max_entries:
                partial_counts = [merge_counts(partial_counts, 2 * max_entries)]
    return merge_counts(partial_counts, max_entries).select(["piece"])
