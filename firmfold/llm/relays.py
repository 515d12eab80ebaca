"""Executor-side routing of packed fingerprint counts to their hash buckets and back.

Panel, relay and bucket ids have one digit per hop. As in a butterfly network, each hop replaces
the next digit of the sender id with the matching digit of the fingerprint's bucket id. Each relay
aggregates its counts before forwarding them. Totals greater than one return along the same route.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmfold.llm.arrays import (
    filter_offsets,
    pack,
    run_offsets,
    segment_sums,
    totals_by_value,
    unpack,
)

REPORT_SCHEMA = "sender long, receiver long, hashes binary, counts binary"
REPLY_SCHEMA = "asker long, hashes binary, totals binary"


@dataclass(frozen=True)
class Hop:
    """Routing step `number` (zero-based) of `hops`, with at most `radix` receivers per sender.

    Unless `exact` is set, a fingerprint is identified only by its bucket and its low 32 bits.
    """

    number: int
    hops: int
    radix: int
    exact: bool

    @classmethod
    def route(cls, n_panels: int, fan_out: int, *, exact: bool) -> list[Self]:
        """Plan the fewest hops that link `n_panels` panels to as many buckets, or slightly more."""
        if fan_out < 2:
            raise ValueError(
                "A panel must be able to report to at least two receivers."
            )
        hops = next(hops for hops in count(1) if fan_out**hops >= n_panels)
        radix = bisect_left(range(fan_out), n_panels, key=lambda radix: radix**hops)
        return [cls(number, hops, radix, exact) for number in range(hops)]

    def counted_as(self, fingerprints: np.ndarray) -> np.ndarray:
        """Map fingerprints to the hashes used as aggregation keys, which sort by bucket."""
        if self.exact:
            return fingerprints
        return self._scaled(fingerprints) << 32 | fingerprints & 0xFFFFFFFF

    def report(self, panel_id: int, fingerprints: np.ndarray) -> pa.Table:
        """Count a panel's fingerprints and return the counts as `REPORT_SCHEMA` rows."""
        hashes = np.sort(self.counted_as(fingerprints))
        runs = run_offsets(hashes)
        return self._send(panel_id, hashes[runs[:-1]], np.diff(runs))

    def pass_on(self, previous_hop: Self, reports: pa.Table) -> pa.Table:
        """Aggregate a relay's reports from `previous_hop` into `REPORT_SCHEMA` rows to forward."""
        hashes, counts, _ = previous_hop._receive(reports)
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        relay_id = reports["receiver"][0].as_py()
        return self._send(
            relay_id, hashes[order[runs[:-1]]], segment_sums(counts[order], runs)
        )

    def answer(self, reports: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        """Return the totals greater than one to their senders as `REPLY_SCHEMA` rows.

        A bucket computes the totals from `reports`; a relay looks them up in its own `replies`.
        """
        hashes, counts, offsets = self._receive(reports)
        totals = (
            totals_by_value(hashes, counts)
            if replies is None
            else lookup_totals(replies, hashes)
        )
        is_repeated = totals > 1
        offsets = filter_offsets(is_repeated, offsets)
        reply_columns = {
            "asker": reports["sender"],
            "hashes": pack(hashes[is_repeated], offsets),
            "totals": pack(totals[is_repeated], offsets),
        }
        return pa.table(reply_columns).filter(np.diff(offsets) > 0)

    def _send(self, sender_id: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        buckets = (self._scaled(hashes) if self.exact else hashes >> 32).astype(
            np.int64
        )
        stride = self.radix ** (self.hops - 1 - self.number)
        digit_deltas = buckets // stride % self.radix - sender_id // stride % self.radix
        offsets, (hash_type, count_type) = (
            run_offsets(digit_deltas),
            self._packed_types(),
        )
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender_id),
                "receiver": sender_id + stride * digit_deltas[offsets[:-1]],
                "hashes": pack(hashes.astype(hash_type), offsets),
                "counts": pack(counts.astype(count_type), offsets),
            }
        )

    def _receive(self, reports: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hash_type, count_type = self._packed_types()
        hashes, offsets = unpack(reports["hashes"], hash_type)
        if hash_type is np.uint32:
            hashes = hashes | np.uint64(reports["receiver"][0].as_py() << 32)
        return hashes, unpack(reports["counts"], count_type)[0], offsets

    def _packed_types(self) -> tuple[type, type]:
        """Return the dtypes used to serialize hashes and counts.

        The last hop of an approximate count omits the bucket id, which the receiver already knows.
        Only counts aggregated by a relay can be large enough to need 64 bits.
        """
        omit_bucket = not self.exact and self.number == self.hops - 1
        return np.uint32 if omit_bucket else np.uint64, (
            np.int64 if self.number else np.uint32
        )

    def _scaled(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> 32) * self.radix**self.hops >> 32


def lookup_totals(replies: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Look up each hash's total count, defaulting to 1 for hashes missing from `replies`."""
    repeated_hashes = pa.array(unpack(replies["hashes"], np.uint64)[0])
    totals = np.append(unpack(replies["totals"], np.int64)[0], 1)
    return totals[pc.index_in(hashes, repeated_hashes).fill_null(-1).to_numpy()]
