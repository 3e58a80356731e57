"""A counting quotient filter with bulk construction and merging.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). The high bits
of a fingerprint (the quotient) select its home slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run at or after that slot. Counts above one are encoded in
counter slots after the remainder. Full fingerprints can be recovered in sorted order, so merging is
lossless.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from vitalframe.llm.texts import sizes_to_element_indices

_MAX_LOAD = 0.95
_HEADER_FORMAT = "<BBI"


@dataclass(frozen=True)
class QuotientFilter:
    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> QuotientFilter:
        """Build a filter from non-negative fingerprints of width ``fingerprint_bits`` (2 to 62)."""
        return cls._from_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing the counts of each fingerprint. The filters may differ in size."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # NumPy's stable sort detects presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        fingerprint_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._from_sorted(
            fingerprints[group_starts],
            np.add.reduceat(counts, group_starts),
            fingerprint_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_index = np.cumsum(self.ends_run) - self.ends_run
        is_used = np.cumsum(self.is_home) > run_index
        quotients = np.flatnonzero(self.is_home)[run_index[is_used]]
        values = self.slots[is_used]
        entry_starts = np.flatnonzero(~self.is_counter[is_used])
        _, slot_offset = sizes_to_element_indices(
            np.diff(entry_starts, append=len(values))
        )
        partial_counts = np.where(
            slot_offset > 0,
            values << np.maximum(slot_offset - 1, 0) * self.remainder_bits,
            1,
        )
        fingerprints = (
            quotients[entry_starts] << self.remainder_bits | values[entry_starts]
        )
        return fingerprints, np.add.reduceat(partial_counts, entry_starts)

    def to_bytes(self) -> bytes:
        """Serialise the filter as a header, plus three metadata bits and a remainder per slot."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        flags = np.packbits([self.is_home, self.ends_run, self.is_counter])
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        return (
            header
            + flags.tobytes()
            + slot_bytes[:, : _bits_to_bytes(self.remainder_bits)].tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flags, packed_slots = np.split(body, [_bits_to_bytes(3 * n_slots)])
        slot_bytes = np.zeros((n_slots, 8), np.uint8)
        slot_bytes[:, : _bits_to_bytes(remainder_bits)] = packed_slots.reshape(
            n_slots, -1
        )
        flags = np.unpackbits(flags, count=3 * n_slots).astype(bool).reshape(3, n_slots)
        return cls(
            quotient_bits, remainder_bits, slot_bytes.view("<i8").ravel(), *flags
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        min_slots = len(counts) + np.count_nonzero(counts > 1)
        quotient_bits = min(
            int(min_slots / _MAX_LOAD).bit_length(), fingerprint_bits - 1
        )
        remainder_bits = fingerprint_bits - quotient_bits
        counter_slots = -(-np.frexp(counts - 1)[1] // remainder_bits)
        entry_index, slot_offset = sizes_to_element_indices(1 + counter_slots)
        counter_digits = (counts[entry_index] - 1) >> np.maximum(
            slot_offset - 1, 0
        ) * remainder_bits
        home_slots = fingerprints[entry_index] >> remainder_bits
        # Linear probing: use the home slot or the slot after the previous value, whichever is later.
        rank = np.arange(len(entry_index))
        positions = np.maximum.accumulate(home_slots - rank) + rank

        n_slots = max(1 << quotient_bits, positions.max(initial=0) + 1)
        slots = np.zeros(n_slots, np.int64)
        is_home, ends_run, is_counter = np.zeros((3, n_slots), bool)
        slots[positions] = np.where(
            slot_offset > 0, counter_digits, fingerprints[entry_index]
        ) & ((1 << remainder_bits) - 1)
        is_home[home_slots] = True
        ends_run[positions] = np.diff(home_slots, append=-1) != 0
        is_counter[positions] = slot_offset > 0
        return cls(quotient_bits, remainder_bits, slots, is_home, ends_run, is_counter)


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8
