"""Counts by 64-bit hash, as sorted arrays that readers map into memory.

A table is split into parts by the hashes' leading bits, and each part into
slots of a few keys by the bits after them.  Only the next 32 bits are stored:
two keys are told apart unless they agree in all of these, about one lookup in
a billion.
"""

from __future__ import annotations

import numpy as np

from dockpulse.llm.shared_arrays import SharedArrays

# Keys in a slot, on average.
SLOT_KEYS = 8
# Values from here on are kept beside a table of single bytes.
LARGE = 255
# Parts that a task keeps mapped before it starts afresh; systems allow a process some 65,000 mappings.
OPEN_PARTS = 30_000


def _top(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


class HashTables:
    """Named tables in 2 ** ``bits`` parts each; a value that was never stored reads as 0."""

    def __init__(self, shared: SharedArrays, bits: int):
        self.shared, self.bits = shared, bits
        self._open: dict[str, tuple[np.ndarray, ...] | None] = {}

    def cuts(self, keys: np.ndarray) -> np.ndarray:
        """Where each part begins among sorted keys."""
        return np.searchsorted(_top(keys, self.bits), np.arange(2**self.bits + 1))

    def _places(self, keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Each key's slot within its part, and the 32 bits after it."""
        bits = slots.bit_length() - 1
        rest = keys << np.uint64(self.bits)
        return _top(rest, bits), ((rest << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)

    def save(self, name: str, part: int, keys: np.ndarray, columns: np.ndarray) -> None:
        """Store one part: distinct keys in order, and a row of counts for each column."""
        slots = 1 << max(0, (len(keys) // SLOT_KEYS).bit_length() - 1)
        slot, prints = self._places(keys, slots)
        large = np.flatnonzero(columns.ravel() >= LARGE)
        if len(large) * 16 <= columns.size:
            values, large = np.minimum(columns, LARGE).astype(np.uint8), np.stack([large, columns.ravel()[large]])
        else:
            values, large = columns.astype(np.promote_types(np.uint16, np.min_scalar_type(int(columns.max())))), np.empty((2, 0), np.int64)
        # Wide numbers first, so that all are aligned in the file.
        self.shared.save(f"{name}-{part}", large, np.searchsorted(slot, np.arange(slots + 1)).astype(np.uint32), prints, values)

    def _part(self, name: str) -> tuple[np.ndarray, ...] | None:
        if name not in self._open:
            if len(self._open) >= OPEN_PARTS:
                self._open.clear()
            try:
                self._open[name] = self.shared.load(name)
            except FileNotFoundError:  # no key fell into this part
                self._open[name] = None
        return self._open[name]

    def find(self, name: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The stored counts of each key, one row for each column."""
        order = np.argsort(keys)
        wanted = keys[order]
        new = np.concatenate([[True], wanted[1:] != wanted[:-1]])[:len(keys)]
        wanted = wanted[new]
        found = np.zeros((width, len(wanted)), np.int64)
        cuts = self.cuts(wanted)
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            part = self._part(f"{name}-{number}")
            if part is None:
                continue
            large, starts, prints, values = part
            own = np.arange(cuts[number], cuts[number + 1])
            slot, mark = self._places(wanted[own], len(starts) - 1)
            low, end = starts[slot].astype(np.int64), starts[slot + 1].astype(np.int64)
            last = len(prints) - 1
            # Skip ever fewer of the slot's keys, as long as those skipped are less.
            for step in (1 << bit for bit in reversed(range(int((end - low).max()).bit_length()))):
                ahead = low + (step - 1)
                low += step * ((ahead < end) & (prints[np.minimum(ahead, last)] < mark))
            held = (low < end) & (prints[np.minimum(low, last)] == mark)
            own, at = own[held], low[held]
            for column in range(width):
                value = values[column][at]
                found[column, own] = value
                if large.shape[1]:
                    big = np.flatnonzero(value == LARGE)
                    found[column, own[big]] = large[1][np.searchsorted(large[0], column * len(prints) + at[big])]
        result, number = np.empty((width, len(keys)), np.int64), np.cumsum(new) - 1
        for column, values in zip(result, found):
            column[order] = values[number]
        return result
