"""Counting quotient filters: compact, exact multisets of 64-bit fingerprints.

A fingerprint is cut into a quotient and a remainder. The quotient is kept as a position: one bit
says whether any fingerprint has it, and one bit per stored remainder whether it is the last with
its quotient. Only remainders take bytes. As both parts are kept whole, filters can be merged and
enlarged without any loss.
"""

from __future__ import annotations

import numpy as np

_HEAD = np.dtype("<u8")


def count(prints: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints in ascending order, and the sum of their counts."""
    times = np.ones(len(prints), np.int64) if times is None else times
    order = np.argsort(prints, kind="stable")
    prints, times = prints[order], times[order]
    first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
    return prints[first], np.add.reduceat(times, first) if len(first) else times


def pack(prints: np.ndarray, times: np.ndarray) -> bytes:
    """A filter of ascending distinct ``prints`` with their counts.

    Counts of 255 or more are kept apart in full, so no count is ever cut off.
    """
    quotient_bits = max(len(prints).bit_length(), 3)
    rest_bits = 64 - quotient_bits
    quotients = prints >> np.uint64(rest_bits)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    last = np.append(quotients[1:] != quotients[:-1], True)[: len(prints)]
    remainders = (prints & np.uint64((1 << rest_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    large = times[times >= 255].astype("<i8")
    parts = (
        np.array([len(prints), quotient_bits], _HEAD),
        np.packbits(occupied),
        np.packbits(last),
        remainders[:, : -(-rest_bits // 8)],
        np.minimum(times, 255).astype(np.uint8),
        large,
    )
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, and their counts."""
    size, quotient_bits = (int(n) for n in np.frombuffer(data, _HEAD, 2))
    rest_bits = 64 - quotient_bits
    width = -(-rest_bits // 8)
    lengths = [(1 << quotient_bits) // 8, -(-size // 8), size * width, size]
    ends = np.cumsum([16, *lengths]).tolist()
    occupied, last, remainders, small = (np.frombuffer(data[a:b], np.uint8) for a, b in zip(ends, ends[1:], strict=False))
    runs = np.cumsum(np.unpackbits(last, count=size)) - np.unpackbits(last, count=size)
    quotients = np.flatnonzero(np.unpackbits(occupied)).astype(np.uint64)[runs]
    whole = np.zeros((size, 8), np.uint8)
    whole[:, :width] = remainders.reshape(size, width)
    times = small.astype(np.int64)
    times[small == 255] = np.frombuffer(data[ends[-1] :], "<i8")
    return quotients << np.uint64(rest_bits) | whole.view("<u8").ravel(), times


class Merger:
    """Adds up many filters; what waits is merged whenever it outgrows what is merged already."""

    def __init__(self) -> None:
        self.merged = count(np.zeros(0, np.uint64))
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, data: bytes) -> None:
        self.waiting.append(unpack(data))
        self.n_waiting += len(self.waiting[-1][0])
        if self.n_waiting > len(self.merged[0]) + (1 << 16):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All fingerprints added so far, ascending, and their counts."""
        parts = [self.merged, *self.waiting]
        self.merged = count(*(np.concatenate([part[i] for part in parts]) for i in (0, 1)))
        self.waiting, self.n_waiting = [], 0
        return self.merged
