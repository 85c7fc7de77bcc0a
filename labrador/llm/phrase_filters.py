"""Exact counts of word sequences in quotient filters that can be merged.

A sequence is packed from the ids of its words into two halves of at most 64 bits. A few rounds
of mixing, which can be undone, spread the packed values evenly, so sequences that look alike do
not crowd in one place. The leading bits of the mixed value say which range holds it, the next
ones (the quotient) where in the filter it lies, and only what is left (the remainder) is stored.
As it is stored whole, nothing is lost: the filter gives back every sequence with its exact count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MOST_WORDS, MOST_ID_BITS = 4, 32
_KEYS = tuple(np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))
_32 = np.uint64(32)


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _noise(values: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    mixed = (values ^ key) * _KEYS[1]
    mixed ^= mixed >> _32
    mixed *= _KEYS[0]
    return (mixed ^ mixed >> _32) & _mask(bits)


@dataclass(frozen=True)
class Packing:
    """How sequences of ``words`` ids of ``id_bits`` bits become mixed values: ``left`` and ``right``."""

    words: int
    id_bits: int

    @property
    def left_bits(self) -> int:
        return -(-self.words // 2) * self.id_bits

    @property
    def right_bits(self) -> int:
        return self.words // 2 * self.id_bits

    def mix(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``ids``: for each place in the sequences the ids there (unsigned 64-bit)."""
        halves = []
        for part in (ids[: -(-self.words // 2)], ids[-(-self.words // 2):]):
            half = part[0].copy()
            for more in part[1:]:
                half = half << np.uint64(self.id_bits) | more
            halves.append(half)
        left, right = halves
        left ^= _noise(right, _KEYS[0], self.left_bits)
        right ^= _noise(left, _KEYS[1], self.right_bits)
        left ^= _noise(right, _KEYS[2], self.left_bits)
        return left, right

    def ids(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """What ``mix`` was given."""
        left = left ^ _noise(right, _KEYS[2], self.left_bits)
        right = right ^ _noise(left, _KEYS[1], self.right_bits)
        left = left ^ _noise(right, _KEYS[0], self.left_bits)
        first = -(-self.words // 2)
        return [half >> np.uint64(self.id_bits * (n - 1 - k)) & _mask(self.id_bits)
                for half, n in ((left, first), (right, self.words - first)) for k in range(n)]


def _cut(values: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` of each value in as few whole bytes as hold them."""
    return values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _uncut(data: bytes, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return out.view("<u8").ravel()


@dataclass
class Counts:
    """Distinct mixed values in order, each with its count."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, count: np.ndarray | None = None) -> Counts:
        """Adds up the counts of equal values; without ``count`` each value counts once."""
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[: len(left)]
        starts = np.flatnonzero(new)
        total = np.diff(np.append(starts, len(left))) if count is None else np.add.reduceat(count[order], starts) if len(starts) else count
        return cls(left[starts], right[starts], total.astype(np.uint64))

    @classmethod
    def merged(cls, parts: list[Counts]) -> Counts:
        return cls.of(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("left", "right", "count")))

    def ranges(self, packing: Packing, known_bits: int, bits: int) -> list[tuple[int, Counts]]:
        """Splits values that share their first ``known_bits`` by the next ``bits``; each part with all its leading bits."""
        place = self.left >> np.uint64(packing.left_bits - known_bits - bits)
        cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
        return [(int(place[a]), Counts(self.left[a:b], self.right[a:b], self.count[a:b])) for a, b in zip(cuts, [*cuts[1:], len(place)])]

    def filter(self, packing: Packing, known_bits: int) -> bytes:
        """A counting quotient filter of values that share their first ``known_bits``.

        Two bit vectors say which quotients occur and where the run of each ends. The remainders
        follow in order, then a byte for each count; counts from 255 on follow in full.
        """
        n, free = len(self.left), packing.left_bits - known_bits
        bits = min(free, max(n, 1).bit_length())
        quotient = self.left >> np.uint64(free - bits) & _mask(bits)
        occurs = np.zeros(1 << bits, bool)
        occurs[quotient.astype(np.int64)] = True
        ends = np.concatenate([quotient[1:] != quotient[:-1], [True]])[:n]
        high = self.count >= 255
        return b"".join([
            np.array([n, high.sum()], "<u8").tobytes(), np.packbits(occurs).tobytes(), np.packbits(ends).tobytes(),
            _cut(self.left & _mask(free - bits), free - bits), _cut(self.right, packing.right_bits),
            np.where(high, 255, self.count).astype(np.uint8).tobytes(), self.count[high].astype("<u8").tobytes()])

    @classmethod
    def read(cls, data: bytes, packing: Packing, known: int, known_bits: int) -> Counts:
        """The values of a filter; ``known`` are the first ``known_bits`` that they share."""
        at = 0

        def take(size: int) -> bytes:
            nonlocal at
            at += size
            return data[at - size: at]

        n, high = (int(v) for v in np.frombuffer(take(16), "<u8"))
        free = packing.left_bits - known_bits
        bits = min(free, max(n, 1).bit_length())
        occurs = np.flatnonzero(np.unpackbits(np.frombuffer(take(-(-(1 << bits) // 8)), np.uint8), count=1 << bits))
        ends = np.unpackbits(np.frombuffer(take(-(-n // 8)), np.uint8), count=n).astype(np.int64)
        quotient = occurs[np.cumsum(ends) - ends].astype(np.uint64)
        low = _uncut(take(n * -(-(free - bits) // 8)), n, free - bits)
        right = _uncut(take(n * -(-packing.right_bits // 8)), n, packing.right_bits)
        count = np.frombuffer(take(n), np.uint8).astype(np.uint64)
        count[count == 255] = np.frombuffer(take(8 * high), "<u8")
        first = np.uint64(known << free) if free < 64 else np.uint64(0)
        return cls(first | quotient << np.uint64(free - bits) | low, right, count)
