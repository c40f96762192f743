"""Documents as sets of hashed word shingles, computed in whole arrays."""

from __future__ import annotations

import re
from functools import cache
from itertools import combinations

import numpy as np

_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")
_CHUNK = 1 << 20
_POSITIONS = 1 << 16


def _mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Each 64-bit number scattered over the whole range, differently for each salt."""
    x = values.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@cache
def _weights() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, 0 for whitespace; one for each position; whether a byte is a symbol."""
    of_byte = _mixed(np.arange(256), 1)
    of_byte[[9, 10, 11, 12, 13, 32]] = 0
    is_symbol = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)]) & (of_byte != 0)
    return of_byte, _mixed(np.arange(_POSITIONS), 2) | np.uint64(1), is_symbol


def word_hashes(text: bytes, symbols_apart: bool = False) -> np.ndarray:
    """A hash of each word, A-Z counted as a-z, a bounded piece of text at a time.

    Words stand between whitespace.  With ``symbols_apart``, each ASCII
    character that is neither letter nor digit is a word of its own.
    """
    of_byte, of_position, is_symbol = _weights()
    text, at, hashes = text.lower(), 0, [np.empty(0, np.uint64)]
    while at < len(text):
        space = _WHITESPACE.search(text, min(at + _CHUNK, len(text)))
        end = space.end() if space else len(text)
        piece = np.frombuffer(text, np.uint8, end - at, at)
        weights = of_byte[piece]
        inside = weights != 0
        begins = np.concatenate(([True], ~inside[:-1]))
        if symbols_apart:
            alone = is_symbol[piece]
            begins |= alone | np.concatenate(([False], alone[:-1]))
        starts = np.flatnonzero(inside & begins)
        if len(starts):
            weights = weights[starts[0] :]
            starts = starts - starts[0]
            in_word = np.arange(len(weights)) - np.repeat(starts, np.diff(starts, append=len(weights)))
            hashes.append(np.add.reduceat(weights * of_position[in_word & (_POSITIONS - 1)], starts))
        at = end
    return _mixed(np.concatenate(hashes))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    n = min(width, len(words))
    runs = sum(_mixed(words[k : len(words) - n + 1 + k], 10 + k) for k in range(n))
    return np.unique(_mixed(runs, n))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A power of two of bits, each the parity of the shingles that fall on it.

    There are at least twice as many bits as shingles, so that sketches tell
    sets of any size apart.  Two sketches of one width never differ in more
    bits than their sets do in members.  The halves of a sketch, one XOR the
    other, are the sketch of half the width.
    """
    width = max(128, 1 << (2 * len(shingles)).bit_length())
    bits = np.bincount((_mixed(shingles, 3) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


class LinkKeys:
    """Keys of which any two sets that reach a Jaccard similarity share at least one.

    Two sets of a and b members with ``percent`` of their union in common
    differ in at most (a + b) * (100 - percent) / (100 + percent) members.

    *Small sets.*  While that leaves no room for a member on either side, the
    smaller set lies within the larger.  The larger then lists its subsets of
    the smaller one's size, and both look up one key.

    *Large sets.*  These are cut into segments by hash range, one more than the
    members in which two linked sets may differ, so that one segment at least
    is equal in both.  Each segment has an inverted list.  A segment must match
    as a whole, so a passage that many otherwise different texts quote does not
    bring them together as single shingles would.

    *Spare keys.*  Most linked sets share more than one segment.  Each key comes
    with the number of a set's keys on its level that can be left out.  Left out
    are the set's most frequent ones, by one order of all keys: of the keys that
    two linked sets share, the least frequent then stays in both.  So the lists
    of popular passages shrink to the sets that hold little else.

    Subsets grow in number much faster than segments, but a subset finds little
    else than links, while the sets on a segment's list must be compared.  The
    boundary lies where listing subsets costs more than the comparisons that
    it saves, ``scan_cost`` for each segment.
    """

    def __init__(self, percent: int, scan_cost: int = 16):
        self.percent = percent
        self.small = 0
        while self._only_containment(self.small + 1):
            largest = self.most_members(self.small + 1)
            if self._n_subsets(largest, self.small + 1) > scan_cost * self._segments(largest + 1, largest)[0]:
                break
            self.small += 1

    def most_members(self, size: int) -> int:
        """The size of the largest set that one of ``size`` members can be linked with."""
        return 100 * size // self.percent

    def _differing(self, total: int) -> int:
        return total * (100 - self.percent) // (100 + self.percent)

    def _only_containment(self, size: int) -> bool:
        return all(self._differing(size + b) < b - size + 2 for b in range(size, self.most_members(size) + 1))

    def _n_subsets(self, size: int, small: int) -> int:
        from math import comb

        return sum(comb(size, a) for a in range(1, small + 1) if self.most_members(a) >= size)

    def _segments(self, end: int, start: int) -> tuple[int, int]:
        """How many segments sets of ``start`` to ``end - 1`` members need, and how many may be empty."""
        needed = self._differing(2 * (end - 1)) + 1
        empty = needed * np.exp(-start * self.percent / 100 / needed)
        spare = int(empty + 4 * np.sqrt(empty) + 2)
        return needed + spare, spare

    def _level(self, size: int) -> tuple[int, int, int]:
        """Sizes are cut into levels, each 1.7 times as wide as the last: number, first size, end."""
        start, level = self.small + 1, 0
        while size >= (end := int(start * 1.7) + 1):
            start, level = end, level + 1
        return level, start, end

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The keys of one set."""
        return self.with_spares(shingles)[0]

    def with_spares(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of one set, and for each how many of its level are spare.  A key modulo 64 is its level."""
        size, keys, spares = len(shingles), [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
        scattered = _mixed(shingles, 4)

        def add(found: np.ndarray, level: int, spare: int) -> None:
            found = np.unique(found & np.uint64(2**64 - 64) | np.uint64(level))
            keys.append(found)
            spares.append(np.full(len(found), spare, np.int32))

        for a in range(1, min(size, self.small) + 1):
            if self.most_members(a) >= size:
                chosen = np.array(list(combinations(range(size), a)))
                add(_mixed(scattered[chosen].sum(axis=1, dtype=np.uint64), 5), 63, 0)
        if self.most_members(size) > self.small and size > self.small:
            partner = size
            while partner <= self.most_members(size):  # Once for every level that a larger partner may be in.
                level, start, end = self._level(partner)
                differing = self._differing(size + min(self.most_members(size), end - 1))
                add(*self._segment_keys(shingles, scattered, level, differing, *self._segments(end, start)))
                partner = end
        return np.concatenate(keys), np.concatenate(spares)

    def _segment_keys(self, shingles, scattered, level: int, differing: int, n: int, spare: int) -> tuple[np.ndarray, int, int]:
        segment = ((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(n)))
        content = np.add.reduceat(scattered, starts)
        place = segment[starts]
        empty = n - len(starts)
        if empty > spare:  # so many are empty that these may be all that two sets share
            absent = np.setdiff1d(np.arange(n, dtype=np.uint64), place)
            content, place = np.concatenate((content, np.zeros(len(absent), np.uint64))), np.concatenate((place, absent))
        return _mixed(content + _mixed(place, 100 + level)), level, n - differing - min(empty, spare) - 1
