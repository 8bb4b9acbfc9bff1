"""Word-shingle sets of texts, and few keys of each set by which all its possible partners are found.

Linked sets differ in a small share of their shingles.  So deal the shingles of a set to segments by their hash, a few
more segments than two linked sets can differ in shingles: then some segments read the same in both.  The hash of a
segment's content is a key.  It stands for several shingles, so sets that share common phrases or a passage hardly ever
meet, however many there are.  The number of segments depends on the sets' size: sizes are cut into bands, and a set whose
partners may lie in the next band has keys for both.

Small sets have single shingles as keys: sorted by hash, the first ones of either set, a few more than can differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wearline.llm.words import WordTable, mix

#: Leading shingles that linked sets surely share.  More of them keep apart rows that share longer passages only.
SPARE = 32
#: Largest set that has single shingles as keys, and segments that larger linked sets share where none are empty.
SMALL, SPARE_SEGMENTS = 64, 16


@dataclass(frozen=True)
class Similarity:
    """Sets link when `whole` * |intersection| >= `part` * |union|; 90 of 100 is a similarity of 0.9."""

    part: int = 90
    whole: int = 100

    def links(self, common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether overlaps suffice, given the sizes of the two sets."""
        return self.whole * common >= self.part * (left + right - common)

    def largest_partner(self, size: int) -> int:
        return size * self.whole // self.part

    def differing(self, sizes: int) -> int:
        """Most shingles in which two linked sets of these summed sizes can differ."""
        return (self.whole - self.part) * sizes // (self.whole + self.part)

    def bands(self, size: int) -> list[int]:
        """The largest size of each band above SMALL in which a set of this size has partners: its own band and the next at most."""
        following = lambda top: self.largest_partner(self.largest_partner(self.largest_partner(top + 1)))
        top = SMALL
        while top < size:
            top = following(top)
        return [top] * (size > SMALL) + [following(top)] * (self.largest_partner(size) > top)


def shingle_sets(table: WordTable, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; fewer words than `width` are one shingle, none give none."""
    hashes, _ = table.window_hashes(width)
    whole = {size: table.window_hashes(size)[0] for size in np.unique(table.counts[table.counts < width]).tolist() if size}
    out = []
    for at, count in zip(table.row_start[:-1].tolist(), table.counts.tolist()):
        out.append(np.unique(hashes[at : at + count - width + 1]) if count >= width else
                   whole[count][at : at + 1] if count else np.zeros(0, np.uint64))
    return out


def leading(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The first shingles of a sorted set: linked sets have SPARE of these in common at least, or all that small sets share.

    At most a share of a set differs from a partner's, so of that share and SPARE more, SPARE cannot differ.
    Sets that are linked with equal sets only have none.
    """
    size = len(shingles)
    if similarity.differing(size + similarity.largest_partner(size)) < 1:
        return shingles[:0]
    shared = -(-size * similarity.part // similarity.whole)
    return shingles[: size - shared + min(SPARE, shared)]


def meeting_keys(shingles: np.ndarray, similarity: Similarity) -> list[tuple[int, np.ndarray]]:
    """Groups of keys of a sorted set, each with a number: a linked set of other content has that many keys of one group too.

    Where the numbers of two linked sets differ, they share as many keys as the larger one says.
    """
    size = len(shingles)
    largest = similarity.largest_partner(size)
    if similarity.differing(size + largest) < 1:
        return []  # links with equal sets only
    groups, single = [], size <= SMALL
    for top in similarity.bands(size):
        segments = similarity.differing(2 * top) + SPARE_SEGMENTS
        segment = (shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        common = len(start) - similarity.differing(size + min(largest, top))
        if common > 0:
            keys = np.sort(mix(np.add.reduceat(mix(shingles, 8), start) ^ mix(segment[start], 9), top))
            more = max(common - SPARE_SEGMENTS, 0)  # the last keys that both sets may do without
            groups.append((common - more, keys[: len(keys) - more]))
        else:  # so many segments are empty that the others may all differ
            single = True
    if single:
        groups.append((min(SPARE, -(-size * similarity.part // similarity.whole)), leading(shingles, similarity)))
    return groups
