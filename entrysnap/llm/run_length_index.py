"""A run-length compressed index of a text (r-index) for many patterns at once.

The Burrows-Wheeler transform is kept as its runs, and the text position is
sampled only where a run ends. Patterns are streamed through it from their last
byte to their first; for each byte the index tells how far the text matches from
there on, and one place where it does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Never occurs in UTF-8: it separates texts and fills patterns, and matches nothing.
GAP = 255


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[:len(keys)])
    return ranks


class RunLengthIndex:
    """Index of ``text`` (bytes, up to 2**31 of them) for matches of up to 128 bytes."""

    def __init__(self, text: np.ndarray, match: int):
        n = len(text)
        padded = np.concatenate([text, np.full(8, GAP, np.uint8)])
        keys = np.zeros(n, np.uint64)
        for k in range(8):
            keys = keys << np.uint64(8) | padded[k:k + n]
        ranks = _ranks(keys)
        #: For each position a number that positions share if ``match`` bytes agree.
        self.strings = None
        depth = 8
        while depth < 128:
            if 2 * depth >= match > depth:
                self.strings = _ranks(self._pairs(ranks, match - depth))
            if ranks.max(initial=0) == n - 1 and self.strings is not None:
                break
            ranks = _ranks(self._pairs(ranks, depth))
            depth *= 2

        if ranks.max(initial=-1) == n - 1:
            order = np.empty(n, np.int64)
            order[ranks] = np.arange(n)
        else:
            # Positions that still agree keep their order, as those before them do then.
            order = np.argsort(ranks, kind="stable")
        before = text[order - 1]
        ends = np.flatnonzero(np.append(before[1:] != before[:-1], True))
        starts = np.append(0, ends[:-1] + 1)
        by_byte = np.argsort(before[starts], kind="stable")
        self.n = n + 1
        self.start, self.end = starts[by_byte], ends[by_byte] + 1
        self.byte = before[starts][by_byte].astype(np.int64)
        self.sample = order[ends][by_byte]
        self.key = self.byte * self.n + self.start
        self.smaller = np.append(0, np.cumsum(self.end - self.start))
        # The rows of suffixes that start with each byte, and the last one's position.
        self.first = np.searchsorted(np.sort(text), np.arange(257))
        self.last_position = order[np.maximum(self.first[1:] - 1, 0)]

    @staticmethod
    def _pairs(ranks: np.ndarray, shift: int) -> np.ndarray:
        then = np.zeros_like(ranks)
        then[:len(ranks) - shift] = ranks[shift:] + 1
        return ranks * (len(ranks) + 1) + then

    def _step(self, byte: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows before ``row`` that are preceded by ``byte`` end among all
        suffixes starting with it, and the last run of that byte before ``row``."""
        run = np.searchsorted(self.key, byte * self.n + row) - 1
        inside = np.minimum(row, self.end[run]) - self.start[run]
        return np.where((run >= 0) & (self.byte[run] == byte), self.smaller[run] + inside, self.first[byte]), run

    def matches(self, patterns: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each column of ``patterns``, the last first: the column, how many bytes
        from there on match, and a text position where they do.

        A match that breaks is started anew at the byte that broke it, so a length
        can fall short by the few bytes that a longer search would still share."""
        low, high, position, length = (np.zeros(len(patterns), np.int64) for _ in range(4))
        for column in range(patterns.shape[1] - 1, -1, -1):
            byte = patterns[:, column].astype(np.int64)
            new_low, _ = self._step(byte, low)
            new_high, run = self._step(byte, high)
            # The last row stays in sight: either it goes along, or a run ended before it.
            position = np.where(high <= self.end[run], position, self.sample[run]) - 1
            length = length + 1
            anew = new_low >= new_high
            low, high = np.where(anew, self.first[byte], new_low), np.where(anew, self.first[byte + 1], new_high)
            position, length = np.where(anew, self.last_position[byte], position), np.where(anew, 1, length)
            length[(low >= high) | (byte == GAP)] = 0
            yield column, length, position
