"""Run-length index of a set of texts that repeat much of each other."""

from __future__ import annotations

import numpy as np


def _ranked(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the keys, the first of `rows` that holds each key in this order, and the rows whose key is not the only one of its kind."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    return order, np.maximum.accumulate(np.where(new, rows, 0)), rows[~(new & np.append(new[1:], True))]


class RunIndex:
    """Burrows-Wheeler transform of texts, kept as runs, that tells where each stretch of `length` bytes first stands.

    Texts count in the order given. Equal rows of the transform are one run. Neighbouring rows whose suffixes share
    `length` bytes or more are one match, sampled by the first place where these bytes stand. Both grow with what
    is new in the texts, not with their number.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.sizes = np.array([len(text) for text in texts], "i8")
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        data = np.frombuffer(b"\0".join([*texts, b""]), "u1").astype("i8") + len(texts)
        # Each text ends with a mark of its own, smaller than any byte, so no two suffixes are equal.
        data[self.starts + self.sizes] = np.arange(len(texts))
        step, longest, alike = min(4, length), int(self.sizes.max(initial=0)) + 1, None
        # Up to four bytes make the first key, then each round doubles the bytes that are in order.
        keys, base = data.copy(), len(texts) + 256
        for offset in range(1, step):
            keys *= base
            keys[:-offset] += data[offset:]
        ranks = np.empty(len(keys), "i8")
        order, first, tied = _ranked(keys, np.arange(len(keys)))
        ranks[order] = first
        while step < longest and len(tied):
            if step <= length:
                alike = step, ranks
            # Only rows that are still tied are sorted again.
            places = order[tied]
            after = np.append(ranks, 0)[np.minimum(places + step, len(ranks))]
            again, first, left = _ranked(ranks[places] * (len(ranks) + 1) + after, tied)
            order[tied], ranks = places[again], ranks.copy()
            ranks[places[again]] = first
            tied, step = left, 2 * step
        self._keep_runs(data[order - 1], len(texts))
        self._keep_matches(order, *(alike or (1, ranks)), length)

    def _keep_runs(self, transform: np.ndarray, texts: int) -> None:
        transform = np.where(transform < texts, -1, transform)
        self.run_rows = np.flatnonzero(np.append(True, transform[1:] != transform[:-1]))
        heads, sizes = transform[self.run_rows], np.diff(np.append(self.run_rows, len(transform)))
        # The row that a run's first byte leads to: runs of smaller bytes come first, then earlier runs of the same one.
        by_head = np.argsort(heads, kind="stable")
        self.run_leads = np.empty(len(heads), "i8")
        self.run_leads[by_head] = np.cumsum(sizes[by_head]) - sizes[by_head]

    def _keep_matches(self, order: np.ndarray, step: int, ranks: np.ndarray, length: int) -> None:
        """`ranks` tells stretches of `step` bytes apart; some of them cover `length` bytes."""
        same = np.ones(len(order) - 1, bool)
        for offset in [*range(0, length - step, step), length - step]:
            part = ranks[np.minimum(order + offset, len(ranks) - 1)]
            same &= part[1:] == part[:-1]
        self.match_rows = np.flatnonzero(np.append(True, ~same))
        self.match_places = np.minimum.reduceat(order, self.match_rows)

    def repeats(self) -> list[np.ndarray]:
        """For each text, whether the `length` bytes from each of its places also stand earlier.

        All texts are streamed at once from their last byte to the first, each byte leading to the row of the one before.
        """
        size = int((self.sizes + 1).sum())
        found = np.zeros(size, bool)
        # Searching for the run and match of every single row would take most of the time.
        runs, matches = (np.repeat(np.arange(len(rows), dtype="i4"), np.diff(np.append(rows, size))) for rows in (self.run_rows, self.match_rows))
        steps = self.run_leads - self.run_rows
        text = np.arange(len(self.sizes))
        rows, places = text.copy(), self.starts + self.sizes
        for _ in range(int(self.sizes.max(initial=0))):
            more = places > self.starts[text]
            text, rows, places = text[more], rows[more], places[more] - 1
            rows = rows + steps[runs[rows]]
            found[places] = self.match_places[matches[rows]] < places
        return [found[start : start + size] for start, size in zip(self.starts, self.sizes)]
