"""Cuts texts where a byte-level tokenizer always starts a new piece, so that repeated words are encoded once."""

from __future__ import annotations

import re

# A single space with other text behind it always begins a piece of the split pattern.
_CHUNK_START = re.compile(r" (?=\S)")
_LONGEST_KEPT = 48


def chunks(text: str) -> list[str]:
    """The chunks of a text; each but the first has lost the space before it."""
    return _CHUNK_START.split(text)


class ChunkCache(dict):
    """Chunk -> what `encode` makes of it; emptied when it has `size` entries, so its memory is bounded."""

    def __init__(self, encode, size: int = 600_000):
        super().__init__()
        self.encode, self.size = encode, size

    def __missing__(self, chunk: str):
        made = self.encode(chunk)
        if len(chunk) <= _LONGEST_KEPT:
            if len(self) >= self.size:
                self.clear()
            self[chunk] = made
        return made
