"""Hashed words and character n-grams of many texts at once, with numpy."""

from __future__ import annotations

from typing import Iterator

import numpy as np

SPACE = 32
#: Texts are joined and hashed in pieces of about this many bytes, which stay in the processor's cache.
PIECE_BYTES = 1 << 18


def pieces(texts: list[bytes | None], table: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, starts) for runs of texts joined together, bytes mapped by ``table``.

    Every text stands between two spaces of its own, so that nothing crosses
    from one text to the next.  ``starts`` holds the place of each text.
    """
    at = 0
    while at < len(texts):
        joined, starts, size = [], [], 0
        while at < len(texts) and (not joined or size < piece_bytes):
            text = (texts[at] or b"").translate(table)
            joined += [b" ", text, b" "]
            starts.append(size)
            size += len(text) + 2
            at += 1
        yield np.frombuffer(b"".join(joined), np.uint8), np.array(starts)


def _mixed(grams: np.ndarray) -> np.ndarray:
    grams = grams * np.uint32(2654435761)
    return (grams ^ (grams >> np.uint32(15))) * np.uint32(2246822519)


def hashed(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hashes with their places: of 3-grams, of 4-grams and of words.

    Returns (hash, place) three times.  N-grams lie within a word, counting
    the spaces around it; a word's hash is the sum of its 3-grams'.
    """
    b = np.concatenate((buffer, np.full(2, SPACE, np.uint8))).astype(np.uint32)
    letter = b != SPACE
    three = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    inside = np.flatnonzero(letter[1:-1])  # the middle byte belongs to a word
    threes = _mixed(three[inside])
    both = inside[letter[inside + 2]]
    fours = _mixed((three[both] << np.uint32(8)) | b[np.minimum(both + 3, len(b) - 1)])
    if not len(inside):
        return threes, inside, fours, both, threes, inside
    first = np.flatnonzero(~letter[inside])  # a word's first 3-gram starts at the space before it
    return threes, inside, fours, both, np.add.reduceat(threes, first, dtype=np.uint32), inside[first]
