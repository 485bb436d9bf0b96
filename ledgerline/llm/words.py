"""Vectorised word hashes and word shingles for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes of text hashed at once; keeps the arrays of one step small.
SLICE_BYTES = 2_000_000
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Everything but ASCII letters and digits and the bytes of non-ASCII letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used as a hash."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SHINGLE_CODES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of about ``SLICE_BYTES``; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[bytes], separators: np.ndarray = WHITE_SPACE):
    """Hash every word of the texts: (hashes in order, index of each text's first word).

    The second array has one more entry than there are texts. ``separators``
    tells for each byte value whether it parts words.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = np.concatenate(([False], ~separators[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum(BYTE_CODES[data] * _powers(BASE, len(data)), dtype=np.uint64)))
        back = _powers(pow(BASE, -1, 2**64), len(data) + 1)
        hashes = mix((sums[ends] - sums[begins]) * back[begins])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(begins, text_starts)


def shingle_sets(texts: Sequence[bytes], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    hashes, first = word_hashes(texts)
    out = []
    with np.errstate(over="ignore"):
        n = max(0, len(hashes) - words + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for i in range(words):
            runs += hashes[i:i + n] * SHINGLE_CODES[i]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                out.append(np.unique(runs[a:b - words + 1]))
            elif b > a:
                short = (hashes[a:b] * SHINGLE_CODES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                out.append(mix(np.array([short], dtype=np.uint64)))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out


def ascii_lower(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; a NULL text is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()
