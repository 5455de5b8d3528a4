"""Hashed word shingles of whole texts, for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from bondlake.llm.rolling import Rolling, mixed

#: Characters of text handled at once.
CHARS_AT_ONCE = 1_000_000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 0x20
#: A well-spread number for each byte, capital ASCII letters as small ones.
_BYTES = mixed(_LOWER + np.uint64(1))


def in_parts(texts: Iterable[str | None], most: int = CHARS_AT_ONCE) -> Iterator[list[str | None]]:
    """Texts in order, in lists of about `most` characters; a longer text ends its list."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t or "")
        if size > most:
            yield part
            part, size = [], 0
    yield part


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, in order, and how many words each text has.

    Words are what lies between ASCII white space, with A-Z in lower case.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    gap = np.concatenate([[True], _SPACE[data]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *map(len, raw)])))
    return Rolling(_BYTES[data]).slices(starts, ends), counts


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes (64 bits) of each text's runs of `size` words.

    A text with fewer words has its whole sequence as one shingle; a text that is null or has no word
    has none.
    """
    words, counts = word_hashes(texts)
    runs = Rolling(words)
    firsts = np.cumsum(counts) - counts
    every = runs.every(size) if len(words) >= size else words[:0]
    return [
        np.unique(every[a : a + n - size + 1]) if n >= size else runs.slices(np.array([a]), np.array([a + n])) if n else words[:0]
        for a, n in zip(firsts.tolist(), counts.tolist())
    ]
