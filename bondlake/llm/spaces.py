"""Encoding of texts part by part, as the parts between spaces repeat often."""

from __future__ import annotations

from collections.abc import Callable

#: Parts remembered by one Python worker; beyond it the memory is emptied and filled anew.
MEMO_PARTS = 800_000


class SpacedEncoder:
    """Encodes texts to 32-bit ids in bytes, remembering the ids of every part between spaces.

    Byte-level split patterns attach one space to the visible characters after it, so no match
    crosses a space that a visible character follows. A text in which another white-space
    character, a second space or the end follows some space is encoded whole instead.
    `encode` gives the ids of each text of a list.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._memo: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        memo = self._memo
        if new := [p for p in set(rest) if p not in memo]:
            if any(not p or p[0].isspace() for p in new):
                return self._encode([text])[0]
            if len(memo) > MEMO_PARTS:
                memo.clear()
                new = list(set(rest))
            memo.update(zip(new, self._encode([" " + p for p in new])))
        return b"".join([*(self._encode([head]) if head else ()), *map(memo.__getitem__, rest)])
