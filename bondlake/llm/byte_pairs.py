"""Byte-level BPE encoding and decoding, exact and in time linear in the text.

A piece of text is cut into tokens from the left, always trying the longest token first. Whether two
neighbouring tokens can stand side by side in the result of the merges depends on the two alone, so
it is looked up in a memo; where no token fits, the last one is taken back and shortened. This gives
the ids that repeated lowest-rank merging gives, without its quadratic worst case. The longest tokens
come from an Aho-Corasick automaton over the piece's bytes, written as Latin-1 characters.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from bondlake.llm.spaces import SpacedEncoder

#: How the rank files' tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Neighbouring token pairs remembered; beyond it the memory is emptied and filled anew.
MEMO_PAIRS = 1_000_000


class BytePairs:
    """Encoder and decoder for one table of ranks (token bytes to id, lower ids merged first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._beyond = max(self.tokens) + 2
        self._findall = regex.compile(pattern).findall
        self._fits: dict[tuple[int, int], bool] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for i in sorted(self.tokens):
            self._split(i)
        self._shorter = {i: next(self._prefixes(i), None) for i in self._halves}
        self._automaton = ahocorasick.Automaton()
        for i in self._halves:
            self._automaton.add_word(self.tokens[i].decode("latin-1"), (i, len(self.tokens[i])))
        self._automaton.make_automaton()
        self._fits.clear()

    def _prefixes(self, i: int) -> Iterator[int]:
        """The tokens that merging can form and that begin token i, longest first."""
        token = self.tokens[i]
        for n in range(len(token) - 1, 0, -1):
            if (p := self.ranks.get(token[:n])) in self._halves:
                yield p

    def _split(self, i: int) -> None:
        """Find the two tokens whose merge gives token i; one that no merge gives stays out."""
        token = self.tokens[i]
        if len(token) == 1:
            self._halves[i] = (i, i)
            return
        for left in self._prefixes(i):
            right = self.ranks.get(token[len(self.tokens[left]) :])
            if right in self._halves and self._side_by_side(left, right):
                self._merged[left, right] = i
                self._halves[i] = (left, right)
                return

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that form the two tokens."""
        limit = self._beyond
        while True:
            if self._merged.get((left, right), limit) < limit:
                return False
            a, b = self._halves[left], self._halves[right]
            whole_left, whole_right = a[0] == a[1] == left, b[0] == b[1] == right
            if whole_left and whole_right:
                return True
            # Undo the later of the two tokens' last merges; what met at the border then had until
            # that merge to join.
            if whole_right or not whole_left and left > right:
                limit, left = left, a[1]
            else:
                limit, right = right + 1, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if (i := self.ranks.get(piece)) is not None:
            return [i]
        longest = [0] * len(piece)
        for end, (i, n) in self._automaton.iter(piece.decode("latin-1")):
            longest[end - n + 1] = i
        if len(self._fits) > MEMO_PAIRS:
            self._fits.clear()
        fits, tokens, shorter = self._fits, self.tokens, self._shorter
        out: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + len(tokens[token])
            if not dead[end]:
                ok = not out
                if out:
                    pair = (out[-1], token)
                    ok = fits.get(pair)
                    if ok is None:
                        ok = fits[pair] = self._side_by_side(*pair)
                if ok:
                    out.append(token)
                    at = end
                    token = longest[at] if at < len(piece) else 0
                    continue
            token = shorter[token]
            while token is None:
                dead[at] = 1
                last = out.pop()
                at -= len(tokens[last])
                token = shorter[last]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers."""
        return [array("I", [i for p in self._findall(t) for i in self.encode_piece(p.encode())]).tobytes() for t in texts]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> bytes:
    """A rank file's content: one token in base64 and its id on each line."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _coder(ranks: bytes) -> tuple[BytePairs, SpacedEncoder, dict[int, str]]:
    """Built once in each Python worker."""
    table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
    pairs = BytePairs(table)
    return pairs, SpacedEncoder(pairs.encode), {i: str(i) for i in pairs.tokens}


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add `ids` (array of the text's token ids) to `docs`; a null text gives no ids."""

    def batches(it):
        _, encoder, _ = _coder(ranks)
        for batch in it:
            ids = [np.frombuffer(encoder(t or ""), np.uint32).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield batch.append_column("ids", _lists(ids))

    _no_clash(docs, "ids")
    return docs.mapInArrow(batches, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def _no_clash(docs: DataFrame, *names: str) -> None:
    if taken := {c.lower() for c in docs.columns} & set(names):
        raise ValueError(f"columns {sorted(taken)} would be written over; rename them first")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text and decode the ids again, keeping digests instead of the ids.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`, `n_tokens`,
    `ids_sha256` (of the decimal ids joined by commas) and `decoded_sha256` (of the decoded bytes),
    one row per input row. A null text counts as empty; a null `doc_id` stays null.
    """

    def batches(it):
        pairs, encoder, digits = _coder(ranks)
        for batch in it:
            rows = []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder(text.as_py() or ""), np.uint32).tolist()
                written = ",".join(map(digits.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
            n, written, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
