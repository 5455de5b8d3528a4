"""Token coding against the tiktoken library, packing against plain best-fit decreasing."""

from __future__ import annotations

import base64
import bisect
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from bondlake.llm import byte_pairs, packing

# Made up for the tests: odd spaces, other scripts, long runs, special-token text.
TEXTS = [
    None, "", " ", "a", "The cat's  hat\n\n sat. ", "日本語のテキスト ñandú 😀", "aA" * 5000, "x" * 3000, "\x1c \x85 a",
    "<|endoftext|> 12 1234", "it's we'll\tgo \r\n", "The cat's  hat\n\n sat. ", " ".join(map(str, range(3000))),
]


def ranks(name: str) -> bytes:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library(content: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@pytest.fixture
def docs(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids_text string")


def test_round_trip_gives_the_ids_and_bytes_of_the_library(docs):
    content = ranks("byte_bpe_multi_50k.tiktoken")
    encoding = library(content)
    rows = {r.doc_id: r for r in byte_pairs.round_trip(docs, content).collect()}
    for k, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = encoding.encode_ordinary(text or "")
        assert rows[k].n_tokens == len(ids)
        assert rows[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_ids_are_added_to_the_documents(docs):
    content = ranks("byte_bpe_50k.tiktoken")
    encoding, found = library(content), byte_pairs.encode_texts(docs, content)
    assert found.columns == [*docs.columns, "ids"]
    assert all(r.ids == encoding.encode_ordinary(r.text or "") for r in found.collect())
    with pytest.raises(ValueError):
        byte_pairs.encode_texts(found, content)


def test_random_texts_are_coded_exactly():
    content = ranks("byte_bpe_50k.tiktoken")
    encoding, (_, encoder, _) = library(content), byte_pairs._coder(content)
    rng = random.Random(5)
    for _ in range(3000):
        letters = rng.choice(["ab ", "the an in re on ", "a'sdl!?.1234 ", "é ñ😀　\xa0 a\n", "  \n\r\x0b x"])
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        assert np.frombuffer(encoder(text), np.uint32).tolist() == encoding.encode_ordinary(text)


def test_plan_needs_no_more_sequences_than_best_fit_decreasing():
    for seed in range(60):
        rng = random.Random(seed)
        size = rng.choice([10, 64])
        counts = [(n, rng.choice([1, 2, 5, 100])) for n in rng.sample(range(1, size + 1), rng.randrange(1, size + 1))]
        filled: dict[int, list] = {}
        for length, _, n, each, first, offset in packing.plan(counts, size):
            for k in range(n):
                filled.setdefault(first + k // each, []).append((offset + k % each * length, length))
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= size
        rooms: list[int] = []
        for length, n in sorted(counts, reverse=True):
            for _ in range(n):
                k = bisect.bisect_left(rooms, length)
                bisect.insort(rooms, (rooms.pop(k) if k < len(rooms) else size) - length)
        assert len(filled) == len(rooms)


def test_packed_pieces_hold_every_token_once(docs, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 5)  # several slices per length
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, ranks("byte_bpe_50k.tiktoken"), 1024).collect()
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.start for r in mine] == [sum(m.length for m in mine[:j]) for j in range(len(mine))]
        assert sum(r.length for r in mine) == len(ids)
        assert all(r.length == 1024 for r in mine[1:])
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for a, b in zip(places, places[1:]):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert packing.pack(none, ranks("byte_bpe_50k.tiktoken")).count() == 0
    assert byte_pairs.round_trip(none, ranks("byte_bpe_50k.tiktoken")).count() == 0
