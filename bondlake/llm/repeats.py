"""Removal of repeated passages by prefix-free parsing.

A string of `LENGTH` bytes is repeated if it also starts earlier in the corpus. Every such string holds
one trigger: the place with the smallest rolling hash of `TRIGGER` bytes in it. Neighbouring strings
with one trigger form a phrase, and a text is parsed into its phrases, whatever stands around them.
So equal strings lie in phrases with equal triggers, at the same distance:

- of phrases that agree in all their bytes, all but the first in the corpus are repeated whole;
- a phrase whose trigger the corpus has nowhere else holds no repeated string;
- only where first phrases share a trigger and also the middle of some of their strings are single
  strings put in order and compared.

The corpus order is kept by hashes of phrases and strings, each with its first place; the texts
themselves are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm.rolling import Rolling, mixed, smallest_of_windows
from bondlake.session import run_folder

LENGTH = 100
TRIGGER = 32
#: A string's trigger starts 0 to LENGTH - TRIGGER bytes after the string does; by that distance the
#: strings of a phrase fall into four parts, and all strings of a part have its middle in common.
PARTS = np.linspace(0, LENGTH - TRIGGER + 1, 5).astype(np.int64)
#: Bytes of text parsed at once.
BYTES_AT_ONCE = 500_000
#: First phrases of one trigger that a task holds; beyond it all their strings are compared singly.
HELD = 1_000_000

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


class Phrases(NamedTuple):
    """The phrases of some texts, in order."""

    text: np.ndarray  # which text
    start: np.ndarray  # where the first of its strings starts there
    count: np.ndarray  # how many strings it has
    distance: np.ndarray  # from the first string's start to the trigger
    trigger: np.ndarray
    content: np.ndarray
    middles: np.ndarray  # four hashes of 16 bits, 0 for a part without strings
    base: np.ndarray  # where the text starts in `hashes`
    hashes: Rolling


def parse(texts: list[bytes]) -> Phrases:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    bases = np.cumsum(sizes) - sizes
    hashes = Rolling(_BYTES[data])
    counts = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) + np.repeat(bases - np.cumsum(counts) + counts, counts)
    if not len(at):
        none = np.empty(0, np.int64)
        return Phrases(*[none] * 4, *[none.astype(np.uint64)] * 3, none, hashes)
    triggers = hashes.every(TRIGGER)
    chosen = smallest_of_windows(triggers, LENGTH - TRIGGER + 1)[at]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(first, len(at)))
    start, trigger = at[first], chosen[first]
    distance = trigger - start
    content = hashes.slices(start, start + count - 1 + LENGTH) ^ mixed(distance.astype(np.uint64))
    middles = np.zeros(len(first), np.uint64)
    for k, (near, far) in enumerate(zip(PARTS[:-1], PARTS[1:] - 1)):
        some = (distance >= near) & (distance - count + 1 <= far)
        middle = hashes.slices(trigger[some] - near, trigger[some] - far + LENGTH)
        middles[some] |= (middle % np.uint64(65535) + np.uint64(1)) << np.uint64(16 * k)
    base = bases[text[first]]
    return Phrases(text[first], start - base, count, distance, triggers[trigger], content, middles, base, hashes)


def _parts(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Rows that are parsed together."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        rows.append(row)
        held.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size > BYTES_AT_ONCE:
            yield rows, held
            rows, held, size = [], [], 0
    yield rows, held


def _longs(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def _firsts(order: list[np.ndarray]) -> np.ndarray:
    """Which rows differ from the row before in some column."""
    new = np.zeros(len(order[0]), bool)
    new[:1] = True
    for column in order:
        new[1:] |= column[1:] != column[:-1]
    return new


def _all_phrases(it):
    """Every phrase's hashes and place; of equal ones in a batch only the first."""
    names = ["trigger", "content", "middles", "doc_id", "start"]
    for batch in it:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        found = []
        for rows, texts in _parts(batch.column("doc_id"), batch.column("text")):
            p = parse(texts)
            found.append((p.trigger, p.content, p.middles, ids[np.array(rows, np.int64)][p.text], p.start))
        columns = [np.concatenate(c) for c in zip(*found)]
        order = np.lexsort([columns[4], columns[3], columns[1], columns[0]])
        columns = [c[order] for c in columns]
        new = _firsts(columns[:2])
        yield _longs(names, [c[new] for c in columns])


def _first_phrases(it):
    """From phrases sorted by trigger, content and place: each first one, and its parts to compare.

    A part is compared if another first phrase with the same trigger has the same middle. The last
    trigger of a batch waits for the next batch.
    """

    def judged(c: list[np.ndarray]) -> pa.RecordBatch:
        group = np.cumsum(_firsts(c[:1])).astype(np.uint64)
        compare = np.zeros(len(group), np.int64)
        shared = np.flatnonzero(np.bincount(group.astype(np.int64))[group.astype(np.int64)] > 1) if len(group) else []
        for k in range(4):
            middle = (c[2][shared].astype(np.uint64) >> np.uint64(16 * k)) & np.uint64(65535)
            _, of, n = np.unique(group[shared] << np.uint64(16) | middle, return_inverse=True, return_counts=True)
            compare[shared] |= ((n[of] > 1) & (middle > 0)).astype(np.int64) << k
        return _longs(["doc_id", "phrase"], [c[3], c[4] << 4 | compare])

    held, last, over = [np.empty(0, np.int64)] * 5, None, None
    for batch in it:
        if not len(batch):
            continue
        rows = [c.to_numpy() for c in batch.columns]
        new = _firsts(rows[:2])
        new[0] = (rows[0][0], rows[1][0]) != last
        last = (rows[0][-1], rows[1][-1])
        c = [np.concatenate([h, r[new]]) for h, r in zip(held, rows)]
        if over is not None:
            more = c[0] == over
            yield _longs(["doc_id", "phrase"], [c[3][more], c[4][more] << 4 | 15])
            c = [x[~more] for x in c]
        done = np.searchsorted(c[0], last[0])
        yield judged([x[:done] for x in c])
        held = [x[done:] for x in c]
        if len(held[0]) > HELD:
            over = last[0]
            yield _longs(["doc_id", "phrase"], [held[3], held[4] << 4 | 15])
            held = [x[:0] for x in held]
    yield judged(held)


def _numbers(column: pa.Array, row: int) -> np.ndarray:
    value = column[row].values
    return np.sort(value.to_numpy()) if value is not None else np.empty(0, np.int64)


def _judged_phrases(batch: pa.RecordBatch):
    """Each text's phrases, with a mark for the first ones and the parts of them to compare."""
    for rows, texts in _parts(batch.column("doc_id"), batch.column("text")):
        p = parse(texts)
        ends = np.searchsorted(p.text, np.arange(len(texts) + 1))
        first, compare = np.zeros(len(p.text), bool), np.zeros(len(p.text), np.int64)
        for k, row in enumerate(rows):
            mine = slice(ends[k], ends[k + 1])
            known = _numbers(batch.column("phrases"), row)
            if len(known) and len(p.start[mine]):
                at = np.minimum(np.searchsorted(known >> 4, p.start[mine]), len(known) - 1)
                first[mine] = known[at] >> 4 == p.start[mine]
                compare[mine] = np.where(first[mine], known[at] & 15, 0)
        yield rows, texts, p, ends, first, compare


def _single_strings(p: Phrases, compare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings in the parts to compare: their phrases and their starts in the text."""
    some = np.flatnonzero(compare)
    phrase = np.repeat(some, p.count[some])
    step = np.arange(len(phrase)) - np.repeat(np.cumsum(p.count[some]) - p.count[some], p.count[some])
    part = np.searchsorted(PARTS, p.distance[phrase] - step, "right") - 1
    on = (compare[phrase] >> part) & 1 == 1
    return phrase[on], (p.start[phrase] + step)[on]


def _compared_strings(it):
    for batch in it:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        found = [[np.empty(0, np.int64)] * 3]
        for rows, _, p, _, _, compare in _judged_phrases(batch):
            phrase, start = _single_strings(p, compare)
            at = p.base[phrase] + start
            found.append([p.hashes.slices(at, at + LENGTH).astype(np.int64), ids[np.array(rows, np.int64)[p.text[phrase]]], start])
        columns = [np.concatenate(c) for c in zip(*found)]
        order = np.lexsort([columns[2], columns[1], columns[0]])
        columns = [c[order] for c in columns]
        new = _firsts(columns[:1])
        yield _longs(["string", "doc_id", "start"], [c[new] for c in columns])


def _cut_texts(it):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept_text", pa.string())])
    for batch in it:
        out = []
        for rows, texts, p, ends, first, compare in _judged_phrases(batch):
            phrase, start = _single_strings(p, compare)
            for k, row in enumerate(rows):
                data = np.frombuffer(texts[k], np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if batch.column("doc_id")[row].is_valid:
                    mine = np.arange(ends[k], ends[k + 1])[~first[ends[k] : ends[k + 1]]]
                    a, b = np.searchsorted(phrase, ends[k : k + 2])
                    single = np.setdiff1d(start[a:b], _numbers(batch.column("strings"), row))
                    np.add.at(edges, np.concatenate([p.start[mine], single]), 1)
                    np.add.at(edges, np.concatenate([p.start[mine] + p.count[mine] - 1, single]) + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                out.append((batch.column("doc_id")[row].as_py(), len(data), int(gone.sum()), spans,
                            hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else [pa.array([], f.type) for f in schema], schema=schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 100 bytes that also starts earlier in the corpus.

    `docs` needs an integer `doc_id` and `text`; other columns are ignored. Earlier means in a document
    with a smaller id, or further left in the same one; strings never cross documents and are judged on
    the texts as given. Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs
    of removed bytes), `kept_sha256` and `kept_text` (without characters that were cut in part). A null
    text counts as empty. Repeated rows count as one document; rows without an id keep their text.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    phrases = docs.filter("doc_id is not null").mapInArrow(
        _all_phrases, "trigger long, content long, middles long, doc_id long, start long"
    )
    in_order = phrases.repartition("trigger").sortWithinPartitions("trigger", "content", "doc_id", "start")
    in_order.mapInArrow(_first_phrases, "doc_id long, phrase long").groupBy("doc_id").agg(
        F.collect_list("phrase").alias("phrases")  # as many as the document has
    ).write.parquet(f"{folder}/first")
    known = docs.join(spark.read.parquet(f"{folder}/first"), "doc_id", "left")
    strings = (
        known.mapInArrow(_compared_strings, "string long, doc_id long, start long")
        .groupBy("string")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("strings"))
    )
    return known.join(strings, "doc_id", "left").mapInArrow(
        _cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )
