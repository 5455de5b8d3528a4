"""Document fingerprints by winnowing.

Every run of `GRAM` characters is hashed, and of every `WINDOW` neighbouring hashes the smallest is kept
(the rightmost of equal ones), with its place. Two texts that share `GRAM + WINDOW - 1` characters in
a row therefore always share a kept hash. Short texts have smaller windows, which keep the same hashes
and more, so that half of a text is always known again if it has `GRAM` characters.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm.rolling import Rolling, mixed, smallest_of_windows

GRAM = 10
WINDOW = 16
#: Blocks of neighbouring documents for each shuffle partition.
BLOCKS_EACH = 8


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes (32 bits) of a text and the characters where they begin.

    A text shorter than one gram is hashed whole; an empty one has no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    hashes = Rolling(mixed(codes.astype(np.uint64) + np.uint64(1))).every(min(gram, len(codes)))
    places = smallest_of_windows(hashes, max(1, min(window, len(codes) // 2 - gram + 1)))
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return (hashes[places] >> np.uint64(32)).astype(np.uint32), places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def _written(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_texts(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `hashes` and `places` of every text; a null text counts as empty."""

    def batches(it):
        for batch in it:
            found = [winnow(t.as_py() or "", gram, window) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (0, 1))],
                ["doc_id", "hashes", "places"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, hashes array<long>, places array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """Deal the documents into blocks of neighbours, by descending `doc_id`, each with its successor.

    Adds `block` and `after`: rows marked `after` only follow their block's last document. After the
    document with the smallest id comes the one with the largest. A few ids, taken by their hash, end
    the blocks; how many depends on the number of shuffle partitions alone.
    """
    spark = docs.sparkSession
    blocks = BLOCKS_EACH * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("place"))
    n, last = docs.agg(F.count("*"), F.max("place")).first()
    picked = docs.filter(F.pmod(F.xxhash64("place"), F.lit(n // blocks + 1)) == 0).select("place").distinct()
    heads = sorted({r[0] for r in picked.collect()} | {last} - {None})

    @F.pandas_udf("int")
    def block(places):
        return places.__class__(np.searchsorted(np.array(heads, np.int64), places.to_numpy(), "left").astype(np.int32))

    dealt = docs.withColumn("block", block("place")).withColumn("after", F.lit(False))
    ends = docs.filter(F.col("place").isin(heads)).withColumn("block", (block("place") + 1) % max(1, len(heads)))
    return dealt.unionByName(ends.withColumn("after", F.lit(True)))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and it again with its second half taken from the next document.

    `docs` needs an integer `doc_id` and `text`; other columns are ignored. The next document is the
    one with the next smaller id (after the smallest: the largest). The last `n_chars // 2` characters
    give way to the first as many of the next text, or to all of it. Returns one row per input row with
    `doc_id`, `n_chars`, `edited_sha256`, both fingerprints (eight hexadecimal digits a hash), and how
    like the text's fingerprint is to the edited one's (`near_edited`) and to the next document's
    (`near_next`). A null text counts as empty; rows with one id follow each other by text, those
    without an id come last.
    """

    def rows(it):
        block = doc = None
        for batch in it:
            out = []
            for row in zip(*(batch.column(c) for c in ("doc_id", "text", "block", "after"))):
                doc_id, text, at, after = (x.as_py() for x in row)
                text = text or ""
                own = winnow(text)[0]
                if doc is not None and at == block:
                    out.append(_compared(*doc, text, own))
                block, doc = at, None if after else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    dealt = with_next(docs).repartition("block").sortWithinPartitions("block", "after", F.desc("place"), "text")
    return dealt.select("doc_id", "text", "block", "after").mapInArrow(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def _compared(doc_id: int, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = winnow(edited)[0]
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": _written(own), "edited_fingerprint": _written(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_own),
    }
