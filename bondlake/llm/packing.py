"""Best-fit packing of tokenised documents into training sequences, planned on counts of lengths.

Best-fit decreasing looks at lengths only, so it runs on the histogram of piece lengths (at most one
row per possible length, whatever the corpus) and gives runs of places: so many pieces of one length,
so many to a sequence, from this sequence on. Pieces then take their places by their rank among the
pieces of the same length. No document and no list of documents passes through the driver.
"""

from __future__ import annotations

import base64
import functools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.llm.byte_pairs import SPLIT_PATTERN
from bondlake.session import run_folder

#: Pieces that one task ranks within their length.
RANKED_TOGETHER = 1_000_000


def plan(counts: Iterable[tuple[int, int]], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over (length, count) pairs.

    Returns runs `(length, first_rank, pieces, per_sequence, first_sequence, offset)`: the pieces of
    that length with ranks from `first_rank` on fill consecutive sequences, `per_sequence` in each,
    one after another from `offset`.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges (first sequence, sequences)
    rooms: list[int] = []
    runs, opened = [], 0

    def put_back(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, n))

    for length, count in sorted(counts, reverse=True):
        rank = 0
        while rank < count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = size, opened
                n = -(-(count - rank) // (size // length))
                opened += n
            each = room // length
            take = min(count - rank, n * each)
            runs.append((length, rank, take, each, first, size - room))
            full, rest = divmod(take, each)
            put_back(room - each * length, first, full)
            if rest:
                put_back(room - rest * length, first + full, 1)
            put_back(room, first + full + bool(rest), n - full - bool(rest))
            rank += take
    return runs


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Built once in each Python worker."""
    table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(docs: DataFrame, ranks: bytes, size: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, end each with `end_id`, and cut those longer than `size`.

    `ranks` is the content of a byte-level BPE rank file. The first piece of a cut document takes
    what is left over, all others are full. A null text counts as empty: its piece is the end id.
    """

    def batches(it):
        encode, end = _encoding(ranks).encode_to_numpy, np.array([end_id], "<u4").tobytes()
        for batch in it:
            of, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "", disallowed_special=()).astype("<u4").tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    of.append(row)
                    out.append((k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            table = np.array(out, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(table[:, 0].astype(np.int32)), *map(pa.array, table[:, 1:].T)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack(docs: DataFrame, ranks: bytes, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most `size` tokens as best-fit finds.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per piece: `doc_id`,
    `piece`, `start` (its document's tokens before it), `length`, `ids_crc32` (of its ids as unsigned
    little-endian 32-bit numbers), `sequence_id` and `offset` (its place there; sequences have no
    gaps). Repeated rows are packed as often as they come; a null `doc_id` is packed like any other.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing_pieces")
    pieces(docs, ranks, size, end_id).write.parquet(folder)  # tokenised once, read for plan and places
    cut = spark.read.parquet(folder)
    slices = cut.count() // RANKED_TOGETHER + 1
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    counts = cut.groupBy("length", "slice").count()
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (
        cut.withColumn("in_slice", F.row_number().over(in_slice) - 1)
        .join(counts, ["length", "slice"])
        .withColumn("rank", F.col("in_slice") + F.col("earlier"))
    )
    histogram = cut.groupBy("length").count().collect()  # at most `size` rows
    runs = spark.createDataFrame(
        plan([(r["length"], r["count"]) for r in histogram], size),
        "length long, first_rank long, pieces long, each long, first_sequence long, room_from long",
    )
    place = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(runs, "length")
        .filter((place >= 0) & (place < F.col("pieces")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
            (F.col("room_from") + place % F.col("each") * F.col("length")).alias("offset"),
        )
    )
