"""Near-copies of documents by MinHash signatures and a multi-index Hamming join.

A signature holds `CHUNKS * SLOTS` slots, each 16 mixed bits of the smallest hash of a text's word shingles;
two texts agree in a slot with the probability of their sets' similarity. By the pigeonhole principle,
signatures that differ in fewer than `2 * CHUNKS` slots differ in at most one slot of some chunk, so
each chunk is indexed once for each slot left out and all such pairs meet. Where they meet, signatures are
compared, and only pairs that agree in half of the slots go on together: texts that share a template, or just
one key, do not. A pair fails to get there about three times in 100,000 at a similarity of 0.85, and five times in
10,000 at 0.8. What goes on is then compared on its full sets.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm.components import components
from bondlake.llm.rolling import mixed
from bondlake.llm.shingles import in_parts, shingle_sets
from bondlake.session import run_folder

CHUNKS, SLOTS = 6, 5
#: Slots in which near signatures agree at least.
AGREED = 16
#: Members of a group that meet in one place: so many texts, or so many signatures.
TEXTS, SIGNATURES = 250, 4000

_MULTIPLIERS = mixed(np.arange(1, CHUNKS * SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set that is not empty.

    The smallest hashes of a large set begin with zeros, so they are mixed before they are cut.
    """
    return mixed(np.array([(shingles * m).min() for m in _MULTIPLIERS])) >> np.uint64(48)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row), its keys: one for each chunk and slot of it that may differ."""
    chunks = signatures.reshape(-1, CHUNKS, SLOTS)
    keys = []
    for chunk in range(CHUNKS):
        for slot in range(SLOTS):
            a, b, c, d = np.delete(chunks[:, chunk], slot, axis=1).T
            same = a << np.uint64(48) | b << np.uint64(32) | c << np.uint64(16) | d
            keys.append(mixed(same ^ _MULTIPLIERS[chunk * SLOTS + slot]))
    return np.stack(keys, 1)


def index_documents(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_id` (digest of the set; null if empty), `signature` and index `keys` of every text."""

    def batches(it):
        for batch in it:
            sizes, digests, signatures = [], [], []
            for part in in_parts(t.as_py() for t in batch.column("text")):
                for found in shingle_sets(part, words):
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    signatures.append(signature(found) if len(found) else np.zeros(CHUNKS * SLOTS, np.uint64))
            signatures = np.array(signatures, np.uint64).reshape(-1, CHUNKS * SLOTS)
            keys = index_keys(signatures).astype(np.int64)
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([s.tobytes() for s in signatures.astype("<u2")], pa.binary()), pa.ListArray.from_arrays(ends, keys.ravel())],
                ["doc_id", "n_shingles", "set_id", "signature", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, n_shingles long, set_id binary, signature binary, keys array<long>"
    )


def spanning_links(like: Iterable[np.ndarray], n: int) -> list[tuple[int, int]]:
    """Enough links among `n` things to connect what is alike; `like` has, for the first of them, what is like each."""
    root, out = np.arange(n), []
    for i, found in enumerate(like):
        while len(found := found[root[found] != root[i]]):
            out.append((i, int(found[0])))
            root[root == root[found[0]]] = root[i]
    return out


def like_sets(sets: list[np.ndarray], asked: int, percent: int) -> Iterator[np.ndarray]:
    """For each of the first `asked` sets, those with which it has `percent` per cent of the union in common."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    holders = doc[order]
    _, group, sizes = np.unique(every, return_inverse=True, return_counts=True)
    starts, ends = np.cumsum(sizes) - sizes, np.cumsum([0, *(len(s) for s in sets)])
    lengths = np.diff(ends)
    for i in range(asked):
        mine = group[ends[i] : ends[i + 1]]
        n = sizes[mine]
        at = np.repeat(starts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        yield np.flatnonzero(100 * shared >= percent * (lengths[i] + lengths - shared))


def like_texts(texts: list[str], asked: int, words: int, percent: int) -> Iterator[np.ndarray]:
    return like_sets([s for part in in_parts(texts) for s in shingle_sets(part, words)], asked, percent)


def like_signatures(signatures: list[bytes], asked: int) -> Iterator[np.ndarray]:
    slots = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, CHUNKS * SLOTS)
    return (np.flatnonzero((slots == one).sum(1) >= AGREED) for one in slots[:asked])


def _meet(members: DataFrame, asking: DataFrame, like: Callable[[list, int], Iterator[np.ndarray]]) -> DataFrame:
    """Compare `asking` rows with the `members` of their family that are dealt to the same place (`x`, `y`).

    Returns `family` and links `a`, `b` that connect what is alike, and a row with a null `b` for each member
    without one.
    """
    columns = ["family", "x", "y", "member", "doc_id", "value"]
    dealt = members.withColumn("member", F.lit(True)).select(columns).union(asking.withColumn("member", F.lit(False)).select(columns))

    def linked(family: int, rows: list[tuple]) -> list[tuple]:
        asked = sum(not member for member, _, _ in rows)
        if not asked or len(rows) < 2:
            return []
        found = spanning_links(like([value for _, _, value in rows], asked), len(rows))
        touched = {j for pair in found for j in pair}
        return [(family, rows[i][1], rows[j][1]) for i, j in found] + [(family, rows[k][1], None) for k in range(asked, len(rows)) if k not in touched]

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["family", "a", "b"])

    def pairs(it):
        place, rows = (0, 0, 0), []
        for batch in it:
            out = []
            for *here, member, doc_id, value in zip(*(c.to_pylist() for c in batch.columns)):
                if here != place:
                    out += linked(place[0], rows)
                    place, rows = here, []
                rows.append((member, doc_id, value))
            yield table(out)
        yield table(linked(place[0], rows))

    return dealt.repartition("family", "x", "y").sortWithinPartitions("family", "x", "y", "member").mapInArrow(pairs, "family long, a long, b long")


def links_in_families(members: DataFrame, together: int, like: Callable[[list, int], Iterator[np.ndarray]], folder: str) -> DataFrame:
    """Links `a`, `b` that connect all members of a family that are alike.

    `members` has `family`, `first_id` (the smallest `doc_id` there), `n` (its size), `doc_id` and the `value`
    to compare, and should be stored, as it is read several times. All are first compared with the family's
    first member. In a group of copies that settles nearly all of them; only the others are then compared with
    every member. Both sides are dealt into blocks of `together`, and each two blocks meet in a place of their own.
    """
    spark = members.sparkSession
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    across, down, zero = F.ceil(F.col("n") / together), F.ceil(F.col("n_others") / together), F.lit(0).cast("long")
    asking = members.filter("doc_id = first_id").withColumns({"x": each(across), "y": zero})
    _meet(members.withColumns({"x": own(across), "y": zero}), asking, like).write.parquet(f"{folder}/first")
    settled = spark.read.parquet(f"{folder}/first")
    others = settled.filter("b is null").select("family", F.col("a").alias("doc_id")).distinct()
    counts = others.groupBy("family").agg(F.count("*").alias("n_others"))
    asking = members.join(others.join(counts, "family"), ["family", "doc_id"]).withColumns({"x": each(across), "y": own(down)})
    _meet(members.join(counts, "family").withColumns({"x": own(across), "y": each(down)}), asking, like).write.parquet(f"{folder}/others")
    return settled.union(spark.read.parquet(f"{folder}/others")).filter("b is not null").select("a", "b")


def group_near_copies(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or through others.

    `docs` needs an integer `doc_id` and `text`; other columns are ignored. Two documents are linked if
    their sets have at least `percent` per cent of their union in common. Returns one row per input row
    with `doc_id`, `n_shingles`, `component_id` (the smallest id of the group) and `kept` (whether that
    is the row's own). A text that is null or has no word is linked with nothing, nor is a row without
    an id; rows that share an id share its group.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_copies")
    index_documents(docs, words).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # Copies have one set and are compared once.
    sets = index.filter("doc_id is not null and set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("keys").alias("keys")
    )
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    keys = sets.select(F.col("first_id").alias("doc_id"), F.explode("keys").alias("family"))
    shared = keys.groupBy("family").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).filter("n > 1")
    signatures = sets.select(F.col("first_id").alias("doc_id"), F.col("signature").alias("value"))
    keys.join(shared, "family").join(signatures, "doc_id").write.parquet(f"{folder}/met")
    near = links_in_families(spark.read.parquet(f"{folder}/met"), SIGNATURES, like_signatures, f"{folder}/signatures")
    # The families grow with the corpus, so they are joined to the texts by a shuffle at every size.
    # A family goes by its smallest id.
    families = components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("family"), F.col("component").alias("first_id"))
    families = families.join(families.groupBy("family").agg(F.count("*").alias("n")), "family")
    docs.select(F.col("doc_id").cast("long"), F.col("text").alias("value")).join(families.hint("merge"), "doc_id").write.parquet(f"{folder}/members")
    same = functools.partial(like_texts, words=words, percent=percent)
    linked = components(links_in_families(spark.read.parquet(f"{folder}/members"), TEXTS, same, f"{folder}/texts"))
    firsts = sets.select("set_id", "first_id").join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        F.col("set_id"), F.coalesce("component", "first_id").alias("component")
    )
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return index.join(firsts, "set_id", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept")
    )
