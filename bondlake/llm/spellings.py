"""Spelling variants: words of a corpus that differ in one letter, and the common form behind a rare one.

Every word is a path in a trie of words and, read backwards, in a trie of reversed words. A pair of nodes
(one of each) stands for a beginning and an end of a word. A word enters the dictionary of pairs once for
every letter, with the pair around that letter, and once for every gap, with the pair that meets there:

* two words with one pair around a letter differ in that letter only;
* a word whose pair around a letter is another's pair at a gap has one letter more.

Nodes are numbered by a 64-bit hash of their path, so every task gives a node the same number and no trie
is kept anywhere. A pair holds at most one word for each letter of the alphabet and one without it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm.rolling import Rolling, mixed
from bondlake.llm.shingles import in_parts
from bondlake.session import run_folder

LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

#: How a word stands in a pair of nodes: whole, without a letter, or without the first of equal letters.
WHOLE, WITHOUT, WITHOUT_FIRST = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """`word` and `n`, how often it occurs, for all words of `text` with so many letters at least.

    Words are runs of Latin letters, A-Z in lower case. A null text has none.
    """
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def batches(it):
        for batch in it:
            for part in in_parts(t.as_py() for t in batch.column("text")):
                found = Counter()
                for text in part:
                    found.update(run.findall((text or "").translate(_CAPITALS)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of all words: which word, its kind of place, the node before and the node after."""
    lengths = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    paths, ends = Rolling(mixed(letters + np.uint64(1))), np.cumsum(lengths)
    starts, number = ends - lengths, np.arange(len(words))
    word = np.repeat(number, lengths)
    at = np.arange(len(letters))
    first = (at == starts[word]) | (letters != np.roll(letters, 1))
    of_gap = np.repeat(number, lengths + 1)
    gap = np.arange(len(of_gap)) - of_gap
    return (
        np.concatenate([word, of_gap]),
        np.concatenate([np.where(first, WITHOUT_FIRST, WITHOUT), np.full(len(gap), WHOLE)]),
        np.concatenate([paths.slices(starts[word], at), paths.slices(starts[of_gap], gap)]),
        np.concatenate([paths.slices(at + 1, ends[word]), paths.slices(gap, ends[of_gap])]),
    )


def near_words(words: DataFrame) -> DataFrame:
    """For every word (`place`, `word`) that has near ones: how many, and the smallest `place` of them.

    Near words differ by one letter inserted, deleted or replaced. `place` is a number of its own for each.
    """

    def batches(it):
        for batch in it:
            place, done = batch.column("place").to_numpy(), 0
            for part in in_parts((w.as_py() for w in batch.column("word")), 200_000):
                word, kind, before, after = node_pairs(part)
                code = place[done : done + len(part)][word] * 4 + kind
                done += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (before, after, code)], ["before", "after", "code"])

    pairs = words.select("place", "word").mapInArrow(batches, "before long, after long, code long")
    held = pairs.groupBy("before", "after").agg(F.collect_list("code").alias("codes")).filter(F.size("codes") > 1)
    of_kind = lambda least: F.filter("codes", lambda c: c % 4 >= least)
    # A deleted letter counts where it is the first of equal ones, so that each pair of words is met once.
    met = held.select(
        F.explode("codes").alias("code"),
        F.size(of_kind(WITHOUT)).alias("n_replaced"), F.array_min(of_kind(WITHOUT)).alias("best_replaced"),
        F.size(of_kind(WITHOUT_FIRST)).alias("n_longer"), F.array_min(of_kind(WITHOUT_FIRST)).alias("best_longer"),
        F.array_min(F.filter("codes", lambda c: c % 4 == WHOLE)).alias("shorter"),
    )
    kind, one = F.col("code") % 4, F.lit(1)
    shorter = F.when(kind == WITHOUT_FIRST, F.col("shorter"))
    n = F.when(kind == WHOLE, F.col("n_longer")).otherwise(F.col("n_replaced") - 1 + F.when(shorter.isNotNull(), one).otherwise(0))
    # A word may be the best of its own pair; it then has no better one there.
    best = F.when(kind == WHOLE, F.col("best_longer")).otherwise(F.least("best_replaced", shorter))
    return (
        met.select(F.shiftright("code", 2).alias("place"), n.alias("n_near"), F.shiftright(best, 2).alias("best"))
        .filter("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def group_spellings(counts: DataFrame, least_ratio: int = 10) -> DataFrame:
    """Find the common form of each rare spelling.

    `counts` has `word`, each once, and `n`. The form of a word is its most frequent near word (of equally
    frequent ones the first in code-point order) if that is at least `least_ratio` times as frequent. Returns
    per word `word`, `form`, `root` (the end of the chain of forms; the word itself if it has no form), `n`,
    `n_near` and `form_n`. A null word is left out.
    """
    spark = counts.sparkSession
    folder = run_folder(spark, "spellings")
    # In this order the best of several words is the one with the smallest place.
    counts.filter("word is not null").select("word", "n").orderBy(F.desc("n"), "word").withColumn(
        "place", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near_words(words).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    best = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    formed = near.filter("best < place").join(words, "place").join(best, "best").filter(F.col("form_n") >= least_ratio * F.col("n"))
    formed.select("place", "form", "form_n", F.col("best").alias("root")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = follow(forms.select("place", "root"), folder)
    root_words = words.select(F.col("place").alias("root"), F.col("word").alias("root_word"))
    return (
        words.join(near.select("place", "n_near"), "place", "left")
        .join(forms.drop("root").join(roots, "place").join(root_words, "root").drop("root"), "place", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
    )


def follow(steps: DataFrame, folder: str) -> DataFrame:
    """`place` and the `root` at the end of its chain; each turn doubles the steps taken."""
    spark, turn = steps.sparkSession, 0
    while True:
        onward = steps.select(F.col("place").alias("root"), F.col("root").alias("onward"))
        steps.join(onward, "root", "left").select("place", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")).write.parquet(
            f"{folder}/roots{turn}"
        )
        moved = spark.read.parquet(f"{folder}/roots{turn}")
        steps, turn = moved.select("place", "root"), turn + 1
        if moved.filter("moved").isEmpty():
            return steps
