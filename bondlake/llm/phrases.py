"""Benchmark decontamination: where documents repeat phrases of test items, found by a positional index.

The index stores a posting (document, place, term) for every word of a document that some test item has. A
phrase is looked up from its two rarest terms: their posting lists, each shifted by the term's place in the
phrase, must meet. The few places left are then checked against the postings around them. All of it is
Spark expressions and joins; common words' long lists are read, but never joined with all phrases.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.session import run_folder

#: Everything but digits, small ASCII letters and all further characters stands between words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none if it is null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def document_key() -> Column:
    """Names a row by its id and text, so that rows which share an id are told apart."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")


def cut_phrases(items: DataFrame, length: int) -> DataFrame:
    """`item_id` and `phrase` for every run of `length` words of every item; a shorter item is one phrase."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return (
        items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("words")).filter(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("phrase")).distinct()
    )


def _probes(terms_of: DataFrame, postings: DataFrame) -> DataFrame:
    """Each phrase whose terms all occur: its `terms` in order, and its rarest two with their places."""
    lists = postings.groupBy("term").agg(F.count("*").alias("n"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", "at", "term")))
    in_order = F.array_sort(F.collect_list(F.struct("at", "term")))
    return (
        terms_of.join(lists, "term").groupBy("phrase_id", "length").agg(by_rarity.alias("rare"), in_order.alias("ordered"))
        .filter(F.size("rare") == F.col("length"))
        .select(
            "phrase_id", "length", F.col("ordered.term").alias("terms"),
            F.col("rare")[0]["term"].alias("term"), F.col("rare")[0]["at"].alias("shift"),
            F.get("rare", F.lit(1))["term"].alias("second"), F.get("rare", F.lit(1))["at"].alias("second_shift"),
        )
    )


def find_phrases(docs: DataFrame, phrases: DataFrame, slack: int = 3) -> DataFrame:
    """All places where documents (`doc_id`, `text`) hold phrases (`phrase_id`, `phrase`: an array of words).

    Returns `doc` (the id and a hash of the text), `phrase_id`, `start` (words before it), `length` and `exact`.
    Where it is false, the phrase's words are all there, but in another order or with others between them:
    its two rarest ones are at most `slack` words off their places, and the rest within as many of its ends.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")

    def written(table: DataFrame, name: str) -> DataFrame:
        """Once written, a table's size is known, so that Spark sends it to every task only if it is small."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    placed = phrases.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("at", "word"))
    numbered = written(placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    tokens = docs.select(document_key(), F.posexplode(words(F.col("text"))).alias("at", "word"))
    postings = written(tokens.join(numbered, "word").select("doc", "at", "term"), "postings")
    probes = written(_probes(placed.join(numbered, "word").drop("word"), postings), "probes")

    def lists_of(column: str) -> DataFrame:
        """The postings of the terms in a column of `probes`: few terms, sent to every task."""
        return postings.join(written(probes.select(F.col(column).alias("term")).distinct(), f"{column}_lists"), "term", "left_semi")

    rarest = lists_of("term").join(probes.select("phrase_id", "term", "shift", "second", "second_shift"), "term")
    begun = rarest.select("doc", "phrase_id", (F.col("at") - F.col("shift")).alias("start"), "second", "second_shift")
    shifts = F.sequence(F.lit(-slack), F.lit(slack))
    wanted = begun.filter("second is not null").withColumn("off", F.explode(shifts)).select(
        "doc", "phrase_id", "start", F.col("second").alias("term"), (F.col("start") + F.col("second_shift") + F.col("off")).alias("at")
    )
    met = wanted.join(lists_of("second"), ["doc", "at", "term"]).select("doc", "phrase_id", "start")
    met = written(met.union(begun.filter("second is null").select("doc", "phrase_id", "start")).distinct(), "met")

    around = F.sequence(-F.lit(slack), F.col("length") + slack - 1)
    looked_at = met.join(probes.select("phrase_id", "length", "terms"), "phrase_id").withColumn("place", F.explode(around)).select(
        "*", (F.col("start") + F.col("place")).alias("at")
    )
    # The documents with a place to check grow with the corpus, so they are joined by a shuffle at every size.
    near = postings.join(met.select("doc").distinct().hint("merge"), "doc", "left_semi").withColumnRenamed("term", "found")
    in_place = F.when((F.col("place") >= 0) & (F.col("place") < F.col("length")), F.get("terms", F.greatest("place", F.lit(0))) == F.col("found"))
    # Rows that repeat a document have the same postings, so places are counted once.
    return (
        looked_at.join(near, ["doc", "at"]).filter(F.array_contains("terms", F.col("found")))
        .groupBy("doc", "phrase_id", "start", "length", F.size(F.array_distinct("terms")).alias("n_terms"))
        .agg(F.size(F.collect_set(F.when(in_place, F.col("place")))).alias("n_in_place"), F.size(F.collect_set("found")).alias("n_found"))
        .filter("n_found = n_terms")
        .select("doc", "phrase_id", "start", "length", (F.col("n_in_place") == F.col("length")).alias("exact"))
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """For every document, how much of it repeats test items.

    `docs` needs `doc_id` and `text`, `items` needs `item_id` and `text`; other columns are ignored. Every run
    of `length` words of an item is a phrase, and an item with fewer words is one. Returns one row per input
    row: `doc_id`, `n_words`, `n_hit` (words inside exact phrases), `items` (sorted ids, as text, of the items
    with an exact phrase), `n_near` (phrases met inexactly only) and `contaminated`. A null text has no words.
    Items that share an id count as one; one without an id marks words and is not listed.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "contamination")
    cut_phrases(items, length).write.parquet(f"{folder}/of_items")
    of_items = spark.read.parquet(f"{folder}/of_items")
    of_items.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    find_phrases(docs, phrases).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    exact = found.filter("exact")
    covered = exact.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    hit = covered.groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = of_items.filter("item_id is not null").join(phrases, "phrase").select("phrase_id", "item_id")
    listed = exact.select("doc", "phrase_id").distinct().join(named, "phrase_id").select("doc", "item_id").distinct()
    listed = listed.groupBy("doc").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    inexact = found.groupBy("doc", "phrase_id").agg(F.bool_or("exact").alias("exact")).groupBy("doc").agg(F.count_if(~F.col("exact")).alias("n_near"))
    counted = docs.select(document_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    zero = F.lit(0).cast("long")
    return counted.join(hit.join(listed, "doc", "left").join(inexact, "doc", "full"), "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", zero).alias("n_near"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
