"""Quality rules for documents, with boilerplate found by how many documents of a host share a line.

All of it is Spark expressions: words, lines and word windows are arrays inside each row. Lines are counted
and looked up one by one, so a host of any size is spread over all tasks; a document gets its own frequent
lines only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.session import run_folder

#: ASCII white space; everything between is a word.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words looked at together when a text repeats itself.
WINDOW = 8


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, though `body` uses it often."""
    return F.transform(F.array(value), body)[0]


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE))


def words(text: Column) -> Column:
    trimmed = _trimmed(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of `window` words that occur twice or more in `words`."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        twin = lambda e, k: F.coalesce(F.get(ordered, k)["hash"] == e["hash"], F.lit(False))
        found = F.filter(ordered, lambda e, k: twin(e, k - 1) | twin(e, k + 1))
        return _let(F.sort_array(F.transform(found, lambda e: e["start"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), repeats))

    def windows(hashed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashed) - window + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, window)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < window, 0).otherwise(_let(_let(hashed, windows), count)).cast("long")


def base_rules(docs: DataFrame) -> DataFrame:
    """Counts per document that need no other document, and whether they fail it; other columns stay."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: _trimmed(l) != "")
    others = [c for c in docs.columns if c != "text"]
    return (
        docs.select(*others, text.alias("text"), words(text).alias("words"), lines.alias("lines"))
        .select(
            *others,
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
            (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(_trimmed(line)))


def _document() -> Column:
    """Names a row by its id and text, so that rows which share an id are told apart."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")


def frequent_lines(docs: DataFrame, most_documents: int, folder: str) -> DataFrame:
    """For each `doc` that has any: the hashes of its `lines` that too many documents of its host have.

    Exact copies of a text count as one document, so they do not turn its own lines into boilerplate.
    `origin` tells whether most of these lines stand in no document of the host with a smaller id.
    """
    spark = docs.sparkSession
    hashes = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda l: _trimmed(l) != ""), _line_hash))
    lines = docs.select(_document(), F.col("source").alias("host"), F.explode(hashes).alias("line"))
    # Once written, the tables' sizes are known, and a small one is sent to every task.
    lines.groupBy("host", "line").agg(F.count_distinct("doc.text_hash").alias("texts"), F.min("doc.doc_id").alias("first_id")).filter(
        F.col("texts") > most_documents
    ).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent").withColumnsRenamed({"host": "of_host", "line": "frequent"})
    lines.join(frequent, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("frequent"))).groupBy("doc").agg(
        F.collect_set("line").alias("lines"), (2 * F.count_if(F.col("doc.doc_id") == F.col("first_id")) > F.count("*")).alias("origin")
    ).write.parquet(f"{folder}/held")
    return spark.read.parquet(f"{folder}/held")


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines of these hashes (`text`), and the share of its characters that they had."""

    def cut(found: Column) -> Column:
        chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, l: n + F.char_length(_trimmed(l)))
        left = lambda lines: F.filter(lines, lambda l: ~F.array_contains(found, _line_hash(l)))
        parts = _let(F.split(text, "\n"), lambda lines: F.struct(lines.alias("all"), left(lines).alias("left")))
        return _let(parts, lambda p: F.struct(
            F.array_join(p["left"], "\n").alias("text"), (1 - chars(p["left"]) / chars(p["all"])).alias("share")
        ))

    whole = F.struct(text.alias("text"), F.lit(0.0).alias("share"))
    return F.when(hashes.isNull() | text.isNull(), whole).otherwise(cut(hashes))


def judge(docs: DataFrame, most_documents: int = 30, most_boilerplate: float = 0.9) -> DataFrame:
    """Quality counts and verdict for every document, and its text without boilerplate.

    `docs` needs `doc_id`, `text` and `source` (the host); other columns are ignored. Lines that more than
    `most_documents` documents of one host share are taken out of `kept_text`, and documents that lose more
    than `most_boilerplate` of their characters are rejected, as are those that fail the base rules (under 20
    words, or over 30% of them in repeated windows; counted in the text as given). Of documents that are alike
    in nearly all lines, the first stays whole. Returns one row per input row. A null text has no words and
    fails; null hosts form one host; repeated rows get the same verdict.
    """
    return judge_rows(docs, most_documents, most_boilerplate).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate", "kept_text"
    )


def judge_rows(docs: DataFrame, most_documents: int = 30, most_boilerplate: float = 0.9) -> DataFrame:
    """As `judge`, with all columns but the text in `row`."""
    held = frequent_lines(docs, most_documents, run_folder(docs.sparkSession, "quality"))
    # The held lines grow with the documents. Texts are dealt out to them at every size, so disk use grows in step.
    rows = docs.select(_document(), F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text").join(held.hint("merge"), "doc", "left")
    whole = F.struct(F.col("text"), F.lit(0.0).alias("share"))
    cut = rows.select("row", "text", "origin", without_lines(F.col("text"), F.col("lines")).alias("cut"))
    cut = cut.select("row", "text", F.when(F.col("origin") & (F.col("cut.share") > most_boilerplate), whole).otherwise(F.col("cut")).alias("cut"))
    return base_rules(cut).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("cut.share") <= most_boilerplate)).alias("kept"),
        F.col("cut.share").alias("boilerplate"), F.col("cut.text").alias("kept_text"),
    )
