"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, read back from Parquet, and its decisions
take effect. All stages but the last return the columns of the documents table. The first stage gives
every document an id of its own, by which the later ones judge it and take it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.llm import byte_pairs, languages, near_copies, packing, quality, repeats
from bondlake.llm.jobs import tokenizer_file
from bondlake.session import run_folder

#: The least share of a document's words that its main language has.
LEAST_SHARE = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Every document once, with an id that no other has.

    Of rows with the same id and text one stays. Rows without an id, and further texts of one id, get new
    ids above the largest.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "own_ids")
    text_hash = F.xxhash64("text")
    docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"), F.min(text_hash).alias("first_text")).filter(
        "doc_id is not null and n_rows > 1"
    ).select("doc_id", "first_text").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    largest = docs.agg(F.max("doc_id")).first()[0] or 0
    texts = docs.join(repeated, "doc_id").dropDuplicates(["doc_id", "text"])
    texts = texts.withColumn("doc_id", F.when(text_hash == F.col("first_text"), F.col("doc_id"))).select(docs.columns)
    new_id = F.lit(largest + 1) + F.monotonically_increasing_id()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(texts).withColumn("doc_id", F.coalesce("doc_id", new_id))


def _with_text(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, with `kept_text` as the text."""
    n_chars = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": n_chars}).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents stay once, without their host's boilerplate lines."""
    docs = with_own_ids(docs)
    return _with_text(quality.judge_rows(docs).filter("kept").select("row.*", "kept_text"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents stay if one language has enough of their words; where no document that the model may
    learn from has a language, all that have letters stay."""
    model = languages.learn(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Once written, the few rejected ids are known to be few, and the texts need no shuffle to take them out.
    folder = run_folder(spark, "mixed_languages")
    languages.label_languages(docs, model).filter(F.col("score") < LEAST_SHARE).select("doc_id").write.parquet(folder)
    return _without(docs, spark.read.parquet(folder))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Near-copies share at least 80% of their five-word shingles; the smallest id of a group stays."""
    return _without(docs, near_copies.group_near_copies(docs, words=5, percent=80).filter("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which nothing is left go."""
    known = docs.filter("doc_id is not null")
    cut = repeats.remove_repeats(known).filter("n_removed = 0 or kept_text != ''").select("doc_id", F.col("kept_text").alias("text"))
    rest = known.drop("text", "n_chars").dropDuplicates(["doc_id"])
    shorter = cut.join(rest, "doc_id").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
