"""The whole corpus pipeline on small made-up documents."""

from __future__ import annotations

import collections
import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_pipeline(spark):
    rng = random.Random(8)
    vocabulary = {lang: ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(60)] for lang, letters in (("en", "abcdefgh"), ("xx", "stuvwxyz"))}
    text = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    passage = text("en", 80)
    rows = [(k, text(lang, 60), lang) for k, lang in enumerate(["en", "xx"] * 60)]
    rows += [(200, f"{passage} {text('en', 40)}", "en"), (201, f"{text('en', 40)} {passage}", "en")]
    rows += [(300, rows[5][1], "xx"), (301, rows[6][1] + " a few more", "en"), (302, "too short", "en"), (303, None, "en"), (304, "12 ½ 3 " * 9, None)]
    folder = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, lang string, source string").withColumn("n_chars", F.char_length("text"))
    docs.write.parquet(f"{folder}/documents.parquet")
    places = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in places} == {r[0] for r in rows} - {300, 301, 302, 303, 304}
    sequences = collections.defaultdict(list)
    for r in places:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    tokens = {r.doc_id: r.length for r in places}
    assert tokens[201] < 0.6 * tokens[200]  # the passage stays once


def test_mixed_languages_go_without_a_shuffle_of_texts(spark):
    """Texts of two made-up languages, and one that has half of each."""
    texts = [("a b c d " * 20, "xx"), ("q r s t " * 20, "yy")] * 20 + [("a b c d q r s t u v w " * 10, None)]
    docs = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in kept.collect()} >= set(range(40))
