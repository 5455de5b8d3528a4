"""Repeated passages, near-copies, fingerprints and quality counts against brute force."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bondlake.llm import fingerprints, near_copies, quality, repeats

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Invented texts with shared passages, copies with a few words changed, runs and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, page = text(60), text(200).split(" ")
    rows = [None, "", " \n", "one two", "One TWO", "ab " * 400, "z" * 500, "ab " * 300]
    rows += [f"{text(30)} {passage}\n{text(20)}" for _ in range(12)] + [f"{passage[40:180]} {text(9)}" for _ in range(4)]
    for _ in range(40):
        copy = list(page)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    rows += [" ".join(page)] * 5
    return [(3 * k + 1, t, f"host{k % 2}", "other") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # `phrases`, `start` and `family` are names that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, phrases string").selectExpr(
        "*", "1 as start", "2 as family", "3 as key"
    ).repartition(5)


def test_repeats(docs, rows, monkeypatch):
    for held in (repeats.HELD, 3):  # with 3, frequent triggers take the way for very frequent ones
        monkeypatch.setattr(repeats, "HELD", held)
        found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
        seen = set()
        for doc_id, text, *_ in rows:
            data = (text or "").encode()
            gone = bytearray(len(data))
            for k in range(len(data) - 99):
                if data[k : k + 100] in seen:
                    gone[k : k + 100] = b"\1" * 100
                seen.add(data[k : k + 100])
            kept = bytes(b for b, g in zip(data, gone) if not g)
            r = found[doc_id]
            assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
            assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_copies(docs, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "TEXTS", 7)  # families span several blocks
    monkeypatch.setattr(near_copies, "SIGNATURES", 5)
    sets = {}
    for doc_id, text, *_ in rows:
        words = _WORD.findall((text or "").lower())
        sets[doc_id] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} - {()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.group_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), group[k], group[k] == k) for k, s in sets.items()
    }


def test_edited_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    order = sorted(((k, t or "") for k, t, *_ in rows), reverse=True)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (text == edited) <= (r.fingerprint == r.edited_fingerprint and r.near_edited == 1)
        assert (text == after) <= (r.near_next == 1)


def test_shared_passages_share_a_fingerprint():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abcdef ") for _ in range(n))
    for _ in range(100):
        shared = text(fingerprints.GRAM + fingerprints.WINDOW - 1)
        a, b = (fingerprints.winnow(text(rng.randrange(300)) + shared + text(rng.randrange(300)))[0] for _ in range(2))
        assert set(a.tolist()) & set(b.tolist())


def test_half_of_a_short_text_is_known_again():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    for n in range(2 * fingerprints.GRAM, 170):
        for following in (text(n), text(n // 4)):
            own = text(n)
            row = fingerprints._compared(1, own, fingerprints.winnow(own)[0], following, fingerprints.winnow(following)[0])
            assert row["near_edited"] > 0


def test_signatures_of_long_texts_differ():
    rng = np.random.default_rng(5)
    a, b = (near_copies.signature(rng.integers(0, 2**64, 100_000, np.uint64)) for _ in range(2))
    assert (a == b).sum() < 2


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality.judge(docs, most_documents=3).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words, places = _WORD.findall(text), collections.defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = len({k + j for p in places.values() if len(p) > 1 for k in p for j in range(8)})
        lines = [x for x in text.split("\n") if _WORD.search(x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated
        )
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_documents_of_boilerplate_go_and_others_stay(spark):
    own = lambda k: " ".join(f"own{k}word{j}" for j in range(25))
    menu = " ".join(f"menu{j}" for j in range(30))
    rows = [(k, f"{menu}\n{own(k)}", "a") for k in range(40)] + [(100, menu, "a"), (101, menu, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.judge(docs, most_documents=10).filter("not kept").collect()} == {100}


def test_boilerplate_of_many_lines_is_found(spark):
    menu = "\n".join(f"menu {j} of the site" for j in range(20))
    rows = [(k, f"{menu}\nown {k}", "a") for k in range(40)]
    # Exact copies are one document: their lines are no boilerplate.
    page = "\n".join(f"line {j} of a page" for j in range(20))
    docs = spark.createDataFrame(rows + [(100 + k, page, "a") for k in range(40)], "doc_id long, text string, source string")
    # All are alike but for one line, so the first of them stays.
    assert {r.doc_id for r in quality.judge(docs).filter("not kept").collect()} == set(range(1, 40))


def test_one_of_many_near_copies_on_a_host_stays_whole(spark):
    """Made-up texts of 20 lines, each with another line changed."""
    line = lambda k, j: " ".join(f"line{j}word{i}" for i in range(12)) + (" changed" * 3 if j == k % 20 else "") + (f" {k}" if j == k % 20 else "")
    rows = [(k, "\n".join(line(k, j) for j in range(20)), "a") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.char_length("text"))
    assert [(r.doc_id, r.text) for r in corpus_pipeline.keep_good_documents(spark, docs, "").collect()] == [rows[0][:2]]


def test_boilerplate_lines_are_taken_out(spark):
    own = lambda k: "\n\n".join(" ".join(f"own{k}word{10 * i + j}" for j in range(12)) for i in range(3))
    rows = [(k, f"Menu  one\n{own(k)}\n menu two ", None if k % 2 else "a") for k in range(80)] + [(100, f"Menu  one\n{own(100)}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.char_length("text"))
    found = {r.doc_id: r for r in corpus_pipeline.keep_good_documents(spark, docs, "").collect()}
    assert {k: r.text for k, r in found.items()} == {k: own(k) for k in range(80)} | {100: rows[-1][1]}
    assert all(r.n_chars == len(r.text) for r in found.values())
    shares = {r.doc_id: r.boilerplate for r in quality.judge(docs).collect()}
    assert shares[100] == 0 and shares[3] == pytest.approx(17 / (17 + len(own(3).replace("\n", ""))))


def test_rows_delivered_twice_and_rows_without_an_id_stay_once(spark):
    text = lambda k: " ".join(f"text{k}word{j}" for j in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (2, text(3)), (None, text(4)), (None, text(4)), (None, text(1)), (5, text(5)), (None, "short")]
    docs = spark.createDataFrame([(*r, "a", len(r[1])) for r in rows], "doc_id long, text string, source string, n_chars long")
    folder = tempfile.mkdtemp(prefix="run-")
    corpus_pipeline.keep_good_documents(spark, docs, "").write.parquet(f"{folder}/good")
    found = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{folder}/good"), "").collect()
    assert sorted(r.text for r in found) == [text(k) for k in range(1, 6)]
    ids = {r.text: r.doc_id for r in found}
    assert (ids[text(1)], ids[text(5)]) == (1, 5) and 2 in (ids[text(2)], ids[text(3)]) and len(set(ids.values())) == 5


def test_odd_and_empty_tables(spark, odd, docs):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    none = docs.limit(0)
    twice = docs.union(docs).union(docs.selectExpr("null as doc_id", *docs.columns[1:]))
    for operator in (repeats.remove_repeats, near_copies.group_near_copies, fingerprints.compare_edited, quality.judge):
        assert operator(table).count() == table.count()
        assert operator(none).count() == 0
        assert operator(twice).count() == twice.count()


def test_shared_template_is_no_family(spark):
    """Made-up pages that share 30% of their words are never compared as texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    template = " ".join(word() for _ in range(60))
    pages = [(k, template + " " + " ".join(word() for _ in range(140))) for k in range(1500)]
    index = near_copies.index_documents(spark.createDataFrame(pages, "doc_id long, text string"), 3).collect()
    likes = near_copies.like_signatures([r.signature for r in index], len(index))
    assert sum(len(found) - 1 for found in likes) < 20


def test_chain_of_copies(spark):
    """Each made-up text is like the next one only; all are one group."""
    words = [f"w{k}" for k in range(400)]
    chain = [(k, " ".join(words[10 * k : 10 * k + 200])) for k in range(20)]
    found = near_copies.group_near_copies(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
