"""Spelling variants, benchmark phrases and shared conversation beginnings against brute force."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from bondlake.llm import phrases, prefix_forest, spellings

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_spellings(spark):
    rng = random.Random(5)
    made_up = ["".join(rng.choice("abé") for _ in range(rng.randrange(7, 10))) for _ in range(150)]
    made_up += ["aaaaaaa", "aaaaaaaa", "baaaaaaa", "a" * 5000, "a" * 4999 + "b"]
    text = " ".join(w for w in made_up for _ in range(rng.choice([1, 2, 30, 400])))
    rows = [(1, text[: len(text) // 2] + " ", "x"), (2, text[len(text) // 2 :], "y"), (None, "Short ÉABBABA, ÉABBABA", "z"), (3, None, None), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string").repartition(3)
    n = collections.Counter(w.translate(_LOWER) for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 6)

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        same = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
        return a != b and short[same + (len(short) == len(long)) :] == long[same + 1 :]

    form, expected = {}, {}
    for w in n:
        best = min((v for v in n if near(v, w)), key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, n[w], sum(near(v, w) for v in n), n.get(form[w]))
    counted = spellings.count_words(docs)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.group_spellings(counted).collect()}
    assert found == expected and sum(f is not None for f in form.values()) > 5


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([(None, 3)], "word string, n long")).count() == 0


_ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_contamination(spark):
    rng = random.Random(7)
    rare = lambda: "".join(rng.choice("abcdefghij") for _ in range(9))
    text = lambda n: " ".join(rng.choice(["the", "of", "Ça", rare()]) for _ in range(n))
    items = [(k, text(rng.choice([1, 4, 10, 30]))) for k in range(12)]
    items += [(3, text(15)), (None, text(14)), (5, None), (6, " .. "), items[1], (20, "the the the the the the the the the the the")]
    docs = [(k, f"{text(40)} {rng.choice(items)[1]}; {text(5)}\n{rng.choice(items)[1]}") for k in range(40)]
    cut = items[0][1].split()
    docs += [(1, "the " * 60), (1, "the " * 60), (None, items[3][1].upper()), (50, None), (51, ""), (52, " ".join(cut[:9] + ["x"] + cut[9:]))]
    windows = collections.defaultdict(set)
    for item_id, t in items:
        w = _ITEM_WORD.findall((t or "").translate(_LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item_id)
    expected = collections.Counter()
    for doc_id, t in docs:
        w, hit, named = _ITEM_WORD.findall((t or "").translate(_LOWER)), set(), set()
        for phrase, ids in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    named |= ids - {None}
        expected[doc_id, len(w), len(hit), tuple(sorted(map(str, named))), bool(hit)] += 1
    given = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, term string, at int").repartition(3)
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, phrase int")
    found = phrases.contamination(given, benchmark)
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found.collect()) == expected


def test_near_phrases(spark):
    docs = spark.createDataFrame([(1, "see alpha the beta gamma"), (2, "gamma beta alpha"), (3, "alpha x x x x x x x x beta gamma")], "doc_id long, text string")
    wanted = spark.createDataFrame([(7, ["alpha", "beta", "gamma"])], "phrase_id long, phrase array<string>")
    assert {(r.doc.doc_id, r.exact) for r in phrases.find_phrases(docs, wanted).collect()} == {(1, False), (2, False)}
    assert phrases.find_phrases(docs, wanted.limit(0)).count() == 0


def brute_force_beginnings(turns: list[tuple], heads: dict) -> collections.Counter:
    stored = collections.defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            stored[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in stored.items()}
    members, ends, children = (collections.defaultdict(list) for _ in range(3))
    for c in own:
        head, n = heads.get(c, (c, 0))
        rebuilt = tuple(own.get(head, [])[:n] + own[c][n:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    leaves, saved, out = {}, {}, collections.Counter()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    for node, ids in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out[min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest] += 1
    return out


@pytest.mark.parametrize("adaptive", ["true", "false"])  # without it, the long conversations are cut into parts
def test_shared_beginnings(spark, adaptive):
    rng = random.Random(9)
    said = ["Yes", "No no", "", None, "Tell me more"]  # made-up turns
    turns = [(c, rng.choice([None, k, k // 2]), rng.choice(["user", None]), rng.choice(said)) for c in range(-3, 60) for k in range(rng.randrange(7))]
    long = [(k, "user", f"turn {k % 7} of a made-up chat") for k in range(600)]
    turns += [(c, *t) for c in (70, 71, 72) for t in long[: 600 - c % 2]] + [(None, 1, "user", "Yes")] + turns[:9]
    heads = {c: (c - c % 5, c % 4) for c in range(-3, 60) if c % 3} | {72: (71, 300), 58: (999, 1), 59: (70, 4)}
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        found = prefix_forest.shared_beginnings(
            spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, depth int, product string"),
            spark.createDataFrame([(c, *h) for c, h in heads.items()], "conv_id long, head_id long, head_turns int"),
        )
        assert collections.Counter(map(tuple, found.collect())) == brute_force_beginnings(turns, heads)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_forest.shared_beginnings(turns, spark.createDataFrame([], "conv_id long, head_id long, head_turns int")).count() == 0
