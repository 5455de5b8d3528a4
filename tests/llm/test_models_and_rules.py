"""Languages by held-out accuracy; likelihood, licences and preference examples on small rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

import corpus_pipeline
from bondlake.llm import languages, licences, likelihood, preferences, quality


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = languages.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 ?!", "en"), (4, "12 ½ 3 ⅔", "en"), (3, "the cat", None), (None, "", None)], "doc_id long, text string, lang string")
    for table in (docs, docs.filter("lang is null"), docs.limit(0)):
        rows = languages.identify(table).collect()
        assert len(rows) == table.count()
        assert all((r.lang_pred, r.score) == ("und", 0) for r in rows if r.doc_id != 3)


def test_documents_without_any_label_stay_if_they_have_letters(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 ?!", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_forward_backward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    shares, total = np.zeros((4, 3)), 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        shares[range(4), path] += weight
    likely, expected = languages.forward_backward(scores, moves, np.ones((1, 4), bool))
    assert np.allclose(likely[0], shares / total)
    assert np.isclose(expected.sum(), 3)


def test_predictions_are_probabilities_and_training_helps(spark):
    w = likelihood.split_weights(likelihood.first_weights())
    around = np.full((likelihood.WORDS, 4), 7)
    every = likelihood.log_probabilities(w, np.arange(likelihood.WORDS), around)
    assert np.isclose(np.exp(every).sum(), 1, atol=1e-3)
    rows = [(k, "a b c d e f g h " * 60) for k in range(900)] + [(1000, "h c a q z"), (1001, None), (1002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in likelihood.score_documents(docs).collect()}
    assert found[0].mean_log_likelihood > -2 > found[1000].mean_log_likelihood
    assert found[0].n_words == 480 and found[1001].n_words == found[1002].n_words == 0
    assert found[1001].mean_log_likelihood is None
    assert likelihood.score_documents(docs.limit(0)).count() == 0


def test_words_are_learned_at_every_place(spark):
    docs = spark.createDataFrame([(k, "a b c d e f g h i j") for k in range(20_000)], "doc_id long, text string")
    assert likelihood.score_documents(docs).first().mean_log_likelihood > -1


def test_licences(spark):
    mit = " ".join(licences.SENTENCES[k][0].capitalize() + "." for k in ("mit-grant", "mit-notice", "as-is"))
    texts = {
        1: "Some text | here\nReleased under the MIT License.\nMore text.",
        2: f"A program. {mit} The end.",
        3: "Licensed under the Apache License,\nVersion 2.0.",
        4: "You need permission and a licence to fish.",
        5: None,
        6: licences.SENTENCES["as-is"][0],
    }
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {k: r.licences for k, r in found.items()} == {1: ["MIT"], 2: ["MIT"], 3: ["Apache-2.0"], 4: [], 5: [], 6: ["unknown"]}
    match = found[1].matches[0]
    assert texts[1][match.start : match.end] == "Released under the MIT License."
    assert found[2].matches[0].sentences == ["mit-grant", "mit-notice", "as-is"]


GNU = """    This {0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2} as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
BSD = """Copyright (c) 2020, Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = {
    "GPL-3.0-or-later": GNU.format("program", ":", "General Public License", ",", "3"),
    "GPL-2.0-or-later": GNU.format("program", ";", "General Public License", ";", "2"),
    "LGPL-2.1-or-later": GNU.format("library", ";", "Lesser General Public\n    License", ";", "2.1"),
    "AGPL-3.0-or-later": GNU.format("program", ":", "Affero General Public License", ",", "3"),
    "GPL-2.0": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the Example Project nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
""",
}


def test_original_notices(spark):
    docs = spark.createDataFrame(list(NOTICES.items()) + [("none", "Changes\nVersion 2.\nVersion 3.")], "doc_id string, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {name: [name] for name in NOTICES} | {"none": []}


def test_notices_with_names_and_other_words(spark):
    texts = {
        "BSD-3-Clause": NOTICES["BSD-3-Clause"].replace("the Example Project nor", "Example Inc. nor"),
        "MIT": "// SPDX-License-Identifier: MIT\nint main() {}",
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
        "MIT ": "This source code is licensed under the MIT license found in the LICENSE file in the root directory.",
        "CC-BY-4.0": "Except where otherwise noted, this work is licensed under a Creative Commons Attribution 4.0 International License.",
    }
    docs = spark.createDataFrame([*texts.items(), ("none", "This is not licensed under the MIT license at all.")], "doc_id string, text string")
    found = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert found == {name: [name.strip()] for name in texts} | {"none": []}


@pytest.fixture
def chats(spark):
    # Chat turns made up for this test.
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (2, 0, "user", "x"), (3, 0, "user", None), (None, 0, "user", "y")]
    bad = [(1, 1, "assistant", "go away"), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "x"), (4, 0, "user", "z")]
    schema = "conv_id long, turn int, role string, text string"
    return spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)


def test_preference_examples(chats):
    rows = {r.conv_id: r for r in preferences.preference_examples(*chats).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(p) for p in rows[1].rejected] == [("<|im_start|>assistant\n", False), ("go away<|im_end|>\n", True)]
    assert [p.trained for p in rows[1].chosen] == [False, True, False, False]
    assert (rows[2].shared_turns, rows[2].chosen, rows[2].rejected) == (1, [], [])


def test_equal_turns_without_a_number_all_count(spark):
    # Chat turns made up for this test.
    turns = [(1, None, "user", "yes"), (1, None, "assistant", "ok"), (1, None, "user", "yes"), (1, 3, "user", "end"), (1, 3, "user", "end")]
    chat = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    row = preferences.preference_examples(chat, chat.filter("role = 'user'")).first()
    assert [p.text for p in row.chosen if not p.text.startswith("<")] == ["ok<|im_end|>\n", "yes<|im_end|>\n", "yes<|im_end|>\n"]


def test_texts_meet_their_frequent_lines_the_same_way_at_every_size(spark):
    docs = spark.createDataFrame([(k, f"menu\ntext {k}", "host") for k in range(40)], "doc_id long, text string, source string")
    judged = quality.judge(docs)
    assert "SortMergeJoin" in judged._jdf.queryExecution().executedPlan().toString()
    assert {r.kept_text for r in judged.collect()} == {f"text {k}" for k in range(40)}
