"""Licence recognition by sentences.

Texts are cut into sentences, each normalised sentence that licences use is mapped to its identifier,
and a document's identifiers, in order, are matched against rules for whole licences.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Normalised sentences (lower case, words and digits only) of common licences, by identifier. A sentence
#: also ends at a colon or semicolon.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license", "mit license", "the mit license mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "isc-grant": [f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies" for x in ("", "or ")],
    "0bsd-grant": [f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted" for x in ("", "or ")],
    "apache-2-name": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license", "released under the apache license version 2 0", "the asf licenses this file to you under the apache license version 2 0 the license", "apache license version 2 0 january 2004 http www apache org licenses"],
    "apache-2-terms": ["you may not use this file except in compliance with the license"],
    "mpl-1.1-subject": ["the contents of this file are subject to the mozilla public license version 1 1 the license"],
    "mpl-2-subject": ["this source code form is subject to the terms of the mozilla public license v", "mozilla public license version 2 0"],
    "epl-2-name": [f"this program and the accompanying materials are made available under the terms of the eclipse public license {v}2 0 which {y} available at {h} www eclipse org legal epl 2 0" for v in ("", "v ") for y in ("is", "accompanies this distribution and is") for h in ("http", "https")],
    "boost-name": ["distributed under the boost software license version 1 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "bsd-endorsement": [f"{x} be used to endorse or promote products derived from this software without specific prior written permission" for x in ("neither the name of the copyright holder nor the names of its contributors may", "the name of the author may not")],
    "cc0": ["released under cc0 1 0", "licensed under cc0 1 0", "this work is in the public domain"],
    "reserved": ["all rights reserved"],
}

#: Licences and the identifiers that they are made of; a rule comes before those that it contains.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-name", "apache-2-terms"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("MPL-1.1", ["mpl-1.1-subject", "apache-2-terms"]),
    ("MPL-2.0", ["mpl-2-subject"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("EPL-2.0", ["epl-2-name"]),
    ("BSL-1.0", ["boost-name"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant"]),
    ("CC0-1.0", ["cc0"]),
    ("all rights reserved", ["reserved"]),
]

for _kind, _name, _dates in (
    ("gpl", "general", {"2": "june 1991", "3": "29 june 2007"}),
    ("lgpl", "lesser general", {"2.1": "february 1999", "3": "29 june 2007"}),
    ("agpl", "affero general", {"3": "19 november 2007"}),
):
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_name} public license"
    _by = "as published by the free software foundation"
    SENTENCES[f"{_kind}-grant"] = [f"{_terms} {_by}"]
    for _version, _date in _dates.items():
        _v, _id = _version.replace(".", " "), f"{_kind}-{_version}"
        _licence = f"{_kind.upper()}-{_version if '.' in _version else _version + '.0'}"
        _later = f"either version {_v} of the license or at your option any later version"
        SENTENCES[f"{_id}-name"] = [f"gnu {_name} public license version {_v} {_date}"] + [
            f"{x}licensed under the gnu {_name} public license {y}{_v}" for x in ("", "this work is ", "this project is ") for y in ("version ", "v")
        ]
        SENTENCES[f"{_id}-grant"] = [f"{_terms} version {_v} {_by}", f"{_terms} {_by} version {_v}", f"{_terms} {_by} version {_v} of the license"]
        SENTENCES[f"{_id}-or-later-grant"] = [f"{_terms} {_by} {_later}"]
        SENTENCES[f"version-{_version}-or-later"] = [_later]
        SENTENCES[f"version-{_version}"] = [f"version {_v}", f"version {_v} of the license"]
        RULES += [
            (f"{_licence}-or-later", [f"{_kind}-grant", f"version-{_version}-or-later"]),
            (f"{_licence}-or-later", [f"{_id}-or-later-grant"]),
            (_licence, [f"{_kind}-grant", f"version-{_version}"]),
            (_licence, [f"{_id}-grant"]),
            (_licence, [f"{_id}-name"]),
        ]

for _kind, _name in {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}.items():
    _short = f"licensed under cc {_kind.replace('-', ' ')} 4 0"
    SENTENCES[f"cc-{_kind}-4"] = [_short, f"this work is {_short}", f"this work is licensed under a creative commons {_name} 4 0 international license"]
    RULES.append((f"CC-{_kind.upper()}-4.0", [f"cc-{_kind}-4"]))

#: Begins the identifier of a line that states a licence by its short name.
SPDX = "spdx "
_IDS = {sentence: name for name, sentences in SENTENCES.items() for sentence in sentences}
#: Every known sentence has one of these.
_MARKS = r"(?i)licen[sc]e|permi|cc|copyright|public domain|rights reserved|redistribut|as.is|advertising materials|version [23]"
_end = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n")
_line_end = re.compile(r"(?<=[.!?:;])\s+|\n")
#: A full stop before a small letter belongs to a name ("Example Inc. nor").
_capital_end = re.compile(r"(?<=[!?:;])\s+|(?<=\.)\s+(?![a-z])|\n\s*\n")
#: Sentences that name a licence may have more words around that.
_naming = re.compile(r"(?<!not )\b(?:" + "|".join(sorted((s for s in _IDS if re.search(r"\bunder (the|a|cc)", s)), key=len, reverse=True)) + r")\b")
_spdx = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+)")
_other = re.compile(r"[\W_]+")
#: The BSD licences name the holder here.
_holder = re.compile(r"^neither the name of .{1,200}? nor the names of (its|their|any) (other )?contributors may\b")


def _normalised(sentence: str) -> str:
    plain = _other.sub(" ", sentence).strip().lower()
    return _holder.sub("neither the name of the copyright holder nor the names of its contributors may", plain) if plain.startswith("neither") else plain


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """Start, end and identifier of every licence sentence, whether it is wrapped over lines or stands
    on a line of its own."""
    found, naming = {(m.start(), m.end(), SPDX + m[1]) for m in _spdx.finditer(text)}, set()
    for border in (_end, _line_end, _capital_end):
        start = 0
        for at, after in [*((m.start(), m.end()) for m in border.finditer(text)), (len(text), len(text))]:
            sentence = _normalised(text[start:at])
            if name := _IDS.get(sentence):
                found.add((start, at, name))
            elif " under " in sentence and (named := _naming.search(sentence)):
                naming.add((start, at, _IDS[named[0]]))
            start = after
    # A name inside a longer sentence counts only where no sentence is known as a whole.
    for start, at, name in sorted(naming, key=lambda f: f[1] - f[0]):
        if all(at <= a or b <= start for a, b, _ in found):
            found.add((start, at, name))
    return sorted(found)


def matched_rules(found: list[tuple[int, int, str]]) -> list[dict]:
    """Licences whose identifiers follow each other in `found`; each sentence serves one rule.

    Licence sentences that no rule takes up are reported as `unknown`, but for mere version numbers.
    """
    names, out, k = [f[2] for f in found], [], 0
    while k < len(found):
        other = names[k].removeprefix(SPDX) if names[k].startswith(SPDX) else "unknown"
        licence, parts = next((r for r in RULES if names[k : k + len(r[1])] == r[1]), (other, [names[k]]))
        if licence != "unknown" or not names[k].startswith("version-"):
            out.append({"licence": licence, "start": found[k][0], "end": found[k + len(parts) - 1][1], "sentences": parts})
        k += len(parts)
    return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences that each whole text states.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns one row per input row: `doc_id`,
    `licences` (distinct names in alphabetical order) and `matches` (name, characters from `start` to
    `end`, sentence identifiers). A text that is null or states none gives empty arrays.
    """

    def batches(it):
        for batch in it:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([matched_rules(known_sentences(t)) if t else [] for t in batch.column("text").to_pylist()], kind)],
                ["doc_id", "matches"],
            )

    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.list_(pa.string()))]))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    # Texts without any word of a licence sentence need no cutting and stay out of Python.
    marked = F.when(F.col("text").rlike(_MARKS), F.col("text"))
    return (
        docs.select("doc_id", marked.alias("text"))
        .mapInArrow(batches, f"doc_id {doc_id}, matches array<struct<licence: string, start: long, end: long, sentences: array<string>>>")
        .select("doc_id", F.array_sort(F.array_distinct("matches.licence")).alias("licences"), "matches")
    )
