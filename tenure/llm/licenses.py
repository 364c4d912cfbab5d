"""Finds license notices by how well they compress next to known ones.

Words that repeat a notice, give or take some, need few bytes if the compressor
may refer to that notice. Where a text has a telling word of a notice, as many
words around it as the notice has are compressed, and if that saves enough,
compared with the notice word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import read_table

# Sentences that name or grant a license, as they are commonly written.
GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("public-domain", "This work is in the public domain."),
    ("public-domain", "This work has been released into the public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    *((name, f"This program is free software: {GNU.format(full)}.") for name, full in (
        ("GPL", "General Public License"), ("LGPL", "Lesser General Public License"),
        ("LGPL", "Library General Public License"), ("AGPL", "Affero General Public License"),
    )),
    *((f"{name}-{version}", f"This program is free software: {GNU.format(full)}, either version {version} of the License, or (at your option) any later version.") for name, full, version in (
        ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Library General Public License", "2.0"), ("LGPL", "Lesser General Public License", "2.1"),
        ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0"),
    )),
    *((name, sentence.format(full)) for name, full in (
        ("AGPL-3.0", "GNU Affero General Public License, version 3"),
        ("Apache-2.0", "Apache License, Version 2.0"),
        ("BSD", "BSD License"),
        ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
        ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
        ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
        ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
        ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"),
        ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
        ("EPL-2.0", "Eclipse Public License 2.0"),
        ("GPL-2.0", "GNU General Public License, version 2"),
        ("GPL-3.0", "GNU General Public License, version 3"),
        ("ISC", "ISC License"),
        ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
        ("MIT", "MIT License"),
        ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ) for sentence in ("This work is licensed under the {}.", "Licensed under the {}.", "Released under the {}.")),
    *((name, sentence.format(short)) for name, short in (
        ("AGPL-3.0", "AGPL-3.0"), ("Apache-2.0", "Apache-2.0"), ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause"),
        ("BSL-1.0", "BSL-1.0"), ("CC0-1.0", "CC0-1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
        ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
        ("CC-BY-SA-3.0", "CC BY-SA 3.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("EPL-2.0", "EPL-2.0"), ("GPL-2.0", "GPL-2.0"),
        ("GPL-3.0", "GPL-3.0"), ("ISC", "ISC"), ("LGPL-2.1", "LGPL-2.1"), ("LGPL-3.0", "LGPL-3.0"), ("MIT", "MIT"),
        ("MPL-2.0", "MPL-2.0"), ("Unlicense", "Unlicense"), ("Zlib", "Zlib"),
    ) for sentence in ("Licensed under {}.", "SPDX-License-Identifier: {}")),
)

CUE = r"(?i)licen[cs]e|permission|redistribut|distributed under|reserved|released|domain|waived"
WORD = re.compile(r"\w+(?:\.\w+)*")
# Words of templates that start a comparison where a text has them.
ANCHOR = re.compile(r"licensed?|permission|redistribut\w*|reserved|released|domain|waived")
# Words that tell licenses apart. A notice has the same ones as the text, no more and no fewer.
TELLING = re.compile(
    r"[0-9][0-9.]*|a?l?gpl|affero|apache|attribution|boost|bsd|bsl|by|cc0?|eclipse|epl|gnu|isc|lesser|library|mit|mozilla|mpl"
    r"|nc|nd|noderiv\w*|noncommercial|sa|sharealike|unlicense|zlib"
)
CLOSING = re.compile(r"[\"')]*[.:;]?")
LEAST_SAVED = 0.3
MOST_CHANGED = 0.2


def plain(word: str) -> str:
    """One form of words that are written in several: license and licence, 3, 3.0 and v3."""
    word = re.sub(r"^v(?=[0-9])|(?<=[0-9])\.0$", "", word.lower())
    return word.replace("licence", "license")


def words(text: str) -> list[str]:
    return [plain(w) for w in WORD.findall(text)]


def telling(own: list[str]) -> set[str]:
    return {w for w in own if TELLING.fullmatch(w)}


class Notices:
    """Known notices, each as a compressor that has it as raw dictionary."""

    def __init__(self, templates=TEMPLATES) -> None:
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = []
        self.anchors = defaultdict(list)
        for i, (name, text) in enumerate(templates):
            expected = words(text)
            content = zstandard.ZstdCompressionDict(" ".join(expected).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known.append((name, expected, zstandard.ZstdCompressor(level=3, dict_data=content)))
            for at, word in enumerate(expected):
                if ANCHOR.fullmatch(word):
                    self.anchors[word].append((i, at))

    def sizes(self, own: list[str], known: int) -> tuple[int, int]:
        """Compressed size of ``own`` alone and next to a known notice."""
        data = " ".join(own).encode()
        return len(self.plain.compress(data)), len(self.known[known][2].compress(data))

    def closest(self, own: list[str], expected: list[str]) -> tuple[int, int, int]:
        """Begin and end of the part of ``own`` that is most like ``expected``, and the number of differing words."""
        blocks = SequenceMatcher(None, own, expected, autojunk=False).get_matching_blocks()[:-1]
        same, best = [0, *accumulate(b.size for b in blocks)], (0, 0, len(expected))
        for i, first in enumerate(blocks):
            for j in range(i, len(blocks)):
                end = blocks[j].a + blocks[j].size
                changed = max(end - first.a, len(expected)) - (same[j + 1] - same[i])
                if changed < best[2]:
                    best = first.a, end, changed
        return best

    def find(self, text: str) -> list[tuple[int, int, str, float, int]]:
        """Begin, end, license, share of bytes saved and number of differing words of each notice, in order of place.

        Only words count, so notices may run over line breaks, comment signs and
        semicolons. Known notices are tried in the order of the bytes they spare less those
        that remain, and the first whose words agree with the text takes its place.
        """
        places = [m.span() for m in WORD.finditer(text)]
        own, ranked = [plain(text[a:b]) for a, b in places], []
        for i, start in {(i, place - at) for place, word in enumerate(own) for i, at in self.anchors.get(word, ())}:
            alone, beside = self.sizes(own[max(start, 0) : start + len(self.known[i][1])], i)
            if 1 - beside / alone >= LEAST_SAVED:
                ranked.append((2 * beside - alone, i, start))
        taken, result = set(), []
        for _, i, start in sorted(ranked):
            name, expected, _ = self.known[i]
            spare = int(MOST_CHANGED * len(expected))
            first = max(start - spare, 0)
            begin, end, changed = self.closest(own[first : start + len(expected) + spare], expected)
            begin, end = first + begin, first + end
            if changed <= spare and telling(own[begin:end]) == telling(expected) and taken.isdisjoint(range(begin, end)):
                taken.update(range(begin, end))
                stop = places[end - 1][1]
                stop += len(CLOSING.match(text, stop)[0])
                alone, beside = self.sizes(own[begin:end], i)
                result.append((places[begin][0], stop, name, 1 - beside / alone, changed))
        return sorted(result)


def notices_in(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    notices = Notices()
    for frame in frames:
        rows = [(doc_id, *notice) for doc_id, text in zip(frame["doc_id"], frame["text"]) for notice in notices.find(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "begin", "end", "license", "saved", "words_changed"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each license notice in ``docs`` (doc_id, text).

    begin and end are character positions of the notice, ``saved`` the share
    of bytes that the closest notice spares, words_changed the words that differ
    from it. Null and empty texts have none; repeated rows give repeated
    results; other columns are ignored.
    """
    likely = docs.where(F.col("text").rlike(CUE)).select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = likely.mapInPandas(notices_in, "doc_id string, begin long, end long, license string, saved double, words_changed long")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the table of documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
