"""Find license texts and notices in documents.

Every template's word triples are hashed and winnowed: of each two neighbours
the smaller hash is kept, in an inverted index to the templates and places it
stands in. Documents are winnowed alike, so any four words in a row that they
share with a template give a common hash. Each hit proposes where the template
would lie in the document. There the two are aligned word by word within a
band, which allows for changed, missing and added words, and the alignment
gives the matched share of the template and the span in the document. Phrases
that tell a license from its relatives, such as the version, must be there whole.
Templates of fewer than four words are sought word for word instead.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.contamination import words_of
from workledger.llm.storage import read_table

FSF_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
              "published by the Free Software Foundation")
GNU_LICENSES = [
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
]
CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met")
BSD_SOURCE = (": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer. ")
BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
              "following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: This product includes software developed by the organization. ")
BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission.")
MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so")


def gnu_templates() -> list[tuple[str, ...]]:
    """Notices of each GNU license and version, with and without later ones, and of each license alone."""
    made = []
    for kind, title, versions in GNU_LICENSES:
        short, long = f"This work is licensed under the {title}", FSF_NOTICE.format(title=title)
        made += [(f"LicenseRef-{kind}", short, title), (f"LicenseRef-{kind}", long, title)]
        for number in versions:
            name, version = f"{kind}-{number}", f"version {number.removesuffix('.0')}"
            made += [
                (name, f"{short}, {version}.", title, version),
                (name, f"{long}, {version} of the License.", title, f"Foundation, {version}"),
                (f"{name}-or-later", f"{short}, {version} or later.", title, f"{version} or later"),
                (f"{name}-or-later", f"{short}, {version} or any later version.", title, version, "any later version"),
                (f"{name}-or-later", f"{long}, either {version} of the License, or (at your option) any later version.",
                 title, version, "any later version")]
    return made


def cc_templates() -> list[tuple[str, ...]]:
    """Notices of each Creative Commons license and version, and of those licenses in general."""
    made = [("LicenseRef-CC", "Licensed under CC BY", "CC BY"),
            ("LicenseRef-CC", "This work is licensed under a Creative Commons License.", "Creative Commons"),
            ("CC0-1.0", "Licensed under CC0 1.0.", "CC0 1.0")]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            title = "-".join(CC_TERMS[term] for term in kind.split("-")) + f" {version}"
            title = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
            made += [(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", f"CC {kind} {version}"),
                     (f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} International "
                                              "License.", f"Commons {title}")]
    return made


#: Well-known license notices: the SPDX identifier, the text, and the phrases in it without which it is another license.
#: Names that begin with LicenseRef are for notices that SPDX does not list or that leave open which version is meant.
TEMPLATES = [
    ("MIT", "Released under the MIT License.", "MIT"),
    ("MIT", MIT_GRANT),
    ("MIT-0", MIT_GRANT + ". The Software is provided \"as is\"", "to do so. The Software is provided"),
    ("LicenseRef-Apache", "Licensed under the Apache License.", "Apache"),
    *((f"Apache-{version}", f"Licensed under the Apache License, Version {version}.", "Apache", f"Version {version}")
      for version in ("1.0", "1.1", "2.0")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", "Apache", "Version 2.0"),
    *gnu_templates(),
    ("LicenseRef-BSD", "Released under the BSD License.", "BSD"),
    *((f"BSD-{n}-Clause", f"Released under the {title} License.", title)
      for n in (2, 3, 4) for title in (f"BSD {n}-Clause", f"{n}-Clause BSD")),
    ("LicenseRef-BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + BSD_SOURCE + BSD_BINARY, "Redistributions in binary form"),
    ("BSD-3-Clause", BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_NAMES, "Redistributions in binary form",
     "endorse or promote products"),
    ("BSD-4-Clause", BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES,
     "Redistributions in binary form", "All advertising materials", "endorse or promote products"),
    ("ISC", "Released under the ISC License.", "ISC"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *cc_templates(),
    ("LicenseRef-All-rights-reserved", "All rights reserved."),
]
#: The words of ``words_of`` in a text that is not yet encoded.
WORDS = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SHINGLE, WINDOW = 3, 2
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Whether a template word may be missing, must be there, or must be there with the next one right behind it.
FREE, REQUIRED, JOINED = range(3)
#: An alignment that lacks a required word.
FAILED = (-1 << 40, 0, 0)


def winnowed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word triples kept. Codes are those of template words, -1 for other words."""
    if len(codes) < SHINGLE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    parts = [codes[i:len(codes) - SHINGLE + 1 + i] for i in range(SHINGLE)]
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes = (hashes ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes[np.minimum.reduce(parts) < 0] = NOTHING
    around = np.concatenate([[NOTHING], hashes, [NOTHING]])
    kept = (hashes != NOTHING) & ((hashes <= around[:-2]) | (hashes <= around[2:]))
    if len(hashes) >= WINDOW:  # at the ends only the inner neighbour forms a window
        kept[0], kept[-1] = (hashes[0] != NOTHING and hashes[0] <= hashes[1]), (
            hashes[-1] != NOTHING and hashes[-1] <= hashes[-2])
    places = np.flatnonzero(kept)
    return places, hashes[places]


def verbatim(template: list[int], codes: np.ndarray) -> list[int]:
    """Where the words of ``template`` stand in a row."""
    count = max(len(codes) - len(template) + 1, 0)
    return np.flatnonzero(np.logical_and.reduce([codes[i:i + count] == w for i, w in enumerate(template)])).tolist()


class TemplateIndex:
    """The words of license templates and the inverted index of their winnowed hashes."""

    def __init__(self, templates: list[tuple[str, ...]]):
        self.names = [name for name, *_ in templates]
        texts = [words_of(text.encode()) for _, text, *_ in templates]
        self.rules = [rules_of(words, phrases) for words, (_, _, *phrases) in zip(texts, templates)]
        self.codes = {word: i for i, word in enumerate(dict.fromkeys(w for words in texts for w in words))}
        self.texts = [[self.codes[w] for w in words] for words in texts]
        self.required = [{w for w, rule in zip(text, rules) if rule} for text, rules in zip(self.texts, self.rules)]
        self.short = [number for number, text in enumerate(self.texts) if 0 < len(text) < SHINGLE + WINDOW - 1]
        self.index: dict[int, list[tuple[int, int]]] = {}
        for number, text in enumerate(self.texts):
            if number in self.short:
                continue
            for place, value in zip(*(x.tolist() for x in winnowed(np.array(text)))):
                self.index.setdefault(value, []).append((number, place))
        self.hashes = np.array(sorted(self.index), dtype=np.uint64)

    def matches(self, words: list[bytes], least_coverage: float) -> list[tuple[float, int, int, int]]:
        """``(coverage, template, first word, last word)`` of the licenses in a text, in order, without overlaps."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        places, hashes = winnowed(codes)
        hit = np.isin(hashes, self.hashes)
        proposed = sorted({(number, place - at) for place, value in zip(places[hit].tolist(), hashes[hit].tolist())
                           for number, at in self.index[value]})
        found = [(len(self.texts[number]), number, place, place + len(self.texts[number]) - 1)
                 for number in self.short for place in verbatim(self.texts[number], codes)]
        last, present = (-1, 0), set(codes.tolist()) if proposed else set()
        for number, start in proposed:
            if not self.required[number] <= present:
                continue
            if number == last[0] and start - last[1] <= band_of(self.texts[number]) // 2:
                continue  # the band around the last proposal covers this one
            last = (number, start)
            count, first, end = align(self.texts[number], self.rules[number], codes, start)
            if count >= least_coverage * len(self.texts[number]):
                found.append((count, number, first, end))
        taken: list[tuple[int, int, int, int]] = []
        free = np.ones(len(words) + 1, dtype=bool) if found else None
        for match in sorted(found, key=lambda m: (-m[0], m[3] - m[2], m[1], m[2])):
            if free[match[2]:match[3] + 1].all():
                free[match[2]:match[3] + 1] = False
                taken.append(match)
        return [(count / len(self.texts[number]), number, first, end)
                for count, number, first, end in sorted(taken, key=lambda m: m[2])]


def rules_of(words: list[bytes], phrases: list[str]) -> list[int]:
    """For each template word whether it is free, or required by one of the ``phrases``, which the template has."""
    rules = [FREE] * len(words)
    for phrase in map(words_of, map(str.encode, phrases)):
        at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        for i in range(at, at + len(phrase)):
            rules[i] = max(rules[i], JOINED if i < at + len(phrase) - 1 else REQUIRED)
    return rules


def band_of(template: list[int]) -> int:
    """By how many words a copy may run ahead of or behind its template: more for longer ones."""
    return min(1 + len(template) // 4, 8)


def align(template: list[int], rules: list[int], codes: np.ndarray, start: int) -> tuple[int, int, int]:
    """The most template words found in order in the text near ``start``, and the first and last place of them.

    Template word ``i`` is sought within a band of places around ``start + i``.
    The number is negative if words that the ``rules`` require are not there.
    """
    band = band_of(template)
    begin = start - band
    text = [int(codes[j]) if 0 <= j < len(codes) else -1 for j in range(begin, start + len(template) + band + 1)]
    above = [(0, 0, 0)] * (2 * band + 2)
    for i, (word, rule) in enumerate(zip(template, rules)):
        row = []
        for d in range(2 * band + 1):
            before = row[-1] if row and rule != JOINED else FAILED
            best = max(above[d], above[d + 1], before, key=lambda cell: cell[0]) if rule == FREE else before
            if text[i + d] == word and above[d][0] >= max(best[0], 0):
                count, first, _ = above[d]
                best = (count + 1, first if count else begin + i + d, begin + i + d)
            row.append(best)
        above = [*row, FAILED]
    return max(above, key=lambda cell: cell[0])


def licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             templates: list[tuple[str, ...]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """``(doc_id, license, coverage, begin, end)``: one row for each license text or notice found.

    ``coverage`` is the share of the template's words that the document has in
    order, at least ``least_coverage``; ``begin`` and ``end`` are positions of
    characters. Where templates overlap the one with more matched words counts.
    Each of ``templates`` is a name, a text and any number of phrases from that
    text which a document must have unchanged, whatever its coverage.
    Templates of fewer than four words must stand word for word. Documents without
    a license, null texts among them, have no row; repeated rows repeat theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates or TEMPLATES))
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("begin", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<license: string, coverage: double, begin: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        results, index = [], shared.value
        for text in texts.cast(pa.large_binary()):
            raw = text.as_py()
            found = index.matches(words_of(raw), least_coverage) if raw else []
            spans = [m.span() for m in WORDS.finditer(raw.decode())] if found else []
            results.append([{"license": index.names[number], "coverage": coverage, "begin": spans[first][0],
                             "end": spans[last][1]} for coverage, number, first, last in found])
        return pa.array(results, kind)

    # Spark would otherwise scan each text once to drop those without a license and once more for the result.
    once = scan.asNondeterministic()
    rows = docs.select(F.col(doc_id).alias("doc_id"), once(text).alias("found"))
    return rows.select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every stored document."""
    return licenses(read_table(spark, folder, "documents"))
