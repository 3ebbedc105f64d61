"""Find licence notices in documents by comparing word bigrams with templates.

A passage resembles a template if the Dice coefficient of their word bigrams is 0.8 or more. Such
a passage has between two thirds and one and a half times the template's bigrams, and shares at
least two thirds of them. So templates longer than a document allows, and those of which it has
too few bigrams, are left out before any passage is compared.

Notices of related licences resemble each other's templates. Of passages that overlap, only the
most similar one counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.word_hashes import mix, runs, word_hashes
from starmart.sources.tables import read_table

SIMILARITY = 0.8

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
)
_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_GNU_LINE = "This work is licensed under the GNU {} License, version {}."
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
    "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
    "commercial or non-commercial, and by any means."
)
_ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
    "it and redistribute it freely, subject to the following restrictions:"
)
_BOOST_GRANT = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
    "and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the "
    "Software is furnished to do so"
)
_CC0_WAIVER = (
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
)
_CC_LINE = "This work is licensed under a Creative Commons {} 4.0 International License."
#: (licence, text) of notices as they stand in files and on pages.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-2.0", _GNU_LINE.format("General Public", "2")),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public", "2")),
    ("GPL-3.0", _GNU_LINE.format("General Public", "3")),
    ("GPL-3.0", _GNU_HEADER.format("program", "General Public", "3")),
    ("LGPL-2.1", _GNU_LINE.format("Lesser General Public", "2.1")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", _GNU_LINE.format("Lesser General Public", "3")),
    ("LGPL-3.0", _GNU_HEADER.format("program", "Lesser General Public", "3")),
    ("AGPL-3.0", _GNU_LINE.format("Affero General Public", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public", "3")),
    ("ISC", _ISC_GRANT),
    ("BSD", _BSD_GRANT),
    ("MPL-2.0", _MPL_HEADER),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", _CC_LINE.format("Attribution")),
    ("CC-BY-SA-4.0", _CC_LINE.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC_LINE.format("Attribution-NonCommercial")),
    ("CC-BY-NC-SA-4.0", _CC_LINE.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", _CC_LINE.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-ND-4.0", _CC_LINE.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", _CC0_WAIVER),
    ("Unlicense", _UNLICENSE),
    ("Zlib", _ZLIB_GRANT),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", _BOOST_GRANT),
)

#: Normal form: ASCII letters in lower case, digits and non-ASCII bytes; all else is a space.
_NORMAL = np.full(256, 32, np.uint8)
for _span in (range(48, 58), range(97, 123), range(128, 256)):
    _NORMAL[_span.start : _span.stop] = _span
_NORMAL[65:91] = np.arange(97, 123)


def bigrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, owners) of the word bigrams of each text in normal form."""
    words, n = word_hashes(_NORMAL[data], ends)
    owner = np.repeat(np.arange(len(n)), n)
    inside = owner[1:] == owner[:-1]
    return mix(words[:-1] * np.uint64(31) + words[1:])[inside], owner[1:][inside]


def _of_text(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return bigrams(data, np.array([0, len(data)]))[0]


def passages(text: np.ndarray, at: np.ndarray, template: np.ndarray) -> list[tuple[float, int, int]]:
    """(similarity, first, length) of the best passage of ``text`` from each start, if it resembles ``template``.

    ``at`` has the places of the template's bigrams. A passage starts and ends at such places; all
    ends up to one and a half times the template's length are tried.
    """
    longest = int(len(template) * (2 - SIMILARITY) / SIMILARITY + 1e-9)
    fewest = max(int(np.ceil(len(template) * SIMILARITY / (2 - SIMILARITY) - 1e-9)), 1)
    likely = np.zeros(len(at), bool)
    for n in range(fewest, min(longest, len(at)) + 1):
        spans = at[n - 1 :] - at[: len(at) - n + 1] + 1
        likely[: len(spans)] |= 2 * min(n, len(template)) >= (spans + len(template)) * SIMILARITY - 1e-9
    wanted, own, places = Counter(template.tolist()), text[at].tolist(), at.tolist()
    found = []
    for i in np.flatnonzero(likely).tolist():
        left, shared, best = dict(wanted), 0, (0.0, 0, 0)
        for j in range(i, min(i + longest, len(at))):
            length = places[j] - places[i] + 1
            if length > longest:
                break
            if left[own[j]]:
                left[own[j]] -= 1
                shared += 1
                similarity = 2 * shared / (length + len(template))
                if similarity > best[0]:
                    best = (similarity, places[i], length)
        if best[0] >= SIMILARITY - 1e-9:
            found.append(best)
    return found


def _most_similar(found: list[tuple[float, str, int, int]]) -> dict[str, float]:
    """The best similarity of each licence in ``found`` (similarity, licence, first, length), without overlaps."""
    best: dict[str, float] = {}
    if found:
        start = min(f[2] for f in found)
        taken = np.zeros(max(f[2] + f[3] for f in found) - start, bool)
        for similarity, name, first, length in sorted(found, key=lambda f: (-f[0], -f[3], f[1], f[2])):
            passage = taken[first - start : first - start + length]
            if not passage.any():
                passage[:] = True
                best.setdefault(name, similarity)
    return best


def _scan(templates: tuple[tuple[str, str], ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    prepared = [(name, _of_text(text)) for name, text in templates]
    known = np.unique(np.concatenate([b for _, b in prepared]))
    maybe = np.zeros(1 << 16, bool)
    maybe[known & np.uint64(0xFFFF)] = True
    fewest = SIMILARITY / (2 - SIMILARITY)
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[dict[str, float]] = [{} for _ in range(batch.num_rows)]
            for row, data, ends in runs(batch.column("text")):
                hashes, owner = bigrams(data, ends)
                at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
                at = at[np.isin(hashes[at], known)]
                begins = np.searchsorted(owner, np.arange(len(ends)))
                resembling = defaultdict(list)
                for name, template in prepared:
                    own = at[np.isin(hashes[at], template)]
                    counts = np.bincount(owner[own], minlength=len(ends) - 1)
                    needed = max(int(np.ceil(fewest * len(template) - 1e-9)), 1)
                    for i in np.flatnonzero((counts >= needed) & (np.diff(begins) >= needed)):
                        places = own[np.searchsorted(own, begins[i]) : np.searchsorted(own, begins[i + 1])]
                        resembling[row + i] += [(s, name, first, length) for s, first, length in passages(hashes, places, template)]
                for i, own_passages in resembling.items():
                    found[i] = _most_similar(own_passages)
            licenses = [
                [{"license": k, "similarity": v} for k, v in sorted(f.items(), key=lambda x: (-x[1], x[0]))] for f in found
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(licenses, kind)], ["doc_id", "licenses"])

    return scan


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """(doc_id, license, similarity, licenses) for every row of ``docs`` (doc_id, text).

    ``licenses`` has each licence with a resembling passage and its best similarity, the most
    similar first and ties by name; ``license`` is the first, NULL if there is none. NULL and
    empty texts have none. Templates need two words at least.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = rows.mapInArrow(_scan(templates), "doc_id bigint, licenses array<struct<license string, similarity double>>")
    best = F.get("licenses", F.lit(0))
    return found.select("doc_id", best["license"].alias("license"), best["similarity"].alias("similarity"), "licenses")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every stored document."""
    return find_licenses(read_table(spark, folder, "documents"))
