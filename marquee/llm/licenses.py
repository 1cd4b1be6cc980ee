"""Licence notices in texts, by likeness to templates.

Texts and templates are compared by their word pairs, so case, punctuation and line
breaks don't matter. Any stretch of a text may be a notice. Its Dice coefficient with a
template can only be high enough if their sizes are close and most of the template's
pairs lie within that size, which rules nearly every place out at once. From each
place that remains all stretches are compared exactly, so words put in or left out
don't hide a notice. Where several templates match, the one with the most pairs in
common is reported, and of those the likest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.rows import map_texts
from marquee.llm.words import hash_words, window_hashes

#: What both BSD licences begin with.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: Common notices, by SPDX licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *[
        (
            f"{short}-{version}",
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            f"by the Free Software Foundation; either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
        )
        for short, name, work, versions in (
            ("GPL", "General Public License", "program", ("2.0", "3.0")),
            ("LGPL", "Lesser General Public License", "library", ("2.1", "3.0")),
            ("AGPL", "Affero General Public License", "program", ("3.0",)),
        )
        for version in versions
    ],
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
]

FOUND = "licenses array<struct<license:string,score:double,start:int,stop:int>>"


def _pairs(text: str) -> np.ndarray:
    """The word pairs of a text, in order."""
    return window_hashes(hash_words(pa.array([text])), 2)[1]


def _nth_before(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each pair, where it stood ``times`` occurrences ago, or -1."""
    order = np.argsort(pairs, kind="stable")
    place = np.arange(len(pairs))
    new = np.concatenate([[True], pairs[order][1:] != pairs[order][:-1]])
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    back = times[order]
    before = np.empty(len(pairs), dtype=np.int64)
    before[order] = np.where(nth >= back, order[np.maximum(place - back, 0)], -1)
    return before


def _matches(
    templates: list[tuple[str, int, np.ndarray, np.ndarray]], start: np.ndarray, hashes: np.ndarray, text_of: np.ndarray, threshold: float
) -> Iterator[tuple[int, float, int, int, str]]:
    """(common pairs, score, first word, last word, licence) of the likest stretch from
    every place where one begins that is like a template."""
    every = np.unique(np.concatenate([pairs for _, _, pairs, _ in templates]))
    at = np.flatnonzero(every[np.minimum(np.searchsorted(every, hashes), len(every) - 1)] == hashes)
    for name, size, pairs, times in templates:
        place = np.minimum(np.searchsorted(pairs, hashes[at]), len(pairs) - 1)
        own, place = at[pairs[place] == hashes[at]], place[pairs[place] == hashes[at]]
        least, most = math.ceil(size * threshold / (2 - threshold) - 1e-9), int(size * (2 - threshold) / threshold + 1e-9)
        if len(own) < least:
            continue
        text = text_of[start[own]]
        # A notice has at least so many of the template's pairs within the greatest size.
        dense = (own[least - 1 :] - own[: len(own) - least + 1] < most) & (text[least - 1 :] == text[: len(text) - least + 1])
        before = _nth_before(place, times[place]) if dense.any() else None
        for i in np.flatnonzero(dense).tolist():
            stop = min(int(np.searchsorted(own, own[i] + most)), int(np.searchsorted(text, text[i], side="right")))
            # A pair that the template has twice counts twice at most.
            common = np.cumsum(before[i:stop] < i)
            score = 2 * common / (own[i:stop] - own[i] + 1 + size)
            best = int(np.argmax(score))
            if score[best] >= threshold:
                yield int(common[best]), float(score[best]), int(start[own[i]]), int(start[own[i + best]]) + 1, name


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, keep: list[str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Licence notices in every text of ``docs``.

    ``templates`` are pairs of a licence's name and a text of two words or more.
    Returns one row per input row: ``row`` (its ``keep`` columns, by default all)
    and ``licenses``, in the order of the text: the ``license``, its ``score`` (Dice
    coefficient, at least ``threshold``), and where the notice is, in UTF-8 bytes.
    Of notices that overlap the one with the most pairs in common with its template counts,
    and of equal ones that with the highest score. Null and empty texts have none.
    """
    known = [(name, len(pairs), *np.unique(pairs, return_counts=True)) for name, text in templates if len(pairs := _pairs(text))]

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(batch.column("text"))
        text_of = words.text_of()
        licenses: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        taken = np.zeros(len(words.hashes), dtype=bool)
        start, hashes = window_hashes(words, 2)
        found = list(_matches(known, start, hashes, text_of, threshold)) if known else []
        for _, score, first, last, name in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3], m[4])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                base = words.at[text_of[first]]
                licenses[text_of[first]].append(
                    {"license": name, "score": score, "start": int(words.start[first] - base), "stop": int(words.end[last] - base)}
                )
        notice = pa.struct([("license", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())])
        return [pa.array([sorted(own, key=lambda x: x["start"]) for own in licenses], pa.list_(notice))]

    return map_texts(docs, find, FOUND, keep)
