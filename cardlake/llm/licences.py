"""Licence notices and licence texts in documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import each_word_hashes, window_hashes, without

_AS_IS_MIT = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""



def _gnu(name: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
        version.""",
    ]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    ported = {"4.0": "International", "3.0": "Unported"}[version]
    return [
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {ported} License.",
    ]


_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifiers with the notices and texts that announce each licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + """3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ],
    **{f"CC-{k}-{v}": _creative_commons(k, name, v) for k, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0")},
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work.""",
    ],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""" + _AS_IS_MIT,
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    ],
}

# Identifiers that end in a version.
VERSIONED = re.compile(r"-\d+\.\d+$")
# Letters in lower case, digits as they are, other ASCII characters as spaces.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL)


def dice(one: Counter, other: Counter) -> float:
    """Dice coefficient of two bags."""
    total = one.total() + other.total()
    return 2 * (one & other).total() / total if total else 0.0


class LicenceMatcher:
    """Finds passages that resemble licence templates by their word bigrams."""

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        named = [
            (name, text) for name, texts in templates.items() for text in [*texts, f"SPDX-License-Identifier: {name}"]
        ]
        words = each_word_hashes(normalised(text) for _, text in named)
        found = [(name, window_hashes(w, 2)) for (name, _), w in zip(named, words, strict=True)]
        self.known = np.unique(np.concatenate([b for _, b in found]))
        # The bigrams that end in a number state the version, if the licence has one.
        versions = [
            {b for b, word in zip(bigrams.tolist(), normalised(text).split()[1:], strict=True) if word.isdigit()} if VERSIONED.search(name) else set()
            for (name, text), (_, bigrams) in zip(named, found, strict=True)
        ]
        self.templates = [
            (name, len(b), np.isin(self.known, b), Counter(b.tolist()), version)
            for (name, b), version in zip(found, versions, strict=True) if len(b)
        ]

    def matches(self, words: np.ndarray) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, first word, number of words) of the best passage for each licence.

        A passage that resembles several licences counts for the one that explains most of it, and
        for none if it states another version than that one.
        """
        bigrams = window_hashes(words, 2)
        if not len(bigrams):
            return []
        place = np.searchsorted(self.known[:-1], bigrams)
        known = self.known[place] == bigrams
        alike = []
        for name, size, own, bag, version in self.templates:
            window = min(size, len(bigrams))
            # A text with fewer known bigrams than this cannot reach the threshold, whatever it says.
            if 2 * min(size, known.sum()) < self.threshold * (size + window):
                continue
            held = np.concatenate([[0], np.cumsum(known & own[place])])
            shared = held[window:] - held[:-window]
            for start in np.flatnonzero(2 * shared >= self.threshold * (size + window)).tolist():
                value = dice(bag, Counter(bigrams[start : start + window].tolist()))
                if value >= self.threshold:
                    # Shared bigrams less those of only one side: a longer licence wins over one that it contains.
                    alike.append(((1.5 * value - 1) * (size + window), name, value, start, window + 1, version))
        best: dict[str, tuple[float, int, int]] = {}
        taken = np.zeros(len(words), bool)
        for _, name, value, start, count, version in sorted(alike, key=lambda a: (-a[0], a[3])):
            passage = taken[start : start + count]
            if 2 * passage.sum() <= count:
                passage[:] = True
                stated = version <= set(bigrams[start : start + count - 1].tolist())
                if stated and value > best.get(name, (0.0,))[0]:
                    best[name] = (value, start, count)
        return [(name, *found) for name, found in sorted(best.items())]


def scan_licences(
    docs: DataFrame, text: str = "text", templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Adds ``licences``: the licences that a document states or contains.

    Texts are normalised to lower-case words without punctuation.  Every
    passage as long as a template is compared with it by the Dice coefficient of
    their word bigrams; templates too long for a text are passed over.  One
    passage counts for one licence only.  The version must be the same, so a notice
    of a version without a template is not reported.
    ``licences`` is an array of ``licence`` (SPDX identifier), ``similarity``,
    ``first_word`` and ``words``, with the best passage for each licence of at
    least ``threshold``.  It is empty for texts without licences, empty and NULL
    texts.  A column called ``licences`` is replaced.
    """
    matcher = LicenceMatcher(templates, threshold)
    fields = ["licence", "similarity", "first_word", "words"]

    @F.pandas_udf("licence array<string>, similarity array<double>, first_word array<int>, words array<int>")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [matcher.matches(words) for words in each_word_hashes(normalised(t) for t in texts)]
        return pd.DataFrame([[[m[k] for m in row] for k in range(4)] for row in found], columns=fields)

    made = search(F.col(text))
    return without(docs, "licences").withColumn("licences", F.arrays_zip(*[made[f].alias(f) for f in fields]))
