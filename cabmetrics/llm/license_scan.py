"""Licence notices in documents.

Texts are cut into overlapping windows of words. MinHash bands of one row each retrieve the
notices a window may hold: a notice is looked for in windows less than four times its length,
so each band agrees with a chance over a quarter, and there are enough bands that all of them
fail with a chance of at most ``MISSED``. Retrieved notices are then verified exactly: at least
``CONTAINED`` of the notice's three-word shingles must lie in the window. Where another licence's
notice would pass for it that way, so must all shingles that tell the two apart.

A licence has several notices: its opening statement, short notices and file headers. Words are runs of letters and digits in lower case. Null, empty and shorter texts than a notice
match nothing, and repeated notices of a licence in a document give one row with the best match.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import Memory, released

SHINGLE = 3
CONTAINED = 0.8
# Chance that no band retrieves a notice which a window holds.
MISSED = 1e-5
# Shingles looked at together, so that long texts take bounded memory.
SLICE = 1 << 15

# Opening statements of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification,"
    " are permitted provided that the following conditions are met",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific"
    " prior written permission",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Proprietary": "All rights reserved",
}

# The three-clause licence holds all of the two-clause one, and open licences also reserve rights.
_PARTS = {"BSD-2-Clause": {"BSD-3-Clause"}, "Proprietary": NOTICES.keys() - {"Proprietary"}}

_GNU = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
}


def _short_notices() -> dict[str, list[str]]:
    found = {name: [f"SPDX-License-Identifier: {name}"] for name in (*NOTICES, *_GNU, *_CREATIVE_COMMONS)}
    del found["Proprietary"]
    found["MIT"] += [
        "under the MIT License",
        "under MIT License",
        "under the terms of the MIT License",
        "governed by an MIT-style license that can be found in the LICENSE file",
    ]
    found["BSD-3-Clause"] += ["governed by a BSD-style license that can be found in the LICENSE file"]
    for name, (kind, version) in _GNU.items():
        terms = f"under the terms of the GNU {kind} Public License"
        found[name] += [
            f"This work is licensed under the GNU {kind} Public License, version {version}",
            f"{terms} as published by the Free Software Foundation, either version {version} of the License",
            f"{terms} as published by the Free Software Foundation, version {version} of the License",
            f"{terms} version {version} as published by the Free Software Foundation",
        ]
    for name, kind in _CREATIVE_COMMONS.items():
        found[name] += [
            f"This work is licensed under a Creative Commons {kind} 4.0 International License",
            f"Licensed under {name.replace('-', ' ')}",
        ]
    return found


# Short notices and file headers, by SPDX identifier.
SHORT_NOTICES = _short_notices()

_WORD = re.compile(r"[^\W_]+")
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, 64, np.uint32) | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(word: str) -> int:
    return zlib.crc32(word.encode()) * 0x9E3779B97F4A7C15 & (1 << 64) - 1


def _values(hashes: np.ndarray, bands: int) -> np.ndarray:
    """Values of all shingles in each band, of which a window's signature is the least."""
    return (hashes >> np.uint64(32)).astype(np.uint32) * _SEEDS[:bands, None]


def shingles(text: str, memory: Memory) -> np.ndarray:
    """Hashes of the shingles of a text, in order."""
    found = np.array([memory[w] for w in _WORD.findall(text.lower())], np.uint64)
    n = len(found) - SHINGLE + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashed = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        hashed = (hashed ^ found[i : i + n]) * _MIX
        hashed ^= hashed >> np.uint64(29)
    return hashed


class Scanner:
    """Finds the notices of one collection in texts."""

    def __init__(self, notices: Iterable[tuple[str, str]]):
        """``notices`` are pairs of a licence's name and a text, any number for each name."""
        self._memory = Memory(_word_hash, 200_000)
        found = {(name, np.unique(shingles(text, self._memory)).tobytes()) for name, text in notices}
        self._notices = [(name, np.frombuffer(held, np.uint64)) for name, held in sorted(found) if held]
        self._telling = [self._told_apart(name, held) for name, held in self._notices]
        # Notices by half a window, which holds any of them whole: (half, bands, notices, minima).
        self._classes = []
        halves = [1 << (len(held) - 1).bit_length() for _, held in self._notices]
        for half in sorted(set(halves)):
            own = [i for i, other in enumerate(halves) if other == half]
            likeness = min(len(self._notices[i][1]) for i in own) / (2 * half)
            bands = int(np.ceil(np.log(MISSED) / np.log(1 - likeness)))
            minima = np.stack([_values(self._notices[i][1], bands).min(axis=1) for i in own])
            self._classes.append((half, bands, own, minima))
        self._overlap = 2 * max(halves, default=1)

    def _told_apart(self, name: str, held: np.ndarray) -> np.ndarray:
        """Shingles of a notice that are missing in other licences' notices which would pass for it."""
        missing = [held[~np.isin(held, other)] for own, other in self._notices if own != name]
        return np.unique(np.concatenate([held[:0], *(m for m in missing if len(m) <= (1 - CONTAINED) * len(held))]))

    def scan(self, text: str | None) -> list[tuple[str, float]]:
        """Names of the notices in a text, each with the contained share of its shingles."""
        hashes = shingles(text or "", self._memory)
        found: dict[str, float] = {}
        for at in range(0, len(hashes), SLICE):
            self._scan_slice(hashes[at : at + SLICE + self._overlap], found)
        return sorted((name, share) for name, share in found.items() if found.keys().isdisjoint(_PARTS.get(name, ())))

    def _scan_slice(self, hashes: np.ndarray, found: dict[str, float]) -> None:
        values = _values(hashes, max((bands for _, bands, _, _ in self._classes), default=0))
        for half, bands, notices, minima in self._classes:
            least = np.minimum.reduceat(values[:bands], np.arange(0, len(hashes), half), axis=1)
            if least.shape[1] > 1:
                least = np.minimum(least[:, :-1], least[:, 1:])
            for at, window in np.argwhere((least == minima[:, :, None]).any(axis=1)):
                name, notice = self._notices[notices[at]]
                held = hashes[window * half : (window + 2) * half]
                share = float(np.isin(notice, held).mean())
                if share >= CONTAINED and np.isin(self._telling[notices[at]], held).all():
                    found[name] = max(share, found.get(name, 0.0))


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, str | Iterable[str]] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``contained`` (0.8 to 1).

    ``notices`` gives each licence's text or texts, by default ``NOTICES`` and ``SHORT_NOTICES``.
    """
    collections = [notices] if notices else [NOTICES, SHORT_NOTICES]
    wanted = [
        (name, text)
        for collection in collections
        for name, texts in collection.items()
        for text in ([texts] if isinstance(texts, str) else texts)
    ]

    @F.arrow_udf("array<struct<license:string,contained:double>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(wanted)
        kind = pa.list_(pa.struct([("license", pa.string()), ("contained", pa.float64())]))
        for texts in released(batches):
            rows = [[{"license": n, "contained": s} for n, s in scanner.scan(t.as_py())] for t in texts]
            yield pa.array(rows, kind)

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.inline(found(F.col(text_column)))
    )
