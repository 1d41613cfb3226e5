"""Licence notices in texts, found by MinHash and verified by shingles.

A window as long as a notice is laid over the text at every word.  The smallest
value of each of several hash functions over its five-word shingles is a band
of its own.  A window that shares one band with a notice is a candidate, and is
then compared shingle by shingle.  Only windows around a shingle that is the
smallest of some notice can share a band, so all others are passed over.  A
window with four fifths of a notice's shingles has a similarity of at least 2/3
to it and so shares none of the eight bands in fewer than one case in 6,000; a
full copy always shares all.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.textbytes import Fingerprints, mix, slices, words

SHINGLE_WORDS = 5
BANDS = 8
MIN_CONTAINMENT = 0.8
_FACTORS = np.random.default_rng(7).integers(0, 2**62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max
#: Letters in lower case, ASCII punctuation as spaces.
_PLAIN = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0x20 for b in range(256)], dtype=np.uint8)

_TELLING = re.compile(r"\[\[(.*?)\]\]")


def _by_name() -> Iterator[tuple[str, str]]:
    """Short notices that name a licence."""
    named = {"GFDL": ["GNU Free Documentation License"], "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"], "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"], "BSL-1.0": ["Boost Software License, Version 1.0"],
             "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 License"], "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
             "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0"]}
    for short, full, versions in (("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
        named.setdefault(short, []).append(f"GNU {full} Public License")
        for v in versions.split():
            name = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            named[name] = [f"GNU {full} Public License{between}{v}{minor}" for between in (", version ", " v", " ") for minor in ("", ".0")] + [f"{short}v{v}", f"GNU {short} v{v}", f"{short} version {v}"]
    for v in ("1.1", "2.0"):
        named[f"MPL-{v}"] = [f"Mozilla Public License{between}{v}" for between in (", version ", ", v. ", " v", " ")]
    for name, texts in named.items():
        for text in texts:
            yield from ((name, f"{opening} {text}]]") for opening in ("Licensed [[under the", "[[under the", "[[terms of the"))
    for name, text in (("MIT", "MIT"), ("BSD", "BSD"), ("BSD", "BSD 2-Clause"), ("BSD", "BSD 3-Clause"), ("BSD", "3-Clause BSD"), ("ISC", "ISC"), ("Zlib", "zlib")):
        yield from ((name, f"{opening} the [[{text} License]]") for opening in ("Released under", "Licensed under", "under", "terms of", "under the terms of"))
    for name in (*named, "MIT", "ISC", "Zlib", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"):
        yield "BSD" if name.startswith("BSD-") else name, f"SPDX-License-Identifier: [[{name}]]"


def _creative_commons() -> Iterator[tuple[str, str]]:
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(parts[p] for p in code.split("-"))
        yield f"CC-{code}", f"under the [[Creative Commons {full} License]]"
        yield f"CC-{code}", f"under a [[Creative Commons {full} License]]"
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            name = f"CC-{code}-{version}"
            yield name, f"This work is licensed under a [[Creative Commons {full} {version}]] {scope} License."
            yield name, f"[[Creative Commons {full} {version}]]"
            yield name, f"Licensed under [[CC {code} {version}]]."
            yield name, f"under [[CC {code} {version}]]"
            yield name, f"SPDX-License-Identifier: [[{name}]]"
        yield f"CC-{code}-4.0", ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                                 f"[[Creative Commons {full} 4.0 International Public License]]")


def _gnu() -> Iterator[tuple[str, str]]:
    for name, full, version in (("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                                ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
        yield name, f"This work is licensed under the [[GNU {full} Public License, version {version}]]."
        yield name, (f"This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {full} Public License]] "
                     f"as published by the Free Software Foundation, either [[version {version} of the License]], or (at your option) any later version.")
        if version == "3":
            yield name, f"\"This License\" [[refers to version 3 of the GNU {full} Public License]]"
    holder = "which contains a notice placed by the copyright holder"
    yield "GPL-1.0", f"[[This License Agreement applies to any program]] or other work {holder} saying it may be distributed under the terms of this General Public License."
    yield "GPL-2.0", f"[[This License applies to any program]] or other work {holder} saying it may be distributed under the terms of this General Public License."
    yield "LGPL-2.0", f"This License Agreement applies to any software library {holder} or other authorized party saying it may be distributed under the terms of this [[Library General Public License]]"
    yield "LGPL-2.1", f"This License Agreement applies to any software library or other program {holder} or other authorized party saying it may be distributed under the terms of this [[Lesser General Public License]]"


def _passages() -> Iterator[tuple[str, str]]:
    """Customary notices, and a passage from the body of full texts."""
    yield "MIT", ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files (the \"Software\"), to deal in the Software without restriction")
    yield "Apache-2.0", ("each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                         "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work")
    yield "BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    for verb in ("and", "and/or"):
        granted = f"Permission to use, copy, modify, {verb} distribute this software for any purpose with or without fee is hereby granted"
        yield "ISC", f"{granted}, [[provided that the above copyright notice]] and this permission notice appear in all copies."
        yield "0BSD", f"{granted}. [[THE SOFTWARE IS PROVIDED]] \"AS IS\""
    yield "BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"
    yield "MPL-1.1", "The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the \"License\"); you may not use this file except in compliance with the License."
    yield "MPL-1.1", "The Initial Developer hereby grants You a world-wide, royalty-free, non-exclusive license, subject to third party intellectual property claims"
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]."
    yield "MPL-2.0", "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: under intellectual property rights (other than patent or trademark) Licensable by such Contributor"
    for version in ("1.0", "2.0"):
        yield f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the [[Eclipse Public License v{version}]]"
        yield f"EPL-{version}", f"[[Eclipse Public License - v {version}]]"
    yield "CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"
    yield "CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"
    yield "CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights"
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield "All rights reserved", "All rights reserved."


def _collected(*sources: Iterator[tuple[str, str]]) -> dict[str, list[str]]:
    notices: dict[str, list[str]] = {}
    for name, text in chain(*sources):
        notices.setdefault(name, []).append(text)
    return notices


#: Notices by licence.  Words in double square brackets tell it from its sisters and must stand in the text as they are.
NOTICES = _collected(_by_name(), _creative_commons(), _gnu(), _passages())


class _Shingles:
    """Values of the word sequences of a run of texts, by their length and first word; none runs on into the next text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        plain = _PLAIN[data]
        self.start, self.end, self.row = words(plain, offsets)
        self.word = Fingerprints(plain).of(self.start, self.end)
        n = len(self.word)
        word = np.concatenate([self.word, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
        row = np.concatenate([self.row, np.full(SHINGLE_WORDS, -1)])
        value = np.zeros(n, dtype=np.uint64)
        self.of_length = {}
        for i in range(SHINGLE_WORDS):
            value = mix(value * _ODD + word[i:n + i])
            self.of_length[i + 1] = np.where(row[i:n + i] == self.row, value, _NONE)


class _Notice:
    def __init__(self, license: str, text: str):
        def read(part: str) -> _Shingles:
            data = np.frombuffer(part.encode(), np.uint8)
            return _Shingles(data, np.array([0, len(data)]))

        found = read(text)
        self.license, self.words = license, len(found.word)
        if not self.words:
            raise ValueError(f"a notice of {license} has no words")
        self.length = min(self.words, SHINGLE_WORDS)
        self.value = found.of_length[self.length][:self.words - self.length + 1]
        self.shingles = set(self.value.tolist())
        self.telling = [read(part).word.tobytes() for part in _TELLING.findall(text)]
        #: The shingle with the smallest value of each hash function.
        self.least = [int(self.value[np.argmin(self.value * factor)]) for factor in _FACTORS]


def _places(values: np.ndarray, sought: np.ndarray) -> list[int]:
    """Where one of the sought values stands; their last 16 bits rule out nearly all others."""
    held = np.zeros(1 << 16, dtype=bool)
    held[sought & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(held[values & np.uint64(0xFFFF)])
    return near[np.isin(values[near], sought)].tolist()


def _windows(value: np.ndarray, at: int, size: int, factor: np.uint64) -> range:
    """The windows of one text, as long as a notice, in which the shingle at a place has the smallest value of a hash function."""
    first = max(at - size + 1, 0)
    hashed = value[first:at + size] * factor
    smaller = np.flatnonzero(hashed < hashed[at - first]) + first
    before, after = smaller[smaller < at], smaller[smaller > at]
    return range(int(before[-1]) + 1 if len(before) else first, min(at, int(after[0]) - size if len(after) else at) + 1)


def _matches(text: _Shingles, notices: list[_Notice], min_containment: float) -> Iterator[tuple[int, float, float, int, int, str]]:
    """(row, shingles shared, containment, first word, last word, license) of each window that matches a notice."""
    for length in {n.length for n in notices}:
        owners: dict[int, set[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            if notice.length == length:
                for band, least in enumerate(notice.least):
                    owners.setdefault(least, set()).add((k, band))
        values = text.of_length[length]
        candidates: dict[tuple[int, int], set[int]] = {}
        for at in _places(values, np.array(list(owners), dtype=np.uint64)):
            row = int(text.row[at])
            begin, end = np.searchsorted(text.row, [row, row + 1]).tolist()
            for k, band in owners[int(values[at])]:
                found = _windows(values[begin:end], at - begin, len(notices[k].value), _FACTORS[band])
                candidates.setdefault((k, row), set()).update(range(found.start + begin, found.stop + begin))
        for (k, row), starts in candidates.items():
            notice, end = notices[k], int(np.searchsorted(text.row, row + 1))
            for i in starts:
                window = values[i:min(i + len(notice.value), end)].tolist()
                places = [p for p, v in enumerate(window) if v in notice.shingles]
                shared = len({window[p] for p in places})
                if shared < min_containment * len(notice.shingles):
                    continue
                held = text.word[i:min(i + notice.words, end)].tobytes()
                if all(t in held for t in notice.telling):
                    weight = shared if length == SHINGLE_WORDS else length / SHINGLE_WORDS
                    yield row, weight, shared / len(notice.shingles), i + places[0], i + places[-1] + length - 1, notice.license


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text",
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row for each notice in a text: id, license, start, end (characters, end exclusive) and containment.

    Capitals, punctuation and white space make no difference.  Of matches that
    overlap, of whatever licence, the one that shares most shingles with its
    notice is returned, the earliest of equals.  A notice of fewer than five
    words must stand in the text whole.  Empty and null texts have none.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = [_Notice(name, text) for name, texts in notices.items() for text in texts]
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                text = _Shingles(data, offsets)
                taken: dict[int, list] = {}
                for row, _, shared, start, end, name in sorted(set(_matches(text, sought, min_containment)), key=lambda m: (-m[1], -m[2], *m[3:])):
                    # Taken stretches are sorted and apart, so only the two beside a match can overlap it.
                    held = taken.setdefault(row, [])
                    i = bisect(held, (start,))
                    if (i == 0 or held[i - 1][1] < start) and (i == len(held) or end < held[i][0]):
                        held.insert(i, (start, end, name, shared))
                rows = sorted((row, int(text.start[a]), int(text.end[b]), name, shared) for row, held in taken.items() for a, b, name, shared in held)
                if not rows:
                    continue
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                row, start, end = (np.array([r[i] for r in rows]) for i in range(3))
                begin = characters[offsets[row]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array([r[3] for r in rows]), pa.array(characters[start] - begin), pa.array(characters[end] - begin), pa.array([r[4] for r in rows])],
                    [id_col, "license", "start", "end", "containment"])

    chosen = docs.select(id_col, text_col)
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(of, f"`{id_col}` {kind}, license string, start long, end long, containment double")
