"""License notices in documents: MinHash bands over text windows retrieve templates, exact containment verifies them.

Every window of a text as long as a template is a set of word shingles.  Minima of several hashes over each window are
cut into bands; a window that shares a band with a template is its candidate.  With 8 bands of one minimum a window at
a similarity of 0.8 is found with a probability above 0.999997.  A match holds at least 80% of the template's shingles.

In notices of fewer than SHORT words one changed word would break too many shingles.  They are found by the word that names
the license, and verified on single words: 80% of them, and all that tell the license from others, must stand around it.
Punctuation makes no difference.

All of this happens where a text is read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm import words
from countyhealth.sources.tables import read_table

BANDS = 8
SIZE = 5
PERCENT = 80
SHORT = 29
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words, without punctuation, that tell licenses and their versions from each other.
TELLING = set("""10 11 20 21 3 30 40 2 affero all apache attribution attributionnoncommercial attributionnoderivatives attributionsharealike bsd by
byncnd byncsa bync bynd bysa cc cc0 ccby ccbysa ccbync commons eclipse gpl agpl lgpl gnu isc lesser library mit mozilla reserved rights
unencumbered zero""".split())
FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()), ("containment", pa.float64())]))

#: Notices by which works name their license.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met:""",
    "BSD license": "Released under the BSD License.",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0 long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released under CC0 1.0.",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
    "ISC": "Released under the ISC License.",
    "ISC grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies""",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


class Templates(NamedTuple):
    """Templates of one length: names, shingle sets, and for each band their minima in order with their owners."""
    n_words: int
    width: int
    names: list[str]
    sets: list[np.ndarray]
    bands: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Short(NamedTuple):
    """A short notice: its words' hashes, those that must be there, and the place of the one to look for."""
    name: str
    hashes: np.ndarray
    telling: np.ndarray
    place: int


def bare(text: bytes | None) -> bytes:
    return (text or b"").translate(None, PUNCTUATION)


def short_notices(notices: Mapping[str, str]) -> list[Short]:
    """Notices of fewer than SHORT words.  Without a telling word the longest one is looked for."""
    out = []
    for name, text in notices.items():
        parts = bare(text.lower().encode()).decode().split()
        if 0 < len(parts) < SHORT:
            telling = [w for w in parts if w in TELLING] or [max(parts, key=len)]
            hashes = words.hashed_words([" ".join(parts).encode()])[0]
            out.append(Short(name, hashes, np.unique(hashes[[parts.index(w) for w in telling]]), parts.index(max(telling, key=len))))
    return out


def band_minima(shingles: np.ndarray, widths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(band, place in widths, the band's hash minimum in every window of that width), for ascending widths."""
    for band, scale in enumerate(np.random.default_rng(11).integers(0, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)):
        least = ((shingles ^ scale) * scale >> np.uint64(32)).astype(np.uint32)
        reach = 1
        for k, width in enumerate(widths):
            if width > len(shingles):
                break
            while reach * 2 <= width:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            over = width - reach
            yield band, k, np.minimum(least[:-over], least[over:]) if over else least


def prepared(notices: Mapping[str, str]) -> dict[int, list[Templates]]:
    """Templates of SHORT words or more by shingle size, each list in the order of their lengths."""
    by_length: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, text in notices.items():
        hashes = words.hashed_words([bare(text.encode())])[0]
        if len(hashes) >= SHORT:
            by_length.setdefault(len(hashes), []).append((name, words.joined(hashes, min(SIZE, len(hashes)))))
    out: dict[int, list[Templates]] = {}
    for n, group in sorted(by_length.items()):
        bands, width = [], len(group[0][1])
        minima = [[m[0] for _, _, m in band_minima(shingles, [width])] for _, shingles in group]
        for least in np.array(minima).T:
            order = np.argsort(least)
            some = np.zeros(1 << 16, bool)
            some[least & 0xFFFF] = True
            bands.append((least[order], order, some))
        out.setdefault(min(SIZE, n), []).append(Templates(n, width, [g[0] for g in group], [np.unique(g[1]) for g in group], bands))
    return out


def candidates(shingles: np.ndarray, groups: list[Templates]) -> list[tuple[Templates, int, int]]:
    """Templates and windows that share a band, as (group, window, template)."""
    pairs: set[tuple[int, int, int]] = set()
    for band, k, least in band_minima(shingles, [g.width for g in groups]):
        known, owner, some = groups[k].bands[band]
        for at in np.flatnonzero(some[least & 0xFFFF]):
            low, high = np.searchsorted(known, least[at]), np.searchsorted(known, least[at], side="right")
            pairs.update((k, int(at), int(owner[i])) for i in range(low, high))
    return [(groups[k], window, template) for k, window, template in sorted(pairs)]


def scan(texts: list[bytes | None], templates: dict[int, list[Templates]], short: list[Short], percent: int) -> list[list[dict[str, object]]]:
    """Matches of each text, without those that overlap a better or longer one."""
    hashes, starts = words.hashed_words([bare(t) for t in texts])
    found: list[list[tuple[float, int, int, str]]] = [[] for _ in texts]
    for size, groups in templates.items():
        shingles = words.joined(hashes, size)
        for group, window, template in candidates(shingles, groups):
            text = int(np.searchsorted(starts, window, side="right")) - 1
            if window + group.n_words <= starts[text + 1]:
                own = group.sets[template]
                share = len(np.intersect1d(own, shingles[window:window + group.width])) / len(own)
                if share * 100 >= percent:
                    found[text].append((share, group.n_words, int(window - starts[text]), group.names[template]))
    sought = np.array([s.hashes[s.place] for s in short], np.uint64)
    for at in np.flatnonzero(np.isin(hashes, sought)):
        text = int(np.searchsorted(starts, at, side="right")) - 1
        for k in np.flatnonzero(sought == hashes[at]):
            notice = short[k]
            start = max(int(at) - notice.place, int(starts[text]))
            near = hashes[start:min(int(at) - notice.place + len(notice.hashes), int(starts[text + 1]))]
            share = float(np.isin(notice.hashes, near).mean())
            if share * 100 >= percent and np.isin(notice.telling, near).all():
                found[text].append((share, len(near), start - int(starts[text]), notice.name))
    out = []
    for source, matches in zip(texts, found):
        kept: list[tuple[float, int, int, str]] = []
        for match in sorted(matches, key=lambda m: (-m[1] * m[0], m[2], m[3])):
            if all(match[2] + match[1] <= k[2] or k[2] + k[1] <= match[2] for k in kept):
                kept.append(match)
        # Words that are only punctuation count in the places that are returned.
        places = [i for i, word in enumerate((source or b"").split()) if bare(word)] if kept else []
        out.append([{"license": name, "start": places[start], "n_words": places[start + n - 1] - places[start] + 1, "containment": share}
                    for share, n, start, name in sorted(kept, key=lambda k: k[2])])
    return out


def scan_licenses(docs: DataFrame, text: str = "text", notices: Mapping[str, str] = NOTICES, percent: int = PERCENT) -> DataFrame:
    """Return (row, licenses), `row` holding all columns of a document.

    licenses lists the notices in the order of the text: name, first word (from 0), number of words, and the share of
    the template's shingles, or of a short notice's words, found there.  It is empty for texts without a notice, empty texts and null.
    """
    templates, short = prepared(notices), short_notices(notices)

    @F.arrow_udf("array<struct<license: string, start: long, n_words: long, containment: double>>")
    def licenses(column: pa.Array) -> pa.Array:
        return pa.array([m for piece in words.pieces(column) for m in scan(piece, templates, short, percent)], FOUND)

    return docs.select(F.struct("*").alias("row"), licenses(F.col(text).cast("string")).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the `documents` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("row.doc_id", F.inline("licenses"))
