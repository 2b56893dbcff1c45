"""Fingerprints of texts that can be updated, don't depend on the order of paragraphs, and tell how alike texts are.

A text's fingerprint is a vector of 16-bit numbers: the sum, modulo 2^16, of one vector for each paragraph (line).  So
adding or taking away a paragraph adds or subtracts its vector, without the rest of the text, and equal texts have equal
fingerprints.  Texts that hold the same paragraphs in another order share theirs; other texts practically never do.

A paragraph's vector has two parts.  EXACT numbers come from a hash of its bytes and tell different texts apart.  In the
other ALIKE numbers each run of SHINGLE words counts 1 up or down at a place that its hash names; the angle between two
such parts estimates the share of runs that two texts have in common, to within about 1 / sqrt(ALIKE).

A null text counts as empty; an empty text is one empty paragraph.  Numbers wrap if a run of words occurs more than
32,767 times: equality is not affected, likeness may be.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from countyhealth.llm import words

EXACT = 32
ALIKE = 256
SHINGLE = 2


def vectors(texts: list[bytes | None]) -> np.ndarray:
    """The fingerprints of texts, one row of EXACT + ALIKE numbers for each."""
    split = [(text or b"").split(b"\n") for text in texts]
    begins = np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])
    paragraphs = [p for s in split for p in s]
    out = np.zeros((len(texts), EXACT + ALIKE), np.uint16)
    if not texts:
        return out
    hashed = b"".join([hashlib.blake2b(p, digest_size=2 * EXACT).digest() for p in paragraphs])
    out[:, :EXACT] = np.add.reduceat(np.frombuffer(hashed, "<u2").reshape(-1, EXACT), begins[:-1], axis=0, dtype=np.uint16)
    runs, at = words.shingles(*words.hashed_words(paragraphs), SHINGLE)
    owner = np.repeat(np.arange(len(texts)), np.diff(at[begins]))
    place = owner * ALIKE + (runs % np.uint64(ALIKE)).astype(np.int64)
    sign = 1.0 - 2.0 * ((runs >> np.uint64(40)) & np.uint64(1)).astype(np.float64)
    counts = np.bincount(place, sign, len(texts) * ALIKE).astype(np.int64)
    out[:, EXACT:] = counts.astype(np.uint16).reshape(-1, ALIKE)
    return out


def written(rows: np.ndarray) -> pd.Series:
    return pd.Series([base64.b64encode(row.astype("<u2").tobytes()).decode() for row in rows], dtype=object)


def read(fingerprints: pd.Series) -> np.ndarray:
    data = b"".join([base64.b64decode(f) for f in fingerprints])
    return np.frombuffer(data, "<u2").reshape(-1, EXACT + ALIKE)


def _pieces(texts: pd.Series, limit: int = 1 << 20):
    """Lists of encoded texts of about `limit` bytes, or of one long text."""
    piece, size = [], 0
    for text in texts:
        piece.append(None if text is None else text.encode())
        size += len(piece[-1] or b"")
        if size >= limit:
            yield piece
            piece, size = [], 0
    yield piece


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each text, as base64."""
    return written(np.concatenate([vectors(piece) for piece in _pieces(text)]))


@F.pandas_udf(StringType())
def changed(fingerprint: pd.Series, added: pd.Series, removed: pd.Series) -> pd.Series:
    """The fingerprint after adding one or more paragraphs and removing others, null where nothing is added or removed.

    Several paragraphs are separated by line ends, as in a text.  Removed ones must have been there.
    """
    rows = read(fingerprint).copy()
    for texts, change in ((added, np.add), (removed, np.subtract)):
        some = texts.notna().to_numpy()
        if some.any():
            rows[some] = change(rows[some], np.concatenate([vectors(piece) for piece in _pieces(texts[some])]))
    return written(rows)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike two texts are by their fingerprints: 1 for equal ones, about 0 for texts without common words."""
    a, b = read(one), read(other)
    x, y = (v[:, EXACT:].astype(np.int16).astype(np.float64) for v in (a, b))
    size = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    share = 2 * (x * y).sum(axis=1) / np.maximum(size, 1)
    return pd.Series(np.where((a == b).all(axis=1), 1.0, np.clip(share, 0.0, 1.0)))
