"""Counts and shape statistics of one whole text, for the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Kinds of bytes whose shares describe a text: lower case, upper case, digits, line feeds, blanks, commas and
#: full stops, other sentence marks, symbols, the rest of ASCII, and bytes of all other letters.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t\v\f\r", b",.", b"!?;:", SYMBOLS.encode()]
KIND_OF = np.full(256, len(KINDS), np.uint8)
KIND_OF[128:] = len(KINDS) + 1
for number, members in enumerate(KINDS):
    KIND_OF[list(members)] = number

#: Names of the values that `shape` returns.
SHAPE = ["words", "word_length", "distinct", "repeated", "duplicate_lines", "commonest", *(f"kind_{k}" for k in range(len(KINDS) + 2))]


def word_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The words between ASCII white space as numbers, and the distinct words (bytes) they stand for."""
    return pd.factorize(np.array(text.encode().split(), dtype=object))


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(codes) < 4:
        return 0
    base = int(codes.max()) + 1
    windows = (codes[:-2] * base + codes[1:-1]) * base + codes[2:]
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def counts(text: str, codes: np.ndarray) -> tuple[int, int, int, int]:
    """Characters in words, symbols, lines equal to an earlier one, and repeated words."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    word_chars = len(text) - sum(map(text.count, SPACES))
    return word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(codes)


def shape(text: str | None) -> np.ndarray:
    """The text's statistics named in SHAPE, each between about 0 and 1; zeros for a null or blank text."""
    out = np.zeros(len(SHAPE))
    codes, distinct = word_codes(text or "")
    if n := len(codes):
        word_chars, _, duplicate_lines, repeated = counts(text, codes)
        data = np.frombuffer(text.encode(), np.uint8)
        out[:6] = np.log1p(n) / 10, min(word_chars / n / 20, 2), len(distinct) / n, repeated / n, duplicate_lines / (text.count("\n") + 1), np.bincount(codes).max() / n
        out[6:] = np.bincount(KIND_OF[data], minlength=len(KINDS) + 2) / len(data)
    return out
