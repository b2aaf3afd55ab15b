"""Numeric features of texts, from their bytes and words."""

from __future__ import annotations

from collections import Counter

import numpy as np

# Kinds of bytes: blank, digit, capital, small letter, common punctuation, other ASCII, longer characters.
KINDS = np.array([0 if chr(b).isspace() else 1 if chr(b).isdigit() else 2 if chr(b).isupper() else 3 if chr(b).islower()
                  else 4 if chr(b) in ".,;:?'\"-" else 5 for b in range(128)] + [6] * 128)
STYLE_NAMES = ["blanks", "digits", "capitals", "small letters", "punctuation", "symbols", "longer characters",
               "distinct words", "distinct lines", "word length", "words per line", "words", "commonest word",
               "commonest symbol", "ends with punctuation", "no text"]


def style_features(text: str) -> list[float]:
    """How a text is written: shares of byte kinds, repetition and lengths; see ``STYLE_NAMES``."""
    raw = np.frombuffer(text.encode(errors="replace"), np.uint8)
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * (len(STYLE_NAMES) - 1) + [1.0]
    bytes_ = np.bincount(raw, minlength=256)
    kinds = np.bincount(KINDS, bytes_, minlength=7) / len(raw)
    counts = Counter(words)
    symbols = bytes_[:128][KINDS[:128] == 5]
    return [*kinds, len(counts) / len(words), len(set(lines)) / len(lines), np.log(len(text) / len(words)),
            np.log1p(len(words) / len(lines)), np.log1p(len(words)), max(counts.values()) / len(words),
            symbols.max() / len(raw), float(text.rstrip()[-1] in ".!?\"'"), 0.0]


# ASCII letters and all bytes of longer characters stay, other bytes become blanks.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str, bins: int) -> np.ndarray:
    """Counts of the hashed byte trigrams of a text's words, in lower case and with a blank at both ends."""
    raw = np.frombuffer(b" " + text.lower().encode(errors="replace").translate(LETTERS) + b" ", np.uint8)
    blank = raw == 32
    raw = raw[np.append(True, ~(blank[1:] & blank[:-1]))].astype(np.uint32)
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return np.bincount((codes >> 8) % np.uint32(bins), minlength=bins)
