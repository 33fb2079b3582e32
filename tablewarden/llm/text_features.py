"""Vocabulary-free text features for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&@^~+=_`",
    "|/\\<>[]{}",
    string.punctuation,
)
_MEMBERSHIP = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    dtype=float,
)
# Smoothing terms added to every denominator to limit the effect of one outlier in a short text.
_EXTRA_BYTES, _EXTRA_WORDS = 20, 4

NUM_FEATURES = len(_BYTE_CLASSES) + 6


def extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` values per UTF-8 text, computed without truncation.

    The features are character class ratios, followed by mean word length, lexical diversity, the
    ratios of the most frequent word, consecutive duplicate words and repeated trigrams, and text
    length.
    """
    return np.array([_extract_text_features(text) for text in texts]).reshape(
        len(texts), NUM_FEATURES
    )


def _extract_text_features(text: bytes) -> list[float]:
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    word_counts = Counter(words)
    smoothed_total = len(words) + _EXTRA_WORDS
    repeated_trigrams = max(len(words) - 2, 0) - len(
        set(zip(words, words[1:], words[2:]))
    )
    return [
        *(histogram @ _MEMBERSHIP / (len(text) + _EXTRA_BYTES)),
        math.log((len(text) + _EXTRA_BYTES) / smoothed_total),
        math.log(len(word_counts) + _EXTRA_WORDS) / math.log(smoothed_total),
        (max(word_counts.values(), default=1) - 1) / smoothed_total,
        sum(map(operator.eq, words, words[1:])) / smoothed_total,
        repeated_trigrams / smoothed_total,
        math.log(smoothed_total),
    ]
