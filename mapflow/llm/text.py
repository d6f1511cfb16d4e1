"""Normalization and hashing utilities for comparing text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, sha2, substring, unhex
from xxhash import xxh3_64_intdigest

from mapflow.functions.columns import col

SPACE = ord(" ")

# The only combining marks outside this range are variation selectors.
_MARK_RANGE = range(0x300, 0x1F000)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def fingerprint(value: Column) -> Column:
    """Return a 16-byte hash of a value, wide enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(value.cast("string"), 256), 1, 32))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_code_points(text: str, digits: bool = True) -> np.ndarray:
    """Return the code points of the case-folded words, separated and surrounded by single spaces.

    A word is a run of letters, combining marks and, if ``digits`` is true, digits.
    """
    codes = _build_word_char_table(digits).take(
        code_points(f" {unicodedata.normalize('NFC', text).casefold()} ")
    )
    is_word_char = codes != SPACE
    return codes[np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])]


def normalize_text(text: str) -> str:
    """Return the case-folded words of a text, joined by single spaces."""
    return normalize_code_points(text)[1:-1].tobytes().decode("utf-32-le")


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each case-folded word, in order."""
    return hash_items(normalize_text(text).encode().split())


def hash_items(items: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``size`` consecutive word hashes."""
    n_ngrams = max(0, len(hashes) - size + 1)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(size):
        combined = (combined ^ hashes[offset : offset + n_ngrams]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        combined ^= combined >> np.uint64(32)
    return combined


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` on a few hundred hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


@cache
def _build_word_char_table(digits: bool) -> np.ndarray:
    """Build a lookup table that maps word characters to themselves and all other code points to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_word_char = (np.strings.isalnum if digits else np.strings.isalpha)(
        codes.view("<U1")
    )
    is_word_char[
        [code for code in _MARK_RANGE if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    return np.where(is_word_char, codes, SPACE)
