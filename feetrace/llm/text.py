"""Text normalization and word hashing, as column expressions and executor-side array functions."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The golden ratio constant and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Unicode has no letters or digits beyond its first four planes.
_FOLDED_CODE_POINTS = 0x40000


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (`earlier`) and last-item hashes (`later`) into sequence hashes."""
    return mix64(earlier * np.uint64(_HASH_BASE) + later)


@cache
def _case_fold_table() -> np.ndarray:
    """Map each code point to its lowercase if it is a letter, mark or digit, else to a space."""
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in map(chr, range(_FOLDED_CODE_POINTS))
    )
    return _code_points("".join(folded))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _fold_case(text: str) -> np.ndarray:
    return _case_fold_table().take(_code_points(text), mode="clip")


def tokenize_words(text: str) -> list[str]:
    """Split `text` into lowercase runs of letters and digits."""
    return _fold_case(text).tobytes().decode("utf-32-le").split()


class HashedWords:
    """Hashed `tokenize_words` output for a batch of texts. `counts` is the word count per text."""

    def __init__(self, texts: Sequence[str]) -> None:
        codes = _fold_case(" ".join(["", *texts, ""]))
        word_boundaries = np.flatnonzero(np.diff(codes != ord(" ")))
        self._before = word_boundaries[::2]
        self._last = word_boundaries[1::2]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self._before, text_offsets))

        # Polynomial rolling hash: a word's hash is a difference of prefix sums, shifted to power 0.
        powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(codes * powers)
        self._shifts = powers[::-1][self._before] * np.uint64(
            pow(_HASH_BASE, -len(codes), 1 << 64)
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word in order, using only its first `prefix_length` characters if given."""
        last = (
            self._last
            if prefix_length is None
            else np.minimum(self._last, self._before + prefix_length)
        )
        polynomials = (self._sums[last] - self._sums[self._before]) * self._shifts
        return mix64(polynomials + np.uint64(prefix_length or 0))
