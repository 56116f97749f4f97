"""Hashed character n-grams of texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters taken at a time, so that a very long text needs no more memory than this many.
PART = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(text: str | None, overlap: int = 0) -> Iterator[np.ndarray]:
    """The lower-cased letters of a text as code points, each run of other characters as one space.

    The text starts and ends with a space.  A text of over ``PART`` characters comes in parts
    that repeat the last ``overlap`` characters of the part before.
    """
    text = f" {text or ''} "
    for at in range(0, max(1, len(text) - overlap), PART):
        part = text[at : at + PART + overlap].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1]
        yield np.where(letter, codes, 32)[keep].astype(np.uint32)


def ngram_slots(codes: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each n in ``orders``, the hash slot (of 2 ** ``bits``) of the n-gram at each place."""
    value = codes
    for n in range(1, max(orders) + 1):
        if n > 1:
            value = value[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in orders:
            yield (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
