"""Words and signs of long texts, found for all characters at once instead of one by one."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np


def codes(text: str) -> np.ndarray:
    """The text's code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def characters(kind: Callable[[str], bool]) -> np.ndarray:
    """For every code point, whether ``kind`` (such as ``str.isalpha``) holds; computed once per process."""
    return np.fromiter(map(kind, map(chr, range(0x110000))), bool, 0x110000)


def letter_words(text: str) -> list[str]:
    """The runs of letters in the lower-cased text."""
    found = codes(text.lower())
    return np.where(characters(str.isalpha)[found], found, np.uint32(32)).tobytes().decode("utf-32-le").split()
