"""Words and word sequences of whole texts, as 64-bit hashes.

Words are split at ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return); every other code point belongs to a word. Hashes are
the same in every process, so tasks on different machines can compare them;
two given sequences that differ share one with a chance of one in 2**64.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in order, as UTF-8; none for NULL. ``lower`` folds A-Z."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive word hashes; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run, length = words, 1
    while length < size:  # join two runs, which overlap in the last step if need be
        step = min(length, size - length)
        run = _mixed(run[: len(run) - step] * np.uint64(0x9E3779B97F4A7C15) + run[step:])
        length += step
    return run


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scatter each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
