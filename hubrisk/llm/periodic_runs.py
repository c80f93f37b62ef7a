"""Find stretches of text in which a sequence of words repeats back to back, and cut them down to one round.

A run with period ``q`` looks the same ``q`` words further on, so its start and
the word ``q`` later begin one common sequence. The tree of common sequences
comes from the sorted suffixes of a text: each node holds the places at which
its sequence starts, each place in the class of the word to its left. Where two
places meet that differ in the next word (they come from different branches)
and in their class, the sequence they share can't be longer on either side. If
they also lie no further apart than it is long, both together are a whole run.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.words import window_hashes, word_hashes, words_of

Run = tuple[int, int, int]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all suffixes in sorted order, how many words each shares with the next, and a number for each word."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1]
    ranks = [np.append(rank, -1)]  # by the next 1, 2, 4, ... words
    while rank.max() + 1 < n:
        width = 1 << (len(ranks) - 1)
        behind = np.full(n, -1)
        behind[: n - width] = rank[width:]
        rank = np.unique(rank * (n + 1) + behind + 1, return_inverse=True)[1]
        ranks.append(np.append(rank, -1))
    order = np.argsort(rank)
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][order[:-1] + shared] == ranks[level][order[1:] + shared]
        shared[same] += 1 << level
    return order, np.append(shared, 0), ranks[0]


def _maximal_pairs(order: np.ndarray, shared: np.ndarray, left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places (first, second, common words) under each node, from the deepest up, that no word extends.

    Nodes of fewer than ``least`` words are left out.
    """
    inside = (shared >= least) | (np.append(0, shared[:-1]) >= least)
    branches: list[tuple[list[int], int]] = []  # places of a branch in text order, words it shares with the next
    for place, depth in zip(order[inside].tolist(), shared[inside].tolist(), strict=True):
        places = [place]
        while branches and branches[-1][1] >= max(depth, least):
            other, common = branches.pop()
            few, many = sorted((places, other), key=len)
            for one in few:
                at = bisect(many, one)
                for two in many[max(at - 1, 0) : at + 1]:
                    if left[one] != left[two]:
                        yield min(one, two), max(one, two), common
            for one in few:
                insort(many, one)
            places = many
        if depth >= least:
            branches.append((places, depth))


def find_runs(words: np.ndarray, shortest: int = 12) -> list[Run]:
    """Every run of at least two rounds and ``shortest`` words as (start, length, period), in this order."""
    least = (shortest + 1) // 2
    windows = window_hashes(words, least)
    if len(np.unique(windows)) == len(windows):
        return []
    order, shared, numbers = sorted_suffixes(words)
    periods: dict[tuple[int, int], int] = {}
    for first, second, common in _maximal_pairs(order, shared, [-1, *numbers[:-1].tolist()], least):
        period = second - first
        if period <= common and period + common >= shortest:
            run = (first, period + common)
            periods[run] = min(period, periods.get(run, period))
    return sorted((*run, period) for run, period in periods.items())


def first_rounds(n: int, runs: list[Run]) -> np.ndarray:
    """The numbers of the words that no run holds behind its first round."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]) == 0)


def collapse_runs(docs: DataFrame, shortest: int = 12, text: str = "text", out: str = "collapsed") -> DataFrame:
    """Add ``out`` to every document: ``n_words``, its ``runs`` and the ``text`` with one round left of each.

    A run is a stretch of ``shortest`` words or more that repeats its first
    ``period`` words at least once in full and that no neighbouring word
    continues; ``start`` counts words from 0. Runs may overlap. The words left
    are joined by one space. Empty and NULL texts have no words and no runs. A
    text is searched whole, in one task. An input column named ``out`` is
    replaced.
    """

    def collapsed(value: str | None) -> tuple:
        words = words_of(value)
        runs = find_runs(word_hashes(words), shortest) if len(words) >= shortest else []
        kept = [words[i] for i in first_rounds(len(words), runs)] if runs else words
        return len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], b" ".join(kept).decode("utf-8")

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    def over_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([collapsed(value) for value in texts], columns=["n_words", "runs", "text"])

    return docs.withColumn(out, over_texts(text))
