"""Remove passages that an earlier document already holds, word by word.

Repeats are found by counting hashed runs of words twice, no suffix tree is built:

* first, every run of ``window`` words is filed under one shorter run inside
  it, the one with the smallest hash. Equal runs are filed alike, and
  neighbouring runs mostly share their file, so there are few of them. A file
  in which a single document appears holds no repeat and is left alone;
* then the whole runs in the files that are left are counted. A run that
  several documents hold is a repeat, and its smallest document keeps it.
  Neighbouring repeats join to passages of any length.

Counts are summed before they are moved. Telling the documents which of their
runs repeat brings all holders of a run together, as pairs of numbers; where
these are too many for a task, adaptive execution splits them. Of equal texts
only the one with the smallest id is searched: whatever the others hold, it
holds first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.words import window_hashes, word_hashes, words_of


def _files(words: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` words the smallest hash of the half as long runs inside it."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    half = window_hashes(words, (window + 1) // 2)
    least, width, wanted = half, 1, window // 2 + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _udf(function: Callable[..., object], kind: str) -> Callable[..., Column]:
    @F.pandas_udf(kind)
    def over_rows(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([function(*row) for row in zip(first, second, strict=True)], dtype=object)

    return over_rows


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, and the words left, joined by one space, as ``text``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id. Runs are judged on the input, so removing one
    passage never makes another. Rows that share an id count as one document
    and keep what they share; rows without an id keep everything and take
    nothing from others. A NULL text has no words. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    content = F.xxhash64("text")

    def files(text: str | None, _: object) -> np.ndarray:
        return _signed(np.unique(_files(word_hashes(words_of(text)), window)))

    def runs(text: str | None, opened: np.ndarray | None) -> np.ndarray:
        if opened is None:
            return np.zeros(0, np.int64)
        words = word_hashes(words_of(text))
        return np.unique(_signed(window_hashes(words, window))[np.isin(_signed(_files(words, window)), opened)])

    def left(text: str | None, repeats: np.ndarray | None, copy: bool) -> tuple:
        words = words_of(text)
        if copy and len(words) >= window:
            return "", len(words), len(words)
        if repeats is None:
            return b" ".join(words).decode("utf-8"), len(words), 0
        starts = np.flatnonzero(np.isin(_signed(window_hashes(word_hashes(words), window)), repeats))
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return b" ".join([words[i] for i in kept]).decode("utf-8"), len(words), len(words) - len(kept)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cleaned(texts: pd.Series, repeats: pd.Series, copies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([left(*row) for row in zip(texts, repeats, copies, strict=True)], columns=["text", "n_words", "n_removed"])

    def shared(rows: DataFrame, keep: Column) -> DataFrame:
        """Per document the hashes that several documents hold, as far as ``keep`` says so."""
        ends = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
        return rows.join(ends, "hash").where(keep).groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))

    later = F.col("doc_id") > F.col("first")
    copies = shared(docs.select("doc_id", content.alias("hash")), later).withColumnRenamed("hashes", "copies")
    docs = docs.join(copies, "doc_id", "left").withColumn("copy", F.coalesce(F.array_contains("copies", content), F.lit(False)))
    own = F.when(~F.col("copy") & F.col("doc_id").isNotNull(), F.col("text"))
    filed = docs.select("doc_id", F.explode(_udf(files, "array<long>")(own, own)).alias("hash"))
    opened = shared(filed, F.lit(True))
    again = docs.join(opened, "doc_id", "left").select("doc_id", F.explode(_udf(runs, "array<long>")(own, "hashes")).alias("hash"))
    repeats = shared(again, later)
    found = docs.join(repeats, "doc_id", "left").select("doc_id", cleaned("text", "hashes", "copy").alias("out"))
    return found.select("doc_id", "out.*")
