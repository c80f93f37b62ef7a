"""Score texts with a two-word language model whose counts live in a Bloom filter.

A count is rounded down to a power of two, ``2**level``, and the n-gram is put
into the filter once per level. Asking for level 0, 1, 2 ... until one is
missing gives the count back, so a few bits hold an n-gram of any length and
count. The filter never understates a count and rarely overstates it.

The filter is cut into slices by the n-grams' hashes and sent to every executor.
If all slices together would pass ``MOST_FILTER_BYTES``, the texts are read
several times, each time with other slices, and what was found so far is kept
with each text. Every n-gram of the training texts is in the filter, whatever
their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.words import window_hashes, word_hashes, words_of
from hubrisk.session import work_dir

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
#: Bytes of the filter that one pass over the texts probes.
MOST_FILTER_BYTES = 256 * 2**20
#: Bits in one slice of the filter; a power of two, so that masks do for remainders.
SLICE_BITS = 2**21
SLICE_BYTES = SLICE_BITS // 8
SLICE_ENTRIES = SLICE_BITS // 12
PROBES = 5
TEXTS_AT_ONCE = 400
COUNTED_AT_ONCE = 2500
#: Words of the vocabulary that one pass over the texts looks up.
VOCABULARY_BLOCK = 16 * 2**20
#: What is known of a text so far; ``levels`` has a byte for each token and one for each pair.
STATE = "n_tokens long, n_known long, log10_counts double, score double, levels binary"
#: The rounded count that each byte of ``levels`` stands for.
ROUNDED = np.append(0.0, 2.0 ** np.arange(64))


def _tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(words_of(text, lower=True)), END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token of one text or of several in a row, with the one before it; before a text's first stands an end."""
    return window_hashes(np.concatenate(([END], tokens)), 2)


def _slices(grams: np.ndarray, slices: int) -> np.ndarray:
    """The number of every n-gram's own slice of the filter."""
    return (grams >> np.uint64(1)) % np.uint64(slices)


def _places(grams: np.ndarray, level: int, probe: int) -> np.ndarray:
    """The bit, within its slice, that stands for each n-gram at a level under one of the ``PROBES`` hashes."""
    step = (grams >> np.uint64(32)) | np.uint64(1)  # n-grams that meet in one place go on to different ones
    return ((grams >> np.uint64(11)) + np.uint64(level * PROBES + probe) * step) & np.uint64(SLICE_BITS - 1)


@dataclass(frozen=True)
class CountFilter:
    """Rounded counts of words and word pairs, with the totals of the training text.

    ``bits`` holds all ``slices`` of the filter or some, from number ``first`` on.
    """

    bits: np.ndarray
    slices: int
    tokens: int
    distinct: int
    first: int = 0

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """One more than the level of every n-gram; 0 if the slices at hand lack it. Repeated n-grams are probed once."""
        grams, back = np.unique(grams, return_inverse=True)
        found, level = np.zeros(len(grams), np.uint8), 0
        own = _slices(grams, max(1, self.slices)).astype(np.int64) - self.first
        there = np.flatnonzero((own >= 0) & (own < len(self.bits) // SLICE_BYTES))
        grams, starts = grams[there], own[there].astype(np.uint64) * np.uint64(SLICE_BITS)
        while len(there):
            for probe in range(PROBES):  # most n-grams that are missing fail the first one or two
                place = starts + _places(grams, level, probe)
                held = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                grams, starts, there = grams[held], starts[held], there[held]
            level += 1
            found[there] = level
        return found[back]

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The rounded count of every n-gram; 0 if it is not in the slices at hand."""
        return ROUNDED[self.levels(grams)]

    def log10_probabilities(self, levels: np.ndarray, starts: np.ndarray, weight: float) -> np.ndarray:
        """Of each text, its end included, from the levels of all tokens and, in a second row, of their pairs.

        A pair's share is smoothed with ``weight`` times the word's own.
        """
        alone, pairs = ROUNDED[levels]
        before = np.roll(alone, 1)  # before a text's first token stands an end, as the last token of every text is
        words = (alone + 1) / (self.tokens + self.distinct + 1)
        # A rounded count is over half the true one, so twice that many pairs bound the sum of shares by one.
        shares = (pairs + weight * words) / (2 * before + weight)
        return np.add.reduceat(np.log10(shares), starts)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Rows ``(gram, pair, n)``: how often every word, and every pair of neighbours, is found in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_AT_ONCE):
                tokens = [_tokens(value) for value in batch["text"].iloc[start : start + COUNTED_AT_ONCE]]
                tokens = np.concatenate(tokens)
                for pair, grams in ((False, tokens), (True, _pairs(tokens))):
                    found, times = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"gram": found.view(np.int64), "pair": pair, "n": times})

    return texts.mapInPandas(count, "gram long, pair boolean, n long").groupBy("gram", "pair").agg(F.sum("n").alias("n"))


def _levels() -> Column:
    return F.floor(F.log2("n")).cast("int")


def count_slices(counts: DataFrame) -> int:
    """How many slices a filter of all n-grams has."""
    return -(-(counts.agg(F.sum(_levels() + 1)).first()[0] or 0) // SLICE_ENTRIES)


def build_filter(
    counts: DataFrame, tokens: int, distinct: int, slices: int | None = None, first: int = 0, last: int | None = None
) -> CountFilter:
    """A filter of all words and pairs, or its slices from ``first`` to before ``last``."""
    slices = count_slices(counts) if slices is None else slices
    last = slices if last is None else min(last, slices)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SLICE_BITS, bool)
        grams, most = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for level in range(most.max() + 1):
            held = grams[most >= level]
            for probe in range(PROBES):
                bits[_places(held, level, probe)] = True
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    part = (F.shiftrightunsigned("gram", 1) % max(1, slices)).cast("int")
    used = counts.select("gram", _levels().alias("level"), part.alias("slice"))
    used = used.where((F.col("slice") >= first) & (F.col("slice") < last))
    bits = np.zeros(max(0, last - first) * SLICE_BYTES, np.uint8)
    for row in used.groupBy("slice").applyInPandas(build, "slice int, bits binary").toLocalIterator():
        start = (row["slice"] - first) * SLICE_BYTES
        bits[start : start + SLICE_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(bits, slices, tokens, distinct, first)


def _scored(known: Broadcast, model: Broadcast, weight: float, more: bool) -> Callable[..., Column]:
    """Adds what one block of the vocabulary and of the filter know of each text to its state.

    Its score follows unless there are ``more`` blocks to come.
    """

    @F.pandas_udf(STATE)
    def scored(texts: pd.Series, state: pd.DataFrame) -> pd.DataFrame:
        grams, times = known.value
        state, found = state.copy(), [None] * len(texts)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            rows = slice(start, start + TEXTS_AT_ONCE)
            each = [_tokens(text) for text in texts.iloc[rows]]
            lengths = np.array(list(map(len, each)))
            starts = np.cumsum(lengths) - lengths
            tokens = np.concatenate(each)
            words, back = np.unique(tokens.view(np.int64), return_inverse=True)
            at = np.searchsorted(grams, words)
            there = at < len(grams)
            there[there] = grams[at[there]] == words[there]
            at[~there] = len(grams)
            state.iloc[rows, 0] = lengths
            state.iloc[rows, 1] += np.add.reduceat(there[back].astype(np.int64), starts)
            state.iloc[rows, 2] += np.add.reduceat(np.log10(times[at] + 1.0)[back], starts)
            levels = np.stack((model.value.levels(tokens), model.value.levels(_pairs(tokens))))
            if (earlier := state["levels"].iloc[rows]).notna().all():
                levels += np.hstack([np.frombuffer(each, np.uint8).reshape(2, -1) for each in earlier])
            if more:
                found[rows] = [part.tobytes() for part in np.split(levels, starts[1:], axis=1)]
            else:
                state.iloc[rows, 3] = model.value.log10_probabilities(levels, starts, weight)
        state["levels"] = found
        return state

    return scored


def score_texts(
    docs: DataFrame, training: DataFrame, text: str = "text", out: str = "lm", weight: float = 100.0
) -> DataFrame:
    """Add ``out`` to every document: its tokens, those known, the training tokens, and two log10 probabilities.

    ``base_score`` is that of single words with one added to every exact
    count; ``score`` that of the two-word model in the filter. Words are folded
    to lower case, and a text's end counts as a token, so an empty or NULL text
    has one. ``training`` holds the texts to learn from and may be empty. An
    input column named ``out`` is replaced.
    """
    spark = docs.sparkSession
    stored = work_dir(spark, "ngrams")
    count_ngrams(training.select(F.coalesce(text, F.lit("")).alias("text"))).write.parquet(stored)
    counts = spark.read.parquet(stored)
    words = counts.where(~F.col("pair"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    slices = count_slices(counts)

    docs = docs.withColumn(out, F.from_json(F.lit('{"n_tokens":0,"n_known":0,"log10_counts":0,"score":0}'), STATE))
    blocks = max(1, -(-distinct // VOCABULARY_BLOCK), -(-slices * SLICE_BYTES // MOST_FILTER_BYTES))
    each = -(-slices // blocks)
    for number in range(blocks):
        block = words.where(F.pmod("gram", F.lit(blocks)) == number).select("gram", "n").toArrow()
        grams, order = block["gram"].to_numpy(), np.argsort(block["gram"].to_numpy())
        known = spark.sparkContext.broadcast((grams[order], np.append(block["n"].to_numpy()[order], 0)))
        model = build_filter(counts, tokens, distinct, slices, number * each, (number + 1) * each)
        if number:
            docs = docs.checkpoint()  # so that one block at a time is in memory
        scored = _scored(known, spark.sparkContext.broadcast(model), weight, number + 1 < blocks)
        docs = docs.withColumn(out, scored(F.col(text), F.col(out)))
    base = F.col(out)["log10_counts"] - F.col(out)["n_tokens"] * F.log10(F.lit(float(tokens + distinct + 1)))
    result = F.struct(
        F.col(out)["n_tokens"].alias("n_tokens"),
        F.col(out)["n_known"].alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        F.col(out)["score"].alias("score"),
    )
    return docs.withColumn(out, result)
