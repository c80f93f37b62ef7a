"""Score text quality with a linear model over naive Bayes features.

A text is described by which n-grams it holds: single words, and runs of one to
three word shapes (``Then`` is ``Aa``, ``STOP!!`` is ``A!!``, and a word that
repeats the one before it is ``=``). Each n-gram's indicator is scaled by the
logarithm of how much more often it occurs in good texts than in bad ones, and
a linear model with hinge loss is fitted to these values by dual coordinate
descent. A logistic curve, fitted to texts held back, turns margins into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.words import words_of

_LETTERS = bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_SHAPES = bytes.maketrans(
    _LETTERS + bytes(range(0x41, 0x5B)) + b"0123456789", b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10
)


def ngrams(text: str | None) -> set:
    """The distinct n-grams of a text: words as bytes, shape runs as tuples. Empty texts hold ``()`` alone."""
    words = words_of(text)
    outline = b" ".join(words).translate(_SHAPES)
    for letter in (b"a", b"A", b"0"):
        while letter * 2 in outline:
            outline = outline.replace(letter * 2, letter)
    shapes = outline.split()
    for place in compress(range(1, len(words)), map(eq, words, words[1:])):
        shapes[place] = b"="
    return {(), *words_of(text, lower=True), *zip(shapes), *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:])}


@dataclass(frozen=True)
class QualityModel:
    """Per n-gram its scale and its weighted scale, and the logistic curve over a text's margin."""

    scales: dict[object, tuple[float, float]]
    slope: float
    offset: float

    def margin(self, text: str | None) -> float:
        found = [self.scales[gram] for gram in ngrams(text) if gram in self.scales]
        length = sum(scale * scale for scale, _ in found) ** 0.5
        return sum(weighted for _, weighted in found) / length if length else 0.0

    def score(self, text: str | None) -> float:
        """The probability that the text is good, from 0 to 1; defined for empty texts too."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -500, 500))))


def fit(texts: list[str | None], labels: list[int], min_docs: int = 5, cost: float = 1.0, rounds: int = 20) -> QualityModel:
    """Fit the model to texts labelled 1 (good) or 0; every fifth text is held back for the logistic curve.

    Without texts of both labels, every text scores the share of good ones
    (one half if there are none at all).
    """
    good = np.array([label == 1 for label in labels], bool)
    share = float(np.clip(good.mean() if len(good) else 0.5, 1e-6, 1 - 1e-6))
    constant = QualityModel({}, 0.0, float(np.log(share / (1 - share))))
    fitted = np.arange(len(good)) % 5 != 4
    if good.all() or not good.any():
        return constant
    if good[fitted].all() or not good[fitted].any():
        fitted[:] = True
    numbers: dict[object, int] = {}  # n-grams are held once, texts as their numbers
    found = [np.array([numbers.setdefault(gram, len(numbers)) for gram in ngrams(text)], np.int64) for text in compress(texts, fitted)]
    sides = good[fitted]
    counts = [np.bincount(np.concatenate(list(compress(found, sides == side))), minlength=len(numbers)) for side in (True, False)]
    often = counts[0] + counts[1] >= min(min_docs, len(found))
    names = list(compress(numbers, often))
    shares = [count[often] + 1.0 for count in counts]
    scale = np.log(shares[0] / shares[0].sum()) - np.log(shares[1] / shares[1].sum())
    place = np.cumsum(often) - 1
    rows = [np.sort(place[grams[often[grams]]]) for grams in found]
    weights = _descend(rows, scale, np.where(sides, 1.0, -1.0), cost, rounds)
    scales = dict(zip(names, zip(scale.tolist(), (weights * scale).tolist(), strict=True), strict=True))
    raw = QualityModel(scales, 1.0, 0.0)
    held = ~fitted if (~fitted).any() else fitted
    margins = np.array([raw.margin(text) for text in compress(texts, held)])
    return QualityModel(scales, *_logistic(margins, good[held]))


def _descend(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of least hinge loss, one text's dual variable at a time; both classes weigh the same."""
    most = cost * np.where(signs > 0, 0.5 / (signs > 0).mean(), 0.5 / (signs < 0).mean())
    lengths = [max(float(np.linalg.norm(scale[row])), 1e-9) for row in rows]  # long texts hold more n-grams
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            values = scale[rows[i]] / lengths[i]
            step = np.clip(dual[i] + 1 - signs[i] * (weights[rows[i]] @ values), 0, most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * values
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, lightly held to small values."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (guess - good) + 0.01 * found
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.01 * np.eye(2)
        found = found - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(found[0], 0.0)), float(found[1])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", sample_rows: int = 6000) -> QualityModel:
    """Fit the model to a table of labelled texts.

    About ``sample_rows`` rows are used, chosen by a hash of the text, so that
    copies go together and repeated runs agree; this bounds the driver's work.
    Rows whose label is NULL are left out; a NULL text counts as empty.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).alias("label"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) <= int(share * (1 << 53))
    sample = rows.where(drawn).orderBy(F.xxhash64("text", "label")).limit(2 * sample_rows).collect()
    return fit([row["text"] for row in sample], [row["label"] for row in sample])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add ``out``, the probability that a document's whole text is good; an input column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(value) for value in texts], dtype="float64")

    return docs.withColumn(out, scores(F.col(text)))
