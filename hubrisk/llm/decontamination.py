"""Find benchmark passages inside documents with one Aho-Corasick automaton.

Both sides are reduced to lower-case words of letters, digits and non-ASCII
characters. Every run of ``window`` consecutive words of a benchmark item (the
whole item if it is shorter) becomes a pattern of one automaton, which reads
each document once, whatever the number of items. Hits are mapped back to the
words of the document and to their places in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk.session import ensure_checkpoint_dir

SPAN = "struct<start: bigint, end: bigint, first_word: bigint, after_word: bigint>"
HITS = f"struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<{SPAN}>>"
#: Benchmark text that one automaton may hold (it takes about 500 times as much memory); more is scanned for in several passes.
BLOCK_BYTES = 2**20

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def normalised(text: str | None) -> bytes:
    """A-Z folded and separators blanked; each byte stays at its place in the UTF-8 text."""
    return (text or "").encode("utf-8", "replace").lower().translate(_TO_SPACE)


def _patterns(words: list[bytes], window: int) -> set[str]:
    runs = [words[i : i + window] for i in range(max(1, len(words) - window + 1))] if words else []
    # Latin-1 gives one character per byte, so offsets in characters are offsets in bytes.
    return {f" {b' '.join(run).decode('latin-1')} " for run in runs}


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised(text).split()
        for pattern in _patterns(words, window):
            owners.setdefault(pattern, (min(window, len(words)), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, (size, ids) in owners.items():
        automaton.add_word(pattern, (size, frozenset(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton: ahocorasick.Automaton, items: Collection[str], spans: Collection[dict]) -> tuple:
    """The value of one document, together with the items and spans that earlier automata found in it."""
    blanked = normalised(text)
    words = blanked.split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(joined)) if words and len(automaton) else []
    if not found and not len(items):
        return len(words), 0, [], []
    spaces = np.cumsum(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
    change = np.zeros(len(words) + 1, np.int64)
    for end, (size, _) in found:
        after = spaces[end] - 1  # the closing space of word k is space k + 2
        change[after - size] += 1
        change[after] -= 1
    for span in spans:
        change[span["first_word"]] += 1
        change[span["after_word"]] -= 1
    hit = np.cumsum(change[:-1]) > 0
    # Where words begin and end in the original, in bytes and then in code points.
    original = np.frombuffer(blanked, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], original != 0x20, [0]))))
    code_points = np.concatenate(([0], np.cumsum((original & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()
    spans = [
        {
            "start": int(code_points[edges[2 * first]]),
            "end": int(code_points[edges[2 * after - 1]]),
            "first_word": first,
            "after_word": after,
        }
        for first, after in zip(runs[::2], runs[1::2], strict=True)
    ]
    items = set(items).union(*(ids for _, (_, ids) in found)) - {None}
    return len(words), int(hit.sum()), sorted(items), spans


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of bounded text, read one partition at a time."""
    block, size = [], 0
    for item, content in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if content is None:
            continue
        if block and size + len(content) > most:
            yield block
            block, size = [], 0
        block.append((item, content))
        size += len(content)
    yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    out: str = "benchmark_hits",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``out`` to every document: word count, words hit, the items found, and the hit spans of the text.

    Spans are code points, end exclusive; touching windows form one span. A
    NULL or empty text has no words. Benchmark rows without a text or a word
    match nothing; words of those without an id are hit, but name no item; rows
    that share an id count as one item. An input
    column named ``out`` is replaced. A benchmark of more than ``block_bytes``
    is searched for in blocks, one automaton and one checkpoint after another.
    """
    docs = docs.withColumn(out, F.lit(None).cast(HITS))
    for number, block in enumerate(_blocks(benchmark, item_id, text, block_bytes)):
        if number:
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.withColumn(out, _search(docs.sparkSession, block, window)(F.col(text), F.col(out)["items"], F.col(out)["spans"]))
    return docs


def _search(spark: SparkSession, block: list[tuple[str, str]], window: int) -> Callable[..., Column]:
    items = spark.sparkContext.broadcast(block)

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items.value, window)
        for batch in batches:
            rows = [
                _scan(text, automaton, () if found is None else found, () if spans is None else spans)
                for text, found, spans in zip(*batch, strict=True)
            ]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return hits
