"""Clean documents line by line, then reject those that lose too much text.

A line goes if it is navigation (a list of short links), boilerplate (consent,
copyright and script notices), shouting, stuttering, laden with symbols, or a
copy of an earlier line. A line need not end in punctuation, but one that does not counts
as prose only if it is long enough. A document whose surviving lines hold too
small a share of its text is rejected, as is one that fails the basic counts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.words import words_of

#: Characters that mark tables, code and menus rather than prose.
SYMBOLS = "#*$%&|<>"
#: Notices that web pages and files carry besides their text, in lower case.
BOILERPLATE = re.compile(
    r"\b(all rights reserved|accept (all )?cookies|we use cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|enable javascript|javascript is disabled|sign up for our newsletter|subscribe to our|log in or register"
    r"|licensed under the|click here|share (this|on) (facebook|twitter)|lorem ipsum)\b"
)
NAVIGATION = {"home", "menu", "next", "previous", "back to top", "read more", "skip to content"}
SEPARATORS = (" | ", " > ", " » ", " • ", " · ")
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")

RESULT = (
    "struct<text: string, n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, n_lines: bigint, n_lines_kept: bigint, base_failed: boolean, kept: boolean>"
)


@dataclass(frozen=True)
class Rules:
    """Limits of the line and document rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    min_open_line_words: int = 3  # words in a line without closing punctuation
    max_symbols_per_word: float = 0.5
    max_separators: int = 2  # of one kind between the links of a menu
    max_capital_share: float = 0.7  # words in capitals in a line that is not short
    max_stutter_share: float = 0.3  # words that equal the word before them
    min_text_kept: float = 0.5


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside runs of ``window`` words that occur twice or more, the first occurrence included."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = after = 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            covered += start + window - max(start, after)
            after = start + window
    return covered


def passes(line: str, rules: Rules) -> bool:
    """Whether a line with at least one word reads as text rather than page furniture."""
    words = line.split()
    short = len(words) < rules.min_open_line_words
    if short and not SENTENCE_END.search(line):
        return False
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols_per_word * len(words):
        return False
    if not short and sum(map(str.isupper, words)) > rules.max_capital_share * len(words):
        return False
    if sum(map(str.__eq__, words, words[1:])) > rules.max_stutter_share * len(words):
        return False
    if max(map(line.count, SEPARATORS)) > rules.max_separators:
        return False
    folded = line.lower()
    return folded.strip() not in NAVIGATION and not BOILERPLATE.search(folded)


def clean(text: str | None, rules: Rules) -> tuple:
    """The cleaned text, the counts over the whole original, and the verdicts."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    seen: set[str] = set()
    kept = []
    for line in lines:
        if line not in seen and passes(line, rules):
            kept.append(line)
        seen.add(line)
    n_repeat = repeated_words(words, rules.repeat_window)
    failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * len(words)
    enough = sum(map(len, kept)) >= rules.min_text_kept * sum(map(len, lines))
    return (
        "\n".join(kept),
        len(words),
        len(b"".join(words).decode("utf-8")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(seen),
        n_repeat,
        len(lines),
        len(kept),
        failed,
        enough and not failed,
    )


def clean_lines(docs: DataFrame, rules: Rules = Rules(), text: str = "text", out: str = "cleaned") -> DataFrame:
    """Add ``out`` to every document: its cleaned text, line and word counts, and whether to keep it.

    Rejected documents stay in the table with ``kept`` false, so the caller
    decides. NULL and empty texts have no lines and are rejected for too few
    words. An input column named ``out`` is replaced.
    """
    names = [part.split(":")[0].strip() for part in RESULT[len("struct<") : -1].split(",")]

    @F.pandas_udf(RESULT)
    def cleaned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clean(value, rules) for value in texts], columns=names)

    return docs.withColumn(out, cleaned(F.col(text)))
