"""Find secrets by regular expressions, run only where their trigrams occur.

From each rule's expression follows which three-letter pieces any match must
hold: a list of alternatives, each a set of pieces that occur together. The
index notes for every document which of these pieces it holds. A rule's query
picks its candidates from the index, and only their texts are searched. Rules
without mandatory pieces search every text. All of it runs as built-in column
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as op  # the parts of a parsed expression
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One kind of secret. A match counts if its group ``group`` has ``least`` characters or more."""

    kind: str
    expression: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
MOST_ALTERNATIVES = 64


def _literals(parsed: object) -> list[list[str]]:
    """The ways to match, each as the literal stretches it must hold in order; parts that vary cut a stretch."""
    ways = [[""]]
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts = [[chr(value)]]
        elif kind is op.SUBPATTERN:
            parts = _literals(value[3])
        elif kind is op.BRANCH:
            parts = [way for branch in value[1] for way in _literals(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            parts = [[""], *_literals(value[2])]
        elif kind is op.IN and len(value) <= 8 and all(part[0] is op.LITERAL for part in value):
            parts = [[chr(part[1])] for part in value]
        else:
            parts = [["", ""]]
        if len(ways) * len(parts) > MOST_ALTERNATIVES:
            parts = [["", ""]]
        ways = [[*way[:-1], way[-1] + part[0], *part[1:]] for way, part in product(ways, parts)]
    return ways


def trigram_query(expression: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which any match holds in full; empty if there are none to ask for."""
    ways = [
        {text[i : i + 3].lower() for text in way for i in range(len(text) - 2)} for way in _literals(_parser.parse(expression))
    ]
    if not all(ways):
        return []
    return [way for way in ways if not any(other < way for other in ways)]


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as (start, order, end) in code points: the text is cut at them and the pieces measured."""
    pattern = F.lit(rule.expression)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    pieces = F.transform(F.split(text, rule.expression, -1), F.char_length)
    measured = F.zip_with(
        F.slice(pieces, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), groups.alias("g")), lambda gap, match: F.struct(
            gap.alias("gap"), F.char_length(match["m"]).alias("size"), F.char_length(match["g"]).alias("held")
        )
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, order: int, end: int>>").alias("found"))

    def place(state: Column, match: Column) -> Column:
        first = state["at"] + match["gap"]
        after = first + match["size"]
        span = F.struct(first.alias("start"), F.lit(order).alias("order"), after.alias("end"))
        found = F.when(match["held"] >= rule.least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(after.alias("at"), found.alias("found"))

    return F.aggregate(measured, start, place, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out`` to every document: its secrets as an array of ``kind``, ``start`` and ``end``, by start.

    Offsets are code points of the whole text, the end exclusive. Matches of
    one rule never overlap, those of different rules may; at one start they
    stand in the order of the rules. A NULL or empty text has none. An input
    column named ``out`` is replaced.
    """
    queries = [trigram_query(rule.expression) for rule in rules]
    asked = sorted({piece for query in queries for way in query for piece in way})
    whole, index = F.coalesce(F.col(text), F.lit("")), F.col(out)
    # The index is kept by document: the row holds the pieces in whose posting lists it stands.
    docs = docs.withColumn(out, F.filter(F.array(*map(F.lit, asked)).cast("array<string>"), lambda piece: F.contains(F.lower(whole), piece)))

    def found(rule: Rule, query: list[set[str]], order: int) -> Column:
        spans = _spans(whole, rule, order)
        if not query:
            return spans
        ways = (reduce(and_, (F.array_contains(index, piece) for piece in sorted(way))) for way in query)
        return F.when(reduce(or_, ways), spans).otherwise(F.array().cast("array<struct<start: int, order: int, end: int>>"))

    spans = F.array_sort(F.concat(*(found(rule, query, order) for order, (rule, query) in enumerate(zip(rules, queries, strict=True)))))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    named = F.transform(spans, lambda span: F.struct(kinds[span["order"]].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return docs.withColumn(out, named)
