"""Runs of repeated word sequences against trying every start and period."""

import random

from hubrisk.llm.periodic_runs import collapse_runs, find_runs
from hubrisk.llm.words import word_hashes


def runs_by_trying(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(shortest, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((*run, period) for run, period in found.items())


def texts():
    draw = random.Random(1)
    for n in range(200):
        words = [draw.choice("abcdefgh"[: 1 + n % 8]) for _ in range(draw.randrange(60))]
        for _ in range(n % 4):  # a piece that repeats, with its last round cut short
            piece, at = [draw.choice("xyzab") for _ in range(draw.randrange(1, 9))], draw.randrange(len(words) + 1)
            words[at:at] = (piece * 6)[: draw.randrange(8, 40)]
        yield words


def test_same_as_trying_every_period():
    for words in texts():
        for shortest in (2, 5, 12):
            assert find_runs(word_hashes([word.encode() for word in words]), shortest) == runs_by_trying(words, shortest)


def test_long_texts_stay_fast():
    words = [f"w{i % 7}".encode() for i in range(100_000)]
    assert find_runs(word_hashes(words)) == [(0, 100_000, 7)]


def test_one_round_stays(spark):
    rows = [(1, "so " + "it goes on\t" * 6 + "until  now"), (2, None), (3, ""), (4, "a " * 11), (5, "a " * 12), (5, "a " * 12), (None, "é")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, runs string")
    found = sorted((row["doc_id"] or 0, row["collapsed"]["text"], [tuple(run) for run in row["collapsed"]["runs"]]) for row in collapse_runs(docs).collect())
    assert found == [
        (0, "é", []), (1, "so it goes on until now", [(1, 18, 3)]), (2, "", []), (3, "", []), (4, " ".join("a" * 11), []),
        (5, "a", [(0, 12, 1)]), (5, "a", [(0, 12, 1)]),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
