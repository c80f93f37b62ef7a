"""Groups of near copies against comparing all pairs, however the table is dealt."""

import random

import pandas as pd
import pytest

from hubrisk.llm import ngram_join
from hubrisk.llm.ngram_join import group_similar, outline, shingles


def made_up_texts() -> list[str | None]:
    """Loose copies of two texts, some just too different, and documents that only share a passage."""
    draw = random.Random(5)

    def prose(n):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    def changed(words, times):
        words = list(words)
        for _ in range(times):
            words[draw.randrange(len(words))] = f"v{draw.randrange(5)}"
        return words

    long, short, passage = prose(120), prose(40), prose(60)
    texts = [changed(long, n % 9) for n in range(90)] + [changed(short, n % 4) for n in range(60)]
    texts += [prose(draw.randrange(5, 40)) + passage + prose(20) for _ in range(60)] + [prose(n % 7) for n in range(20)]
    return [" ".join(words) for words in texts] + [None, "", "One", "one", "a b", "A  b"]


def groups_by_comparing_all(texts) -> dict[int, int]:
    sets = [set(shingles(text).tolist()) for text in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if one == high else one for one in root]
    return dict(enumerate(root))


@pytest.mark.parametrize(("partitions", "crowded"), [(2, 200), (61, 5)])
def test_groups_do_not_depend_on_partitions(spark, monkeypatch, partitions, crowded):
    monkeypatch.setattr(ngram_join, "CROWDED", crowded)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions)
    found = {row["doc_id"]: row["component_id"] for row in group_similar(docs).collect()}
    assert found == groups_by_comparing_all(texts)


def test_passages_are_no_candidates(spark, monkeypatch):
    """Documents that share a third of their words with hundreds of others are compared with none of them."""
    draw = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(120)) + " " + passage) for i in range(300)]
    index = ngram_join._index(spark.createDataFrame(rows, "doc_id long, text string"), {}, 5, 75)
    prefixes = ngram_join._prefixes(ngram_join._shared(index, 75), 75)
    rows = ngram_join._between_groups(prefixes, spark.createDataFrame([], "node long, root long"))
    assert rows.where(rows["room"] >= ngram_join._least_shared(rows["n"], 75)).count() == 0


def test_outlines_never_rule_out_similar_sets():
    a = shingles(" ".join(map(str, range(400))))
    b = shingles(" ".join(map(str, range(30, 420))))
    apart = sum(int(x ^ y).bit_count() for x, y in zip(outline(a).view("uint64"), outline(b).view("uint64"), strict=True))
    assert 0 < apart <= len(set(a.tolist()) ^ set(b.tolist()))


def test_missing_ids_and_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(None, "one two three"), (3, "one two three"), (None, None), (7, long), (8, long + " more")]
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["n_shingles"], row["component_id"] or 0) for row in found) == [
        (0, 0, 0), (0, 1, 3), (3, 1, 3), (7, 49_996, 7), (8, 49_997, 7),
    ]


def test_few_sets_are_indexed_at_once(spark):
    class OneBatch:
        """Stands for a table whose rows come to a task in one batch."""

        sparkSession = spark

        def mapInPandas(self, rows_of, schema):
            return list(rows_of(iter([pd.DataFrame({"text": [f"one two three four five {n}" for n in range(3000)] + [None]})])))

    parts = ngram_join._index(OneBatch(), {}, 5, 75)
    assert pd.concat(parts)["node"].nunique() == 3000
    assert max(part["node"].nunique() for part in parts) <= ngram_join.INDEXED_AT_ONCE
