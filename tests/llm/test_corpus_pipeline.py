"""The pipeline on a small folder of made-up documents whose columns are named like the stages' own."""

import random

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect_and_keeps_all_columns(spark, scratch):
    draw = random.Random(3)

    def prose(n):
        return " ".join(f"w{draw.randrange(3000)}" for _ in range(n)) + "."

    question, original = prose(30), prose(80)
    texts = {0: original, 1: original + " more", 2: f"{prose(40)} {question} {prose(40)}", 3: "*** " * 40, 4: None}
    texts |= {i: prose(60) if i % 2 else "*** buy *** " * 30 + str(i) for i in range(5, 65)}
    rows = [(i, text, f"s{i % 3}", i, i, i) for i, text in texts.items()]
    columns = "doc_id long, text string, source string, quality_score long, benchmark_hits long, Mix long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(5, 65)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = run(spark, scratch).collect()
    kept = {row["doc_id"] for row in found}
    assert kept >= {0} | set(range(5, 65, 2)) and not kept & {1, 2, 3, *range(6, 65, 2)}
    assert all(row["quality_score"] == row["benchmark_hits"] == row["Mix"] == row["doc_id"] for row in found)
    assert len({(row["shard"], row["slot"]) for row in found}) == len(found)


def test_stages_take_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in STAGES:
        assert stage(spark, docs, scratch).count() == 0
