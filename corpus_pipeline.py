"""From raw documents to shuffled training shards, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last adds ``shard`` and ``slot``.
Between stages the documents are written as Parquet and read again, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk.llm.decontamination import find_benchmark_text
from hubrisk.llm.jobs import QUALITY_THRESHOLD, SHARDS, table
from hubrisk.llm.mixing import mix_sources
from hubrisk.llm.ngram_join import keep_one_of_each
from hubrisk.llm.quality_classifier import fit_quality, score_quality
from hubrisk.llm.sharding import shard_rows
from hubrisk.session import work_dir


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column, in whatever case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_columns_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*(F.col(f"`{name}`") for name in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, does not reject."""
    labels = table(spark, sf_dir, "labels").select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    labelled = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("labelled_id"))
    score = _free_name(docs, "quality_score")
    scored = score_quality(docs, fit_quality(labelled, label="label"), out=score)
    return _with_columns_of(docs, scored.where(F.col(score) >= QUALITY_THRESHOLD))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hits = _free_name(docs, "benchmark_hits")
    searched = find_benchmark_text(docs, table(spark, sf_dir, "benchmark"), out=hits)
    return _with_columns_of(docs, searched.where(F.col(hits)["n_hit"] == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of all sources in its order; documents of small sources may occur in several epochs."""
    mix = _free_name(docs, "mix")
    return _with_columns_of(docs, mix_sources(docs, out=mix).orderBy(F.col(mix)["slot"], F.col(mix)["offset"]))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and slot that a reproducible shuffle gives them."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", keep_uncontaminated),
    ("source mixture", mix_to_weights),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the sharded documents."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
