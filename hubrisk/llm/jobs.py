"""Jobs that apply the corpus operators to whole tables of a data folder.

Each takes a session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document or page: counts, verdicts and
digests by which two runs, or two implementations, can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk.llm.decontamination import find_benchmark_text
from hubrisk.llm.fill_in_middle import fill_in_middle, original_text
from hubrisk.llm.html_extract import extract_main_text
from hubrisk.llm.line_cleaning import clean_lines
from hubrisk.llm.lm_scoring import score_texts
from hubrisk.llm.mixing import mix_sources
from hubrisk.llm.ngram_join import group_similar
from hubrisk.llm.quality_classifier import fit_quality, score_quality
from hubrisk.llm.secret_scan import find_secrets
from hubrisk.llm.sharding import shard_rows
from hubrisk.llm.substring_dedup import remove_repeats
from hubrisk.llm.url_filter import ALLOW, BLOCK, judge_urls

SHARDS = 24
QUALITY_THRESHOLD = 0.3
#: Sites whose pages are left out, and folders of them that stay in.
SITE_RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """A fixed split of documents into ``divisor`` parts, by a checksum of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle; shard sizes differ by one row at most."""
    sizes = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    return find_benchmark_text(docs, table(spark, folder, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]).cast("binary"), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
    )


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line, symbol and repetition counts of every document, and whether it survives line cleaning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_lines_kept"]
    return clean_lines(docs).select("doc_id", *(F.col("cleaned")[name].alias(name) for name in names))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the documents is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(id_remainder(5) != 0).select("doc_id", "quality")
    model = fit_quality(docs.join(labels, "doc_id"))
    return score_quality(docs, model).select(
        "doc_id",
        (id_remainder(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word n-grams and its group of documents that are three quarters alike."""
    return group_similar(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources a little, with its block's release and deadline."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix.*")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 50 words or more of earlier ones, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a word model and a word-pair model; a seventh is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lm.*")


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest of the three basic kinds."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda span: span["kind"] == kind)).cast("long")

    secrets = F.col("secrets")
    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(F.filter(secrets, lambda span: span["kind"].isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, without menus, notices, adverts and other page furniture."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    text = F.col("main_text")
    return extract_main_text(pages).select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's site and folder may be used, and the rule that says so."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to learn filling in the middle: its form, sizes of the parts, and digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return moved.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
