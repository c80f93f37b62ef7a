"""Judge urls by lists of blocked and allowed sites, from whole domains down to single folders.

A rule names a host and the start of a path. Every url is expanded into the
expressions a rule could be filed under: each of its host's endings, joined
with each of its path's folders. Rules and urls meet on the first digits of the
expressions' digests; full digests, and then the rule's whole path, are checked
on the few rows that meet. Of several rules that fit, the longest decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: Hexadecimal digits of a digest on which rules and urls meet.
MEETING_DIGITS = 8
#: A list of at most so many rules is sent to every executor.
BROADCAST_RULES = 1_000_000
#: Parts over which a longer list's expressions are spread, so that a domain in every other url is no hot key.
PARTS = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to the path, with A-Z in lower case, and the path; empty texts without one."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _endings(host: Column, most: int) -> Column:
    """The host's last label, its last two, and so on."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _folders(path: Column, most: int) -> Column:
    """The empty path and every start of the path that ends with a slash."""
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    deeper = F.transform(
        F.filter(F.sequence(F.lit(0), F.least(slashes, F.lit(most))), lambda n: n > 0),
        lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")),
    )
    return F.concat(F.array(F.lit("")), deeper)


def _filed(rules: DataFrame) -> DataFrame:
    """The rules with the digest of the expression they are filed under; those without a host or verdict are left out."""
    path = F.coalesce("path", F.lit(""))
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    folder = F.regexp_extract(path, r"(?s)^.*/", 0)
    return rules.where("host is not null and verdict is not null").select(
        F.concat(host, path).alias("rule"),
        path.alias("start"),
        "verdict",
        F.sha2(F.concat(host, folder), 256).alias("digest"),
        F.size(F.split(host, r"\.")).alias("labels"),
        (F.size(F.split(folder, "/")) - 1).alias("depth"),
        F.length(host).alias("host_length"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", out: str = "judged", default: str = ALLOW) -> DataFrame:
    """Add ``out`` to every row: ``host``, ``path``, the deciding ``rule`` as host and path, and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the url's path starts with the rule's path. The
    longest rule that fits decides, of equally long ones that with the longer
    host, of two verdicts for one rule ``block``. Urls that no rule fits, NULL
    ones and texts that are no urls get NULL as ``rule`` and ``default`` as
    ``verdict``. A user name or port counts as part of the host. Repeated rows
    stay. An input column named ``out`` is replaced.
    """
    filed = _filed(rules)
    found = filed.agg(F.count("*").alias("n"), F.max("labels").alias("labels"), F.max("depth").alias("depth")).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    urls = urls.select("url", host.alias("host"), path.alias("path"))
    combined = F.flatten(
        F.transform(
            _endings(F.col("host"), found["labels"] or 0) if found["n"] else F.array().cast("array<string>"),
            lambda ending: F.transform(_folders(F.col("path"), found["depth"] or 0), lambda folder: F.concat(ending, folder)),
        )
    )
    asked = urls.select("url", "path", F.explode(combined).alias("expression")).select("url", "path", F.sha2("expression", 256).alias("asked"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(PARTS)))
    if found["n"] <= BROADCAST_RULES:
        filed, same_part = F.broadcast(filed), F.lit(True)
    else:
        filed = filed.withColumn("rule_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        same_part = F.col("part") == F.col("rule_part")
    meet = F.left("asked", F.lit(MEETING_DIGITS)) == F.left("digest", F.lit(MEETING_DIGITS))
    verdicts = (
        asked.join(filed, meet & same_part)
        .where((F.col("asked") == F.col("digest")) & F.startswith("path", "start"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict")).alias("best"))
        .select(F.col("url").alias("known"), "best")
    )
    rows = pages.select(F.struct(*(F.col(f"`{name}`") for name in pages.columns)).alias("row"), F.col(url).alias("url"))
    judged = F.struct(
        host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
    kept = [F.col(f"row.`{name}`") for name in pages.columns if name != out]
    return rows.join(verdicts, F.col("url") == F.col("known"), "left").select(*kept, judged.alias(out))
