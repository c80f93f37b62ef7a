"""Group documents whose sets of word n-grams are nearly equal (Jaccard similarity).

Sets are put in one global order, rare n-grams first. Two sets can only be
similar enough if they share n-grams near the start of both, so only these
prefixes are compared:

* A first part of every set is indexed, and each n-gram's documents are counted
  over the whole table. Sets that share too little of that part with any other
  are done. The rest is put in order by these counts, so a passage that stands
  in many otherwise different documents moves behind the prefixes.
* Each set is compared with up to two partners, which stand first or just
  before it under most of its n-grams. This joins most of a large group of near
  copies without comparing all its pairs.
* Under the n-grams that stand in several of the groups found so far, each set
  is compared with a few neighbours, which joins most of what is left.
* Sets that share an n-gram of their prefixes but are still in different groups
  are compared in full, unless their outlines of 512 bits differ too much. An n-gram under which many such sets meet is too common
  to select them: there the prefixes are extended, and pairs of common n-grams
  that stand close together are the keys instead.

Every pair of similar sets ends up in one group, and only sets that were
compared n-gram by n-gram are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hubrisk.llm.components import connected
from hubrisk.llm.words import window_hashes, word_hashes, words_of
from hubrisk.session import ensure_checkpoint_dir

#: An n-gram in more than one of this many documents counts as frequent.
FREQUENT_ONE_IN = 2000
#: Sets of different groups under one n-gram, from which on pairs of n-grams are used.
CROWDED = 1000
#: Prefixes are one so-manieth of the set longer where pairs of n-grams are used.
EXTENDED = 6
#: So far apart at most stand the nearest two common n-grams of similar sets in such prefixes.
REACH = 8
#: So many row numbers (16 bytes each) are sent to every executor at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bits of a set's outline, in words of 64.
OUTLINE_WORDS = 8
#: So many sets before it under an n-gram are compared with each set that is still in another group.
NEIGHBOURS = 4
#: Where a set's partners stand under an n-gram.
PARTNERS = ("first", "before")
#: The index rows of about this many sets are held in memory at once.
INDEXED_AT_ONCE = 500
#: The sets under one n-gram are gathered in parts of about this many.
LANE_ROWS = 10_000


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct word n-grams of a text as sorted hashes; a shorter text is one n-gram, an empty one none."""
    words = word_hashes(words_of(text, lower=True))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def set_id(grams: np.ndarray) -> int | None:
    """A number for a set of n-grams, the same for equal sets; NULL for the empty set."""
    return int(np.uint64(xxh3_64_intdigest(grams.tobytes())).view(np.int64)) if len(grams) else None


def outline(grams: np.ndarray) -> np.ndarray:
    """Which of 64 * ``OUTLINE_WORDS`` cells hold an odd number of the set's n-grams, as 64-bit words.

    Every cell in which two outlines differ stands for at least one n-gram that only one of the sets holds.
    """
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % (64 * OUTLINE_WORDS), minlength=64 * OUTLINE_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequent_shingles(docs: DataFrame, size: int, text: str) -> dict[int, int]:
    """About how many documents hold each frequent n-gram, counted over all documents.

    At most (n-grams per document) x ``FREQUENT_ONE_IN`` can be frequent,
    whatever the size of the table. They stand last in the order and are dealt
    over several tasks. Those missed because they are thinly spread do no harm:
    they are counted with all others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(value, size) for value in batch["text"]]
            grams, times = np.unique(np.concatenate(found), return_counts=True)
            often = times >= max(3, len(found) // FREQUENT_ONE_IN)
            yield pd.DataFrame({"gram": grams[often].view(np.int64), "n": times[often]})

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row["gram"]: row["n"] for row in counts.where(F.col("n") * FREQUENT_ONE_IN > docs.count()).collect()}


def indexed(n: int | Column, percent: int) -> int | Column:
    """How many n-grams of a set of ``n`` are indexed.

    Of the n-grams that two similar sets share, at most as many as the larger
    set's rest can stand outside both indexed parts. So they share as large a
    part of the smaller set there, ``least_shared``, whatever the other's size.
    """
    behind = percent * n / (100 + percent)
    return n - (F.floor(behind) if isinstance(n, Column) else int(behind))


def _least_shared(n: Column, percent: int) -> Column:
    """How many indexed n-grams a set of ``n`` shares with any similar set that is no smaller."""
    return F.ceil(percent * n / (100 + percent))


def _least_with_smaller(n: Column, percent: int) -> Column:
    """How many indexed n-grams a set of ``n`` shares with any similar set."""
    return F.ceil(percent * percent * n / (100 * (100 + percent)))


def _index(docs: DataFrame, frequent: dict[int, int], size: int, percent: int) -> DataFrame:
    """Rows (gram, node, n, often): the indexed n-grams of each set, frequent ones with their count."""
    known = np.array(sorted(frequent), np.int64)
    times = np.array([frequent[gram] for gram in known.tolist()] + [0], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((known, times))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times = shared.value
        texts = (part for batch in batches for part in np.array_split(batch["text"].to_numpy(), 1 + len(batch) // INDEXED_AT_ONCE))
        for part in texts:
            rows = []
            for value in part:
                grams = shingles(value, size)
                if not len(grams):
                    continue
                signed, n = grams.view(np.int64), len(grams)
                m = indexed(n, percent)
                at = np.searchsorted(known, signed)
                at[at < len(known)] = np.where(known[at[at < len(known)]] == signed[at < len(known)], at[at < len(known)], len(known))
                often = times[at]
                first = np.argsort(np.frexp(often)[1], kind="stable")[:m] if often.any() else slice(m)
                rows.append((signed[first], np.full(m, set_id(grams)), np.full(m, n), often[first]))
            columns = [np.concatenate(column) for column in zip(*rows, strict=True)] or [[]] * 4
            yield pd.DataFrame(dict(zip(["gram", "node", "n", "often"], columns, strict=True)))

    return docs.mapInPandas(index, "gram long, node long, n int, often int")


def _shared(index: DataFrame, percent: int) -> DataFrame:
    """The indexed n-grams that several sets hold, for sets that share enough of them.

    ``place`` is an n-gram's place in the order by number of documents, rare
    ones first; ``PARTNERS`` are other sets that hold it.
    """
    lanes = 1 + F.floor(F.col("often") / LANE_ROWS)
    gram = Window.partitionBy("gram", "lane")
    order = Window.partitionBy("gram", "lane").orderBy("node")
    node = Window.partitionBy("node")
    return (
        index.withColumn("lane", F.pmod("node", lanes))
        .withColumn("docs", F.count("*").over(gram))
        .where((F.col("docs") > 1) | (lanes > 1))
        .withColumns({"first": F.first("node").over(order), "before": F.lag("node").over(order)})
        .select("gram", "node", "n", F.when(lanes > 1, F.col("often")).otherwise(F.col("docs")).alias("docs"), *PARTNERS)
        .repartition("node")
        .dropDuplicates(["node", "gram"])
        .withColumn("times", F.count("*").over(node))
        .where(F.col("times") >= _least_with_smaller(F.col("n"), percent))
        .withColumn("place", F.row_number().over(node.orderBy("docs", "gram")) + indexed(F.col("n"), percent) - F.col("times"))
        .select("gram", "node", "n", "place", *PARTNERS)
    )


def _partners(shared: DataFrame) -> DataFrame:
    """For each set with likely near copies some of them: those that stand first, or just before it, under most n-grams.

    A partner must do so for a tenth of the set. Links missed here are found by the full search.
    """

    def most_often(place: str) -> DataFrame:
        return (
            shared.where(F.col("node") != F.col(place))
            .groupBy(F.col("node").alias("a"), "n", F.col(place).alias("b"))
            .agg(F.count("*").alias("times"))
            .where(10 * F.col("times") >= F.col("n"))
            .groupBy("a")
            .agg(F.max_by("b", F.struct("times", "b")).alias("b"))
        )

    return reduce(DataFrame.union, map(most_often, PARTNERS)).distinct()


def _sized(rows: DataFrame) -> DataFrame:
    """The stored rows, sent to every executor if there are few of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _contested(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs in several groups, with ``main``, the group that has most of them, and their number ``sets``."""
    groups = rows.groupBy("key", "root").agg(F.count("*").alias("times")).groupBy("key")
    keys = groups.agg(F.count("*").alias("roots"), F.sum("times").alias("sets"), F.max_by("root", F.struct("times", "root")).alias("main"))
    return rows.join(keys.where("roots > 1").drop("roots"), "key")


def _meet(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs under one key whose groups differ and that may be similar by their sizes, places and outlines, the smaller set as ``a``.

    At least one of them is outside the key's main group, so the members of a large group never meet each other.
    """
    rows = rows.withColumn("outside", F.col("root") != F.col("main"))
    names = ("node", "root", "n", "room", "outline")
    a, b = (rows.select("key", "outside", *(F.col(name).alias(f"{side}_{name}") for name in names)) for side in "ab")
    a_n, b_n = F.col("a_n"), F.col("b_n")
    smaller = (a_n < b_n) | ((a_n == b_n) & (F.col("a_node") < F.col("b_node")))
    fits = (
        (F.col("a_root") != F.col("b_root"))
        & smaller
        & (F.col("b_room") >= _least_shared(a_n, percent))
        & _near(percent)
    )

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        a = a.where(F.col("a_room") >= _least_shared(a_n, percent))
        return a.drop("outside").join(b.drop("outside"), "key").where(fits).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))

    return met(a.where("outside"), b).union(met(a.where("not outside"), b.where("outside")))


def _near(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` may be similar by their sizes and outlines."""
    a_n, b_n = F.col("a_n"), F.col("b_n")
    apart = reduce(Column.__add__, (F.bit_count(F.col("a_outline")[i].bitwiseXOR(F.col("b_outline")[i])) for i in range(OUTLINE_WORDS)))
    return (100 * F.least(a_n, b_n) >= percent * F.greatest(a_n, b_n)) & ((100 + percent) * apart <= (100 - percent) * (a_n + b_n))


def _prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """The n-grams of each set's prefix as ``key``; ``room`` is how many n-grams a set can share from one place on, with what the prefix is extended by."""
    n = F.col("n")
    room = indexed(n, percent) - F.col("place") + 1 + F.greatest(F.lit(1), F.floor(n / EXTENDED))
    rows = shared.select(F.col("gram").alias("key"), "node", "n", "place", room.alias("room"))
    return rows.where(F.col("room") >= _least_with_smaller(n, percent))


def _between_groups(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """The n-grams of the prefixes that stand in several groups."""
    rows = prefixes.select("key", "node", "n", "place", "room").join(_sized(groups), "node", "left")
    return _contested(rows.withColumn("root", F.coalesce("root", "node"))).checkpoint()


def _neighbours(rows: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """For each set those of other groups that stand next to it under its n-grams, in an order of their own, and may be similar."""
    lane = F.pmod("node", 1 + F.floor(F.col("sets") / LANE_ROWS))
    under = Window.partitionBy("key", lane).orderBy(F.xxhash64("node", "key"))
    before = F.array(*(F.struct(F.lag("node", i).over(under).alias("node"), F.lag("root", i).over(under).alias("root")) for i in range(1, NEIGHBOURS + 1)))
    pairs = (
        rows.withColumn("before", before)
        .select("node", "root", F.explode("before").alias("other"))
        .where(F.col("root") != F.col("other.root"))
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
        .distinct()
    )
    a, b = (outlines.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("outline").alias(f"{side}_outline")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").where(_near(percent)).select("a", "b")


def _across_groups(rows: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets in different groups that may be similar."""
    rows = rows.join(outlines.drop("n"), "node").checkpoint()
    later = Window.partitionBy("node").orderBy("place")
    ahead = F.array(*(F.struct(F.lead("key", i).over(later).alias("key"), F.lead("room", i).over(later).alias("room")) for i in range(1, REACH + 1)))
    pairs = (
        rows.where(F.col("sets") > CROWDED)
        .withColumn("ahead", ahead)
        .select("node", "root", "n", "outline", F.col("key").alias("one"), F.explode("ahead").alias("two"))
        .where("two.key is not null")
        .select(F.xxhash64("one", "two.key").alias("key"), "node", "root", "n", "outline", "two.room")
    )
    return _meet(rows.where(F.col("sets") <= CROWDED), percent).union(_meet(_contested(pairs).checkpoint(), percent)).distinct()


def group_similar(
    docs: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Two more columns, ``row`` and ``root``, number the row's content and its group.

    Two documents are linked if their sets of ``size``-word n-grams overlap by
    ``percent`` of their union. Copies share a set and cost one comparison. A
    document without words has no n-grams and stays alone, as does one without
    similar ones; its ``component_id`` is its own id. Ids may repeat; NULL ids
    never name a group that has others. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("node long, n_shingles long, outline array<long>")
    def set_of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(value, size) for value in texts]
        nodes = pd.array([set_id(grams) for grams in sets], "Int64")
        return pd.DataFrame({"node": nodes, "n_shingles": list(map(len, sets)), "outline": list(map(outline, sets))})

    @F.pandas_udf("array<long>")
    def grams_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(value, size).view(np.int64) for value in texts])

    sets = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), set_of("text").alias("set"))
    sets = sets.select("doc_id", "row", "set.*").checkpoint()

    originals = sets.groupBy("node").agg(F.min("row").alias("original"))
    copies = sets.join(originals, "node").where("row != original").select(F.col("row").alias("copy")).distinct().checkpoint()
    texts = docs.join(_sized(copies), F.xxhash64("doc_id", "text") == F.col("copy"), "left_anti").select("text")

    shared = _shared(_index(texts, frequent_shingles(texts, size, "text"), size, percent), percent).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough."""
        pairs = pairs.checkpoint()
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        chosen = sets.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")).checkpoint()
        members = (
            docs.withColumn("row", F.xxhash64("doc_id", "text"))
            .join(_sized(chosen), "row")
            .select("node", grams_of("text").alias("grams"))
            .dropDuplicates(["node"])
        )
        left = members.select(F.col("node").alias("a"), F.col("grams").alias("a_grams"))
        right = members.select(F.col("node").alias("b"), F.col("grams").alias("b_grams"))
        both = F.size(F.array_intersect("a_grams", "b_grams"))
        union = F.size("a_grams") + F.size("b_grams") - both
        compared = pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union)
        return compared.select("a", "b").checkpoint()

    outlines = sets.select("node", F.col("n_shingles").alias("n"), "outline").dropDuplicates(["node"])
    links = similar(_partners(shared))
    rows = _between_groups(_prefixes(shared, percent), connected(links))
    links = links.union(similar(_neighbours(rows, outlines, percent)))
    rows = _between_groups(rows, connected(links))
    links = links.union(similar(_across_groups(rows, outlines, percent)))
    roots = sets.join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = roots.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return roots.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row", "root"
    )


def keep_one_of_each(
    docs: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without near copies: of every group that ``group_similar`` finds, the row of the smallest id stays.

    Rows equal in id and text count as copies too. Documents without words stay.
    """
    groups = group_similar(docs, size, percent, doc_id, text).where("root is not null").select("root", "doc_id", "row").checkpoint()
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    copies = groups.join(first, "root").groupBy("row").agg(F.first(F.col("row") == F.col("first")).alias("stays"), F.count("*").alias("times"))
    copies = copies.where("not stays or times > 1").select(F.col("row").alias("copy"), "stays").checkpoint()
    copies = _sized(copies)
    row = F.xxhash64(doc_id, text)
    alone = docs.join(copies, row == copies["copy"], "left_anti")
    again = copies.where("stays")
    repeated = docs.join(again, row == again["copy"], "left_semi")
    return alone.union(repeated.dropDuplicates([doc_id, text]))
