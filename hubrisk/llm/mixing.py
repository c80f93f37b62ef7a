"""Interleave sources so that the mixture keeps to target weights throughout.

Each source's text is cut into blocks of equal volume. With weight ``w``, its
block ``k`` may start at time ``k / w`` and is due by ``(k + 1) / w``, counted
in blocks of the mixture; of the blocks that may start, the one due first comes
next (Pfair scheduling). At any point every source is then less than one block
away from its share. The order of all blocks is worked out once, without the
texts, and sent to the documents. Blocks grow with the corpus, so there are
always about ``BLOCKS`` of them and the order never takes more than a few MB.

The mixture ends when every document has been used once. Until then a source
that runs out starts again, as often as its weight demands.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.ordering import running_total

MIX = "struct<slot: bigint, epoch: int, block: bigint, release: bigint, deadline: bigint, offset: bigint>"
#: Weights are multiples of one part in so many, which adds up to a block only after as many blocks.
PARTS = 2**32
#: Blocks of one source whose slots travel together.
RUN = 4096
#: Blocks in the whole mixture, unless their volume is given.
BLOCKS = 2**20


def shares(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Whole numbers that sum to ``period`` in proportion to the weights, each at least one."""
    total = sum(weights.values())
    exact = {name: weight / total * period for name, weight in weights.items()}
    found = {name: max(1, int(value)) for name, value in exact.items()}
    while (left := period - sum(found.values())) != 0:
        # Those furthest from their exact share give or take one each.
        ranked = sorted(found, key=lambda name: (exact[name] - found[name], str(name)), reverse=left > 0)
        for name in [name for name in ranked if left > 0 or found[name] > 1][: abs(left)]:
            found[name] += 1 if left > 0 else -1
    return found


def schedule(parts: Mapping[str | None, int], blocks: Mapping[str | None, int] | None = None) -> dict[str | None, array]:
    """For each source the slots of its blocks, earliest deadline first, until each has had its number of ``blocks``.

    Without ``blocks``, the schedule ends where it would repeat.
    """
    period, blocks = sum(parts.values()), parts if blocks is None else blocks
    names = sorted(parts, key=str)
    slots = [array("q") for _ in names]
    waiting = [(0, i) for i in range(len(names))]  # by release
    ready: list[tuple[int, int]] = []  # by deadline
    slot, short = 0, sum(blocks[name] > 0 for name in names)
    while short:
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * period // parts[names[i]]), i))
        i = heapq.heappop(ready)[1]
        slots[i].append(slot)
        short -= len(slots[i]) == blocks[names[i]]
        heapq.heappush(waiting, (len(slots[i]) * period // parts[names[i]], i))
        slot += 1
    return dict(zip(names, slots, strict=True))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.9,
    block_bytes: int | None = None,
    source: str = "source",
    text: str = "text",
    out: str = "mix",
) -> DataFrame:
    """Add ``out`` to every use of a document: its slot in the mixture, the epoch, and its block's window.

    Sort by ``slot``, then ``offset``, to read the mixture. Every document
    occurs at least once (epoch 0); documents of sources that are smaller than
    their weight demands occur again in later epochs. ``weights`` names all
    sources; without it, a source weighs its text volume to the power of
    ``smoothing``, which favours small ones a little. NULL is a source like
    any other, a NULL text has no volume but keeps its place, and a weight
    must be positive. An input column named ``out`` is replaced.

    A block is one part in ``BLOCKS`` of the mixture's volume. With
    ``block_bytes`` it has that many bytes instead, and the order grows with
    the corpus by 8 bytes for each block.
    """
    volume = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    totals = {row[0]: row[1] for row in docs.groupBy(source).agg(F.sum(volume)).collect()}  # one row per source
    if weights is None:
        weights = {name: total**smoothing for name, total in totals.items()}
    if unknown := totals.keys() - weights.keys():
        raise ValueError(f"sources without a weight: {sorted(map(str, unknown))}")
    parts = shares({name: weights[name] for name in totals}, PARTS) if totals else {}
    if block_bytes is None:
        length = max((total * PARTS // parts[name] for name, total in totals.items()), default=0)
        block_bytes = length // BLOCKS + 1
    slots = schedule(parts, {name: -(-total // block_bytes) for name, total in totals.items()})

    def key(name: str | None) -> str:
        return "" if name is None else f"={name}"

    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(key(name), parts[name], -(-len(slots[name]) * block_bytes // total)) for name, total in totals.items()],
        "label string, part long, epochs int",
    )
    runs = [(key(name), start // RUN, own[start : start + RUN]) for name, own in slots.items() for start in range(0, len(own), RUN)]
    kinds = pa.schema([("label", pa.string()), ("run", pa.int64()), ("slots", pa.list_(pa.int64()))])
    columns = zip(*runs, strict=True) if runs else ([], [], [])
    plan = spark.createDataFrame(pa.table([pa.array(list(column), kind.type) for column, kind in zip(columns, kinds, strict=True)], schema=kinds))

    label = F.coalesce(F.concat(F.lit("="), F.col(f"row.{source}").cast("string")), F.lit(""))
    kept = [name for name in docs.columns if name != out]
    placed = running_total(docs, volume, out, F.col(source))
    rows = placed.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"), F.col(out).alias("at"))
    rows = rows.withColumn("label", label).join(F.broadcast(sources), "label")
    uses = (
        rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("offset", F.col("at.before") + F.col("epoch") * F.col("at.total"))
        .withColumn("block", F.expr(f"offset div {block_bytes}"))
        .withColumn("run", F.expr(f"block div {RUN}"))
        .join(F.broadcast(plan), ["label", "run"])  # 8 bytes for each block of text
        .withColumn("slot", F.get("slots", (F.col("block") % RUN).cast("int")))
        .where(F.col("slot").isNotNull())  # the mixture has ended
    )
    whole = sum(parts.values())  # whole numbers throughout, since doubles would round
    release, deadline = F.expr(f"block * {whole}L div part"), F.expr(f"((block + 1) * {whole}L + part - 1) div part")
    return uses.select("row.*", F.struct("slot", "epoch", "block", release, deadline, "offset").cast(MIX).alias(out))
