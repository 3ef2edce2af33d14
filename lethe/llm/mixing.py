"""Order documents so that every stretch of them has each source's target share.

Each source's documents are cut into blocks of equal length. From its target weight, the
``k``-th block of a source gets the slot from which it may be placed and the one by which
it must be; taking the earliest deadline among the blocks that may be placed keeps every
source within one block of its target at any point, until a source runs out.

The schedule is worked out for every block there is, about 4,000 a gigabyte with blocks of
the default length, and Spark joins the documents with it. A long schedule is written in
parts, so that the memory it takes does not grow with the corpus. It never repeats, so no
rounding error adds up. Once a source has run out, its slots stay free and the others keep
their shares among themselves.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.llm.native import shared_folder

#: Buckets within a source, whose lengths are added up on their own.
_BUCKETS = 256
#: Slots that weights are rounded to; the error is below a thousandth of a block in a billion.
_PERIOD = 1 << 40
#: Blocks of a stretch: about four million tokens, with each source's share right to two blocks.
_STRETCH = 64
#: Blocks of a schedule held in memory at a time; one that is no longer is sent to every executor whole.
_PART = 1_000_000
_SCHEDULE = "mix_source string, mix_block long, mix_release long, mix_deadline long, mix_slot long, mix_stretch long"


def slots_per_period(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Slots of each source, at least one, as near to its weight as whole slots allow."""
    total = sum(weights.values())
    exact = {name: weight / total * (period - len(weights)) for name, weight in weights.items()}
    slots = {name: 1 + int(x) for name, x in exact.items()}
    by_rest = sorted(exact, key=lambda name: (int(exact[name]) - exact[name], name))
    for name in by_rest[: period - sum(slots.values())]:
        slots[name] += 1
    return slots


def schedule(slots: Mapping[str, int], blocks: Mapping[str, int] | None = None) -> Iterator[tuple[str, int, int, int, int]]:
    """The sources' blocks in order, as ``(source, block, release, deadline, slot)``, all from 0 on.

    ``slots`` are the sources' weights. Without ``blocks``, the number of blocks of each
    source, the schedule has one period. A block may take the slots from its release up to,
    not including, its deadline.
    """
    period, blocks = sum(slots.values()), slots if blocks is None else blocks
    window = lambda name, block: (block * period // slots[name], -(-(block + 1) * period // slots[name]), name, block)
    # A source's blocks have rising deadlines, so only its next one competes.
    waiting = [window(name, 0) for name, n in blocks.items() if n]
    heapq.heapify(waiting)
    ready, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, deadline, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, block, release))
        deadline, name, block, release = heapq.heappop(ready)
        yield name, block, release, deadline, slot
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, window(name, block + 1))
        slot += 1


def schedule_table(spark: SparkSession, slots: Mapping[str, int], blocks: Mapping[str, int]) -> DataFrame:
    """The schedule with the number of each block's stretch.

    One of more than ``_PART`` blocks is written to the shared folder part by part.
    """
    rows = ((*block, number // _STRETCH) for number, block in enumerate(schedule(slots, blocks)))
    part = list(islice(rows, _PART))
    if sum(blocks.values()) <= _PART:
        return F.broadcast(spark.createDataFrame(part, _SCHEDULE))
    folder = f"{shared_folder(spark)}/schedule-{uuid.uuid4().hex}"
    while part:
        spark.createDataFrame(part, _SCHEDULE).write.mode("append").parquet(folder)
        part = list(islice(rows, _PART))
    return spark.read.schema(_SCHEDULE).parquet(folder)


def mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 1 << 18) -> DataFrame:
    """Add ``mix_source``, ``mix_block``, ``mix_release``, ``mix_deadline``, ``mix_slot``, ``mix_stretch`` and ``mix_at``.

    ``mix_stretch`` numbers runs of ``_STRETCH`` blocks that follow each other.
    ``docs`` has ``doc_id``, ``source`` and ``mix_chars``, the text's length. Sorting by
    slot and place in the block (``mix_at``) gives the order. Without ``weights``, sources
    weigh as the 0.7th power of their length, which favours small ones; sources that
    ``weights`` lacks weigh as little as possible. A null source is one of its own, named
    "". Every row is placed, repeated rows too.
    """
    own = docs.withColumn("mix_source", F.coalesce("source", F.lit(""))).withColumn(
        "mix_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS))
    )
    sums = own.groupBy("mix_source", "mix_bucket").agg(F.sum("mix_chars").alias("chars"))
    lengths = {row[0]: row[1] for row in sums.groupBy("mix_source").agg(F.sum("chars")).collect()}
    given = {name: chars**0.7 for name, chars in lengths.items()} if weights is None else weights
    least = min((w for w in given.values() if w > 0), default=1) * 1e-6
    shares = {name: max(given.get(name, 0), least) for name in lengths}
    slots = slots_per_period(shares, _PERIOD) if shares else {}
    plan = schedule_table(docs.sparkSession, slots, {name: chars // block_chars + 1 for name, chars in lengths.items()})

    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("mix_start", F.coalesce(F.sum("chars").over(before), F.lit(0))).drop("chars")
    earlier = (
        Window.partitionBy("mix_source", "mix_bucket")
        .orderBy(F.xxhash64("doc_id", F.lit("place")), "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        own.withColumn("mix_at", F.coalesce(F.sum("mix_chars").over(earlier), F.lit(0)))
        .join(starts, ["mix_source", "mix_bucket"])
        .withColumn("mix_at", F.col("mix_at") + F.col("mix_start"))
        .withColumn("mix_block", F.floor(F.col("mix_at") / block_chars))
    )
    return placed.join(plan, ["mix_source", "mix_block"]).drop("mix_bucket", "mix_start")


def mixed_documents(docs: DataFrame, weights: Mapping[str, float] | None = None, stretches: bool = False) -> DataFrame:
    """All rows and columns of ``docs``, in mixed order from file to file and within each.

    With ``stretches``, a last column ``mix_stretch`` is added, by which later steps that
    reorder documents can keep to the mix. It gets another name if there is one of that name.
    """
    name = "mix_stretch"
    while name in docs.columns:
        name += "_"
    row = F.struct("*").alias("row")
    lengths = docs.select(row).select("row", "row.doc_id", "row.source", F.coalesce(F.length("row.text"), F.lit(0)).alias("mix_chars"))
    order = ["mix_slot", "mix_at", "doc_id"]
    mixed = mixed_order(lengths, weights).repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select("row.*", *[F.col("mix_stretch").alias(name)] * stretches)


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Where each row of the ``documents`` table stands in the mixed order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed_order(docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("mix_chars")))
