"""Groups of near duplicates by SimHash fingerprints and covering hash tables.

Each shingle of four words hashes to 64 bits, and a bit of a document's fingerprint is set
where it is set in over half of them. Fingerprints that differ in few bits link. To find
all links, each bit gets a non-zero label of ``radius + 1`` bits, and for each such label
``v`` there is a table keyed by the bits whose labels have an odd overlap with ``v``. Any
``radius`` labels leave some ``v`` that overlaps evenly with each of them; in its table, two
fingerprints that differ in just those bits have equal keys. So no link is ever missed, and
as each key holds half of the bits, unlike fingerprints hardly ever meet.

Equal fingerprints stand in the tables once. A key that very many distinct ones share is
split by tables of the same kind over the bits that it leaves open. These hold three
quarters of all bits, which leaves at most some 65,000 distinct fingerprints for a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.components import connected_components
from lethe.llm.native import settled

SHINGLE, SEED, RADIUS = 4, 42, 4
#: Distinct fingerprints that may share a key before it is split.
CROWD = 1 << 13
#: Shingles whose bits are counted at once, and the size of keys whose members are compared at once.
_RUN, _FEW = 1 << 15, 8


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles, letters A-Z in lower case; 0 for a text without words.

    Repeated shingles count as often as they occur. With fewer words than a shingle has,
    the whole sequence is the only one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(word) + 1 for word in words])
    start, end = np.concatenate(([0], end[:-1])), end - 1
    size = min(SHINGLE, len(words))
    spans = list(zip(start[: len(words) - size + 1].tolist(), end[size - 1 :].tolist(), strict=True))
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(spans), _RUN):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i : i + _RUN]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks of 64 bits, ``fixed`` in each, one of which leaves out any ``radius`` of the other bits."""
    labels = (1 << (radius + 1)) - 1
    bits = [i for i in range(64) if not fixed >> i & 1]
    odd = lambda bit, v: (1 + bit % labels & v).bit_count() % 2
    return [fixed | sum(1 << bit for place, bit in enumerate(bits) if odd(place, v)) for v in range(1, labels + 1)]


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that link among the fingerprints of one key, breadth first."""
    while len(prints):
        waiting, prints = [prints[0]], prints[1:]
        while waiting and len(prints):
            one = waiting.pop()
            near = np.bitwise_count(prints ^ one) <= radius
            if near.any():
                found, prints = prints[near], prints[~near]
                yield np.full(len(found), one), found
                waiting.extend(found)


def _links(radius: int):
    """Task that compares the fingerprints of each key, from rows sorted by key."""

    def among(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        head = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[: len(key)])
        size = np.diff(np.append(head, len(key)))
        few = np.repeat(size <= _FEW, size)
        found = []
        for step in range(1, _FEW):
            near = few[step:] & (key[step:] == key[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= radius)
            found.append((prints[:-step][near], prints[step:][near]))
        for i in np.flatnonzero(size > _FEW):
            found += _spanning_links(prints[head[i] : head[i] + size[i]], radius)
        a, b = (np.concatenate([pair[side] for pair in found]).view(np.int64) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            key = np.concatenate([key, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(key, key[-1]))
            yield among(key[:whole], prints[:whole])
            key, prints = key[whole:], prints[whole:]
        yield among(key, prints)

    return of


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    """``fingerprint``, the number of each of the ``masks``, and the ``key`` of the bits under it."""
    keys = F.transform(masks, lambda mask: F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)))
    return prints.select("fingerprint", F.posexplode(keys).alias("mask", "key"))


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has one column ``fingerprint`` without repeats. Not every link is returned:
    those left out join what others connect.
    """
    compared = lambda keyed: (
        keyed.select("key", "fingerprint").repartition("key").sortWithinPartitions("key").mapInArrow(_links(radius), "a long, b long")
    )
    masks = covering_masks(radius)
    keyed = _keyed(prints, F.lit([_signed(mask) for mask in masks]))
    crowded = settled(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("key"))
    if crowded.isEmpty():
        return compared(keyed)
    finer = F.array(*(F.lit([_signed(x) for x in covering_masks(radius, mask)]) for mask in masks))
    inside = keyed.join(crowded, "key", "left_semi").select("fingerprint", F.get(finer, F.col("mask")).alias("finer"))
    return compared(keyed.join(crowded, "key", "left_anti")).union(compared(_keyed(inside, F.col("finer"))))


def near_duplicate_fingerprints(docs: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id``, one row for each row of ``docs`` with an id.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Texts without words have fingerprint 0, which links like any other. Rows that
    repeat an id are documents of their own with that id.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = settled(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"))
    firsts = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(linked_fingerprints(firsts.select("fingerprint"), radius, crowd))
    groups = groups.withColumnRenamed("node", "fingerprint")
    # Only linked fingerprints have a group; all others keep their own first id.
    reached = firsts.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("least"))
    least = firsts.join(groups.join(reached, "component"), "fingerprint", "left")
    least = least.select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(least, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by their fingerprints, written as hexadecimal digits."""
    found = near_duplicate_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
