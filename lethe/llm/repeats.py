"""Remove passages that repeat earlier text word for word, within and across documents.

A window is a number of consecutive words. Fixed-block anchors find repeated ones: any
window holds a whole block of half its length from a grid laid over each text, so the
blocks are indexed and every rolling window of a block's length probes the index. Hits are
extended to all windows around them, and these are compared exactly: of equal windows the
first in order of id and place stays, the words of all later ones go.

Both steps deal places to the parts of a hash range, as packed arrays rather than rows. What
one slice of texts holds several times is settled there, and only one place of it has to
meet the other slices, so a passage that very many texts share does not fill one part. The
32-bit keys of blocks may collide; that costs a few comparisons and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.wordhash import mixed, slices, window_hashes

#: Bytes of text for each part of the hash range, so that a part takes bounded memory in its task.
_PART = 16 << 20
_COLUMNS = "part int, docs binary, runs binary, places binary, keys binary"
_INDEX = [column.split()[0] for column in _COLUMNS.split(", ")]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed steps from number to number; ids and places mostly rise by little."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(numbers, prepend=0).tobytes())


def _unpacked(packed: list[bytes]) -> np.ndarray:
    read = zstandard.ZstdDecompressor().decompress
    return np.concatenate([np.cumsum(np.frombuffer(read(x), np.int64)) for x in [*packed, _packed(np.zeros(0, np.int64))]])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_INDEX)
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], _INDEX)


def _dealt(ids: np.ndarray, doc: np.ndarray, place: np.ndarray, key: np.ndarray, found: np.ndarray, sent: np.ndarray, parts: int, kind: type):
    """Record batch of the places ``sent`` to the parts of their keys, and of those already ``found``.

    The latter need no key, so they go together to any one part.
    """
    rows = []

    def add(part: int, own: np.ndarray, keys: bytes) -> None:
        docs, runs = np.unique(doc[own], return_counts=True)
        rows.append((part, *map(_packed, (ids[docs], runs, place[own])), keys))

    if found.any():
        add(int(ids[0] % parts), np.flatnonzero(found), b"")
    sent = np.flatnonzero(sent)
    part = (key[sent] >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        own = sent[order[bounds[number] : bounds[number + 1]]]
        add(number, own, key[own].astype(kind).tobytes())
    return _batch(rows)


def _anchors(window: int, parts: int):
    """Task that deals the block-long windows of each slice of texts to the parts of the index."""
    block = window // 2

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, _, words in slices(batch.column("text")):
                counts = words.counts()
                owner = np.repeat(np.arange(len(counts)), counts)
                at = words.window_at(block)
                at = at[counts[owner[at]] >= window]
                key, place = window_hashes(words.hashes(), block)[at], at - words.first[owner[at]]
                # Of equal windows, one on the grid if there is any comes first and stands for all.
                order = np.lexsort((place % block != 0, key))
                again = np.zeros(len(at), bool)
                again[order[1:]] = key[order[1:]] == key[order[:-1]]
                first = np.zeros(len(at), bool)
                first[order[:-1]] = again[order[1:]] & ~again[order[:-1]]
                yield _dealt(ids[begin:], owner[at], place, key, again | first, ~again, parts, np.uint32)

    return of


def _gathered(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, place, key, found)`` of all places of one part; those found already have no key and come last."""
    keys = table.column("keys").to_pylist()
    order = sorted(range(len(keys)), key=lambda i: not keys[i])
    docs, runs, places = (_unpacked([table.column(name)[i].as_py() for i in order]) for name in ("docs", "runs", "places"))
    key = np.frombuffer(b"".join(keys), kind)
    found = np.arange(len(places)) >= len(key)
    return np.repeat(docs, runs), places, np.concatenate([key, np.zeros(found.sum(), kind)]), found


def _homed(doc: np.ndarray, place: np.ndarray, homes: int) -> pa.Table:
    """Found places, packed again by the part in which all places of a document meet."""
    home = (mixed(doc.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
    order = np.lexsort((place, doc, home))
    doc, place, home = doc[order], place[order], home[order]
    rows = []
    for number, head in zip(*np.unique(home, return_index=True), strict=True):
        own = slice(head, int(np.searchsorted(home, number, "right")))
        rows.append((int(number), *map(_packed, (*np.unique(doc[own], return_counts=True), place[own])), b""))
    return pa.Table.from_batches([_batch(rows)])


def _by_document(table: pa.Table) -> pa.Table:
    doc, place, _, _ = _gathered(table, np.uint64)
    order = np.lexsort((place, doc))
    docs, head = np.unique(doc[order], return_index=True)
    places = [x.tobytes() for x in np.split(place[order].astype(np.uint32), head[1:])] if len(docs) else []
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "places": pa.array(places, pa.binary())})


def _hits(window: int, parts: int):
    """Function from one part of the index to the places that share a block of the grid."""
    block = window // 2

    def of(table: pa.Table) -> pa.Table:
        doc, place, key, found = _gathered(table, np.uint32)
        order = np.argsort(key[~found], kind="stable")
        head = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0))[: len(order)])
        if len(head):
            size = np.diff(np.append(head, len(order)))
            found[order] = np.repeat((size > 1) & np.logical_or.reduceat(place[order] % block == 0, head), size)
        return _homed(doc[found], place[found], parts)

    return of


def _windows(window: int, parts: int):
    """Task that deals all windows around the hits; of equal ones in a slice, all but the first are found to be late."""
    block = window // 2

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hits = batch.column("doc_id").to_numpy(), batch.column("hits").to_pylist()
            for begin, end, words in slices(batch.column("text")):
                near = np.zeros(len(words) + window, np.int32)
                for first, own in zip(words.first, hits[begin:end], strict=False):
                    place = first + np.frombuffer(own, np.uint32).astype(np.int64)
                    np.add.at(near, np.maximum(place - (window - block), first), 1)
                    np.add.at(near, place + 1, -1)
                at = words.window_at(window)
                at = at[np.cumsum(near)[at] > 0]
                owner = np.searchsorted(words.first, at, "right") - 1
                key, place = window_hashes(words.hashes(), window)[at], at - words.first[owner]
                order = np.lexsort((place, ids[begin + owner], key))
                late = np.zeros(len(at), bool)
                late[order[1:]] = key[order[1:]] == key[order[:-1]]
                yield _dealt(ids[begin:], owner, place, key, late, ~late, parts, np.uint64)

    return of


def _late(parts: int):
    """Function from one part to its windows that also start earlier."""

    def of(table: pa.Table) -> pa.Table:
        doc, place, key, found = _gathered(table, np.uint64)
        own = np.flatnonzero(~found)
        order = own[np.lexsort((place[own], doc[own], key[own]))]
        found[order[1:]] = key[order[1:]] == key[order[:-1]]
        return _homed(doc[found], place[found], parts)

    return of


def _without(window: int):
    """Task that leaves out the words of late windows."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, late in zip(batch.column("text").to_pylist(), batch.column("late").to_pylist(), strict=True):
                words = (text or "").encode().split()
                total.append(len(words))
                if late:
                    place = np.frombuffer(late, np.uint32).astype(np.int64)
                    covers = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + window, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(covers)[:-1] == 0))
                kept.append(b" ".join(words).decode())
                removed.append(total[-1] - len(words))
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return of


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, its words joined by single blanks.

    One row for each id: repeated rows count once, and of several texts under one id the
    smallest is taken. Rows without an id are left out; a null text has no words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _PART)
    texts = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("text").alias("text"))

    def found(dealt: DataFrame, task) -> DataFrame:
        homed = dealt.groupBy("part").applyInArrow(task, _COLUMNS)
        return homed.groupBy("part").applyInArrow(_by_document, "doc_id long, places binary")

    hits = found(texts.mapInArrow(_anchors(window, parts), _COLUMNS), _hits(window, parts)).withColumnRenamed("places", "hits")
    windows = texts.join(hits, "doc_id").mapInArrow(_windows(window, parts), _COLUMNS)
    late = found(windows, _late(parts)).withColumnRenamed("places", "late")
    return texts.join(late, "doc_id", "left").mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, text string")


def repeats_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the ``documents`` table's texts, as counts and digests."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
