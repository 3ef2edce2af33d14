"""Exact top documents for many queries at once, from inverted lists read in order of impact.

The documents are indexed in blocks: for each term of the queries, which documents of the
block hold it and how often. Once the corpus statistics are known, each list is ordered by
impact, what an occurrence adds to a score before the term's weight. Each query then reads
its lists from the top, all to the same depth, and knows for each document

* a lower bound, the sum of what was read, and
* an upper bound, which adds the next unread value of every list it was not yet seen in.

Reading goes on until no document outside the best ones can still reach them and every
score among the best is exact. Each block returns its best documents with exact scores, and
the best of these are the result: no document outside its block's best can be among them.

Queries come in rounds with a bounded number of terms, so that what is sent to all tasks
does not grow with the number of queries. Blocks have a bounded number of postings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.llm.native import settled
from lethe.llm.wordhash import slices

BEST = 50
#: Pairs of query and term in one round, postings after which a block ends, and first depth of reading.
_ROUND, _BLOCK, _DEPTH = 1 << 20, 1 << 22, 128
#: Intermediate results are merged in so many groups for each query before the last merge.
_MERGES = 256

#: Bytes of terms.
_LETTERS = np.ones(256, bool)
_LETTERS[:128] = [chr(i).isalnum() for i in range(128)]


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, _, words in slices(batch.column("text"), lower=True, letters=_LETTERS):
            owner = begin + np.repeat(np.arange(len(words.counts())), words.counts())
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner)), pa.array(words.hashes().view(np.int64))], ["item_id", "term"]
            )


def _rounds(items: DataFrame) -> Iterator[dict[int, list[int]]]:
    """Terms of the queries, in rounds of a bounded number of terms."""
    terms = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    terms = terms.mapInArrow(_query_terms, "item_id long, term long").distinct().orderBy("item_id")
    found: dict[int, list[int]] = {}
    size = 0
    for item, rows in groupby(terms.toLocalIterator(), key=lambda row: row[0]):
        found[item] = [row[1] for row in rows]
        size += len(found[item])
        if size >= _ROUND:
            yield found
            found, size = {}, 0
    if found:
        yield found


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def _unpacked(packed: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), kind)


_INDEX = {"n_docs": "long", "n_words": "long", "ids": "binary", "sizes": "binary", "terms": "binary", "docs": "binary", "times": "binary"}


def _indexed(terms):
    """Task that indexes its documents, in blocks: postings ordered by term and document."""

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, sizes, term, doc, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((doc, term))
        some = sizes > 0
        columns = [int(some.sum()), int(sizes.sum())]
        columns += [_packed(x) for x in (ids, sizes, np.bincount(term, minlength=len(terms.value)), doc[order], times[order])]
        return pa.RecordBatch.from_pylist([dict(zip(_INDEX, columns, strict=True))])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, end, words in slices(batch.column("text"), lower=True, letters=_LETTERS):
                hashes, counts = words.hashes().view(np.int64), words.counts()
                place = np.minimum(np.searchsorted(terms.value, hashes), len(terms.value) - 1)
                known = terms.value[place] == hashes
                owner = np.repeat(np.arange(end - begin), counts)
                pair, times = np.unique(owner[known] * len(terms.value) + place[known], return_counts=True)
                doc, term = np.divmod(pair, len(terms.value))
                parts.append((ids[begin:end], counts.astype(np.int64), term, (doc + n_docs).astype(np.int32), times.astype(np.int32)))
                n_docs, n_postings = n_docs + end - begin, n_postings + len(pair)
                if n_postings + n_docs >= _BLOCK:
                    yield block(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield block(parts)

    return of


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of its blocks the task finds each term."""
    for batch in batches:
        for packed in batch.column("terms"):
            count = _unpacked(packed, np.int64)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["term", "count"])


def best_by_bounds(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` documents with the highest sums above 0; ties by id.

    Each list holds document numbers and values above 0, highest first.
    """
    depth = _DEPTH
    while True:
        docs = np.concatenate([docs[:depth] for docs, _ in lists])
        lower = np.bincount(docs, np.concatenate([values[:depth] for _, values in lists]), len(ids))
        ahead = [float(values[depth]) if len(values) > depth else 0.0 for _, values in lists]
        # What the unread lists can add: nothing from those in which the document was seen.
        seen = np.bincount(docs, np.repeat(ahead, [min(depth, len(values)) for _, values in lists]), len(ids))
        spare = sum(ahead) - seen
        kth = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else 0.0
        rivals = np.flatnonzero((lower + spare >= kth) & (lower + spare > 0))
        if not spare[rivals].any():
            best = rivals[np.lexsort((ids[rivals], -lower[rivals]))][:k]
            return ids[best], lower[best].astype(np.int64)
        depth *= 4


def _best(queries, weights, n: int, length: int, k: int):
    """Task that answers all queries of a round from its blocks."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                kinds = {"ids": np.int64, "sizes": np.int64, "terms": np.int64, "docs": np.int32, "times": np.int32}
                ids, sizes, counts, docs, times = (_unpacked(batch.column(name)[row], kind) for name, kind in kinds.items())
                norm = 50 + 50 * sizes * n // length
                impact = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * norm[docs])
                order = np.lexsort((-impact, np.repeat(np.arange(len(counts)), counts)))
                docs, impact = docs[order], impact[order]
                end = np.cumsum(counts)
                found = []
                for item, terms in queries.value.items():
                    lists = [
                        (docs[end[t] - counts[t] : end[t]], impact[end[t] - counts[t] : end[t]] * weights.value[t])
                        for t in terms
                        if counts[t] and weights.value[t]
                    ]
                    if lists:
                        found.append((item, *best_by_bounds(lists, ids, k)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]), pa.int64()),
                        *(pa.array(np.concatenate([x[i] for x in found] or [np.zeros(0)]), pa.int64()) for i in (1, 2)),
                    ],
                    ["item_id", "doc_id", "score"],
                )

    return of


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each text of ``items``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in
    lower case. A document's score sums, for each of the query's terms that it holds, the
    term's weight by rarity times a share that rises with its occurrences and falls with the
    document's length. Equal scores are ordered by id, and documents with score 0 left out,
    so a null or empty text finds nothing and is not found. Items that share an id are one
    query. Rows without an id are left out on both sides; rows that repeat a document's id
    are found one by one.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")]
    for queries in _rounds(items):
        terms = np.unique([term for own in queries.values() for term in own])
        kinds = ", ".join(f"{name} {kind}" for name, kind in _INDEX.items())
        index = settled(texts.mapInArrow(_indexed(context.broadcast(terms)), kinds))
        n, length = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
        if not length:
            break
        weights = np.zeros(len(terms), np.int64)
        counts = index.select("terms").mapInArrow(_document_counts, "term long, count long").groupBy("term").agg(F.sum("count"))
        for term, count in counts.toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * count + 1)))
        numbered = {item: np.searchsorted(terms, own).tolist() for item, own in queries.items()}
        task = _best(context.broadcast(numbered), context.broadcast(weights), n, length, k)
        found.append(index.mapInArrow(task, "item_id long, doc_id long, score long"))
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    merged = reduce(DataFrame.union, found).withColumn("merge", F.pmod("doc_id", F.lit(_MERGES)))
    merged = merged.withColumn("rank", best("item_id", "merge")).where(F.col("rank") <= k)
    return merged.withColumn("rank", best("item_id")).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of the ``documents`` table that match each text of ``benchmark`` best."""
    return best_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
