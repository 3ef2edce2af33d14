"""Pack documents into training sequences along a space-filling curve.

Each document's words are hashed into a vector and projected to a few dimensions; the
Hilbert curve through that space turns the point into one number. Sorted by it, documents
with similar vocabulary are neighbours, and neighbours share sequences. Documents are laid
end to end and cut where a sequence is full, so only the very last one needs padding.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.native import settled
from lethe.llm.wordhash import slices

#: Id that ends each document.
END = 1
DIMENSIONS, BITS = 4, 12
#: Parts of words whose tokens a Python worker remembers, or a few more.
_REMEMBERED = 600_000
#: Documents that are tokenized together.
_TOGETHER = 1024
#: Latin letters, and punctuation that neither begins a contraction nor belongs to a special token.
_LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_MARKS = "".join(c for c in string.punctuation if c not in "'<|>")
_STEM = re.compile("[a-zß-öø-ÿ]+")


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of points with ``DIMENSIONS`` coordinates of ``BITS`` bits.

    Skilling's method: undo the turns of the curve's cells from the largest to the
    smallest, then read the coordinates' bits in turn.
    """
    x = points.astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        for i in range(DIMENSIONS):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(inside, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for k in range(BITS - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for k in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            key = (key << 1) | ((x[i] >> k) & 1)
    return key


@functools.cache
def _tokens(path: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """Function from texts to their token ids, as bytes of little-endian unsigned 32-bit numbers.

    The vocabulary never joins characters over a blank, so each word is encoded once and
    remembered, by a Python worker also from task to task. It holds lower-case letters and
    parts them from punctuation, so most words are a stem, which only needs the merges of
    the vocabulary and not its slower normalizer and splitter, and a tail.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, known = Tokenizer.from_file(path), {}
    merges = tokenizer.model.tokenize
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    accents = str.maketrans({c: as_bytes(c)[0][0] for c in _LETTERS if not c.isascii()})

    def encoded(part: str) -> bytes:
        if _STEM.fullmatch(part):
            ids = [token.id for token in merges(part if part.isascii() else part.translate(accents))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(texts: pa.Array) -> Iterator[bytes]:
        for begin in range(0, len(texts), _TOGETHER):
            if len(known) > _REMEMBERED:
                known.clear()
            some = texts.slice(begin, _TOGETHER).fill_null("").cast(pa.large_string())
            for blank in "\n\t\r":
                some = pc.replace_substring(some, blank, " ")
            split = pc.split_pattern(some, " ")
            words = split.flatten().dictionary_encode()
            word = words.dictionary
            stem, tail = pc.utf8_rtrim(word, _MARKS), pc.utf8_ltrim(word, _LETTERS)
            plain = pc.equal(pc.add(pc.binary_length(stem), pc.binary_length(tail)), pc.binary_length(word))
            stem, tail = pc.if_else(plain, pc.utf8_lower(stem), word), pc.if_else(plain, tail, "")
            parts = pa.concat_arrays([stem, tail]).dictionary_encode()
            found = []
            for part in parts.dictionary.to_pylist():
                if (own := known.get(part)) is None:
                    own = known[part] = encoded(part)
                found.append(own)
            # Each word is its two parts; their ids are looked up in all parts' joined ids.
            part = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
            ids, size = np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)
            ends = np.concatenate(([0], np.cumsum(size[part])))
            ids = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[part] - ends[:-1], size[part])]
            bounds = ends[2 * (split.offsets.to_numpy() - split.offsets[0].as_py())]
            yield from (ids[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True))

    return of


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each document's place on the curve."""
    for batch in batches:
        for begin, end, words in slices(batch.column("text"), lower=True):
            size, some = words.counts(), np.flatnonzero(words.counts())
            points = np.zeros((end - begin, DIMENSIONS))
            if len(some):
                hashes = words.hashes()
                for i in range(DIMENSIONS):
                    ones = np.add.reduceat(((hashes >> np.uint64(i)) & np.uint64(1)).astype(np.int64), words.first[some])
                    points[some, i] = (2 * ones - size[some]) / np.sqrt(size[some])
            # Texts of unrelated words have a standard deviation of 1; repeated words widen it.
            cells = np.clip((points + 8) / 16 * (1 << BITS), 0, (1 << BITS) - 1)
            own = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(hilbert_key(cells))], [*own.schema.names, "curve"])


def _tokenized(path: str):
    """Task that replaces texts by token ids, as bytes of little-endian unsigned 32-bit numbers."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [own + END.to_bytes(4, "little") for own in _tokens(path)(batch.column("text"))]
            columns = [batch.column("doc_id"), batch.column("curve"), pa.array([len(x) // 4 for x in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "curve", "doc_tokens", "ids"])

    return of


def _cut(starts: dict[int, int], size: int):
    """Task that cuts the documents of one partition, laid end to end, into pieces of sequences."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            rows = []
            for doc, curve, ids, part in zip(
                *(batch.column(name).to_pylist() for name in ("doc_id", "curve", "ids", "part")), strict=True
            ):
                place = starts[part] if place is None else place
                total, start = len(ids) // 4, 0
                while start < total:
                    length = min(total - start, size - place % size)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc, start, length, crc, total, place // size, place % size, curve))
                    start, place = start + length, place + length
            columns = zip(*rows, strict=True) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], _PIECE)

    return of


_PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "curve"]


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = 2048, stretch: str | None = None) -> DataFrame:
    """Pieces of documents and the places they take in sequences of ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``. ``tokenizer`` is the path of a tokenizer file that
    all executors can read. Every row is packed, repeated ones too; a null text has only the
    end token. Equal positions on the curve are ordered by id.

    ``stretch`` names a column of whole numbers whose order is kept: the curve then orders
    only documents with the same number, so what a stretch consists of stays together.
    """
    number = F.lit(0) if stretch is None else F.col(stretch)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number.cast("long").alias("stretch"))
    order = ["stretch", "curve", "doc_id"]
    # Sorting reads its input twice, so texts are tokenized after it.
    placed = texts.mapInArrow(_placed, "doc_id long, text string, stretch long, curve long").repartitionByRange(*order)
    tokens = placed.sortWithinPartitions(*order).mapInArrow(_tokenized(tokenizer), "doc_id long, curve long, doc_tokens long, ids binary")
    # Kept once sorted: a partition computed again could hold other rows.
    laid = settled(tokens.withColumn("part", F.spark_partition_id()))
    starts, place = {}, 0
    for part, total in sorted(laid.groupBy("part").agg(F.sum("doc_tokens")).collect()):
        starts[part], place = place, place + total
    return laid.mapInArrow(_cut(starts, size), ", ".join(f"{name} long" for name in _PIECE))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed with the tokenizer in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), path)
