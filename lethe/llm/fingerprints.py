"""SimHash fingerprints of documents, and the search for close ones.

Each word's hash votes on 64 bits, for ones and against zeros, with the word's weight; the
signs of the sums are the fingerprint, so similar texts differ in few bits. To find all
fingerprints within a number of bits, the bits are cut into two blocks more than that
number. Two blocks of close fingerprints must then agree, and for each choice of two blocks
there is a table keyed by them.

Native expressions only. Votes are sums over exploded words, combined within each task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.llm.native import settled, words_of

#: Long words say more about a text than short ones, which most texts have; up to this length.
HEAVIEST = 16
#: Two sums of 32 bits share a long: the votes on bit ``i`` and on bit ``i + 32``.
_LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint``, a long, for each row of ``texts``, which ``keys`` identify.

    A text without words has fingerprint 0.
    """
    hashed, weight = F.xxhash64("word"), F.least(F.coalesce(F.length("word"), F.lit(0)), F.lit(HEAVIEST)).cast("long")
    votes = texts.select(*keys, F.explode_outer(words_of(F.col("text"))).alias("word")).select(
        *keys, hashed.alias("hash"), weight.alias("weight")
    )
    sums = [
        F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"votes{i}") for i in range(32)
    ]
    summed = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)

    def bit(i: int) -> Column:
        both = F.col(f"votes{i % 32}")
        ones = F.shiftrightunsigned(both, 32) if i > 31 else both.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(2 * ones > F.col("weight"), F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(F.lit(0).cast("long"))

    return summed.select(*keys, reduce(Column.bitwiseOR, map(bit, range(64))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def close_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """``query`` and ``fingerprint`` for all distinct pairs that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; equal ones count once.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
        return df.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(keys).alias("key"))

    close = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return tables(prints, "fingerprint").join(tables(queries, "query"), "key").where(close).select("query", "fingerprint").distinct()


def _with_next(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``next_id``, the next id in order; the first one's after the last."""
    ids = texts.select("doc_id", F.length("text").cast("long").alias("n_chars")).repartitionByRange("doc_id")
    ids = settled(ids.withColumn("part", F.spark_partition_id()))
    firsts = ids.groupBy("part").agg(F.min("doc_id").alias("first"))
    # One row for each partition.
    order = Window.orderBy("part")
    least = F.min("first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), least).alias("after"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("next_id", following).join(F.broadcast(after), "part").select(
        "doc_id", "n_chars", F.coalesce("next_id", "after").alias("next_id")
    )


def edited_likeness(docs: DataFrame, radius: int = 3) -> DataFrame:
    """How fingerprints follow an edit: the last quarter of each text replaced by its successor's start.

    One row for each id, with the fingerprints of text and edited text and their likeness,
    and the likeness to the next document. ``n_close`` counts the documents within
    ``radius`` bits, the document included, for each id divisible by 100. Of several texts
    under one id the smallest is taken; rows without an id are left out; null is empty.
    """
    text = F.coalesce(F.min("text"), F.lit("")).alias("text")
    texts = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(text)
    order = settled(_with_next(texts))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    start = texts.withColumnRenamed("doc_id", "next_id").join(order, "next_id")
    start = start.select("doc_id", "n_chars", F.substring("text", F.lit(1), quarter).alias("start"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), "start")
    both = texts.join(start, "doc_id").select("doc_id", "text", edited.alias("edited"))
    version = lambda is_edited, name: F.struct(F.lit(is_edited).alias("is_edited"), F.col(name).alias("text"))
    versions = both.select(
        "doc_id",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(version(False, "text"), version(True, "edited"))).alias("version"),
    ).select("doc_id", "edited_sha256", "version.is_edited", "version.text")
    prints = settled(
        fingerprints(versions, "doc_id", "edited_sha256", "is_edited")
        .groupBy("doc_id", "edited_sha256")
        .agg(
            F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
        )
    )
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    queries = prints.where("doc_id % 100 = 0").select("doc_id", F.col("fingerprint").alias("query"))
    close = close_fingerprints(prints, queries.select(F.col("query").alias("fingerprint")), radius)
    counts = queries.join(close.join(sizes, "fingerprint").groupBy("query").agg(F.sum("n").alias("n_close")), "query").drop("query")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    digits = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0").alias(name)
    return (
        prints.join(order, "doc_id")
        .join(following, "next_id")
        .join(counts, "doc_id", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            digits("fingerprint"),
            digits("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
            "n_close",
        )
    )


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet"))
