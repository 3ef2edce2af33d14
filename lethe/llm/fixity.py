"""Find damage in copies of web archives by comparing Merkle trees.

Pages are kept as WARC records, in archives where each record has an offset. The records'
digests are the leaves of a tree for each archive; a node above covers a range of offsets
and has the digest of its children in order. Two copies are compared from the roots down,
looking only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.native import settled

#: Pages with neighbouring ids that share an archive.
_PAGES = 4096
#: Bytes that a node of each level covers, from the lowest on; the root covers the archive.
RANGES = (1 << 16, 1 << 20, 1 << 24)


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC records of pages: ``archive``, ``offset``, ``length``, ``page_id`` and ``record``.

    Null addresses and contents are written as empty; pages without an id share an archive.
    Repeated rows are records of their own.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    heading = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / _PAGES), F.lit(-1)).alias("archive"),
        "page_id",
        F.concat(heading, html, F.lit("\r\n\r\n")).alias("record"),
    ).withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(
        "archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "page_id", "record"
    )


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves: ``archive``, ``offset``, ``length`` and ``digest`` of each record."""
    return records.select("archive", "offset", "length", F.sha2("record", 256).alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of the trees, from those above the leaves to the roots: ``archive``, ``node``, ``digest``."""
    levels, below = [], leaves.select("archive", F.col("offset").alias("node"), "digest", "length")
    for size, previous in zip((*RANGES, None), (1, *RANGES), strict=True):
        node = F.lit(0).cast("long") if size is None else F.floor(F.col("node") * previous / size)
        children = F.sort_array(F.collect_list(F.struct("node", "length", "digest")))
        digest = F.sha2(F.to_json(F.col("children")), 256).alias("digest")
        below = (
            below.groupBy("archive", node.alias("above"))
            .agg(children.alias("children"))
            .select("archive", F.col("above").alias("node"), digest, F.lit(0).cast("long").alias("length"))
        )
        levels.append(below)
    return levels


def damaged_records(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records of ``copy`` that are not as in ``original``; both as ``record_digests`` returns them.

    Returns ``archive``, ``offset``, ``length``, ``length_in_copy`` and ``damage``: "changed",
    "missing" or "added". Repeated rows of one offset are compared as a group.
    """
    originals, copies = settled(original), settled(copy)
    differing, covered = None, None
    for one, other, size in [*zip(_levels(originals), _levels(copies), (*RANGES, None), strict=True)][::-1]:
        if differing is not None:
            above = F.lit(0).cast("long") if covered is None else F.floor(F.col("node") * size / covered)
            one, other = (
                x.withColumn("above", above).join(differing, ["archive", "above"], "left_semi") for x in (one, other)
            )
        both = one.select("archive", "node", "digest").join(
            other.select("archive", "node", F.col("digest").alias("digest_in_copy")), ["archive", "node"], "full"
        )
        found = both.where(~F.col("digest").eqNullSafe(F.col("digest_in_copy")))
        differing, covered = settled(found.select("archive", F.col("node").alias("above"))), size
    leaves = [
        x.withColumn("above", F.floor(F.col("offset") / covered))
        .join(differing, ["archive", "above"], "left_semi")
        .groupBy("archive", "offset")
        .agg(F.sort_array(F.collect_list("digest")).alias(f"digests{name}"), F.sum("length").alias(f"length{name}"))
        for x, name in ((originals, ""), (copies, "_in_copy"))
    ]
    damage = F.when(F.isnull("digests_in_copy"), "missing").when(F.isnull("digests"), "added").otherwise("changed")
    return (
        leaves[0]
        .join(leaves[1], ["archive", "offset"], "full")
        .where(~F.col("digests").eqNullSafe(F.col("digests_in_copy")))
        .select("archive", "offset", "length", "length_in_copy", damage.alias("damage"))
    )
