"""Row provenance and output layout.

* :func:`with_provenance` tags each row with the file it was read from and a 64-bit id
  that is unique over the scan and increases with the row's position within its file
  (Spark's partition-prefixed ids; the splits of a file are read in offset order).
* :func:`sort_by_scan_order` writes rows back in the order they were read: a range
  partitioning on file and place followed by a sort within partitions (one shuffle, only
  when asked for).
* :func:`sort_by_day` puts rows with close dates in the same files.
* :func:`with_position` numbers the rows of files as they are stored, without moving them.
* :func:`with_file_count` sets the number of output files: a coalesce when it only
  lowers the partition count (no shuffle), otherwise a round-robin repartition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_FILE = "source_file"
ROW_ORDER = "row_order"


def with_provenance(df: DataFrame, file_col: str = SOURCE_FILE, order_col: str = ROW_ORDER) -> DataFrame:
    """``df`` with its source file path and a scan-order id. Must sit right on a file scan."""
    return df.select("*", F.input_file_name().alias(file_col), F.monotonically_increasing_id().alias(order_col))


SCAN_ORDER = "__lethe_scan_order"


def tag_scan_order(df: DataFrame) -> DataFrame:
    """``df`` with a helper column recording scan order: files by name, and rows as stored in them.

    Must sit right on a file scan. The ids alone would not do, as Spark reads large files first.
    """
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id"))
    return df.select("*", place.alias(SCAN_ORDER))


def sort_by_scan_order(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows of a frame tagged by :func:`tag_scan_order` back in scan order, helper dropped."""
    n = partitions or df.rdd.getNumPartitions()
    ordered = df.repartitionByRange(n, SCAN_ORDER).sortWithinPartitions(SCAN_ORDER)
    return ordered.drop(SCAN_ORDER)


def sort_by_day(df: DataFrame, day: Column, partitions: int) -> DataFrame:
    """Rows with close dates in the same partitions. Must sit right on a file scan.

    Dates with very many rows are spread over several partitions.
    """
    tagged = df.select("*", F.monotonically_increasing_id().alias(SCAN_ORDER))
    return tagged.repartitionByRange(partitions, day, SCAN_ORDER).drop(SCAN_ORDER)


def with_position(files: DataFrame, name: str = "position") -> DataFrame:
    """Rows of Parquet files with their place, from 0 on, in all files taken by name.

    It is the number of rows in earlier files plus the place within the file. Only one row
    for each file is gathered. Must sit right on a file scan.
    """
    places = files.select(
        "*", F.col("_metadata.file_path").alias("__lethe_file"), F.col("_metadata.row_index").alias("__lethe_place")
    )
    earlier = Window.orderBy("__lethe_file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__lethe_start")
    starts = places.groupBy("__lethe_file").count().select("__lethe_file", start)
    placed = places.join(F.broadcast(starts), "__lethe_file")
    return placed.select(*(f"`{c}`" for c in files.columns), (F.col("__lethe_start") + F.col("__lethe_place")).alias(name))


def with_file_count(df: DataFrame, files: int) -> DataFrame:
    """``df`` laid out to be written as ``files`` files."""
    if files < 1:
        raise ValueError("the number of output files must be positive")
    # Not coalesce: that would run the scan and the masking in as few tasks, too.
    return df.repartition(files)
