"""Small building blocks of native Spark expressions and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used.

    A plain alias may be inlined by the optimizer and computed again for each use, which
    turns array lookups within a lambda into quadratic work.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Array of the words of a text; null and blank texts have none."""
    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES)), SPACE_RUN)
    return F.array_remove(words, "")


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate data that all executors share.

    The session's ``spark.checkpoint.dir``; where that is unset, a folder in the warehouse.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that lost executors can't lose it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
