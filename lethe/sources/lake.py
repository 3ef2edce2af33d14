"""Reading the tables of a data-lake folder that holds one Parquet dataset per table, and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<lake_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{lake_dir.rstrip('/')}/{name}.parquet")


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
