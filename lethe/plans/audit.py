"""Audit records of anonymization runs, and the JSON notifications sent for them.

One :class:`RunRecord` per dataset and run. Records are small (one row per dataset), so
they are built on the driver and appended to an audit table; notifications are written
from the audit rows as JSON lines with the governance tool's field names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_anonymized", T.LongType()),
        T.StructField("rows_in_error", T.LongType()),
        T.StructField("rows_undated", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("sweep_id", T.StringType()),
        T.StructField("finished_at_ms", T.LongType()),
        T.StructField("rows_undated_masked", T.LongType()),
    ]
)

# Columns of an audit row as reported to users.
AUDIT_COLUMNS = (
    "dataset_id",
    "table_name",
    "as_of",
    "status",
    "rows_anonymized",
    "rows_in_error",
    "rows_undated",
    "error",
    "duration_ms",
)


@dataclass
class RunRecord:
    """One run over one dataset. ``rows_anonymized`` counts expired rows (whether or not a
    value changed); rows masked because they had no entry date are counted apart in
    ``rows_undated_masked``; ``rows_in_error`` counts failed cells. ``rewritten`` has the
    values of each partition that was rewritten, and how many rows were masked there."""

    dataset_id: str | None
    table_name: str | None
    as_of: dt.date
    status: str
    rows_anonymized: int = 0
    rows_in_error: int = 0
    rows_undated: int = 0
    error: str | None = None
    duration_ms: int = 0
    sweep_id: str | None = None
    finished_at_ms: int = 0
    rows_undated_masked: int = 0
    rewritten: tuple[tuple[tuple, int], ...] = ()


def safe_error(exc: BaseException) -> str:
    """Why a run failed, fit for the audit table.

    This library's own errors never carry cell values, so their message is kept whole. Of
    others, which may quote a value, only the class and Spark's error condition are.
    """
    if type(exc).__module__.startswith("lethe.") or type(exc) in (RuntimeError, FileExistsError, FileNotFoundError):
        return f"{type(exc).__name__}: {exc}"
    condition = getattr(exc, "getCondition", lambda: None)()
    cause = getattr(exc, "java_exception", None)
    detail = condition or (cause.getClass().getName() if cause is not None else None)
    return f"{type(exc).__name__}: {detail}" if detail else type(exc).__name__


def audit_frame(spark: SparkSession, records: Sequence[RunRecord]) -> DataFrame:
    rows = [tuple(asdict(r)[f.name] for f in AUDIT_SCHEMA.fields) for r in records]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append_audit(spark: SparkSession, records: Sequence[RunRecord], audit_table: str) -> None:
    """Append run records to ``audit_table`` (a Parquet table created on first use)."""
    frame = audit_frame(spark, records)
    if spark.catalog.tableExists(audit_table):
        frame.select(*spark.table(audit_table).columns).write.insertInto(audit_table)
    else:
        frame.write.format("parquet").saveAsTable(audit_table)


def notifications(audit: DataFrame) -> DataFrame:
    """Notification records of the successful runs in ``audit``."""
    return audit.where(F.col("status") == "ok").select(
        F.col("dataset_id").alias("datasetId"),
        F.col("finished_at_ms").cast("bigint").alias("timestamp"),
        F.col("rows_anonymized").cast("bigint").alias("rowsAnonymized"),
        F.col("duration_ms").cast("bigint").alias("duration"),
        F.col("rows_in_error").cast("bigint").alias("rowsInError"),
    )


def write_notifications(audit: DataFrame, path: str) -> None:
    """Write one JSON line per successful run to the folder ``path``."""
    (
        notifications(audit).coalesce(1).write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .json(path)
    )


NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("datasetId", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("rowsAnonymized", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("rowsInError", T.LongType()),
    ]
)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION_SCHEMA).json(path)
