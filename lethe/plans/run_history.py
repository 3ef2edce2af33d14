"""Reports over past run notifications (``run_reports``).

A notification may have been sent more than once; resent copies are equal in every field
but ``report_id`` and count once. Both reports are grouped aggregations with partial
aggregation on the map side; the manifest lookup is a join that adaptive execution turns
into a broadcast when the manifest is small at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.functions.entry_dates import utc_date
from lethe.plans.manifest import MANIFEST_WORKLIST_SQL, manifest_worklist
from lethe.sources.lake import lake_table

NOTIFICATION_FIELDS = ("datasetId", "timestamp", "rowsAnonymized", "duration", "rowsInError")


def distinct_notifications(reports: DataFrame) -> DataFrame:
    """One row per distinct notification, with the largest ``report_id`` it was sent under."""
    return reports.groupBy(*NOTIFICATION_FIELDS).agg(F.max("report_id").alias("report_id"))


def last_run_per_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per dataset: distinct runs reported, and the latest notification (latest
    timestamp, then largest report_id), flagged when the dataset is in the manifest."""
    reports = distinct_notifications(lake_table(spark, lake_dir, "run_reports"))
    latest = F.max(F.struct("timestamp", "report_id", "rowsAnonymized", "duration", "rowsInError"))
    per_dataset = reports.groupBy("datasetId").agg(F.count(F.lit(1)).alias("runs"), latest.alias("last"))
    manifest_ids = lake_table(spark, lake_dir, "dataset_manifest").select(F.col("id").alias("datasetId")).distinct()
    flagged = per_dataset.join(manifest_ids.withColumn("in_manifest", F.lit(True)), "datasetId", "left")
    return flagged.select(
        "datasetId",
        "runs",
        F.col("last.timestamp").alias("last_timestamp"),
        F.col("last.rowsAnonymized").alias("rowsAnonymized"),
        F.col("last.duration").alias("duration"),
        F.col("last.rowsInError").alias("rowsInError"),
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
    )


def run_history_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per dataset and UTC calendar month: distinct runs, rows anonymized, known and
    unknown error counts, and the longest run."""
    reports = distinct_notifications(lake_table(spark, lake_dir, "run_reports"))
    month = F.trunc(utc_date(F.timestamp_millis(F.col("timestamp"))), "month")
    return reports.groupBy("datasetId", month.alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rowsAnonymized").cast("bigint").alias("rows_anonymized"),
        F.coalesce(F.sum("rowsInError"), F.lit(0)).cast("bigint").alias("rows_in_error"),
        F.count_if(F.col("rowsInError").isNull()).alias("unknown_errors"),
        F.max("duration").alias("max_duration"),
    )


def started(reports: DataFrame) -> DataFrame:
    """``datasetId`` and when each reported run ``started``."""
    return reports.select("datasetId", F.timestamp_millis(F.col("timestamp") - F.col("duration")).alias("started"))


def notification_gaps(
    spark: SparkSession, lake_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Per ready manifest entry, the unbroken stretches of days from ``first`` to ``last`` without a run.

    The days just outside the period count as covered; a gap then lies between two
    neighbouring covered days, so no calendar has to be made.
    """
    entries = manifest_worklist(spark, lake_dir).where("status = 'ready'").select("id")
    runs = started(lake_table(spark, lake_dir, "run_reports")).select(F.col("datasetId").alias("id"), utc_date(F.col("started")).alias("day"))
    runs = runs.where(F.col("day").between(first, last)).distinct().join(entries, "id", "left_semi")
    ends = F.explode(F.array(F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=1))))
    covered = runs.union(entries.select("id", ends)).withColumn("next", F.lead("day").over(Window.partitionBy("id").orderBy("day")))
    missing = F.date_diff("next", "day") - 1
    return covered.where(missing > 0).select(
        "id",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        missing.cast("long").alias("missing_runs"),
    )


NOTIFICATION_GAPS_SQL = f"""
WITH ready AS (SELECT id FROM ({MANIFEST_WORKLIST_SQL}) WHERE status = 'ready'),
missing AS (
  SELECT id, CAST(day AS DATE) AS day
  FROM ready, generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS calendar(day)
  WHERE (id, CAST(day AS DATE)) NOT IN (
    SELECT (datasetId, CAST(epoch_ms(timestamp - duration) AS DATE)) FROM run_reports)
), islands AS (
  SELECT id, day, day - CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS island FROM missing
)
SELECT id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_runs FROM islands GROUP BY id, island
"""

LAST_RUN_PER_DATASET_SQL = """
WITH d AS (
  SELECT datasetId, timestamp, rowsAnonymized, duration, rowsInError, max(report_id) AS report_id
  FROM run_reports GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY datasetId ORDER BY timestamp DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY datasetId) AS runs
  FROM d
)
SELECT datasetId, runs, timestamp AS last_timestamp, rowsAnonymized, duration, rowsInError,
       datasetId IN (SELECT id FROM dataset_manifest) AS in_manifest
FROM r WHERE rn = 1
"""

RUN_HISTORY_MONTHLY_SQL = """
WITH d AS (SELECT DISTINCT datasetId, timestamp, rowsAnonymized, duration, rowsInError FROM run_reports)
SELECT datasetId,
       CAST(date_trunc('month', CAST(timezone('UTC', to_timestamp(timestamp / 1000.0)) AS DATE)) AS DATE) AS month,
       count(*) AS runs,
       sum(rowsAnonymized) AS rows_anonymized,
       coalesce(sum(rowsInError), 0) AS rows_in_error,
       count(*) FILTER (WHERE rowsInError IS NULL) AS unknown_errors,
       max(duration) AS max_duration
FROM d GROUP BY ALL
"""
