"""Rows past retention that still hold personal values after the last reported runs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.entry_dates import entry_date, utc_date
from lethe.plans.policies import member_activity_policy, member_records_policy, ticket_log_policy
from lethe.plans.run_history import started
from lethe.policy import Policy
from lethe.sources.lake import lake_table

#: Table, id under which its runs are reported, policy, and the column that tells when a row landed.
DATASETS = (
    ("member_records", "ds-0001", member_records_policy, "ingested_at"),
    ("ticket_log", "ds-0002", ticket_log_policy, None),
    ("member_activity", "ds-0003", lambda as_of: member_activity_policy(as_of, with_member_ref=True), "arrival_time"),
)


def _personal_rows(df: DataFrame, dataset_id: str, policy: Policy, landed: str | None) -> DataFrame:
    """Entry date, due date and time of landing of each row that is due and holds a personal value."""
    entry = policy.entry
    day = entry_date(F.col(entry.name), df.schema[entry.name].dataType, entry.format)
    held = F.coalesce(*(F.when(F.col(rule.name).isNotNull(), True) for rule in policy.columns))
    arrived = F.col(landed) if landed else F.lit(None)
    rows = df.select(
        F.lit(dataset_id).alias("datasetId"), day.alias("day"), F.date_add(day, entry.delay).alias("due"), arrived.cast("timestamp").alias("landed"), held.alias("held")
    )
    return rows.where(F.col("held") & (F.col("due") <= F.lit(policy.as_of)))


def unmasked_rows(rows: DataFrame, runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Per dataset and month of entry date, the rows that the last run before ``as_of`` can't have masked.

    A run masks what is due on its day and had landed when it started; a row without a time
    of landing was always there. ``rows_late`` were due by then, but had not landed.
    """
    last = runs.where(utc_date(F.col("started")) <= F.lit(as_of)).groupBy("datasetId").agg(F.max("started").alias("started"))
    due_then = F.coalesce(F.col("due") <= utc_date(F.col("started")), F.lit(False))
    there = F.coalesce(F.col("landed") <= F.col("started"), F.col("landed").isNull())
    return (
        rows.join(last, "datasetId", "left")
        .where(~(due_then & there))
        .groupBy("datasetId", F.trunc("day", "month").alias("entry_month"))
        .agg(F.count("*").alias("rows_unmasked"), F.count_if(due_then).alias("rows_late"))
    )


def masking_backlog(spark: SparkSession, lake_dir: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Backlog of the lake's three personal tables, copies counted."""
    rows = [_personal_rows(lake_table(spark, lake_dir, name), number, make(as_of), landed) for name, number, make, landed in DATASETS]
    found = unmasked_rows(reduce(DataFrame.union, rows), started(lake_table(spark, lake_dir, "run_reports")), as_of)
    name = reduce(lambda other, x: F.when(F.col("datasetId") == x[1], x[0]).otherwise(other), DATASETS, F.lit(None))
    return found.select(name.alias("table_name"), "entry_month", "rows_unmasked", "rows_late")


MASKING_BACKLOG_SQL = """
WITH facts AS (
  SELECT 'member_records' AS table_name, 'ds-0001' AS id, creation_date AS day, creation_date + 365 AS due, ingested_at AS landed
  FROM member_records
  WHERE coalesce(full_name, email, phone, household_size::VARCHAR, loyalty_tier::VARCHAR, postcode::VARCHAR, card_number::VARCHAR,
    score::VARCHAR, balance::VARCHAR, credit_limit::VARCHAR, last_login::VARCHAR, birth_date::VARCHAR, birth_date_text) IS NOT NULL
  UNION ALL
  SELECT 'ticket_log', 'ds-0002', day, day + 200, NULL
  FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS day FROM ticket_log)
  WHERE coalesce(time::VARCHAR, comment, user_id::VARCHAR) IS NOT NULL
  UNION ALL
  SELECT 'member_activity', 'ds-0003', day, day + 90, arrival_time
  FROM (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM member_activity)
  WHERE coalesce(ip_address, user_agent, latitude::VARCHAR, longitude::VARCHAR, member_ref::VARCHAR) IS NOT NULL
), runs AS (
  SELECT datasetId AS id, max(timestamp - duration) AS ms FROM run_reports
  WHERE CAST(epoch_ms(timestamp - duration) AS DATE) <= DATE '2024-07-01' GROUP BY 1
), unmasked AS (
  SELECT table_name, day, coalesce(due <= CAST(epoch_ms(ms) AS DATE), false) AS due_then
  FROM facts LEFT JOIN runs USING (id)
  WHERE due <= DATE '2024-07-01'
    AND NOT coalesce(due <= CAST(epoch_ms(ms) AS DATE) AND (landed IS NULL OR epoch_us(landed) <= 1000 * ms), false)
)
SELECT table_name, CAST(date_trunc('month', day) AS DATE) AS entry_month, count(*) AS rows_unmasked,
       count(*) FILTER (WHERE due_then) AS rows_late
FROM unmasked GROUP BY ALL
"""
