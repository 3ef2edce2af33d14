"""Retention reports across the lake's personal-data tables.

Each table is reduced to a narrow frame of (table, person key, entry date) under its
standard policy, the three frames are unioned, and one grouped aggregation answers the
question. Aggregations are partial on the map side, so a person key holding a large
share of all rows collapses to one row per map task before the shuffle; distinct counts
and quantiles use mergeable sketches (HyperLogLog++, Greenwald-Khanna), so no group is
ever collected into one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.entry_dates import entry_date
from lethe.operators.retention import expired_flag
from lethe.plans.policies import (
    DEFAULT_AS_OF,
    member_activity_policy,
    member_records_policy,
    ticket_log_policy,
)
from lethe.policy import Policy
from lethe.sources.lake import lake_table

# Lake tables, their standard policies and their person-key columns.
TABLES = (
    ("member_records", member_records_policy, "member_ref"),
    ("ticket_log", ticket_log_policy, "user_id"),
    ("member_activity", member_activity_policy, "member_ref"),
)


def entry_facts(df: DataFrame, table_name: str, policy: Policy, person: str) -> DataFrame:
    """(table_name, person, entry_missing, entry_day, delay) for every row of ``df``."""
    c = F.col(policy.entry.name)
    day = entry_date(c, df.schema[policy.entry.name].dataType, policy.entry.format)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(person).cast("bigint").alias("person"),
        c.isNull().alias("entry_missing"),
        day.alias("entry_day"),
        F.lit(policy.entry.delay).alias("delay"),
    )


def lake_entry_facts(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Entry facts of all three tables, unioned."""
    frames = [
        entry_facts(lake_table(spark, lake_dir, name), name, make(as_of), person) for name, make, person in TABLES
    ]
    return reduce(DataFrame.unionByName, frames)


def _expired(as_of: dt.date):
    return F.date_add(F.col("entry_day"), F.col("delay")) <= F.lit(as_of)


def entry_date_quality(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per table: all rows, rows with a missing, unreadable or future entry date, and
    rows expired at ``as_of``."""
    facts = lake_entry_facts(spark, lake_dir, as_of)
    return facts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("entry_missing")).alias("rows_null"),
        F.count_if(~F.col("entry_missing") & F.col("entry_day").isNull()).alias("rows_unparseable"),
        F.count_if(F.col("entry_day") > F.lit(as_of)).alias("rows_future"),
        F.count_if(_expired(as_of)).alias("rows_expired"),
    )


def expiry_forecast(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Per table and month, rows whose retention runs out in that month (after ``as_of``),
    for ``months`` calendar months starting with the month of ``as_of``; empty months give 0."""
    first = as_of.replace(day=1)
    facts = lake_entry_facts(spark, lake_dir, as_of)
    due = F.date_add(F.col("entry_day"), F.col("delay"))
    end = F.add_months(F.lit(first), months)
    counts = (
        facts.where((due > F.lit(as_of)) & (due < end))
        .groupBy("table_name", F.trunc(due, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows_due"))
    )
    grid = spark.range(months).select(
        F.explode(F.array(*[F.lit(name) for name, _, _ in TABLES])).alias("table_name"),
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"),
    )
    return grid.join(counts, ["table_name", "month"], "left").select(
        "table_name", "month", F.coalesce(F.col("rows_due"), F.lit(0)).cast("bigint").alias("rows_due")
    )


def approx_expired_subjects(
    spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, rsd: float = 0.01
) -> DataFrame:
    """Per table, an estimate (HyperLogLog++, relative error ``rsd``) of the number of
    distinct persons with at least one expired row; NULL keys are ignored."""
    facts = lake_entry_facts(spark, lake_dir, as_of)
    # NULL is not counted, so every table gets a row, with 0 when nobody has expired rows.
    expired_person = F.when(_expired(as_of), F.col("person"))
    return facts.groupBy("table_name").agg(
        F.approx_count_distinct(expired_person, rsd).cast("double").alias("subjects")
    )


def entry_age_quantiles(
    spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Per table, approximate median, 90th and 99th percentile of the age in days of the
    data by entry date (rank error about 1/``accuracy`` of the row count); rows without an
    entry date have no age and are left out."""
    facts = lake_entry_facts(spark, lake_dir, as_of)
    age = F.datediff(F.lit(as_of), F.col("entry_day"))
    q = facts.groupBy("table_name").agg(F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "table_name",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def expired_rows_per_member(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per person with any expired row: expired rows in each table and the oldest entry
    date among them."""
    facts = lake_entry_facts(spark, lake_dir, as_of)
    t = F.col("table_name")
    return (
        facts.where(_expired(as_of) & F.col("person").isNotNull())
        .groupBy(F.col("person").alias("member_ref"))
        .agg(
            F.count_if(t == "member_records").alias("expired_records"),
            F.count_if(t == "ticket_log").alias("expired_tickets"),
            F.count_if(t == "member_activity").alias("expired_events"),
            F.min("entry_day").alias("oldest_entry"),
        )
    )


_TABLE_ENTRY_CTE = r"""
WITH facts AS (
  SELECT 'member_records' AS table_name, member_ref AS person, creation_date IS NULL AS entry_missing,
         creation_date AS entry_day, 365 AS delay FROM member_records
  UNION ALL
  SELECT 'ticket_log', user_id, date IS NULL,
         CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') AS DATE), 200 FROM ticket_log
  UNION ALL
  SELECT 'member_activity', member_ref, event_time IS NULL,
         CAST(timezone('UTC', event_time) AS DATE), 90 FROM member_activity
)
"""

ENTRY_DATE_QUALITY_SQL = _TABLE_ENTRY_CTE + """
SELECT table_name,
       count(*) AS rows_total,
       count(*) FILTER (WHERE entry_missing) AS rows_null,
       count(*) FILTER (WHERE NOT entry_missing AND entry_day IS NULL) AS rows_unparseable,
       count(*) FILTER (WHERE entry_day > DATE '2024-02-01') AS rows_future,
       count(*) FILTER (WHERE entry_day + delay <= DATE '2024-02-01') AS rows_expired
FROM facts GROUP BY table_name
"""

EXPIRY_FORECAST_SQL = _TABLE_ENTRY_CTE + """
, months AS (
  SELECT t.table_name, CAST(DATE '2024-02-01' + to_months(m.i) AS DATE) AS month
  FROM (VALUES ('member_records'), ('ticket_log'), ('member_activity')) t(table_name),
       range(12) m(i)
)
SELECT months.table_name, months.month,
       count(facts.entry_day) AS rows_due
FROM months LEFT JOIN facts
  ON facts.table_name = months.table_name
 AND CAST(date_trunc('month', facts.entry_day + facts.delay) AS DATE) = months.month
 AND facts.entry_day + facts.delay > DATE '2024-02-01'
GROUP BY months.table_name, months.month
"""

EXPIRED_ROWS_PER_MEMBER_SQL = _TABLE_ENTRY_CTE + """
SELECT person AS member_ref,
       count(*) FILTER (WHERE table_name = 'member_records') AS expired_records,
       count(*) FILTER (WHERE table_name = 'ticket_log') AS expired_tickets,
       count(*) FILTER (WHERE table_name = 'member_activity') AS expired_events,
       min(entry_day) AS oldest_entry
FROM facts
WHERE person IS NOT NULL AND entry_day + delay <= DATE '2024-02-01'
GROUP BY person
"""


def masking_workload(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per table and listed column under the standard policies: rows past retention and the
    non-null personal values among them, that is the cells the next run will rewrite.

    One scan and one global aggregation per table; the per-column counts are unpivoted
    from that single row, so the work does not grow with the number of columns.
    """
    frames = []
    for name, make, _ in TABLES:
        policy = make(as_of)
        df = lake_table(spark, lake_dir, name)
        expired = expired_flag(df, policy.entry, policy.as_of)
        cols = [r.name for r in policy.columns]
        agg = df.agg(
            F.count_if(expired).alias("rows_expired"),
            *[F.count_if(expired & F.col(c).isNotNull()).alias(f"c{i}") for i, c in enumerate(cols)],
        )
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("cells_due")) for i, c in enumerate(cols)
        ])
        frames.append(
            agg.select(F.lit(name).alias("table_name"), "rows_expired", F.explode(rows).alias("r"))
            .select("table_name", "r.column_name", "rows_expired", "r.cells_due")
        )
    return reduce(DataFrame.unionByName, frames)


def _workload_sql() -> str:
    entry = {
        "member_records": "creation_date + 365 <= DATE '2024-02-01'",
        "ticket_log": "CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') AS DATE) + 200 <= DATE '2024-02-01'",
        "member_activity": "CAST(timezone('UTC', event_time) AS DATE) + 90 <= DATE '2024-02-01'",
    }
    parts = []
    for name, make, _ in TABLES:
        cond = f"coalesce({entry[name]}, false)"
        for rule in make(DEFAULT_AS_OF).columns:
            parts.append(
                f"SELECT '{name}' AS table_name, '{rule.name}' AS column_name, "
                f"count(*) FILTER (WHERE {cond}) AS rows_expired, "
                f"count(*) FILTER (WHERE {cond} AND \"{rule.name}\" IS NOT NULL) AS cells_due FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


MASKING_WORKLOAD_SQL = _workload_sql()


# Lake tables and the key whose repeats mark re-delivered copies of a row.
KEYED_TABLES = (("member_records", "record_id"), ("ticket_log", "log_id"), ("member_activity", "event_id"))


def repeated_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per table: rows, distinct keys and rows beyond the first per key (re-delivered
    copies). Copies are masked independently, so an audit needs to know how many there are.

    Keys are counted with a grouped aggregation whose map side already collapses repeats,
    so a key repeated in a large share of rows does not gather in one task.
    """
    frames = []
    for name, key in KEYED_TABLES:
        per_key = lake_table(spark, lake_dir, name).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_total"),
                F.count(F.lit(1)).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_total",
                "distinct_keys",
                (F.col("rows_total") - F.col("distinct_keys")).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


REPEATED_ROWS_SQL = """
SELECT 'member_records' AS table_name, count(*) AS rows_total, count(DISTINCT record_id) AS distinct_keys,
       count(*) - count(DISTINCT record_id) AS repeated_rows FROM member_records
UNION ALL
SELECT 'ticket_log', count(*), count(DISTINCT log_id), count(*) - count(DISTINCT log_id) FROM ticket_log
UNION ALL
SELECT 'member_activity', count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id) FROM member_activity
"""
