"""Entry dates and the retention predicate: boundary cases, strict pattern parsing and the
law that expired and retained rows partition a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lethe.functions.entry_dates import iso_date, pattern_date, utc_date
from lethe.operators.retention import expired_flag, retention_expired, retention_retained
from lethe.plans.masking_jobs import expired_records, retained_records
from lethe.policy import EntryDate

AS_OF = dt.date(2024, 2, 1)
PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def test_patterned_entry_date_boundaries(spark):
    cases = [
        ("2023-07-15 00:00:00.000", 200, True),
        ("2023-07-16 23:59:59.999", 200, True),
        ("2023-07-17 00:00:00.000", 200, False),
        ("2024-02-02 00:00:00.000", -1, True),
        ("2024-02-03 00:00:00.000", -1, False),
        ("2020-01-01", 200, False),
        ("2023-02-30 00:00:00.000", 200, False),
        ("2023-01-01 00:00:00.000 UTC", 200, False),
        ("2023-01-01 00:00:00", 200, False),
        ("", 200, False),
        (None, 200, False),
    ]
    for text, delay, expected in cases:
        df = spark.createDataFrame([(text,)], "d string")
        got = df.select(expired_flag(df, EntryDate("d", delay, "date", PATTERN), AS_OF).alias("e")).first().e
        assert got is expected, (text, delay)


def test_iso_and_utc_dates(spark):
    df = spark.createDataFrame(
        [("2001-02-03",), (" 2001-02-03 ",), ("2001-02-03T10:00:00",), ("03/02/2001",), ("2001-02-30",),
         ("unknown",), ("",), (None,)],
        "t string",
    )
    got = [r.d for r in df.select(iso_date(F.col("t")).alias("d")).collect()]
    d = dt.date(2001, 2, 3)
    assert got == [d, d, d, None, None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert ts.select(utc_date(F.col("ts")).alias("d")).first().d == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    p = spark.createDataFrame([("2024-01-31 23:30:00.000",)], "t string")
    assert p.select(pattern_date(F.col("t"), PATTERN).alias("d")).first().d == dt.date(2024, 1, 31)


def test_expired_and_retained_partition_the_table(spark, lake):
    records = spark.read.parquet(f"{lake}/member_records.parquet")
    for delay in (365, 0, -1):
        exp = expired_records(spark, lake, AS_OF, delay)
        ret = retained_records(spark, lake, AS_OF, delay)
        both = exp.unionByName(ret)
        key = ["record_id", "creation_date"]
        assert both.count() == records.count()
        assert both.exceptAll(records.select(*key)).isEmpty() and records.select(*key).exceptAll(both).isEmpty()
        assert exp.where(F.col("creation_date").isNull()).isEmpty()


def test_timestamp_predicate_reaches_parquet(spark, lake):
    activity = spark.read.parquet(f"{lake}/member_activity.parquet")
    plan = retention_expired(activity, EntryDate("event_time", 90), AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_time), LessThan(event_time" in plan


def test_retention_retained_keeps_undated(spark):
    df = spark.createDataFrame([(1, None), (2, dt.date(2000, 1, 1)), (3, dt.date(2030, 1, 1))], "k int, d date")
    assert {r.k for r in retention_retained(df, EntryDate("d", 10), AS_OF).collect()} == {1, 3}
