"""Post-run verification: a correct run reports zeros without joining rows, and broken
outputs (made up for the test) are reported with exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lethe.operators.masking import mask_frame
from lethe.plans.policies import ticket_log_policy
from lethe.plans.validation import _exact_report, verify_anonymized


def _counts(report) -> dict:
    return {r.column_name: (r.retained_changed, r.expired_violations, r.rows_missing, r.rows_extra)
            for r in report.collect()}


def test_verification_finds_exactly_what_is_broken(spark, data_dir):
    tickets = spark.read.parquet(f"{data_dir}/sf0.001/ticket_log.parquet").checkpoint()
    policy = ticket_log_policy()
    good = mask_frame(tickets, policy).df.checkpoint()
    assert set(_counts(verify_anonymized(tickets, good, policy, ["log_id"])).values()) == {(0, 0, 0, 0)}

    cutoff = dt.date(2024, 2, 1) - dt.timedelta(days=200)
    expired = F.to_date(F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss.SSS"))) <= F.lit(cutoff)
    retained_ids = [r.log_id for r in tickets.where(~F.coalesce(expired, F.lit(False))).select("log_id").limit(2).collect()]
    expired_ids = [r.log_id for r in tickets.where(expired & F.col("time").isNotNull()).select("log_id").limit(3).collect()]
    # Made-up damage: one retained channel changed, one expired time left outside [0, 1),
    # one row dropped and one row added.
    broken = (
        good.withColumn("channel", F.when(F.col("log_id") == retained_ids[0], F.lit("changed")).otherwise(F.col("channel")))
        .withColumn("time", F.when(F.col("log_id") == expired_ids[0], F.lit(5.0)).otherwise(F.col("time")))
        .where(F.col("log_id") != retained_ids[1])
        .unionByName(good.where(F.col("log_id") == expired_ids[1]).withColumn("log_id", F.lit(-1).cast("bigint")))
    )
    got = _counts(verify_anonymized(tickets, broken, policy, ["log_id"], buckets=64))
    exact = _counts(_exact_report(tickets, broken, policy, ["log_id"]))
    assert got == exact
    assert got["channel"][0] == 1 and got["time"][1] == 1
    assert got["log_id"][2] == 1 and got["log_id"][3] == 1
