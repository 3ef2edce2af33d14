"""Plan shape of the masking pass, and idempotence of keyed masking."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from lethe.operators.masking import mask_frame
from lethe.operators.retention import retention_expired
from lethe.plans.policies import member_records_policy, ticket_log_policy
from lethe.policy import EntryDate


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_masking_plan_is_one_narrow_scan(spark, lake):
    records = spark.read.parquet(f"{lake}/member_records.parquet")
    plan = _plan(mask_frame(records, member_records_policy(), observe=True).df)
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan and "Sort" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_expired_selection_pushes_down(spark, lake):
    records = spark.read.parquet(f"{lake}/member_records.parquet")
    plan = _plan(retention_expired(records, EntryDate("creation_date", 365), dt.date(2024, 2, 1)))
    assert "PushedFilters: [IsNotNull(creation_date), LessThanOrEqual(creation_date,2023-02-01)]" in plan


def test_keyed_masking_twice_changes_nothing(spark, lake):
    records = spark.read.parquet(f"{lake}/member_records.parquet").dropDuplicates(["record_id"])
    policy = replace(member_records_policy(), seed=99, key=("record_id",))
    once = mask_frame(records, policy).df
    twice = mask_frame(once, policy).df
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_keyed_text_table_masking_twice_changes_nothing(spark, lake):
    tickets = spark.read.parquet(f"{lake}/ticket_log.parquet")
    policy = replace(ticket_log_policy(), seed=5, key=("log_id",))
    once = mask_frame(tickets, policy).df
    assert once.exceptAll(mask_frame(once, policy).df).isEmpty()
