"""Approximate reports against exact brute-force answers, policy validation, and the
streaming job with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from lethe.plans.policies import member_records_policy
from lethe.plans.retention_reports import approx_expired_subjects, entry_age_quantiles, lake_entry_facts
from lethe.sources import fs
from lethe.streaming.anonymize import mask_stream, parquet_file_stream, start_anonymized_sink

AS_OF = dt.date(2024, 2, 1)


def test_approx_subjects_within_five_percent(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    facts = lake_entry_facts(spark, lake, AS_OF)
    exact = {
        r.table_name: r.n
        for r in facts.where((F.date_add("entry_day", F.col("delay")) <= F.lit(AS_OF)) & F.col("person").isNotNull())
        .groupBy("table_name").agg(F.countDistinct("person").alias("n")).collect()
    }
    for r in approx_expired_subjects(spark, lake, AS_OF).collect():
        assert abs(r.subjects - exact.get(r.table_name, 0)) <= 0.05 * max(exact.get(r.table_name, 0), 1)


def test_age_quantiles_within_one_percent_rank(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    facts = lake_entry_facts(spark, lake, AS_OF).where(F.col("entry_day").isNotNull())
    ages = {}
    for r in facts.select("table_name", F.datediff(F.lit(AS_OF), "entry_day").alias("age")).collect():
        ages.setdefault(r.table_name, []).append(r.age)
    for r in entry_age_quantiles(spark, lake, AS_OF).collect():
        values = sorted(ages[r.table_name])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stream_masks_once_across_restart(spark, lake, workdir):
    records = spark.read.parquet(f"{lake}/member_records.parquet")
    holding, landing = f"{workdir}/holding", f"{workdir}/landing"
    records.repartition(4).write.parquet(holding)
    files = fs.data_files(spark, holding)
    fs.mkdirs(spark, landing)
    sink, checkpoint = f"{workdir}/sink", f"{workdir}/checkpoint"

    def run():
        stream = mask_stream(parquet_file_stream(spark, landing, records.schema), member_records_policy())
        start_anonymized_sink(stream, sink, checkpoint).awaitTermination()

    for i, f in enumerate(files[:2]):
        fs.rename(spark, f, f"{landing}/part-{i}.parquet")
    run()
    for i, f in enumerate(files[2:], start=2):
        fs.rename(spark, f, f"{landing}/part-{i}.parquet")
    run()
    run()
    out = spark.read.parquet(sink)
    assert out.count() == records.count()
    assert out.columns == records.columns
    assert os.path.isdir(f"{workdir}/sink/_spark_metadata")
