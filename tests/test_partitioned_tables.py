"""In-place anonymization of partitioned tables must keep every row, whatever stops it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe import ColumnRule, EntryDate, Policy
from lethe.plans import table_job
from lethe.plans.table_job import anonymize_table
from lethe.sources import fs

POLICY = Policy(columns=(ColumnRule("name"),), entry=EntryDate("day", delay=0), as_of=dt.date(2023, 2, 10))


@pytest.fixture()
def table(spark, database, request):
    """120 rows over two years with twelve months each; those up to February 2023 are due."""
    name = f"{database}.parts_{abs(hash(request.node.name)) % 10**8}"
    rows = spark.range(120).select(
        "id",
        F.concat(F.lit("name"), F.col("id").cast("string")).alias("name"),
        F.expr("make_date(2023 + id div 60, 1 + id % 12, 3)").alias("day"),
    )
    rows = rows.withColumns({"y": F.year("day"), "m": F.month("day")})

    def make(parts=("y", "m"), fmt="parquet", buckets=0, **options):
        writer = rows.write.format(fmt).options(**options).partitionBy(*parts)
        (writer.bucketBy(buckets, "id") if buckets else writer).saveAsTable(name)
        return name

    yield make
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def _check(spark, name):
    """All ids once; names masked exactly where due."""
    rows = spark.table(name).select("id", "name", "day").collect()
    assert sorted(r.id for r in rows) == list(range(120))
    for r in rows:
        assert (r.name != f"name{r.id}") == (r.day <= POLICY.as_of), r


@pytest.mark.parametrize(
    "options",
    [{}, {"parts": ("m",)}, {"fmt": "csv", "sep": "|"}, {"buckets": 2}, {"compression": "gzip"}],
    ids=["two columns", "one column", "delimiter", "buckets", "codec"],
)
def test_all_rows_stay(spark, table, options):
    name = table(**options)
    assert anonymize_table(spark, name, POLICY, raise_errors=True).rows_anonymized == 10
    _check(spark, name)
    if options.get("compression"):
        files = spark.table(name).select(F.input_file_name()).distinct().collect()
        assert all(".gz." in f[0] for f in files)


def test_nothing_due_writes_nothing(spark, table):
    name = table()
    before = set(spark.table(name).select(F.input_file_name()).distinct().collect())
    early = Policy(columns=POLICY.columns, entry=POLICY.entry, as_of=dt.date(2000, 1, 1))
    record = anonymize_table(spark, name, early)
    assert (record.status, record.rows_anonymized) == ("ok", 0)
    assert set(spark.table(name).select(F.input_file_name()).distinct().collect()) == before


def test_stop_between_renames_is_repaired(spark, table, monkeypatch):
    name = table()
    rename, calls = fs.rename, []

    def stopping(session, source, target):
        calls.append(source)
        if len(calls) > 1:
            raise KeyboardInterrupt
        rename(session, source, target)

    monkeypatch.setattr(fs, "rename", stopping)
    # As a killed process would, the stopped run repairs nothing itself.
    monkeypatch.setattr(fs, "restore_missing", lambda *_: [])
    with pytest.raises(KeyboardInterrupt):
        table_job.anonymize_table(spark, name, POLICY, raise_errors=True)
    monkeypatch.undo()
    anonymize_table(spark, name, POLICY, raise_errors=True)
    _check(spark, name)


def test_folders_are_found_from_files_not_rows(spark, table):
    name = table(parts=("m",))
    spark.table(name).where("id < 12").write.insertInto(name)
    found = table_job._due_by_place(table_job._Source(spark.table(name), None), POLICY, ("m",), by_file=False)
    assert sorted((row["values"].m, row["rows"], row["due"]) for row in found.collect()) == [
        (m, 11, 6 if m < 3 else 0) for m in range(1, 13)
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    _, per_row = plan.rsplit("Aggregate", 1)[1].split("\n", 1)
    assert "regexp_replace" in plan and "regexp_replace" not in per_row
