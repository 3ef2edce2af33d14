"""Table and file jobs: in-place masking, staged swaps that refuse bad counts, recovery
after an interrupted swap, text tables that keep awkward rows intact, and sweeps."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lethe.operators.layout import with_position
from lethe.plans import table_job
from lethe.plans.file_job import anonymize_files
from lethe.plans.policies import member_records_policy, ticket_log_policy
from lethe.plans.table_job import anonymize_table, recover_and_anonymize
from lethe.plans.validation import assert_verified, verify_anonymized
from lethe.policy import ColumnRule, EntryDate, Policy
from lethe.sources import fs
from lethe.sources.files import FileDataset, SwapRefused, csv_dataset, replace_files
from lethe.sources.tables import (
    TableSwapRefused,
    TextFormat,
    _create_csv_text_table,
    create_text_table,
    replace_table_rows,
    save_as_table,
    table_info,
)

AS_OF = dt.date(2024, 2, 1)


def _name(database: str, base: str) -> str:
    return f"{database}.{base}_{uuid.uuid4().hex[:6]}"


def _records(spark, lake):
    return spark.read.parquet(f"{lake}/member_records.parquet")


def _same_multiset(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_anonymize_table_in_place(spark, lake, database):
    name = _name(database, "records")
    source = _records(spark, lake)
    save_as_table(source, name, properties={"data_steward": "privacy"})
    before = table_info(spark, name)
    policy = member_records_policy()
    record = anonymize_table(spark, name, policy, dataset_id="ds-test", raise_errors=True)
    after = spark.table(name)
    assert after.columns == source.columns and after.count() == source.count()
    expired = source.where(F.col("creation_date") <= F.lit(AS_OF - dt.timedelta(days=365)))
    assert record.status == "ok" and record.rows_anonymized == expired.count()
    assert record.rows_undated == source.where(F.col("creation_date").isNull()).count()
    retained = source.exceptAll(expired)
    assert retained.exceptAll(after).isEmpty()
    info = table_info(spark, name)
    assert (info.location, info.provider, info.managed) == (before.location, before.provider, before.managed)
    assert info.provider.lower() == "parquet"
    assert info.properties.get("data_steward") == "privacy"
    siblings = fs.list_children(spark, fs.parent(info.location))
    assert not [s for s in siblings if "__lethe_" in s]


def test_failed_policy_leaves_table_unchanged(spark, lake, database):
    name = _name(database, "records")
    source = _records(spark, lake)
    save_as_table(source, name)
    base = member_records_policy()
    bad = replace(base, columns=base.columns + (ColumnRule("Full_Name"),))
    record = anonymize_table(spark, name, bad)
    assert record.status == "failed" and record.rows_anonymized == 0 and "Full_Name" in record.error
    assert _same_multiset(spark.table(name), source)


def test_count_mismatch_refuses_swap(spark, lake, database):
    name = _name(database, "records")
    source = _records(spark, lake)
    save_as_table(source, name)
    with pytest.raises(TableSwapRefused):
        replace_table_rows(spark, name, source.limit(5), expected=source.count())
    assert _same_multiset(spark.table(name), source)


def test_recovery_after_stop_between_renames(spark, lake, database):
    name = _name(database, "records")
    source = _records(spark, lake)
    save_as_table(source, name)

    class Stop(Exception):
        pass

    def stop(stage_name: str) -> None:
        loc = table_info(spark, name).location.rstrip("/")
        fs.rename(spark, loc, f"{loc}__lethe_backup_{stage_name.rsplit('_', 1)[1]}")
        raise Stop()

    with pytest.raises(Stop):
        anonymize_table(spark, name, member_records_policy(), before_swap=stop, raise_errors=True)
    actions, record = recover_and_anonymize(spark, name, member_records_policy(), raise_errors=True)
    assert any(a.startswith("restored") for a in actions)
    assert record.status == "ok" and spark.table(name).count() == source.count()
    loc = table_info(spark, name).location
    assert not [s for s in fs.list_children(spark, fs.parent(loc)) if "__lethe_" in s]


def test_text_table_keeps_awkward_rows(spark, database):
    name = _name(database, "tickets")
    # Made-up comments holding delimiters, escapes, quotes and line breaks.
    rows = [
        (1, 0.5, "line one\nline two", 7, "2023-01-01 00:00:00.000", "chat"),
        (2, float("nan"), "tab\there \\ back\\slash \"quoted\" \u0001 ctrl-A", None, "2023-01-01 00:00:00.000", None),
        (3, float("inf"), "crlf\r\nend", 8, "2030-01-01 00:00:00.000", "email"),
        (4, -1.0, "", 9, None, ""),
        (5, 0.0, None, 10, "bad", "phone"),
        (6, 0.0, "\\N", 11, None, "\\N"),
    ]
    df = spark.createDataFrame(rows, "log_id bigint, time double, comment string, user_id bigint, date string, "
                                     "channel string")
    create_text_table(spark, name, df.schema, TextFormat())
    df.write.insertInto(name)
    back = spark.table(name)
    assert back.count() == len(rows)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    record = anonymize_table(spark, name, ticket_log_policy(), raise_errors=True)
    assert record.rows_anonymized == 2
    report = verify_anonymized(df, spark.table(name), ticket_log_policy(), ["log_id"])
    assert_verified(report)
    with pytest.raises(ValueError):
        TextFormat(field="\u0001", escape="\u0001").check()


def test_file_jobs_round_trip(spark, lake, workdir):
    source = _records(spark, lake)
    for fmt in ("parquet", "orc", "avro"):
        path = f"{workdir}/{fmt}/member_records"
        ds = FileDataset(path, fmt)
        ds.write(source.repartition(3) if fmt != "avro" else source, path)
        sibling = f"{workdir}/{fmt}/sibling"
        ds.write(source.limit(3), sibling)
        record = anonymize_files(spark, ds, member_records_policy(), raise_errors=True)
        assert record.status == "ok"
        assert ds.read(spark).count() == source.count()
        assert sorted(fs.list_children(spark, f"{workdir}/{fmt}")) == ["member_records", "sibling"]


def test_csv_job_keeps_reader_options(spark, data_dir, workdir):
    tickets = spark.read.parquet(f"{data_dir}/odd/ticket_log.parquet")
    ds = csv_dataset(f"{workdir}/csv/tickets")
    ds.write(tickets, ds.path)
    # Materialized, since the job replaces the files it was read from.
    before = ds.read(spark).checkpoint()
    n = before.count()
    assert n == tickets.count()
    base = ticket_log_policy()
    policy = Policy((ColumnRule("comment"), ColumnRule("user_id")), base.entry, base.as_of)
    anonymize_files(spark, ds, policy, raise_errors=True)
    after = ds.read(spark)
    assert after.count() == n and after.columns == before.columns
    report = verify_anonymized(before, after, policy, ["log_id"])
    bad = report.where("retained_changed + rows_missing + rows_extra > 0").collect()
    assert not bad


def test_replace_files_refuses_short_stage(spark, lake, workdir):
    source = _records(spark, lake)
    ds = FileDataset(f"{workdir}/swap/data")
    ds.write(source, ds.path)

    def short(stage: str) -> int:
        ds.write(source.limit(10), stage)
        return source.count()

    with pytest.raises(SwapRefused):
        replace_files(spark, ds, short)
    assert ds.read(spark).count() == source.count()
    assert fs.list_children(spark, f"{workdir}/swap") == ["data"]


def test_csv_round_trip_keeps_nulls_empties_and_blanks(spark, data_dir, workdir):
    tickets = spark.read.parquet(f"{data_dir}/odd/ticket_log.parquet")
    ds = csv_dataset(f"{workdir}/csv-rt/tickets")
    ds.write(tickets, ds.path)
    back = ds.read(spark).select("log_id", "comment", "date", "channel")
    source = tickets.select(F.col("log_id").cast("string"), "comment", "date", "channel")
    assert _same_multiset(back, source)


def test_partitioned_table_rewrites_only_affected_partitions(spark, lake, database, workdir):
    from lethe.plans.policies import member_activity_policy

    name = _name(database, "activity")
    activity = spark.read.parquet(f"{lake}/member_activity.parquet").withColumn(
        "event_month", F.date_format("event_time", "yyyy-MM")
    )
    save_as_table(activity, name, partition_by=("event_month",))
    loc = table_info(spark, name).location
    # Retention long enough that only the oldest months expire.
    policy = member_activity_policy(delay=2500, with_member_ref=True)
    cutoff = (AS_OF - dt.timedelta(days=2500)).strftime("%Y-%m")
    before = {p: fs.data_files(spark, f"{loc}/{p}") for p in fs.list_children(spark, loc) if p.startswith("event_")}
    record = anonymize_table(spark, name, policy, raise_errors=True)
    after = {p: fs.data_files(spark, f"{loc}/{p}") for p in fs.list_children(spark, loc) if p.startswith("event_")}
    assert before.keys() == after.keys()
    untouched = [p for p in before if p.split("=")[1] > cutoff]
    assert untouched and all(before[p] == after[p] for p in untouched)
    assert any(before[p] != after[p] for p in before if p.split("=")[1] < cutoff)
    out = spark.table(name)
    assert out.count() == activity.count()
    assert record.rows_anonymized == activity.where(
        F.to_date("event_time") <= F.lit(AS_OF - dt.timedelta(days=2500))).count()
    report = verify_anonymized(activity.dropDuplicates(), out.select(*activity.columns), policy, ["event_id"])
    assert_verified(report)


def test_table_job_on_every_stored_format(spark, lake, database):
    from lethe.sources.tables import COLUMNAR_SERDE, LAZY_SIMPLE_SERDE, create_hive_table, widen_for_avro

    records = _records(spark, lake).dropDuplicates()
    for fmt in ("orc", "avro"):
        name = _name(database, f"records_{fmt}")
        save_as_table(records, name, fmt)
        source = spark.table(name).checkpoint()
        record = anonymize_table(spark, name, member_records_policy(), raise_errors=True)
        assert record.status == "ok" and table_info(spark, name).provider.lower().endswith(fmt if fmt == "orc" else "avrofileformat")
        report = verify_anonymized(source, spark.table(name), member_records_policy(), ["record_id"])
        assert_verified(report)
    tickets = spark.read.parquet(f"{lake}/ticket_log.parquet")
    for stored_as, serde in (("RCFILE", COLUMNAR_SERDE), ("SEQUENCEFILE", LAZY_SIMPLE_SERDE)):
        name = _name(database, f"tickets_{stored_as.lower()}")
        props = {"serialization.escape.crlf": "true", "escape.delim": "\\"} if serde == LAZY_SIMPLE_SERDE else None
        create_hive_table(spark, name, tickets.schema, stored_as, serde, props)
        tickets.write.insertInto(name)
        anonymize_table(spark, name, ticket_log_policy(), raise_errors=True)
        assert_verified(verify_anonymized(tickets, spark.table(name), ticket_log_policy(), ["log_id"]))
    assert widen_for_avro(records).schema["household_size"].dataType.simpleString() == "int"


def test_partitioned_avro_table(spark, lake, database):
    from lethe.plans.policies import member_activity_policy

    name = _name(database, "activity_avro")
    activity = spark.read.parquet(f"{lake}/member_activity.parquet").withColumn(
        "event_year", F.year("event_time")
    )
    save_as_table(activity, name, "avro", partition_by=("event_year",))
    source = spark.table(name).checkpoint()
    policy = member_activity_policy(with_member_ref=True)
    anonymize_table(spark, name, policy, raise_errors=True)
    out = spark.table(name)
    assert out.count() == source.count()
    assert_verified(verify_anonymized(source.dropDuplicates(), out, policy, ["event_id"]))


def test_file_job_repairs_an_interrupted_swap(spark, lake, workdir):
    from lethe.sources.files import backup_path

    source = _records(spark, lake)
    ds = FileDataset(f"{workdir}/repair/data")
    ds.write(source, ds.path)
    # As if a run stopped right after moving the dataset folder aside.
    fs.rename(spark, ds.path, backup_path(ds.path, "stopped"))
    record = anonymize_files(spark, ds, member_records_policy(), raise_errors=True)
    assert record.status == "ok" and ds.read(spark).count() == source.count()
    assert fs.list_children(spark, f"{workdir}/repair") == ["data"]


def test_incremental_run_rewrites_only_newly_expired_partitions(spark, lake, database):
    from lethe.plans.policies import member_activity_policy

    name = _name(database, "activity_inc")
    activity = spark.read.parquet(f"{lake}/member_activity.parquet").withColumn(
        "event_month", F.date_format("event_time", "yyyy-MM")
    )
    save_as_table(activity, name, partition_by=("event_month",))
    loc = table_info(spark, name).location
    first = member_activity_policy(as_of=dt.date(2023, 6, 1), with_member_ref=True)
    anonymize_table(spark, name, first, raise_errors=True)
    before = {p: fs.data_files(spark, f"{loc}/{p}") for p in fs.list_children(spark, loc) if p.startswith("event_")}
    second = replace(member_activity_policy(as_of=dt.date(2023, 7, 1), with_member_ref=True),
                     masked_through=dt.date(2023, 6, 1), arrival="event_time")
    record = anonymize_table(spark, name, second, raise_errors=True)
    after = {p: fs.data_files(spark, f"{loc}/{p}") for p in fs.list_children(spark, loc) if p.startswith("event_")}
    changed = sorted(p for p in before if before[p] != after[p])
    # Only months whose rows newly expired (event dates in March-April 2023) are rewritten.
    assert changed and all("2023-02" <= p.split("=")[1] <= "2023-04" for p in changed)
    expired_now = activity.where(F.to_date("event_time") <= F.lit(dt.date(2023, 7, 1) - dt.timedelta(days=90)))
    assert record.rows_anonymized == expired_now.count()
    assert_verified(verify_anonymized(activity.dropDuplicates(), spark.table(name).select(*activity.columns),
                                      member_activity_policy(as_of=dt.date(2023, 7, 1), with_member_ref=True),
                                      ["event_id"]))


def _files(spark, name: str) -> dict[str, int]:
    """Time of the last change of each data file of a table."""
    folder = table_info(spark, name).location.removeprefix("file:")
    return {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder) if f.startswith("part-")}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_only_files_with_due_rows_are_replaced(spark, lake, database, fmt):
    name = _name(database, f"by_file_{fmt}")
    # Sorted by entry date, some of the files hold no expired rows.
    records = _records(spark, lake).dropDuplicates(["record_id"]).repartitionByRange(24, F.col("creation_date").desc_nulls_first())
    save_as_table(records, name, fmt, options={"compression": "zstd"})
    source = spark.table(name).checkpoint()
    expired = F.max(F.coalesce(F.col("creation_date") <= AS_OF - dt.timedelta(days=365), F.lit(False)))
    paths = spark.table(name).groupBy(F.col("_metadata.file_name").alias("file")).agg(expired.alias("due")).collect()
    due = {row["file"] for row in paths if row["due"]}
    before = _files(spark, name)
    assert 0 < len(due) < len(before)
    record = anonymize_table(spark, name, member_records_policy(), raise_errors=True)
    after = _files(spark, name)
    assert after.keys() == before.keys()
    assert {file for file in after if after[file] != before[file]} == due
    assert record.rows_anonymized == source.where(F.col("creation_date") <= AS_OF - dt.timedelta(days=365)).count()
    assert_verified(verify_anonymized(source, spark.table(name), member_records_policy(), ["record_id"]))
    location = table_info(spark, name).location
    assert not [s for s in fs.list_children(spark, fs.parent(location)) if "__lethe_" in s and fs.basename(location) in s]


def test_recovery_after_stop_between_files(spark, lake, database):
    name = _name(database, "by_file")
    source = _records(spark, lake)
    save_as_table(source.repartition(4), name)
    location = table_info(spark, name).location.rstrip("/")
    file = sorted(_files(spark, name))[1]
    backup = f"{location}__lethe_backup_stopped"
    fs.mkdirs(spark, backup)
    fs.rename(spark, f"{location}/{file}", f"{backup}/{file}")
    _, record = recover_and_anonymize(spark, name, member_records_policy(), raise_errors=True)
    assert record.status == "ok" and spark.table(name).count() == source.count()
    assert not fs.exists(spark, backup)


def test_csv_keeps_texts_that_stand_for_null_elsewhere(spark, workdir):
    rows = [("1", "\\N"), ("2", None), ("3", ""), ("4", "null"), (None, None), ("5", "NULL, or \\N")]
    source = spark.createDataFrame(rows, "id string, note string")
    ds = csv_dataset(f"{workdir}/texts")
    ds.write(source, ds.path)
    assert _same_multiset(ds.read(spark), source)
    marked = csv_dataset(f"{workdir}/marked", null_value="-")
    marked.write(source, marked.path)
    assert _same_multiset(marked.read(spark), source)


def test_text_table_without_hive_formats_records_its_settings(spark, database):
    name = _name(database, "plain_text")
    source = spark.createDataFrame([(1, "\\N"), (2, None), (3, "")], "id int, note string")
    _create_csv_text_table(spark, name, source.schema, TextFormat(collection=";", map_key="="), None)
    source.write.insertInto(name)
    assert _same_multiset(spark.table(name), source)
    properties = table_info(spark, name).properties
    assert (properties["collection.delim"], properties["mapkey.delim"]) == (";", "=")
    assert properties["serialization.lib"] == TextFormat().serde


def test_restored_order_over_several_files(spark, lake, workdir):
    source = _records(spark, lake).coalesce(1)
    ds = FileDataset(f"{workdir}/ordered/records")
    ds.write(source, ds.path)
    stored = with_position(ds.read(spark)).select("position", "record_id", "creation_date").checkpoint()
    anonymize_files(spark, ds, member_records_policy(), restore_order=True, output_files=5, raise_errors=True)
    assert len(fs.data_files(spark, ds.path)) == 5
    back = with_position(ds.read(spark)).select("position", "record_id", "creation_date").checkpoint()
    assert [r.position for r in back.select("position").sort("position").collect()] == list(range(source.count()))
    assert _same_multiset(back, stored)


def test_restored_order_follows_file_names_not_sizes(spark, workdir):
    ds = FileDataset(f"{workdir}/uneven")
    rows = lambda *ids: spark.range(*ids, 1, 1).select("id", F.lit("made-up name").alias("name"), F.lit(dt.date(2020, 1, 1)).alias("day"))
    for name, ids in {"a": (0, 10), "b": (10, 5000), "c": (5000, 5100)}.items():
        rows(*ids).write.parquet(f"{workdir}/parts/{name}")
        (part,) = fs.data_files(spark, f"{workdir}/parts/{name}")
        fs.mkdirs(spark, ds.path)
        fs.rename(spark, part, f"{ds.path}/{name}.parquet")
    policy = Policy((ColumnRule("name"),), EntryDate("day", 0), AS_OF)
    anonymize_files(spark, ds, policy, restore_order=True, output_files=3, raise_errors=True)
    back = with_position(ds.read(spark))
    assert back.where("position = id").count() == back.count() == 5100


def test_daily_runs_replace_few_files_after_a_sorted_one(spark, database, monkeypatch):
    monkeypatch.setattr(table_job, "_ROWS_PER_SORTED_FILE", 10)
    name = _name(database, "sorted_days")
    day = F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") * 37 % 200).cast("int"))
    save_as_table(spark.range(0, 200, 1, 4).select("id", F.lit("made-up name").alias("name"), day.alias("day")), name)
    first = Policy((ColumnRule("name"),), EntryDate("day", 30), dt.date(2022, 5, 1))
    anonymize_table(spark, name, first, raise_errors=True, sort_files=True)
    before, masked = _files(spark, name), spark.table(name).where("day <= '2022-04-01'").checkpoint()
    assert len(before) > 10
    second = replace(first, as_of=dt.date(2022, 5, 2), masked_through=first.as_of, arrival="day")
    assert anonymize_table(spark, name, second, raise_errors=True).rows_anonymized == 92
    after = _files(spark, name)
    assert len([file for file in after if after[file] != before[file]]) == 1
    rows = spark.table(name)
    assert rows.count() == 200 and rows.where("(name = 'made-up name') = (day <= '2022-04-02')").count() == 0
    assert _same_multiset(rows.where("day <= '2022-04-01'"), masked)
