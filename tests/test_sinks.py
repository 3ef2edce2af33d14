"""Catalog sinks and file sources: every stored format reads back the rows written,
on the odd rows (NULL next to empty text, NaN, infinities, extremes, embedded line
breaks, delimiters and quotes, repeated rows)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lethe.sources.files import FileDataset, csv_dataset
from lethe.sources.tables import (
    COLUMNAR_SERDE,
    LAZY_SIMPLE_SERDE,
    TextFormat,
    create_hive_table,
    create_text_table,
    save_as_table,
    table_info,
    widen_for_avro,
)


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return {t: spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("ticket_log", "member_records")}


def _name(database, base):
    return f"{database}.{base}_{uuid.uuid4().hex[:6]}"


def test_text_rcfile_sequencefile_tables(spark, database, odd):
    tickets = odd["ticket_log"]
    fmt = TextFormat()
    text = _name(database, "text")
    create_text_table(spark, text, tickets.schema, fmt)
    rc = _name(database, "rc")
    create_hive_table(spark, rc, tickets.schema, "RCFILE", COLUMNAR_SERDE)
    seq = _name(database, "seq")
    props = {"field.delim": fmt.field, "serialization.format": fmt.field, "escape.delim": fmt.escape,
             "serialization.escape.crlf": "true"}
    create_hive_table(spark, seq, tickets.schema, "SEQUENCEFILE", LAZY_SIMPLE_SERDE, props)
    for name in (text, rc, seq):
        tickets.write.insertInto(name)
        assert _same(spark.table(name), tickets), name
    assert table_info(spark, text).serde == LAZY_SIMPLE_SERDE


def test_columnar_tables_keep_types(spark, database, odd):
    records = odd["member_records"]
    for fmt in ("parquet", "orc"):
        name = _name(database, fmt)
        save_as_table(records, name, fmt)
        back = spark.table(name)
        assert back.schema == records.schema and _same(back, records), fmt
    name = _name(database, "avro")
    save_as_table(records, name, "avro")
    back = spark.table(name)
    assert back.schema["household_size"].dataType.simpleString() == "int"
    assert _same(back, widen_for_avro(records))


def test_partitioned_parquet_table(spark, database, odd):
    records = odd["member_records"]
    name = _name(database, "parts")
    save_as_table(records, name, "parquet", partition_by=("consent",))
    info = table_info(spark, name)
    assert info.partition_columns == ("consent",) and info.provider == "parquet"
    assert _same(spark.table(name), records.select(*[c for c in records.columns if c != "consent"], "consent"))


def test_file_formats_round_trip(spark, workdir, odd):
    records = odd["member_records"]
    for fmt in ("parquet", "orc", "json"):
        ds = FileDataset(f"{workdir}/{fmt}", fmt, schema=records.schema if fmt == "json" else None)
        ds.write(records, ds.path)
        assert _same(ds.read(spark), records), fmt
    tickets = odd["ticket_log"]
    for sep in (",", "|", "\u0001"):
        ds = csv_dataset(f"{workdir}/csv{ord(sep)}", delimiter=sep)
        ds.write(tickets, ds.path)
        back = ds.read(spark)
        src = tickets.select(*[F.col(c).cast("string").alias(c) for c in tickets.columns])
        assert _same(back.drop("time"), src.drop("time")), sep
        assert _same(back.select(F.col("time").cast("double")), tickets.select("time"))
    with pytest.raises(Exception):
        FileDataset(f"{workdir}/parquet").write(records, f"{workdir}/parquet")


def test_names_and_delimiters_are_quoted(spark, database):
    from lethe.sources.tables import TableNameError, check_table_name

    for bad in ("lake.bad name", "a.b.c", "lake", "lake.t; DROP TABLE x"):
        with pytest.raises(TableNameError):
            check_table_name(bad)
    name = _name(database, "quoted")
    # Made-up rows holding the unusual delimiters themselves.
    df = spark.createDataFrame([(1, "it's; a \"test\""), (2, None), (3, "")], "k bigint, v string")
    create_text_table(spark, name, df.schema, TextFormat(field="'", escape="\\", collection=";", map_key="="))
    df.write.insertInto(name)
    assert _same(spark.table(name), df)


def test_notifications_are_json_lines_only(spark, workdir):
    import datetime as dt
    import json
    import os

    from lethe.plans.audit import RunRecord, audit_frame, write_notifications

    records = [
        RunRecord("ds-1", "lake.t", dt.date(2024, 2, 1), "ok", 5, 0, 1, None, 10, None, 1_700_000_000_000),
        RunRecord("ds-2", "lake.u", dt.date(2024, 2, 1), "failed", 0, 0, 0, "TableMissing: x", 3, None, 1),
        RunRecord("ds-3", "lake.v", dt.date(2024, 2, 1), "skipped", error="entryDate"),
    ]
    path = f"{workdir}/notifications"
    write_notifications(audit_frame(spark, records), path)
    visible = [f for f in os.listdir(path) if not f.startswith(".")]
    assert all(f.endswith(".json") for f in visible)
    lines = [json.loads(x) for f in visible for x in open(os.path.join(path, f), encoding="utf-8")]
    assert lines == [{"datasetId": "ds-1", "timestamp": 1_700_000_000_000, "rowsAnonymized": 5, "duration": 10,
                      "rowsInError": 0}]


def test_json_text_that_looks_like_numbers_stays_text(spark, workdir):
    """Postcodes in quotes next to NaN stay as written; columns of bare numbers and NaN become numbers."""
    from lethe.plans.file_job import anonymize_files
    from lethe.policy import ColumnRule, EntryDate, Policy

    path = f"{workdir}/mixed"
    lines = ['{"zip":"01234","x":1.5,"day":"2024-01-30","ip":"ab"}', '{"zip":"NaN","x":"NaN","day":"2020-01-01","ip":"cd"}', '{"x":"Infinity","ip":"ef"}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    dataset = FileDataset(path, "json")
    assert dict(dataset.read(spark).dtypes) == {"zip": "string", "x": "double", "day": "string", "ip": "string"}
    record = anonymize_files(spark, dataset, Policy((ColumnRule("ip"),), EntryDate("day", 90), dt.date(2024, 2, 1)), raise_errors=True)
    assert record.rows_anonymized == 1
    after = {row.x: row for row in dataset.read(spark).collect() if row.x == row.x}
    assert after[1.5].zip == "01234" and after[1.5].ip == "ab" and after[float("inf")].zip is None
    assert {row.zip for row in dataset.read(spark).collect()} == {"01234", "NaN", None}


def test_json_columns_with_special_numbers(spark, workdir):
    # Made up for the test: each column has NaN as a text, and one other kind of value.
    others = {"whole": "-7", "small": "1.5e-9", "large": "123456789012345678901234567890", "bare": "-INF", "infinite": '"+INF"',
              "missing": "null", "quoted": '"01234"', "blank": '" 1.5 "', "empty": '""', "word": '"nan"', "truth": "true", "list": "[1]"}
    path = f"{workdir}/special.json"
    with open(path, "w", encoding="utf-8") as f:
        for values in (dict.fromkeys(others, '"NaN"'), others):
            f.write("{" + ", ".join(f'"{name}": {value}' for name, value in values.items()) + "}\n")
    types = dict(FileDataset(path, "json").read(spark).dtypes)
    numbers = {name for name, kind in types.items() if kind == "double"}
    assert numbers == {"whole", "small", "large", "bare", "infinite", "missing"}


def test_json_types_are_found_without_casting_texts(spark, workdir, monkeypatch):
    path = f"{workdir}/texts.json"
    spark.createDataFrame([("NaN", "a"), ("b", None)], "x string, y string").write.json(path)
    monkeypatch.setattr(type(F.lit(1)), "try_cast", lambda *_: pytest.fail("a cast fails slowly for each text"))
    assert dict(FileDataset(path, "json").read(spark).dtypes) == {"x": "string", "y": "string"}
