"""Catalog tables: reading them, creating them in any stored format, and replacing their
rows under the same name.

:func:`replace_table_rows` never drops or renames the table. The new rows are written
into a stage table created ``LIKE`` the original (same format, row format, properties
and partitioning) at a folder next to the table's location; the stage is counted; the
stage definition is dropped (its files stay); then the table's folder is renamed aside,
the staged folder renamed into its place and the old folder purged. The table name
resolves throughout, to all old rows or all new rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lethe.sources import fs

TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*$")
STAGE_TAG = "__lethe_stage_"
BACKUP_TAG = "__lethe_backup_"

# Row format classes of the Hive formats.
LAZY_SIMPLE_SERDE = "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe"
COLUMNAR_SERDE = "org.apache.hadoop.hive.serde2.columnar.LazyBinaryColumnarSerDe"


class TableNameError(ValueError):
    """A table name that is not exactly ``database.table``."""


def check_table_name(name: str) -> tuple[str, str]:
    if not isinstance(name, str) or not TABLE_NAME.match(name):
        raise TableNameError(f"table name must be exactly database.table, got {name!r}")
    db, table = name.split(".")
    return db, table


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_name(name: str) -> str:
    return ".".join(quote_ident(p) for p in name.split("."))


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly (quotes and backslashes escaped,
    control characters written as Unicode escapes)."""
    out = []
    for ch in value:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif ord(ch) < 32 or ord(ch) == 127:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


@dataclass(frozen=True)
class TableInfo:
    name: str
    location: str
    provider: str  # data source name as the catalog records it, or "hive" for Hive formats
    managed: bool
    partition_columns: tuple[str, ...]
    properties: dict = field(default_factory=dict)
    serde: str | None = None
    bucketed: bool = False


def table_info(spark: SparkSession, name: str) -> TableInfo:
    """Location, provider, kind, partitioning and properties of a catalog table."""
    check_table_name(name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    info: dict[str, str] = {}
    in_detail = False
    for r in rows:
        if r.col_name.startswith("# Detailed Table Information"):
            in_detail = True
            continue
        if in_detail and r.col_name:
            info[r.col_name] = r.data_type
    parts = tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    props = {}
    for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect():
        if not r.key.startswith(("transient_", "spark.sql.", "numFiles", "totalSize", "numRows", "rawDataSize",
                                 "COLUMN_STATS", "last_modified")):
            props[r.key] = r.value
    return TableInfo(
        name=name,
        location=info.get("Location", ""),
        provider=info.get("Provider", ""),
        managed=info.get("Type", "").upper() == "MANAGED",
        partition_columns=parts,
        properties=props,
        serde=info.get("Serde Library"),
        bucketed="Num Buckets" in info,
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every stored row of a catalog table, with the catalog's column names and types."""
    check_table_name(name)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Creating tables


@dataclass(frozen=True)
class TextFormat:
    """Delimiters and row format of a delimited text table."""

    field: str = "\u0001"
    escape: str | None = "\\"
    line: str = "\n"
    collection: str = "\u0002"
    map_key: str = "\u0003"
    serde: str = LAZY_SIMPLE_SERDE

    def check(self) -> None:
        for label, value in (("field", self.field), ("line", self.line), ("collection", self.collection),
                             ("map key", self.map_key)):
            if not value or len(value) != 1:
                raise ValueError(f"the {label} delimiter must be one character")
        if self.line != "\n":
            raise ValueError("text tables only support '\\n' as line delimiter")
        if self.escape is None or len(self.escape) != 1:
            raise ValueError("text tables need a one-character escape so that values holding delimiters survive")
        if self.escape in (self.field, self.line, self.collection, self.map_key):
            raise ValueError("the escape character must differ from every delimiter")
        if self.field in (self.collection, self.map_key):
            raise ValueError("the field delimiter must differ from the collection and map-key delimiters")


def _columns_ddl(schema: T.StructType, exclude: tuple[str, ...] = ()) -> str:
    return ", ".join(
        f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude
    )


def _hive_safe(schema: T.StructType) -> T.StructType:
    """Hive formats cannot hold timestamps without time zone; they are stored as timestamps."""
    return T.StructType(
        [T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType,
                       f.nullable) for f in schema.fields]
    )


def create_text_table(spark: SparkSession, name: str, schema: T.StructType, fmt: TextFormat = TextFormat(),
                      location: str | None = None) -> None:
    """Create a delimited text table honouring every delimiter and the row format class.

    Carriage returns and newlines inside values are escaped (``serialization.escape.crlf``)
    so rows holding them never split. Settings that cannot keep such rows intact are
    refused before the table is created.
    """
    check_table_name(name)
    fmt.check()
    if not hive_enabled(spark):
        _create_csv_text_table(spark, name, schema, fmt, location)
        return
    serde_props = {
        "field.delim": fmt.field,
        "serialization.format": fmt.field,
        "escape.delim": fmt.escape,
        "line.delim": fmt.line,
        "collection.delim": fmt.collection,
        "mapkey.delim": fmt.map_key,
        "serialization.escape.crlf": "true",
    }
    props = ", ".join(f"{sql_string(k)}={sql_string(v)}" for k, v in serde_props.items())
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({_columns_ddl(_hive_safe(schema))}) "
        f"ROW FORMAT SERDE {sql_string(fmt.serde)} WITH SERDEPROPERTIES ({props}) "
        f"STORED AS TEXTFILE{loc}"
    )


def _create_csv_text_table(spark: SparkSession, name: str, schema: T.StructType, fmt: TextFormat,
                           location: str | None) -> None:
    """Without Hive support, a delimited text table is a CSV data-source table with the same
    field delimiter and escape; values holding delimiters or line breaks are quoted, so rows
    never split. NULL is written as a mark drawn for the table, which no value can be taken
    for. The other delimiters and the row format class are recorded as table properties."""
    options = {
        "sep": fmt.field,
        "escape": fmt.escape,
        "quote": '"',
        "lineSep": fmt.line,
        "multiLine": "true",
        "nullValue": f"null-{uuid.uuid4().hex[:12]}",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "header": "false",
    }
    recorded = {"collection.delim": fmt.collection, "mapkey.delim": fmt.map_key, "serialization.lib": fmt.serde}
    listed = lambda values: ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in values.items())
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({_columns_ddl(schema)}) USING csv OPTIONS ({listed(options)}){loc} "
        f"TBLPROPERTIES ({listed(recorded)})"
    )


def create_hive_table(spark: SparkSession, name: str, schema: T.StructType, stored_as: str,
                      serde: str | None = None, serde_properties: dict | None = None,
                      location: str | None = None) -> None:
    """Create an RCFile, SequenceFile, ORC, Parquet or Avro table through Hive DDL."""
    check_table_name(name)
    if not hive_enabled(spark):
        raise RuntimeError(f"STORED AS {stored_as} tables need a session with Hive support")
    row_format = ""
    if serde:
        row_format = f"ROW FORMAT SERDE {sql_string(serde)} "
        if serde_properties:
            props = ", ".join(f"{sql_string(k)}={sql_string(v)}" for k, v in serde_properties.items())
            row_format += f"WITH SERDEPROPERTIES ({props}) "
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({_columns_ddl(_hive_safe(schema))}) {row_format}STORED AS {stored_as}{loc}"
    )


def widen_for_avro(df: DataFrame) -> DataFrame:
    """Avro has no 8- or 16-bit integers: tinyint and smallint columns become int."""
    from pyspark.sql import functions as F

    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name)
            if isinstance(f.dataType, (T.ByteType, T.ShortType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def save_as_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                  options: dict | None = None, properties: dict | None = None,
                  location: str | None = None) -> None:
    """Create a data-source table (Parquet, ORC, Avro, CSV, JSON) holding ``df``."""
    check_table_name(name)
    from lethe.sources.files import source_name

    if fmt == "avro":
        df = widen_for_avro(df)
    w = df.write.format(source_name(fmt)).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if options:
        w = w.options(**options)
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    if properties:
        props = ", ".join(f"{sql_string(k)}={sql_string(v)}" for k, v in properties.items())
        df.sparkSession.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({props})")


# ---------------------------------------------------------------------------
# Replacing a table's rows


class TableSwapRefused(RuntimeError):
    """The staged rows did not match the expected count; the table was not replaced."""


@dataclass
class TableSwap:
    name: str
    run_id: str
    rows_expected: int
    rows_staged: int


def stage_names(name: str, location: str, run_id: str) -> tuple[str, str, str]:
    db, table = name.split(".")
    loc = location.rstrip("/")
    return (f"{db}.{table}{STAGE_TAG}{run_id}", f"{loc}{STAGE_TAG}{run_id}", f"{loc}{BACKUP_TAG}{run_id}")


def insert_overwrite(spark: SparkSession, df: DataFrame, stage_name: str, info: TableInfo) -> None:
    if info.partition_columns and info.provider.lower() == "hive":
        spark.conf.set("hive.exec.dynamic.partition", "true")
        spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
    df.write.insertInto(stage_name, overwrite=True)


def replace_table_rows(
    spark: SparkSession,
    name: str,
    rows: Callable[[], DataFrame] | DataFrame,
    expected: Callable[[], int] | int | None = None,
    run_id: str | None = None,
    before_swap: Callable[[str], None] | None = None,
    info: TableInfo | None = None,
) -> TableSwap:
    """Replace the rows of catalog table ``name``, keeping its definition.

    ``rows`` are the new rows in the table's column order (a DataFrame, or a function
    returning one). ``expected`` is the row count they must have; it may be a function
    evaluated after the stage is written (for example reading an observation of that
    write). When the staged table reads back with another count, the stage is dropped
    and :class:`TableSwapRefused` raised; the table is unchanged.
    """
    check_table_name(name)
    info = info or table_info(spark, name)
    run_id = run_id or uuid.uuid4().hex[:12]
    stage_name, stage_dir, backup_dir = stage_names(name, info.location, run_id)
    new_rows = rows() if callable(rows) else rows
    try:
        spark.sql(
            f"CREATE TABLE {quote_name(stage_name)} LIKE {quote_name(name)} LOCATION {sql_string(stage_dir)}"
        )
        insert_overwrite(spark, new_rows.select(*spark.table(name).columns), stage_name, info)
        want = expected() if callable(expected) else expected
        spark.catalog.refreshTable(stage_name)
        staged = spark.table(stage_name).count()
        if want is not None and staged != want:
            raise TableSwapRefused(f"staged table holds {staged} rows, expected {want}; {name} was not replaced")
        if before_swap is not None:
            before_swap(stage_name)
        spark.sql(f"DROP TABLE {quote_name(stage_name)}")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(stage_name)}")
        fs.delete_tree(spark, stage_dir)
        raise
    fs.rename(spark, info.location, backup_dir)
    try:
        fs.rename(spark, stage_dir, info.location)
    except BaseException:
        fs.rename(spark, backup_dir, info.location)
        fs.delete_tree(spark, stage_dir)
        raise
    if info.partition_columns and (hive_enabled(spark) or info.provider.lower() != "hive"):
        # Partitions that no longer exist in the new rows leave the catalog, new ones join.
        spark.sql(f"MSCK REPAIR TABLE {quote_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    fs.delete_tree(spark, backup_dir)
    return TableSwap(name, run_id, want if want is not None else staged, staged)


def recover_table(spark: SparkSession, name: str, info: TableInfo | None = None) -> list[str]:
    """Resume an interrupted :func:`replace_table_rows` of ``name`` and finish its clean-up.

    The interrupted run is recognised by the run id in the names of the stage table and
    of the stage and backup folders it created next to the table. If the table's folder
    is missing, that run's backup is renamed back (the swap is rolled back to the old
    rows), and so is each partition that only the backup holds; then the run's stage table, stage folder and backup folder are removed. A
    backup holds personal data, so it never outlives the table's folder being in place.
    Nothing else is touched.
    """
    check_table_name(name)
    db, table = name.split(".")
    info = info or table_info(spark, name)
    done = []
    pattern = f"{table}{STAGE_TAG}*".lower()
    for t in spark.sql(f"SHOW TABLES IN {quote_ident(db)} LIKE {sql_string(pattern)}").collect():
        spark.sql(f"DROP TABLE IF EXISTS {quote_ident(db)}.{quote_ident(t.tableName)}")
        done.append(f"dropped stage table {t.tableName}")
    loc = info.location.rstrip("/")
    base = fs.basename(loc)
    siblings = fs.list_children(spark, fs.parent(loc))
    backups = sorted(s for s in siblings if s.startswith(f"{base}{BACKUP_TAG}"))
    stages = sorted(s for s in siblings if s.startswith(f"{base}{STAGE_TAG}"))
    if not fs.exists(spark, loc) and backups:
        fs.rename(spark, f"{fs.parent(loc)}/{backups[0]}", loc)
        done.append(f"restored {backups[0]}")
        backups = backups[1:]
    for backup in backups:
        for folder in fs.restore_missing(spark, f"{fs.parent(loc)}/{backup}", loc):
            done.append(f"restored {folder}")
    for leftover in stages + backups:
        fs.delete_tree(spark, f"{fs.parent(loc)}/{leftover}")
        done.append(f"purged {leftover}")
    if done:
        spark.catalog.refreshTable(name)
    return done
