"""File datasets addressed by path: reading, writing and replacing them safely.

Supported formats are Parquet, ORC, Avro, JSON lines and CSV. The writer uses the same
options as the reader (delimiter, quote, escape, header...), so a rewritten dataset reads
back the way it was read.

:func:`replace_files` swaps a dataset's folder for new rows: the rows are written to a
stage folder next to the dataset, the stage is read back and its row count compared with
the expected count, and only then is the old folder renamed aside, the stage renamed into
place and the old folder deleted. Only the dataset path changes; on any failure before
the swap the original folder is untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.sources import fs

# Spark data source of each supported format. Avro's short name is not registered unless
# the Avro package is deployed, while its file format class is part of Spark.
FORMATS = {
    "parquet": "parquet",
    "orc": "orc",
    "json": "json",
    "csv": "csv",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}

# ISO-8601 text of timestamps with microseconds, with and without an offset.
MICROSECOND_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MICROSECOND_TIMESTAMPS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What a JSON value read as text looks like if it may be a number. A pattern, as a failed cast
# raises an exception for each text.
JSON_NUMBER = r"^(-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN|[-+]?(INF|Infinity))$"

PARQUET_CODECS = ("uncompressed", "snappy", "gzip", "lzo", "zstd", "lz4", "brotli")

STAGE_MARK = ".lethe-stage-"
BACKUP_MARK = ".lethe-backup-"


class SwapRefused(RuntimeError):
    """The staged rows did not match the expected count; nothing was replaced."""


def source_name(fmt: str) -> str:
    try:
        return FORMATS[fmt.lower()]
    except KeyError:
        raise ValueError(f"unsupported file format {fmt!r}; supported: {sorted(FORMATS)}") from None


@dataclass(frozen=True)
class FileDataset:
    """A dataset stored as files under one path, with its reader and writer options."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: T.StructType | None = None
    merge_schema: bool = False
    #: Options in which reading differs from writing.
    read_options: Mapping[str, str] = field(default_factory=dict)

    def all_options(self) -> dict[str, str]:
        """Options for both reader and writer. Text formats keep timestamps to the
        microsecond (Spark's default text form stops at milliseconds)."""
        opts = {}
        if self.format in ("json", "csv"):
            opts["timestampFormat"] = MICROSECOND_TIMESTAMPS
            opts["timestampNTZFormat"] = MICROSECOND_TIMESTAMPS_NTZ
        opts.update(self.options)
        return opts

    def read(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        reader = spark.read.format(source_name(self.format)).options(**self.all_options() | dict(self.read_options))
        if self.format == "parquet" and self.merge_schema:
            reader = reader.option("mergeSchema", "true")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        found = reader.load(path or self.path)
        if self.format == "json" and self.schema is None:
            typed = lambda schema: reader.schema(schema).load(path or self.path)
            found = typed(_with_special_numbers(found, typed))
        return found

    def inferred(self, spark: SparkSession) -> FileDataset:
        """The dataset with its schema settled, so that JSON files are only searched for types once."""
        return replace(self, schema=self.read(spark).schema) if self.format == "json" and self.schema is None else self

    def write(self, df: DataFrame, path: str, mode: str = "errorifexists", **extra: str) -> None:
        (
            df.write.format(source_name(self.format))
            .options(**self.all_options())
            .options(**extra)
            .mode(mode)
            .save(path)
        )


def _with_special_numbers(df: DataFrame, typed: Callable[[T.StructType], DataFrame]) -> T.StructType:
    """Schema of JSON data in which numbers that JSON can't write count as numbers.

    They are written as the texts NaN, Infinity and -Infinity, for which Spark infers a
    string column even if all its other values are numbers. Such a column is only read as
    numbers if that keeps every value: digits in quotes, as in postcodes, are text.
    """
    changed = lambda names: T.StructType(
        [T.StructField(f.name, T.DoubleType() if f.name in names else f.dataType, f.nullable) for f in df.schema.fields]
    )
    column = lambda name: F.col(f"`{name}`")
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df.schema
    special = [F.count_if(column(name).isin("NaN", "Infinity", "-Infinity")) for name in texts]
    other = [F.count_if(~column(name).rlike(JSON_NUMBER)) for name in texts]
    held = [F.count(column(name)) for name in texts]
    counts = df.agg(F.array(*special), F.array(*other), F.array(*held)).first()
    maybe = {name: n for name, some, odd, n in zip(texts, *counts, strict=True) if some and not odd}
    if not maybe:
        return df.schema
    kept = typed(changed(maybe)).agg(*(F.count(column(name)) for name in maybe)).first()
    return changed({name for (name, n), left in zip(maybe.items(), kept, strict=True) if left == n})


def csv_dataset(
    path: str,
    delimiter: str = ",",
    quote: str = '"',
    escape: str = "\\",
    header: bool = True,
    null_value: str | None = None,
) -> FileDataset:
    """A CSV dataset whose rows survive a rewrite unchanged.

    Values holding the delimiter, quotes or line breaks are quoted and records may span
    lines; blanks around values are kept. NULL is written as nothing and an empty string as
    ``""``, so the two stay apart and every text is read as it is. Files that have a text for
    NULL need it as ``null_value``; so do those with a single column, whose empty lines
    would not count as rows.
    """
    options = {
        "sep": delimiter,
        "quote": quote,
        "escape": escape,
        "header": str(header).lower(),
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": null_value or "",
        "mode": "FAILFAST",
    }
    # Readers take empty strings for NULL if that is written as nothing, unless they are told of
    # another text for it. This one is new each time, so no value equals it.
    reading = {} if null_value else {"nullValue": f"null-{uuid.uuid4().hex}"}
    return FileDataset(path, "csv", options, read_options=reading)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    """Parquet files compressed with ``codec``; the codec applies to this write only."""
    if codec.lower() not in PARQUET_CODECS:
        raise ValueError(f"unknown parquet codec {codec!r}")
    if codec.lower() == "lzo" and not _jvm_class_exists(df.sparkSession, "com.hadoop.compression.lzo.LzoCodec"):
        raise ValueError("the lzo codec is not installed on this cluster; nothing was written")
    df.write.option("compression", codec.lower()).mode(mode).parquet(path)


def _jvm_class_exists(spark: SparkSession, name: str) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(name)
        return True
    except Exception:
        return False


def stage_path(path: str, run_id: str) -> str:
    return f"{fs.parent(path)}/{STAGE_MARK}{fs.basename(path)}-{run_id}"


def backup_path(path: str, run_id: str) -> str:
    return f"{fs.parent(path)}/{BACKUP_MARK}{fs.basename(path)}-{run_id}"


@dataclass
class SwapResult:
    rows_expected: int
    rows_staged: int
    run_id: str


def replace_files(
    spark: SparkSession,
    dataset: FileDataset,
    write_stage: Callable[[str], int],
    run_id: str | None = None,
    before_swap: Callable[[str], None] | None = None,
) -> SwapResult:
    """Replace the files of ``dataset`` through a staged, counted swap of its path only.

    ``write_stage(stage)`` writes the new rows to ``stage`` and returns how many rows it
    wrote (for example from an observation of the write). The stage is read back with
    the dataset's reader options; when the counts differ, the stage is removed and
    :class:`SwapRefused` raised, leaving the dataset as it was.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    stage = stage_path(dataset.path, run_id)
    backup = backup_path(dataset.path, run_id)
    try:
        expected = write_stage(stage)
        staged = dataset.read(spark, stage).count()
        if staged != expected:
            raise SwapRefused(f"staged copy holds {staged} rows, expected {expected}; the dataset was not replaced")
        if before_swap is not None:
            before_swap(stage)
    except BaseException:
        fs.delete_tree(spark, stage)
        raise
    fs.rename(spark, dataset.path, backup)
    try:
        fs.rename(spark, stage, dataset.path)
    except BaseException:
        fs.rename(spark, backup, dataset.path)
        fs.delete_tree(spark, stage)
        raise
    fs.delete_tree(spark, backup)
    return SwapResult(expected, staged, run_id)


def recover_files(spark: SparkSession, path: str) -> list[str]:
    """Resume an interrupted :func:`replace_files` of ``path`` and finish its clean-up.

    The interrupted run is recognised by the stage and backup folders it created next to
    the dataset (named after the dataset and the run id). When the dataset folder is
    missing, the run's backup is renamed back; the run's stage and backup folders are
    then removed. Returns what was done.
    """
    done = []
    name = fs.basename(path)
    siblings = fs.list_children(spark, fs.parent(path))
    backups = [s for s in siblings if s.startswith(f"{BACKUP_MARK}{name}-")]
    stages = [s for s in siblings if s.startswith(f"{STAGE_MARK}{name}-")]
    if not fs.exists(spark, path) and backups:
        fs.rename(spark, f"{fs.parent(path)}/{backups[0]}", path)
        done.append(f"restored {backups[0]}")
        backups = backups[1:]
    for leftover in stages + backups:
        fs.delete_tree(spark, f"{fs.parent(path)}/{leftover}")
        done.append(f"removed {leftover}")
    return done
