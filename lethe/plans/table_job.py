"""Anonymize a catalog table in place.

The job validates the policy against the table's schema before reading any row, masks
the rows due for it in one narrow pass, writes the result into a stage next to the table
while counting rows, expired rows, undated rows and failed cells from that same write,
checks the staged count, swaps the stage in under the table's name (format, location,
properties and partitioning kept) and purges the old files. It then returns, and
optionally appends, one audit record.

For a partitioned table only the partitions holding rows to mask are staged and
swapped; the files of every other partition are left untouched. The same goes for the
single files of an unpartitioned Parquet or ORC table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.entry_dates import entry_date
from lethe.operators.layout import sort_by_day
from lethe.operators.masking import EXPIRED_FLAG, MASK_FLAG, UNDATED_FLAG, ensure_no_failures, mask_frame
from lethe.plans.audit import RunRecord, append_audit, safe_error
from lethe.policy import Policy, PolicyError
from lethe.sources import fs
from lethe.sources.tables import (
    TableInfo,
    check_table_name,
    insert_overwrite,
    quote_name,
    recover_table,
    replace_table_rows,
    sql_string,
    stage_names,
    table_info,
)


# Small files, as each later run rewrites the one or two that hold the next day's rows. More than
# there are days in some years would not help.
_ROWS_PER_SORTED_FILE = 100_000
_MOST_SORTED_FILES = 2_000


class TableMissing(LookupError):
    """The catalog has no table of that name."""


def _now_ms() -> int:
    return int(time.time() * 1000)


def _check_partitions(policy: Policy, partition_columns: tuple[str, ...]) -> None:
    listed = [r.name for r in policy.columns if r.name in partition_columns]
    if listed:
        raise PolicyError(f"partition column(s) {listed} cannot be masked in place")


def _record(policy: Policy, dataset_id, name, start, sweep_id, status="ok", metrics=None, error=None) -> RunRecord:
    m = metrics or {}
    end = _now_ms()
    ok = status == "ok"
    return RunRecord(
        dataset_id=dataset_id,
        table_name=name,
        as_of=policy.as_of,
        status=status,
        rows_anonymized=int(m.get("rows_expired", 0)) if ok else 0,
        rows_in_error=int(m.get("cells_in_error", 0)) if ok else 0,
        rows_undated=int(m.get("rows_undated", 0)),
        error=None if ok else error,
        duration_ms=end - start,
        sweep_id=sweep_id,
        finished_at_ms=end,
        rows_undated_masked=int(m.get("rows_undated_masked", 0)) if ok else 0,
    )


def anonymize_table(
    spark: SparkSession,
    name: str,
    policy: Policy,
    *,
    dataset_id: str | None = None,
    audit_table: str | None = None,
    sweep_id: str | None = None,
    run_id: str | None = None,
    raise_errors: bool = False,
    before_swap: Callable[[str], None] | None = None,
    recover: bool = True,
    consents: tuple[str, DataFrame] | None = None,
    sort_files: bool = False,
) -> RunRecord:
    """Mask the expired rows of catalog table ``name`` in place and record the run.

    ``consents`` names the table's person column and gives the persons who consent, in one
    column ``person`` without repeats; the rows of all others are masked whatever their age.

    ``sort_files`` is meant for the first of many daily runs. It rewrites an unpartitioned table
    whole, sorted into files by entry date, so that later runs find newly expired rows in few files.

    With ``recover`` (the default) a swap left unfinished by an earlier, interrupted run of
    this table is first rolled back and its stage and backup removed. A failure (bad name,
    missing table or column, unsupported type, failed count check, masking failure under
    ``on_error='fail'``) leaves the table unchanged and yields a ``failed`` record, or is
    raised when ``raise_errors`` is set.
    """
    start = _now_ms()
    try:
        check_table_name(name)
        if not spark.catalog.tableExists(name):
            raise TableMissing(f"table {name} does not exist")
        info = table_info(spark, name)
        if recover and recover_table(spark, name, info):
            info = table_info(spark, name)
        source = _Source(spark.table(name), consents)
        policy = source.policy(policy)
        masked = mask_frame(source.with_consent(), policy, observe=True)
        _check_partitions(policy, info.partition_columns)
        ensure_no_failures(masked, policy)
        found = _find_due(source, policy, info.partition_columns, by_file=_has_own_files(spark, info))
        metrics = {
            "rows_total": sum(p.rows for p in found),
            "rows_expired": sum(p.expired for p in found),
            "rows_undated": sum(p.undated for p in found),
        }
        due = [p for p in found if p.due]
        if due and info.partition_columns:
            metrics |= _replace_partitions(spark, name, info, source, policy, due, run_id, before_swap)
        elif due and len(due) < len(found) and not sort_files:
            metrics |= _replace_files(spark, name, info, source, policy, due, run_id, before_swap)
        elif due:
            if sort_files:
                # Sorted before masking, as sorting reads its input twice.
                entry = policy.entry
                day = entry_date(F.col(entry.name), source.rows.schema[entry.name].dataType, entry.format)
                files = min(1 + metrics["rows_total"] // _ROWS_PER_SORTED_FILE, _MOST_SORTED_FILES)
                masked = mask_frame(source.with_consent(rows=sort_by_day(source.rows, day, files)), policy, observe=True)
            replace_table_rows(
                spark, name, masked.df, expected=metrics["rows_total"], run_id=run_id, before_swap=before_swap, info=info
            )
            metrics = masked.metrics()
        record = _record(policy, dataset_id, name, start, sweep_id, metrics=metrics)
        record.rewritten = tuple((p.values, p.due) for p in due if info.partition_columns)
    except Exception as exc:
        if raise_errors:
            raise
        record = _record(policy, dataset_id, name, start, sweep_id, status="failed", error=safe_error(exc))
    if audit_table:
        append_audit(spark, [record], audit_table)
    return record


class _Source(NamedTuple):
    """A table, and the persons who consent where that matters."""

    rows: DataFrame
    consents: tuple[str, DataFrame] | None

    def policy(self, policy: Policy) -> Policy:
        return replace(policy, consent_column=_CONSENT) if self.consents else policy

    def with_consent(self, *columns: Column, rows: DataFrame | None = None) -> DataFrame:
        """The rows, ``columns`` that have to be read next to the scan, and whether the row's person consents."""
        rows = (self.rows if rows is None else rows).select("*", *columns)
        if not self.consents:
            return rows
        name, persons = self.consents
        given = persons.select(F.col("person").alias("__lethe_person"), F.lit(True).alias(_CONSENT))
        return rows.join(given, F.col(name) == F.col("__lethe_person"), "left").drop("__lethe_person")


_CONSENT = "__lethe_consent"


class _Part(NamedTuple):
    """Rows of one folder or file of a table: of a partition, of a file, or of the whole table."""

    values: tuple
    place: str
    rows: int
    due: int
    expired: int
    undated: int


def _has_own_files(spark: SparkSession, info: TableInfo) -> bool:
    """Whether files of the table can be replaced one by one, each by one file of the same rows."""
    split = int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
    return info.provider.lower() in ("parquet", "orc") and not (info.partition_columns or info.bucketed or split)


def _find_due(source: _Source, policy: Policy, parts: tuple[str, ...], by_file: bool) -> list[_Part]:
    """Count rows, and rows to mask, in each partition or file, reading only the columns that decide it.

    The folders and files are those the rows were read from, so they are right for partitions
    with any kind of name. There are as many results as the catalog has partitions, or the table files.
    """
    return [_Part(tuple(row["values"] or ()), *row[1:]) for row in _due_by_place(source, policy, parts, by_file).collect()]


def _due_by_place(source: _Source, policy: Policy, parts: tuple[str, ...], by_file: bool) -> DataFrame:
    place = F.input_file_name() if parts else F.col("_metadata.file_path") if by_file else F.lit("")
    flagged = mask_frame(source.with_consent(place.alias("__lethe_place")), policy).flagged
    rows = (
        flagged.select(
            F.struct(*parts).alias("values") if parts else F.lit(None).alias("values"),
            F.col("__lethe_place").alias("place"),
            *(F.col(flag).alias(name) for name, flag in _FLAGS.items()),
        )
        .groupBy("values", "place")
        .agg(F.count("*").alias("rows"), *(F.count_if(name).alias(name) for name in _FLAGS))
    )
    if parts:
        # Folders are cut out of the paths only now, as there are far fewer files than rows.
        rows = rows.groupBy("values", _folder("place").alias("place")).agg(*(F.sum(n).alias(n) for n in ("rows", *_FLAGS)))
    return rows


_FLAGS = {"due": MASK_FLAG, "expired": EXPIRED_FLAG, "undated": UNDATED_FLAG}


def _rows_of(spark, source: DataFrame, parts: list[str], due: list[_Part]) -> DataFrame:
    """The rows of some partitions; other partitions are not read."""
    # Compared as text: some metastores cannot filter non-string partition keys, and
    # Spark then prunes the listed partitions itself.
    values = {p.values[0] for p in due}
    first = F.col(parts[0])
    if isinstance(source.schema[parts[0]].dataType, (T.StringType, T.DateType, T.IntegralType)):
        keep = first.cast("string").isin([str(v) for v in values if v is not None])
        source = source.where(keep | first.isNull() if None in values else keep)
        if len(parts) == 1:
            return source
    schema = T.StructType([T.StructField(f"__a_{p}", source.schema[p].dataType) for p in parts])
    listed = F.broadcast(spark.createDataFrame(sorted({p.values for p in due}, key=str), schema))
    return source.join(listed, [source[p].eqNullSafe(listed[f"__a_{p}"]) for p in parts], "left_semi")


def _replace_partitions(spark, name, info, source: _Source, policy: Policy, due, run_id, before_swap) -> dict:
    """Stage, count and swap only the partitions that hold rows to mask.

    Each staged partition takes the place of the folder its rows came from.
    """
    parts = list(info.partition_columns)
    masked = mask_frame(source.with_consent(rows=_rows_of(spark, source.rows, parts, due)), policy, observe=True)
    loc = fs.qualify(spark, info.location.rstrip("/"))
    targets = {p.values: fs.existing(spark, p.place) for p in due}
    outside = [folder for folder in targets.values() if not fs.inside(folder, loc)]
    if outside or len(targets) < len(due):
        raise RuntimeError(f"{name} has partitions that are not folders of their own within the table's; nothing was changed")

    def moves(stage: DataFrame) -> list[tuple[str, str]]:
        staged = _folders(stage, parts)
        count, expected = sum(n for _, n in staged.values()), sum(p.rows for p in due)
        if count != expected or staged.keys() != targets.keys():
            raise RuntimeError(f"staged partitions hold {count} rows, expected {expected}; {name} was not replaced")
        return [(fs.existing(spark, folder), targets[values]) for values, (folder, _) in staged.items()]

    # Rows of a partition go to the same writer task, so each rewritten partition gets a
    # few files rather than one per input task; adaptive execution splits hot partitions.
    rows = masked.df.select(*source.rows.columns).hint("rebalance", *parts)
    _swap_staged(spark, name, info, loc, rows, moves, run_id, before_swap)
    return {k: v for k, v in masked.metrics().items() if k in ("cells_in_error", "rows_undated_masked")}


def _replace_files(spark, name, info, source: _Source, policy: Policy, due, run_id, before_swap) -> dict:
    """Stage, count and swap only the files that hold rows to mask.

    One task writes the rows of each file, and the new file gets the old one's name. So
    after a stop at any point, each file is either there or in the backup under its name.
    """
    numbers = {p.place: number for number, p in enumerate(due)}
    listed = spark.createDataFrame(list(numbers.items()), "__lethe_file string, __lethe_number int")
    file = F.col("_metadata.file_path")
    rows = source.rows.where(file.isin(list(numbers))).select("*", file.alias("__lethe_file"))
    rows = rows.join(F.broadcast(listed), "__lethe_file").drop("__lethe_file")
    masked = mask_frame(source.with_consent(rows=rows), policy, observe=True)
    loc = fs.qualify(spark, info.location.rstrip("/"))

    def moves(stage: DataFrame) -> list[tuple[str, str]]:
        number = F.regexp_extract(file, r"/part-(\d+)-[^/]*$", 1).cast("int")
        staged = stage.select(file.alias("file"), number.alias("number")).groupBy("file", "number").count().collect()
        if sorted((row["number"], row["count"]) for row in staged) != [(number, p.rows) for number, p in enumerate(due)]:
            raise RuntimeError(f"staged files don't hold the rows of the files they replace; {name} was not replaced")
        return [(fs.existing(spark, row["file"]), fs.existing(spark, due[row["number"]].place)) for row in staged]

    rows = masked.df.repartitionById(len(due), "__lethe_number").select(*source.rows.columns)
    _swap_staged(spark, name, info, loc, rows, moves, run_id, before_swap)
    return {k: v for k, v in masked.metrics().items() if k in ("cells_in_error", "rows_undated_masked")}


def _swap_staged(spark, name, info, loc: str, rows: DataFrame, moves, run_id, before_swap) -> None:
    """Write ``rows`` to a stage and swap what ``moves`` lists of it into the table.

    The stage is a table like the original one, so format options, codec and buckets are
    kept. ``moves`` checks the stage and returns pairs of a staged path and the one it replaces.
    """
    stage_name, stage_dir, backup_dir = stage_names(name, loc, run_id or uuid.uuid4().hex[:12])
    try:
        spark.sql(f"CREATE TABLE {quote_name(stage_name)} LIKE {quote_name(name)} LOCATION {sql_string(stage_dir)}")
        insert_overwrite(spark, rows, stage_name, info)
        spark.catalog.refreshTable(stage_name)
        pairs = moves(spark.table(stage_name))
        if before_swap is not None:
            before_swap(stage_name)
        spark.sql(f"DROP TABLE {quote_name(stage_name)}")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(stage_name)}")
        fs.delete_tree(spark, stage_dir)
        raise
    _swap_paths(spark, pairs, loc, backup_dir)
    fs.delete_tree(spark, stage_dir)
    spark.catalog.refreshTable(name)


def _folders(table: DataFrame, parts: list[str]) -> dict[tuple, tuple[str, int]]:
    """Folder and number of rows of each partition."""
    files = table.select(F.struct(*parts).alias("values"), F.input_file_name().alias("file")).groupBy("values", "file").count()
    rows = files.groupBy("values", _folder("file").alias("folder")).agg(F.sum("count").alias("rows")).collect()
    return {tuple(row["values"]): (row["folder"], row["rows"]) for row in rows}


def _folder(file: str) -> Column:
    return F.regexp_replace(file, "/[^/]*$", "")


def _swap_paths(spark, moves: list[tuple[str, str]], loc: str, backup_dir: str, threads: int = 16) -> None:
    """Move each old folder or file into the backup and the staged one into its place.

    The backup has the same folders as the table, so that ``recover_table`` can put back
    what a stopped run left there. Renames run on a small thread pool because on object
    stores each one is a round trip.
    """

    def swap(move: tuple[str, str]) -> None:
        staged, target = move
        backup = f"{backup_dir}{target[len(loc):]}"
        fs.mkdirs(spark, fs.parent(backup))
        fs.rename(spark, target, backup)
        fs.rename(spark, staged, target)

    try:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(swap, moves))
    except BaseException:
        fs.restore_missing(spark, backup_dir, loc)
        raise
    fs.delete_tree(spark, backup_dir)


def recover_and_anonymize(spark: SparkSession, name: str, policy: Policy, **kwargs) -> tuple[list[str], RunRecord]:
    """Repair a table left by an interrupted run, then run the job once.

    Leftover stages are dropped, a missing table folder is restored from its backup and
    backups are purged before the job runs; the run writes exactly one audit record.
    """
    check_table_name(name)
    actions = recover_table(spark, name) if spark.catalog.tableExists(name) else []
    return actions, anonymize_table(spark, name, policy, **kwargs)


def publish_anonymized_copy(
    spark: SparkSession,
    source_name: str,
    target_name: str,
    policy: Policy,
    *,
    dataset_id: str | None = None,
    audit_table: str | None = None,
) -> RunRecord:
    """Write an anonymized copy of ``source_name`` to ``target_name``; the source is only
    read. An existing target is replaced through a staged swap."""
    start = _now_ms()
    try:
        check_table_name(source_name)
        check_table_name(target_name)
        source = spark.table(source_name)
        masked = mask_frame(source, policy, observe=True)
        ensure_no_failures(masked, policy)
        if spark.catalog.tableExists(target_name):
            recover_table(spark, target_name)
            replace_table_rows(spark, target_name, masked.df, expected=lambda: masked.metrics()["rows_total"])
        else:
            masked.df.write.format("parquet").saveAsTable(target_name)
            written = spark.table(target_name).count()
            if written != masked.metrics()["rows_total"]:
                spark.sql(f"DROP TABLE {quote_name(target_name)}")
                raise RuntimeError("the copy holds another row count than the source; it was dropped")
        record = _record(policy, dataset_id, target_name, start, None, metrics=masked.metrics())
    except Exception as exc:
        record = _record(policy, dataset_id, target_name, start, None, status="failed", error=safe_error(exc))
    if audit_table:
        append_audit(spark, [record], audit_table)
    return record
