"""Anonymize a file dataset addressed by path (Parquet, ORC, Avro, JSON lines or CSV).

The same narrow masking pass as the table job; the rewritten rows go to a stage folder
next to the dataset, written with the reader's own options, and are read back and counted
against the rows read from the original (observed during the write itself) before the
dataset's folder is swapped. Only the dataset path changes.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession

from lethe.operators.layout import sort_by_scan_order, tag_scan_order, with_file_count
from lethe.operators.masking import ensure_no_failures, mask_frame
from lethe.plans.audit import RunRecord, append_audit, safe_error
from lethe.policy import Policy
from lethe.sources.files import FileDataset, recover_files, replace_files


def anonymize_files(
    spark: SparkSession,
    dataset: FileDataset,
    policy: Policy,
    *,
    dataset_id: str | None = None,
    audit_table: str | None = None,
    run_id: str | None = None,
    output_files: int | None = None,
    restore_order: bool = False,
    raise_errors: bool = False,
    before_swap: Callable[[str], None] | None = None,
    recover: bool = True,
) -> RunRecord:
    """Mask the expired rows of a file dataset and replace its files safely.

    ``output_files`` asks for that many output files (a round-robin
    repartition); by default the output keeps the input's
    partitioning, with no shuffle. ``restore_order`` writes rows back in scan order
    through a range partitioning on the scan position. With ``recover`` (the default) a
    swap left unfinished by an earlier, interrupted run of this dataset is undone first.
    """
    start = int(time.time() * 1000)
    metrics: dict = {}
    try:
        if recover:
            recover_files(spark, dataset.path)
        dataset = dataset.inferred(spark)
        source = dataset.read(spark)
        if restore_order:
            # Ordered before masking: the range partitioning reads its input twice, which
            # would count every masked row twice.
            source = sort_by_scan_order(tag_scan_order(source), output_files)
        masked = mask_frame(source, policy, observe=True)
        out = with_file_count(masked.df, output_files) if output_files and not restore_order else masked.df
        ensure_no_failures(masked, policy)

        def write_stage(stage: str) -> int:
            dataset.write(out, stage)
            metrics.update(masked.metrics())
            return metrics["rows_total"]

        replace_files(spark, dataset, write_stage, run_id=run_id, before_swap=before_swap)
        status, error = "ok", None
    except Exception as exc:
        if raise_errors:
            raise
        status, error = "failed", safe_error(exc)
    end = int(time.time() * 1000)
    ok = status == "ok"
    record = RunRecord(
        dataset_id=dataset_id,
        table_name=dataset.path,
        as_of=policy.as_of,
        status=status,
        rows_anonymized=int(metrics.get("rows_expired", 0)) if ok else 0,
        rows_in_error=int(metrics.get("cells_in_error", 0)) if ok else 0,
        rows_undated=int(metrics.get("rows_undated", 0)) if ok else 0,
        rows_undated_masked=int(metrics.get("rows_undated_masked", 0)) if ok else 0,
        error=error,
        duration_ms=end - start,
        finished_at_ms=end,
    )
    if audit_table:
        append_audit(spark, [record], audit_table)
    return record
