"""Anonymize data as it lands, with Structured Streaming.

A stream cannot revisit rows as they age, so it complements the batch sweep rather than
replacing it: rows that are already past retention when they arrive (late deliveries,
back-filled history) are masked on the way in, and everything else is written as is
for the batch job to mask when its time comes.

The masking step is the same stateless projection as the batch job. Repeated deliveries
of an event are dropped with a watermark-bounded de-duplication, so its state stays
bounded however long the stream runs. The sink is Spark's file sink, whose commit log
together with the checkpoint makes every micro-batch land exactly once across stops and
restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lethe.operators.masking import mask_frame
from lethe.policy import Policy


def mask_stream(
    stream: DataFrame,
    policy: Policy,
    *,
    dedupe_keys: Sequence[str] = (),
    watermark_column: str | None = None,
    watermark_delay: str = "1 day",
) -> DataFrame:
    """The masked stream; with ``dedupe_keys``, repeated deliveries of a key within the
    watermark delay of ``watermark_column`` are dropped before masking.

    Spark drops rows that arrive behind the watermark, so ``watermark_delay`` must exceed
    how far out of ``watermark_column`` order the source can deliver (a file source
    reads files by modification time).
    """
    if dedupe_keys:
        if not watermark_column:
            raise ValueError("de-duplicating a stream needs a watermark column to bound its state")
        stream = stream.withWatermark(watermark_column, watermark_delay).dropDuplicatesWithinWatermark(
            list(dedupe_keys)
        )
    return mask_frame(stream, policy).df


def start_anonymized_sink(
    masked: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write a masked stream to files at ``path`` with exactly-once commits."""
    writer = masked.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parquet_file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``folder``, read as a stream, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
