"""Side-by-side previews of one masker: key columns, the source value and its masked value.

Every row is treated as due for masking, so a preview shows a masker's whole output
domain on real data before it is used in a policy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.draws import Draws
from lethe.functions.entry_dates import check_pattern
from lethe.functions.maskers import MASKERS, MaskContext, check_masker, slot_of
from lethe.policy import PolicyError


def masker_preview(
    df: DataFrame,
    keep: Sequence[str],
    column: str,
    masker: str,
    args: tuple = (),
    *,
    as_of: dt.date,
    declared: str | None = None,
    pattern: str | None = None,
    on_error: str = "null",
    seed: int | None = None,
    key: Sequence[str] = (),
    failed_column: str | None = None,
) -> DataFrame:
    """``keep`` columns, ``column`` and ``masked`` (plus ``failed_column`` when given)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if column not in fields:
        raise PolicyError(f"column {column!r} is not in the table")
    dtype = fields[column]
    slot = slot_of(dtype, declared)
    if slot is None:
        if masker != "suppress":
            raise PolicyError(f"column {column!r} of type {dtype.simpleString()} cannot be masked")
    else:
        check_masker(masker, tuple(args), slot)
    if pattern:
        check_pattern(df.sparkSession, pattern)
    ctx = MaskContext(column, dtype, Draws(seed, key), as_of, pattern)
    m = MASKERS[masker].fn(F.col(column), ctx, *args)
    c = F.col(column)
    if m.failed is None:
        value, failed = m.value, F.lit(False)
    else:
        failed = m.failed
        fallback = c if on_error == "keep" else F.lit(None).cast(dtype)
        value = F.when(failed, fallback).otherwise(m.value)
    cols = [*map(F.col, keep), c, value.alias("masked")]
    if failed_column:
        cols.append(failed.alias(failed_column))
    return df.select(*cols)
