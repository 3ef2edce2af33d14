"""The masking projection: one pass over a table that replaces the personal values of
rows due for anonymization and leaves every other value alone.

The plan is a single conditional projection of native expressions over the scan:
no shuffle, no join of expired and retained halves, and the expiry decision is taken
once, on the original values, so masking the entry date itself cannot lose or double a
row. Counters for the audit (expired, undated, failed cells) are collected with
``DataFrame.observe`` during whatever action consumes the result, so the counts come
from the write itself rather than a second scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.draws import Draws
from lethe.functions.entry_dates import check_pattern
from lethe.functions.mentions import without_mentions
from lethe.functions.vectorized import substitute_column
from lethe.functions.maskers import (
    DEFAULT_MASKERS,
    MASKERS,
    MaskContext,
    Masked,
    PythonMasker,
    check_masker,
    python_masker_column,
    slot_of,
)
from lethe.operators.nested import path_of, rewritten, type_at
from lethe.operators.retention import expired_flag, selection_flag, undated_flag
from lethe.policy import ColumnRule, MaskerSpec, Policy, PolicyError

MASK_FLAG = "__lethe_mask"
EXPIRED_FLAG = "__lethe_expired"
UNDATED_FLAG = "__lethe_undated"
ERROR_PREFIX = "__lethe_err_"


@dataclass(frozen=True)
class ResolvedColumn:
    """A listed column with the masker chosen for it."""

    name: str
    dtype: T.DataType
    slot: str | None
    masker: str | None = None
    args: tuple = ()
    custom: Callable | PythonMasker | None = None
    pattern: str | None = None
    #: Steps from the column to the values, for nested ones.
    path: tuple[str, ...] = ()


def resolve_policy(df: DataFrame, policy: Policy, check_patterns: bool = True) -> list[ResolvedColumn]:
    """Check a policy against a table's schema and choose each column's masker.

    Raises :class:`PolicyError` before any row is read when a listed, entry, key or
    consent column is missing (names match case-sensitively), when a listed column's type
    cannot be masked, or when a masker, its arguments or a date pattern are invalid.
    """
    fields = {f.name: f for f in df.schema.fields}
    nested = {r.name: path_of(r.name) for r in policy.columns if r.name not in fields}
    missing = [name for name, path in nested.items() if len(path) < 2 or path[0] not in fields]
    if missing:
        raise PolicyError(f"listed column(s) not in the table: {missing}")
    if policy.entry.name not in fields:
        raise PolicyError(f"entry-date column {policy.entry.name!r} is not in the table")
    entry_type = fields[policy.entry.name].dataType
    if not isinstance(entry_type, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)):
        raise PolicyError(f"entry-date column {policy.entry.name!r} has unsupported type {entry_type.simpleString()}")
    listed = {nested.get(r.name, [r.name])[0] for r in policy.columns}
    for text, sources in policy.mentions.items():
        if not all(isinstance(fields[x].dataType, T.StringType) if x in fields else False for x in (text, *sources)):
            raise PolicyError(f"mentions in {text!r}: {[text, *sources]} must be string columns of the table")
        if text in listed:
            raise PolicyError(f"column {text!r} is masked as a whole; mentions cannot be crossed out in it")
    if policy.arrival and policy.arrival not in fields:
        raise PolicyError(f"arrival column {policy.arrival!r} is not in the table")
    for k in policy.key:
        if k not in fields:
            raise PolicyError(f"key column {k!r} is not in the table")
        if k in listed:
            raise PolicyError(f"key column {k!r} cannot be masked")
    if policy.consent_column and policy.consent_column not in fields:
        raise PolicyError(f"consent column {policy.consent_column!r} is not in the table")
    for slot, spec in policy.overrides.items():
        if slot not in DEFAULT_MASKERS:
            raise PolicyError(f"unknown type slot {slot!r}")
        check_masker(spec.name, tuple(spec.args), slot)
    for slot in policy.custom:
        if slot not in DEFAULT_MASKERS:
            raise PolicyError(f"unknown type slot {slot!r}")

    spark = df.sparkSession
    if check_patterns and isinstance(entry_type, T.StringType) and policy.entry.format:
        check_pattern(spark, policy.entry.format)

    resolved = []
    for rule in policy.columns:
        if rule.name in nested:
            resolved.append(_resolve_nested(fields, nested[rule.name], rule, policy))
            continue
        dtype = fields[rule.name].dataType
        slot = slot_of(dtype, rule.type)
        if slot is None:
            if policy.on_unsupported == "refuse":
                raise PolicyError(f"column {rule.name!r} of type {dtype.simpleString()} cannot be masked")
            masker = "suppress" if policy.on_unsupported == "suppress" else None
            resolved.append(ResolvedColumn(rule.name, dtype, None, masker))
            continue
        pattern = rule.format if slot == "date_string" else None
        if slot == "date_string":
            if not pattern:
                raise PolicyError(f"column {rule.name!r} is declared a date but has no pattern")
            if check_patterns:
                check_pattern(spark, pattern)
        if slot in policy.custom:
            resolved.append(ResolvedColumn(rule.name, dtype, slot, custom=policy.custom[slot], pattern=pattern))
            continue
        spec = policy.overrides.get(slot)
        name, args = (spec.name, tuple(spec.args)) if spec else (DEFAULT_MASKERS[slot], ())
        resolved.append(ResolvedColumn(rule.name, dtype, slot, name, args, pattern=pattern))
    return resolved


def _resolve_nested(fields: dict, path: list[str], rule: ColumnRule, policy: Policy) -> ResolvedColumn:
    """Masker of values within a column: that of their type, if it cannot fail."""
    dtype = type_at(fields[path[0]].dataType, path[1:], rule.name)
    slot = slot_of(dtype, rule.type)
    if slot is None or slot in policy.custom:
        raise PolicyError(f"field {rule.name!r} of type {dtype.simpleString()} cannot be masked within its column")
    spec = policy.overrides.get(slot, MaskerSpec(DEFAULT_MASKERS[slot]))
    if spec.name == "truncate":
        raise PolicyError(f"field {rule.name!r} cannot be truncated: failures within a column are not counted")
    pattern = rule.format if slot == "date_string" else None
    if slot == "date_string" and not pattern:
        raise PolicyError(f"field {rule.name!r} is declared a date but has no pattern")
    return ResolvedColumn(path[0], dtype, slot, spec.name, tuple(spec.args), pattern=pattern, path=tuple(path[1:]))


def _masked_within(value: Column, rc: ResolvedColumn, draws: Draws, as_of: dt.date) -> Column:
    name = ".".join((rc.name, *rc.path))

    def masked(leaf: Column, own: Draws) -> Column:
        return F.when(leaf.isNotNull(), MASKERS[rc.masker].fn(leaf, MaskContext(name, rc.dtype, own, as_of, rc.pattern), *rc.args).value)

    return rewritten(value, list(rc.path), draws, masked)


def _custom_value(df: DataFrame, rc: ResolvedColumn, eligible: Column) -> Masked:
    c = F.col(rc.name)
    if isinstance(rc.custom, PythonMasker):
        if rc.custom.return_type != rc.dtype:
            raise PolicyError(f"custom masker for {rc.name!r} returns {rc.custom.return_type.simpleString()}, "
                              f"not {rc.dtype.simpleString()}")
        # Only values of rows being masked reach Python; everything else arrives as NULL
        # and the wrapper never hands NULL to the user function.
        return Masked(python_masker_column(rc.custom, F.when(eligible & c.isNotNull(), c)))
    value = rc.custom(c)
    out_type = df.select(value.alias("v")).schema["v"].dataType
    if out_type != rc.dtype:
        raise PolicyError(f"custom masker for {rc.name!r} returns {out_type.simpleString()}, "
                          f"not {rc.dtype.simpleString()}")
    return Masked(F.when(c.isNotNull(), value))


@dataclass
class MaskedFrame:
    """Result of :func:`mask_frame`.

    ``df`` has exactly the source columns, in source order. ``observation`` (when
    requested) is filled by the first action run on ``df``: ``rows_total``,
    ``rows_expired``, ``rows_masked``, ``rows_undated``, ``cells_in_error`` and
    ``rows_in_error``.
    """

    df: DataFrame
    flagged: DataFrame
    columns: list[ResolvedColumn]
    observation: Observation | None = None
    error_columns: list[str] = field(default_factory=list)

    def metrics(self) -> dict[str, int]:
        if self.observation is None:
            raise RuntimeError("no observation was requested")
        return {k: int(v or 0) for k, v in self.observation.get.items()}


def mask_frame(
    df: DataFrame,
    policy: Policy,
    *,
    mask_all: bool = False,
    observe: bool = False,
    check_patterns: bool = True,
) -> MaskedFrame:
    """Mask the personal columns of the rows a policy selects.

    Rows are selected when expired, when undated and ``policy.mask_undated`` is set, or
    when consent is not true and ``policy.consent_column`` is set; ``mask_all`` treats
    every row as selected. Unlisted columns and unselected rows are untouched; NULL stays
    NULL; every masked column keeps its type.
    """
    resolved = resolve_policy(df, policy, check_patterns=check_patterns)
    for helper in (MASK_FLAG, EXPIRED_FLAG, UNDATED_FLAG):
        if helper in df.columns:
            raise PolicyError(f"the table already has a column named {helper!r}")
    draws = Draws(policy.seed, policy.key)

    expired = F.lit(True) if mask_all else expired_flag(df, policy.entry, policy.as_of)
    undated = undated_flag(df, policy.entry)
    selected = F.lit(True) if mask_all else selection_flag(df, policy)

    flags = [selected.alias(MASK_FLAG), expired.alias(EXPIRED_FLAG), undated.alias(UNDATED_FLAG)]
    flagged = df.select("*", *flags)
    row = F.col(MASK_FLAG)

    values: dict[str, Column] = {}
    inner: dict[str, Column] = {}
    error_cols: list[str] = []
    error_exprs: list[Column] = []
    for i, rc in enumerate(resolved):
        c = F.col(rc.name)
        if rc.masker is None and rc.custom is None:
            continue
        if rc.path:
            inner[rc.name] = _masked_within(inner.get(rc.name, c), rc, draws, policy.as_of)
            values[rc.name] = F.when(row, inner[rc.name]).otherwise(c)
            continue
        if rc.custom is not None:
            m = _custom_value(df, rc, row)
        elif rc.masker == "substitute" and policy.text_engine == "arrow":
            m = Masked(substitute_column(F.when(row, c), draws.row_seed(rc.name, "substitute")))
        else:
            ctx = MaskContext(rc.name, rc.dtype, draws, policy.as_of, rc.pattern)
            m = MASKERS[rc.masker].fn(c, ctx, *rc.args)
        if m.failed is None:
            values[rc.name] = F.when(row, m.value).otherwise(c)
            continue
        err_name = f"{ERROR_PREFIX}{i}"
        failed = row & m.failed
        error_cols.append(err_name)
        error_exprs.append(failed.alias(err_name))
        fallback = c if policy.on_error == "keep" else F.lit(None).cast(rc.dtype)
        values[rc.name] = F.when(~row, c).when(F.col(err_name), fallback).otherwise(m.value)

    for text, sources in policy.mentions.items():
        quoted = without_mentions(F.when(row, F.col(text)), [F.col(name) for name in sources])
        values[text] = F.when(row, quoted).otherwise(F.col(text))

    if error_exprs:
        flagged = flagged.select("*", *error_exprs)

    masked_cols = [values.get(name, F.col(name)).alias(name) for name in df.columns]
    observation = None
    if observe:
        # The masking projection stays next to the scan; the metrics node sits above it,
        # reads the flags, and only the source columns leave it.
        observation = Observation()
        helpers = [F.col(MASK_FLAG), F.col(EXPIRED_FLAG), F.col(UNDATED_FLAG), *map(F.col, error_cols)]
        out = (
            flagged.select(*masked_cols, *helpers)
            .observe(observation, *metric_columns(error_cols))
            .select(*df.columns)
        )
    else:
        out = flagged.select(*masked_cols)
    return MaskedFrame(out, flagged, resolved, observation, error_cols)


def metric_columns(error_cols: list[str]) -> list[Column]:
    """Aggregates over the helper flags of a flagged frame."""
    cells = F.lit(0)
    any_error = F.lit(False)
    for e in error_cols:
        cells = cells + F.col(e).cast("int")
        any_error = any_error | F.col(e)
    return [
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col(EXPIRED_FLAG)).alias("rows_expired"),
        F.count_if(F.col(MASK_FLAG)).alias("rows_masked"),
        F.count_if(F.col(UNDATED_FLAG)).alias("rows_undated"),
        F.count_if(F.col(UNDATED_FLAG) & F.col(MASK_FLAG)).alias("rows_undated_masked"),
        F.coalesce(F.sum(cells), F.lit(0)).cast("bigint").alias("cells_in_error"),
        F.count_if(any_error).alias("rows_in_error"),
    ]


def count_failures(masked: MaskedFrame) -> int:
    """Number of failing cells, computed without collecting any value."""
    if not masked.error_columns:
        return 0
    cells = F.lit(0)
    for e in masked.error_columns:
        cells = cells + F.col(e).cast("int")
    row = masked.flagged.select(F.coalesce(F.sum(cells), F.lit(0)).alias("n")).first()
    return int(row["n"])


def ensure_no_failures(masked: MaskedFrame, policy: Policy) -> None:
    """Under ``on_error='fail'``, stop before anything is written when a cell fails.

    The message names columns only, never a value.
    """
    if policy.on_error != "fail" or not masked.error_columns:
        return
    n = count_failures(masked)
    if n:
        failing = sorted({rc.name for rc in masked.columns if rc.masker == "truncate"})
        raise MaskingFailed(f"{n} cell(s) could not be masked in column(s) {failing}; nothing was written")


class MaskingFailed(RuntimeError):
    """A masker failed under ``on_error='fail'``; raised before any write."""
