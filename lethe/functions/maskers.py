"""Type-preserving maskers as native Spark column expressions.

Every masker takes the column to mask and a :class:`MaskContext` and returns a
:class:`Masked` pair: the replacement value (same Spark type, NULL for NULL input)
and an optional failure predicate. A failing cell is handled by the policy's
``on_error`` choice; NULL is never a failure.

Maskers are grouped by *type slot*: the slot of a column follows its actual Spark
type, except a string column declared ``date``, which uses the ``date_string`` slot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.draws import Draws
from lethe.policy import PolicyError

# The 52 ASCII letters a letter may become, and the 10 ASCII digits a digit may become.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_DIGITS = "0123456789"

# Random dates and timestamps lie in [EARLIEST_DATE, as_of).
EARLIEST_DATE = dt.date(1920, 1, 1)
_EPOCH = dt.date(1970, 1, 1)

SLOTS = (
    "string",
    "byte",
    "short",
    "int",
    "long",
    "float",
    "double",
    "decimal",
    "date",
    "timestamp",
    "date_string",
)


@dataclass(frozen=True)
class MaskContext:
    """What a masker may know about the cell it replaces (never its value)."""

    column: str
    dtype: T.DataType
    draws: Draws
    as_of: dt.date
    pattern: str | None = None


@dataclass(frozen=True)
class Masked:
    value: Column
    failed: Column | None = None


# ---------------------------------------------------------------------------
# String maskers


def suppress(c: Column, ctx: MaskContext) -> Masked:
    """NULL of the column's type."""
    return Masked(F.lit(None).cast(ctx.dtype))


def _check_char(ch: Any) -> str:
    if not isinstance(ch, str) or len(ch) != 1:
        raise PolicyError("set_to takes exactly one character")
    return ch


def set_to(c: Column, ctx: MaskContext, ch: str = " ") -> Masked:
    """Every character, punctuation included, replaced by ``ch``; code-point length kept."""
    ch = _check_char(ch)
    return Masked(F.when(c.isNotNull(), F.repeat(F.lit(ch), F.length(c))))


def blank(c: Column, ctx: MaskContext) -> Masked:
    return set_to(c, ctx, " ")


def x_out(c: Column, ctx: MaskContext) -> Masked:
    return set_to(c, ctx, "X")


def truncate(c: Column, ctx: MaskContext, size: int) -> Masked:
    """First ``size`` code points; a shorter value (empty included) is a failure.

    A value of exactly ``size`` characters is kept whole, so truncating twice is the
    same as truncating once.
    """
    if not isinstance(size, int) or isinstance(size, bool) or size < 0:
        raise PolicyError("truncate takes one non-negative integer size")
    return Masked(F.substring(c, 1, size), c.isNotNull() & (F.length(c) < F.lit(size)))


def substitute(c: Column, ctx: MaskContext) -> Masked:
    """Per code point: a Unicode letter becomes one of the 52 ASCII letters, a Unicode
    decimal digit one of 0-9, anything else stays in place. One draw per position."""
    draws, name = ctx.draws, ctx.column

    def per_char(ch: Column, i: Column) -> Column:
        letter = F.substring(F.lit(ASCII_LETTERS), draws.uniform(52, name, i, "letter").cast("int") + F.lit(1), 1)
        digit = F.substring(F.lit(ASCII_DIGITS), draws.uniform(10, name, i, "digit").cast("int") + F.lit(1), 1)
        # ASCII is classified with plain comparisons; only other characters need the
        # Unicode letter and digit classes.
        ascii_letter = ((ch >= F.lit("a")) & (ch <= F.lit("z"))) | ((ch >= F.lit("A")) & (ch <= F.lit("Z")))
        ascii_digit = (ch >= F.lit("0")) & (ch <= F.lit("9"))
        return (
            F.when(ascii_letter, letter)
            .when(ascii_digit, digit)
            .when(ch < F.lit("\u0080"), ch)
            .when(ch.rlike(r"^\p{L}$"), letter)
            .when(ch.rlike(r"^\p{Nd}$"), digit)
            .otherwise(ch)
        )

    return Masked(F.array_join(F.transform(F.split(c, ""), per_char), ""))


# ---------------------------------------------------------------------------
# Numeric maskers


def _same_sign(c: Column, ctx: MaskContext, bits: int, spark_type: str) -> Masked:
    r = ctx.draws.uniform(1 << bits, ctx.column)
    value = F.when(c >= 0, r).when(c < 0, F.lit(-1) - r)
    return Masked(value.cast(spark_type))


def random_byte(c: Column, ctx: MaskContext) -> Masked:
    """A random tinyint of the input's sign: [0, 127] or [-128, -1]."""
    return _same_sign(c, ctx, 7, "tinyint")


def random_short(c: Column, ctx: MaskContext) -> Masked:
    return _same_sign(c, ctx, 15, "smallint")


def random_int(c: Column, ctx: MaskContext) -> Masked:
    return _same_sign(c, ctx, 31, "int")


def random_long(c: Column, ctx: MaskContext) -> Masked:
    """A random bigint over the whole range, independent of the input."""
    return Masked(F.when(c.isNotNull(), ctx.draws.bits64(ctx.column)))


def random_float(c: Column, ctx: MaskContext) -> Masked:
    """A random float in [0, 1) (24 random bits, so it never rounds up to 1)."""
    r = ctx.draws.uniform(1 << 24, ctx.column) / F.lit(float(1 << 24))
    return Masked(F.when(c.isNotNull(), r.cast("float")))


def random_double(c: Column, ctx: MaskContext) -> Masked:
    """A random double in [0, 1) with 53 random bits."""
    return Masked(F.when(c.isNotNull(), ctx.draws.unit_double(ctx.column)))


def random_decimal(c: Column, ctx: MaskContext) -> Masked:
    """A random value in [0, 1) at the column's scale; precision and scale kept."""
    dtype = ctx.dtype
    if not isinstance(dtype, T.DecimalType):
        raise PolicyError("random_decimal applies to decimal columns")
    if dtype.scale == 0:
        return Masked(F.when(c.isNotNull(), F.lit(0).cast(dtype)))
    # A draw gives at most 15 digits evenly.
    sizes = [min(15, dtype.scale - done) for done in range(0, dtype.scale, 15)]
    drawn = [ctx.draws.uniform(10**n, ctx.column, lane) for lane, n in enumerate(sizes)]
    text = F.concat(F.lit("0."), *(F.lpad(r.cast("string"), n, "0") for r, n in zip(drawn, sizes, strict=True)))
    return Masked(F.when(c.isNotNull(), text.cast(dtype)))


# ---------------------------------------------------------------------------
# Date and time maskers


def _day_span(as_of: dt.date) -> int:
    span = (as_of - EARLIEST_DATE).days
    if span <= 0:
        raise PolicyError(f"as_of must be after {EARLIEST_DATE.isoformat()}")
    return span


def _random_day(ctx: MaskContext) -> Column:
    return F.date_add(F.lit(EARLIEST_DATE), ctx.draws.uniform(_day_span(ctx.as_of), ctx.column, "day").cast("int"))


def _random_wall_clock(ctx: MaskContext) -> Column:
    """A whole-second timestamp without time zone, date in [EARLIEST_DATE, as_of).

    One draw of seconds added to midnight of the earliest date, so every field of the
    result comes from the same draw.
    """
    seconds = ctx.draws.uniform(_day_span(ctx.as_of) * 86_400, ctx.column, "wall_clock")
    start = F.lit(f"{EARLIEST_DATE.isoformat()} 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, start)


def random_date(c: Column, ctx: MaskContext) -> Masked:
    """A random date in [1920-01-01, as_of), independent of the input."""
    return Masked(F.when(c.isNotNull(), _random_day(ctx)))


def random_timestamp(c: Column, ctx: MaskContext) -> Masked:
    """A random whole-second timestamp whose UTC date lies in [1920-01-01, as_of).

    A timestamp with time zone is built from epoch seconds, so its UTC date is in range
    whatever the session time zone; a timestamp without time zone stays one.
    """
    if isinstance(ctx.dtype, T.TimestampNTZType):
        return Masked(F.when(c.isNotNull(), _random_wall_clock(ctx)))
    lo = (EARLIEST_DATE - _EPOCH).days * 86_400
    seconds = ctx.draws.uniform(_day_span(ctx.as_of) * 86_400, ctx.column, "instant")
    return Masked(F.when(c.isNotNull(), F.timestamp_seconds(F.lit(lo) + seconds)))


def random_date_string(c: Column, ctx: MaskContext, pattern: str | None = None) -> Masked:
    """A random whole-second time printed with the column's pattern; the input is
    never parsed, so any non-null text, valid or not, is replaced."""
    pattern = pattern or ctx.pattern
    if not pattern:
        raise PolicyError(f"column {ctx.column!r} is declared a date string but has no pattern")
    return Masked(F.when(c.isNotNull(), F.date_format(_random_wall_clock(ctx), pattern)))


# ---------------------------------------------------------------------------
# Registry


@dataclass(frozen=True)
class MaskerDef:
    fn: Callable[..., Masked]
    n_args: int
    slots: tuple[str, ...]


_TEXT = ("string", "date_string")

MASKERS: dict[str, MaskerDef] = {
    "suppress": MaskerDef(suppress, 0, SLOTS),
    "set_to": MaskerDef(set_to, 1, _TEXT),
    "blank": MaskerDef(blank, 0, _TEXT),
    "x": MaskerDef(x_out, 0, _TEXT),
    "truncate": MaskerDef(truncate, 1, _TEXT),
    "substitute": MaskerDef(substitute, 0, _TEXT),
    "random_byte": MaskerDef(random_byte, 0, ("byte",)),
    "random_short": MaskerDef(random_short, 0, ("short",)),
    "random_int": MaskerDef(random_int, 0, ("int",)),
    "random_long": MaskerDef(random_long, 0, ("long",)),
    "random_float": MaskerDef(random_float, 0, ("float",)),
    "random_double": MaskerDef(random_double, 0, ("double",)),
    "random_decimal": MaskerDef(random_decimal, 0, ("decimal",)),
    "random_date": MaskerDef(random_date, 0, ("date",)),
    "random_timestamp": MaskerDef(random_timestamp, 0, ("timestamp",)),
    "random_date_string": MaskerDef(random_date_string, 0, ("date_string",)),
}

# Default masker of each type slot.
DEFAULT_MASKERS: dict[str, str] = {
    "string": "substitute",
    "byte": "random_byte",
    "short": "random_short",
    "int": "random_int",
    "long": "random_long",
    "float": "random_float",
    "double": "random_double",
    "decimal": "random_decimal",
    "date": "random_date",
    "timestamp": "random_timestamp",
    "date_string": "random_date_string",
}


def slot_of(dtype: T.DataType, declared: str | None = None) -> str | None:
    """Type slot of a column, or None when its type cannot be masked."""
    if isinstance(dtype, T.StringType):
        if declared is not None and declared.strip().lower() == "date":
            return "date_string"
        return "string"
    for spark_type, slot in (
        (T.ByteType, "byte"),
        (T.ShortType, "short"),
        (T.IntegerType, "int"),
        (T.LongType, "long"),
        (T.FloatType, "float"),
        (T.DoubleType, "double"),
        (T.DecimalType, "decimal"),
        (T.DateType, "date"),
        (T.TimestampType, "timestamp"),
        (T.TimestampNTZType, "timestamp"),
    ):
        if isinstance(dtype, spark_type):
            return slot
    return None


def check_masker(name: str, args: tuple[Any, ...], slot: str) -> MaskerDef:
    """Validate a masker choice for a slot before any data is touched."""
    if name not in MASKERS:
        raise PolicyError(f"unknown masker {name!r}; known: {sorted(MASKERS)}")
    d = MASKERS[name]
    if len(args) != d.n_args:
        raise PolicyError(f"masker {name!r} takes {d.n_args} argument(s), got {len(args)}")
    if slot not in d.slots:
        raise PolicyError(f"masker {name!r} does not apply to the {slot} slot")
    if name == "set_to":
        _check_char(args[0])
    if name == "truncate" and (not isinstance(args[0], int) or isinstance(args[0], bool) or args[0] < 0):
        raise PolicyError("truncate takes one non-negative integer size")
    return d


@dataclass(frozen=True)
class PythonMasker:
    """A user masking function written in Python, run as an Arrow-batched pandas UDF.

    ``fn`` maps one non-null value to its replacement; ``return_type`` must equal the
    column's type. The function only ever sees non-null values of rows being masked.
    """

    fn: Callable[[Any], Any]
    return_type: T.DataType


def python_masker_column(m: PythonMasker, arg: Column) -> Column:
    """Apply a :class:`PythonMasker` to ``arg`` (already NULL outside masked rows)."""
    import pandas as pd

    fn = m.fn

    def apply(values: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(values), index=values.index, dtype=object)
        present = values.notna()
        if present.any():
            out[present] = [fn(v) for v in values[present]]
        return out

    # Real (not postponed) annotations tell Spark this is a series-to-series function.
    apply.__annotations__ = {"values": pd.Series, "return": pd.Series}
    apply = F.pandas_udf(apply, m.return_type)

    return apply(arg)
