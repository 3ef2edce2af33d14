"""Anonymization policies: which columns hold personal data, which column starts the
retention clock, how long data may be kept, and how masked values are drawn.

A policy is plain data. It is validated against a table's schema before any row is
read (:func:`lethe.operators.masking.resolve_policy`), so a wrong column name or an
unsupported type fails the run before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

ON_ERROR_CHOICES = ("null", "keep", "fail")


class PolicyError(ValueError):
    """A policy that cannot be applied to a table; raised before any data is read."""


@dataclass(frozen=True)
class ColumnRule:
    """One personal-data column, or a path to fields within it.

    ``address.street`` is a field of a struct, ``interests[]`` each element of a list and
    ``visits[].place`` a field of each element. A column of that very name comes first.

    ``type`` is the declared type. It only matters for a string column declared
    ``date``: such a column holds dates as text and is masked with a random date
    printed in ``format``. Every other column is masked by its actual type.
    """

    name: str
    type: str | None = None
    format: str | None = None


@dataclass(frozen=True)
class EntryDate:
    """The column that starts the retention clock, and the retention delay in days.

    A date column is used as is, a timestamp by its UTC calendar date, and a string by
    ``format`` when given (the whole value must match) or as an ISO date otherwise.
    The delay may be zero or negative.
    """

    name: str
    delay: int
    type: str | None = None
    format: str | None = None


@dataclass(frozen=True)
class MaskerSpec:
    """A masker chosen by name with constant arguments, used to override a type slot."""

    name: str
    args: tuple[Any, ...] = ()


@dataclass(frozen=True)
class Policy:
    """What to anonymize in one table.

    * ``columns``: personal-data columns, matched case-sensitively.
    * ``entry``: entry-date column and delay; a row expires when its entry date plus the
      delay is on or before ``as_of``. Rows without an entry date never expire unless
      ``mask_undated`` is set.
    * ``seed`` and ``key``: with a key (unique, non-null, unmasked columns), every draw is
      a hash of seed, column name, key and position, so a rerun or a retried task gives
      the same output on any partitioning. Without a key, draws come from ``rand``.
    * ``on_error``: what a cell whose masker fails becomes: ``null``, ``keep`` (the
      original value) or ``fail`` (stop before anything is written).
    * ``overrides``: masker per type slot (see :data:`lethe.functions.maskers.SLOTS`).
    * ``custom``: user masking functions per type slot, ``Column -> Column`` or
      :class:`lethe.functions.maskers.PythonMasker`.
    * ``consent_column``: when set, rows whose consent is not true are masked too.
    * ``masked_through`` and ``arrival``: the ``as_of`` of an earlier run whose output this
      table is, and the column that tells when a row landed. Rows that had expired by then
      and had landed on an earlier day were masked by that run and are left as they are, so
      a daily run only rewrites what is due since, late rows with old entry dates included
      (and, on a partitioned table, only the partitions holding such rows). Counts still
      cover every expired row.
    * ``mentions``: free-text columns, each with the columns whose values may be mentioned in
      it. Where such a text quotes a value of its own row, the quote is crossed out.
    * ``text_engine``: ``native`` runs the letter and digit substitution as Spark
      expressions; ``arrow`` runs it on Arrow batches with NumPy, which is faster on long
      text (same output domain, same reproducibility guarantees).
    """

    columns: tuple[ColumnRule, ...]
    entry: EntryDate
    as_of: dt.date
    seed: int | None = None
    key: tuple[str, ...] = ()
    on_error: str = "null"
    mask_undated: bool = False
    consent_column: str | None = None
    overrides: Mapping[str, MaskerSpec] = field(default_factory=dict)
    custom: Mapping[str, Callable[..., Any]] = field(default_factory=dict)
    on_unsupported: str = "refuse"
    text_engine: str = "native"
    masked_through: dt.date | None = None
    arrival: str | None = None
    mentions: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.text_engine not in ("native", "arrow"):
            raise PolicyError(f"text_engine must be 'native' or 'arrow', got {self.text_engine!r}")
        if self.on_error not in ON_ERROR_CHOICES:
            raise PolicyError(f"on_error must be one of {ON_ERROR_CHOICES}, got {self.on_error!r}")
        if self.on_unsupported not in ("refuse", "suppress", "passthrough"):
            raise PolicyError(f"unknown on_unsupported choice {self.on_unsupported!r}")
        if not isinstance(self.as_of, dt.date) or isinstance(self.as_of, dt.datetime):
            raise PolicyError("as_of must be a datetime.date")
        if self.masked_through is not None and self.masked_through > self.as_of:
            raise PolicyError("masked_through must not be after as_of")
        if self.masked_through is not None and self.arrival is None:
            raise PolicyError("masked_through needs the arrival column, or rows that landed late would stay in clear")
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "key", tuple(self.key))

    def with_as_of(self, as_of: dt.date) -> Policy:
        return replace(self, as_of=as_of)

    @property
    def cutoff(self) -> dt.date:
        """Last entry date that is expired: ``entry + delay <= as_of`` iff ``entry <= cutoff``."""
        return self.as_of - dt.timedelta(days=self.entry.delay)


def make_policy(
    columns: Sequence[str | ColumnRule | Mapping[str, Any]],
    entry: str | EntryDate,
    delay: int | None = None,
    as_of: dt.date | str | None = None,
    **options: Any,
) -> Policy:
    """Build a :class:`Policy` from short forms.

    ``columns`` items may be names, :class:`ColumnRule` objects or mappings with
    ``name``, ``type`` and ``format``. ``entry`` may be a name (then ``delay`` is
    required) or an :class:`EntryDate`.
    """
    rules = []
    for c in columns:
        if isinstance(c, ColumnRule):
            rules.append(c)
        elif isinstance(c, str):
            rules.append(ColumnRule(c))
        else:
            rules.append(ColumnRule(c["name"], c.get("type"), c.get("format")))
    if isinstance(entry, str):
        if delay is None:
            raise PolicyError("a delay in days is required")
        entry = EntryDate(entry, int(delay), options.pop("entry_type", None), options.pop("entry_format", None))
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return Policy(columns=tuple(rules), entry=entry, as_of=as_of, **options)
