"""Retention predicates: which rows have outlived their retention period.

A row is *expired* when its entry date plus the delay is on or before ``as_of``
(inclusive, whole days). A row whose entry date is missing or unparseable is *undated*
and never expires, unless the policy asks to mask undated rows. The *retained* rows are
all the others, undated rows included, so expired and retained rows partition the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.functions.entry_dates import entry_date, expired_predicate
from lethe.policy import EntryDate, PolicyError


def _entry_field(df: DataFrame, entry: EntryDate):
    fields = {f.name: f for f in df.schema.fields}
    if entry.name not in fields:
        raise PolicyError(f"entry-date column {entry.name!r} is not in the table")
    return fields[entry.name]


def expired_flag(df: DataFrame, entry: EntryDate, as_of: dt.date) -> Column:
    """Boolean column: the row's retention period has run out (NULL entry gives false)."""
    f = _entry_field(df, entry)
    cutoff = as_of - dt.timedelta(days=entry.delay)
    return F.coalesce(expired_predicate(F.col(entry.name), f.dataType, entry.format, cutoff), F.lit(False))


def undated_flag(df: DataFrame, entry: EntryDate) -> Column:
    """Boolean column: the entry date is missing or cannot be read as a date."""
    f = _entry_field(df, entry)
    return entry_date(F.col(entry.name), f.dataType, entry.format).isNull()


def retention_expired(df: DataFrame, entry: EntryDate, as_of: dt.date) -> DataFrame:
    """Rows whose retention period has run out at ``as_of``."""
    f = _entry_field(df, entry)
    cutoff = as_of - dt.timedelta(days=entry.delay)
    return df.where(expired_predicate(F.col(entry.name), f.dataType, entry.format, cutoff))


def retention_retained(df: DataFrame, entry: EntryDate, as_of: dt.date) -> DataFrame:
    """Rows still within their retention period, rows without an entry date included."""
    return df.where(~expired_flag(df, entry, as_of))


def consenting_persons(records: DataFrame, person: str, consent: str, recorded: str) -> DataFrame:
    """One column ``person``, with each person whose latest record gives consent.

    If several records share the latest time, all must. Records are combined before the
    shuffle, so a person with very many of them is no heavier than others.
    """
    given = records.where(F.col(person).isNotNull()).groupBy(person, recorded).agg(F.bool_and(~consent_missing(F.col(consent))).alias("given"))
    latest = given.groupBy(person).agg(F.max_by("given", recorded).alias("given"))
    return latest.where("given").select(F.col(person).alias("person"))


def consent_missing(consent: Column) -> Column:
    """Rows whose consent is not true (false or NULL)."""
    return ~F.coalesce(consent, F.lit(False))


def selection_flag(df: DataFrame, policy) -> Column:
    """Rows a policy masks: expired (and not masked by the run at ``masked_through`` when
    that is set), plus undated rows when ``mask_undated`` is set and rows without consent
    when ``consent_column`` is set."""
    selected = expired_flag(df, policy.entry, policy.as_of)
    if policy.masked_through is not None:
        # That run saw what had landed before its day; a row without an arrival may be new.
        landed = expired_flag(df, EntryDate(policy.arrival, 1), policy.masked_through)
        selected = selected & ~(landed & expired_flag(df, policy.entry, policy.masked_through))
    if policy.mask_undated:
        selected = selected | undated_flag(df, policy.entry)
    if policy.consent_column:
        selected = selected | consent_missing(F.col(policy.consent_column))
    return selected
