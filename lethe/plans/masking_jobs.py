"""Masking jobs over a member data-lake folder, before anything is written.

Each job takes a Spark session and the lake folder (one ``<table>.parquet`` per table)
and returns a DataFrame; nothing here writes. They show and check what an anonymization
run would do: which rows expire, how entry dates are read, what each masker produces,
and the masked table itself under the standard policies and their variants. All of them
are a single narrow pass over the scan (no shuffle).

Constants ending in ``_SQL`` state, in plain SQL over the same tables, what the
deterministic jobs return; the test suite compares both.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.entry_dates import check_pattern, entry_date, iso_date, pattern_date, utc_date
from lethe.functions.sql import register_sql_maskers
from lethe.operators.masking import mask_frame
from lethe.operators.preview import masker_preview
from lethe.operators.retention import retention_expired, retention_retained
from lethe.plans.policies import (
    DEFAULT_AS_OF,
    TICKET_DATE_PATTERN,
    member_records_policy,
)
from lethe.policy import ColumnRule, EntryDate, MaskerSpec, Policy
from lethe.sources.lake import lake_table


def _records(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lake_table(spark, lake_dir, "member_records")


def _preview(spark, lake_dir, column, masker, args=(), **kw) -> DataFrame:
    return masker_preview(_records(spark, lake_dir), ["record_id"], column, masker, args, as_of=DEFAULT_AS_OF, **kw)


# ---------------------------------------------------------------------------
# One masker at a time, every row of member_records


def preview_byte_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """household_size masked by a random tinyint of the same sign."""
    return _preview(spark, lake_dir, "household_size", "random_byte")


def preview_short_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """loyalty_tier masked by a random smallint of the same sign."""
    return _preview(spark, lake_dir, "loyalty_tier", "random_short")


def preview_int_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """postcode masked by a random int of the same sign."""
    return _preview(spark, lake_dir, "postcode", "random_int")


def preview_long_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """card_number masked by a random bigint over the whole range."""
    return _preview(spark, lake_dir, "card_number", "random_long")


def preview_float_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """score masked by a random float in [0, 1)."""
    return _preview(spark, lake_dir, "score", "random_float")


def preview_double_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """balance masked by a random double in [0, 1)."""
    return _preview(spark, lake_dir, "balance", "random_double")


def preview_decimal_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """credit_limit masked by a random decimal(12,2) in [0, 1)."""
    return _preview(spark, lake_dir, "credit_limit", "random_decimal")


def preview_suppression(spark: SparkSession, lake_dir: str) -> DataFrame:
    """email replaced by a NULL string."""
    return _preview(spark, lake_dir, "email", "suppress")


def preview_set_to(spark: SparkSession, lake_dir: str, ch: str = "_") -> DataFrame:
    """full_name with every character replaced by ``ch``."""
    return _preview(spark, lake_dir, "full_name", "set_to", (ch,))


def preview_blank(spark: SparkSession, lake_dir: str) -> DataFrame:
    """phone with every character replaced by a space."""
    return _preview(spark, lake_dir, "phone", "blank")


def preview_x(spark: SparkSession, lake_dir: str) -> DataFrame:
    """email with every character replaced by 'X'."""
    return _preview(spark, lake_dir, "email", "x")


def preview_truncate(spark: SparkSession, lake_dir: str, size: int = 7) -> DataFrame:
    """full_name cut to its first ``size`` characters; shorter values fail and become NULL."""
    return _preview(spark, lake_dir, "full_name", "truncate", (size,), failed_column="failed")


def preview_substitute(spark: SparkSession, lake_dir: str) -> DataFrame:
    """full_name with letters and digits replaced by random ASCII ones."""
    return _preview(spark, lake_dir, "full_name", "substitute")


def preview_date_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """birth_date replaced by a random date in [1920-01-01, as_of)."""
    return _preview(spark, lake_dir, "birth_date", "random_date")


def preview_timestamp_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """last_login replaced by a random whole-second timestamp in [1920-01-01, as_of)."""
    return _preview(spark, lake_dir, "last_login", "random_timestamp")


def preview_date_string_masking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """birth_date_text replaced by a random date printed ``yyyy-MM-dd``; never parsed."""
    return _preview(
        spark, lake_dir, "birth_date_text", "random_date_string", declared="date", pattern="yyyy-MM-dd"
    )


def error_policy_outcomes(spark: SparkSession, lake_dir: str, size: int = 7) -> DataFrame:
    """full_name truncated to ``size`` characters under both error choices.

    ``as_null`` is what a failing (too short) value becomes by default, ``as_keep`` what it
    becomes when failures keep their value.
    """
    records = _records(spark, lake_dir)
    as_null = masker_preview(records, ["record_id"], "full_name", "truncate", (size,), as_of=DEFAULT_AS_OF)
    c = F.col("full_name")
    ok = F.length(c) >= F.lit(size)
    return as_null.select(
        "record_id",
        "full_name",
        F.col("masked").alias("as_null"),
        F.when(ok, F.substring(c, 1, size)).otherwise(c).alias("as_keep"),
    )


MASK_SET_TO_SQL = """
SELECT record_id, full_name, repeat('_', length(full_name)) AS masked FROM member_records
"""
MASK_BLANK_SQL = """
SELECT record_id, phone, repeat(' ', length(phone)) AS masked FROM member_records
"""
MASK_X_SQL = """
SELECT record_id, email, repeat('X', length(email)) AS masked FROM member_records
"""
MASK_SUPPRESS_SQL = """
SELECT record_id, email, CAST(NULL AS VARCHAR) AS masked FROM member_records
"""
MASK_TRUNCATE_SQL = """
SELECT record_id, full_name,
       CASE WHEN length(full_name) >= 7 THEN substring(full_name, 1, 7) END AS masked,
       coalesce(length(full_name) < 7, false) AS failed
FROM member_records
"""
MASK_ERROR_POLICY_SQL = """
SELECT record_id, full_name,
       CASE WHEN length(full_name) >= 7 THEN substring(full_name, 1, 7) END AS as_null,
       CASE WHEN length(full_name) >= 7 THEN substring(full_name, 1, 7) ELSE full_name END AS as_keep
FROM member_records
"""


# ---------------------------------------------------------------------------
# Entry dates and retention


def entry_days_of_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Entry dates read three ways: a date column, a timestamp's UTC date, ISO text."""
    r = _records(spark, lake_dir)
    return r.select(
        "record_id",
        F.col("creation_date").alias("creation_day"),
        utc_date(F.col("last_login")).alias("login_day"),
        iso_date(F.col("birth_date_text")).alias("birth_day"),
    )


def ticket_entry_days(spark: SparkSession, lake_dir: str, pattern: str = TICKET_DATE_PATTERN) -> DataFrame:
    """ticket_log's text entry date parsed with ``pattern``; non-matching text gives NULL."""
    check_pattern(spark, pattern)
    t = lake_table(spark, lake_dir, "ticket_log")
    return t.select("log_id", pattern_date(F.col("date"), pattern).alias("entry_day"))


def expired_records(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, delay: int = 365) -> DataFrame:
    """member_records rows past retention: record_id and creation_date."""
    r = _records(spark, lake_dir)
    return retention_expired(r, EntryDate("creation_date", delay), as_of).select("record_id", "creation_date")


def retained_records(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, delay: int = 365) -> DataFrame:
    """member_records rows still within retention, undated rows included."""
    r = _records(spark, lake_dir)
    return retention_retained(r, EntryDate("creation_date", delay), as_of).select("record_id", "creation_date")


def count_expired_records(spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF, delay: int = 365) -> DataFrame:
    """One row: member_records rows a policy expires at ``as_of``, and all rows."""
    r = _records(spark, lake_dir)
    cutoff = as_of - dt.timedelta(days=delay)
    return r.agg(
        F.count_if(F.col("creation_date") <= F.lit(cutoff)).alias("rows_expired"),
        F.count(F.lit(1)).alias("rows_total"),
    )


def count_truncation_errors(spark: SparkSession, lake_dir: str, size: int = 7) -> DataFrame:
    """Failed cells and rows when full_name and email of expired rows are truncated."""
    policy = Policy(
        (ColumnRule("full_name"), ColumnRule("email")),
        EntryDate("creation_date", 365),
        DEFAULT_AS_OF,
        overrides={"string": MaskerSpec("truncate", (size,))},
    )
    m = mask_frame(_records(spark, lake_dir), policy)
    cells = F.lit(0)
    any_error = F.lit(False)
    for e in m.error_columns:
        cells = cells + F.col(e).cast("bigint")
        any_error = any_error | F.col(e)
    return m.flagged.agg(
        F.coalesce(F.sum(cells), F.lit(0)).cast("bigint").alias("cells_in_error"),
        F.count_if(any_error).alias("rows_in_error"),
    )


ENTRY_DATE_NATIVE_SQL = r"""
SELECT record_id,
       creation_date AS creation_day,
       CAST(timezone('UTC', last_login) AS DATE) AS login_day,
       CASE WHEN regexp_full_match(trim(birth_date_text),
                 '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
            THEN TRY_CAST(substr(trim(birth_date_text), 1, 10) AS DATE) END AS birth_day
FROM member_records
"""
ENTRY_DATE_PATTERN_SQL = """
SELECT log_id, CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS entry_day FROM ticket_log
"""
RETENTION_EXPIRED_SQL = """
SELECT record_id, creation_date FROM member_records WHERE creation_date + 365 <= DATE '2024-02-01'
"""
RETENTION_RETAINED_SQL = """
SELECT record_id, creation_date FROM member_records
WHERE creation_date IS NULL OR creation_date + 365 > DATE '2024-02-01'
"""
COUNT_ANONYMIZED_SQL = """
SELECT count(*) FILTER (WHERE creation_date + 365 <= DATE '2024-02-01') AS rows_expired,
       count(*) AS rows_total
FROM member_records
"""
COUNT_ERRORS_SQL = """
WITH e AS (
  SELECT CAST(coalesce(full_name IS NOT NULL AND length(full_name) < 7, false) AS BIGINT) AS f1,
         CAST(coalesce(email IS NOT NULL AND length(email) < 7, false) AS BIGINT) AS f2
  FROM member_records WHERE creation_date + 365 <= DATE '2024-02-01'
)
SELECT coalesce(sum(f1 + f2), 0) AS cells_in_error,
       count(*) FILTER (WHERE f1 + f2 > 0) AS rows_in_error
FROM e
"""


# ---------------------------------------------------------------------------
# The masked table under the standard policy and its variants


def mask_all_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """member_records with every listed column masked in every row (type-driven maskers)."""
    return mask_frame(_records(spark, lake_dir), member_records_policy(), mask_all=True).df


def masked_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """member_records as the standard policy would rewrite it: expired rows masked,
    source columns only, in source order."""
    return mask_frame(_records(spark, lake_dir), member_records_policy()).df


def masked_records_entry_listed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The standard policy with the entry date itself listed; expiry is decided once on
    the original dates, so every input row comes out exactly once."""
    base = member_records_policy()
    policy = replace(base, columns=base.columns + (ColumnRule("creation_date"),))
    return mask_frame(_records(spark, lake_dir), policy).df


def masked_records_with_consent(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows masked when expired or when consent is not true."""
    policy = member_records_policy(consent_column="consent")
    return mask_frame(_records(spark, lake_dir), policy).df


def masked_records_with_overrides(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Strings set to '#', dates suppressed; every other slot keeps its default masker."""
    policy = member_records_policy(
        overrides={"string": MaskerSpec("set_to", ("#",)), "date": MaskerSpec("suppress")}
    )
    return mask_frame(_records(spark, lake_dir), policy).df


def masked_nested_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Street, postcode and interests of expired member_records masked within their columns."""
    listed = tuple(map(ColumnRule, ("address.street", "address.zip", "interests[]")))
    policy = replace(member_records_policy(), columns=listed)
    return mask_frame(_records(spark, lake_dir), policy).df.select("record_id", "address", "interests")


def redact_with_length(v: Column) -> Column:
    """Example user masker: 'REDACTED-' followed by the value's length in characters."""
    return F.concat(F.lit("REDACTED-"), F.length(v).cast("string"))


def masked_records_with_custom_masker(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A user function masks every listed string column; other slots keep their defaults."""
    policy = member_records_policy(custom={"string": redact_with_length})
    return mask_frame(_records(spark, lake_dir), policy).df


def records_through_sql_maskers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every masker called as a SQL function over member_records."""
    records = _records(spark, lake_dir)
    dec = records.schema["credit_limit"].dataType
    register_sql_maskers(spark, dt.date.today(), dec if isinstance(dec, T.DecimalType) else None)
    view = f"member_records_{uuid.uuid4().hex[:12]}"
    records.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT record_id,
               anonymizeString(full_name) AS s,
               anonymizeByte(household_size) AS b,
               anonymizeShort(loyalty_tier) AS sh,
               anonymizeInt(postcode) AS i,
               anonymizeLong(card_number) AS l,
               anonymizeFloat(score) AS f,
               anonymizeDouble(balance) AS d,
               anonymizeBigDecimal(credit_limit) AS bd,
               anonymizeDate(birth_date) AS dt,
               anonymizeTimestamp(last_login) AS ts,
               anonymizeDateString(birth_date_text, 'yyyy-MM-dd') AS ds
        FROM {view}
        """
    )


def entry_day_column(df: DataFrame, policy: Policy) -> Column:
    """Calendar entry date of each row under ``policy``."""
    f = df.schema[policy.entry.name]
    return entry_date(F.col(policy.entry.name), f.dataType, policy.entry.format)

