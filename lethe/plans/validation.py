"""Checks of policies against the catalog, before and after a run.

* :func:`validate_worklist` reports, for every ready work-list entry, one row per
  entry-date column and per listed column with the first problem found, without reading
  any table data (schemas come from the catalog).
* :func:`verify_anonymized` proves after a run that retained rows are untouched and that
  every masked value lies in its masker's domain, joining input and output on a unique
  key (one shuffle of each side) and aggregating violations per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.entry_dates import check_pattern, utc_date
from lethe.functions.maskers import EARLIEST_DATE, slot_of
from lethe.operators.retention import selection_flag
from lethe.policy import Policy, PolicyError
from lethe.sources.tables import TABLE_NAME

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def _pattern_ok(spark: SparkSession, pattern: str) -> bool:
    try:
        check_pattern(spark, pattern)
        return True
    except PolicyError:
        return False


def validate_worklist(spark: SparkSession, worklist: DataFrame) -> DataFrame:
    """One row per (ready entry, entry or listed column): the column's actual type and the
    first problem among bad_name, missing_table, missing_column, unsupported_type and
    bad_pattern, else ok."""
    # One row per manifest entry: governance metadata, small by nature.
    entries = worklist.where(F.col("status") == "ready").orderBy("id").collect()
    schemas: dict[str, T.StructType | None] = {}
    patterns: dict[str, bool] = {}
    out = []
    for e in entries:
        name = e["table_name"]
        good_name = isinstance(name, str) and bool(TABLE_NAME.match(name))
        if good_name and name not in schemas:
            schemas[name] = spark.table(name).schema if spark.catalog.tableExists(name) else None
        schema = schemas.get(name) if good_name else None
        fields = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
        cols = [(e["entry_column"], "entry", e["entry_type"], e["entry_format"])]
        cols += [(c["name"], "masked", c["type"], c["format"]) for c in e["columns"]]
        for col, role, declared, fmt in cols:
            dtype = fields.get(col)
            if not good_name:
                status = "bad_name"
            elif schema is None:
                status = "missing_table"
            elif dtype is None:
                status = "missing_column"
            elif role == "masked" and slot_of(dtype, declared) is None:
                status = "unsupported_type"
            elif role == "entry" and not isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)):
                status = "unsupported_type"
            elif fmt:
                if fmt not in patterns:
                    patterns[fmt] = _pattern_ok(spark, fmt)
                status = "ok" if patterns[fmt] else "bad_pattern"
            elif role == "entry" and isinstance(dtype, T.StringType):
                status = "bad_pattern"
            else:
                status = "ok"
            out.append((e["id"], col, role, dtype.simpleString() if dtype is not None else None, status))
    return spark.createDataFrame(out, VALIDATION_SCHEMA)


def _string_shape(c: Column, ascii_out: bool) -> Column:
    """Class of each character: letters to 'L', digits to 'D', others kept."""
    if ascii_out:
        return F.regexp_replace(F.regexp_replace(c, "[A-Za-z]", "L"), "[0-9]", "D")
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}", "L"), r"\p{Nd}", "D")


def _in_domain(src: Column, out: Column, dtype: T.DataType, slot: str | None, pattern: str | None,
               as_of: dt.date) -> Column:
    """True when ``out`` is an acceptable masked value of ``src``."""
    null_kept = src.isNull() == out.isNull()
    lo = F.lit(EARLIEST_DATE)
    hi = F.lit(as_of)
    if slot == "string":
        ok = _string_shape(src, False) == _string_shape(out, True)
    elif slot in ("byte", "short", "int"):
        ok = (src >= 0) == (out >= 0)
    elif slot in ("float", "double"):
        ok = (out >= 0) & (out < 1) & ~F.isnan(out)
    elif slot == "decimal":
        ok = (out >= 0) & (out < 1)
    elif slot == "date":
        ok = (out >= lo) & (out < hi)
    elif slot == "timestamp":
        day = utc_date(out) if isinstance(dtype, T.TimestampType) else out.cast("date")
        ok = (day >= lo) & (day < hi) & (F.unix_micros(out.cast("timestamp")) % 1_000_000 == 0)
    elif slot == "date_string":
        d = F.to_date(F.try_to_timestamp(out, F.lit(pattern)))
        ok = (d >= lo) & (d < hi)
    else:
        ok = F.lit(True)
    return null_kept & (src.isNull() | F.coalesce(ok, F.lit(False)))


def _row_checks(original: DataFrame, policy: Policy) -> dict:
    listed = {r.name: r for r in policy.columns}
    fields = {f.name: f.dataType for f in original.schema.fields}
    return {"listed": listed, "fields": fields}


def _exact_report(original: DataFrame, anonymized: DataFrame, policy: Policy, key: list[str]) -> DataFrame:
    """Counts from a full outer join of input and output on the key."""
    info = _row_checks(original, policy)
    listed, fields = info["listed"], info["fields"]
    a = original.select(*[F.col(c).alias(f"i_{c}") for c in original.columns],
                        selection_flag(original, policy).alias("__expired"), F.lit(True).alias("__in"))
    b = anonymized.select(*[F.col(c).alias(f"o_{c}") for c in original.columns], F.lit(True).alias("__out"))
    cond = [a[f"i_{k}"] == b[f"o_{k}"] for k in key]
    joined = a.join(b, cond, "full_outer")
    both = F.col("__in").isNotNull() & F.col("__out").isNotNull()
    retained = both & ~F.col("__expired")
    expired = both & F.col("__expired")
    aggs = [
        F.count_if(F.col("__out").isNull()).alias("rows_missing"),
        F.count_if(F.col("__in").isNull()).alias("rows_extra"),
    ]
    for c in original.columns:
        src, out = F.col(f"i_{c}"), F.col(f"o_{c}")
        same = src.eqNullSafe(out)
        if c in listed:
            rule = listed[c]
            slot = slot_of(fields[c], rule.type)
            bad = ~_in_domain(src, out, fields[c], slot, rule.format, policy.as_of)
        else:
            bad = ~same
        aggs.append(F.count_if(retained & ~same).alias(f"rc_{c}"))
        aggs.append(F.count_if(expired & bad).alias(f"ev_{c}"))
    return _per_column(joined.agg(*aggs), original.columns, listed)


def _per_column(totals: DataFrame, columns: list[str], listed) -> DataFrame:
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in listed).alias("listed"),
            F.col(f"rc_{c}").alias("retained_changed"),
            F.col(f"ev_{c}").alias("expired_violations"),
            F.col("rows_missing"),
            F.col("rows_extra"),
        )
        for c in columns
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def _signature(c: Column, dtype: T.DataType, slot: str | None, pattern: str | None, as_of: dt.date,
               output: bool) -> Column:
    """What a masked value must share with its source: character classes of text, sign
    of small integers, and for the rest only NULL-ness (and, on the output side, being in
    the masker's domain)."""
    if slot == "string":
        return _string_shape(c, output)
    if slot in ("byte", "short", "int"):
        return (c >= 0).cast("string")
    if not output:
        return F.when(c.isNotNull(), F.lit("in-domain"))
    fake_src = F.when(c.isNotNull(), F.lit(0).cast("int"))
    ok = _in_domain(fake_src, c, dtype, slot if slot not in ("byte", "short", "int") else None, pattern, as_of)
    return F.when(c.isNotNull(), F.when(ok, F.lit("in-domain")).otherwise(F.lit("out-of-domain")))


def _fingerprints(df: DataFrame, policy: Policy, key: list[str], columns: list[str], buckets: int,
                  output: bool) -> DataFrame:
    info = _row_checks(df.select(*columns), policy)
    listed, fields = info["listed"], info["fields"]
    keys = [F.col(k) for k in key]
    selected = selection_flag(df, policy)
    sums = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        plain = F.xxhash64(*keys, F.lit(c), F.col(c))
        if c in listed:
            rule = listed[c]
            slot = slot_of(fields[c], rule.type)
            sig = _signature(F.col(c), fields[c], slot, rule.format, policy.as_of, output)
            fp = F.when(selected, F.xxhash64(*keys, F.lit(c), F.lit("masked"), sig)).otherwise(plain)
        else:
            fp = plain
        sums.append(F.sum(fp.cast("decimal(38,0)")).alias(f"fp_{c}"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("__bucket")
    return df.groupBy(bucket).agg(*sums)


def verify_anonymized(
    original: DataFrame, anonymized: DataFrame, policy: Policy, key: Sequence[str], buckets: int = 4096
) -> DataFrame:
    """Per column of ``original``: whether it is listed, retained rows whose value changed,
    masked rows whose value breaks its domain, input keys missing from the output and
    output keys absent from the input. Every count is 0 for a correct run.

    Rows are selected as the masking pass selects them (expired, and undated or
    non-consenting rows when the policy says so). ``key`` must be unique in ``original``.

    Both sides are first reduced to ``buckets`` key buckets of row counts and per-column
    sums of row hashes (values as they are, or for masked values what they must keep:
    character classes, sign, NULL-ness, domain). Only buckets whose fingerprints differ
    are joined row by row, so a correct run shuffles bucket sums, not rows. When the
    policy masks a column the row selection depends on, the rows are joined in full.
    """
    key = list(key)
    columns = list(original.columns)
    listed = {r.name for r in policy.columns}
    selection_cols = {policy.entry.name} | ({policy.consent_column} if policy.consent_column else set())
    if selection_cols & listed:
        return _exact_report(original, anonymized, policy, key)
    out = anonymized.select(*columns)
    left = _fingerprints(original, policy, key, columns, buckets, output=False)
    right = _fingerprints(out, policy, key, columns, buckets, output=True)
    fp_cols = ["rows"] + [f"fp_{c}" for c in columns]
    l_ = left.select("__bucket", *[F.col(c).alias(f"l_{c}") for c in fp_cols])
    r_ = right.select("__bucket", *[F.col(c).alias(f"r_{c}") for c in fp_cols])
    differ = F.lit(False)
    for c in fp_cols:
        differ = differ | ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    # At most ``buckets`` values: the key buckets whose fingerprints disagree.
    bad = [r["__bucket"] for r in l_.join(r_, "__bucket", "full_outer").where(differ).select("__bucket").collect()]
    if not bad:
        zeros = original.sparkSession.range(1).select(
            F.lit(0).cast("bigint").alias("rows_missing"),
            F.lit(0).cast("bigint").alias("rows_extra"),
            *[F.lit(0).cast("bigint").alias(f"rc_{c}") for c in columns],
            *[F.lit(0).cast("bigint").alias(f"ev_{c}") for c in columns],
        )
        return _per_column(zeros, columns, {r.name: r for r in policy.columns})
    in_bad = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).isin(bad)
    return _exact_report(original.where(in_bad), out.where(in_bad), policy, key)


def assert_verified(report: DataFrame) -> None:
    """Raise when any count of a :func:`verify_anonymized` report is not 0."""
    bad = report.where(
        (F.col("retained_changed") != 0) | (F.col("expired_violations") != 0)
        | (F.col("rows_missing") != 0) | (F.col("rows_extra") != 0)
    ).select("column_name").collect()
    if bad:
        raise AssertionError(f"anonymization check failed for column(s) {[r.column_name for r in bad]}")
