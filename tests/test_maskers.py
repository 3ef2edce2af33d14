"""Maskers: exact outputs of the deterministic ones, output domains of the random ones on
small rows that include extremes, NULL, NaN, empty text and non-Latin letters, and
reproducibility of keyed draws."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.maskers import ASCII_DIGITS, ASCII_LETTERS
from lethe.operators.masking import mask_frame
from lethe.operators.preview import masker_preview
from lethe.policy import ColumnRule, EntryDate, MaskerSpec, Policy, PolicyError

AS_OF = dt.date(2024, 2, 1)

SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("byte_value", T.ByteType()),
        T.StructField("short_value", T.ShortType()),
        T.StructField("int_value", T.IntegerType()),
        T.StructField("long_value", T.LongType()),
        T.StructField("float_value", T.FloatType()),
        T.StructField("double_value", T.DoubleType()),
        T.StructField("decimal_value", T.DecimalType(12, 2)),
        T.StructField("timestamp_value", T.TimestampType()),
        T.StructField("date_value", T.DateType()),
        T.StructField("date_string_value", T.StringType()),
        T.StructField("creation_date", T.DateType()),
    ]
)

# Made-up rows for the tests: extremes, zero, negatives, NaN, empty and non-Latin text.
ROWS = [
    (1, "Zoë Ünal-Ørsted 42", 55, 55, 55, 55, 53.099998474121094, 55.0, Decimal("55.00"),
     dt.datetime(2020, 5, 1, 10, 0, tzinfo=dt.timezone.utc), dt.date(1980, 1, 1), "1980-01-01", dt.date(2020, 1, 1)),
    (2, None, None, None, None, None, None, None, None, None, None, None, None),
    (3, "", -128, -32768, -2147483648, -9223372036854775808, float("nan"), float("-inf"),
     Decimal("-9999999999.99"), dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc), dt.date(1900, 1, 1), "30/02/2001",
     dt.date(2010, 1, 1)),
    (4, "王小明 😀 ٣٤", 127, 32767, 2147483647, 9223372036854775807, 3.4028234663852886e38, 1.7976931348623157e308,
     Decimal("9999999999.99"), dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc), dt.date(2024, 1, 31),
     "unknown", dt.date(2023, 1, 1)),
    (5, "  padded\ttext\n", 0, 0, 0, 0, -0.0, 0.0, Decimal("0.00"), None, None, "", dt.date(2023, 2, 2)),
]

LISTED = (
    ColumnRule("name"), ColumnRule("byte_value"), ColumnRule("short_value"), ColumnRule("int_value"),
    ColumnRule("long_value"), ColumnRule("float_value"), ColumnRule("double_value"), ColumnRule("decimal_value"),
    ColumnRule("timestamp_value"), ColumnRule("date_value"), ColumnRule("date_string_value", "date", "yyyy-MM-dd"),
)


@pytest.fixture(scope="module")
def all_types(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _shape(s: str, ascii_out: bool) -> str:
    out = []
    for ch in s:
        if ascii_out:
            out.append("L" if ch in ASCII_LETTERS else "D" if ch in ASCII_DIGITS else ch)
        else:
            cat = unicodedata.category(ch)
            out.append("L" if cat.startswith("L") else "D" if cat == "Nd" else ch)
    return "".join(out)


def check_domain(src, out, field: T.StructField) -> None:
    """Assert ``out`` is an acceptable masked value of ``src``."""
    if src is None:
        assert out is None, field.name
        return
    assert out is not None, field.name
    t = field.dataType
    if field.name == "date_string_value":
        d = dt.date.fromisoformat(out)
        assert dt.date(1920, 1, 1) <= d < AS_OF and len(out) == 10
    elif isinstance(t, T.StringType):
        assert len(out) == len(src)
        assert _shape(src, False) == _shape(out, True)
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType)):
        assert (src >= 0) == (out >= 0)
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        assert not math.isnan(out) and 0 <= out < 1
    elif isinstance(t, T.DecimalType):
        assert Decimal(0) <= out < Decimal(1) and out == out.quantize(Decimal("0.01"))
    elif isinstance(t, T.TimestampType):
        u = out.astimezone(dt.timezone.utc)
        assert dt.date(1920, 1, 1) <= u.date() < AS_OF and u.microsecond == 0
    elif isinstance(t, T.DateType):
        assert dt.date(1920, 1, 1) <= out < AS_OF


def test_mask_all_keeps_types_and_domains(all_types):
    policy = Policy(LISTED, EntryDate("creation_date", 0), AS_OF)
    out = mask_frame(all_types, policy, mask_all=True).df
    assert out.schema == all_types.schema
    src = {r.row_id: r for r in all_types.collect()}
    for _ in range(3):
        for r in out.collect():
            for f in SCHEMA.fields:
                if f.name in ("row_id", "creation_date"):
                    assert r[f.name] == src[r.row_id][f.name]
                else:
                    check_domain(src[r.row_id][f.name], r[f.name], f)


def test_only_expired_rows_change(all_types):
    policy = Policy(LISTED, EntryDate("creation_date", 365), AS_OF)
    m = mask_frame(all_types, policy, observe=True)
    rows = {r.row_id: r for r in m.df.collect()}
    src = {r.row_id: r for r in all_types.collect()}
    # Expired: creation_date + 365 <= as_of, i.e. rows 1, 3 and 4; row 5 (2023-02-02 + 365 =
    # 2024-02-02) is not, and row 2 has no entry date.
    for rid in (2, 5):
        assert repr(rows[rid]) == repr(src[rid])
    assert rows[1]["name"] != src[1]["name"] or rows[1]["int_value"] != src[1]["int_value"]
    metrics = m.metrics()
    assert metrics["rows_expired"] == 3 and metrics["rows_total"] == 5 and metrics["rows_undated"] == 1


def test_fill_maskers_exact(spark):
    df = spark.createDataFrame([("MyFieltoAnonymise",), ("",), (None,), ("a😀b",)], "v string")
    for masker, args, ch in (("set_to", ("_",), "_"), ("blank", (), " "), ("x", (), "X")):
        out = masker_preview(df, [], "v", masker, args, as_of=AS_OF).collect()
        for r in out:
            assert r.masked == (None if r.v is None else ch * len(r.v))
    with pytest.raises(PolicyError):
        masker_preview(df, [], "v", "set_to", ("ab",), as_of=AS_OF)


def test_truncate_and_error_policy(spark):
    df = spark.createDataFrame([("MyFieldtoAnonymise",), ("MyFi",), ("MyField",), ("",), (None,)], "v string")
    out = {r.v: r for r in masker_preview(df, [], "v", "truncate", (7,), as_of=AS_OF, failed_column="failed").collect()}
    assert out["MyFieldtoAnonymise"].masked == "MyField" and not out["MyFieldtoAnonymise"].failed
    assert out["MyField"].masked == "MyField" and not out["MyField"].failed
    assert out["MyFi"].masked is None and out["MyFi"].failed
    assert out[""].masked is None and out[""].failed
    assert out[None].masked is None and not out[None].failed
    keep = {r.v: r.masked for r in masker_preview(df, [], "v", "truncate", (7,), as_of=AS_OF, on_error="keep").collect()}
    assert keep["MyFi"] == "MyFi" and keep["MyFieldtoAnonymise"] == "MyField"


def test_fail_policy_stops_before_write(spark):
    from lethe.operators.masking import MaskingFailed, ensure_no_failures

    df = spark.createDataFrame([(1, "ab", dt.date(2000, 1, 1))], "k bigint, v string, d date")
    policy = Policy((ColumnRule("v"),), EntryDate("d", 1), AS_OF, on_error="fail",
                    overrides={"string": MaskerSpec("truncate", (7,))})
    m = mask_frame(df, policy)
    with pytest.raises(MaskingFailed) as err:
        ensure_no_failures(m, policy)
    assert "ab" not in str(err.value)


def test_substitute_keeps_shape(spark):
    # A made-up address.
    df = spark.createDataFrame([("john.doe1@example.com",)], "v string")
    out = masker_preview(df, [], "v", "substitute", as_of=AS_OF).first().masked
    assert len(out) == 21 and out[4] == "." and out[8] in ASCII_DIGITS and out[9] == "@"
    assert out != "john.doe1@example.com"


def test_keyed_draws_do_not_depend_on_partitioning(all_types):
    policy = Policy(LISTED, EntryDate("creation_date", 0), AS_OF, seed=11, key=("row_id",))
    a = sorted(repr(r) for r in mask_frame(all_types, policy, mask_all=True).df.collect())
    b = sorted(repr(r) for r in mask_frame(all_types.repartition(3), policy, mask_all=True).df.collect())
    c = sorted(repr(r) for r in mask_frame(all_types, Policy(LISTED, EntryDate("creation_date", 0), AS_OF, seed=12,
                                                             key=("row_id",)), mask_all=True).df.collect())
    assert a == b and a != c


def test_unsupported_and_missing_columns_are_refused(spark):
    df = spark.createDataFrame([(1, True, [1], dt.date(2000, 1, 1))], "k bigint, b boolean, a array<int>, d date")
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("b"),), EntryDate("d", 1), AS_OF))
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("K"),), EntryDate("d", 1), AS_OF))
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("k"),), EntryDate("D", 1), AS_OF))
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("k"),), EntryDate("d", 1), AS_OF,
                              overrides={"long": MaskerSpec("no_such_masker")}))
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("k"),), EntryDate("d", 1), AS_OF,
                              overrides={"long": MaskerSpec("set_to", ("#",))}))


def test_custom_maskers(spark):
    from lethe.functions.maskers import PythonMasker

    df = spark.createDataFrame([(1, "abc", dt.date(2000, 1, 1)), (2, None, dt.date(2000, 1, 1)),
                                (3, "keep", dt.date(2030, 1, 1))], "k bigint, v string, d date")
    seen = []

    def redact(v):
        seen.append(v)
        return f"R{len(v)}"

    py = Policy((ColumnRule("v"),), EntryDate("d", 1), AS_OF, custom={"string": PythonMasker(redact, T.StringType())})
    out = {r.k: r.v for r in mask_frame(df, py).df.collect()}
    assert out == {1: "R3", 2: None, 3: "keep"}
    native = Policy((ColumnRule("v"),), EntryDate("d", 1), AS_OF,
                    custom={"string": lambda c: F.concat(F.lit("REDACTED-"), F.length(c).cast("string"))})
    assert {r.k: r.v for r in mask_frame(df, native).df.collect()} == {1: "REDACTED-3", 2: None, 3: "keep"}
    with pytest.raises(PolicyError):
        mask_frame(df, Policy((ColumnRule("v"),), EntryDate("d", 1), AS_OF, custom={"string": F.length}))


def test_sql_maskers(spark, all_types):
    from lethe.functions.sql import register_sql_maskers

    register_sql_maskers(spark, AS_OF, T.DecimalType(12, 2))
    all_types.createOrReplaceTempView("all_types")
    out = spark.sql(
        """SELECT row_id, anonymizeString(name) AS name, anonymizeByte(byte_value) AS byte_value,
                  anonymizeShort(short_value) AS short_value, anonymizeInt(int_value) AS int_value,
                  anonymizeLong(long_value) AS long_value, anonymizeFloat(float_value) AS float_value,
                  anonymizeDouble(double_value) AS double_value, anonymizeBigDecimal(decimal_value) AS decimal_value,
                  anonymizeTimestamp(timestamp_value) AS timestamp_value, anonymizeDate(date_value) AS date_value,
                  anonymizeDateString(date_string_value, 'yyyy-MM-dd') AS date_string_value
           FROM all_types"""
    )
    src = {r.row_id: r for r in all_types.collect()}
    fields = {f.name: f for f in SCHEMA.fields}
    for r in out.collect():
        for name in out.columns[1:]:
            assert out.schema[name].dataType == fields[name].dataType
            check_domain(src[r.row_id][name], r[name], fields[name])



def test_arrow_text_engine_matches_domain_and_is_reproducible(all_types):
    from dataclasses import replace

    policy = Policy(LISTED, EntryDate("creation_date", 0), AS_OF, text_engine="arrow")
    src = {r.row_id: r for r in all_types.collect()}
    name_field = SCHEMA["name"]
    for r in mask_frame(all_types, policy, mask_all=True).df.collect():
        check_domain(src[r.row_id]["name"], r["name"], name_field)
    keyed = replace(policy, seed=3, key=("row_id",))
    a = sorted(repr(r) for r in mask_frame(all_types, keyed, mask_all=True).df.select("row_id", "name").collect())
    b = sorted(repr(r) for r in mask_frame(all_types.repartition(4), keyed, mask_all=True).df.select("row_id", "name").collect())
    assert a == b


def test_vectorized_substitution_by_hand():
    import numpy as np
    import pandas as pd

    from lethe.functions.vectorized import substitute_values

    values = pd.Series(["Ab1 ☃ 中😀٣", None, "", "x"])
    seeds = pd.Series([1, 2, 3, 4], dtype=np.int64)
    out = substitute_values(values, seeds)
    assert out[1] is None and out[2] == "" and len(out[3]) == 1
    assert _shape(values[0], False) == _shape(out[0], True)
    assert out.tolist() == substitute_values(values, seeds).tolist()


def test_unsupported_columns_can_be_suppressed_or_passed(spark):
    df = spark.createDataFrame([(1, True, dt.date(2000, 1, 1))], "k bigint, b boolean, d date")
    sup = Policy((ColumnRule("b"),), EntryDate("d", 1), AS_OF, on_unsupported="suppress")
    assert mask_frame(df, sup).df.first().b is None
    keep = Policy((ColumnRule("b"),), EntryDate("d", 1), AS_OF, on_unsupported="passthrough")
    assert mask_frame(df, keep).df.first().b is True


def test_undated_rows_are_counted_apart(spark):
    df = spark.createDataFrame([(1, "a1", "2001-01-01 00:00:00.000"), (2, "b2", "bad"), (3, "c3", None)],
                               "k bigint, v string, d string")
    policy = Policy((ColumnRule("v"),), EntryDate("d", 1, "date", "yyyy-MM-dd HH:mm:ss.SSS"), AS_OF,
                    mask_undated=True)
    m = mask_frame(df, policy, observe=True)
    out = {r.k: r.v for r in m.df.collect()}
    assert all(out[k] != v for k, v in ((1, "a1"), (2, "b2"), (3, "c3")))
    metrics = m.metrics()
    assert metrics["rows_expired"] == 1 and metrics["rows_undated"] == 2 and metrics["rows_undated_masked"] == 2


def test_decimals_of_any_scale_use_all_their_digits(spark):
    kinds = ["decimal(38,30)", "decimal(38,38)", "decimal(20,16)", "decimal(5,0)"]
    df = spark.range(200).select(F.lit(dt.date(2000, 1, 1)).alias("d"), *(F.lit("0").cast(k).alias(f"c{i}") for i, k in enumerate(kinds)))
    policy = Policy(tuple(ColumnRule(f"c{i}") for i in range(4)), EntryDate("d", 1), AS_OF, seed=5)
    out = mask_frame(df, policy).df
    assert [out.schema[f"c{i}"].dataType.simpleString() for i in range(4)] == kinds
    rows = out.collect()
    for i in range(3):
        assert all(0 <= r[f"c{i}"] < 1 for r in rows)
        assert {r[f"c{i}"].as_tuple().digits[-1] for r in rows} == set(range(10))
    assert {r.c3 for r in rows} == {Decimal(0)}
