"""The type maskers as SQL functions, so analysts can mask values inside their own queries.

``register_sql_maskers`` creates session-scoped SQL functions whose bodies are plain
Spark SQL expressions (no Python at run time)::

    anonymizeString(v)   anonymizeByte(v)   anonymizeShort(v)   anonymizeInt(v)
    anonymizeLong(v)     anonymizeFloat(v)  anonymizeDouble(v)  anonymizeBigDecimal(v)
    anonymizeDate(v)     anonymizeTimestamp(v)                  anonymizeDateString(v, pattern)

Each keeps its argument's type, maps NULL to NULL and draws from the same domains as
the maskers of :mod:`lethe.functions.maskers`. SQL functions have fixed parameter types,
so ``anonymizeBigDecimal`` is created for one decimal type (``decimal(38,18)`` unless
another is given).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lethe.functions.maskers import ASCII_DIGITS, ASCII_LETTERS, EARLIEST_DATE

SQL_MASKER_NAMES = (
    "anonymizeString",
    "anonymizeByte",
    "anonymizeShort",
    "anonymizeInt",
    "anonymizeLong",
    "anonymizeFloat",
    "anonymizeDouble",
    "anonymizeBigDecimal",
    "anonymizeDate",
    "anonymizeTimestamp",
    "anonymizeDateString",
)


def _draw(n: int) -> str:
    """SQL for a uniform integer in [0, n)."""
    return f"least(CAST(floor(rand() * {n}D) AS BIGINT), {n - 1}L)"


def sql_masker_definitions(as_of: dt.date, decimal_type: T.DecimalType | None = None) -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements, one per masker."""
    dec = decimal_type or T.DecimalType(38, 18)
    days = (as_of - EARLIEST_DATE).days
    lo = EARLIEST_DATE.isoformat()
    digits = min(dec.scale, 18)
    if digits:
        decimal_body = f"CAST(concat('0.', lpad(CAST({_draw(10 ** digits)} AS STRING), {digits}, '0')) AS {dec.simpleString()})"
    else:
        decimal_body = f"CAST(0 AS {dec.simpleString()})"
    letter = f"substring('{ASCII_LETTERS}', CAST({_draw(52)} AS INT) + 1, 1)"
    digit = f"substring('{ASCII_DIGITS}', CAST({_draw(10)} AS INT) + 1, 1)"
    string_body = (
        "array_join(transform(split(v, ''), ch -> CASE "
        f"WHEN ch BETWEEN 'a' AND 'z' OR ch BETWEEN 'A' AND 'Z' THEN {letter} "
        f"WHEN ch BETWEEN '0' AND '9' THEN {digit} "
        "WHEN ch < '\\u0080' THEN ch "
        f"WHEN ch RLIKE '^\\\\p{{L}}$' THEN {letter} "
        f"WHEN ch RLIKE '^\\\\p{{Nd}}$' THEN {digit} "
        "ELSE ch END), '')"
    )

    def same_sign(bits: int, sql_type: str) -> str:
        r = _draw(1 << bits)
        return f"CAST(CASE WHEN v >= 0 THEN {r} WHEN v < 0 THEN -1 - {r} END AS {sql_type})"

    wall_clock = f"timestampadd(SECOND, {_draw(days * 86_400)}, TIMESTAMP_NTZ'{lo} 00:00:00')"
    bodies = {
        "anonymizeString": ("v STRING", "STRING", string_body),
        "anonymizeByte": ("v TINYINT", "TINYINT", same_sign(7, "TINYINT")),
        "anonymizeShort": ("v SMALLINT", "SMALLINT", same_sign(15, "SMALLINT")),
        "anonymizeInt": ("v INT", "INT", same_sign(31, "INT")),
        "anonymizeLong": (
            "v BIGINT",
            "BIGINT",
            f"({_draw(1 << 32)} - 2147483648L) * 4294967296L + {_draw(1 << 32)}",
        ),
        "anonymizeFloat": ("v FLOAT", "FLOAT", f"CAST({_draw(1 << 24)} / 16777216D AS FLOAT)"),
        "anonymizeDouble": ("v DOUBLE", "DOUBLE", f"{_draw(1 << 53)} / 9007199254740992D"),
        "anonymizeBigDecimal": (f"v {dec.simpleString().upper()}", dec.simpleString().upper(), decimal_body),
        "anonymizeDate": ("v DATE", "DATE", f"date_add(DATE'{lo}', CAST({_draw(days)} AS INT))"),
        "anonymizeTimestamp": (
            "v TIMESTAMP",
            "TIMESTAMP",
            f"timestamp_seconds({(EARLIEST_DATE - dt.date(1970, 1, 1)).days * 86_400}L + {_draw(days * 86_400)})",
        ),
        "anonymizeDateString": ("v STRING, pattern STRING", "STRING", f"date_format({wall_clock}, pattern)"),
    }
    return {
        name: f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} "
        f"RETURN CASE WHEN v IS NULL THEN NULL ELSE {body} END"
        for name, (params, ret, body) in bodies.items()
    }


def register_sql_maskers(
    spark: SparkSession, as_of: dt.date | None = None, decimal_type: T.DecimalType | None = None
) -> list[str]:
    """Create the SQL masker functions in ``spark``; ``as_of`` defaults to today."""
    statements = sql_masker_definitions(as_of or dt.date.today(), decimal_type)
    for stmt in statements.values():
        spark.sql(stmt)
    return list(statements)
