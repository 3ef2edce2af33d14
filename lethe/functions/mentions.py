"""Crossing out quotes of a row's own personal values in its free text.

Finding literal values, overlapping ones included, takes a search per value and row; it runs
on Arrow batches, and only for the rows being masked.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def cross_out(text: str, values: Iterable[str | None]) -> str:
    """``text`` with an X for each character that lies in an occurrence of one of ``values``.

    Occurrences may overlap. Empty and missing values occur nowhere.
    """
    spans = []
    for value in {v for v in values if v}:
        start = text.find(value)
        while start >= 0:
            spans.append((start, start + len(value)))
            start = text.find(value, start + 1)
    left, reached = [], 0
    for start, end in sorted(spans):
        if end > reached:
            start = max(start, reached)
            left += [text[reached:start], "X" * (end - start)]
            reached = end
    return "".join([*left, text[reached:]])


def cross_out_batch(texts: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else cross_out(t, v) for t, v in zip(texts, values, strict=True)], dtype=object)


cross_out_batch.__annotations__ = {"texts": pd.Series, "values": pd.Series, "return": pd.Series}


def without_mentions(text: Column, values: list[Column]) -> Column:
    """``text`` with all literal occurrences of the ``values``, without the blanks around them, crossed out."""
    return F.pandas_udf(cross_out_batch, "string")(text, F.array(*(F.trim(value) for value in values)))
