"""Property-based checks of the text and number maskers on generated values."""

from __future__ import annotations

import datetime as dt
import unicodedata

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lethe.functions.maskers import ASCII_DIGITS, ASCII_LETTERS
from lethe.functions.vectorized import substitute_values
from lethe.operators.preview import masker_preview

AS_OF = dt.date(2024, 2, 1)
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)


def shape(s: str, ascii_out: bool) -> str:
    out = []
    for ch in s:
        if ascii_out:
            out.append("L" if ch in ASCII_LETTERS else "D" if ch in ASCII_DIGITS else ch)
        else:
            cat = unicodedata.category(ch)
            out.append("L" if cat.startswith("L") else "D" if cat == "Nd" else ch)
    return "".join(out)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=30), st.integers(-(2**63), 2**63 - 1))
def test_vectorized_substitution_keeps_shape(values, seed):
    out = substitute_values(pd.Series(values, dtype=object), pd.Series([seed] * len(values), dtype=np.int64))
    for src, got in zip(values, out):
        if src is None:
            assert got is None
        else:
            assert len(got) == len(src) and shape(src, False) == shape(got, True)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_native_substitution_keeps_shape(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v string")
    for r in masker_preview(df, ["k"], "v", "substitute", as_of=AS_OF).collect():
        assert len(r.masked) == len(r.v)
        # Java and Python may disagree on the newest Unicode letters; ASCII and common
        # scripts must agree.
        if all(ord(c) < 0x3000 for c in r.v):
            assert shape(r.v, False) == shape(r.masked, True)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=60))
def test_int_masking_keeps_sign(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int")
    for r in masker_preview(df, ["k"], "v", "random_int", as_of=AS_OF).collect():
        assert (r.v >= 0) == (r.masked >= 0)
