"""Paths to personal values within structs and lists, and rewriting just those values."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.draws import Draws
from lethe.policy import PolicyError

#: Step into each element of a list.
EACH = "[]"


def path_of(name: str) -> list[str]:
    """``visits[].place`` as column ``visits``, each element, field ``place``."""
    return re.findall(r"\[\]|[^.\[\]]+", name)


def type_at(dtype: T.DataType, steps: list[str], name: str) -> T.DataType:
    """Type of the values that ``steps`` lead to; field names match exactly."""
    for step in steps:
        if step == EACH and isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        elif step != EACH and isinstance(dtype, T.StructType) and step in dtype.fieldNames():
            dtype = dtype[step].dataType
        else:
            raise PolicyError(f"listed field {name!r} is not in the table")
    return dtype


def rewritten(value: Column, steps: list[str], draws: Draws, masked: Callable[[Column, Draws], Column]) -> Column:
    """``value`` with ``masked`` applied where ``steps`` lead; missing structs, lists and elements stay missing."""
    if not steps:
        return masked(value, draws)
    if steps[0] == EACH:
        return F.transform(value, lambda element, i: rewritten(element, steps[1:], draws.within(i), masked))
    return value.withField(f"`{steps[0]}`", rewritten(value[steps[0]], steps[1:], draws, masked))
