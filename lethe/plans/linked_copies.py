"""Masked copies of several tables in which each person keeps one replacement key.

Person keys go through a secret permutation of all 64-bit integers, so equal keys stay equal
across tables, different ones stay different, and each row's key is computed where it is,
without a join. A few keys may land on another person's original key. They alone are sent
through further permutations until they hit a value that nobody had or has.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.masking import mask_frame
from lethe.policy import Policy
from lethe.sources.lake import settled
from lethe.sources.tables import save_as_table

ROUNDS = 6
_SECRET = "__lethe_secret"


class LinkedTable(NamedTuple):
    """A table to copy: its rows, which columns to mask, and the column of person keys."""

    rows: DataFrame
    policy: Policy
    person: str


def with_permuted(df: DataFrame, column: str, name: str, secret: Column, number: int = 0, half: int = 32) -> DataFrame:
    """``df`` with ``column`` under the ``number``-th secret permutation of integers of two times ``half`` bits.

    A Feistel network: each round changes one half by a digest of the other. Nobody without
    the secret can compute or undo it.
    """
    mask = F.lit((1 << half) - 1)

    def turn(state: Column, step: Column) -> Column:
        text = F.concat_ws("|", _SECRET, F.lit(number), step, state["right"])
        digest = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long").bitwiseAND(mask)
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(digest).alias("right"))

    value = F.col(column).cast("long")
    start = F.struct(F.shiftrightunsigned(value, half).bitwiseAND(mask).alias("left"), value.bitwiseAND(mask).alias("right"))
    whole = lambda state: F.shiftleft(state["left"], half).bitwiseOR(state["right"])
    turned = F.when(value.isNotNull(), F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, whole))
    return df.withColumn(_SECRET, secret).withColumn(name, turned).drop(_SECRET)


def hidden(spark: SparkSession, secret: str) -> Column:
    """The secret as a value that plans and event logs don't show."""
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def exceptions(persons: DataFrame, secret: Column, half: int = 32) -> DataFrame:
    """``person`` and ``masked`` for the persons whose first permuted key is somebody's original key.

    ``persons`` has one column ``person`` without repeats or nulls. With 64 bits there are
    hardly ever any, even among billions.
    """
    originals = persons.select(F.col("person").alias("masked"))
    first = with_permuted(persons, "person", "masked", secret, half=half)
    waiting = settled(first.join(originals, "masked", "left_semi").select("person"))
    taken = originals.union(first.join(originals, "masked", "left_anti").select("masked"))
    number, chosen = 0, first.limit(0)
    while not waiting.isEmpty():
        number += 1
        tried = with_permuted(waiting, "person", "masked", secret, number, half)
        free = settled(tried.join(taken, "masked", "left_anti").select("person", "masked"))
        chosen, taken = chosen.union(free), taken.union(free.select("masked"))
        waiting = settled(waiting.join(free, "person", "left_anti"))
    return chosen


def linked_copies(tables: Mapping[str, LinkedTable], secret: str) -> dict[str, DataFrame]:
    """Each table with all listed columns masked in every row, and person keys that still join.

    No replacement key is an original key of any of the tables. Missing keys stay missing.
    The same secret and tables give the same keys on every run.
    """
    spark = next(iter(tables.values())).rows.sparkSession
    keys = hidden(spark, secret)
    persons = reduce(DataFrame.union, (t.rows.select(F.col(t.person).cast("long").alias("person")) for t in tables.values()))
    others = exceptions(persons.where("person is not null").distinct(), keys)
    some = not others.isEmpty()
    copies = {}
    for name, table in tables.items():
        listed = tuple(rule for rule in table.policy.columns if rule.name != table.person)
        masked = mask_frame(table.rows, replace(table.policy, columns=listed), mask_all=True).df
        key = F.lit(None)
        if some:
            chosen = others.select(F.col("person").alias("__lethe_person"), F.col("masked").alias("__lethe_masked"))
            masked = masked.join(chosen, F.col(table.person) == F.col("__lethe_person"), "left")
            key = F.col("__lethe_masked")
        masked = with_permuted(masked, table.person, "__lethe_key", keys)
        copies[name] = masked.withColumn(table.person, F.coalesce(key, "__lethe_key")).select(table.rows.columns)
    return copies


def publish_linked_copies(tables: Mapping[str, LinkedTable], secret: str) -> None:
    """Write the linked copies as new catalog tables under their names; the sources are only read."""
    for name, copy in linked_copies(tables, secret).items():
        save_as_table(copy, name)
        if copy.sparkSession.table(name).count() != tables[name].rows.count():
            raise RuntimeError(f"{name} holds another number of rows than its source")
