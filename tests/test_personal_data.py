"""Personal data in nested fields, free text and linked tables, late rows, and consent kept elsewhere."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from lethe.functions.mentions import cross_out
from lethe.operators.masking import mask_frame
from lethe.operators.retention import consenting_persons
from lethe.plans.linked_copies import LinkedTable, exceptions, hidden, linked_copies, with_permuted
from lethe.plans.table_job import anonymize_table
from lethe.policy import ColumnRule, EntryDate, MaskerSpec, Policy, PolicyError
from lethe.sources import fs
from lethe.sources.tables import save_as_table, table_info

AS_OF = dt.date(2024, 2, 1)
OLD, NEW = dt.date(2020, 1, 1), dt.date(2024, 1, 31)


def _policy(*columns: str, **options) -> Policy:
    return Policy(tuple(map(ColumnRule, columns)), EntryDate("day", 365), AS_OF, **options)


@pytest.mark.parametrize(
    ("text", "values", "expected"),
    [
        ("Call Ana (a.b+c@x.org)!", ["Ana", "a.b+c@x.org"], "Call XXX (XXXXXXXXXXX)!"),
        ("ananana", ["anan"], "XXXXXXa"),
        ("Ann Lee-Ann", ["Ann Lee", "Lee-Ann", "Ann"], "XXXXXXXXXXX"),
        ("a\n\té b", ["é b", "", None], "a\n\tXXX"),
        (r"\d+ [x] $1", [r"\d+", "[x]", "$1"], "XXX XXX XX"),
        ("ana ANA", ["Ana"], "ana ANA"),
    ],
)
def test_quotes_are_crossed_out(text, values, expected):
    """Made-up values with pattern characters, overlaps and blanks."""
    assert cross_out(text, values) == expected


def test_mentions_only_in_due_rows(spark):
    rows = [(OLD, " Ana ", "x@y.z", "Ana wrote x@y.z"), (NEW, "Ana", None, "Ana"), (None, "Ana", "", "Ana"), (OLD, "  ", None, "a  b"), (OLD, "A", "b", None)]
    df = spark.createDataFrame(rows, "day date, name string, mail string, notes string")
    policy = _policy("name", "mail", mentions={"notes": ("name", "mail")})
    assert [r.notes for r in mask_frame(df, policy).df.collect()] == ["XXX wrote XXXXX", "Ana", "Ana", "a  b", None]
    for wrong in ({"notes": ("day",)}, {"nothing": ("name",)}, {"name": ("mail",)}):
        with pytest.raises(PolicyError):
            mask_frame(df, _policy("name", mentions=wrong))


def test_nested_fields(spark):
    """Null structs, null elements and empty lists stay as they are, and so do unlisted fields."""
    kind = "day date, id int, home struct<street: string, city: string>, tags array<string>, visits array<struct<place: string, n: int>>"
    rows = [
        (OLD, 1, ("Rue 5é", "Lyon"), ["ab-1", None, ""], [("here", 3), None, (None, 4)]),
        (OLD, 2, None, [], None),
        (OLD, 3, (None, "Lyon"), None, []),
        (NEW, 4, ("Rue 5", "Lyon"), ["ab"], [("here", 3)]),
    ]
    df = spark.createDataFrame(rows, kind)
    listed = ("home.street", "tags[]", "visits[].place")
    one, *others = mask_frame(df, _policy(*listed)).df.collect()
    assert [tuple(r) for r in others] == [tuple(r) for r in df.collect()[1:]]
    assert one.home.city == "Lyon" and one.visits[0].n == 3 and one.visits[1:] == [None, (None, 4)]
    assert len(one.home.street) == 6 and one.home.street[3] == " " and one.home.street[4].isdigit() and one.home.street[5].isascii()
    assert one.tags[1:] == [None, ""] and one.tags[0][2] == "-" and one.tags != ["ab-1", None, ""]
    same = df.where("id = 1").withColumn("tags", F.array(F.lit("aaaaaaaaaa"), F.lit("aaaaaaaaaa")))
    keyed = [mask_frame(same, _policy(*listed, seed=1, key=("id",))).df.first() for _ in range(2)]
    assert keyed[0] == keyed[1] and keyed[0].tags[0] != keyed[0].tags[1]
    for wrong in ("home.Street", "home[]", "tags.x", "nowhere.street", "home"):
        with pytest.raises(PolicyError):
            mask_frame(df, _policy(wrong))
    with pytest.raises(PolicyError):
        mask_frame(df, _policy("tags[]", overrides={"string": MaskerSpec("truncate", (3,))}))


def test_linked_copies_join_on_new_keys(spark):
    """Keys at both ends of their range, shared and missing ones."""
    ends = [-(2**63), 2**63 - 1, -1, 0, 1]
    one = spark.createDataFrame([(k, OLD, "ab") for k in [*ends, 7, 7, None]], "person long, day date, name string")
    two = spark.createDataFrame([(k, OLD, "cd") for k in [*ends, 8]], "who long, day date, name string")
    tables = {"one": LinkedTable(one, _policy("name", "person"), "person"), "two": LinkedTable(two, _policy("name"), "who")}
    copies, again, other = (linked_copies(tables, secret) for secret in ("s", "s", "t"))
    keys = [r[0] for r in copies["one"].collect()]
    assert keys[-1] is None and keys[5] == keys[6] and len(set(keys)) == 7
    assert [r[0] for r in copies["two"].collect()][:5] == keys[:5]
    assert not set(keys) & {*ends, 7, 8} and copies["one"].columns == one.columns
    assert keys == [r[0] for r in again["one"].collect()] and not set(keys[:-1]) & {r[0] for r in other["one"].collect()}
    assert "'s'" not in copies["one"]._jdf.queryExecution().toString()


def test_keys_stay_apart_where_they_are_dense(spark):
    """100 persons among 256 numbers: many first choices are somebody's original key."""
    originals = random.Random(2).sample(range(256), 100)
    persons, secret = spark.createDataFrame([(x,) for x in originals], "person long"), hidden(spark, "s")
    masked = {r[0]: r[1] for r in with_permuted(persons, "person", "masked", secret, half=4).collect()}
    others = {r[0]: r[1] for r in exceptions(persons, secret, half=4).collect()}
    assert len(set(masked.values())) == 100 and set(others) == {p for p, m in masked.items() if m in originals} != set()
    masked |= others
    assert len(set(masked.values())) == 100 and not set(masked.values()) & set(originals)


def test_consent_of_the_latest_record(spark, database):
    times = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = [(1, False, times[0]), (1, True, times[1]), (2, True, times[0]), (2, False, times[1]), (3, True, times[2]), (3, None, times[2])]
    rows += [(4, True, times[2])] * 300 + [(None, True, times[0])]
    records = spark.createDataFrame(rows, "person long, consent boolean, at timestamp")
    persons = consenting_persons(records, "person", "consent", "at")
    assert sorted(r.person for r in persons.collect()) == [1, 4]
    name = f"{database}.activity_{uuid.uuid4().hex[:6]}"
    activity = [(i, p, day, "abc") for i, (p, day) in enumerate([(1, NEW), (2, NEW), (3, NEW), (4, NEW), (4, OLD), (5, NEW), (None, NEW), (4, NEW)])]
    save_as_table(spark.createDataFrame(activity, "id int, who long, day date, ip string"), name)
    record = anonymize_table(spark, name, _policy("ip", overrides={"string": MaskerSpec("x")}), consents=("who", persons), raise_errors=True)
    assert {r.id for r in spark.table(name).collect() if r.ip == "abc"} == {0, 3, 7}
    assert record.rows_anonymized == 1 and spark.table(name).columns == ["id", "who", "day", "ip"] and spark.table(name).count() == 8


def test_late_rows_are_masked_once(spark, database):
    """A row lands in an old partition after a run has masked it; other partitions keep their files."""
    name = f"{database}.late_{uuid.uuid4().hex[:6]}"
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, OLD, day(1), "abc", 1), (2, OLD, day(2), "abc", 2), (3, NEW, day(2), "abc", 3)]
    kind = "id int, day date, landed date, ip string, part int"
    save_as_table(spark.createDataFrame(rows, kind), name, partition_by=("part",))
    policy = Policy((ColumnRule("ip"),), EntryDate("day", 365), day(10), overrides={"string": MaskerSpec("substitute")}, arrival="landed")
    first = anonymize_table(spark, name, policy, raise_errors=True)
    assert sorted(first.rewritten) == [((1,), 1), ((2,), 1)]
    masked = {r.id: r.ip for r in spark.table(name).collect()}
    spark.createDataFrame([(4, OLD, day(10), "late", 1)], kind).write.insertInto(name)
    folder = table_info(spark, name).location
    files = {part: fs.data_files(spark, f"{folder}/part={part}") for part in (1, 2, 3)}
    later = Policy(**{**vars(policy), "as_of": day(11), "masked_through": day(10)})
    second = anonymize_table(spark, name, later, raise_errors=True)
    assert second.rewritten == (((1,), 1),) and second.rows_anonymized == 3
    after = {r.id: r.ip for r in spark.table(name).collect()}
    assert after.pop(4) != "late" and after == masked
    assert [fs.data_files(spark, f"{folder}/part={part}") == files[part] for part in (1, 2, 3)] == [False, True, True]
    with pytest.raises(PolicyError, match="arrival"):
        Policy((ColumnRule("ip"),), EntryDate("day", 365), AS_OF, masked_through=OLD)
