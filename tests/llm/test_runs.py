"""Periodic runs against brute force on small, odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from lethe.llm.periodic import run_digests, without_periodic_runs


def _texts() -> list[str | None]:
    """Made-up texts with runs of short and long periods, runs within runs, and runs that meet."""
    rng = random.Random(3)
    block = lambda n, kinds: [rng.choice("abcdefghijklmnopqrstuvwxyz"[:kinds]) for _ in range(n)]
    texts = [["a"] * n for n in (1, 5, 6, 7, 40)] + [["a", "b"] * 4, ["a", "b"] * 3, ["a", "b", "c"] * 4 + ["a"], ["A", "a"] * 5]
    texts += [block(60, kinds) for kinds in (1, 2, 2, 2, 3, 3)]
    for period in (1, 2, 3, 5, 6, 10, 11, 17, 23):
        one = block(period, 26)
        texts += [block(7, 26) + one * 5 + one[: period // 2] + block(9, 26), one * 4 + one, (one * 4)[:-1]]
        texts.append(one * 6 + ["x"] + one * 6)
    inner = (["p"] * 7 + block(4, 26)) * 5
    return [*(" ".join(x) for x in (*texts, inner, inner + inner[::-1])), None, "", " \n\t", "é é " * 8, "b\nb  b\tb b b "]


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    # Of the periods of one stretch the smallest was found first.
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {row.doc_id: row for row in without_periodic_runs(docs).collect()}
    digests = {row.doc_id: row for row in run_digests(docs).collect()}
    assert sum(len(row.runs) for row in found.values()) > 50
    for i, text in enumerate(texts):
        words = [x.decode() for x in (text or "").encode().split()]
        runs = _runs(words)
        drop = {j for start, length, period in runs for j in range(start + period, start + length)}
        left = " ".join(word for j, word in enumerate(words) if j not in drop)
        assert [tuple(run) for run in found[i].runs] == runs, text
        assert found[i].text == left
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        row = digests[i]
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (longest or (None,) * 3)
        assert row.exponent_milli == (longest and 1000 * longest[1] // longest[2])
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_a_very_long_run_among_other_texts(spark):
    """Long texts share their task with short ones, and equal neighbours don't run into each other."""
    long = " ".join(f"w{i % 20_011}" for i in range(100_000))
    docs = spark.createDataFrame([(1, "a a a"), (2, "a a a"), (None, long), (2, long)], "doc_id long, text string").coalesce(1)
    runs = sorted([tuple(run) for run in row.runs] for row in without_periodic_runs(docs).collect())
    assert runs == [[], [], [(0, 100_000, 20_011)], [(0, 100_000, 20_011)]]


@pytest.mark.parametrize("of", [without_periodic_runs, run_digests])
def test_no_documents(spark, of):
    assert of(spark.createDataFrame([], "doc_id long, text string")).collect() == []
