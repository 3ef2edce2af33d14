"""Find stretches of words that a document repeats over and over, and keep one round of each.

A run is a stretch of consecutive words with a smallest period ``q``: words ``q`` apart are
the same, from four rounds on, and no neighbouring word continues it. Runs are found by
seeds that are extended along diagonals:

1. seeds are word sequences that every run of some range of periods must hold again one
   period later. The shortest has five words; the length doubles with the periods, and
   longer ones are only looked up where both halves recur, which ordinary text rules out;
2. a seed is at least as long as the periods that it stands for, so within a run its next
   occurrence is exactly one period on. Only neighbouring occurrences are paired, never all;
3. a pair is extended both ways while the words one lag apart agree. For each lag the
   furthest place covered so far is kept, and pairs before it are not extended again.

Documents are independent, so there is no shuffle, and a text takes memory in proportion to
its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.wordhash import Words, mixed, slices, window_hashes

#: Least number of rounds, and of words, in a run.
ROUNDS, LEAST = 4, 6
#: A run of period 1 has six words, and so five that are followed by the same word.
_SEED = LEAST - 1
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """Number of leading places at which two arrays agree."""
    done, step = 0, 64
    while done < len(one):
        differs = one[done : done + step] != other[done : done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, 2 * step
    return len(one)


def _seed_pairs(hashes: np.ndarray, owner: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, lag)`` of neighbouring occurrences of seeds, for each length of seeds."""
    size, shortest = _SEED, 0
    gram = np.zeros(len(hashes), np.uint64)
    gram[at] = mixed(window_hashes(hashes, size)[at] + owner[at].astype(np.uint64))
    while len(at):
        order = at[np.argsort(gram[at], kind="stable")]
        again = gram[order[1:]] == gram[order[:-1]]
        place, lag = order[:-1][again], (order[1:] - order[:-1])[again]
        fits = (lag > shortest) & (lag <= size)
        yield place[fits], lag[fits]
        recurs = np.zeros(len(hashes), bool)
        recurs[place] = recurs[place + lag] = True
        at = np.flatnonzero(recurs[:-size] & recurs[size:] & (owner[:-size] == owner[size:]))
        gram[at] = mixed(gram[at] * np.uint64(3) + gram[at + size])
        shortest, size = size, 2 * size


def periodic_runs(words: Words) -> list[tuple[int, int, int, int]]:
    """``(text, start, length, period)`` of all runs, in this order."""
    hashes, counts = words.hashes(), words.counts()
    owner = np.repeat(np.arange(len(counts)), counts)
    furthest: dict[int, int] = {}
    runs = []
    for places, lags in _seed_pairs(hashes, owner, words.window_at(_SEED)):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A pair right behind another one of its lag lies in the same run.
        head = np.ones(len(places), bool)
        head[1:] = (np.diff(places) != 1) | (np.diff(lags) != 0)
        for place, lag in zip(places[head].tolist(), lags[head].tolist(), strict=True):
            if place < furthest.get(lag, 0):
                continue
            text = owner[place]
            first, end = int(words.first[text]), int(words.first[text + 1])
            on = _agreement(hashes[place : end - lag], hashes[place + lag : end])
            back = _agreement(hashes[first:place][::-1], hashes[first + lag : place + lag][::-1])
            furthest[lag] = place + on
            if back + on + lag >= max(LEAST, ROUNDS * lag):
                runs.append((int(text), place - back - first, back + on + lag, lag))
    return sorted(runs)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for begin, _, words in slices(texts):
            for text, *run in periodic_runs(words):
                runs[begin + text].append(tuple(run))
        kept = []
        for text, own in zip(texts.to_pylist(), runs, strict=True):
            words = (text or "").encode().split()
            if own:
                stay = np.ones(len(words), bool)
                for start, length, period in own:
                    stay[start + period : start + length] = False
                words = compress(words, stay)
            kept.append(b" ".join(words).decode())
        found = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], _RUNS)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, pa.array(kept, pa.string())], ["doc_id", "runs", "text"])


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` and the ``text`` with one round of each run left, words joined by single blanks.

    ``runs`` are ordered by start, then period; places count words from 0. One row for each
    row of ``docs``, those without an id or with a repeated one included. A null, empty or
    blank text has no runs and leaves an empty text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and of the text left."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    found = without_periodic_runs(docs).withColumn("longest", longest)
    length, start, period = (F.col("longest")[name] for name in ("length", "col2", "col3"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
