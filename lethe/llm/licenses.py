"""Find licenses that texts carry or name.

An ordered list of hand-written rules (``license_rules.txt``) is matched against each text's
words. All keywords are searched for in one pass; a rule's pattern is tried only where one
of its keywords occurs. Of overlapping finds, one that lies within the stretch of another goes, the
longer stretch staying, and of equal stretches the rule with the higher priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are always counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Bytes that part words: ASCII but letters and digits.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str


def read_rules(path: Path = Path(__file__).with_name("license_rules.txt")) -> list[Rule]:
    lines = (line.strip() for line in path.read_text("utf-8").splitlines())
    parts = (line.split(" | ") for line in lines if line and line[0] != "#")
    return [Rule(label, tuple(keywords.split(", ")), pattern) for label, keywords, pattern in parts]


class Scanner:
    """Finds licenses in one text at a time."""

    def __init__(self, rules: list[Rule]):
        import ahocorasick

        self.rules = [(rule.label, re.compile(rf"(?<= ){rule.pattern}(?= )")) for rule in rules]
        self.by_keyword: dict[str, list[int]] = {}
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword, []).append(number)
        self.keywords = ahocorasick.Automaton()
        for word in [*self.by_keyword, *PHRASES]:
            self.keywords.add_word(f" {word}", word)
        self.keywords.make_automaton()

    def finds(self, text: str, keywords: set[str]) -> list[tuple[int, int, str]]:
        """``(start, end, label)`` in ``text`` of the finds that no other one covers."""
        numbers = sorted({n for word in keywords for n in self.by_keyword.get(word, ())})
        found = [(m.start(), m.end(), n) for n in numbers for m in self.rules[n][1].finditer(text)]
        found.sort(key=lambda x: (x[0], -x[1], x[2]))
        kept, reached = [], -1
        for start, end, number in found:
            if end > reached:
                kept.append((start, end, self.rules[number][0]))
                reached = end
        return kept

    def scan(self, text: str) -> tuple:
        """The values of ``REPORT`` for one text."""
        words = text.encode("utf-8", "replace").translate(_TO_WORDS).lower().split(b" ")
        words = [word for word in words if word]
        # One character a byte; letters beyond ASCII only ever lie within words.
        joined = f" {b' '.join(words).decode('latin-1')} "
        keywords = {word for _, word in self.keywords.iter(joined)}
        if not keywords:
            return len(words), 0, None, None, "", "", 0.0, []
        word_at = lambda place: joined.count(" ", 0, place) - 1
        places, base = [], set()
        for phrase in keywords & PHRASES.keys():
            starts = [word_at(m.start() + 1) for m in re.finditer(rf" {phrase}(?= )", joined)]
            places += starts
            if starts:
                base.add(PHRASES[phrase])
        finds = self.finds(joined, keywords)
        longest = max((joined.count(" ", start, end) + 1 for start, end, _ in finds), default=0)
        return (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {label for *_, label in finds})),
            # A find of three words, as a bare name is, is as likely a mention as a grant.
            longest / (longest + 3),
            [{"label": label, "start": word_at(start), "end": word_at(end) + 1} for start, end, label in finds],
        )


REPORT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "finds array<struct<label: string, start: long, end: long>>"
)


def _scan(rules: list[Rule]):
    find = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    number, text = pa.int64(), pa.string()
    kinds = [number, number, number, number, text, text, pa.float64(), pa.list_(find)]
    names = [part.split()[0] for part in REPORT.split(", ")[:8]]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            rows = [scanner.scan(text or "") for text in batch.column("text").to_pylist()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            found = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *names])

    return of


def licenses_in(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id`` and the columns of ``REPORT``, for each row of ``docs``.

    ``n_base``, ``first_word`` and ``last_word`` are about ``PHRASES``; ``finds`` are the
    rules' finds with word places. ``score`` grows with the longest find. A null text counts
    as empty; repeated rows are reported each by itself, null ids too.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_scan(read_rules() if rules is None else rules), f"doc_id long, {REPORT}")


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in the ``documents`` table."""
    return licenses_in(spark.read.parquet(f"{folder}/documents.parquet"))
