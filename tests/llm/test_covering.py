"""Groups by fingerprints, and the tables that find their links, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lethe.llm.components import connected_components
from lethe.llm.covering import covering_masks, fingerprint, linked_fingerprints, near_duplicate_fingerprints


def _groups(numbers, radius: int) -> dict[int, int]:
    """Smallest number that each one reaches."""
    group = {x: x for x in numbers}
    waiting = sorted(group)
    while waiting:
        first = [waiting.pop(0)]
        label = first[0]
        while first:
            one = first.pop()
            group[one] = label
            near = [x for x in waiting if (x ^ one).bit_count() <= radius]
            waiting = [x for x in waiting if (x ^ one).bit_count() > radius]
            first += near
    return group


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The  quick\nbrown fox É the quick brown fox jumps " * 3
    words = [x.decode() for x in text.encode().lower().split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("One  Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_long_texts_are_counted_whole(monkeypatch):
    text = " ".join(str(i % 977) for i in range(5000))
    whole = fingerprint(text)
    monkeypatch.setattr("lethe.llm.covering._RUN", 64)
    assert fingerprint(text) == whole


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_some_mask_leaves_out_any_few_bits(radius):
    rng = random.Random(radius)
    masks = covering_masks(radius)
    finer = covering_masks(radius, masks[0])
    open_bits = [i for i in range(64) if not masks[0] >> i & 1]
    assert all(64 - mask.bit_count() <= 17 for mask in covering_masks(4, covering_masks(4)[0]))
    for _ in range(2000):
        bits = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(not mask & bits for mask in masks)
        bits = sum(1 << i for i in rng.sample(open_bits, radius))
        assert any(not mask & bits for mask in finer)


@pytest.mark.parametrize("crowd", [1 << 13, 40, 2])
def test_links_connect_what_links(spark, crowd):
    """Chains and clusters of fingerprints, also with keys that are split."""
    rng = random.Random(5)
    numbers = {0, (1 << 64) - 1}
    flipped = lambda x, n: x ^ sum(1 << i for i in rng.sample(range(64), n))
    for bits in (1, 4, 4, 5, 6):
        one = rng.getrandbits(64)
        numbers |= {flipped(one, rng.randint(0, bits)) for _ in range(60)}
        for _ in range(30):
            one = flipped(one, bits)
            numbers.add(one)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(x),) for x in numbers], "fingerprint long").repartition(4)
    links = linked_fingerprints(prints, 4, crowd)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 4).count() == 0
    found: dict[int, set[int]] = {}
    for node, component in connected_components(links).collect():
        found.setdefault(component, set()).add(node)
    expected: dict[int, set[int]] = {}
    for node, label in _groups(numbers, 4).items():
        expected.setdefault(label, set()).add(signed(node))
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in expected.values() if len(x) > 1)


def test_groups_of_documents(spark):
    """Made-up copies and near copies, texts without words, a missing id and a repeated one."""
    rng = random.Random(1)
    base = [f"w{rng.randrange(400)}" for _ in range(900)]
    near = [[w if rng.random() > 0.002 else "new" for w in base] for _ in range(12)]
    texts = [" ".join(x) for x in (base, base, *near)] + [None, "", "  ", "one", "One", "two words", " ".join(base).upper()]
    rows = [(100 + i, text, "x") for i, text in enumerate(texts)] + [(None, "one", "y"), (100, "other text", "z")]
    found = near_duplicate_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)).collect()
    prints = [(row[0], fingerprint(row[1])) for row in rows if row[0] is not None]
    label = _groups({x for _, x in prints}, 4)
    least = {x: min(i for i, own in prints if label[own] == x) for x in set(label.values())}
    assert sorted((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in found) == sorted((i, x, least[label[x]]) for i, x in prints)
    assert len({x for _, x in prints}) > 8 and any(a != b for (a, _), (b, _) in combinations(prints, 2))


def test_no_documents(spark):
    assert near_duplicate_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
