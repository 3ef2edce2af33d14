"""Corpus operators against brute force on small, odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lethe.llm import fingerprints, fixity, jaccard, licenses, mixing, packing, perspectives, pseudonyms, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, found string"


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, blanks, and one very long text."""
    rng = random.Random(7)
    word = lambda: rng.choice("the of and in alpha beta gamma delta epsilon zeta eta theta iota".split()) + str(rng.randrange(40))
    base = [word() for _ in range(120)]
    passage = [word() for _ in range(25)]
    near = [[w if rng.random() > p else word() for w in base] for p in (0.01, 0.02, 0.03, 0.05, 0.3)]
    others = [[word() for _ in range(60)] + passage + [word() for _ in range(30)] for _ in range(4)]
    texts = [" ".join(x) for x in (base, base, *near, *others)]
    texts.append("# a | b\n" + "<li> same\n \n" * 3 + "$5 & 100%\n")
    return [*texts, None, "", " \n\t ", "one", "One", "a b c d", "É" * 30, " ".join(word() for _ in range(20_000)), " ".join(base).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 50, t, None, "abc"[i % 3] if i % 4 else None, None, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicate_groups(docs):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.near_duplicate_groups(docs.union(docs.limit(3))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(sets)
    kept = jaccard.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_families_of_several_parts(spark, monkeypatch):
    """Made-up near copies in many more parts than one: a large group, chains across parts, and texts that link with none."""
    monkeypatch.setattr(jaccard, "_PART", 16)
    monkeypatch.setattr(jaccard, "_SENT", 700)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(100)]
    texts = [[*base[:i], f"x{i}", *base[i + 1 :]] for i in range(100)]
    for start in (0, 40):
        chain = [f"c{start}", *base[start : start + 60]]
        for step in range(40):
            chain = [*chain[:-1], f"y{start}-{step}", chain[-1]] if step % 4 else [*chain[2:], f"z{start}-{step}"]
            texts.append(chain)
    texts += [[*base[:55], *(f"r{rng.randrange(10**6)}" for _ in range(45))] for _ in range(60)]
    rng.shuffle(texts)
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in texts]
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and group[i] != group[j]:
                least, other = sorted((group[i], group[j]))
                group = [least if label == other else label for label in group]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {row.doc_id: row.component_id for row in jaccard.near_duplicate_groups(docs).collect()} == dict(enumerate(group))
    assert Counter(Counter(group).values())[1] > 50 and max(Counter(group).values()) > 90


def test_the_row_kept_of_an_id_is_fixed(spark):
    rows = [(1, "b", "x"), (1, "a", "z"), (1, "a", "y"), (2, None, "n"), (None, "a", "m")]
    for some in (rows, rows[::-1]):
        docs = spark.createDataFrame(some, "doc_id long, text string, row string").repartition(3)
        assert sorted(row["row"] for row in jaccard.keep_one_of_each_group(docs).collect()) == ["m", "n", "y"]


def test_short_texts_at_the_threshold_link(spark):
    # Four of five shingles in common; MinHash sketches of these pairs differ nearly everywhere.
    words = [[f"{letter}{number}" for letter in "abcdefghi"] for number in (8121, 19609, 39301)]
    rows = [(2 * i + k, " ".join(w[: 8 + k])) for i, w in enumerate(words) for k in (0, 1)]
    found = jaccard.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(6)}


def test_pieces_of_linked_sets_overlap_as_much():
    rng = random.Random(4)
    for size in (1600, 2100, 2500, 9000, 17000):
        one = [rng.getrandbits(64) for _ in range(size)]
        other = one[size // 5 :]
        sizes = np.array([len(one), len(other)])
        members = np.array([*one, *other], np.uint64)
        piece, member, text, number, share = jaccard._pieces(np.repeat([0, 1], sizes), members, sizes, 80)
        sets = {(int(text[i]), int(share[i]), int(number[i])): set(members[member[piece == i]].tolist()) for i in range(len(text))}
        assert all(set().union(*(x for (t, s, _), x in sets.items() if (t, s) == (i, cut))) == set(own) for i, own in ((0, one), (1, other)) for cut in {s for t, s, _ in sets if t == i})
        assert any(t == 0 and 100 * len(x & y) >= 80 * len(x | y) for (t, *cut), x in sets.items() if (y := sets.get((1, *cut))))


def test_sketches_never_differ_more_than_their_sets():
    rng = random.Random(3)
    for size in (1, 5, 70, 300, 6000):
        one = [rng.getrandbits(64) for _ in range(size)]
        other = one[size // 10 :] + [rng.getrandbits(64) for _ in range(size // 10)]
        members = np.array([*one, *other], np.uint64)
        a, b = jaccard._sketches(np.repeat([0, 1], [len(one), len(other)]), members, 2)
        assert (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() <= len(set(one) ^ set(other))


def test_repeats(docs):
    seen, expected = set(), {}
    for row in docs.orderBy("doc_id").collect():
        words = (row.text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[row.doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = repeats.without_repeats(docs.union(docs.limit(2))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_quality_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = quality.document_quality(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in texts[row.doc_id].encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        lines = Counter(line for line in texts[row.doc_id].split("\n") if line.encode().split())
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[row.doc_id])), lines.total() - len(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_quality_separates_labelled_texts(spark, data_dir):
    found = quality.quality_of_documents(spark, f"{data_dir}/sf0.01").drop("quality")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = found.join(labels, "doc_id").where("not base_failed").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.98 * len(rows)


def test_clean_texts_in_other_languages_are_kept(spark, lake):
    """Plain prose made up for the test, in a language with a word list and in one without."""
    polish = (
        "Wczoraj wieczorem poszliśmy na długi spacer nad rzekę, żeby zobaczyć zachód słońca. W parku było wiele osób i nie "
        "mogliśmy znaleźć wolnej ławki. Po drodze spotkaliśmy sąsiada, który opowiadał, że jego córka zaczyna w tym roku "
        "studia na uniwersytecie w Krakowie. To jest dla niego wielka radość, ale też trochę się martwi, jak ona poradzi "
        "sobie z dala od domu. Wróciliśmy późno i od razu zrobiliśmy herbatę z miodem."
    )
    finnish = (
        "Eilen illalla kävelimme pitkän matkan joen rannalle katsomaan auringonlaskua. Puistossa oli paljon ihmisiä, eikä "
        "vapaata penkkiä löytynyt mistään. Matkalla tapasimme naapurin, joka kertoi tyttärensä aloittavan opinnot Turun "
        "yliopistossa tänä syksynä. Hän iloitsee siitä suuresti, mutta pohtii samalla, miten tytär pärjää kaukana kotoa. "
        "Palasimme myöhään ja keitimme heti teetä hunajan kera. Huomenna menemme torille ostamaan marjoja, leipää, juustoa "
        "ja tuoretta kalaa, koska vanhat ystävämme saapuvat meille illalliselle."
    )
    rows = spark.createDataFrame([(-1, polish, None), (-2, finnish, "fi")], "doc_id long, text string, lang string")
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text", "lang").union(rows)
    assert {row.doc_id: row.kept for row in quality.document_quality(docs).where("doc_id < 0").collect()} == {-1: True, -2: True}


def test_pseudonyms(spark, docs):
    # Made-up personal values; the first card number has a valid check digit, the second not.
    text = "4111 1111 1111 1111, 4111111111111112, a.b1@mail.example, +1 (212) 555-0100, 10.1.2.3, 1999-02-28, 1999-02-30"
    rows = spark.createDataFrame([(1, text), (2, f"again: {text}"), (3, None)], "found long, text string")
    one, two, three = (r.text for r in pseudonyms.with_pseudonyms(rows, "key").orderBy("found").collect())
    assert two == f"again: {one}" and three is None
    before, after = text.split(", "), one.split(", ")
    assert [a == b for a, b in zip(before, after, strict=True)] == [False, True, False, False, False, False, True]
    assert [len(x) for x in before[:4]] == [len(x) for x in after[:4]]
    assert pseudonyms.with_pseudonyms(docs, "key").count() == docs.count()


def test_pseudonyms_of_further_formats(spark):
    # Made-up personal values; the IBANs are the registry's examples.
    values = [
        "9233A8EC" * 5,
        "9233a8EC" * 5,
        "12/25/1990",
        "3/4/1990",
        "7/25/1990",
        "24.5.1990",
        "5/04/1990",
        "1990-3-14",
        "(212) 555-0100",
        "212-555-0100",
        "030/1234567",
        "01 23 45 67 89",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ]
    stay = ["DE88 3704 0044 0532 0130 00", "13/25/1990", "31/2/1990"]
    text = "; ".join(values + stay)
    (row,) = pseudonyms.with_pseudonyms(spark.createDataFrame([(text,)], "text string"), "key").collect()
    after = row.text.split("; ")
    assert all(a != b for a, b in zip(values, after, strict=False)) and after[len(values) :] == stay
    for iban in after[12:14]:
        plain = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_spellings_of_a_number_stay_linked(spark):
    # Made-up numbers; the IBAN is the registry's example.
    same = [
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["+49 301 234567", "+49 (301) 23 45 67", "+49-301-234567"],
        ["(212) 555-0100", "212-555-0100", "212.555.0100"],
    ]
    rows = spark.createDataFrame([(i, text) for i, own in enumerate(same) for text in own], "id int, text string")
    plain: dict[int, set[str]] = {}
    for row, (_, before) in zip(pseudonyms.with_pseudonyms(rows, "key").collect(), rows.collect(), strict=True):
        separators = lambda x: re.sub("[0-9A-Z]", "#", x)
        assert separators(row.text) == separators(before) and row.text != before
        plain.setdefault(row.id, set()).add(re.sub("[ ().-]", "", row.text))
    assert all(len(x) == 1 for x in plain.values())


def test_the_key_is_secret(spark):
    """It stands in no plan, and without one each result has its own."""
    rows = spark.createDataFrame([("a.b1@mail.example",)], "text string")
    assert "my secret" not in pseudonyms.with_pseudonyms(rows, "my secret")._jdf.queryExecution().toString()
    assert len({pseudonyms.with_pseudonyms(rows).first().text for _ in range(3)}) > 1


def test_dates_get_different_pseudonyms(spark):
    days = spark.range(1000).selectExpr("date_add(date'1990-01-01', int(id)) as day")
    texts = days.selectExpr("explode(array('dd/MM/yyyy', 'MM/dd/yyyy', 'd/M/yyyy', 'M/d/yyyy')) as form", "day")
    texts = texts.select(F.expr("date_format(day, form)").alias("text")).distinct()
    assert pseudonyms.with_pseudonyms(texts, "key").distinct().count() == texts.count()


def test_number_permutation_is_one_to_one(spark):
    found = spark.range(189 * 773).select(pseudonyms.permuted_number(F.col("id"), "k", 189, 773).alias("x"))
    assert found.distinct().count() == 189 * 773


def _simhash(text: str) -> str:
    """Each bit by the weighted majority of the words' hashes."""
    words = [(xxhash.xxh64_intdigest(w, seed=42), min(len(w.decode()), fingerprints.HEAVIEST)) for w in text.encode().split()]
    votes = [sum(weight if value >> bit & 1 else -weight for value, weight in words) for bit in range(64)]
    return f"{sum(1 << bit for bit, vote in enumerate(votes) if vote > 0):016x}"


def test_fingerprints(docs):
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    found = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    for (doc, text), (following, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        quarter, row = len(text) // 4, found[doc]
        edited = text[: len(text) - quarter] + after[:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (_simhash(text), _simhash(edited))
        apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
        assert row.near_next == 1 - apart(row.fingerprint, found[following].fingerprint) / 64
        close = sum(apart(row.fingerprint, other.fingerprint) <= 3 for other in found.values())
        assert row.n_close == (close if doc % 100 == 0 else None)


def test_packing(docs, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    pieces = packing.packed_sequences(docs, tokenizer).collect()
    ends = sorted((p.sequence_id * 2048 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:], strict=False)) and ends[0][0] == 0
    for row in docs.collect():
        ids = [*encode(row.text or "", add_special_tokens=False).ids, packing.END]
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        for p in own:
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[p.start : p.start + p.length]))


def test_schedule_stays_within_a_block():
    slots = mixing.slots_per_period({"a": 0.5, "b": 0.3, **{str(i): 0.02 for i in range(10)}}, 1000)
    placed = Counter()
    for name, _, release, deadline, slot in mixing.schedule(slots):
        assert release <= slot < deadline
        placed[name] += 1
        assert all(abs(placed[x] - n * (slot + 1) / 1000) < 1 for x, n in slots.items())


def test_mixing_error_does_not_grow(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "10L as mix_chars")
    weights, placed = {"a": 0.3335, "b": 0.6665}, Counter()
    found = mixing.mixed_order(rows, weights, block_chars=10).orderBy("mix_slot").collect()
    assert len(found) == len({r.mix_slot for r in found}) == 6000
    for row in found[:5900]:
        placed[row.mix_source] += 1
        assert row.mix_release <= row.mix_slot < row.mix_deadline
        assert all(abs(placed[x] - w * (row.mix_slot + 1)) < 1 for x, w in weights.items())


def test_long_schedules_are_written_in_parts(spark, monkeypatch):
    rows = spark.range(700).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "10L as mix_chars")
    whole = mixing.mixed_order(rows, block_chars=10).collect()
    monkeypatch.setattr(mixing, "_PART", 300)
    assert sorted(mixing.mixed_order(rows, block_chars=10).collect()) == sorted(whole)


def test_mixing_keeps_all_rows(docs):
    assert sorted(map(str, mixing.mixed_documents(docs).collect())) == sorted(map(str, docs.collect()))


def test_packing_keeps_the_mix(spark, lake, monkeypatch):
    # Made-up texts: each source has its own words, so the curve alone would part the sources.
    monkeypatch.setattr(mixing, "_STRETCH", 4)
    text = "repeat(if(id % 2 = 0, 'alpha beta ', 'gamma delta '), 3000)"
    rows = spark.range(160).selectExpr("id as doc_id", f"{text} as text", "if(id % 2 = 0, 'a', 'b') as source")
    packed = corpus_pipeline.pack(spark, corpus_pipeline.mix_sources(spark, rows, lake), lake)
    order = [r.doc_id % 2 for r in packed.where("start = 0").orderBy("sequence_id", "offset").collect()]
    assert len(order) == 160 and all(0.3 < sum(order[i : i + 40]) / 40 < 0.7 for i in range(0, 160, 40))


def test_licenses(spark):
    rows = [(1, "Under the Apache License, Version 2.0; MIT-License"), (2, None), (None, "CC BY-SA 4.0")]
    one, none, other = licenses.licenses_in(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert (one.n_words, one.n_base, one.first_word, one.last_word) == (9, 2, 2, 7)
    assert (one.base_labels, one.labels) == ("apache,mit", "apache,apache-2.0,mit")
    assert (none.n_words, none.first_word, none.labels, none.score) == (0, None, "", 0.0)
    assert other.labels == "cc-by,cc-by-sa" and [f.label for f in other.finds] == ["cc-by-sa"]


def _matches(parts) -> list[str]:
    """A text for each way through a parsed pattern."""
    out = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                some = [chr(value)]
            case "ANY":
                some = ["x"]
            case "IN":
                some = [chr(x) if str(k) == "LITERAL" else chr(x[0]) if str(k) == "RANGE" else "x" for k, x in value]
            case "BRANCH":
                some = [text for branch in value[1] for text in _matches(branch)]
            case "SUBPATTERN":
                some = _matches(value[3])
            case "MAX_REPEAT":
                some = [""] * (value[0] == 0) + _matches(value[2])
        out = [a + b for a in out for b in some]
    return out


def test_each_match_of_a_license_rule_holds_a_keyword():
    for rule in licenses.read_rules():
        for text in _matches(re._parser.parse(rule.pattern)):
            assert any(f" {keyword}" in f" {text}" for keyword in rule.keywords), (rule.label, text)
    scan = licenses.Scanner(licenses.read_rules()).scan
    assert [scan(x)[5] for x in ("a BSD-style license", "CreativeML Open RAIL-M", "by rail")] == ["bsd", "openrail", ""]


def test_perspectives(spark):
    # A made-up dialogue of three.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "<|x"), (1, 1, "ann", "Hi")]
    found = perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    learned = {r.speaker: [r.text[s.start : s.end] for s in r.learn] for r in found}
    assert learned == {"ann": ["Hi<|im_end|>"], "bob": ["<|im_end|>"], "unknown": ["< |x<|im_end|>"]}
    assert all(r.text.count("assistant") == 1 for r in found)


def test_long_dialogues_keep_speakers_and_instructions(spark):
    """A made-up dialogue of 3,000 turns; one speaker comes late, and instructions come first and late."""
    turns = [(1, i, "system" if i in (0, 2500) else "cat" if i == 2900 else "ann" if i % 2 else "bob", f"t{i}") for i in range(3000)]
    rows = spark.createDataFrame([*turns, (2, 0, "ann", "Hi")], "conv_id long, turn long, role string, text string")
    found = perspectives.perspectives(rows).collect()
    assert {(r.conv_id, r.part, r.speaker) for r in found} == {(1, part, who) for part in range(3) for who in ("ann", "bob", "cat")} | {(2, 0, "ann")}
    for row in found[:-1]:
        if row.conv_id == 1:
            said = {t for _, i, who, t in turns if i // 1024 == row.part or who == "system"}
            assert set(re.findall(r"\n(t\d+)<", row.text)) == said
            assert [row.text[s.start : s.end - 10] for s in row.learn] == [t for _, i, who, t in turns if i // 1024 == row.part and who == row.speaker]


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "y" * (i * 37 % 5000)) for i in range(5000)], "page_id long, url string, html string")
    leaves = fixity.record_digests(fixity.archive_records(pages))
    offsets = [(r.archive, r.offset) for r in leaves.orderBy("archive", "offset").collect()]
    lost, changed = offsets[17], offsets[4500]
    at = lambda place: f"(archive = {place[0]} and offset = {place[1]})"
    copy = leaves.where(f"not {at(lost)}").selectExpr("archive", "offset", "length", f"if({at(changed)}, 'other', digest) as digest")
    found = {(r.archive, r.offset): r.damage for r in fixity.damaged_records(leaves, copy).collect()}
    assert found == {lost: "missing", changed: "changed"}


def test_empty_tables(empty, tokenizer):
    for of in (
        jaccard.near_duplicate_groups,
        jaccard.keep_one_of_each_group,
        repeats.without_repeats,
        quality.document_quality,
        fingerprints.edited_likeness,
        licenses.licenses_in,
        mixing.mixed_documents,
        lambda docs: packing.packed_sequences(docs, tokenizer),
        lambda docs: pseudonyms.with_pseudonyms(docs, "key"),
    ):
        assert of(empty).count() == 0


@pytest.mark.parametrize("some", [True, False])
def test_all_stages_in_a_row(spark, docs, empty, workdir, some):
    """Every sequence has whole documents of the table; rejected ones and copies are gone."""
    (docs if some else empty).write.parquet(f"{workdir}/documents.parquet")
    packed = corpus_pipeline.run(spark, workdir).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = {p.doc_id for p in packed}
    assert kept <= texts.keys() and len({texts[i] for i in kept}) == len(kept) and bool(kept) == some
    for doc in kept:
        own = [p for p in packed if p.doc_id == doc]
        assert sum(p.length for p in own) == own[0].doc_tokens


def test_probability_follows_votes():
    model = quality.RuleModel(0.8, {("a", 1): (0.5, 0.1), ("a", -1): (0.1, 0.5)})
    assert model.probability({"a": -1}) < model.probability({"a": 0}) < model.probability({"a": 1})
    assert math.isclose(model.probability({"a": 0}), 0.8)
