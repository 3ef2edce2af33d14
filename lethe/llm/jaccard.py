"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by at least the chosen
share of their union. Sets that can link are compared in signature trees: a node holds the
OR of its sets' token bitmaps and the range of their sizes, and two trees are traversed
together, leaving out each pair of nodes whose largest possible overlap is too small.

A single tree over a corpus would have bitmaps full of ones near its root, so there is one
tree for each family, the documents that can reach each other over shared rare shingles:

1. equal sets are joined into one class, which one document stands for;
2. shingles are ordered by how frequent they are. Of two sets that link, the first
   ``n - ceil(0.8 n) + 1`` shingles of each must have one in common, whatever the order;
   with rare ones first, hardly any others do;
3. sets with such a shingle in common are compared by small sketches, which tell near
   copies from texts that only share a passage. Sketches never differ in more bits than
   their sets do in members, so no link is lost. A long set is cut into pieces by hash, each
   with a sketch and rare shingles of its own: of two sets that link, two such pieces overlap
   as much as the sets do on the whole. What may link forms a family;
4. each family, or each part of a large one, is a task. It verifies the pairs that its trees
   leave, and returns links that connect what is connected, not every pair. A few leaders
   stand in all parts of a family, so near copies of one text are connected across parts;
5. of two sets that are still apart, one lies outside the family's largest group. Only such
   sets meet the other parts;
6. connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.llm.components import connected_components
from lethe.llm.native import settled
from lethe.llm.wordhash import Words, mixed, slices, window_hashes

SHINGLE = 5
#: Counters of shingle frequencies; equal ones share a counter, which only affects the order.
_COUNTERS = 1 << 18
#: Sets of a family that one part holds, on average, and their members.
_PART, _MEMBERS = 1024, 1 << 22
#: Sets of a large family that stand in each of its parts.
_LEADERS = 8
#: Rows of six longs that may be sent to all tasks; more are joined by a shuffle of the texts.
_SENT = 1 << 19
_FANOUT = 8
#: Least and greatest width of a sketch, as powers of two of bits, and members of a piece.
_NARROW, _WIDE, _PIECE = 6, 12, 1 << 11


def _grouped(group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted by ``group``, otherwise kept; small group numbers are sorted by their digits, not compared."""
    return order[np.argsort(group[order].astype(np.min_scalar_type(int(group.max(initial=0)))), kind="stable")]


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, shingle)`` of each distinct shingle, sorted.

    A text with fewer words than a shingle has its whole sequence as one shingle.
    """
    hashes, counts = words.hashes(), words.counts()
    owner = np.repeat(np.arange(len(counts)), counts)
    at = words.window_at(SHINGLE)
    owners, shingles = [owner[at]], [window_hashes(hashes, SHINGLE)[at]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        owners.append(short)
        shingles.append(window_hashes(hashes, size)[words.first[short]] if len(short) else hashes[:0])
    owner, shingle = np.concatenate(owners), np.concatenate(shingles)
    order = _grouped(owner, np.argsort(shingle))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def _set_keys(owner: np.ndarray, shingle: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each text's set and two keys that depend on nothing but its members."""
    size = np.bincount(owner, minlength=n)
    some = np.flatnonzero(size)
    head = np.searchsorted(owner, some)
    keys = np.zeros((2, n), np.uint64)
    if len(some):
        keys[0, some] = np.add.reduceat(mixed(shingle), head)
        keys[1, some] = np.add.reduceat(mixed(shingle ^ np.uint64(0x5851F42D4C957F2D)), head)
    return size, keys[0].view(np.int64), keys[1].view(np.int64)


def _level(size: np.ndarray) -> np.ndarray:
    """Width of the sketches of sets of some sizes, as a power of two."""
    return np.clip(np.ceil(np.log2(2 * np.maximum(size, 1))), _NARROW, _WIDE).astype(np.int64)


def _sketches(owner: np.ndarray, shingle: np.ndarray, n: int) -> list[bytes]:
    """For each set, one bit for each slot of a hash table: whether an odd number of members fall there.

    Each member that only one of two sets has turns one bit, so sketches of equal width
    differ in at most as many bits as their sets do in members. The width is two to four
    bits a member. Folding the halves by exclusive or gives the sketch of half the width.
    """
    width = 1 << _level(np.bincount(owner, minlength=n))
    head = np.cumsum(width) - width
    slot = head[owner] + (mixed(shingle) & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(slot, minlength=width.sum()) & 1).astype(bool)).tobytes()
    return [odd[i // 8 : (i + size) // 8] for i, size in zip(head.tolist(), width.tolist(), strict=True)]


def _pieces(owner: np.ndarray, shingle: np.ndarray, size: np.ndarray, percent: int):
    """``(piece, member)`` for all members of all pieces, and for each piece its text, number and share.

    A set of a power of two times ``_PIECE`` members is cut into as many pieces. A linked set
    may be smaller and cut into half as many, so sets near a border are also cut that way.
    """
    cuts = lambda n: 1 << np.ceil(np.log2(np.maximum(n / _PIECE, 1))).astype(np.int64)
    many, few = cuts(size), cuts(-(-percent * size // 100))
    twice = np.flatnonzero(few < many)
    again = np.flatnonzero((few < many)[owner])
    text, share = np.concatenate([np.arange(len(size)), twice]), np.concatenate([many, few[twice]])
    head = np.cumsum(share) - share
    member = np.concatenate([np.arange(len(owner)), again])
    cut = np.concatenate([owner, len(size) + np.searchsorted(twice, owner[again])])
    piece = head[cut] + (mixed(shingle[member] + np.uint64(1)) % share[cut].astype(np.uint64)).astype(np.int64)
    return piece, member, np.repeat(text, share), np.arange(share.sum()) - np.repeat(head, share), np.repeat(share, share)


def _piece_keys(key: np.ndarray, number: np.ndarray, share: np.ndarray) -> np.ndarray:
    return mixed(key.view(np.uint64) + mixed(((share << 32) + number).astype(np.uint64))).view(np.int64)


_SETS = "doc_id long, n long, key long, more long, pieces array<struct<piece: long, n: long, sketch: binary>>"


def _sets(percent: int):
    """Task that describes the set of each text, and each of its pieces."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in slices(batch.column("text"), lower=True):
                owner, shingle = shingle_sets(words)
                size, key, more = _set_keys(owner, shingle, end - begin)
                piece, member, text, number, share = _pieces(owner, shingle, size, percent)
                found = [
                    pa.array(_piece_keys(key[text], number, share)),
                    pa.array(np.bincount(piece, minlength=len(text))),
                    pa.array(_sketches(piece, shingle[member], len(text)), pa.binary()),
                ]
                order = np.argsort(text, kind="stable")
                rows = pa.StructArray.from_arrays(found, ["piece", "n", "sketch"]).take(pa.array(order))
                bounds = np.searchsorted(text[order], np.arange(end - begin + 1)).astype(np.int32)
                columns = [batch.column("doc_id").slice(begin, end - begin), *map(pa.array, (size, key, more))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(pa.array(bounds), rows)], ["doc_id", "n", "key", "more", "pieces"]
                )

    return of


def _families(percent: int):
    """Task that finds edges between sets that may link, from rows sorted by shingle and set.

    Linked sets of ``m`` and ``n`` members differ in at most ``n * (100 / percent - 1)`` of
    them, and ``m`` is at most ``n * 100 / percent``. Each set that is not as close as that to
    an earlier leader of its shingle, in members and in size, becomes a leader, and belongs
    with every leader that a set linked with it could be close to. So linked sets share a
    leader, while any number of copies needs only one. Sketches are compared at each width
    that a linked set may have.

    Sets meet again over many shingles; an edge is only returned where it connects what the
    task has not yet connected.
    """
    spare = 100 - percent

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, groups = None, {}
        above: dict[int, int] = {}

        def top(key: int) -> int:
            while (up := above.get(key, key)) != key:
                above[key] = above.get(up, up)
                key = up
            return key

        for batch in batches:
            edges = []
            size = batch.column("n").to_numpy()
            lowest, highest = _level(-(-percent * size // 100)).tolist(), _level(size).tolist()
            names = ("shingle", "key", "sketch")
            rows = zip(*(batch.column(name).to_pylist() for name in names), size.tolist(), lowest, highest, strict=True)
            for current, key, sketch, n, low, level in rows:
                if current != shingle:
                    shingle, groups = current, {}
                mine = np.frombuffer(sketch, np.uint64)
                while True:
                    leaders, sketches, sizes = groups.get(level) or ([], np.zeros((0, len(mine)), np.uint64), np.zeros(0, np.int64))
                    near = False
                    if leaders:
                        apart = np.bitwise_count(sketches[: len(leaders)] ^ mine).sum(1, dtype=np.int64)
                        met = np.flatnonzero(percent * percent * apart <= spare * (100 + percent) * n)
                        for i, size, differ in zip(met.tolist(), sizes[met].tolist(), apart[met].tolist(), strict=True):
                            least, most = min(size, n), max(size, n)
                            if percent * percent * most > 10_000 * least:
                                continue
                            near = near or percent * differ <= spare * n and percent * most <= 100 * least
                            one, other = top(leaders[i]), top(key)
                            if one != other:
                                above[max(one, other)] = min(one, other)
                                edges.append((max(one, other), min(one, other)))
                    if not near:
                        if len(leaders) == len(sketches):
                            sketches = np.concatenate([sketches, np.zeros((len(leaders) + 4, len(mine)), np.uint64)])
                            sizes = np.concatenate([sizes, np.zeros(len(leaders) + 4, np.int64)])
                        sketches[len(leaders)], sizes[len(leaders)] = mine, n
                        leaders.append(key)
                        groups[level] = leaders, sketches, sizes
                    if level == low:
                        break
                    level, mine = level - 1, mine[: len(mine) // 2] ^ mine[len(mine) // 2 :]
            found = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return of


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shingles occur, repeats within a text included; shorter texts' don't matter."""
    total = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for _, _, words in slices(batch.column("text"), lower=True):
            shingle = window_hashes(words.hashes(), SHINGLE)[words.window_at(SHINGLE)]
            total += np.bincount((shingle % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "count"])


def _rare_shingles(frequency, percent: int):
    """Task that lists, for each set, the shingles of which a linked set must share one."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in slices(batch.column("text"), lower=True):
                owner, shingle = shingle_sets(words)
                size, key, _ = _set_keys(owner, shingle, end - begin)
                piece, member, text, number, share = _pieces(owner, shingle, size, percent)
                shingle = shingle[member]
                # Equally frequent shingles stay in the order of their hashes.
                order = _grouped(piece, np.argsort(frequency.value[shingle % np.uint64(_COUNTERS)], kind="stable"))
                piece, shingle = piece[order], shingle[order]
                size = np.bincount(piece, minlength=len(text))
                rank = np.arange(len(piece)) - (np.cumsum(size) - size)[piece]
                first = rank < (size + (-percent * size // 100) + 1)[piece]
                piece, shingle = piece[first], shingle[first]
                # Pieces of differently cut sets have nothing to tell each other.
                shingle = np.where(share[piece] > 1, mixed(shingle + share[piece].astype(np.uint64)), shingle)
                keys = key[text[piece]], _piece_keys(key[text], number, share)[piece]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shingle.view(np.int64), *keys)], ["shingle", "key", "piece"])

    return of


class _Tree:
    """Signature tree over sets sorted by size; ``levels[0]`` holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        bitmap = np.zeros((len(sets), bits // 8), np.uint8)
        for row, members in zip(bitmap, sets, strict=True):
            places = np.zeros(bits, bool)
            places[(members % np.uint64(bits)).astype(np.int64)] = True
            row[:] = np.packbits(places)
        size = np.array([len(x) for x in sets])
        bitmap = bitmap.view(np.uint64)
        #: bitmap, smallest and largest size, most members that share a bit with others
        self.levels = [(bitmap, size, size, size - np.bitwise_count(bitmap).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bitmap, least, most, extra = self.levels[-1]
            head = np.arange(0, len(bitmap), _FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmap, head),
                    np.minimum.reduceat(least, head),
                    np.maximum.reduceat(most, head),
                    np.maximum.reduceat(extra, head),
                )
            )


def _possible(one: _Tree, other: _Tree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that the trees' signatures don't rule out, in runs."""
    waiting = [(max(len(one.levels), len(other.levels)) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > 8192:
            waiting += [(depth, a[8192:], b[8192:]), (depth, a[:8192], b[:8192])]
            continue
        i, j = min(depth, len(one.levels) - 1), min(depth, len(other.levels) - 1)
        (bits_a, least_a, most_a, extra_a), (bits_b, least_b, most_b, extra_b) = one.levels[i], other.levels[j]
        fits = (100 * most_a[a] >= percent * least_b[b]) & (100 * most_b[b] >= percent * least_a[a])
        a, b = a[fits], b[fits]
        overlap = np.bitwise_count(bits_a[a] & bits_b[b]).sum(1, dtype=np.int64) + np.minimum(extra_a[a], extra_b[b])
        fits = (100 + percent) * overlap >= percent * (least_a[a] + least_b[b])
        a, b = a[fits], b[fits]
        if not depth:
            yield a, b
            continue
        step = np.arange(_FANOUT)
        down = lambda x, level, tree: x[:, None] * _FANOUT + step if level == depth else x[:, None]
        below_a, below_b = down(a, i, one), down(b, j, other)
        shape = (len(a), below_a.shape[1], below_b.shape[1])
        a, b = np.broadcast_to(below_a[:, :, None], shape).ravel(), np.broadcast_to(below_b[:, None, :], shape).ravel()
        size_a, size_b = len(one.levels[min(depth - 1, i)][0]), len(other.levels[min(depth - 1, j)][0])
        there = (a < size_a) & (b < size_b)
        waiting.append((depth - 1, a[there], b[there]))


def linked_pairs(
    ids: np.ndarray, side: np.ndarray, group: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between sets of the two sides, or within the only one, that connect all that link.

    Sets of equal ``group`` are known to be connected.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sides = [[k for k in order if side[k] == s] for s in np.unique(side)]
    bits = 1 << int(np.clip(8 * np.median([len(x) for x in sets]), 512, 1 << 16)).bit_length()
    trees = [_Tree([sets[k] for k in side], bits) for side in sides]
    label, links = np.unique(group, return_inverse=True)[1], []
    one, other = np.array(sides[0]), np.array(sides[-1])
    for a, b in _possible(trees[0], trees[-1], percent):
        a, b = one[a], other[b]
        while len(a := a[apart := label[a] != label[b]]):
            b = b[apart]
            for x, y in zip(a[:64].tolist(), b[:64].tolist(), strict=True):
                if label[x] == label[y]:
                    continue
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    links.append((int(ids[x]), int(ids[y])))
                    label[label == label[y]] = label[x]
            a, b = a[64:], b[64:]
    return links


def _links(percent: int):
    def of(table: pa.Table) -> pa.Table:
        sets = []
        for chunk in table.column("text").chunks:
            for begin, end, words in slices(chunk, lower=True):
                owner, shingle = shingle_sets(words)
                sets += np.split(shingle, np.searchsorted(owner, np.arange(1, end - begin)))
        known = (table.column(name).to_numpy() for name in ("doc_id", "side", "group"))
        found = linked_pairs(*known, sets, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return of


def _compared(places: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the texts that ``places`` deals to each task, by ``doc_id``."""
    places = settled(places)
    rows = texts.join(F.broadcast(places) if places.count() <= _SENT else places, "doc_id")
    return rows.groupBy("family", "part", "block").applyInArrow(_links(percent), "a long, b long")


def _family_links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that connect all that link in each family; ``members`` has ``family``, ``doc_id`` and set size ``n``."""
    nothing = F.lit(0).cast("long")
    number = F.xxhash64("doc_id")
    parts = F.greatest(F.ceil(F.count("*") / _PART), F.ceil(F.sum("n") / _MEMBERS)).alias("parts")
    members = members.join(members.groupBy("family").agg(parts), "family")
    members = settled(members.select("family", "doc_id", "parts", F.pmod(number, "parts").alias("part")))
    large = members.where("parts > 1")
    leaders = large.groupBy("family", F.pmod(number, F.lit(_LEADERS))).agg(F.min("doc_id").alias("doc_id"), F.first("parts").alias("parts"))
    leaders = leaders.select("family", "doc_id", F.explode(F.sequence(nothing, F.col("parts") - 1)).alias("part"))
    places = members.select("family", "doc_id", "part").union(leaders).distinct()
    places = places.select("*", nothing.alias("block"), nothing.alias("side"), F.col("doc_id").alias("group"))
    groups = connected_components(_compared(places, texts, percent)).withColumnRenamed("component", "group")
    links = groups.select(F.col("node").alias("a"), F.col("group").alias("b"))

    grouped = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "doc_id"))
    sizes = grouped.groupBy("family", "group").count()
    largest = sizes.groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    outside = settled(grouped.join(largest, "family").where("group <> largest").drop("largest"))
    if outside.isEmpty():
        return links
    blocks = outside.groupBy("family").agg(F.ceil(F.count("*") / _PART).alias("blocks"))
    every = lambda n: F.explode(F.sequence(nothing, F.col(n) - 1))
    met = grouped.join(blocks, "family").withColumn("block", every("blocks")).withColumn("side", nothing)
    meeting = outside.join(blocks, "family").withColumn("block", F.pmod(number, "blocks")).withColumn("side", nothing + 1)
    meeting = meeting.withColumn("part", every("parts"))
    names = ["family", "doc_id", "part", "block", "side", "group"]
    return links.union(_compared(met.select(names).union(meeting.select(names)), texts, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row for each id.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. A text without words is empty and links with nothing. An id with several rows
    stands for all their texts; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    context = docs.sparkSession.sparkContext
    most = np.iinfo(np.uint16).max
    sets = settled(texts.mapInArrow(_sets(percent), _SETS))
    classes = sets.where("n > 0").groupBy("key", "more").agg(F.min("doc_id").alias("class"), F.min("n").alias("n"))

    frequency = np.zeros(_COUNTERS, np.int64)
    for row in texts.mapInArrow(_counts, "counter long, count long").groupBy("counter").agg(F.sum("count")).toLocalIterator():
        frequency[row[0]] = row[1]
    rare = texts.mapInArrow(_rare_shingles(context.broadcast(np.minimum(frequency, most).astype(np.uint16)), percent), "shingle long, key long, piece long")
    # Near copies share many shingles; those that the same pieces share need only one comparison.
    same = Window.partitionBy("shingle")
    summed = F.sum(F.xxhash64("piece").bitwiseAND(F.lit((1 << 32) - 1))).over(same)
    holders = F.xxhash64(summed, F.min("piece").over(same), F.max("piece").over(same))
    others = F.min("key").over(same) != F.max("key").over(same)
    shared = rare.select("key", "piece", holders.alias("holders"), others.alias("others")).where("others")
    sketches = sets.where("n > 0").select(F.inline("pieces")).groupBy("piece").agg(F.min("n").alias("n"), F.min("sketch").alias("sketch"))
    met = shared.select(F.col("holders").alias("shingle"), "key", "piece").distinct().join(sketches, "piece").drop("piece")
    met = met.repartition("shingle").sortWithinPartitions("shingle", "key")
    families = connected_components(met.mapInArrow(_families(percent), "a long, b long"))
    families = families.withColumnRenamed("node", "key").withColumnRenamed("component", "family")

    members = classes.join(families, "key").select("family", F.col("class").alias("doc_id"), "n")
    links = _family_links(members, texts, percent)
    groups = connected_components(links).withColumnRenamed("node", "class")

    return (
        sets.join(classes.drop("n"), ["key", "more"], "left")
        .join(groups, "class", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n").alias("n_shingles"),
            F.min(F.coalesce("component", "class", "doc_id")).alias("component_id"),
        )
    )


def groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without all but one of each group.

    The smallest id stays, one row of it: the first in order of its columns' values, text
    first. Rows without an id stay as they are.
    """
    groups = near_duplicate_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    ordered = F.struct("text", *(f"`{name}`" for name, kind in docs.dtypes if name != "text" and "map<" not in kind and kind != "variant"))
    rows = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("__id")).agg(F.min_by(F.struct("*"), ordered).alias("row"))
    kept = rows.join(groups, F.col("__id") == F.col("__kept"), "left_semi")
    return kept.select("row.*").union(docs.where("doc_id is null"))
