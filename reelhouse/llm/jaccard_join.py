"""Near duplicates by exact Jaccard similarity of word sequences.

A document is the set of its runs of k words.  Two documents are linked when
their sets' Jaccard distance is at most a radius; every such link counts, found
exactly.

In a collection nearly all documents are at distance 1 from each other, where
distances to whole documents tell nothing.  So the join has two steps:

1.  Neighbourhoods.  Sets are cut into parts by a hash of their runs, into a
    few more parts than linked sets of their size can have different runs.  So
    linked sets have a part in common, whole.  Sets that do are tied together
    if their sketches allow a link.  A sketch counts a set's runs by hash, and
    two sketches never differ by more than their sets.  Without that test,
    chance ties would join ever more of a growing collection.
2.  Within a neighbourhood distances do tell sets apart.  Pivots divide it into
    Voronoi regions, each set joining its nearest pivot's; sets that the
    triangle inequality leaves within the radius of a region's members are
    copied to it.  Regions are joined recursively, and small ones by counting
    all overlaps at once.  A neighbourhood too large for one task is dealt out
    as pairs of blocks.

Equal sets are merged before all this, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text_arrays import Texts, key_groups, scramble, sequence_hashes, text_slices
from reelhouse.operators.graph import connected_components
from reelhouse.session import materialise

#: Bits of a run's hash that are kept beside the row number when sorting.
_HASH_BITS = 48
#: Bits of the filter that names the sets of any neighbourhood; a fuller filter only passes more sets on.
FILTER_BITS = 1 << 24
#: Sets joined by counting all their overlaps at once.
LEAF_SETS = 256
#: Sets of a neighbourhood that one task joins; larger ones are dealt out as pairs of such blocks.
BLOCK_SETS = 4000
#: Counts in a set's sketch, a byte each.
SKETCH_BINS = 128
#: Sets with a part in common whose sketches are compared in pairs; more are tied together as they are.
COMPARED_SETS = 2000


class Sets:
    """The sets of some texts' word runs: ``items[ends[i]:ends[i + 1]]`` is row i's, sorted, without repeats."""

    def __init__(self, texts: Texts, length: int) -> None:
        words = texts.lower().words()
        hashes = words.hashes()
        runs, begins = sequence_hashes(hashes, words.rows, length)
        rows = words.rows[begins]
        counts = words.counts()
        short = np.flatnonzero((counts > 0) & (counts < length))  # fewer words than a run: the whole text is one
        if len(short):
            first = np.concatenate([[0], np.cumsum(counts)])[short]
            whole = np.zeros(len(short), np.uint64)
            for k in range(length - 1):
                there = counts[short] > k
                whole[there] = scramble(whole[there] * np.uint64(31) + hashes[first[there] + k])
            runs, rows = np.concatenate([runs, whole]), np.concatenate([rows, short])
        # One sort of plain integers orders rows and their runs; text slices hold fewer rows than the bits above allow.
        packed = np.sort(rows.astype(np.uint64) << np.uint64(_HASH_BITS) | runs >> np.uint64(64 - _HASH_BITS))
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
        self.items = packed & np.uint64((1 << _HASH_BITS) - 1)
        self.rows = (packed >> np.uint64(_HASH_BITS)).astype(np.int64)
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])

    def keys(self) -> np.ndarray:
        """Two 64-bit numbers per row that equal sets share."""
        halves = []
        for salt in (1, 1 << 50):
            sums = np.zeros(len(self.items) + 1, np.uint64)
            np.cumsum(scramble(self.items + np.uint64(salt)), out=sums[1:])
            halves.append(scramble(sums[self.ends[1:]] - sums[self.ends[:-1]] + self.sizes.astype(np.uint64)))
        return np.stack(halves, axis=1)

    def sketches(self) -> np.ndarray:
        """Per row, how many runs fall into each of some bins, cut off at a byte."""
        counts = np.bincount(self.rows * SKETCH_BINS + (self.items % np.uint64(SKETCH_BINS)).astype(np.int64), minlength=len(self.sizes) * SKETCH_BINS)
        return np.minimum(counts, 255).astype(np.uint8).reshape(-1, SKETCH_BINS)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def size_classes(most: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The least size of each class, up to beyond ``most``, and how many runs linked sets up to its greatest size can differ in.

    Linked sets are in one class or in neighbouring ones.
    """
    least, differences = [1], []
    while least[-1] <= most or len(differences) < len(least):
        greatest = 100 * least[-1] // percent
        differences.append(2 * (100 - percent) * greatest // (100 + percent))
        if least[-1] > most:
            break
        least.append(greatest + 1)
    return np.array(least), np.array(differences)


def whole_parts(sets: Sets, chosen: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of the chosen rows' sets, and the row of each; linked sets have one in common.

    A set is cut once for its own size class and once for the next, where it may
    have larger partners.  Of its filled parts, one more is given than linked
    sets can differ in.  A set with too few filled parts gets a mark that all
    such sets of the class share.
    """
    least, differences = size_classes(int(sets.sizes.max(initial=0)), percent)
    kept = chosen[sets.rows]
    rows, items = sets.rows[kept], sets.items[kept]
    found, owners = [], []
    for step in (0, 1):
        of_row = np.minimum(np.searchsorted(least, sets.sizes, side="right") - 1 + step, len(least) - 1)
        wanted = differences[of_row] + 1
        parts = wanted + wanted // 4 + 2
        part = (scramble(items + np.uint64(7)) >> np.uint64(33)).astype(np.int64) % parts[rows]
        order = np.argsort(rows << 32 | part, kind="stable")
        in_row, in_part = rows[order], part[order]
        new = np.ones(len(order), bool)
        new[1:] = (in_row[1:] != in_row[:-1]) | (in_part[1:] != in_part[:-1])
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(scramble(items[order] + np.uint64(11)), starts) if len(starts) else np.zeros(0, np.uint64)
        row = in_row[starts]
        names = (of_row[row] << 32 | in_part[starts]).astype(np.uint64)
        hashes = scramble(sums + scramble(names + np.uint64(1)))
        largest_first = np.lexsort((hashes, -np.diff(np.append(starts, len(order))), row))
        row, hashes = row[largest_first], hashes[largest_first]
        filled = np.bincount(row, minlength=len(sets.sizes))
        early = np.arange(len(row)) - np.concatenate([[0], np.cumsum(filled)])[row] < wanted[row]
        sparse = np.flatnonzero((filled > 0) & (filled < wanted))
        found += [hashes[early], scramble(of_row[sparse].astype(np.uint64) + np.uint64(1 << 60))]
        owners += [row[early], sparse]
    hashes, rows = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each left set shares with each right set (with itself, a set may count fewer)."""
    both_sets = left if left is right else [*left, *right]
    both = np.concatenate(both_sets)
    rows = np.repeat(np.arange(len(both_sets)), [len(x) for x in both_sets])
    order = np.argsort(both)
    new = np.concatenate([[True], both[order][1:] != both[order][:-1]])[: len(order)]
    again = np.zeros(len(order), bool)  # elements that only one set has say nothing
    again[:-1] |= ~new[1:]
    again[1:] |= ~new[1:]
    rows, column = rows[order][again], np.cumsum(new[again]) - 1
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        side = np.zeros((len(both_sets), 2048), np.float32)
        side[rows[a:b], column[a:b] - start] = 1
        total += side[: len(left)] @ (side if left is right else side[len(left) :]).T
    return np.rint(total).astype(np.int64)


class Region:
    """Sets to be joined, and the groups found so far among them."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets = sets
        self.sizes = np.array([len(x) for x in sets])
        self.percent = percent
        self.leader = np.arange(len(sets))

    def roots(self) -> np.ndarray:
        """Each set's leader, with all ways to it shortened."""
        while ((further := self.leader[self.leader]) != self.leader).any():
            self.leader = further
        return self.leader

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        sets = [self.sets[i] for i in left]
        shared = _overlaps(sets, sets if left is right else [self.sets[i] for i in right])
        union = self.sizes[left][:, None] + self.sizes[right][None, :] - shared
        linked = 100 * shared >= self.percent * union
        if left is right:
            np.fill_diagonal(linked, True)
        # Every set takes over the least leader among those it is linked to, until nothing changes.
        while True:
            roots = self.roots()
            of_left, of_right = roots[left], roots[right]
            to_left = np.where(linked, of_right[None, :], len(roots)).min(axis=1, initial=len(roots))
            to_right = np.where(linked, of_left[:, None], len(roots)).min(axis=0, initial=len(roots))
            old, new = np.concatenate([of_left, of_right]), np.concatenate([to_left, to_right])
            if (new >= old).all():
                return
            np.minimum.at(self.leader, old, new)

    def join(self, members: np.ndarray) -> None:
        """Links all pairs of members within the radius."""
        if len(members) <= LEAF_SETS:
            self.link(members, members)
            return
        pivots = members[:: -(-len(members) // 16)]
        shared = np.concatenate([_overlaps([self.sets[i] for i in members[a : a + 1024]], [self.sets[i] for i in pivots]) for a in range(0, len(members), 1024)])
        distance = 1 - shared / (self.sizes[members][:, None] + self.sizes[pivots][None, :] - shared)
        nearest = distance.min(axis=1)
        home = distance.argmin(axis=1)
        radius = 1 - self.percent / 100
        # A set within the radius of some set of pivot q's region is at most this far from q.
        near = distance <= (nearest + 2 * radius + 1e-9)[:, None]
        regions = [members[near[:, q]] for q in range(len(pivots)) if (home == q).any()]
        if max(map(len, regions)) > 0.7 * len(members):  # pivots don't tell these sets apart
            for a in range(0, len(members), LEAF_SETS):
                block = members[a : a + LEAF_SETS]
                self.link(block, block)
                for b in range(a + LEAF_SETS, len(members), LEAF_SETS):
                    self.link(block, members[b : b + LEAF_SETS])
            return
        for region in regions:
            self.join(region)


def measure_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: ``id``, ``digest``, ``n_shingles``, its set's ``key`` and ``node`` (a part of the key), hashes of its ``parts`` and its ``sketch``.

    The last two are given once per set and slice of rows, so copies add few.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            sets = Sets(texts, length)
            keys = sets.keys()
            chosen = np.zeros(len(part), bool)
            chosen[np.unique(keys[:, 0], return_index=True)[1]] = True
            hashes, owners = whole_parts(sets, chosen, percent)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(part)))]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), _signed(hashes))
            named = [key.tobytes() if size else None for key, size in zip(keys, sets.sizes, strict=True)]
            columns = {"id": part.column("id"), "digest": part.column("digest"), "n_shingles": pa.array(sets.sizes), "key": pa.array(named, pa.binary()), "node": _signed(keys[:, 0])}
            sketches = [sketch.tobytes() if own else None for sketch, own in zip(sets.sketches(), chosen, strict=True)]
            yield pa.record_batch(columns | {"parts": listed, "sketch": pa.array(sketches, pa.binary())})

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"id {id_type}, digest binary, n_shingles bigint, key binary, node bigint, parts array<bigint>, sketch binary")


def may_link(sizes: np.ndarray, sketches: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets differ in few enough runs, as far as their sketches tell; linked ones always do."""
    apart = np.abs(sketches[left].astype(np.int16) - sketches[right]).sum(axis=1, dtype=np.int64)
    apart = np.maximum(apart, np.abs(sizes[left] - sizes[right]))
    return (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[right])


def tie_groups(groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Each row's leader: rows of one group, side by side, get the same if a chain of possible links joins them."""
    leader = np.arange(len(groups))

    def roots() -> np.ndarray:
        nonlocal leader
        while ((further := leader[leader]) != leader).any():
            leader = further
        return leader

    for step in range(1, len(groups)):
        left = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(left):
            break
        known = roots()
        left = left[known[left] != known[left + step]]
        for part in np.split(left, range(1 << 14, len(left), 1 << 14)):
            linked = part[may_link(sizes, sketches, part, part + step, percent)]
            while True:
                a, b = roots()[linked], leader[linked + step]
                if (a == b).all():
                    break
                np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
    return roots()


def _neighbourhoods(measured: DataFrame, percent: int) -> DataFrame:
    """``node, component``: sets with those they may be linked to."""
    spark = measured.sparkSession

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, "part"):
            parts, sizes, nodes = (table.column(name).to_numpy() for name in ("part", "size", "node"))
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH_BINS)
            leaders = nodes[tie_groups(parts, sizes, sketches, percent)]
            pairs = np.unique(np.stack([nodes, leaders], axis=1)[nodes != leaders], axis=0)
            yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    met = measured.select(F.explode("parts").alias("part"), F.col("n_shingles").alias("size"), "node")
    group = Window.partitionBy("part")
    counted = met.select("*", F.count("*").over(group).alias("members"), F.min("node").over(group).alias("first"), F.max("node").over(group).alias("last"))
    shared = materialise(spark, counted.where("first != last").drop("last"), "jaccard-parts")
    sketches = measured.where("sketch is not null").groupBy("node").agg(F.first("sketch").alias("sketch"))
    compared = shared.where(F.col("members") <= COMPARED_SETS).select("part", "size", "node").join(sketches, "node")
    ties = compared.repartition("part").sortWithinPartitions("part").mapInArrow(tie, "a bigint, b bigint")
    whole = shared.where(F.col("members") > COMPARED_SETS).select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(spark, ties.union(whole.where("a != b")))


def _filter_bits(nodes: DataFrame) -> np.ndarray:
    """A bit per hash value of a node, FILTER_BITS in all, whatever the number of nodes."""
    slots = nodes.select(F.pmod(F.col("node"), F.lit(FILTER_BITS)).alias("slot"))
    found = slots.selectExpr("slot div 32 AS word", "shiftleft(1L, int(slot % 32)) AS bit").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _join_neighbourhoods(rows: DataFrame, homes: DataFrame, length: int, percent: int) -> DataFrame:
    """``a, b``: keys of linked sets, enough to connect all that are linked.

    The texts of the sets move once, to the pairs of blocks that they take part
    in.  A text is a good deal shorter than the list of its runs.
    """
    spark, bits = rows.sparkSession, _filter_bits(homes)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            sets = Sets(texts, length)
            keys = sets.keys()
            slots = np.ascontiguousarray(keys[:, 0]).view(np.int64) % FILTER_BITS
            _, first = np.unique(keys, axis=0, return_index=True)
            wanted = first[(bits[slots[first] // 32] >> (slots[first] % 32) & 1 == 1) & (sets.sizes[first] > 0)]
            named = pa.array([keys[i].tobytes() for i in wanted], pa.binary())
            yield pa.record_batch({"node": _signed(keys[wanted, 0]), "key": named, "text": part.column("text").take(pa.array(wanted))})

    sizes = homes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    # Written, so that Spark knows its size and moves this small table, not the texts, wherever that is possible.
    places = materialise(spark, homes.join(sizes, "component").select("node", "component", "blocks"), "jaccard-places")
    placed = rows.select("text").mapInArrow(collect, "node bigint, key binary, text string").join(places, "node")
    # A set of block i takes part in the pairs (i, j) and (j, i) with every block j.
    block = F.pmod(F.col("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(j, block).alias("i"), F.greatest(j, block).alias("j")))
    dealt = placed.select("component", "key", "text", F.explode(others).alias("pair")).repartition("component", "pair")
    # Texts with equal sets come from many slices; one is enough.
    single = dealt.groupBy("component", "pair", "key").agg(F.first("text").alias("text"))

    def join(table: pa.Table) -> pa.Table:
        keys, held = [], []
        for part, texts in text_slices(table.to_batches(), "text"):
            sets = Sets(texts, length)
            keys += part.column("key").to_pylist()
            held += np.split(sets.items, sets.ends[1:-1])
        region = Region(held, percent)
        region.join(np.arange(len(keys)))
        leaders = [keys[i] for i in region.roots()]
        return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array(leaders, pa.binary())})

    return single.groupBy("component", "pair").applyInArrow(join, "a binary, b binary").where("a != b")


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _linked_rows(docs: DataFrame, text: str, identifier: str, length: int, percent: int) -> DataFrame:
    """Per document: ``id``, ``digest`` of its text, ``n_shingles``, its component's key ``group`` (null without words) and ``component_id``."""
    spark = docs.sparkSession
    rows = docs.select(F.col(identifier).alias("id"), F.col(text).alias("text"), _digest(text).alias("digest"))
    measured = materialise(spark, measure_sets(rows, length, percent), "jaccard-sets")
    homes = _neighbourhoods(measured, percent)
    linked = connected_components(spark, _join_neighbourhoods(rows, homes, length, percent))
    least = measured.where("key is not null").groupBy("key").agg(F.min("id").alias("least"))
    named = least.join(linked, least["key"] == linked["node"], "left").select("key", "least", F.coalesce("component", "key").alias("group"))
    groups = named.groupBy("group").agg(F.min("least").alias("component_id"))
    names = named.join(groups, "group").select(F.col("key").alias("of_key"), "group", "component_id")
    return measured.join(names, F.col("key") == F.col("of_key"), "left").select("id", "digest", "n_shingles", "group", "component_id")


def link_documents(docs: DataFrame, text: str = "text", identifier: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (runs of ``length`` words) and ``component_id``.

    Documents are linked when their sets share at least ``percent`` of their
    union; a component is all that links reach, named after its least id.  A-Z
    count as small letters.  A text with fewer words than a run is one run.
    Null texts and texts without words have an empty set, no links and their own
    id.  Null ids take part, and name a component only if it has no other.  A
    row that repeats an id keeps a row of its own.
    """
    found = _linked_rows(docs, text, identifier, length, percent)
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(identifier), "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", identifier: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row left per component: that of its least id.  Columns stay as they are.

    Rows are told apart by id and text, so null and repeated ids do no harm; a
    null id stays only where its component has no other.  Documents without
    words are all kept.
    """
    found = _linked_rows(docs, text, identifier, length, percent).where("group is not null")
    rows = found.groupBy("group", "id", "digest").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    best = rows.groupBy("group").agg(F.min(order).alias("best"))
    stays = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("digest") == F.col("best.digest"))
    prefix = "_"  # longer than any in the table, so that no name clashes
    while any(name.startswith(prefix) for name in docs.columns):
        prefix += "_"
    row_id, row_digest = f"{prefix}id", f"{prefix}digest"
    marked = rows.join(best, "group").select(F.col("id").alias(row_id), F.col("digest").alias(row_digest), stays.alias("stays"), "copies")
    marked = materialise(docs.sparkSession, marked.where("not stays or copies > 1").drop("copies"), "near-copies")
    same = F.col(identifier).eqNullSafe(F.col(row_id)) & (_digest(text) == F.col(row_digest))
    others = docs.join(marked.drop("stays"), same, "left_anti")
    repeated = marked.where("stays").drop("stays")
    if repeated.isEmpty():
        return others
    return others.unionAll(docs.join(repeated, same, "left_semi").dropDuplicates([identifier, text]))
