"""Link documents whose sets of word shingles are nearly equal.

Candidates share a shingle among the first few of both sets, in one global
order that puts common shingles last; any pair similar enough does.  Shingles
are also hashed into groups, and a set's group counts are a point: the sum of
two points' smaller coordinates bounds the overlap from above.  Candidates of a
shingle are joined through an R-tree over these points, and only pairs whose
bound reaches the threshold are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstat.llm.components import connected_components
from gridstat.llm.membership import bit_table, has_bits, key_bit
from gridstat.llm.store import short_batches, stored
from gridstat.llm.words import mix, span_hashes, split_words

SHINGLE_WORDS = 5
PERCENT = 75
GROUP_SHINGLES = 1          # a set has a group for so many shingles, or up to twice as many groups
FEWEST_GROUPS = 64
SKETCH_SLOTS = 1 << 20
_CHUNK = 1 << 16
_FULL = 15                  # group counters stop here
LEAF = 16
TILE_SHINGLES = 1 << 17     # shingles in the sets of a large block that one tree takes from each side


def shingle_sets(column: pa.Array, frequency: np.ndarray | None = None):
    """Yield (rows, hashes, edges, ids): every text's distinct shingles in rising order.

    ``ids`` names each set by a 64-bit hash that doesn't depend on the order.
    With fewer words than a shingle, the whole text is its only shingle.
    ``frequency`` gives each hash slot a level; higher levels sort last.
    """
    for words in split_words(column, fold_case=True):
        at, hashes = words.sequences(SHINGLE_WORDS)
        doc = words.document_of(at)
        n = np.diff(words.first)
        short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
        if len(short):
            whole = span_hashes(words.hashes, words.first[short], words.first[short + 1])
            hashes, doc = np.concatenate([hashes, whole]), np.concatenate([doc, short])
        plain = hashes
        if frequency is not None:
            level = frequency[(hashes & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64)]
            hashes = (level.astype(np.uint64) << np.uint64(58)) | (hashes >> np.uint64(6))
        order = np.argsort(hashes)
        small = np.uint16 if len(n) < 65536 else np.int64
        order = order[np.argsort(doc[order].astype(small), kind="stable")]
        hashes, doc, plain = hashes[order], doc[order], plain[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        edges = np.searchsorted(doc[new], np.arange(len(n) + 1))
        total = np.append(np.zeros(1, np.uint64), np.cumsum(mix(plain[new])))
        ids = mix(total[edges[1:]] - total[edges[:-1]] + np.diff(edges).astype(np.uint64))
        yield words.rows, hashes[new], edges, ids.view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Level (binary logarithm) of how many documents of ``docs`` use each hash slot.

    Every document counts.  The table has a fixed size, so it can go to every
    task; it only orders shingles, so slots shared by chance cost no results.
    """
    def count(batches: Iterator[pa.RecordBatch]):
        counts = np.zeros(SKETCH_SLOTS, np.int64)
        held: list[np.ndarray] = []

        def add_held():
            counts[:] += np.bincount(np.concatenate(held), minlength=SKETCH_SLOTS)
            held.clear()

        for batch in batches:
            for _, hashes, _, _ in shingle_sets(batch.column(0)):
                held.append((hashes & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64))
                if len(held) == 16:
                    add_held()
        if held:
            add_held()
        if counts.any():
            chunks = counts.astype("<u4").reshape(-1, _CHUNK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(chunks))), pa.array([c.tobytes() for c in chunks])],
                names=["chunk", "counts"])

    def add(chunk: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = 0, np.zeros(_CHUNK, np.int64)
        for batch in chunk:
            number = batch.column("chunk")[0]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), "<u4")
        levels = np.ceil(np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([number.as_py()]), pa.array([levels.tobytes()])],
                                         names=["chunk", "counts"])

    schema = "chunk long, counts binary"
    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, schema).groupBy(
        "chunk").applyInArrow(add, schema).toArrow()
    table = np.zeros(SKETCH_SLOTS, np.uint8)
    for chunk, levels in zip(parts.column("chunk").to_pylist(), parts.column("counts")):
        table[chunk * _CHUNK: (chunk + 1) * _CHUNK] = np.frombuffer(levels.as_buffer(), np.uint8)
    return table


def group_counts(hashes: np.ndarray) -> bytes:
    """A set's point: its number of shingles in each group, half a byte each.

    Larger sets have more groups, so that points tell sets of any size apart.
    Groups are ranges of mixed hashes; two neighbours make one of half as many.
    """
    bits = max(len(hashes) // GROUP_SHINGLES, FEWEST_GROUPS - 1).bit_length()
    group = (mix(hashes) >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.minimum(np.bincount(group, minlength=1 << bits), _FULL).astype(np.uint8)
    return (counts[::2] << 4 | counts[1::2]).tobytes()


def points(counts: list[bytes], groups: int) -> np.ndarray:
    """Points with ``groups`` coordinates each; a full counter stands for any number."""
    out = np.empty((len(counts), groups), np.int32)
    size = np.array([len(c) for c in counts])
    for n in np.unique(size):
        own = np.flatnonzero(size == n)
        packed = np.frombuffer(b"".join(counts[i] for i in own), np.uint8)
        raw = np.stack([packed >> 4, packed & 15], 1).astype(np.int32)
        raw[raw == _FULL] = 1 << 20
        out[own] = raw.reshape(len(own), groups, -1).sum(2)
    return out


def set_bounds(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Most shingles that each pair of sets can share: the sum of the smaller coordinates."""
    out = np.empty(len(a), np.int64)
    size = np.array([2 * min(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    for n in np.unique(size):
        own = np.flatnonzero(size == n)
        out[own] = np.minimum(points([a[i] for i in own], n), points([b[i] for i in own], n)).sum(1)
    return out


def _needed(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Fewest shared elements with which sets of ``n`` and ``m`` elements link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


class RTree:
    """Sets as points of group counts, packed into nodes of ``LEAF`` neighbours up to one root."""

    def __init__(self, sizes: np.ndarray, counts: list[bytes]):
        at = points(counts, 2 * min(map(len, counts)))
        # Similar sets have similar sizes and coordinates, so sorting packs them together.
        self.order = np.lexsort((at[:, 1], at[:, 0], sizes))
        self.sizes = sizes[self.order]
        self.counts = [counts[i] for i in self.order]
        # Each level, leaves first: the nodes' upper corners, smallest and largest set.
        self.levels = []
        corners, smallest, largest = at[self.order], self.sizes, self.sizes
        while not self.levels or len(corners) > 1:
            first = np.arange(0, len(corners), LEAF)
            corners, smallest, largest = (
                np.maximum.reduceat(corners, first), np.minimum.reduceat(smallest, first),
                np.maximum.reduceat(largest, first))
            self.levels.append((corners, smallest, largest))

    def _near_leaves(self):
        """Yield leaves (i, j), i <= j, that may hold similar sets, from the root downwards."""
        nodes = [(len(self.levels) - 1, 0, 0)]
        while nodes:
            level, left, right = nodes.pop()
            if level == 0:
                yield left, right
                continue
            corners, smallest, largest = self.levels[level - 1]
            i, j = _product(left, right, len(corners))
            near = (i <= j) & (PERCENT * smallest[j] <= 100 * largest[i])
            i, j = i[near], j[near]
            bound = np.minimum(corners[i], corners[j]).sum(1, dtype=np.int64)
            near = bound >= _needed(smallest[i], smallest[j])
            nodes += [(level - 1, a, b) for a, b in zip(i[near].tolist(), j[near].tolist())]

    def close_pairs(self, apart: np.ndarray, tile: np.ndarray):
        """Yield index arrays (i, j) of points whose bounds allow a link, each pair once.

        Points with the same value in ``apart`` are not paired.  With two values
        in ``tile``, only points of different tiles are.
        """
        apart, tile = apart[self.order], tile[self.order]
        one_tile = (tile == tile[0]).all()
        for left, right in self._near_leaves():
            i, j = _product(left, right, len(self.sizes))
            fits = (i < j) & (apart[i] != apart[j]) & (one_tile | (tile[i] != tile[j])) & (
                PERCENT * self.sizes[j] <= 100 * self.sizes[i])
            i, j = i[fits], j[fits]
            bound = set_bounds([self.counts[x] for x in i], [self.counts[x] for x in j])
            keep = bound >= _needed(self.sizes[i], self.sizes[j])
            if keep.any():
                yield self.order[i[keep]], self.order[j[keep]]


def _product(left: int, right: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every child of node ``left`` with every child of ``right``, on a level of ``n`` nodes."""
    a, b = (np.arange(x * LEAF, min((x + 1) * LEAF, n)) for x in (left, right))
    return np.repeat(a, len(b)), np.tile(b, len(a))


def _describe(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, groups), the last two null for empty sets."""
    def describe(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for rows, hashes, edges, ids in shingle_sets(batch.column(1)):
                n = np.diff(edges)
                counts = [group_counts(hashes[lo:hi]) for lo, hi in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start: rows.stop], pa.array(n),
                     pa.array(ids, mask=n == 0), pa.array(counts, pa.binary(), mask=n == 0)],
                    names=["doc_id", "n_shingles", "set_id", "groups"])

    return _texts(docs).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, groups binary")


def _first_shingles(docs: DataFrame, frequency) -> DataFrame:
    """(key, set_id): the shingles of each set of which a similar set must share one."""
    def first(batches: Iterator[pa.RecordBatch]):
        seen = set()
        for batch in batches:
            for _, hashes, edges, ids in shingle_sets(batch.column(0), frequency.value):
                n = np.diff(edges)
                new = np.zeros(len(n), bool)
                for i, s in enumerate(ids.tolist()):
                    new[i] = s not in seen
                    seen.add(s)
                length = np.where(new & (n > 0), n - -(-PERCENT * n // 100) + 1, 0)
                at = np.repeat(edges[:-1] - np.cumsum(length) + length, length) + np.arange(
                    length.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(np.repeat(ids, length))],
                    names=["key", "set_id"])

    return docs.select(F.col("text").cast("string")).mapInArrow(first, "key long, set_id long")


def _hashes(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(set_id, hashes) of the documents in ``ids`` (doc_id), and of few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(ids, key_bit(F.col("doc_id"))))

    def describe(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            own = pa.array(has_bits(wanted.value, batch.column(0).to_numpy()))
            for _, hashes, edges, ids in shingle_sets(batch.column(1).filter(own)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(
                        edges.astype(np.int32), hashes.view(np.int64))], names=["set_id", "hashes"])

    return _texts(docs).filter("doc_id is not null").select(
        key_bit(F.col("doc_id")), "text").mapInArrow(describe, "set_id long, hashes array<long>")


def _sizes_fit(n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles are close enough in size to link."""
    return PERCENT * F.greatest(n, m) <= 100 * F.least(n, m)


def _joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of both sets, named a_... and b_..."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *[
            F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose group counts allow a link."""
    @F.arrow_udf("boolean")
    def possible(a: pa.Array, n: pa.Array, b: pa.Array, m: pa.Array) -> pa.Array:
        n, m = n.to_numpy(), m.to_numpy()
        fits = PERCENT * np.maximum(n, m) <= 100 * np.minimum(n, m)
        return pa.array(fits & (set_bounds(a.to_pylist(), b.to_pylist()) >= _needed(n, m)))

    return _joined(pairs, sets, "n", "groups").filter(
        possible("a_groups", "a_n", "b_groups", "b_n")).select("a", "b").distinct()


def _linked(docs: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that link, by exact comparison of their shingles.

    Shingles are taken again from the texts, only for the sets in question.
    """
    named = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
    hashes = stored(_hashes(docs, sets.join(named, "set_id", "left_semi")), "compared_sets")
    both = F.size(F.array_intersect("a_hashes", "b_hashes"))
    sizes = F.size("a_hashes") + F.size("b_hashes")
    return _joined(pairs, hashes, "hashes").filter(
        (100 + PERCENT) * both >= PERCENT * sizes).select("a", "b").distinct()


def _tree_pairs(members: DataFrame) -> DataFrame:
    """(a, b) within each row of ``members`` (an array of sets) that the R-tree can't rule out.

    Sets that are already in one component need no further link.
    """
    def search(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            pairs = [np.zeros((2, 0), np.int64)]
            for row in batch.column(0):
                own = row.values
                ids, part = own.field("set_id").to_numpy(), own.field("component").to_numpy()
                tree = RTree(own.field("n").to_numpy(), own.field("groups").to_pylist())
                for i, j in tree.close_pairs(part, own.field("tile").to_numpy()):
                    i, j = ids[i], ids[j]
                    pairs.append(np.stack([np.minimum(i, j), np.maximum(i, j)]))
            a, b = np.unique(np.concatenate(pairs, 1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return members.mapInArrow(search, "a long, b long").distinct()


def _tiles(members: DataFrame, sets: DataFrame, shingles: int = TILE_SHINGLES) -> DataFrame:
    """(members): arrays of sets in which every two ``members`` (key, set_id, component, n) of a key meet.

    Large blocks are cut into tiles by hashed set id, and each pair of tiles is
    one array, so no array grows with its block.  Keys with the same sets count once.
    """
    blocks = members.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.count(F.lit(1)).alias("size"), F.ceil(F.sum("n") / shingles).alias("tiles"),
        F.bit_xor(F.xxhash64("set_id")).alias("one"),
        F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("two")).filter("least != most")
    blocks = blocks.groupBy("size", "one", "two", "tiles").agg(F.min("key").alias("key"))
    tiled = members.select("key", "set_id", "component").join(
        blocks.select("key", "tiles"), "key").withColumn(
        "tile", F.pmod(F.xxhash64("set_id"), F.col("tiles"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return tiled.join(sets.select("set_id", "n", "groups"), "set_id").groupBy(
        "key", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias(
            "right")).agg(F.collect_list(F.struct(
                "set_id", "component", "n", "groups", "tile")).alias("members")).select("members")


def link_documents(docs: DataFrame) -> DataFrame:
    """Components of near-equal documents in ``docs`` (doc_id, text).

    A document's set holds its distinct runs of five words, A-Z in lower case;
    shorter texts are one run.  Documents link when their sets share at least
    75 % of their union.  Returns doc_id, n_shingles and component_id (smallest
    doc_id reachable by links, itself included), one row per input row.  Null
    and empty texts have no shingles and link with nothing; equal sets are
    compared once; a null doc_id is never a component's name.

    Each shingle first proposes links to one of its sets only, the hub.  Sets that
    hubs already connect need no more; the rest meet in the R-tree.
    """
    spark = short_batches(docs)
    described = stored(_describe(docs), "shingle_sets")
    sets = stored(described.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"),
        F.any_value("groups").alias("groups")), "distinct_sets")
    frequency = spark.sparkContext.broadcast(shingle_frequencies(docs))
    block = Window.partitionBy("key")
    members = _first_shingles(docs, frequency).withColumns(
        {"least": F.min("set_id").over(block), "most": F.max("set_id").over(block)}).filter(
        "least != most").select("key", "set_id").distinct()
    members = stored(members, "shared_shingles")
    # The sets that share most make good hubs: an original shares more than its copies do.
    members = members.withColumn("degree", F.count(F.lit(1)).over(
        Window.partitionBy("set_id"))).join(sets.select("set_id", "n"), "set_id")
    hubs = members.withColumn("hub", F.max(F.struct("degree", "set_id", "n")).over(block))
    is_hub = F.col("set_id") == F.col("hub.set_id")
    by_size = block.orderBy(is_hub, "n", "set_id")
    hubs = hubs.withColumns({name: side(F.when(~is_hub, F.col("n"))).over(by_size)
                             for name, side in (("below", F.lag), ("above", F.lead))})
    # Whether the block has another set, hub aside, that is close enough in size to link.
    beside = [F.col(m).isNotNull() & _sizes_fit(F.col(m), F.col("n")) for m in ("below", "above")]
    hubs = stored(hubs.filter(~is_hub).select(
        "key", "set_id", "n", "hub", (beside[0] | beside[1]).alias("has_like")), "hubs")
    pairs = hubs.filter(_sizes_fit(F.col("n"), F.col("hub.n"))).select(
        F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    links = stored(_linked(docs, stored(_possible(pairs, sets), "hub_pairs"), sets),
                   "document_links")

    # Each hub has met every set of its block; what it leaves apart meets in the tree.
    part = stored(connected_components(links), "hub_components").withColumnRenamed(
        "node", "set_id")
    members = hubs.filter("has_like").select("key", "set_id", "n").join(part, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    more = _linked(docs, stored(_tree_pairs(_tiles(members, sets)), "tree_pairs"), sets)
    part = connected_components(links.unionByName(more)).withColumnRenamed("node", "set_id")

    classes = sets.select("set_id", F.col("doc_id").alias("first")).join(
        part, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(names, "component").select("set_id", "component_id")
    return described.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
