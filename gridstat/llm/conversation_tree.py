"""The tree of conversation beginnings: which first turns are shared, and by how many.

Conversations become rows of turn ids and are cut into ranges of their sorted
order.  A range is one padded matrix: sorted by its columns, compared with the
row above, and the changes accumulated from left to right, it shows where every
node of the tree starts; sums between those places give all nodes of one depth
at once.  Nodes that go on in a neighbouring range are put together at the end.

All figures of a node are sums over its rows, also those over its whole
subtree: a turn that a row shares with the row above saves its words, a turn
that it doesn't share starts a node, and a row that the next one doesn't share
in full is a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gridstat.llm.store import short_batches, stored

RANGE_TURNS = 500_000            # turns in one range, about
COLUMNS = 8                      # columns of a matrix that are sorted at once
ID_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_TEXT = 5_000             # conversation ids in one piece of a digest's text

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary, "
          "range int, ends array<string>")
_NODES_ARROW = pa.schema([
    *[(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()),
    ("range", pa.int32()), ("ends", pa.list_(pa.string()))])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, words): each conversation's turn ids in a row, and the words of each turn."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    name = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), role.alias("role"), name.alias("id"),
        F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    own = F.sort_array(F.collect_list("turn"))           # nulls are not collected
    return rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        own.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("ids"),
        F.col("turns.words").alias("words"))


@F.arrow_udf(IntegerType())
def _shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    """Turns that two rows of ids have in common from the start; -1 if one row is missing."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x is None or y is None:
            out.append(-1)
            continue
        n = min(len(x), len(y))
        differs = np.flatnonzero(np.frombuffer(x, np.uint8, n) != np.frombuffer(y, np.uint8, n))
        out.append((int(differs[0]) if len(differs) else n) // ID_BYTES)
    return pa.array(out, pa.int32())


def _ranges(sequences: DataFrame, range_turns: int) -> DataFrame:
    """``sequences`` with their range, and what its first and last row share with the neighbours."""
    turns = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = stored(sequences.repartitionByRange(
        int(turns // range_turns) + 1, "ids", "conv_id").withColumn(
        "range", F.spark_partition_id()), "conversation_ranges")
    order = Window.orderBy("range")                      # one row per range
    edges = ranged.groupBy("range").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    edges = edges.select("range", "first", "last", F.lag("last").over(order).alias("before"),
                         F.lead("first").over(order).alias("after")).select(
        "range", _shared_turns("before", "first").alias("shared_before"),
        _shared_turns("last", "after").alias("shared_after"))
    return ranged.join(edges, "range")


def sorted_rows(ids: np.ndarray, first: np.ndarray, size: np.ndarray, last_key: np.ndarray):
    """Order of rows by their ids, then ``last_key``, and the ids each shares with the row above.

    Row ``i`` has ``ids[first[i]: first[i] + size[i]]``; a row that ends comes
    before those that go on.  Only rows that are equal so far get further columns.
    """
    order, shared = np.arange(len(size)), np.zeros(len(size), np.int64)
    at, tied, start = order.copy(), np.zeros(len(size), np.int64), 0
    while len(at):
        rows = order[at]
        column = start + np.arange(COLUMNS)
        inside = column < size[rows, None]
        matrix = np.where(inside, ids[np.where(inside, first[rows, None] + column, 0)]
                          if len(ids) else -1, -1)
        new = np.lexsort((last_key[rows], *matrix.T[::-1], tied))
        rows, matrix = rows[new], matrix[new]
        order[at] = rows
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        equal = COLUMNS - changed.sum(1)
        same = tied[1:] == tied[:-1]
        shared[at[1:][same]] = np.minimum(start + equal, size[rows[1:]])[same]
        # Rows equal to a neighbour over all columns and not yet at their end go on.
        on = same & (equal == COLUMNS) & (matrix[1:, -1] >= 0)
        keep = np.append(on, False) | np.append(False, on)
        tied = np.cumsum(np.append(True, ~on))[keep]
        at, start = at[keep], start + COLUMNS
    return order, shared


def _nodes_of_range(table: pa.Table) -> pa.Table:
    """All nodes over one range; those shared with a neighbouring range in part."""
    table = table.combine_chunks()
    number, before, after = (table.column(c)[0].as_py()
                             for c in ("range", "shared_before", "shared_after"))
    conv = table.column("conv_id").to_numpy()
    raw = table.column("ids").to_pylist()
    size = np.array([len(r) // ID_BYTES for r in raw])
    first = np.cumsum(size) - size
    pair = np.frombuffer(b"".join(raw), ">u8").reshape(-1, 2).astype(np.uint64)
    # Ids as small numbers in the same order.
    by_id = np.lexsort((pair[:, 1], pair[:, 0]))
    ids = np.zeros(len(pair), np.int64)
    ids[by_id[1:]] = np.cumsum((pair[by_id[1:]] != pair[by_id[:-1]]).any(1))
    words = np.zeros(len(pair) + 1, np.int64)
    if len(pair):
        np.cumsum(table.column("words").combine_chunks().flatten().to_numpy(), out=words[1:])

    order, shared = sorted_rows(ids, first, size, conv)
    conv, size, first = conv[order], size[order], first[order]
    shared[0] = before
    shared_next = np.append(shared[1:], after)
    known = words[first + np.maximum(shared, 0)]         # words up to the last shared turn
    rows, above, above_conv = [], np.zeros(len(size), np.int64), np.zeros(1, np.int64)
    edges = [md5(), md5()]                               # names of the nodes at both edges
    edge_rows = raw[order[0]], raw[order[-1]]
    names: dict[int, bytes] = {}
    own = np.arange(len(size))
    for depth in range(int(size.max()) + 1):
        own = own[size[own] >= depth]
        starts = shared[own] < depth
        starts[0] = True
        at = np.flatnonzero(starts)
        until = np.append(at[1:], len(own))
        saved = np.maximum(known[own] - words[first[own] + max(depth - 1, 0)], 0)
        ends = size[own] == depth
        figures = [np.add.reduceat(x, at, dtype=np.int64) for x in (
            (shared[own] <= depth) & (size[own] > depth), shared_next[own] < size[own], saved)]
        least = np.minimum.reduceat(conv[own], at)
        n_ends = np.add.reduceat(ends, at, dtype=np.int64)
        # Nodes that go on in a neighbouring range, with names that it gives them too.
        for edge, ids_ in zip(edges, edge_rows):
            edge.update(ids_[(depth - 1) * ID_BYTES: depth * ID_BYTES] if depth else b"")
        above_names, names = names, {}
        if own[0] == 0 and before >= depth:
            names[0] = edges[0].digest()
        if own[-1] == len(size) - 1 and after >= depth:
            names[len(at) - 1] = edges[1].digest()
        parent = above[own[at]]
        for i, (a, b) in enumerate(zip(at.tolist(), until.tolist())):
            name, up = names.get(i), int(parent[i])
            texts = conv[own[a: a + n_ends[i]]].astype(str).tolist()
            known_above = depth and up not in above_names
            rows.append((
                int(least[i]), depth, int(above_conv[up]) if known_above else None,
                b - a, int(figures[0][i]), int(figures[1][i]), int(figures[2][i]),
                None if name else sha256(",".join(texts).encode()).hexdigest(), name,
                above_names.get(up) if depth else None, number,
                [",".join(texts[k: k + IDS_PER_TEXT]) for k in range(0, len(texts), IDS_PER_TEXT)]
                if name else None))
        above[own] = np.cumsum(starts) - 1
        above_conv = least
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODES_ARROW)],
                    schema=_NODES_ARROW)


def _digests(texts: DataFrame) -> DataFrame:
    """(node, digest) of the comma-joined ``text`` rows of each node, ordered by range and i.

    A digest needs its text in order, so one task reads a node's pieces, one
    after another and never all at once.
    """
    def digest(batches: Iterator[pa.RecordBatch]):
        def row(node, found):
            return pa.RecordBatch.from_arrays(
                [pa.array([node], pa.binary()), pa.array([found.hexdigest()])],
                names=["node", "digest"])

        node, found = None, None
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != node:
                    if found:
                        yield row(node, found)
                    node, found = name, sha256(text.encode())
                else:
                    found.update(b"," + text.encode())
        if found:
            yield row(node, found)

    return texts.repartition("node").sortWithinPartitions("node", "range", "i").select(
        "node", "text").mapInArrow(digest, "node binary, digest string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      range_turns: int = RANGE_TURNS) -> DataFrame:
    """All nodes of the tree over ``turns`` (conv_id, turn, role, text).

    A node stands for a sequence of first turns, from the empty one at depth 0
    on; a conversation is a member of every node whose sequence it starts with.
    ``conversations`` (conv_id) adds ones that may have no turns.  Returns, per
    node: conv_id, its smallest member; depth; parent_conv_id; n_convs, its
    members; n_children; n_leaves, the nodes without children in its subtree;
    saved_tokens, the words that its subtree holds once instead of once per
    conversation; and ends_sha256, the SHA-256 of the ids of the members that
    end there, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, equal ones by role and a hash of
    role and text.  Null roles and texts count as empty, repeated rows as turns of
    their own.  Rows with a null conv_id and other columns are ignored; an empty
    table gives no rows.  One conversation's ids, 16 bytes a turn, must fit in memory.
    """
    short_batches(turns)
    sequences = stored(_sequences(turns, conversations), "turn_sequences")
    nodes = stored(_ranges(sequences, range_turns).groupBy("range").applyInArrow(
        _nodes_of_range, _NODES), "tree_nodes")
    parts = nodes.filter(F.col("node").isNotNull())
    texts = parts.select("node", "range", F.posexplode("ends").alias("i", "text"))
    joined = stored(parts.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(_digests(texts), "node", "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(sha256(b"").hexdigest()))), "shared_nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    whole = nodes.filter(F.col("node").isNull())
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    below = whole.filter(F.col("parent").isNotNull()).drop("parent_conv_id").unionByName(
        joined.filter(F.col("parent").isNotNull()), allowMissingColumns=True).join(
        parents, "parent").withColumnRenamed("parent_id", "parent_conv_id")
    top = joined.filter(F.col("parent").isNull()).withColumn(
        "parent_conv_id", F.lit(None).cast("long"))
    return whole.filter(F.col("parent").isNull()).select(columns).unionByName(
        below.select(columns)).unionByName(top.select(columns))
