"""A Merkle manifest of a dataset, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a section (say, a language) stand
in order of their ids; pairs of neighbours are hashed to parents until one
node, the section's root, remains.  The sections' roots give the dataset's
root in the same way.  A last node without a neighbour is hashed alone.

Trees are built in aligned blocks of ``2 ** BLOCK_LEVELS`` nodes.  A block's
builder appends every node to its log when it is complete, which is postorder,
so the place of any node in the log follows from its level and number alone.
Proofs are read from the logs by those places, without any links between nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridstat.llm.store import stored

BLOCK_LEVELS = 12
ALONE, BEFORE, AFTER = 0, 1, 2       # where a node's sibling stands
STEP_BYTES = 33                      # a proof's step: one of those and the sibling's digest

_MEMBER = "struct<key: long, carried: string>"
_BLOCKS = f"tree string, block long, size long, members array<{_MEMBER}>, log binary"
_LEAVES = f"tree string, place long, member {_MEMBER}, digest binary, proof binary"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values as lower-case hex.

    Each value is written as its number of UTF-8 bytes, a colon and its text;
    null as a hyphen.  So no two different rows are written alike.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def postorder(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` (hex digests) up to ``height``, in order of completion."""
    log, waiting = [], [""] * (height + 1)
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while i >> level & 1:
            node = sha256((waiting[level] + node).encode()).hexdigest()
            log.append(node)
            level += 1
        waiting[level] = node
    # What is left at the right edge is closed upwards.
    node = ""
    for level in range(height):
        if len(leaves) >> level & 1 or node:
            left = waiting[level] if len(leaves) >> level & 1 else ""
            node = sha256((left + node).encode()).hexdigest()
            log.append(node)
    return log


def log_place(level: int, node: np.ndarray, n: int) -> np.ndarray:
    """Place in the log of the nodes numbered ``node`` at ``level`` over ``n`` leaves.

    A subtree of m leaves without gaps adds 2m - popcount(m) nodes.  Those at
    the right edge that have gaps follow all others, lowest level first.
    """
    last = (node + 1 << level) - 1         # its last leaf, if it has no gap
    lowest = (n & -n).bit_length() - 1
    return np.where(last < n, 2 * last - np.bitwise_count(last) + level,
                    2 * n - n.bit_count() + level - lowest - 1)


def block_proofs(log: np.ndarray, n: int, height: int) -> np.ndarray:
    """Steps from each of ``n`` leaves to the top of a block, as bytes (n, height, STEP_BYTES)."""
    out = np.zeros((n, height, STEP_BYTES), np.uint8)
    for level in range(height):
        node = np.arange(n) >> level
        other = node ^ 1
        has = other <= (n - 1 >> level)
        out[has, level, 0] = np.where(other < node, BEFORE, AFTER)[has]
        out[has, level, 1:] = log[log_place(level, other[has], n)]
    return out


def _height(total: int, most: int) -> int:
    """Levels above the leaves of a block in a tree with ``total`` nodes on the block's level."""
    return min((total - 1).bit_length(), most)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 within ``tree`` by ``order``, and ``total``, the tree's rows.

    Rows are sorted over ranges of (tree, order), so a large tree spreads over
    many tasks; only counts per tree and range are added up.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions(
        "tree", *order).select("*", F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().alias("at")), "ordered_leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "part").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
        .alias("shift"), F.sum("n").over(tree).alias("total"))
    return ranged.join(starts, ["tree", "part"]).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "total")


def _member(key: Column, carried: Column) -> Column:
    return F.struct(key.cast("long").alias("key"), carried.cast("string").alias("carried")
                    ).alias("member")


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The blocks over ``nodes`` (tree, place, total, digest, member), each with its log."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        first = {name: table.column(name)[0].as_py() for name in ("tree", "block", "total")}
        log = postorder([d.hex() for d in table.column("digest").to_pylist()],
                        _height(first["total"], block_levels))
        members = table.column("member").combine_chunks()
        return pa.table({
            "tree": [first["tree"]], "block": [first["block"]], "size": [first["total"]],
            "members": pa.ListArray.from_arrays([0, len(members)], members),
            "log": [bytes.fromhex("".join(log))]})

    return stored(nodes.withColumn("block", F.shiftright("place", block_levels)).groupBy(
        "tree", "block").applyInArrow(build, _BLOCKS), "merkle_blocks")


def _forest(nodes: DataFrame, block_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every tree in ``nodes``, level by level, and (tree, digest) of the roots."""
    levels, roots = [], None
    while True:
        levels.append(_blocks(nodes, block_levels))
        tops = levels[-1].select(
            "tree", F.col("block").alias("place"),
            F.ceil(F.col("size") / (1 << block_levels)).alias("total"),
            F.expr("substring(log, -32, 32)").alias("digest"), _member(F.lit(None), F.lit(None)))
        done = tops.filter("total = 1").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.filter("total > 1")
        if nodes.isEmpty():
            return levels, roots


def _proofs(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """Every leaf of the trees in ``levels`` with its proof.

    ``above`` (tree, proof) has the steps from each tree's root upwards.
    """
    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            members = batch.column("members")
            for i, row in enumerate(batch.drop_columns("members").to_pylist()):
                own = members[i].values
                n, height = len(own), _height(row["size"], block_levels)
                log = np.frombuffer(row["log"], np.uint8).reshape(-1, 32)
                steps = block_proofs(log, n, height)
                places = log_place(0, np.arange(n), n)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["tree"]] * n, pa.string()),
                    pa.array((row["block"] << block_levels) + np.arange(n)), own,
                    pa.array([d.tobytes() for d in log[places]], pa.binary()),
                    pa.array([s.tobytes() + row["proof"] for s in steps], pa.binary())],
                    names=["tree", "place", "member", "digest", "proof"])

    tops = above.select("tree", F.lit(0).cast("long").alias("block"), "proof")
    leaves = None
    for blocks in reversed(levels):
        last = F.col("size") <= 1 << block_levels
        joined = blocks.filter(last).join(tops, ["tree", "block"])
        if leaves is not None:
            joined = joined.unionByName(blocks.filter(~last).join(leaves.select(
                "tree", F.col("place").alias("block"), "proof"), ["tree", "block"]))
        leaves = joined.select("tree", "block", "size", "members", "log", "proof").mapInArrow(
            read, _LEAVES)
    return leaves


def proven_rows(docs: DataFrame, values: Sequence[str], section: str, key: str,
                carried: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and return every row's proof.

    Leaves are digests of the columns ``values``; each value of ``section`` has
    its own tree, ordered by ``key``.  Returns the key column (as long), leaf,
    subroot (root of the section's tree), root (all lower-case hex), proof and
    ``carried``, an optional text column that comes back unchanged, one row per
    input row.  :func:`folded` and :func:`siblings` read proofs.

    Null keys come first, rows with equal keys in order of their leaves; null
    sections form one that comes before all others, which follow by their UTF-8
    bytes.  Other columns are ignored; an empty table gives no rows.
    """
    carried = F.lit(None) if carried is None else carried
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(section).cast("string")), F.lit("")).alias("tree"),
        F.col(key).cast("long").alias("key"),
        F.unhex(leaf_digest([F.col(v) for v in values])).alias("digest"),
        carried.cast("string").alias("carried"))
    numbered = _numbered(rows, ["key", "digest", "carried"])
    levels, subroots = _forest(numbered.select(
        "tree", "place", "total", "digest", _member(F.col("key"), F.col("carried"))),
        block_levels)
    top = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("section"),
                                    "digest"), ["section"])
    top_levels, roots = _forest(top.select("tree", "place", "total", "digest",
                                           _member(F.lit(None), F.col("section"))), block_levels)
    root = roots.select("digest").first()
    nothing = roots.select("tree", F.lit(b"").alias("proof"))
    sections = stored(_proofs(top_levels, nothing, block_levels).select(
        F.col("member.carried").alias("tree"), F.col("digest").alias("subroot"), "proof"),
        "section_proofs")
    return _proofs(levels, sections.select("tree", "proof"), block_levels).join(
        sections.select("tree", "subroot"), "tree").select(
        F.col("member.key").alias(key), F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root[0].hex() if root else None).alias("root"), "proof", "member.carried")


@F.arrow_udf(StringType())
def siblings(proof: pa.Array) -> pa.Array:
    """The digests in a proof as hex, joined from the leaf upwards."""
    out = []
    for steps in proof:
        steps = steps.as_py()
        out.append("".join(steps[i + 1: i + STEP_BYTES].hex()
                           for i in range(0, len(steps), STEP_BYTES) if steps[i] != ALONE))
    return pa.array(out, pa.string())


@F.arrow_udf(StringType())
def folded(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that a leaf (hex) and a proof lead to; the true one only for an unchanged row."""
    out = []
    for node, steps in zip(leaf.to_pylist(), proof):
        steps = steps.as_py()
        for i in range(0, len(steps), STEP_BYTES):
            other = steps[i + 1: i + STEP_BYTES].hex() if steps[i] != ALONE else ""
            node = sha256((other + node if steps[i] == BEFORE else node + other).encode()
                          ).hexdigest()
        out.append(node)
    return pa.array(out, pa.string())
