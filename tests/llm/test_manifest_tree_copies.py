"""Manifest, conversation tree and exact copies against plain Python on made-up rows."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstat.llm import conversation_tree, exact_copies, merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept int, row int"


def docs_frame(spark, rows):
    """Documents with clashing extra columns, spread over some partitions."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS).repartition(3)


def digest(text):
    return sha256(text.encode()).hexdigest()


# --- exact copies ---

COPIES = [
    (5, "one two", "en", "s", 1), (3, "one\ttwo ", "en", "s", 1), (9, "on e\x0btwo\r\n", None, None, None),
    (1, "one too", "en", "s", 1), (None, "onetwo      ", "en", "s", 1), (2, None, "en", "s", 1),
    (4, "", "en", "s", 1), (4, " \n", "en", "s", 1), (4, " \n", "en", "s", 1), (6, "é x", "en", "s", 1),
    (7, "x" * 300 + "a", "en", "s", 1), (8, "x" * 300 + "b", "en", "s", 1),
    (10, "long " * 40_000, "en", "s", 1), (11, "long" * 40_000, "en", "s", 1)]


def test_exact_copies_match_brute_force(spark):
    groups = {}
    for i, text, *_ in COPIES:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            (-len(text or ""), i is None, i))
    expected = []
    for plain, rows in groups.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2] or 0))
        expected += [(r[2], rows[0][2], len(rows), n == 0, digest(plain)) for n, r in enumerate(rows)]
    docs = docs_frame(spark, COPIES).withColumn(
        "sha", exact_copies.text_digest(F.col("text")))
    found = exact_copies.exact_copies(docs, ["sha"])
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "sha"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_a_group_of_most_rows_keeps_one(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same").alias("text"))
    found = exact_copies.exact_copies(docs)
    assert found.count() == 6000 and found.filter("kept").count() == 2001
    assert {tuple(r) for r in found.filter("group_size > 1").select(
        "keep_id", "group_size").distinct().collect()} == {(1, 4000)}


# --- manifest ---

def levels_of(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i: i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings_of(levels, i):
    out = []
    for nodes in levels[:-1]:
        out += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
        i //= 2
    return out


@pytest.mark.parametrize("n", [*range(1, 35), 64, 100])
def test_every_node_stands_at_its_place_in_the_log(n):
    leaves = [digest(str(i)) for i in range(n)]
    levels = levels_of(leaves)
    # In a larger tree the last block is closed up to the height of the others.
    for height in (len(levels) - 1, len(levels) + 2):
        while len(levels) <= height:
            levels.append([digest(levels[-1][0])])
        log = merkle.postorder(leaves, height)
        assert len(log) == sum(map(len, levels[: height + 1]))
        for level, nodes in enumerate(levels[: height + 1]):
            places = merkle.log_place(level, np.arange(len(nodes)), n)
            assert [log[p] for p in places] == nodes


@pytest.mark.parametrize("block_levels", [2, 12])
def test_manifest_matches_brute_force(spark, block_levels):
    rng = np.random.default_rng(3)
    rows = [(i, f"text {i}", ["en", "de", "é", None, ""][k], "s", 7) for i, k in
            zip(range(90), rng.choice(5, 90, p=[.7, .1, .1, .07, .03]))]
    rows += [(None, None, "en", None, None), (3, "again", "en", "s", 1), (3, "again", "en", "s", 1),
             (200, "the only one", "fr", "s", 1)]
    values = ["doc_id", "source", "lang", "n_chars", "text"]

    def leaf(row):
        own = row[0], row[3], row[2], row[4], row[1]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in own))

    sections = {}
    for row in rows:
        sections.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    trees = {k: levels_of([x for *_, x in sorted(v)]) for k, v in sections.items()}
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    top = levels_of([trees[k][-1][0] for k in order])
    expected = []
    for k, own in sections.items():
        for i, (has, key, x) in enumerate(sorted(own)):
            steps = siblings_of(trees[k], i) + siblings_of(top, order.index(k))
            expected.append((key if has else None, x, trees[k][-1][0], top[-1][0], "".join(steps),
                             top[-1][0]))
    got = merkle.proven_rows(docs_frame(spark, rows), values, "lang", "doc_id",
                             block_levels=block_levels).select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings("proof"),
        merkle.folded("leaf", "proof"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_a_changed_row_does_not_verify(spark):
    rows = [(i, "t", "en", "s", i) for i in range(20)]
    found = merkle.leaf_digest([F.col("doc_id"), F.when(F.col("doc_id") == 4, 0).otherwise(
        F.col("n_chars"))])
    got = merkle.proven_rows(docs_frame(spark, rows), ["doc_id", "n_chars"], "lang", "doc_id", found)
    bad = got.filter(merkle.folded("carried", "proof") != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [4]


# --- conversation tree ---

TURNS = "conv_id long, turn long, role string, text string, depth int, ids string"


def conversations():
    """Made-up chat turns: shared beginnings, long ones, copies, missing values."""
    rng = np.random.default_rng(8)
    rows = [(None, 1, "user", "nobody's")]
    for conv in range(120):
        size = 30 if conv % 40 == 7 else int(rng.integers(1, 6))
        for turn in range(size):
            text = "hello there" if turn < 20 and conv % 3 else f"word {rng.integers(0, 3)} x"
            rows.append((conv, turn if turn else None, ["user", None][turn % 2], text))
    return rows + [(500, 1, "user", None), (500, 1, "user", "")]


def brute_tree(rows, others):
    convs = {c: [] for c in others}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, own in convs.items():
        own = [t[2:] for t in sorted(own)]
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append((c, len(own)))
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c, size in sorted(own) if size == len(node))
        out.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                    len(children), len(leaves), saved, digest(ends)))
    return out


@pytest.mark.parametrize("range_turns", [40, 10_000])
def test_conversation_tree_matches_brute_force(spark, range_turns):
    rows, others = conversations(), [0, 900, 901]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS).repartition(3)
    got = conversation_tree.conversation_tree(
        turns, spark.createDataFrame([(c,) for c in others], "conv_id long"), range_turns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_tree(rows, others), key=str)


def test_only_empty_conversations_give_the_root(spark):
    turns = spark.createDataFrame([], TURNS)
    got = conversation_tree.conversation_tree(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(r) for r in got.collect()] == [(2, 0, None, 2, 0, 1, 0, digest("2,4"))]


def test_empty_tables_give_no_rows(spark):
    docs = docs_frame(spark, [])
    assert exact_copies.exact_copies(docs).count() == 0
    assert merkle.proven_rows(docs, ["doc_id"], "lang", "doc_id").count() == 0
    assert conversation_tree.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
