"""Remove passages that already occur in an earlier document.

Every document is indexed by its non-overlapping blocks of a few words, and
probed with rolling windows of the same length.  Probes come in runs that are
spaced so that any repeated passage of the given length meets a block at
whatever offset it stands.  Hits are extended to the full passages around them,
which are compared exactly; the earliest document keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.membership import member_filter
from gridstat.llm.store import short_batches, stored
from gridstat.llm.words import span_hashes, split_words

PASSAGE_WORDS = 50
BLOCK_WORDS = 8


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def _kept(text: bytes, covered: np.ndarray | None = None) -> tuple[int, int, str]:
    """Number of words, of removed words, and the digest of the others."""
    words = text.split()
    n = len(words)
    if covered is not None:
        words = [w for w, gone in zip(words, covered) if not gone]
    return n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()


_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _result(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
        names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _summaries(docs: DataFrame) -> DataFrame:
    """The result each document has if nothing is removed, and a hash of all its words."""
    def summarise(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows, whole = [], np.zeros(batch.num_rows, np.int64)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, *_kept(text.as_buffer().to_pybytes() if text.is_valid else b"")))
            for words in split_words(batch.column(1)):
                whole[words.rows] = span_hashes(
                    words.hashes, words.first[:-1], words.first[1:]).view(np.int64)
            out = _result(rows)
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(whole)],
                                             names=[*out.schema.names, "whole"])

    return _texts(docs).mapInArrow(summarise, _RESULT + ", whole long")


def _anchors(docs: DataFrame, passage: int, block: int) -> DataFrame:
    """(key, doc_id, at): indexed blocks, and probes with ``at`` below zero.

    Probes start at ``block`` neighbouring words out of every ``stretch``, the
    widest spacing that leaves one whole run in any passage.
    """
    stretch = passage - 2 * block + 2

    def anchors(batches: Iterator[pa.RecordBatch]):
        smallest: dict[int, int] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in split_words(batch.column(1)):
                at, keys = words.sequences(block)
                doc = words.document_of(at)
                at = at - words.first[doc]
                # A text that a smaller document of this task has had adds nothing.
                whole = span_hashes(words.hashes, words.first[:-1], words.first[1:]).tolist()
                new = np.ones(len(whole), bool)
                for i, (w, doc_id) in enumerate(zip(whole, ids[words.rows].tolist())):
                    new[i] = doc_id < smallest.get(w, doc_id + 1)
                    if new[i]:
                        smallest[w] = doc_id
                fresh = new[doc] & (np.diff(words.first) >= passage)[doc]
                indexed, probed = fresh & (at % block == 0), fresh & (at % stretch < block)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([keys[indexed], keys[probed]]).view(np.int64)),
                    pa.array(np.concatenate([ids[words.rows][doc[m]] for m in (indexed, probed)])),
                    pa.array(np.concatenate([at[indexed], -1 - at[probed]]).astype(np.int32))],
                    names=["key", "doc_id", "at"])

    return _texts(docs).filter("doc_id is not null").mapInArrow(
        anchors, "key long, doc_id long, at int")


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS,
                             block: int = BLOCK_WORDS) -> DataFrame:
    """Drop words of ``docs`` (doc_id, text) that repeat a smaller doc_id's passage.

    A word goes if some run of ``passage`` words that covers it also occurs in
    a document with a smaller doc_id.  Repeats are judged on the input, not on
    what is left.  Returns doc_id, n_words, n_removed and kept_sha256 (SHA-256
    of the kept words joined by spaces), one row per input row.  Null and
    empty texts have no words; rows with a null doc_id keep all theirs; rows
    that repeat a doc_id count as one document.
    """
    if passage < 2 * block - 1:
        raise ValueError("a passage must hold at least one whole block")
    short_batches(docs)
    summary = stored(_summaries(docs), "text_summaries")
    # Whole copies: everything in them goes, so only the first of each need be searched.
    originals = summary.filter(F.col("n_words") >= passage).groupBy("whole").agg(
        F.min("doc_id").alias("original"))
    copies = stored(
        summary.filter(F.col("n_words") >= passage).join(originals, "whole").filter(
            "doc_id > original").select("doc_id").distinct(), "whole_copies")
    hits = stored(_hits(_anchors(docs, passage, block)).join(copies, "doc_id", "left_anti")
                  .groupBy("doc_id").agg(F.collect_set("at").alias("hits")), "repeated_blocks")

    def passages(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            held = batch.column(2)
            for words in split_words(batch.column(1)):
                near = np.zeros(len(words.hashes) + 1, np.int64)
                for i in range(len(words.first) - 1):
                    lo, hi = words.first[i: i + 2]
                    at = held[words.rows.start + i].values.to_numpy() + lo
                    np.add.at(near, np.maximum(at + block - passage, lo), 1)
                    np.add.at(near, np.minimum(at + 1, hi), -1)
                near = np.cumsum(near)[:-1] > 0
                at, hashes = words.sequences(passage)
                own = near[at]
                at, hashes = at[own], hashes[own]
                doc = words.document_of(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[words.rows][doc]),
                     pa.array((at - words.first[doc]).astype(np.int32))],
                    names=["key", "doc_id", "at"])

    def texts_of(rows: DataFrame) -> DataFrame:
        docs_ = _texts(docs)
        return docs_.filter(member_filter(rows, "doc_id", F.col("doc_id"))).join(rows, "doc_id")

    near = stored(texts_of(hits).select("doc_id", "text", "hits").mapInArrow(
        passages, "key long, doc_id long, at int"), "passages_near_hits")
    earliest = stored(near.groupBy("key").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).filter(
        "earliest < latest").drop("latest"), "shared_passages")
    # Both sides are read from files, so that Spark may split a passage that very many have.
    repeated = near.filter(member_filter(earliest, "key", F.col("key"))).join(
        earliest, "key").filter("earliest < doc_id")
    starts = stored(repeated.groupBy("doc_id").agg(F.collect_set("at").alias("starts")),
                    "repeated_passages")

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for doc_id, text, at in zip(*(batch.column(i) for i in range(3))):
                text, at = text.as_buffer().to_pybytes(), at.values.to_numpy()
                cover = np.zeros(len(text) + 2, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + passage, -1)
                rows.append((doc_id.as_py(), *_kept(text, np.cumsum(cover) > 0)))
            yield _result(rows)

    changed = texts_of(starts).select("doc_id", "text", "starts").mapInArrow(cut, _RESULT)
    nothing = hashlib.sha256(b"").hexdigest()
    whole = summary.join(copies, "doc_id", "left_semi").select(
        "doc_id", "n_words", F.when(F.col("n_words") >= passage, F.col("n_words")).otherwise(0)
        .alias("n_removed"), F.when(F.col("n_words") >= passage, F.lit(nothing)).otherwise(
            F.col("kept_sha256")).alias("kept_sha256"))
    rest = summary.join(copies.unionByName(starts.select("doc_id")), "doc_id", "left_anti")
    return rest.drop("whole").unionByName(whole).unionByName(changed)


def _hits(anchors: DataFrame) -> DataFrame:
    """(doc_id, at) of probes that meet an earlier document's block, and of such blocks.

    Documents are compared by their smallest and largest ids per key, counted in
    parts, so that a block which very many documents have is no single task's work.
    """
    indexed = F.col("at") >= 0
    keys = stored(anchors.groupBy("key").agg(
        F.min(F.when(indexed, F.col("doc_id"))).alias("first_block"),
        F.max(F.when(~indexed, F.col("doc_id"))).alias("last_probe")).filter(
        "first_block < last_probe"), "shared_blocks")
    return anchors.filter(member_filter(keys, "key", F.col("key"))).join(keys, "key").filter(
        F.when(indexed, F.col("last_probe") > F.col("doc_id"))
        .otherwise(F.col("first_block") < F.col("doc_id"))).select(
        "doc_id", F.when(indexed, F.col("at")).otherwise(-1 - F.col("at")).alias("at")).distinct()
