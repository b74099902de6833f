"""Find documents that are equal but for white space, reading ever fewer texts closely.

Equal texts have the same length, the same beginning and the same full hash.
Each step only looks at texts that an earlier, cheaper one could not tell
apart: lengths are counted for all, beginnings are hashed where a length
repeats, and whole texts are hashed where length and beginning repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.membership import BITS, bit_table, has_bits
from gridstat.llm.store import short_batches, stored

WHITE_SPACE = b" \t\n\x0b\f\r"
BEGINNING = 1024               # bytes
LARGE_SHARE = 1000             # a group over one in so many rows is large


def _of_plain_texts(measure: Callable[[bytes], object], kind: str, text: Column) -> Column:
    """``measure`` of each text's UTF-8 bytes without white space; null counts as empty."""
    @F.arrow_udf(kind)
    def measured(texts: pa.Array) -> pa.Array:
        found = [measure(t.as_buffer().to_pybytes().translate(None, WHITE_SPACE)
                         if t.is_valid else b"") for t in texts]
        return pa.array(found, {"long": pa.int64(), "binary": pa.binary(),
                                "string": pa.string()}[kind])

    return measured(text.cast("string"))


def text_digest(text: Column) -> Column:
    """SHA-256, as lower-case hex, of a text without ASCII white space."""
    return _of_plain_texts(lambda t: sha256(t).hexdigest(), "string", text)


def _beginning(plain: bytes) -> int:
    """Hash of a text's length and its first bytes."""
    start = len(plain).to_bytes(8, "little") + plain[:BEGINNING]
    return int.from_bytes(blake2b(start, digest_size=8).digest(), "little", signed=True)


def _repeated(keys: Column, docs: DataFrame):
    """A fixed-size table that tells, for every key that several rows have, that they do."""
    found = docs.select(keys.alias("key")).dropna().groupBy("key").count().filter("count > 1")
    return docs.sparkSession.sparkContext.broadcast(
        bit_table(found, F.pmod(F.col("key"), F.lit(BITS))))


def exact_copies(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal but for white space.

    Returns doc_id, keep_id, group_size and kept, then the columns named in
    ``carried``, one row per input row.  Exactly one row of each group is kept:
    the one with the most characters in its original text, then the smallest
    doc_id, null ids last, then any.  Null and empty texts are equal to each
    other.  Rows that repeat an id count each; other columns are ignored; an
    empty table gives no rows.
    """
    short_batches(docs)
    text = F.col("text")
    sizes = _repeated(_of_plain_texts(len, "long", text), docs)

    def beginning(plain: bytes) -> int | None:
        return _beginning(plain) if has_bits(sizes.value, np.int64(len(plain) % BITS)) else None

    beginnings = _repeated(_of_plain_texts(beginning, "long", text), docs)

    def content(plain: bytes) -> bytes | None:
        start = beginning(plain)
        if start is None or not has_bits(beginnings.value, np.int64(start % BITS)):
            return None
        return sha256(plain).digest()

    # From here on texts are gone; the row number tells repeated rows apart.
    rows = stored(docs.select(
        "doc_id", F.length(F.coalesce(text.cast("string"), F.lit(""))).alias("chars"),
        F.struct(F.lit(0), *carried).alias("carried"),
        _of_plain_texts(content, "binary", text).alias("content"),
        F.monotonically_increasing_id().alias("row")), "text_contents")

    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = stored(rows.filter(F.col("content").isNotNull()).groupBy("content").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first")).select(
        "content", "group_size", F.col("first.doc_id").alias("keep_id"),
        F.col("first.row").alias("keep_row")), "text_groups")
    # There are at most LARGE_SHARE large groups, so they fit everywhere; the
    # join by content then meets no large group.
    large = F.broadcast(groups.filter(F.col("group_size") * LARGE_SHARE > rows.count()))
    hashed = rows.filter(F.col("content").isNotNull())
    grouped = hashed.join(large, "content").unionByName(
        hashed.join(large.select("content"), "content", "left_anti").join(groups, "content"))
    alone = rows.filter(F.col("content").isNull()).select(
        "*", F.lit(1).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"))
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        *[F.col("carried")[name].alias(name) for name in carried])
