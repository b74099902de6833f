"""Count the tokens of each document in flat token streams without an index.

A stream is a plain run of token ids in which every document ends with a
separator id.  It is kept in fixed-size blocks that know nothing of document
boundaries.  Each block is searched for separators in one vectorised pass; a
prefix scan over the per-block totals then turns positions within blocks into
documents that may span many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstat.llm import tokens
from gridstat.llm.store import short_batches
from gridstat.sources.storage import new_output_dir

BLOCK_TOKENS = 1 << 20
_BLOCKS = "stream string, block long, ids binary, first_document long, doc_ids array<long>"
_BLOCKS_ARROW = pa.schema([("stream", pa.string()), ("block", pa.int64()), ("ids", pa.binary()),
                           ("first_document", pa.int64()), ("doc_ids", pa.list_(pa.int64()))])


def write_token_streams(docs: DataFrame, path: str, block_tokens: int = BLOCK_TOKENS,
                        tokenizer_dir: str | None = None) -> None:
    """Write ``docs`` (doc_id, text) as one token stream per task.

    Ids are 16-bit; the separator is the end-of-text id, and that marker
    inside a text stays ordinary text.  The order of the documents is kept in
    separate rows (``first_document``, ``doc_ids``), never in the token blocks.
    """
    def encode(batches: Iterator[pa.RecordBatch]):
        stream, block, document = f"part-{TaskContext.get().partitionId():06d}", 0, 0
        held, size = [], 0
        end = np.array([tokens.END_OF_TEXT_ID], np.uint32)

        def row(ids=None, doc_ids=None):
            return pa.RecordBatch.from_arrays([
                pa.array([x], f.type) for x, f in zip((
                    stream, block if ids is not None else None, ids,
                    document if doc_ids is not None else None, doc_ids), _BLOCKS_ARROW)],
                schema=_BLOCKS_ARROW)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            yield row(doc_ids=doc_ids)
            document += len(doc_ids)
            for text in batch.column(1):
                for ids in (tokens.encode(text.as_py(), tokenizer_dir, special=False), end):
                    held.append(ids.astype("<u2"))
                    size += len(ids)
                if size >= block_tokens:
                    flat = np.concatenate(held)
                    while len(flat) >= block_tokens:
                        yield row(ids=flat[:block_tokens].tobytes())
                        block, flat = block + 1, flat[block_tokens:]
                    held, size = [flat], len(flat)
        if size:
            yield row(ids=np.concatenate(held).tobytes())

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(encode, _BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks (stream, block, ids) of raw little-endian 16-bit token files.

    Each file is one stream, named by its path.  Tasks read ranges of it, so a
    file may have any size; every executor must reach ``path`` through pyarrow.
    Empty files give no blocks, and half a token at a file's end is left out.
    """
    size = 2 * block_tokens

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for stream, block in zip(*(c.to_pylist() for c in batch.columns)):
                files, name = FileSystem.from_uri(quote(stream, safe="/:@"))
                with files.open_input_file(name) as f:
                    ids = f.read_at(size, block * size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stream]), pa.array([block]), pa.array([ids[: len(ids) // 2 * 2]])],
                    names=["stream", "block", "ids"])

    files = spark.read.format("binaryFile").load(path).select("path", "length")
    ranges = files.filter("length > 1").select(F.col("path").alias("stream"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))
    return ranges.repartition("stream", "block").mapInArrow(
        read, "stream string, block long, ids binary")


def count_document_tokens(blocks: DataFrame, separator: int = tokens.END_OF_TEXT_ID) -> DataFrame:
    """Token count of every document in ``blocks`` (stream, block, ids).

    Returns (stream, document, start, n_tokens): documents are numbered from 0
    in stream order, ``start`` is the position of their first token, and the
    separator is not counted.  Two separators in a row enclose an empty
    document; tokens after the last separator form a last document.  Empty
    blocks and an empty table give no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]):
        positions = pa.list_(pa.int64())
        for batch in batches:
            for stream, block, ids in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(ids.as_buffer() or b"", "<u2")
                ends = np.flatnonzero(ids == separator)
                starts = np.concatenate([[-1], ends + 1])[: len(ends)]  # -1: in an earlier block
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stream.as_py()], pa.string()), pa.array([block.as_py()], pa.int64()),
                     pa.array([len(ids)], pa.int64()), pa.array([starts], positions),
                     pa.array([ends], positions)],
                    names=["stream", "block", "size", "starts", "ends"])

    found = blocks.filter(F.col("ids").isNotNull()).select("stream", "block", "ids").mapInArrow(
        search, "stream string, block long, size long, starts array<long>, ends array<long>")
    # Prefix scan: one small row per block.
    order = Window.partitionBy("stream").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn(
        "after_last", F.col("base") + F.try_element_at("ends", F.lit(-1)) + 1)
    scanned = scanned.select(
        "*", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("after_last").over(before), F.lit(0)).alias("open_from"),
        F.lead("block").over(order).isNull().alias("is_last"))
    ended = scanned.select("stream", "base", "documents", "open_from",
                           F.posexplode(F.arrays_zip("starts", "ends")).alias("i", "at")).select(
        "stream", (F.col("documents") + F.col("i")).alias("document"),
        F.when(F.col("at.starts") < 0, F.col("open_from"))
        .otherwise(F.col("base") + F.col("at.starts")).alias("start"),
        (F.col("base") + F.col("at.ends")).alias("stop"))
    # The last block of a stream also closes a document without a separator.
    unended = scanned.filter("is_last").select(
        "stream", (F.col("documents") + F.size("ends")).alias("document"),
        F.coalesce("after_last", "open_from").alias("start"),
        (F.col("base") + F.col("size")).alias("stop")).filter("start < stop")
    return ended.unionByName(unended).select(
        "stream", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as flat token streams, scan them, and name each document.

    Returns (doc_id, n_tokens, stream, document, start), one row per input
    row; null and empty texts have 0 tokens.
    """
    short_batches(docs)
    path = new_output_dir(docs.sparkSession, "token_streams")
    write_token_streams(docs, path, tokenizer_dir=tokenizer_dir)
    stored = docs.sparkSession.read.schema(_BLOCKS).parquet(path)
    order = stored.filter(F.col("doc_ids").isNotNull()).select(
        "stream", "first_document", F.posexplode("doc_ids").alias("i", "doc_id")).select(
        "stream", (F.col("first_document") + F.col("i")).alias("document"), "doc_id")
    return order.join(count_document_tokens(stored), ["stream", "document"]).select(
        "doc_id", "n_tokens", "stream", "document", "start")
