"""Pack token sequences into fixed windows, online and in bounded space.

Every partition keeps a fixed number of open windows.  A document's tokens
first fill whole windows; the rest goes to the open window it fits best.  When
none has room, the fullest window is topped up with a cut piece and emitted.
What is still open at the end of each partition is merged, a bounded number of
partitions per task, and the last tokens are cut into lengths that are powers
of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm import tokens
from gridstat.llm.store import short_batches
from gridstat.sources.storage import new_output_dir

WINDOW = 1024
OPEN_WINDOWS = 32
PARTITIONS_PER_MERGE = 64
MERGED_SEQUENCES = 1 << 62

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_STAGED = PIECES + ", merge_group long, ids binary"


class _Windows:
    """Open windows of one task; closed ones leave as rows of pieces."""

    def __init__(self, first_id: int, size: int, keep: int):
        self.next_id, self.size, self.keep = first_id, size, keep
        self.open: list[tuple[int, list]] = []      # (tokens so far, pieces)
        self.rows: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()),
                              total, self.next_id, offset, None, None))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id, start: int, ids: np.ndarray, total: int) -> None:
        """Place one piece; whole windows are emitted at once."""
        size = self.size
        while len(ids) >= size:
            self.close([(doc_id, start, ids[:size], total)])
            start, ids = start + size, ids[size:]
        if not len(ids):
            return
        fitting = [i for i, (used, _) in enumerate(self.open) if used + len(ids) <= size]
        if fitting:
            i = max(fitting, key=lambda i: self.open[i][0])
        elif len(self.open) < self.keep:
            self.open.append((0, []))
            i = len(self.open) - 1
        else:
            i = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open.pop(i)
            self.close([*pieces, (doc_id, start, ids[: size - used], total)])
            self.add(doc_id, start + size - used, ids[size - used:], total)
            return
        used, pieces = self.open[i]
        pieces.append((doc_id, start, ids, total))
        if used + len(ids) == size:
            self.close(self.open.pop(i)[1])
        else:
            self.open[i] = (used + len(ids), pieces)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_LONGS = [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                    "sequence_id", "offset")]
_PIECES_ARROW = pa.schema(_LONGS)
_STAGED_ARROW = pa.schema([*_LONGS, ("merge_group", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Each document gives its token ids followed by id 0; null text counts as
    empty, so it still gives that one id.  Returns one row per piece: the
    document, where the piece starts in it, its length and CRC-32, the
    document's token count, and its sequence with the offset there.  Repeated
    rows and null ids are packed like any other; other columns are ignored;
    an empty table gives no rows.  ``window`` is a power of two.

    The first step is written to the shared folder, because numbering and
    leftovers must come from the same run of each task.
    """
    def place(batches: Iterator[pa.RecordBatch]):
        part = TaskContext.get().partitionId()
        state = _Windows(part << 33, window, open_windows)
        end = np.zeros(1, np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([tokens.encode(text.as_py(), tokenizer_dir), end])
                state.add(doc_id, 0, ids, len(ids))
            yield _batch(state.rows, _STAGED_ARROW)
            state.rows = []
        group = part // PARTITIONS_PER_MERGE
        yield _batch([(doc_id, start, len(ids), None, total, None, None, group,
                       ids.astype("<u4").tobytes())
                      for _, pieces in state.open for doc_id, start, ids, total in pieces],
                     _STAGED_ARROW)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        first = MERGED_SEQUENCES + (table.column("merge_group")[0].as_py() << 33)
        state = _Windows(first, window, 1)
        filled, free = [], window
        for doc_id, start, ids, total in zip(*(table.column(c).to_pylist() for c in (
                "doc_id", "start", "ids", "doc_tokens"))):
            ids = np.frombuffer(ids, "<u4")
            while len(ids):
                filled.append((doc_id, start, ids[:free], total))
                start, ids, free = start + min(free, len(ids)), ids[free:], free - len(ids[:free])
                if not free:
                    state.close(filled)
                    filled, free = [], window
        _close_in_powers_of_two(state, filled, window - free)
        return pa.Table.from_batches([_batch([r[:7] for r in state.rows], _PIECES_ARROW)])

    short_batches(docs)
    path = new_output_dir(docs.sparkSession, "packed_pieces")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        place, _STAGED).write.parquet(path)
    staged = docs.sparkSession.read.schema(_STAGED).parquet(path)
    placed = staged.filter(F.col("merge_group").isNull()).drop("merge_group", "ids")
    left = staged.filter(F.col("merge_group").isNotNull())
    return placed.unionByName(left.groupBy("merge_group").applyInArrow(merge, PIECES))


def _close_in_powers_of_two(state: _Windows, pieces: list, n: int) -> None:
    """Close the last ``n`` tokens as sequences whose lengths are the bits of ``n``."""
    pieces = pieces[::-1]
    while n:
        room = 1 << (n.bit_length() - 1)
        n -= room
        out = []
        while room:
            doc_id, start, ids, total = pieces.pop()
            out.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                pieces.append((doc_id, start + room, ids[room:], total))
            room -= min(room, len(ids))
        state.close(out)
