"""Find credentials in text, also under nested encodings.

Three kinds are searched: ``assign`` (a secret's name, ``:`` or ``=``, and a
value), ``access`` (access key ids) and ``hex`` (long lower-case hex digests).
Every text is a first layer.  Percent escapes, ``\\u`` and ``\\x`` escapes,
base64 runs and compressed data in a layer give further layers, each searched
in turn until nothing new appears.  Every character of a layer knows which
characters of the original text it came from, so each find is reported as a
span of the original.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.store import short_batches

KINDS = ("assign", "access", "hex")
_NAMES = r"password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(
    rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# A run may go on over lines; its first and last line may be short.
_RUN, _BREAK = "[A-Za-z0-9+/_-]", r"[ \t]*+\r?\n[ \t]*+"
_BASE64 = re.compile(rf"(?<!{_RUN})(?:{_RUN}++{_BREAK})?{_RUN}{{16,}}+(?:{_BREAK}{_RUN}++)*+={{0,2}}")
_LINE = re.compile(rf"{_RUN}+={{0,2}}")
# Texts without any of these have no span of any kind and nothing to decode.
_ANYTHING = (rf"(?i:{_NAMES})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|%[0-9A-Fa-f]{{2}}"
             r"|\\[ux][0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}")
_WORTH = re.compile(_ANYTHING)
# First bytes of gzip, zlib, bzip2 and xz data.
_MAGIC = re.compile(rb"\x1f\x8b|\x78[\x01\x5e\x9c\xda]|BZh|\xfd7zXZ")
_LONGEST_MAGIC = 5
PIECE = 1 << 20             # bytes of uncompressed data that are read at once
# An encoded run that a piece ends in is searched again with the next one, up to this length.
UNFINISHED = 4 << 20
_ENCODED = np.isin(np.arange(256), list(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\ \t\r\n"))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every credential that stands openly in ``text``."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


class _Stream:
    """Compressed data that may arrive in parts."""

    def __init__(self, first: bytes):
        self.tool = (bz2.BZ2Decompressor() if first == b"BZh" else lzma.LZMADecompressor()
                     if first[:2] == b"\xfd7" else zlib.decompressobj(47))
        self.alive = True

    def pieces(self, data: memoryview):
        """Yield what ``data``, the next part, adds to the uncompressed data."""
        try:
            while not self.tool.eof and (new := self.tool.decompress(data, PIECE)):
                data = getattr(self.tool, "unconsumed_tail", b"")
                yield new
            self.alive = not self.tool.eof
        except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
            self.alive = False


def _unfinished(piece: bytes) -> int:
    """Where a piece's last part starts that may go on in the next one."""
    last = np.frombuffer(piece[-UNFINISHED:], np.uint8)
    other = np.flatnonzero(~_ENCODED[last])
    run = len(last) - 1 - int(other[-1]) if len(other) else len(last)
    return max(len(piece) - max(run, 4096), 0)


class _Reader:
    """Uncompressed data that arrives in pieces, with the compressed data under way in it.

    ``above`` names the data it was found in, so that data which expands to
    itself is read once; ``known`` names all that was read whole in one piece.
    """

    def __init__(self, above: frozenset, known: set):
        self.above, self.known = above, known
        self.tail, self.seam, self.open = b"", b"", []

    def read(self, piece: bytes):
        """Yield bytes to search, and readings of the compressed data in ``piece``."""
        own = self.tail + piece
        yield own
        self.tail = own[_unfinished(own):]
        data, seam = self.seam + piece, len(self.seam)
        streams = [(*going_on, seam) for going_on in self.open]
        streams += [(_Stream(data[m.start(): m.start() + 3]), None, m.start())
                    for m in _MAGIC.finditer(data) if m.end() > seam]
        self.open, self.seam = [], data[-_LONGEST_MAGIC:]
        for stream, reader, start in streams:
            yield self._expanded(stream, reader, memoryview(data)[start:])

    def _expanded(self, stream: _Stream, reader: _Reader | None, data: memoryview):
        for new in stream.pieces(data):
            if reader is None:
                name = hashlib.sha256(new).digest()
                if name in self.above or name in self.known:
                    return
                if stream.tool.eof:
                    self.known.add(name)
                reader = _Reader(self.above | {name}, self.known)
            yield reader.read(new)
        if stream.alive:
            self.open.append((stream, reader))


def _opened(data: bytes, lo: np.ndarray, hi: np.ndarray, end: int):
    """Layers for all compressed data in ``data``, and in what that holds in turn.

    ``end`` is where the source of ``data`` ends, padding included.
    """
    name = frozenset([hashlib.sha256(data).digest()])
    for m in _MAGIC.finditer(data):
        stream = _Stream(data[m.start(): m.start() + 3])
        reader = _Reader(name, set())
        for new in stream.pieces(memoryview(data)[m.start():]):
            unused = len(stream.tool.unused_data)
            stop = hi[len(data) - unused - 1] if unused else end
            work = [reader.read(new)]
            while work:
                if (found := next(work[-1], None)) is None:
                    work.pop()
                elif isinstance(found, bytes):
                    yield (found.decode("latin-1"), np.broadcast_to(lo[m.start()], len(found)),
                           np.broadcast_to(np.int64(stop), len(found)))
                else:
                    work.append(found)


def _unescaped(text: str, lo: np.ndarray, hi: np.ndarray):
    """The whole layer with every escape replaced by what it stands for."""
    parts, los, his, at = [], [], [], 0
    for m in _ESCAPE.finditer(text):
        run, step = m[0], 6 if m[0][1] == "u" else 3 if m[0][0] == "%" else 4
        if run[1] == "u":
            units = b"".join(int(run[i + 2: i + 6], 16).to_bytes(2, "little")
                             for i in range(0, len(run), 6))
            new = units.decode("utf-16-le", "replace")
            widths = [len(c.encode("utf-16-le", "replace")) // 2 for c in new]
        else:
            new = bytes(int(run[i + step - 2: i + step], 16)
                        for i in range(0, len(run), step)).decode("utf-8", "replace")
            widths = [1 if c == "�" else len(c.encode("utf-8")) for c in new]
        ends = np.minimum(np.cumsum(widths, dtype=np.int64) * step, len(run))
        starts = np.concatenate([[0], ends[:-1]]).clip(max=len(run) - 1)
        parts += [text[at: m.start()], new]
        los += [lo[at: m.start()], lo[m.start() + starts]]
        his += [hi[at: m.start()], hi[m.start() + ends - 1]]
        at = m.end()
    if at:
        yield ("".join(parts) + text[at:], np.concatenate([*los, lo[at:]]),
               np.concatenate([*his, hi[at:]]))


def _unpacked(text: str, lo: np.ndarray, hi: np.ndarray):
    """Layers for what every base64 run holds, one character a byte, and for compressed data in it.

    Lines are decoded alone and joined; joined ones from four starts, as a word
    before the run may have been taken for its first line.
    """
    for m in _BASE64.finditer(text):
        lines = [(x.start(), x.end(), x[0].rstrip("=")) for x in _LINE.finditer(m[0])]
        runs = [(run, np.arange(start, start + len(run)), stop, 0)
                for start, stop, run in lines if len(run) >= 16]
        if len(lines) > 1:
            at = np.concatenate([np.arange(start, start + len(run)) for start, _, run in lines])
            runs += [("".join(run for *_, run in lines), at, len(m[0]), k) for k in range(4)]
        for run, at, stop, skipped in runs:
            run, at = run[skipped:], at[skipped:] + m.start()
            run = run[: len(run) - (len(run) % 4 == 1)]
            data = base64.b64decode(run.translate({45: "+", 95: "/"}) + "=" * (-len(run) % 4))
            new = data.decode("latin-1")
            if not (_WORTH.search(new) or _MAGIC.search(data)):
                continue
            ends = np.arange(1, len(data) + 1)
            first = lo[at[(ends - 1) * 4 // 3]]
            last = hi[at[np.minimum((ends * 4 + 2) // 3, len(run)) - 1]]
            yield new, first, last
            yield from _opened(data, first, last, int(hi[m.start() + stop - 1]))


def all_spans(text: str) -> list[tuple[int, int, int]]:
    """:func:`plain_spans` and those found in decoded layers, as spans of ``text``."""
    found = set(plain_spans(text))
    if not (_ESCAPE.search(text) or _BASE64.search(text)):
        return sorted(found)
    at = np.arange(len(text), dtype=np.int32)
    first = text, at, at + 1
    work, seen = [chain(_unescaped(*first), _unpacked(*first))], set()
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        new, lo, hi = layer
        if not _WORTH.search(new):
            continue
        # The same text from another place has spans of its own.
        name = hashlib.sha256(new.encode("utf-8", "surrogatepass"))
        for places in (lo, hi):
            name.update(places[:1] if places.strides == (0,) else places)
        if name.digest() not in seen:
            seen.add(name.digest())
            found.update((int(lo[s]), kind, int(hi[e - 1])) for s, kind, e in plain_spans(new))
            work.append(chain(_unescaped(*layer), _unpacked(*layer)))
    return sorted(found)


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_FOUND = ("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, "
          "spans: string>")


def _candidates(texts: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(texts, _ANYTHING), False).to_pylist()


def found_secrets(text: Column) -> Column:
    """Struct of the credentials in a text column; null counts as empty.

    ``n_assign``, ``n_access`` and ``n_hex`` count those that stand openly,
    ``base_sha256`` digests their spans, and ``spans`` lists all as
    ``kind:start:end`` in code points, end exclusive.
    """
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        nothing = {"n_assign": 0, "n_access": 0, "n_hex": 0, "spans": "",
                   "base_sha256": hashlib.sha256(b"").hexdigest()}
        rows = []
        for text, candidate in zip(texts, _candidates(texts)):
            if not candidate:
                rows.append(nothing)
                continue
            text = text.as_py()
            plain = plain_spans(text)
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(3)]
            rows.append({"n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
                         "base_sha256": hashlib.sha256(_joined(plain).encode()).hexdigest(),
                         "spans": _joined(all_spans(text))})
        return pa.array(rows, pa.struct([
            ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
            ("base_sha256", pa.string()), ("spans", pa.string())]))

    return scan(text.cast("string"))


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, encoded ones included, replaced by ``mark``."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for text, candidate in zip(texts, _candidates(texts)):
            text = text.as_py()
            if candidate:
                parts, at = [], 0
                for start, _, end in all_spans(text):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                text = "".join([*parts, text[at:]]) if parts else text
            out.append(text)
        return pa.array(out, pa.string())

    return redact(text.cast("string"))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Credentials of every row of ``docs`` (doc_id, text), one row each.

    Null ids, repeated rows and other columns are allowed; null and empty
    texts have no spans; an empty table gives no rows.
    """
    short_batches(docs)
    return docs.select("doc_id", found_secrets(F.col("text")).alias("found")).select(
        "doc_id", "found.*")
