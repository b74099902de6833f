"""Find benchmark passages in text, with a bounded share of edits.

The search follows the q-gram lemma: a text region within ``k`` edits of an
item of ``m`` characters shares at least ``m - q + 1 - k * q`` of its q-grams,
all near one diagonal.  Shared q-grams are counted in overlapping diagonal
bands; only bands that reach the bound are aligned, within the band, and kept
if the edits stay in the budget.  Items too short for that are searched for as
they are, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.characters import SPACE, folded_letters, padded, split_characters, squeeze
from gridstat.llm.store import short_batches

Q = 8                   # short enough to prove matches with all edits that EDIT_SHARE allows
EDIT_SHARE = 0.08
SHORTEST_EDITED = 32    # characters; shorter items are found without edits only
BLOCK_CHARACTERS = 4_000_000
_SLOT_BITS = 22


def _normal(column: pa.Array):
    """Yield (rows, characters, edges, positions): letters in lower case, one space between words.

    Digits stay; everything else counts as space.
    """
    for rows, points, edges in split_characters(column):
        chars = folded_letters()[points]
        digit = (points >= 48) & (points <= 57)
        chars[digit] = points[digit]
        chars, own = padded(chars, edges)
        chars, own, at = squeeze(chars, own)
        yield rows, chars, own, at


def _byte(chars: np.ndarray) -> np.ndarray:
    """Characters as bytes for hashing; rare ones may share a byte."""
    return (chars ^ (chars >> 8) * 37).astype(np.uint8)


def _grams(chars: np.ndarray) -> np.ndarray:
    """The ``Q`` characters from each place on, as one number."""
    data = np.append(_byte(chars), np.zeros(Q, np.uint8)).tobytes()
    return np.ndarray(max(len(chars) - Q + 1, 0), "<u8", data, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


@dataclass
class ItemIndex:
    """The q-grams of a block of items."""

    ids: list
    items: list[np.ndarray]       # normalised characters
    edits: np.ndarray             # edit budget of each item
    bound: np.ndarray             # shared q-grams that the lemma asks for
    known: np.ndarray             # bit per hashed q-gram
    grams: np.ndarray             # sorted, with the item and position of each
    item_of: np.ndarray
    position: np.ndarray
    windows: list[tuple[int, int]]  # every match has, in one of these numbers of
                                    # characters in a row, so many known q-grams
    short: ahocorasick.Automaton | None   # items found as they are, with a space on each side


def _string(chars: np.ndarray) -> str:
    """Normalised characters as a string of the same length."""
    return chars.astype("<u2").tobytes().decode("utf-16-le")


def index_items(ids: list, texts: list[str], edit_share: float = EDIT_SHARE) -> ItemIndex | None:
    """Index all items with a letter or digit; None if there are none."""
    kept, items, short = [], [], {}
    for rows, chars, edges, _ in _normal(pa.array(texts, pa.string())):
        for i in range(len(edges) - 1):
            item = chars[edges[i]: edges[i + 1]]
            item = item[item[:1].tolist().count(SPACE):]
            item = item[:-1] if len(item) and item[-1] == SPACE else item
            if len(item) >= SHORTEST_EDITED:
                kept.append(ids[rows.start + i])
                items.append(item)
            elif len(item):
                short.setdefault(f" {_string(item)} ", []).append(ids[rows.start + i])
    automaton = None
    if short:
        automaton = ahocorasick.Automaton()
        for key, own in short.items():
            automaton.add_word(key, (len(key), own))
        automaton.make_automaton()
    if not items:
        nothing = np.zeros(0, np.int64)
        return automaton and ItemIndex([], [], nothing, nothing, nothing, nothing, nothing,
                                       nothing, [], automaton)
    size = np.array([len(x) for x in items])
    edits = np.minimum((size * edit_share).astype(int), (size - Q) // Q)
    bound = size - Q + 1 - edits * Q
    grams = np.concatenate([_grams(x) for x in items])
    item_of = np.repeat(np.arange(len(items)), size - Q + 1)
    position = np.concatenate([np.arange(n - Q + 1) for n in size])
    order = np.argsort(grams, kind="stable")
    known = np.zeros(1 << _SLOT_BITS, bool)
    known[_slot(grams)] = True
    # Items of similar length share a window: the longest match and the lowest bound.
    length_class = np.log(size) // np.log(1.2)
    windows = [(int((size + edits)[own].max()), int(bound[own].min()))
               for own in (length_class == c for c in np.unique(length_class))]
    return ItemIndex(kept, items, edits, bound, known, grams[order], item_of[order],
                     position[order], windows, automaton)


def _edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Least edits between ``item`` and any part of ``text``, with that part's start and end.

    One row per item character; the band is the whole of ``text``, which the
    caller has cut to the diagonals in question.  Gives up above ``most``.
    """
    n = len(text)
    exact = text.tobytes().find(item.tobytes())
    if exact >= 0 and exact % 2 == 0:
        return 0, exact // 2, exact // 2 + len(item)
    at = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), at.copy()
    for char in item:
        up = cost + 1
        across = np.append(up[0], cost[:-1] + (text != char))
        step = np.minimum(up, across)
        origin = np.where(across <= up, np.append(start[0], start[:-1]), start)
        # Text characters left out cost one each: a running minimum of cost minus position.
        best = np.minimum.accumulate((step - at) * (n + 1) + at)
        frm = best % (n + 1)
        cost, start = step[frm] + at - frm, origin[frm]
        if cost.min() > most:
            return most + 1, 0, 0
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


def _bands(index: ItemIndex, chars: np.ndarray):
    """(item, first diagonal, band width) of every band of a text that reaches the bound."""
    grams = _grams(chars)
    hit = np.flatnonzero(index.known[_slot(grams)])
    lo = np.searchsorted(index.grams, grams[hit])
    n = np.searchsorted(index.grams, grams[hit], "right") - lo
    place = np.repeat(hit, n)
    entry = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    item = index.item_of[entry]
    width = index.edits[item] + 1
    # Bands are two widths wide and start every width, so each match lies within one.
    step = (place - index.position[entry]) // width
    rows = np.concatenate([np.stack([item, step, place]), np.stack([item, step - 1, place])], 1)
    order = np.lexsort(rows[::-1])
    rows = rows[:, order]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (np.diff(rows) != 0).any(0)           # a place counts once per band
    rows = rows[:2, new]
    if not rows.shape[1]:
        return
    first = np.flatnonzero(np.append(True, (np.diff(rows) != 0).any(0)))
    count = np.diff(np.append(first, rows.shape[1]))
    for i in np.flatnonzero(count >= index.bound[rows[0, first]]):
        item, step = rows[:, first[i]]
        width = int(index.edits[item]) + 1
        yield int(item), int(step) * width, 2 * width


def find_items(index: ItemIndex, column: pa.Array):
    """Yield (row, item id, start, end, edits) for every item found in a text column.

    Positions are code points of the original text.  An item found in several
    places of a text is reported once, where it needs fewest edits.
    """
    for rows, chars, edges, at in _normal(column):
        found = [(i, *match) for search in (_edited_items, _short_items)
                 for i, match in search(index, chars, edges)]
        for i, item_id, start, end, edits in found:
            # Back to the original text, whose texts here each got one leading space.
            before = at[edges[i]] + 1
            yield (rows.start + i, item_id, int(max(at[edges[i] + start] - before, 0)),
                   int(at[edges[i] + end - 1] - before + 1), edits)


def _short_items(index: ItemIndex, chars: np.ndarray, edges: np.ndarray):
    """(text, (item id, start, end, 0)) of the items that are found as they are."""
    for i in range(len(edges) - 1) if index.short else ():
        seen = set()
        for end, (length, ids) in index.short.iter(_string(chars[edges[i]: edges[i + 1]]) + " "):
            for item_id in ids:
                if item_id not in seen:
                    seen.add(item_id)
                    yield i, (item_id, end - length + 2, end, 0)


def _edited_items(index: ItemIndex, chars: np.ndarray, edges: np.ndarray):
    """(text, (item id, start, end, edits)) of the items that are found by their q-grams."""
    if not index.items:
        return
    known = index.known[_slot(_grams(chars))]
    hits = np.zeros(len(chars) + 1 + max(w for w, _ in index.windows), np.int32)
    np.cumsum(known, out=hits[1: len(known) + 1])
    hits[len(known) + 1:] = hits[len(known)]
    # The window that starts where a match does has enough.
    found = [(np.flatnonzero(hits[w: w + len(chars)] - hits[: len(chars)] >= enough), w)
             for w, enough in index.windows]
    first = np.concatenate([places for places, _ in found])
    last = np.concatenate([places + w for places, w in found])
    text_of = np.searchsorted(edges, first, "right") - 1
    for i in np.unique(text_of):
        own = text_of == i
        lo, hi = int(first[own].min()), min(int(last[own].max()), int(edges[i + 1]))
        text, skipped = chars[lo:hi], int(lo - edges[i])
        best = {}
        for item, diagonal, width in _bands(index, text):
            if item in best and not best[item][2]:
                continue
            wanted, most = index.items[item], int(index.edits[item])
            lo = max(diagonal - most, 0)
            part = text[lo: diagonal + width + len(wanted) + most]
            edits, start, end = _edit_distance(wanted, part, most)
            if edits <= most and (item not in best or edits < best[item][2]):
                best[item] = skipped + lo + start, skipped + lo + end, edits
        for item, match in sorted(best.items()):
            yield int(i), (index.ids[item], *match)


def item_blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS,
                edit_share: float = EDIT_SHARE) -> Iterator[ItemIndex]:
    """Indexes of ``benchmark`` (item_id, text), each of a bounded number of characters."""
    ids, texts, size = [], [], 0
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text")).dropna(
        subset=["text"]).distinct()
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= characters:
            if index := index_items(ids, texts, edit_share):
                yield index
            ids, texts, size = [], [], 0
    if ids and (index := index_items(ids, texts, edit_share)):
        yield index


_MATCH = "doc_id long, item_id long, start long, end long, edits long"


def contaminated_passages(docs: DataFrame, benchmark: DataFrame,
                          edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every benchmark item found in ``docs`` (doc_id, text).

    Returns doc_id, item_id, start, end (code points, end exclusive) and
    edits, one row per row of ``docs`` and item.  Case, punctuation and the
    amount of white space don't matter.  Items under 32 characters must stand in
    the text as whole words without edits; those of a single common word are
    found in many texts, and those without a letter or digit in none.  Null and
    empty texts hold nothing; null items are ignored.  Repeated rows of ``docs``
    give rows each; other columns are ignored; an empty table gives no rows.  The benchmark is searched in blocks of bounded size, each over all texts.
    """
    short_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], _MATCH)
    for index in item_blocks(benchmark, edit_share=edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared):
            names = ["doc_id", "item_id", "start", "end", "edits"]
            for batch in batches:
                ids = batch.column(0)
                rows = [(ids[r].as_py(), *rest) for r, *rest in
                        find_items(shared.value, batch.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                    names=names)

        found = found.unionByName(docs.mapInArrow(search, _MATCH))
    return found


def is_contaminated(text: Column, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> Column:
    """True where a text column holds any item of ``benchmark``; false for null texts."""
    def holder(index: ItemIndex) -> Column:
        shared = benchmark.sparkSession.sparkContext.broadcast(index)

        @F.arrow_udf("boolean")
        def holds(texts: pa.Array) -> pa.Array:
            out = np.zeros(len(texts), bool)
            out[[row for row, *_ in find_items(shared.value, texts)]] = True
            return pa.array(out)

        return holds(text.cast("string"))

    result = F.lit(False)
    for index in item_blocks(benchmark, edit_share=edit_share):
        result = result | holder(index)
    return result
