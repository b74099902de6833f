"""Language identification with interpolated Kneser-Ney character models.

One 4-gram model per language is estimated from the counts of all training
documents.  Their log-probabilities are kept side by side in sorted arrays, so
one look-up per character serves every language.  A text gets the language
with the lowest cross-entropy per character; it is rejected when even that one
is far above what the language's own text shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.characters import SPACE, folded_letters, padded, split_characters, squeeze
from gridstat.llm.store import short_batches

ORDER = 4
UNDETERMINED = "und"
# A text is rejected this many standard errors, plus one deviation, above the mean entropy.
REJECT_ERRORS = 4.0
# The score is the posterior after at most this many characters, so long texts don't all get 1.
SCORE_CHARACTERS = 20


def _grams(column: pa.Array):
    """Yield (rows, grams, edges): every character with the three before it, per text.

    A gram packs four 16-bit characters, the latest in the highest bits.
    """
    for rows, points, edges in split_characters(column):
        chars, edges = padded(folded_letters()[points], edges)
        chars, edges, _ = squeeze(chars, edges)
        chars, edges = padded(chars, edges, ORDER - 2)
        chars = np.append(chars, np.full(ORDER, SPACE, np.uint16))
        grams = np.ndarray(len(chars) - ORDER, "<u8", chars.tobytes(), strides=(2,))
        # A text's grams start at its padding; those that run into the next text are dropped.
        keep = np.ones(len(grams), bool)
        for back in range(1, ORDER):
            keep[edges[1:] - back] = False
        yield rows, grams[keep], edges - np.arange(len(edges)) * (ORDER - 1)


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of ``docs`` (text, lang)."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def merged(held):
        grams, where = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]):
        counts: dict[str, list] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = np.flatnonzero(langs.indices.to_numpy() == i)
                held = counts.setdefault(lang, [])
                for _, grams, _ in _grams(batch.column(0).take(pa.array(own))):
                    held.append(np.unique(grams, return_counts=True))
                    if len(held) > 8:
                        held[:] = [merged(held)]
        for lang, held in counts.items():
            if held:
                grams, n = merged(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)],
                    schema=schema)

    return (docs.filter("text is not null and lang is not null")
            .select(F.col("text").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class _Level:
    """Grams of one length with their counts, and totals of their contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.counts = grams[order], counts[order].astype(float)

    def close(self, context_of) -> None:
        once, twice = (self.counts == 1).sum(), (self.counts == 2).sum()
        self.discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts = context_of(self.grams)
        self.contexts, where = np.unique(contexts, return_inverse=True)
        self.totals = np.bincount(where, self.counts)
        self.kinds = np.bincount(where)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney estimates from the counts of full-length grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int):
        self.levels, self.alphabet = {}, alphabet
        for order in range(ORDER, 0, -1):
            level = _Level(grams, counts)
            level.close(lambda g, order=order: g & np.uint64(2 ** (16 * (order - 1)) - 1))
            self.levels[order] = level
            # Lower orders count the different characters seen before a gram.
            grams, counts = np.unique(grams >> np.uint64(16), return_counts=True)

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each gram's latest character after those before it."""
        if order == 0:
            return np.full(len(grams), 1 / self.alphabet)
        level = self.levels[order]
        lower = self.probability(grams >> np.uint64(16), order - 1)
        at, seen = _find(level.contexts, grams & np.uint64(2 ** (16 * (order - 1)) - 1))
        total, kinds = level.totals[at], level.kinds[at]
        here, known = _find(level.grams, grams)
        count = np.where(known, level.counts[here], 0)
        own = (np.maximum(count - level.discount, 0) + level.discount * kinds * lower) / total
        return np.where(seen, own, lower)


@dataclass
class LanguageModel:
    """Log-probabilities of known grams under every language, in sorted arrays."""

    langs: list[str]
    grams: np.ndarray                 # sorted
    logs: np.ndarray                  # (grams, languages), natural logarithm
    slots: np.ndarray                 # position in ``grams`` by hashed gram
    models: list[KneserNey]           # for grams that no language has shown
    mean: np.ndarray                  # cross-entropy of each language's own text
    deviation: np.ndarray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        at = self.slots[_slot(grams, len(self.slots))]
        miss = np.flatnonzero(self.grams[at] != grams)
        at[miss], found = _find(self.grams, grams[miss])
        out = self.logs[at]
        if len(miss := miss[~found]):
            new, where = np.unique(grams[miss], return_inverse=True)
            out[miss] = np.stack([np.log(m.probability(new)) for m in self.models], 1)[where]
        return out


def _slot(grams: np.ndarray, slots: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slots.bit_length() + 1)


def fit(docs: DataFrame) -> LanguageModel | None:
    """Estimate the models from ``docs`` (text, lang); None if no row has both.

    Rows with a null text or language are left out.  What is collected here is
    one row per language and distinct 4-gram of letters, not per document: its
    number levels off as text is added.
    """
    short_batches(docs)
    rows = count_grams(docs).toArrow()
    if not rows.num_rows:
        return None
    lang = np.array(rows.column("lang").to_pylist(), object)
    grams = rows.column("gram").to_numpy().view(np.uint64)
    counts = rows.column("n").to_numpy()
    langs = sorted(set(lang))
    union = np.unique(grams)
    alphabet = len(np.unique(union >> np.uint64(48))) + 1
    models, logs, means, deviations = [], [], [], []
    for name in langs:
        own = lang == name
        model = KneserNey(grams[own], counts[own], alphabet)
        log = np.log(model.probability(union)).astype(np.float32)
        seen, n = -log[np.searchsorted(union, grams[own])].astype(float), counts[own]
        mean = np.average(seen, weights=n)
        models.append(model)
        logs.append(log)
        means.append(mean)
        deviations.append(np.sqrt(np.average((seen - mean) ** 2, weights=n)))
    size = 1 << (len(union) * 8).bit_length()
    slots = np.zeros(size, np.int64)
    slots[_slot(union, size)] = np.arange(len(union))
    return LanguageModel(langs, union, np.stack(logs, 1), slots, models,
                         np.array(means), np.array(deviations))


_PREDICTED = "struct<lang_pred: string, score: double, rejected: boolean>"
_PREDICTED_ARROW = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                              ("rejected", pa.bool_())])


def predicted_language(docs: DataFrame, text: Column, model: LanguageModel | None) -> Column:
    """Struct of the language of a text column, its score and whether it is rejected.

    Texts that are null or have no letter are ``und``, score 0 and rejected;
    without a model all texts are.  Equal entropies go to the first language
    by name.  ``score`` is the language's posterior, 0 to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTED)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        lang = np.full(len(texts), UNDETERMINED, object)
        score, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
        for rows, grams, edges in _grams(texts) if model else ():
            n = np.diff(edges)
            letters = np.concatenate([[0], np.cumsum(grams >> np.uint64(48) != SPACE)])
            own = np.flatnonzero(np.diff(letters[edges]))
            if not len(own):
                continue
            logs = model.log_probabilities(grams)
            entropy = -np.add.reduceat(logs, edges[own], dtype=np.float64) / n[own, None]
            best = entropy.argmin(1)
            low = entropy[np.arange(len(own)), best]
            chars = np.minimum(n[own], SCORE_CHARACTERS)[:, None]
            at = own + rows.start
            lang[at] = np.array(model.langs, object)[best]
            score[at] = 1 / np.exp(-(entropy - low[:, None]) * chars).sum(1)
            limit = 1 + REJECT_ERRORS / np.sqrt(n[own])
            rejected[at] = low > model.mean[best] + model.deviation[best] * limit
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
            fields=list(_PREDICTED_ARROW))

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows of ``docs`` where ``training`` holds; predict every row.

    ``docs`` has doc_id, text and lang; lang is read for training rows only.
    Returns doc_id, held_out (not a training row), lang_pred, score and
    rejected, one row per input row; other columns are ignored.
    """
    training = F.coalesce(training, F.lit(False))
    model = fit(docs.filter(training))
    return docs.select("doc_id", (~training).alias("held_out"), predicted_language(
        docs, F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
