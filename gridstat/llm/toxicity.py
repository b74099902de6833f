"""Toxicity by a weighted lexicon, matched after undoing common disguises.

Text is folded first: letters to lower case, look-alike letters of other
scripts and digits or signs used as letters to the Latin letter they stand
for.  The lexicon's words, with their exception phrases, are then found in one
Aho-Corasick pass.  Word weights and the final score are learned from labelled
documents; the matched weight is normalised by the text's length.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.characters import SPACE, folded_letters, padded, split_characters
from gridstat.llm.membership import BITS, bit_table, has_bits
from gridstat.llm.site_quality import apply_logistic, fit_logistic
from gridstat.llm.store import short_batches, stored
from gridstat.llm.words import mix, span_hashes, split_words

TOXIC_SCORE = 0.7
TRAINING_ROWS = 20_000
SHORTEST_WORD = 3
STEMS = (4, 5, 6)               # letters of the stems that are tried
FEWEST_DOCUMENTS = 5            # toxic documents that must hold a lexicon entry
PRECISION = 0.35                # low, because a half typical word that comes often still tells
RUN_WORDS = 3                   # near copies are told by their runs of so many words
SIGNATURES = 4
LEAST_HASHES = 4                # in each signature
SURPRISE = 25.0                 # likelihood-ratio statistic, one degree of freedom

# Letters of other scripts that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(zip("аеіјорсухѕһԁɡαοερυνικτ", "aeijopcyxshdgaoepuvikt"))
# Digits and signs written instead of letters.
SUBSTITUTES = dict(zip("013457@$!", "oieastasi"))
# Harmless phrases that hold words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "scum line", "pond scum",
              "sore loser", "stupid simple")


@functools.cache
def _folding() -> np.ndarray:
    """For each code point the character it is matched as; a space if it is no letter."""
    table = folded_letters().astype(np.uint32)
    for letters in (LOOK_ALIKES, SUBSTITUTES):
        for char, plain in letters.items():
            table[ord(char)] = ord(plain)
            table[ord(char.upper()[0])] = ord(plain)
    for base, letters in {"a": "àáâãåā", "e": "èéêëē", "i": "ìíîïī", "o": "òóôõō",
                          "u": "ùúûū", "c": "ç", "n": "ñ"}.items():
        for char in letters + letters.upper():
            table[ord(char)] = ord(base)
    return table


def _folded(column: pa.Array):
    """Yield (row, folded text with a space before and after) for every text."""
    for rows, points, edges in split_characters(column):
        chars = _folding()[points]
        # A sign at the end of a word is punctuation, not a letter.
        if len(chars):
            last = np.append(folded_letters()[points[1:]] == SPACE, True)
            last[edges[1:][np.diff(edges) > 0] - 1] = True
            sign = (points == ord("!")) | (points == ord("@")) | (points == ord("$"))
            chars[sign & last] = SPACE
        chars, edges = padded(chars, edges)
        text = chars.tobytes().decode("utf-32-le", "surrogatepass")
        for i in range(len(edges) - 1):
            yield rows.start + i, text[edges[i]: edges[i + 1]] + " "


def _signatures(texts: pa.Array) -> np.ndarray:
    """SIGNATURES numbers for each text, each made of the least hashes of its runs of words.

    Near copies have most runs in common and nearly always agree in one of the
    numbers; texts that only share words or a phrase do not.
    """
    out = np.zeros((len(texts), SIGNATURES), np.uint64)
    for words in split_words(texts, fold_case=True):
        own = out[words.rows]
        n = np.diff(words.first)
        short = np.flatnonzero((n > 0) & (n < RUN_WORDS))
        if len(short):
            own[short] = span_hashes(words.hashes, words.first[short],
                                     words.first[short + 1])[:, None]
        at, hashes = words.sequences(RUN_WORDS)
        full = np.flatnonzero(n >= RUN_WORDS)
        if len(full):
            first = np.searchsorted(at, words.first[full])
            for i in range(SIGNATURES * LEAST_HASHES):
                least = np.minimum.reduceat(mix(hashes + np.uint64(i)), first)
                own[full, i // LEAST_HASHES] = mix(own[full, i // LEAST_HASHES] + least)
    return out.view(np.int64)


def _labelled(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, toxic, weight) of at most ``rows`` labelled documents, near copies left out.

    Both labels get up to half of the rows, chosen by a hash of the id; ``weight``
    is how many documents with its label each one stands for.  Copies would make
    every word of a text look typical of its label, so of the documents that
    agree in a signature and the label, one is kept.
    """
    @F.arrow_udf("array<long>")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array(list(_signatures(texts)), pa.list_(pa.int64()))

    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled_ids")
    half = max(rows // 2, 1)
    chosen = None
    for toxic in (0, 1):
        own = known.filter(F.col("toxic") == toxic)
        weight = max(own.count() / half, 1.0)
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(half).withColumn(
            "weight", F.lit(weight))
        chosen = own if chosen is None else chosen.unionByName(own)
    # Only now do texts move, and no more than ``rows`` of them.
    texts = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic", "weight").agg(
        F.min("text").alias("text")), "labelled_texts")
    kept = texts.select("doc_id", "toxic", signatures("text").alias("signatures"))
    for i in range(SIGNATURES):
        kept = kept.groupBy(F.col("signatures")[i].alias("same"), "toxic").agg(
            F.min(F.struct("doc_id", "signatures")).alias("first")).select("first.*", "toxic")
    return texts.join(F.broadcast(kept.select("doc_id")), "doc_id")


def _patterns(text: str) -> set[str]:
    """Lexicon candidates of a folded text: its words, and their stems marked with ``*``."""
    words = {w for w in text.split() if len(w) >= SHORTEST_WORD}
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def _bit(pattern: str) -> int:
    return zlib.crc32(pattern.encode()) % BITS


def _document_counts(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """(pattern, n): documents of ``texts`` (text) that hold each pattern."""
    def count(batches: Iterator[pa.RecordBatch]):
        counts: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                names=["pattern", "n"])

        for batch in batches:
            for _, text in _folded(batch.column(0)):
                found = list(_patterns(text))
                if wanted is not None and found:
                    bits = np.fromiter(map(_bit, found), np.int64, len(found))
                    found = [found[i] for i in np.flatnonzero(has_bits(wanted.value, bits))]
                counts.update(found)
                if len(counts) > 400_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "pattern string, n long").groupBy(
        "pattern").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of words and stems that are typical of toxic texts in ``labelled`` (text, toxic).

    A pattern enters if at least PRECISION of the documents that hold it are
    toxic and a likelihood-ratio test puts that beyond chance.  Its weight is
    the logarithm of its odds ratio.  Other documents are counted only for
    patterns that toxic ones hold, and only the lexicon comes to the driver.
    """
    spark = labelled.sparkSession
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_other = (float(x or 0) for x in sizes)
    if not n_toxic or not n_other:
        return {}
    toxic = stored(_document_counts(labelled.filter("toxic = 1")).filter(
        F.col("n") >= FEWEST_DOCUMENTS), "toxic_patterns")
    wanted = spark.sparkContext.broadcast(
        bit_table(toxic, F.crc32(F.col("pattern").cast("binary")) % BITS))
    other = _document_counts(labelled.filter("toxic = 0"), wanted).withColumnRenamed("n", "m")
    n, m = F.col("n"), F.coalesce(F.col("m"), F.lit(0))
    share = n_toxic / (n_toxic + n_other)
    surprise = 2 * (n * F.log(n / ((n + m) * share))
                    + F.when(m > 0, m * F.log(m / ((n + m) * (1 - share)))).otherwise(0))
    weight = F.log((n + 0.5) * (n_other - m + 0.5) / ((m + 0.5) * (n_toxic - n + 0.5)))
    rows = toxic.join(other, "pattern", "left").filter(
        (n >= PRECISION * (n + m)) & (surprise > SURPRISE) & (weight > 0)).select(
        "pattern", weight.alias("weight")).toArrow()
    return dict(zip(rows.column("pattern").to_pylist(), rows.column("weight").to_pylist()))


class Matcher:
    """One automaton for the lexicon's words and stems and the phrases that excuse them."""

    def __init__(self, lexicon: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for pattern, weight in lexicon.items():
            key = " " + pattern[:-1] if pattern.endswith("*") else f" {pattern} "
            self.automaton.add_word(key, (len(key), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def measures(self, column: pa.Array) -> np.ndarray:
        """For each text: matched weight, matched weight by length, and the log length.

        A word counts with its heaviest pattern.
        """
        out = np.zeros((len(column), 3))
        for row, text in _folded(column):
            found, excused = {}, []
            for end, (length, weight) in self.automaton.iter(text) if len(self.automaton) else ():
                start = end - length + 1
                if weight is None:
                    excused.append((start, end))
                else:
                    found[start] = max(weight, found.get(start, 0.0))
            total = sum(w for start, w in found.items()
                        if not any(s <= start < e for s, e in excused))
            words = text.count(" ")
            out[row] = math.log1p(total), math.log1p(100 * total / (words + 20)), math.log(words)
        return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column,
                    exceptions: Sequence[str] = EXCEPTIONS,
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for toxicity.

    ``labels`` has doc_id and toxic (1 or 0); only rows of ``docs`` where
    ``training`` holds are learned from: the lexicon from all of them but near
    copies, the final score from at most ``training_rows``.  Returns doc_id, held_out,
    score (0 to 1) and predicted (1 from a score of 0.7), one row per input
    row.  Null and empty texts match nothing; without both kinds of labels
    every score is 0; other columns are ignored.
    """
    spark = short_batches(docs)
    training = F.coalesce(training, F.lit(False))
    labelled = stored(_labelled(docs.filter(training), labels, training_rows), "distinct_texts")
    lexicon = learn_lexicon(labelled)
    model = None
    if lexicon:
        # Measured by Spark, so only numbers of the bounded sample come to the driver.
        shared = spark.sparkContext.broadcast((lexicon, exceptions))

        @F.arrow_udf("array<double>")
        def measured(texts: pa.Array) -> pa.Array:
            return pa.array(list(Matcher(*shared.value).measures(texts)), pa.list_(pa.float64()))

        sample = labelled.select(measured("text").alias("x"), "toxic", "weight").toArrow()
        toxic = sample.column("toxic").to_numpy()
        mean, scale, weights = fit_logistic(np.array(sample.column("x").to_pylist()), toxic)
        # Where a label was sampled, its share is as in all documents again.
        each = sample.column("weight").to_numpy()
        weights[-1] += math.log(each[toxic == 1][0] / each[toxic == 0][0])
        model = mean, scale, weights
    fitted = spark.sparkContext.broadcast((lexicon, exceptions, model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        lexicon, exceptions, model = fitted.value
        if model is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(apply_logistic(model, Matcher(lexicon, exceptions).measures(texts)))

    return docs.select("doc_id", (~training).alias("held_out"), score(
        F.col("text").cast("string")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
