"""Document quality from text, corrected by where the document comes from.

A logistic classifier judges each text by a few measures of its form.  Sites
and their sections then get posteriors by hierarchical empirical Bayes: a
section's mean is shrunk towards its site's, a site's towards the global mean,
more so the fewer documents there are and the less sites really differ.  A
document's score combines its own evidence with its section's posterior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.characters import split_characters
from gridstat.llm.membership import member_filter
from gridstat.llm.words import split_words
from gridstat.llm.store import short_batches
from gridstat.sources.storage import new_output_dir

TRAINING_ROWS = 20_000
KEEP_SCORE = 0.5
N_MEASURES = 8


def measures(column: pa.Array) -> np.ndarray:
    """Measures of form, one row per text; a null or empty text has zeros.

    Log length, shares of upper-case letters, digits, white space and other
    symbols, mean word length, share of distinct words, share of repeated
    neighbours.
    """
    out = np.zeros((len(column), N_MEASURES))
    for rows, points, edges in split_characters(column):
        n = np.diff(edges)
        share = np.maximum(n, 1)
        ascii_ = np.minimum(points, 127)
        upper = ((ascii_ >= 65) & (ascii_ <= 90)) | ((points >= 192) & (points < 223))
        digit = (ascii_ >= 48) & (ascii_ <= 57)
        space = (ascii_ == 32) | ((ascii_ >= 9) & (ascii_ <= 13))
        letter = ((ascii_ | 32) >= 97) & ((ascii_ | 32) <= 122) | (points >= 170)
        out[rows, 0] = np.log1p(n)
        for i, flag in enumerate((upper, digit, space, ~(letter | digit | space)), 1):
            total = np.concatenate([[0], np.cumsum(flag)])
            out[rows, i] = np.diff(total[edges]) / share
    for words in split_words(column, fold_case=True):
        n = np.diff(words.first)
        doc = np.repeat(np.arange(len(n)), n)
        length = np.bincount(doc, words.ends - words.starts, len(n))
        order = np.lexsort((words.hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(doc[order]) != 0)
        again = np.zeros(len(doc), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
        share = np.maximum(n, 1)
        out[words.rows, 5] = length / share
        out[words.rows, 6] = np.bincount(doc[order][new], minlength=len(n)) / share
        out[words.rows, 7] = np.bincount(doc[again], minlength=len(n)) / share
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
    """(mean, scale, weights with the intercept last) by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-(z @ w).clip(-30, 30)))
        gradient = z.T @ (p - y) + penalty * w
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), gradient)
        w -= step
        if abs(step).max() < 1e-8:
            break
    return mean, scale, w


def apply_logistic(model, x: np.ndarray) -> np.ndarray:
    mean, scale, w = model
    return 1 / (1 + np.exp(-(((x - mean) / scale) @ w[:-1] + w[-1]).clip(-30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, y) of at most ``rows`` labelled documents, spread evenly by hash of the id."""
    labels = labels.select("doc_id", F.col(label).cast("double").alias("y")).dropna()
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.filter(member_filter(labels, "doc_id", F.col("doc_id"))).select(
        "doc_id", F.col("text").cast("string").alias("text")).join(labels, "doc_id").select(
        "text", "y")


def _shrunk(prior: Column, within: Column) -> Column:
    """Posterior mean of a group: its own mean and the prior, weighted by evidence."""
    return (F.col("total") + within * prior) / (F.col("n") + within)


def _prior_weight(groups: DataFrame, prior: Column) -> float:
    """Documents' worth of weight that the prior gets, by the method of moments.

    The spread of group means beyond what chance gives is the real difference
    between groups; without any, the prior outweighs all but huge groups.
    """
    mean = F.col("total") / F.col("n")
    inner = F.col("squares") - F.col("total") * mean
    row = groups.agg(
        F.sum("n"), F.count(F.lit(1)), F.sum(inner),
        F.sum(F.col("n") * F.pow(mean - prior, 2))).first()
    n, k, inner, outer = (float(x or 0) for x in row)
    noise = max(inner / max(n - k, 1.0), 1e-9)
    real = max((outer - k * noise) / max(n, 1.0), noise * 1e-4)
    return noise / real


def quality_scores(docs: DataFrame, labels: DataFrame, site: Column, section: Column,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and what the columns need).

    ``labels`` has doc_id and quality (1 good, 0 bad); the classifier is fitted
    on at most ``training_rows`` of them, the site and section statistics on
    all documents.  Returns doc_id, text_score, site_score, section_score,
    score (0 to 1) and keep (score of at least one half), one row per input
    row.  Null sites and sections form groups of their own; an empty table
    gives no rows, and without labels every text scores one half.
    """
    spark = short_batches(docs)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(measures(texts)), pa.list_(pa.float64()))

    # Measured by Spark, so only a few numbers a document come to the driver.
    sample = labelled_sample(docs, labels, "quality", training_rows).select(
        measured("text").alias("x"), "y").toArrow()
    y = sample.column("y").to_numpy()
    model = fit_logistic(np.array(sample.column("x").to_pylist()), y) if len(set(y)) > 1 else None

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        x = measures(texts)
        return pa.array(apply_logistic(model, x) if model else np.full(len(x), 0.5))

    path = new_output_dir(spark, "text_quality")
    docs.select("doc_id", site.alias("site"), section.alias("section"),
                judge(F.col("text").cast("string")).alias("text_score")).write.parquet(path)
    judged = spark.read.parquet(path)
    p = F.col("text_score")
    sections = judged.groupBy("site", "section").agg(
        F.count(p).alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares"))
    sites = sections.groupBy("site").agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = sites.agg((F.sum("total") / F.sum("n")).alias("m")).first()["m"]
    overall = F.lit(0.5 if overall is None else float(overall))
    sites = sites.withColumn("site_score", _shrunk(
        overall, F.lit(_prior_weight(sites, overall)))).select(
        F.col("site").alias("of"), "site_score")
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    sections = sections.withColumn("section_score", _shrunk(
        F.col("site_score"), F.lit(_prior_weight(sections, F.col("site_score")))))
    sections = sections.select(F.col("site").alias("s"), F.col("section").alias("t"),
                               "site_score", "section_score")

    def logit(x: Column) -> Column:
        x = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), x))
        return F.log(x / (1 - x))

    odds = logit(p) + logit(F.col("section_score")) - logit(overall)
    return judged.join(sections, F.col("site").eqNullSafe(F.col("s"))
                       & F.col("section").eqNullSafe(F.col("t"))).select(
        "doc_id", "text_score", "site_score", "section_score",
        (1 / (1 + F.exp(-odds))).alias("score")).withColumn("keep", F.col("score") >= KEEP_SCORE)
