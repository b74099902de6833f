"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the stored tables.  All but the last return documents with all
their columns; an empty table gives no rows anywhere.  A stage may read its
documents more than once, so they come from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstat.llm import decontamination, jaccard_join, language_id, packing, secret_scan
from gridstat.llm.store import stored
from gridstat.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the corpus's languages.

    Null texts and those without a letter go.  Rows are judged one by one,
    whatever their ids; rows with a null language don't train the models.
    """
    model = language_id.fit(docs)
    predicted = language_id.predicted_language(docs, F.col("text"), model)
    return docs.filter(~predicted["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of every group of near duplicates.

    Rows count by their place in the table, so repeated and null ids don't
    matter.  Null texts and those without a word are in no group and stay.
    """
    row = F.monotonically_increasing_id()
    linked = jaccard_join.link_documents(docs.select(row.alias("doc_id"), "text"))
    extra = linked.filter("component_id != doc_id").select(F.col("doc_id").alias("__row"))
    return docs.withColumn("__row", row).join(extra, "__row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null texts stay."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return docs.filter(~decontamination.is_contaminated(F.col("text"), benchmark))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text.

    Null texts stay null, and so does their ``n_chars``.
    """
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences for training, from every row; null texts count as empty."""
    return packing.pack_documents(docs)


STAGES = [
    ("known languages", known_languages),
    ("one of each group", one_of_each_group),
    ("without benchmarks", without_benchmarks),
    ("without secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
