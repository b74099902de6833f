"""Results kept in the shared folder, read back as plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstat.sources.storage import new_output_dir

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def short_batches(docs: DataFrame) -> SparkSession:
    """The session of ``docs``, set to hand Python at most a thousand rows at a time.

    Whole documents are long rows; Spark's default of ten thousand would hold
    several copies of tens of megabytes per task.  A lower setting stays.
    """
    spark = docs.sparkSession
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH, "10000")) <= TEXTS_PER_BATCH:
        spark.conf.set(ROWS_PER_BATCH, str(TEXTS_PER_BATCH))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return the written rows.

    What reads it starts from files that outlive any executor.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
