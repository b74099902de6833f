"""Play extracts by season era: write them, and stack them back together.

Plays are handed to later jobs as one dataset per era (2002-2007,
2008-2013, 2014-2019, 2020-2024).  Each era is a folder named like a partition,
so a reader of one era prunes the others at listing time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridstat.functions import flags
from gridstat.functions.nulls import conform
from gridstat.sources import csv, schemas

ERA_PLAYS = StructType(schemas.PLAYS.fields + [StructField("era", StringType(), True)])


def with_era(plays: DataFrame) -> DataFrame:
    """Plays that fall in an era, with the era label; others are dropped."""
    return plays.withColumn("era", flags.era()).filter(F.col("era").isNotNull())


def export_plays_by_era(plays: DataFrame, path: str) -> None:
    """Write one Parquet dataset per era under ``path``; rows without an era are not written.

    Each era is a write of its own, with a season filter that skips the other eras' row
    groups.  One partitioned write would first sort all rows of a task in memory.
    """
    for label, first, last in flags.ERAS:
        (plays.filter(F.col("season").between(first, last))
         .write.mode("errorifexists").parquet(f"{path}/era={label}"))


def read_plays_by_era(spark: SparkSession, path: str) -> DataFrame:
    """Read the era datasets back, era included."""
    return conform(spark.read.option("basePath", path).schema(ERA_PLAYS).parquet(path),
                   ERA_PLAYS)


def export_numbered_plays_csv(plays: DataFrame, path: str, staging_path: str) -> None:
    """Write each era's plays as numbered CSV (row number first, ``NA`` for missing).

    The era datasets are written to ``staging_path`` as Parquet on the way,
    the same layout :func:`export_plays_by_era` writes.
    """
    csv.write_numbered_csv(with_era(plays), path, "era", staging_path)


def read_numbered_plays_csv(spark: SparkSession, path: str) -> DataFrame:
    return csv.read_numbered_csv(spark, path, schemas.PLAYS, "era")


def combine_eras(*extracts: DataFrame) -> DataFrame:
    """Stack era extracts by column name into one long-term play table.

    Extracts may differ in column order and may lack columns; a missing
    column is NULL for that extract.
    """
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), extracts
    )
    return conform(stacked, ERA_PLAYS)


# --- the same results stated in DuckDB SQL, used as test oracles ---

ERA_SQL = ("CASE WHEN season BETWEEN 2002 AND 2007 THEN '2002-2007' "
           "WHEN season BETWEEN 2008 AND 2013 THEN '2008-2013' "
           "WHEN season BETWEEN 2014 AND 2019 THEN '2014-2019' "
           "WHEN season BETWEEN 2020 AND 2024 THEN '2020-2024' END")

PLAYS_BY_ERA_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE (
    CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
    CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards),
    {ERA_SQL} AS era
  FROM play_by_play) p
WHERE era IS NOT NULL
"""
