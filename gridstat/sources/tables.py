"""Readers for the stored Parquet tables.

Each reader takes the folder holding the tables and returns a frame with the
declared schema (see :mod:`gridstat.sources.schemas`).  Season-range readers
filter right after the scan so the predicate reaches the Parquet reader as a
pushed filter, and prunes partitions when the files are laid out by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridstat.functions.nulls import conform
from gridstat.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType,
                 nan_as_null: bool = True) -> DataFrame:
    """Read a Parquet table and bind it to ``schema`` by name."""
    return conform(spark.read.parquet(path), schema, nan_as_null)


def read_plays(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "play_by_play"), schemas.PLAYS,
                        nan_as_null)


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "game_schedule"), schemas.SCHEDULE)


def read_nextgen(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "nextgen_stats"), schemas.NEXTGEN)


def read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "stadium_venues"), schemas.VENUES)


def read_franchise_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, table_path(data_dir, "franchise_homes"), schemas.FRANCHISE_HOMES
    )


def in_seasons(df: DataFrame, first: int, last: int) -> DataFrame:
    """Rows with ``first <= season <= last``; NULL seasons are left out."""
    return df.filter(F.col("season").between(first, last))


def plays_in_seasons(
    spark: SparkSession, data_dir: str, first: int = 2014, last: int = 2019
) -> DataFrame:
    """Plays of a season range, with the declared play schema."""
    return in_seasons(read_plays(spark, data_dir), first, last)


def schedule_in_seasons(
    spark: SparkSession, data_dir: str, first: int = 2014, last: int = 2024
) -> DataFrame:
    """Every schedule version of a season range, all game types."""
    return in_seasons(read_schedule(spark, data_dir), first, last)


def nextgen_regular_season(
    spark: SparkSession,
    data_dir: str,
    stat_type: str = "passing",
    first: int = 2016,
    last: int = 2024,
) -> DataFrame:
    """Regular-season tracking stats of one stat type and season range.

    Week 0 rows (whole-season totals) and repeated rows are kept.
    """
    stats = read_nextgen(spark, data_dir)
    return in_seasons(
        stats.filter(
            (F.col("stat_type") == stat_type) & (F.col("season_type") == "REG")
        ),
        first,
        last,
    )


# --- the same results stated in DuckDB SQL, used as test oracles ---

PLAYS_IN_SEASONS_SQL = """
SELECT * REPLACE (
  CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
  CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards)
FROM play_by_play WHERE season BETWEEN 2014 AND 2019
"""

SCHEDULE_IN_SEASONS_SQL = "SELECT * FROM game_schedule WHERE season BETWEEN 2014 AND 2024"

NEXTGEN_REGULAR_SEASON_SQL = """
SELECT * FROM nextgen_stats
WHERE stat_type = 'passing' AND season_type = 'REG' AND season BETWEEN 2016 AND 2024
"""
