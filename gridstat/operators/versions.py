"""Current-version selection for tables delivered as a log of versions.

Plays arrive with repeats and later corrections; schedule rows arrive as
versions.  The current record per key is the one with the greatest arrival
time.  Versions with equal key and time are identical copies, so which copy
wins does not matter.

The selection is a ``row_number() = 1`` filter over a window partitioned by
the key.  Spark plans it with a partial ``WindowGroupLimit`` before the
shuffle, so each scan task already keeps only its newest copy per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstat.operators.upsert import merge_into_partitions
from gridstat.sources import schemas


def latest_by(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    rank = "__version_rank"
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def latest_plays(plays: DataFrame) -> DataFrame:
    """One current record per (game_id, play_id)."""
    return latest_by(plays, ["game_id", "play_id"], "ingested_at")


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """One current row per game_id.

    Idempotent: applying it to its own output, or to its output unioned with
    older versions, returns the same rows.
    """
    return latest_by(schedule, ["game_id"], "updated_at")


def upsert_latest(stored: DataFrame, incoming: DataFrame, keys, order_col: str) -> DataFrame:
    """Merge newer versions over stored rows: the newest per key wins."""
    return latest_by(stored.unionByName(incoming), keys, order_col)


# The schedule table is sliced by the game's id alone, so a version that corrects
# any other column, the season included, meets the stored row.
SCHEDULE_BUCKETS = 8


def merge_schedule_versions(spark: SparkSession, path: str, versions: DataFrame) -> None:
    """Merge schedule versions into the current-row table at ``path``.

    A version older than the stored one never replaces it.
    """
    merge_into_partitions(
        spark, path, latest_schedule(versions), schemas.SCHEDULE,
        lambda stored, incoming: upsert_latest(stored, incoming, ["game_id"], "updated_at"),
        partition_by=("game_bucket",),
        derived={"game_bucket": F.pmod(F.xxhash64("game_id"), F.lit(SCHEDULE_BUCKETS)).cast("int")})


# --- the same results stated in DuckDB SQL, used as test oracles ---

LATEST_PLAYS_SQL = """
SELECT * REPLACE (
  CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
  CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards)
FROM play_by_play
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
"""

LATEST_SCHEDULE_SQL = """
SELECT * FROM game_schedule
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
"""
