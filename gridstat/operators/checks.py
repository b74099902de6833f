"""Data checks: rows the team-game roll-up cannot use, and play/schedule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.sources.storage import new_output_dir

# Reasons a play row is set aside.
NULL_KEY = "null_key"
NULL_SEASON_TYPE = "null_season_type"
NAN_MEASURE = "nan_measure"
UNKNOWN_GAME = "unknown_game"
# Label of the rows that fail no check.
PASSED = "passed"


def play_reasons(raw_plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Plays with a ``reasons`` array listing every check the row fails.

    ``raw_plays`` must still hold NaN where the loader delivered it, since a
    NaN measure is one of the checks; the row itself is returned with NaN as
    NULL.  Known games come from the schedule's distinct game ids, which are
    stored first: the planner then knows their real size and broadcasts them
    if it is small, and otherwise can split a game that holds many plays,
    which it can't while the same join still has to remove repeated ids.
    """
    path = new_output_dir(schedule.sparkSession, "known_games")
    schedule.select(F.col("game_id").alias("__known_game")).distinct().write.parquet(path)
    known = schedule.sparkSession.read.parquet(path)
    tagged = raw_plays.join(
        known, raw_plays["game_id"] == known["__known_game"], "left"
    )
    checks = [
        (F.col("game_id").isNull() | F.col("posteam").isNull() | F.col("season").isNull(),
         NULL_KEY),
        (F.col("season_type").isNull(), NULL_SEASON_TYPE),
        (F.isnan("passing_yards") | F.isnan("rushing_yards"), NAN_MEASURE),
        (F.col("__known_game").isNull(), UNKNOWN_GAME),
    ]
    reasons = F.filter(
        F.array(*[F.when(test, F.lit(name)) for test, name in checks]),
        lambda r: r.isNotNull(),
    )
    return tagged.withColumn("reasons", reasons).drop("__known_game")


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """One row per play row and failed check, with its reason."""
    return tagged.select(F.explode("reasons").alias("reason"), "*").drop("reasons")


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Rows that fail no check, unchanged."""
    return tagged.filter(F.size("reasons") == 0).drop("reasons")


def game_play_coverage(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every game id in either table with its schedule versions and play rows.

    ``distinct_plays`` is an exact distinct count: Spark first groups by
    (game_id, play_id), which spreads a game with many plays over many
    tasks, then counts per game with partial aggregation.
    """
    versions = schedule.groupBy("game_id").agg(F.count(F.lit(1)).alias("schedule_versions"))
    rows = plays.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.count_distinct("play_id").alias("distinct_plays"),
    )
    return versions.join(rows, "game_id", "full").select(
        "game_id",
        F.coalesce("schedule_versions", F.lit(0)).cast("long").alias("schedule_versions"),
        F.coalesce("play_rows", F.lit(0)).cast("long").alias("play_rows"),
        F.coalesce("distinct_plays", F.lit(0)).cast("long").alias("distinct_plays"),
    )


def games_without_schedule(coverage: DataFrame) -> DataFrame:
    """Games that have plays but no schedule row."""
    return coverage.filter((F.col("schedule_versions") == 0) & (F.col("play_rows") > 0))


# --- the same results stated in DuckDB SQL, used as test oracles ---

GAME_PLAY_COVERAGE_SQL = """
SELECT game_id,
       coalesce(s.n, 0) AS schedule_versions,
       coalesce(p.n, 0) AS play_rows,
       coalesce(p.d, 0) AS distinct_plays
FROM (SELECT game_id, count(*) AS n FROM game_schedule GROUP BY game_id) s
FULL JOIN (SELECT game_id, count(*) AS n, count(DISTINCT play_id) AS d
           FROM play_by_play GROUP BY game_id) p USING (game_id)
"""

QUARANTINE_SQL = """
WITH tagged AS (
  SELECT p.*, (SELECT count(*) FROM game_schedule s WHERE s.game_id = p.game_id) AS known
  FROM play_by_play p
)
SELECT reason, * EXCLUDE (reason, known) REPLACE (
  CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
  CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards)
FROM (
  SELECT 'null_key' AS reason, * FROM tagged
   WHERE game_id IS NULL OR posteam IS NULL OR season IS NULL
  UNION ALL SELECT 'null_season_type', * FROM tagged WHERE season_type IS NULL
  UNION ALL SELECT 'nan_measure', * FROM tagged
   WHERE isnan(passing_yards) OR isnan(rushing_yards)
  UNION ALL SELECT 'unknown_game', * FROM tagged WHERE known = 0
) q
"""
