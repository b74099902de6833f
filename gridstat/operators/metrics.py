"""Per-team, per-game metrics rolled up from plays.

Rules shared by every metric:

* only regular-season plays (``season_type`` exactly ``REG``) count;
* plays with a NULL ``game_id``, ``posteam`` or ``season`` are dropped
  before grouping, so no NULL group appears;
* repeated play records each count (the roll-up takes plays as delivered);
* a metric with no qualifying play is NULL, and a team-game with no
  qualifying play for a metric has no row in that metric's table.

Each metric is a grouped aggregate with map-side partial aggregation, so a
game holding a large share of all plays is reduced inside each scan task
before the shuffle.  :func:`game_metrics` computes the three table metrics in
one scan and one shuffle instead of three aggregates and two outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.sources.schemas import GAME_KEY


def regular_season_plays(plays: DataFrame) -> DataFrame:
    return plays.filter(F.col("season_type") == "REG")


def regular_season_games(schedule: DataFrame) -> DataFrame:
    return schedule.filter(F.col("game_type") == "REG")


def keyed_plays(plays: DataFrame, keys=GAME_KEY) -> DataFrame:
    """Regular-season plays with every grouping key present."""
    reg = regular_season_plays(plays)
    return reg.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def count_per_game(plays: DataFrame, predicate: Column, name: str,
                   keys=GAME_KEY) -> DataFrame:
    """Rows per key of the plays meeting ``predicate``; no row for a zero count."""
    return (
        keyed_plays(plays, keys)
        .filter(predicate)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def sum_per_game(plays: DataFrame, column: str, keys=GAME_KEY) -> DataFrame:
    """Sum of a measure per key over plays where it is present."""
    return (
        keyed_plays(plays, keys)
        .filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.sum(column).alias(column))
    )


def pass_attempts_per_game(plays: DataFrame) -> DataFrame:
    return count_per_game(plays, F.col("pass_attempt") == 1, "pass_attempts")


def passing_yards_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "passing_yards")


def rushing_yards_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "rushing_yards")


def air_yards_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "air_yards")


def yards_after_catch_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "yards_after_catch")


def receiving_yards_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "receiving_yards")


def yards_gained_per_game(plays: DataFrame) -> DataFrame:
    return sum_per_game(plays, "yards_gained")


def certain_completions_per_game(plays: DataFrame) -> DataFrame:
    """Plays with a completion probability of exactly 1, per team and game.

    A count, not a mean; season is not part of the key.
    """
    return count_per_game(plays, F.col("cp") == 1.0, "cp", keys=["game_id", "posteam"])


def merge_metrics(*tables: DataFrame, keys=GAME_KEY) -> DataFrame:
    """Chained full outer join of metric tables on the game key.

    Keys are never NULL in a metric table, so a plain equi-join merges them.
    """
    return reduce(lambda a, b: a.join(b, list(keys), "full"), tables)


def game_metrics(plays: DataFrame, keys=GAME_KEY) -> DataFrame:
    """Pass attempts, passing yards and rushing yards per team and game.

    ``keys`` may add columns to the game key, to split each game's plays further.

    Same rows as merging the three per-metric tables: a key appears when any
    of the three has a qualifying play, and a metric without one is NULL.
    """
    attempt = F.col("pass_attempt") == 1
    return (
        keyed_plays(plays)
        .filter(attempt | F.col("passing_yards").isNotNull()
                | F.col("rushing_yards").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(F.when(attempt, F.lit(1).cast("long"))).alias("pass_attempts"),
            F.sum("passing_yards").alias("passing_yards"),
            F.sum("rushing_yards").alias("rushing_yards"),
        )
    )


# --- the same results stated in DuckDB SQL, used as test oracles ---

# Plays with NaN measures read as NULL.
PLAYS_SQL = """
SELECT * REPLACE (
  CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
  CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards,
  CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END AS receiving_yards,
  CASE WHEN isnan(air_yards) THEN NULL ELSE air_yards END AS air_yards,
  CASE WHEN isnan(yards_after_catch) THEN NULL ELSE yards_after_catch END AS yards_after_catch,
  CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END AS yards_gained,
  CASE WHEN isnan(cp) THEN NULL ELSE cp END AS cp)
FROM play_by_play
"""

KEYED_PLAYS_SQL = f"""
SELECT * FROM ({PLAYS_SQL}) p
WHERE season_type = 'REG' AND game_id IS NOT NULL AND posteam IS NOT NULL AND season IS NOT NULL
"""

PASS_ATTEMPTS_PER_GAME_SQL = f"""
SELECT game_id, posteam, season, count(*) AS pass_attempts
FROM ({KEYED_PLAYS_SQL}) k WHERE pass_attempt = 1 GROUP BY game_id, posteam, season
"""


def sum_per_game_sql(column: str) -> str:
    return f"""
SELECT game_id, posteam, season, sum({column}) AS {column}
FROM ({KEYED_PLAYS_SQL}) k WHERE {column} IS NOT NULL GROUP BY game_id, posteam, season
"""


PASSING_YARDS_PER_GAME_SQL = sum_per_game_sql("passing_yards")
RUSHING_YARDS_PER_GAME_SQL = sum_per_game_sql("rushing_yards")
AIR_YARDS_PER_GAME_SQL = sum_per_game_sql("air_yards")
YARDS_AFTER_CATCH_PER_GAME_SQL = sum_per_game_sql("yards_after_catch")
RECEIVING_YARDS_PER_GAME_SQL = sum_per_game_sql("receiving_yards")
YARDS_GAINED_PER_GAME_SQL = sum_per_game_sql("yards_gained")

CERTAIN_COMPLETIONS_PER_GAME_SQL = """
SELECT game_id, posteam, count(*) AS cp FROM play_by_play
WHERE season_type = 'REG' AND game_id IS NOT NULL AND posteam IS NOT NULL AND cp = 1
GROUP BY game_id, posteam
"""

# The literal form: three aggregates merged by two full outer joins.
MERGED_GAME_METRICS_SQL = f"""
SELECT game_id, posteam, season, pass_attempts, passing_yards, rushing_yards
FROM ({PASS_ATTEMPTS_PER_GAME_SQL}) a
FULL JOIN ({PASSING_YARDS_PER_GAME_SQL}) b USING (game_id, posteam, season)
FULL JOIN ({RUSHING_YARDS_PER_GAME_SQL}) c USING (game_id, posteam, season)
"""


def play_type_mix_per_game(plays: DataFrame) -> DataFrame:
    """Pass, run and other plays per team and game in the regular season.

    Every keyed regular-season play record counts once (repeats included,
    as in the other roll-ups); plays without a type count as other.
    ``pass_share`` is pass plays over pass and run plays, NULL when the team
    had neither.
    """
    kind = F.col("play_type")
    mix = keyed_plays(plays).groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(kind == "pass", 1)).alias("pass_plays"),
        F.count(F.when(kind == "run", 1)).alias("run_plays"),
    )
    return mix.select(
        *GAME_KEY, "plays", "pass_plays", "run_plays",
        (F.col("plays") - F.col("pass_plays") - F.col("run_plays")).alias("other_plays"),
        F.when(F.col("pass_plays") + F.col("run_plays") > 0,
               F.col("pass_plays") / (F.col("pass_plays") + F.col("run_plays")))
        .alias("pass_share"),
    )


PLAY_TYPE_MIX_PER_GAME_SQL = f"""
SELECT game_id, posteam, season, count(*) AS plays,
       count(*) FILTER (WHERE play_type = 'pass') AS pass_plays,
       count(*) FILTER (WHERE play_type = 'run') AS run_plays,
       count(*) - count(*) FILTER (WHERE play_type = 'pass')
                - count(*) FILTER (WHERE play_type = 'run') AS other_plays,
       CASE WHEN count(*) FILTER (WHERE play_type IN ('pass', 'run')) > 0
            THEN count(*) FILTER (WHERE play_type = 'pass')
                 / count(*) FILTER (WHERE play_type IN ('pass', 'run')) END AS pass_share
FROM ({KEYED_PLAYS_SQL}) k GROUP BY game_id, posteam, season
"""
