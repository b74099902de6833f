"""Players' tracking stats beside the plays and by the condition of their games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions import flags
from gridstat.functions.nulls import nan_to_null
from gridstat.operators.metrics import regular_season_games, regular_season_plays
from gridstat.operators.versions import (
    LATEST_PLAYS_SQL,
    LATEST_SCHEDULE_SQL,
    latest_plays,
    latest_schedule,
)
from gridstat.plans.team_games import INTERNATIONAL_LIST_SQL
from gridstat.sources.schemas import NEXTGEN
from gridstat.sources.tables import in_seasons

# stat type: yards in the tracking rows; player and yards in the plays.
YARDS = {
    "passing": ("pass_yards", "passer_player_id", "passing_yards"),
    "receiving": ("yards", "receiver_player_id", "receiving_yards"),
    "rushing": ("rush_yards", "rusher_player_id", "rushing_yards"),
}
KEYS = ["season", "week", "player_id", "stat_type"]


def player_week_overlap(plays: DataFrame, tracking: DataFrame, first: int = 2016,
                        last: int = 2024) -> DataFrame:
    """Tracked and play yards per player, week and stat type, with their difference.

    Both sources are stacked and summed in one aggregate, so a player found in
    one source only keeps its row, with NULL for the other.
    """
    tracked = (tracking.distinct().filter((F.col("season_type") == "REG") & (F.col("week") > 0))
               .select("season", "week", F.col("player_gsis_id").alias("player_id"), "stat_type",
                       F.coalesce(*[F.when(F.col("stat_type") == stat, F.col(own).cast("double"))
                                    for stat, (own, _, _) in YARDS.items()]).alias("tracked"),
                       F.lit(None).cast("double").alias("played")))
    current = in_seasons(regular_season_plays(latest_plays(plays.select(
        "game_id", "play_id", "ingested_at", "season_type", "season", "week",
        *[c for _, *columns in YARDS.values() for c in columns]))), first, last)
    played = current.select("season", "week", F.inline(F.array(*[
        F.struct(F.col(player).alias("player_id"), F.lit(stat).alias("stat_type"),
                 F.lit(None).cast("double").alias("tracked"), F.col(yards).alias("played"))
        for stat, (_, player, yards) in YARDS.items()])))
    both = tracked.unionByName(played).filter(
        F.col("player_id").isNotNull() & F.coalesce("tracked", "played").isNotNull())
    sums = both.groupBy(*KEYS).agg(F.sum("tracked").alias("tracked_yards"),
                                   F.sum("played").alias("play_yards"))
    return sums.withColumn("difference", F.col("tracked_yards") - F.col("play_yards"))


MEASURES = tuple(f.name for f in NEXTGEN if f.dataType.typeName() == "double")


def tracking_by_condition(tracking: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each player's tracking stats in games with a condition and in the others.

    A weekly row (repeats count once) belongs to its team's regular-season games of
    that week.  A player and stat type appear for a condition when any of
    their games has it, with one row per measure that has a value.
    """
    games = regular_season_games(latest_schedule(schedule)).select(
        "season", "week", "home_team", "away_team",
        flags.is_international().alias("international"), flags.is_thursday().alias("thursday"))
    away = F.col("team") == F.col("away_team")
    sides = games.select("*", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias(
        "team")).select("season", "week", F.col("team").alias("team_abbr"), "international",
                        "thursday", flags.one_if(away).alias("away"))
    weekly = tracking.distinct().filter(
        (F.col("season_type") == "REG") & (F.col("week") > 0) & F.col("team_abbr").isNotNull())
    values = weekly.join(sides, ["season", "week", "team_abbr"]).select(
        "player_gsis_id", "stat_type", "international", "thursday", "away", F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), nan_to_null(F.col(m)).alias("value"))
            for m in MEASURES])).alias("m")).select("*", "m.*")
    # Sums per measure and condition; rows without a value still tell that a game has the flag.
    names = [name for name, _, _ in flags.CONDITIONS]
    sums = values.groupBy("player_gsis_id", "stat_type", "measure").agg(*[
        F.struct(F.lit(c).alias("condition"), F.max(c).alias("shown"),
                 F.count(F.when(F.col(c) == 1, F.col("value"))).alias("flagged_games"),
                 F.count(F.when(F.col(c) == 0, F.col("value"))).alias("other_games"),
                 F.avg(F.when(F.col(c) == 1, F.col("value"))).alias("flagged_mean"),
                 F.avg(F.when(F.col(c) == 0, F.col("value"))).alias("other_mean")).alias(c)
        for c in names])
    return sums.select("player_gsis_id", "stat_type", "measure", F.inline(F.array(*names))).filter(
        (F.col("shown") == 1) & (F.col("flagged_games") + F.col("other_games") > 0)).select(
        "player_gsis_id", "stat_type", "condition", "measure", "flagged_games", "other_games",
        "flagged_mean", "other_mean")


# --- the same results stated in DuckDB SQL, used as test oracles ---

TRACKING_BY_CONDITION_SQL = f"""
WITH tracked AS (
  SELECT * FROM (SELECT DISTINCT * FROM nextgen_stats) d
  WHERE season_type = 'REG' AND week > 0 AND team_abbr IS NOT NULL),
pairs AS (
  SELECT t.*, CASE WHEN g.stadium IN ({INTERNATIONAL_LIST_SQL}) THEN 1 ELSE 0 END AS international,
         CASE WHEN g.weekday = 'Thursday' THEN 1 ELSE 0 END AS thursday,
         CASE WHEN g.away_team = t.team_abbr THEN 1 ELSE 0 END AS away
  FROM tracked t JOIN (SELECT * FROM ({LATEST_SCHEDULE_SQL}) l WHERE game_type = 'REG') g
    ON g.season = t.season AND g.week = t.week AND t.team_abbr IN (g.home_team, g.away_team)),
flagged AS (UNPIVOT pairs ON international, thursday, away INTO NAME condition VALUE flag),
measured AS (UNPIVOT flagged ON {', '.join(MEASURES)} INTO NAME measure VALUE value),
shown AS (SELECT player_gsis_id, stat_type, condition FROM flagged WHERE flag = 1 GROUP BY ALL)
SELECT player_gsis_id, stat_type, condition, measure,
       count(*) FILTER (WHERE flag = 1) AS flagged_games,
       count(*) FILTER (WHERE flag = 0) AS other_games,
       avg(value) FILTER (WHERE flag = 1) AS flagged_mean,
       avg(value) FILTER (WHERE flag = 0) AS other_mean
FROM measured SEMI JOIN shown USING (player_gsis_id, stat_type, condition)
WHERE NOT isnan(value) GROUP BY player_gsis_id, stat_type, condition, measure
"""

PLAYER_WEEK_OVERLAP_SQL = f"""
WITH t AS (
  SELECT season, week, player_gsis_id AS player_id, stat_type, sum(y) AS tracked_yards
  FROM (SELECT *, CASE stat_type WHEN 'passing' THEN pass_yards WHEN 'receiving' THEN yards
                                 WHEN 'rushing' THEN rush_yards END AS y
        FROM (SELECT DISTINCT * FROM nextgen_stats) d WHERE season_type = 'REG' AND week > 0) r
  WHERE player_id IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY ALL),
c AS (SELECT * FROM ({LATEST_PLAYS_SQL}) l
      WHERE season_type = 'REG' AND season BETWEEN 2016 AND 2024),
p AS (
  SELECT season, week, player_id, stat_type, sum(y) AS play_yards FROM (
    SELECT season, week, passer_player_id AS player_id, 'passing' AS stat_type, passing_yards AS y FROM c
    UNION ALL SELECT season, week, receiver_player_id, 'receiving', receiving_yards FROM c
    UNION ALL SELECT season, week, rusher_player_id, 'rushing', rushing_yards FROM c) u
  WHERE player_id IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY ALL)
SELECT coalesce(t.season, p.season) AS season, coalesce(t.week, p.week) AS week,
       coalesce(t.player_id, p.player_id) AS player_id,
       coalesce(t.stat_type, p.stat_type) AS stat_type,
       tracked_yards, play_yards, tracked_yards - play_yards AS difference
FROM t FULL JOIN p ON t.season IS NOT DISTINCT FROM p.season AND t.week IS NOT DISTINCT FROM p.week
  AND t.player_id = p.player_id AND t.stat_type = p.stat_type
"""
