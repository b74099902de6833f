"""Game metrics as they stood whenever a schedule version was published.

Each play is known from the first version of its game on that was published no
earlier than the play arrived.  Plays are rolled up per such first version
before anything is repeated, so a game with very many plays shrinks to a few
rows inside the scan tasks; only those rows are then added up over the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions import flags
from gridstat.functions.flags import METRICS
from gridstat.operators.metrics import KEYED_PLAYS_SQL, game_metrics, regular_season_games
from gridstat.plans.team_games import SCHEDULE_CONTEXT_SQL
from gridstat.sources.schemas import GAME_KEY


def published_game_history(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per regular-season schedule version and team with plays known by then.

    Metrics count the plays that arrived up to the version's ``updated_at``;
    scores and conditions are the version's own.  Later plays and versions
    never change an earlier row.
    """
    versions = regular_season_games(schedule)
    times = versions.groupBy("game_id").agg(F.sort_array(F.collect_set("updated_at")).alias("times"))
    earlier = F.size(F.filter("times", lambda t: t < F.col("ingested_at")))
    known = plays.join(times, "game_id").withColumn("first_version", earlier).filter(
        F.col("first_version") < F.size("times")).drop("times")
    added = game_metrics(known, [*GAME_KEY, "first_version"])
    total = added.join(times, "game_id").select(
        *GAME_KEY, *METRICS, F.explode(F.slice(
            "times", F.col("first_version") + 1, F.size("times"))).alias("updated_at")).groupBy(
        *GAME_KEY, "updated_at").agg(*[F.sum(m).alias(m) for m in METRICS])
    context = versions.select("game_id", "updated_at", "home_score", "away_score",
                              flags.is_international().alias("is_international"),
                              flags.is_thursday().alias("is_thursday"))
    return total.join(context, ["game_id", "updated_at"]).select(
        "game_id", "updated_at", "posteam", "season", *METRICS, "home_score", "away_score",
        "is_international", "is_thursday")


PUBLISHED_GAME_HISTORY_SQL = f"""
SELECT v.game_id, v.updated_at, k.posteam, k.season,
       nullif(count(*) FILTER (WHERE pass_attempt = 1), 0) AS pass_attempts,
       sum(passing_yards) AS passing_yards, sum(rushing_yards) AS rushing_yards,
       any_value(v.home_score) AS home_score, any_value(v.away_score) AS away_score,
       any_value(v.is_international) AS is_international, any_value(v.is_thursday) AS is_thursday
FROM ({SCHEDULE_CONTEXT_SQL}) v JOIN ({KEYED_PLAYS_SQL}) k
  ON k.game_id = v.game_id AND k.ingested_at <= v.updated_at
WHERE pass_attempt = 1 OR passing_yards IS NOT NULL OR rushing_yards IS NOT NULL
GROUP BY v.game_id, v.updated_at, k.posteam, k.season
"""
