"""Typical and big gains of each team for any choice of seasons and weeks.

Plays are summarised once per season, week and team: a count, a quantile
sketch of the yards gained, and sketches of the distinct players involved.
Sketches merge without loss of accuracy, so any choice of seasons and weeks is
answered from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.operators.metrics import regular_season_plays
from gridstat.operators.selection import include_seasons, week_range
from gridstat.operators.versions import latest_plays

QUANTILE_SIZE = 1000        # ranks are right within about 0.4 %
PLAYERS_SIZE = 14           # distinct counts are right within about 1 %
PLAYER_IDS = ("passer_player_id", "rusher_player_id", "receiver_player_id")


def gain_summaries(plays: DataFrame) -> DataFrame:
    """One row per season, week and team over the current record of every play.

    Regular-season plays with a team and yards gained count.
    """
    current = regular_season_plays(latest_plays(plays)).filter(
        F.col("posteam").isNotNull() & F.col("yards_gained").isNotNull())
    return current.groupBy("season", "week", "posteam").agg(
        F.count(F.lit(1)).alias("plays"),
        F.kll_sketch_agg_double("yards_gained", F.lit(QUANTILE_SIZE)).alias("gains"),
        *[F.hll_sketch_agg(c, F.lit(PLAYERS_SIZE)).alias(c) for c in PLAYER_IDS])


def team_gain_profile(summaries: DataFrame, seasons, first_week: int, last_week: int) -> DataFrame:
    """Each team's plays, median and 90th percentile gain, and players involved.

    Covers the listed ``seasons`` and the weeks from ``first_week`` to
    ``last_week``, pooled.  The count is exact, the rest within the sketches' error.
    """
    chosen = week_range(include_seasons(summaries, seasons), first_week, last_week)
    merged = chosen.groupBy("posteam").agg(
        F.sum("plays").alias("plays"), F.kll_merge_agg_double("gains").alias("gains"),
        *[F.hll_union_agg(c).alias(c) for c in PLAYER_IDS])
    players = F.col(PLAYER_IDS[0])
    for c in PLAYER_IDS[1:]:
        players = F.hll_union(players, F.col(c))
    return merged.select(
        "posteam", "plays",
        F.kll_sketch_get_quantile_double("gains", F.lit(0.5)).alias("median_gain"),
        F.kll_sketch_get_quantile_double("gains", F.lit(0.9)).alias("p90_gain"),
        F.hll_sketch_estimate(players).alias("players"))
