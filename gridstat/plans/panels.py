"""Condition panels: a team-season's per-game metrics marked by a condition.

A condition is international, Thursday or away.  A team-season is shown for
a condition when at least one of its rows carries the flag; then **all** of
its rows are shown, flagged or not, once per metric.  The gate is a set of
shown (posteam, season, condition) built by a distinct aggregate and applied
with a semi-join, one pass for every selection at once instead of one
existence test per selection, and no team-season is ever gathered into one
task.

Leaving ``team`` and ``season`` as ``None`` computes every panel at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions import flags
from gridstat.functions.labels import panel_title
from gridstat.operators.metrics import (
    PLAY_TYPE_MIX_PER_GAME_SQL,
    play_type_mix_per_game,
    regular_season_games,
)
from gridstat.operators.versions import LATEST_SCHEDULE_SQL, latest_schedule
from gridstat.plans.team_games import (
    INTERNATIONAL_LIST_SQL,
    TEAM_GAME_TABLE_SQL,
    TEAM_GAMES_GEO_SQL,
    attach_schedule,
    schedule_context,
)

def with_away_flag(team_games: DataFrame) -> DataFrame:
    """Add ``is_away``: 1 when the row's team is the visitor."""
    return team_games.withColumn("is_away", flags.is_away())


def metric_series(team_games: DataFrame, metrics=flags.METRICS) -> DataFrame:
    """One row per team-game row and metric, value as a double."""
    tg = team_games if "is_away" in team_games.columns else with_away_flag(team_games)
    stacked = tg.select(
        "game_id", "posteam", "season", "is_international", "is_thursday", "is_away",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(
        ["game_id", "posteam", "season", "is_international", "is_thursday", "is_away"],
        list(metrics), "metric", "value",
    )
    return stacked.select("game_id", "posteam", "season", "metric", "value",
                          "is_international", "is_thursday", "is_away")


def team_season_slice(df: DataFrame, team=None, season=None) -> DataFrame:
    """Keep one team and/or one season; ``None`` keeps all."""
    if team is not None:
        df = df.filter(F.col("posteam") == team)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df


def _conditions(names):
    chosen = [c for c in flags.CONDITIONS if c[0] in names]
    if len(chosen) != len(names):
        raise ValueError(f"unknown condition in {names!r}")
    return chosen


def condition_panels(team_games: DataFrame, conditions=("international",),
                     metrics=flags.METRICS, team=None, season=None) -> DataFrame:
    """Panels for the given conditions over the team-game rows.

    Output columns: season, posteam, game_id, condition, flag, metric, value,
    title.  A team-season without a flagged row gives no rows for that
    condition.
    """
    tg = team_season_slice(with_away_flag(team_games), team, season)
    chosen = _conditions(tuple(conditions))
    # One pass over the input: each row is repeated once per condition by a
    # generator, not by a union that would re-read the input per condition.
    rows = tg.select(
        "season", "posteam", "game_id",
        *[F.col(m).cast("double").alias(m) for m in metrics],
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("condition"), F.col(flag).alias("flag"),
                     F.lit(suffix).alias("suffix"))
            for name, flag, suffix in chosen
        ])),
    )
    # The gate is an aggregate (partial, so a large team-season is reduced
    # in every task) giving one small row per shown team-season, joined back.
    gate = (rows.filter(F.col("flag") == 1)
            .select("posteam", "season", "condition").distinct())
    shown = rows.join(gate, ["posteam", "season", "condition"], "left_semi")
    stacked = shown.unpivot(
        ["season", "posteam", "game_id", "condition", "flag", "suffix"],
        list(metrics), "metric", "value",
    )
    return stacked.select(
        "season", "posteam", "game_id", "condition", "flag", "metric", "value",
        panel_title(F.col("posteam"), F.col("metric"), F.col("suffix")).alias("title"),
    )


def international_panel(team_games: DataFrame, team=None, season=None) -> DataFrame:
    return condition_panels(team_games, ("international",), team=team, season=season)


def thursday_panel(team_games: DataFrame, team=None, season=None) -> DataFrame:
    return condition_panels(team_games, ("thursday",), team=team, season=season)


def away_panel(team_games: DataFrame, team=None, season=None) -> DataFrame:
    return condition_panels(team_games, ("away",), team=team, season=season)


def recent_condition_panels(team_games_geo: DataFrame, team=None, season=None,
                            excluded=flags.EXCLUDED_SEASONS) -> DataFrame:
    """All three panels over the recent table, excluded seasons left out."""
    recent = team_games_geo.filter(flags.outside_seasons("season", excluded))
    return condition_panels(
        recent, ("international", "thursday", "away"), team=team, season=season
    )


def panel_titles(team_games: DataFrame, metrics=flags.METRICS) -> DataFrame:
    """The chart title of every team, metric and condition."""
    teams = team_games.select("posteam").dropna().distinct()
    grid = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(name).alias("condition"),
                 F.lit(suffix).alias("suffix"))
        for m in metrics for name, _, suffix in flags.CONDITIONS
    ]))
    return teams.select("posteam", grid).select(
        "posteam", "metric", "condition",
        panel_title(F.col("posteam"), F.col("metric"), F.col("suffix")).alias("title"),
    )


def _condition_rows(team_games: DataFrame) -> DataFrame:
    """Team-game rows stacked once per condition with that condition's flag."""
    tg = with_away_flag(team_games)
    return tg.select(
        "*",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("condition"), F.col(flag).alias("flag"))
            for name, flag, _ in flags.CONDITIONS
        ])),
    )


def condition_games(team_games: DataFrame) -> DataFrame:
    """Distinct team-games played abroad, on a Thursday, or away."""
    return (
        _condition_rows(team_games)
        .filter(F.col("flag") == 1)
        .select("condition", "game_id", "posteam", "season")
        .distinct()
    )


def team_seasons_with_condition(team_games: DataFrame) -> DataFrame:
    """Team-seasons with at least one flagged game, per condition.

    ``flagged_games`` counts distinct flagged games, ``games`` all distinct
    games of the team-season.
    """
    rows = _condition_rows(team_games)
    per_game = rows.groupBy("condition", "posteam", "season", "game_id").agg(
        F.max(F.when(F.col("flag") == 1, 1).otherwise(0)).alias("flagged")
    )
    return (
        per_game.groupBy("condition", "posteam", "season")
        .agg(F.sum("flagged").cast("long").alias("flagged_games"),
             F.count(F.lit(1)).alias("games"))
        .filter(F.col("flagged_games") > 0)
    )


def condition_metric_comparison(team_games: DataFrame,
                                metrics=flags.METRICS) -> DataFrame:
    """Metric averages of flagged games against the other games.

    For each condition, each team-season with a flagged row and each metric:
    row counts and means of non-NULL values on each side.
    """
    rows = _condition_rows(team_games).select(
        "condition", "posteam", "season", "flag",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(["condition", "posteam", "season", "flag"], list(metrics),
              "metric", "value")
    flagged = F.col("flag") == 1
    present = F.col("value").isNotNull()
    return (
        rows.groupBy("condition", "posteam", "season", "metric")
        .agg(
            F.max(F.when(flagged, 1)).alias("__gate"),
            F.count(F.when(flagged & present, 1)).alias("flagged_rows"),
            F.count(F.when(~F.coalesce(flagged, F.lit(False)) & present, 1)).alias("other_rows"),
            F.avg(F.when(flagged, F.col("value"))).alias("flagged_mean"),
            F.avg(F.when(~F.coalesce(flagged, F.lit(False)), F.col("value"))).alias("other_mean"),
        )
        .filter(F.col("__gate") == 1)
        .select("condition", "posteam", "season", "metric", "flagged_rows",
                "other_rows", "flagged_mean", "other_mean")
    )


def metric_quantiles_by_condition(team_games: DataFrame, metrics=flags.METRICS,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per condition, flag and metric.

    ``percentile_approx`` merges per-partition sketches, so no group is ever
    gathered into one task; its rank error is at most ``1 / accuracy`` of
    the group's row count.
    """
    rows = _condition_rows(team_games).select(
        "condition", "flag", *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(["condition", "flag"], list(metrics), "metric", "value")
    return (
        rows.filter(F.col("flag").isNotNull())
        .groupBy("condition", "flag", "metric")
        .agg(
            F.count("value").alias("rows"),
            F.percentile_approx("value", 0.5, accuracy).alias("p50"),
            F.percentile_approx("value", 0.9, accuracy).alias("p90"),
        )
    )


def play_type_mix_panels(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """:func:`game_mix_panels` of the mix that ``plays`` give."""
    return game_mix_panels(play_type_mix_per_game(plays), schedule)


def game_mix_panels(game_mix: DataFrame, schedule: DataFrame) -> DataFrame:
    """The condition panels over each game's mix of pass, run and other plays.

    ``game_mix`` is read twice, so it comes from a stored table.
    Flags come from the game's current schedule row.  ``flagged_share`` and
    ``other_share`` are the team-season's mean pass share in games with and
    without the condition.
    """
    context = schedule_context(regular_season_games(latest_schedule(schedule)))
    mix = ["pass_plays", "run_plays", "other_plays", "pass_share"]
    rows = _condition_rows(attach_schedule(game_mix, context)).select(
        "season", "posteam", "game_id", "condition", "flag", *mix)
    flagged = F.coalesce(F.col("flag") == 1, F.lit(False))
    shares = rows.groupBy("season", "posteam", "condition").agg(
        F.avg(F.when(flagged, F.col("pass_share"))).alias("flagged_share"),
        F.avg(F.when(~flagged, F.col("pass_share"))).alias("other_share"),
        F.bool_or(flagged).alias("shown")).filter("shown").drop("shown")
    return rows.join(shares, ["season", "posteam", "condition"]).select(
        "season", "posteam", "game_id", "condition", "flag", *mix, "flagged_share", "other_share")


# --- the same results stated in DuckDB SQL, used as test oracles ---

METRIC_NAME_SQL = ("CASE metric WHEN 'pass_attempts' THEN 'Pass Attempts' "
                   "WHEN 'passing_yards' THEN 'Passing Yards' "
                   "WHEN 'rushing_yards' THEN 'Rushing Yards' END")

_CONDITION_FLAG_SQL = {
    "international": "is_international",
    "thursday": "is_thursday",
    "away": "CASE WHEN posteam = away_team THEN 1 ELSE 0 END",
}
_CONDITION_SUFFIX_SQL = {
    "international": " in International Games",
    "thursday": " on Thursday Night",
    "away": " in Away Games",
}


def condition_rows_sql(source_sql: str, conditions=("international", "thursday", "away")) -> str:
    """Source rows once per condition, with ``condition``, ``flag`` and ``suffix``."""
    return "\nUNION ALL\n".join(
        f"SELECT t.*, '{c}' AS condition, {_CONDITION_FLAG_SQL[c]} AS flag, "
        f"'{_CONDITION_SUFFIX_SQL[c]}' AS suffix FROM ({source_sql}) t"
        for c in conditions
    )


def metric_rows_sql(source_sql: str, keep: str) -> str:
    """Source rows once per metric, with ``metric`` and a double ``value``."""
    return "\nUNION ALL\n".join(
        f"SELECT {keep}, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({source_sql}) s"
        for m in ("pass_attempts", "passing_yards", "rushing_yards")
    )


def panels_sql(source_sql: str, conditions) -> str:
    rows = condition_rows_sql(source_sql, conditions)
    gated = f"""
SELECT r.* FROM ({rows}) r
WHERE EXISTS (SELECT 1 FROM ({rows}) g WHERE g.posteam = r.posteam AND g.season = r.season
              AND g.condition = r.condition AND g.flag = 1)
"""
    stacked = metric_rows_sql(gated, "season, posteam, game_id, condition, flag, suffix")
    return f"""
SELECT season, posteam, game_id, condition, flag, metric, value,
       posteam || ' – ' || {METRIC_NAME_SQL} || suffix AS title
FROM ({stacked}) x
"""


INTERNATIONAL_PANEL_SQL = panels_sql(TEAM_GAME_TABLE_SQL, ("international",))
THURSDAY_PANEL_SQL = panels_sql(TEAM_GAME_TABLE_SQL, ("thursday",))
AWAY_PANEL_SQL = panels_sql(TEAM_GAME_TABLE_SQL, ("away",))
RECENT_CONDITION_PANELS_SQL = panels_sql(
    f"SELECT * FROM ({TEAM_GAMES_GEO_SQL}) g WHERE season IS NULL OR season NOT IN (2020, 2021)",
    ("international", "thursday", "away"))

METRIC_SERIES_SQL = f"""
SELECT game_id, posteam, season, metric, value, is_international, is_thursday, is_away
FROM ({metric_rows_sql(
    f"SELECT *, CASE WHEN posteam = away_team THEN 1 ELSE 0 END AS is_away "
    f"FROM ({TEAM_GAME_TABLE_SQL}) t",
    "game_id, posteam, season, is_international, is_thursday, is_away")}) r
"""

CONDITION_GAMES_SQL = f"""
SELECT DISTINCT condition, game_id, posteam, season
FROM ({condition_rows_sql(TEAM_GAME_TABLE_SQL)}) r WHERE flag = 1
"""

TEAM_SEASONS_WITH_CONDITION_SQL = f"""
SELECT condition, posteam, season,
       count(DISTINCT CASE WHEN flag = 1 THEN game_id END) AS flagged_games,
       count(DISTINCT game_id) AS games
FROM ({condition_rows_sql(TEAM_GAME_TABLE_SQL)}) r
GROUP BY condition, posteam, season
HAVING max(CASE WHEN flag = 1 THEN 1 ELSE 0 END) = 1
"""

CONDITION_METRIC_COMPARISON_SQL = f"""
SELECT condition, posteam, season, metric,
       count(CASE WHEN flag = 1 THEN value END) AS flagged_rows,
       count(CASE WHEN flag IS DISTINCT FROM 1 THEN value END) AS other_rows,
       avg(CASE WHEN flag = 1 THEN value END) AS flagged_mean,
       avg(CASE WHEN flag IS DISTINCT FROM 1 THEN value END) AS other_mean
FROM ({metric_rows_sql(condition_rows_sql(TEAM_GAME_TABLE_SQL), "condition, posteam, season, flag")}) r
GROUP BY condition, posteam, season, metric
HAVING max(CASE WHEN flag = 1 THEN 1 ELSE 0 END) = 1
"""

PANEL_TITLES_SQL = f"""
SELECT posteam, metric, condition, posteam || ' – ' || {METRIC_NAME_SQL} || suffix AS title
FROM (SELECT DISTINCT posteam FROM ({TEAM_GAME_TABLE_SQL}) t WHERE posteam IS NOT NULL) p
JOIN (VALUES ('pass_attempts'), ('passing_yards'), ('rushing_yards')) m(metric) ON TRUE
JOIN (VALUES ('international', ' in International Games'), ('thursday', ' on Thursday Night'),
             ('away', ' in Away Games')) c(condition, suffix) ON TRUE
"""

PLAY_TYPE_MIX_PANELS_SQL = f"""
WITH games AS (
  SELECT m.*, s.away_team,
         CASE WHEN s.game_id IS NULL THEN NULL WHEN s.stadium IN ({INTERNATIONAL_LIST_SQL}) THEN 1
              ELSE 0 END AS is_international,
         CASE WHEN s.game_id IS NULL THEN NULL WHEN s.weekday = 'Thursday' THEN 1
              ELSE 0 END AS is_thursday
  FROM ({PLAY_TYPE_MIX_PER_GAME_SQL}) m
  LEFT JOIN (SELECT * FROM ({LATEST_SCHEDULE_SQL}) l WHERE game_type = 'REG') s USING (game_id)),
rows AS ({condition_rows_sql("SELECT * FROM games")})
SELECT season, posteam, game_id, condition, flag, pass_plays, run_plays, other_plays, pass_share,
       avg(CASE WHEN flag = 1 THEN pass_share END) OVER w AS flagged_share,
       avg(CASE WHEN flag IS DISTINCT FROM 1 THEN pass_share END) OVER w AS other_share
FROM rows WINDOW w AS (PARTITION BY season, posteam, condition)
QUALIFY max(flag) OVER w = 1
"""
