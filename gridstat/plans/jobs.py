"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (``play_by_play``, ``game_schedule``,
``nextgen_stats``, ``stadium_venues``, ``franchise_homes``) from
``data_dir`` and returns a DataFrame.  Jobs that hand results to other jobs
also write them, into a fresh folder under the session's shared checkpoint
folder (or ``out_dir`` when given), and return what they wrote, read back.

Views that read the team-game table or the travel input more than once (a
gate and its rows, legs and week colours, totals and their week range)
build that table once, store it, and read the small stored table, so the
play table is scanned a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstat.functions.nulls import conform_columns

from gridstat.operators import checks, metrics, versions
from gridstat.plans import (
    changes,
    dashboard,
    effects,
    history,
    panels,
    players,
    profiles,
    records,
    shifts,
    strength,
    summaries,
    team_games,
    tour,
    travel,
)
from gridstat.sources import csv, eras, schemas, tables
from gridstat.sources.storage import new_output_dir


def _plays(spark, data_dir):
    return tables.read_plays(spark, data_dir)


def _schedule(spark, data_dir):
    return tables.read_schedule(spark, data_dir)


# Views take ``stored``, the path of a team-game table or travel input written
# earlier; with it they read no plays.

def _team_games(spark, data_dir, stored: str | None = None) -> DataFrame:
    if stored:
        return read_table(spark, stored, schemas.TEAM_GAMES)
    return team_games.team_game_table(_plays(spark, data_dir), _schedule(spark, data_dir))


def _geo(spark, data_dir, stored: str | None = None) -> DataFrame:
    if stored:
        return read_table(spark, stored, schemas.TEAM_GAMES_GEO)
    return team_games.team_games_geo(
        _plays(spark, data_dir), _schedule(spark, data_dir),
        tables.read_franchise_homes(spark, data_dir), tables.read_venues(spark, data_dir),
    )


def write_table(df: DataFrame, path: str, partition_by=None, rebalance: bool = False) -> None:
    """Write Parquet, optionally partitioned.

    ``rebalance`` suits small derived tables: AQE then sizes the write tasks
    per partition value, so each season gets a few well-sized files rather
    than one small file per shuffle task.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return tables.read_parquet(spark, path, schema)


# --- the team-game table and its inputs -------------------------------------

def build_team_game_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll plays up per team and game, attach the schedule, write the table.

    The table is stored partitioned by season, so a later merge rewrites only
    the seasons it touches.
    """
    path = out_dir or new_output_dir(spark, "team_game_table")
    write_table(_team_games(spark, data_dir), path, partition_by="season", rebalance=True)
    return read_table(spark, path, schemas.TEAM_GAMES)


def build_team_games_geo(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the travel input."""
    path = out_dir or new_output_dir(spark, "team_games_geo")
    write_table(_geo(spark, data_dir), path, partition_by="season", rebalance=True)
    return read_table(spark, path, schemas.TEAM_GAMES_GEO)


def pass_attempts_per_game(spark, data_dir):
    """Pass attempts per team and game, regular season."""
    return metrics.pass_attempts_per_game(_plays(spark, data_dir))


def passing_yards_per_game(spark, data_dir):
    """Passing yards per team and game, regular season."""
    return metrics.passing_yards_per_game(_plays(spark, data_dir))


def rushing_yards_per_game(spark, data_dir):
    """Rushing yards per team and game, regular season."""
    return metrics.rushing_yards_per_game(_plays(spark, data_dir))


def air_yards_per_game(spark, data_dir):
    """Air yards per team and game, regular season."""
    return metrics.air_yards_per_game(_plays(spark, data_dir))


def yards_after_catch_per_game(spark, data_dir):
    """Yards after catch per team and game, regular season."""
    return metrics.yards_after_catch_per_game(_plays(spark, data_dir))


def receiving_yards_per_game(spark, data_dir):
    """Receiving yards per team and game, regular season."""
    return metrics.receiving_yards_per_game(_plays(spark, data_dir))


def yards_gained_per_game(spark, data_dir):
    """Yards gained per team and game, regular season."""
    return metrics.yards_gained_per_game(_plays(spark, data_dir))


def certain_completions_per_game(spark, data_dir):
    """Plays with completion probability exactly 1, per team and game."""
    return metrics.certain_completions_per_game(_plays(spark, data_dir))


def merged_game_metrics(spark, data_dir):
    """The three per-game metric tables merged into one row per team and game.

    Computed as one conditional aggregate, which gives exactly the rows of a
    full outer merge of the three tables in one scan of the plays instead of
    three; :func:`gridstat.operators.metrics.merge_metrics` merges tables
    that arrive separately.
    """
    return metrics.game_metrics(_plays(spark, data_dir))


def play_type_mix_per_game(spark, data_dir):
    """Pass, run and other plays per team and game, with the pass share."""
    return metrics.play_type_mix_per_game(_plays(spark, data_dir))


def nextgen_team_season_totals(spark, data_dir):
    """Regular-season tracking totals per team, season and stat type."""
    return summaries.nextgen_team_season_totals(tables.read_nextgen(spark, data_dir))


def team_season_metric_totals(spark, data_dir):
    """Each team's regular-season passing and rushing totals per season."""
    return summaries.team_season_metric_totals(metrics.game_metrics(_plays(spark, data_dir)))


def era_team_averages(spark, data_dir):
    """Each team's average per-game passing and rushing per extract era."""
    return summaries.era_team_averages(metrics.game_metrics(_plays(spark, data_dir)))


# --- versions, loads and checks ---------------------------------------------

def plays_latest_version(spark, data_dir):
    """The current record of every play."""
    return versions.latest_plays(_plays(spark, data_dir))


def latest_schedule(spark, data_dir, table_dir: str | None = None):
    """The current schedule row of every game.

    With ``table_dir``, the versions are merged into the table stored there.
    """
    if table_dir is None:
        return versions.latest_schedule(_schedule(spark, data_dir))
    versions.merge_schedule_versions(spark, table_dir, _schedule(spark, data_dir))
    return read_table(spark, table_dir, schemas.SCHEDULE)


def plays_in_seasons(spark, data_dir, first: int = 2014, last: int = 2019):
    """Plays of a season range."""
    return tables.plays_in_seasons(spark, data_dir, first, last)


def schedule_in_seasons(spark, data_dir, first: int = 2014, last: int = 2024):
    """Schedule versions of a season range, all game types."""
    return tables.schedule_in_seasons(spark, data_dir, first, last)


def nextgen_regular_season(spark, data_dir, stat_type: str = "passing",
                           first: int = 2016, last: int = 2024):
    """Regular-season tracking stats of one stat type and season range."""
    return tables.nextgen_regular_season(spark, data_dir, stat_type, first, last)


def unkeyed_plays_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split plays into quarantined rows (one per failed check) and clean rows.

    Both sets are written in one pass, partitioned by ``reason``; clean rows
    sit under ``reason=passed``, unchanged.  Returns the quarantined rows.
    """
    path = out_dir or new_output_dir(spark, "plays_quarantine")
    tagged = checks.play_reasons(
        tables.read_plays(spark, data_dir, nan_as_null=False), _schedule(spark, data_dir)
    )
    outcome = tagged.select(
        F.explode(F.when(F.size("reasons") > 0, F.col("reasons"))
                  .otherwise(F.array(F.lit(checks.PASSED)))).alias("reason"),
        "*",
    )
    write_table(outcome.select("reason", *conform_columns(outcome, schemas.PLAYS)),
                path, partition_by="reason")
    stored = spark.read.parquet(path)
    quarantined = stored.filter(F.col("reason") != checks.PASSED)
    return quarantined.select("reason", *conform_columns(quarantined, schemas.PLAYS))


def game_play_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every game in plays or schedule with its versions and play records.

    Writes the coverage table and, beside it, the report of games that have
    plays but no schedule row; returns the coverage table.
    """
    root = out_dir or new_output_dir(spark, "game_play_coverage")
    coverage = checks.game_play_coverage(_plays(spark, data_dir), _schedule(spark, data_dir))
    write_table(coverage, f"{root}/coverage")
    stored = spark.read.parquet(f"{root}/coverage")
    write_table(checks.games_without_schedule(stored), f"{root}/games_without_schedule")
    return stored


# --- exports -----------------------------------------------------------------

def plays_by_era_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the plays as one Parquet dataset per era; return them read back."""
    path = out_dir or new_output_dir(spark, "plays_by_era")
    eras.export_plays_by_era(_plays(spark, data_dir), path)
    return eras.read_plays_by_era(spark, path)


def numbered_plays_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each era's plays as numbered CSV; return them read back."""
    root = out_dir or new_output_dir(spark, "plays_numbered_csv")
    path = f"{root}/csv"
    eras.export_numbered_plays_csv(_plays(spark, data_dir), path, f"{root}/by_era")
    return eras.read_numbered_plays_csv(spark, path)


def team_games_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the team-game table as plain headed CSV and read it back by name."""
    path = out_dir or new_output_dir(spark, "team_games_csv")
    csv.write_csv(_team_games(spark, data_dir), path)
    return csv.read_csv(spark, path, schemas.TEAM_GAMES)


# --- schedule views ----------------------------------------------------------

def distinct_stadiums(spark, data_dir):
    """Every venue name in the schedule, as typed."""
    return summaries.distinct_stadiums(_schedule(spark, data_dir))


def schedule_condition_flags(spark, data_dir):
    """Every regular-season schedule version marked international or Thursday."""
    return team_games.schedule_condition_flags(_schedule(spark, data_dir))


def condition_games_per_season(spark, data_dir):
    """Games abroad and on Thursday per season, and the Thursday teams."""
    return summaries.condition_games_per_season(_schedule(spark, data_dir))


def game_venue_coordinates(spark, data_dir):
    """Week and venue coordinates of every game's current version."""
    return team_games.game_venue_coordinates(
        _schedule(spark, data_dir), tables.read_venues(spark, data_dir))


def team_home_venues(spark, data_dir):
    """Each team's home venue and coordinates per season."""
    return team_games.team_home_venues(
        tables.read_franchise_homes(spark, data_dir), tables.read_venues(spark, data_dir))


def visitor_travel_miles(spark, data_dir):
    """The visitor's miles from home to the venue of every regular-season game."""
    return team_games.visitor_travel_miles(
        _schedule(spark, data_dir), tables.read_franchise_homes(spark, data_dir),
        tables.read_venues(spark, data_dir))


# --- panels over the team-game table ----------------------------------------

def distinct_teams(spark, data_dir, stored: str | None = None):
    """Teams of the team-game table."""
    return summaries.distinct_teams(_team_games(spark, data_dir, stored))


def distinct_seasons(spark, data_dir, stored: str | None = None):
    """Seasons of the team-game table."""
    return summaries.distinct_seasons(_team_games(spark, data_dir, stored))


def _stored_team_games(spark, data_dir, stored: str | None) -> DataFrame:
    return _team_games(spark, data_dir, stored) if stored else build_team_game_table(spark, data_dir)


def _stored_geo(spark, data_dir, stored: str | None) -> DataFrame:
    return _geo(spark, data_dir, stored) if stored else build_team_games_geo(spark, data_dir)


def international_panel(spark, data_dir, team: str | None = None, season: int | None = None,
                        stored: str | None = None):
    """Per-game metrics of team-seasons with an international game."""
    return panels.international_panel(_stored_team_games(spark, data_dir, stored), team, season)


def thursday_panel(spark, data_dir, team: str | None = None, season: int | None = None,
                   stored: str | None = None):
    """Per-game metrics of team-seasons with a Thursday game."""
    return panels.thursday_panel(_stored_team_games(spark, data_dir, stored), team, season)


def away_panel(spark, data_dir, team: str | None = None, season: int | None = None,
               stored: str | None = None):
    """Per-game metrics of team-seasons with an away game."""
    return panels.away_panel(_stored_team_games(spark, data_dir, stored), team, season)


def recent_condition_panels(spark, data_dir, team: str | None = None, season: int | None = None,
                            stored: str | None = None):
    """All three condition panels over the travel input, 2020 and 2021 left out."""
    return panels.recent_condition_panels(_stored_geo(spark, data_dir, stored), team, season)


def panel_titles(spark, data_dir, stored: str | None = None):
    """The chart title of every team, metric and condition."""
    return panels.panel_titles(_team_games(spark, data_dir, stored))


def team_seasons_with_condition(spark, data_dir, stored: str | None = None):
    """Team-seasons with a flagged game, per condition, with game counts."""
    return panels.team_seasons_with_condition(_team_games(spark, data_dir, stored))


def metric_series(spark, data_dir, stored: str | None = None):
    """The team-game table unpivoted to one row per game and metric."""
    return panels.metric_series(_team_games(spark, data_dir, stored))


def condition_games(spark, data_dir, stored: str | None = None):
    """Every team-game played abroad, on a Thursday or away."""
    return panels.condition_games(_team_games(spark, data_dir, stored))


def condition_metric_comparison(spark, data_dir, stored: str | None = None):
    """Metric means in flagged games against other games, per team-season."""
    return panels.condition_metric_comparison(_team_games(spark, data_dir, stored))


def metric_quantiles_by_condition(spark, data_dir, stored: str | None = None):
    """Approximate median and 90th percentile per condition, flag and metric."""
    return panels.metric_quantiles_by_condition(_team_games(spark, data_dir, stored))


# --- travel views over the travel input --------------------------------------

def travel_itinerary(spark, data_dir, team: str | None = None, season: int | None = None,
                     first_week: int | None = None, last_week: int | None = None,
                     stored: str | None = None):
    """Every team-season's stops with legs, rest, short-rest mark and colour index."""
    return travel.travel_itinerary(_stored_geo(spark, data_dir, stored),
                                   (first_week, last_week), team, season)


def travel_legs(spark, data_dir, team: str | None = None, season: int | None = None,
                first_week: int = 3, last_week: int = 15, stored: str | None = None):
    """Legs between consecutive stops within a week range."""
    geo = _geo(spark, data_dir, stored)
    return travel.travel_legs(geo, (first_week, last_week), team, season)


def short_rest_games(spark, data_dir, stored: str | None = None):
    """Stops played on short rest."""
    return travel.short_rest_games(_geo(spark, data_dir, stored))


def rest_days_per_team_game(spark, data_dir, stored: str | None = None):
    """Days of rest of every team-game, by the location rule and by side."""
    return travel.rest_days_per_team_game(_geo(spark, data_dir, stored))


def week_color_index(spark, data_dir, stored: str | None = None):
    """Colour index of each team-season's distinct stop weeks."""
    return travel.week_color_index(_geo(spark, data_dir, stored))


def travel_leaderboard(spark, data_dir, season: int | None = None, stored: str | None = None):
    """Teams ranked by travel miles within each season."""
    geo = _geo(spark, data_dir, stored)
    return travel.travel_leaderboard(geo, season=season)


def travel_leaderboard_weeks(spark, data_dir, season: int | None = None, first_week: int = 3,
                             last_week: int = 15, stored: str | None = None):
    """Teams ranked by travel miles within each season over a week range."""
    geo = _geo(spark, data_dir, stored)
    return travel.travel_leaderboard(geo, (first_week, last_week), season)


def travel_total_labels(spark, data_dir, stored: str | None = None):
    """Whole-mile labels of season travel totals and the chart title."""
    return travel.travel_total_labels(_stored_geo(spark, data_dir, stored))


def itinerary_leg_miles(spark, data_dir, stored: str | None = None):
    """Venue-to-venue distance of each team-season's itinerary."""
    return travel.itinerary_leg_miles(_geo(spark, data_dir, stored))


def short_rest_counts(spark, data_dir, stored: str | None = None):
    """Games, short-rest games, Thursday games and their overlap per team-season."""
    return travel.short_rest_counts(_geo(spark, data_dir, stored))


def travel_stop_labels(spark, data_dir, stored: str | None = None):
    """Hover text of every stop's leg and short-rest mark."""
    return travel.travel_stop_labels(_geo(spark, data_dir, stored))


def teams_per_season(spark, data_dir, stored: str | None = None):
    """Teams present in each season of the travel input."""
    return travel.teams_per_season(_geo(spark, data_dir, stored))


def week_bounds(spark, data_dir, stored: str | None = None):
    """First and last week of the travel input."""
    return travel.week_bounds(_geo(spark, data_dir, stored))


def rest_metric_comparison(spark, data_dir, stored: str | None = None):
    """Metric means in short-rest games against other games, per team-season."""
    return travel.rest_metric_comparison(_geo(spark, data_dir, stored))


def home_away_split(spark, data_dir, stored: str | None = None):
    """Team-season totals split by home and away side."""
    return summaries.home_away_split(_geo(spark, data_dir, stored))


def shortest_travel_tour(spark, data_dir, stored: str | None = None):
    """Each team-season's shortest closed tour through its venues from home."""
    return tour.shortest_travel_tour(
        _stored_geo(spark, data_dir, stored), tables.read_franchise_homes(spark, data_dir),
        tables.read_venues(spark, data_dir))


def condition_records(spark, data_dir):
    """Wins, losses and points per team and season, overall and by condition."""
    return records.condition_records(_schedule(spark, data_dir))


def dashboard_selectors(spark, data_dir, stored: str | None = None):
    """Values that each dashboard selector offers, in order."""
    return records.selector_values(_geo(spark, data_dir, stored))


def play_type_mix_panels(spark, data_dir):
    """Pass share in games abroad, on Thursdays or away against other games."""
    path = new_output_dir(spark, "play_type_mix")
    write_table(play_type_mix_per_game(spark, data_dir), path)
    return panels.game_mix_panels(spark.read.parquet(path), _schedule(spark, data_dir))


def condition_effects(spark, data_dir, stored: str | None = None):
    """How each game condition shifts passing and rushing, the others held equal."""
    return effects.condition_effects(_geo(spark, data_dir, stored))


def player_week_overlap(spark, data_dir):
    """Weekly tracking yards of each player beside the yards in the plays."""
    return players.player_week_overlap(_plays(spark, data_dir), tables.read_nextgen(spark, data_dir))


def dashboard_selection(spark, data_dir, team: str = "LNX", season: int = 2019,
                        metric: str = "passing_yards", first_week: int = 3, last_week: int = 15,
                        stored: str | None = None):
    """All that the dashboard shows for one team, season, metric and week range."""
    return dashboard.dashboard_selection(_stored_geo(spark, data_dir, stored), team, season,
                                         metric, (first_week, last_week))


def dashboard_refresh(spark, data_dir, out_dir: str | None = None):
    """Publish the datasets behind the dashboard's charts from one stored travel input."""
    return dashboard.publish(_geo(spark, data_dir), out_dir or new_output_dir(spark, "dashboard"))


def tracking_by_condition(spark, data_dir):
    """Players' tracking stats abroad, on Thursdays and away against their other games."""
    nextgen = tables.read_parquet(spark, tables.table_path(data_dir, "nextgen_stats"),
                                  schemas.NEXTGEN, nan_as_null=False)
    return players.tracking_by_condition(nextgen, _schedule(spark, data_dir))


def published_game_history(spark, data_dir):
    """Team metrics of each game as they stood at every version of its schedule row."""
    return history.published_game_history(_plays(spark, data_dir), _schedule(spark, data_dir))


def team_strength(spark, data_dir):
    """Ratings of all teams per season, opponents and home advantage allowed for."""
    return strength.team_strength(_schedule(spark, data_dir))


def team_level_shifts(spark, data_dir):
    """Stretches of seasons between which a team's passing or rushing level shifted."""
    return shifts.team_level_shifts(metrics.game_metrics(_plays(spark, data_dir)))


PROFILE_SEASONS = (*range(2014, 2020), 2022, 2023, 2024)


def gain_summaries(spark, data_dir, out_dir: str | None = None):
    """Store the summaries of gains and players per season, week and team."""
    path = out_dir or new_output_dir(spark, "gain_summaries")
    write_table(profiles.gain_summaries(_plays(spark, data_dir)), path)
    return spark.read.parquet(path)


def team_gain_profile(spark, data_dir, seasons: list[int] = PROFILE_SEASONS, first_week: int = 3,
                      last_week: int = 15, stored: str | None = None):
    """Typical and big gains of each team over any seasons and weeks.

    ``stored`` is the path of summaries written earlier by :func:`gain_summaries`.
    """
    summaries_ = spark.read.parquet(stored) if stored else gain_summaries(spark, data_dir)
    return profiles.team_gain_profile(summaries_, seasons, first_week, last_week)


def late_delivery_changes(spark, data_dir, since: str = "2024-01-01 00:00:00",
                          stored: str | None = None):
    """Values of the travel input that records delivered from ``since`` on have changed.

    ``stored`` is a store as it was before that delivery; it is brought up to
    date.  Without it, one is built from the earlier records first.
    """
    plays, schedule = _plays(spark, data_dir), _schedule(spark, data_dir)
    homes, venues = tables.read_franchise_homes(spark, data_dir), tables.read_venues(spark, data_dir)

    def is_new(df, column):
        return F.col(column) >= F.lit(since).cast(df.schema[column].dataType)

    new_play, new_version = is_new(plays, "ingested_at"), is_new(schedule, "updated_at")
    if stored is None:
        stored = new_output_dir(spark, "travel_store")
        changes.create_store(spark, stored, plays.filter(~new_play), schedule.filter(~new_version),
                             homes, venues)
    return changes.apply_delivery(spark, stored, plays.filter(new_play),
                                  schedule.filter(new_version), plays, schedule, homes, venues)
