"""Declared schemas of the input and output tables.

Inputs are bound by column name, never by position, so extra columns or a
different column order in a delivered file do not shift values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

PLAYS = _schema(
    ("game_id", S),
    ("play_id", L),
    ("season", I),
    ("week", I),
    ("season_type", S),
    ("game_date", DateType()),
    ("posteam", S),
    ("defteam", S),
    ("qtr", I),
    ("game_seconds_remaining", I),
    ("down", I),
    ("ydstogo", I),
    ("play_type", S),
    ("pass_attempt", I),
    ("rush_attempt", I),
    ("sack", I),
    ("complete_pass", I),
    ("passing_yards", D),
    ("rushing_yards", D),
    ("receiving_yards", D),
    ("air_yards", D),
    ("yards_after_catch", D),
    ("yards_gained", D),
    ("cp", D),
    ("passer_player_id", S),
    ("rusher_player_id", S),
    ("receiver_player_id", S),
    ("desc", S),
    ("ingested_at", TimestampNTZType()),
)

SCHEDULE = _schema(
    ("game_id", S),
    ("old_game_id", L),
    ("season", I),
    ("game_type", S),
    ("week", I),
    ("gameday", DateType()),
    ("weekday", S),
    ("gametime", S),
    ("away_team", S),
    ("away_score", I),
    ("home_team", S),
    ("home_score", I),
    ("location", S),
    ("away_rest", I),
    ("home_rest", I),
    ("roof", S),
    ("stadium_id", S),
    ("stadium", S),
    ("updated_at", TimestampNTZType()),
)

NEXTGEN = _schema(
    ("season", I),
    ("season_type", S),
    ("week", I),
    ("stat_type", S),
    ("player_gsis_id", S),
    ("player_display_name", S),
    ("player_position", S),
    ("team_abbr", S),
    ("attempts", D),
    ("completions", D),
    ("pass_yards", D),
    ("avg_time_to_throw", D),
    ("completion_percentage", D),
    ("avg_air_yards_differential", D),
    ("targets", D),
    ("receptions", D),
    ("yards", D),
    ("avg_separation", D),
    ("avg_cushion", D),
    ("rush_attempts", D),
    ("rush_yards", D),
    ("efficiency", D),
    ("avg_time_to_los", D),
)

VENUES = _schema(
    ("stadium_id", S),
    ("stadium", S),
    ("city", S),
    ("country", S),
    ("lat", D),
    ("lon", D),
    ("roof", S),
    ("opened", I),
)

FRANCHISE_HOMES = _schema(
    ("team", S),
    ("season", I),
    ("stadium_id", S),
)

# The team-game table: one row per team, game and matching schedule version.
TEAM_GAMES = _schema(
    ("game_id", S),
    ("posteam", S),
    ("season", I),
    ("pass_attempts", L),
    ("passing_yards", D),
    ("rushing_yards", D),
    ("away_rest", I),
    ("home_rest", I),
    ("stadium_id", S),
    ("stadium", S),
    ("weekday", S),
    ("home_team", S),
    ("away_team", S),
    ("home_score", I),
    ("away_score", I),
    ("is_international", I),
    ("location", S),
    ("is_thursday", I),
)

# The travel input: the team-game table on the latest schedule version.
TEAM_GAMES_GEO = StructType(
    TEAM_GAMES.fields
    + [
        StructField("week", I, True),
        StructField("lat", D, True),
        StructField("lon", D, True),
        StructField("away_travel_miles", D, True),
    ]
)

# Teams ranked by their travel miles within each season.
TRAVEL_LEADERBOARD = _schema(
    ("season", I),
    ("posteam", S),
    ("away_travel_miles", D),
    ("miles_rank", I),
)

# First and last arrival of a game's plays on each day that had any.
ARRIVALS = _schema(
    ("game_id", S),
    ("day", DateType()),
    ("first", TimestampNTZType()),
    ("last", TimestampNTZType()),
)

# Key of the per-game metric tables.
GAME_KEY = ["game_id", "posteam", "season"]
