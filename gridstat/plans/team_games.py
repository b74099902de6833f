"""The team-game table and the travel input built on it.

``team_game_table`` is the entry job: regular-season plays rolled up per team
and game, each metric row paired with every regular-season schedule version
of its game, and the international and Thursday flags attached.

``team_games_geo`` is the travel input: the same rows on the latest schedule
version only, with the game's week, the venue's coordinates and the
visitor's great-circle miles from its home venue.

Plan shape: one scan of plays, filter pushed into the scan, partial
aggregate, one shuffle on the game key; the schedule, venue and franchise
tables are dimension tables that Spark broadcasts by their measured size
(``spark.sql.autoBroadcastJoinThreshold`` and AQE), falling back to a
sort-merge join when they are larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions import flags
from gridstat.functions.geo import haversine_miles
from gridstat.operators.metrics import (
    MERGED_GAME_METRICS_SQL,
    game_metrics,
    keyed_plays,
    regular_season_games,
)
from gridstat.operators.upsert import merge_into_partitions
from gridstat.operators.versions import LATEST_SCHEDULE_SQL, latest_schedule
from gridstat.sources.schemas import GAME_KEY, TEAM_GAMES, TEAM_GAMES_GEO
from gridstat.sources.storage import new_output_dir

# Schedule columns copied onto each team-game row.
CONTEXT_COLUMNS = (
    "game_id", "away_rest", "home_rest", "stadium_id", "stadium", "weekday",
    "home_team", "away_team", "home_score", "away_score", "location",
)


def schedule_context(schedule: DataFrame, extra=()) -> DataFrame:
    """Regular-season schedule rows with the join columns and both flags."""
    return regular_season_games(schedule).select(
        *CONTEXT_COLUMNS,
        *extra,
        flags.is_international().alias("is_international"),
        flags.is_thursday().alias("is_thursday"),
    )


def attach_schedule(metrics: DataFrame, context: DataFrame) -> DataFrame:
    """Left join of metric rows to their game's schedule rows.

    Several versions of a game give several rows; a game without a schedule
    row keeps one row with the schedule columns and flags NULL.
    """
    return metrics.join(context, "game_id", "left")


def team_game_table(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """The 18-column team-game table."""
    joined = attach_schedule(game_metrics(plays), schedule_context(schedule))
    return joined.select(*TEAM_GAMES.fieldNames())


def schedule_condition_flags(schedule: DataFrame) -> DataFrame:
    """Every regular-season schedule row, all versions, with both flags."""
    return regular_season_games(schedule).select(
        "game_id", "updated_at", "stadium", "weekday",
        flags.is_international().alias("is_international"),
        flags.is_thursday().alias("is_thursday"),
    )


def team_home_venues(homes: DataFrame, venues: DataFrame) -> DataFrame:
    """Each team's home venue, its name and coordinates, per season."""
    v = venues.select("stadium_id", "stadium", "lat", "lon")
    return homes.join(v, "stadium_id", "left").select(
        "team", "season", "stadium_id", "stadium", "lat", "lon"
    )


def game_venue_coordinates(schedule: DataFrame, venues: DataFrame) -> DataFrame:
    """Week, venue id and coordinates of every game's latest version.

    Venues are matched by id only; names are never used for matching.
    """
    current = latest_schedule(schedule).select("game_id", "week", "stadium_id")
    v = venues.select("stadium_id", "lat", "lon")
    return current.join(v, "stadium_id", "left").select(
        "game_id", "week", "stadium_id", "lat", "lon"
    )


def visitor_travel_miles(schedule: DataFrame, homes: DataFrame,
                         venues: DataFrame) -> DataFrame:
    """Visiting team's miles from its home venue for every regular-season game."""
    current = regular_season_games(latest_schedule(schedule))
    home = homes.select(
        F.col("team").alias("away_team"), "season",
        F.col("stadium_id").alias("from_stadium_id"),
    )
    origin = venues.select(
        F.col("stadium_id").alias("from_stadium_id"),
        F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
    )
    dest = venues.select(
        F.col("stadium_id").alias("to_stadium_id"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
    )
    return (
        current.select("game_id", "season", "away_team",
                       F.col("stadium_id").alias("to_stadium_id"))
        .join(home, ["away_team", "season"], "left")
        .join(origin, "from_stadium_id", "left")
        .join(dest, "to_stadium_id", "left")
        .select(
            "game_id", "season", "away_team", "from_stadium_id", "to_stadium_id",
            haversine_miles("from_lat", "from_lon", "to_lat", "to_lon").alias("miles"),
        )
    )


def team_games_geo(plays: DataFrame, schedule: DataFrame, homes: DataFrame,
                   venues: DataFrame) -> DataFrame:
    """The travel input, one row per (game_id, posteam, season)."""
    return travel_rows(game_metrics(plays), schedule, homes, venues)


def travel_rows(metrics: DataFrame, schedule: DataFrame, homes: DataFrame,
                venues: DataFrame) -> DataFrame:
    """Rows of the travel input for per-game ``metrics``.

    ``away_travel_miles`` sits on the visitor's row only: NULL without a
    schedule match, 0 for the other team, otherwise the great-circle miles
    from the visitor's home venue that season to the game venue (NULL when a
    coordinate is unknown).
    """
    current = regular_season_games(latest_schedule(schedule))
    context = schedule_context(current, extra=("week",))
    venue = venues.select("stadium_id", "lat", "lon")
    origin = (
        homes.select(F.col("team").alias("origin_team"),
                     F.col("season").alias("origin_season"), "stadium_id")
        .join(venues.select("stadium_id", F.col("lat").alias("from_lat"),
                            F.col("lon").alias("from_lon")), "stadium_id", "left")
        .drop("stadium_id")
    )
    rows = (
        attach_schedule(metrics, context)
        .join(venue, "stadium_id", "left")
        .join(origin, (F.col("away_team") == F.col("origin_team"))
              & (F.col("season") == F.col("origin_season")), "left")
    )
    miles = (
        F.when(F.col("away_team").isNull(), F.lit(None).cast("double"))
        .when(F.col("posteam") != F.col("away_team"), F.lit(0.0))
        .otherwise(haversine_miles(F.col("from_lat"), F.col("from_lon"),
                                   F.col("lat"), F.col("lon")))
    )
    return rows.withColumn("away_travel_miles", miles).select(*TEAM_GAMES_GEO.fieldNames())


def touched_game_keys(batch_plays: DataFrame) -> DataFrame:
    """Distinct (game_id, posteam, season) of the batch rows the roll-up can use."""
    return keyed_plays(batch_plays).select(*GAME_KEY).distinct()


def merge_team_games(spark, path: str, batch_plays: DataFrame,
                     all_plays: DataFrame, schedule: DataFrame) -> None:
    """Merge a later batch of plays into the stored team-game table at ``path``.

    Team-games the batch touches are recomputed from all of their plays
    (``all_plays`` holds the stored base plus the batch), new ones are
    inserted and every other row stays as stored.  Only the seasons the batch
    touches are read and rewritten.  Merging an empty batch changes nothing.

    Plays are rolled up before they meet the touched keys, so the join moves
    one row per team and game and a game with very many plays stays spread
    over the scan's tasks.  The seasons collected here are a few dozen at most.
    """
    touched = touched_game_keys(batch_plays)
    seasons = [r.season for r in touched.select("season").distinct().collect()]
    if not seasons:
        return
    recomputed = touched_team_games(all_plays, touched, seasons, schedule)
    # Stored once: the merge reads the rows twice.
    staged = new_output_dir(spark, "touched_team_games")
    recomputed.write.parquet(staged)

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        kept = stored.join(incoming.select(*GAME_KEY), GAME_KEY, "left_anti")
        return kept.unionByName(incoming)

    merge_into_partitions(spark, path, spark.read.parquet(staged), TEAM_GAMES, merge)


def touched_team_games(all_plays: DataFrame, touched: DataFrame, seasons: list[int],
                       schedule: DataFrame) -> DataFrame:
    """Team-game rows of the ``touched`` keys, which lie in ``seasons``."""
    rolled_up = game_metrics(all_plays.filter(F.col("season").isin(seasons)))
    current = rolled_up.join(touched, GAME_KEY, "left_semi")
    return attach_schedule(current, schedule_context(schedule)).select(*TEAM_GAMES.fieldNames())


# --- the same results stated in DuckDB SQL, used as test oracles ---

INTERNATIONAL_LIST_SQL = ("'Wembley Stadium', 'Tottenham Stadium', 'Twickenham Stadium', "
                          "'Azteca Stadium', 'Rogers Centre', 'Allianz Arena', "
                          "'Deutsche Bank Park', 'Arena Corinthians'")

SCHEDULE_CONTEXT_SQL = f"""
SELECT game_id, away_rest, home_rest, stadium_id, stadium, weekday, home_team, away_team,
       home_score, away_score, location, week, updated_at,
       CASE WHEN stadium IN ({INTERNATIONAL_LIST_SQL}) THEN 1 ELSE 0 END AS is_international,
       CASE WHEN weekday = 'Thursday' THEN 1 ELSE 0 END AS is_thursday
FROM game_schedule WHERE game_type = 'REG'
"""

TEAM_GAME_TABLE_SQL = f"""
SELECT m.game_id, posteam, season, pass_attempts, passing_yards, rushing_yards,
       away_rest, home_rest, stadium_id, stadium, weekday, home_team, away_team,
       home_score, away_score, is_international, location, is_thursday
FROM ({MERGED_GAME_METRICS_SQL}) m LEFT JOIN ({SCHEDULE_CONTEXT_SQL}) c USING (game_id)
"""

SCHEDULE_CONDITION_FLAGS_SQL = f"""
SELECT game_id, updated_at, stadium, weekday, is_international, is_thursday
FROM ({SCHEDULE_CONTEXT_SQL}) c
"""

TEAM_HOME_VENUES_SQL = """
SELECT h.team, h.season, h.stadium_id, v.stadium, v.lat, v.lon
FROM franchise_homes h LEFT JOIN stadium_venues v USING (stadium_id)
"""

GAME_VENUE_COORDINATES_SQL = f"""
SELECT s.game_id, s.week, s.stadium_id, v.lat, v.lon
FROM ({LATEST_SCHEDULE_SQL}) s LEFT JOIN stadium_venues v USING (stadium_id)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 3958.8 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * "
            f"pow(sin(radians({lon2} - {lon1}) / 2), 2)))")


VISITOR_TRAVEL_MILES_SQL = f"""
SELECT s.game_id, s.season, s.away_team, h.stadium_id AS from_stadium_id,
       s.stadium_id AS to_stadium_id,
       {haversine_sql('f.lat', 'f.lon', 't.lat', 't.lon')} AS miles
FROM ({LATEST_SCHEDULE_SQL}) s
LEFT JOIN franchise_homes h ON h.team = s.away_team AND h.season = s.season
LEFT JOIN stadium_venues f ON f.stadium_id = h.stadium_id
LEFT JOIN stadium_venues t ON t.stadium_id = s.stadium_id
WHERE s.game_type = 'REG'
"""

TEAM_GAMES_GEO_SQL = f"""
SELECT m.game_id, m.posteam, m.season, pass_attempts, passing_yards, rushing_yards,
       c.away_rest, c.home_rest, c.stadium_id, c.stadium, c.weekday, c.home_team, c.away_team,
       c.home_score, c.away_score, c.is_international, c.location, c.is_thursday,
       c.week, v.lat, v.lon,
       CASE WHEN c.away_team IS NULL THEN NULL
            WHEN m.posteam <> c.away_team THEN 0.0
            ELSE {haversine_sql('f.lat', 'f.lon', 'v.lat', 'v.lon')} END AS away_travel_miles
FROM ({MERGED_GAME_METRICS_SQL}) m
LEFT JOIN (SELECT * FROM ({SCHEDULE_CONTEXT_SQL}) x
           WHERE game_id IN (SELECT game_id FROM ({LATEST_SCHEDULE_SQL}) l WHERE game_type = 'REG')
           QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1) c
  USING (game_id)
LEFT JOIN stadium_venues v ON v.stadium_id = c.stadium_id
LEFT JOIN franchise_homes h ON h.team = c.away_team AND h.season = m.season
LEFT JOIN stadium_venues f ON f.stadium_id = h.stadium_id
"""
