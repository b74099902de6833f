"""Travel views over the travel input (``team_games_geo``).

A team-season's *stops* are its games in week order (ties by game_id).  Every
view here is computed for all teams and seasons in one job.

Positions and previous stops are computed without gathering a team-season
into one task (see :mod:`gridstat.operators.sequence`); the only windows
over a team-season run on its distinct weeks, a calendar-bounded handful.

Stops exclude rows with a NULL season, posteam or week and the seasons the
recent views leave out (2020 and 2021 by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.functions import flags
from gridstat.functions.geo import haversine_miles
from gridstat.operators.sequence import ordered_steps
from gridstat.plans.panels import metric_rows_sql
from gridstat.plans.team_games import TEAM_GAMES_GEO_SQL, haversine_sql
from gridstat.functions.labels import (
    leg_description,
    short_rest_description,
    travel_chart_title,
    whole_miles_text,
)


def recent_rows(geo: DataFrame, excluded=flags.EXCLUDED_SEASONS) -> DataFrame:
    """Travel-input rows outside the excluded seasons (NULL seasons kept)."""
    return geo.filter(flags.outside_seasons("season", excluded))


def stops(geo: DataFrame, weeks=None, team=None, season=None,
          excluded=flags.EXCLUDED_SEASONS) -> DataFrame:
    """The itinerary stops, optionally narrowed to a week range, team or season.

    ``weeks=(lo, hi)`` keeps ``lo <= week <= hi``; an end that is ``None`` is
    open, and ``weeks=None`` keeps all weeks.
    """
    df = recent_rows(geo, excluded).filter(
        F.col("season").isNotNull() & F.col("posteam").isNotNull()
        & F.col("week").isNotNull()
    )
    if weeks is not None:
        lo, hi = weeks
        if lo is not None:
            df = df.filter(F.col("week") >= lo)
        if hi is not None:
            df = df.filter(F.col("week") <= hi)
    if team is not None:
        df = df.filter(F.col("posteam") == team)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df


def with_rest(df: DataFrame, side: str = "location") -> DataFrame:
    rest = flags.rest_days(side)
    return df.withColumn("rest_days", rest).withColumn(
        "is_short_rest", flags.is_short_rest(F.col("rest_days"))
    )


def with_legs(df: DataFrame) -> DataFrame:
    """Add stop_number, has_leg and the previous stop's game and coordinates.

    n stops give n - 1 legs: every stop after the first has a leg, even when a
    coordinate is missing; same-venue legs stay and no trip home is added.
    Positions and previous stops come from :func:`ordered_steps`, so a
    team-season with very many games is spread over many tasks.
    """
    legs = ordered_steps(df, ["season", "posteam"], ["week", "game_id"],
                         ["game_id", "lat", "lon"], step="stop_number")
    return legs.withColumn("has_leg", flags.one_if(F.col("stop_number") > 1))


def week_colors(stops_df: DataFrame, size: int = flags.PALETTE_SIZE) -> DataFrame:
    """Distinct (season, posteam, week) of the stops with their colour index.

    The index is the week's 0-based rank among the team-season's distinct
    weeks, mod ``size``.  The window runs over distinct weeks only, a
    calendar-bounded handful per team-season.
    """
    weeks = stops_df.select("season", "posteam", "week").distinct()
    rank = F.dense_rank().over(Window.partitionBy("season", "posteam").orderBy("week")) - 1
    return weeks.withColumn("color_index", (rank % size).cast("int"))


def travel_itinerary(geo: DataFrame, weeks=None, team=None, season=None,
                     palette_size: int = flags.PALETTE_SIZE) -> DataFrame:
    """One row per stop with its leg, rest, short-rest mark and colour index."""
    chosen = stops(geo, weeks, team, season)
    s = with_rest(with_legs(chosen))
    s = s.join(week_colors(chosen, palette_size), ["season", "posteam", "week"])
    return s.select(
        "season", "posteam", "game_id", "week", "stop_number", "has_leg",
        "prev_lat", "prev_lon", "lat", "lon", "rest_days", "is_short_rest",
        "color_index",
    )


def travel_legs(geo: DataFrame, weeks=(3, 15), team=None, season=None) -> DataFrame:
    """One row per leg, on its destination stop, within a week range.

    The week filter comes first, so legs bridge the weeks it removes.
    """
    legs = with_legs(stops(geo, weeks, team, season)).filter(F.col("has_leg") == 1)
    return legs.select("season", "posteam", "game_id", "week", "prev_game_id",
                       "prev_lat", "prev_lon", "lat", "lon")


def short_rest_games(geo: DataFrame, below: int = flags.SHORT_REST_BELOW,
                     side: str = "location") -> DataFrame:
    """Every stop played on short rest (rest strictly below ``below`` days)."""
    s = stops(geo).withColumn("rest_days", flags.rest_days(side))
    return s.filter(F.col("rest_days") < below).select(
        "season", "posteam", "game_id", "week", "stadium", "rest_days"
    )


def rest_days_per_team_game(geo: DataFrame) -> DataFrame:
    """Rest of every team-game by the location rule and by the team's own side."""
    return geo.select(
        "game_id", "posteam", "season",
        flags.rest_days("location").alias("rest_days"),
        flags.rest_days("team").alias("own_rest"),
    )


def week_color_index(geo: DataFrame, palette_size: int = flags.PALETTE_SIZE) -> DataFrame:
    """Each team-season's distinct stop weeks numbered from 0, mod the palette."""
    return week_colors(stops(geo), palette_size)


def travel_leaderboard(geo: DataFrame, weeks=None, season=None) -> DataFrame:
    """Teams ranked by travel miles within each season.

    Miles are summed over all of a team's stops, home games included; an
    all-NULL team totals 0.  Ties are broken by team code.
    """
    totals = stops(geo, weeks, season=season).groupBy("season", "posteam").agg(
        F.coalesce(F.sum("away_travel_miles"), F.lit(0.0)).alias("away_travel_miles")
    )
    rank = Window.partitionBy("season").orderBy(F.desc("away_travel_miles"), "posteam")
    return totals.withColumn("miles_rank", F.row_number().over(rank))


def week_bounds(geo: DataFrame, excluded=flags.EXCLUDED_SEASONS) -> DataFrame:
    """First and last week over the whole travel input, the default range."""
    return recent_rows(geo, excluded).agg(
        F.min("week").alias("min_week"), F.max("week").alias("max_week")
    )


def travel_total_labels(geo: DataFrame, weeks=None) -> DataFrame:
    """Whole-mile text of each team's season total and the season chart title.

    With ``weeks=None`` the title shows the default range from
    :func:`week_bounds`, a global aggregate of exactly one row that is
    broadcast to every leaderboard row.
    """
    board = travel_leaderboard(geo, weeks).withColumn("__one", F.lit(1))
    if weeks is None:
        bounds = week_bounds(geo)
    else:
        bounds = geo.sparkSession.range(1).select(
            F.lit(weeks[0]).alias("min_week"), F.lit(weeks[1]).alias("max_week"))
    bounds = bounds.withColumn("__one", F.lit(1))
    return board.join(F.broadcast(bounds), "__one").select(
        "season", "posteam",
        whole_miles_text(F.col("away_travel_miles")).alias("miles_text"),
        travel_chart_title(F.col("season"), F.col("min_week"),
                           F.col("max_week")).alias("title"),
    )


def itinerary_leg_miles(geo: DataFrame, weeks=None) -> DataFrame:
    """Venue-to-venue distance of each team-season's itinerary."""
    legs = with_legs(stops(geo, weeks)).withColumn(
        "leg_miles", F.when(F.col("has_leg") == 1, haversine_miles(
            F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    )
    return legs.groupBy("season", "posteam").agg(
        F.sum("has_leg").cast("long").alias("legs"),
        F.count("leg_miles").alias("known_legs"),
        F.coalesce(F.sum("leg_miles"), F.lit(0.0)).alias("leg_miles"),
    )


def short_rest_counts(geo: DataFrame) -> DataFrame:
    """Games, short-rest games, Thursday games and their overlap per team-season."""
    s = with_rest(stops(geo))
    thursday = F.coalesce(F.col("is_thursday"), F.lit(0)) == 1
    short = F.col("is_short_rest") == 1
    return s.groupBy("season", "posteam").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(short, 1)).alias("short_rest_games"),
        F.count(F.when(thursday, 1)).alias("thursday_games"),
        F.count(F.when(short & thursday, 1)).alias("short_rest_thursday_games"),
    )


def travel_stop_labels(geo: DataFrame) -> DataFrame:
    """Hover text of each stop's leg and of its short-rest mark."""
    s = with_rest(with_legs(stops(geo)))
    return s.select(
        "season", "posteam", "game_id",
        F.when(F.col("has_leg") == 1, leg_description()).alias("leg_text"),
        F.when(F.col("is_short_rest") == 1, short_rest_description()).alias("short_rest_text"),
    )


def teams_per_season(geo: DataFrame) -> DataFrame:
    """Distinct (season, posteam) pairs of the travel input."""
    return recent_rows(geo).select("season", "posteam").dropna().distinct()


def rest_metric_comparison(geo: DataFrame, metrics=flags.METRICS) -> DataFrame:
    """Team-season metric averages in short-rest games against other games."""
    s = with_rest(stops(geo)).select(
        "season", "posteam", "is_short_rest",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(["season", "posteam", "is_short_rest"], list(metrics), "metric", "value")
    short = F.col("is_short_rest") == 1
    present = F.col("value").isNotNull()
    return (
        s.groupBy("season", "posteam", "metric")
        .agg(
            F.max("is_short_rest").alias("__gate"),
            F.count(F.when(short & present, 1)).alias("short_rest_rows"),
            F.count(F.when(~short & present, 1)).alias("other_rows"),
            F.avg(F.when(short, F.col("value"))).alias("short_rest_mean"),
            F.avg(F.when(~short, F.col("value"))).alias("other_mean"),
        )
        .filter(F.col("__gate") == 1)
        .select("season", "posteam", "short_rest_rows", "other_rows", "metric",
                "short_rest_mean", "other_mean")
    )


# --- the same results stated in DuckDB SQL, used as test oracles ---

RECENT_GEO_SQL = (f"SELECT * FROM ({TEAM_GAMES_GEO_SQL}) g "
                  "WHERE season IS NULL OR season NOT IN (2020, 2021)")

STOPS_SQL = (f"SELECT * FROM ({TEAM_GAMES_GEO_SQL}) g WHERE season IS NOT NULL "
             "AND season NOT IN (2020, 2021) AND posteam IS NOT NULL AND week IS NOT NULL")

REST_SQL = "CASE WHEN location = 'Away' THEN away_rest ELSE home_rest END"

_ORDER_SQL = "PARTITION BY season, posteam ORDER BY week, game_id"

TRAVEL_ITINERARY_SQL = f"""
SELECT season, posteam, game_id, week,
       row_number() OVER ({_ORDER_SQL}) AS stop_number,
       CASE WHEN row_number() OVER ({_ORDER_SQL}) > 1 THEN 1 ELSE 0 END AS has_leg,
       lag(lat) OVER ({_ORDER_SQL}) AS prev_lat, lag(lon) OVER ({_ORDER_SQL}) AS prev_lon,
       lat, lon, {REST_SQL} AS rest_days,
       CASE WHEN {REST_SQL} < 5 THEN 1 ELSE 0 END AS is_short_rest,
       (dense_rank() OVER (PARTITION BY season, posteam ORDER BY week) - 1) % 24 AS color_index
FROM ({STOPS_SQL}) s
"""

TRAVEL_LEGS_SQL = f"""
SELECT * EXCLUDE (n) FROM (
  SELECT season, posteam, game_id, week,
         lag(game_id) OVER ({_ORDER_SQL}) AS prev_game_id,
         lag(lat) OVER ({_ORDER_SQL}) AS prev_lat, lag(lon) OVER ({_ORDER_SQL}) AS prev_lon,
         lat, lon, row_number() OVER ({_ORDER_SQL}) AS n
  FROM ({STOPS_SQL}) s WHERE week BETWEEN 3 AND 15) x
WHERE n > 1
"""

SHORT_REST_GAMES_SQL = f"""
SELECT season, posteam, game_id, week, stadium, {REST_SQL} AS rest_days
FROM ({STOPS_SQL}) s WHERE {REST_SQL} < 5
"""

REST_DAYS_PER_TEAM_GAME_SQL = f"""
SELECT game_id, posteam, season, {REST_SQL} AS rest_days,
       CASE WHEN posteam = away_team THEN away_rest ELSE home_rest END AS own_rest
FROM ({TEAM_GAMES_GEO_SQL}) g
"""

WEEK_COLOR_INDEX_SQL = f"""
SELECT season, posteam, week,
       (dense_rank() OVER (PARTITION BY season, posteam ORDER BY week) - 1) % 24 AS color_index
FROM (SELECT DISTINCT season, posteam, week FROM ({STOPS_SQL}) s) w
"""


def leaderboard_sql(stops_sql: str) -> str:
    return f"""
SELECT season, posteam, miles AS away_travel_miles,
       row_number() OVER (PARTITION BY season ORDER BY miles DESC, posteam) AS miles_rank
FROM (SELECT season, posteam, coalesce(sum(away_travel_miles), 0.0) AS miles
      FROM ({stops_sql}) s GROUP BY season, posteam) t
"""


TRAVEL_LEADERBOARD_SQL = leaderboard_sql(STOPS_SQL)
TRAVEL_LEADERBOARD_WEEKS_SQL = leaderboard_sql(
    f"SELECT * FROM ({STOPS_SQL}) x WHERE week BETWEEN 3 AND 15")

WEEK_BOUNDS_SQL = f"SELECT min(week) AS min_week, max(week) AS max_week FROM ({RECENT_GEO_SQL}) g"

TRAVEL_TOTAL_LABELS_SQL = f"""
SELECT season, posteam, CAST(CAST(round(away_travel_miles) AS BIGINT) AS VARCHAR) AS miles_text,
       'Total Travel Distance (' || season || ', Weeks ' || b.min_week || '-' || b.max_week || ')'
         AS title
FROM ({TRAVEL_LEADERBOARD_SQL}) l JOIN ({WEEK_BOUNDS_SQL}) b ON TRUE
"""

ITINERARY_LEG_MILES_SQL = f"""
SELECT season, posteam, count(*) FILTER (WHERE n > 1) AS legs, count(d) AS known_legs,
       coalesce(sum(d), 0.0) AS leg_miles
FROM (SELECT season, posteam, row_number() OVER ({_ORDER_SQL}) AS n,
             {haversine_sql('lag(lat) OVER (' + _ORDER_SQL + ')',
                            'lag(lon) OVER (' + _ORDER_SQL + ')', 'lat', 'lon')} AS d
      FROM ({STOPS_SQL}) s) x
GROUP BY season, posteam
"""

SHORT_REST_COUNTS_SQL = f"""
SELECT season, posteam, count(*) AS games,
       count(*) FILTER (WHERE {REST_SQL} < 5) AS short_rest_games,
       count(*) FILTER (WHERE is_thursday = 1) AS thursday_games,
       count(*) FILTER (WHERE {REST_SQL} < 5 AND is_thursday = 1) AS short_rest_thursday_games
FROM ({STOPS_SQL}) s GROUP BY season, posteam
"""


def _shown_sql(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'nan')"


TRAVEL_STOP_LABELS_SQL = f"""
SELECT season, posteam, game_id,
       CASE WHEN row_number() OVER ({_ORDER_SQL}) > 1 THEN
         'Week ' || {_shown_sql('week')} || ' (' || {_shown_sql('weekday')} || '): ' ||
         {_shown_sql('away_team')} || ' vs ' || {_shown_sql('home_team')} ||
         '<br>Stadium: ' || {_shown_sql('stadium')} ||
         '<br>Rest Days: ' || {_shown_sql(REST_SQL)} ||
         '<br>Score: ' || {_shown_sql('away_score')} || ' - ' || {_shown_sql('home_score')}
       END AS leg_text,
       CASE WHEN {REST_SQL} < 5 THEN
         'Short Rest (<5 days) - Week ' || {_shown_sql('week')} || ': ' || {_shown_sql('stadium')}
       END AS short_rest_text
FROM ({STOPS_SQL}) s
"""

TEAMS_PER_SEASON_SQL = f"""
SELECT DISTINCT season, posteam FROM ({RECENT_GEO_SQL}) g
WHERE season IS NOT NULL AND posteam IS NOT NULL
"""

REST_METRIC_COMPARISON_SQL = f"""
SELECT season, posteam,
       count(CASE WHEN short = 1 THEN value END) AS short_rest_rows,
       count(CASE WHEN short = 0 THEN value END) AS other_rows, metric,
       avg(CASE WHEN short = 1 THEN value END) AS short_rest_mean,
       avg(CASE WHEN short = 0 THEN value END) AS other_mean
FROM ({metric_rows_sql(
    f"SELECT *, CASE WHEN {REST_SQL} < 5 THEN 1 ELSE 0 END AS short FROM ({STOPS_SQL}) s",
    "season, posteam, short")}) r
GROUP BY season, posteam, metric
HAVING max(short) = 1
"""
