"""Game condition flags and rest rules as column expressions.

A flag compares exactly and case-sensitively; a comparison with a missing
value is false, so a flag computed here is always 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue names, as the schedule spells them, of the games played outside the USA.
INTERNATIONAL_STADIUMS = (
    "Wembley Stadium",
    "Tottenham Stadium",
    "Twickenham Stadium",
    "Azteca Stadium",
    "Rogers Centre",
    "Allianz Arena",
    "Deutsche Bank Park",
    "Arena Corinthians",
)

# Seasons the recent views leave out.
EXCLUDED_SEASONS = (2020, 2021)

# Rest below this many days counts as short rest.
SHORT_REST_BELOW = 5

# Size of the colour palette that numbers itinerary weeks.
PALETTE_SIZE = 24

# The three game conditions: name, flag column and the chart-title suffix.
CONDITIONS = (
    ("international", "is_international", " in International Games"),
    ("thursday", "is_thursday", " on Thursday Night"),
    ("away", "is_away", " in Away Games"),
)

# The three per-game metrics of the team-game table.
METRICS = ("pass_attempts", "passing_yards", "rushing_yards")

# Season eras of the play extracts: label, first season, last season.
ERAS = (
    ("2002-2007", 2002, 2007),
    ("2008-2013", 2008, 2013),
    ("2014-2019", 2014, 2019),
    ("2020-2024", 2020, 2024),
)


def one_if(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when it is false or unknown."""
    return F.when(predicate, 1).otherwise(0)


def is_international(stadium: str = "stadium", stadiums=INTERNATIONAL_STADIUMS) -> Column:
    """1 when the venue name exactly matches one of ``stadiums``."""
    return one_if(F.col(stadium).isin(*stadiums))


def is_thursday(weekday: str = "weekday") -> Column:
    """Any game on a Thursday; the kick-off time is not checked."""
    return one_if(F.col(weekday) == "Thursday")


def is_away(posteam: str = "posteam", away_team: str = "away_team") -> Column:
    """1 when the row's team is the visitor, 0 otherwise (also without a match)."""
    return one_if(F.col(posteam) == F.col(away_team))


def rest_days(side: str = "location") -> Column:
    """Days of rest of a team-game.

    ``side="location"`` is the location rule: ``away_rest`` when the game's
    location is exactly ``Away``, else ``home_rest``, whichever team the row is
    for.  ``side="team"`` picks the row's own side: ``away_rest`` when the
    team is the visitor.
    """
    if side == "location":
        chooser = F.col("location") == "Away"
    elif side == "team":
        chooser = F.col("posteam") == F.col("away_team")
    else:
        raise ValueError(f"unknown rest side {side!r}")
    return F.when(chooser, F.col("away_rest")).otherwise(F.col("home_rest"))


def is_short_rest(rest: Column, below: int = SHORT_REST_BELOW) -> Column:
    """1 when rest is strictly below the threshold; NULL rest is not short."""
    return one_if(rest < below)


def era(season: str = "season", eras=ERAS) -> Column:
    """Era label of a season; NULL for a NULL or out-of-range season."""
    season = F.col(season)
    out = None
    for label, first, last in eras:
        test = season.between(first, last)
        out = F.when(test, label) if out is None else out.when(test, label)
    return out


def outside_seasons(season: str = "season", seasons=EXCLUDED_SEASONS) -> Column:
    """True unless the season is one of ``seasons``; a NULL season is kept."""
    return ~F.coalesce(F.col(season).isin(*seasons), F.lit(False))
