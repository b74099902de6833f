"""Builders of small invented play and schedule rows for tests."""

from __future__ import annotations

import datetime

from gridstat.sources import schemas

T0 = datetime.datetime(2019, 10, 20, 18, 0, 0)


def play(game_id="2019_07_AUR_BSN_0001", play_id=1, season=2019, posteam="AUR", **kw):
    """A made-up play row; unspecified columns are NULL."""
    row = {f: None for f in schemas.PLAYS.fieldNames()}
    row.update(game_id=game_id, play_id=play_id, season=season, week=7, season_type="REG",
               game_date=datetime.date(2019, 10, 20), posteam=posteam, desc="made-up play",
               ingested_at=T0)
    row.update(kw)
    return tuple(row[f] for f in schemas.PLAYS.fieldNames())


def game(game_id="2019_07_AUR_BSN_0001", season=2019, away="AUR", home="BSN", **kw):
    """A made-up schedule version; unspecified columns are NULL."""
    row = {f: None for f in schemas.SCHEDULE.fieldNames()}
    row.update(game_id=game_id, old_game_id=1, season=season, game_type="REG", week=7,
               gameday=datetime.date(2019, 10, 20), weekday="Sunday", gametime="13:00",
               away_team=away, home_team=home, location="Home", stadium="Granite Bowl",
               stadium_id="STD001", away_rest=7, home_rest=7, updated_at=T0)
    row.update(kw)
    return tuple(row[f] for f in schemas.SCHEDULE.fieldNames())


def plays_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYS)


def schedule_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SCHEDULE)


def later(minutes: int) -> datetime.datetime:
    return T0 + datetime.timedelta(minutes=minutes)
