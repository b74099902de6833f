"""Small made-up seasons with results worked out by hand."""

import os
import tempfile

import pytest
from gridstat.operators import checks
from gridstat.plans import jobs, panels, team_games, travel
from gridstat.sources import schemas

from .rows import game, later, play, plays_df, schedule_df

GAMES = [
    game("g1", 2007, "BBB", "AAA", stadium_id="S1", stadium="Alpha Field"),
    game("g2", 2007, "AAA", "BBB", stadium_id="S2", stadium="Beta Dome", weekday="Thursday"),
    game("g3", 2007, "CCC", "AAA", stadium_id="S3", stadium="Wembley Stadium", location="Neutral"),
    game("g4", 2007, "AAA", "CCC", stadium_id="S4", stadium="Gamma Park", game_type="WC"),
    game("g5", 2006, "BBB", "CCC", stadium_id=None, stadium=None, weekday=None),
]
PLAYS = [
    play("g1", 1, 2007, "AAA", pass_attempt=1, passing_yards=12.0),
    play("g1", 1, 2007, "AAA", pass_attempt=1, passing_yards=12.0),
    play("g1", 2, 2007, "AAA", pass_attempt=1),
    play("g1", 3, 2007, "AAA", pass_attempt=0, rushing_yards=-3.0),
    play("g1", 4, 2007, "BBB", pass_attempt=0, rushing_yards=5.0),
    play("g1", 5, 2007, None, pass_attempt=1, passing_yards=99.0),
    play("g2", 1, 2007, "AAA", pass_attempt=1),
    play("g2", 2, 2007, "BBB"),
    play("g3", 1, 2007, "AAA", pass_attempt=1, passing_yards=0.0),
    play("g4", 1, 2007, "AAA", season_type="POST", pass_attempt=1, passing_yards=40.0),
    play("g5", 1, 2006, "BBB", pass_attempt=0, rushing_yards=8.0),
    play("g9", 1, 2007, "AAA", pass_attempt=0, rushing_yards=2.0),
]


@pytest.fixture(scope="module")
def team_rows(spark):
    return team_games.team_game_table(plays_df(spark, PLAYS), schedule_df(spark, GAMES)).cache()


def test_pass_share_panels(spark):
    plays = plays_df(spark, [
        play("g1", 1, 2007, "AAA", play_type="pass"), play("g1", 2, 2007, "AAA", play_type="run"),
        play("g2", 1, 2007, "AAA", play_type="pass"), play("g2", 2, 2007, "AAA"),
        play("g9", 1, 2007, "AAA", play_type="punt"), play("g1", 3, 2007, "BBB", play_type="run")])
    # A later version moves the second game to Sunday: no Thursday game is left.
    games = schedule_df(spark, [*GAMES, game("g2", 2007, "AAA", "BBB", updated_at=later(5))])
    rows = panels.play_type_mix_panels(plays, games).collect()
    assert sorted(tuple(r) for r in rows) == [
        (2007, "AAA", "g1", "away", 0, 1, 1, 0, 0.5, 1.0, 0.5),
        (2007, "AAA", "g2", "away", 1, 1, 0, 1, 1.0, 1.0, 0.5),
        (2007, "AAA", "g9", "away", 0, 0, 0, 1, None, 1.0, 0.5),
        (2007, "BBB", "g1", "away", 1, 0, 1, 0, 0.0, 0.0, None)]


def _trip(game_id, season, week, team, home, away, location, rest, place, miles, day, stadium,
          score):
    row = dict.fromkeys(schemas.TEAM_GAMES_GEO.fieldNames())
    row.update(game_id=game_id, season=season, week=week, posteam=team, home_team=home,
               away_team=away, location=location, home_rest=rest[0], away_rest=rest[1],
               lat=place[0], lon=place[1], away_travel_miles=miles, weekday=day, stadium=stadium,
               home_score=score[0], away_score=score[1])
    return tuple(row.values())


def test_travel_views(spark):
    alpha, unknown = (40.0, -75.0), (None, None)
    second = ("BBB", "AAA", "Away", (7, 4), (34.0, -118.0), 2400.0, "Thursday", "Beta Dome", (10, 20))
    third = ("CCC", "AAA", "Home", (7, 4), unknown, None, "Sunday", None, (6, 9))
    geo = spark.createDataFrame([
        _trip("t1", 2019, 1, "AAA", "AAA", "BBB", "Home", (7, 7), alpha, 500.0, "Sunday",
              "Alpha Field", (24, 17)),
        _trip("t2", 2019, 2, "AAA", *second), _trip("t2", 2019, 2, "BBB", *second),
        _trip("t3", 2019, 3, "AAA", *third), _trip("t3", 2019, 3, "CCC", *third),
        _trip("t4", 2019, 5, "AAA", "AAA", "CCC", "Neutral", (5, 14), (51.5, -0.25), 3500.0,
              "Sunday", "Wembley Stadium", (13, 10)),
        _trip("t5", 2019, 6, "AAA", "AAA", "BBB", None, (None, 4), alpha, 100.0, "Sunday",
              "Alpha Field", (3, 0)),
        _trip("t6", 2020, 19, "AAA", "AAA", "BBB", "Home", (7, 7), alpha, 900.0, "Sunday",
              "Alpha Field", (7, 0)),
        _trip("t7", None, 18, "AAA", "AAA", "BBB", "Home", (7, 7), alpha, 900.0, "Sunday",
              "Alpha Field", (7, 0)),
    ], schemas.TEAM_GAMES_GEO)
    stops = travel.travel_itinerary(geo, (2, 6), "AAA", 2019).orderBy("stop_number").select(
        "game_id", "week", "has_leg", "prev_lat", "prev_lon", "rest_days", "is_short_rest",
        "color_index")
    assert [tuple(r) for r in stops.collect()] == [
        ("t2", 2, 0, None, None, 4, 1, 0), ("t3", 3, 1, 34.0, -118.0, 7, 0, 1),
        ("t4", 5, 1, None, None, 5, 0, 2), ("t5", 6, 1, 51.5, -0.25, None, 0, 3)]
    totals = travel.travel_leaderboard(geo, (2, 6), 2019).collect()
    assert {r.posteam: r.away_travel_miles for r in totals} == {"AAA": 6000, "BBB": 2400, "CCC": 0}
    assert tuple(travel.week_bounds(geo).first()) == (1, 18)
    labels = {(r.game_id, r.posteam): r for r in travel.travel_stop_labels(geo).collect()}
    assert labels["t4", "AAA"].leg_text == (
        "Week 5 (Sunday): CCC vs AAA<br>Stadium: Wembley Stadium<br>Rest Days: 5<br>Score: 10 - 13")
    assert labels["t2", "AAA"].short_rest_text == "Short Rest (<5 days) - Week 2: Beta Dome"


def test_checks_keep_clean_plays_and_report_unscheduled_games(spark):
    root = tempfile.mkdtemp(prefix="gridstat-checks-")
    plays_df(spark, PLAYS).write.parquet(f"{root}/play_by_play.parquet")
    schedule_df(spark, GAMES).write.parquet(f"{root}/game_schedule.parquet")
    bad = jobs.unkeyed_plays_quarantine(spark, root, f"{root}/quarantine")
    kept = spark.read.parquet(f"{root}/quarantine").filter(f"reason = '{checks.PASSED}'")
    rejected = {(r.game_id, r.play_id) for r in bad.collect()}
    assert {("g1", 5), ("g9", 1)} <= rejected
    assert {(r.game_id, r.play_id) for r in kept.collect()} == {
        (r[0], r[1]) for r in PLAYS} - rejected
    jobs.game_play_coverage(spark, root, f"{root}/coverage")
    missing = spark.read.parquet(f"{root}/coverage/games_without_schedule").collect()
    assert [r.game_id for r in missing] == ["g9"]
