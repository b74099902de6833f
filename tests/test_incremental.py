"""Streams and merges on small made-up rows: restarts, late rows, replays."""

import os
import shutil
import tempfile

import pytest

from gridstat.functions.nulls import conform
from gridstat.operators.versions import (
    latest_plays,
    latest_schedule,
    merge_schedule_versions,
)
from gridstat.plans import team_games
from gridstat.sources import schemas

from .rows import game, later, play, plays_df, schedule_df

G1, G2 = "2019_07_AUR_BSN_0001", "2018_03_BSN_AUR_0002"

# Made-up plays: repeats, a later correction, a late row of an older season,
# a NaN measure and a play without a team.
PLAYS = [
    play(G1, 1, pass_attempt=1, passing_yards=10.0),
    play(G1, 1, pass_attempt=1, passing_yards=10.0),
    play(G1, 2, rushing_yards=4.0, yards_gained=4.0),
    play(G1, 2, rushing_yards=6.0, yards_gained=6.0, ingested_at=later(30)),
    play(G1, 3, posteam="BSN", pass_attempt=1, passing_yards=float("nan")),
    play(G2, 1, season=2018, posteam="BSN", rushing_yards=2.0, ingested_at=later(60 * 24 * 200)),
    play(G2, 2, season=2018, posteam=None, pass_attempt=1),
]
SCHEDULE = [
    game(G1),
    game(G1, stadium="Wembley Stadium", updated_at=later(10)),
    game(G2, season=2018, away="BSN", home="AUR", weekday="Thursday"),
]


def _dirs():
    root = tempfile.mkdtemp(prefix="gridstat-stream-")
    return [os.path.join(root, p) for p in ("landing", "table", "checkpoint")]


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _key(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_latest_schedule_is_idempotent(spark):
    schedule = schedule_df(spark, SCHEDULE)
    once = latest_schedule(schedule)
    twice = latest_schedule(once.unionByName(schedule))
    assert _key(once.collect()) == _key(twice.collect())


def test_merge_shuffles_no_single_plays(spark):
    plays = conform(plays_df(spark, PLAYS), schemas.PLAYS)
    touched = team_games.touched_game_keys(plays)
    rows = team_games.touched_team_games(plays, touched, [2019], schedule_df(spark, SCHEDULE))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The roll-up lies below the join with the touched keys.
    assert plan.index("LeftSemi") < plan.index("Aggregate")
    assert {r.season for r in rows.collect()} == {2019}
