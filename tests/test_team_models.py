"""Ratings, level shifts, gain profiles and histories on small made-up seasons."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstat.functions.nulls import conform
from gridstat.plans import history, jobs, profiles, strength
from gridstat.sources import schemas, tables

from .rows import game, later, play, plays_df, schedule_df

TEAMS = ("AUR", "BSN", "CRV", "DLT", "EMB")


def made_up_season(season, neutral_only=False):
    rng = np.random.default_rng(season)
    rows = []
    for i, (home, away) in enumerate(itertools.permutations(TEAMS, 2)):
        if rng.random() < 0.7:
            rows.append(game(f"{season}_{i}", season, away, home, home_score=int(rng.integers(0, 40)),
                             away_score=int(rng.integers(0, 40)),
                             location="Neutral" if neutral_only or i % 6 == 0 else None))
    return rows


def test_ratings_match_a_direct_solution(spark):
    season = made_up_season(2018)
    extra = [game("older", 2018, home_score=50, away_score=0), game("older", 2018, updated_at=later(5)),
             game("post", 2018, game_type="SB", home_score=50, away_score=0)]
    rows = season + extra + made_up_season(2019, neutral_only=True)
    got = {(r.season, r.team): r for r in strength.team_strength(schedule_df(spark, rows)).collect()}
    names = schemas.SCHEDULE.fieldNames()
    for year in (2018, 2019):
        games = [g for g in (dict(zip(names, r)) for r in rows if r not in extra) if g["season"] == year]
        x = np.zeros((len(games) + len(TEAMS), len(TEAMS) + 1))
        y = np.zeros(len(x))
        for i, g in enumerate(games):
            x[i, TEAMS.index(g["home_team"])] += 1
            x[i, TEAMS.index(g["away_team"])] -= 1
            x[i, -1] = g["location"] != "Neutral"
            y[i] = g["home_score"] - g["away_score"]
        x[len(games):, :-1] = np.eye(len(TEAMS))
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        for i, team in enumerate(TEAMS):
            r = got[year, team]
            own = [g for g in games if team in (g["home_team"], g["away_team"])]
            others = [want[TEAMS.index(g["home_team"] if g["away_team"] == team else g["away_team"])]
                      for g in own]
            assert r.games == len(own)
            assert np.allclose([r.rating, r.home_edge, r.opponent_rating],
                               [want[i], want[-1], np.mean(others)], atol=1e-6)
    assert len(got) == 2 * len(TEAMS) and got[2019, "AUR"].home_edge == 0


def test_ratings_of_a_huge_season_stay_accurate():
    # A chain of made-up teams, one pairing with a million games.
    n = 400
    home, away = np.arange(n - 1), np.arange(1, n)
    games = np.where(home == 7, 1e6, 1.0)
    u = strength.fit_ratings(home, away, np.ones(n - 1), games, games * (home % 5), n)
    x = np.zeros((2 * n - 1, n + 1))
    x[home, home], x[home, away], x[home, n] = 1, -1, 1
    x[: n - 1] *= np.sqrt(games)[:, None]
    x[n - 1:, :n] = np.eye(n)
    y = np.append(np.sqrt(games) * (home % 5), np.zeros(n))
    assert np.allclose(u, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-5)


def brute_cut(seasons):
    """Best cut of a list of seasons, each a list of values, by trying all."""
    values = [v for s in seasons for v in s]
    n, k = len(values), len(seasons)
    if n == k:
        return [0]
    v = sum(np.var(s) * len(s) for s in seasons) / (n - k)
    found = []
    for size in range(k):
        for cuts in itertools.combinations(range(1, k), size):
            edges = [0, *cuts, k]
            cost = sum(np.var(sum(seasons[a:b], [])) * len(sum(seasons[a:b], []))
                       for a, b in zip(edges, edges[1:]))
            found.append((round(cost + 2 * v * math.log(n) * size, 6), size, edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seasons, weeks", [((2019, 2022), (1, 18)), (jobs.PROFILE_SEASONS, (3, 15))])
def test_gain_profiles_from_stored_summaries(spark, sf001, seasons, weeks):
    stored = profiles.gain_summaries(tables.read_plays(spark, sf001))
    got = profiles.team_gain_profile(stored, seasons, *weeks).collect()
    plays = jobs.plays_latest_version(spark, sf001).filter(
        F.col("season").isin(*seasons) & F.col("week").between(*weeks)
        & (F.col("season_type") == "REG")).dropna(subset=["posteam", "yards_gained"]).toPandas()
    teams = dict(list(plays.groupby("posteam")))
    assert {r.posteam for r in got} == set(teams)
    for r in got:
        gains = teams[r.posteam].yards_gained
        assert r.plays == len(gains)
        for value, below, above in ((r.median_gain, .51, .51), (r.p90_gain, .91, .11)):
            assert value in set(gains)
            assert (gains < value).mean() <= below and (gains > value).mean() <= above
        ids = set(teams[r.posteam][list(profiles.PLAYER_IDS)].to_numpy().ravel()) - {None}
        assert abs(r.players - len(ids)) <= 0.05 * len(ids)


def test_profile_of_teams_without_players(spark):
    plays = conform(plays_df(spark, [play(yards_gained=4.0), play(play_id=2, yards_gained=float("nan"))]),
                    schemas.PLAYS)
    row = profiles.team_gain_profile(profiles.gain_summaries(plays), [2019], 1, 9).first()
    assert tuple(row) == ("AUR", 1, 4.0, 4.0, 0)


def test_history_rolls_plays_up_before_repeating_them(spark):
    rows = [play(play_id=i, pass_attempt=1, ingested_at=later(i)) for i in range(6)]
    versions = [game(updated_at=later(t), home_score=t) for t in (2, 4)]
    found = history.published_game_history(
        conform(plays_df(spark, rows), schemas.PLAYS), schedule_df(spark, versions))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") >= 3 and plan.index("Generate") < plan.index("first_version")
    assert sorted((r.home_score, r.pass_attempts) for r in found.collect()) == [(2, 3), (4, 5)]
