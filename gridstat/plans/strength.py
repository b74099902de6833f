"""Team ratings per season from all results, opponents and home advantage allowed for.

A game's expected margin is the difference of the teams' ratings plus the home
edge.  Results are first added up per pairing, which keeps a season's input as
small as its pairings, however many games there are; each season's least
squares problem is then solved by conjugate gradients over those pairings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.operators.metrics import regular_season_games
from gridstat.operators.versions import latest_schedule

_RATINGS = ("season int, team string, games long, rating double, home_edge double, "
            "opponent_rating double")


def fit_ratings(home: np.ndarray, away: np.ndarray, at_home: np.ndarray, games: np.ndarray,
                margin: np.ndarray, n_teams: int) -> np.ndarray:
    """Ratings of all teams, then the home edge.

    Minimises the squared errors of the expected margins plus the squared
    ratings.  A pairing has ``games`` games with a total ``margin``.
    """
    def spread(x: np.ndarray) -> np.ndarray:
        """What one value per pairing adds to each team and to the home edge."""
        return np.append(np.bincount(home, x, n_teams) - np.bincount(away, x, n_teams),
                         (x * at_home).sum())

    def apply(u: np.ndarray) -> np.ndarray:
        return spread(games * (u[home] - u[away] + u[-1] * at_home)) + np.append(u[:-1], 0)

    scale = np.append(np.bincount(home, games, n_teams) + np.bincount(away, games, n_teams) + 1,
                      max((games * at_home).sum(), 1))
    u, residual = np.zeros(n_teams + 1), spread(margin)
    step = residual / scale
    size = residual @ step
    for _ in range(20 * (n_teams + 1)):
        if size <= 1e-22:
            break
        applied = apply(step)
        u += (move := size / (step @ applied)) * step
        residual -= move * applied
        before, size = size, residual @ (residual / scale)
        step = residual / scale + size / before * step
    return u


def _rate(season: pd.DataFrame) -> pd.DataFrame:
    teams, code = np.unique(np.concatenate([season.home_team, season.away_team]),
                            return_inverse=True)
    home, away = np.split(code, 2)
    games = season.games.to_numpy(float)
    u = fit_ratings(home, away, season.at_home.to_numpy(float), games,
                    season.margin.to_numpy(float), len(teams))
    played = np.bincount(home, games, len(teams)) + np.bincount(away, games, len(teams))
    opponents = (np.bincount(home, games * u[away], len(teams))
                 + np.bincount(away, games * u[home], len(teams)))
    return pd.DataFrame({"season": season.season.iloc[0], "team": teams,
                         "games": played.astype(int), "rating": u[:-1], "home_edge": u[-1],
                         "opponent_rating": opponents / played})


def team_strength(schedule: DataFrame) -> DataFrame:
    """Every team's rating in points, one row per season and team with a game.

    Counts regular-season games with both scores, in their latest version.
    ``home_edge`` is the season's advantage of playing at home, left out at
    neutral venues; ``opponent_rating`` averages the opponents over the team's games.
    """
    games = regular_season_games(latest_schedule(schedule)).dropna(
        subset=["season", "home_team", "away_team", "home_score", "away_score"])
    neutral = F.coalesce(F.col("location") == "Neutral", F.lit(False))
    pairings = games.groupBy("season", "home_team", "away_team",
                             F.when(neutral, 0).otherwise(1).alias("at_home")).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("home_score").cast("long") - F.col("away_score")).alias("margin"))
    return pairings.groupBy("season").applyInPandas(_rate, _RATINGS)
