"""How game conditions shift a team's passing and rushing, other conditions held equal.

Ordinary least squares with a level of its own for every team-season.  The
levels drop out when each team-season's values are centred on their mean, so
the model needs only sums of products around those means: Spark computes them
as partial aggregates, one row per metric remains, and a task solves its five
equations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.functions import flags

CONDITIONS = ("international", "thursday", "away", "short_rest", "travel")


def condition_values() -> dict[str, Column]:
    """Each condition's value on a travel-input row."""
    return dict(zip(CONDITIONS, (
        F.col("is_international"), F.col("is_thursday"), flags.is_away(),
        flags.is_short_rest(flags.rest_days()), F.col("away_travel_miles") / 1000)))


def solve_effects(products: np.ndarray, games: int, levels: int):
    """Coefficients and standard errors from centred sums of products.

    ``products`` holds the conditions and, last, the metric.  A coefficient
    that the rows do not determine is None, and so is its error.
    """
    xx, xy, yy = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    # Scaled to ones on the diagonal, so that one tolerance suits all conditions.
    scale = np.sqrt(np.where(np.diag(xx) > 1e-12 * games, np.diag(xx), np.inf))
    values, vectors = np.linalg.eigh(xx / np.outer(scale, scale))
    known = values > 1e-9
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T / np.outer(scale, scale)
    free = np.abs(vectors[:, ~known]).max(axis=1, initial=0.0) > 1e-6
    effects = inverse @ xy
    spare = games - levels - int(known.sum())
    variance = max(yy - effects @ xy, 0.0) / spare if spare > 0 else np.nan
    errors = np.sqrt(variance * np.diag(inverse))
    return ([None if f else float(e) for f, e in zip(free, effects)],
            [None if f or spare <= 0 else float(e) for f, e in zip(free, errors)])


def condition_effects(team_games_geo: DataFrame, metrics=flags.METRICS) -> DataFrame:
    """Effect of each condition on each metric, with its standard error.

    ``travel`` is per 1,000 miles.  Rows where the metric or a condition is
    unknown are left out; ``games`` counts the others.  A metric without any
    such row gives no rows.
    """
    names = [*CONDITIONS, "value"]
    rows = team_games_geo.select(
        "season", "posteam", *[c.cast("double").alias(n) for n, c in condition_values().items()],
        *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(["season", "posteam", *CONDITIONS], list(metrics), "metric", "value").dropna(
        subset=names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    n = F.count(F.lit(1))
    centred = rows.groupBy("metric", "season", "posteam").agg(
        n.alias("games"), *[(F.covar_pop(a, b) * n).alias(f"{a}*{b}") for a, b in pairs])
    sums = centred.groupBy("metric").agg(
        F.sum("games").alias("games"), F.count(F.lit(1)).alias("levels"),
        F.array(*[F.sum(f"`{a}*{b}`") for a, b in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(len(names))
        for batch in batches:
            for row in batch.itertuples():
                products = np.zeros((len(names), len(names)))
                products[upper] = row.products
                products = products + np.triu(products, 1).T
                effects, errors = solve_effects(products, row.games, row.levels)
                yield pd.DataFrame({
                    "metric": row.metric, "condition": list(CONDITIONS), "games": row.games,
                    "effect": pd.array(effects, dtype="Float64"),
                    "std_error": pd.array(errors, dtype="Float64")})

    return sums.mapInPandas(
        solve, "metric string, condition string, games long, effect double, std_error double")
