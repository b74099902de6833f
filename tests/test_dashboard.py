"""Dashboard rows and condition effects against plain recomputation."""

import os
import tempfile

import numpy as np
import pytest

from gridstat.plans import effects, jobs


@pytest.fixture(scope="module")
def geo(spark, sf001):
    return jobs.build_team_games_geo(spark, sf001)


def test_effects_equal_least_squares_with_a_column_per_team_season(geo):
    got = {(r.metric, r.condition): r for r in effects.condition_effects(geo).collect()}
    assert len(got) == 15
    columns = [c.cast("double").alias(n) for n, c in effects.condition_values().items()]
    for metric in ("pass_attempts", "passing_yards", "rushing_yards"):
        rows = geo.select("season", "posteam", metric, *columns).dropna().toPandas()
        levels = (rows.season.astype(str) + rows.posteam).astype("category").cat.codes
        design = np.hstack([rows[list(effects.CONDITIONS)].to_numpy(),
                            np.eye(levels.max() + 1)[levels]])
        y = rows[metric].to_numpy(float)
        best, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
        inverse = np.linalg.pinv(design.T @ design)
        variance = ((y - design @ best) ** 2).sum() / (len(rows) - rank)
        for i, condition in enumerate(effects.CONDITIONS):
            row = got[metric, condition]
            assert row.games == len(rows)
            alone = np.delete(design, i, axis=1)
            if np.linalg.matrix_rank(alone) == rank:  # the rows do not determine it
                assert row.effect is None and row.std_error is None
            else:
                assert row.effect == pytest.approx(best[i], rel=1e-6, abs=1e-8)
                assert row.std_error == pytest.approx(np.sqrt(variance * inverse[i, i]), rel=1e-6)


def test_effects_of_conditions_that_never_vary_or_coincide_are_unknown():
    # Made-up products: the first condition never varies, the next two are equal.
    x = np.array([[0, 1, 1, 0, 2.0], [0, -1, -1, 1, 0], [0, 0, 0, -1, 1], [0, 0, 0, 0, -3]])
    data = np.hstack([x, x[:, 3:4] * 2 + x[:, 4:] * 3])
    found, errors = effects.solve_effects(data.T @ data, 10, 1)
    assert found[:3] == [None] * 3 and found[3:] == pytest.approx([2, 3])
    assert errors[:3] == [None] * 3 and errors[3:] == pytest.approx([0, 0], abs=1e-6)
    assert effects.solve_effects(data.T @ data, 4, 1)[1] == [None] * 5
