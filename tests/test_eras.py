"""Era datasets and CSV files of many rows, on made-up plays."""

import os
import tempfile

from gridstat.functions.nulls import conform
from gridstat.sources import eras, schemas

from .rows import play, plays_df


def _executions(spark):
    """The executions Spark remembers; it drops the oldest, so only their ids tell new ones."""
    spark._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [runs.apply(i) for i in range(runs.size())]


def test_era_export_sorts_no_plays(spark):
    path = os.path.join(tempfile.mkdtemp(), "eras")
    seasons = [2002, 2007, 2008, 2019, 2019, 2024, 2001, None]
    plays = conform(plays_df(spark, [play(play_id=i, season=s) for i, s in enumerate(seasons)]),
                    schemas.PLAYS)
    before = {run.executionId() for run in _executions(spark)}
    eras.export_plays_by_era(plays, path)
    plans = [run.physicalPlanDescription() for run in _executions(spark)
             if run.executionId() not in before]
    assert plans and not any("Sort" in p for p in plans)
    got = sorted((r.era, r.play_id) for r in eras.read_plays_by_era(spark, path).collect())
    assert got == [("2002-2007", 0), ("2002-2007", 1), ("2008-2013", 2), ("2014-2019", 3),
                   ("2014-2019", 4), ("2020-2024", 5)]
