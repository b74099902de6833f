"""Approximate quantiles against exact ranks computed in DuckDB."""

import bisect

from gridstat.plans import jobs, panels
from gridstat.plans.team_games import TEAM_GAME_TABLE_SQL

from .oracle import duckdb_rows


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = jobs.metric_quantiles_by_condition(spark, sf001).collect()
    rows_sql = panels.metric_rows_sql(
        panels.condition_rows_sql(TEAM_GAME_TABLE_SQL), "condition, flag")
    _, values = duckdb_rows(sf001, f"SELECT condition, flag, metric, value FROM ({rows_sql}) r "
                                   "WHERE flag IS NOT NULL")
    groups = {}
    for condition, flag, metric, value in values:
        groups.setdefault((condition, flag, metric), []).append(value)
    assert {(r["condition"], r["flag"], r["metric"]) for r in got} == set(groups)
    for r in got:
        present = sorted(v for v in groups[(r["condition"], r["flag"], r["metric"])] if v is not None)
        assert r["rows"] == len(present)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            lo = bisect.bisect_left(present, r[name])
            hi = bisect.bisect_right(present, r[name])
            target, slack = q * len(present), 0.01 * len(present) + 1
            assert lo - slack <= target <= hi + slack, (r, name, lo, hi, target)

