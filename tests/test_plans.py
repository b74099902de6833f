"""Plan shape: one scan of plays, pushed filters, no Python in the hot path."""

from gridstat.plans import jobs, panels, travel
from gridstat.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_game_table_scans_plays_once(spark, sf001):
    df = jobs._team_games(spark, sf001)
    plan = _plan(df)
    assert plan.count("play_by_play.parquet") == 1
    assert "PushedFilters: [IsNotNull(season_type), EqualTo(season_type,REG)" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_metric_roll_up_is_partial_then_final(spark, sf001):
    plan = _plan(jobs._team_games(spark, sf001))
    assert "partial_sum" in plan


def test_season_range_is_pushed_to_scan(spark, sf001):
    plan = _plan(tables.plays_in_seasons(spark, sf001, 2014, 2019))
    assert "GreaterThanOrEqual(season,2014)" in plan and "LessThanOrEqual(season,2019)" in plan


def test_one_team_equals_filtered_all_teams(spark, sf001):
    tg = jobs._team_games(spark, sf001)
    every = panels.away_panel(tg).filter("posteam = 'AUR'")
    one = panels.away_panel(tg, team="AUR")
    assert sorted(every.collect()) == sorted(one.collect())


def test_panels_show_whole_team_seasons(spark, sf001):
    tg = jobs._team_games(spark, sf001)
    shown = panels.international_panel(tg).filter("metric = 'pass_attempts'")
    per_ts = {}
    for r in shown.collect():
        per_ts.setdefault((r["posteam"], r["season"]), []).append(r)
    for (team, season), rows in per_ts.items():
        assert any(r["flag"] == 1 for r in rows)
        assert len(rows) == tg.filter(f"posteam = '{team}' and season = {season}").count()


def test_legs_are_stops_minus_one(spark, sf001):
    geo = jobs._geo(spark, sf001)
    stops = travel.stops(geo).groupBy("season", "posteam").count().collect()
    legs = {(r["season"], r["posteam"]): r["legs"]
            for r in travel.itinerary_leg_miles(geo).collect()}
    for r in stops:
        assert legs[(r["season"], r["posteam"])] == r["count"] - 1


def test_repartitioning_changes_nothing(spark, sf001):
    from gridstat.plans import team_games
    from gridstat.sources import tables as t

    plays, schedule = t.read_plays(spark, sf001), t.read_schedule(spark, sf001)
    base = team_games.team_game_table(plays, schedule).collect()
    shuffled = team_games.team_game_table(plays.repartition(7, "play_id"), schedule).collect()

    def key(rows):
        return sorted(tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in r)
                      for r in rows)
    assert key(base) == key(shuffled)
