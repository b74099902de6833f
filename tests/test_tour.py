import itertools

import numpy as np

from gridstat.plans import tour


def _brute_force(d):
    n = len(d)
    best = float("inf")
    for perm in itertools.permutations(range(1, n)):
        route = (0,) + perm
        best = min(best, sum(d[route[k], route[(k + 1) % n]] for k in range(n)))
    return best


def test_exact_tour_matches_brute_force():
    rng = np.random.default_rng(7)
    for n in (1, 2, 3, 5, 7, 8):
        lat = rng.uniform(25, 48, n)
        lon = rng.uniform(-122, -70, n)
        d = tour._distance_matrix(lat, lon)
        total, order = tour.shortest_tour(d)
        assert sorted(order) == list(range(n))
        assert abs(total - _brute_force(d)) < 1e-6
        walked = sum(d[order[k], order[(k + 1) % n]] for k in range(n))
        assert abs(walked - total) < 1e-6


def test_heuristic_never_beats_exact():
    rng = np.random.default_rng(11)
    lat, lon = rng.uniform(25, 48, 9), rng.uniform(-122, -70, 9)
    d = tour._distance_matrix(lat, lon)
    exact, _ = tour.shortest_tour(d)
    approx, order = tour._two_opt(d)
    assert sorted(order) == list(range(9))
    assert approx >= exact - 1e-6


def test_large_tour_around_a_circle():
    # On a circle the shortest tour follows it, however many stops there are.
    rng = np.random.default_rng(13)
    angle = rng.permutation(np.linspace(0, 2 * np.pi, 25)[:-1])
    at = np.column_stack([np.cos(angle), np.sin(angle)])
    d = np.linalg.norm(at[:, None] - at[None], axis=2)
    total, order = tour.shortest_tour(d)
    assert sorted(order) == list(range(24))
    assert abs(total - 24 * 2 * np.sin(np.pi / 24)) < 1e-9


def test_tour_with_venues_overseas_needs_few_trees(monkeypatch):
    # Made-up places: 29 at home and two far groups, each reached by long legs only.
    rng = np.random.default_rng(17)
    lat = np.concatenate([rng.uniform(25, 48, 29), [51.5, 51.6, 51.4, 48.2, 50.1, 19.3, -23.5]])
    lon = np.concatenate([rng.uniform(-122, -70, 29), [-0.3, -0.1, -0.3, 11.6, 8.6, -99.1, -46.5]])
    bound, calls = tour._bound, []

    def counted(*args):
        calls.append(1)
        assert len(calls) < 500
        return bound(*args)

    monkeypatch.setattr(tour, "_bound", counted)
    _, order = tour.shortest_tour(tour._distance_matrix(lat, lon))
    assert sorted(order) == list(range(36))


def test_tours_are_spread_over_tasks(spark, sf001):
    from gridstat.plans import jobs

    plan = tour.shortest_travel_tour(jobs._geo(spark, sf001))._jdf.queryExecution()
    # Small rows in a plain shuffle would be merged into one task.
    solved = plan.executedPlan().toString().partition("FlatMapGroupsInPandas")[2]
    assert "REPARTITION_BY_NUM" in solved.partition("Exchange")[2].partition("\n")[0]


def test_tour_job_over_travel_input(spark, sf001):
    from gridstat.plans import jobs

    rows = tour.shortest_travel_tour(jobs._geo(spark, sf001)).collect()
    assert rows
    for r in rows:
        assert r["route"][0] == r["route"][-1]
        assert len(set(r["route"])) == r["venues"]
        assert r["tour_miles"] >= 0
        assert r["unplaced_stops"] >= 0
        # Both are round trips from home through the same venues.
        assert r["week_order_miles"] is None or r["week_order_miles"] >= r["tour_miles"] - 1e-6


def test_tour_starts_at_franchise_home(spark, sf001):
    from gridstat.plans import jobs
    from gridstat.sources import tables

    located = {r["stadium_id"] for r in tables.read_venues(spark, sf001).collect()
               if r["lat"] is not None and r["lon"] is not None}
    homes = {(r["team"], r["season"]): r["stadium_id"]
             for r in tables.read_franchise_homes(spark, sf001).collect()}
    rows = jobs.shortest_travel_tour(spark, sf001).collect()
    assert rows
    for r in rows:
        home = homes.get((r["posteam"], r["season"]))
        if home in located:
            assert r["route"][0] == home
