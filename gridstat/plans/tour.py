"""Shortest travel tour of each team-season through its game venues.

The travel views list a team's stops in week order.  This job answers the
travelling-salesman question over the same venues: what is the shortest
closed tour that starts at the team's home venue, visits every other venue
the team played at that season once, and returns home?  It is compared
with the miles of the week-order itinerary.

Building the venue list and the week-order miles uses window functions and
aggregates.  The tour itself is found by branch and bound, which built-in
expressions cannot state, so it runs with ``applyInPandas`` on one small group
per team-season: its distinct venues.  It is the shortest for any number of
venues.
"""

from __future__ import annotations

import heapq
import sys
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gridstat.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from gridstat.plans.travel import stops, with_legs

TOUR_SCHEMA = StructType([
    StructField("season", IntegerType()),
    StructField("posteam", StringType()),
    StructField("venues", LongType()),
    StructField("tour_miles", DoubleType()),
    StructField("route", ArrayType(StringType())),
])

FIRST = 1e7     # taken off an edge that a tree must hold; more miles than any edge and its prices


def _distance_matrix(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p = np.radians(lat)[:, None], np.radians(lat)[None, :]
    dlat = p[1] - p[0]
    dlon = np.radians(lon)[None, :] - np.radians(lon)[:, None]
    a = np.sin(dlat / 2) ** 2 + np.cos(p[0]) * np.cos(p[1]) * np.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _one_tree(cost: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Cheapest spanning tree of nodes 1.. plus the two cheapest edges of node 0.

    Edges marked in ``kept`` come before all others.  None: the nodes aren't connected.
    """
    n = len(cost)
    cost = np.where(kept, cost - FIRST, cost)
    start = np.argsort(cost[0], kind="stable")[:2]
    cost[:, :2] = np.inf
    near, link = cost[1].copy(), np.ones(n, int)
    a, b = np.zeros(n, int), np.empty(n, int)
    for i in range(n - 2):
        k = int(near.argmin())
        if near[k] == np.inf:
            return None
        a[i], b[i] = link[k], k
        cost[:, k] = near[k] = np.inf
        link[cost[k] < near] = k
        np.minimum(near, cost[k], out=near)
    b[n - 2:] = start
    return a, b


def _bound(d: np.ndarray, kept: np.ndarray, price: np.ndarray, best: float, steps: int):
    """Largest lower bound on a tour that node prices give, with its tree and prices.

    Prices make crowded nodes dearer until the tree is nearly a tour.  Each step also
    follows the ones before it: a far group of venues needs large prices, which
    single steps reach slowly.
    """
    n, fixed = len(d), kept.sum() // 2
    low, tree, at = -np.inf, None, price
    scale, misses, way = 1.0, 0, np.zeros(n)
    for _ in range(steps):
        found = _one_tree(d + price[:, None] + price[None, :], kept)
        if found is None or kept[found].sum() < fixed:
            return np.inf, None, price
        value = (d[found] + price[found[0]] + price[found[1]]).sum() - 2 * price.sum()
        over = np.bincount(np.concatenate(found), minlength=n) - 2
        if value > low:
            low, tree, at, misses = value, found, price, 0
        else:
            misses += 1
            if misses % 3 == 0:
                scale *= 0.9
        if low >= best or not over.any():
            break
        way = over + 0.7 * way
        price = price + scale * max(best - value, 1e-6 * best) / max((way**2).sum(), 1e-9) * way
    return low, tree, at


def shortest_tour(d: np.ndarray) -> tuple[float, list[int]]:
    """Length and order of the shortest closed tour from node 0, for any number of nodes.

    Branch and bound, lowest bound first.  A tree that is no tour has a node with
    three or more edges.  Of two of them, a tour leaves out the first, or keeps it and
    leaves out the second, or keeps both and no other edge there: no tour is looked
    for twice.
    """
    n = len(d)
    if n <= 3:
        return float(sum(d[k, (k + 1) % n] for k in range(n))), list(range(n))
    best, route = _two_opt(d)
    free = d.astype(float).copy()
    np.fill_diagonal(free, np.inf)
    newest = count(0, -1)
    work = [(-np.inf, next(newest), free, np.zeros((n, n), bool), np.zeros(n), 300)]
    while work:
        low, _, cost, kept, price, steps = heapq.heappop(work)
        if low >= best - 1e-9:
            break
        low, tree, price = _bound(cost, kept, price, best, steps)
        if tree is None or low >= best - 1e-9:
            continue
        edges = list(zip(*(ends.tolist() for ends in tree)))
        degree = np.bincount(np.ravel(edges), minlength=n)
        if (degree == 2).all():
            best, route = low, _walk(edges)
            continue
        # A node with a kept edge leaves fewer cases.
        node = int(np.argmax(degree + 0.5 * (kept.any(axis=0) & (degree > 2))))
        ends = [a + b - node for a, b in edges if node in (a, b) and not kept[a, b]]
        ends.sort(key=lambda end: -cost[node, end] - price[end])
        for end in ends[:2 - int(kept[node].sum())]:
            without = cost.copy()
            without[node, end] = without[end, node] = np.inf
            heapq.heappush(work, (low, next(newest), without, kept, price, 40))
            kept = kept.copy()
            kept[node, end] = kept[end, node] = True
            cost = _closed(cost, kept, end)
        heapq.heappush(work, (low, next(newest), _closed(cost, kept, node), kept, price, 40))
    return float(sum(d[route[k], route[(k + 1) % n]] for k in range(n))), route


def _closed(cost: np.ndarray, kept: np.ndarray, node: int) -> np.ndarray:
    """``cost`` without the other edges of a node that has both of its tour's edges."""
    if kept[node].sum() < 2:
        return cost
    cost = cost.copy()
    cost[node, ~kept[node]] = cost[~kept[node], node] = np.inf
    return cost


def _walk(edges: list[tuple[int, int]]) -> list[int]:
    """The nodes of a tour in order, from node 0."""
    near: dict[int, list[int]] = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    route, last = [0], None
    while len(route) < len(near):
        a, b = near[route[-1]]
        last, following = route[-1], b if a == last else a
        route.append(following)
    return route


def _two_opt(d: np.ndarray) -> tuple[float, list[int]]:
    """Nearest-neighbour tour from node 0, improved by 2-opt moves."""
    n = len(d)
    route, left = [0], set(range(1, n))
    while left:
        nxt = min(left, key=lambda k: d[route[-1], k])
        route.append(nxt)
        left.remove(nxt)
    improved = True
    while improved:
        improved = False
        for i in range(1, n - 1):
            for j in range(i + 1, n):
                a, b = route[i - 1], route[i]
                c, e = route[j], route[(j + 1) % n]
                if d[a, c] + d[b, e] < d[a, b] + d[c, e] - 1e-9:
                    route[i:j + 1] = route[i:j + 1][::-1]
                    improved = True
    total = float(sum(d[route[k], route[(k + 1) % n]] for k in range(n)))
    return total, route


def _solve_team(group: pd.DataFrame) -> pd.DataFrame:
    """Tour of one team's season."""
    group = group.sort_values(["is_home", "stadium_id"], ascending=[False, True])
    ids = group["stadium_id"].tolist()
    total, order = shortest_tour(
        _distance_matrix(group["lat"].to_numpy(float), group["lon"].to_numpy(float)))
    return pd.DataFrame(
        [(int(group["season"].iloc[0]), group["posteam"].iloc[0], len(ids), total,
          [ids[k] for k in order] + [ids[order[0]]])], columns=TOUR_SCHEMA.fieldNames())


def tour_venues(geo: DataFrame, homes: DataFrame | None = None,
                venues: DataFrame | None = None) -> DataFrame:
    """Venues with known coordinates per team-season, the home venue marked.

    The venues are the distinct game venues of the team-season's stops plus
    its home venue from the franchise table (added even when no game there
    is in the data).  Without a known home venue, the venue where the team
    was the home side most often is the start (ties by venue id).
    """
    s = stops(geo).filter(F.col("stadium_id").isNotNull() & F.col("lat").isNotNull()
                          & F.col("lon").isNotNull())
    played = s.groupBy("season", "posteam", "stadium_id").agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon"),
        F.count(F.when(F.col("posteam") == F.col("home_team"), 1)).alias("home_games"),
        F.lit(0).alias("franchise_home"),
    )
    if homes is not None and venues is not None:
        home = (
            homes.join(venues.select("stadium_id", "lat", "lon"), "stadium_id")
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .join(played.select("season", "posteam").distinct()
                  .withColumnRenamed("posteam", "team"), ["season", "team"], "left_semi")
            .select("season", F.col("team").alias("posteam"), "stadium_id", "lat", "lon",
                    F.lit(0).cast("long").alias("home_games"), F.lit(1).alias("franchise_home"))
        )
        played = played.unionByName(home).groupBy("season", "posteam", "stadium_id").agg(
            F.first("lat").alias("lat"), F.first("lon").alias("lon"),
            F.sum("home_games").alias("home_games"),
            F.max("franchise_home").alias("franchise_home"),
        )
    start = Window.partitionBy("season", "posteam").orderBy(
        F.desc("franchise_home"), F.desc("home_games"), "stadium_id")
    return played.withColumn("is_home", F.row_number().over(start) == 1).drop(
        "home_games", "franchise_home")


def week_order_miles(geo: DataFrame, tour_stops: DataFrame) -> DataFrame:
    """Miles of each team-season's trip in week order, from home and back.

    Stops without known coordinates can't be on either route;
    ``unplaced_stops`` counts them.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    home = tour_stops.filter("is_home").select(
        "season", "posteam", F.col("lat").alias("home_lat"), F.col("lon").alias("home_lon"))
    legs = with_legs(stops(geo).filter(located)).join(home, ["season", "posteam"])
    order = F.struct("week", "game_id")
    between = F.coalesce(F.sum(haversine_miles(
        F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))), F.lit(0.0))
    home_leg = haversine_miles(F.col("home_lat"), F.col("home_lon"), F.col("lat"), F.col("lon"))
    miles = legs.withColumn("home_leg", home_leg).groupBy("season", "posteam").agg(
        (between + F.min_by("home_leg", order) + F.max_by("home_leg", order)).alias(
            "week_order_miles"))
    unplaced = stops(geo).groupBy("season", "posteam").agg(
        F.count(F.when(~located | F.col("stadium_id").isNull(), 1)).alias("unplaced_stops"))
    return miles.join(unplaced, ["season", "posteam"])


def shortest_travel_tour(geo: DataFrame, homes: DataFrame | None = None,
                         venues: DataFrame | None = None) -> DataFrame:
    """Per team-season: venue count, shortest closed tour miles and route.

    The route starts and ends at the home venue (see :func:`tour_venues`).

    ``week_order_miles`` is the round trip through the same stops in week
    order; ``unplaced_stops`` counts stops without known coordinates.
    """
    # Ship this module's solver by value, so Python workers need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    places = tour_venues(geo, homes, venues)
    # The venues are few bytes but much work.  Without a number of partitions, Spark would
    # merge them by size and one task would solve all tours.
    tasks = 4 * geo.sparkSession.sparkContext.defaultParallelism
    tours = (places.repartition(tasks, "season", "posteam").groupBy("season", "posteam")
             .applyInPandas(_solve_team, schema=TOUR_SCHEMA))
    return tours.join(week_order_miles(geo, places), ["season", "posteam"], "left")
