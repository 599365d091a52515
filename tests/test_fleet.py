"""Tests that compare fleet planning results with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fareline.fleet import queries
from fareline.fleet.fleet_size import compute_minimum_fleet
from fareline.fleet.stands import place_stands
from fareline.fleet.supply import plan_rebalancing_moves
from fareline.functions.geo import Point
from fareline.operators import grid_regions
from fareline.operators.transport import optimize_moves
from fareline.operators.zone_lookup import ZoneIndex
from fareline.sources.tables import CITY_ZONES_SCHEMA
from tests.builders import make_cell_trip, rows, trip, make_trips_df
from tests.comparison import connect
from tests.network_simplex import optimal_moves

# All of these trips must be filtered out.
INVALID_TRIPS = [
    trip("bad"),
    trip(pickup_longitude=math.nan),
    trip(dropoff_longitude=0.0, dropoff_latitude=0.0),
]


def manhattan_distance(a: tuple, b: tuple) -> int:
    return abs(a[0] - b[0]) + abs(a[1] - b[1])


def max_matching_size(adjacency: list[list[int]]) -> int:
    matching = {}

    def augment(left: int, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in matching or augment(matching[right], visited):
                    matching[right] = left
                    return True
        return False

    return sum(augment(left, set()) for left in range(len(adjacency)))


def test_fleet_size_equals_trip_count_minus_maximum_matching(spark):
    rng, trips, expected = random.Random(5), [], []
    for day_offset in range(120):
        midnight = datetime(2024, 3, 2) + timedelta(day_offset)
        num_cells, num_slots = rng.randint(1, 3), rng.choice([8, 20, 60])
        jitter = rng.choice([[0, 0, 1e-6], [0, 10, 20, 30]])
        trip_specs = [
            (
                midnight
                - timedelta(
                    minutes=5 * rng.randint(1, num_slots), seconds=rng.choice(jitter)
                ),
                rng.choice([5, 5, 10, 25, 60]),
                (rng.randrange(num_cells), 7),
                (rng.randrange(num_cells), 7),
            )
            for _ in range(rng.randint(1, 60))
        ]
        trip_specs += trip_specs[:3]
        adjacency = [
            [
                next_index
                for next_index, (next_start, _, origin, _) in enumerate(trip_specs)
                if origin == destination
                and timedelta(minutes=minutes)
                <= next_start - start
                <= timedelta(minutes=minutes + 30)
            ]
            for start, minutes, _, destination in trip_specs
        ]
        trips += [make_cell_trip(*spec) for spec in trip_specs]
        expected.append(
            (
                trip_specs[0][0].date(),
                len(trip_specs),
                len(trip_specs) - max_matching_size(adjacency),
            )
        )
    too_long_trip = trip(dropoff="2024-01-05 21:05:00.000001")
    assert (
        rows(
            compute_minimum_fleet(
                make_trips_df(spark, [*trips, *INVALID_TRIPS, too_long_trip])
            )
        )
        == expected
    )


def has_negative_cycle(moves: list[tuple]) -> bool:
    """Return whether cyclically reassigning targets among moves would reduce total distance (Floyd-Warshall)."""
    cost_delta = np.array(
        [
            [
                manhattan_distance(source, other_target)
                - manhattan_distance(source, target)
                for _, other_target in moves
            ]
            for source, target in moves
        ]
    )
    for k in range(len(moves)):
        cost_delta = np.minimum(cost_delta, cost_delta[:, k, None] + cost_delta[k])
        if cost_delta.diagonal().min() < 0:
            return True
    return False


def assert_balances_surplus(
    moves: list[tuple], surplus: Counter, max_distance: float
) -> None:
    """Assert that moves go directly from surplus to deficit cells and balance all cells within ``max_distance``."""
    residual = Counter(surplus)
    for *coords, amount in moves:
        source = tuple(coords[:2])
        target = tuple(coords[2:])
        assert amount >= 1 and surplus[source] > 0 > surplus[target]
        residual.update({source: -amount, target: amount})
    assert not any(residual.values())
    assert len({move[:4] for move in moves}) == len(moves)
    assert total_move_distance(moves) <= max_distance


def total_move_distance(moves: list[tuple]) -> int:
    return sum(move[4] * manhattan_distance(move[:2], move[2:]) for move in moves)


def run_optimize_moves(
    spark, groups: list[list[tuple]], **options
) -> list[tuple[list[tuple], Counter]]:
    """Return, for each group of moves, the optimized moves and the surpluses they must balance."""
    input_rows = [
        (group_id, *move) for group_id, moves in enumerate(groups) for move in moves
    ]
    moves_df = spark.createDataFrame(
        input_rows, ["g", "from_x", "from_y", "to_x", "to_y", "amount"]
    )
    results = [([], Counter()) for _ in groups]
    for group_id, *coords, amount in input_rows:
        results[group_id][1][tuple(coords[:2])] += amount
        results[group_id][1][tuple(coords[2:])] -= amount
    for group_id, *move in optimize_moves(moves_df, "g", **options).collect():
        results[group_id][0].append(tuple(move))
    return results


def test_rebalancing_balances_all_cells_within_ten_percent_of_optimal_cost(spark):
    rng = random.Random(9)
    trips = []
    surplus = defaultdict(Counter)
    for hour in range(24):
        width = rng.choice([2, 6, 25, 60])
        for _ in range(rng.choice([1, 10, 300])):
            cluster_offset = rng.choice([0, 0, 0, 70, 3000])
            origin, destination = (
                (cluster_offset + rng.randrange(width), rng.randrange(width) - 9)
                for _ in range(2)
            )
            copies = rng.choice([1, 1, 20])
            trips += [
                make_cell_trip(datetime(2024, 1, 1, hour), 5, origin, destination)
            ] * copies
            if manhattan_distance(origin, destination) <= 50:
                surplus[hour][origin] -= copies
                surplus[hour][destination] += copies

    moves = plan_rebalancing_moves(
        make_trips_df(spark, trips + INVALID_TRIPS)
    ).collect()
    for hour in range(24):
        hourly_moves = [move[1:] for move in moves if move.pickup_hour == hour]
        assert_balances_surplus(
            hourly_moves,
            surplus[hour],
            1.1 * total_move_distance(optimal_moves(surplus[hour])),
        )


def test_rebalancing_meets_cost_bound_on_wide_lattice_of_short_trips(spark):
    origins = [(1003 + 4 * i, 1000 + 8 * j) for i in range(100) for j in range(21)]
    trips = [
        make_cell_trip(datetime(2024, 1, 1, 8), 5, (x, y), (x + 1, y))
        for x, y in origins
    ]
    surplus = Counter(
        {(x + dx, y): delta for x, y in origins for dx, delta in ((0, -1), (1, 1))}
    )
    assert_balances_surplus(
        [
            move[1:]
            for move in plan_rebalancing_moves(make_trips_df(spark, trips)).collect()
        ],
        surplus,
        2310,
    )


def test_zero_tolerance_yields_optimal_moves(spark):
    rng = random.Random(12)
    groups = [
        [(*(rng.randrange(-3, 4) for _ in range(4)), 1) for _ in range(count)]
        for count in (2, 10, 40)
    ]
    for moves, surplus in run_optimize_moves(spark, groups, tolerance=0):
        assert_balances_surplus(
            moves, surplus, total_move_distance(optimal_moves(surplus))
        )
        assert not has_negative_cycle([(move[:2], move[2:4]) for move in moves])


def test_plan_size_estimates_do_not_compound_across_iterations(spark, monkeypatch):
    df_class, estimates = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_size(df):
        checkpointed_df = original_checkpoint(df)
        estimates.append(int(checkpointed_df._jdf.logicalPlan().stats().sizeInBytes()))
        # Each iteration joins at most three tables of unknown size.
        assert estimates[-1] < (2**70) ** 3
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_size)
    detour = [(-9, -9, 9, -9, 5), (9, -9, 9, 9, 5), (9, 9, -9, 9, 5)]
    [(moves, surplus)] = run_optimize_moves(spark, [detour], tolerance=0)
    assert_balances_surplus(moves, surplus, 5 * 18)
    assert len(estimates) >= 8


def test_exact_solver_converges_to_optimum_on_degenerate_inputs():
    rng = random.Random(13)
    for _ in range(1500):
        width, surplus = rng.randint(1, 7), Counter()
        for delta in [1, -1] * rng.randint(1, 20):
            surplus[rng.randrange(width), rng.randrange(width)] += delta
        moves = optimal_moves(surplus)
        assert sum(move[4] for move in moves) == (+surplus).total()
        assert not has_negative_cycle([(move[:2], move[2:4]) for move in moves])


def test_multi_tile_area_is_balanced_at_near_optimal_cost(spark):
    rng, clustered_moves = random.Random(11), []
    for _ in range(4000):
        cluster_offset = rng.choice([0, 150, -333])
        target, source = (
            (
                cluster_offset + int(rng.gauss(0, sigma)),
                int(rng.gauss(0, sigma)) - cluster_offset,
            )
            for sigma in (5, 8)
        )
        clustered_moves.append((*source, *target, 1))
    corners = [(-9, -9), (9, -9), (9, 9), (-9, 9)]
    cycle = [(*corner, *corners[(i + 1) % 4], 1000) for i, corner in enumerate(corners)]
    groups = [clustered_moves, cycle, cycle[:3], [*cycle, (0, 0, 2, 1, 1)]]
    for moves, surplus in run_optimize_moves(
        spark, groups, tolerance=0.05, tile_cells=128
    ):
        assert_balances_surplus(
            moves, surplus, 1.05 * total_move_distance(optimal_moves(surplus))
        )


def test_label_regions_matches_flood_fill(spark):
    rng = random.Random(2)
    cells = {(x, 100 + x % 2) for x in range(-5000, 5000)} | {
        (-180_000, -90_000),
        (180_000, 90_000),
    }
    for corner in (0, 256, 4096, 65536):
        cells |= {
            (corner + rng.randrange(-20, 20), corner + rng.randrange(-20, 20))
            for _ in range(750)
        }

    region_by_cell = {}
    for min_cell in sorted(cells):
        stack = [min_cell]
        while stack:
            x, y = cell = stack.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = min_cell
                stack += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    labelled_df = grid_regions.label_regions(
        spark.createDataFrame(sorted(cells), "x long, y long"), "x", "y"
    )
    assert rows(labelled_df) == sorted(
        (*cell, *min_cell) for cell, min_cell in region_by_cell.items()
    )


def ring_contains(ring: list[tuple[int, int]], x: int, y: int) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if (
            cross == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return True
        inside ^= (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1)
    return inside


@pytest.mark.parametrize("max_broadcast_edges", [0, 1000])
def test_zone_lookup_returns_lowest_containing_zone_id(spark, max_broadcast_edges):
    rng = random.Random(4)
    rings = [
        [
            (x + rng.randrange(24), y + rng.randrange(24))
            for _ in range(rng.randint(3, 9))
        ]
        for x, y in [(rng.randrange(-30, 6), rng.randrange(1, 36)) for _ in range(15)]
    ]
    zones = [
        (zone_id, None, [(x / 64, y / 64) for x, y in ring])
        for zone_id, ring in enumerate(rings)
    ]
    index = ZoneIndex.build(
        spark.createDataFrame(zones, CITY_ZONES_SCHEMA), max_broadcast_edges
    )

    grid = [(x, y) for x in range(-32, 32) for y in range(1, 62)]
    points_df = spark.createDataFrame(grid, "x int, y int")
    located_df = index.locate(
        points_df, Point(points_df["x"] / 64, points_df["y"] / 64), "zone"
    )
    expected_zones = [
        next((n for n, ring in enumerate(rings) if ring_contains(ring, x, y)), None)
        for x, y in grid
    ]
    assert rows(located_df) == [
        (*point, zone) for point, zone in zip(grid, expected_zones)
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "large_dir"])
def test_stand_metrics_are_exact_and_beat_busiest_cell_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_pickups = connect(data_dir).sql(
        "SELECT pickup_longitude AS x, pickup_latitude AS y FROM trip_records "
        "WHERE abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)"
    )
    points = valid_pickups.df().to_numpy()
    points = points[(abs(points - np.median(points, axis=0)) <= 0.25).all(axis=1)]

    stands = np.array(rows(queries.pickup_stand_clusters(spark, data_dir)))
    squared_distances = ((points[:, None] - stands[:, 1:3]) ** 2).sum(axis=2)
    assert stands[:, 0].tolist() == list(range(1, 21))
    assert stands[:, 1:3].tolist() == sorted(stands[:, 1:3].tolist())
    assert (
        stands[:, 3].tolist() == np.bincount(squared_distances.argmin(axis=1)).tolist()
    )
    assert stands[:, 4] == pytest.approx(
        np.bincount(squared_distances.argmin(axis=1), squared_distances.min(axis=1))
    )

    busiest_cells = np.array(
        [
            cell
            for cell, _ in Counter(map(tuple, np.floor(points * 100))).most_common(20)
        ]
    )
    assert (
        stands[:, 4].sum()
        <= 0.3
        * ((points[:, None] - (busiest_cells + 0.5) / 100) ** 2)
        .sum(axis=2)
        .min(axis=1)
        .sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 7, 25])
def test_points_millimetres_apart_get_separate_stands(spark, distinct_points):
    trips = [trip(pickup_longitude=10 + i * 1e-8) for i in range(distinct_points)] * 2
    stands_df = place_stands(
        make_trips_df(
            spark,
            [*trips, trip(pickup_longitude=math.nan), trip(pickup_longitude=11.0)],
        )
    )
    pickup_counts = [stand.pickups for stand in stands_df.collect()]
    assert (len(pickup_counts), sum(pickup_counts)) == (
        min(distinct_points, 20),
        len(trips),
    )


def test_single_stand_is_placed_at_pickup_nearest_to_centroid(spark):
    trips = [
        trip(pickup_longitude=longitude)
        for longitude in (10.0, 10.01, 10.05, 10.06, 10.06, 10.06)
    ]
    assert rows(
        place_stands(make_trips_df(spark, trips), stands=1), "longitude", "pickups"
    ) == [(10.05, 6)]
