"""Approximate optimal transport between grid cells under Manhattan distance.

Moves are represented as a flow between adjacent cells. In each pass, every tile receives a halo of surrounding cells,
reduces the cost of its part of the flow and updates a dual price for each cell. If the prices of adjacent cells differ
by at most 1, the sum of surplus times price is a lower bound on the cost of any plan. A group has converged once its
flow cost is within the tolerance of that bound.

A task holds one tile in memory, regardless of the size of the area or the amounts. A larger area only takes more passes.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    stack,
    try_divide,
    when,
)

from fareline.operators import flow_stencil
from fareline.operators.legs import ENDPOINT_COLUMNS, merge_legs
from fareline.session import broadcast_if_small, checkpoint_and_reset_stats

DEFAULT_TOLERANCE = 0.1
TILE_CELLS = 256

# Halo width around each tile. A tile can run almost this many stencil steps before it needs a halo exchange.
_HALO_CELLS = 64
_STEPS_PER_PASS = _HALO_CELLS - 2

_STATE_COLUMNS = (
    "base_east",
    "base_north",
    "pull_east",
    "pull_north",
    "offer_east",
    "offer_north",
    "swirl",
    "price",
)
_RESULT_COLUMNS = ("east", "north", "surplus", "level_price", "steepness")


def optimize_moves(
    moves: DataFrame,
    group_col: str,
    tolerance: float = DEFAULT_TOLERANCE,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return near-optimal moves with the same net effect on every cell, per value of the integer column ``group_col``.

    A move transfers an integer ``amount`` from ``from_x``, ``from_y`` to ``to_x``, ``to_y``. The total distance of the
    result is guaranteed to be within a relative ``tolerance`` of the optimum, and no cell both sends and receives.
    """
    if tolerance < 0:
        raise ValueError("The tolerance must not be negative")
    cells = _moves_to_grid_flows(moves.withColumnRenamed(group_col, "group"))
    steps = 0
    converged_flows = []
    while True:
        cells = checkpoint_and_reset_stats(_run_tile_pass(cells, tile_cells, steps))
        convergence_df = broadcast_if_small(_check_convergence(cells, tolerance))
        cells = cells.drop("flow_scale").join(convergence_df, "group")
        num_converged, num_pending = convergence_df.agg(
            count_if("finished"), count_if(~col("finished"))
        ).first()
        # Keep passes in which no group converges out of the result's query plan, so their checkpoints can be released.
        if num_converged or not num_pending:
            converged_flows.append(
                cells.filter("finished").select("group", "x", "y", "east", "north")
            )
        if not num_pending:
            break
        cells = cells.filter(~col("finished"))
        steps = _STEPS_PER_PASS
    return merge_legs(
        _flows_to_legs(functools.reduce(DataFrame.union, converged_flows)), tile_cells
    ).withColumnRenamed("group", group_col)


def _moves_to_grid_flows(moves: DataFrame) -> DataFrame:
    """Compute each cell's net eastward and northward flow, routing every move along the x axis first."""
    from_x, from_y, to_x, to_y = ENDPOINT_COLUMNS
    axis_segments = stack(
        lit(2), lit(True), from_y, from_x, to_x, lit(False), to_x, from_y, to_y
    )
    segments_df = moves.select(
        "group", "amount", axis_segments.alias("along_x", "line", "start", "end")
    )
    along_x = col("along_x")
    start = col("start")
    end = col("end")
    net_flows = (
        segments_df.filter(start != end)
        .groupBy(
            "group",
            along_x,
            "line",
            least(start, end).alias("low"),
            greatest(start, end).alias("high"),
        )
        .agg(F.sum(signum(end - start) * col("amount")).alias("flow"))
        .withColumn("at", explode(sequence("low", col("high") - 1)))
    )
    x, y = (
        when(along_x, col(if_x)).otherwise(col(if_y))
        for if_x, if_y in (("at", "line"), ("line", "at"))
    )
    return net_flows.groupBy("group", x.alias("x"), y.alias("y")).agg(
        F.sum(col("flow") * along_x.cast("int")).alias("base_east"),
        F.sum(col("flow") * (~along_x).cast("int")).alias("base_north"),
        *(lit(0.0).alias(name) for name in _STATE_COLUMNS[2:]),
        *(lit(np.inf).alias(name) for name in ("flow_scale", "surplus_scale")),
    )


def _run_tile_pass(cells: DataFrame, tile_cells: int, steps: int) -> DataFrame:
    def optimize_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, *tile = (part.as_py() for part in key)
        coords = np.stack([table["x"], table["y"]], axis=1)
        tile_origin = np.array(tile) * tile_cells
        halo_origin = np.maximum(coords.min(axis=0), tile_origin) - _HALO_CELLS
        shape = (
            np.minimum(coords.max(axis=0) + 1, tile_origin + tile_cells)
            + _HALO_CELLS
            - halo_origin
        )
        state = np.zeros((len(_STATE_COLUMNS), *shape))
        base_flow, flow_dual, price_dual, (circulation, price) = np.split(state, 4)
        circulation[:] = np.nan
        state[:, *(coords - halo_origin).T] = [table[name] for name in _STATE_COLUMNS]

        flow_scale = table["flow_scale"][0].as_py()
        surplus = flow_stencil.net_outflow(base_flow)
        lipschitz_price = flow_stencil.enforce_lipschitz(price, steps)
        flow_stencil.update_dual_prices(
            surplus, price, price_dual, table["surplus_scale"][0].as_py(), steps
        )
        flow = flow_stencil.optimise_circulation(
            base_flow, circulation, flow_dual, flow_scale, steps
        )
        fields = np.stack(
            [
                *state,
                *flow,
                surplus,
                lipschitz_price,
                np.abs(flow_stencil.edge_differences(lipschitz_price)).max(axis=0),
            ]
        )

        # Keep all cells in the flow's bounding box active, so later passes can reroute the flow through them.
        active = np.argwhere(fields.any(axis=0) | _bounding_box(flow.any(axis=0)))
        active = active[((active + halo_origin) // tile_cells == tile).all(axis=1)]
        columns = [
            np.full(len(active), group),
            *(active + halo_origin).T,
            np.full(len(active), flow_scale),
            *fields[:, *active.T],
        ]
        return pa.table(
            columns,
            ["group", "x", "y", "flow_scale", *_STATE_COLUMNS, *_RESULT_COLUMNS],
        )

    for axis in ("x", "y"):
        tile_bounds = (
            floor((col(axis) + offset) / tile_cells)
            for offset in (-_HALO_CELLS, _HALO_CELLS)
        )
        cells = cells.withColumn(f"tile_{axis}", explode(sequence(*tile_bounds)))
    tile_keys = ["group", "tile_x", "tile_y"]
    cells = cells.select(
        *tile_keys, "x", "y", "flow_scale", "surplus_scale", *_STATE_COLUMNS
    )
    value_schema = ", ".join(
        f"{name} double" for name in ("flow_scale", *_STATE_COLUMNS, *_RESULT_COLUMNS)
    )
    # Tiles are small but CPU-intensive, so repartition explicitly to prevent size-based partition coalescing.
    partitioned_df = cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *tile_keys
    )
    return partitioned_df.groupBy(*tile_keys).applyInArrow(
        optimize_tile, f"group bigint, x bigint, y bigint, {value_schema}"
    )


def _bounding_box(mask: np.ndarray) -> np.ndarray:
    rows, columns = (
        np.cumsum(occupied) * np.cumsum(occupied[::-1])[::-1] > 0
        for occupied in (mask.any(1), mask.any(0))
    )
    return rows[:, None] & columns


def _check_convergence(cells: DataFrame, tolerance: float) -> DataFrame:
    """Return each group's ``finished`` flag and the scales for its next pass. Scales never increase, so they converge."""

    def self_weighted_mean(magnitudes: Column) -> Column:
        return coalesce(
            try_divide(F.sum(magnitudes * magnitudes), F.sum(magnitudes)), lit(1.0)
        )

    cost = F.abs("east") + F.abs("north")
    dual_bound = F.sum(col("surplus") * col("level_price")) / greatest(
        F.max("steepness"), lit(1.0)
    )
    # The optimal cost is an integer, and every unit of surplus must move at least one cell.
    lower_bound = greatest(ceil(dual_bound * (1 - 1e-9)), F.sum(F.abs("surplus")) / 2)
    return cells.groupBy("group").agg(
        ((F.sum(cost) <= (1 + tolerance) * lower_bound) | (lower_bound == 0)).alias(
            "finished"
        ),
        least(
            F.min("flow_scale"),
            self_weighted_mean(greatest(F.abs("east"), F.abs("north"))),
        ).alias("flow_scale"),
        self_weighted_mean(F.abs("surplus")).alias("surplus_scale"),
    )


def _flows_to_legs(flows: DataFrame) -> DataFrame:
    x, y, east, north = map(col, ("x", "y", "east", "north"))
    directed_edges = (
        (x, y, x + 1, y, east),
        (x + 1, y, x, y, -east),
        (x, y, x, y + 1, north),
        (x, y + 1, x, y, -north),
    )
    legs = flows.select(
        "group",
        stack(lit(4), *sum(directed_edges, ())).alias(*ENDPOINT_COLUMNS, "amount"),
    )
    return legs.filter(col("amount") > 0).withColumn(
        "amount", col("amount").cast("long")
    )
