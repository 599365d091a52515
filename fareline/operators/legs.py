"""Merge consecutive legs on a grid into direct moves without increasing the total distance."""

import functools
import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    floor,
    isnull,
    least,
    lit,
    stack,
    when,
    xxhash64,
)

from fareline.session import checkpoint, checkpoint_and_reset_stats

ENDPOINT_COLUMNS = ("from_x", "from_y", "to_x", "to_y")

_LEG_COLUMNS = ("group", *ENDPOINT_COLUMNS, "amount")


def merge_legs(legs: DataFrame, tile_cells: int) -> DataFrame:
    """Merge ``legs`` (``group``, ``ENDPOINT_COLUMNS``, ``amount``) into equivalent moves with no transshipment cells.

    A transshipment cell both sends and receives. Each pass assigns every leg to the tile of one of its transshipment
    cells and merges the connected legs within each tile. Tile priorities are reseeded on every pass, so some tiles
    receive all of their legs and are fully resolved.
    """
    schema = ", ".join(f"{name} bigint" for name in _LEG_COLUMNS)
    direct_dfs = []
    legs = legs.withColumns({"from_stopover": lit(True), "to_stopover": lit(True)})
    for seed in itertools.count():
        tiled_df = legs.withColumn(
            "tile",
            least(
                *(_tile_rank(endpoint, tile_cells, seed) for endpoint in ("from", "to"))
            ),
        )
        partitioned_df = tiled_df.repartition(
            legs.sparkSession.sparkContext.defaultParallelism, "group", "tile"
        )
        merged_df = checkpoint_and_reset_stats(
            partitioned_df.groupBy("group", "tile").applyInArrow(
                _merge_legs_in_tile, schema
            )
        )
        flagged_df = checkpoint(_flag_transshipment_cells(merged_df))
        is_direct = isnull("from_stopover") & isnull("to_stopover")
        direct_dfs.append(flagged_df.filter(is_direct))
        legs = flagged_df.filter(~is_direct)
        if legs.isEmpty():
            break
    return (
        functools.reduce(DataFrame.union, direct_dfs)
        .groupBy("group", *ENDPOINT_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )


def _tile_rank(endpoint: str, tile_cells: int, seed: int) -> Column:
    tile = (floor(col(f"{endpoint}_{axis}") / tile_cells) for axis in ("x", "y"))
    return when(col(f"{endpoint}_stopover"), xxhash64(lit(seed), *tile))


def _flag_transshipment_cells(legs: DataFrame) -> DataFrame:
    """Add ``from_stopover`` and ``to_stopover``: true if that cell both sends and receives, otherwise null."""
    endpoints = legs.select(
        "group",
        stack(
            lit(2), *ENDPOINT_COLUMNS[:2], lit(1), *ENDPOINT_COLUMNS[2:], lit(2)
        ).alias("x", "y", "role"),
    )
    transshipment_cells = (
        endpoints.groupBy("group", "x", "y")
        .agg((bit_or("role") == 3).alias("both"))
        .filter("both")
    )
    for endpoint in ("from", "to"):
        join_keys = ["group", f"{endpoint}_x", f"{endpoint}_y"]
        legs = legs.join(
            transshipment_cells.toDF(*join_keys, f"{endpoint}_stopover"),
            join_keys,
            "left",
        )
    return legs


def _merge_legs_in_tile(legs: pa.Table) -> pa.Table:
    """For each cell, replace pairs of incoming and outgoing legs with direct legs that bypass the cell."""
    outgoing = defaultdict(Counter)
    incoming = defaultdict(Counter)

    def add_flow(source: tuple, target: tuple, amount: int) -> None:
        outgoing[source][target] += amount
        incoming[target][source] += amount
        if source == target or not outgoing[source][target]:
            del outgoing[source][target], incoming[target][source]

    for from_x, from_y, to_x, to_y, amount in sorted(
        zip(*(legs[name].to_pylist() for name in _LEG_COLUMNS[1:]))
    ):
        add_flow((from_x, from_y), (to_x, to_y), amount)
    for cell in list(outgoing):
        while incoming[cell] and outgoing[cell]:
            source, target = next(iter(incoming[cell])), next(iter(outgoing[cell]))
            amount = min(incoming[cell][source], outgoing[cell][target])
            add_flow(source, cell, -amount)
            add_flow(cell, target, -amount)
            add_flow(source, target, amount)
    group = legs["group"][0].as_py()
    moves = [
        (group, *source, *target, n)
        for source, targets in outgoing.items()
        for target, n in targets.items()
    ]
    return pa.table(
        list(np.array(moves, np.int64).reshape(-1, len(_LEG_COLUMNS)).T),
        list(_LEG_COLUMNS),
    )
