"""Connected-component labelling of grid cells.

Label propagation would need one shuffle per cell in the longest path. Instead, regions are merged hierarchically: first
within tiles of 256 by 256 cells, then across their boundaries within tiles sixteen times as wide, and so on. A task
only processes the edges of one tile at a time, and a grid a million cells wide takes at most four passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
    when,
)

from fareline.session import checkpoint

# Log2 of the tile width for each pass. The last tile covers the whole grid.
TILE_BITS = (8, 12, 16, 20)

_GRID_BITS = TILE_BITS[-1]
_ORIGIN = 1 << (_GRID_BITS - 1)


def label_regions(cells_df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add ``region_x`` and ``region_y``: the minimum cell, by x and then y, of each cell's connected component.

    Cells must be distinct and within half a million of the origin. They are adjacent if they share a side or a corner
    (8-connectivity). ``cells_df`` is evaluated several times, so it should be cheap to compute or checkpointed.
    """
    labelled_df = cells_df.withColumn("region", _encode_cell_id(col(x_col), col(y_col)))
    edges_df = checkpoint(
        _build_adjacency_edges(labelled_df.select(col("region").alias("square")))
    )
    for (bits,) in sorted(edges_df.select("bits").distinct().collect()):
        tile_keys = [
            shiftright(axis, bits).alias(name)
            for axis, name in zip(_decode_cell_id("square"), ("column", "row"))
        ]
        tile_edges_df = edges_df.filter(col("bits") <= bits).select(
            *tile_keys, "one", "other"
        )
        label_map_df = checkpoint(
            tile_edges_df.groupBy("column", "row").applyInArrow(
                _merge, "label long, lowest long"
            )
        )
        labelled_df = _relabel(labelled_df, "region", label_map_df)
        edges_df = _relabel(
            _relabel(edges_df.filter(col("bits") > bits), "one", label_map_df),
            "other",
            label_map_df,
        )

    region_x, region_y = (axis - _ORIGIN for axis in _decode_cell_id("region"))
    return labelled_df.select(
        *cells_df.columns, region_x.alias("region_x"), region_y.alias("region_y")
    )


def _encode_cell_id(x: Column, y: Column) -> Column:
    """Pack cell coordinates into a single ID that sorts by x and then y."""
    return shiftleft(x.cast("long") + _ORIGIN, _GRID_BITS) + y + _ORIGIN


def _decode_cell_id(id_col: str) -> tuple[Column, Column]:
    return shiftright(id_col, _GRID_BITS), col(id_col).bitwiseAND((1 << _GRID_BITS) - 1)


def _build_adjacency_edges(cells_df: DataFrame) -> DataFrame:
    """Return one edge per adjacent pair, with its endpoint labels and the ``bits`` of the smallest enclosing tile."""
    x_stride = 1 << _GRID_BITS
    neighbour_offsets = explode(lit([1, x_stride - 1, x_stride, x_stride + 1]))
    pairs_df = (
        cells_df.withColumn("step", neighbour_offsets)
        .select("square", (col("square") + col("step")).alias("other"))
        .join(cells_df.withColumnRenamed("square", "other"), "other", "left_semi")
    )
    (x, y), (other_x, other_y) = _decode_cell_id("square"), _decode_cell_id("other")
    differing_bits = x.bitwiseXOR(other_x).bitwiseOR(y.bitwiseXOR(other_y))
    tile_bits = coalesce(
        *(when(differing_bits < 1 << bits, bits) for bits in TILE_BITS)
    )
    return pairs_df.select(
        "square", tile_bits.alias("bits"), col("square").alias("one"), "other"
    )


def _relabel(df: DataFrame, label_col: str, label_map_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        label_map_df.withColumnRenamed("label", label_col), label_col, "left"
    )
    return joined_df.withColumn(label_col, coalesce("lowest", label_col)).drop("lowest")


def _merge(edges: pa.Table) -> pa.Table:
    """Run union-find on the edges of one tile, mapping each label to the minimum label in its component."""
    labels, endpoints = np.unique(
        np.concatenate([edges["one"], edges["other"]]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"label": labels, "lowest": labels[root]})
