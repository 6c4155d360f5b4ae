"""Distributed exponentiation of a square matrix stored as dense tiles. All-zero tiles are omitted."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tillstar.storage import materialize

TILE_SIZE = 256
_TILE_SCHEMA = "down bigint, across bigint, cells array<double>"


def square_matrix_repeatedly(
    entries: DataFrame, times: int, width: int = TILE_SIZE
) -> DataFrame:
    """Raise a matrix to the power ``2 ** times``. ``entries`` has 0-based ``row`` and ``column``, plus ``value``."""

    def to_tile(key: tuple[pa.Scalar, ...], cells: np.ndarray) -> pa.Table:
        return pa.table(
            {"down": [key[0]], "across": [key[1]], "cells": [cells.ravel()]}
        )

    def build_dense_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return to_tile(
            key,
            np.bincount(
                group["place"].to_numpy(), group["value"].to_numpy(), width * width
            ),
        )

    def multiply_tiles(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        operands = group.select(["left", "right"]).columns
        left, right = (
            (tile.values.to_numpy().reshape(width, width) for tile in column)
            for column in operands
        )
        return to_tile(key, sum(map(np.matmul, left, right)))

    tiled_entries = entries.selectExpr(
        f"row DIV {width} AS down",
        f"column DIV {width} AS across",
        f"row % {width} * {width} + column % {width} AS place",
        "value",
    )
    tiles = materialize(
        tiled_entries.groupBy("down", "across").applyInArrow(
            build_dense_tile, _TILE_SCHEMA
        )
    )
    for _ in range(times):
        tile_pairs = tiles.toDF("down", "between", "left").join(
            tiles.toDF("between", "across", "right"), "between"
        )
        tiles = materialize(
            tile_pairs.groupBy("down", "across").applyInArrow(
                multiply_tiles, _TILE_SCHEMA
            )
        )
    cells = tiles.select(
        "down", "across", posexplode("cells").alias("place", "value")
    ).where("value != 0")
    return cells.selectExpr(
        f"down * {width} + place DIV {width} AS row",
        f"across * {width} + place % {width} AS column",
        "value",
    )
