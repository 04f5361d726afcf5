"""Compute the exact median of each point's neighbours without materializing neighbour pairs as rows.

For each grid cell, candidate neighbours (sites) are packed into a *block* sorted by value, and the cell's own
points (probes) into a *tile*. A NumPy kernel evaluates one tile against one block. Both are bounded in size, so a
dense cell has many of each. Its blocks are then range-partitioned by value and scanned twice: the first scan counts
each point's neighbours per block to locate the block containing the median, and the second extracts the median.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from obslake.functions.geo import EARTH_RADIUS_KM
from obslake.operators.spatial import (
    CELL_COLUMN,
    with_grid_cell,
    explode_to_nearby_cells,
)
from obslake.schema import LOCATION
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 1_024


def compute_neighbour_medians(
    points: DataFrame,
    value_col: str,
    radius_km: float,
    on: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``neighbours`` count and their ``median`` value for each point with neighbours within ``radius_km``.

    Neighbours must also match on the ``on`` columns. ``points`` must be unique by location and ``on``, have no
    nulls in ``value_col``, and be cheap to read several times.
    """
    keys = [CELL_COLUMN, *on]
    points = points.select(*LOCATION, *on, col(value_col).alias("value"))
    probes = with_grid_cell(points, radius_km).withColumn("tilt", lit(0))
    sites = explode_to_nearby_cells(points, radius_km, LOCATION)
    dense_cells = (
        sites.groupBy(*keys)
        .agg(ceil(F.count("*") / block_size).alias("tiles"))
        .where("tiles > 1")
    )
    if dense_cells.isEmpty():
        middle_values = _single_block_middle_values(probes, sites, keys, radius_km)
    else:
        sparse_dfs = (df.join(dense_cells, keys, "left_anti") for df in (probes, sites))
        dense_dfs = (df.join(dense_cells, keys) for df in (probes, sites))
        middle_values = _single_block_middle_values(*sparse_dfs, keys, radius_km)
        middle_values = middle_values.unionByName(
            _multi_block_middle_values(*dense_dfs, keys, radius_km, block_size)
        )
    return middle_values.where("neighbours > 0").select(
        *LOCATION,
        *on,
        col("value").alias(value_col),
        "neighbours",
        expr("(low + high) / 2 AS median"),
    )


def _single_block_middle_values(
    probes: DataFrame, sites: DataFrame, keys: list[str], radius_km: float
) -> DataFrame:
    return _scan_blocks(probes, _pack_sites(sites, keys), keys, radius_km).drop("tilt")


def _multi_block_middle_values(
    probes: DataFrame,
    sites: DataFrame,
    keys: list[str],
    radius_km: float,
    block_size: int,
) -> DataFrame:
    block_keys = [*keys, "block"]
    sorted_sites = sites.orderBy(*keys, "value", *LOCATION)
    sorted_sites = sorted_sites.withColumn(
        "block", expr(f"monotonically_increasing_id() DIV {block_size}")
    )
    blocks = materialize(_pack_sites(sorted_sites, block_keys), "blocks")

    tiled_probes = probes.withColumn("tile", pmod(xxhash64(*LOCATION), "tiles")).drop(
        "tiles"
    )
    counts = _scan_blocks(
        tiled_probes.join(blocks.select(*block_keys), keys),
        blocks,
        block_keys,
        radius_km,
        tile=["tile"],
    )
    point_window = Window.partitionBy(*keys, *LOCATION)
    median_blocks = (
        counts.where("neighbours > 0")
        .withColumn("total", F.sum("neighbours").over(point_window))
        .withColumn("through", F.sum("neighbours").over(point_window.orderBy("block")))
        .withColumn("tilt", expr("(total - through) - (through - neighbours)"))
        .where("abs(tilt) <= neighbours")
        .select(*tiled_probes.columns, "block", "total")
    )
    return (
        _scan_blocks(
            median_blocks, blocks, block_keys, radius_km, tile=["tile"]
        ).groupBy(*keys, *LOCATION, "value")
        # The kernel returns NaN for a middle value in another block. Spark sorts NaN highest, so min() skips it.
        .agg(
            F.max("total").alias("neighbours"),
            F.min("low").alias("low"),
            F.min("high").alias("high"),
        )
    )


def _pack_sites(sites: DataFrame, keys: list[str]) -> DataFrame:
    """Collect sites into one row per block, sorted by value. Callers must ensure no block exceeds the block size."""
    return sites.groupBy(*keys).agg(
        sort_array(collect_list(struct("value", *LOCATION))).alias("sites")
    )


def _scan_blocks(
    probes: DataFrame,
    blocks: DataFrame,
    keys: list[str],
    radius_km: float,
    tile: Sequence[str] = (),
) -> DataFrame:
    """Compute each probe's ``neighbours`` count within a block, and their ``low`` and ``high`` middle values.

    ``tilt`` offsets the median rank: it is the probe's neighbour count in later blocks minus that in earlier blocks.
    """
    min_cosine = math.cos(radius_km / EARTH_RADIUS_KM)

    @pandas_udf("neighbours array<bigint>, low array<double>, high array<double>")
    def scan_tiles(tiles: pd.DataFrame) -> pd.DataFrame:
        results = [
            _compute_middle_values(min_cosine, *arrays)
            for arrays in tiles.itertuples(index=False)
        ]
        return pd.DataFrame(results, columns=["neighbours", "low", "high"])

    probe_cols = probes.drop(*keys, *tile).columns
    udf_input = expr(
        "struct(probes.latitude, probes.longitude, probes.tilt, "
        "sites.latitude AS site_latitude, sites.longitude AS site_longitude, sites.value)"
    )
    return (
        probes.groupBy(*keys, *tile)
        .agg(collect_list(struct(*probe_cols)).alias("probes"))
        .join(blocks, keys)
        .select(*keys, *tile, "probes", scan_tiles(udf_input).alias("found"))
        .selectExpr(
            *keys,
            *tile,
            "inline(arrays_zip(probes, found.neighbours, found.low, found.high))",
        )
        .select(*keys, *tile, "probes.*", "neighbours", "low", "high")
    )


def _compute_middle_values(
    min_cosine, latitude, longitude, tilt, site_latitude, site_longitude, values
) -> tuple:
    is_neighbour = (
        _to_unit_vectors(latitude, longitude)
        @ _to_unit_vectors(site_latitude, site_longitude).T
        >= min_cosine
    )
    is_neighbour &= (latitude[:, None] != site_latitude) | (
        longitude[:, None] != site_longitude
    )
    running_count = is_neighbour.cumsum(axis=1, dtype=np.int32)
    count = running_count[:, -1].astype(np.int64)
    low, high = (
        np.where(
            (rank >= 0) & (rank < count),
            values[(running_count > rank[:, None]).argmax(axis=1)],
            np.nan,
        )
        for rank in ((count + tilt - 1) // 2, (count + tilt) // 2)
    )
    return count, low, high


def _to_unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
