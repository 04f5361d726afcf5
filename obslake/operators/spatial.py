"""Exact great-circle distance searches, implemented as equi-joins on grid cells.

All inputs must have valid ``latitude`` and ``longitude`` values. Points are first aggregated into small clusters
called *patches*, whose number per region is bounded regardless of point density. A search descends into smaller
patches, and finally individual points, only when a patch's distance bounds are inconclusive.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
    xxhash64,
)

from obslake.functions.geo import (
    CELL_STRIDES,
    EARTH_RADIUS_KM,
    MIN_CELL_SIZE_KM,
    cell,
    distance_km,
    cell_size_for_distance,
)
from obslake.operators.components import connected_components
from obslake.schema import LOCATION
from obslake.sources.scratch import materialize

SITE_COLUMNS = ("site_latitude", "site_longitude")
CELL_COLUMN = "_cell"
POINTS_PER_PATCH = 64
PROBES_PER_SALT = 4_096

# Maximum patch diameter as a fraction of the search radius (top level) or of the parent patch (lower levels).
_PATCH_SIZE_RATIO = 1 / 8
# Pads distance bounds to absorb floating-point error.
_MARGIN_KM = 1e-6
_CUBE_CORNERS = [
    sum(corner)
    for corner in itertools.product(*((0, stride) for stride in CELL_STRIDES))
]


def with_grid_cell(points: DataFrame, km: float) -> DataFrame:
    """Add each point's grid cell for a search of radius ``km``."""
    return points.withColumn(CELL_COLUMN, cell(*LOCATION, 2 * (km + _MARGIN_KM)))


def explode_to_nearby_cells(
    points: DataFrame, km: float, coordinate_cols: Sequence[str]
) -> DataFrame:
    """Replicate each point to the cells within ``km``, so a cell join matches each point in range exactly once.

    Cells are cubes twice as wide as the radius, so a point's search area overlaps at most eight of them.
    """
    radius_km = km + _MARGIN_KM
    cells_df = points.withColumn(
        CELL_COLUMN, cell(*coordinate_cols, 2 * radius_km, shift_km=-radius_km)
    )
    cells_df = cells_df.withColumn("_corner", explode(lit(_CUBE_CORNERS)))
    return cells_df.withColumn(CELL_COLUMN, col(CELL_COLUMN) + col("_corner")).drop(
        "_corner"
    )


def find_nearest_site(
    probes: DataFrame,
    sites: DataFrame,
    km: float,
    probes_per_lane: int = PROBES_PER_SALT,
) -> DataFrame:
    """Return the nearest site and its ``distance_km`` for each distinct probe location with a site within ``km``.

    Site columns are prefixed with ``site_``. Ties are broken by lowest latitude, then longitude. Cells with many
    probes are salted (the ``lane`` column) to spread them across tasks. ``sites`` is read several times.
    """
    top_level, *finer_levels = _subdivide_patches(
        sites.withColumn("patch", lit("")), km
    )
    radius_km = km * (1 + _PATCH_SIZE_RATIO)
    probes = with_grid_cell(probes.select(*LOCATION).distinct(), radius_km)
    salt_counts = probes.groupBy(CELL_COLUMN).agg(
        ceil(count("*") / probes_per_lane).alias("lanes")
    )
    probes = probes.join(salt_counts, CELL_COLUMN).withColumn(
        "lane", pmod(xxhash64(*LOCATION), "lanes")
    )
    patches = explode_to_nearby_cells(
        _prefix_site_columns(top_level), radius_km, SITE_COLUMNS
    ).join(salt_counts, CELL_COLUMN)
    patches = patches.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    candidates = probes.join(patches, [CELL_COLUMN, "lane", "lanes"])

    # The distance to the closest patch anchor is an upper bound for the nearest site, which prunes most patches.
    upper_bound = F.min("distance_km").over(Window.partitionBy(*LOCATION))
    lower_bound = expr("distance_km - site_extent_km")
    for level in finer_levels:
        remaining_patches = (
            _with_distance(candidates)
            .filter(lower_bound <= km)
            .withColumn("bound_km", upper_bound)
            .filter(lower_bound <= col("bound_km"))
            .selectExpr(*LOCATION, "site_patch AS site_parent")
        )
        candidates = remaining_patches.join(_prefix_site_columns(level), "site_parent")
    attribute_cols = _prefix_site_columns(sites.drop(*LOCATION)).columns
    return (
        _with_distance(candidates)
        .filter(col("distance_km") <= km)
        .groupBy(*LOCATION)
        .agg(
            F.min(struct("distance_km", *SITE_COLUMNS, *attribute_cols)).alias(
                "nearest"
            )
        )
        .select(*LOCATION, "nearest.*")
    )


def with_clique(points: DataFrame, km: float, step: str | None = None) -> DataFrame:
    """Add a ``clique`` ID from the optional ``step`` and a cell whose points are all within ``km`` of each other."""
    key_parts = [cell(*LOCATION, cell_size_for_distance(km)), *([step] if step else [])]
    return points.withColumn("clique", concat_ws("@", *key_parts))


def with_connected_component(
    cliques: DataFrame, points: DataFrame, km: float, step: str | None = None
) -> DataFrame:
    """Add the connected component ID as ``group`` to ``cliques``, which has one row per clique.

    Two points share an edge if they are at most ``km`` apart and their integer ``step``, if given, differs by at
    most one. ``points`` must come from :func:`with_clique` and is read several times.
    """
    components = connected_components(_find_clique_edges(points, km, step)).toDF(
        "clique", "group"
    )
    return cliques.join(components, "clique", "left").withColumn(
        "group", coalesce("group", "clique")
    )


def grid_points_within(points: DataFrame, km: float, spacing: float) -> DataFrame:
    """Pair each point with every regular grid node (``grid_lat``, ``grid_lon``) within ``km``.

    Nodes are generated from the point's bounding box, so no join or grid table is needed.
    ``spacing`` is in degrees and must divide 90.
    """
    steps_to_pole = round(90 / spacing)
    if not math.isclose(steps_to_pole * spacing, 90):
        raise ValueError("the grid spacing must divide 90 degrees")
    angle = (km + _MARGIN_KM) / EARTH_RADIUS_KM
    latitude = col("latitude")
    longitude = col("longitude")
    south = greatest(
        ceil((latitude - math.degrees(angle)) / spacing), lit(-steps_to_pole)
    )
    north = least(floor((latitude + math.degrees(angle)) / spacing), lit(steps_to_pole))
    half_width = degrees(asin(math.sin(angle) / cos(radians(latitude))))
    reaches_pole = F.abs(latitude) + math.degrees(angle) >= 90 - 1e-9
    west = when(reaches_pole, -2 * steps_to_pole).otherwise(
        ceil((longitude - half_width) / spacing)
    )
    east = when(reaches_pole, 2 * steps_to_pole - 1).otherwise(
        floor((longitude + half_width) / spacing)
    )
    wrapped_index = (
        pmod(col("_column") + 2 * steps_to_pole, 4 * steps_to_pole) - 2 * steps_to_pole
    )
    return (
        points.withColumn("_columns", when(west <= east, sequence(west, east)))
        .withColumn("_row", explode(when(south <= north, sequence(south, north))))
        .withColumn("_column", explode("_columns"))
        .select(
            *points.columns,
            (col("_row") * spacing).alias("grid_lat"),
            (wrapped_index * spacing).alias("grid_lon"),
        )
        .withColumn("distance_km", distance_km(*LOCATION, "grid_lat", "grid_lon"))
        .filter(col("distance_km") <= km)
    )


def _prefix_site_columns(points: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    return points.toDF(
        *(name if name in exclude else f"site_{name}" for name in points.columns)
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("distance_km", distance_km(*LOCATION, *SITE_COLUMNS))


def _subdivide_patches(
    points: DataFrame, km: float, keys: Sequence[str] = ()
) -> list[DataFrame]:
    """Subdivide each ``patch`` until none exceeds ``POINTS_PER_PATCH`` points or patches are a few metres wide.

    Returns one DataFrame of patches per level, followed by the points. Every row references its ``parent`` patch.
    """
    levels, size_km = [], km * _PATCH_SIZE_RATIO
    while True:
        child_patch = concat_ws(
            "/", "patch", cell(*LOCATION, cell_size_for_distance(size_km))
        )
        points = points.withColumns({"parent": col("patch"), "patch": child_patch})
        levels.append(_summarize_patches(points, keys))
        size_km *= _PATCH_SIZE_RATIO
        oversized_patches = levels[-1].filter(col("members") > POINTS_PER_PATCH)
        if (
            cell_size_for_distance(size_km) < MIN_CELL_SIZE_KM
            or oversized_patches.isEmpty()
        ):
            return [*levels, points.withColumn("parent", col("patch"))]


def _summarize_patches(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per patch with the coordinates of one member (the anchor) and a bounding radius ``extent_km``.

    The extent is an upper bound on the path between any two members along a parallel and then a meridian. It
    is close to zero for a single point.
    """
    lat_span = "max(latitude) - min(latitude)"
    lon_span = "least(max(longitude) - min(longitude), max(pmod(longitude, 360)) - min(pmod(longitude, 360)))"
    extent = (
        expr(f"radians({lat_span} + {lon_span} * cos(radians(min(abs(latitude)))))")
        * EARTH_RADIUS_KM
    )
    return (
        points.groupBy("patch", "parent", *keys)
        .agg(
            F.min(struct(*LOCATION)).alias("anchor"),
            (extent + _MARGIN_KM).alias("extent_km"),
            count("*").alias("members"),
        )
        .select("patch", "parent", *keys, "anchor.*", "extent_km", "members")
    )


def _find_clique_edges(points: DataFrame, km: float, step: str | None) -> DataFrame:
    """Return the clique pairs (``left``, ``right``) connected by at least one edge between their points."""
    step_cols = [step] if step else []
    edge_cols = ["clique", "site_clique"]
    points = points.select(
        "clique", col("clique").alias("patch"), *step_cols, *LOCATION
    )
    top_level, *finer_levels = _subdivide_patches(points, km, ["clique", *step_cols])
    radius_km = km * (1 + 2 * _PATCH_SIZE_RATIO)
    sites = explode_to_nearby_cells(
        _prefix_site_columns(top_level, step_cols), radius_km, SITE_COLUMNS
    )
    if step:
        sites = sites.withColumn(
            step, expr(f"explode(sequence({step} - 1, {step} + 1))")
        )
    pairs = (
        with_grid_cell(top_level, radius_km)
        .join(sites, [CELL_COLUMN, *step_cols])
        .filter("clique < site_clique")
    )

    # Anchors within range confirm an edge. If they are just out of range, check their patches at the next level.
    ambiguous_pair = when(
        col("distance_km") > km,
        expr("struct(patch AS parent, site_patch AS site_parent)"),
    )
    edge_dfs = []
    for level in finer_levels:
        candidates = _with_distance(pairs).filter(
            f"distance_km - extent_km - site_extent_km <= {km}"
        )
        classified_df = materialize(
            candidates.select(*edge_cols, ambiguous_pair.alias("doubt")).distinct(),
            "links",
        )
        edge_dfs.append(classified_df.filter("doubt IS NULL").select(*edge_cols))
        unresolved_df = (
            classified_df.filter("doubt IS NOT NULL")
            .join(edge_dfs[-1], edge_cols, "left_anti")
            .select("doubt.*")
        )
        pairs = unresolved_df.join(level, "parent").join(
            _prefix_site_columns(level), "site_parent"
        )
    edge_dfs.append(
        _with_distance(pairs)
        .filter(col("distance_km") <= km)
        .select(*edge_cols)
        .distinct()
    )
    return reduce(DataFrame.union, edge_dfs).toDF("left", "right")
