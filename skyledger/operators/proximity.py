"""Spatial grid indexing and k-nearest-neighbour search for capitals.

Capitals are matched with equi-joins on cubic grid cells (see :mod:`skyledger.functions.geo`). Cells at each grid
level are a quarter as wide as at the previous level. Capitals that share a position, such as a placeholder
coordinate, share one search. Results are exact; candidate lists are never capped.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from skyledger.functions import geo
from skyledger.functions.geo import AXES, CELL_COLUMNS
from skyledger.operators.keyed import join_aggregate

# Distances are rounded to whole metres, so the search radius is extended by this margin to include all ties.
_TIE_MARGIN_KM = 0.002
# Grid levels in the nearest-neighbour search, with cell sizes from 200 km down to 3 m.
_SEARCH_LEVELS = 9


def valid_capital_positions(countries: DataFrame) -> DataFrame:
    """Return the country name and position of each capital with valid coordinates."""
    return (
        countries.filter(geo.has_valid_coordinates())
        .withColumns(geo.position())
        .select("country_name", *AXES)
    )


def explode_to_grid_cells(
    df: DataFrame, radius_km: Column | float, cell_size_km: Column | float
) -> DataFrame:
    """Emit each row once per grid cell that its search sphere overlaps: at most 8 if cells are as wide as the sphere."""
    for cell_column, cell_range in geo.grid_cell_ranges(
        radius_km, cell_size_km
    ).items():
        df = df.withColumn(cell_column, explode(cell_range))
    # Spark's size estimates ignore explode, so hint a sort-merge join to prevent an automatic broadcast.
    return df.hint("merge")


def alias_as_other(df: DataFrame) -> DataFrame:
    """Prefix the position columns with ``other_``, as ``chord_distance`` expects for the other side of a join."""
    return df.withColumnsRenamed({axis: f"other_{axis}" for axis in AXES})


def nearest_capitals(
    countries: DataFrame, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return each capital's ``k`` nearest neighbours within ``radius_km``, breaking ties by name.

    In dense areas, the full radius would yield far more candidates than needed. If a position's own cell
    contains ``k`` + 1 capitals, its nearest neighbours are within that cell's diagonal. Each search is
    therefore bounded by the smallest such cell, and the cost grows linearly with the number of capitals.
    """
    capitals = valid_capital_positions(countries)
    k_with_self = k + 1  # Each capital also matches itself.

    def limit_per_position(df: DataFrame, *order_by: str) -> DataFrame:
        # Spark pushes the rank limit down into each task, before the shuffle.
        rank = row_number().over(Window.partitionBy(*AXES).orderBy(*order_by))
        return (
            df.withColumn("rank", rank).filter(col("rank") <= k_with_self).drop("rank")
        )

    def cell_size_km(level_column: str) -> Column:
        return 2 * (radius_km + _TIE_MARGIN_KM) / F.pow(4, level_column)

    cell_key = ["level", *CELL_COLUMNS]
    grid = (
        limit_per_position(capitals, "country_name")
        .withColumn("level", explode(lit(list(range(_SEARCH_LEVELS)))))
        .withColumns(geo.grid_cell(cell_size_km("level")))
    )
    dense_cells = grid.groupBy(*cell_key).count().filter(col("count") >= k_with_self)
    queries = (
        join_aggregate(grid, dense_cells, cell_key, "left")
        .groupBy(*AXES)
        .agg(F.max(when(isnotnull("count"), col("level")).otherwise(0)).alias("finest"))
        .select(
            *AXES,
            greatest(col("finest") - 1, lit(0)).alias("level"),
            (
                least(cell_size_km("finest") * math.sqrt(3), lit(radius_km))
                + _TIE_MARGIN_KM
            ).alias("reach_km"),
        )
    )
    chord = geo.chord_distance()
    candidates = (
        explode_to_grid_cells(queries, col("reach_km"), cell_size_km("level"))
        .join(alias_as_other(grid), cell_key)
        .filter(chord <= col("reach_km"))
        .select(
            *AXES,
            F.round(geo.chord_to_arc(chord), 3).alias("km"),
            col("country_name").alias("name"),
        )
    )
    nearest = (
        limit_per_position(candidates, "km", "name")
        .filter(col("km") <= radius_km)
        .groupBy(*AXES)
        .agg(sort_array(collect_list(struct("km", "name"))).alias("nearest"))
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["name"] != col("country_name")
    )
    return (
        join_aggregate(capitals, nearest, AXES)
        .select(
            "country_name",
            posexplode(F.slice(neighbours, 1, k)).alias("index", "other"),
        )
        .selectExpr(
            "country_name",
            "index + 1 AS place",
            "other.name AS neighbour_name",
            "other.km AS distance_km",
        )
    )
