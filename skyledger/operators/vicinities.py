"""Daily aggregates over a *vicinity*: all capitals within a radius of a point (``spot``).

Joining every capital to every neighbour for each date would be quadratic in the cluster size. Instead, points are
indexed in a tree of bounding boxes, and each vicinity is decomposed once into disjoint *parts*: boxes fully inside the
radius, plus individual points along its boundary. For n points this gives about sqrt(n) parts. Rows are pre-aggregated
by part and date, and each vicinity combines the partial aggregates of its parts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    monotonically_increasing_id,
    sort_array,
)

from skyledger.functions import geo
from skyledger.functions.geo import AXES, CELL_COLUMNS
from skyledger.operators.keyed import join_aggregate
from skyledger.operators.proximity import (
    alias_as_other,
    explode_to_grid_cells,
    valid_capital_positions,
)
from skyledger.runtime.scratch import Materializer, materialize, staging
from skyledger.runtime.threads import run_all

# A box with more points than this is split in half along each axis. Points in a leaf box are checked individually.
MAX_LEAF_POINTS = 8
VICINITY_DAY_KEY = ["vicinity", "date"]
# A part ID is the part's lowest point ID plus its depth. Double precision keeps the depth below this limit.
_MAX_DEPTH = 128


@dataclass(frozen=True)
class Vicinities:
    """Spatial index for aggregating over nearby capitals.

    ``capitals``: each ``country_name``, its ``vicinity``, and the parts that contain it (``member_of``).
    ``covers``: the ``parts`` of each ``vicinity``. Points with identical parts share one vicinity.
    """

    capitals: DataFrame
    covers: DataFrame

    @classmethod
    def of(cls, countries: DataFrame, radius_km: float) -> "Vicinities":
        """Build the vicinities of all capitals with valid coordinates."""
        spark = countries.sparkSession
        capitals = valid_capital_positions(countries)
        with staging(spark) as stage:
            # Assign point IDs from materialized files so that they are deterministic across task retries.
            points = stage(capitals.select(*AXES).distinct())
            points = stage(
                points.withColumn("spot", monotonically_increasing_id() * _MAX_DEPTH)
            )
            parts_in_radius, memberships = (
                reduce(DataFrame.union, dfs)
                for dfs in zip(*_traverse_spatial_tree(points, radius_km, stage))
            )
            used_memberships = join_aggregate(
                memberships,
                parts_in_radius.select("part").distinct(),
                ["part"],
                "left_semi",
            )
            parts, member_of = run_all(
                spark,
                lambda: stage(
                    parts_in_radius.groupBy("spot").agg(
                        sort_array(collect_list("part")).alias("parts")
                    )
                ),
                lambda: stage(
                    used_memberships.groupBy("spot").agg(
                        collect_set("part").alias("member_of")
                    )
                ),
            )
            covers = materialize(
                parts.groupBy("parts").agg(F.min("spot").alias("vicinity"))
            )
            indexed_capitals = (
                capitals.join(points, list(AXES))
                .join(parts.join(covers, "parts"), "spot")
                .join(member_of, "spot")
            )
            return cls(
                materialize(
                    indexed_capitals.select("country_name", "vicinity", "member_of")
                ),
                covers,
            )

    def summaries(
        self,
        queries: DataFrame,
        readings: DataFrame,
        aggregate: Column,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``readings`` by part and ``keys`` for each distinct vicinity and date in ``queries``.

        The join key is part and date, which matches the granularity of the work. Adaptive query execution splits the
        skewed partitions that result when many queries share a large part.
        """
        part_aggregates = (
            readings.withColumn("part", explode("member_of"))
            .groupBy("part", "date", *keys)
            .agg(aggregate)
        )
        query_covers = (
            queries.select(*VICINITY_DAY_KEY).distinct().join(self.covers, "vicinity")
        )
        # Spark's size estimates ignore explode, so hint a sort-merge join to prevent an automatic broadcast.
        query_parts = query_covers.select(
            *VICINITY_DAY_KEY, explode("parts").alias("part")
        ).hint("merge")
        return join_aggregate(query_parts, part_aggregates, ["part", "date"])


def _traverse_spatial_tree(
    points: DataFrame, radius_km: float, stage: Materializer
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield two (spot, part) DataFrames per depth: parts within each point's radius, and parts containing the point.

    The root boxes are grid cells. A box that only partially overlaps the search radius is expanded at the next depth.
    """
    chord_radius = geo.arc_to_chord(radius_km)
    min_distance = geo.length(
        [f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0d)" for axis in AXES]
    )
    max_distance = geo.length(
        [f"greatest({axis} - low_{axis}, high_{axis} - {axis})" for axis in AXES]
    )
    octant = [
        (col(axis) - col(f"low_{axis}") > col(f"high_{axis}") - col(axis)).cast("long")
        for axis in AXES
    ]
    is_leaf = col("spots") <= MAX_LEAF_POINTS

    root_cell = array(*CELL_COLUMNS).alias("outer")
    queries = explode_to_grid_cells(points, radius_km, 2 * radius_km).select(
        "spot", *AXES, root_cell
    )
    members = points.withColumns(geo.grid_cell(2 * radius_km)).select(
        "spot", *AXES, root_cell, root_cell.alias("box")
    )
    for depth in count(1):
        boxes = members.groupBy("outer", "box").agg(
            (F.min("spot") + depth).alias("part"),
            F.count("*").alias("spots"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        intersecting_boxes = join_aggregate(queries, boxes, ["outer"]).filter(
            min_distance <= chord_radius
        )
        overlaps, points_with_boxes = run_all(
            points.sparkSession,
            lambda: stage(
                intersecting_boxes.select(
                    "spot",
                    *AXES,
                    "part",
                    "spots",
                    (max_distance <= chord_radius).alias("whole"),
                )
            ),
            lambda: stage(join_aggregate(members, boxes, ["outer", "box"])),
        )
        leaf_points = alias_as_other(
            points_with_boxes.filter(is_leaf).select(
                "part", col("spot").alias("single"), *AXES
            )
        )
        boundary_matches = (
            overlaps.filter(is_leaf & ~col("whole"))
            .join(leaf_points, "part")
            .filter(geo.chord_distance() <= chord_radius)
        )
        yield (
            overlaps.filter("whole")
            .select("spot", "part")
            .union(boundary_matches.select("spot", "single")),
            points_with_boxes.select(
                "spot", explode(array("part", "spot")).alias("part")
            ),
        )
        queries = overlaps.filter(~is_leaf & ~col("whole")).select(
            "spot", *AXES, array("part").alias("outer")
        )
        if queries.isEmpty():
            return
        members = points_with_boxes.filter(~is_leaf).select(
            "spot", *AXES, array("part").alias("outer"), array(*octant).alias("box")
        )
