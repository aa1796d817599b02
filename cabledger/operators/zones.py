"""Spatial lookup from coordinates to zones.

Zones are bounding boxes with inclusive edges. Where they overlap, the lowest priority value takes
precedence. Positions outside every zone are labelled "Unknown".
"""

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnan,
    isnotnull,
    lit,
    log,
    min_by,
    sequence,
    struct,
    when,
)

from cabledger.functions.geo import nearest
from cabledger.functions.lookup import array_literal, with_bucket_indices
from cabledger.operators.joins import join_aggregates
from cabledger.scratch import materialize

UNKNOWN = "Unknown"
MAX_INLINE_ZONES = 128
_TIE_TOLERANCE_DEGREES = 1e-9


class ZoneMap(ABC):
    """Assigns zones to positions without adding or dropping rows. Create with `build_zone_map`."""

    @abstractmethod
    def label(
        self, df: DataFrame, lat: str = "lat", lon: str = "lon", name: str = "zone"
    ) -> DataFrame:
        """Add the zone containing each position. Also supports streaming DataFrames."""

    def label_nearest(self, df: DataFrame) -> DataFrame:
        """Add `zone` and `inside`, using the nearest zone centre for unmatched positions."""
        labelled = self.label(df).withColumn("inside", col("zone") != UNKNOWN)
        has_coords = isnotnull("lat") & isnotnull("lon") & ~isnan("lat") & ~isnan("lon")
        return self._adopt(labelled, has_coords & ~col("inside"))

    @abstractmethod
    def _adopt(self, df: DataFrame, is_unmatched: Column) -> DataFrame:
        """Assign each unmatched row to the zone with the nearest centre."""


def build_zone_map(zones: DataFrame) -> ZoneMap:
    """Build a lookup that inlines small zone sets in the query plan and otherwise joins a grid."""
    boxes = zones.orderBy("priority").limit(MAX_INLINE_ZONES + 1).collect()
    return (
        _InlineZones(boxes)
        if 0 < len(boxes) <= MAX_INLINE_ZONES
        else _JoinedZones(zones)
    )


class _InlineZones(ZoneMap):
    """Zone lookup on a raster defined by the box edges, with the zone precomputed for each cell.

    A lookup is two binary searches and an array access, with no shuffle.
    """

    def __init__(self, boxes: list[Row]):
        self._lat_cuts = _cuts((box.lat_min, box.lat_max) for box in boxes)
        self._lon_cuts = _cuts((box.lon_min, box.lon_max) for box in boxes)
        # Add one bucket for values beyond the last boundary and another for NaN coordinates.
        zone_indices = np.full((len(self._lat_cuts) + 2, len(self._lon_cuts) + 2), -1)
        for index, box in reversed(list(enumerate(boxes))):
            lat_slice = _band_slice(self._lat_cuts, box.lat_min, box.lat_max)
            lon_slice = _band_slice(self._lon_cuts, box.lon_min, box.lon_max)
            zone_indices[lat_slice, lon_slice] = index
        self._winners = array_literal(zone_indices.tolist(), "array<int>")
        self._names = array_literal([box.zone for box in boxes], "string")
        self._centres = [
            {"x": (box.lat_min + box.lat_max) / 2, "y": (box.lon_min + box.lon_max) / 2}
            for box in boxes
        ]

    def label(
        self, df: DataFrame, lat: str = "lat", lon: str = "lon", name: str = "zone"
    ) -> DataFrame:
        buckets = {
            "_lat_band": (lat, self._lat_cuts),
            "_lon_band": (lon, self._lon_cuts),
        }
        lat_bucket, lon_bucket = (col(column).cast("int") for column in buckets)
        zone = get(self._names, get(get(self._winners, lat_bucket), lon_bucket))
        labelled = with_bucket_indices(df, buckets).withColumn(
            name, coalesce(zone, lit(UNKNOWN))
        )
        return labelled.drop(*buckets)

    def _adopt(self, df: DataFrame, is_unmatched: Column) -> DataFrame:
        centres = array_literal(self._centres, "struct<x double, y double>")
        nearest_zone = get(
            self._names,
            nearest(centres, col("lat"), col("lon"), _TIE_TOLERANCE_DEGREES),
        )
        return df.withColumn(
            "zone", when(is_unmatched, nearest_zone).otherwise(col("zone"))
        )


def _cuts(ranges: Iterable[tuple[float, float]]) -> list[float]:
    """Return bucket boundaries: each lower bound and the next double above each upper bound."""
    return sorted(
        {edge for low, high in ranges for edge in (low, math.nextafter(high, math.inf))}
    )


def _band_slice(boundaries: list[float], low: float, high: float) -> slice:
    return slice(bisect_right(boundaries, low), bisect_right(boundaries, high) + 1)


class _JoinedZones(ZoneMap):
    """Zone lookup for any number of zones, using an equi-join on grid cells.

    Boxes are grouped by size with one grid per group, so a box covers at most 25 cells and each
    position is compared only with nearby boxes.
    """

    def __init__(self, zones: DataFrame):
        extent = greatest(
            expr("lat_max - lat_min"), expr("lon_max - lon_min"), lit(1e-4)
        )
        self._zones = zones.withColumn(
            "cell_size", F.pow(16.0, ceil(log(16.0, extent))) / 4
        )
        self._cell_sizes = sorted(
            row.cell_size
            for row in self._zones.select("cell_size").distinct().collect()
        )

    def label(
        self, df: DataFrame, lat: str = "lat", lon: str = "lon", name: str = "zone"
    ) -> DataFrame:
        if not self._cell_sizes:
            return df.withColumn(name, lit(UNKNOWN))

        def contains_point(box: Column) -> Column:
            within_lat = col(lat).between(box.lat_min, box.lat_max)
            return within_lat & col(lon).between(box.lon_min, box.lon_max)

        box_cols = [f"_boxes_{level}" for level in range(len(self._cell_sizes))]
        for size, box_col in zip(self._cell_sizes, box_cols):
            join_keys = {"_row": _cell(lat, size), "_column": _cell(lon, size)}
            boxes_by_cell = self._boxes_by_cell(size, box_col)
            df = join_aggregates(
                df.withColumns(join_keys), boxes_by_cell, list(join_keys), "left"
            ).drop(*join_keys)
        best_match = array_min(
            array(*(array_min(F.filter(c, contains_point)) for c in box_cols))
        )
        return df.withColumn(name, coalesce(best_match.zone, lit(UNKNOWN))).drop(
            *box_cols
        )

    def _boxes_by_cell(self, size: float, name: str) -> DataFrame:
        def explode_covered_cells(axis: str) -> Column:
            return explode(
                sequence(_cell(f"{axis}_min", size), _cell(f"{axis}_max", size))
            )

        box = struct("priority", "zone", "lat_min", "lat_max", "lon_min", "lon_max")
        return (
            self._zones.filter(col("cell_size") == size)
            .filter("lat_min <= lat_max AND lon_min <= lon_max")
            .withColumn("_row", explode_covered_cells("lat"))
            .withColumn("_column", explode_covered_cells("lon"))
            .groupBy("_row", "_column")
            .agg(collect_list(box).alias(name))
        )

    def _adopt(self, df: DataFrame, is_unmatched: Column) -> DataFrame:
        if not self._cell_sizes:
            return df
        pending = materialize(df.filter(is_unmatched).select("lat", "lon").distinct())
        radius = self._cell_sizes[0] * 8
        matches = []
        while not matches or not pending.isEmpty():
            matches.append(materialize(self._nearest_within(pending, radius)))
            pending = materialize(
                pending.join(matches[-1], ["lat", "lon"], "left_anti")
            )
            radius *= max(8.0, radius)
        joined = df.join(reduce(DataFrame.union, matches), ["lat", "lon"], "left")
        return joined.withColumn("zone", coalesce("nearest", "zone")).select(
            *df.columns
        )

    def _nearest_within(self, points: DataFrame, radius: float) -> DataFrame:
        """Return the nearest zone for each point that has a zone centre within `radius`."""

        def explode_adjacent_cells(axis: str) -> Column:
            return explode(sequence(_cell(axis, radius) - 1, _cell(axis, radius) + 1))

        centres = (
            self._zones.selectExpr(
                "zone",
                "priority",
                "(lat_min + lat_max) / 2 AS x",
                "(lon_min + lon_max) / 2 AS y",
            )
            .withColumn("_row", explode_adjacent_cells("x"))
            .withColumn("_column", explode_adjacent_cells("y"))
        )
        candidates = (
            points.withColumns(
                {"_row": _cell("lat", radius), "_column": _cell("lon", radius)}
            )
            .join(centres, ["_row", "_column"])
            .withColumn("distance", expr("hypot(lat - x, lon - y)"))
        )
        bounds = (
            candidates.groupBy("lat", "lon")
            .agg((F.min("distance") + _TIE_TOLERANCE_DEGREES).alias("bound"))
            .filter(col("bound") <= radius)
        )
        return (
            candidates.join(bounds, ["lat", "lon"])
            .filter("distance <= bound")
            .groupBy("lat", "lon")
            .agg(min_by("zone", "priority").alias("nearest"))
        )


def _cell(coordinate_col: str, size: float) -> Column:
    return floor(col(coordinate_col) / size)
