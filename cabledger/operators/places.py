"""Spatial analysis of fleet activity, idling and trip flows on grids finer than the zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
)

from cabledger.functions.geo import grid_cell, is_valid_position
from cabledger.functions.lookup import array_literal
from cabledger.functions.money import sum_fares
from cabledger.functions.telemetry import IDLE, has_status
from cabledger.operators.graphs import pagerank, connected_components
from cabledger.operators.joins import join_aggregates
from cabledger.operators.zones import UNKNOWN
from cabledger.scratch import materialize

# A cell is encoded as a single integer that preserves the (cell_lat, cell_lon) sort order.
_CELL_ROW_STRIDE = 1_000_000


def uncovered_areas(
    zoned_readings: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate activity outside all zones by grid cell, to guide new zone boundaries."""
    return (
        zoned_readings.filter(is_valid_position() & (col("zone") == UNKNOWN))
        .groupBy(
            grid_cell("lat", cells_per_degree).alias("cell_lat"),
            grid_cell("lon", cells_per_degree).alias("cell_lon"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            sum_fares().alias("earnings"),
        )
    )


def idle_hotspots(
    readings: DataFrame, min_readings: int = 5, max_cells: int = 5000
) -> DataFrame:
    """Cluster adjacent 0.001-degree grid cells where vehicles often idle into hotspots.

    A cell qualifies if it has at least `min_readings` idle readings and at least 1 / `max_cells` of
    the total, so at most `max_cells` cells qualify. A hotspot is identified by its smallest cell.
    """
    idle_counts = materialize(
        readings.filter(has_status(IDLE) & is_valid_position())
        .select(
            "event_seq", _encode_cell("lat", "lon", 1000).alias("node"), "vehicle_id"
        )
        .distinct()
        .groupBy("node", "vehicle_id")
        .count()
    )
    cell_readings = col("readings")
    total_readings = idle_counts.agg(F.sum("count")).scalar()
    dense_cells = materialize(
        idle_counts.groupBy("node")
        .agg(F.sum("count").alias("readings"))
        .filter(
            (cell_readings >= min_readings)
            & (cell_readings * max_cells >= total_readings)
        )
        .select("node")
    )
    neighbour_offsets = array_literal(
        [1, _CELL_ROW_STRIDE - 1, _CELL_ROW_STRIDE, _CELL_ROW_STRIDE + 1], "bigint"
    )
    edges = (
        dense_cells.withColumn("step", explode(neighbour_offsets))
        .selectExpr("node + step AS node", "node AS neighbour")
        .join(dense_cells, "node", "left_semi")
    )
    hotspots = dense_cells.join(connected_components(edges), "node", "left")
    return (
        join_aggregates(idle_counts, hotspots, ["node"])
        .groupBy(*_decode_cell(coalesce("root", "node")))
        .agg(
            count_distinct("node").alias("cells"),
            F.sum("count").alias("idle_readings"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def compute_stationary_shares(trips: DataFrame) -> DataFrame:
    """Compute the stationary distribution of vehicles over 1/200-degree cells from trip flows.

    Assumes that vehicles move only with passengers. Cells whose `share` is far from their share of
    departures need rebalancing.
    """
    flows = materialize(
        trips.filter(
            is_valid_position("pickup_lat", "pickup_lon")
            & is_valid_position("dropoff_lat", "dropoff_lon")
        )
        .groupBy(
            _encode_cell("pickup_lat", "pickup_lon", 200).alias("source"),
            _encode_cell("dropoff_lat", "dropoff_lon", 200).alias("target"),
        )
        .count()
    )
    cells = materialize(
        flows.unpivot("count", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            expr("sum(IF(end = 'source', count, 0))").alias("departures"),
            expr("sum(IF(end = 'target', count, 0))").alias("arrivals"),
        )
    )
    transitions = flows.join(
        cells.withColumnRenamed("node", "source"), "source"
    ).selectExpr("source", "target", "count / departures AS chance")
    return cells.join(pagerank(cells, transitions), "node").select(
        *_decode_cell(col("node")), "departures", "arrivals", "share"
    )


def _encode_cell(lat: str, lon: str, cells_per_degree: int) -> Column:
    row = grid_cell(lat, cells_per_degree)
    column = grid_cell(lon, cells_per_degree)
    return row.cast("bigint") * _CELL_ROW_STRIDE + column


def _decode_cell(cell: Column) -> tuple[Column, Column]:
    row = floor(cell / _CELL_ROW_STRIDE + 0.5)
    return row.cast("int").alias("cell_lat"), (cell - row * _CELL_ROW_STRIDE).cast(
        "int"
    ).alias("cell_lon")
