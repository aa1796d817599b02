import math
from random import Random

import pytest

from cabledger.operators.zones import MAX_INLINE_ZONES, build_zone_map
from cabledger.schemas import ZONES
from cabledger.streaming.batches import await_queries
from tests.brute_force import nearest_zone_of, zone_of
from tests.support import Inbox, create_dataframe, get_physical_plan, reading, values

POINT_SCHEMA = {"number": "bigint", "lat": "double", "lon": "double"}


def generate_random_boxes(count: int) -> list[tuple]:
    """Generate grid-aligned bounding boxes near the origin with shared edges, overlaps and gaps."""
    rng = Random(count)
    boxes = []
    for priority in rng.sample(range(-5, 999), count):
        lat, lon = (rng.randrange(-20, 20) / 10 for _ in "ab")
        height, width = (rng.choice([0, 0.1, 0.1, 0.2, 0.3, 1.5]) for _ in "ab")
        boxes.append(
            (f"zone {priority}", priority, lat, lat + height, lon, lon + width)
        )
    return boxes


def generate_edge_case_points(boxes: list[tuple]) -> list[tuple]:
    rng = Random(0)
    points = [
        (None, 0.0),
        (0.0, None),
        (-0.0, 0.0),
        (0.0, -0.0),
        (9999.0, -9999.0),
        (1e30, 1.0),
    ]
    for _, _, lat_min, lat_max, lon_min, lon_max in boxes[:40]:
        points += [
            (lat_min, lon_min),
            (lat_max, lon_max),
            (math.nextafter(lat_max, 9), lon_max),
        ]
    points += [
        (rng.randrange(-60, 60) / 20, rng.randrange(-60, 60) / 20) for _ in range(300)
    ]
    return [(point_id, *point) for point_id, point in enumerate(points)]


@pytest.mark.parametrize("count", [0, 1, 40, MAX_INLINE_ZONES + 30])
def test_zone_lookup_matches_brute_force(spark, count):
    boxes = generate_random_boxes(count)
    points = generate_edge_case_points(boxes)
    zone_map = build_zone_map(create_dataframe(spark, ZONES, boxes))
    df = create_dataframe(spark, POINT_SCHEMA, points)

    expected = [zone_of(boxes, *point[1:]) for point in points]
    assert values(zone_map.label(df)) == [
        (*point, zone) for point, zone in zip(points, expected)
    ]
    assert values(zone_map.label_nearest(df)) == [
        (*point, nearest_zone_of(boxes, *point[1:]), zone != "Unknown")
        for point, zone in zip(points, expected)
    ]


def test_shared_edge_and_distance_ties_resolve_to_lowest_priority_value(spark, zones):
    df = create_dataframe(
        spark, POINT_SCHEMA, [(1, 0.5, 1.0), (2, 7.0, 1.0), (3, 7.0, 1.001)]
    )
    assert values(zones.label_nearest(df), "number", "zone", "inside") == [
        (1, "West", True),
        (2, "West", False),
        (3, "East", False),
    ]


def test_small_zone_map_avoids_shuffle_and_join(spark, zones):
    plan = get_physical_plan(
        zones.label(spark.range(9).selectExpr("id / 9 AS lat", "id / 4 AS lon"))
    )
    assert "Exchange" not in plan and "Join" not in plan


def test_large_zone_map_supports_streaming(spark, lake, run, tmp_path):
    boxes = generate_random_boxes(MAX_INLINE_ZONES + 1)
    inbox = Inbox(tmp_path / "inbox")
    points = generate_edge_case_points(boxes)
    inbox.deliver(
        *(reading("08:00", event_seq=n, lat=lat, lon=lon) for n, lat, lon in points)
    )
    stream = build_zone_map(create_dataframe(spark, ZONES, boxes)).label(
        inbox.stream(spark)
    )

    await_queries(
        run.start("label", stream, lambda batch: lake.append(batch.rows, batch.load_id))
    )

    expected = [(point_id, zone_of(boxes, lat, lon)) for point_id, lat, lon in points]
    assert values(lake.read(), "event_seq", "zone") == expected
