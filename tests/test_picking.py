"""Serpentine routes and trips, against a picker who goes one by one."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chainlens.operators import picking

RESERVED = "order_id string, order_item_id long, product_id string, inventory_id long, location_id string"


@pytest.fixture(scope="module")
def warehouse(spark):
    """A made-up warehouse of two zones, one with most of the picks, and products of odd weights."""
    rng = random.Random(3)
    bins = [(f"{z}{a}{r}{b}", z, f"A{a}", f"R{r}", "S1", f"B{b}") for z in "YZ" for a in range(1, 5) for r in range(1, 4) for b in range(2)]
    weights = {"light": 0.0, "small": 150.0, "half": 9_999.5, "heavy": 25_000.0, "unknown": None, "exact": 20_000.0}
    picks = []
    for k in range(900):
        place = rng.choice([b for b in bins if b[1] == ("Y" if k % 9 else "Z") and b[2] != "A3"])
        picks.append((f"o{k:03d}", 1, rng.choice([*weights] + ["light", "small"] * 3), rng.randrange(5), place[0]))
    return (
        picks, weights, {b[0]: b for b in bins},
        spark.createDataFrame(picks, RESERVED).repartition(6),
        spark.createDataFrame(list(weights.items()), "product_id string, product_weight_g double"),
        spark.createDataFrame(bins, "location_id string, zone string, aisle string, rack string, shelf string, bin string"),
    )


def walked(picks, weights, bins, limit):
    """Zone, place and trip of each pick, worked out in the order of the walk."""
    found = {}
    for zone in ("Y", "Z"):
        own = [p for p in picks if bins[p[4]][1] == zone]
        aisles = sorted({bins[p[4]][2] for p in own})
        own.sort(key=lambda p: (bins[p[4]][4:], p[4], p[3], p[0], p[1]))
        own.sort(key=lambda p: (aisles.index(bins[p[4]][2]), int(bins[p[4]][3][1:]) * (-1) ** aisles.index(bins[p[4]][2])))
        trip, load = 0, None
        for place, pick in enumerate(own, 1):
            weight = 100.0 if weights[pick[2]] is None else weights[pick[2]]
            if load is None or load + weight > limit:
                trip, load = trip + 1, 0.0
            load += weight
            found[pick[0]] = (zone, place, trip)
    return found


@pytest.mark.parametrize("stretch", [1, 7, 50_000])
def test_trips_are_those_of_a_picker_walking_alone(spark, warehouse, monkeypatch, stretch):
    monkeypatch.setattr(picking, "STRETCH", stretch)
    picks, weights, bins, reserved, catalog, locations = warehouse
    route = picking.serpentine_route(reserved, catalog, locations)
    got = {r.order_id: (r.zone, r.route_position, r.trip_no) for r in picking.pick_trips(route).collect()}
    assert got == walked(picks, weights, bins, picking.LOAD_LIMIT_G)


def test_neighbouring_aisles_run_in_opposite_directions(warehouse):
    *_, bins, reserved, catalog, locations = warehouse
    rows = picking.serpentine_route(reserved, catalog, locations).orderBy("zone", "route_position").collect()
    aisles = [(key, [bins[r.location_id][3] for r in own]) for key, own in groupby(rows, lambda r: bins[r.location_id][1:3])]
    assert [key[1] for key, _ in aisles] == ["A1", "A2", "A4"] * 2
    for k, (_, racks) in enumerate(aisles):
        assert racks == sorted(racks, reverse=k % 3 == 1)


def test_no_reserved_stock_gives_no_trips(warehouse):
    *_, reserved, catalog, locations = warehouse
    assert picking.pick_trips(picking.serpentine_route(reserved.where(F.lit(False)), catalog, locations)).collect() == []
