"""Picking trips: reserved units along a serpentine route, cut into loads a picker can carry.

Where a trip starts depends on all picks before it.  The route is still cut in
parallel: a stretch of it can only be entered with some load on the cart, and
each load leads to one of a few picks at which the stretch's first new trip
starts.  Every stretch works out what follows from each of them; a zone's
stretches are then chained by these few figures, and each numbers its trips.

Scale notes: picks are numbered along the route by a global range sort, so a
zone with most of the picks is spread over many tasks.  Chaining reads some
hundred figures for every ``STRETCH`` picks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows
from chainlens.sources.stages import new_run_dir, write_stage

LOAD_LIMIT_G = 20_000.0
DEFAULT_WEIGHT_G = 100.0
#: Picks of a zone whose trips one task works out.
STRETCH = 50_000
#: Loads are added up in millionths of a gram, so sums are exact.
MICROS = 1_000_000
PICK_COLUMNS = ("order_id", "order_item_id", "product_id", "inventory_id", "location_id")


def serpentine_route(reserved: DataFrame, catalog: DataFrame, locations: DataFrame) -> DataFrame:
    """Each reserved unit with its zone, weight and place in the zone's walk, from 1.

    The aisles with picks follow in text order.  The walk goes up the racks of
    the first, down those of the second, and so on in turn.
    """
    weight = F.coalesce("product_weight_g", F.lit(DEFAULT_WEIGHT_G)).alias("unit_weight_g")
    place = locations.select("location_id", "zone", "aisle", "rack", "shelf", "bin")
    picks = reserved.select(*PICK_COLUMNS).join(place, "location_id").join(catalog.select("product_id", weight), "product_id", "left")
    # Racks and aisles are as many as the warehouse has, whatever the number of picks.
    racks = picks.select("zone", "aisle", "rack").distinct()
    racks = racks.withColumn("_aisle", F.dense_rank().over(Window.partitionBy("zone").orderBy("aisle")))
    up = F.dense_rank().over(Window.partitionBy("zone", "aisle").orderBy("rack"))
    racks = racks.withColumn("_rack", F.when(F.col("_aisle") % 2 == 1, up).otherwise(-up))
    order = ("zone", "_aisle", "_rack", "shelf", "bin", "location_id", "inventory_id", "order_id", "order_item_id")
    placed = number_rows(picks.join(racks, ["zone", "aisle", "rack"]), [F.col(c) for c in order], "_place")
    starts = placed.groupBy("zone").agg(F.min("_place").alias("_start"))
    position = (F.col("_place") - F.col("_start") + 1).alias("route_position")
    return placed.join(starts, "zone").select(*PICK_COLUMNS, "zone", position, F.coalesce("unit_weight_g", F.lit(DEFAULT_WEIGHT_G)).alias("unit_weight_g"))


def trip_starts(weights: np.ndarray, limit: int) -> np.ndarray:
    """For each pick, where the next trip starts if one starts there; the length if that is beyond the end."""
    until = np.r_[0, np.cumsum(weights)]
    return np.maximum(np.searchsorted(until, until[:-1] + limit, "right") - 1, np.arange(1, len(weights) + 1))


def first_starts(weights: np.ndarray, limit: int) -> pa.Table:
    """What follows from each pick at which the first new trip of a stretch can start.

    ``reach`` is the weight up to that pick and including it: the trip on the
    cart ends there if its load and ``reach`` together exceed the limit for the
    first time.  ``trips`` start in the stretch, and the last one leaves it with
    ``load``.  The final row stands for no new trip.
    """
    until = np.cumsum(weights)
    follows = trip_starts(weights, limit).tolist()
    trips, last = [0] * (len(weights) + 1), list(range(len(weights) + 1))
    for pick in range(len(weights) - 1, -1, -1):
        after = follows[pick]
        trips[pick] = trips[after] + 1
        last[pick] = last[after] if after < len(weights) else pick
    possible = min(len(weights), int(np.searchsorted(until, limit, "right")) + 1)
    total = int(until[-1])
    loads = [total - int(until[last[pick]]) + int(weights[last[pick]]) for pick in range(possible)]
    return pa.table({
        "pick": pa.array([*range(possible), None], pa.int64()),
        "reach": pa.array([*until[:possible].tolist(), None], pa.int64()),
        "trips": pa.array([*trips[:possible], 0], pa.int64()),
        "load": pa.array([*loads, total], pa.int64()),
    })


def chained(table: pa.Table, limit: int) -> pa.Table:
    """The load on the cart and the trips so far where each stretch of a zone begins."""
    rows: dict[int, list[tuple]] = {}
    for stretch, *row in zip(*(table[c].to_pylist() for c in ("stretch", "pick", "reach", "trips", "load"))):
        rows.setdefault(stretch, []).append(tuple(row))
    load, trips, found = limit + 1, 0, []  # the first pick starts a trip, whatever it weighs
    for stretch in sorted(rows):
        found.append((stretch, load, trips))
        starts = [row for row in rows[stretch] if row[0] is not None and load + row[1] > limit]
        if starts:
            *_, more, load = min(starts)
            trips += more
        else:
            load += next(row[3] for row in rows[stretch] if row[0] is None)
    return pa.table([pa.array(column, pa.int64()) for column in zip(*found)], ["stretch", "load", "trips"])


def pick_trips(route: DataFrame, limit_g: float = LOAD_LIMIT_G) -> DataFrame:
    """Adds trip_no: the trip within the zone that takes the pick, from 1.

    A trip takes its first pick and each next one until the load would exceed
    ``limit_g``.  ``route`` comes from :func:`serpentine_route`.
    """
    limit = round(limit_g * MICROS)
    spark, path = route.sparkSession, new_run_dir(route.sparkSession, "pick-route")
    stretch = F.floor((F.col("route_position") - 1) / STRETCH).alias("stretch")
    write_stage(route.select("*", stretch), path)
    route_columns, route = route.columns, spark.read.parquet(path)

    def weights(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(table["route_position"].to_numpy())
        return order, np.round(table["unit_weight_g"].to_numpy()[order] * MICROS).astype(np.int64)

    def begin(key: tuple, table: pa.Table) -> pa.Table:
        found = first_starts(weights(table)[1], limit)
        found = found.add_column(0, "stretch", pa.array([key[1].as_py()] * len(found), pa.int64()))
        return found.add_column(0, "zone", pa.array([key[0].as_py()] * len(found), pa.string()))

    light = route.select("zone", "stretch", "route_position", "unit_weight_g")
    starts = light.groupBy("zone", "stretch").applyInArrow(begin, "zone string, stretch long, pick long, reach long, trips long, load long")

    def chain(key: tuple, table: pa.Table) -> pa.Table:
        return chained(table, limit).add_column(0, "zone", pa.array([key[0].as_py()] * len(table["stretch"].unique()), pa.string()))

    entered = starts.groupBy("zone").applyInArrow(chain, "zone string, stretch long, load long, trips long")

    def number(table: pa.Table) -> pa.Table:
        order, loads = weights(table)
        load, before = table["load"][0].as_py(), table["trips"][0].as_py()
        follows = trip_starts(loads, limit).tolist()
        at = int(np.searchsorted(np.cumsum(loads), limit - load, "right"))
        starts = np.zeros(len(loads), np.int64)
        while at < len(loads):
            starts[at] = 1
            at = follows[at]
        trip = np.empty(len(loads), np.int64)
        trip[order] = before + np.cumsum(starts)
        return table.select(route_columns).append_column("trip_no", pa.array(trip))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in route.schema if f.name != "stretch")
    return route.join(entered, ["zone", "stretch"]).groupBy("zone", "stretch").applyInArrow(number, f"{schema}, trip_no long")
