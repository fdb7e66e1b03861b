"""Trip ends placed in taxi zones by their GPS position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import zone_id

#: Zone centres compared at once, and how many positions with them.
CENTRES_PER_BLOCK = 10_000
DISTANCES_AT_ONCE = 2_000_000


def _on_sphere(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Positions in degrees as points on the unit sphere, where the nearest point
    in a straight line is also the nearest by great circle."""
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def trip_ends(trips: DataFrame) -> DataFrame:
    """Both ends of each trip that have a usable position: trip_end, lon, lat, reported."""

    def end(name: str, lon: str, lat: str, zone: str) -> Column:
        return F.struct(F.lit(name).alias("trip_end"), F.col(lon).alias("lon"), F.col(lat).alias("lat"), zone_id(F.col(zone)).alias("reported"))

    ends = F.array(end("pickup", "startLon", "startLat", "puLocationId"), end("dropoff", "endLon", "endLat", "doLocationId"))
    usable = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & ~((F.col("lon") == 0) & (F.col("lat") == 0))
    return trips.select(F.inline(ends)).where(usable)


def locate(ends: DataFrame, zones: DataFrame) -> DataFrame:
    """``ends`` with ``located``, the zone whose centre lies nearest, and its ``gap``.

    Zones are compared in blocks, each sent to the tasks as a few numbers per
    zone. Of zones with the same centre the least location_id counts; zones
    without a centre are left out.
    """
    centres = zones.where("location_id is not null and centroid_lon is not null and centroid_lat is not null")
    centres = centres.where(~F.isnan("centroid_lon") & ~F.isnan("centroid_lat")).select("location_id", "centroid_lon", "centroid_lat")
    located = ends.withColumns({"located": F.lit(None).cast("int"), "gap": F.lit(float("inf"))})
    blocks = -(-centres.count() // CENTRES_PER_BLOCK)
    for k in range(blocks):
        block = sorted(map(tuple, centres.where(F.pmod(F.hash("location_id"), F.lit(blocks)) == k).collect()))
        if not block:
            continue
        ids, lon, lat = (np.array(column) for column in zip(*block, strict=True))

        def nearest(batches: Iterator[pa.RecordBatch], ids=ids, lon=lon, lat=lat) -> Iterator[pa.RecordBatch]:
            points = _on_sphere(lon, lat)
            step = max(1, DISTANCES_AT_ONCE // len(ids))
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    there = _on_sphere(part.column("lon").to_numpy(), part.column("lat").to_numpy())
                    gaps = sum((a[:, None] - b[None, :]) ** 2 for a, b in zip(there, points, strict=True))
                    best = gaps.argmin(axis=1)
                    gap, zone = gaps[np.arange(len(best)), best], ids[best]
                    before, known = part.column("gap").to_numpy(), part.column("located").fill_null(2**31 - 1).to_numpy()
                    closer = (gap < before) | ((gap == before) & (zone < known))
                    columns = {name: part.column(name) for name in part.schema.names}
                    columns["located"] = pa.array(np.where(closer, zone, known).astype(np.int32))
                    columns["gap"] = pa.array(np.where(closer, gap, before))
                    yield pa.RecordBatch.from_pydict(columns)

        located = located.mapInArrow(nearest, located.schema)
    return located


def zone_position_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and trip end: how many ends report the zone, lie in it, and do both."""
    ends = locate(trip_ends(trips), zones)
    pairs = ends.groupBy("trip_end", "reported", "located").count()
    none, agreed = F.lit(0).cast("long"), F.when(F.col("reported") == F.col("located"), F.col("count")).otherwise(0)

    def side(zone: str, reported: Column, located: Column, agreed: Column) -> Column:
        return F.struct(F.col(zone).alias("zone"), reported.alias("reported"), located.alias("located"), agreed.alias("agreed"))

    sides = F.array(side("reported", F.col("count"), none, none), side("located", none, F.col("count"), agreed))
    counts = pairs.select("trip_end", F.inline(sides)).where("zone is not null").withColumnRenamed("zone", "location_id")
    counts = counts.groupBy("location_id", "trip_end").agg(*[F.sum(c).alias(c) for c in ("reported", "located", "agreed")])
    wanted = zones.select("location_id", "zone_name", F.explode(F.array(F.lit("pickup"), F.lit("dropoff"))).alias("trip_end"))
    found = wanted.join(counts, ["location_id", "trip_end"], "left")
    return found.select("location_id", "zone_name", "trip_end", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reported", "located", "agreed")])
