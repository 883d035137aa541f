"""Exact k-nearest neighbours on the sphere with a grid that is finer where points are dense.

No pair list grows with the square of the data: each point is compared only
with the points of a few grid cells around it, at a cell size chosen per
point from the local density, and a distance bound proves the answer exact.
Only crowded cells are split, as often as it takes, so sparse regions cost one
copy of each point and dense ones never fill a cell.
Points stacked on one exact location offer only the few of them that can
win a tie, so even a location holding a third of all points stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.functions.geo import EARTH_RADIUS_KM, haversine_km
from tabwright.runtime import cut_lineage

#: Points and their candidates meet in tiles of so many cells a side.
TILE = 4


def _cells(lat, lon, size):
    return (F.floor((lat + 90.0) / size).cast("long"),
            F.floor((lon + 180.0) / size).cast("long"))


def _split_where_crowded(points: DataFrame, offered: DataFrame, k: int, base_deg: float, most: int,
                         levels: int) -> tuple[DataFrame, DataFrame]:
    """Offered points with their cells on all levels that they are on, and the level where each point starts.

    A cell with more than ``most`` offered points is split, and so are its neighbours: a search
    from inside it then finds all cells around on the same level.  A point starts on the finest
    level where its own cell holds more than ``k``.
    """
    placed, starts, inside, near = [], [], None, None
    step = F.array(*map(F.lit, (-1, 0, 1)))
    for level in range(levels + 1):
        size = base_deg / 2 ** level
        cy, cx = _cells(F.col("lat"), F.col("lon"), size)
        here = _in_cells(offered, near, size * 2).withColumns({"level": F.lit(level), "cy": cy, "cx": cx})
        # Only the counts are written: every level is cut from the points themselves, not from the level above.
        cells = cut_lineage(here.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("n")))
        fit = cells.where(F.col("n") > k).select("cy", "cx")
        placed.append(here)
        starts.append(_in_cells(_in_cells(points, inside, size * 2), fit, size).select("id", F.lit(level).alias("level")))
        inside = cells.where(F.col("n") > most).select("cy", "cx")
        if inside.limit(1).count() == 0:
            break
        near = (inside.withColumn("dy", F.explode(step)).withColumn("dx", F.explode(step))
                .select((F.col("cy") + F.col("dy")).alias("cy"),
                        F.pmod(F.col("cx") + F.col("dx"), F.lit(math.ceil(360.0 / size))).alias("cx")).distinct())
    return (cut_lineage(reduce(DataFrame.unionByName, placed)),
            reduce(DataFrame.unionByName, starts).groupBy("id").agg(F.max("level").alias("level")))


def _in_cells(points: DataFrame, cells: DataFrame | None, size: float) -> DataFrame:
    """The points that lie in one of the cells of a size; all of them without cells."""
    if cells is None:
        return points
    cy, cx = _cells(F.col("lat"), F.col("lon"), size)
    return points.withColumns({"cy": cy, "cx": cx}).join(cells, ["cy", "cx"], "left_semi").select(*points.columns)


def _tile(cell):
    return F.floor(cell / TILE)


def _located(active: DataFrame, base_deg: float) -> DataFrame:
    """The searching points with the size of their cells, their own cell and the columns around the globe."""
    a = active.withColumn("size", F.lit(base_deg) / F.pow(F.lit(2.0), F.col("level")))
    acy, acx = _cells(F.col("lat"), F.col("lon"), F.col("size"))
    return a.withColumns({"acy": acy, "acx": acx, "ncols": F.ceil(F.lit(360.0) / F.col("size")).cast("long")})


def _searched_tiles(located: DataFrame) -> DataFrame:
    """One row per point and tile (ty, tx) that its block of cells reaches into: four for a block of 5 x 5."""
    around = F.sequence(-F.col("r"), F.col("r"))
    down = F.array_distinct(F.transform(around, lambda d: _tile(F.col("acy") + d)))
    across = F.array_distinct(F.transform(around, lambda d: _tile(F.pmod(F.col("acx") + d, F.col("ncols")))))
    return located.withColumn("ty", F.explode(down)).withColumn("tx", F.explode(across))


def _near_pairs(located: DataFrame, offered: DataFrame, radius: float) -> DataFrame:
    """(id, peer_id, distance_km) of each point and the offered points in its block that may be among its nearest.

    Points meet in tiles of cells, so that few copies of a point are sent around.  Where a point's own
    cell holds enough others, none beyond the cell's diagonal can be among the nearest, and those pairs end here.
    """
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("plat"), F.col("plon"), radius)
    inside = ((F.abs(F.col("cy") - F.col("acy")) <= F.col("r"))
              & (F.pmod(F.col("cx") - F.col("acx") + F.col("r"), F.col("ncols")) <= 2 * F.col("r")))
    # The diagonal is at most 1.42 times the side.
    near = ~F.col("filled") | (F.col("distance_km") <= 1.5 * F.radians("size") * radius)
    return (_searched_tiles(located).join(offered, ["level", "ty", "tx"]).where(inside & (F.col("peer_id") != F.col("id")))
            .withColumn("distance_km", distance).where(near).select("id", "peer_id", "distance_km"))


def _thinned(pairs: DataFrame, k: int) -> DataFrame:
    """The pairs without those that have ``k`` nearer ones of the same point in their batch.

    A point's pairs leave the join together, so hardly more than the nearest are left to be sorted and sent.
    """
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["distance_km", "peer_id"]).groupby("id", sort=False).head(k)

    return pairs.mapInPandas(nearest, pairs.schema)


def nearest_neighbours(points: DataFrame, k: int, id_col: str = "id", lat_col: str = "lat",
                       lon_col: str = "lon", base_deg: float = 8.0, levels: int = 30,
                       radius: float = EARTH_RADIUS_KM, most: int = 12) -> DataFrame:
    """For every point, its ``k`` nearest other points by great-circle distance.

    Returns (id, rank 1..k, peer_id, distance_km); ties by the smaller peer
    id; fewer rows when fewer other points exist.

    Level L cuts the globe into cells of ``base_deg / 2**L`` degrees; cells with
    more than ``most`` points go on to the next level, down to millimetres.  A
    point starts at the finest level whose cell around it holds at least
    k + 1 points and searches the 5 x 5 block of cells around its own.  The
    answer is accepted when the k-th distance is below the distance from
    the point to the edge of the searched block (a lower bound for any
    point outside it); otherwise the point retries one level coarser, and
    past the coarsest level with a doubling block, until the block covers
    the globe.  Each round is written as a table; the number of rounds is bounded
    by the number of levels plus a few doublings, not by the data.
    """
    # Longitudes are brought into [-180, 180) so every point falls in a grid cell.
    pts = points.select(F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"),
                        (F.pmod(F.col(lon_col).cast("double") + 180.0, F.lit(360.0)) - 180.0)
                        .alias("lon"))
    pts = cut_lineage(pts)
    # Equal distances go to the smaller id, so only the k + 1 smallest ids at
    # one exact location can be anyone's neighbour: a location shared by a
    # huge number of points offers k + 1 candidates, and no cell's pair count
    # grows with the square of its points.  The limit is applied per map
    # partition before the shuffle, so a hot location costs no more than its rows.
    spot = Window.partitionBy("lat", "lon").orderBy("id")
    offered = cut_lineage(pts.withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= k + 1)
                          .select("id", "lat", "lon"))
    placed, start = _split_where_crowded(pts, offered, k, base_deg, max(most, k + 1), levels)
    cand = placed.select(F.col("id").alias("peer_id"), F.col("lat").alias("plat"), F.col("lon").alias("plon"),
                         "level", "cy", "cx", _tile(F.col("cy")).alias("ty"), _tile(F.col("cx")).alias("tx"))
    # Where a point starts, its own cell holds k others at least, and so do the coarser cells around.
    active = (pts.join(start, "id", "left")
              .select("id", "lat", "lon", F.coalesce("level", F.lit(0)).alias("level"),
                      F.lit(2).alias("r"), F.col("level").isNotNull().alias("filled")))
    active = cut_lineage(active)
    done = None
    full_r = int(math.ceil(360.0 / base_deg))
    while active.limit(1).count() > 0:
        a = _located(active, base_deg)
        pairs = _thinned(_near_pairs(a, cand, radius), k)
        w = Window.partitionBy("id").orderBy("distance_km", "peer_id")
        best = cut_lineage(pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                           .select("id", "rank", "peer_id", "distance_km"))
        kth = best.groupBy("id").agg(F.count(F.lit(1)).alias("found"),
                                     F.max("distance_km").alias("kth"))
        # Lower bound for the distance to any point outside the searched block.
        s, r = F.col("size"), F.col("r")
        lat_lo = (F.col("acy") - r) * s - 90.0
        lat_hi = (F.col("acy") + r + 1) * s - 90.0
        lon_lo = (F.col("acx") - r) * s - 180.0
        lon_hi = (F.col("acx") + r + 1) * s - 180.0
        big = F.lit(float("inf"))
        b_lat = F.least(F.when(lat_lo <= -90.0, big).otherwise(F.radians(F.col("lat") - lat_lo)),
                        F.when(lat_hi >= 90.0, big).otherwise(F.radians(lat_hi - F.col("lat"))))
        dl = F.least(F.col("lon") - lon_lo, lon_hi - F.col("lon"))
        b_lon = F.when((2 * r + 1) * s >= 360.0, big).otherwise(
            F.asin(F.cos(F.radians(F.col("lat"))) * F.sin(F.radians(F.least(dl, F.lit(90.0))))))
        bound = F.least(b_lat, b_lon) * radius
        covered = ((2 * r + 1) * s >= 360.0) & (lat_lo <= -90.0) & (lat_hi >= 90.0)
        tested = (a.join(kth, "id", "left")
                  .withColumn("ok", covered | (F.coalesce("found", F.lit(0)) >= k)
                              & (F.col("kth") < bound))
                  .select("id", "lat", "lon", "level", "r", "filled", "ok"))
        tested = cut_lineage(tested)
        accepted = best.join(tested.where("ok").select("id"), "id", "left_semi")
        done = accepted if done is None else done.unionByName(accepted)
        active = tested.where(~F.col("ok")).select(
            "id", "lat", "lon",
            F.when(F.col("level") > 0, F.col("level") - 1).otherwise(0).alias("level"),
            F.when(F.col("level") > 0, F.col("r"))
            .otherwise(F.least(F.col("r") * 2, F.lit(full_r))).alias("r"), "filled")
    if done is None:  # no points
        done = pts.where("false").select("id", F.lit(0).alias("rank"), F.col("id").alias("peer_id"),
                                         F.lit(0.0).alias("distance_km"))
    return done.select(F.col("id").alias(id_col), "rank", F.col("peer_id").alias(f"peer_{id_col}"),
                       "distance_km")


ship_by_value(__name__)
