"""The nearest of many sites to each place, within groups such as the sellers of one product.

Groups with few sites are compared directly. In larger ones a place first looks at
the sites in its own grid cell and the eight around it. The answer stands if it
is nearer than anything outside those cells can be; the places left over
try again on a coarser grid, and the last few with all sites of their group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.geo import EARTH_RADIUS_KM, haversine_km
from quayside.session import checkpointed

FEW_SITES = 16
CELL_DEGREES = (0.25, 1.0, 4.0, 16.0)


def _closest(pairs: DataFrame, group: str, place: str) -> DataFrame:
    """Each place's nearest paired site; equal distances go to the smallest ``site_id``."""
    km = haversine_km(F.col("site_lat"), F.col("site_lng"), F.col("lat"), F.col("lng"))
    return (
        pairs.groupBy(group, place, "lat", "lng")
        .agg(F.min(F.struct(km.alias("km"), F.col("site_id"))).alias("best"))
        .select(group, place, "lat", "lng", F.col("best.site_id").alias("site_id"), F.col("best.km").alias("km"))
    )


def nearest_sites(places: DataFrame, sites: DataFrame, group: str, place: str, few_sites: int = FEW_SITES) -> DataFrame:
    """``(group, place, site_id, km)`` for every distinct row of ``places`` whose group has a site.

    ``places`` holds ``group``, ``place``, ``lat`` and ``lng``; ``sites`` holds
    ``group``, ``site_id``, ``lat`` and ``lng``. Rows with a NULL group or coordinate find
    nothing. Coordinates must not lie across the 180th meridian from each other.
    """
    # Of the sites at one point only the smallest id can be the answer.
    spots = sites.groupBy(group, F.col("lat").alias("site_lat"), F.col("lng").alias("site_lng")).agg(F.min("site_id").alias("site_id"))
    spots = checkpointed(spots)
    crowded = checkpointed(spots.groupBy(group).count().where(F.col("count") > few_sites).select(group))
    places = checkpointed(places.select(group, place, "lat", "lng").distinct())
    found = [_closest(places.join(spots.join(crowded, group, "left_anti"), group), group, place)]
    # Every grid looks at the crowded groups only.
    left, spots = [checkpointed(rows.join(crowded, group, "left_semi")) for rows in (places, spots)]
    for degrees in CELL_DEGREES:
        if left.isEmpty():
            break
        around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))

        def cell(c: str):
            return F.floor(F.col(c) / degrees)

        # The sites, fewer than the places, are copied to the cells around them.
        near = spots.withColumn("row", around).withColumn("column", around).select(
            group, "site_id", "site_lat", "site_lng",
            (cell("site_lat") + F.col("row")).alias("row"), (cell("site_lng") + F.col("column")).alias("column"),
        )
        best = checkpointed(_closest(
            left.withColumn("row", cell("lat")).withColumn("column", cell("lng")).join(near, [group, "row", "column"]), group, place
        ))
        # Everything outside the nine cells is at least a cell's width away, measured where it is narrowest.
        safe = F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(degrees))) * EARTH_RADIUS_KM * (1 - 1e-9)
        certain = best.where(F.col("km") < safe)
        found.append(certain)
        left = checkpointed(left.join(certain.select(group, place), [group, place], "left_anti"))
    found.append(_closest(left.join(spots, group), group, place))
    results = found[0]
    for part in found[1:]:
        results = results.union(part)
    return results.select(group, place, "site_id", "km")
