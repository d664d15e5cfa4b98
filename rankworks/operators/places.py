"""Nearest places on the globe.

Positions become points on the unit sphere in space, which has neither
poles nor a date line.  Space is cut into cubes.  Each place is copied to the
27 cubes around it, so that every point meets all places within one cube's
length by an equality join.  Points whose nearest place is farther away go on
to a round with cubes twice as large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.storage import stored

EARTH_KM = 6371.0

PLACES_PER_CUBE = 2.0
"""Places that a cube of the first round holds on average."""


def on_sphere(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """The point ``x, y, z`` at a position in degrees."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def great_circle_km(chord: Column) -> Column:
    """Distance along the surface between two points of the sphere, from the straight line between them."""
    return 2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def nearest_places(points: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """The nearest of all ``places`` for every distinct position of ``points``.

    Both hold ``latitude`` and ``longitude`` in degrees.  Returns ``(latitude,
    longitude, distance_km, <columns of the place>)``.  Distances equal to 6
    decimal places tie, and the place with the smallest ``name`` wins.  Without a place there is no row.

    Only one place of each position can win, so the others are left out first.
    """
    columns = [name, *(c for c in places.columns if c not in ("latitude", "longitude", name))]
    at = places.groupBy("latitude", "longitude").agg(F.min(F.struct(*columns)).alias("place"))
    sites = stored(at.select("place", *on_sphere()), "places")
    n = sites.count()
    left = stored(points.select("latitude", "longitude").distinct().select("*", *on_sphere()), "points")
    # The sphere's surface is 4 pi.
    size = min(2.0, (PLACES_PER_CUBE * 12.57 / max(n, 1)) ** 0.5)
    done = None
    while n and left.count():
        cube = lambda c: F.floor(F.col(c) / size).cast("int")
        around = lambda c: F.explode(F.sequence(cube(c) - 1, cube(c) + 1)).alias(f"c{c}")
        copies = sites.select("place", F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz"), "x", "y", "z")
        for c in "xyz":
            copies = copies.select("*", around(c))
        met = left.select("*", *(cube(c).alias(f"c{c}") for c in "xyz")).join(copies.drop("x", "y", "z"), ["cx", "cy", "cz"])
        chord = F.sqrt((F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2 + (F.col("z") - F.col("pz")) ** 2)
        found = met.select("latitude", "longitude", "place", chord.alias("chord")).withColumn("km", great_circle_km(F.col("chord")))
        best = found.groupBy("latitude", "longitude").agg(F.min(F.struct(F.round("km", 6).alias("rounded"), "place", "km", "chord")).alias("best"))
        # Everything within one cube's length has been met; with cubes of 2, the whole sphere.
        reach = F.lit(True) if size >= 2 else F.col("best.chord") < size * (1 - 1e-6)
        settled = stored(best.filter(reach), "nearest-places")
        done = settled if done is None else done.union(settled)
        left = stored(left.join(settled.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti"), "points")
        size = min(2.0, 2 * size)
    if done is None:
        done = left.join(at.select("latitude", "longitude", F.struct(F.lit(0.0).alias("km"), "place").alias("best")), ["latitude", "longitude"]).limit(0)
    return done.select("latitude", "longitude", F.col("best.km").alias("distance_km"), *(F.col(f"best.place.{c}").alias(c) for c in columns))
