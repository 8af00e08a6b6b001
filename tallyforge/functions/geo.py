"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.numbers import clamp

EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two ``STRUCT<lat, lng>`` points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"]))
    hav_central_angle = haversine(b["lat"] - a["lat"]) + cos_lat_product * haversine(
        b["lng"] - a["lng"]
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(hav_central_angle, 0.0, 1.0)))
