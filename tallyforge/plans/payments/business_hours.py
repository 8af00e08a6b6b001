"""Detect payments made outside local business hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.times import local_hour
from tallyforge.sources.tables import create_small_table

ZONES_SCHEMA = (
    "lat_min DOUBLE, lat_max DOUBLE, lng_min DOUBLE, lng_max DOUBLE, zone STRING"
)

# Latitude/longitude bounding boxes and time zones of the default markets. Upper bounds are exclusive.
MARKET_ZONES = (
    (26.0, 40.0, 44.0, 64.0, "Asia/Tehran"),
    (22.0, 26.0, 51.0, 57.0, "Asia/Dubai"),
    (47.0, 55.0, 6.0, 15.0, "Europe/Berlin"),
    (42.0, 47.0, -83.0, -74.0, "America/Toronto"),
)
MAX_BROADCAST_TILES = 500_000


def create_market_zones(spark: SparkSession) -> DataFrame:
    return create_small_table(spark, MARKET_ZONES, ZONES_SCHEMA)


def _explode_degree_tiles(axis: str) -> Column:
    return F.explode(F.sequence(F.floor(f"{axis}_min"), F.floor(f"{axis}_max")))


def _is_within_tile(axis: str) -> Column:
    coordinate = F.col("location")[axis]
    within_bounds = (coordinate >= F.col(f"{axis}_min")) & (
        coordinate < F.col(f"{axis}_max")
    )
    return (F.floor(coordinate) == F.col(f"{axis}_degree")) & within_bounds


def with_zone(payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``zone`` whose bounding box contains each payment, dropping unmatched payments.

    Bounding boxes must not overlap. They are split into one-degree tiles to turn the range lookup into an equi-join.
    """
    tiles = zones.withColumn("lat_degree", _explode_degree_tiles("lat")).withColumn(
        "lng_degree", _explode_degree_tiles("lng")
    )
    tiles = (
        F.broadcast(tiles)
        if tiles.count() <= MAX_BROADCAST_TILES
        else tiles.hint("merge")
    )
    return payments.join(tiles, _is_within_tile("lat") & _is_within_tile("lng")).select(
        *payments.columns, "zone"
    )


def filter_outside_business_hours(
    payments: DataFrame, zones: DataFrame, open_hour: int = 9, close_hour: int = 17
) -> DataFrame:
    """Return payments whose ``local_hour`` is outside ``[open_hour, close_hour)``."""
    localized = with_zone(payments, zones).withColumn(
        "local_hour", local_hour(F.col("event_time"), F.col("zone"))
    )
    return localized.filter(~F.col("local_hour").isin(*range(open_hour, close_hour)))
