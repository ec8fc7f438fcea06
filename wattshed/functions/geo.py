"""Distances, datum conversions and map marker positions. All coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    atan2,
    coalesce,
    cos,
    degrees,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from wattshed.functions.numbers import finite_or_null

EARTH_RADIUS_KM = 6371.0
GOLDEN_ANGLE = 137.508

# GCJ-02 datum parameters: the bounding box, the ellipsoid, and the harmonics of the
# offset as (amplitude in metres, frequency in half cycles per degree).
GCJ02_LONGITUDES = (72.004, 137.8347)
GCJ02_LATITUDES = (0.8293, 55.8271)
SEMI_MAJOR_AXIS = 6378245.0
ECCENTRICITY_SQUARED = 0.00669342162296594323
COMMON_HARMONICS = ((20, 6), (20, 2))
NORTH_HARMONICS = ((20, 1), (40, 1 / 3), (160, 1 / 12), (320, 1 / 30))
EAST_HARMONICS = ((20, 1), (40, 1 / 3), (150, 1 / 12), (300, 1 / 30))

INVERSION_STEPS = 8


def distance_km(
    longitude: Column, latitude: Column, to_longitude: float, to_latitude: float
) -> Column:
    """Return the great-circle (haversine) distance to a point, or null if a coordinate is null or not finite."""
    longitude = finite_or_null(longitude)
    latitude = finite_or_null(latitude)
    lat_term = sin(radians(latitude - to_latitude) / 2) ** 2
    lon_term = sin(radians(longitude - to_longitude) / 2) ** 2
    haversine = F.abs(
        lat_term
        + cos(radians(latitude)) * math.cos(math.radians(to_latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def point(longitude: Column, latitude: Column) -> Column:
    """Build a position struct with ``longitude`` and ``latitude`` fields."""
    return struct(longitude.alias("longitude"), latitude.alias("latitude"))


def gcj02_applies(position: Column) -> Column:
    """Check whether the position is inside the GCJ-02 bounding box. Never returns null."""
    in_bounds = position["longitude"].between(*GCJ02_LONGITUDES) & position[
        "latitude"
    ].between(*GCJ02_LATITUDES)
    return coalesce(in_bounds, lit(False))


def _sum_harmonics(
    offset: Column, harmonics: tuple[tuple[float, float], ...]
) -> Column:
    return sum(
        sin(offset * (math.pi * frequency)) * (2 / 3 * amplitude)
        for amplitude, frequency in harmonics
    )


def gcj02_shift(position: Column) -> Column:
    """Apply the GCJ-02 offset to a WGS-84 position without checking the bounding box."""
    x = position["longitude"] - 105
    y = position["latitude"] - 35
    common_term = 0.1 * x * y + _sum_harmonics(x, COMMON_HARMONICS)
    sqrt_abs_x = sqrt(F.abs(x))
    metres_north = (
        -100
        + 2 * x
        + 3 * y
        + 0.2 * y * y
        + 0.2 * sqrt_abs_x
        + common_term
        + _sum_harmonics(y, NORTH_HARMONICS)
    )
    metres_east = (
        300
        + x
        + 2 * y
        + 0.1 * x * x
        + 0.1 * sqrt_abs_x
        + common_term
        + _sum_harmonics(x, EAST_HARMONICS)
    )

    latitude_rad = radians(position["latitude"])
    curvature_factor = 1 - ECCENTRICITY_SQUARED * sin(latitude_rad) ** 2
    meridian_radius = (
        SEMI_MAJOR_AXIS * (1 - ECCENTRICITY_SQUARED) / curvature_factor**1.5
    )
    parallel_radius = SEMI_MAJOR_AXIS * cos(latitude_rad) / sqrt(curvature_factor)
    return point(
        position["longitude"] + degrees(metres_east / parallel_radius),
        position["latitude"] + degrees(metres_north / meridian_radius),
    )


def wgs84_to_gcj02(position: Column) -> Column:
    """Convert WGS-84 to GCJ-02. Positions outside the GCJ-02 bounding box are unchanged."""
    return when(gcj02_applies(position), gcj02_shift(position)).otherwise(position)


def gcj02_to_wgs84(position: Column) -> Column:
    """Convert GCJ-02 to WGS-84. Positions outside the GCJ-02 bounding box are unchanged.

    Uses fixed-point iteration. The offset varies by under 1% of the distance moved, so subtracting
    the residual from the estimate gains at least two digits of precision per iteration.
    """

    def refine_estimate(estimate: Column, _step: Column) -> Column:
        shifted = gcj02_shift(estimate)
        return point(
            *(
                estimate[axis] - (shifted[axis] - position[axis])
                for axis in ("longitude", "latitude")
            )
        )

    wgs84_position = aggregate(
        array_repeat(lit(0), INVERSION_STEPS), position, refine_estimate
    )
    return when(gcj02_applies(position), wgs84_position).otherwise(position)


def plot_position(centre: Column, station_id: Column) -> Column:
    """Return a deterministic marker position near ``centre`` for a station without coordinates.

    Consecutive IDs are placed a golden angle apart on four rings to avoid overlapping markers.
    """
    angle = radians(pmod(station_id * GOLDEN_ANGLE, 360))
    radius = 0.012 + 0.007 * pmod(station_id, 4)
    return point(
        F.round(centre["longitude"] + radius * cos(angle), 6),
        F.round(
            centre["latitude"] + radius * sin(angle) * cos(radians(centre["latitude"])),
            6,
        ),
    )
