"""Distances on the globe as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance between two places given in degrees, by the haversine formula."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def straight_km(distance: float) -> float:
    """Length of the straight line through the globe between places ``distance`` km apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(distance / (2 * EARTH_RADIUS_KM), math.pi / 2))


def cube_of(latitude: str, longitude: str, side_km: float) -> Column:
    """The cube of space that holds a place, as three whole numbers; works across poles and the date line."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(axis * (EARTH_RADIUS_KM / side_km)).alias(name) for name, axis in axes.items()])
