"""Geospatial expressions using a spherical Earth model. Longitudes and latitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tapstand.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0

Position = tuple[ColumnOrName, ColumnOrName]


def is_located(position: Position) -> Column:
    """Return whether the coordinates are valid. Longitude 0 is a sentinel for a missing reading."""
    longitude, latitude = map(column, position)
    return (longitude != 0) & longitude.between(-180, 180) & latitude.between(-90, 90)


def earth_axes(position: Position) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in km.

    The nearest point by chord length is also the nearest by great-circle distance, so a Euclidean
    nearest-neighbour search is correct at any latitude and across the antimeridian.
    """
    longitude, latitude = (radians(column(angle)) for angle in position)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def surface_km(chord_km: ColumnOrName) -> Column:
    """Convert a chord length to great-circle distance in km, rounded to the nearest metre."""
    sine = column(chord_km) / (2 * EARTH_RADIUS_KM)
    half_angle = asin(when(sine > 1, 1.0).otherwise(sine))
    return F.round(2 * EARTH_RADIUS_KM * half_angle, 3)


def distance_km(start: Position, end: Position) -> Column:
    """Return the great-circle distance between two positions, in km."""
    start_xyz = earth_axes(start)
    end_xyz = earth_axes(end)
    return surface_km(
        sqrt(sum(F.pow(start_xyz[axis] - end_xyz[axis], 2) for axis in start_xyz))
    )
