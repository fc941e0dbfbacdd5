"""Suburb reference data: coordinates for geocoding and boundaries for the base map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.geo import exterior_ring, geo_point, location_suburb
from tabulary.operators.aggregates import first_per_key
from tabulary.operators.joins import null_safe_join
from tabulary.operators.projections import drop_incomplete, with_struct_fields


def suburb_points(suburbs: DataFrame) -> DataFrame:
    """Return the first record's coordinates for each `suburb` name, or nulls if unparseable."""
    named_suburbs = drop_incomplete(suburbs, ["suburb_name"]).select(
        F.col("suburb_name").alias("suburb"),
        "suburb_no",
        geo_point("geo_point").alias("point"),
    )
    points = named_suburbs.select("suburb", "suburb_no", "point.lat", "point.lon")
    return first_per_key(points, ["suburb"], ["suburb_no"])


def with_point(events: DataFrame, points: DataFrame) -> DataFrame:
    """Add the `suburb` of each event's first location and join to `suburb_points` on it."""
    return null_safe_join(
        events.withColumn("suburb", location_suburb("locations")), points, ["suburb"]
    )


def geocode_lookup(events: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Add the `suburb` of each event's first location with its `suburb_no`, `lat` and `lon`."""
    return with_point(events, suburb_points(suburbs))


def suburb_boundaries(suburbs: DataFrame) -> DataFrame:
    """Return the exterior `ring` of every complete suburb record that has one."""
    boundaries = with_struct_fields(
        drop_incomplete(suburbs), F.struct(exterior_ring("geo_shape").alias("ring"))
    )
    return boundaries.where(F.size("ring") > 0).select(
        "suburb_no", "suburb_name", "state_name", "ring"
    )


def boundary_vertices(boundaries: DataFrame) -> DataFrame:
    """Explode `suburb_boundaries` into one row per vertex, numbered in drawing order."""
    vertices = boundaries.select(
        "suburb_no", F.posexplode("ring").alias("vertex_no", "vertex")
    )
    return vertices.select("suburb_no", "vertex_no", "vertex.lon", "vertex.lat")
