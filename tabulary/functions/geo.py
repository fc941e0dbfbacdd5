"""Geospatial expressions for points, boundaries and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column, bind_once
from tabulary.functions.documents import parse_json_column

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT_PATTERN = rf"\A *{_DECIMAL_PATTERN} *, *{_DECIMAL_PATTERN} *\z"
_POLYGON_SCHEMA = "array<array<array<double>>>"


def point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Build a (lon, lat) point struct."""
    return F.struct(column(lon).alias("lon"), column(lat).alias("lat"))


def geo_point(text: ColumnOrName) -> Column:
    """Parse a "latitude, longitude" string into a point; return null if malformed."""
    text = column(text)
    lat, lon = (
        F.substring_index(text, ",", count).try_cast("double") for count in (1, -1)
    )
    return F.when(text.rlike(_POINT_PATTERN), point(lon, lat))


def exterior_ring(geojson_col: str) -> Column:
    """Extract the exterior ring points of a GeoJSON Polygon or a MultiPolygon's first polygon.

    Return null for other geometry types and invalid JSON.
    """

    def parse_first_element(coordinates_type: str) -> Column:
        geometry = parse_json_column(
            geojson_col, f"struct<coordinates:{coordinates_type}>"
        )
        return F.get(geometry["coordinates"], 0)

    def extract_ring(geometry_type: Column) -> Column:
        return F.when(
            geometry_type == "Polygon", parse_first_element(_POLYGON_SCHEMA)
        ).when(
            geometry_type == "MultiPolygon",
            F.get(parse_first_element(f"array<{_POLYGON_SCHEMA}>"), 0),
        )

    coordinates = bind_once(
        parse_json_column(geojson_col, "struct<type:string>")["type"], extract_ring
    )
    return F.transform(coordinates, lambda pair: point(F.get(pair, 0), F.get(pair, 1)))


def location_suburb(locations: ColumnOrName) -> Column:
    """Return the suburb of the first address in the array, or null if there is none."""
    return F.get(column(locations), 0)["suburb"]


def location_count(locations: ColumnOrName) -> Column:
    """Return the number of addresses in the array, or 0 if it is null."""
    return F.coalesce(F.array_size(column(locations)), F.lit(0))
