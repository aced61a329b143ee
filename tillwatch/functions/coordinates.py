"""Column expressions for WGS84 coordinates, grid cells and Z-order indexing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    conv,
    cos,
    hypot,
    lit,
    pmod,
    radians,
    rint,
    sin,
    when,
)

# Side length of a grid cell, in degrees.
CELL_DEGREES = 1.5


def has_location() -> Column:
    """Check whether both `lat` and `lon` are non-null."""
    return col("lat").isNotNull() & col("lon").isNotNull()


def normalize_latitude(lat: Column) -> Column:
    """Reflect a latitude at the poles into [-90, 90], e.g. 95 becomes 85."""
    reflected = 90 - F.abs(pmod(lat + 90, lit(360)) - 180)
    return when(lat.between(-90, 90), lat).otherwise(reflected).cast("double")


def normalize_longitude(lon: Column) -> Column:
    """Wrap a longitude into [-180, 180], e.g. 190 becomes -170."""
    wrapped = 180 - pmod(180 - lon, lit(360))
    return when(lon.between(-180, 180), lon).otherwise(wrapped).cast("double")


def get_normalized_point() -> tuple[Column, Column]:
    """Return the row's normalized latitude and longitude, both null if either is missing."""
    has_coordinates = has_location()
    return when(has_coordinates, normalize_latitude(col("lat"))), when(
        has_coordinates, normalize_longitude(col("lon"))
    )


def snap_to_grid(degrees: Column, cell_size: Column | float) -> Column:
    """Round half to even to the nearest multiple of `cell_size`. Adding zero removes negative zero."""
    return rint(degrees / cell_size) * cell_size + 0.0


def get_grid_cell(cell_size: Column | float = CELL_DEGREES) -> list[Column]:
    """Return the center of the row's grid cell as `grid_lat` and `grid_lon`, both null without a location."""
    lat, lon = get_normalized_point()
    return [
        snap_to_grid(lat, cell_size).alias("grid_lat"),
        snap_to_grid(lon, cell_size).alias("grid_lon"),
    ]


def z_order_index(lat: Column, lon: Column) -> Column:
    """Compute the Z-order index of a normalized point at microdegree resolution, preserving spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(rint(degrees * 1e6).cast("long")), 4, 10).cast("long")

    return spread_bits(lat + 90) * 2 + spread_bits(lon + 180)


def to_unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to `x`, `y` and `z` on the unit sphere, avoiding special cases at the poles and antimeridian."""
    phi, lam = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a vector of any length to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))
