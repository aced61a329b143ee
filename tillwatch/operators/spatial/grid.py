"""Distance joins on a grid of nearly equal-sized cells that wraps at the poles and the antimeridian."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    when,
)

from tillwatch.functions import geodesy
from tillwatch.operators.joins import lookup_join


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, each divided into cells at most `side_meters` in height and width."""

    side_meters: float

    @classmethod
    def within(cls, max_meters: float) -> "Grid":
        """Create a grid in which any two points in the same cell are less than `max_meters` apart."""
        return cls(max_meters / math.sqrt(2) * 0.999)

    def cell(self, lat: Column, lon: Column) -> Column:
        """Return the ID of the cell that contains a point."""
        band = self._band(lat)
        num_columns = self._columns(band)
        return self._number(band, self._column(lon, num_columns), num_columns)

    def cover(
        self, df: DataFrame, lat: Column, lon: Column, radius_meters: Column
    ) -> DataFrame:
        """Explode each row into one row per `cell` that may contain a point within `radius_meters` of it."""
        angular_radius = (
            radius_meters + geodesy.DISTANCE_TOLERANCE_METERS
        ) / geodesy.MIN_CURVATURE_RADIUS
        lat_delta = degrees(angular_radius)
        excludes_poles = F.abs(lat) + lat_delta < 90 - 1e-6
        lon_delta = when(
            excludes_poles, degrees(asin(sin(angular_radius) / cos(radians(lat))))
        ).otherwise(180)
        south = greatest(lat - lat_delta, lit(-90))
        north = least(lat + lat_delta, lit(90))
        bands = sequence(self._band(south), self._band(north))

        band = col("_band")
        num_columns = col("_columns")
        west_idx = col("_west")
        east_idx = least(
            self._column(lon + col("_width"), num_columns), west_idx + num_columns - 1
        )
        return (
            df.select("*", lon_delta.alias("_width"), explode(bands).alias("_band"))
            .withColumn("_columns", self._columns(band))
            .withColumn("_west", self._column(lon - col("_width"), num_columns))
            .withColumn("_column", explode(sequence(west_idx, east_idx)))
            .select(
                *df.columns,
                self._number(band, col("_column"), num_columns).alias("cell")
            )
        )

    @property
    def _degrees(self) -> float:
        return math.degrees(self.side_meters / geodesy.MAX_CURVATURE_RADIUS)

    def _band(self, lat: Column) -> Column:
        return floor(lat / self._degrees)

    def _columns(self, band: Column) -> Column:
        min_abs_lat = greatest(band, -band - 1) * self._degrees
        return floor(360 / self._degrees * F.abs(cos(radians(min_abs_lat)))) + 1

    def _column(self, lon: Column, num_columns: Column) -> Column:
        return floor(lon / 360 * num_columns)

    def _number(self, band: Column, column_idx: Column, num_columns: Column) -> Column:
        return band * (math.floor(360 / self._degrees) + 1) + pmod(
            column_idx, num_columns
        )


def circle_join(points: DataFrame, circles: DataFrame, grid: Grid) -> DataFrame:
    """Join each point to every circle (`centre_lat`, `centre_lon`, `radius_meters`) that contains it."""
    point_coords = col("lat"), col("lon")
    centre = (col("centre_lat"), col("centre_lon"))
    radius = col("radius_meters")
    circle_cells = grid.cover(circles.where(radius >= 0), *centre, radius)
    return _filter_within_distance(
        lookup_join(
            points.withColumn("cell", grid.cell(*point_coords)), circle_cells, ["cell"]
        ),
        point_coords + centre,
        radius,
    )


def _filter_within_distance(
    pairs: DataFrame,
    endpoints: tuple[Column, Column, Column, Column],
    max_meters: Column,
) -> DataFrame:
    """Keep the pairs whose `endpoints` are at most `max_meters` apart.

    Only borderline pairs leave the JVM for an exact distance calculation.
    """
    definitely_in_range = geodesy.at_most_meters(*endpoints) <= max_meters
    borderline = pairs.where(
        ~definitely_in_range & (geodesy.at_least_meters(*endpoints) <= max_meters)
    )
    with_distances = borderline.withColumn(
        "_exact", geodesy.distance_meters(*endpoints)
    )
    return pairs.where(definitely_in_range).union(
        with_distances.where(col("_exact") <= max_meters).drop("_exact")
    )
