"""Tests for coordinate normalization and grid snapping."""

import math

from tests.support.build import stored
from tests.support.compare import collect_rows
from tillwatch.functions.coordinates import get_grid_cell, get_normalized_point


def test_normalizes_each_axis_independently_only_when_out_of_range(spark):
    cases = {
        (95, 190): (85, -170),
        (200, 437): (-20, 77),
        (-95, -540): (-85, 180),
        (-90, -180): (-90, -180),
        (999.999999, 0.1): (-80.000001, 0.1),
        (12, None): (None, None),
    }
    df = stored(spark, *[{"lat": lat, "lon": lon} for lat, lon in cases])
    assert collect_rows(df.select(*get_normalized_point()).toDF("lat", "lon")) == list(
        cases.values()
    )


def test_grid_cell_rounds_half_to_even_and_avoids_negative_zero(spark):
    cases = {12.7: 12, 12.8: 13.5, 0.75: 0, 2.25: 3, 3.75: 3, -2.25: -3, -0.3: 0}
    snapped = collect_rows(
        stored(spark, *[{"lat": degrees, "lon": degrees} for degrees in cases]).select(
            *get_grid_cell()
        )
    )
    assert snapped == [(expected, expected) for expected in cases.values()]
    assert math.copysign(1, snapped[-1][0]) == 1
