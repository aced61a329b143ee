"""Spatial analysis of payment failures by grid cell, density cluster and monitored area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
    when,
)

from tillwatch.functions.coordinates import (
    CELL_DEGREES,
    has_location,
    get_grid_cell,
    get_normalized_point,
    snap_to_grid,
)
from tillwatch.functions.payments import failed, is_successful, sum_or_zero
from tillwatch.operators.components import with_component
from tillwatch.operators.joins import join_on
from tillwatch.operators.picks import top_per_key
from tillwatch.operators.spatial.density import cluster_by_density
from tillwatch.operators.spatial.grid import Grid, circle_join
from tillwatch.operators.spatial.nearest import find_nearest_neighbours
from tillwatch.plans.reports import (
    FAILURE_THRESHOLD,
    FAR_METERS,
    hotspot_cells,
    filter_with_location,
)
from tillwatch.scratch import checkpoint

ZOOM_LEVELS = (CELL_DEGREES, CELL_DEGREES / 4, CELL_DEGREES / 16)

_CELL_KEYS = ["grid_lat", "grid_lon"]
_AREA_GRID = Grid(side_meters=25_000)


def assign_grid_cells(
    transactions: DataFrame, cell_size: float = CELL_DEGREES
) -> DataFrame:
    """Return each transaction's normalized coordinates and grid cell centre, or nulls if it has no location."""
    lat, lon = get_normalized_point()
    return transactions.select(
        "transaction_id",
        lat.alias("point_lat"),
        lon.alias("point_lon"),
        *get_grid_cell(cell_size),
    )


def compute_failure_rates(
    transactions: DataFrame, cell_sizes: Sequence[float] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the failure rate of completed payments per grid cell at each cell size.

    Using a rate avoids flagging cells just because they have high volume.
    """
    size = col("cell_size")
    return (
        filter_with_location(transactions.where(failed() | is_successful()))
        .select(
            "lat",
            "lon",
            when(failed(), col("email")).alias("failed_user"),
            failed().alias("failed"),
        )
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy(
            size,
            snap_to_grid(col("lat"), size).alias("grid_lat"),
            snap_to_grid(col("lon"), size).alias("grid_lon"),
        )
        .agg(
            count("*").alias("transaction_count"),
            count_if("failed").alias("failed_count"),
            count_distinct("failed_user").alias("failed_users"),
        )
        .withColumn("failure_rate", col("failed_count") / col("transaction_count"))
    )


def detect_failure_surges(
    transactions: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    lookback_days: int = 28,
    factor: int = 3,
) -> DataFrame:
    """Find days on which a cell's failure count exceeds both `threshold` and `factor` times its baseline.

    The baseline is the cell's daily mean over the preceding `lookback_days`.
    """
    daily_failures = (
        transactions.where(failed() & has_location() & col("created_at").isNotNull())
        .groupBy(*get_grid_cell(), to_date("created_at").alias("day"))
        .agg(count("*").alias("failed_count"))
    )
    # Each window partition has at most one row per calendar day, regardless of the cell's failure count.
    lookback_window = (
        Window.partitionBy(*_CELL_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    failed_count = col("failed_count")
    with_baseline = daily_failures.withColumn(
        "prior_count", coalesce(F.sum(failed_count).over(lookback_window), lit(0))
    )
    return with_baseline.where(
        (failed_count > threshold)
        & (failed_count * lookback_days > col("prior_count") * factor)
    )


def rank_hotspot_agents(
    transactions: DataFrame, threshold: int = FAILURE_THRESHOLD, limit: int = 3
) -> DataFrame:
    """Return the top `limit` agents by failure count in each hotspot, with their share of its failures."""
    by_agent = (
        transactions.where(failed())
        .groupBy(*get_grid_cell(), "agent_name")
        .agg(count("*").alias("failed_count"))
    )
    top_agents = top_per_key(
        by_agent,
        _CELL_KEYS,
        [desc("failed_count"), asc_nulls_last("agent_name")],
        limit,
    )
    totals = (
        by_agent.groupBy(*_CELL_KEYS)
        .agg(F.sum("failed_count").alias("total"))
        .where(col("total") > threshold)
    )
    share = (col("failed_count") / col("total")).alias("failure_share")
    return join_on(top_agents, totals, _CELL_KEYS).select(
        *_CELL_KEYS, "position", "agent_name", "failed_count", share
    )


def group_hotspots_into_regions(
    transactions: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Assign each hotspot to a region: a connected component of hotspot cells that share an edge or corner.

    Each region is identified by its smallest (`grid_lat`, `grid_lon`) cell.
    """
    grid_width = round(360 / CELL_DEGREES)

    def cell_id(row_offset: int, column_offset: int) -> Column:
        row, column = ((col(axis) / CELL_DEGREES).cast("long") for axis in _CELL_KEYS)
        return (row + row_offset) * grid_width + pmod(
            column + column_offset, lit(grid_width)
        )

    # The global grid has fewer than 30,000 cells, which bounds the data size in all steps below.
    cells = checkpoint(
        hotspot_cells(transactions, threshold)
        .dropna()
        .withColumn("node", cell_id(0, 0))
    )
    forward_neighbour = explode(
        array(cell_id(0, 1), cell_id(1, -1), cell_id(1, 0), cell_id(1, 1))
    )
    candidate_edges = cells.select(col("node").alias("a"), forward_neighbour.alias("b"))
    edges = candidate_edges.join(cells.select(col("node").alias("b")), "b", "left_semi")
    region_window = Window.partitionBy("component")
    min_cell = F.min(struct(*_CELL_KEYS)).over(region_window)
    return with_component(cells, "node", edges).select(
        *_CELL_KEYS,
        min_cell.grid_lat.alias("region_lat"),
        min_cell.grid_lon.alias("region_lon"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("failed_transaction_count").over(region_window).alias("region_failures"),
    )


def cluster_failures(
    transactions: DataFrame,
    radius_meters: float = FAR_METERS,
    min_neighbours: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Apply density-based clustering to failures that have a location, to find hotspots of arbitrary shape."""
    failures = filter_with_location(transactions.where(failed())).select(
        "transaction_id", "lat", "lon"
    )
    return cluster_by_density(
        failures, "transaction_id", radius_meters, min_neighbours
    ).drop("lat", "lon")


def aggregate_area_activity(transactions: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate transaction, failure and user counts and the successful amount within each monitored area's radius.

    Areas with no activity get 0 for every metric.
    """
    circles = filter_with_location(
        areas.select("area_id", "lat", "lon", "radius_meters")
    )
    circles = circles.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})
    matched = circle_join(
        filter_with_location(transactions).select(
            "lat", "lon", "email", "status", "amount"
        ),
        circles,
        _AREA_GRID,
    )
    totals = matched.groupBy("area_id").agg(
        count("*").alias("transaction_count"),
        count_if(failed()).alias("failed_count"),
        count_distinct("email").alias("user_count"),
        sum_or_zero(when(is_successful(), col("amount"))).alias("success_amount"),
    )
    return areas.select("area_id").join(totals, "area_id", "left").fillna(0)


def find_nearest_failures(
    transactions: DataFrame, areas: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the `limit` failed transactions nearest to each monitored area's centre, with no distance cutoff."""
    global_group = lit(0).alias("group")
    failures = filter_with_location(transactions.where(failed())).select(
        "lat", "lon", "transaction_id"
    )
    # Failures at the same coordinates tie on distance, so at most `limit` per location are needed.
    failures = top_per_key(failures, ["lat", "lon"], ["transaction_id"], limit).drop(
        "position"
    )
    query_points = filter_with_location(areas).select(
        global_group, "area_id", "lat", "lon"
    )
    nearest = find_nearest_neighbours(
        query_points,
        checkpoint(failures.select(global_group, "*")),
        limit,
        ties=["transaction_id"],
    )
    return nearest.select(
        "area_id",
        "position",
        "place.transaction_id",
        col("meters").alias("distance_meters"),
    )
