"""Geospatial queries on payment failures."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import hotspots, reports
from tillwatch.sources.dataset import stored_transactions, watch_areas


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1.5-degree grid cells with more than two failures, in descending order of failure count."""
    return reports.failure_hotspots(stored_transactions(spark, data_dir))


def count_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for every grid cell with at least one failure."""
    return reports.hotspot_cells(stored_transactions(spark, data_dir), threshold=0)


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's in-range coordinates and grid cell."""
    return hotspots.assign_grid_cells(stored_transactions(spark, data_dir))


def cell_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per grid cell at three resolutions."""
    return hotspots.compute_failure_rates(stored_transactions(spark, data_dir))


def hotspot_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a grid cell's failures spiked relative to the previous four weeks."""
    return hotspots.detect_failure_surges(stored_transactions(spark, data_dir))


def hotspot_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by failure count in each hotspot."""
    return hotspots.rank_hotspot_agents(stored_transactions(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent hotspots into regions."""
    return hotspots.group_hotspots_into_regions(stored_transactions(spark, data_dir))


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failures by density, using a 5 km neighbourhood radius."""
    return hotspots.cluster_failures(stored_transactions(spark, data_dir))


def area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, failures and users within the radius of each watch area."""
    return hotspots.aggregate_area_activity(
        stored_transactions(spark, data_dir), watch_areas(spark, data_dir)
    )


def nearest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten failures nearest to the centre of each watch area."""
    return hotspots.find_nearest_failures(
        stored_transactions(spark, data_dir), watch_areas(spark, data_dir)
    )
