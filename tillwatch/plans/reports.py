"""The three fraud reports: distant users, failure hotspots and top agents."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first, lit

from tillwatch.concurrency import together
from tillwatch.functions.coordinates import (
    CELL_DEGREES,
    has_location,
    get_grid_cell,
    get_normalized_point,
)
from tillwatch.functions.payments import failed, is_successful
from tillwatch.functions.times import timestamp_ntz_literal
from tillwatch.operators.picks import top_per_key
from tillwatch.operators.spatial.farthest import farthest_pairs
from tillwatch.scratch import checkpoint, observe_metrics
from tillwatch.sources.transactions import TransactionTable

log = logging.getLogger(__name__)

# Default report thresholds. The distance and the failure count must be strictly exceeded.
FAR_METERS = 5000.0
FAILURE_THRESHOLD = 2
AGENT_LIMIT = 50
YEAR = timedelta(days=365)
PREVIEW_ROWS = 10


def filter_with_location(transactions: DataFrame) -> DataFrame:
    """Return the rows that have a location, with `lat` and `lon` normalized to their valid ranges."""
    return transactions.where(has_location()).withColumns(
        dict(zip(("lat", "lon"), get_normalized_point()))
    )


def get_user_observations(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each user's timestamped locations as (`group`, `lat`, `lon`, `time`) plus `extra_columns`."""
    timestamped = filter_with_location(transactions).where(
        col("created_at").isNotNull()
    )
    return timestamped.select(
        col("email").alias("group"),
        "lat",
        "lon",
        col("created_at").alias("time"),
        *extra_columns
    )


def user_distances(
    transactions: DataFrame, far_meters: float = FAR_METERS
) -> DataFrame:
    """Return the rows of `distant_users`, unsorted."""
    pairs = farthest_pairs(get_user_observations(transactions), far_meters)
    return pairs.select(
        col("group").alias("email"), col("meters").alias("max_distance_meters")
    )


def distant_users(transactions: DataFrame, far_meters: float = FAR_METERS) -> DataFrame:
    """Return users with two transactions at different times and more than `far_meters` apart, largest distance first."""
    return user_distances(transactions, far_meters).orderBy(
        *_ranking_order("max_distance_meters", "email")
    )


def hotspot_cells(
    transactions: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    size: float = CELL_DEGREES,
) -> DataFrame:
    """Return the rows of `failure_hotspots`, unsorted."""
    counts = (
        transactions.where(failed())
        .groupBy(*get_grid_cell(size))
        .agg(count("*").alias("failed_transaction_count"))
    )
    return counts.where(col("failed_transaction_count") > threshold)


def failure_hotspots(
    transactions: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    size: float = CELL_DEGREES,
) -> DataFrame:
    """Return grid cells with more than `threshold` failures, largest count first. Failures with no location form one cell."""
    cells = hotspot_cells(transactions, threshold, size)
    return cells.orderBy(
        *_ranking_order("failed_transaction_count", "grid_lat", "grid_lon")
    )


def is_successful_in_period(
    as_of: datetime | None = None, period: timedelta = YEAR
) -> Column:
    """Check whether a row succeeded at most `period` before `as_of` (default: now). Future rows also match."""
    return is_successful() & (
        col("created_at") >= timestamp_ntz_literal(as_of) - lit(period)
    )


def compute_agent_totals(
    transactions: DataFrame, as_of: datetime | None = None, period: timedelta = YEAR
) -> DataFrame:
    """Sum each agent's successful transaction amounts over the period. The total is null if all amounts are null."""
    successful = transactions.where(is_successful_in_period(as_of, period))
    return successful.groupBy("agent_name").agg(
        F.sum("amount").alias("total_transaction_amount")
    )


def select_top_agents(totals: DataFrame, limit: int = AGENT_LIMIT) -> DataFrame:
    """Return the top `limit` rows of `compute_agent_totals`, sorted by total descending with nulls first."""
    return totals.orderBy(
        *_ranking_order("total_transaction_amount", "agent_name")
    ).limit(limit)


def top_agents(
    transactions: DataFrame,
    limit: int = AGENT_LIMIT,
    as_of: datetime | None = None,
    period: timedelta = YEAR,
) -> DataFrame:
    """Return the agents with the largest successful transaction totals in the `period` before `as_of` (default: now)."""
    return select_top_agents(compute_agent_totals(transactions, as_of, period), limit)


def read_past_year(table: TransactionTable, as_of: datetime | None = None) -> DataFrame:
    """Read a superset of the rows needed for the year before `as_of` (default: now), skipping older files."""
    # The session's time zone may be more than a day behind this machine's.
    return table.during((as_of or datetime.now() - timedelta(days=2)) - YEAR)


class Report(NamedTuple):
    """The unsorted `rows` of one report and their count. The last column is the metric used for ranking."""

    name: str
    rows: DataFrame
    size: int

    def ranking(self) -> list[Column]:
        """Return the sort order: metric descending with nulls first, and the other columns as tie-breakers."""
        *tie_breakers, metric = self.rows.columns
        return _ranking_order(metric, *tie_breakers)

    def in_order(self) -> DataFrame:
        """Return the rows sorted by `ranking`."""
        return self.rows.orderBy(*self.ranking())


@dataclass(frozen=True)
class FraudReports:
    """Run all three reports on a DataFrame or a table. In combined output, each row is null in other reports' columns."""

    failure_threshold: int = FAILURE_THRESHOLD
    agent_limit: int = AGENT_LIMIT
    as_of: datetime | None = None
    far_meters: float = FAR_METERS

    def each(self, transactions: DataFrame | TransactionTable) -> list[Report]:
        """Compute the reports concurrently and return them as a list."""
        if isinstance(transactions, TransactionTable):
            transactions, recent = transactions.read(), read_past_year(
                transactions, self.as_of
            )
        else:
            recent = transactions
        plans = {
            "distant_users": partial(user_distances, transactions, self.far_meters),
            "failure_hotspots": partial(
                hotspot_cells, transactions, self.failure_threshold
            ),
            "top_agents": partial(top_agents, recent, self.agent_limit, self.as_of),
        }
        return together(
            transactions.sparkSession,
            *[partial(_compute_report, *named_plan) for named_plan in plans.items()]
        )

    def in_full(self, transactions: DataFrame | TransactionTable) -> DataFrame:
        """Return all rows of all reports, sorted by the `report` name column and then by metric descending."""
        reports = self.each(transactions)
        sort_columns = [column for report in reports for column in report.ranking()]
        return _union_reports(
            _add_report_name(report.name, report.rows) for report in reports
        ).orderBy("report", *sort_columns)

    def summary(
        self,
        transactions: DataFrame | TransactionTable,
        preview_rows: int = PREVIEW_ROWS,
    ) -> DataFrame:
        """Return each report's top rows with their `position` and its row count in `report_rows`. Include all top agents."""
        limits = preview_rows, preview_rows, self.agent_limit
        return _union_reports(map(_preview, self.each(transactions), limits))


def _compute_report(name: str, plan: Callable[[], DataFrame]) -> Report:
    rows, observation = observe_metrics(plan(), size=count("*"))
    report = Report(name, checkpoint(rows), observation.get["size"])
    log.info("Report %s has %d rows", name, report.size)
    return report


def _add_report_name(name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(name).alias("report"), "*")


def _ranking_order(metric: str, *tie_breakers: str) -> list[Column]:
    return [desc_nulls_first(metric), *map(asc_nulls_last, tie_breakers)]


def _preview(report: Report, limit: int) -> DataFrame:
    """Return the top `limit` rows of a report. Only those rows are shuffled to a single task."""
    top_rows = _add_report_name(report.name, report.in_order().limit(limit))
    row_count = lit(report.size).cast("long").alias("report_rows")
    ranked = top_per_key(top_rows, ["report"], report.ranking(), limit)
    return ranked.select("report", "position", row_count, *report.rows.columns)


def _union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
