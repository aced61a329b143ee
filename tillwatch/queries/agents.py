"""Queries on agent payment volumes and performance."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import agents, reports
from tillwatch.queries.workspace import AS_OF
from tillwatch.sources.dataset import stored_transactions


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 agents by successful payment total over the past 365 days, in descending order."""
    return reports.top_agents(stored_transactions(spark, data_dir), as_of=AS_OF)


def sum_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's successful payment total over the past 365 days, without the top-50 limit."""
    return reports.compute_agent_totals(stored_transactions(spark, data_dir), AS_OF)


def top_agents_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 agents per week, with their rank in the previous week."""
    return agents.rank_agents_weekly(stored_transactions(spark, data_dir))


def agent_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 365-day successful payment totals per agent and day."""
    return agents.compute_rolling_totals(stored_transactions(spark, data_dir))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per agent with its yearly total, failures, hotspots and distant users served."""
    return agents.build_scorecard(stored_transactions(spark, data_dir), AS_OF)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is a high outlier for their agent."""
    return agents.find_amount_outliers(stored_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of payment amounts per agent."""
    return agents.compute_amount_quantiles(stored_transactions(spark, data_dir))


def agent_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's monthly trend over the last full year and its forecast for January."""
    return agents.forecast_volume(stored_transactions(spark, data_dir), AS_OF.year - 1)


def agent_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the same agent name that are aggregated separately."""
    return agents.find_name_variants(stored_transactions(spark, data_dir))


def approx_agent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of agents with high user overlap."""
    return agents.find_overlapping_agents(stored_transactions(spark, data_dir))
