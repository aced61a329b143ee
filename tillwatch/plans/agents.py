"""Agent volume metrics and anomaly reports. Agent names are matched exactly, and null is treated as its own agent."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    percentile_approx,
    regexp_replace,
    to_date,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from tillwatch.functions.coordinates import has_location, get_grid_cell
from tillwatch.functions.payments import failed, is_successful, sum_or_zero
from tillwatch.functions.times import timestamp_ntz_literal, truncate_to_week
from tillwatch.operators.joins import join_on, lookup_join
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.picks import first_per_key
from tillwatch.operators.similarity import find_similar_sets
from tillwatch.plans.reports import (
    AGENT_LIMIT,
    YEAR,
    is_successful_in_period,
    hotspot_cells,
    user_distances,
)
from tillwatch.schema import AMOUNT_TYPE, TOTAL_TYPE
from tillwatch.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_AGENT_COLUMN = "agent_name"


def rank_agents_weekly(transactions: DataFrame, limit: int = AGENT_LIMIT) -> DataFrame:
    """Return each week's top `limit` agents by successful amount, with their previous-week rank among all agents."""
    totals = (
        transactions.where(
            is_successful() & col("created_at").isNotNull() & col("amount").isNotNull()
        )
        .groupBy(truncate_to_week(col("created_at")).alias("week_start"), _AGENT_COLUMN)
        .agg(F.sum("amount").alias("total_transaction_amount"))
    )
    sort_keys = {
        "shortfall": -col("total_transaction_amount"),
        "unnamed": isnull(_AGENT_COLUMN),
    }
    by_week = OrderedGroups.of(
        checkpoint(totals.withColumns(sort_keys)),
        ["week_start"],
        [*sort_keys, _AGENT_COLUMN],
    )
    ranked = by_week.running_sum(position=lit(1)).rows
    rank = col("position").cast("int")
    previous_week_window = (
        Window.partitionBy(_AGENT_COLUMN)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_rank = F.min(rank).over(previous_week_window).alias("previous_position")
    return ranked.select(
        "week_start", rank, _AGENT_COLUMN, "total_transaction_amount", previous_rank
    ).where(rank <= limit)


def compute_rolling_totals(transactions: DataFrame) -> DataFrame:
    """Compute each agent's successful amount per active day, with trailing week and year totals ending on that day."""
    daily_totals = (
        transactions.where(is_successful() & col("created_at").isNotNull())
        .groupBy(_AGENT_COLUMN, to_date("created_at").alias("day"))
        .agg(sum_or_zero("amount").alias("day_amount"))
    )
    # Each window partition has at most one row per calendar day, regardless of the agent's volume.
    agent_window = Window.partitionBy(_AGENT_COLUMN).orderBy("day_number")

    def cumulative_sum(days_ago: int) -> Column:
        frame = agent_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum("day_amount").over(frame), lit(0))

    window_days = {"week_amount": 7, "year_amount": YEAR.days}
    rolling_totals = {
        name: (cumulative_sum(0) - cumulative_sum(days)).cast(TOTAL_TYPE)
        for name, days in window_days.items()
    }
    return (
        daily_totals.withColumn("day_number", unix_date("day"))
        .withColumns(rolling_totals)
        .drop("day_number")
    )


def build_scorecard(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per agent with metrics from all three fraud reports."""
    by_user = transactions.groupBy(_AGENT_COLUMN, "email").agg(
        count("*").alias("rows"),
        count_if(failed()).alias("failures"),
        F.sum(when(is_successful_in_period(as_of), col("amount"))).alias("amount"),
    )
    activity = (
        lookup_join(by_user, user_distances(transactions), ["email"], "left")
        .groupBy(_AGENT_COLUMN)
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.sum("failures").alias("failed_count"),
            count("*").alias("user_count"),
            count("max_distance_meters").alias("distant_user_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("year_amount"),
        )
    )
    failure_cells = (
        transactions.where(failed() & has_location())
        .select(_AGENT_COLUMN, *get_grid_cell())
        .distinct()
    )
    agent_hotspots = lookup_join(
        failure_cells,
        hotspot_cells(transactions),
        ["grid_lat", "grid_lon"],
        "left_semi",
    )
    scorecard = join_on(
        activity, agent_hotspots.groupBy(_AGENT_COLUMN).count(), [_AGENT_COLUMN], "left"
    )
    hotspot_count = zeroifnull("count").alias("hotspot_count")
    return scorecard.select(
        *activity.drop("year_amount").columns, hotspot_count, "year_amount"
    )


def find_amount_outliers(transactions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find amounts more than `iqr_multiplier` interquartile ranges above their agent's upper quartile.

    Quartiles are exact, computed from a cumulative histogram of each agent's distinct amounts.
    """
    payments = transactions.where(col("amount").isNotNull()).select(
        "transaction_id", _AGENT_COLUMN, "amount"
    )
    histogram = checkpoint(payments.groupBy(_AGENT_COLUMN, "amount").count())
    cumulative = (
        OrderedGroups.of(histogram, [_AGENT_COLUMN], ["amount"])
        .running_sum(up_to=col("count"))
        .rows
    )
    agent_counts = histogram.groupBy(_AGENT_COLUMN).agg(F.sum("count").alias("size"))

    def nth_quartile(n: int) -> Column:
        return F.min(when(col("up_to") * 4 >= col("size") * n, col("amount")))

    quartiles = (
        lookup_join(cumulative, agent_counts, [_AGENT_COLUMN])
        .groupBy(_AGENT_COLUMN)
        .agg(
            nth_quartile(1).alias("lower_quartile"),
            nth_quartile(3).alias("upper_quartile"),
        )
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return lookup_join(payments, quartiles, [_AGENT_COLUMN]).where(
        col("amount") > q3 + (q3 - q1) * iqr_multiplier
    )


def compute_amount_quantiles(
    transactions: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles of each agent's successful amounts.

    Each estimate is an observed amount with a relative rank error of at most about 1 / `accuracy`.
    """
    cents = percentile_approx(
        (col("amount") * 100).cast("long"), list(quantiles.values()), accuracy
    )
    estimates = [
        (cents[i].cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias(name)
        for i, name in enumerate(quantiles)
    ]
    successes = transactions.where(is_successful() & col("amount").isNotNull())
    return successes.groupBy(_AGENT_COLUMN).agg(
        count("*").alias("amount_count"), *estimates
    )


def forecast_volume(transactions: DataFrame, year: int) -> DataFrame:
    """Fit a least-squares trend to each agent's twelve monthly totals for `year` and forecast the next month.

    The fit is linear in the amounts, so it is computed from exact sums in one pass and empty months count as 0.
    """
    num_months = 12
    month = F.month("created_at")
    created_at = col("created_at")
    in_year = (created_at >= timestamp_ntz_literal(datetime(year, 1, 1))) & (
        created_at < timestamp_ntz_literal(datetime(year + 1, 1, 1))
    )
    doubled_month_deviation = 2 * month - (num_months + 1)
    slope = F.sum(col("amount") * doubled_month_deviation).cast("double") / (
        num_months * (num_months**2 - 1) / 6
    )
    forecast = F.sum("amount").cast("double") / num_months + slope * (
        (num_months + 1) / 2
    )
    return (
        transactions.where(is_successful() & col("amount").isNotNull() & in_year)
        .groupBy(_AGENT_COLUMN)
        .agg(
            bit_count(bit_or(F.pow(2, month).cast("int"))).alias("active_months"),
            slope.alias("monthly_trend"),
            forecast.alias("forecast_amount"),
        )
    )


def find_name_variants(transactions: DataFrame) -> DataFrame:
    """Map agent names that differ only in case or whitespace to their most frequent variant."""
    normalized_name = trim(regexp_replace(lower(_AGENT_COLUMN), "[ \t\r\n]+", " "))
    variants = (
        transactions.groupBy(_AGENT_COLUMN)
        .agg(count("*").alias("row_count"))
        .withColumn("form", normalized_name)
    )
    variants = checkpoint(variants).where(col("form") != "")
    most_frequent = first_per_key(
        variants, ["form"], [-col("row_count"), _AGENT_COLUMN], count_as="spellings"
    )
    canonical_names = most_frequent.where(col("spellings") > 1).select(
        "form", col(_AGENT_COLUMN).alias("main_name")
    )
    return lookup_join(variants, canonical_names, ["form"]).select(
        _AGENT_COLUMN, "main_name", "row_count"
    )


def find_overlapping_agents(
    transactions: DataFrame, min_similarity: float = 0.3, min_users: int = 5
) -> DataFrame:
    """Find pairs of non-null agents whose user sets have a Jaccard similarity of at least `min_similarity`.

    High overlap suggests duplicate agents or collusion. The similarity is an estimate, so pairs up to
    0.04 (four standard errors) below the threshold are also returned.
    """
    agent_users = transactions.select(
        col(_AGENT_COLUMN).alias("owner"), col("email").alias("member")
    ).dropna()
    return find_similar_sets(agent_users, min_similarity, min_users, margin=0.04).toDF(
        "agent_a", "agent_b", "approx_similarity"
    )
