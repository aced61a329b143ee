"""Per-user transaction sequence analysis: velocity, failure streaks, double charges and retries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, zeroifnull

from tillwatch.functions.payments import failed, is_successful
from tillwatch.functions.times import timedelta_to_micros, micros_between
from tillwatch.operators.as_of import as_of_join_forward
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.trailing import TrailingSum, add_trailing_sums
from tillwatch.plans.reports import FAILURE_THRESHOLD
from tillwatch.schema import TOTAL_TYPE

# Attempts that match on these columns are treated as the same payment.
PAYMENT_KEYS = ("email", "phone_number", "amount")

_ORDER_COLUMNS = ["created_at", "transaction_id"]


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the user's trailing one-hour and one-day activity for each timestamped transaction.

    Both windows include the transaction itself and any others with the same timestamp.
    """
    hour, day = timedelta(hours=1), timedelta(days=1)
    attempts = _filter_timestamped(transactions).select(
        *_ORDER_COLUMNS, "email", "amount", failed().eqNullSafe(True).alias("failed")
    )
    sums = {
        "hour_count": TrailingSum(lit(1), hour),
        "day_count": TrailingSum(lit(1), day),
        "day_failures": TrailingSum(col("failed").cast("int"), day),
        "day_amount": TrailingSum(zeroifnull("amount"), day),
    }
    velocity = add_trailing_sums(attempts, ["email"], "created_at", sums).select(
        "transaction_id", *sums
    )
    return velocity.withColumn("day_amount", col("day_amount").cast(TOTAL_TYPE))


def find_failure_streaks(
    transactions: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Find per-user streaks of more than `threshold` consecutive failures, with the transaction that ended each."""
    is_failure = failed().eqNullSafe(True)
    ends_streak = (~is_failure).cast("int")
    numbered = (
        OrderedGroups.of(
            _filter_timestamped(transactions).select(
                *_ORDER_COLUMNS, "email", "status"
            ),
            ["email"],
            _ORDER_COLUMNS,
        )
        .previous(after_failure=is_failure)
        .where(is_failure | col("after_failure"))
        .running_sum(ended=ends_streak)
    )
    first_failure = F.min(struct(*_ORDER_COLUMNS))
    next_attempt = F.max(when(~is_failure, struct("transaction_id", "status")))
    streaks = numbered.rows.groupBy(
        "email", (col("ended") - ends_streak).alias("streak")
    ).agg(
        first_failure.transaction_id.alias("first_id"),
        count_if(is_failure).alias("failures"),
        first_failure.created_at.alias("started_at"),
        F.max(when(is_failure, col("created_at"))).alias("ended_at"),
        next_attempt.transaction_id.alias("next_id"),
        next_attempt.status.alias("next_status"),
    )
    long_streaks = streaks.where(col("failures") > threshold)
    return long_streaks.select(
        "first_id",
        "email",
        "failures",
        "started_at",
        "ended_at",
        "next_id",
        "next_status",
    )


def find_double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find successful payments repeated at the same agent within `max_gap` under a different transaction ID."""
    charge_keys = [*PAYMENT_KEYS, "agent_name"]
    charges = (
        _filter_timestamped(transactions)
        .where(is_successful() & (col("amount") > 0))
        .select(*_ORDER_COLUMNS, *charge_keys)
    )
    with_previous = (
        OrderedGroups.of(charges, charge_keys, _ORDER_COLUMNS)
        .previous(before=struct(*_ORDER_COLUMNS))
        .rows
    )
    gap_micros = micros_between(col("before.created_at"), col("created_at"))
    return with_previous.where(gap_micros <= timedelta_to_micros(max_gap)).select(
        "transaction_id",
        col("before.transaction_id").alias("previous_id"),
        "email",
        "amount",
        gap_micros.alias("gap_micros"),
    )


def match_failures_to_retries(
    transactions: DataFrame, max_wait: timedelta, keeping: Sequence[str] = ()
) -> DataFrame:
    """Match each timestamped failure to the next successful attempt of the same payment within `max_wait`.

    Retry columns are null if there is no match. `keeping` lists extra columns to pass through from the failure.
    """
    attempts = _filter_timestamped(transactions).select(
        *PAYMENT_KEYS, *_ORDER_COLUMNS, "status", *keeping
    )
    successes = attempts.where(is_successful() & col("amount").isNotNull()).select(
        *PAYMENT_KEYS, *_ORDER_COLUMNS
    )
    matched = as_of_join_forward(
        attempts.where(failed()).drop("status"), successes, PAYMENT_KEYS, "created_at"
    )
    wait_micros = micros_between(col("created_at"), col("match.created_at"))
    is_retry = wait_micros <= timedelta_to_micros(max_wait)
    return matched.select(
        col("transaction_id").alias("failed_id"),
        when(is_retry, col("match.transaction_id")).alias("retry_id"),
        when(is_retry, wait_micros).alias("wait_micros"),
        *keeping,
    )


def _filter_timestamped(transactions: DataFrame) -> DataFrame:
    return transactions.where(col("created_at").isNotNull())
