"""Point-in-time features for payments.

Features use the row's amount, time and location, plus strictly earlier transactions. To avoid leakage they
never use its own status, its id or any later data, so a model trained on them can score live payments.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.coordinates import has_location, get_grid_cell
from tillwatch.functions.payments import failed, is_successful
from tillwatch.operators.trailing import TrailingSum, add_trailing_sums
from tillwatch.scratch import checkpoint

_SHORT_WINDOW = timedelta(minutes=10)
_MEDIUM_WINDOW = timedelta(hours=3)
_LONG_WINDOW = timedelta(days=1)
_NIGHT_END_HOUR = 6

# Failure rates with little history are smoothed towards a prior of one failure in this many payments.
_PRIOR_PAYMENTS = 6


def log_scaled_amount() -> Column:
    """Return log(1 + amount), or 0 if the amount is null or not positive."""
    return log1p(greatest(col("amount").cast("double"), lit(0.0)))


def is_night() -> Column:
    """Check whether the payment was made between midnight and `_NIGHT_END_HOUR`."""
    return hour("created_at") < _NIGHT_END_HOUR


def build_payment_features(transactions: DataFrame) -> DataFrame:
    """Return `transaction_id`, `created_at`, `status` and a struct of numeric `features` per timestamped transaction."""
    df = transactions.where(col("created_at").isNotNull()).select(
        "transaction_id",
        "created_at",
        "status",
        "email",
        "phone_number",
        "agent_name",
        *get_grid_cell(),
        log_scaled_amount().alias("size"),
        (~has_location()).alias("unlocated"),
    )
    for keys, sums in _build_trailing_aggregates().items():
        df = checkpoint(
            add_trailing_sums(df, keys, "created_at", sums, strictly_earlier=True)
        )
    features = struct(
        *[
            value.cast("double").alias(name)
            for name, value in _build_feature_columns().items()
        ]
    )
    return df.select(
        "transaction_id", "created_at", "status", features.alias("features")
    )


def _build_trailing_aggregates() -> dict[tuple[str, ...], dict[str, TrailingSum]]:
    """Return the trailing sums for each set of partition keys. Order matters: later entries use earlier results."""
    one = lit(1)
    failed_flag = when(failed(), 1).otherwise(0)
    finished_flag = when(failed() | is_successful(), 1).otherwise(0)
    new_user_flag = (col("user_rows") == 0).cast("int")
    return {
        ("email",): {
            "user_rows": TrailingSum(one),
            "user_rows_today": TrailingSum(one, _LONG_WINDOW),
            "user_rows_just_now": TrailingSum(one, _SHORT_WINDOW),
            "user_sizes": TrailingSum(col("size")),
            "user_failures": TrailingSum(failed_flag),
            "user_failures_just_now": TrailingSum(failed_flag, _SHORT_WINDOW),
        },
        ("email", "grid_lat", "grid_lon"): {
            "visits": TrailingSum(one),
            "visits_today": TrailingSum(one, _LONG_WINDOW),
        },
        ("phone_number",): {
            "phone_rows": TrailingSum(one),
            "phone_newcomers": TrailingSum(new_user_flag),
        },
        ("agent_name",): {
            "agent_finished": TrailingSum(finished_flag),
            "agent_failures": TrailingSum(failed_flag),
            "agent_failures_lately": TrailingSum(failed_flag, _MEDIUM_WINDOW),
        },
    }


def _build_feature_columns() -> dict[str, Column]:
    log_amount = col("size")
    user_payment_count = col("user_rows")
    is_established = user_payment_count > col("user_rows_today")

    def compute_log_failure_rate(failures_col: str, total_col: str) -> Column:
        return log((col(failures_col) + 1) / (col(total_col) + _PRIOR_PAYMENTS))

    count_cols = (
        "user_rows",
        "user_rows_today",
        "user_rows_just_now",
        "user_failures_just_now",
        "phone_newcomers",
        "agent_failures_lately",
    )
    return {
        "size": log_amount,
        "no_amount": log_amount == 0,
        "size_above_usual": zeroifnull(
            log_amount - try_divide("user_sizes", "user_rows")
        ),
        "night": is_night(),
        "unlocated": col("unlocated"),
        "established_user": is_established,
        "new_place": is_established & (col("visits") == col("visits_today")),
        "new_phone": is_established & (col("phone_rows") == 0),
        "user_failure_share": compute_log_failure_rate("user_failures", "user_rows"),
        "agent_failure_share": compute_log_failure_rate(
            "agent_failures", "agent_finished"
        ),
        **{name: log1p(name) for name in count_cols},
    }
