"""Trailing time-window sums that run in linear time and support groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillwatch.functions.times import to_epoch_micros, timedelta_to_micros
from tillwatch.operators.joins import HotGroups
from tillwatch.operators.ordered import OrderedGroups


@dataclass(frozen=True)
class TrailingSum:
    """A sum of a non-null `value` over rows less than `length` old. The window is unbounded if `length` is None."""

    value: Column
    length: timedelta | None = None


def add_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, TrailingSum],
    strictly_earlier: bool = False,
) -> DataFrame:
    """Add per-group trailing sums that end at each row's `time_col`, which must be non-null.

    The current row and rows with the same timestamp are included unless `strictly_earlier` is set.
    An empty window sums to 0.
    """
    with_micros = df.withColumn("_micros", to_epoch_micros(col(time_col)))
    delay_micros = int(strictly_earlier)
    hot_groups = HotGroups.find(df, keys)
    result = _sum_by_window(
        with_micros.where(~hot_groups.holds_row()), keys, sums, delay_micros
    )
    if hot_groups:
        result = result.unionByName(
            _sum_by_sweep(
                with_micros.where(hot_groups.holds_row()),
                hot_groups,
                sums,
                delay_micros,
            )
        )
    return result.drop("_micros")


def _sum_by_window(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, TrailingSum],
    delay_micros: int,
) -> DataFrame:
    """Compute trailing sums as the difference of two cumulative sums.

    This avoids a sliding window frame, which Spark recomputes for every row.
    """
    window = Window.partitionBy(*keys).orderBy("_micros")

    def cumulative_sum(value: Column, lag_micros: int) -> Column:
        return coalesce(
            F.sum(value).over(
                window.rangeBetween(Window.unboundedPreceding, -lag_micros)
            ),
            lit(0),
        )

    def trailing_sum(spec: TrailingSum) -> Column:
        total = cumulative_sum(spec.value, delay_micros)
        return (
            total
            if spec.length is None
            else total - cumulative_sum(spec.value, timedelta_to_micros(spec.length))
        )

    return df.withColumns({name: trailing_sum(spec) for name, spec in sums.items()})


def _sum_by_sweep(
    df: DataFrame,
    hot_groups: HotGroups,
    sums: Mapping[str, TrailingSum],
    delay_micros: int,
) -> DataFrame:
    """Compute trailing sums for hot keys with a sweep line.

    Each row expands into events that add its values, subtract them on expiry and read the running sum.
    The running sum needs only one total from each preceding slice, regardless of the window length.
    """

    def build_event(
        offset_micros: int, signs: Mapping[str, int], is_read: bool = False
    ) -> Column:
        return struct(
            (col("_micros") + offset_micros).alias("_at"),
            lit(is_read).alias("_reads"),
            when(lit(is_read), struct(*df.columns)).alias("_row"),
            *[
                (spec.value * signs.get(name, 0)).alias(name)
                for name, spec in sums.items()
            ],
        )

    lengths = sorted({spec.length for spec in sums.values()} - {None})
    expiry_events = [
        build_event(
            timedelta_to_micros(length),
            {name: -1 for name, spec in sums.items() if spec.length == length},
        )
        for length in lengths
    ]
    events = df.select(
        *hot_groups.keys,
        F.hash(*df.columns).alias("_tie"),
        inline(
            array(
                build_event(delay_micros, dict.fromkeys(sums, 1)),
                *expiry_events,
                build_event(0, {}, is_read=True),
            )
        ),
    )
    ordered_events = OrderedGroups.around(hot_groups, events, ["_at", "_reads", "_tie"])
    return (
        ordered_events.running_sum(**{name: col(name) for name in sums})
        .rows.where("_reads")
        .select("_row.*", *sums)
    )
