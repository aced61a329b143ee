"""As-of joins that union both sides into one timeline to avoid join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillwatch.functions.times import to_epoch_micros
from tillwatch.operators.ordered import OrderedGroups

_ORDER = ["_when", "_side", "_tie"]


def as_of_join_backward(
    left: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add `match` to each left row: the latest event with the same keys at or before its timestamp, or null.

    `match` is a struct of the event's `time_col` followed by its other non-key columns. Timestamp
    ties are broken by taking the greatest struct. Null timestamps never match.
    """
    timeline = _build_timeline(left, events, keys, time_col, forwards=True)
    return _select_probe_rows(timeline.max_before(match=col("_event")).rows, left)


def as_of_join_forward(
    left: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Like `as_of_join_backward`, but match the first event strictly after the row, taking the smallest struct on ties."""
    timeline = _build_timeline(left, events, keys, time_col, forwards=False)
    return _select_probe_rows(timeline.min_before(match=col("_event")).rows, left)


def _build_timeline(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forwards: bool,
) -> OrderedGroups:
    """Union both sides in time order, with events first on ties. `forwards=False` reverses both orderings."""
    sign = 1 if forwards else -1
    event = struct(time_col, *events.drop(time_col, *keys).columns)
    valid_events = events.where(col(time_col).isNotNull()).select(
        *keys, time_col, event.alias("_event")
    )
    combined = left.unionByName(valid_events, allowMissingColumns=True)
    sort_keys = (
        to_epoch_micros(col(time_col)) * sign,
        col("_event").isNull().cast("int") * sign,
        F.hash(*combined.columns),
    )
    return OrderedGroups.of(
        combined.withColumns(dict(zip(_ORDER, sort_keys))), keys, _ORDER
    )


def _select_probe_rows(timeline: DataFrame, left: DataFrame) -> DataFrame:
    return timeline.where(col("_event").isNull()).select(*left.columns, "match")
