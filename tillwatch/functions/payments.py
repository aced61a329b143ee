"""Column expressions for payment statuses and amount totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.schema import FAILED, SUCCESS, TOTAL_TYPE


def is_successful() -> Column:
    """Check whether the row's status exactly matches `SUCCESS`."""
    return col("status") == SUCCESS


def failed() -> Column:
    """Check whether the row's status exactly matches `FAILED`."""
    return col("status") == FAILED


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null amounts."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
