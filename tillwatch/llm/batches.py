"""Arrow UDF helpers that process text in batches bounded by character count."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE = 2 * 1024 * 1024


def batch_by_size[Item](
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    limit: int | None = None,
) -> Iterator[list[Item]]:
    """Yield consecutive batches, each ending with the item that brings its size to `limit` (default `BATCH_SIZE`)."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= (limit or BATCH_SIZE):
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def apply_batch_udf(func: Callable[[list[str]], Iterable], result_type: str) -> Column:
    """Apply `func` to batches of the `text` column. It must return one value per text, with structs as tuples.

    Null text is passed as an empty string, and invalid UTF-8 bytes as replacement characters.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for texts in batch_by_size(text.as_py() for text in array):
                yield pa.array(list(func(texts)), arrow_type)

    return process_batches(make_valid_utf8(coalesce("text", lit(""))))


def apply_text_udf(func: Callable[[str], object], result_type: str) -> Column:
    """Apply `func` to each value of the `text` column via `apply_batch_udf`."""
    return apply_batch_udf(lambda texts: map(func, texts), result_type)
