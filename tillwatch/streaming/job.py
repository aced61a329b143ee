"""Base class for streaming jobs, providing checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to one or more tables.

    On restart, Spark replays the unfinished batch with the same rows. Every write uses the batch's label
    as an idempotency key, so tables that already committed the batch skip it and the rest apply it.
    """

    output_mode = "append"

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query on `stream_df`, resuming from `checkpoint_dir` on shared storage.

        With a trigger `interval` such as "1 minute", the query runs indefinitely. Otherwise it processes the
        available data and stops. If `compact_every` is set, tables are compacted every that many batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but also changes the query ID, which keeps labels unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, f"{query_id}-batch{batch_id}")
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of prepared rows. Implementations must pass `label` to every write."""

    def compact(self) -> None:
        """Compact every `Table` attribute of this job."""
        for attribute in vars(self).values():
            if isinstance(attribute, Table):
                attribute.compact()
