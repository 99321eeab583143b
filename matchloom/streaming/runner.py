"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchloom.session import setting
from matchloom.sources.outputs import pin_output_setting

BatchHandler = Callable[[DataFrame, int], object]

_POLL_S = 5
_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamRun:
    """The output path, checkpoint location and trigger of a streaming job.

    Without an `interval`, the job processes all available input and returns. With one, such as "30 seconds", it keeps
    running and triggers a micro-batch at that interval. In both modes, reusing the same two directories resumes the job.

    Keyed state is hashed into `state_groups` rows, a number that is fixed for a checkpoint. A batch rewrites each group
    that it touches, at a cost of a few milliseconds each, so aim for no more than a few thousand keys per group.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    state_groups: int = 2_048

    def checkpoint_of(self, query_name: str) -> str:
        """Return the checkpoint location that holds a query's source offsets and state."""
        return f"{self.checkpoint}/{query_name}"

    def start(self, writer: DataStreamWriter, query_name: str) -> StreamingQuery:
        """Start one of the job's queries."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_of(query_name))
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self,
        stream: DataFrame,
        query_name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query that passes each batch and its ID to `handler`. The last batch may be replayed.

        Outputs skip batch IDs that they already contain, so a new checkpoint must not be used with existing outputs.
        The first query to write there is recorded as their owner, and any other query fails.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if not pin_output_setting(
                spark, self.output, f"{query_name}.owner", query_id
            ):
                raise RuntimeError(
                    f"{self.output} was written under another checkpoint; use that one or a new folder"
                )
            # Stateful queries disable adaptive execution; restore the setting, since the handler's plans are stateless.
            with setting(spark, _ADAPTIVE, stream.sparkSession.conf.get(_ADAPTIVE)):
                handler(batch_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            query_name,
        )

    def process(
        self,
        stream: DataFrame,
        query_name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Run a job that consists of one query."""
        await_all(self.start_batches(stream, query_name, handler, output_mode))

    def chain(self, *query_starters: Callable[[], StreamingQuery]) -> None:
        """Run queries that each read the previous one's output: sequentially, or concurrently if `interval` is set."""
        if self.interval:
            await_all(*(start_query() for start_query in query_starters))
            return
        for start_query in query_starters:
            await_all(start_query())


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_S) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
