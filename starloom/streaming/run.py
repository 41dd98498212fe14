"""Running a stream into a function of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.storage import staging_scope

Sink = Callable[[str, DataFrame, int], None]


def start(stream: DataFrame, sink: Sink, root: str, **trigger) -> StreamingQuery:
    """Feed ``sink(root, rows, micro_batch_id)`` from wherever the last run under ``root`` stopped.

    ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``.
    Whatever the sink stages is released after each micro-batch.
    """

    def process(rows: DataFrame, number: int) -> None:
        with staging_scope():
            sink(root, rows, number)

    writer = stream.writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", f"{root}/checkpoints/{sink.__name__}")
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_available_now(stream: DataFrame, sink: Sink, root: str) -> None:
    """Process everything that has arrived so far, then stop."""
    start(stream, sink, root, availableNow=True).awaitTermination()
