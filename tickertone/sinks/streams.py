"""Checkpointed stream sinks.

A file sink with a checkpoint records every committed micro-batch, so a
stream stopped and restarted on the same checkpoint neither loses nor
repeats output, and a replayed batch writes no duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def start_append(stream: DataFrame, path: str, checkpoint: str,
                 partition_cols=(), fmt: str = "parquet", available_now: bool = False,
                 processing_time: str | None = None, query_name: str | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream's rows to a table folder under ``checkpoint``'s control.

    ``state_partitions`` sets how many partitions the stream's state is
    split into.  A new query takes it from the session when it starts and
    keeps it in its checkpoint for every later run, so it is applied only
    while starting.
    """
    if state_partitions is not None:
        conf = stream.sparkSession.conf
        previous = conf.get(STATE_PARTITIONS_CONF)
        conf.set(STATE_PARTITIONS_CONF, str(state_partitions))
        try:
            return start_append(stream, path, checkpoint, partition_cols, fmt, available_now,
                                processing_time, query_name)
        finally:
            conf.set(STATE_PARTITIONS_CONF, previous)
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_foreach_batch(stream: DataFrame, write_batch, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Hand each micro-batch to ``write_batch(df, batch_id)``.

    Use for stores without a native streaming sink; ``write_batch`` must be
    idempotent per ``batch_id`` because a batch is replayed after a failure.
    """
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_preview(stream: DataFrame, name: str, output_mode: str = "append") -> StreamingQuery:
    """Keep a stream's results in an in-memory table ``name`` for inspection."""
    return (stream.writeStream.format("memory").queryName(name).outputMode(output_mode)
            .start())
