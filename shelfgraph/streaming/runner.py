"""Run a streaming consumer with exactly-once semantics.

Spark checkpoints each micro-batch's offsets before processing it and replays an interrupted batch
with the same batch id on restart. Consumers read their tables as of the previous version and write
the current version, so a replay neither loses nor duplicates data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfgraph.plans.scratch import Workspace


def consume(
    stream: DataFrame,
    update: Callable[[int, DataFrame], None],
    folder: str,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``update(version, batch)`` for each micro-batch.

    Versions start at 1; version 0 is reserved for the initial load. Returns once all input
    available at startup is processed, or keeps polling if a trigger interval ``every`` is given
    (such as ``"1 minute"``). The checkpoint is stored in ``folder``, alongside the consumer's
    tables. Intermediate tables are deleted as soon as their batch completes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession):
            update(batch_id + 1, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
