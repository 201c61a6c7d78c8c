"""Checkpoint handling and idempotent streaming sinks for exactly-once output across restarts."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom import files
from riskloom.sources.keyed_table import KeyedTable

_STREAM_ID_FILE = "_STREAM_ID"


class CheckpointMismatchError(RuntimeError):
    """An output does not match the checkpoint, so resuming would lose or duplicate rows."""


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dirs: Sequence[str],
    every: str | None,
) -> None:
    """Run a stream from its checkpoint until caught up, or on trigger interval ``every`` if set.

    ``output_dirs`` are the directories it writes to. The checkpoint is stored next to the first.
    """
    checkpoint_dir = f"{output_dirs[0]}_progress"
    _bind_outputs_to_checkpoint(spark, checkpoint_dir, output_dirs)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def _bind_outputs_to_checkpoint(
    spark: SparkSession, checkpoint_dir: str, output_dirs: Sequence[str]
) -> None:
    """Tag the checkpoint and its outputs with the same stream ID before any data is written."""

    def read_stream_id(directory: str) -> str | None:
        path = f"{directory}/{_STREAM_ID_FILE}"
        return files.read_text(spark, path) if files.exists(spark, path) else None

    stream_id = read_stream_id(checkpoint_dir) or uuid.uuid4().hex
    has_offsets = files.has_data(spark, f"{checkpoint_dir}/offsets")
    for directory in output_dirs:
        if files.has_data(spark, directory) and not (
            has_offsets and read_stream_id(directory) == stream_id
        ):
            raise CheckpointMismatchError(
                f"{directory} was written under other progress than its stream's"
            )
    for directory in (checkpoint_dir, *output_dirs):
        if read_stream_id(directory) != stream_id:
            files.write_text(spark, f"{directory}/{_STREAM_ID_FILE}", stream_id)


def upsert_writer(
    df: DataFrame,
    table: KeyedTable,
    then: Callable[[DataFrame, str], object] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of each micro-batch into ``table``.

    The optional ``then`` callback receives the stored rows and the batch label. A batch replayed
    after a restart has the same label, which makes the upsert idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        committed_labels = table.labels()
        if batch_label in committed_labels[:-1]:
            raise CheckpointMismatchError(f"{table.path} is ahead of its stream")
        if batch_label in committed_labels:
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        changed_df = table.upsert(batch_df, batch_label)
        if then:
            then(changed_df, batch_label)

    return df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def split_append_writer(
    df: DataFrame, split_fn: Callable[[DataFrame], dict[str, DataFrame]], out_dir: str
) -> DataStreamWriter:
    """Build a writer that appends each named split to the Parquet table of the same name.

    Each micro-batch is computed once and written to its own partition, which a replay overwrites.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, split_df in split_fn(batch_df).items():
                split_df.write.mode("overwrite").parquet(
                    f"{out_dir}/{name}/batch={batch_id}"
                )
        finally:
            batch_df.unpersist()

    return df.writeStream.foreachBatch(write_batch)
