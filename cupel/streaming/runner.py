"""Run streaming queries that write to a sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.columns import row_hash
from cupel.storage.files import Files
from cupel.storage.lake import Batch
from cupel.storage.scratch import create_scratch_folder

Sink = Callable[[DataFrame, Batch], None]


def start(
    stream_df: DataFrame, sink: Sink, checkpoint_dir: str, **trigger: bool | str
) -> StreamingQuery:
    """Start writing `stream_df` to `sink`. Without a `trigger`, the query processes all available data and stops.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables commit that ID with
    their data, so sinks can detect batches they have already applied.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: sink(df, Batch(checkpoint_dir, str(batch_id)))
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def replay(source_df: DataFrame, sink: Sink, n_batches: int = 3) -> None:
    """Stream all rows of a stored table into a sink, for a backfill or a test run.

    Rows arrive in a landing folder in hash-partitioned batches, regardless of event time. The query stops after each
    batch and resumes from its checkpoint for the next.
    """
    spark = source_df.sparkSession
    files = Files(spark)
    scratch_dir = create_scratch_folder(spark, "replay")
    batched_df = source_df.withColumn(
        "_wave", F.pmod(row_hash(source_df.columns), n_batches)
    )
    batched_df.write.parquet(f"{scratch_dir}/waves", partitionBy="_wave")
    for batch_index, batch_path in enumerate(
        files.glob(f"{scratch_dir}/waves/_wave=*") or [None]
    ):
        if batch_path is None:
            source_df.limit(0).write.parquet(f"{scratch_dir}/inbox/{batch_index}")
        else:
            files.rename_if_free(batch_path, f"{scratch_dir}/inbox/{batch_index}")
        stream_df = spark.readStream.schema(source_df.schema).parquet(
            f"{scratch_dir}/inbox", recursiveFileLookup=True
        )
        start(stream_df, sink, f"{scratch_dir}/checkpoint").awaitTermination()
