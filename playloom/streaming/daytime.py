"""The flagship daytime report maintained over a stream of history rows.

The aggregation keeps one counter per (year, weekday) in checkpointed state;
no watermark is set, because a play of any age must still be counted. Each
micro-batch publishes the complete result table as a new snapshot, so readers
always see a whole table, and a restart from the checkpoint resumes the counts
without losing or repeating rows. A run keeps its latest ``keep`` snapshots and
removes older ones it published itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playloom.functions import is_daytime, weekday_label
from playloom.schemas import HISTORY
from playloom.sources import fs, snapshots
from playloom.streaming.sources import read_parquet_stream


def daytime_counts(rows: DataFrame) -> DataFrame:
    return (rows.where(is_daytime("dt_listen"))
            .groupBy(F.year("dt_listen").alias("year"), weekday_label("dt_listen").alias("day"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def start(spark: SparkSession, source: str, result_root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True, keep: int = 2) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the source is drained."""
    rows = read_parquet_stream(spark, source, HISTORY, max_files_per_trigger)
    published: list[str] = []

    def publish_batch(batch: DataFrame, epoch: int) -> None:
        published.append(snapshots.publish(batch.coalesce(1), result_root, prefix=f"{epoch:012d}-"))
        while len(published) > keep:
            old = published.pop(0)
            fs.remove_own(spark, snapshots.marker_of(old))
            fs.remove_own(spark, old)

    writer = (daytime_counts(rows).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, result_root: str) -> DataFrame:
    return snapshots.read_current(spark, result_root)


def run_to_end(spark: SparkSession, source: str, result_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the source, then return the published result table."""
    start(spark, source, result_root, checkpoint, max_files_per_trigger).awaitTermination()
    return current_counts(spark, result_root)
