"""Stream load of landed responses into the history, whatever their order of arrival and however they are batched.

A later fetch of a listener-day replaces an earlier one, also when the earlier one arrives last. So rows may have to leave
again, and the stream never appends to the given history. It keeps what the history gains beside it, in tables that are
only added to, one *run* per micro-batch:

* ``plays``: the loadable plays of each successful response, by listen day,
* ``fetches``: when each response was fetched, and on which days it has plays,
* ``days`` and ``gain``: the listen days that the batch could change, and everything the history gains on them.

The gain on a day is that of the latest run that lists the day. A run counts once its marker is written at the very end, so readers
see whole runs, and a batch that is repeated after a stop changes nothing. No watermark is used: a refetch months later
still adds its late plays.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playloom.operators.merge import first_batch_wins, unsaved_plays
from playloom.operators.plays import loadable
from playloom.operators.ranking import latest_per_group
from playloom.operators.responses import LISTENER_DAY, latest_first, successful
from playloom.plans.jobs import by_day_ranges, read_history
from playloom.plans.loads import plays_of_responses
from playloom.schemas import HISTORY, HISTORY_COLUMNS, TRACK_PAGES
from playloom.sources import fs
from playloom.streaming.sources import read_parquet_stream

_RUN = T.StructField("run", T.StringType())
TABLES = {
    "plays": T.StructType([*HISTORY.fields, T.StructField("from_uts", T.LongType()), T.StructField("response_id", T.LongType()), _RUN]),
    "fetches": T.StructType([*(f for f in TRACK_PAGES.fields if f.name in (*LISTENER_DAY, "fetched_at", "response_id")),
                             T.StructField("days", T.ArrayType(T.DateType())), _RUN]),
    "days": T.StructType([T.StructField("listen_date", T.DateType()), _RUN]),
    "gain": T.StructType([*HISTORY.fields, _RUN]),
}


def _finished(spark: SparkSession, root: str) -> list[str]:
    return fs.list_names(spark, f"{root}/_finished")


def _read(spark: SparkSession, root: str, table: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(f"{root}/{table}").where(F.col("run").isin(runs))


def _add(df: DataFrame, root: str, table: str, run: str) -> None:
    """Write the rows of one run; those of ``plays`` and ``gain`` lie in one folder per listen day."""
    df = df.select(*(f.name for f in TABLES[table].fields if f.name != "run"))
    by_day = table in ("plays", "gain")
    writer = by_day_ranges(df).write.partitionBy("listen_date") if by_day else df.write
    writer.mode("errorifexists").parquet(f"{root}/{table}/run={run}")


def load_batch(spark: SparkSession, batch: DataFrame, history_path: str, root: str, run: str, load_ts) -> None:
    """Add one run with the given responses to the stream's tables. Names of runs sort in the order of their batches."""
    earlier, responses = _finished(spark, root), successful(batch)
    plays = loadable(plays_of_responses(responses, ["from_uts", "response_id"])).withColumn("dt_insert", F.lit(load_ts).cast("timestamp"))
    _add(plays, root, "plays", run)
    runs = [*earlier, run]
    of_response = _read(spark, root, "plays", [run]).groupBy("response_id").agg(F.collect_set("listen_date").alias("days"))
    _add(responses.select(*LISTENER_DAY, "fetched_at", "response_id").join(of_response, "response_id", "left"), root, "fetches", run)

    fetches = _read(spark, root, "fetches", runs)
    touched = fetches.join(fetches.where(F.col("run") == run).select(*LISTENER_DAY).distinct(), LISTENER_DAY, "left_semi")
    _add(touched.select(F.explode("days").alias("listen_date")).distinct(), root, "days", run)
    days = [row.listen_date for row in _read(spark, root, "days", [run]).collect()]

    latest = latest_per_group(fetches, LISTENER_DAY, latest_first()).select("response_id")
    counting = _read(spark, root, "plays", runs).where(F.col("listen_date").isin(days)).join(latest, "response_id", "left_semi")
    _add(unsaved_plays(first_batch_wins(counting, "from_uts"), read_history(spark, history_path)), root, "gain", run)
    fs.touch(spark, f"{root}/_finished/{run}")


def read_gain(spark: SparkSession, root: str) -> DataFrame:
    """What the history gains from all responses so far."""
    runs = _finished(spark, root)
    current = _read(spark, root, "days", runs).groupBy("listen_date").agg(F.max("run").alias("run"))
    return _read(spark, root, "gain", runs).join(current, ["run", "listen_date"]).select(*HISTORY_COLUMNS)


def read_current_history(spark: SparkSession, history_path: str, root: str) -> DataFrame:
    """The given history with what the stream adds to it."""
    return read_history(spark, history_path).select(*HISTORY_COLUMNS).unionByName(read_gain(spark, root))


def start(spark: SparkSession, source: str, history_path: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the responses in ``source``; its tables lie below ``root``."""
    pages = read_parquet_stream(spark, source, TRACK_PAGES, max_files_per_trigger)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        name = f"{epoch:012d}"
        if not any(run.startswith(name) for run in _finished(spark, root)):
            load_batch(spark, batch, history_path, root, f"{name}-{uuid.uuid4().hex}", dt.datetime.now(dt.timezone.utc))

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, source: str, history_path: str, root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Load all responses that have arrived, then return what the history gains."""
    start(spark, source, history_path, root, checkpoint, max_files_per_trigger).awaitTermination()
    return read_gain(spark, root)
