"""The raw landing: the response that counts for each listener-day, body verbatim.

The landing is partitioned by window day. New responses are merged with what the days they
cover already hold, keeping the latest successful fetch of each listener-day, so a refetch replaces that listener's
day and leaves everything else untouched; landing the same input twice yields
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.operators.ranking import latest_per_group
from playloom.operators.responses import latest_first, successful, with_day
from playloom.session import checkpoint_root
from playloom.sources import fs

LANDING = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("from_uts", T.LongType()),
    T.StructField("to_uts", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("day", T.DateType()),
])


def landing_rows(track_pages: DataFrame) -> DataFrame:
    """Latest successful response per listener and window day."""
    pages = with_day(successful(track_pages).select(
        "user_name", "response_id", "from_uts", "to_uts", "fetched_at", "body", "http_status"))
    return (latest_per_group(pages, ["user_name", "day"], latest_first())
            .select(*[f.name for f in LANDING.fields]))


def failed_responses(track_pages: DataFrame) -> DataFrame:
    """Responses that are not landed, for a separate report."""
    return (with_day(track_pages.where(F.col("http_status") != 200))
            .select("response_id", "user_name", "day", "fetched_at", "http_status"))


def land(track_pages: DataFrame, landing_path: str) -> DataFrame:
    """Land the given responses. A listener's day is replaced by a newer fetch of it; all
    other listeners and days stay as they are. Returns the failed responses of the input.
    """
    spark, new = track_pages.sparkSession, landing_rows(track_pages)
    if fs.exists(spark, landing_path):
        landed = read_landing(spark, landing_path).join(new.select("day").distinct(), "day", "left_semi")
        both = landed.select(*LANDING.names).unionByName(new)
        # The days are overwritten below, so what they held is written elsewhere first.
        checkpoint_root(spark)
        new = latest_per_group(both, ["user_name", "day"], latest_first()).checkpoint()
    (new.repartitionByRange("day", "user_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(landing_path))
    return failed_responses(track_pages)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing with its fixed schema; a filter on ``day`` prunes partitions."""
    return spark.read.schema(LANDING).parquet(landing_path)
