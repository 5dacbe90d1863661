"""Whole-file JSON documents: one response per file, written and read verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playloom.sources import files, fs
from playloom.sources.landing import landing_rows
from playloom.sources.tables import written


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: its location and its full text as ``body``.

    Each file is read whole (a document may span lines), so parsing later sees
    exactly what was landed. The file name usually carries the listener and day.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))


def write_archive(track_pages: DataFrame, path: str) -> None:
    """One file per listener and UTC day with the body of the latest successful response, byte for byte.

    Files lie in folders named by listener and day. An empty body is no document and gets no file.
    """
    docs = landing_rows(track_pages).select("user_name", "day", "body").where("body != ''")
    if fs.disk_path(docs.sparkSession, path):
        files.write_groups(docs, path, ["user_name", "day"], F.col("body"))
        return
    ends = docs.select(F.right("body", F.lit(1)).alias("end"))
    if ends.where("end != '}'").isEmpty():
        last = ["}"]
    else:  # damaged bodies can end in any character
        docs = written(docs, "documents")
        last = [row.end for row in docs.select(F.right("body", F.lit(1)).alias("end")).distinct().collect()]
    for end in last:
        # A text file closes each line with a separator. With a document's last character as the separator, the file is just the document.
        (docs.where(F.right("body", F.lit(1)) == end).select("user_name", "day", F.expr("left(body, length(body) - 1)").alias("value"))
         .write.mode("append").option("lineSep", end).partitionBy("user_name", "day").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(user_name, day, path, body) of every archived document; listener and day come from its place, as text and date."""
    if fs.disk_path(spark, path):
        places = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("day", T.DateType())])
        return files.read_groups(spark, path, places, ["body"], lambda text: [(text,)]).select("user_name", "day", "path", "body")
    return (spark.read.schema("value string, user_name string, day date").text(path, wholetext=True)
            .select("user_name", "day", F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))
