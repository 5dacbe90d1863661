"""Flattening nested records into dotted columns, and mapping them to staging columns.

``flatten`` walks a struct's schema and emits one select of its leaves named by
their dotted path (``artist.#text``); lists stay whole. ``text_schema`` finds the schema of JSON
records from all of them, so fields that nobody has listed are kept, and every file
of a day has the same columns whatever its records hold.
``map_to_staging`` reads those dotted names back into the nine staging columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dotted record paths feeding each staging column, in staging order.
STAGING_PATHS = {
    "artist_mbid": "artist.mbid",
    "artist_name": "artist.#text",
    "streamable": "streamable",
    "mbid": "mbid",
    "album_mbid": "album.mbid",
    "album_name": "album.#text",
    "song_name": "name",
    "song_url": "url",
    "dt_listen": "date.#text",
}


def _all_text(found: T.DataType, known: T.DataType) -> T.DataType:
    """Objects as structs, everything else as text. Where records disagree, the known form holds."""
    fields = {f.name: f.dataType for part in (known, found) if isinstance(part, T.StructType) for f in part.fields}
    if not fields:
        return T.StringType()
    of = [{f.name: f.dataType for f in part.fields} if isinstance(part, T.StructType) else {} for part in (found, known)]
    return T.StructType([T.StructField(name, _all_text(*(part.get(name, T.NullType()) for part in of))) for name in fields])


def text_schema(records: DataFrame, column: str, known: T.StructType) -> T.StructType:
    """The nested fields of all JSON objects in text column ``column``, those of ``known`` first. Values and lists are text."""
    said = records.agg(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0] or "VOID"
    # Names are quoted where they could be mistaken for a type.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], said)
    found = records.sparkSession.range(0).select(F.lit(None).cast(ddl).alias("record")).schema["record"].dataType
    return _all_text(found, known)


def _leaves(col: Column, dtype: T.DataType, prefix: str) -> list[Column]:
    if isinstance(dtype, T.StructType):
        out = []
        for field in dtype.fields:
            name = f"{prefix}.{field.name}" if prefix else field.name
            out += _leaves(col[field.name], field.dataType, name)
        return out
    return [col.alias(prefix)]


def flatten(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus every leaf of struct ``column`` as a dotted-name column."""
    dtype = df.schema[column].dataType
    return df.select(*(keep or []), *_leaves(F.col(column), dtype, ""))


def map_to_staging(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Dotted record columns to the nine staging columns; absent columns or values become ''."""
    present = set(flat.columns)
    cols = [F.coalesce(F.col(f"`{path}`") if path in present else F.lit(None).cast("string"), F.lit("")).alias(name)
            for name, path in STAGING_PATHS.items()]
    return flat.select(*(keep or []), *cols)
