"""Typed, keyed plays from response records or from staged CSV text rows.

Loadable plays need a valid listening time and an integer ``streamable``; the
rest of the text is taken byte-exact with absent values as ''. Every dropped
row keeps a reason so a job can count what it left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playloom.functions import parse_display_time, play_surrogate_key
from playloom.operators.responses import record_fields
from playloom.schemas import STAGED_TEXT_COLUMNS
from playloom.sources.tables import written

# Why a row is left out of a load.
DROP_REASONS = ("marker", "no_date", "bad_date", "bad_streamable")


def _typed(df: DataFrame, marker_col: str | None) -> DataFrame:
    """Cast ``streamable``/``dt_listen`` text and attach ``drop_reason`` (NULL when loadable)."""
    text = F.col("dt_listen")
    typed = (df.withColumn("_dt", parse_display_time(text))
             .withColumn("_st", F.col("streamable").try_cast("smallint")))
    empty = text.isNull() | (text == "")
    reason = (F.when(F.col(marker_col), F.lit("marker")).when(empty, F.lit("no_date")) if marker_col
              else F.when(empty, F.lit("no_date")))
    reason = (reason.when(F.col("_dt").isNull(), F.lit("bad_date"))
              .when(F.col("_st").isNull(), F.lit("bad_streamable")))
    return (typed.withColumn("drop_reason", reason)
            .withColumn("streamable", F.col("_st"))
            .withColumn("dt_listen", F.col("_dt"))
            .drop("_dt", "_st"))


def plays_from_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records (from ``explode_records``) to typed plays with ``drop_reason``.

    ``keep`` lists the record-level columns carried along (e.g. user_name, from_uts).
    """
    flat = records.select(*keep, "is_marker", *record_fields(F.col("record"), absent=""))
    return _typed(flat, "is_marker").drop("is_marker")


def staged_text(staged: DataFrame) -> DataFrame:
    """Staged rows with NULL text replaced by ''."""
    return staged.select(
        *[c for c in staged.columns if c not in STAGED_TEXT_COLUMNS],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STAGED_TEXT_COLUMNS])


def typed_staged(staged: DataFrame) -> DataFrame:
    """Staged text rows to typed plays with ``drop_reason`` (no marker column needed:
    now-playing rows have an empty date)."""
    return _typed(staged_text(staged), None)


def keyed(plays: DataFrame) -> DataFrame:
    """Add ``surrogate_key`` and the ``listen_date`` partition column."""
    return (plays.withColumn("surrogate_key", play_surrogate_key())
            .withColumn("listen_date", F.to_date("dt_listen")))


def loadable(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("drop_reason").isNull()).drop("drop_reason")


def write_loadable(plays: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The loadable plays, written once and read back, and how many rows were left out for each reason.

    Both come from one pass, so whatever ``plays`` are parsed from is parsed once.
    """
    seen = Observation()
    counted = plays.observe(seen, *(F.count_if(F.col("drop_reason") == reason).alias(reason) for reason in DROP_REASONS))
    batch = written(loadable(counted), "plays")
    return batch, {reason: n for reason, n in seen.get.items() if n}
