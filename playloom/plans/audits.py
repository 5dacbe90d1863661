"""Checks of stored keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def history_key_audit(history: DataFrame) -> DataFrame:
    """Per listener and day: NULL keys and keys saved more than once.

    Keys are counted first (partial aggregation per task), then folded per day.
    """
    per_key = (history.groupBy("user_name", "listen_date", "surrogate_key")
               .agg(F.count(F.lit(1)).alias("_n")))
    repeated = F.col("surrogate_key").isNotNull() & (F.col("_n") >= 2)
    per_day = (per_key.groupBy("user_name", "listen_date")
               .agg(F.sum("_n").alias("n_rows"),
                    F.sum(F.when(F.col("surrogate_key").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
                    F.sum(F.when(repeated, 1).otherwise(0)).cast("bigint").alias("repeated_keys"),
                    F.sum(F.when(repeated, F.col("_n") - 1).otherwise(0)).alias("surplus_rows")))
    return per_day.where((F.col("null_keys") > 0) | (F.col("repeated_keys") > 0))


# DuckDB restatement over a view named listen_history.
HISTORY_KEY_AUDIT_SQL = """
WITH k AS (SELECT user_name, listen_date, surrogate_key, count(*) AS n FROM listen_history GROUP BY ALL)
SELECT user_name, listen_date, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN surrogate_key IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys,
       CAST(sum(CASE WHEN surrogate_key IS NOT NULL AND n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_keys,
       CAST(sum(CASE WHEN surrogate_key IS NOT NULL AND n >= 2 THEN n - 1 ELSE 0 END) AS BIGINT) AS surplus_rows
FROM k GROUP BY 1, 2
HAVING sum(CASE WHEN surrogate_key IS NULL THEN n ELSE 0 END) > 0
    OR sum(CASE WHEN surrogate_key IS NOT NULL AND n >= 2 THEN 1 ELSE 0 END) > 0
"""
