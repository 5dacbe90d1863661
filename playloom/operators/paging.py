"""Recent-plays answers that span several pages: choosing complete fetches before anything is parsed.

One fetch of a listener-day asks for page 1, whose answer says how many pages there are, and then for the others. A page
that failed may be asked for again within its fetch. Only whole fetches count, since pages of different
fetches can have different borders. The choice is made on page numbers and times alone; bodies are joined
to it afterwards, so those of superseded or incomplete fetches are never shuffled or parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.operators.ranking import latest_per_group
from playloom.operators.responses import LISTENER_DAY, successful


def total_pages(body: str | Column = "body") -> Column:
    """How many pages a first page announces; at least 1, also when it doesn't say."""
    said = F.get_json_object(body, "$.recenttracks['@attr'].totalPages").try_cast("int")
    return F.greatest(F.coalesce(said, F.lit(1)), F.lit(1))


def whole_fetches(play_pages: DataFrame) -> DataFrame:
    """(user_name, from_uts, fetch_id, answered_at, page_ids) of every fetch that has an answer for each of its pages.

    A page's answer is its latest successful response, the larger page_id among equals; ``answered_at`` is the time of the last one.
    """
    asked = successful(play_pages).select(*LISTENER_DAY, "fetch_id", "page", "fetched_at", "page_id",
                                          F.when(F.col("page") == 1, total_pages()).alias("total"))
    answers = latest_per_group(asked, [*LISTENER_DAY, "fetch_id", "page"], [F.desc("fetched_at"), F.desc("page_id")])
    # A fetch has one row per 200 plays of a day here.
    fetches = answers.groupBy(*LISTENER_DAY, "fetch_id").agg(
        F.max("total").alias("total"), F.collect_list(F.struct("page", "fetched_at", "page_id")).alias("pages"))
    counted = fetches.withColumn("pages", F.filter("pages", lambda p: p["page"].between(1, F.col("total"))))
    return (counted.where(F.size("pages") == F.col("total"))
            .select(*LISTENER_DAY, "fetch_id", F.array_max("pages.fetched_at").alias("answered_at"), F.col("pages.page_id").alias("page_ids")))


def pages_to_load(play_pages: DataFrame) -> DataFrame:
    """The pages of the latest whole fetch of each listener-day (the larger fetch_id among equals)."""
    chosen = latest_per_group(whole_fetches(play_pages), LISTENER_DAY, [F.desc("answered_at"), F.desc("fetch_id")])
    return play_pages.join(chosen.select(F.explode("page_ids").alias("page_id")), "page_id", "left_semi")


def unfinished_days(play_pages: DataFrame) -> DataFrame:
    """(user_name, from_uts, fetches, failed_pages) of listener-days that were asked for but have no whole fetch."""
    tried = play_pages.groupBy(*LISTENER_DAY).agg(
        F.count_distinct("fetch_id").alias("fetches"), F.count_if(F.col("http_status") != 200).alias("failed_pages"))
    return tried.join(whole_fetches(play_pages), LISTENER_DAY, "left_anti")
