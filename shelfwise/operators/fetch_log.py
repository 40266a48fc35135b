"""The request log of the paged catalogue fetch, held against the files that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetch_reconciliation(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per page of each fetch: its state, attempts and the status of the latest one.

    The pages of a fetch are those it asked for and those up to the greatest
    total the source announced. A page is ``landed`` when the file of one of
    its requests is among ``landed`` (file_path), ``lost`` when it was
    answered but no such file is there, ``failed`` when it was never answered
    and ``missing`` when it was never asked for. Requests, landed requests and
    announced pages meet in a single aggregation.
    """
    asked = requests.select(
        "fetch_id", "page_no", F.lit(1).alias("attempts"), F.col("http_status").cast("bigint").alias("status"),
        F.struct("requested_at", "request_id").alias("turn"), F.lit(False).alias("landed"),
    )

    def no_request(pages: DataFrame, landed: bool) -> DataFrame:
        return pages.select(
            "fetch_id", "page_no", F.lit(0).alias("attempts"), F.lit(None).cast("bigint").alias("status"),
            F.lit(None).cast(asked.schema["turn"].dataType).alias("turn"), F.lit(landed).alias("landed"),
        )

    arrived = requests.where("file_path IS NOT NULL").join(landed.select("file_path").distinct(), "file_path", "left_semi")
    totals = requests.groupBy("fetch_id").agg(F.max("total_pages").cast("bigint").alias("n")).where("n > 0")
    announced = totals.select("fetch_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("page_no"))
    pages = asked.union(no_request(arrived, True)).union(no_request(announced, False)).groupBy("fetch_id", "page_no").agg(
        F.max("landed").alias("landed"),
        F.sum("attempts").alias("attempts"),
        F.max_by("status", "turn").alias("last_status"),
        F.count_if(F.col("status") == 200).alias("answers"),
    )
    state = F.when(F.col("landed"), "landed").when(F.col("answers") > 0, "lost").when(F.col("attempts") > 0, "failed").otherwise("missing")
    return pages.select("fetch_id", "page_no", state.alias("state"), "attempts", "last_status")
