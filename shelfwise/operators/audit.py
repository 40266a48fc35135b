"""The run audit: typed rows from the exported strings, outcomes and last good runs."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.timeutil import utc_date
from shelfwise.schemas import AUDIT_SCHEMA

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _audit_time(col: str):
    # Seven fractional digits; Spark keeps microseconds, so the seventh is dropped.
    text = F.concat(F.substring(F.col(col), 1, 26), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))


def audit_cleanup(audit: DataFrame) -> DataFrame:
    """Exported audit strings as typed rows: names trimmed, quotes stripped, numbers and times parsed."""
    start = _audit_time("start_time")
    end = _audit_time("end_time")
    return audit.select(
        "run_id",
        F.regexp_replace("pipeline_name", _EDGE_SPACE, "").alias("pipeline_name"),
        F.regexp_replace("status", r"(?s)^'(.*)'$", "$1").alias("status"),
        F.col("rows_read").try_cast("bigint").alias("rows_read"),
        F.col("rows_written").try_cast("bigint").alias("rows_written"),
        start.alias("start_time"),
        end.alias("end_time"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)).alias("duration_seconds"),
        "error_message",
    )


def run_outcome_summary(clean: DataFrame) -> DataFrame:
    """Per job and UTC start date: runs, successes, failures and timing anomalies."""
    return clean.groupBy("pipeline_name", utc_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("end_time") == F.col("start_time")).alias("zero_duration"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("negative_duration"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
    )


def last_successful_run(clean: DataFrame) -> DataFrame:
    """Each job's most recent successful run (latest end, then greatest run id)."""
    ok = clean.where(F.col("status") == "Succeeded")
    best = ok.groupBy("pipeline_name").agg(F.max(F.struct("end_time", "run_id", "start_time")).alias("b"))
    return best.select("pipeline_name", "b.run_id", "b.start_time", "b.end_time")


def audit_row(spark, *, run_id: str, pipeline_name: str, status: str, rows_read: int | None,
              rows_written: int | None, start_time, end_time, error_message: str | None) -> DataFrame:
    """A one-row audit DataFrame with the declared audit schema; times without a zone are UTC."""
    start_time, end_time = (t if t is None or t.tzinfo else t.replace(tzinfo=timezone.utc) for t in (start_time, end_time))
    return spark.createDataFrame(
        [(run_id, pipeline_name, status, rows_read, rows_written, start_time, end_time, error_message)],
        AUDIT_SCHEMA,
    )


