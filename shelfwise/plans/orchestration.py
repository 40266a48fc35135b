"""A scheduled run end to end, and the audit row it leaves behind."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from shelfwise.operators.alerts import alert_trigger
from shelfwise.operators.audit import audit_row
from shelfwise.operators.landing_reports import landing_check
from shelfwise.operators.merge import unabsorbed
from shelfwise.plans.bronze import bronze_load
from shelfwise.plans.gold import gold_publish
from shelfwise.plans.silver import silver_refresh
from shelfwise.policy import DEFAULT_POLICY, DEFAULT_RUN_TIME, StockPolicy
from shelfwise.sources.tables import LakeStore

NO_DATA_FOUND = "NO_DATA_FOUND"
AUDIT_LAYER, AUDIT_TABLE = "gold", "run_audit"


class NoDataFound(RuntimeError):
    """The landing folder holds no usable product row."""


def require_loadable(check: DataFrame) -> dict:
    """Returns the landing check as a dict; raises :class:`NoDataFound` when nothing is loadable."""
    row = check.first().asDict()
    if row["product_rows"] == 0:
        raise NoDataFound(NO_DATA_FOUND)
    return row


def _now() -> datetime:
    return datetime.now(timezone.utc)


def write_audit(store: LakeStore, row: DataFrame) -> DataFrame:
    """Appends an audit row to the audit table and returns the row."""
    store.append(row, AUDIT_LAYER, AUDIT_TABLE)
    return row


def audited_bronze_load(
    landing: DataFrame,
    loaded: DataFrame,
    store: LakeStore,
    pipeline_name: str = "stock_feed_daily",
    run_time=DEFAULT_RUN_TIME,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
) -> DataFrame:
    """A raw load that appends a truthful audit row whether it succeeds or fails."""
    spark = landing.sparkSession
    run_id = str(uuid.uuid4())
    start = start_time or _now()
    status, read, written, error = "Succeeded", 0, 0, None
    try:
        require_loadable(landing_check(landing))
        result = bronze_load(landing, loaded, store, run_time)
        read = written = result.rows_written
    except Exception as exc:  # the audit row records every failure, then the caller sees it
        status, written, error = "Failed", 0, str(exc) or type(exc).__name__
    row = audit_row(
        spark, run_id=run_id, pipeline_name=pipeline_name, status=status, rows_read=read,
        rows_written=written, start_time=start, end_time=end_time or _now(), error_message=error,
    )
    return write_audit(store, row)


@dataclass
class RunOutcome:
    status: str
    rows_read: int
    rows_written: int
    low_stock_count: int
    alert_raised: bool
    error_message: str | None


def orchestrated_run(
    landing: DataFrame,
    raw: DataFrame,
    snapshot: DataFrame,
    merged_files: DataFrame,
    store: LakeStore,
    run_time=DEFAULT_RUN_TIME,
    pipeline_name: str = "stock_feed_daily",
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Landing check, raw load, silver refresh, gold publish, alert gate and audit row.

    A stage starts only when the previous one succeeded. The audit row is
    appended on success and on failure; the returned row summarises the run.
    """
    spark = landing.sparkSession
    run_id = str(uuid.uuid4())
    start = _now()
    outcome = RunOutcome("Succeeded", 0, 0, 0, False, None)
    try:
        require_loadable(landing_check(landing))
        bronze = bronze_load(landing, raw.select("source_file"), store, run_time)
        outcome.rows_read = outcome.rows_written = bronze.rows_written
        all_raw = raw.unionByName(bronze.rows, allowMissingColumns=True) if bronze.wrote else raw
        silver = silver_refresh(all_raw, snapshot, merged_files, store, run_time, run_id, policy)
        gold = gold_publish(silver.products, silver.inventory, store, run_time, policy)
        outcome.low_stock_count = gold.low_stock_count
        outcome.alert_raised = gold.low_stock_count > 0
        if outcome.alert_raised:
            store.append(alert_trigger(gold.counts, run_time, policy), "gold", "alert_outbox")
    except Exception as exc:  # recorded in the audit row and the returned outcome
        outcome.status = "Failed"
        outcome.rows_written = 0
        outcome.low_stock_count = 0
        outcome.alert_raised = False
        outcome.error_message = str(exc) or type(exc).__name__
    write_audit(
        store,
        audit_row(
            spark, run_id=run_id, pipeline_name=pipeline_name, status=outcome.status,
            rows_read=outcome.rows_read, rows_written=outcome.rows_written, start_time=start,
            end_time=_now(), error_message=outcome.error_message,
        ),
    )
    return spark.createDataFrame(
        [(outcome.status, outcome.rows_read, outcome.rows_written, outcome.low_stock_count,
          outcome.alert_raised, outcome.error_message)],
        "status string, rows_read bigint, rows_written bigint, low_stock_count bigint, "
        "alert_raised boolean, error_message string",
    )


def _or_empty(df: DataFrame | None, spark, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


SNAPSHOT_DDL = (
    "product_id bigint, stock bigint, price double, ingestion_time timestamp, "
    "source_file string, source_pos bigint, stock_status string"
)
LEDGER_DDL = "source_file string, merged_at timestamp, run_id string"


def scheduled_run(
    spark,
    landing_dir: str,
    store: LakeStore,
    run_time=None,
    pipeline_name: str = "stock_feed_daily",
    policy: StockPolicy = DEFAULT_POLICY,
    glob: str = "*.json",
) -> DataFrame:
    """One scheduled run over a landing folder, with every table owned by ``store``.

    New landed files are loaded (already loaded ones are never read), then
    silver runs incrementally from the store's file ledgers and product
    state, gold publishes, the alert gate fires and an audit row is
    appended. Files that an earlier run loaded but did not merge are merged
    now. A run with no new usable row and no such file fails with
    NO_DATA_FOUND before anything but the audit row is written.
    """
    from shelfwise.plans.bronze import LEDGER_TABLE, RAW_LAYER, RAW_TABLE, bronze_load_folder

    run_id = str(uuid.uuid4())
    start = _now()
    when = run_time or start.isoformat(sep=" ")
    outcome = RunOutcome("Succeeded", 0, 0, 0, False, None)
    try:
        bronze = bronze_load_folder(spark, landing_dir, store, when, glob)
        outcome.rows_read = outcome.rows_written = bronze.rows_written
        merged = _or_empty(store.read_appended("silver", "merged_files"), spark, LEDGER_DDL)
        files = store.read_appended(RAW_LAYER, LEDGER_TABLE)
        files = None if files is None else files.where("rows > 0")
        if files is None or unabsorbed(files, merged).isEmpty():
            raise NoDataFound(NO_DATA_FOUND)
        silver = silver_refresh(
            store.read_appended(RAW_LAYER, RAW_TABLE),
            _or_empty(store.read_current("silver", "inventory"), spark, SNAPSHOT_DDL),
            merged, store, when, run_id, policy, raw_files=files,
        )
        gold = gold_publish(silver.products, silver.inventory, store, when, policy)
        outcome.low_stock_count = gold.low_stock_count
        outcome.alert_raised = gold.low_stock_count > 0
        if outcome.alert_raised:
            store.append(alert_trigger(gold.counts, when, policy), "gold", "alert_outbox")
    except Exception as exc:  # recorded in the audit row and the returned outcome
        outcome = RunOutcome("Failed", outcome.rows_read, 0, 0, False, str(exc) or type(exc).__name__)
    write_audit(
        store,
        audit_row(
            spark, run_id=run_id, pipeline_name=pipeline_name, status=outcome.status,
            rows_read=outcome.rows_read, rows_written=outcome.rows_written, start_time=start,
            end_time=_now(), error_message=outcome.error_message,
        ),
    )
    return spark.createDataFrame(
        [(outcome.status, outcome.rows_read, outcome.rows_written, outcome.low_stock_count,
          outcome.alert_raised, outcome.error_message)],
        "status string, rows_read bigint, rows_written bigint, low_stock_count bigint, "
        "alert_raised boolean, error_message string",
    )
