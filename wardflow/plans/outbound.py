"""Outbound delivery, audit and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import audit, changes, delivery, reconcile
from wardflow.sources.requests import code, parsed_requests
from wardflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def inline_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery.inline_payloads(t.change_log, t.catalog("services"))


def hydrated(t: Tables, change_log: DataFrame) -> DataFrame:
    return delivery.hydrate_events(change_log, t.stays, t.treatments, t.service_orders, t.voucher_lines,
                                   t.patients, t.catalog("staff"), t.catalog("departments"), t.catalog("services"))


def hydrate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return hydrated(t, t.change_log)


def sequence_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery.sequence_messages(hydrated(t, t.change_log))


def send_changes(t: Tables, log: DataFrame, send) -> DataFrame:
    """Receipts of one attempt to deliver the changes in ``log``, kept so that reading them sends nothing again."""
    messages = delivery.sequence_messages(hydrated(t, log)).checkpoint(eager=True)
    replies = delivery.deliver(delivery.deliver_in_order(messages), send).checkpoint(eager=True)
    return replies.unionByName(delivery.without_message(log, messages))


def deliver_messages(spark: SparkSession, base_dir: str, send=delivery.dry_run_transport) -> DataFrame:
    """Deliver the messages of all changes not yet processed, in per-patient order (dry run unless a transport is given)."""
    t = Tables(spark, base_dir)
    return send_changes(t, t.change_log.where(~F.coalesce("processed", F.lit(False))), send)


def delivery_state(spark: SparkSession, base_dir: str, send=delivery.dry_run_transport) -> DataFrame:
    return delivery.delivery_state(Tables(spark, base_dir).change_log, deliver_messages(spark, base_dir, send))


def retry_sweep(spark: SparkSession, base_dir: str, as_of=None, send=delivery.dry_run_transport) -> DataFrame:
    """One sweep: pick retry candidates, rebuild their messages, resend, and fold in the replies."""
    t = Tables(spark, base_dir)
    picked = changes.retry_candidates(t.change_log, as_of).select("change_id")
    log = t.change_log.join(picked, "change_id", "left_semi")
    return delivery.delivery_state(log, send_changes(t, log, send))


def close_open_visits(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    return reconcile.close_open_visits(Tables(spark, base_dir).stays, day)


def reconcile_census(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, look_back: int = 90) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconcile.reconcile_census(t.stays, t.change_log, as_of, look_back)


def reconcile_summary(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    repairs = reconcile.reconcile_census(t.stays, t.change_log, as_of)
    return reconcile.reconcile_summary(t.stays, t.change_log, t.catalog("departments"), repairs)


def audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit.audit_log(t.change_log, t.inbox)


def audit_trail(spark: SparkSession, base_dir: str, patient_id: str | None = None, visit_id: str | None = None,
                record_id: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit.audit_trail(audit.audit_log(t.change_log, t.inbox), t.patients, t.stays,
                             patient_id, visit_id, record_id)


def export_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    signs = parsed_requests(t.inbox, ["sign-sheet"]).select(
        "patient_id", F.col("received_at").alias("at"), "sheet_id",
        F.col("body_map").getItem("SignStatus").alias("sign_status"))
    return audit.export_workbooks(audit.audit_log(t.change_log, t.inbox), signs)
