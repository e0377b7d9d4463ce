"""Backfill and reconciliation between local stays and the record system's census."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import live
from wardflow.operators import changes, documents


def close_open_visits(stays: DataFrame, day=None) -> DataFrame:
    """Discharge documents for one day's non-emergency outpatient visits still open.

    A visit is open when it has no close-out (``discharged`` NULL or 0);
    emergency visits (``admission_state`` '2') are left alone.  ``day`` is
    the visit day to close (the night job passes yesterday); None means the
    latest day that still has an open visit.
    """
    visits = stays.where((F.col("inpatient") == 0) & live()
                         & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)
                         & (F.coalesce(F.col("admission_state"), F.lit("")) != "2"))
    if day is None:
        target = visits.select(F.max(F.to_date("admitted_at"))).scalar()
    else:
        target = F.lit(day).cast("date")
    visits = visits.where(F.to_date("admitted_at") == target)
    return documents.discharge_outpatient(visits)


def remote_census(change_log: DataFrame) -> DataFrame:
    """Stays the record system believes are admitted: derived from what was delivered.

    For each record, the last successfully delivered stay event decides:
    an admission (or transfer) leaves it on the remote census, a discharge
    or a delivered deletion takes it off.
    """
    r = changes.route_events(change_log.where((F.col("table_name") == "stays") & F.col("processed")))
    keyed = change_log.select("change_id", "created_at", F.col("operation").alias("logged_as"),
                              F.coalesce(F.get_json_object("after_row", "$.maba"),
                                         F.get_json_object("before_row", "$.maba")).alias("record_id"),
                              F.coalesce(F.get_json_object("after_row", "$.madv"),
                                         F.get_json_object("before_row", "$.madv")).alias("remote_dept"))
    ev = r.where(F.col("route") != "drop").join(keyed.where(F.col("record_id").isNotNull()), "change_id")
    last = ev.groupBy("record_id").agg(F.max_by(F.struct("route", "remote_dept", "logged_as"), F.struct("created_at", "change_id"))
                                       .alias("last"))
    on = F.col("last.route").isin("admission_inpatient", "transfer_inpatient") & (F.col("last.logged_as") != "DELETE")
    return last.where(on) \
        .select("record_id", F.col("last.remote_dept").alias("remote_dept"))


def remote_inpatients(stays: DataFrame, change_log: DataFrame) -> DataFrame:
    """The remote census without outpatient visits, which the record system lists too."""
    return remote_census(change_log).join(stays.where("inpatient = 0").select("record_id"), "record_id", "left_anti")


def reconcile_census(stays: DataFrame, change_log: DataFrame, as_of: str, look_back: int = 90) -> DataFrame:
    """Repairs for both kinds of mismatch between the remote census and local stays.

    A stay on the remote census but discharged (or deleted) locally gets a
    'discharge'; an active local inpatient stay admitted within the
    look-back that the remote census lacks gets an 'admission'.  One full
    outer join on the record key compares the two sides once, globally.
    """
    end = F.to_timestamp_ntz(F.lit(as_of))
    local = stays.where(F.col("inpatient") == 1).select(
        "record_id", "patient_id", "dept_id", "admitted_at",
        (live() & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)).alias("active"))
    remote = remote_inpatients(stays, change_log).withColumn("on_remote", F.lit(True))
    j = local.join(remote, "record_id", "full_outer")
    recent = F.col("admitted_at").between(end - F.make_dt_interval(F.lit(look_back)), end)
    repair = (F.when(F.col("on_remote") & ~F.coalesce(F.col("active"), F.lit(False)), "discharge")
              .when(F.col("on_remote").isNull() & F.coalesce(F.col("active"), F.lit(False)) & recent, "admission"))
    return j.select("record_id", "patient_id", F.coalesce("dept_id", "remote_dept").alias("dept_id"),
                    F.coalesce(F.col("on_remote"), F.lit(False)).alias("on_remote"),
                    F.coalesce(F.col("active"), F.lit(False)).alias("active_locally"),
                    repair.alias("repair")).where(F.col("repair").isNotNull())


def reconcile_summary(stays: DataFrame, change_log: DataFrame, departments: DataFrame, repairs: DataFrame,
                      receipts: DataFrame | None = None) -> DataFrame:
    """Per treating department: remote, local and stale counts, and repairs succeeded or failed.

    ``receipts`` (record_id, ok) are the delivery results of the repairs;
    without them every planned repair counts as pending.
    """
    remote = remote_inpatients(stays, change_log).groupBy(F.col("remote_dept").alias("dept_id")) \
        .agg(F.count(F.lit(1)).alias("remote_count"))
    local = stays.where((F.col("inpatient") == 1) & live() & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)) \
        .groupBy("dept_id").agg(F.count(F.lit(1)).alias("local_count"))
    rep = repairs
    if receipts is not None:
        rep = rep.join(receipts.select("record_id", "ok"), "record_id", "left")
    else:
        rep = rep.withColumn("ok", F.lit(None).cast("boolean"))
    per_rep = rep.groupBy("dept_id").agg(
        F.count_if(F.col("repair") == "discharge").alias("stale_count"),
        F.count_if(F.col("ok") == F.lit(True)).alias("repairs_succeeded"),
        F.count_if(F.col("ok") == F.lit(False)).alias("repairs_failed"),
        F.count_if(F.col("ok").isNull()).alias("repairs_pending"))
    depts = departments.where((F.col("kind") == 1) & (F.col("treats") == 1)).select("dept_id", "name")
    out = depts.join(remote, "dept_id", "left").join(local, "dept_id", "left").join(per_rep, "dept_id", "left")
    return out.select("dept_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "remote_count", "local_count", "stale_count", "repairs_succeeded", "repairs_failed", "repairs_pending")])
