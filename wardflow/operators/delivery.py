"""Outbound messages: inline bodies, hydration, sequencing, delivery and its state.

Delivery is at least once: a task that reruns sends again, so every message
carries its change id as an idempotency key and receipts are keyed by it.
The transport is injected: a callable ``send(method, path, body, key) ->
reply text`` that runs inside the executors (``mapInPandas``), so HTTP
clients, credentials and retries stay with the caller.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardflow.operators import catalogs, changes, documents
from wardflow.session import ensure_checkpoint_dir_for

NO_NULLS = {"ignoreNullFields": "false"}

# Endpoints of the record system, by message kind and, for plain table changes, by table.
ADMISSION = "api/SyncData/SyncADM"
ENDPOINTS = {
    "admission_inpatient": ADMISSION,
    "admission_outpatient": ADMISSION,
    "discharge_inpatient": "api/SyncData/SyncDCHG",
    "discharge_outpatient": "api/SyncData/SyncDCHG",
    "transfer_inpatient": "api/SyncData/SyncPATFR",
}
TABLE_ENDPOINTS = {
    "staff": "api/SyncData/SyncEmployee",
    "treatments": "api/Connect/TreatmentProcess",
    "vouchers": "api/Connect/CUTPPrescription",
    "service_orders": "api/Connect/CUTPParaClinRequest",
    "visits": ADMISSION,
    "transfers": "api/SyncData/SyncPATFR",
}
OUTPATIENT_ORDER = "api/Connect/CUTPParaClinRequestOUT"
SAVE_OUTPATIENT_ORDER = "api/Connect/SaveTPParaClinRequestOUT"
# Replies of the record system to a message about a patient it doesn't have.
MISSING_PATIENT = ("Không tìm thấy người bệnh", "Không tìm thấy thông tin người bệnh")


def routed(change_log: DataFrame) -> DataFrame:
    """Surviving changes with images, route and method (one JSON parse per image).

    Updates that change no column are left out, as in ``changes.capture_changes``.
    """
    df = changes.with_images(change_log)
    values = lambda name: F.array_sort(F.coalesce(F.map_entries(F.map_filter(name, lambda _, value: value.isNotNull())), F.array()))
    df = df.where((F.col("operation") != "UPDATE") | (values("before") != values("after")))
    df = df.where(changes.drop_reason(F.col("table_name"), F.col("operation"), F.col("image")).isNull())
    route = changes.route_column(F.col("table_name"), F.col("operation"), F.col("before"), F.col("after"))
    df = df.withColumn("route", route).withColumn("method", changes.method_column(F.col("route"), F.col("operation")))
    keyed = F.when(F.col("operation") == "DELETE", F.col("before")).otherwise(F.col("after"))
    return df.withColumn("keyed", keyed)


def _with_inline_bodies(df: DataFrame, services: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``body`` (NULL for events without an inline body) to routed events.

    Orders carry their service's name (a lookup in the services catalog);
    deleting a room move sends the reverse move.  Bodies are JSON text with
    NULL fields written out.
    """
    k = F.col("keyed")
    svc = services.select(F.col("service_id").alias("_svc"), F.trim("name").alias("_svc_name"))
    is_order = F.col("table_name") == "service_orders"
    df = df.join(svc, is_order & (k.getItem("macls") == F.col("_svc")), "left")
    order_body = F.to_json(F.struct(
        k.getItem("mabn").alias("PatientCode"), k.getItem("makb").alias("AdmissionCode"),
        k.getItem("maba").alias("MedicalRecordNo"), k.getItem("idchidinh").alias("ParaClinReqCode"),
        k.getItem("mabs").alias("EmployeeCode"), k.getItem("madv").alias("DepartmentCode"),
        F.array(F.struct(k.getItem("macls").alias("MedSerCode"), F.col("_svc_name").alias("MedSerName")))
        .alias("ParaClinRequests")), NO_NULLS)
    deleted = F.col("operation") == "DELETE"
    move_body = F.to_json(F.struct(
        k.getItem("mabn").alias("PatientCode"), k.getItem("maba").alias("MedicalRecordNo"),
        F.when(deleted, k.getItem("madvn")).otherwise(k.getItem("madvc")).alias("FromDepartmentCode"),
        F.when(deleted, k.getItem("madvc")).otherwise(k.getItem("madvn")).alias("ToDepartmentCode"),
        k.getItem("ngaychuyen").alias("TransferDate")), NO_NULLS)
    dept_body = F.to_json(F.struct(
        k.getItem("mabn").alias("PatientCode"), k.getItem("makb").alias("AdmissionCode"),
        k.getItem("maba").alias("MedicalRecordNo"),
        F.col("before").getItem("madv").alias("FromDepartmentCode"),
        F.col("after").getItem("madv").alias("ToDepartmentCode"),
        F.date_format("changed_at", "yyyy-MM-dd'T'HH:mm:ss").alias("TransferDate")), NO_NULLS)
    is_move = F.col("table_name") == "transfers"
    is_dept = (F.col("table_name") == "stays") & (F.col("route") == "transfer_inpatient")
    kind = (F.when(is_order, "service_order")
            .when(is_move, F.when(deleted, "room_move_reversal").otherwise("room_move"))
            .when(is_dept, "department_change"))
    body = F.when(is_order, order_body).when(is_move, move_body).when(is_dept, dept_body)
    return df.withColumn("kind", kind).withColumn("body", body).drop("_svc", "_svc_name")


def inline_payloads(change_log: DataFrame, services: DataFrame) -> DataFrame:
    """Message bodies built at change time for orders, room moves and department changes."""
    df = _with_inline_bodies(routed(change_log), services)
    return df.where(F.col("kind").isNotNull()).select("change_id", "table_name", "kind", "body")


def _doc_json(df: DataFrame, key: str) -> DataFrame:
    """(key, body) with the whole document row as JSON."""
    return df.select(F.col(key).alias("_key"), F.to_json(F.struct(*df.columns), NO_NULLS).alias("_body"))


def message_path(table: Column, route: Column, method: Column, record_id: Column, keys: Column) -> Column:
    """Where a message goes.  Deletions of vouchers and orders name their key in the path."""
    of = lambda names, column: F.try_element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), column)
    outpatient = F.coalesce(record_id.startswith("N"), F.lit(False))
    order_keys = F.concat(F.lit("?ParaClinReqCode="), keys["order_id"], F.lit("&PCReqDltVoucherNo="), keys["service_id"])
    deleted = F.when(table == "vouchers", F.concat(F.lit("api/Connect/DTPPrescription?PresCode="), keys["voucher_id"])) \
        .when((table == "service_orders") & outpatient, F.concat(F.lit("api/Connect/DTPParaClinRequestOUT"), order_keys)) \
        .when(table == "service_orders", F.concat(F.lit("api/Connect/DTPParaClinReqDtl"), order_keys))
    return F.coalesce(F.when(method == "DELETE", deleted), of(ENDPOINTS, route),
                      F.when((table == "service_orders") & outpatient, OUTPATIENT_ORDER), of(TABLE_ENDPOINTS, table))


def hydrate_events(change_log: DataFrame, stays: DataFrame, treatments: DataFrame, service_orders: DataFrame,
                   voucher_lines: DataFrame, patients: DataFrame, staff: DataFrame, departments: DataFrame,
                   services: DataFrame) -> DataFrame:
    """The messages of all changes that are sent on, with their bodies.

    A body is the inline one, else the current document.  A patient edit has one
    admission message per record from ``changes.fan_out_patient``, numbered by
    ``step_no``; other changes have one message.  ``admission`` is the document that
    makes the record's patient known, and ``save_body`` goes to the save call after an
    outpatient order.  Source tables are first cut down to the keys present in
    the batch (``left_semi``), so building documents costs in proportion to the
    changes, not to the tables.  Messages whose document no longer exists get a
    NULL body.
    """
    ev = _with_inline_bodies(routed(change_log).where(F.col("route") != "drop"), services)
    k = F.col("keyed")
    ev = ev.select("change_id", "table_name", "route", "method", "created_at", k.getItem("mabn").alias("patient_id"),
                   k.getItem("maba").alias("record_id"), k.getItem("iddienbien").try_cast("bigint").alias("sheet_id"),
                   F.struct(k.getItem("idchidinh").alias("order_id"), k.getItem("macls").alias("service_id"),
                            k.getItem("sohd").alias("voucher_id"), k.getItem("mabs").alias("staff_id")).alias("keys"),
                   k.getItem("manv").alias("staff_id"), F.col("body").alias("inline_body"))
    # The changes feed a dozen key lookups below: parse their images once.
    ensure_checkpoint_dir_for(change_log.sparkSession)
    ev = ev.checkpoint(eager=True)
    edits = ev.where(F.col("route") == "fan_out").drop("record_id")
    targets = changes.fan_out_patient(change_log.where(F.col("table_name") == "patients"), stays).distinct()
    number = F.row_number().over(Window.partitionBy("change_id").orderBy("record_id", "kind"))
    fanned = edits.join(targets, "change_id").withColumn("step_no", number).withColumn("route", F.col("kind")) \
        .withColumn("method", F.lit("POST")).drop("kind")
    ev = ev.where(F.col("route") != "fan_out").withColumn("step_no", F.lit(1)).unionByName(fanned).checkpoint(eager=True)

    recs = ev.where(F.col("record_id").isNotNull()).select("record_id").distinct()
    st = stays.join(recs, "record_id", "left_semi").checkpoint(eager=True)

    def document(kind: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns), NO_NULLS).alias("body"))

    named = lambda df, key, column: df.join(ev.select(F.col(column).alias(key)).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
    found = [
        document("admission", documents.admission_inpatient(st, patients, departments, staff), "record_id"),
        document("admission", documents.admission_outpatient(st, patients), "record_id"),
        document("discharge", documents.discharge_inpatient(st, service_orders.join(recs, "record_id", "left_semi"), services), "record_id"),
        document("discharge", documents.discharge_outpatient(st), "record_id"),
        document("transfer", documents.transfer_inpatient(st, treatments.join(recs, "record_id", "left_semi")), "record_id"),
        document("treatments", documents.treatment_sheet_doc(named(treatments, "sheet_id", "sheet_id")), "sheet_id"),
        document("service_orders", documents.service_order_doc(named(service_orders, "order_id", "keys.order_id"), treatments, stays), "order_id"),
        document("vouchers", documents.prescription_doc(named(voucher_lines, "voucher_id", "keys.voucher_id"), stays), "voucher_id"),
        document("staff", catalogs.feed_employee(named(staff, "staff_id", "staff_id")), "EmployeeCode"),
    ]
    every = reduce(DataFrame.union, found).groupBy("kind", "key").agg(F.min("body").alias("current")).checkpoint(eager=True)
    route, table = F.col("route"), F.col("table_name")
    of_route = F.regexp_extract("route", "^(admission|discharge|transfer)_", 1)
    kind = F.when(of_route != "", of_route).when(table == "visits", "admission").otherwise(table)
    key = F.when(table == "treatments", F.col("sheet_id").cast("string")).when(table == "service_orders", F.col("keys.order_id")) \
        .when(table == "vouchers", F.col("keys.voucher_id")).when(table == "staff", F.col("staff_id")).otherwise(F.col("record_id"))
    admissions = every.where("kind = 'admission'").select(F.col("key").alias("record_id"), F.col("current").alias("admission"))
    out = ev.withColumn("kind", kind).withColumn("key", key).join(every, ["kind", "key"], "left").join(admissions, "record_id", "left")
    saved = F.to_json(F.struct(F.col("keys.order_id").alias("ParaClinReqCode"), F.col("keys.staff_id").alias("EmpCode")), NO_NULLS)
    is_outpatient_order = (table == "service_orders") & F.coalesce(F.col("record_id").startswith("N"), F.lit(False))
    return out.select("change_id", "step_no", "table_name", "route", "method",
                      message_path(table, route, F.col("method"), F.col("record_id"), F.col("keys")).alias("path"),
                      "patient_id", "record_id", F.coalesce("inline_body", "current").alias("body"),
                      F.when(~route.startswith("admission"), F.col("admission")).alias("admission"),
                      F.when(is_outpatient_order, saved).alias("save_body"), "created_at")


def sequence_messages(messages: DataFrame) -> DataFrame:
    """Messages with the queue they wait in.

    Changes of stays, visits, sheets and orders go straight out ('direct'); all
    others wait in their patient's queue ('serial'), which ``deliver_in_order`` keeps in order of time.
    """
    direct = F.col("table_name").isin("stays", "visits", "treatments", "service_orders") | F.col("patient_id").isNull()
    return messages.withColumn("queue", F.when(direct, "direct").otherwise("serial"))


def deliver_in_order(steps: DataFrame, partitions: int | None = None) -> DataFrame:
    """Co-locate what must stay in order and sort it by (time, change, step) within partitions.

    Messages of the serial queue keep their patient's order, so they are
    partitioned by patient; direct messages, and those of no patient, need only their own steps in
    order, so they are partitioned by change and spread evenly, even for a
    patient with a large share of all changes.
    """
    key = F.when((F.col("queue") == "serial") & F.col("patient_id").isNotNull(), F.concat(F.lit("p:"), F.col("patient_id"))) \
        .otherwise(F.concat(F.lit("c:"), F.col("change_id").cast("string")))
    keyed = steps.withColumn("_route_key", key)
    parts = keyed.repartition(partitions, "_route_key") if partitions else keyed.repartition("_route_key")
    return parts.sortWithinPartitions("_route_key", "created_at", "change_id", "step_no").drop("_route_key")


RECEIPT = "change_id long, step_no int, call string, path string, key string, ok boolean, reply string"


def classify_reply(reply: str | None) -> tuple[bool, str | None]:
    """Success means a JSON reply whose ``ErrorCode`` is 0; an HTML page is stored as ``ERROR:HTML``."""
    if reply is None:
        return False, None
    text = reply.strip()
    if text.lower().startswith("<!doctype html") or text.lower().startswith("<html"):
        return False, "ERROR:HTML"
    try:
        parsed = json.loads(text)
    except ValueError:
        return False, text
    ok = isinstance(parsed, dict) and str(parsed.get("ErrorCode")) == "0"
    return ok, text


def dry_run_transport(method: str, path: str, body: str | None, key: str) -> str:
    """Rehearsal transport: accepts every message without sending anything."""
    return json.dumps({"ErrorCode": 0, "Message": "dry run", "Key": key})


def converse(message, send) -> list[tuple]:
    """Send one message and what its replies call for; returns a row of ``RECEIPT`` per call.

    When the record system doesn't have the patient, the admission document is
    sent and then the message once more.  An outpatient order that was accepted is
    followed by a save call.  ``ok`` is None where a later reply decides.
    """
    replies = []

    def call(name: str, method: str, path: str, body: str | None) -> bool:
        key = f"{message.change_id}:{message.step_no}:{name}"
        try:
            reply = send(method, path, body, key)
        except Exception as exc:  # a failed call is a failed attempt, not a failed job
            reply = f"ERROR:{type(exc).__name__}"
        ok, stored = classify_reply(reply)
        replies.append((int(message.change_id), int(message.step_no), name, path, key, ok, stored))
        return ok

    post = (message.method or "POST", message.path or "", message.body)
    ok = call("send", *post)
    if not ok and message.admission and (replies[0][-1] or "").strip('"') in MISSING_PATIENT:
        if call("admission", "POST", ADMISSION, message.admission):
            ok = call("resend", *post)
            replies[0] = (*replies[0][:5], None, replies[0][6])
    if ok and message.save_body:
        call("save", "POST", SAVE_OUTPATIENT_ORDER, message.save_body)
    return replies


def deliver(messages: DataFrame, send=dry_run_transport) -> DataFrame:
    """Send ordered messages through ``send`` inside the executors; returns every reply.

    After a failure, later messages of the same patient's queue aren't sent: they
    have a row with call 'held' and no ``ok``, and wait for the next attempt.
    """
    import pandas as pd

    def run(batches):
        stopped = None
        for pdf in batches:
            rows = []
            for message in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
                if message.queue == "serial" and message.patient_id == stopped:
                    rows.append((int(message.change_id), int(message.step_no), "held", message.path, None, None, None))
                    continue
                replies = converse(message, send)
                rows += replies
                if message.queue == "serial" and any(reply[5] is False for reply in replies):
                    stopped = message.patient_id
            yield pd.DataFrame(rows, columns=["change_id", "step_no", "call", "path", "key", "ok", "reply"])

    return messages.select("change_id", "step_no", "queue", "patient_id", "method", "path", "body", "admission",
                           "save_body").mapInPandas(run, RECEIPT)


def without_message(change_log: DataFrame, messages: DataFrame) -> DataFrame:
    """A receipt for every change that nothing is sent for, so that it counts as processed."""
    none = F.lit(None).cast("string")
    return change_log.join(messages.select("change_id").distinct(), "change_id", "left_anti").select(
        "change_id", F.lit(0).alias("step_no"), F.lit("none").alias("call"), none.alias("path"), none.alias("key"),
        F.lit(True).alias("ok"), none.alias("reply"))


def delivery_state(change_log: DataFrame, receipts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Change log rows after folding in receipts.

    A change is judged once, over all its messages: it is processed when every
    one succeeded, and gets one more retry when one failed.  Nothing changes
    for one whose messages were held back.
    """
    per = receipts.groupBy("change_id").agg(F.min("ok").alias("all_ok"))
    when = as_of if as_of is not None else F.current_timestamp()
    j = change_log.join(per, "change_id", "left")
    return j.select(
        "change_id", "table_name", "operation", "created_at",
        F.when(F.col("all_ok"), F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        F.when(F.col("all_ok") & ~F.coalesce(F.col("processed"), F.lit(False)), when)
        .otherwise(F.col("processed_at")).alias("processed_at"),
        (F.coalesce(F.col("retry_count"), F.lit(0)) + F.when(~F.col("all_ok"), 1).otherwise(0)).cast("int")
        .alias("retry_count"))
