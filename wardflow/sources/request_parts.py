"""Kind-specific parts of parsed requests: nested lines and typed fields.

All helpers take the output of ``requests.parsed_requests`` and return flat
DataFrames keyed by ``request_id`` (and a 1-based ``line_no`` for nested
entries).  Codes are trimmed and '' becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import blank_to_null, to_bool, to_qty, to_ts
from wardflow.sources.requests import body_field, code, entries

REQUEST_KEYS = ["request_id", "seq", "kind", "patient_id", "visit_id", "record_id", "sheet_id"]


def prescription_lines(reqs: DataFrame) -> DataFrame:
    """Lines of prescription requests with their location and pool period.

    The location is the cabinet ``Matutruc`` when non-empty, else the store
    ``StoreHouse``; the period is that of the header's ``Ngay``.
    """
    head = reqs.select(*REQUEST_KEYS,
                       to_ts(body_field("Ngay")).alias("ngay"),
                       code("PresCode").alias("voucher_id"),
                       code("TreatmentDoctorCode").alias("doctor_id"),
                       entries("Prescriptions").alias("_entries"))
    lines = head.select(*REQUEST_KEYS, "ngay", "voucher_id", "doctor_id",
                        F.posexplode("_entries").alias("_pos", "e"))
    e = F.col("e")
    cabinet = blank_to_null(e.getItem("Matutruc"))
    store = blank_to_null(e.getItem("StoreHouse"))
    qty_text = F.trim(e.getItem("DispenseQty"))
    return lines.select(
        *REQUEST_KEYS, "ngay", "voucher_id", "doctor_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        blank_to_null(e.getItem("InventoryCode")).alias("drug_id"),
        blank_to_null(e.getItem("PresCode")).alias("line_pres_code"),
        store.alias("store_id"), cabinet.alias("cabinet_id"),
        F.when(cabinet.isNotNull(), F.lit("cabinet")).otherwise(F.lit("store")).alias("location_kind"),
        F.coalesce(cabinet, store).alias("location_id"),
        qty_text.alias("qty_text"),
        to_qty(qty_text).alias("quantity"),
        to_qty(e.getItem("MorningQty")).alias("morning"),
        to_qty(e.getItem("MiddayQty")).alias("midday"),
        to_qty(e.getItem("AfternoonQty")).alias("afternoon"),
        to_qty(e.getItem("EveningQty")).alias("evening"),
        to_bool(e.getItem("IsHI")).alias("is_hi"),
        F.date_format("ngay", "yyyy").alias("period_year"),
        F.date_format("ngay", "MM").alias("period_month"))


def service_lines(reqs: DataFrame) -> DataFrame:
    """Entries of service-order requests."""
    head = reqs.select(*REQUEST_KEYS, code("ParaClinReqCode").alias("order_id"),
                       code("EmployeeCode").alias("employee_id"),
                       entries("ParaClinRequests").alias("_entries"))
    lines = head.select(*REQUEST_KEYS, "order_id", "employee_id",
                        F.posexplode("_entries").alias("_pos", "e"))
    e = F.col("e")
    qty_raw = e.getItem("ParaClinQty")
    return lines.select(
        *REQUEST_KEYS, "order_id", "employee_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        blank_to_null(e.getItem("MedSerCode")).alias("service_id"),
        blank_to_null(e.getItem("PCReqDltVoucherNo")).alias("line_ref"),
        qty_raw.isNull().alias("qty_absent"),
        to_qty(qty_raw).alias("quantity"),
        to_ts(e.getItem("FromDate")).alias("from_date"),
        to_bool(e.getItem("IsHI")).alias("is_hi"),
        to_bool(e.getItem("IsService")).alias("is_service"),
        e.getItem("PCReqDtlNotes").alias("note"))


def diagnosis_entries(reqs: DataFrame) -> DataFrame:
    """Entries of treatment requests' ``Diagnosis`` list, in array order."""
    head = reqs.select(*REQUEST_KEYS, entries("Diagnosis").alias("_entries"))
    lines = head.select(*REQUEST_KEYS, F.posexplode("_entries").alias("_pos", "e"))
    e = F.col("e")
    return lines.select(
        *REQUEST_KEYS, (F.col("_pos") + 1).cast("int").alias("line_no"),
        e.getItem("DiagnosisICDCode").alias("icd_code"),
        e.getItem("DiagnosisDesc").alias("desc"),
        e.getItem("DiagnosisICDName").alias("icd_name"),
        e.getItem("DiagnosisType").try_cast("int").alias("dtype"),
        to_bool(e.getItem("IsMain")).alias("is_main"))
