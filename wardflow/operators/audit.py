"""Audit trail across both directions, and per-patient workbook export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators import changes
from wardflow.sources.requests import parse_requests


def audit_log(change_log: DataFrame, inbox: DataFrame) -> DataFrame:
    """One log for both directions: outbound changes ('HISEMR') and inbound requests ('EMRHIS').

    Suppressed changes (echoes and rows the record system cannot accept) are
    not logged.  Each row carries the payload, the result and the stay key.
    """
    out = changes.suppress_echoes(change_log)
    image = F.coalesce(F.col("after_row"), F.col("before_row"))
    outbound = out.select(
        F.lit("HISEMR").alias("direction"), F.col("change_id").alias("id"), F.col("created_at").alias("at"),
        F.col("table_name").alias("subject"),
        F.get_json_object(image, "$.mabn").alias("patient_id"), F.get_json_object(image, "$.makb").alias("visit_id"),
        F.get_json_object(image, "$.maba").alias("record_id"), image.alias("payload"),
        F.when(F.col("processed"), "success").otherwise("pending").alias("result"))
    reqs = parse_requests(inbox)
    inbound = reqs.select(
        F.lit("EMRHIS").alias("direction"), F.col("request_id").alias("id"), F.col("received_at").alias("at"),
        F.col("kind").alias("subject"), "patient_id", "visit_id", "record_id", F.col("body").alias("payload"),
        F.when(F.col("processed"), "success").otherwise("pending").alias("result"))
    return outbound.unionByName(inbound)


def audit_trail(audit: DataFrame, patients: DataFrame, stays: DataFrame, patient_id: str | None = None,
                visit_id: str | None = None, record_id: str | None = None) -> DataFrame:
    """The audit log with patient name and department, filtered by any stay key part, newest first."""
    a = audit
    for col, val in (("patient_id", patient_id), ("visit_id", visit_id), ("record_id", record_id)):
        if val is not None:
            a = a.where(F.col(col) == val)
    names = patients.select(F.upper("patient_id").alias("_pid"),
                            F.concat(F.col("family_name"), F.lit(" "), F.col("given_name")).alias("patient_name"))
    depts = stays.select(F.col("record_id").alias("_rid"), F.col("dept_id"))
    j = a.join(names, F.upper(a["patient_id"]) == F.col("_pid"), "left") \
        .join(depts, a["record_id"] == F.col("_rid"), "left")
    return j.select("direction", "id", "at", "subject", "patient_id", "patient_name", "visit_id", "record_id",
                    "dept_id", "result", "payload").orderBy(F.col("at").desc(), F.col("id").desc())


def _xml_text(c) -> F.Column:
    c = F.coalesce(c.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _row_xml(cols) -> F.Column:
    cells = [F.concat(F.lit('<Cell><Data ss:Type="String">'), _xml_text(c), F.lit("</Data></Cell>")) for c in cols]
    return F.concat(F.lit("<Row>"), *cells, F.lit("</Row>"))


def export_workbooks(audit: DataFrame, signatures: DataFrame) -> DataFrame:
    """XML spreadsheets of each patient's sync log and signatures, one workbook per patient and day.

    ``signatures`` has (patient_id, at, sheet_id, sign_status).  A workbook
    is assembled in one task, so it is cut by day of activity: its size is
    bounded by a day's events of one patient, even for a patient holding a
    large share of all changes, and no row is left out.  Each workbook has
    a 'Log' sheet and a 'Signs' sheet, rows sorted by time; text is
    XML-escaped.  ``file_name`` is ``<patient>_<yyyyMMdd>.xml``.
    """
    log_cols = ["at", "direction", "subject", "record_id", "result"]
    logs = audit.where(F.col("patient_id").isNotNull()).select(
        F.upper("patient_id").alias("patient_id"), F.to_date("at").alias("day"),
        F.struct(F.col("at"), F.col("id"), _row_xml([F.col(c) for c in log_cols]).alias("xml")).alias("r")) \
        .groupBy("patient_id", "day").agg(F.array_sort(F.collect_list("r")).alias("logs"))
    sign_cols = ["at", "sheet_id", "sign_status"]
    signs = signatures.where(F.col("patient_id").isNotNull()).select(
        F.upper("patient_id").alias("patient_id"), F.to_date("at").alias("day"),
        F.struct(F.col("at"), F.col("sheet_id"), _row_xml([F.col(c) for c in sign_cols]).alias("xml")).alias("r")) \
        .groupBy("patient_id", "day").agg(F.array_sort(F.collect_list("r")).alias("signs"))
    j = logs.join(signs, ["patient_id", "day"], "full_outer")

    def sheet(name, arr, header):
        rows = F.coalesce(F.array_join(F.transform(arr, lambda x: x["xml"]), ""), F.lit(""))
        return F.concat(F.lit(f'<Worksheet ss:Name="{name}"><Table>'), _row_xml([F.lit(h) for h in header]),
                        rows, F.lit("</Table></Worksheet>"))

    xml = F.concat(
        F.lit('<?xml version="1.0"?><Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet" '
              'xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">'),
        sheet("Log", F.col("logs"), log_cols), sheet("Signs", F.col("signs"), sign_cols), F.lit("</Workbook>"))
    name = F.concat(F.col("patient_id"), F.lit("_"), F.coalesce(F.date_format("day", "yyyyMMdd"), F.lit("undated")),
                    F.lit(".xml"))
    return j.select("patient_id", "day", name.alias("file_name"),
                    F.coalesce(F.size("logs"), F.lit(0)).alias("log_rows"),
                    F.coalesce(F.size("signs"), F.lit(0)).alias("sign_rows"), xml.alias("xml"))
