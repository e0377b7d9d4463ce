"""Jobs over patients' ways through the hospital and their registrations."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import journeys, persons, stock
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.settings import typed_settings
from wardflow.sources.tables import Tables


def daily_occupancy(spark: SparkSession, base_dir: str, last_day: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return journeys.daily_occupancy(t.stays, t.transfers, last_day)


def transfer_outpatient(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return journeys.transfer_outpatient(t.stays, t.transfers, t.exams)


def initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return journeys.initial_load(t.stays, t.transfers, t.treatments, t.service_orders, t.voucher_lines)


def link_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return persons.link_patients(t.patients, t.stays)


def settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_settings(Tables(spark, base_dir).settings)


def audit_stock(spark: SparkSession, base_dir: str, unmatched: str | None = None) -> DataFrame:
    """Lots with contradicting counters.

    Open issues that match no lot are written as Parquet to the folder ``unmatched``,
    by default a new one in the session's checkpoint folder.
    """
    t = Tables(spark, base_dir)
    open_by_lot = stock.open_issues(t.voucher_lines)
    unmatched = unmatched or f"{ensure_checkpoint_dir_for(spark).rstrip('/')}/issues-without-lot-{uuid.uuid4()}"
    stock.issues_without_lot(t.stock_lots, open_by_lot).write.parquet(unmatched)
    return stock.audit_stock(t.stock_lots, open_by_lot)


# Reference SQL (DuckDB).

# Every stay's department at the end of every day, one row each.
DAILY_OCCUPANCY_SQL = """
WITH s AS (
  SELECT patient_id, visit_id, record_id, dept_id, CAST(admitted_at AS DATE) AS a, CAST(discharged_at AS DATE) AS d
  FROM stays WHERE inpatient = 1 AND COALESCE(deleted, 0) = 0
), days AS (
  SELECT CAST(unnest(generate_series(min(CAST(admitted_at AS DATE)), max(CAST(admitted_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM stays
), t AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, visit_id, record_id ORDER BY moved_at, transfer_id) AS n FROM transfers
), there AS (
  SELECT days.day, s.record_id, COALESCE(arg_max(t.to_dept_id, t.n) FILTER (WHERE CAST(t.moved_at AS DATE) <= days.day),
                                         arg_min(t.from_dept_id, t.n), any_value(s.dept_id)) AS dept_id
  FROM days JOIN s ON s.a <= days.day AND (s.d IS NULL OR s.d > days.day)
  LEFT JOIN t ON t.patient_id = s.patient_id AND t.visit_id = s.visit_id AND t.record_id = s.record_id
  GROUP BY ALL
), counted AS (
  SELECT day, dept_id, 1 AS present, 0 AS departed,
    CAST(NOT EXISTS (SELECT 1 FROM there y WHERE y.record_id = x.record_id AND y.dept_id = x.dept_id AND y.day = x.day - 1) AS INTEGER) AS arrived
  FROM there x
  UNION ALL
  SELECT day + 1, dept_id, 0, 1, 0 FROM there x
  WHERE day < (SELECT max(day) FROM days)
    AND NOT EXISTS (SELECT 1 FROM there y WHERE y.record_id = x.record_id AND y.dept_id = x.dept_id AND y.day = x.day + 1)
)
SELECT CAST(day AS DATE) AS day, dept_id, CAST(sum(present) AS BIGINT) AS present, CAST(sum(arrived) AS BIGINT) AS arrived,
  CAST(sum(departed) AS BIGINT) AS departed
FROM counted GROUP BY ALL
"""

TRANSFER_OUTPATIENT_SQL = """
WITH m AS (
  SELECT t.*, s.diagnosis, count(*) OVER (PARTITION BY s.record_id) AS moves,
    (SELECT min(e.staff_id) FROM exams e WHERE e.patient_id = t.patient_id AND e.visit_id = t.visit_id AND e.dept_id = t.from_dept_id) AS doctor,
    EXISTS (SELECT 1 FROM exams e WHERE e.patient_id = t.patient_id AND e.visit_id = t.visit_id AND e.dept_id = t.from_dept_id) AS usable
  FROM stays s JOIN transfers t USING (patient_id, visit_id, record_id) WHERE s.inpatient = 0
)
SELECT record_id, visit_id AS "AdmissionCode", from_dept_id AS "OldDepartmentCode", to_dept_id AS "DepartmentCode", from_room_id AS "OldRoomID",
  to_room_id AS "RoomID", strftime(moved_at, '%Y-%m-%d %H:%M') AS "TransferDate", 'Chuyển khoa' AS "TransferNotes",
  CAST(moves AS INTEGER) AS "OrderNum", diagnosis AS "Diagnosis", doctor AS "TreatmentDoctorCode", 2 AS "IsOutPatient"
FROM m WHERE usable
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY moved_at DESC, transfer_id DESC) = 1
"""

INITIAL_LOAD_SQL = """
WITH s AS (SELECT * FROM stays WHERE inpatient = 1 AND COALESCE(deleted, 0) = 0), m AS (
  SELECT record_id, 1 AS step, 'admission' AS kind, record_id AS doc_key, NULL AS sent_at FROM s
  UNION ALL
  SELECT record_id, 2, 'transfer', record_id, NULL FROM s SEMI JOIN transfers USING (patient_id, visit_id, record_id)
  UNION ALL
  SELECT record_id, 3, 'sheet', CAST(sheet_id AS VARCHAR), noted_at FROM treatments t SEMI JOIN s USING (patient_id, visit_id, record_id)
  WHERE COALESCE(t.deleted, 0) = 0
  UNION ALL
  SELECT record_id, 4, 'order', order_id || '|' || period_year || period_month, min(ordered_at)
  FROM service_orders o SEMI JOIN s USING (patient_id, visit_id, record_id) WHERE COALESCE(o.deleted, 0) = 0
  GROUP BY record_id, order_id, period_year, period_month
  UNION ALL
  SELECT record_id, 5, 'prescription', voucher_id, min(issued_at) FROM voucher_lines v SEMI JOIN s USING (patient_id, visit_id, record_id)
  WHERE COALESCE(v.deleted, 0) = 0 AND movement IN ('xbb', 'tto', 'nkt') AND tag <> 'TVT' GROUP BY record_id, voucher_id
  UNION ALL
  SELECT record_id, 6, 'discharge', record_id, NULL FROM s WHERE discharged > 0
)
SELECT record_id, CAST(row_number() OVER (PARTITION BY record_id ORDER BY step, sent_at, doc_key) AS INTEGER) AS position, kind, doc_key FROM m
"""

# All registrations reached over shared numbers, however long the chain.
LINK_PATIENTS_SQL = """
WITH RECURSIVE marks AS (
  SELECT DISTINCT patient_id, 'n' || trim(national_id) AS mark FROM patients WHERE trim(national_id) <> ''
  UNION
  SELECT patient_id, 'c' || trim(card_no) FROM stays SEMI JOIN patients USING (patient_id) WHERE COALESCE(deleted, 0) = 0 AND trim(card_no) <> ''
), links AS (
  SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM marks a JOIN marks b USING (mark)
), reached AS (
  SELECT patient_id AS a, patient_id AS b FROM patients
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS patient_id, min(b) AS person_id, count(*) AS registrations FROM reached GROUP BY a
"""

AUDIT_STOCK_SQL = """
WITH o AS (
  SELECT drug_id, lot_no, store_id, period_year, period_month, sum(quantity) AS quantity FROM voucher_lines
  WHERE COALESCE(deleted, 0) = 0 AND movement = 'xbb' AND dispensed = 0 AND cabinet_id IS NULL GROUP BY ALL
), g AS (
  SELECT l.lot_id, l.on_hand, CAST(l.on_hand - l.opening - l.received + l.issued AS DECIMAL(24, 3)) AS on_hand_gap,
    CAST(COALESCE(l.reserved, 0) - COALESCE(o.quantity, 0) AS DECIMAL(24, 3)) AS reserved_gap
  FROM stock_lots l LEFT JOIN o ON l.cabinet_id IS NULL AND o.drug_id = l.drug_id AND o.lot_no = l.lot_no AND o.store_id = l.store_id
    AND o.period_year = l.period_year AND o.period_month = l.period_month
)
SELECT * FROM g WHERE on_hand_gap <> 0 OR reserved_gap <> 0 OR on_hand < 0
"""
