"""Stock and ward report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import reports as rep
from wardflow.operators import stock
from wardflow.sources.tables import Tables, scan_table as scan

DEFAULT_PERIOD = ("2026", "01")
DEFAULT_STORE = "KHO01"


def scan_table(spark: SparkSession, base_dir: str, key: str | None = None,
               period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """Stock lots of one period, optionally of one drug; every column unchanged."""
    return scan(Tables(spark, base_dir).stock_lots, "drug_id", key, period)


def stock_by_lot(spark: SparkSession, base_dir: str, store_id: str = DEFAULT_STORE,
                 period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    return stock.stock_by_lot(Tables(spark, base_dir).stock_lots, store_id, period)


def stock_pick_list(spark: SparkSession, base_dir: str, mode: str = "free") -> DataFrame:
    return stock.stock_pick_list(Tables(spark, base_dir).stock_lots, mode)


def stock_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_totals(Tables(spark, base_dir).stock_lots)


def apply_stock_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stock.apply_stock_movements(t.stock_lots, t.voucher_lines)


def available_beds(spark: SparkSession, base_dir: str, mode: int = 1) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.available_beds(t.beds, t.stays, mode)


def ward_census(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.ward_census(t.stays, t.treatments, t.patients)


def treatment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.treatment_history(t.treatments, t.voucher_lines, t.service_orders)


def voucher_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.voucher_totals(Tables(spark, base_dir).voucher_lines)


def prescription_history(spark: SparkSession, base_dir: str, patient_id: str | None = None) -> DataFrame:
    return rep.prescription_history(Tables(spark, base_dir).voucher_lines, patient_id)


def service_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.service_cost(Tables(spark, base_dir).service_orders)


def orderable_services(spark: SparkSession, base_dir: str, type_id: str | None = None,
                       exclude_sex: int | None = None) -> DataFrame:
    return rep.orderable_services(Tables(spark, base_dir).services, type_id, exclude_sex)


def daily_log(spark: SparkSession, base_dir: str, log: str = "inbox", day=None) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.daily_log(t.inbox, t.change_log, log, day)


SCAN_TABLE_SQL = """
SELECT * FROM stock_lots WHERE period_year = '2026' AND period_month = '01'
"""

STOCK_BY_LOT_SQL = """
SELECT lot_id, drug_id, lot_no, expiry, priority, on_hand, price, insured_price, cost
FROM stock_lots
WHERE store_id = 'KHO01' AND period_year = '2026' AND period_month = '01'
  AND COALESCE(priority, '') <> '2' AND on_hand > 0
"""

STOCK_PICK_LIST_SQL = r"""
SELECT lot_id, drug_id, priority, CAST(on_hand - COALESCE(reserved, 0) AS DECIMAL(14, 3)) AS free,
       CASE WHEN regexp_full_match(trim(expiry), '[0-9]{1,2}/[0-9]{4}')
                 AND CAST(split_part(trim(expiry), '/', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN split_part(trim(expiry), '/', 2) || lpad(split_part(trim(expiry), '/', 1), 2, '0')
       END AS expiry_key
FROM stock_lots
WHERE COALESCE(priority, '') <> '2' AND on_hand - COALESCE(reserved, 0) <> 0
"""

STOCK_TOTALS_SQL = """
SELECT drug_id, store_id, cabinet_id, period_year, period_month,
       CAST(SUM(on_hand - COALESCE(reserved, 0)) AS DECIMAL(24, 3)) AS free_all,
       CAST(COALESCE(SUM(CASE WHEN COALESCE(deleted, 0) = 0 AND COALESCE(priority, '') <> '2'
                              THEN on_hand - COALESCE(reserved, 0) END), 0) AS DECIMAL(24, 3)) AS free_live,
       CAST(COUNT(CASE WHEN COALESCE(deleted, 0) = 0 AND COALESCE(priority, '') <> '2'
                        AND on_hand - COALESCE(reserved, 0) <> 0 THEN 1 END) AS BIGINT) AS lots_nonzero
FROM stock_lots GROUP BY ALL
"""

APPLY_STOCK_MOVEMENTS_SQL = """
WITH lines AS (
  SELECT drug_id, lot_no, period_year, period_month,
         CASE WHEN cabinet_id IS NOT NULL THEN 'c' ELSE 's' END AS lk,
         COALESCE(cabinet_id, store_id) AS loc,
         SUM(CASE WHEN movement = 'xbb' AND cabinet_id IS NOT NULL THEN -quantity
                  WHEN movement = 'ttt' THEN quantity ELSE 0 END) AS d_on_hand,
         SUM(CASE WHEN movement = 'xbb' AND cabinet_id IS NOT NULL THEN quantity ELSE 0 END) AS d_issued,
         SUM(CASE WHEN movement = 'ttt' THEN quantity ELSE 0 END) AS d_received,
         SUM(CASE WHEN movement = 'xbb' AND cabinet_id IS NULL THEN quantity ELSE 0 END) AS d_reserved,
         SUM(CASE WHEN movement IN ('nkt', 'tto') THEN quantity ELSE 0 END) AS d_pending_return
  FROM voucher_lines WHERE COALESCE(deleted, 0) = 0 GROUP BY ALL
)
SELECT l.lot_id,
  CAST(CASE WHEN m.lk IS NULL THEN l.on_hand ELSE COALESCE(l.on_hand, 0) + m.d_on_hand END AS DECIMAL(14, 3)) AS on_hand,
  CAST(CASE WHEN m.lk IS NULL THEN l.issued ELSE COALESCE(l.issued, 0) + m.d_issued END AS DECIMAL(14, 3)) AS issued,
  CAST(CASE WHEN m.lk IS NULL THEN l.received ELSE COALESCE(l.received, 0) + m.d_received END AS DECIMAL(14, 3)) AS received,
  CAST(CASE WHEN m.lk IS NULL THEN l.reserved ELSE COALESCE(l.reserved, 0) + m.d_reserved END AS DECIMAL(14, 3)) AS reserved,
  CAST(CASE WHEN m.lk IS NULL THEN l.pending_return ELSE COALESCE(l.pending_return, 0) + m.d_pending_return END AS DECIMAL(14, 3)) AS pending_return
FROM stock_lots l LEFT JOIN lines m
  ON m.drug_id = l.drug_id AND m.lot_no = l.lot_no AND m.period_year = l.period_year
 AND m.period_month = l.period_month
 AND m.lk = CASE WHEN l.cabinet_id IS NOT NULL THEN 'c' ELSE 's' END
 AND m.loc = COALESCE(l.cabinet_id, l.store_id)
"""

AVAILABLE_BEDS_SQL = """
SELECT dept_id, list(bed_id ORDER BY bed_id) AS beds, CAST(count(*) AS INTEGER) AS count
FROM (SELECT DISTINCT dept_id, bed_id FROM beds WHERE COALESCE(blocked, 0) = 0)
GROUP BY dept_id
"""

WARD_CENSUS_SQL = """
SELECT DISTINCT s.dept_id, s.record_id, s.patient_id, p.family_name, p.given_name
FROM stays s LEFT JOIN patients p ON p.patient_id = s.patient_id
WHERE s.inpatient = 1 AND COALESCE(s.deleted, 0) = 0 AND COALESCE(s.discharged, 0) = 0
  AND EXISTS (SELECT 1 FROM treatments t WHERE COALESCE(t.deleted, 0) = 0
              AND t.patient_id = s.patient_id AND t.visit_id = s.visit_id
              AND t.record_id = s.record_id AND t.dept_id = s.dept_id)
"""

TREATMENT_HISTORY_SQL = """
SELECT t.sheet_id, t.record_id, t.noted_at,
  COALESCE((SELECT list(DISTINCT v.drug_id ORDER BY v.drug_id) FROM voucher_lines v
            WHERE v.sheet_id = t.sheet_id AND COALESCE(v.deleted, 0) = 0), []::VARCHAR[]) AS drugs,
  COALESCE((SELECT list(DISTINCT o.service_id ORDER BY o.service_id) FROM service_orders o
            WHERE o.sheet_id = t.sheet_id AND COALESCE(o.deleted, 0) = 0 AND o.unit_price > 0),
           []::VARCHAR[]) AS services
FROM treatments t WHERE COALESCE(t.deleted, 0) = 0
"""

VOUCHER_TOTALS_SQL = """
SELECT voucher_id, drug_id, CAST(SUM(quantity) AS DECIMAL(24, 3)) AS quantity,
       CAST(SUM(amount) AS DECIMAL(28, 4)) AS amount,
       CAST(SUM(SUM(amount)) OVER (PARTITION BY voucher_id) AS DECIMAL(28, 4)) AS voucher_amount
FROM voucher_lines WHERE COALESCE(deleted, 0) = 0 GROUP BY voucher_id, drug_id
"""

PRESCRIPTION_HISTORY_SQL = """
SELECT voucher_id, patient_id, record_id, issued_at, dispensed, paid, edit_state FROM (
  SELECT *, row_number() OVER (PARTITION BY voucher_id ORDER BY line_no, line_id) AS rn
  FROM voucher_lines WHERE COALESCE(deleted, 0) = 0)
WHERE rn = 1
"""

SERVICE_COST_SQL = """
SELECT 'patient' AS level, patient_id, NULL::VARCHAR AS order_id, NULL::TIMESTAMP AS ordered_at,
       CAST(SUM(amount) AS DECIMAL(28, 4)) AS amount
FROM service_orders WHERE COALESCE(deleted, 0) = 0 GROUP BY patient_id
UNION ALL
SELECT 'order', patient_id, order_id, date_trunc('second', ordered_at), CAST(SUM(amount) AS DECIMAL(28, 4))
FROM service_orders WHERE COALESCE(deleted, 0) = 0 GROUP BY patient_id, order_id, date_trunc('second', ordered_at)
"""

ORDERABLE_SERVICES_SQL = """
SELECT service_id, 'top' AS kind, parent_id, type_id, insured_price, list_price, premium_price
FROM services WHERE usable = 1 AND parent_id IS NULL
UNION ALL
SELECT c.service_id, 'child', c.parent_id, c.type_id, c.insured_price, c.list_price, c.premium_price
FROM services c WHERE c.usable = 1
  AND EXISTS (SELECT 1 FROM services p WHERE p.service_id = c.parent_id AND p.usable = 1)
"""

DAILY_LOG_SQL = """
WITH d AS (SELECT request_id AS id, received_at AS "at", path,
                  CAST(timezone('UTC', received_at) AS DATE) AS day FROM inbox)
SELECT id, "at", path FROM d WHERE day = (SELECT max(day) FROM d)
ORDER BY "at" DESC, id DESC
"""


def stock_for_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    from wardflow.sources.requests import parsed_requests

    t = Tables(spark, base_dir)
    return rep.stock_for_stay(parsed_requests(t.inbox, ["prescription"]), t.stays, t.stock_lots,
                              t.catalog("departments"))


def payer_formulary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.payer_formulary(t.stock_lots, t.catalog("departments"))


def stay_profile(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.stay_profile(t.stays, t.patients, t.catalog("departments"), day)


def catalog_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.catalog_lookup(t.staff, t.services, t.departments, t.stock_lots)


def service_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.service_history(t.service_orders, t.catalog("staff"), t.catalog("services"))


def signature_trail(spark: SparkSession, base_dir: str, patient_id: str | None = None) -> DataFrame:
    from wardflow.sources.requests import parsed_requests

    return rep.signature_trail(parsed_requests(Tables(spark, base_dir).inbox, ["sign-sheet"]), patient_id)


SERVICE_HISTORY_SQL = """
WITH l AS (
  SELECT o.*, date_trunc('second', o.ordered_at) AS placed_at, trim(v.name) AS service_name,
         v.insured_price, v.list_price, v.premium_price
  FROM service_orders o LEFT JOIN services v USING (service_id)
  WHERE COALESCE(o.deleted, 0) = 0
)
SELECT l.patient_id, l.visit_id, l.record_id, l.order_id, l.placed_at, l.staff_id,
       CASE WHEN any_value(s.staff_id) IS NOT NULL
            THEN concat_ws(' ', any_value(s.family_name), any_value(s.given_name)) END AS staff_name,
       list({'line_id': l.line_id, 'service_id': l.service_id, 'service_name': l.service_name,
             'quantity': l.quantity, 'unit_price': l.unit_price, 'amount': l.amount,
             'insured_price': l.insured_price, 'list_price': l.list_price, 'premium_price': l.premium_price}
            ORDER BY l.line_id) AS lines
FROM l LEFT JOIN staff s USING (staff_id)
GROUP BY l.patient_id, l.visit_id, l.record_id, l.order_id, l.placed_at, l.staff_id
"""
