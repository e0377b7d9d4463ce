"""Jobs that judge and apply treatment, service-order and prescription requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import pharmacy, services, treatments, verdicts
from wardflow.plans.rules import FOLDED_DIAGNOSES_CTE, PARSED_REQUESTS_CTE
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources import requests as rq
from wardflow.sources.tables import Tables


def _reqs(t: Tables, *kinds: str) -> DataFrame:
    return rq.parsed_requests(t.inbox, kinds)


def fold_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    return treatments.fold_diagnoses(_reqs(Tables(spark, base_dir), "treatment"))


def roll_up_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return treatments.roll_up_stay(_reqs(t, "treatment"), t.stays)


def sign_treatment_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return treatments.sign_treatment_sheets(_reqs(t, "sign-sheet"), t.treatments)


def expand_service_lines(spark: SparkSession, base_dir: str, as_of_time: str = "08:00:00") -> DataFrame:
    t = Tables(spark, base_dir)
    return services.expand_service_lines(_reqs(t, "service-order"), t.catalog("services"), t.patients,
                                         as_of_time)


def price_service_lines(spark: SparkSession, base_dir: str, laygiadan: int = 0, laygiadv: int = 0) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.price_service_lines(_reqs(t, "service-order"), t.stays, t.catalog("services"),
                                        laygiadan, laygiadv)


def check_locked_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.check_locked_lines(_reqs(t, "service-order"), t.service_orders)


def check_pending_duplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.check_pending_duplicate(_reqs(t, "service-order"), t.service_orders, t.catalog("services"))


def cancel_services(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.cancel_services(_reqs(t, "cancel-service"), t.stays, t.service_orders, t.catalog("services"))


def void_prescriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pharmacy.void_prescriptions(_reqs(t, "void-prescription"), t.stays, t.voucher_lines)


def allocate_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir_for(spark)
    t = Tables(spark, base_dir)
    allocations, _ = pharmacy.allocate_lots(spark, _reqs(t, "prescription"), t.stock_lots)
    return allocations


def return_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pharmacy.return_drugs(_reqs(t, "return-drug"), t.voucher_lines)


def reduce_prescriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pharmacy.reduce_prescriptions(_reqs(t, "return-drug"), t.voucher_lines)


def void_treatment_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pharmacy.void_treatment_sheets(_reqs(t, "void-sheet"), t.stays, t.treatments, t.voucher_lines,
                                          t.service_orders)


def delete_by_keys(spark: SparkSession, base_dir: str, hard: bool = False) -> DataFrame:
    """Deletes keyed by the void-prescription and cancel-service requests received."""
    from pyspark.sql import functions as F
    from wardflow.sources.requests import code

    t = Tables(spark, base_dir)
    vkeys = _reqs(t, "void-prescription").select(code("PresCode").alias("voucher_id"))
    okeys = _reqs(t, "cancel-service").select("patient_id", "record_id", code("ParaClinReqCode").alias("order_id"),
                                              code("PCReqDltVoucherNo").alias("service_id"))
    return pharmacy.delete_by_keys(vkeys.where(F.col("voucher_id").isNotNull()), okeys, t.voucher_lines,
                                   t.service_orders, hard)


def check_repeat_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.check_repeat_interval(_reqs(t, "service-order"), t.service_orders, t.catalog("services"),
                                          t.patients, t.stays)


def can_cancel_service(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return services.can_cancel_service(_reqs(t, "cancel-service"), t.stays, t.service_orders, t.voucher_lines)


def assign_beds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beds after the accepted treatment requests; refused ones move nobody."""
    t = Tables(spark, base_dir)
    reqs = _reqs(t, "treatment")
    judged = verdicts.treatment_verdicts(reqs, t.stays, t.catalog("staff"), t.catalog("beds"), t.treatments)
    return treatments.assign_beds(reqs.join(judged.where("status = 'success'"), "request_id", "left_semi"), t.beds, t.stays)


# Reference SQL (DuckDB) for the request checks and folds above.

FOLD_DIAGNOSES_SQL = PARSED_REQUESTS_CTE + FOLDED_DIAGNOSES_CTE + """
SELECT request_id, icd, diagnosis, icd_secondary, diagnosis_secondary, icd_traditional,
       diagnosis_traditional
FROM folded
"""

ROLL_UP_STAY_SQL = PARSED_REQUESTS_CTE + FOLDED_DIAGNOSES_CTE + """
, known AS (
  SELECT f.* FROM folded f WHERE EXISTS (
    SELECT 1 FROM stays s WHERE COALESCE(s.deleted, 0) = 0 AND upper(s.patient_id) = f.patient_id
      AND s.visit_id = f.visit_id AND s.record_id = f.record_id)
)
SELECT record_id, arg_max(request_id, seq) AS request_id,
  (arg_max({'v': NULLIF(trim(json_extract_string(body, '$.TreatmentDoctorCode')), '')}, seq)).v
    AS staff_id,
  (arg_max({'v': NULLIF(trim(json_extract_string(body, '$.BedNo')), '')}, seq)).v AS bed_id,
  (arg_max({'v': icd}, seq)).v AS icd
FROM known GROUP BY record_id
"""

SIGN_TREATMENT_SHEETS_SQL = PARSED_REQUESTS_CTE + """
, r AS (
  SELECT request_id, sheet_id, body, EXISTS (
    SELECT 1 FROM treatments t WHERE t.sheet_id = ok.sheet_id
      AND upper(trim(t.patient_id)) = ok.patient_id AND t.record_id = ok.record_id) AS hit
  FROM ok WHERE kind = 'sign-sheet'
)
SELECT request_id, sheet_id, CASE WHEN hit THEN 'success' ELSE 'error' END AS status,
  CASE WHEN hit THEN TRY_CAST(json_extract_string(body, '$.SignStatus') AS INTEGER) END AS sign_status
FROM r
"""

# Service-order entries, one row per ParaClinRequests element.
ORDER_ENTRIES_CTE = """
, so AS (
  SELECT o.request_id, o.patient_id, o.visit_id, o.record_id, x.pos,
    NULLIF(trim(json_extract_string(o.body, '$.ParaClinReqCode')), '') AS order_id,
    NULLIF(trim(json_extract_string(x.v, '$.MedSerCode')), '') AS service_id,
    json_extract_string(x.v, '$.ParaClinQty') AS qty_text,
    lower(trim(json_extract_string(x.v, '$.IsHI'))) AS hi_text,
    CASE WHEN regexp_matches(trim(json_extract_string(x.v, '$.FromDate')),
                             '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d\\d:?\\d\\d)?$')
         THEN TRY_CAST(regexp_replace(replace(trim(json_extract_string(x.v, '$.FromDate')), 'T', ' '),
                                      '(Z|[+-]\\d\\d:?\\d\\d)$', '') AS TIMESTAMP) END AS from_date
  FROM ok o, LATERAL (SELECT unnest(json_extract(o.body, '$.ParaClinRequests[*]')) AS v,
                             generate_subscripts(json_extract(o.body, '$.ParaClinRequests[*]'), 1) AS pos) x
  WHERE o.kind = 'service-order'
)
"""

CHECK_LOCKED_LINES_SQL = PARSED_REQUESTS_CTE + ORDER_ENTRIES_CTE + """
, r AS (
  SELECT request_id, NULLIF(trim(json_extract_string(body, '$.ParaClinReqCode')), '') AS order_id
  FROM ok WHERE kind = 'service-order'
), sent AS (
  SELECT request_id, service_id,
    arg_min({'q': COALESCE(TRY_CAST(qty_text AS DECIMAL(14, 3)), 1),
             'h': CASE WHEN hi_text IN ('true', '1') THEN true WHEN hi_text IN ('false', '0') THEN false END},
            pos) AS e
  FROM so WHERE service_id IS NOT NULL GROUP BY request_id, service_id
), judged AS (
  SELECT r.request_id, l.service_id,
    CASE WHEN sent.e IS NULL THEN 'dropped'
         WHEN sent.e.q IS DISTINCT FROM l.quantity OR COALESCE(sent.e.h, false) <> (l.covered = 1)
           THEN 'changed' END AS rule
  FROM r JOIN service_orders l ON l.order_id = r.order_id
  LEFT JOIN sent ON sent.request_id = r.request_id AND sent.service_id = l.service_id
  WHERE COALESCE(l.deleted, 0) = 0 AND (l.paid = 1 OR l.execution_state = 1)
)
SELECT request_id, service_id, min(rule) AS rule FROM judged WHERE rule IS NOT NULL
GROUP BY request_id, service_id
"""

CHECK_PENDING_DUPLICATE_SQL = PARSED_REQUESTS_CTE + ORDER_ENTRIES_CTE + """
SELECT DISTINCT so.request_id, so.service_id
FROM so JOIN services v ON v.service_id = so.service_id AND v.needs_result = 1
JOIN service_orders l ON upper(l.patient_id) = so.patient_id AND l.visit_id = so.visit_id
  AND l.record_id = so.record_id AND l.service_id = so.service_id
WHERE COALESCE(l.deleted, 0) = 0 AND l.execution_state = 0 AND l.ordered_at <> so.from_date
  AND l.period_year || l.period_month >= strftime(so.from_date, '%Y%m')
"""

# Tariff of each requested line under the default switches (laygiadan 0, laygiadv 0).
PRICE_SERVICE_LINES_SQL = PARSED_REQUESTS_CTE + ORDER_ENTRIES_CTE + """
, payer AS (
  SELECT upper(patient_id) AS patient_id, visit_id, record_id, any_value(payer_id) AS payer_id
  FROM stays GROUP BY ALL
), j AS (
  SELECT so.request_id, so.service_id, COALESCE(p.payer_id IN ('01', '02'), false) AS insured,
         COALESCE(so.hi_text IN ('false', '0'), false) AS uncovered,
         COALESCE(lower(trim(json_extract_string(e.v, '$.IsService'))) IN ('true', '1'), false) AS premium,
         v.list_price, v.insured_price, v.premium_price
  FROM so
  JOIN ok o ON o.request_id = so.request_id,
  LATERAL (SELECT (json_extract(o.body, '$.ParaClinRequests[*]'))[so.pos] AS v) e
  LEFT JOIN payer p ON p.patient_id = so.patient_id AND p.visit_id = so.visit_id AND p.record_id = so.record_id
  LEFT JOIN services v ON v.service_id = so.service_id
)
SELECT request_id, service_id,
  CAST(CASE WHEN insured THEN CASE WHEN uncovered THEN list_price WHEN premium THEN premium_price
                                   ELSE insured_price END
            ELSE list_price END AS DECIMAL(18, 4)) AS unit_price,
  CAST(CASE WHEN insured THEN CASE WHEN CASE WHEN premium THEN premium_price ELSE list_price END
                                        < insured_price THEN 0
                                   ELSE CASE WHEN premium THEN premium_price ELSE list_price END
                                        - insured_price END
            ELSE 0 END AS DECIMAL(18, 4)) AS surcharge
FROM j
"""

# Merged lines and added child services, with midnight times moved to 08:00:00.
EXPAND_SERVICE_LINES_SQL = PARSED_REQUESTS_CTE + ORDER_ENTRIES_CTE + """
, e AS (
  SELECT so.*, CASE WHEN hi_text IN ('true', '1') THEN true WHEN hi_text IN ('false', '0') THEN false END
           AS is_hi,
         (SELECT CASE WHEN t IN ('true', '1') THEN true WHEN t IN ('false', '0') THEN false END
          FROM (SELECT lower(trim(json_extract_string(
                  (json_extract(o.body, '$.ParaClinRequests[*]'))[so.pos], '$.IsService'))) AS t)) AS is_service
  FROM so JOIN ok o ON o.request_id = so.request_id
  WHERE so.service_id IS NOT NULL
), merged AS (
  SELECT request_id, any_value(patient_id) AS patient_id, service_id,
    CASE WHEN from_date = date_trunc('day', from_date)
         THEN CAST(CAST(from_date AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR ELSE from_date END AS from_date,
    CAST(sum(COALESCE(TRY_CAST(qty_text AS DECIMAL(14, 3)), 1)) AS DECIMAL(14, 3)) AS quantity
  FROM e GROUP BY request_id, service_id, e.from_date, is_hi, is_service
), kids AS (
  SELECT m.request_id, c.service_id, m.from_date, m.quantity
  FROM merged m JOIN services c ON c.parent_id = m.service_id AND c.usable = 1
  LEFT JOIN patients p ON p.patient_id = m.patient_id
  WHERE (c.sex IS NULL OR c.sex = p.sex)
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.request_id = m.request_id AND e.service_id = c.service_id)
)
SELECT request_id, service_id, from_date, quantity, false AS is_child FROM merged
UNION ALL
SELECT request_id, service_id, from_date, quantity, true FROM kids
"""
