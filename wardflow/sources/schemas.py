"""Declared schemas of the hospital tables.

Tables are read with these schemas rather than inferred ones, so a file that
lacks an optional column still yields the column, as typed NULLs.  Codes are
text and keep their leading zeros; quantities are decimal(14,3) and money is
decimal(18,4), never floating point.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()     # wall-clock time, no zone
TSZ = T.TimestampType()       # an instant, compared in UTC
QTY = T.DecimalType(14, 3)
MONEY = T.DecimalType(18, 4)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERIOD = (("period_year", S), ("period_month", S))

SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("patient_id", S), ("family_name", S), ("given_name", S), ("birth_date", D), ("sex", I),
        ("national_id", S), ("ward_id", S), ("country_id", S), ("ethnic_id", S),
        ("occupation_id", S), ("phone", S), ("updated_at", TS)),
    "stays": _schema(
        ("record_id", S), ("patient_id", S), ("visit_id", S), ("dept_id", S), ("room_id", S),
        ("bed_id", S), ("admitted_at", TS), ("discharged_at", TS), ("discharged", I),
        ("inpatient", I), ("daily_billing", I), ("payer_id", S), ("card_no", S),
        ("admission_state", S), ("admitting_staff_id", S), ("icd", S), ("diagnosis", S),
        ("icd_secondary", S), ("diagnosis_secondary", S), ("icd_traditional", S),
        ("diagnosis_traditional", S), ("outcome_id", I), ("deleted", I), *PERIOD),
    "treatments": _schema(
        ("sheet_id", L), ("patient_id", S), ("visit_id", S), ("record_id", S), ("dept_id", S),
        ("bed_id", S), ("staff_id", S), ("noted_at", TS), ("note", S), ("care", S), ("icd", S),
        ("diagnosis", S), ("icd_secondary", S), ("diagnosis_secondary", S),
        ("icd_traditional", S), ("diagnosis_traditional", S), ("blood_pressure", S),
        ("pulse", QTY), ("temperature", QTY), ("breath_rate", QTY), ("weight", QTY),
        ("height", QTY), ("sign_status", I), ("from_emr", I), ("deleted", I), *PERIOD),
    "service_orders": _schema(
        ("line_id", L), ("order_id", S), ("service_id", S), ("patient_id", S), ("visit_id", S),
        ("record_id", S), ("sheet_id", L), ("dept_id", S), ("room_id", S), ("staff_id", S),
        ("ordered_at", TS), ("entered_at", TS), ("quantity", QTY), ("unit_price", MONEY),
        ("surcharge", MONEY), ("amount", MONEY), ("covered", I), ("self_pay", I), ("premium", I),
        ("execution_state", I), ("paid", I), ("procedure_recorded", I), ("from_emr", I),
        ("deleted", I), *PERIOD, ("note", S)),
    "voucher_lines": _schema(
        ("line_id", L), ("voucher_id", S), ("line_no", I), ("movement", S), ("tag", S),
        ("patient_id", S), ("visit_id", S), ("record_id", S), ("sheet_id", L), ("inpatient", I),
        ("daily_billing", I), ("payer_id", S), ("staff_id", S), ("voucher_date", D),
        ("issued_at", TS), ("days", I), ("drug_id", S), ("store_id", S), ("cabinet_id", S),
        ("lot_no", S), ("expiry", S), ("cost", MONEY), ("price", MONEY), ("insured_price", MONEY),
        ("quantity", QTY), ("morning", QTY), ("midday", QTY), ("afternoon", QTY),
        ("evening", QTY), ("amount", MONEY), ("source_voucher_id", S), ("dispensed", I),
        ("paid", I), ("edit_state", I), ("from_emr", I), ("deleted", I), *PERIOD),
    "stock_lots": _schema(
        ("lot_id", L), ("drug_id", S), ("store_id", S), ("cabinet_id", S), ("lot_no", S),
        ("expiry", S), ("priority", S), ("cost", MONEY), ("price", MONEY),
        ("insured_price", MONEY), ("opening", QTY), ("received", QTY), ("issued", QTY),
        ("on_hand", QTY), ("reserved", QTY), ("pending_return", QTY), *PERIOD, ("deleted", I)),
    "departments": _schema(
        ("dept_id", S), ("name", S), ("kind", I), ("short_name", S), ("store_id", S),
        ("pharmacy_kind", I), ("treats", I), ("inpatient_store", I), ("deleted", I)),
    "services": _schema(
        ("service_id", S), ("name", S), ("parent_id", S), ("type_id", S), ("usable", I),
        ("approved", I), ("needs_result", I), ("min_gap_days", I), ("sex", I),
        ("insured_price", MONEY), ("list_price", MONEY), ("premium_price", MONEY), ("deleted", I)),
    "staff": _schema(
        ("staff_id", S), ("family_name", S), ("given_name", S), ("dept_id", S), ("account", S),
        ("status", S), ("licence_no", S), ("sex", I), ("phone", S), ("email", S)),
    "beds": _schema(
        ("bed_id", S), ("dept_id", S), ("name", S), ("blocked", I), ("patient_id", S),
        ("record_id", S)),
    "change_log": _schema(
        ("change_id", L), ("table_name", S), ("operation", S), ("changed_at", TS),
        ("before_row", S), ("after_row", S), ("processed", B), ("retry_count", I),
        ("created_at", TSZ), ("processed_at", TSZ)),
    "inbox": _schema(
        ("request_id", L), ("seq", L), ("received_at", TSZ), ("path", S),
        ("query", T.MapType(S, S)), ("body", S), ("processed", B), ("retry_count", I)),
    "settings": _schema(("name", S), ("value", S)),
    "transfers": _schema(
        ("transfer_id", L), ("patient_id", S), ("visit_id", S), ("record_id", S), ("from_dept_id", S),
        ("to_dept_id", S), ("from_room_id", S), ("to_room_id", S), ("moved_at", TS)),
    "exams": _schema(
        ("exam_id", L), ("patient_id", S), ("visit_id", S), ("dept_id", S), ("room_id", S),
        ("staff_id", S), ("examined_at", TS)),
    "film_lots": _schema(
        ("lot_id", L), ("film_id", S), ("lot_no", S), ("expiry", S), ("price", MONEY), ("opening", QTY),
        ("received", QTY), ("issued", QTY),
        ("default_for", T.ArrayType(_schema(("service_id", S), ("modality", S), ("exposures", I), ("quantity", QTY)))),
        ("issues", T.ArrayType(_schema(("line_id", L), ("voucher_no", S), ("quantity", QTY), ("issued_at", TS),
                                       ("deleted", I)))), *PERIOD),
}

CATALOG_TABLES = ("departments", "services", "staff", "beds")
