"""Rules for applying requests and folding replies, on rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.operators import delivery, reconcile, reports, rules, services, verdicts
from wardflow.sources.requests import parse_requests
from wardflow.sources.schemas import SCHEMAS

DAY = dt.datetime(2026, 3, 10, 9)


def table(spark, name, *rows):
    names = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([dict.fromkeys(names) | row for row in rows], SCHEMAS[name])


def requests(spark, kind, *bodies):
    return parse_requests(table(spark, "inbox", *(
        dict(request_id=i, seq=i, received_at=DAY, path=f"/api/emr/{kind}", body=json.dumps(body), processed=False, retry_count=0) for i, body in enumerate(bodies, 1))))


def stay(patient, **more):
    return dict(patient_id=patient, visit_id="V1", record_id=f"BA{patient}", inpatient=1, discharged=0, deleted=0, admitted_at=dt.datetime(2026, 3, 1), payer_id="01") | more


def order_line(line, patient, service, **more):
    return dict(line_id=line, order_id="O1", patient_id=patient, visit_id="V1", record_id=f"BA{patient}", service_id=service, quantity=Decimal(1), deleted=0, paid=0, execution_state=0) | more


def test_an_order_id_on_two_stays_changes_only_its_own_lines(spark, monkeypatch):
    body = {"PatientCode": "P1", "AdmissionCode": "V1", "MedicalRecordNo": "BAP1", "ParaClinReqCode": "O1", "ParaClinRequests": [{"MedSerCode": "S1", "ParaClinQty": 1}]}
    reqs = requests(spark, "service-order", body)
    orders = table(spark, "service_orders", order_line(1, "P1", "S1"), order_line(2, "P1", "S2"), order_line(3, "P2", "S1"), order_line(4, "P2", "S3"))
    accepted = reqs.select("request_id", "seq", "kind", F.lit("success").alias("status"), F.lit(None).cast("string").alias("rule"))
    monkeypatch.setattr(verdicts, "service_order_verdicts", lambda *_: accepted)
    known = table(spark, "services", dict(service_id="S1"))
    got = verdicts.merge_service_orders(reqs, table(spark, "stays", stay("P1")), known, None, orders, table(spark, "patients", dict(patient_id="P1"))).collect()
    assert sorted((row.line_id, row.action) for row in got) == [(1, "update"), (2, "delete")]


def test_order_rules_are_settled_before_lines_are_merged(spark):
    body = {"PatientCode": "P1", "AdmissionCode": "V1", "MedicalRecordNo": "BAP1", "ParaClinReqCode": "O1", "ParaClinRequests": [{"MedSerCode": "S1"}]}
    tables = [table(spark, name) for name in ("stays", "services", "treatments", "service_orders", "patients")]
    merged = verdicts.merge_service_orders(requests(spark, "service-order", body), *tables)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "pending_duplicate" not in plan and plan.count("Join") < 12


def test_an_order_sent_twice_keeps_its_child_services(spark):
    line = {"MedSerCode": "S1", "ParaClinQty": 2, "FromDate": "2026-03-10T09:00:00", "IsHI": True}
    body = {"PatientCode": "P1", "AdmissionCode": "V1", "MedicalRecordNo": "BAP1", "TPCode": "7", "ParaClinReqCode": "O1", "ParaClinRequests": [line]}
    price = dict(usable=1, approved=1, needs_result=0, insured_price=Decimal(30), list_price=Decimal(50))
    known = table(spark, "services", *(dict(service_id=s, parent_id=p, min_gap_days=gap) | price for s, p, gap in (("S1", None, None), ("S2", "S1", None), ("S3", None, 30))))
    sheets, people = table(spark, "treatments", dict(sheet_id=7)), table(spark, "patients", dict(patient_id="P1"))
    merge = lambda body, orders: verdicts.merge_service_orders(requests(spark, "service-order", body), table(spark, "stays", stay("P1", period_year="2026", period_month="03")), known, sheets, orders, people).collect()
    shown = lambda rows: sorted((row.status, row.service_id, row.action, row.line_id, row.quantity, row.unit_price, row.surcharge, row.amount) for row in rows)

    assert shown(merge(body, table(spark, "service_orders"))) == [("success", s, "insert", None, 2, 30, 20, 60) for s in ("S1", "S2")]
    more = dict(ordered_at=DAY, quantity=Decimal(2), covered=1, period_year="2026", period_month="03")
    stored = table(spark, "service_orders", order_line(1, "P1", "S1", **more), order_line(2, "P1", "S2", **more | {"paid": 1}), order_line(3, "P1", "S3", **more))
    assert shown(merge(body, stored))[0][:4] == ("success", "S1", "update", 1)
    assert sorted((row.line_id, row.action) for row in merge(body, stored)) == [(1, "update"), (2, "update"), (3, "delete")]
    soon = body | {"ParaClinReqCode": "O2", "ParaClinRequests": [line | {"MedSerCode": "S3", "FromDate": "2026-03-20T09:00:00"}]}
    assert [(row.status, row.rule) for row in merge(soon, stored)] == [("error", "repeat_interval")]


def test_another_patients_paid_line_gives_no_warning(spark):
    bodies = [{"PatientCode": patient, "MedicalRecordNo": f"BA{patient}", "ParaClinReqCode": "O1", "PCReqDltVoucherNo": "S1"} for patient in ("P1", "P2", "P3")]
    orders = table(spark, "service_orders", order_line(1, "P1", "S1"), order_line(2, "P2", "S1", paid=1))
    got = services.can_cancel_service(requests(spark, "cancel-service", *bodies), table(spark, "stays", *map(stay, ("P1", "P2", "P3"))), orders, table(spark, "voucher_lines", {}))
    assert {row.request_id: row.warning for row in got.collect()} == {1: None, 2: "paid", 3: "no_order"}


def test_surcharge_is_null_where_a_price_is(spark):
    wanted = [{"MedSerCode": f"S{i}", "ParaClinQty": 1} for i in (1, 2, 3)]
    reqs = requests(spark, "service-order", {"PatientCode": "P1", "AdmissionCode": "V1", "MedicalRecordNo": "BAP1", "ParaClinReqCode": "O1", "ParaClinRequests": wanted})
    prices = table(spark, "services", *(dict(service_id=f"S{i}", list_price=Decimal(high), insured_price=low) for i, high, low in ((1, 50, Decimal(30)), (2, 50, None), (3, 50, Decimal(70)))))
    got = services.price_service_lines(reqs, table(spark, "stays", stay("P1")), prices).collect()
    assert {row.service_id: row.surcharge for row in got} == {"S1": 20, "S2": None, "S3": 0}


def test_the_working_period_is_the_month_of_receipt(spark):
    reqs = requests(spark, "prescription", *({"VoucherDate": day, "Ngay": day} for day in ("2026-03-31", "2026-01-10", "2026-04-01")))
    stays = table(spark, "stays", stay("P1"))
    assert sorted(row.request_id for row in rules.check_dates(reqs, stays).collect()) == [2, 3]
    assert sorted(row.request_id for row in rules.check_dates(reqs, stays, "01/2026").collect()) == [1, 3]


def test_a_change_is_processed_when_all_its_steps_are(spark):
    log = table(spark, "change_log", *(dict(change_id=i, processed=False, retry_count=2) for i in (1, 2, 3)))
    receipts = spark.createDataFrame([(1, True), (1, True), (2, True), (2, False), (2, False)], "change_id long, ok boolean")
    got = {row.change_id: (row.processed, row.retry_count) for row in delivery.delivery_state(log, receipts).collect()}
    assert got == {1: (True, 2), 2: (False, 3), 3: (False, 2)}


def test_outpatients_get_no_discharge_repair(spark, monkeypatch):
    remote = spark.createDataFrame([("BAP1", "D1"), ("BAP2", "D1"), ("N3", "D1")], "record_id string, remote_dept string")
    monkeypatch.setattr(reconcile, "remote_census", lambda _: remote)
    stays = table(spark, "stays", stay("P1"), stay("P2", discharged=1), stay("P3", record_id="N3", inpatient=0), stay("P4"))
    got = reconcile.reconcile_census(stays, None, "2026-04-01 00:00:00").collect()
    assert {row.record_id: row.repair for row in got} == {"BAP2": "discharge", "BAP4": "admission"}
    repairs = reconcile.reconcile_census(stays, None, "2026-04-01 00:00:00")
    ward = reconcile.reconcile_summary(stays, None, table(spark, "departments", dict(dept_id="D1", kind=1, treats=1)), repairs).first()
    assert (ward.remote_count, ward.stale_count) == (2, 1)


def test_an_accepted_prescription_gives_a_voucher_line_per_lot(spark, monkeypatch):
    body = lambda voucher: {"PatientCode": "P1", "PresCode": voucher, "TreatmentDoctorCode": "NV1", "Ngay": "2026-03-10T09:00:00",
                            "Prescriptions": [{"InventoryCode": "T1", "StoreHouse": "KHO1", "DispenseQty": 5}]}
    reqs = requests(spark, "prescription", body("HD1"), body("HD2"))
    lots = table(spark, "stock_lots", *(dict(lot_id=i, drug_id="T1", lot_no=f"L{i}", store_id="KHO1") for i in (1, 2)))
    stored = table(spark, "voucher_lines", dict(line_id=1, voucher_id="HD1", deleted=0, dispensed=0, paid=0), dict(line_id=2, voucher_id="HD2", deleted=0, paid=1))
    assert [row.request_id for row in verdicts.locked_vouchers(reqs, stored).collect()] == [2]

    judged = spark.createDataFrame([(1, 1, "prescription", "success", None), (2, 2, "prescription", "error", "locked")],
                                   "request_id long, seq long, kind string, status string, rule string")
    taken = spark.createDataFrame([(1, 1, lot, Decimal(n), Decimal(2), Decimal(1), Decimal(1)) for lot, n in ((1, 3), (2, 2))],
                                  "request_id long, line_no int, lot_id long, taken decimal(14,3), price decimal(18,4), insured_price decimal(18,4), cost decimal(18,4)")
    versions = spark.createDataFrame([(1, None)], "request_id long, replaced_by long")
    monkeypatch.setattr(verdicts, "prescription_verdicts", lambda *_: (judged, taken, versions))
    got = verdicts.post_prescriptions(spark, reqs, None, None, None, lots, stored).collect()
    assert sorted((row.request_id, row.voucher_id, row.replaces_earlier, row.lot_no or "", row.quantity, row.amount, row.staff_id) for row in got) == [
        (1, "HD1", True, "L1", 3, 6, "NV1"), (1, "HD1", True, "L2", 2, 4, "NV1"), (2, "HD2", False, "", None, None, None)]


def test_stock_for_a_stay_names_only_the_drugs_asked_for(spark):
    reqs = requests(spark, "prescription", {"PatientCode": "P1", "MedicalRecordNo": "BAP1", "Ngay": "2026-03-10T09:00:00", "Prescriptions": [{"InventoryCode": "T1", "StoreHouse": "KHO1", "DispenseQty": 5}]})
    lots = table(spark, "stock_lots", *(dict(lot_id=i, drug_id=drug, store_id="KHO1", on_hand=Decimal(7), reserved=Decimal(2), pending_return=Decimal(0), period_year="2026", period_month="03", deleted=0) for i, drug in enumerate(("T1", "T1", "T2"))))
    places = table(spark, "departments", dict(dept_id="KHO1", kind=2, inpatient_store=1, deleted=0))
    got = reports.stock_for_stay(reqs, table(spark, "stays", stay("P1", dept_id="D1")), lots, places).collect()
    assert [(row.location_id, row.drug_id, row.free) for row in got] == [("KHO1", "T1", 10)]


def test_requests_on_two_stays_with_one_order_id_cancel_their_own_lines(spark):
    bodies = [{"PatientCode": patient, "MedicalRecordNo": f"BA{patient}", "ParaClinReqCode": "O1", "PCReqDltVoucherNo": "S1"} for patient in ("P1", "P2", "P1")]
    orders = table(spark, "service_orders", order_line(1, "P1", "S1"), order_line(2, "P2", "S1"), order_line(3, "P1", "S2"), order_line(4, "P2", "S2"))
    got = services.cancel_services(requests(spark, "cancel-service", *bodies), table(spark, "stays", *map(stay, ("P1", "P2"))), orders, table(spark, "services", dict(service_id="S1"), dict(service_id="S2", parent_id="S1")))
    assert {row.request_id: (row.status, row.cancelled) for row in got.collect()} == {1: ("success", 3), 2: ("success", 1), 3: ("error", 0)}
