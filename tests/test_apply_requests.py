"""Requests applied to tables that the tests build; all codes, quantities and bodies are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tests.test_allocation import make_lot, make_request
from tests.test_posting_rules import table
from wardflow.operators import ledger, pharmacy
from wardflow.plans.apply import apply_requests
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.versions import current_tables, publish

STAY = {"patient_id": "BN1", "visit_id": "V1", "record_id": "BA1"}
PERIOD = {"period_year": "2026", "period_month": "01"}


def request(request_id, kind, **body):
    body = {"PatientCode": "bn1 ", "AdmissionCode": "V1", "MedicalRecordNo": "BA1"} | body
    return dict(request_id=request_id, seq=request_id, path=f"/api/emr/{kind}", body=json.dumps(body), processed=False, retry_count=0)


def issue(line_id, voucher, sheet, **values):
    return STAY | PERIOD | dict(line_id=line_id, voucher_id=voucher, line_no=line_id, movement="xbb", drug_id="D1", lot_no="L1", store_id="KHO01",
                                sheet_id=sheet, quantity=Decimal(2), dispensed=0, paid=0) | values


def order(line_id, sheet, **values):
    return STAY | PERIOD | dict(line_id=line_id, order_id="CD1", service_id="S1", sheet_id=sheet, execution_state=0, paid=0) | values


@pytest.fixture
def base(spark, tmp_path):
    tables = {
        "stays": [STAY | PERIOD | dict(discharged=0, inpatient=1, admitted_at=dt.datetime(2026, 1, 1))],
        "treatments": [STAY | dict(sheet_id=1), STAY | dict(sheet_id=2), STAY | dict(sheet_id=3, patient_id="BN2")],
        "voucher_lines": [issue(1, "HD1", 1), issue(2, "HD1", 1, deleted=1), issue(3, "HD2", 2, dispensed=1), issue(4, "HD3", 1, patient_id="BN2"),
                          issue(5, "HD4", None)],
        "service_orders": [order(1, 1), order(2, 1, record_id="BA2", paid=1), order(3, 2), order(4, None, service_id="S2"),
                           order(5, None, patient_id="BN2"), order(6, None, service_id="S3")],
        "stock_lots": [dict(lot_id=1, drug_id="D1", lot_no="L1", store_id="KHO01", on_hand=Decimal(20), reserved=Decimal(6)) | PERIOD,
                       dict(lot_id=2, drug_id="D1", lot_no="L2", store_id="KHO01", on_hand=Decimal(20)) | PERIOD],
        "services": [dict(service_id="S1"), dict(service_id="S2", parent_id="S1"), dict(service_id="S3")],
        "inbox": [request(1, "void-sheet", TPCode="1"), request(2, "void-sheet", TPCode="1"), request(3, "void-sheet", TPCode="2"),
                  request(4, "void-sheet", TPCode="3"), request(5, "void-prescription", PresCode="HD4"),
                  request(6, "cancel-service", ParaClinReqCode="CD1", PCReqDltVoucherNo="S1"), request(7, "sign-sheet", TPCode="2", SignStatus=3)],
    }
    for name, rows in tables.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/base/{name}.parquet")
    return f"{tmp_path}/base", f"{tmp_path}/published"


def test_a_voided_sheet_takes_its_lines_and_stock_along(spark, base):
    before = current_tables(spark, *base)
    reqs = parsed_requests(before.inbox)
    found = pharmacy.void_treatment_sheets(reqs, before.stays, before.treatments, before.voucher_lines, before.service_orders).collect()
    assert {r.request_id: (r.reason, r.vouchers, r.voucher_lines, r.order_lines) for r in found} == {
        1: (None, 1, 1, 1), 2: ("sheet", 0, 0, 0), 3: ("locked", 0, 0, 0), 4: ("sheet", 0, 0, 0)}
    assert apply_requests(spark, *base, "void-sheet") == 1
    after = current_tables(spark, *base)
    assert {r.sheet_id for r in after.treatments.collect()} == {2, 3}
    assert {r.line_id for r in after.voucher_lines.where("deleted = 1").collect()} == {1, 2}
    assert {r.line_id for r in after.service_orders.where("deleted = 1").collect()} == {1}
    assert {r.lot_id: r.reserved for r in after.stock_lots.collect()} == {1: 4, 2: None}


def test_kinds_applied_in_turn_see_each_others_changes(spark, base):
    for kind in ("void-sheet", "void-prescription", "cancel-service", "sign-sheet"):
        apply_requests(spark, *base, kind)
    after = current_tables(spark, *base)
    assert {r.line_id for r in after.voucher_lines.where("deleted = 1").collect()} == {1, 2, 5}
    assert {r.lot_id: r.reserved for r in after.stock_lots.collect()} == {1: 2, 2: None}
    # The order line of the voided sheet is gone already; the rest of the service and its child go now.
    assert {r.line_id for r in after.service_orders.where("deleted = 1").collect()} == {1, 3, 4}
    assert {r.sheet_id: r.sign_status for r in after.treatments.collect()} == {2: 3, 3: None}


def test_a_job_that_stops_midway_publishes_nothing(spark, base):
    publish(spark, base[1], {"services": table(spark, "services", {"service_id": "S9"})})
    broken = table(spark, "stays", STAY).selectExpr("raise_error('stopped') AS record_id")
    with pytest.raises(Exception, match="stopped"):
        publish(spark, base[1], {"services": table(spark, "services"), "stays": broken})
    now = current_tables(spark, *base)
    assert [r.service_id for r in now.services.collect()] == ["S9"] and now.stays.count() == 1


def test_posting_and_then_voiding_restores_the_stock(spark):
    lots = spark.createDataFrame([make_lot(1, "D1", "KHO01", None, "12/2026", None, 5, 0), make_lot(2, "D1", "KHO01", None, "11/2026", None, 5, 2),
                                  make_lot(3, "D2", "KHO01", "TT01", "12/2026", None, 9, 0)], SCHEMAS["stock_lots"])
    first = [make_request(1, 1, [("D1", "KHO01", "", "7"), ("D2", "", "TT01", "4")])]
    stays = table(spark, "stays", dict(patient_id="BN1", visit_id="V1", record_id="BA1", payer_id="01", inpatient=1))
    reqs = parsed_requests(spark.createDataFrame(first, SCHEMAS["inbox"]))
    taken, verdicts, _ = pharmacy.allocate_versions(reqs, lots, table(spark, "voucher_lines"))
    stock = lots.select("lot_id", "drug_id", "lot_no", "expiry", "store_id", "cabinet_id")
    posted = taken.withColumnRenamed("taken", "quantity").join(stock, "lot_id").join(verdicts.select("request_id", "voucher_id"), "request_id") \
        .selectExpr("*", "'success' AS status", "'xbb' AS movement", "1 AS from_emr", "timestamp_ntz'2026-01-05 08:00:00' AS issued_at")
    after = ledger.prescriptions_posted(posted, reqs, stays, table(spark, "voucher_lines"), lots)
    after = {name: changed.checkpoint() for name, changed in after.items()}
    counters = lambda t: {r.lot_id: (r.on_hand or 0, r.reserved or 0, r.issued or 0) for r in t.collect()}
    lines = after["voucher_lines"].collect()
    assert sorted((r.drug_id, r.quantity) for r in lines) == [("D1", 2), ("D1", 5), ("D2", 4)] and len({r.line_id for r in lines}) == 3
    moved, start = counters(after["stock_lots"]), counters(lots)
    assert moved[1][1] + moved[2][1] == 9 and moved[3][0] == 5 and moved[3][2] == start[3][2] + 4
    assert counters(ledger.lots_moved(after["stock_lots"], after["voucher_lines"], undo=True)) == start


def test_requests_inside_a_sheet_count_only_if_it_is_accepted(spark, tmp_path, monkeypatch):
    def sheet(request_id, number):
        return request(request_id, "treatment", TPCode=str(number), TPDate="2026-01-05T08:00:00", DepartmentCode="K1", BedNo=f"G{number}", TreatmentDoctorCode="NV1",
                       EmployeeCode="NV1", PresCode=f"HD{number}", ParaClinReqCode=f"CD{number}", Ngay="2026-01-05T08:00:00", VoucherDate="2026-01-05",
                       Prescriptions=[{"InventoryCode": "D1", "StoreHouse": "KHO01", "DispenseQty": 3}],
                       ParaClinRequests=[{"MedSerCode": "S1", "ParaClinQty": 2, "FromDate": "2026-01-05T09:00:00"}]) | {"received_at": dt.datetime(2026, 1, 5)}

    tables = {
        "stays": [STAY | PERIOD | dict(discharged=0, inpatient=1, dept_id="K1", payer_id="06", admitted_at=dt.datetime(2026, 1, 1))],
        "patients": [dict(patient_id="BN1")], "treatments": [], "voucher_lines": [], "service_orders": [],
        "staff": [dict(staff_id="NV1", account="nv1", status="1", licence_no="1")],
        "beds": [dict(bed_id=f"G{i}", dept_id="K1", blocked=0) for i in (7, 8)],
        "services": [dict(service_id="S1", usable=1, approved=1, needs_result=0, list_price=Decimal(5), insured_price=Decimal(4))],
        "stock_lots": [make_lot(1, "D1", "KHO01", None, "12/2026", None, 20, 0)], "inbox": [sheet(1, 7), sheet(2, 8)],
    }
    for name, rows in tables.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/base/{name}.parquet")
    judged = spark.createDataFrame([(1, 1, "treatment", "success", None), (2, 2, "treatment", "error", "note")],
                                   "request_id long, seq long, kind string, status string, rule string")
    monkeypatch.setattr("wardflow.operators.verdicts.treatment_verdicts", lambda *_: judged)
    apply_requests(spark, f"{tmp_path}/base", f"{tmp_path}/published", "treatment")
    after = current_tables(spark, f"{tmp_path}/base", f"{tmp_path}/published")
    assert [(r.sheet_id, r.staff_id) for r in after.treatments.collect()] == [(7, "NV1")]
    assert {r.bed_id: r.patient_id for r in after.beds.collect()} == {"G7": "BN1", "G8": None}
    assert [r.bed_id for r in after.stays.collect()] == ["G7"]
    assert [(r.voucher_id, r.sheet_id, r.quantity, r.payer_id) for r in after.voucher_lines.collect()] == [("HD7", 7, 3, "06")]
    assert [(r.order_id, r.sheet_id, r.quantity, r.amount, r.dept_id) for r in after.service_orders.collect()] == [("CD7", 7, 2, 10, "K1")]
    assert [r.reserved for r in after.stock_lots.collect()] == [3]
