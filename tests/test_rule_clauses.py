"""Each clause of the request rules, on rows made up for the tests."""

import datetime as dt

from wardflow.operators import pharmacy, reports, rules, services
from tests.test_posting_rules import order_line, requests, stay, table

KEYS = {"AdmissionCode": "V1"}


def of(patient, **more):
    return {"PatientCode": patient, "MedicalRecordNo": f"BA{patient}"} | KEYS | more


def test_a_bed_must_be_usable_and_in_the_stays_department(spark):
    stays = table(spark, "stays", *(stay(f"P{i}", dept_id="D1") for i in range(1, 8)), stay("P8", dept_id="D1", inpatient=0), stay("P9", dept_id="D2", deleted=1))
    beds = table(spark, "beds", dict(bed_id="B1", dept_id="D1", blocked=None), dict(bed_id="B2", dept_id="D1", blocked=1), dict(bed_id="B3", dept_id="D2", blocked=0),
                 dict(bed_id="B4", dept_id="D1", blocked=0, patient_id="X", record_id="BAX"), dict(bed_id="B5", dept_id="D1", blocked=0, patient_id="X", record_id="BAP7"))
    reqs = requests(spark, "treatment", of("P1", BedNo="B1", DepartmentCode="D9"), of("P2", BedNo="B2"), of("P3", BedNo="B3", DepartmentCode="D2"), of("P4"), of("P5", BedNo=""),
                    of("P6", BedNo="B4"), of("P7", BedNo="B5"), of("P8", BedNo="none"), of("P9", BedNo="none"), of("unknown", BedNo="none"))
    shown = lambda **options: {row.request_id: row.rule for row in rules.check_bed(reqs, stays, beds, **options).collect()}
    assert shown() == {2: "bed", 3: "bed", 4: "bed", 5: "bed", 9: "bed"}
    assert shown(mode=2) == shown() | {6: "taken"}


def test_traditional_codes_do_not_count_towards_the_limit(spark):
    entry = lambda code, kind=1, main=False: {"DiagnosisICDCode": code, "DiagnosisType": kind, "IsMain": main}
    reqs = requests(spark, "treatment", of("P1", Diagnosis=[entry("A", main=True), entry("B; C"), entry("T", 2)]), of("P2", Diagnosis=[entry("A", main=True), entry("T", 2), entry("U", 2)]))
    sheets = table(spark, "treatments", dict(sheet_id=1, patient_id="p1", visit_id="V1", record_id="BAP1", icd="D", icd_secondary="A;"),
                   dict(sheet_id=2, patient_id="P1", visit_id="V1", record_id="BAP1", icd="E", deleted=1))
    assert [tuple(row) for row in rules.check_diagnosis_limit(reqs, sheets, limit=2).collect()] == [(1, 4)]
    assert rules.check_diagnosis_limit(reqs, sheets, limit=3).collect() == []


def test_both_dates_of_a_prescription_count(spark):
    dates = [("2026-03-31", "2026-03-01T10:00:00"), ("2026-03-31", "2026-04-01T00:00:00"), ("", "2026-03-05T10:00:00"), ("", "2026-02-05T10:00:00"), ("2026-02-28", "2026-03-05T10:00:00"), ("2026-03-31", None)]
    reqs = requests(spark, "prescription", *({"VoucherDate": day, "Ngay": noted} for day, noted in dates), {"Ngay": "2026-03-05T10:00:00"})
    assert sorted(row.request_id for row in rules.check_dates(reqs, table(spark, "stays", stay("P1"))).collect()) == [2, 4, 5, 6, 7]


def test_a_vouchers_time_is_its_doctors_earliest_line(spark):
    at = lambda minute, second=0: dt.datetime(2026, 3, 10, 9, minute, second)
    line = lambda i, voucher, issued, **more: dict(line_id=i, voucher_id=voucher, movement="xbb", staff_id="E1", issued_at=issued) | more
    lines = table(spark, "voucher_lines", line(1, "far", at(0)), line(2, "far", at(29)), line(3, "near", at(20)), line(4, "own", at(30)), line(5, "other", at(30), staff_id="E2"),
                  line(6, "other", at(37, 30)), line(7, "gone", at(30), deleted=1), line(8, "return", at(30), movement="nkt"))
    body = {"EmployeeCode": "E1", "TreatmentDoctorCode": "E9", "PresCode": "own", "Ngay": "2026-03-10T09:30:00"}
    got = rules.check_prescriber_overlap(requests(spark, "prescription", body, body | {"EmployeeCode": ""}), lines).collect()
    assert sorted(map(tuple, got)) == [(1, "near", 10, "warning"), (1, "other", 8, "warning")]


def test_beds_without_a_block_flag_are_available(spark):
    beds = table(spark, "beds", dict(bed_id="B2", dept_id="D1", blocked=0), dict(bed_id="B1", dept_id="D1", patient_id=""), dict(bed_id="B3", dept_id="D1", blocked=1), dict(bed_id="B4", dept_id="D1", patient_id="P"))
    assert [tuple(row) for row in reports.available_beds(beds, table(spark, "stays")).collect()] == [("D1", ["B1", "B2", "B4"], 3)]
    assert [tuple(row) for row in reports.available_beds(beds, table(spark, "stays", stay("P1", dept_id="D1", bed_id="B2")), mode=2).collect()] == [("D1", ["B1"], 1)]


def test_another_stays_lines_under_the_same_order_id_are_left_alone(spark):
    orders = table(spark, "service_orders", order_line(1, "P1", "S1"), order_line(2, "P2", "S1", paid=1), order_line(3, "P2", "S2", paid=1))
    reqs = requests(spark, "service-order", of("P1", ParaClinReqCode="O1", ParaClinRequests=[{"MedSerCode": "S1", "ParaClinQty": 1}]))
    assert services.check_locked_lines(reqs, orders, own_stay=True).collect() == []
    assert [row.service_id for row in services.check_locked_lines(reqs, orders).collect()] == ["S2"]
    keys = spark.createDataFrame([("P1", "BAP1", "O1", "S1")], "patient_id string, record_id string, order_id string, service_id string")
    gone = pharmacy.delete_by_keys(spark.createDataFrame([], "voucher_id string"), keys, table(spark, "voucher_lines"), orders)
    assert [row.line_id for row in gone.collect()] == [1]
