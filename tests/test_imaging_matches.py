"""Imaging results against a serial replay.  Stays, orders and results are made up for the tests."""

import datetime as dt
import random

from tests.test_posting_rules import order_line, requests, stay, table
from wardflow.operators import imaging

NOON = dt.datetime(2026, 3, 10, 12)


def result(patient, service="S1", performed=10, reported=20, **more):
    at = lambda minutes: (NOON + dt.timedelta(minutes=minutes)).isoformat()
    return {"PatientCode": patient, "AdmissionCode": "V1", "MedicalRecordNo": f"BA{patient}", "TPCode": "7", "MedSerCode": service, "NgayChiDinh": at(0),
            "NgayThucHien": at(performed), "NgayKetQua": at(reported), "MaNhanVienThucHien": "E1", "MaNhanVienTraKQ": "E1"} | more


def ordered(line, patient, service="S1", minutes=0, **more):
    return order_line(line, patient, service, sheet_id=7, ordered_at=NOON + dt.timedelta(minutes=minutes), period_year="2026", period_month="03") | more


def posted(spark, bodies, lines, stays):
    staff = table(spark, "staff", dict(staff_id="E1", status="1", licence_no="1"), dict(staff_id="E2", status="0", licence_no="1"))
    return imaging.post_imaging_results(requests(spark, "imaging-result", *bodies), staff, table(spark, "stays", *stays), table(spark, "service_orders", *lines))


def test_each_line_has_one_result_and_a_retraction_frees_it(spark):
    lines = [ordered(2, "P1", minutes=0), ordered(1, "P1", minutes=5), ordered(3, "P2"), ordered(4, "P1", deleted=1)]
    bodies = [result("P1"), result("P1", MaNhanVienThucHien="E2"), result("P1"), result("P1"), result("P1", IsHuyKetQua="true", MaNhanVienThucHien="E2"), result("P1"),
              result("P2", performed=0), result("P2", reported=10), result("P2"), result("P3"), {"PatientCode": None}]
    out = posted(spark, bodies, lines, [stay("P1"), stay("P2")])
    got = {row.request_id: (row.reason or row.action, row.line_id) for row in out.collect()}
    assert got == {1: ("record", 2), 2: ("staff", None), 3: ("record", 1), 4: ("no_order", None), 5: ("retract", 2), 6: ("record", 2),
                   7: ("turnaround", 3), 8: ("turnaround", 3), 9: ("record", 3), 10: ("stay", None), 11: got[11]}
    assert got[11][0] in ("staff", "stay")
    after = imaging.orders_after_results(out, table(spark, "service_orders", *lines))
    assert {row.line_id: row.execution_state for row in after.collect()} == {1: 1, 2: 1, 3: 1, 4: 0}


def test_many_results_equal_a_serial_replay(spark):
    rng = random.Random(4)
    people, services = ["P1", "P2", "P3"], ["S1", "S2"]
    lines = [ordered(i, rng.choice(people), rng.choice(services), rng.randint(0, 30), execution_state=rng.choice([None, 0, 1, 2])) for i in range(1, 25)]
    asked = [(rng.choice(people), rng.choice(services), rng.randint(5, 60), rng.random() < 0.4) for _ in range(90)]
    state = {line["line_id"]: line["execution_state"] or 0 for line in lines}
    expected = {}
    for i, (patient, service, performed, retract) in enumerate(asked, 1):
        own = [x for x in lines if (x["patient_id"], x["service_id"]) == (patient, service) and state[x["line_id"]] == int(retract)]
        line = min(own, key=lambda x: (x["ordered_at"], x["line_id"]), default=None)
        fits = line and (retract or NOON + dt.timedelta(minutes=performed) > line["ordered_at"])
        expected[i] = ("success" if fits else "error", line and line["line_id"])
        if fits:
            state[line["line_id"]] = int(not retract)
    bodies = [result(patient, service, performed, performed + 5, IsHuyKetQua=retract) for patient, service, performed, retract in asked]
    out = posted(spark, bodies, lines, map(stay, people))
    assert {row.request_id: (row.status, row.line_id) for row in out.collect()} == expected
    after = imaging.orders_after_results(out, table(spark, "service_orders", *lines)).collect()
    assert {row.line_id: row.execution_state or 0 for row in after} == state


def test_an_outpatients_result_comes_before_the_visit_is_closed_and_empty_tables_give_no_rows(spark):
    visit = stay("P1", inpatient=0, discharged=1, discharged_at=NOON + dt.timedelta(minutes=15))
    reqs = requests(spark, "imaging-result", result("P1", performed=5, reported=15), result("P1", performed=5, reported=14))
    lines, stays = table(spark, "service_orders", ordered(1, "P1")), table(spark, "stays", visit)
    assert {row.request_id: row.status for row in imaging.match_results(reqs, lines, stays).collect()} == {1: "after_close", 2: "matched"}
    assert imaging.match_results(reqs.limit(0), lines, stays).collect() == []
    assert {row.status for row in imaging.match_results(reqs, lines.limit(0), stays).collect()} == {"no_order"}
