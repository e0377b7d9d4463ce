"""Void-prescription and cancel-service verdicts against a plain serial replay.

The jobs decide every request at once with keyed aggregations; the replay
below applies the requests one by one in arrival order, deleting as it goes.
Rows are built by the test (all codes are made up) and include resends,
lower-case and padded patient codes, discharged and deleted stays, deleted
and locked lines, and child services.
"""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from wardflow.operators.pharmacy import void_prescriptions
from wardflow.operators.services import cancel_services
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS


def blank(table, **values):
    row = {f.name: None for f in SCHEMAS[table].fields}
    row.update(values)
    return row


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def request(rid, seq, kind, body):
    return blank("inbox", request_id=rid, seq=seq, received_at=dt.datetime(2026, 1, 5),
                 path=f"/api/emr/{kind}", body=json.dumps(body), processed=False, retry_count=0)


def build_stays(rng):
    stays = []
    for i in range(6):
        stays.append(blank("stays", record_id=f"BA{i}", patient_id=f"BN{i}", visit_id=f"V{i}", dept_id="K1",
                           admitted_at=dt.datetime(2026, 1, 1), inpatient=1, payer_id="01",
                           discharged=rng.choice([None, 0, 0, 0, 1]), deleted=rng.choice([None, 0, 0, 1]),
                           period_year="2026", period_month="01"))
    return stays


def sent_patient(i, rng):
    return rng.choice([f"BN{i}", f"bn{i}", f" BN{i} "])


def active(stays, patient, record):
    return any(s["patient_id"].upper() == patient and s["record_id"] == record
               and not s["deleted"] and not s["discharged"] for s in stays)


# -- void-prescription --------------------------------------------------------

def build_void_case(seed):
    rng = random.Random(seed)
    stays = build_stays(rng)
    lines, line_id = [], 0
    for v in range(8):
        owner = rng.randrange(6)
        for n in range(rng.randint(1, 3)):
            line_id += 1
            lines.append(blank(
                "voucher_lines", line_id=line_id, voucher_id=f"HD{v}", line_no=n + 1, movement="xbb", tag="DY",
                patient_id=f"BN{owner}", visit_id=f"V{owner}", record_id=f"BA{owner}", payer_id="01",
                staff_id="NV1", issued_at=dt.datetime(2026, 1, 2), drug_id="T1", store_id="KHO1", lot_no="L1",
                price=Decimal("1.0000"), quantity=Decimal("2.000"), amount=Decimal("2.0000"),
                dispensed=rng.choice([0, 0, 0, 1]), paid=rng.choice([0, 0, 0, 1]),
                edit_state=rng.choice([None, 0, 0, 1, 4, 5]), deleted=rng.choice([None, 0, 0, 1]),
                period_year="2026", period_month="01"))
    reqs = []
    for rid in range(1, 30):
        v = rng.randrange(9)                                   # HD8 has no lines at all
        owner = int(next((ln["patient_id"][2:] for ln in lines if ln["voucher_id"] == f"HD{v}"), rng.randrange(6)))
        body = {"PatientCode": sent_patient(owner, rng), "MedicalRecordNo": f"BA{owner}",
                "PresCode": rng.choice([f"HD{v}", f" HD{v}"])}
        reqs.append(request(rid, rng.randrange(1000), "void-prescription", body))
    return stays, lines, reqs


def serial_voids(stays, lines, reqs):
    live = {ln["line_id"]: ln for ln in lines if not ln["deleted"]}
    out = {}
    for r in sorted(reqs, key=lambda q: (q["seq"], q["request_id"])):
        b = json.loads(r["body"])
        patient, record, voucher = b["PatientCode"].strip().upper(), b["MedicalRecordNo"], b["PresCode"].strip()
        mine = [ln for ln in live.values() if ln["voucher_id"] == voucher]
        if not active(stays, patient, record):
            out[r["request_id"]] = ("error", "stay", 0)
        elif not mine:
            out[r["request_id"]] = ("error", "voucher", 0)
        elif any(ln["dispensed"] == 1 or ln["paid"] == 1 or ln["edit_state"] in (4, 5) for ln in mine):
            out[r["request_id"]] = ("error", "locked", 0)
        else:
            out[r["request_id"]] = ("success", None, len(mine))
            for ln in mine:
                del live[ln["line_id"]]
    return out


@pytest.mark.parametrize("seed", range(6))
def test_void_prescriptions_match_serial_replay(spark, seed):
    stays, lines, reqs = build_void_case(seed)
    got = void_prescriptions(parsed_requests(frame(spark, "inbox", reqs)), frame(spark, "stays", stays),
                             frame(spark, "voucher_lines", lines))
    got = {r.request_id: (r.status, r.reason, r.lines) for r in got.collect()}
    assert got == serial_voids(stays, lines, reqs)


# -- cancel-service -----------------------------------------------------------

SERVICES = [("S1", None), ("S2", None), ("S3", None), ("C11", "S1"), ("C12", "S1"), ("C21", "S2")]


def build_cancel_case(seed):
    rng = random.Random(seed)
    stays = build_stays(rng)
    services = [blank("services", service_id=s, name=s, parent_id=p, type_id="XN", usable=1, approved=1,
                      needs_result=0) for s, p in SERVICES]
    lines, line_id = [], 0
    for o in range(4):
        owner = rng.randrange(6)
        for s, _ in SERVICES:
            for _ in range(rng.choice([0, 1, 1, 2])):
                line_id += 1
                lines.append(blank(
                    "service_orders", line_id=line_id, order_id=f"P{o}", service_id=s,
                    patient_id=f"BN{owner}", visit_id=f"V{owner}", record_id=f"BA{owner}", dept_id="K1",
                    ordered_at=dt.datetime(2026, 1, 2), entered_at=dt.datetime(2026, 1, 2),
                    quantity=Decimal("1.000"), unit_price=Decimal("1.0000"), amount=Decimal("1.0000"),
                    covered=1, premium=0, paid=rng.choice([0, 0, 0, 0, 1]),
                    execution_state=rng.choice([0, 0, 0, 0, 1, 2]), deleted=rng.choice([None, 0, 0, 0, 1]),
                    period_year="2026", period_month="01"))
    reqs = []
    for rid in range(1, 40):
        o = rng.randrange(4)
        owner = int(next((ln["patient_id"][2:] for ln in lines if ln["order_id"] == f"P{o}"), rng.randrange(6)))
        if rng.random() < 0.1:
            owner = rng.randrange(6)                           # a stay that is not the order's
        body = {"PatientCode": sent_patient(owner, rng), "MedicalRecordNo": f"BA{owner}",
                "ParaClinReqCode": f"P{o}", "PCReqDltVoucherNo": rng.choice([s for s, _ in SERVICES] + ["S9"])}
        reqs.append(request(rid, rng.randrange(1000), "cancel-service", body))
    return stays, services, lines, reqs


def serial_cancels(stays, lines, reqs):
    parent = dict(SERVICES)
    live = {ln["line_id"]: ln for ln in lines if not ln["deleted"]}
    out = {}
    for r in sorted(reqs, key=lambda q: (q["seq"], q["request_id"])):
        b = json.loads(r["body"])
        patient, record = b["PatientCode"].strip().upper(), b["MedicalRecordNo"]
        order, service = b["ParaClinReqCode"], b["PCReqDltVoucherNo"]
        own = [ln for ln in live.values() if ln["order_id"] == order and ln["service_id"] == service
               and ln["patient_id"].upper() == patient and ln["record_id"] == record]
        kids = [ln for ln in live.values() if ln["order_id"] == order and parent.get(ln["service_id"]) == service]
        stay_ok = any(s["patient_id"].upper() == patient and s["record_id"] == record and not s["deleted"]
                      and not (s["discharged"] or 0) > 0 for s in stays)
        if not stay_ok or not own:
            out[r["request_id"]] = ("error", 0)
        elif any(ln["paid"] == 1 or ln["execution_state"] == 1 for ln in own + kids):
            out[r["request_id"]] = ("warning", 0)
        else:
            out[r["request_id"]] = ("success", len(own) + len(kids))
            for ln in own + kids:
                del live[ln["line_id"]]
    return out


@pytest.mark.parametrize("seed", range(6))
def test_cancel_services_match_serial_replay(spark, seed):
    stays, services, lines, reqs = build_cancel_case(seed)
    got = cancel_services(parsed_requests(frame(spark, "inbox", reqs)), frame(spark, "stays", stays),
                          frame(spark, "service_orders", lines), frame(spark, "services", services))
    got = {r.request_id: (r.status, r.cancelled) for r in got.collect()}
    assert got == serial_cancels(stays, lines, reqs)
