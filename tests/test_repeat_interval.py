"""Repeat-interval check against a direct search, on rows the test builds.

All codes, cards and national ids are made up for the test.  The rows mix
stays with and without an insurance card, patients registered twice under
one national id (one with padding spaces), uninsured payers, services
without a gap or without an insurance price, deleted orders, orders in
months outside the search and orders later than the request.
"""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from wardflow.operators.services import check_repeat_interval
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS

SERVICES = {"S1": (30, Decimal("10")), "S2": (90, Decimal("5")), "S3": (200, Decimal("7")),
            "S4": (None, Decimal("5")), "S5": (60, Decimal("0"))}


def blank(table, **values):
    row = {f.name: None for f in SCHEMAS[table].fields}
    row.update(values)
    return row


def build_case(seed):
    rng = random.Random(seed)
    patients = []
    for i in range(8):
        nid = rng.choice([None, "", f"ID{i // 2}", f" ID{i // 2}"])
        patients.append(blank("patients", patient_id=f"BN{i}", family_name="A", given_name="B", national_id=nid,
                              ward_id="W1", country_id="VN", updated_at=dt.datetime(2026, 1, 1)))
    stays = []
    for k in range(16):
        i = rng.randrange(8)
        month = rng.randint(1, 6)
        stays.append(blank("stays", record_id=f"BA{k}", patient_id=f"BN{i}", visit_id=f"V{k}", dept_id="K1",
                           admitted_at=dt.datetime(2026, month, 1), inpatient=1,
                           payer_id=rng.choice(["01", "02", "06"]),
                           card_no=rng.choice([None, "", f"HC{i}", f"HC{i} "]),
                           period_year="2026", period_month=f"{month:02d}"))
    services = [blank("services", service_id=s, name=s, type_id="XN", usable=1, approved=1, needs_result=0,
                      min_gap_days=g, insured_price=p) for s, (g, p) in SERVICES.items()]
    orders = []
    for n in range(60):
        s = rng.choice(stays)
        day = dt.datetime(2026, rng.randint(1, 6), rng.randint(1, 28), rng.randint(0, 23))
        orders.append(blank("service_orders", line_id=n, order_id=f"P{n}", service_id=rng.choice(list(SERVICES)),
                            patient_id=s["patient_id"], visit_id=s["visit_id"], record_id=s["record_id"],
                            dept_id="K1", ordered_at=day, entered_at=day, amount=Decimal(1), covered=1,
                            paid=0, premium=0, unit_price=Decimal(1), deleted=rng.choice([None, 0, 0, 0, 1]),
                            period_year="2026", period_month=f"{day.month:02d}"))
    reqs = []
    for rid in range(1, 40):
        s = rng.choice(stays)
        entries = [{"MedSerCode": rng.choice(list(SERVICES)),
                    "FromDate": dt.datetime(2026, rng.randint(1, 6), rng.randint(1, 28), 9).isoformat()}
                   for _ in range(rng.randint(1, 3))]
        body = {"PatientCode": s["patient_id"].lower(), "AdmissionCode": s["visit_id"],
                "MedicalRecordNo": s["record_id"], "ParaClinReqCode": f"R{rid}", "ParaClinRequests": entries}
        reqs.append(blank("inbox", request_id=rid, seq=rid, received_at=dt.datetime(2026, 1, 5),
                          path="/api/emr/service-order", body=json.dumps(body), processed=False, retry_count=0))
    return patients, stays, services, orders, reqs


def direct_search(patients, stays, orders, reqs):
    nid = {p["patient_id"]: (p["national_id"] or "").strip() or None for p in patients}
    stay = {s["record_id"]: s for s in stays}

    def keys_of(patient, record):
        card = (stay[record]["card_no"] or "").strip() if record in stay else ""
        return card or None, nid.get(patient), patient

    out = {}
    for r in reqs:
        body = json.loads(r["body"])
        s = stay[body["MedicalRecordNo"]]
        if s["payer_id"] not in ("01", "02"):
            continue
        card, pnid, pid = keys_of(s["patient_id"], s["record_id"])
        person = ("card", card) if card else ("nid", pnid) if pnid else ("pid", pid)
        checked = [e for e in body["ParaClinRequests"]
                   if SERVICES[e["MedSerCode"]][0] and SERVICES[e["MedSerCode"]][1] > 0]
        if not checked:
            continue
        months = min(math.ceil(max(SERVICES[e["MedSerCode"]][0] for e in checked) / 28), 6)
        idx0 = int(s["period_year"]) * 12 + int(s["period_month"]) - 1
        failing = []
        for e in checked:
            days = []
            for o in orders:
                if o["deleted"] or o["service_id"] != e["MedSerCode"]:
                    continue
                if not idx0 - months <= int(o["period_year"]) * 12 + int(o["period_month"]) - 1 <= idx0:
                    continue
                ocard, onid, opid = keys_of(o["patient_id"], o["record_id"])
                if person == ("card", ocard) or person == ("nid", onid) or person == ("pid", opid):
                    days.append(o["ordered_at"].date())
            if days:
                wanted = dt.datetime.fromisoformat(e["FromDate"]).date()
                if (wanted - max(days)).days < SERVICES[e["MedSerCode"]][0]:
                    failing.append((e["MedSerCode"], max(days)))
        if failing:
            out[r["request_id"]] = min(failing)
    return out


@pytest.mark.parametrize("seed", range(5))
def test_repeat_interval_matches_direct_search(spark, seed):
    patients, stays, services, orders, reqs = build_case(seed)
    got = check_repeat_interval(
        parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"])),
        spark.createDataFrame(orders, SCHEMAS["service_orders"]),
        spark.createDataFrame(services, SCHEMAS["services"]),
        spark.createDataFrame(patients, SCHEMAS["patients"]),
        spark.createDataFrame(stays, SCHEMAS["stays"]))
    got = {r.request_id: (r.service_id, r.last_day) for r in got.collect()}
    want = direct_search(patients, stays, orders, reqs)
    assert got == want
    assert want, "the built rows should contain repeats"
