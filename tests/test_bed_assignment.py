"""Bed assignment against a plain serial replay of the treatment requests.

Rows are built by the test (codes are made up): a few departments with
shared bed numbers, blocked and duplicated beds, beds held at the start,
lower-case patient codes, requests for unknown beds and for beds in
another department, and patients moving back and forth.
"""

import datetime as dt
import json
import random

import pytest

from wardflow.operators.treatments import assign_beds
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS


def blank(table, **values):
    row = {f.name: None for f in SCHEMAS[table].fields}
    row.update(values)
    return row


def build_case(seed):
    rng = random.Random(seed)
    stays = [blank("stays", record_id=f"BA{i}", patient_id=f"BN{i}", visit_id=f"V{i}", dept_id="K1",
                   admitted_at=dt.datetime(2026, 1, 1), inpatient=rng.choice([1, 1, 1, 0]),
                   deleted=rng.choice([None, 0, 0, 0, 1]), payer_id="01", period_year="2026", period_month="01")
             for i in range(10)]
    beds = []
    for dept in ("K1", "K2"):
        for n in range(5):
            holder = rng.choice([None, None, rng.randrange(10)])
            row = blank("beds", bed_id=f"G{n}", dept_id=dept, name=f"G{n}", blocked=rng.choice([0, 0, 0, None, 1]),
                        patient_id=None if holder is None else f"BN{holder}",
                        record_id=None if holder is None else f"BA{holder}")
            beds.append(row)
            if rng.random() < 0.1:
                beds.append(dict(row))                      # the same bed listed twice
    reqs = []
    for rid in range(1, 60):
        i = rng.randrange(10)
        body = {"PatientCode": rng.choice([f"BN{i}", f"bn{i}"]), "AdmissionCode": f"V{i}",
                "MedicalRecordNo": f"BA{i}", "DepartmentCode": rng.choice(["K1", "K1", "K2"]),
                "BedNo": rng.choice([f"G{rng.randrange(5)}"] * 5 + ["G9", "", None])}
        reqs.append(blank("inbox", request_id=rid, seq=rng.randrange(500), received_at=dt.datetime(2026, 1, 5),
                          path="/api/emr/treatment", body=json.dumps(body), processed=False, retry_count=0))
    return stays, beds, reqs


def serial_assign(stays, beds, reqs):
    live_inpatient = {(s["patient_id"], s["visit_id"], s["record_id"]) for s in stays
                      if s["inpatient"] == 1 and not s["deleted"]}
    holder = {}
    for b in beds:
        if b["blocked"] == 0 and (b["dept_id"], b["bed_id"]) not in holder:
            holder[(b["dept_id"], b["bed_id"])] = (b["patient_id"], b["record_id"]) if b["patient_id"] else None
    claimed = {}
    for q in sorted(reqs, key=lambda r: (r["seq"], r["request_id"])):
        body = json.loads(q["body"])
        patient = body["PatientCode"].upper()
        bed, dept = (body["BedNo"] or "").strip() or None, body["DepartmentCode"]
        if bed is None or (patient, body["AdmissionCode"], body["MedicalRecordNo"]) not in live_inpatient:
            continue
        for key, h in holder.items():
            if key[0] == dept and key[1] != bed and h is not None and h[0] == patient:
                holder[key] = None
        if (dept, bed) in holder and (holder[(dept, bed)] is None or holder[(dept, bed)][0] == patient):
            holder[(dept, bed)] = (patient, body["MedicalRecordNo"])
            claimed[(dept, bed)] = q["request_id"]
    return {k: (h[0] if h else None, h[1] if h else None, claimed.get(k)) for k, h in holder.items()}


@pytest.mark.parametrize("seed", range(8))
def test_assign_beds_matches_serial_replay(spark, seed):
    stays, beds, reqs = build_case(seed)
    got = assign_beds(parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"])),
                      spark.createDataFrame(beds, SCHEMAS["beds"]), spark.createDataFrame(stays, SCHEMAS["stays"]))
    got = {(r.dept_id, r.bed_id): (r.patient_id, r.record_id, r.request_id) for r in got.collect()}
    assert got == serial_assign(stays, beds, reqs)
