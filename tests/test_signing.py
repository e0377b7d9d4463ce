"""Signature write-back against a serial replay on rows the test builds (all codes made up)."""

import datetime as dt
import json
import random

import pytest

from wardflow.operators.treatments import sign_treatment_sheets, treatments_after_signing
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS


def blank(table, **values):
    row = {f.name: None for f in SCHEMAS[table].fields}
    row.update(values)
    return row


@pytest.mark.parametrize("seed", range(4))
def test_last_matching_request_sets_the_signature(spark, seed):
    rng = random.Random(seed)
    sheets = [blank("treatments", sheet_id=s, patient_id=rng.choice([f"BN{s % 4}", f" bn{s % 4}"]),
                    visit_id=f"V{s % 4}", record_id=f"BA{s % 4}", dept_id="K1", noted_at=dt.datetime(2026, 1, 2),
                    sign_status=rng.choice([None, 0, 1]), deleted=rng.choice([None, 0, 1]), period_year="2026",
                    period_month="01") for s in range(12)]
    reqs = []
    for rid in range(1, 40):
        s = rng.randrange(14)                                  # 12 and 13 name no stored sheet
        owner = s % 4 if rng.random() < 0.85 else (s + 1) % 4  # some name another patient
        body = {"PatientCode": f"BN{owner}", "MedicalRecordNo": f"BA{owner}", "TPCode": str(s),
                "SignStatus": rng.choice([0, 1, 2, "1"])}
        reqs.append(blank("inbox", request_id=rid, seq=rng.randrange(1000), received_at=dt.datetime(2026, 1, 5),
                          path="/api/emr/sign-sheet", body=json.dumps(body), processed=False, retry_count=0))
    parsed = parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"]))
    stored = spark.createDataFrame(sheets, SCHEMAS["treatments"])

    status = dict((s["sheet_id"], s["sign_status"]) for s in sheets)
    want_verdicts = {}
    for r in sorted(reqs, key=lambda q: (q["seq"], q["request_id"])):
        b = json.loads(r["body"])
        sid = int(b["TPCode"])
        hit = any(s["sheet_id"] == sid and s["patient_id"].strip().upper() == b["PatientCode"]
                  and s["record_id"] == b["MedicalRecordNo"] for s in sheets)
        want_verdicts[r["request_id"]] = ("success", int(b["SignStatus"])) if hit else ("error", None)
        if hit:
            status[sid] = int(b["SignStatus"])

    got = {r.request_id: (r.status, r.sign_status) for r in sign_treatment_sheets(parsed, stored).collect()}
    assert got == want_verdicts
    after = {r.sheet_id: r.sign_status for r in treatments_after_signing(parsed, stored).collect()}
    assert after == status


def test_sheet_patches_last_one_wins(spark):
    """Made-up patches: two for one sheet (the later one sets NULLs), one for a sheet that is not stored."""
    from decimal import Decimal

    from wardflow.operators.treatments import patch_sheet_vitals

    sheets = [blank("treatments", sheet_id=s, patient_id="BN1", visit_id="V1", record_id="BA1", dept_id="K1",
                    noted_at=dt.datetime(2026, 1, 2), weight=Decimal("50.000"), pulse=Decimal("80.000"),
                    note="n", period_year="2026", period_month="01") for s in (1, 2)]
    schema = "sheet_id long, seq long, blood_pressure string, breath_rate decimal(14,3), " \
             "temperature decimal(14,3), weight decimal(14,3), pulse decimal(14,3), height decimal(14,3), note string"
    patches = spark.createDataFrame([
        (1, 5, "120/80", None, None, Decimal("51"), Decimal("70"), None, "later"),
        (1, 2, "110/70", None, None, Decimal("52"), None, None, "earlier"),
        (9, 1, "100/60", None, None, None, None, None, "nowhere")], schema)
    got = {r.sheet_id: r for r in patch_sheet_vitals(spark.createDataFrame(sheets, SCHEMAS["treatments"]),
                                                     patches).collect()}
    assert set(got) == {1, 2}
    assert (got[1].patched, got[1].blood_pressure, got[1].weight, got[1].pulse, got[1].note) == \
        (True, "120/80", Decimal("51.000"), Decimal("70.000"), "later")
    assert (got[2].patched, got[2].weight, got[2].note) == (False, Decimal("50.000"), "n")
