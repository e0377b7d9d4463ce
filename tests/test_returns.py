"""Drug returns against a serial replay on rows the test builds.

Codes, lots and prices are made up for the test.  The rows include issues
split over several lots, earlier stored returns, dispensed and undispensed
store vouchers, cabinet returns, surgery vouchers, deleted lines, resent
and over-sized returns, and quantities that are zero, negative or not a
number.
"""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from wardflow.operators.ledger import drugs_returned
from wardflow.operators.pharmacy import reduce_prescriptions, return_drugs
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS


def blank(table, **values):
    row = {f.name: None for f in SCHEMAS[table].fields}
    row.update(values)
    return row


def build_case(seed):
    rng = random.Random(seed)
    lines, line_id = [], 0
    for v in range(5):
        dispensed = rng.choice([0, 1, 1])
        tag = rng.choice(["DY", "DY", "TMO"])
        for drug in ("T1", "T2"):
            for n in range(rng.randint(0, 3)):
                line_id += 1
                lines.append(blank(
                    "voucher_lines", line_id=line_id, voucher_id=f"HD{v}", line_no=line_id, movement="xbb",
                    tag=tag, patient_id="BN1", visit_id="V1", record_id="BA1", payer_id="01", staff_id="NV1",
                    issued_at=dt.datetime(2026, 1, 2), drug_id=drug, store_id="KHO1", lot_no=f"L{line_id}",
                    expiry="12/2027", cost=Decimal("1.5000"), price=Decimal("2.0000"),
                    insured_price=Decimal("1.0000"), quantity=Decimal(rng.randint(1, 6)), amount=Decimal(1),
                    dispensed=dispensed, paid=0, deleted=rng.choice([None, 0, 0, 0, 1]),
                    period_year="2026", period_month="01"))
        if rng.random() < 0.5:
            line_id += 1
            lines.append(blank(
                "voucher_lines", line_id=line_id, voucher_id=f"NK{v}", line_no=1, movement="nkt", tag="DY",
                patient_id="BN1", visit_id="V1", record_id="BA1", payer_id="01", staff_id="NV1",
                issued_at=dt.datetime(2026, 1, 3), drug_id="T1", store_id="KHO1", lot_no=rng.choice(["L0", f"L{line_id - 1}"]),
                price=Decimal("2.0000"), quantity=Decimal(rng.randint(1, 3)), amount=Decimal(1),
                source_voucher_id=f"HD{v}", dispensed=1, paid=0, deleted=0, period_year="2026",
                period_month="01"))
    reqs = []
    for rid in range(1, 30):
        body = {"PatientCode": "BN1", "MedicalRecordNo": "BA1", "PresCode": f"HD{rng.randrange(6)}",
                "PresDtlCode": rng.choice(["T1", "T2", "T3"]),
                "Matutruc": rng.choice(["", "", "TT01"]),
                "CancelDispenseQty": rng.choice(["1", "2", "4", "9", "0", "-1", "x", 2.5])}
        reqs.append(blank("inbox", request_id=rid, seq=rng.randrange(500), received_at=dt.datetime(2026, 1, 5),
                          path="/api/emr/return-drug", body=json.dumps(body), processed=False, retry_count=0))
    return lines, reqs


def stored_returns(issues, lines):
    """Quantity that stored returns took off each issue line: their own lot's lines first, then the drug's others."""
    taken = dict.fromkeys((ln["line_id"] for ln in issues), Decimal(0))
    ordered = sorted(issues, key=lambda ln: (ln["line_no"], ln["line_id"]))
    left = []
    for back in (ln for ln in lines if ln["movement"] in ("nkt", "tto", "ttt") and not ln["deleted"]):
        key = back["source_voucher_id"], back["drug_id"]
        left.append((key, take(taken, [ln for ln in ordered if (ln["voucher_id"], ln["drug_id"]) == key and ln["lot_no"] == back["lot_no"]], back["quantity"])))
    for key, need in left:
        take(taken, [ln for ln in ordered if (ln["voucher_id"], ln["drug_id"]) == key], need)
    return taken


def take(taken, lines, need):
    for ln in lines:
        got = min(ln["quantity"] - taken[ln["line_id"]], need)
        taken[ln["line_id"]] += got
        need -= got
    return need


def serial_returns(lines, reqs):
    issues = [ln for ln in lines if ln["movement"] == "xbb" and not ln["deleted"]]
    left = {}
    for ln in issues:
        left[(ln["voucher_id"], ln["drug_id"])] = left.get((ln["voucher_id"], ln["drug_id"]), 0) + ln["quantity"]
    for ln in lines:
        if ln["movement"] in ("nkt", "tto", "ttt") and not ln["deleted"]:
            key = (ln["source_voucher_id"], ln["drug_id"])
            if key in left:
                left[key] -= ln["quantity"]
    taken = stored_returns(issues, lines)
    verdicts, out_lines = {}, {}
    for r in sorted(reqs, key=lambda q: (q["seq"], q["request_id"])):
        b = json.loads(r["body"])
        voucher, drug, cabinet = b["PresCode"], b["PresDtlCode"], b["Matutruc"].strip() or None
        mine = [ln for ln in issues if ln["voucher_id"] == voucher]
        dispensed = any(ln["dispensed"] == 1 for ln in mine)
        if mine and not (cabinet or dispensed):
            continue                                   # reduced, not returned
        try:
            qty = Decimal(str(b["CancelDispenseQty"]).strip())
        except ArithmeticError:
            qty = None
        if qty is None or qty <= 0:
            verdicts[r["request_id"]] = ("error", "quantity", None)
            continue
        if (voucher, drug) not in left:
            verdicts[r["request_id"]] = ("error", "no_issue", None)
            continue
        granted = max(min(qty, left[(voucher, drug)]), 0)
        left[(voucher, drug)] -= granted
        if granted <= 0:
            verdicts[r["request_id"]] = ("error", "nothing_left", Decimal(0))
            continue
        verdicts[r["request_id"]] = ("success", None, granted)
        need = granted
        for ln in sorted((ln for ln in mine if ln["drug_id"] == drug), key=lambda x: (x["line_no"], x["line_id"])):
            room = ln["quantity"] - taken.get(ln["line_id"], 0)
            got = min(room, need)
            if got > 0:
                taken[ln["line_id"]] = taken.get(ln["line_id"], 0) + got
                out_lines[(r["request_id"], ln["line_id"])] = got
                need -= got
    return verdicts, out_lines


@pytest.mark.parametrize("seed", range(5))
def test_return_drugs_match_serial_replay(spark, seed):
    lines, reqs = build_case(seed)
    got = return_drugs(parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"])),
                       spark.createDataFrame(lines, SCHEMAS["voucher_lines"])).collect()
    verdicts = {r.request_id: (r.status, r.reason, r.granted) for r in got}
    out_lines = {(r.request_id, r.source_line_id): r.quantity for r in got if r.source_line_id is not None}
    want_verdicts, want_lines = serial_returns(lines, reqs)
    assert verdicts == want_verdicts
    assert out_lines == want_lines
    assert want_lines, "the built rows should produce return lines"


@pytest.mark.parametrize("seed", range(2))
def test_every_request_is_returned_or_reduced(spark, seed):
    lines, reqs = build_case(seed)
    for line in lines[::3]:
        line["dispensed"] = line["paid"] = None
    requests = parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"]))
    stored = spark.createDataFrame(lines, SCHEMAS["voucher_lines"])
    returned = {r.request_id for r in return_drugs(requests, stored).collect()}
    reduced = {r.request_id for r in reduce_prescriptions(requests, stored).collect()}
    assert returned | reduced == {r["request_id"] for r in reqs}
    assert not returned & reduced


def test_reductions_sort_only_the_vouchers_they_name(spark, tmp_path):
    lines, reqs = build_case(0)
    spark.createDataFrame(lines, SCHEMAS["voucher_lines"]).write.parquet(str(tmp_path / "lines"))
    requests = parsed_requests(spark.createDataFrame(reqs, SCHEMAS["inbox"]))
    reduced = reduce_prescriptions(requests, spark.read.parquet(str(tmp_path / "lines")))
    assert "parquet" not in reduced._jdf.queryExecution().optimizedPlan().toString().lower()


@pytest.mark.parametrize("seed", range(2))
def test_no_lot_takes_back_more_than_it_issued_over_two_batches(spark, seed):
    lines, reqs = build_case(seed)
    reqs.sort(key=lambda r: (r["seq"], r["request_id"]))
    for place, r in enumerate(reqs):
        r["seq"] = place
    lots = [blank("stock_lots", lot_id=ln["line_id"], drug_id=ln["drug_id"], store_id="KHO1", lot_no=ln["lot_no"], on_hand=Decimal(0),
                  pending_return=Decimal(0), period_year="2026", period_month="01") for ln in lines if ln["movement"] == "xbb"]
    now = {"voucher_lines": spark.createDataFrame(lines, SCHEMAS["voucher_lines"]), "stock_lots": spark.createDataFrame(lots, SCHEMAS["stock_lots"])}
    for batch in (reqs[:15], reqs[15:]):
        now = drugs_returned(parsed_requests(spark.createDataFrame(batch, SCHEMAS["inbox"])), **now)
        now = {name: table.checkpoint() for name, table in now.items()}
    _, want = serial_returns(lines, reqs)
    stored = {ln["line_id"] for ln in lines}
    per_lot = {}
    for (_, line_id), quantity in want.items():
        per_lot[f"L{line_id}"] = per_lot.get(f"L{line_id}", 0) + quantity
    new = [r for r in now["voucher_lines"].collect() if r.line_id not in stored]
    got = {}
    for r in new:
        got[r.lot_no] = got.get(r.lot_no, 0) + r.quantity
    assert got == per_lot and len(new) == len(want) > 0
    # Returns to a cabinet are received at once, others wait to be.
    back = {r.lot_no: r.pending_return + (r.received or 0) for r in now["stock_lots"].collect()}
    assert {lot: quantity for lot, quantity in back.items() if quantity} == per_lot
