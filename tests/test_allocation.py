"""Lot allocation against a plain serial all-or-nothing allocator."""

import datetime as dt
import json
import random
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from wardflow.operators.pharmacy import allocate_lots, pool_supply
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS


def serial_allocate(requests, lots):
    """requests: [(request_id, seq, [(line_no, pool, qty or None)])]; lots: [(lot_id, pool, sort_key, free)]."""
    remaining = {}
    for lot_id, pool, key, free in sorted(lots, key=lambda x: (x[1], x[2])):
        remaining.setdefault(pool, []).append([lot_id, free])
    out = {}
    for rid, _seq, lines in sorted(requests, key=lambda r: (r[1], r[0])):
        if any(q is None for _, _, q in lines):
            continue
        need = {}
        for _, pool, q in lines:
            if q > 0:
                need[pool] = need.get(pool, 0) + q
        if any(sum(f for _, f in remaining.get(p, [])) < n for p, n in need.items()):
            continue
        for line_no, pool, q in lines:
            if q <= 0:
                continue
            for lot in remaining[pool]:
                if q == 0:
                    break
                take = min(lot[1], q)
                if take > 0:
                    out[(rid, line_no, lot[0])] = out.get((rid, line_no, lot[0]), 0) + take
                    lot[1] -= take
                    q -= take
    return out


def lot_sort_key(priority, expiry, lot_id):
    # priority ascending with NULL last, expiry text descending, then lot id
    exp = tuple(-ord(c) for c in (expiry or ""))
    return (priority is None, priority or "", exp + (1,), lot_id)


def spark_result(spark, inbox, stock_lots, **kw):
    alloc, _ = allocate_lots(spark, parsed_requests(inbox, ["prescription"]), stock_lots, **kw)
    return {(r.request_id, r.line_no, r.lot_id): r.taken for r in alloc.collect()}


def make_lot(lot_id, drug, store, cabinet, expiry, priority, on_hand, reserved, period="01"):
    row = {f.name: None for f in SCHEMAS["stock_lots"].fields}
    row.update(lot_id=lot_id, drug_id=drug, store_id=store, cabinet_id=cabinet, lot_no=f"L{lot_id}",
               expiry=expiry, priority=priority, cost=Decimal("1.0000"), price=Decimal("2.0000"),
               insured_price=Decimal("1.5000"), opening=Decimal(0), received=Decimal(0),
               issued=Decimal(0), on_hand=Decimal(on_hand), reserved=None if reserved is None else Decimal(reserved),
               pending_return=Decimal(0), period_year="2026", period_month=period, deleted=0)
    return row


def make_request(rid, seq, lines):
    # made-up prescription requests for the test
    body = {"PatientCode": "BN1", "MedicalRecordNo": "BA1", "PresCode": f"HD{rid}",
            "Ngay": "2026-01-05T10:00:00",
            "Prescriptions": [{"InventoryCode": d, "StoreHouse": s, "Matutruc": c, "DispenseQty": q}
                              for d, s, c, q in lines]}
    return {"request_id": rid, "seq": seq, "received_at": dt.datetime(2026, 1, 5), "path": "/api/emr/prescription",
            "query": None, "body": json.dumps(body), "processed": False, "retry_count": 0}


@pytest.mark.parametrize("chunk_width", [1 << 16, 5000, 1])
def test_contended_pools_match_serial_allocation(spark, chunk_width):
    """Narrow chunk widths make every running sum cross many slices."""
    rng = random.Random(7)
    drugs, stores, cabinets = ["D1", "D2", "D3"], ["KHO01", "KHO02"], ["TT01"]
    lots, lot_id = [], 0
    for d in drugs:
        for loc in stores + cabinets:
            for _ in range(rng.randint(0, 3)):
                lot_id += 1
                cab = loc if loc.startswith("TT") else None
                store = "KHO01" if cab else loc
                lots.append(make_lot(lot_id, d, store, cab, rng.choice(["12/2026", "3/2027", "01/2026", None]),
                                     rng.choice([None, "1", "0", "2"]), rng.randint(-2, 30),
                                     rng.choice([None, 0, 3])))
    reqs = []
    for i in range(1, 61):
        lines = []
        for _ in range(rng.randint(1, 3)):
            loc = rng.choice(stores + cabinets)
            qty = rng.choice(["5", "12", "0", "-1", "abc", " 7 ", "3.5"])
            lines.append((rng.choice(drugs), "" if loc.startswith("TT") else loc,
                          loc if loc.startswith("TT") else "", qty))
        reqs.append(make_request(i, rng.sample(range(1000), 1)[0] * 100 + i, lines))
    inbox = spark.createDataFrame(reqs, SCHEMAS["inbox"])
    stock = spark.createDataFrame(lots, SCHEMAS["stock_lots"])
    got = spark_result(spark, inbox, stock, chunk_width=chunk_width)

    usable = [(r["lot_id"], (r["drug_id"], r["cabinet_id"] or r["store_id"], r["cabinet_id"] is not None),
               lot_sort_key(r["priority"], r["expiry"], r["lot_id"]),
               r["on_hand"] - (r["reserved"] or 0)) for r in lots if r["priority"] != "2"]
    usable = [u for u in usable if u[3] > 0]
    serial_reqs = []
    for r in reqs:
        body = json.loads(r["body"])
        lines = []
        for n, e in enumerate(body["Prescriptions"], start=1):
            try:
                q = Decimal(e["DispenseQty"].strip())
            except InvalidOperation:
                q = None
            cab = e["Matutruc"].strip()
            lines.append((n, (e["InventoryCode"], cab or e["StoreHouse"], bool(cab)), q))
        serial_reqs.append((r["request_id"], r["seq"], lines))
    want = serial_allocate(serial_reqs, usable)
    assert {k: Decimal(v) for k, v in got.items()} == {k: Decimal(v) for k, v in want.items()}
    assert want, "the generated case should accept some requests"


def test_real_tables_match_serial_allocation(spark, medium_dir):
    from wardflow.sources.tables import Tables

    t = Tables(spark, medium_dir)
    got = spark_result(spark, t.inbox, t.stock_lots)
    lots = [(r.lot_id, (r.drug_id, r.location_id, r.location_kind == "cabinet", r.period_year, r.period_month),
             lot_sort_key(r.priority, r.expiry, r.lot_id), r.free)
            for r in pool_supply(t.stock_lots).collect()]
    reqs = []
    for r in t.inbox.where(F.col("path").endswith("/prescription")).collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        ngay = (body.get("Ngay") or "")[:7]
        year, month = (ngay[:4], ngay[5:7]) if len(ngay) == 7 else (None, None)
        lines = []
        entries = body.get("Prescriptions") if isinstance(body.get("Prescriptions"), list) else []
        for n, e in enumerate(entries, start=1):
            raw = e.get("DispenseQty")
            try:
                q = Decimal(str(raw).strip()) if raw is not None else None
            except InvalidOperation:
                q = None
            cab = (e.get("Matutruc") or "").strip()
            store = (e.get("StoreHouse") or "").strip()
            drug = (e.get("InventoryCode") or "").strip() or None
            lines.append((n, (drug, cab or store or None, bool(cab), year, month), q))
        reqs.append((r.request_id, r.seq, lines))
    want = serial_allocate(reqs, lots)
    assert {k: Decimal(v) for k, v in got.items()} == {k: Decimal(v) for k, v in want.items()}
