"""Prescriptions that replace earlier versions of their voucher, against a serial pass over made-up requests."""

import random
from decimal import Decimal

import pytest

from tests.test_allocation import make_lot, make_request
from tests.test_posting_rules import table
from wardflow.operators import pharmacy
from wardflow.sources.requests import parsed_requests
from wardflow.sources.schemas import SCHEMAS

DRUGS, PLACES = ["D1", "D2"], ["KHO01", "TT01"]


def serial(requests, free, held):
    """(accepted requests, what each voucher holds by pool) after all requests in order."""
    accepted, held = [], {voucher: dict(pools) for voucher, pools in held.items()}
    for request_id, voucher, asked in requests:
        used = lambda pool: sum(pools.get(pool, 0) for other, pools in held.items() if other != voucher)
        if all(qty + used(pool) <= free.get(pool, 0) for pool, qty in asked.items()):
            accepted.append(request_id)
            held[voucher] = asked
    return accepted, held


@pytest.mark.parametrize("seed, chunk_width", [(1, 1 << 16), (2, 3)])
def test_versions_equal_a_serial_pass(spark, seed, chunk_width):
    r = random.Random(seed)
    pools = [(drug, place) for drug in DRUGS for place in PLACES]
    stored = {f"HD{i}": {pool: r.randint(1, 9) for pool in r.sample(pools, r.randint(1, 2))} for i in range(1, 9)}
    reserved = {pool: sum(held.get(pool, 0) for held in stored.values()) for pool in pools}
    free = {pool: r.randint(0, 25) for pool in pools}
    lots, lines = [], []
    for i, (drug, place) in enumerate(pools, 1):
        in_store = place.startswith("KHO")
        # A store keeps reserved stock on hand, a cabinet has issued it already.
        lots.append(make_lot(i, drug, "KHO01", None if in_store else place, "12/2026", None, free[drug, place] + in_store * reserved[drug, place], in_store * reserved[drug, place]))
    for voucher, held in stored.items():
        for (drug, place), qty in held.items():
            place_col = {"store_id": place} if place.startswith("KHO") else {"cabinet_id": place}
            lines.append(dict(line_id=len(lines), voucher_id=voucher, drug_id=drug, lot_no=f"L{pools.index((drug, place)) + 1}", movement="xbb", quantity=Decimal(qty), period_year="2026", period_month="01") | place_col)
    made, plain = [], []
    for i in range(1, 41):
        asked = {pool: r.randint(1, 12) for pool in r.sample(pools, r.choice([0, 1, 1, 2]))}
        request = make_request(i, i * 7, [(drug, place if place.startswith("KHO") else "", "" if place.startswith("KHO") else place, str(qty)) for (drug, place), qty in asked.items()])
        voucher = f"HD{r.randint(1, 14)}"
        made.append(request | {"body": request["body"].replace(f'"HD{i}"', f'"{voucher}"')})
        plain.append((i, voucher, asked))
    stock, voucher_lines = spark.createDataFrame(lots, SCHEMAS["stock_lots"]), table(spark, "voucher_lines", *lines)
    taken, verdicts, released = pharmacy.allocate_versions(parsed_requests(spark.createDataFrame(made, SCHEMAS["inbox"]), ["prescription"]), stock, voucher_lines, chunk_width)

    accepted, held = serial(plain, {pool: free[pool] + reserved[pool] for pool in pools}, stored)
    found = {row.request_id: row for row in verdicts.collect()}
    assert sorted(i for i, row in found.items() if row.status == "accepted") == accepted and 0 < len(accepted) < 40
    last = {voucher: i for i, voucher, _ in plain if i in accepted}
    assert {i: found[i].replaced_by for i in accepted} == {i: None if last[voucher] == i else last[voucher] for i, voucher, _ in plain if i in accepted}
    got = {}
    for row in taken.collect():
        key = found[row.request_id].voucher_id, pools[row.lot_id - 1]
        got[key] = got.get(key, 0) + row.taken
    assert got == {(voucher, pool): qty for voucher in last for pool, qty in held[voucher].items()}

    after = {pools[row.lot_id - 1]: row for row in pharmacy.lots_after_versions(stock, taken, released).collect()}
    for pool in pools:
        use = sum(pools_.get(pool, 0) for pools_ in held.values())
        assert after[pool].on_hand - after[pool].reserved == free[pool] + reserved[pool] - use >= 0
        assert after[pool].reserved == (use if pool[1].startswith("KHO") else 0)
