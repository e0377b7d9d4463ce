from decimal import Decimal

from tests.test_posting_rules import table
from wardflow.operators.imaging import consume_film


def test_film_comes_from_the_first_lot_that_covers_it(spark):
    # Made-up order lines and film lots.
    month = dict(period_year="2026", period_month="03")
    lines = [dict(line_id=i, service_id=service, execution_state=state) | month for i, service, state in (
        (10, "HA01", 1), (11, "HA01", 1), (12, "HA01", 1), (13, "HA02", 1), (14, "HA01", 0), (15, "HA01", 1), (16, "HA03", 1), (17, "HA01", 1))]
    films = [dict(service_id="HA01", modality="XQ", exposures=1, quantity=Decimal(2)), dict(service_id="HA02", modality="SA", exposures=1, quantity=Decimal(1))]
    issue = lambda line, number, deleted=None: dict(line_id=line, voucher_no=number, quantity=Decimal(2), issued_at=None, deleted=deleted)
    lots = [dict(lot_id=7, film_id="F1", opening=Decimal(1), default_for=films, issues=[]),
            dict(lot_id=8, film_id="F1", opening=Decimal(5), issued=Decimal(4), default_for=films, issues=[issue(14, "2026030003"), issue(15, "2026030002")]),
            dict(lot_id=9, film_id="F1", opening=Decimal(4), default_for=films, issues=[issue(17, "2026030009", 1)])]
    got = consume_film(table(spark, "service_orders", *lines), table(spark, "film_lots", *(lot | month for lot in lots))).collect()
    assert {r.line_id: (r.action, r.lot_id, r.voucher_no) for r in got} == {
        14: ("take_back", 8, "2026030003"), 10: ("issue", 8, "2026030010"), 11: ("issue", 9, "2026030011"), 12: ("issue", 9, "2026030012"),
        17: ("no_stock", None, None)}
