import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from wardflow.plans import orders

CASES = [
    (orders.fold_diagnoses, orders.FOLD_DIAGNOSES_SQL, ["request_id"]),
    (orders.roll_up_stay, orders.ROLL_UP_STAY_SQL, ["record_id"]),
    (orders.sign_treatment_sheets, orders.SIGN_TREATMENT_SHEETS_SQL, ["request_id"]),
    (orders.check_locked_lines, orders.CHECK_LOCKED_LINES_SQL, ["request_id", "service_id"]),
    (orders.check_pending_duplicate, orders.CHECK_PENDING_DUPLICATE_SQL, ["request_id", "service_id"]),
    (orders.price_service_lines, orders.PRICE_SERVICE_LINES_SQL, ["request_id", "service_id", "unit_price"]),
    (orders.expand_service_lines, orders.EXPAND_SERVICE_LINES_SQL,
     ["request_id", "service_id", "from_date", "quantity"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql, keys):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql, keys)
