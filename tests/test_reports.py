import os

import pytest

from tests.conftest import data_root
from wardflow.plans import reports


def test_service_history_and_signature_trail_are_newest_first(spark):
    base = os.path.join(data_root(), "sf0.01")
    placed = [r.placed_at for r in reports.service_history(spark, base).select("placed_at").collect()]
    known = [p for p in placed if p is not None]
    assert known == sorted(known, reverse=True) and placed[:len(known)] == known
    trail = reports.signature_trail(spark, base).collect()
    assert [r.received_at for r in trail] == sorted((r.received_at for r in trail), reverse=True)
    one = trail[0].patient_id
    assert {r.patient_id for r in reports.signature_trail(spark, base, one.lower()).collect()} == {one}
