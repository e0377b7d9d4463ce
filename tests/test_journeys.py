import os

import pytest
from tests.test_posting_rules import table
from wardflow.operators.persons import link_patients


def test_long_chains_of_shared_numbers_are_one_person(spark):
    # Made-up registrations: each shares its national id with the next one's card, in shuffled order.
    order = [(i * 37) % 101 for i in range(101)]
    people = [dict(patient_id=f"P{n:03}", national_id=f" N{i // 2}") for i, n in enumerate(order)] + [dict(patient_id="Q1"), dict(patient_id="Q2", national_id=" ")]
    stays = [dict(record_id=str(i), patient_id=f"P{n:03}", card_no=f"N{(i + 1) // 2}") for i, n in enumerate(order)]
    got = {r.patient_id: (r.person_id, r.registrations) for r in link_patients(table(spark, "patients", *people), table(spark, "stays", *stays)).collect()}
    assert got == {f"P{n:03}": ("P000", 101) for n in range(101)} | {"Q1": ("Q1", 1), "Q2": ("Q2", 1)}
